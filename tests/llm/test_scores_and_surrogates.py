"""Toxicity scores, surrogates and boilerplate on hand-made rows.

All texts, numbers, addresses and credentials are made up for the tests.
"""

from __future__ import annotations

import random
import re
import zlib

from cardwatch.llm import quality, surrogates, toxicity

DOCS = "doc_id long, text string, source string, kept string"


def _replaced(spark, texts: list[str]) -> list[str]:
    docs = spark.createDataFrame([(i, t, "s", "x") for i, t in enumerate(texts)], DOCS)
    return [r.text for r in surrogates.replace_entities(docs, "key").orderBy("doc_id").collect()]


def test_entities_with_few_surrogates_come_to_an_end(spark):
    letters = [f"{c}@u.com" for c in "aeiou"] + [f"{c}@x.com" for c in "aeioubcdfghjklmnpqrstvwxyz"]
    out = _replaced(spark, ["Password: ________", *letters])
    assert out[0] == "Password: ________"
    assert all(re.fullmatch(r"[a-z]+@[ux]\.com", t) for t in out[1:])
    names = {t.split("@")[0] for t in out[1:]}
    # 26 different names have 26 different surrogates, none of them a name of the texts.
    assert len(names) == 26 and not names & set("abcdefghijklmnopqrstuvwxyz")


def test_local_numbers_and_short_cards_are_replaced(spark):
    texts = ["call (555) 201-3344 now", "call 555-201-3344 now", "card 3714 496353 98431 ok", "ssn 123-45-6789", "version 1.2.3 of 2021-03-04"]
    out = _replaced(spark, texts)
    assert re.fullmatch(r"call \(\d{3}\) \d{3}-\d{4} now", out[0]) and "201-3344" not in out[0]
    assert re.sub(r"\D", "", out[0]) == re.sub(r"\D", "", out[1])
    assert re.fullmatch(r"card \d{4} \d{6} \d{5} ok", out[2]) and "496353" not in out[2]
    assert re.fullmatch(r"ssn \d{3}-\d{2}-\d{4}", out[3]) and out[3] != texts[3]
    assert out[4] == texts[4]


def test_surrogates_follow_the_secret_of_the_session(spark, tmp_path):
    spark.createDataFrame([(1, "mail jane.roe@mail.example.com", "s", "x")], DOCS).write.parquet(f"{tmp_path}/documents.parquet")

    def run():
        return surrogates.documents_with_surrogates(spark, str(tmp_path)).first().text

    assert run() != run()
    spark.conf.set(surrogates.KEY_SETTING, "a secret of the test")
    try:
        assert run() == run()
    finally:
        spark.conf.unset(surrogates.KEY_SETTING)


def test_scores_use_no_held_out_label(spark, tmp_path):
    held = [zlib.crc32(str(i).encode()) % 4 == 2 for i in range(400)]
    # Held-out labels are turned round: a model that read them would learn nothing.
    rows = [(i, f"you {'idiot' if i % 2 else 'friend'} w{i % 9}" if i % 50 else None, i % 2) for i in range(400)]
    spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, 1 - t if held[i] else t) for i, _, t in rows]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    out = {r.doc_id: r for r in toxicity.toxicity_scores(spark, str(tmp_path)).collect()}
    assert [out[i].held_out for i in range(400)] == held
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in out.values())
    assert all(out[i].predicted == t for i, text, t in rows if text)


def test_scores_without_documents_or_labels(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    weights = toxicity.fit(toxicity.labelled_words(docs, toxicity.drawn_labels(none)))
    assert all(r.score < 0.01 for r in toxicity.score(docs, weights).collect())
    assert toxicity.score(docs.limit(0), weights).isEmpty()


def test_a_templated_line_does_not_save_boilerplate(spark):
    rnd = random.Random(7)
    notice = "this notice stands on every page of the host and says nothing at all about it or anything else you read"

    def page(i: int) -> str:
        own = " ".join("".join(rnd.choices("abcdeg", k=6)) for _ in range(60))
        return f"{notice}\nyou are reading page {i} of the archive that this host keeps for its readers\n{own}"

    out = quality.clean_documents(spark.createDataFrame([(i, page(i), "h", "") for i in range(60)], DOCS)).collect()
    assert len(out) == 60 and not any(notice in r.text for r in out)
