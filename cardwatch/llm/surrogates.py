"""Replace personal data in texts by surrogates of the same type and format.

E-mail addresses, phone numbers, IP addresses, card and social security
numbers, access keys, passwords and names after a title are found with one
pattern. A surrogate is drawn from a secret key and the entity without its
punctuation, so every mention of an entity gets the same one, whatever
format it is written in. Letters become letters of the same case and script,
digits become digits, and first names get an ending that tells the gender of
the title before them. Given names and surnames are drawn apart, so a person
keeps the surname with and without the given name. Where a text names somebody
with a title, the surname is also replaced where it stands without one, and so
is the given name before it. Country codes, the last two labels of a mail domain and
key prefixes stay.

Two entities never share a surrogate, and no surrogate equals an entity of the
corpus: whatever collides is drawn again, longer after some attempts, until
nothing does. A match without letters and digits, such as ``Password: ________``,
stays. Who knows the key can tell which surrogate an entity gets, so the caller
keeps it secret; runs with the same key give the same surrogates.

Null texts stay null and texts without personal data stay as they are.
Repeated rows are kept and changed alike. All columns are returned, with
``n_replaced`` added by ``replace_entities``.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cardwatch.session import shared_dir

#: Session setting with the secret key; Spark hides settings of this name in its logs.
KEY_SETTING = "spark.cardwatch.surrogates.secret"

FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Г-жа|госпожа"
MALE = "Mr|Herr|Monsieur|Señor|Sr|Г-н|господин"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: Patterns by kind, tried in this order at each place of a text.
KINDS = {
    "email": r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+",
    "key": r"\bAKIA[0-9A-Z]{16}\b",
    "secret": r"(?<=(?i:password|passwd|secret|token|api_key) ?[=:] ?[\x22']?)[A-Za-z0-9_-]{8,}",
    "ip": rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    "phone": r"(?<![\d+])\+\d{1,3}[ -]?\(?\d{2,4}\)?(?:[ -]?\d{2,4}){2,4}(?!\d)",
    "local phone": r"(?<![\d-])(?:\(\d{3}\) ?|\d{3}[-.])\d{3}[-.]\d{4}(?![\d-])",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<!\d)(?:(?:\d{4}[ -]?){3}\d{4}|3[47]\d{2}[ -]?\d{6}[ -]?\d{5})(?!\d)",
    "name": rf"(?<!\p{{L}})(?:{FEMALE}|{MALE})\.? \p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+)?",
}
PATTERN = "|".join(KINDS.values())
#: A text without any of these has no entity; this test is much cheaper.
HINT = rf"[0-9@]|(?:{FEMALE}|{MALE})\.? |AKIA|(?i:password|passwd|secret|token|api_key)"
#: Part of an entity that its surrogate keeps, before and after the part that changes.
KEPT_BEFORE = rf"^(?:AKIA|\+\d{{1,3}}(?=[ (-])|(?:{FEMALE}|{MALE})\.? )"
KEPT_AFTER = r"(?<=[@.])[A-Za-z0-9-]+\.[A-Za-z]+$"
#: Endings of given names by gender, in Latin and Cyrillic script.
ENDINGS = {"given f": ("a", "а"), "given m": ("n", "н")}
ALPHABETS = {
    r"[0-9]": "0123456789", r"[bcdfghj-np-tv-xz]": "bcdfghjklmnprstvwz", r"[aeiouyäöüáéíóúàèùâêîôû]": "aeiou",
    r"[бвгджзклмнпрстфхцчшщ]": "бвгдзклмнпрст", r"[аеёиоуыэюя]": "аеиоу", r"\p{L}": "aeiou",
}


def _kind(mention: Column) -> Column:
    """Kind of a whole match; what stands before or after it is not needed."""
    kind = F.lit("secret")
    for name, test in (("name", rf"^(?:{FEMALE}|{MALE})\.? "), ("card", r"^(?:(?:\d{4}[ -]?){3}\d{4}|3[47]\d{2}[ -]?\d{6}[ -]?\d{5})$"),
                       ("ssn", r"^\d{3}-\d{2}-\d{4}$"), ("phone", r"^\+|^\(?\d{3}(?:\) ?|[-.])\d{3}[-.]\d{4}$"), ("ip", rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"), ("key", "^AKIA[0-9A-Z]{16}$"), ("email", "@")):
        kind = F.when(mention.rlike(test), F.lit(name)).otherwise(kind)
    return kind


def _draw(key: str, attempt: int) -> tuple[Column, Column]:
    """A keyed stream of bytes, and the surrogate of ``entity`` drawn from it letter by letter."""
    seed = F.concat_ws("|", F.lit(key), "kind", "entity", F.lit(str(attempt)))
    stream = F.concat(F.sha2(F.concat(seed, F.lit("a")), 256), F.sha2(F.concat(seed, F.lit("b")), 256))

    def byte(i: Column) -> Column:
        return F.conv(F.substring("stream", (i % 64) * 2 + 1, F.lit(2)), 16, 10).cast("int")

    def letter(c: Column, i: Column) -> Column:
        out = c
        for pattern, letters in reversed(ALPHABETS.items()):
            out = F.when(c.rlike(pattern), F.substring(F.lit(letters), byte(i) % len(letters) + 1, F.lit(1))).otherwise(out)
        return out

    octets = F.concat_ws(".", *[(byte(F.lit(i)) % n + 1).cast("string") for i, n in enumerate((223, 254, 254, 254))])
    # Short entities have few surrogates; after some attempts they get longer.
    more = F.when(F.col("entity").rlike("^[0-9]+$"), F.lit("0" * (attempt // 4))).otherwise(F.lit("na" * (attempt // 4)))
    source = F.concat(more, "entity")
    drawn = F.array_join(F.transform(F.split(source, ""), letter), "")
    cyrillic = F.col("entity").rlike("[а-яё]")
    for kind, (latin, other) in ENDINGS.items():
        ending = F.when(cyrillic, other).otherwise(latin)
        drawn = F.when(F.col("kind") == kind, F.concat(F.regexp_replace(drawn, ".$", ""), ending)).otherwise(drawn)
    return stream, F.when(F.col("kind") == "ip", octets).otherwise(drawn)


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate for each distinct (kind, entity), all of them different."""
    shared_dir(entities.sparkSession)
    entities = entities.select("kind", "entity").distinct().checkpoint()
    pending, done, attempt = entities, entities.withColumn("surrogate", F.col("entity")).limit(0), 0
    while not pending.isEmpty():
        stream, surrogate = _draw(key, attempt)
        drawn = pending.withColumn("stream", stream).withColumn("surrogate", surrogate).drop("stream")
        real = entities.select("kind", F.col("entity").alias("surrogate"))
        free = (drawn.join(real.unionByName(done.select("kind", "surrogate")), ["kind", "surrogate"], "left_anti")
                .groupBy("kind", "surrogate").agg(F.min("entity").alias("entity")))
        done = done.unionByName(free).checkpoint()
        pending = pending.join(done, ["kind", "entity"], "left_anti").checkpoint()
        attempt += 1
    return done


def _mentions(found: DataFrame) -> DataFrame:
    """Distinct mentions with their kind, kept ends and the entity they name."""
    df = found.select("mention").distinct().withColumn("kind", _kind(F.col("mention")))
    df = df.withColumn("before", F.regexp_extract("mention", KEPT_BEFORE, 0)).withColumn(
        "after", F.when(F.col("kind") == "email", F.regexp_extract("mention", KEPT_AFTER, 0)).otherwise(""))
    middle = F.substring("mention", F.length("before") + 1, F.length("mention") - F.length("before") - F.length("after"))
    df = df.withColumn("middle", middle)
    plain = F.lower(F.regexp_replace("middle", r"[^\p{L}\p{N}]", ""))
    title = F.when(F.col("before").rlike(rf"^(?:{FEMALE})\.? "), "given f").otherwise("given m")
    return df.withColumn("entity", F.when(F.col("kind") == "ip", F.col("middle")).otherwise(plain)).withColumn(
        "given_kind", F.when((F.col("kind") == "name") & F.col("middle").contains(" "), title)).withColumn(
        "given", F.when(F.col("given_kind").isNotNull(), F.lower(F.substring_index("middle", " ", 1)))).withColumn(
        "surname", F.when(F.col("kind") == "name", F.lower(F.substring_index("middle", " ", -1))))


def _entities(mentions: DataFrame) -> DataFrame:
    """What surrogates are drawn for: a name counts as its given name and its surname."""
    return (mentions.filter("kind <> 'name' and entity <> ''").select("kind", "entity")
            .unionByName(mentions.filter("surname is not null").select(F.lit("surname").alias("kind"), F.col("surname").alias("entity")))
            .unionByName(mentions.filter("given is not null").select(F.col("given_kind").alias("kind"), F.col("given").alias("entity"))))


def _written_names(mentions: DataFrame, surrogates: DataFrame) -> DataFrame:
    """(mention, replacement) of the names, with their parts and what replaces these."""
    last = surrogates.filter("kind = 'surname'").select(F.col("entity").alias("surname"), F.col("surrogate").alias("new_surname"))
    first = surrogates.select(F.col("kind").alias("given_kind"), F.col("entity").alias("given"), F.col("surrogate").alias("new_given"))
    df = mentions.filter("kind = 'name'").join(last, "surname").join(first, ["given_kind", "given"], "left")
    text = F.concat("before", F.concat_ws(" ", F.initcap("new_given"), F.initcap("new_surname")))
    return df.select("mention", text.alias("replacement"), F.struct("surname", "new_surname", "given", "new_given").alias("person"))


def _without_titles(part: Column) -> Column:
    """``part`` of a text cut into words and what is between, names of ``_people`` replaced: (old, new) each."""
    words = F.split(part, r"(?<=\p{L})(?=\P{L})|(?<=\P{L})(?=\p{L})")

    def new(word: Column, i: Column) -> Column:
        after = F.lower(F.get(words, i + 2))
        last = F.get(F.filter("_people", lambda p: p["surname"] == F.lower(word)), F.lit(0))["new_surname"]
        first = F.get(F.filter("_people", lambda p: (p["given"] == F.lower(word)) & (p["surname"] == after)), F.lit(0))["new_given"]
        found = F.when(word.rlike(r"^\p{Lu}"), F.coalesce(F.when(F.get(words, i + 1) == " ", first), last))
        return F.when(word.rlike(r"^\p{Lu}{2,}$"), F.upper(found)).otherwise(F.initcap(found))

    return F.transform(words, lambda word, i: F.struct(word.alias("old"), new(word, i).alias("new")))


def _written(df: DataFrame) -> DataFrame:
    """Pour each surrogate into the format of the mention: (mention, replacement).

    What a surrogate has more than the entity stands in front.
    """
    more = F.greatest(F.length("surrogate") - F.length("entity"), F.lit(0))
    first = F.struct(F.substring("surrogate", F.lit(1), more).alias("text"), (more + 1).alias("at"))

    def put(state: Column, c: Column) -> Column:
        new = F.substring("surrogate", state["at"], F.lit(1))
        new = F.when(c.rlike(r"\p{Lu}"), F.upper(new)).otherwise(new)
        takes = c.rlike(r"[\p{L}\p{N}]")
        return F.struct(F.concat(state["text"], F.when(takes, new).otherwise(c)).alias("text"),
                        F.when(takes, state["at"] + 1).otherwise(state["at"]).alias("at"))

    poured = F.aggregate(F.split("middle", ""), first, put)["text"]
    text = F.when(F.col("kind") == "ip", F.col("surrogate")).otherwise(poured)
    return df.select("mention", F.concat("before", text, "after").alias("replacement"))


def replace_entities(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with surrogates in the text column and ``n_replaced`` added."""
    shared_dir(docs.sparkSession)
    columns = [c for c in docs.columns if c != "n_replaced"]
    row = F.xxhash64(F.col(text))
    held = F.coalesce(F.col(text).rlike(HINT), F.lit(False))
    found = (docs.filter(held).select(row.alias("row"), F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0)).alias("mentions"))
             .filter(F.size("mentions") > 0).dropDuplicates(["row"]).checkpoint())
    each = found.select("row", F.posexplode("mentions").alias("at", "mention"))
    mentions = _mentions(each).checkpoint()
    surrogates = assign_surrogates(_entities(mentions), key)
    blank = mentions.filter("kind <> 'name' and entity = ''").select("mention", F.col("mention").alias("replacement"))
    written = (_written(mentions.join(surrogates, ["kind", "entity"])).unionByName(blank)
               .unionByName(_written_names(mentions, surrogates), allowMissingColumns=True))
    by_text = (each.join(written, "mention").groupBy("row")
               .agg(F.sort_array(F.collect_list(F.struct("at", "replacement"))).alias("_new"), F.collect_set("person").alias("_people"))
               .select(F.col("row").alias("_surrogate_row"), F.col("_new")["replacement"].alias("_new"), "_people"))
    parts = F.split(text, PATTERN, -1)
    merged = F.array_join(F.flatten(F.zip_with("_parts", F.concat("_new", F.array(F.lit(""))), lambda a, b: F.array(a, b))), "")
    changed = (docs.filter(held).select(*columns, row.alias("_row")).join(by_text, F.col("_row") == F.col("_surrogate_row"), "left")
               .withColumn("_parts", F.when(F.col("_new").isNotNull(), parts))
               .withColumn("_words", F.when(F.size("_people") > 0, F.transform("_parts", _without_titles)))
               .withColumn("_parts", F.coalesce(F.transform("_words", lambda part: F.array_join(
                   F.transform(part, lambda w: F.coalesce(w["new"], w["old"])), "")), "_parts"))
               .withColumn("_more", F.coalesce(F.size(F.filter(F.flatten("_words"), lambda w: w["new"].isNotNull())), F.lit(0)))
               .withColumn(text, F.when(F.col("_new").isNotNull(), merged).otherwise(F.col(text)))
               .select(*columns, (F.coalesce(F.size("_new"), F.lit(0)) + F.greatest("_more", F.lit(0))).alias("n_replaced")))
    return changed.unionByName(docs.filter(~held).select(*columns, F.lit(0).alias("n_replaced")))


def session_key(spark: SparkSession) -> str:
    """The secret in KEY_SETTING, or a new random one, which no later run can repeat."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def documents_with_surrogates(spark: SparkSession, root: str) -> DataFrame:
    """All documents with surrogates in place of personal data, drawn from the session's secret."""
    return replace_entities(spark.read.parquet(f"{root}/documents.parquet"), session_key(spark))
