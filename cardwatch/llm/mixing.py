"""Document rates that mix a corpus to target shares of its domains.

No document says which domain it belongs to, only a labelled table does for
some. A classifier trained on it gives every document a probability for each
domain. Projected-gradient least squares then fits a rate of zero or more to
each document, so that the expected number of tokens of each domain meets its
target. A rate of 1.3 means once, and once more for 30 of 100 documents.

The domains are the caller's: the names in ``targets``, and an expression that
gives them from the labelled table. Targets can be out of reach, as when documents
that must stay carry more of a domain than it may have; the nearest mix is then
used and a warning names the shares. ``expected_shares`` shows them as a table.

The classifier is fitted on at most ``labelled_rows`` labelled documents,
chosen by a hash; every document is scored and weighed. Tokens are counted as
words. Null and empty texts have no tokens and keep their first rate. Repeated
rows get the same rate. With no labelled documents, or labels of one domain
only, all documents keep the rate 1.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cardwatch.session import shared_dir

log = logging.getLogger(__name__)

#: Shares of all tokens.
TARGETS = {"clean": 0.94, "poor": 0.05, "toxic": 0.01}
#: Documents that most likely belong to these domains are kept at least so often.
LEAST = {"clean": 1.0}
LABELLED_ROWS = 20_000
FEATURES = 4096
#: Digits of a posterior. Documents with equal posteriors are fitted as one group.
DIGITS = 3
ROUNDS = 30
#: Rounds without gain after which the fit ends, as targets may be out of reach.
PATIENCE = 3
TOLERANCE = 1e-3


def quality_domain() -> Column:
    """clean, poor or toxic by the columns ``quality`` and ``toxic`` of a labelled table."""
    return F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "clean")


def _features(docs: DataFrame) -> DataFrame:
    """Document key, words and the share of symbols."""
    text = F.coalesce("text", F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return docs.select(
        F.xxhash64("doc_id", "text").alias("row"), "doc_id",
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+")).alias("words"),
        (F.length(F.regexp_replace(text, r"[^#*$%&|<>!]+", "")) / size).alias("symbols"))


def _vectors(docs: DataFrame) -> DataFrame:
    """Document key, number of words and feature vector."""
    hashed = HashingTF(inputCol="words", outputCol="hashed", numFeatures=FEATURES, binary=True).transform(_features(docs))
    return (VectorAssembler(inputCols=["hashed", "symbols"], outputCol="features").transform(hashed)
            .select("row", "doc_id", F.size("words").alias("tokens"), "features"))


def _rounded(posterior: Column, domains: int) -> Column:
    """The posterior with DIGITS digits; the likeliest domain takes the rest up to 1."""
    short = [F.round(posterior[i], DIGITS) for i in range(domains)]
    rest = 1 - sum(short, F.lit(0.0))
    likely = F.array_position(posterior, F.array_max(posterior))
    return F.array(*[F.round(p + F.when(likely == i + 1, rest).otherwise(0.0), DIGITS) for i, p in enumerate(short)])


def _sample(labels: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` labels, those with the smallest hashes of their documents.

    A first cut by the hash leaves little more than that many for the last task.
    """
    share = min(1.0, (rows + 5 * rows ** 0.5) / max(labels.count(), 1))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    return labels.filter(place < int(share * (1 << 40))).orderBy(place, "doc_id").limit(rows).checkpoint()


def domain_posteriors(docs: DataFrame, labels: DataFrame, domains: int, labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """``row``, ``doc_id``, ``tokens`` and the array ``posterior`` for each document.

    ``labels`` has ``doc_id`` and ``domain``, a number below ``domains``.
    """
    chosen = F.broadcast(_sample(labels.filter("domain is not null"), labelled_rows))
    known = (_vectors(docs.join(chosen, "doc_id", "left_semi")).join(chosen, "doc_id")
             .select("domain", "features").checkpoint())
    if known.select("domain").distinct().count() < 2:
        return _features(docs).select("row", "doc_id", F.size("words").alias("tokens"),
                                      F.array(*[F.lit(1.0 / domains)] * domains).alias("posterior"))
    model = LogisticRegression(labelCol="domain", probabilityCol="p", family="multinomial", regParam=0.003, maxIter=40).fit(known)
    p = vector_to_array("p")
    # Domains above the highest label seen have no column in the model.
    filled = F.concat(p, F.array_repeat(F.lit(0.0), domains - model.numClasses))
    return (model.transform(_vectors(docs)).select("row", "doc_id", "tokens", filled.alias("posterior"))
            .withColumn("posterior", _rounded(F.col("posterior"), domains)))


def _rate(steps: list[list[float]], least: Column) -> Column:
    """The rate after the given gradient steps, each cut off at the least rate."""
    if not steps:
        return F.lit(1.0)
    moves = F.array(*[F.array(*map(F.lit, s)) for s in steps])
    return F.aggregate(moves, F.lit(1.0), lambda r, s: F.greatest(
        "least", r - F.aggregate(F.zip_with("posterior", s, lambda a, b: a * b), F.lit(0.0), lambda x, y: x + y)))


def fit_rates(posteriors: DataFrame, targets: list[float], least: list[float]) -> DataFrame:
    """``posteriors`` with ``rate``.

    A step moves each rate by the posterior-weighted gradient and cuts it off at
    the least rate. The small matrix of products of posteriors scales the step.
    It sums only documents that the step can move, so the fit needs few rounds.
    Documents with equal posteriors get equal rates, so the rounds run over the
    distinct posteriors, whose number DIGITS bounds, and their token sums. Only
    sums over these reach the driver: a few numbers a round. The rates of the
    best round are returned.
    """
    shared_dir(posteriors.sparkSession)
    k = len(targets)
    likely = F.array_position("posterior", F.array_max("posterior")).cast("int")
    df = posteriors.withColumn("least", F.element_at(F.array(*map(F.lit, least)), likely))
    p = [F.col("posterior")[i] for i in range(k)]
    groups = df.groupBy("posterior", "least").agg(F.sum("tokens").alias("tokens")).checkpoint().coalesce(8)
    total = float(groups.agg(F.sum("tokens")).first()[0] or 0)
    if not total:
        return df.withColumn("rate", F.lit(1.0))
    goal, steps, errors, shares = np.array(targets) * total, [], [], []
    for _ in range(ROUNDS):
        now = groups.select("tokens", "posterior", "least", _rate(steps, F.col("least")).alias("rate"))
        over = np.array(now.agg(*[F.sum(F.col("tokens") * F.col("rate") * p[i]) for i in range(k)]).first(), dtype=float) - goal
        errors.append(float(over @ over))
        shares.append((over + goal) / total)
        if np.abs(over).max() < TOLERANCE * total or len(errors) - 1 - int(np.argmin(errors)) >= PATIENCE:
            break
        slope = sum((p[i] * float(over[i]) for i in range(k)), F.lit(0.0))
        moved = now.filter((F.col("rate") > F.col("least")) | (slope < 0))
        products = moved.agg(*[F.coalesce(F.sum(F.col("tokens") * p[i] * p[j]), F.lit(0.0)) for i in range(k) for j in range(k)]).first()
        steps.append((np.linalg.pinv(np.array(products, dtype=float).reshape(k, k)) @ over).tolist())
    best = int(np.argmin(errors))
    if np.abs(shares[best] - targets).max() >= 2 * TOLERANCE:
        log.warning("targets out of reach: expected shares %s for %s", np.round(shares[best], 4).tolist(), targets)
    return df.withColumn("rate", _rate(steps[:best], F.col("least")))


def mixing_rates(docs: DataFrame, labels: DataFrame, targets: dict[str, float] | None = None,
                 least: dict[str, float] | None = None, domain: Column | None = None) -> DataFrame:
    """Posteriors, in the order of ``targets``, and rate of each document.

    ``domain`` gives the domain's name for a row of ``labels``, which has ``doc_id``
    (default: :func:`quality_domain`). Names without a target are not used. Of
    several labels of one document, the domain that comes last in ``targets`` counts.
    """
    shared_dir(docs.sparkSession)
    targets, least = targets or TARGETS, least if least is not None else LEAST
    number = F.array_position(F.array(*map(F.lit, targets)), domain if domain is not None else quality_domain()).cast("int") - 1
    marked = labels.select("doc_id", number.alias("domain")).filter("domain >= 0").groupBy("doc_id").agg(F.max("domain").alias("domain"))
    found = domain_posteriors(docs, marked, len(targets)).checkpoint()
    return fit_rates(found, list(targets.values()), [least.get(name, 0.0) for name in targets])


def expected_shares(rates: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """``domain, target, expected``: the part of the corpus's tokens that the rates give each domain."""
    targets = targets or TARGETS
    sums = rates.agg(F.sum("tokens").alias("all"), *[F.sum(F.col("tokens") * F.col("rate") * F.col("posterior")[i]).alias(f"d{i}")
                                                    for i in range(len(targets))])
    rows = [F.struct(F.lit(name).alias("domain"), F.lit(float(target)).alias("target"), F.try_divide(f"d{i}", "all").alias("expected"))
            for i, (name, target) in enumerate(targets.items())]
    return sums.select(F.inline(F.array(*rows)))


def mixed_documents(docs: DataFrame, labels: DataFrame, targets: dict[str, float] | None = None,
                    least: dict[str, float] | None = None, domain: Column | None = None) -> DataFrame:
    """The documents, each as often as its rate says; the columns stay."""
    rates = (mixing_rates(docs, labels, targets, least, domain)
             .select(F.col("row").alias("_mix_row"), F.col("rate").alias("_mix_rate")).dropDuplicates(["_mix_row"]))
    draw = F.pmod(F.xxhash64(F.lit("mix"), "_mix_row"), F.lit(1_000_000)) / 1_000_000
    times = (F.floor("_mix_rate") + F.when(draw < F.col("_mix_rate") - F.floor("_mix_rate"), 1).otherwise(0)).cast("int")
    return (docs.join(rates, F.xxhash64("doc_id", "text") == F.col("_mix_row"))
            .withColumn("_mix_copy", F.explode(F.array_repeat(F.lit(0), times))).select(docs.columns))


def document_rates(spark: SparkSession, root: str) -> DataFrame:
    """Domain posteriors and mixing rate of every document."""
    docs, labels = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    columns = [F.col("posterior")[i].alias(f"p_{name}") for i, name in enumerate(TARGETS)]
    return mixing_rates(docs, labels).select("doc_id", F.col("tokens").cast("long").alias("n_tokens"), *columns, "rate")
