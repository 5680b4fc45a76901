"""Quality rules with the frequency of lines across the documents of a host.

Menus, licence notes and other boilerplate stand on many pages of one host.
``line_rules`` hashes every normalised line, counts in how many documents of
the host it occurs, removes the lines above the limits and rejects documents
that little is left of. A few rules on single documents come first: too few
words, or too many words in repeated passages.

Copies of one document must not make its own lines look like boilerplate, or
whole groups of copies would be rejected before one of them can be kept. So
only documents that differ are counted. Equal texts are one document. Others
are compared by their own words, which stand outside the lines that many texts
share: a document whose own words repeat passages of an earlier one, or of a
shared line that it holds in a changed form, is a copy and does not count. It
repeats an earlier document if that has most of its sampled windows, so one
phrase from a template makes no copies. One without own words counts by its
smallest eight-word hash.

Null texts count as empty and fail the base rules; documents without a host
form one host. Repeated rows get the same verdict. An empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cardwatch.session import shared_dir

BLANKS = "[\\x20\\x09-\\x0D]+"
BLANK_CHARS = " \t\n\x0b\x0c\r"
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
#: A line is boilerplate from so many differing documents of a host on, and this share of the host's documents.
LINE_DOCUMENTS = 10
LINE_SHARE = 0.002
#: Smallest window hashes of a document's own words; near copies have most of them in common.
OWN_HASHES = 16
#: A document is depleted if less than this share of its words is left.
LEFT_SHARE = 0.2


def _row_key(doc_id: str, text: str, host: str) -> Column:
    return F.xxhash64(F.col(doc_id), F.col(host), F.col(text))


def _text_key(text: str, host: str) -> Column:
    return F.xxhash64(F.col(host), F.lit(0), F.col(text))


def _neighbours(array: str, step: int, combine) -> Column:
    """combine(array[i], array[i + step]) for every i that has both."""
    n = F.greatest(F.size(array) - step, F.lit(0))
    return F.zip_with(F.slice(array, 1, n), F.slice(array, step + 1, n), combine)


def _windows(words: Column, df: DataFrame, name: str) -> DataFrame:
    """``df`` with the hashes of all eight-word windows of ``words``."""
    df = df.withColumn(name, F.transform(words, lambda w: F.xxhash64(w)))
    for step in (1, 2, 4):
        df = df.withColumn(name, _neighbours(name, step, lambda a, b: F.xxhash64(a, b)))
    return df


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.lower(F.btrim(line, F.lit(BLANK_CHARS))))


def document_counts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Word, symbol and repetition counts of each document, and its hashed lines."""
    df = docs.select(F.col(doc_id).alias("doc_id"), F.col(host).alias("host"), _row_key(doc_id, text, host).alias("row"),
                     _text_key(text, host).alias("body"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    df = df.withColumn("trimmed", F.btrim("text", F.lit(BLANK_CHARS)))
    no_words = F.array().cast("array<string>")
    df = df.select("doc_id", "host", "row", "body", "text",
                   F.when(F.col("trimmed") == "", no_words).otherwise(F.split("trimmed", BLANKS)).alias("words"),
                   F.filter(F.split("text", "\n"), lambda s: F.btrim(s, F.lit(BLANK_CHARS)) != "").alias("lines"))
    df = df.select(
        "doc_id", "host", "row", "body", "words", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("lines", lambda s: F.struct(
            _line_hash(s).alias("hash"),
            F.size(F.split(F.btrim(s, F.lit(BLANK_CHARS)), BLANKS)).alias("n"))).alias("lines"))
    df = _windows(F.col("words"), df, "h").drop("words")
    df = df.withColumn("sketch", F.coalesce(F.array_min("h"), F.col("row")))
    # Only documents with a repeated window go through the costly steps below.
    df = df.withColumn("h", F.when(F.size(F.array_distinct("h")) < F.size("h"), F.col("h")).otherwise(F.array().cast("array<bigint>")))
    df = df.withColumn("at", F.sort_array(F.arrays_zip(
        F.col("h"), F.when(F.size("h") > 0, F.sequence(F.lit(0), F.size("h") - 1)).alias("i"))))
    df = df.withColumn("h", F.col("at")["h"]).withColumn("i", F.col("at")["i"])
    df = df.withColumn("same", _neighbours("h", 1, lambda a, b: a == b))
    no = F.array(F.lit(False))
    df = df.withColumn("twice", F.zip_with(F.concat(no, "same"), F.concat("same", no), lambda a, b: a | b))
    df = df.withColumn("i", F.sort_array(F.filter(F.zip_with("i", "twice", lambda i, d: F.when(d, i)), lambda i: i.isNotNull())))
    covered = F.aggregate(_neighbours("i", 1, lambda a, b: F.least(b - a, F.lit(WINDOW))), F.lit(WINDOW), lambda s, x: s + x)
    return df.select("doc_id", "host", "row", "body", "sketch", "lines", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                     F.when(F.size("i") > 0, covered).otherwise(0).cast("long").alias("n_repeat_words"))


def differing_texts(docs: DataFrame, each: DataFrame, text: str, host: str) -> DataFrame:
    """``body`` and ``differs`` of the texts that hold a shared line and have own words.

    ``differs`` is false for copies of another text. ``each`` has the hashed
    lines of all texts.
    """
    shared = each.groupBy("line").agg(F.count(F.lit(1)).alias("n"), F.min("body").alias("shown_by")).filter(F.col("n") >= LINE_DOCUMENTS)
    held = (each.join(shared, "line").groupBy("body")
            .agg(F.collect_set("hash").alias("shared"), F.collect_set(F.when(F.col("body") == F.col("shown_by"), F.col("hash"))).alias("shown")))
    df = (docs.select(_text_key(text, host).alias("body"), F.col(host).alias("host"), F.split(text, "\n").alias("lines"))
          .join(held, "body"))

    def words(keep) -> Column:
        joined = F.btrim(F.array_join(F.filter("lines", lambda s: keep(_line_hash(s))), " "), F.lit(BLANK_CHARS))
        return F.split(joined, BLANKS)

    df = _windows(words(lambda h: ~F.array_contains("shared", h)), df, "own")
    df = _windows(words(lambda h: F.array_contains("shown", h)), df, "common")
    df = df.select("body", "host", F.slice(F.array_sort(F.array_distinct("own")), 1, OWN_HASHES).alias("own"), "common").checkpoint()
    own = (df.select("body", F.size("own").alias("n"), F.explode("own").alias("window"), "host")
           .select("body", "n", F.xxhash64("host", "window").alias("window")).distinct())
    # Windows of shared lines belong to no text, so whoever has them among its own words holds a changed copy of the line.
    common = df.select("host", F.explode("common").alias("window")).select(F.lit(True).alias("common"), F.xxhash64("host", "window").alias("window"))
    first = (own.select("body", "window", F.lit(False).alias("common")).unionByName(common.withColumn("body", F.lit(None).cast("long")))
             .groupBy("window").agg(F.min("body").alias("first"), F.max("common").alias("common")))
    # A copy agrees with one earlier text in most of its windows; a phrase that many texts hold is no sign of it.
    agreeing = F.when(F.col("body") != F.col("first"), F.count(F.lit(1))).otherwise(0)
    return (own.join(first, "window").groupBy("body", "first").agg(agreeing.alias("agree"), F.max("common").alias("common"), F.first("n").alias("n"))
            .groupBy("body").agg((~F.max("common") & (2 * F.max("agree") < F.first("n"))).alias("differs")))


def frequent_lines(docs: DataFrame, counts: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """Hashes of the lines that stand in too many differing documents of their host."""
    texts = counts.select("body", "host", "sketch", "lines").dropDuplicates(["body"])
    each = (texts.select("body", "host", F.explode(F.array_distinct(F.col("lines")["hash"])).alias("hash"))
            .withColumn("line", F.xxhash64("host", F.lit(0), "hash")))
    differing = differing_texts(docs, each, text, host).checkpoint()
    name = F.when(F.col("differs").isNull(), F.col("sketch")).when(F.col("differs"), F.col("body"))
    named = (texts.join(differing, "body", "left").withColumn("name", name).filter("name is not null")
             .select("host", "name", F.array_distinct(F.col("lines")["hash"]).alias("hashes")))
    hosts = named.groupBy("host").agg(F.countDistinct("name").alias("host_documents"))
    lines = (named.select("host", "name", F.explode("hashes").alias("hash")).distinct()
             .groupBy("host", "hash").agg(F.count(F.lit(1)).alias("differing")).filter(F.col("differing") >= LINE_DOCUMENTS))
    return (lines.alias("l").join(hosts.alias("h"), F.col("l.host").eqNullSafe(F.col("h.host")))
            .filter(F.col("differing") >= LINE_SHARE * F.col("host_documents")).select("l.host", "hash"))


def line_rules(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Counts and verdict of every document, with the hashes of its removed lines."""
    shared_dir(docs.sparkSession)
    counts = document_counts(docs, doc_id, text, host).checkpoint()
    frequent = frequent_lines(docs, counts, text, host).withColumnRenamed("host", "of")
    lines = (counts.select("row", "host", "lines").dropDuplicates(["row"])
             .select("row", "host", F.explode("lines").alias("line")).select("row", "host", "line.*"))
    removed = (lines.join(frequent, lines["host"].eqNullSafe(frequent["of"]) & (lines["hash"] == frequent["hash"]))
               .groupBy("row").agg(F.sum("n").alias("n_removed_words"), F.collect_set(lines["hash"]).alias("removed_lines")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    taken = F.coalesce("n_removed_words", F.lit(0))
    return (counts.drop("lines", "sketch", "body").join(removed, "row", "left")
            .withColumn("n_removed_words", taken).withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("n_words") - taken >= LEFT_SHARE * F.col("n_words"))))


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their boilerplate lines; the columns stay."""
    found = (line_rules(docs).filter("kept").select("row", "removed_lines").dropDuplicates(["row"])
             .withColumnsRenamed({"row": "_quality_row", "removed_lines": "_quality_lines"}))
    boilerplate = F.size("_quality_lines") > 0
    kept_lines = F.filter(F.split("text", "\n"), lambda s: ~F.array_contains(
        "_quality_lines", _line_hash(s)))
    cleaned = F.when(boilerplate, F.array_join(kept_lines, "\n")).otherwise(F.col("text"))
    return (docs.withColumn("_quality_row", _row_key("doc_id", "text", "source")).join(found, "_quality_row")
            .withColumn("text", cleaned).select(docs.columns))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and the verdict of the quality rules for every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return line_rules(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                   "base_failed", "kept", "n_removed_words")
