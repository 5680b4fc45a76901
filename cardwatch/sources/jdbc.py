"""Copying the bank tables (holders, accounts, cards) over JDBC.

Executors open the connections: a table is read in ``num_partitions``
parallel slices, either by ranges of a numeric column or by a list of
predicates (for text keys, e.g. by the last digit of the id). Connection
settings (URL, user, password, driver) always come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.sources.extracts import EXTRACT_SCHEMAS, spool_counts

BANK_TABLES = ("card_holders", "accounts", "cards")


def digit_predicates(column: str, digits: int = 10) -> list[str]:
    """Slices of a text key by its last character before any padding, one per digit plus the rest."""
    last = f"SUBSTR(TRIM({column}), LENGTH(TRIM({column})), 1)"
    preds = [f"{last} = '{d}'" for d in range(digits)]
    in_list = ", ".join(f"'{d}'" for d in range(digits))
    preds.append(f"({column} IS NULL OR {last} IS NULL OR {last} NOT IN ({in_list}))")
    return preds


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str], *,
                    predicates: list[str] | None = None, column: str | None = None,
                    lower: int | None = None, upper: int | None = None,
                    num_partitions: int = 8) -> DataFrame:
    """Read a whole table in parallel slices (by predicates or by a numeric column range)."""
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=properties)
    if column is not None:
        return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                               numPartitions=num_partitions, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def extract_bank_tables(spark: SparkSession, url: str, properties: dict[str, str], out_dir: str,
                        keys: dict[str, str] | None = None, encoding: str = "UTF-8") -> DataFrame:
    """Copy the three bank tables in full and spool each as a headerless extract.

    Returns ``table_name, rows_read, rows_written``. Columns are cast to the
    declared extract schema so ids stay text.
    """
    keys = keys or {"card_holders": "client_id", "accounts": "account_num", "cards": "card_num"}
    out = []
    for name in BANK_TABLES:
        df = read_jdbc_table(spark, url, name, properties, predicates=digit_predicates(keys[name]))
        schema = EXTRACT_SCHEMAS[name]
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        read, written = spool_counts(df, f"{out_dir.rstrip('/')}/{name}", encoding)
        out.append((name, read, written))
    return spark.createDataFrame(out, "table_name string, rows_read bigint, rows_written bigint")
