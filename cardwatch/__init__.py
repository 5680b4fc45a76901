"""cardwatch: bank-card fraud detection as Spark DataFrame jobs.

The package loads bank extracts and daily landing files into a Parquet
warehouse, builds the card profile, applies four fraud rules (bad passport,
expired account, city change within an hour, amount guessing) and keeps a
cumulative fraud report that is safe to rerun.

Subpackages:

* ``sources``    readers and writers for tables, CSV extracts, transaction
                 text files, workbooks, JDBC and the landing folder listing.
* ``functions``  column expressions shared by the jobs.
* ``operators``  DataFrame -> DataFrame building blocks (profile, terminal
                 cities and history, skew-safe sequence lags, data quality,
                 analytics).
* ``plans``      the fraud rules, the report and the batch / warehouse jobs.
* ``streaming``  Structured Streaming forms of ingestion and the rules.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
