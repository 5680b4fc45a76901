"""Reference SQL shipped beside the jobs.

Some jobs carry a plain-SQL statement of what they return, written for
DuckDB over the input tables registered as views under their own names. The
test suite runs both and compares; the SQL is not used by the jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(package: str, name: str) -> str:
    """Text of ``<name>.sql`` inside ``package`` (e.g. ``cardwatch.plans``)."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
