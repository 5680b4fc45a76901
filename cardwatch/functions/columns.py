"""Scalar column expressions used across the jobs.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An amount as written in the feed: optional minus, digits, and optionally a
# point or a comma followed by one or two digits.
AMOUNT_PATTERN = r"^-?[0-9]+([.,][0-9]{1,2})?$"

# File names carry their batch as DDMMYYYY.
FILE_DATE_FORMAT = "ddMMyyyy"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(last: str | Column = "last_name", first: str | Column = "first_name",
              patronymic: str | Column = "patronymic") -> Column:
    """Last, first and patronymic joined by single spaces; NULL if any part is NULL."""
    return F.concat(_c(last), F.lit(" "), _c(first), F.lit(" "), _c(patronymic))


def card_key(card_num: str | Column = "card_num") -> Column:
    """Stored card number without its trailing blanks (fixed-width padding)."""
    return F.rtrim(_c(card_num))


def amount_is_valid(amt: str | Column = "amt") -> Column:
    """True when a written amount parses into DECIMAL(10,2); NULL stays NULL."""
    return parse_amount(amt).isNotNull() | _c(amt).isNull()


def parse_amount(amt: str | Column = "amt") -> Column:
    """Typed amount, or NULL when the text does not parse or does not fit DECIMAL(10,2).

    Blanks around the value are ignored and a decimal comma is accepted.
    """
    s = F.trim(_c(amt))
    return F.when(s.rlike(AMOUNT_PATTERN),
                  F.regexp_replace(s, ",", ".").try_cast(T.DecimalType(10, 2)))


def expired(valid_to: str | Column, at: str | Column) -> Column:
    """A validity date counts as its midnight and is expired when strictly before ``at``.

    NULL on either side never expires (the comparison is NULL, i.e. not true).
    """
    return _c(valid_to).cast(T.TimestampNTZType()) < _c(at)


def expired_by_day(valid_to: str | Column, at: str | Column) -> Column:
    """Variant in which the validity day itself is still valid."""
    return _c(valid_to) < F.to_date(_c(at))


def seconds_between(earlier: str | Column, later: str | Column) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (works on TIMESTAMP_NTZ)."""
    return F.timestamp_diff("SECOND", _c(earlier), _c(later))


def within_seconds(earlier: str | Column, later: str | Column, seconds: int) -> Column:
    """``later - earlier`` is strictly under ``seconds`` (NULL when either is NULL)."""
    return _c(earlier) > _c(later) - F.make_dt_interval(secs=F.lit(seconds))


def parse_file_date(name: str | Column) -> Column:
    """Calendar date from a DDMMYYYY token; NULL for impossible dates."""
    return F.try_to_date(_c(name), FILE_DATE_FORMAT)


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal with exactly the given wall-clock time, whatever the session zone."""
    return F.lit(value.isoformat(sep=" ")).cast(T.TimestampNTZType())
