"""Column expressions shared by the jobs (all JVM-side built-ins)."""

from cardwatch.functions.columns import (
    amount_is_valid,
    card_key,
    expired,
    full_name,
    parse_amount,
    parse_file_date,
    seconds_between,
    within_seconds,
)

__all__ = [
    "amount_is_valid",
    "card_key",
    "expired",
    "full_name",
    "parse_amount",
    "parse_file_date",
    "seconds_between",
    "within_seconds",
]
