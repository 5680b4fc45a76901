"""Fraud types: stable codes and the report labels they are written with.

The labels are the exact Russian texts the bank's fraud report uses; they
must stay byte for byte as they are. The city-change label starts with a
Latin ``c`` (U+0063), not the Cyrillic letter, and is kept that way so
reports stay comparable with earlier ones.
"""

from __future__ import annotations

BAD_PASSPORT = "bad_passport"
EXPIRED_ACCOUNT = "expired_account"
CITY_CHANGE = "city_change"
AMOUNT_GUESSING = "amount_guessing"

# Report labels, in rule order: expired or blocked passport; contract not in
# force; operations in different cities within one hour; attempt to guess
# the amount.
LABELS: dict[str, str] = {
    BAD_PASSPORT: "просроченный или заблокированный паспорт",
    EXPIRED_ACCOUNT: "недействующий договор",
    CITY_CHANGE: "cовершение операций в разных городах в течение одного часа",
    AMOUNT_GUESSING: "попытка подбора суммы",
}

# Rule parameters of the daily job.
CITY_CHANGE_WITHIN_SECONDS = 3600
AMOUNT_GUESSING_WITHIN_SECONDS = 1200
AMOUNT_GUESSING_REJECTS = 3
RESULT_SUCCESS = "SUCCESS"
RESULT_REJECT = "REJECT"
