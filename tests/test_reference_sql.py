"""Each query equals its reference SQL (run in DuckDB) on the small and the odd-rows tables."""

from __future__ import annotations

import pytest

from support import assert_matches_sql, data_dir

from cardwatch.plans import analysis, backtest, rules, views

QUERIES = {
    "client_accounts": views.client_accounts,
    "card_profile": views.card_profile,
    "enriched_transactions": views.enriched_transactions,
    "blacklisted_transactions": views.blacklisted_transactions,
    "located_transactions": views.located_transactions,
    "multi_city_cards": views.multi_city_cards,
    "multi_city_transactions": views.multi_city_transactions,
    "previous_location": views.previous_location,
    "result_history": views.result_history,
    "terminal_history": views.terminal_history,
    "terminal_relocations": views.terminal_relocations,
    "located_transactions_as_of": views.located_transactions_as_of,
    "fraud_passport": rules.fraud_passport,
    "fraud_account": rules.fraud_account,
    "fraud_city": rules.fraud_city,
    "fraud_amount_guessing": rules.fraud_amount_guessing,
    "fraud_report": rules.fraud_report,
    "fraud_city_as_of": rules.fraud_city_as_of,
    "fraud_passport_as_of": rules.fraud_passport_as_of,
    "fraud_expiry_day_valid": rules.fraud_expiry_day_valid,
    "fraud_decreasing_amounts": rules.fraud_decreasing_amounts,
    "fraud_cross_batch": rules.fraud_cross_batch,
    "night_ecom_bursts": rules.night_ecom_bursts,
    "key_violations": analysis.key_violations,
    "orphan_keys": analysis.orphan_keys,
    "transaction_quarantine": analysis.transaction_quarantine,
    "transaction_dedup": analysis.transaction_dedup,
    "late_transactions": analysis.late_transactions,
    "blacklist_current": analysis.blacklist_current,
    "shared_identity_groups": analysis.shared_identity_groups,
    "compromise_points": analysis.compromise_points,
    "batch_manifest": analysis.batch_manifest,
    "pending_batches": analysis.pending_batches,
    "rejected_attempt_runs": analysis.rejected_attempt_runs,
    "card_city_pairs": analysis.card_city_pairs,
    "card_daily_activity": analysis.card_daily_activity,
    "fraud_daily_summary": analysis.fraud_daily_summary,
    "fraud_by_holder": analysis.fraud_by_holder,
    "fraud_by_terminal": analysis.fraud_by_terminal,
    "rule_precision": analysis.rule_precision,
    "orphan_key_matches": analysis.orphan_key_matches,
    "rule_limit_backtest": backtest.rule_limit_backtest,
}


@pytest.mark.parametrize("name", ["fraud_city", "fraud_amount_guessing", "previous_location", "result_history",
                                  "rejected_attempt_runs", "card_city_pairs", "night_ecom_bursts",
                                  "rule_limit_backtest"])
def test_sequence_queries_match_with_the_busiest_card_split(spark, name):
    # The busiest card of sf0.01 has a few thousand rows: a low threshold makes it hot.
    root = data_dir("sf0.01")
    spark.conf.set("spark.cardwatch.hotKeyRows", "1500")
    try:
        assert_matches_sql(QUERIES[name](spark, root), root, "cardwatch.plans", name)
    finally:
        spark.conf.unset("spark.cardwatch.hotKeyRows")
