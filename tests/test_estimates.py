"""Sketch estimates, quantiles and the audit sample against exact answers."""

from __future__ import annotations

from collections import Counter

from support import data_dir
from cardwatch.operators.quality import transaction_dedup
from cardwatch.operators.terminals import located_transactions
from cardwatch.plans import analysis


def test_audit_sample_is_exact_size_subset_and_reproducible(spark):
    root = data_dir("sf0.01")
    report = [tuple(r) for r in analysis.rules.fraud_report(spark, root).collect()]
    per_type = Counter(r[4] for r in report)
    s1 = [tuple(r) for r in analysis.fraud_audit_sample(spark, root, n=50, seed=3).collect()]
    s2 = [tuple(r) for r in analysis.fraud_audit_sample(spark, root, n=50, seed=3).collect()]
    s3 = [tuple(r) for r in analysis.fraud_audit_sample(spark, root, n=50, seed=4).collect()]
    got = Counter(r[4] for r in s1)
    assert got == Counter({t: min(50, c) for t, c in per_type.items()})
    assert not (Counter(s1) - Counter(report))
    assert Counter(s1) == Counter(s2)
    assert Counter(s1) != Counter(s3)
