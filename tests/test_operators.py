"""Golden tests of the stateless operators and all-time aggregates on the
five-transaction sample and on threshold, case and null rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardflow.operators import aggregates, filters
from samples import ledger, sample_ledger


def ids(df, col="transactionId"):
    return sorted(r[col] for r in df.collect())


def test_high_value_is_strictly_above_threshold(spark):
    assert ids(filters.high_value_filter(sample_ledger(spark))) == ["316299djd"]


def test_exclude_low_value_keeps_threshold(spark):
    assert ids(filters.exclude_low_value(sample_ledger(spark))) == ["239864dbd", "316299djd", "37826jdaj"]


def test_threshold_edges_and_nan(spark):
    rows = ledger(spark, [dict(transactionId=str(a), amount=a) for a in (25000.0, 25000.01, float("nan"), 9999.99, 10000.0)])
    high = [r.amount for r in filters.high_value_filter(rows).collect()]
    assert high == [25000.01]
    kept = sorted(str(r.amount) for r in filters.exclude_low_value(rows).collect())
    assert kept == sorted(["25000.0", "25000.01", "nan", "10000.0"])


def test_aggregates_on_sample(spark):
    df = sample_ledger(spark)
    totals = {r.type: r.total_amount for r in aggregates.total_by_type(df).collect()}
    assert totals == {"debit": 5200.0, "credit": 140000.0}
    assert {r.location: r.txn_count for r in aggregates.count_by_location(df).collect()} == {
        "India": 2, "USA": 1, "UK": 1, "China": 1}
    assert {r.userId: r.txn_count for r in aggregates.count_by_user(df).collect()} == {
        "U1": 2, "U2": 1, "U3": 1, "U4": 1}


def test_published_twice_doubles_totals(spark):
    df = sample_ledger(spark, repeat=2)
    totals = {r.type: r.total_amount for r in aggregates.total_by_type(df).collect()}
    assert totals == {"debit": 10400.0, "credit": 280000.0}


def test_type_groups_are_case_sensitive_and_skip_null(spark):
    rows = ledger(spark, [dict(type=t, amount=1.0) for t in ("debit", "DEBIT", "refund", None, "")])
    totals = {r.type: r.total_amount for r in aggregates.total_by_type(rows).collect()}
    assert totals == {"debit": 1.0, "DEBIT": 1.0, "refund": 1.0, "": 1.0}


def test_nan_amount_makes_total_nan(spark):
    rows = ledger(spark, [dict(type="t", amount=1.0), dict(type="t", amount=float("nan"))])
    total = aggregates.total_by_type(rows).first().total_amount
    assert total != total


def test_null_user_skipped_by_counts(spark):
    rows = ledger(spark, [dict(userId=None), dict(userId="u")])
    assert aggregates.count_by_user(rows).collect()[0].asDict() == {"userId": "u", "txn_count": 1}
    assert rows.select(F.count("*")).first()[0] == 2
