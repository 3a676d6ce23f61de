"""Folds with a caller's step, rule settings on small slices of time, and alert messages."""

from __future__ import annotations

import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardflow.operators import alerts, backtest, folds
from cardflow.plans import history


def rows_of(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_plain_step_equals_the_spread_fold(spark, sf001):
    plain = rows_of(history.spend_surge_scores(spark, sf001, step=folds.surge_step))
    spread = rows_of(history.spend_surge_scores(spark, sf001, rows_per_bucket=300))
    assert plain.keys() == spread.keys()
    assert all(spread[user] == pytest.approx(state) for user, state in plain.items())


def test_a_callers_key_state_and_step(spark):
    """The last two places of each user in order, by whole records."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        df = spark.createDataFrame([(i, f"t{i % 3}" if i % 7 else None, f"p{i}", i * 1.0) for i in range(50)], "seq long, type string, location string, amount double")
        step = lambda state, record: (state[1], record.location)
        found = rows_of(folds.fold_records(df.repartition(4), "type", "before string, last string", (None, None), step))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for k in range(3):
        own = [f"p{i}" for i in range(50) if i % 7 and i % 3 == k]
        assert found[f"t{k}"] == (own[-2], own[-1], len(own))


def test_folds_start_from_the_given_state(spark):
    df = spark.createDataFrame([(1, "u", 4_000.0), (2, "u", float("nan")), (3, "u", 11_000.0)], "seq long, userId string, amount double")
    assert rows_of(folds.surge_scores(df, init=(9_000.0, 9_500.0))) == {"u": (4_000.0, 9_500.0, 3)}


def test_spans_over_slices_of_time(spark):
    rng = random.Random(2)
    times = sorted((f"u{rng.randint(0, 2)}", rng.randint(-300, 300)) for _ in range(300))
    df = spark.createDataFrame(times, "userId string, s long").select("userId", F.timestamp_seconds("s").alias("event_time"))
    found = Counter(map(tuple, backtest.span_counts(df, (10, 30), slice_seconds=40).collect()))
    near = lambda user, t, span: sum(u == user and t - span < s <= t for u, s in times)
    assert found == Counter((u, near(u, t, 10), near(u, t, 30)) for u, t in times)


def test_alert_messages_keep_the_newest_count(spark):
    schema = "rule string, userId string, transactionId string, amount double, window_start timestamp, window_end timestamp, txn_count long"
    start = F.timestamp_seconds(F.lit(1_000))
    rows = [("velocity", "a", None, None, None, None, n) for n in (4, 6, 5)] + [("high_value", None, "t", 3e4, None, None, None)] * 2
    made = spark.createDataFrame(rows, schema).withColumn("window_start", F.when(F.col("rule") == "velocity", start))
    found = alerts.alerts_from_messages(alerts.alert_messages(made)).collect()
    assert sorted((r["key"] or "", r["txn_count"]) for r in found if r["rule"] == "velocity") == [("a", 6)]
    assert [r["key"] for r in found if r["rule"] == "high_value"] == [None, None]
    message = json.loads(next(r["value"] for r in found if r["rule"] == "velocity"))
    assert set(message) == set(alerts.ALERT_COLUMNS) and message["window_start"] == 1_000_000 and message["amount"] is None
