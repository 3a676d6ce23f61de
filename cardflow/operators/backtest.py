"""Both fraud rules at several settings, to choose thresholds and windows.

``velocity`` counts a user's records in fixed windows, which miss a burst that
two windows share. ``velocity_any_span`` looks back from every record instead
and shows how much is missed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

AMOUNTS = (10_000.0, 25_000.0, 50_000.0)
COUNTS = (3, 5, 10)
SPANS = (10, 30, 60)  # seconds
SLICE_SECONDS = 3_600


def _report(rows: DataFrame, settings: list[tuple[str, float, int | None, Column]]) -> DataFrame:
    """Alerts and alerted users of each setting. Rows are added up by user
    first, so every setting comes from one pass."""
    by_user = rows.groupBy("userId").agg(*(F.count_if(alert).alias(f"n{i}") for i, (*_, alert) in enumerate(settings)))
    users = F.col("userId").isNotNull()
    totals = by_user.agg(*(F.struct(F.coalesce(F.sum(f"n{i}"), F.lit(0)).alias("n"), F.count_if((F.col(f"n{i}") > 0) & users).alias("u")).alias(f"t{i}") for i in range(len(settings))))
    lines = [
        F.struct(
            F.lit(rule).alias("rule"), F.lit(float(threshold)).alias("threshold"), F.lit(seconds).cast("int").alias("window_seconds"),
            F.col(f"t{i}.n").alias("n_alerts"), F.col(f"t{i}.u").alias("n_users"),
        )
        for i, (rule, threshold, seconds, _) in enumerate(settings)
    ]
    return totals.select(F.inline(F.array(*lines)))


def span_counts(df: DataFrame, spans: Sequence[int] = SPANS, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """For each record with a user, the user's records in the last ``s`` seconds
    up to its own time, as ``span_<s>``; equal times count for each other.

    A user's history is cut into slices of time. Records near the end of a slice
    are also given to the next one, to be counted there but not to count.
    """
    width, reach = max(slice_seconds, *spans) * 1_000_000, max(spans) * 1_000_000
    timed = df.filter("userId is not null").select("userId", F.unix_micros("event_time").alias("at"))
    timed = timed.withColumn("slice", F.expr(f"at div {width} - if(at < 0 and at % {width} <> 0, 1, 0)"))
    border = (F.col("slice") + 1) * width - F.col("at") < reach
    places = F.when(border, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    dealt = timed.withColumn("ahead", F.explode(places)).withColumn("slice", F.col("slice") + F.col("ahead"))
    user = Window.partitionBy("userId", "slice").orderBy("at")
    counts = [F.count("*").over(user.rangeBetween(1 - s * 1_000_000, 0)).alias(f"span_{s}") for s in spans]
    return dealt.select("userId", "ahead", *counts).where("ahead = 0").drop("ahead")


def rule_backtest(df: DataFrame, amounts: Sequence[float] = AMOUNTS, counts: Sequence[int] = COUNTS, spans: Sequence[int] = SPANS) -> DataFrame:
    """``rule``, ``threshold``, ``window_seconds``, ``n_alerts`` and ``n_users``
    of every setting, also of those that never alert. NaN amounts never do."""
    high = _report(df, [("high_value", t, None, ~F.isnan("amount") & (F.col("amount") > t)) for t in amounts])
    seconds = df.filter("userId is not null").select("userId", "event_time", F.explode(F.array(*map(F.lit, spans))).alias("span"))
    start = F.floor(F.unix_micros("event_time") / (F.col("span") * 1_000_000))
    windows = seconds.groupBy("userId", "span", start.alias("start")).agg(F.count("*").alias("n"))
    fixed = _report(windows, [("velocity", c, s, (F.col("span") == s) & (F.col("n") > c)) for c in counts for s in spans])
    any_span = _report(span_counts(df, spans), [("velocity_any_span", c, s, F.col(f"span_{s}") > c) for c in counts for s in spans])
    return reduce(DataFrame.unionByName, [high, fixed, any_span])
