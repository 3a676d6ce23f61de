"""Per-user tumbling windows and the velocity rule.

Windows are epoch-aligned and half-open, ``[start, start + size)``; only
windows holding at least one record give a row. The velocity rule flags a
user's window holding more than ``max_count`` records, so a burst split
across two windows can escape it: windows are fixed, not sliding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.operators.running import ONE_BUCKET, running_aggregate
from cardflow.schema import MAX_COUNT, WINDOW_SIZE


def with_window(df: DataFrame, time_col: str = "event_time", size: str = WINDOW_SIZE) -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the tumbling window holding ``time_col``."""
    w = F.window(time_col, size)
    return df.withColumn("window_start", w["start"]).withColumn("window_end", w["end"])


def user_window_counts(df: DataFrame, size: str = WINDOW_SIZE, time_col: str = "event_time") -> DataFrame:
    """Records per (user, window); records with a null user are skipped."""
    counted = (
        df.filter(F.col("userId").isNotNull())
        .groupBy("userId", F.window(time_col, size).alias("w"))
        .agg(F.count(F.lit(1)).alias("txn_count"))
    )
    return counted.select(
        "userId",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "txn_count",
    )


def velocity_alerts(counts: DataFrame, max_count: int = MAX_COUNT) -> DataFrame:
    """Windows holding more than ``max_count`` records; exactly ``max_count`` is not flagged."""
    return counts.filter(F.col("txn_count") > F.lit(max_count))


def window_count_updates(
    df: DataFrame,
    size: str = WINDOW_SIZE,
    max_count: int = MAX_COUNT,
    *,
    order: str = "seq",
    time_col: str = "event_time",
) -> DataFrame:
    """Changelog of window counts: after each record, its window's new count
    and the alert test on that update (a window can alert at 4 and again at 5).
    A user's window is short, so it needs no buckets."""
    rows = with_window(df.filter(F.col("userId").isNotNull()), time_col, size)
    updates = running_aggregate(rows, ["userId", "window_start"], order, None, "txn_count", buckets=ONE_BUCKET)
    return updates.withColumn("is_alert", F.col("txn_count") > F.lit(max_count))
