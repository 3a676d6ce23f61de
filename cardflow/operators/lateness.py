"""The zero-grace lateness rule of the velocity job.

Within a clock domain (a topic partition), records are seen in arrival
order. Stream time is the greatest event time among earlier records; a
record is late, and dropped, when its window ends at or before that stream
time. An out-of-order record still counts while its window is open.

The batch form computes stream time as a running maximum in arrival order
with :func:`~cardflow.operators.running.max_before`, which splits each
partition's history into bounded buckets, so a partition with most of the
traffic does not serialise onto one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.operators.running import ROWS_PER_BUCKET, Buckets, max_before
from cardflow.operators.windows import user_window_counts, velocity_alerts, with_window
from cardflow.schema import MAX_COUNT, WINDOW_SIZE


def flag_late(
    df: DataFrame,
    size: str = WINDOW_SIZE,
    *,
    domain: str = "partition",
    order: str = "seq",
    time_col: str = "event_time",
    rows_per_bucket: int = ROWS_PER_BUCKET,
    buckets: Buckets | None = None,
) -> DataFrame:
    """Records with a user, plus ``window_start``, ``window_end``,
    ``stream_time`` and ``is_late``."""
    rows = with_window(df.filter(F.col("userId").isNotNull()), time_col, size)
    timed = max_before(rows, [domain], order, time_col, "stream_time", rows_per_bucket=rows_per_bucket, buckets=buckets)
    return timed.withColumn("is_late", F.coalesce(F.col("window_end") <= F.col("stream_time"), F.lit(False)))


def drop_late_transactions(df: DataFrame, size: str = WINDOW_SIZE, **kwargs) -> DataFrame:
    """Records kept by the zero-grace rule."""
    return flag_late(df, size, **kwargs).filter(~F.col("is_late")).drop("is_late")


def late_transactions(df: DataFrame, size: str = WINDOW_SIZE, **kwargs) -> DataFrame:
    """Records dropped by the zero-grace rule, with the stream time that closed their window."""
    return flag_late(df, size, **kwargs).filter(F.col("is_late")).drop("is_late")


def strict_window_counts(df: DataFrame, size: str = WINDOW_SIZE, **kwargs) -> DataFrame:
    """Per-user window counts of the records the zero-grace rule keeps."""
    time_col = kwargs.get("time_col", "event_time")
    return user_window_counts(drop_late_transactions(df, size, **kwargs), size, time_col)


def strict_velocity_alerts(df: DataFrame, size: str = WINDOW_SIZE, max_count: int = MAX_COUNT, **kwargs) -> DataFrame:
    """Velocity alerts over on-time records only, as the live job raises them."""
    return velocity_alerts(strict_window_counts(df, size, **kwargs), max_count)
