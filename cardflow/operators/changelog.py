"""Changelogs of the all-time aggregates: after each record, its key's new value.

The last row of each key equals the all-time aggregate. Rows follow arrival
order (``seq``); a hot key is split into bounded buckets of that order by
:func:`~cardflow.operators.running.running_aggregate`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.operators.running import ROWS_PER_BUCKET, Buckets, affine_fold, running_aggregate


def running_type_totals(
    df: DataFrame, *, order: str = "seq", rows_per_bucket: int = ROWS_PER_BUCKET, buckets: Buckets | None = None
) -> DataFrame:
    """The type's running sum of amount after each record; null types give no row."""
    rows = df.filter(F.col("type").isNotNull())
    return running_aggregate(
        rows, ["type"], order, F.col("amount"), "running_total", rows_per_bucket=rows_per_bucket, buckets=buckets
    )


def running_counts(
    df: DataFrame,
    key: str,
    *,
    order: str = "seq",
    rows_per_bucket: int = ROWS_PER_BUCKET,
    buckets: Buckets | None = None,
) -> DataFrame:
    """The key's running record count after each record; null keys give no row."""
    rows = df.filter(F.col(key).isNotNull())
    return running_aggregate(rows, [key], order, None, "running_count", rows_per_bucket=rows_per_bucket, buckets=buckets)


def fold_by_key(
    df: DataFrame,
    key: str = "userId",
    *,
    order: str = "seq",
    init: float = 0.0,
    decay: float = 0.5,
    value: str = "amount",
    rows_per_bucket: int = ROWS_PER_BUCKET,
    buckets: Buckets | None = None,
) -> DataFrame:
    """Per key, fold ``acc = acc * decay + value`` over records in arrival order
    from ``init`` -- by default a decaying spend score. Null keys are skipped;
    NaN values propagate. One row per key with ``folded``."""
    rows = df.filter(F.col(key).isNotNull())
    return affine_fold(
        rows, [key], order, F.lit(decay), F.col(value), init, "folded", rows_per_bucket=rows_per_bucket, buckets=buckets
    )
