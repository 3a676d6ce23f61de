"""Order-dependent aggregates that stay parallel when one key is hot.

A running total per transaction type, a running count per user or the stream
time of a partition all follow arrival order (``seq``). A window partitioned
by the key alone would put a hot key, which may hold a third of all rows, on
one task. These operators split the order column into contiguous buckets of
bounded size instead:

1. aggregate each (key, bucket) -- a partial-aggregated shuffle;
2. combine earlier buckets per key on that small table, whose size per key is
   at most the number of buckets;
3. finish with a window over (key, bucket), so no task sees more than one
   bucket's rows, and add the carried-in value from step 2.

When the input fits one bucket, steps 1 and 2 are skipped.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 500_000
_BUCKET = "_order_bucket"


@dataclass(frozen=True)
class Buckets:
    """Contiguous ranges of the order column: ``bucket = floor((order - low) / width)``."""

    low: int
    width: int
    count: int

    def column(self, order: str) -> Column:
        if self.count <= 1:
            return F.lit(0).cast("long")
        return F.floor((F.col(order) - F.lit(self.low)) / F.lit(self.width)).cast("long")


#: Everything in one bucket, for keys that hold few rows each.
ONE_BUCKET = Buckets(0, 1, 1)


def plan_buckets(df: DataFrame, order: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> Buckets:
    """Size buckets from the order column's range and the row count.

    Runs one small aggregate job over the order column only; the driver
    receives three numbers.
    """
    stats = df.agg(
        F.min(order).alias("low"), F.max(order).alias("high"), F.count(F.lit(1)).alias("n")
    ).first()
    if stats is None or stats["n"] == 0 or stats["low"] is None:
        return ONE_BUCKET
    n_buckets = max(1, math.ceil(stats["n"] / rows_per_bucket))
    span = int(stats["high"]) - int(stats["low"]) + 1
    width = max(1, math.ceil(span / n_buckets))
    return Buckets(int(stats["low"]), width, math.ceil(span / width))


def _with_bucket(df: DataFrame, order: str, buckets: Buckets) -> DataFrame:
    return df.withColumn(_BUCKET, buckets.column(order))


def running_aggregate(
    df: DataFrame,
    keys: list[str],
    order: str,
    value: Column | None,
    out: str,
    *,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    buckets: Buckets | None = None,
) -> DataFrame:
    """Add ``out``: the key's running sum of ``value`` (or row count when
    ``value`` is None) over rows with ``order`` up to and including this row.

    Keys must be non-null and ``order`` unique within a key.
    """
    if buckets is None:
        buckets = plan_buckets(df, order, rows_per_bucket)
    measure = F.lit(1).cast("long") if value is None else value
    rows = _with_bucket(df, order, buckets).withColumn("_measure", measure)
    within = Window.partitionBy(*keys, _BUCKET).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = F.sum("_measure").over(within)
    if buckets.count <= 1:
        return rows.withColumn(out, local).drop("_measure", _BUCKET)
    parts = rows.groupBy(*keys, _BUCKET).agg(F.sum("_measure").alias("_part"))
    before = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(*keys, _BUCKET, F.sum("_part").over(before).alias("_carried"))
    joined = rows.join(carried, [*keys, _BUCKET], "inner")
    zero = F.lit(0).cast("long") if value is None else F.lit(0.0)
    return joined.withColumn(out, F.coalesce(F.col("_carried"), zero) + local).drop(
        "_measure", "_carried", _BUCKET
    )


def max_before(
    df: DataFrame,
    keys: list[str],
    order: str,
    value: str,
    out: str,
    *,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    buckets: Buckets | None = None,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among the key's rows strictly earlier
    in ``order`` (null for the first row)."""
    if buckets is None:
        buckets = plan_buckets(df, order, rows_per_bucket)
    rows = _with_bucket(df, order, buckets)
    within = Window.partitionBy(*keys, _BUCKET).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = F.max(value).over(within)
    if buckets.count <= 1:
        return rows.withColumn(out, local).drop(_BUCKET)
    parts = rows.groupBy(*keys, _BUCKET).agg(F.max(value).alias("_part"))
    before = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(*keys, _BUCKET, F.max("_part").over(before).alias("_carried"))
    joined = rows.join(carried, [*keys, _BUCKET], "inner")
    return joined.withColumn(out, F.greatest(F.col("_carried"), local)).drop("_carried", _BUCKET)


def compose_steps(steps: Column) -> Column:
    """The affine map (``m``, ``b``) of a list of steps ``acc * m + a``, taken in
    the order of the fields before ``m``."""
    identity = F.struct(F.lit(1.0).alias("m"), F.lit(0.0).alias("b"))

    def compose(acc: Column, step: Column) -> Column:
        return F.struct((acc["m"] * step["m"]).alias("m"), (acc["b"] * step["m"] + step["a"]).alias("b"))

    return F.aggregate(F.array_sort(steps), identity, compose)


def fold_slices(slices: DataFrame, keys: list[str], init: float, out: str) -> DataFrame:
    """Apply each key's maps (``m``, ``b``) to ``init`` in the order of ``o``."""
    per_key = slices.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("o", "m", "b"))).alias("_maps"))
    folded = F.aggregate("_maps", F.lit(float(init)), lambda acc, part: acc * part["m"] + part["b"])
    return per_key.select(*keys, folded.alias(out))


def affine_fold(
    df: DataFrame,
    keys: list[str],
    order: str,
    multiplier: Column,
    addend: Column,
    init: float,
    out: str,
    *,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    buckets: Buckets | None = None,
) -> DataFrame:
    """Per key, fold ``acc = acc * multiplier + addend`` over rows in ``order``,
    starting from ``init``; one row per key with the final ``acc``.

    Each row's step is an affine map, and composing affine maps is
    associative, so every (key, bucket) is folded on its own in order and the
    bucket results are composed per key afterwards. A hot key is spread over
    its buckets; no group holds more than one bucket of rows. Sums, counts,
    decayed scores and compounding balances are all such folds.
    """
    if buckets is None:
        buckets = plan_buckets(df, order, rows_per_bucket)
    rows = _with_bucket(df, order, buckets).select(
        *keys,
        _BUCKET,
        F.struct(F.col(order).alias("o"), multiplier.cast("double").alias("m"), addend.cast("double").alias("a")).alias(
            "_step"
        ),
    )
    per_bucket = rows.groupBy(*keys, _BUCKET).agg(
        compose_steps(F.collect_list("_step")).alias("_map")
    )
    return fold_slices(per_bucket.select(*keys, F.col(_BUCKET).alias("o"), "_map.m", "_map.b"), keys, init, out)
