"""Folds of a key's records in arrival order.

:func:`fold_records` takes any step that makes the new state from the old one
and the next record. Such a step says nothing about how to join two halves of a
history, so a key's records pass one task, sorted and a batch at a time; only
the state is held.

:func:`surge_scores` is a fold whose steps join: every slice of a key's history
is folded on its own, and slices are put together afterwards, so a key with much
of the traffic is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.operators.running import ROWS_PER_BUCKET, Buckets, plan_buckets
from cardflow.schema import LOW_VALUE_THRESHOLD


def fold_records(df: DataFrame, key: str, state: str, init: tuple, step: Callable[[tuple, tuple], tuple], order: str = "seq") -> DataFrame:
    """``key``, the fields of ``state`` after the key's last record, and ``n_records``.

    ``state`` is a DDL list of fields and ``init`` their values before the first
    record. ``step(state, record)`` returns the next state; ``record`` has the
    columns of ``df`` as attributes. Null keys are skipped.
    """
    names = [field.name for field in _fields(df, state)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, now, n = None, init, 0
        for batch in batches:
            done = []
            for own, record in zip(batch[key].tolist(), batch.itertuples(index=False)):
                if own != current:
                    if n:
                        done.append((current, *now, n))
                    current, now, n = own, init, 0
                now, n = step(now, record), n + 1
            yield pd.DataFrame(done, columns=[key, *names, "n_records"])
        if n:
            yield pd.DataFrame([(current, *now, n)], columns=[key, *names, "n_records"])

    rows = df.filter(F.col(key).isNotNull()).repartition(key).sortWithinPartitions(key, order)
    return rows.mapInPandas(run, f"`{key}` {df.schema[key].dataType.simpleString()}, {state}, n_records long")


def _fields(df: DataFrame, state: str) -> list:
    return df.sparkSession.createDataFrame([], state).schema.fields


def surge_step(state: tuple[float, float], record: tuple, allowance: float = LOW_VALUE_THRESHOLD) -> tuple[float, float]:
    """The step of :func:`surge_scores` for one record, as a plain function."""
    excess, peak = state
    if record.amount != record.amount:
        return state
    excess = max(0.0, excess + record.amount - allowance)
    return excess, max(peak, excess)


def surge_scores(
    df: DataFrame, key: str = "userId", *, allowance: float = LOW_VALUE_THRESHOLD, init: tuple[float, float] = (0.0, 0.0), order: str = "seq",
    rows_per_bucket: int = ROWS_PER_BUCKET, buckets: Buckets | None = None,
) -> DataFrame:
    """``key``, ``excess``, ``peak`` and ``n_records``.

    Each record adds its amount less ``allowance`` to the excess, which never
    falls below 0; the peak is the greatest excess so far. NaN amounts change
    nothing. A slice of records turns an excess ``e`` into the greater of
    ``e + total`` and what it gives from 0, and the peak likewise.
    """
    buckets = buckets or plan_buckets(df, order, rows_per_bucket)
    rows = df.filter(F.col(key).isNotNull()).withColumn("_bucket", buckets.column(order))
    moves = F.array_sort(F.collect_list(F.when(~F.isnan("amount"), F.struct(F.col(order).alias("o"), (F.col("amount") - allowance).alias("x")))))
    none = F.struct(*(F.lit(value).alias(name) for name, value in (("excess", 0.0), ("peak", 0.0), ("total", 0.0), ("highest", float("-inf")))))

    def move(acc: Column, record: Column) -> Column:
        excess, total = F.greatest(F.lit(0.0), acc["excess"] + record["x"]), acc["total"] + record["x"]
        return F.struct(excess.alias("excess"), F.greatest(acc["peak"], excess).alias("peak"), total.alias("total"), F.greatest(acc["highest"], total).alias("highest"))

    def join(acc: Column, part: Column) -> Column:
        excess = F.greatest(part["excess"], acc["excess"] + part["total"])
        return F.struct(excess.alias("excess"), F.greatest(acc["peak"], part["peak"], acc["excess"] + part["highest"]).alias("peak"))

    parts = rows.groupBy(key, "_bucket").agg(F.aggregate(moves, none, move).alias("part"), F.count("*").alias("n"))
    start = F.struct(F.lit(float(init[0])).alias("excess"), F.lit(float(init[1])).alias("peak"))
    listed = parts.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("_bucket", "part.*"))).alias("parts"), F.sum("n").alias("n_records"))
    return listed.withColumn("state", F.aggregate("parts", start, join)).select(key, "state.excess", "state.peak", "n_records")
