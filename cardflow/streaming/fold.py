"""Per-user ordered fold on a stream: a decaying spend score.

Records are folded in arrival order -- by timestamp, then partition, then
offset -- however late they arrive. Each step ``acc * decay + amount`` is an
affine map, and affine maps compose, so the stream keeps one map per user and
slice of time. A late record changes only its own slice; readers compose the
slices of a user in order. No state row holds more than one slice of a user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.operators.running import compose_steps, fold_slices

SLICE = "1 minute"


def slice_maps(transactions: DataFrame, decay: float = 0.5, size: str = SLICE) -> DataFrame:
    """The affine map (``m``, ``b``) of each user's records in a slice of time,
    as an update stream; null users are skipped."""
    step = F.struct("event_time", "partition", "offset", F.lit(float(decay)).alias("m"), F.col("amount").alias("a"))
    return (
        transactions.filter("userId is not null")
        .groupBy("userId", F.window("event_time", size).alias("w"))
        .agg(compose_steps(F.collect_list(step)).alias("f"))
        .select("userId", F.col("w.start").alias("slice"), "f.m", "f.b")
    )


def folded_scores(slices: DataFrame, init: float = 0.0) -> DataFrame:
    """Each user's score over all slices: ``userId`` and ``folded``."""
    return fold_slices(slices.select("userId", F.col("slice").alias("o"), "m", "b"), ["userId"], init, "folded")
