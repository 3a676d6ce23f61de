"""The zero-grace lateness rule on a stream, applied per record.

Spark's watermark is global and moves only between micro-batches, so on its
own it keeps or drops different records depending on batch timing. Here a
record is judged by the greatest event time among records with smaller offsets
of its partition, in whatever order they arrive.

Offsets are cut into blocks, and a clock table keeps each block's greatest event
time. A micro-batch looks at the blocks it adds records to and at those whose
clock it moves on, and judges their records again. A record counted as on time
may turn out late when one with a smaller offset arrives after it; it is then
written once more with ``change`` -1. Adding up ``change`` per window gives the
counts of the batch rule, whatever the order, size or number of micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.operators.windows import with_window
from cardflow.schema import WINDOW_SIZE
from cardflow.streaming import sinks

BLOCK_OFFSETS = 100_000
FLAGGED = (
    T.StructType()
    .add("partition", "integer")
    .add("offset", "long")
    .add("userId", "string")
    .add("event_time", "timestamp")
    .add("window_start", "timestamp")
    .add("window_end", "timestamp")
    .add("stream_time", "timestamp")
    .add("is_late", "boolean")
    .add("change", "long")
)
CLOCKS = T.StructType().add("partition", "integer").add("block", "long").add("latest", "timestamp")


def _moved_blocks(before: DataFrame, added: DataFrame) -> DataFrame:
    """Blocks that get records or a later clock from ``added``, with the
    greatest event time of all blocks before them as ``carried``."""
    clocks = before.select("*", F.lit(False).alias("new")).unionByName(added.select("*", F.lit(True).alias("new")))
    merged = clocks.groupBy("partition", "block").agg(
        F.max("latest").alias("latest"), F.max(F.when(~F.col("new"), F.col("latest"))).alias("earlier"), F.max("new").alias("grows")
    )
    blocks = Window.partitionBy("partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = merged.withColumns({"carried": F.max("latest").over(blocks), "known": F.max("earlier").over(blocks)})
    return carried.where(F.col("grows") | ~F.col("carried").eqNullSafe(F.col("known"))).select("partition", "block", "carried")


def judged_again(rows: DataFrame, known: DataFrame, blocks: DataFrame, size: str) -> DataFrame:
    """New verdicts on ``rows`` (just arrived) and corrections to ``known`` ones
    (``FLAGGED``) in ``blocks``."""
    earlier = known.groupBy("partition", "offset", "userId", "event_time").agg(F.max("is_late").alias("was_late"), F.max("stream_time").alias("was_time"))
    both = earlier.unionByName(rows.select("partition", "offset", "userId", "event_time"), allowMissingColumns=True)
    within = Window.partitionBy("partition", "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    timed = with_window(both.withColumn("block", F.expr(f"offset div {BLOCK_OFFSETS}")).join(blocks, ["partition", "block"]), "event_time", size)
    timed = timed.withColumn("stream_time", F.greatest("carried", F.max("event_time").over(within)))
    late = timed.withColumn("is_late", F.coalesce(F.col("window_end") <= F.col("stream_time"), F.lit(False)))
    change = F.when(F.col("was_late").isNull(), (~F.col("is_late")).cast("long")).otherwise(F.col("was_late").cast("long") - F.col("is_late").cast("long"))
    news = F.col("was_late").isNull() | (F.col("is_late") & ~F.col("stream_time").eqNullSafe(F.col("was_time"))) | (F.col("is_late") & ~F.col("was_late"))
    return late.withColumn("change", change).where(news).select(*FLAGGED.names)


def flag_batches(flags_dir: str, clocks_dir: str, size: str = WINDOW_SIZE, order: str = "offset") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes every record with a user, flagged
    by the rule, and corrections to earlier flags. ``order`` is the arrival
    column within a partition; it is written as ``offset``. Records must be
    unique by partition and ``order``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.filter("userId is not null").select("partition", F.col(order).alias("offset"), "userId", "event_time").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if rows.isEmpty():
                return
            before = F.col(sinks.BATCH_ID) < batch_id
            clocks = rows.groupBy("partition", F.expr(f"offset div {BLOCK_OFFSETS}").alias("block")).agg(F.max("event_time").alias("latest"))
            earlier = sinks.read_table(spark, clocks_dir, CLOCKS).where(before).select(*CLOCKS.names)
            blocks = _moved_blocks(earlier, clocks).persist(StorageLevel.MEMORY_AND_DISK)
            # A plain lower bound lets the scan skip files of earlier offsets.
            lowest = blocks.agg(F.min("block")).first()[0] * BLOCK_OFFSETS
            known = sinks.read_table(spark, flags_dir, FLAGGED).where(before & (F.col("offset") >= lowest))
            known = known.withColumn("block", F.expr(f"offset div {BLOCK_OFFSETS}")).join(blocks.select("partition", "block"), ["partition", "block"])
            sinks.write_batch(judged_again(rows, known, blocks, size), flags_dir, batch_id)
            sinks.write_batch(clocks, clocks_dir, batch_id)
            blocks.unpersist()
        finally:
            rows.unpersist()

    return handle


def late_rows(flags: DataFrame) -> DataFrame:
    """The last verdict on every late record. Stream time only grows, so the
    greatest one is the last."""
    last = F.max_by(F.struct("userId", "event_time", "window_start", "window_end", "stream_time"), "stream_time").alias("last")
    return flags.where("is_late").groupBy("partition", "offset").agg(last).select("partition", "offset", "last.*")
