"""Idempotent micro-batch sinks and readers of what they wrote.

Spark's file sink accepts only appended rows. Jobs that emit updates, or
several outputs per micro-batch, write inside ``foreachBatch`` to a new
folder ``<table>/batch_id=<n>/attempt=<id>``; nothing is ever deleted.
Re-running a micro-batch after a failure writes another attempt of the same
batch, and readers keep only the latest attempt of each batch, so a replay
adds no rows. Readers then take every row of an appended table, or the
latest row per key of an update table.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_ID = "batch_id"
ATTEMPT = "attempt"


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one attempt of this micro-batch's slice of a table."""
    df.write.parquet(f"{table_dir}/{BATCH_ID}={batch_id}/{ATTEMPT}={time.time_ns()}")


def fan_out(
    outputs: dict[str, Callable[[DataFrame], DataFrame]],
    tables: dict[str, str],
    kafka_options: dict[str, str] | None = None,
    kafka_outputs: tuple[str, ...] = (),
    after_batch: Callable[[], None] | None = None,
):
    """A ``foreachBatch`` function writing each named output of a micro-batch.

    ``outputs`` maps a name to a function of the micro-batch; ``tables`` maps
    the same name to its table folder. The micro-batch is persisted while its
    outputs are written, so its source is read once; an empty micro-batch
    (one that only moves the watermark) writes nothing. Outputs named in
    ``kafka_outputs`` (envelope rows with ``key``, ``value`` and ``topic``)
    are also sent to Kafka when ``kafka_options`` are given; Kafka delivery
    is at least once. ``after_batch`` is called once the outputs are written.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if batch.isEmpty():
                return
            for name, build in outputs.items():
                rows = build(batch)
                write_batch(rows, tables[name], batch_id)
                if kafka_options and name in kafka_outputs:
                    rows.select("key", "value", "topic").write.format("kafka").options(**kafka_options).save()
            if after_batch:
                after_batch()
        finally:
            batch.unpersist()

    return handle


def matching_paths(spark: SparkSession, pattern: str) -> int:
    """Number of files and folders that match a path pattern, asked of the file
    system that the path belongs to."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return len(found or [])


def read_table(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """Every row of the latest attempt of each micro-batch, with its ``batch_id``.

    Only a replayed micro-batch has several attempts, as the names of the files
    show; without one, a single scan gives the table. Otherwise the latest attempt
    per batch comes from a small aggregate (one row per batch), which is sent to
    every task: a join that shuffles would bring all rows of a micro-batch into
    one task.
    """
    full = T.StructType(
        list(schema.fields) + [T.StructField(BATCH_ID, T.LongType()), T.StructField(ATTEMPT, T.LongType())]
    )
    if not matching_paths(spark, table_dir):
        return spark.createDataFrame([], full).drop(ATTEMPT)
    rows = spark.read.schema(full).parquet(table_dir)
    attempts = {file.rpartition("/")[0] for file in rows.inputFiles()}
    batches = {attempt.rpartition("/")[0] for attempt in attempts}
    if len(attempts) == len(batches):
        return rows.select(BATCH_ID, *schema.fieldNames())
    latest = rows.groupBy(BATCH_ID).agg(F.max(ATTEMPT).alias(ATTEMPT))
    return rows.join(F.broadcast(latest), [BATCH_ID, ATTEMPT], "left_semi").drop(ATTEMPT)


def read_appended(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """Final content of an append table: all rows, without ``batch_id``."""
    return read_table(spark, table_dir, schema).drop(BATCH_ID)


def read_latest(spark: SparkSession, table_dir: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """Final content of an update table: per key, the row of the latest micro-batch."""
    rows = read_table(spark, table_dir, schema)
    values = [c for c in schema.fieldNames() if c not in keys]
    if not values:
        return rows.select(*keys).distinct()
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_ID)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def name_latest(spark: SparkSession, view: str, table_dir: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """Register the content that an update table has now as the temporary view
    ``view``. A view keeps the files it found, so running jobs call this again
    after each micro-batch."""
    latest = read_latest(spark, table_dir, schema, keys)
    latest.createOrReplaceTempView(f"`{view}`")
    return latest


def compact_changelog(
    spark: SparkSession, table_dir: str, schema: T.StructType, keys: list[str], snapshot_dir: str
) -> DataFrame:
    """Write the latest row per key of an update table to ``snapshot_dir`` (a
    new folder) and return it; run on a schedule so readers of final values
    scan one snapshot instead of every micro-batch's updates."""
    latest = read_latest(spark, table_dir, schema, keys)
    latest.write.parquet(snapshot_dir)
    return spark.read.schema(latest.schema).parquet(snapshot_dir)
