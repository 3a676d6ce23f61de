"""Unbroken runs of landed offsets, and the gaps between them.

A topic has few partitions, so a partition's offsets are cut into blocks that are
searched on their own. Only the first and last run of a block can touch another
block; these, two rows a block at most, are then joined up in offset order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OFFSETS_PER_BLOCK = 1_000_000


def landed_runs(envelopes: DataFrame, offsets_per_block: int = OFFSETS_PER_BLOCK) -> DataFrame:
    """One row per run of ``envelopes`` (``landing``, ``partition``, ``offset``,
    ``timestamp``; copies included) with the offsets missing before it, from
    offset 0 on, and the number of copies in it."""
    block = ["landing", "partition", "block"]
    in_block = Window.partitionBy(*block)
    blocks = envelopes.withColumn("block", F.floor(F.col("offset") / offsets_per_block)).repartition(*block)
    records = blocks.groupBy(*block, "offset").agg(F.count("*").alias("n"), F.min("timestamp").alias("time"))
    bounds = [
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.sum(F.col("n") - 1).alias("n_copies"),
        F.min_by("time", "offset").alias("first_time"),
        F.max_by("time", "offset").alias("last_time"),
    ]
    # In a run, offset and row number rise together.
    run = F.col("offset") - F.row_number().over(in_block.orderBy("offset"))
    runs = records.withColumn("run", run).groupBy(*block, "run").agg(*bounds)
    runs = runs.withColumn("before", F.lag("last_offset").over(in_block.orderBy("first_offset"))).withColumn(
        "inner", F.col("before").isNotNull() & F.lead("first_offset").over(in_block.orderBy("first_offset")).isNotNull()
    )
    missing = (F.col("first_offset") - F.col("before") - 1).alias("missing_before")
    columns = ["landing", "partition", "first_offset", "last_offset", missing, "n_copies", "first_time", "last_time"]

    in_partition = Window.partitionBy("landing", "partition").orderBy("first_offset")
    edges = runs.where(~F.col("inner")).withColumn("before", F.coalesce("before", F.lag("last_offset").over(in_partition), F.lit(-1)))
    edges = edges.withColumn("run", F.count_if(F.col("first_offset") > F.col("before") + 1).over(in_partition))
    joined = edges.groupBy("landing", "partition", "run").agg(
        F.min_by("before", "first_offset").alias("before"),
        F.min_by("first_time", "first_offset").alias("first_time"),
        F.max_by("last_time", "last_offset").alias("last_time"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.sum("n_copies").alias("n_copies"),
    )
    return runs.where("inner").select(*columns).unionByName(joined.select(*columns))
