"""Saved results carried forward one day at a time.

Every day has its own version of the stores, written to a new folder. A line in
the table ``commits`` names that folder once it is complete, so a run that broke
off leaves nothing that the next one would read, and a committed day is not run
again. One writer at a time may roll a folder of stores forward.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.streaming.sinks import matching_paths

TYPE_TOTAL, USER_COUNT = "type_total", "user_count"
COMMITS = "day date, folder string"
VERSION = "store string, subject string, value double, updated_at timestamp, day date, opening double, change double"


def opening_stores(type_totals: DataFrame, user_counts: DataFrame) -> DataFrame:
    """Both saved tables as rows of ``store``, ``subject``, ``value`` and ``updated_at``."""
    totals = type_totals.select(F.lit(TYPE_TOTAL).alias("store"), F.col("type").alias("subject"), F.col("total_amount").alias("value"), "updated_at")
    counts = user_counts.select(F.lit(USER_COUNT), "userId", F.col("txn_count").cast("double"), "updated_at")
    return totals.union(counts)


def daily_changes(records: DataFrame) -> DataFrame:
    """What each UTC day's records add to each subject of both stores."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / 86400).cast("int"))
    added = F.array(
        F.struct(F.lit(TYPE_TOTAL).alias("store"), F.col("type").alias("subject"), F.col("amount").alias("added")),
        F.struct(F.lit(USER_COUNT).alias("store"), F.col("userId").alias("subject"), F.lit(1.0).alias("added")),
    )
    rows = records.select(day.alias("day"), "event_time", F.inline(added)).where(F.col("subject").isNotNull())
    return rows.groupBy("day", "store", "subject").agg(F.sum("added").alias("change"), F.max("event_time").alias("changed_at"))


def commits(spark: SparkSession, stores_dir: str) -> dict[dt.date, str]:
    """Folder of each finished day, one entry for each day of the calendar."""
    if not matching_paths(spark, f"{stores_dir}/commits"):
        return {}
    return {row.day: row.folder for row in spark.read.schema(COMMITS).parquet(f"{stores_dir}/commits").collect()}


def latest_stores(spark: SparkSession, stores_dir: str) -> DataFrame | None:
    """Both stores as the last finished day left them; None before the first."""
    done = commits(spark, stores_dir)
    return spark.read.schema(VERSION).parquet(done[max(done)]) if done else None


def roll_day(spark: SparkSession, stores_dir: str, start: DataFrame, day: dt.date, changes: DataFrame) -> None:
    """Save both stores as they stand after ``day``, from the last saved ones or,
    on the first day, from ``start``. A finished day stays as it is; one older than
    the last finished day is refused, as later versions would lack it."""
    done = commits(spark, stores_dir)
    if day in done:
        return
    if done and day < max(done):
        raise ValueError(f"{day} is older than the stores, which reach {max(done)}")
    saved = spark.read.schema(VERSION).parquet(done[max(done)]) if done else start
    saved = saved.select("store", "subject", F.col("value").alias("before"), "updated_at")
    opening = F.coalesce("before", F.lit(0.0))
    rolled = saved.join(changes.select("store", "subject", "change", "changed_at"), ["store", "subject"], "full_outer").select(
        "store",
        "subject",
        (opening + F.coalesce("change", F.lit(0.0))).alias("value"),
        F.greatest("updated_at", "changed_at").alias("updated_at"),
        F.lit(day).alias("day"),
        opening.alias("opening"),
        "change",
    )
    folder = f"{stores_dir}/versions/{day}-{uuid.uuid4().hex}"
    rolled.write.parquet(folder)
    spark.range(1).select(F.lit(day).alias("day"), F.lit(folder).alias("folder")).coalesce(1).write.mode("append").parquet(f"{stores_dir}/commits")


def movements(spark: SparkSession, stores_dir: str) -> DataFrame:
    """Opening value, change and closing value of each subject on each finished
    day on which it had records."""
    folders = list(commits(spark, stores_dir).values())
    versions = spark.read.schema(VERSION).parquet(*folders) if folders else spark.createDataFrame([], VERSION)
    return versions.where(F.col("change").isNotNull()).select("store", "subject", "day", "opening", "change", F.col("value").alias("closing"))
