"""Carry saved all-time results forward over the records that arrived since.

The saved table is small next to the new records: the new records are
aggregated first (partial aggregation, one shuffle) and the result is merged
with the saved rows by a full outer join on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resume_type_totals(saved: DataFrame, new_records: DataFrame) -> DataFrame:
    """Saved total (0.0 when absent) plus the new amounts per type exactly as spelled;
    ``updated_at`` is the later of the saved time and the newest record."""
    fresh = (
        new_records.filter(F.col("type").isNotNull())
        .groupBy("type")
        .agg(F.sum("amount").alias("new_total"), F.max("event_time").alias("new_at"))
    )
    merged = saved.select("type", "total_amount", "updated_at").join(fresh, "type", "full_outer")
    return merged.select(
        "type",
        (F.coalesce(F.col("total_amount"), F.lit(0.0)) + F.coalesce(F.col("new_total"), F.lit(0.0))).alias("total_amount"),
        F.greatest(F.col("updated_at"), F.col("new_at")).alias("updated_at"),
    )


def resume_user_counts(saved: DataFrame, new_records: DataFrame) -> DataFrame:
    """Saved count (0 when absent) plus the new records per user; users without
    new records keep their saved row."""
    fresh = (
        new_records.filter(F.col("userId").isNotNull())
        .groupBy("userId")
        .agg(F.count(F.lit(1)).alias("new_count"), F.max("event_time").alias("new_at"))
    )
    merged = saved.select("userId", "txn_count", "updated_at").join(fresh, "userId", "full_outer")
    return merged.select(
        "userId",
        (F.coalesce(F.col("txn_count"), F.lit(0)) + F.coalesce(F.col("new_count"), F.lit(0))).cast("long").alias("txn_count"),
        F.greatest(F.col("updated_at"), F.col("new_at")).alias("updated_at"),
    )
