"""All-time aggregates per type, location and user.

Grouping skips null keys, as re-keying by a null field drops the record.
Each aggregate is a partial aggregation before its shuffle, so a hot key is
pre-summed on every map task and costs one row per task in the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def total_by_type(df: DataFrame) -> DataFrame:
    """Sum of amount per type exactly as spelled; NaN makes its group NaN."""
    return (
        df.filter(F.col("type").isNotNull())
        .groupBy("type")
        .agg(F.sum("amount").alias("total_amount"))
    )


def count_by(df: DataFrame, key: str) -> DataFrame:
    """Records per non-null ``key`` as ``txn_count``."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("txn_count"))


def count_by_location(df: DataFrame) -> DataFrame:
    """Records per location exactly as stored (empty text is a location)."""
    return count_by(df, "location")


def count_by_user(df: DataFrame) -> DataFrame:
    """Records per user."""
    return count_by(df, "userId")
