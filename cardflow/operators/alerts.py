"""One alert table for both fraud rules.

High-value alerts carry the transaction; velocity alerts carry the window.
Fields that do not apply to a rule are null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.operators.filters import high_value_filter
from cardflow.schema import ALERTS_TOPIC, HIGH_VALUE_THRESHOLD

ALERT_COLUMNS = ["rule", "userId", "transactionId", "amount", "window_start", "window_end", "txn_count"]


def high_value_alerts(df: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """One ``high_value`` alert per record strictly above ``threshold``."""
    return high_value_filter(df, threshold).select(
        F.lit("high_value").alias("rule"),
        "userId",
        "transactionId",
        "amount",
        F.lit(None).cast("timestamp").alias("window_start"),
        F.lit(None).cast("timestamp").alias("window_end"),
        F.lit(None).cast("long").alias("txn_count"),
    )


def window_alerts(velocity: DataFrame) -> DataFrame:
    """One ``velocity`` alert per flagged (user, window)."""
    return velocity.select(
        F.lit("velocity").alias("rule"),
        "userId",
        F.lit(None).cast("string").alias("transactionId"),
        F.lit(None).cast("double").alias("amount"),
        "window_start",
        "window_end",
        F.col("txn_count").cast("long").alias("txn_count"),
    )


def combined_fraud_alerts(transactions: DataFrame, velocity: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Union of the high-value and velocity alerts."""
    return high_value_alerts(transactions, threshold).unionByName(window_alerts(velocity))


_MESSAGE = "rule string, userId string, transactionId string, amount double, window_start long, window_end long, txn_count long"


def alert_messages(alerts: DataFrame) -> DataFrame:
    """Alerts as messages for the alert topic: ``key`` (the user), ``value`` (one
    JSON object with every field of an alert, windows in epoch milliseconds) and ``topic``."""
    fields = [F.unix_millis(c).alias(c) if c.startswith("window_") else F.col(c) for c in ALERT_COLUMNS]
    return alerts.select(
        F.encode("userId", "UTF-8").alias("key"),
        F.encode(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}), "UTF-8").alias("value"),
        F.lit(ALERTS_TOPIC).alias("topic"),
    )


def alerts_from_messages(messages: DataFrame) -> DataFrame:
    """The alert topic read back, one row per alert. A window sends a message for
    every count that alerts; the greatest one stands."""
    texts = messages.select("topic", F.decode("key", "UTF-8").alias("key"), F.decode("value", "UTF-8").alias("value"))
    read = texts.withColumn("alert", F.from_json("value", _MESSAGE)).select("topic", "key", "value", "alert.*")
    rows = read.withColumns({c: F.timestamp_millis(c) for c in ("window_start", "window_end")})
    newest = rows.where("rule = 'velocity'").groupBy("userId", "window_start").agg(F.max_by(F.struct(*rows.columns), "txn_count").alias("row"))
    return rows.where("rule <> 'velocity'").unionByName(newest.select("row.*"))
