"""Decode transaction envelopes into typed rows.

``decode_envelopes`` keeps every record and adds ``reason`` (null when the
payload is valid). ``valid_transactions`` and ``invalid_payloads`` split that
result so every record lands in exactly one of the two; ``fail_on_invalid``
makes any invalid record fail the job, as a strict consumer stops on the
first bad payload. All three work on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.functions.binary import key_text
from cardflow.functions.payload import decode_frame

DECODED_COLUMNS = [
    "partition",
    "offset",
    "key",
    "transactionId",
    "userId",
    "amount",
    "location",
    "type",
    "items",
    "event_time",
]


def decode_envelopes(envelopes: DataFrame) -> DataFrame:
    """Every envelope with its decoded fields, raw bytes and rejection reason."""
    raw = envelopes.select(
        "partition",
        "offset",
        key_text(F.col("key")).alias("key"),
        F.col("value").cast("string").alias("_text"),
        (F.col("value").isNull() | (F.length("value") == 0)).alias("_missing"),
        F.col("timestamp").alias("event_time"),
        F.col("key").alias("raw_key"),
        F.col("value").alias("raw_value"),
    )
    decoded = decode_frame(raw, "_text", "_missing")
    return decoded.select(
        "partition",
        "offset",
        "key",
        "tx.transactionId",
        "tx.userId",
        "tx.amount",
        "tx.location",
        "tx.type",
        "tx.items",
        "event_time",
        "raw_key",
        "raw_value",
        F.col("tx.reason").alias("reason"),
    )


def valid_transactions(decoded: DataFrame) -> DataFrame:
    """Valid records as typed rows (``DECODED_COLUMNS``)."""
    return decoded.filter(F.col("reason").isNull()).select(*DECODED_COLUMNS)


def invalid_payloads(decoded: DataFrame) -> DataFrame:
    """Invalid records with their raw key and value bytes and the reason."""
    return decoded.filter(F.col("reason").isNotNull()).select(
        "partition",
        "offset",
        F.col("raw_key").alias("key"),
        F.col("raw_value").alias("value"),
        "reason",
    )


def _fail(reason: Column, partition: Column, offset: Column) -> Column:
    return F.raise_error(
        F.concat(
            F.lit("invalid transaction payload ("),
            reason,
            F.lit(") at partition "),
            partition.cast("string"),
            F.lit(" offset "),
            offset.cast("string"),
        )
    )


def fail_on_invalid(decoded: DataFrame) -> DataFrame:
    """Typed rows; evaluating any invalid record raises and fails the job."""
    guarded = decoded.withColumn(
        "reason",
        F.when(
            F.col("reason").isNotNull(),
            _fail(F.col("reason"), F.col("partition"), F.col("offset")),
        ),
    )
    return guarded.filter(F.col("reason").isNull()).select(*DECODED_COLUMNS)


def rejection_summary(decoded: DataFrame) -> DataFrame:
    """Number of rejected records per reason, for monitoring the decode step."""
    return (
        decoded.filter(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("n_records"))
    )
