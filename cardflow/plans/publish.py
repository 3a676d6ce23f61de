"""Export and publish decoded history to topics.

Outputs are written to a Kafka topic when ``kafka_options`` are given, else to
an envelope folder partitioned by topic; the job returns the written records
read back from the folder. A folder must not exist yet, so a replay adds no rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.binary import long_to_bytes, window_key
from cardflow.operators import maps, windows
from cardflow.schema import TRANSACTIONS_TOPIC, WINDOW_COUNTS_TOPIC, WINDOW_SIZE
from cardflow.session import run_dir
from cardflow.sinks.envelopes import WriteReport, encode_transactions as encode, to_envelopes, write_envelopes
from cardflow.sources.tables import read_ledger

log = logging.getLogger(__name__)

RECORD_COLUMNS = ["key", "transactionId", "userId", "amount", "location", "type", "items"]


def encode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON text per record in the topic's wire format."""
    return encode(read_ledger(spark, data_dir, RECORD_COLUMNS), carry=["seq"])


def _written(spark: SparkSession, target: str, kafka_options, envelopes: DataFrame) -> DataFrame:
    write_envelopes(envelopes, target, kafka_options=kafka_options)
    if kafka_options:
        return envelopes
    return spark.read.parquet(target)


def send_transactions(
    spark: SparkSession,
    data_dir: str,
    key_field: str = "transactionId",
    destination: str | None = None,
    kafka_options: dict[str, str] | None = None,
) -> WriteReport:
    """Publish every record keyed by ``key_field`` and report where they went
    and how many were sent (counted while writing)."""
    if key_field not in ("transactionId", "userId"):
        raise ValueError("key_field must be 'transactionId' or 'userId'")
    records = read_ledger(spark, data_dir, RECORD_COLUMNS)
    envelopes = to_envelopes(records, F.col(key_field), F.lit(TRANSACTIONS_TOPIC), carry=["seq"])
    target = destination or run_dir(spark, "publish_transactions")
    report = write_envelopes(envelopes, target, kafka_options=kafka_options)
    log.info("sent %d records to %s", report.records, TRANSACTIONS_TOPIC if kafka_options else target)
    return report


def publish_transactions(
    spark: SparkSession,
    data_dir: str,
    key_field: str = "transactionId",
    destination: str | None = None,
    kafka_options: dict[str, str] | None = None,
) -> DataFrame:
    """Publish every record to the transactions topic keyed by ``key_field``
    (``transactionId`` or ``userId``); returns the records as written and logs
    how many were sent (:func:`send_transactions` returns that number).

    Records are not deduplicated: a transaction delivered twice is sent twice.
    """
    report = send_transactions(spark, data_dir, key_field, destination, kafka_options)
    if kafka_options:
        records = read_ledger(spark, data_dir, RECORD_COLUMNS)
        return to_envelopes(records, F.col(key_field), F.lit(TRANSACTIONS_TOPIC), carry=["seq"])
    return spark.read.parquet(report.destination).select("seq", "key", "value", "topic")


def write_routed(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    kafka_options: dict[str, str] | None = None,
) -> DataFrame:
    """Write debit and credit records to their own topics, key and payload unchanged."""
    ledger = read_ledger(spark, data_dir, RECORD_COLUMNS)
    routed = ledger.withColumn("_topic", maps.topic_of(F.col("type"))).filter(F.col("_topic").isNotNull())
    envelopes = to_envelopes(routed, F.col("key"), F.col("_topic"), carry=["seq"])
    target = destination or run_dir(spark, "write_routed")
    return _written(spark, target, kafka_options, envelopes).select("seq", "topic", "key", "value")


def window_count_envelopes(counts: DataFrame) -> DataFrame:
    """Binary key and value of each window count."""
    return counts.select(
        window_key(F.col("userId"), F.col("window_start")).alias("key"),
        long_to_bytes(F.col("txn_count")).alias("value"),
        F.lit(WINDOW_COUNTS_TOPIC).alias("topic"),
    )


def write_window_counts(
    spark: SparkSession,
    data_dir: str,
    size: str = WINDOW_SIZE,
    destination: str | None = None,
    kafka_options: dict[str, str] | None = None,
) -> DataFrame:
    """Write every per-user window count to the counts topic in its binary layout.

    The updates of a window are merged into its final count. Tasks write side by
    side, so this alone keeps an older count from arriving after a newer one.
    """
    counts = windows.user_window_counts(read_ledger(spark, data_dir, ["userId", "event_time"]), size)
    target = destination or run_dir(spark, "write_window_counts")
    return _written(spark, target, kafka_options, window_count_envelopes(counts)).select("key", "value")
