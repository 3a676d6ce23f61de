"""Jobs over the window-count topic (``window_count_wire``).

Counts of one window rise with every record, but intermediate updates may
have been merged away, so only each window's latest count is dependable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.operators.lateness import strict_window_counts
from cardflow.operators.windows import velocity_alerts
from cardflow.schema import MAX_COUNT, WINDOW_SIZE
from cardflow.sources import window_counts, wire
from cardflow.sources.tables import read_envelopes, read_raw_envelopes


def decode_window_count_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed window-count records as typed rows; malformed ones are left out."""
    return window_counts.decode_window_count_records(read_envelopes(spark, data_dir, "window_count_wire"))


def malformed_window_count_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window-count envelopes that cannot be decoded, set aside unchanged."""
    return window_counts.malformed_window_counts(read_envelopes(spark, data_dir, "window_count_wire"))


def latest_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each window's latest count.

    Verbatim copies of an envelope carry the same count, so they are not
    collapsed first; the ``max_by`` aggregate gives the same answer with one
    shuffle fewer.
    """
    records = window_counts.decode_window_count_records(read_raw_envelopes(spark, data_dir, "window_count_wire"))
    return window_counts.latest_window_counts(records)


def window_count_alerts_from_log(spark: SparkSession, data_dir: str, max_count: int = MAX_COUNT) -> DataFrame:
    """Velocity alerts recovered from the topic: windows whose latest count exceeds ``max_count``."""
    return velocity_alerts(latest_window_counts(spark, data_dir), max_count)


def user_window_count_reconciliation(spark: SparkSession, data_dir: str, size: str = WINDOW_SIZE) -> DataFrame:
    """Compare, per user and window, the counts topic with a recount of the
    transactions it was written from (``counted_txn_wire``).

    The recount follows the live job: late and invalid records are left out.
    Every window of either side gives one row; ``status`` tells whether the
    counts agree or which side lacks the window.
    """
    counted = wire.valid_transactions(wire.decode_envelopes(read_envelopes(spark, data_dir, "counted_txn_wire")))
    recount = strict_window_counts(counted.select("partition", "offset", "userId", "event_time"), size, order="offset")
    keys = ["userId", "window_start"]
    sides = recount.withColumnRenamed("txn_count", "recounted").join(
        latest_window_counts(spark, data_dir).select(*keys, F.col("window_end").alias("_end"), F.col("txn_count").alias("in_topic")), keys, "full"
    )
    status = (
        F.when(F.col("recounted").isNull(), "missing_in_recount")
        .when(F.col("in_topic").isNull(), "missing_in_topic")
        .when(F.col("recounted") == F.col("in_topic"), "match")
        .otherwise("differs")
    )
    return sides.select(*keys, F.coalesce("window_end", "_end").alias("window_end"), "recounted", "in_topic", status.alias("status"))
