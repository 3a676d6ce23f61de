"""Jobs over the decoded transaction history (``txn_ledger``).

Copies of one record (equal ``seq``) are collapsed on read; a transaction
delivered twice has two ``seq`` values and counts twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.operators import aggregates, alerts, audit, backtest, changelog, filters, folds, lateness, maps, windows
from cardflow.schema import HIGH_VALUE_THRESHOLD, LOW_VALUE_THRESHOLD, MAX_COUNT, WINDOW_SIZE
from cardflow.operators.running import ROWS_PER_BUCKET
from cardflow.session import run_dir
from cardflow.sources.tables import ledger_buckets, read_ledger

RECORD_COLUMNS = ["seq", "key", "transactionId", "userId", "amount", "location", "type", "items"]


def total_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time sum of amount per type exactly as spelled."""
    return aggregates.total_by_type(read_ledger(spark, data_dir, ["type", "amount"]))


def count_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time number of records per location."""
    return aggregates.count_by_location(read_ledger(spark, data_dir, ["location"]))


def count_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time number of records per user."""
    return aggregates.count_by_user(read_ledger(spark, data_dir, ["userId"]))


def running_type_totals(
    spark: SparkSession,
    data_dir: str,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Changelog of per-type totals in arrival order."""
    rows = read_ledger(spark, data_dir, ["type", "amount"])
    return changelog.running_type_totals(rows, buckets=ledger_buckets(spark, data_dir, rows_per_bucket)).select(
        "seq", "type", "running_total"
    )


def running_location_counts(
    spark: SparkSession,
    data_dir: str,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Changelog of per-location counts in arrival order."""
    rows = read_ledger(spark, data_dir, ["location"])
    return changelog.running_counts(rows, "location", buckets=ledger_buckets(spark, data_dir, rows_per_bucket)).select(
        "seq", "location", "running_count"
    )


def running_user_counts(
    spark: SparkSession,
    data_dir: str,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Changelog of per-user counts in arrival order."""
    rows = read_ledger(spark, data_dir, ["userId"])
    return changelog.running_counts(rows, "userId", buckets=ledger_buckets(spark, data_dir, rows_per_bucket)).select(
        "seq", "userId", "running_count"
    )


def fold_by_key(
    spark: SparkSession,
    data_dir: str,
    init: float = 0.0,
    decay: float = 0.5,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Per-user decaying spend score: ``acc * decay + amount`` in arrival order from ``init``."""
    rows = read_ledger(spark, data_dir, ["userId", "amount"])
    buckets = ledger_buckets(spark, data_dir, rows_per_bucket)
    return changelog.fold_by_key(rows, "userId", init=init, decay=decay, buckets=buckets)


def spend_surge_scores(
    spark: SparkSession,
    data_dir: str,
    key: str = "userId",
    state: str = "excess double, peak double",
    init: tuple = (0.0, 0.0),
    step: Callable[[tuple, tuple], tuple] | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Fold each key's records in arrival order. By default the state is a score
    that rises while spending stays high, and its peak; ``step`` (with ``state``
    and ``init``) can be any rule from the old state and the next record to the new state."""
    if step is not None:
        return folds.fold_records(read_ledger(spark, data_dir), key, state, init, step)
    rows = read_ledger(spark, data_dir, [key, "amount"])
    return folds.surge_scores(rows, key, init=init, buckets=ledger_buckets(spark, data_dir, rows_per_bucket))


def fraud_rule_backtest(
    spark: SparkSession,
    data_dir: str,
    amounts: Sequence[float] = backtest.AMOUNTS,
    counts: Sequence[int] = backtest.COUNTS,
    spans: Sequence[int] = backtest.SPANS,
) -> DataFrame:
    """Alerts and alerted users of both fraud rules at several thresholds and window lengths."""
    return backtest.rule_backtest(read_ledger(spark, data_dir, ["userId", "amount", "event_time"]), amounts, counts, spans)


def high_value_filter(
    spark: SparkSession,
    data_dir: str,
    threshold: float = HIGH_VALUE_THRESHOLD,
) -> DataFrame:
    """Records strictly above the high-value threshold."""
    return filters.high_value_filter(read_ledger(spark, data_dir, RECORD_COLUMNS), threshold).select(*RECORD_COLUMNS)


def exclude_low_value(
    spark: SparkSession,
    data_dir: str,
    threshold: float = LOW_VALUE_THRESHOLD,
) -> DataFrame:
    """Records not below the low-value threshold."""
    return filters.exclude_low_value(read_ledger(spark, data_dir, RECORD_COLUMNS), threshold).select(*RECORD_COLUMNS)


def rekey_user_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records re-keyed by user with a spend message."""
    return maps.rekey_user_spend(read_ledger(spark, data_dir, ["userId", "amount"]), carry=["seq"])


def describe_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with their key and a one-line description."""
    return maps.describe_transaction(read_ledger(spark, data_dir, ["key", "userId", "amount"]), carry=["seq"])


def explode_items_by_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per purchased item, keyed by transaction id."""
    return maps.explode_items_by_transaction(read_ledger(spark, data_dir, ["transactionId", "items"]), carry=["seq"])


def explode_item_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per purchased item, keeping the incoming key."""
    return maps.explode_item_values(read_ledger(spark, data_dir, ["key", "items"]), carry=["seq"])


def route_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records taken by the debit or credit branch."""
    routed = maps.route_by_type(read_ledger(spark, data_dir, ["transactionId", "userId", "amount", "type"]))
    return routed.select("seq", "branch", "transactionId", "userId", "amount")


def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per routing branch, including unmatched ones."""
    return maps.route_summary(read_ledger(spark, data_dir, ["type"]))


def user_window_counts(spark: SparkSession, data_dir: str, size: str = WINDOW_SIZE) -> DataFrame:
    """Records per user per tumbling window, late or not."""
    return windows.user_window_counts(read_ledger(spark, data_dir, ["userId", "event_time"]), size)


def velocity_alerts(
    spark: SparkSession,
    data_dir: str,
    size: str = WINDOW_SIZE,
    max_count: int = MAX_COUNT,
) -> DataFrame:
    """User windows holding more than ``max_count`` records."""
    return windows.velocity_alerts(
        windows.user_window_counts(read_ledger(spark, data_dir, ["userId", "event_time"]), size), max_count
    )


def window_count_updates(
    spark: SparkSession,
    data_dir: str,
    size: str = WINDOW_SIZE,
    max_count: int = MAX_COUNT,
) -> DataFrame:
    """Changelog of window counts with the alert test on every update."""
    updates = windows.window_count_updates(read_ledger(spark, data_dir, ["userId", "event_time"]), size, max_count)
    return updates.select("seq", "userId", "window_start", "window_end", "txn_count", "is_alert")


def drop_late_transactions(
    spark: SparkSession,
    data_dir: str,
    size: str = WINDOW_SIZE,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Records kept by the zero-grace lateness rule."""
    rows = read_ledger(spark, data_dir, ["partition", "userId", "event_time"])
    kept = lateness.drop_late_transactions(rows, size, buckets=ledger_buckets(spark, data_dir, rows_per_bucket))
    return kept.select("seq", "partition", "userId", "event_time", "window_start")


def late_transaction_report(
    spark: SparkSession,
    data_dir: str,
    size: str = WINDOW_SIZE,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    output_dir: str | None = None,
) -> DataFrame:
    """Records dropped by the zero-grace rule and the stream time that closed
    their window. The rule runs once and writes its two outputs side by side
    under ``output_dir``: ``flagged/is_late=false`` (kept) and
    ``flagged/is_late=true`` (this report)."""
    rows = read_ledger(spark, data_dir, ["partition", "userId", "event_time"])
    flagged = lateness.flag_late(rows, size, buckets=ledger_buckets(spark, data_dir, rows_per_bucket))
    target = f"{output_dir or run_dir(spark, 'late_transaction_report')}/flagged"
    columns = ["seq", "partition", "userId", "event_time", "window_start", "window_end", "stream_time", "is_late"]
    side_outputs = flagged.select(*columns)
    side_outputs.write.partitionBy("is_late").parquet(target)
    late = spark.read.schema(side_outputs.schema).parquet(target).filter(F.col("is_late"))
    return late.select("seq", "partition", "userId", "event_time", "window_end", "stream_time")


def strict_window_counts(
    spark: SparkSession,
    data_dir: str,
    size: str = WINDOW_SIZE,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Per-user window counts of on-time records only."""
    rows = read_ledger(spark, data_dir, ["partition", "userId", "event_time"])
    return lateness.strict_window_counts(rows, size, buckets=ledger_buckets(spark, data_dir, rows_per_bucket))


def strict_velocity_alerts(
    spark: SparkSession,
    data_dir: str,
    size: str = WINDOW_SIZE,
    max_count: int = MAX_COUNT,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Velocity alerts over on-time records, as the live job raises them."""
    rows = read_ledger(spark, data_dir, ["partition", "userId", "event_time"])
    buckets = ledger_buckets(spark, data_dir, rows_per_bucket)
    return lateness.strict_velocity_alerts(rows, size, max_count, buckets=buckets)


def combined_fraud_alerts(
    spark: SparkSession,
    data_dir: str,
    size: str = WINDOW_SIZE,
    max_count: int = MAX_COUNT,
    threshold: float = HIGH_VALUE_THRESHOLD,
) -> DataFrame:
    """High-value and velocity alerts in one table."""
    transactions = read_ledger(spark, data_dir, ["userId", "transactionId", "amount"])
    counts = windows.user_window_counts(read_ledger(spark, data_dir, ["userId", "event_time"]), size)
    return alerts.combined_fraud_alerts(transactions, windows.velocity_alerts(counts, max_count), threshold)


def audit_trail(
    spark: SparkSession,
    data_dir: str,
    size: str = WINDOW_SIZE,
    max_count: int = MAX_COUNT,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    output_dir: str | None = None,
) -> DataFrame:
    """Audit entries for every update of type totals, window counts and
    velocity alerts, written as an audit table (partitioned by entry) under
    ``output_dir`` and returned."""
    ledger = read_ledger(spark, data_dir, ["type", "amount", "userId", "event_time"])
    buckets = ledger_buckets(spark, data_dir, rows_per_bucket)
    totals = changelog.running_type_totals(ledger, buckets=buckets)
    updates = windows.window_count_updates(ledger.select("seq", "userId", "event_time"), size, max_count)
    entries = (
        audit.type_total_entries(totals, carry=["seq"])
        .unionByName(audit.window_count_entries(updates, carry=["seq"]))
        .unionByName(audit.velocity_alert_entries(updates, carry=["seq"]))
    ).select(*audit.AUDIT_COLUMNS)
    target = f"{output_dir or run_dir(spark, 'audit_trail')}/audit"
    entries.write.partitionBy("entry").parquet(target)
    return spark.read.schema(entries.schema).parquet(target).select(*audit.AUDIT_COLUMNS)
