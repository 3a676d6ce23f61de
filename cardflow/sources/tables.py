"""Batch readers for the landed tables.

Every reader passes an explicit schema, so column pruning and predicate
pushdown reach the Parquet scan. Copies of one record are collapsed here:
in the decoded history equal ``seq`` means one record, and in an envelope
table equal ``(topic, partition, offset)`` means one record. A transaction
published twice has a new ``seq`` or offset and is kept twice, as the
live jobs count it twice.

Copies are identical rows, so collapsing them is a ``distinct`` over the
columns a job needs (always including the record's identity). That runs as
a hash aggregate with a map-side partial step, and filters on those columns
are pushed below it to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardflow.operators.running import ROWS_PER_BUCKET, Buckets, plan_buckets
from cardflow.schema import (
    ENVELOPE,
    LEDGER,
    TRANSACTION_FILES,
    TYPE_TOTAL_STORE,
    USER_COUNT_STORE,
)
from cardflow.session import table_path

ENVELOPE_ID = ["topic", "partition", "offset"]


def read_ledger(
    spark: SparkSession, data_dir: str, columns: list[str] | None = None, table: str = "txn_ledger"
) -> DataFrame:
    """Decoded transaction history, one row per record (copies share ``seq``).

    ``columns`` limits the result to ``seq`` and those columns; by default
    every column is kept.
    """
    rows = spark.read.schema(LEDGER).parquet(table_path(data_dir, table))
    if columns is not None:
        rows = rows.select(*dict.fromkeys(["seq", *columns]))
    return rows.distinct()


def ledger_buckets(
    spark: SparkSession, data_dir: str, rows_per_bucket: int = ROWS_PER_BUCKET, table: str = "txn_ledger"
) -> Buckets:
    """Arrival-order buckets sized from the stored ``seq`` column.

    Reading the stored rows (copies included) sizes the buckets without the
    shuffle that collapsing copies needs; copies only make the estimate a
    little high.
    """
    stored = spark.read.schema(LEDGER).parquet(table_path(data_dir, table)).select("seq")
    return plan_buckets(stored, "seq", rows_per_bucket)


def read_envelopes(spark: SparkSession, data_dir: str, table: str = "txn_wire") -> DataFrame:
    """Landed topic envelopes, one row per record (copies share their position)."""
    return spark.read.schema(ENVELOPE).parquet(table_path(data_dir, table)).distinct()


def read_raw_envelopes(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Landed topic envelopes as stored, copies included."""
    return spark.read.schema(ENVELOPE).parquet(table_path(data_dir, table))


def read_transaction_files(spark: SparkSession, data_dir: str, table: str = "txn_files") -> DataFrame:
    """Uploaded JSON documents, one row per file."""
    return spark.read.schema(TRANSACTION_FILES).parquet(table_path(data_dir, table))


def read_user_count_store(spark: SparkSession, data_dir: str, table: str = "user_count_store") -> DataFrame:
    """Saved all-time per-user counts."""
    return spark.read.schema(USER_COUNT_STORE).parquet(table_path(data_dir, table))


def read_type_total_store(spark: SparkSession, data_dir: str, table: str = "type_total_store") -> DataFrame:
    """Saved all-time per-type totals."""
    return spark.read.schema(TYPE_TOTAL_STORE).parquet(table_path(data_dir, table))
