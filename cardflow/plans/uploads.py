"""Jobs over uploaded JSON documents (``txn_files``)."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.session import run_dir
from cardflow.sinks.envelopes import to_envelopes, write_envelopes
from cardflow.sources import files
from cardflow.sources.tables import read_transaction_files
from cardflow.schema import TRANSACTIONS_TOPIC


def read_transactions_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every valid uploaded file; a file with any error is rejected whole."""
    return files.read_transactions_json(read_transaction_files(spark, data_dir))


def rejected_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded files rejected whole, with the first reason found: the listing
    that goes with loading the valid files."""
    return files.rejected_documents(read_transaction_files(spark, data_dir))


def rejected_upload_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which element of each rejected file fails first and why, so that its
    sender can mend it."""
    return files.first_faults(read_transaction_files(spark, data_dir))


def publish_uploaded_files(spark: SparkSession, data_dir: str, destination: str | None = None,
                           kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Publish each valid file's transactions keyed by transaction id and report
    the status and count per file. Re-uploaded bodies are published again.

    Documents are decoded once and kept for the write and the report; the
    report counts each published file's decoded array.
    """
    documents = files.decode_documents(read_transaction_files(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = files.explode_documents(documents)
        envelopes = to_envelopes(rows, F.col("transactionId"), F.lit(TRANSACTIONS_TOPIC), carry=["file_name", "pos"])
        target = destination or run_dir(spark, "publish_uploaded_files")
        write_envelopes(envelopes, target, kafka_options=kafka_options)
        verdicts = files.file_verdicts(documents)
        report = verdicts.select(
            "file_name",
            "status",
            F.when(F.col("status") == "published", F.col("n_transactions")).otherwise(F.lit(0)).cast("long").alias(
                "published_count"
            ),
        )
        return _written_report(spark, report, target)
    finally:
        documents.unpersist()


def _written_report(spark: SparkSession, report: DataFrame, target: str) -> DataFrame:
    path = f"{target}/_report"
    report.write.parquet(path)
    return spark.read.parquet(path)
