"""Streaming sources: the transactions topic and its decoded landing table.

``envelope_stream`` reads envelopes from Kafka (when given options) or from a
folder of landed envelope files. ``land_transactions`` decodes every payload and writes valid and
quarantined rows to a landing table through Spark's exactly-once file sink.
The stateful queries of a job all read that table as a stream, so a job reads
and decodes the topic once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.schema import ENVELOPE, ITEMS, LEDGER, TRANSACTIONS_TOPIC
from cardflow.sources.wire import DECODED_COLUMNS, decode_envelopes
from cardflow.streaming.sinks import matching_paths

# A file counts as new whatever its age beside files read before it.
MAX_FILE_AGE = "36500d"

LANDED = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("transactionId", T.StringType()),
        T.StructField("userId", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("location", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("items", ITEMS),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("raw_key", T.BinaryType()),
        T.StructField("raw_value", T.BinaryType()),
        T.StructField("reason", T.StringType()),
        T.StructField("is_valid", T.BooleanType()),
    ]
)

# What running totals and window counts use of the decoded history.
HISTORY = T.StructType([LEDGER[c] for c in ("partition", "seq", "userId", "event_time", "type", "amount")])


def _table_stream(spark: SparkSession, schema: T.StructType, source_dir: str, table: str, max_files_per_trigger: int | None) -> DataFrame:
    """Files of ``<source_dir>/<table>*.parquet``, each a file or a folder of
    files, in modification order. A missing table is an error."""
    path = f"{source_dir.rstrip('/')}/{table}*.parquet"
    if not matching_paths(spark, path):
        raise FileNotFoundError(path)
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def envelope_stream(
    spark: SparkSession,
    source_dir: str | None = None,
    *,
    max_files_per_trigger: int | None = None,
    kafka_options: dict[str, str] | None = None,
    topic: str = TRANSACTIONS_TOPIC,
) -> DataFrame:
    """Envelopes of the transactions topic as a stream.

    With ``kafka_options`` (``kafka.bootstrap.servers`` and the like) the topic
    is subscribed directly; its offsets are unique. Otherwise the landed
    envelopes ``txn_wire*.parquet`` in ``source_dir`` are read, files or folders
    of files, and verbatim copies of an envelope (same topic, partition and
    offset) are collapsed, however far apart they arrive.
    """
    if kafka_options:
        raw = (
            spark.readStream.format("kafka")
            .options(**kafka_options)
            .option("subscribe", topic)
            .load()
        )
        return raw.select(*[f.name for f in ENVELOPE.fields])
    landed = _table_stream(spark, ENVELOPE, source_dir, "txn_wire", max_files_per_trigger)
    return landed.dropDuplicates(["topic", "partition", "offset"])


def ledger_stream(
    spark: SparkSession,
    source_dir: str,
    *,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Decoded history replayed as a stream, copies of a record (equal ``seq``) collapsed."""
    return _table_stream(spark, LEDGER, source_dir, "txn_ledger", max_files_per_trigger).dropDuplicates(["seq"])


def decoded_stream(envelopes: DataFrame) -> DataFrame:
    """Every record with decoded fields, raw bytes, ``reason`` and ``is_valid``."""
    decoded = decode_envelopes(envelopes)
    return decoded.withColumn("is_valid", F.col("reason").isNull())


def land_transactions(envelopes: DataFrame, landing_dir: str, checkpoint_dir: str, trigger: dict | None = None):
    """Start the landing query: decoded rows, valid and quarantined, written
    exactly once to ``landing_dir`` partitioned by ``is_valid``. Only rejected
    rows keep their raw bytes."""
    decoded = decoded_stream(envelopes)
    raw = {c: F.when(~F.col("is_valid"), F.col(c)) for c in ("raw_key", "raw_value")}
    query = (
        decoded.withColumns(raw)
        .writeStream.format("parquet")
        .partitionBy("is_valid")
        .option("path", landing_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    return query.trigger(**(trigger or {"availableNow": True})).start()


def landed_stream(spark: SparkSession, landing_dir: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Valid landed transactions as a stream (``DECODED_COLUMNS``)."""
    reader = spark.readStream.schema(LANDED).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir).filter(F.col("is_valid")).select(*DECODED_COLUMNS)


def landed_table(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The landing table read as a batch (valid and quarantined rows)."""
    return spark.read.schema(LANDED).parquet(landing_dir)


def land_history(ledger: DataFrame, landing_dir: str, checkpoint_dir: str, trigger: dict | None = None):
    """Start the query that writes the ``HISTORY`` columns of decoded records
    exactly once to ``landing_dir``, for several queries to read."""
    query = (
        ledger.select(*HISTORY.names)
        .writeStream.format("parquet")
        .option("path", landing_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    return query.trigger(**(trigger or {"availableNow": True})).start()


def landed_history_stream(spark: SparkSession, landing_dir: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed history as a stream (``HISTORY``)."""
    reader = spark.readStream.schema(HISTORY).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)
