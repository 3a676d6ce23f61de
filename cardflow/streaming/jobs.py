"""Restartable stream jobs of the fraud application.

Every job keeps its checkpoints and tables in one workspace folder under the
shared checkpoint folder (or a folder the caller names). Calling a job again
with the same workspace resumes from its checkpoints: no record is lost or
counted twice. The ``(spark, data_dir)`` functions run with
``availableNow`` -- process everything that has landed, then stop -- and
return the job's final result read back from its tables; pass another
``trigger`` to run continuously. The frame returned then shows only the start;
running totals and counts are found, as of the last micro-batch, in the
temporary views ``type_total``, ``location_count``, ``user-txn-count-store`` and
``user_window_counts`` of the session that started the job.

Layout of the jobs:

* the landing query reads the topic once, collapses copies, decodes and
  writes valid and quarantined rows exactly once;
* stateless jobs read the topic, decode, and write their output, the
  quarantine and audit entries from one ``foreachBatch``;
* stateful jobs read the landing table; aggregates run in ``update`` mode
  and write a changelog per micro-batch, whose latest row per key is the
  final value;
* the velocity jobs first flag late records per partition
  (:mod:`cardflow.streaming.late_rule`) into an exactly-once table, then
  count the on-time ones.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardflow.functions.binary import long_to_bytes, window_key
from cardflow.functions.payload import transaction_json
from cardflow.operators import filters, maps
from cardflow.operators.alerts import ALERT_COLUMNS, alert_messages, alerts_from_messages, high_value_alerts, window_alerts
from cardflow.operators.audit import audit_rows
from cardflow.schema import (
    CREDIT_TOPIC,
    DEBIT_TOPIC,
    HIGH_VALUE_THRESHOLD,
    LOW_VALUE_THRESHOLD,
    MAX_COUNT,
    TRANSACTION_FIELDS,
    TRANSACTIONS_TOPIC,
    USER_COUNT_STORE_NAME,
    WINDOW_COUNTS_TOPIC,
    WINDOW_SIZE,
)
from cardflow.session import run_dir
from cardflow.sources.wire import DECODED_COLUMNS
from cardflow.streaming import sinks
from cardflow.streaming.fold import folded_scores, slice_maps
from cardflow.streaming.late_rule import FLAGGED, flag_batches, late_rows
from cardflow.streaming.source import (
    LANDED,
    MAX_FILE_AGE,
    decoded_stream,
    envelope_stream,
    land_history,
    land_transactions,
    landed_history_stream,
    landed_stream,
    landed_table,
    ledger_stream,
)

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass
class Workspace:
    """Checkpoints and tables of one job.

    ``state_partitions`` fixes the number of state partitions of the job's
    stateful queries when they first start (a checkpoint keeps it); by
    default it is the session's shuffle partitions.
    """

    root: str
    trigger: dict = field(default_factory=lambda: {"availableNow": True})
    max_files_per_trigger: int | None = None
    kafka_options: dict[str, str] | None = None
    state_partitions: int | None = None

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    @property
    def runs_to_completion(self) -> bool:
        return bool(self.trigger.get("availableNow") or self.trigger.get("once"))


def workspace(spark: SparkSession, job: str, work_dir: str | None = None, **options) -> Workspace:
    """The workspace of ``job``: ``work_dir`` or a fresh folder under the shared folder."""
    return Workspace(work_dir or run_dir(spark, job), **options)


@contextmanager
def _state_settings(spark: SparkSession, ws: Workspace):
    """Start queries with the workspace's number of state partitions and with
    state on disk rather than in the heap, then restore the session's settings."""
    wanted = {"spark.sql.streaming.stateStore.providerClass": STATE_STORE}
    if ws.state_partitions:
        wanted["spark.sql.shuffle.partitions"] = str(ws.state_partitions)
    before = {key: spark.conf.get(key) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def _finish(ws: Workspace, *queries: StreamingQuery) -> None:
    if not ws.runs_to_completion:
        return
    for query in queries:
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"stream query failed: {error}")


def _schemas(stream: DataFrame, outputs: dict[str, Callable[[DataFrame], DataFrame]]) -> dict[str, T.StructType]:
    return {name: build(stream).schema for name, build in outputs.items()}


def _start_fan_out(
    stream: DataFrame,
    ws: Workspace,
    name: str,
    outputs: dict[str, Callable[[DataFrame], DataFrame]],
    output_mode: str = "append",
    tables: dict[str, str] | None = None,
    named: tuple[str, str, list[str]] | None = None,
) -> tuple[StreamingQuery, dict[str, T.StructType]]:
    """Start a query that writes ``outputs``. ``named`` is a view, the output whose
    latest rows it shows, and their keys; it is renewed after each micro-batch."""
    schemas = _schemas(stream, outputs)
    tables = {n: (tables or {}).get(n, ws.table(n)) for n in outputs}
    envelope_outputs = tuple(n for n, schema in schemas.items() if {"key", "value", "topic"} <= set(schema.fieldNames()))
    spark, renew = stream.sparkSession, None
    if named:
        view, shown, keys = named
        renew = lambda: sinks.name_latest(spark, view, tables[shown], schemas[shown], keys)
        renew()
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(sinks.fan_out(outputs, tables, ws.kafka_options, envelope_outputs, renew))
        .option("checkpointLocation", ws.checkpoint(name))
        .trigger(**ws.trigger)
    )
    with _state_settings(stream.sparkSession, ws):
        query = writer.start()
    return query, schemas


# ---------------------------------------------------------------------------
# Landing: read the topic once.


def run_landing(spark: SparkSession, data_dir: str | None, ws: Workspace) -> str:
    """Run the landing query; returns the landing table's folder."""
    envelopes = envelope_stream(
        spark, data_dir, max_files_per_trigger=ws.max_files_per_trigger, kafka_options=ws.kafka_options
    )
    landing = ws.table("landed")
    with _state_settings(spark, ws):
        query = land_transactions(envelopes, landing, ws.checkpoint("landed"), ws.trigger)
    _finish(ws, query)
    return landing


def read_transaction_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None, **options) -> DataFrame:
    """Subscribe to the topic and land keyed, typed, timestamped rows; returns
    the valid rows landed so far. Invalid payloads land in the quarantine
    partition of the same table (see :func:`quarantined_records`)."""
    ws = workspace(spark, "read_transaction_stream", work_dir, **options)
    landing = run_landing(spark, data_dir, ws)
    return landed_table(spark, landing).filter(F.col("is_valid")).select(*DECODED_COLUMNS)


def quarantined_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Invalid payloads set aside by the landing query, with their reason."""
    landed = landed_table(spark, landing_dir).filter(~F.col("is_valid"))
    return landed.select("partition", "offset", F.col("raw_key").alias("key"), F.col("raw_value").alias("value"), "reason")


def quarantine_stream_job(spark: SparkSession, data_dir: str, work_dir: str | None = None, **options) -> DataFrame:
    """Set each undecodable envelope aside with its reason as it arrives, while
    valid transactions pass on to the decoded table; returns the quarantine.

    Both are parts of the landing table, ``is_valid=false`` and ``is_valid=true``,
    which Spark's file sink fills exactly once."""
    ws = workspace(spark, "quarantine_stream_job", work_dir, **options)
    rejected = landed_table(spark, run_landing(spark, data_dir, ws)).filter(~F.col("is_valid"))
    return rejected.select(
        F.lit(TRANSACTIONS_TOPIC).alias("topic"), "partition", "offset", F.col("event_time").alias("timestamp"),
        F.col("raw_key").alias("key"), F.col("raw_value").alias("value"), "reason",
    )


# ---------------------------------------------------------------------------
# Stateless jobs: decode and write from one foreachBatch.


def _quarantine(batch: DataFrame) -> DataFrame:
    return batch.filter(~F.col("is_valid")).select(
        "partition", "offset", F.col("raw_key").alias("key"), F.col("raw_value").alias("value"), "reason"
    )


def _valid(batch: DataFrame) -> DataFrame:
    return batch.filter(F.col("is_valid"))


def _stateless_job(
    spark: SparkSession,
    data_dir: str,
    job: str,
    outputs: dict[str, Callable[[DataFrame], DataFrame]],
    reads: list[str],
    work_dir: str | None,
    options: dict,
    tables: dict[str, str] | None = None,
) -> tuple[Workspace, dict[str, T.StructType]]:
    """Decode the topic and write ``outputs`` of the valid records plus the
    quarantine from one ``foreachBatch`` per micro-batch. A micro-batch is held
    while they are written, so it has only the columns that they use: ``reads``
    and, for the quarantine, the raw bytes of rejected records. ``tables`` gives
    the folders of outputs that don't go to the workspace."""
    ws = workspace(spark, job, work_dir, **options)
    envelopes = envelope_stream(
        spark, data_dir, max_files_per_trigger=ws.max_files_per_trigger, kafka_options=ws.kafka_options
    )
    writers = {name: (lambda build: lambda b: build(_valid(b)))(build) for name, build in outputs.items()}
    writers["quarantine"] = _quarantine
    raw = [F.when(~F.col("is_valid"), F.col(c)).alias(c) for c in ("raw_key", "raw_value") if c not in reads]
    held = decoded_stream(envelopes).select("partition", "offset", *reads, *raw, "reason", "is_valid")
    query, schemas = _start_fan_out(held, ws, job, writers, tables=tables)
    _finish(ws, query)
    return ws, schemas


def _with_audit(main: Callable[[DataFrame], DataFrame], audit: Callable[[DataFrame], DataFrame]):
    return {"output": main, "audit": lambda valid: audit(main(valid))}


def _result(spark: SparkSession, ws: Workspace, schemas: dict[str, T.StructType], name: str = "output") -> DataFrame:
    return sinks.read_appended(spark, ws.table(name), schemas[name])


def _tap(level: str, entry: str, subject: str, value: Callable[[], F.Column], message: Callable[[], F.Column]):
    def build(rows: DataFrame) -> DataFrame:
        return audit_rows(
            rows, entry, level, F.col(subject), value(), message(), carry=["partition", "offset"]
        )

    return build


def high_value_alert_job(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    threshold: float = HIGH_VALUE_THRESHOLD,
    destination: str | None = None,
    **options,
) -> DataFrame:
    """Raise an alert for every transaction strictly above ``threshold``, written
    to the folder ``destination`` (in the workspace by default)."""

    def main(valid: DataFrame) -> DataFrame:
        return filters.high_value_filter(valid, threshold).select(
            "partition", "offset", "transactionId", "userId", "amount", "location", "type"
        )

    audit = _tap(
        "WARN",
        "high_value_alert",
        "userId",
        lambda: F.col("amount"),
        lambda: F.concat(F.lit("high-value transaction "), F.coalesce("transactionId", F.lit("null")),
                         F.lit(" of "), F.col("amount").cast("string"), F.lit(" by user "),
                         F.coalesce("userId", F.lit("null"))),
    )
    tables = {"output": destination} if destination else None
    reads = ["transactionId", "userId", "amount", "location", "type"]
    ws, schemas = _stateless_job(spark, data_dir, "high_value_alert_job", _with_audit(main, audit), reads, work_dir, options, tables)
    return sinks.read_appended(spark, destination or ws.table("output"), schemas["output"])


def large_transaction_log_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, threshold: float = LOW_VALUE_THRESHOLD, **options
) -> DataFrame:
    """Log every transaction of ``threshold`` or more."""

    def main(valid: DataFrame) -> DataFrame:
        return filters.exclude_low_value(valid, threshold).select("partition", "offset", "transactionId", "userId", "amount")

    audit = _tap(
        "WARN",
        "large_transaction",
        "userId",
        lambda: F.col("amount"),
        lambda: F.concat(F.lit("large transaction of "), F.col("amount").cast("string"), F.lit(" by user "),
                         F.coalesce("userId", F.lit("null"))),
    )
    ws, schemas = _stateless_job(
        spark, data_dir, "large_transaction_log_job", _with_audit(main, audit), ["transactionId", "userId", "amount"], work_dir, options
    )
    return _result(spark, ws, schemas)


def user_spend_summary_job(spark: SparkSession, data_dir: str, work_dir: str | None = None, **options) -> DataFrame:
    """Re-key each transaction by user with a spend message."""

    def main(valid: DataFrame) -> DataFrame:
        return maps.rekey_user_spend(valid, carry=["partition", "offset"])

    audit = _tap("INFO", "user_spend", "key", lambda: F.lit(None), lambda: F.col("value"))
    ws, schemas = _stateless_job(spark, data_dir, "user_spend_summary_job", _with_audit(main, audit), ["userId", "amount"], work_dir, options)
    return _result(spark, ws, schemas)


def transaction_description_job(spark: SparkSession, data_dir: str, work_dir: str | None = None, **options) -> DataFrame:
    """Keep each record's key and describe its amount and user."""

    def main(valid: DataFrame) -> DataFrame:
        return maps.describe_transaction(valid, carry=["partition", "offset"])

    audit = _tap("INFO", "transaction_description", "key", lambda: F.lit(None), lambda: F.col("value"))
    ws, schemas = _stateless_job(
        spark, data_dir, "transaction_description_job", _with_audit(main, audit), ["key", "userId", "amount"], work_dir, options
    )
    return _result(spark, ws, schemas)


def _item_audit(rows: DataFrame) -> DataFrame:
    return audit_rows(
        rows,
        "item",
        "INFO",
        F.col("key"),
        F.col("price"),
        F.format_string("item %s (%s) x%d at %s for key %s", F.col("itemId"), F.col("name"), F.col("quantity"),
                        F.col("price").cast("string"), F.col("key")),
        carry=["partition", "offset", "pos"],
    )


def item_expansion_job(spark: SparkSession, data_dir: str, work_dir: str | None = None, **options) -> DataFrame:
    """Expand each transaction into its items, keyed by transaction id."""

    def main(valid: DataFrame) -> DataFrame:
        return maps.explode_items_by_transaction(valid, carry=["partition", "offset"])

    ws, schemas = _stateless_job(spark, data_dir, "item_expansion_job", _with_audit(main, _item_audit), ["transactionId", "items"], work_dir, options)
    return _result(spark, ws, schemas)


def item_values_job(spark: SparkSession, data_dir: str, work_dir: str | None = None, **options) -> DataFrame:
    """Expand each transaction into its items, keeping the incoming record key."""

    def main(valid: DataFrame) -> DataFrame:
        return maps.explode_item_values(valid, carry=["partition", "offset"])

    ws, schemas = _stateless_job(spark, data_dir, "item_values_job", _with_audit(main, _item_audit), ["key", "items"], work_dir, options)
    return _result(spark, ws, schemas)


def debit_credit_routing_job(spark: SparkSession, data_dir: str, work_dir: str | None = None, **options) -> DataFrame:
    """Route transactions to the debit and credit topics by type, ignoring case;
    each branch is written to its own destination."""

    def routed(valid: DataFrame) -> DataFrame:
        rows = valid.withColumn("topic", maps.topic_of(F.col("type"))).filter(F.col("topic").isNotNull())
        return rows.select(
            "partition",
            "offset",
            "topic",
            F.col("raw_key").alias("key"),
            F.encode(transaction_json(), "UTF-8").alias("value"),
        )

    def branch(topic: str) -> Callable[[DataFrame], DataFrame]:
        return lambda valid: routed(valid).filter(F.col("topic") == topic)

    audit = _tap("INFO", "routed", "topic", lambda: F.lit(None),
                 lambda: F.concat(F.lit("routed to "), F.col("topic")))
    outputs = {topic: branch(topic) for topic in (DEBIT_TOPIC, CREDIT_TOPIC)}
    outputs["audit"] = lambda valid: audit(routed(valid))
    reads = ["raw_key", *TRANSACTION_FIELDS]
    ws, schemas = _stateless_job(spark, data_dir, "debit_credit_routing_job", outputs, reads, work_dir, options)
    debit = _result(spark, ws, schemas, DEBIT_TOPIC)
    credit = _result(spark, ws, schemas, CREDIT_TOPIC)
    return debit.unionByName(credit)


# ---------------------------------------------------------------------------
# Stateful jobs over the landing table.


def _landed(spark: SparkSession, ws: Workspace, landing: str) -> DataFrame:
    """The valid landed rows as a stream, a few files at a time if the workspace
    says so. No job depends on their order."""
    return landed_stream(spark, landing, max_files_per_trigger=ws.max_files_per_trigger)


def _start_totals(stream: DataFrame, ws: Workspace) -> tuple[StreamingQuery, dict]:
    totals = stream.filter(F.col("type").isNotNull()).groupBy("type").agg(F.sum("amount").alias("total_amount"))
    outputs = {
        "type_totals": lambda b: b,
        "audit_type_totals": lambda b: audit_rows(
            b, "type_total", "INFO", F.col("type"), F.col("total_amount"),
            F.format_string("total amount for type %s is now %s", F.col("type"), F.col("total_amount").cast("string")),
        ),
    }
    return _start_fan_out(totals, ws, "type_totals", outputs, "update", named=("type_total", "type_totals", ["type"]))


def _start_counts(stream: DataFrame, ws: Workspace, key: str, table: str, view: str) -> tuple[StreamingQuery, dict]:
    counts = stream.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("txn_count"))
    outputs = {
        table: lambda b: b,
        f"audit_{table}": lambda b: audit_rows(
            b, f"{key}_count", "INFO", F.col(key), F.col("txn_count"),
            F.format_string("%s %s has %d transactions", F.lit(key), F.col(key), F.col("txn_count")),
        ),
    }
    return _start_fan_out(counts, ws, table, outputs, "update", named=(view, table, [key]))


def _window_counts(rows: DataFrame, size: str, max_count: int, count: F.Column | None = None) -> DataFrame:
    """Counts per user and window; ``count`` is the aggregate to use in place of the number of rows."""
    counted = rows.groupBy("userId", F.window("event_time", size).alias("w")).agg(
        (F.count(F.lit(1)) if count is None else count).alias("txn_count")
    )
    return counted.select(
        "userId",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "txn_count",
        (F.col("txn_count") > F.lit(max_count)).alias("is_alert"),
    )


def _window_outputs(table: str) -> dict[str, Callable[[DataFrame], DataFrame]]:
    return {
        table: lambda b: b,
        "velocity_alerts": lambda b: window_alerts(b.filter(F.col("is_alert"))),
        "user-txn-counts": lambda b: b.select(
            window_key(F.col("userId"), F.col("window_start")).alias("key"),
            long_to_bytes(F.col("txn_count")).alias("value"),
            F.lit(WINDOW_COUNTS_TOPIC).alias("topic"),
        ),
        f"audit_{table}": lambda b: audit_rows(
            b, "window_count", "INFO", F.col("userId"), F.col("txn_count"),
            F.format_string("user %s made %d transactions in window starting %s", F.col("userId"),
                            F.col("txn_count"), F.col("window_start").cast("string")),
            window_start=F.col("window_start"),
        ).unionByName(audit_rows(
            b.filter(F.col("is_alert")), "velocity_alert", "WARN", F.col("userId"), F.col("txn_count"),
            F.format_string("fraud alert: user %s made %d transactions in window starting %s", F.col("userId"),
                            F.col("txn_count"), F.col("window_start").cast("string")),
            window_start=F.col("window_start"),
        )),
    }


def _start_flags(stream: DataFrame, ws: Workspace, size: str, order: str) -> StreamingQuery:
    used = stream.select("partition", order, "userId", "event_time")
    writer = (
        used.writeStream.foreachBatch(flag_batches(ws.table("late_flags"), ws.table("late_clocks"), size, order))
        .option("checkpointLocation", ws.checkpoint("late_flags"))
        .trigger(**ws.trigger)
    )
    with _state_settings(stream.sparkSession, ws):
        return writer.start()


def _flags_stream(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Verdicts and corrections; those that a replayed micro-batch wrote again count once."""
    reader = spark.readStream.schema(FLAGGED).option("maxFileAge", MAX_FILE_AGE)
    if ws.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", ws.max_files_per_trigger)
    return reader.parquet(f"{ws.table('late_flags')}/*/*").dropDuplicates(["partition", "offset", "stream_time", "change"])


def _start_strict_counts(spark: SparkSession, ws: Workspace, size: str, max_count: int) -> tuple[StreamingQuery, dict]:
    changes = _flags_stream(spark, ws).filter("change <> 0")
    counts = _window_counts(changes, size, max_count, F.sum("change"))
    return _start_fan_out(counts, ws, "window_counts", _window_outputs("window_counts"), "update")


WINDOW_KEYS = ["userId", "window_start"]


def _strict_counts(spark: SparkSession, ws: Workspace, schemas: dict) -> DataFrame:
    """Latest count of every window; one whose records all turned out late has none."""
    return sinks.read_latest(spark, ws.table("window_counts"), schemas["window_counts"], WINDOW_KEYS).where("txn_count > 0")


def type_total_stream_job(spark: SparkSession, data_dir: str, work_dir: str | None = None, **options) -> DataFrame:
    """Live all-time sum of amount per type, emitted as updates."""
    ws = workspace(spark, "type_total_stream_job", work_dir, **options)
    landing = run_landing(spark, data_dir, ws)
    query, schemas = _start_totals(_landed(spark, ws, landing), ws)
    _finish(ws, query)
    return sinks.read_latest(spark, ws.table("type_totals"), schemas["type_totals"], ["type"])


def location_count_job(spark: SparkSession, data_dir: str, work_dir: str | None = None, **options) -> DataFrame:
    """Live all-time count per location, emitting each changed count."""
    ws = workspace(spark, "location_count_job", work_dir, **options)
    landing = run_landing(spark, data_dir, ws)
    query, schemas = _start_counts(_landed(spark, ws, landing), ws, "location", "location_counts", "location_count")
    _finish(ws, query)
    return sinks.read_latest(spark, ws.table("location_counts"), schemas["location_counts"], ["location"])


def user_count_job(spark: SparkSession, data_dir: str, work_dir: str | None = None, **options) -> DataFrame:
    """Live all-time count per user in the named store ``user-txn-count-store``,
    also registered as a temporary view of that name."""
    ws = workspace(spark, "user_count_job", work_dir, **options)
    landing = run_landing(spark, data_dir, ws)
    query, schemas = _start_counts(_landed(spark, ws, landing), ws, "userId", USER_COUNT_STORE_NAME, USER_COUNT_STORE_NAME)
    _finish(ws, query)
    return sinks.read_latest(spark, ws.table(USER_COUNT_STORE_NAME), schemas[USER_COUNT_STORE_NAME], ["userId"])


def materialized_user_window_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, size: str = WINDOW_SIZE,
    view_name: str = "user_window_counts", **options
) -> DataFrame:
    """Per-user window counts kept as a named result table that carries on
    after a stop and restart; registered as a temporary view ``view_name``."""
    ws = workspace(spark, "materialized_user_window_counts", work_dir, **options)
    landing = run_landing(spark, data_dir, ws)
    valid = _landed(spark, ws, landing).filter(F.col("userId").isNotNull())
    counts = _window_counts(valid, size, MAX_COUNT).drop("is_alert")
    query, schemas = _start_fan_out(counts, ws, view_name, {view_name: lambda b: b}, "update", named=(view_name, view_name, WINDOW_KEYS))
    _finish(ws, query)
    return sinks.read_latest(spark, ws.table(view_name), schemas[view_name], WINDOW_KEYS)


def write_fraud_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, destination: str | None = None,
    size: str = WINDOW_SIZE, max_count: int = MAX_COUNT, threshold: float = HIGH_VALUE_THRESHOLD, **options
) -> DataFrame:
    """Publish high-value and velocity alerts to one destination folder.

    High-value alerts are appended per record; velocity alerts are updates of
    a (user, window) and the destination's reader keeps each window's latest.
    """
    ws = workspace(spark, "write_fraud_alerts", work_dir, **options)
    alerts_dir = destination or ws.table("alerts")
    landing = run_landing(spark, data_dir, ws)
    tables = {"high_value": f"{alerts_dir}/high_value", "velocity": f"{alerts_dir}/velocity"}
    high, high_schemas = _start_fan_out(
        _landed(spark, ws, landing), ws, "high_value_alerts",
        {"high_value": lambda b: high_value_alerts(b, threshold)}, tables=tables,
    )
    counts = _window_counts(_landed(spark, ws, landing).filter(F.col("userId").isNotNull()), size, max_count)
    velocity, velocity_schemas = _start_fan_out(
        counts, ws, "velocity_alerts",
        {"velocity": lambda b: window_alerts(b.filter(F.col("is_alert")))}, "update", tables=tables,
    )
    _finish(ws, high, velocity)
    high_rows = sinks.read_appended(spark, tables["high_value"], high_schemas["high_value"])
    velocity_rows = sinks.read_latest(spark, tables["velocity"], velocity_schemas["velocity"], ["rule", *WINDOW_KEYS])
    return high_rows.unionByName(velocity_rows.select(*ALERT_COLUMNS)).select(*ALERT_COLUMNS)


def fraud_alert_topic_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, size: str = WINDOW_SIZE,
    max_count: int = MAX_COUNT, threshold: float = HIGH_VALUE_THRESHOLD, **options
) -> DataFrame:
    """Write both kinds of fraud alert as keyed JSON messages to the alert topic
    (a folder of envelopes, and Kafka where configured); returns the topic read back."""
    ws = workspace(spark, "fraud_alert_topic_job", work_dir, **options)
    landing = run_landing(spark, data_dir, ws)
    high, schemas = _start_fan_out(
        _landed(spark, ws, landing), ws, "high_value_messages", {"high_value_messages": lambda b: alert_messages(high_value_alerts(b, threshold))}
    )
    counts = _window_counts(_landed(spark, ws, landing).filter(F.col("userId").isNotNull()), size, max_count)
    velocity, more = _start_fan_out(
        counts, ws, "velocity_messages", {"velocity_messages": lambda b: alert_messages(window_alerts(b.filter(F.col("is_alert"))))}, "update"
    )
    _finish(ws, high, velocity)
    written = [sinks.read_appended(spark, ws.table(name), schema) for name, schema in (schemas | more).items()]
    return alerts_from_messages(written[0].unionByName(written[1]))


def _run_velocity(spark: SparkSession, ws: Workspace, source: DataFrame, size: str, max_count: int, order: str):
    _finish(ws, _start_flags(source, ws, size, order))
    query, schemas = _start_strict_counts(spark, ws, size, max_count)
    _finish(ws, query)
    return schemas


def velocity_stream_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, size: str = WINDOW_SIZE,
    max_count: int = MAX_COUNT, **options
) -> DataFrame:
    """Count each user's on-time transactions in zero-grace windows, alert above
    ``max_count`` and write every count update to the counts topic layout."""
    ws = workspace(spark, "velocity_stream_job", work_dir, **options)
    landing = run_landing(spark, data_dir, ws)
    schemas = _run_velocity(spark, ws, _landed(spark, ws, landing), size, max_count, "offset")
    return _strict_counts(spark, ws, schemas)


def late_records(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Records the zero-grace rule dropped, from a velocity job's flag table."""
    late = late_rows(sinks.read_appended(spark, ws.table("late_flags"), FLAGGED))
    return late.select("partition", "offset", "userId", F.col("event_time").alias("timestamp"), "window_end", "stream_time")


def stream_late_transaction_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, size: str = WINDOW_SIZE, **options
) -> DataFrame:
    """Side output of the velocity job: every record dropped as late, with the
    stream time that closed its window."""
    ws = workspace(spark, "stream_late_transaction_report", work_dir, **options)
    landing = run_landing(spark, data_dir, ws)
    _run_velocity(spark, ws, _landed(spark, ws, landing), size, MAX_COUNT, "offset")
    return late_records(spark, ws)


def stream_fold_by_key(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, init: float = 0.0, decay: float = 0.5,
    **options
) -> DataFrame:
    """Per-user decaying spend score over all records, however late they arrive."""
    ws = workspace(spark, "stream_fold_by_key", work_dir, **options)
    landing = run_landing(spark, data_dir, ws)
    slices = slice_maps(_landed(spark, ws, landing), decay)
    query, schemas = _start_fan_out(slices, ws, "score_slices", {"score_slices": lambda b: b}, "update")
    _finish(ws, query)
    latest = sinks.read_latest(spark, ws.table("score_slices"), schemas["score_slices"], ["userId", "slice"])
    return folded_scores(latest, init)


def _landed_history(spark: SparkSession, ws: Workspace, landing: str) -> DataFrame:
    """The landed history as a stream. One file of the ledger lands as up to one
    file for each state partition, so that many are read in its place."""
    files = ws.max_files_per_trigger
    if files:
        files *= ws.state_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return landed_history_stream(spark, landing, max_files_per_trigger=files)


APP_COLUMNS = ["output", "subject", "window_start", "window_end", "total_amount", "txn_count", "is_alert"]


def _app_result(spark: SparkSession, ws: Workspace, total_schemas: dict, count_schemas: dict) -> DataFrame:
    totals = sinks.read_latest(spark, ws.table("type_totals"), total_schemas["type_totals"], ["type"])
    counts = _strict_counts(spark, ws, count_schemas)
    total_rows = totals.select(
        F.lit("type_total").alias("output"),
        F.col("type").alias("subject"),
        F.lit(None).cast("timestamp").alias("window_start"),
        F.lit(None).cast("timestamp").alias("window_end"),
        "total_amount",
        F.lit(None).cast("long").alias("txn_count"),
        F.lit(None).cast("boolean").alias("is_alert"),
    )
    count_rows = counts.select(
        F.lit("window_count").alias("output"),
        F.col("userId").alias("subject"),
        "window_start",
        "window_end",
        F.lit(None).cast("double").alias("total_amount"),
        "txn_count",
        "is_alert",
    )
    return total_rows.unionByName(count_rows)


def fraud_detection_app(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, size: str = WINDOW_SIZE,
    max_count: int = MAX_COUNT, **options
) -> DataFrame:
    """The whole application: the topic is landed once; running totals per type
    and zero-grace window counts with velocity alerts are kept from it, each
    with its own checkpoint, changelog and audit entries."""
    ws = workspace(spark, "fraud_detection_app", work_dir, **options)
    landing = run_landing(spark, data_dir, ws)
    totals, total_schemas = _start_totals(_landed(spark, ws, landing), ws)
    count_schemas = _run_velocity(
        spark, ws, _landed(spark, ws, landing), size, max_count, "offset"
    )
    _finish(ws, totals)
    return _app_result(spark, ws, total_schemas, count_schemas)


def backfill_fraud_app(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, size: str = WINDOW_SIZE,
    max_count: int = MAX_COUNT, **options
) -> DataFrame:
    """Run the whole application over the landed history as a stream that stops
    when every row is consumed; ``seq`` orders records within a partition. Copies
    are collapsed once, for the totals and the window counts together.
    Restarting an interrupted backfill with the same ``work_dir`` resumes it."""
    ws = workspace(spark, "backfill_fraud_app", work_dir, **options)

    history = ledger_stream(spark, data_dir, max_files_per_trigger=ws.max_files_per_trigger)
    landing = ws.table("history")
    with _state_settings(spark, ws):
        query = land_history(history, landing, ws.checkpoint("history"), ws.trigger)
    _finish(ws, query)
    totals, total_schemas = _start_totals(_landed_history(spark, ws, landing), ws)
    count_schemas = _run_velocity(spark, ws, _landed_history(spark, ws, landing), size, max_count, "seq")
    _finish(ws, totals)
    return _app_result(spark, ws, total_schemas, count_schemas)


__all__ = [
    "LANDED",
    "Workspace",
    "backfill_fraud_app",
    "debit_credit_routing_job",
    "fraud_detection_app",
    "high_value_alert_job",
    "item_expansion_job",
    "item_values_job",
    "large_transaction_log_job",
    "location_count_job",
    "materialized_user_window_counts",
    "quarantine_stream_job",
    "quarantined_records",
    "read_transaction_stream",
    "stream_fold_by_key",
    "stream_late_transaction_report",
    "transaction_description_job",
    "type_total_stream_job",
    "user_count_job",
    "user_spend_summary_job",
    "velocity_stream_job",
    "write_fraud_alerts",
]
