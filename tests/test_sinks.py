"""Queries without reference SQL, checked by their laws on the landed tables:
round trips, counts and the relations between outputs."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from cardflow.functions.binary import bytes_to_long
from cardflow.operators import changelog, windows
from cardflow.plans import history, publish, uploads
from cardflow.sources import files, wire
from cardflow.sources.tables import read_ledger, read_transaction_files
from cardflow.streaming import jobs


def test_encode_round_trips_every_record(spark, sf001):
    encoded = publish.encode_transactions(spark, sf001)
    ledger = read_ledger(spark, sf001)
    assert encoded.count() == ledger.count()
    envelopes = encoded.select(
        F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"),
        F.lit("transactions").alias("topic"), F.lit(0).alias("partition"), F.col("seq").alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    decoded = wire.decode_envelopes(envelopes).withColumnRenamed("offset", "seq")
    assert decoded.filter(F.col("reason").isNotNull()).count() == 0
    fields = ["transactionId", "userId", "amount", "location", "type", "items"]
    back = decoded.select("seq", *[F.col(c).alias(f"b_{c}") for c in fields])
    joined = ledger.select("seq", *fields).join(back, "seq", "full_outer")
    same = [F.col(c).eqNullSafe(F.col(f"b_{c}")) for c in fields if c != "amount"]
    same.append(F.col("amount").cast("string").eqNullSafe(F.col("b_amount").cast("string")))
    condition = same[0]
    for clause in same[1:]:
        condition = condition & clause
    assert joined.filter(~condition).count() == 0


def test_encoded_json_writes_nulls(spark, sf001):
    value = publish.encode_transactions(spark, sf001).first().value
    assert set(json.loads(value)) == {"transactionId", "userId", "amount", "location", "type", "items"}


def test_publish_keys_and_count(spark, sf001):
    for key_field in ("transactionId", "userId"):
        sent = publish.publish_transactions(spark, sf001, key_field=key_field)
        ledger = read_ledger(spark, sf001)
        assert sent.count() == ledger.count()
        joined = sent.join(ledger.select("seq", key_field), "seq")
        mismatched = joined.filter(~F.col("key").eqNullSafe(F.encode(key_field, "UTF-8")))
        assert mismatched.count() == 0
        assert sent.filter(F.col("topic") != "transactions").count() == 0


def test_publishing_reports_the_records_sent(spark, sf001, scratch_dir):
    report = publish.send_transactions(spark, sf001, destination=f"{scratch_dir}/sent")
    assert report.records == spark.read.parquet(report.destination).count() == read_ledger(spark, sf001).count()


def test_alerts_go_to_their_destination(spark, sf001, scratch_dir):
    raised = jobs.high_value_alert_job(spark, sf001, destination=f"{scratch_dir}/alerts").count()
    assert raised == spark.read.parquet(f"{scratch_dir}/alerts").count() > 0


def test_write_routed_matches_route_by_type(spark, sf001):
    written = publish.write_routed(spark, sf001)
    routed = history.route_by_type(spark, sf001)
    by_topic = {r.topic: r["count"] for r in written.groupBy("topic").count().collect()}
    by_branch = {r.branch: r["count"] for r in routed.groupBy("branch").count().collect()}
    assert by_topic == {"debit_transactions": by_branch["debit"], "credit_transactions": by_branch["credit"]}


def test_written_window_counts_are_final_and_unique(spark, sf001):
    written = publish.write_window_counts(spark, sf001)
    decoded = written.select(
        F.expr("cast(substring(key, 1, length(key) - 8) as string)").alias("userId"),
        bytes_to_long(F.expr("substring(key, length(key) - 7, 8)")).alias("start_ms"),
        bytes_to_long(F.col("value")).alias("n"),
    )
    per_window = decoded.groupBy("userId", "start_ms").agg(F.max("n").alias("last"), F.min("n").alias("first"))
    expected = history.user_window_counts(spark, sf001).select(
        "userId", F.unix_millis("window_start").alias("start_ms"), "txn_count"
    )
    assert decoded.count() == per_window.count()
    joined = per_window.join(expected, ["userId", "start_ms"], "full_outer")
    assert joined.filter(F.col("last").isNull() | F.col("txn_count").isNull()).count() == 0
    assert joined.filter((F.col("last") != F.col("txn_count")) | (F.col("first") < 1)).count() == 0


def test_audit_trail_has_an_entry_per_update(spark, sf001):
    audit = history.audit_trail(spark, sf001)
    levels = {(r.entry, r.level): r["count"] for r in audit.groupBy("entry", "level").count().collect()}
    ledger = read_ledger(spark, sf001)
    assert levels[("type_total", "INFO")] == ledger.filter(F.col("type").isNotNull()).count()
    assert levels[("window_count", "INFO")] == ledger.filter(F.col("userId").isNotNull()).count()
    updates = windows.window_count_updates(ledger.select("seq", "userId", "event_time"))
    assert levels[("velocity_alert", "WARN")] == updates.filter("is_alert").count()
    totals = changelog.running_type_totals(ledger.select("seq", "type", "amount"))
    sample = totals.orderBy("seq").first()
    entry = audit.filter((F.col("seq") == sample.seq) & (F.col("entry") == "type_total")).first()
    assert entry.subject == sample.type and entry.value == sample.running_total
    assert sample.type in entry.message


def test_uploaded_files_all_or_nothing(spark, sf001):
    documents = files.decode_documents(read_transaction_files(spark, sf001))
    verdicts = {r.file_name: r for r in files.file_verdicts(documents).collect()}
    rows = uploads.read_transactions_json(spark, sf001)
    per_file = {r.file_name: r["count"] for r in rows.groupBy("file_name").count().collect()}
    for name, verdict in verdicts.items():
        if verdict.status == "rejected":
            assert name not in per_file and verdict.reason is not None
        else:
            assert per_file.get(name, 0) == verdict.n_transactions
    report = {r.file_name: (r.status, r.published_count) for r in uploads.publish_uploaded_files(spark, sf001).collect()}
    assert report == {n: (v.status, v.n_transactions if v.status == "published" else 0) for n, v in verdicts.items()}


def test_uploaded_file_rules(spark):
    # Made-up uploads: a byte-order mark, an empty array, one bad element, a truncated body.
    bodies = {
        "bom.json": '﻿ [{"transactionId":"t1","amount":"5"}, {"userId":2}]',
        "empty.json": "[]",
        "bad.json": '[{"transactionId":"t2"}, {"transactionId":"t3","zz":1}]',
        "cut.json": '[{"transactionId":"t4"',
        "object.json": '{"transactionId":"t5"}',
    }
    df = spark.createDataFrame([(k, v) for k, v in bodies.items()], "file_name string, body string").withColumn(
        "uploaded_at", F.current_timestamp()
    )
    rows = files.read_transactions_json(df).orderBy("file_name", "pos").collect()
    assert [(r.file_name, r.pos, r.transactionId, r.userId, r.amount) for r in rows] == [
        ("bom.json", 0, "t1", None, 5.0),
        ("bom.json", 1, None, "2", 0.0),
    ]
    rejected = {r.file_name: r.reason for r in files.rejected_documents(df).collect()}
    assert rejected == {"bad.json": "unknown_field", "cut.json": "malformed_json", "object.json": "not_an_array"}
