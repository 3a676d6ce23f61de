"""Stream jobs against their batch forms: micro-batch boundaries, restarts
from the checkpoint and replayed batches must not change the final result.
Envelopes and payloads are made up for the tests."""

from __future__ import annotations

import glob
import json
import os
import time
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardflow.plans import history
from cardflow.sources.wire import decode_envelopes
from cardflow.streaming import jobs, late_rule, sinks
from samples import at, envelopes, ledger, sample_payload

LATE_FILES = [
    [("A", 1), ("A", 2), ("A", 3)],
    [("A", 4), ("B", 12), ("A", 5)],
    [("A", 6), ("B", 11)],
    [("A", 7), ("B", 20)],
]

SCHEMA = pa.schema(
    [
        ("key", pa.binary()),
        ("value", pa.binary()),
        ("topic", pa.string()),
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("timestamp", pa.timestamp("us", tz="UTC")),
        ("timestampType", pa.int32()),
    ]
)


def write_topic_files(folder, files, first_offset=0, start_index=0):
    """One envelope Parquet file per list of (user, second) records."""
    offset = first_offset
    for index, records in enumerate(files, start=start_index):
        rows = []
        for user, second in records:
            payload = {"transactionId": f"T{offset}", "userId": user, "amount": 30000.0 if offset % 4 == 0 else 10.0,
                       "location": "X", "type": "debit" if offset % 2 else "Credit", "items": []}
            rows.append((user.encode(), json.dumps(payload).encode(), "transactions", 0, offset,
                         at(second).replace(tzinfo=__import__("datetime").timezone.utc), 0))
            offset += 1
        table = pa.Table.from_pylist([dict(zip(SCHEMA.names, r)) for r in rows], schema=SCHEMA)
        path = os.path.join(folder, f"txn_wire-{index:03d}.parquet")
        pq.write_table(table, path)
        stamp = time.time() - 1000 + index
        os.utime(path, (stamp, stamp))
    return offset


def window_counts(df):
    return sorted((r.userId, r.window_start.second, r.txn_count) for r in df.collect())


def test_velocity_job_applies_strict_rule_per_record(spark, scratch_dir):
    source = os.path.join(scratch_dir, "topic")
    os.makedirs(source)
    write_topic_files(source, LATE_FILES)
    result = jobs.velocity_stream_job(spark, source, work_dir=os.path.join(scratch_dir, "work"), max_files_per_trigger=1)
    assert window_counts(result) == [("A", 0, 4), ("B", 10, 2), ("B", 20, 1)]
    late = jobs.stream_late_transaction_report(spark, source, work_dir=os.path.join(scratch_dir, "late"),
                                               max_files_per_trigger=2)
    assert sorted((r.userId, r.timestamp.second) for r in late.collect()) == [("A", 5), ("A", 6), ("A", 7)]


def test_restart_resumes_without_loss_or_double_count(spark, scratch_dir):
    source = os.path.join(scratch_dir, "topic")
    work = os.path.join(scratch_dir, "work")
    os.makedirs(source)
    next_offset = write_topic_files(source, LATE_FILES[:2])
    first = jobs.fraud_detection_app(spark, source, work_dir=work, max_files_per_trigger=1)
    assert first.count() > 0
    write_topic_files(source, LATE_FILES[2:], first_offset=next_offset, start_index=2)
    resumed = jobs.fraud_detection_app(spark, source, work_dir=work, max_files_per_trigger=1)
    fresh_source = os.path.join(scratch_dir, "topic2")
    os.makedirs(fresh_source)
    write_topic_files(fresh_source, LATE_FILES)
    once = jobs.fraud_detection_app(spark, fresh_source, work_dir=os.path.join(scratch_dir, "once"))
    key = lambda r: (r.output, r.subject, str(r.window_start), r.total_amount, r.txn_count, r.is_alert)
    assert sorted(map(key, resumed.collect())) == sorted(map(key, once.collect()))
    counts = [r for r in once.collect() if r.output == "window_count"]
    assert sorted((r.subject, r.window_start.second, r.txn_count) for r in counts) == [("A", 0, 4), ("B", 10, 2), ("B", 20, 1)]


def test_counts_match_across_batch_sizes(spark, scratch_dir):
    source = os.path.join(scratch_dir, "topic")
    os.makedirs(source)
    write_topic_files(source, LATE_FILES)
    one = jobs.materialized_user_window_counts(spark, source, work_dir=os.path.join(scratch_dir, "a"), max_files_per_trigger=1)
    all_at_once = jobs.materialized_user_window_counts(spark, source, work_dir=os.path.join(scratch_dir, "b"))
    assert window_counts(one) == window_counts(all_at_once) == [("A", 0, 7), ("B", 10, 2), ("B", 20, 1)]
    assert spark.table("user_window_counts").count() == 3


def test_fold_independent_of_batches(spark, scratch_dir):
    source = os.path.join(scratch_dir, "topic")
    os.makedirs(source)
    write_topic_files(source, LATE_FILES)
    split = jobs.stream_fold_by_key(spark, source, work_dir=os.path.join(scratch_dir, "a"), max_files_per_trigger=1)
    whole = jobs.stream_fold_by_key(spark, source, work_dir=os.path.join(scratch_dir, "b"))
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, whole.collect()))


def test_replayed_micro_batch_adds_no_rows(spark, scratch_dir):
    table = os.path.join(scratch_dir, "table")
    handler = sinks.fan_out({"t": lambda b: b}, {"t": table})
    batch = spark.createDataFrame([(1, "a"), (2, "b")], "n int, s string")
    handler(batch, 0)
    handler(batch, 0)
    handler(batch.limit(1), 1)
    assert sinks.read_appended(spark, table, batch.schema).count() == 3
    latest = sinks.read_latest(spark, table, batch.schema, ["n"]).collect()
    assert sorted(map(tuple, latest)) == [(1, "a"), (2, "b")]


def test_compacted_changelog_equals_latest(spark, scratch_dir):
    table = os.path.join(scratch_dir, "table")
    handler = sinks.fan_out({"t": lambda b: b}, {"t": table})
    schema = "k string, n int"
    handler(spark.createDataFrame([("a", 1), ("b", 1)], schema), 0)
    handler(spark.createDataFrame([("a", 2)], schema), 1)
    struct = spark.createDataFrame([], schema).schema
    snapshot = sinks.compact_changelog(spark, table, struct, ["k"], os.path.join(scratch_dir, "snapshot"))
    assert sorted(map(tuple, snapshot.collect())) == [("a", 2), ("b", 1)]


def test_late_rule_ignores_session_time_zone(spark, scratch_dir):
    source = os.path.join(scratch_dir, "topic")
    os.makedirs(source)
    write_topic_files(source, LATE_FILES)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        result = jobs.velocity_stream_job(spark, source, work_dir=os.path.join(scratch_dir, "work"))
        rows = [(r.userId, r.window_start, r.txn_count) for r in result.collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    starts = sorted((user, start.timestamp() % 60, count) for user, start, count in rows)
    assert [(u, c) for u, _, c in starts] == [("A", 4), ("B", 2), ("B", 1)]
    assert len(rows) == 3


# Seconds weeks apart, newest first: every later file is older than all state.
DISTANT_FILES = [
    [("A", 2_419_200), ("B", 2_419_201)],
    [("A", 1_209_600), ("A", 1_209_601), ("A", 1_209_602), ("A", 1_209_603)],
    [("A", 1), ("B", 2), ("A", 3)],
]
FINAL_RESULTS = {
    "read_transaction_stream": 9, "high_value_alert_job": 3, "user_count_job": 2, "materialized_user_window_counts": 5, "stream_fold_by_key": 2,
}


@pytest.mark.parametrize("name", FINAL_RESULTS)
def test_old_files_and_restarts_lose_nothing(spark, scratch_dir, name):
    job = getattr(jobs, name)
    source, work = os.path.join(scratch_dir, "topic"), os.path.join(scratch_dir, "work")
    os.makedirs(source)
    offset = write_topic_files(source, DISTANT_FILES[:2])
    job(spark, source, work_dir=work, max_files_per_trigger=1)
    write_topic_files(source, DISTANT_FILES[2:], first_offset=offset, start_index=2)
    write_topic_files(source, DISTANT_FILES[:1], start_index=3)  # copies of the first envelopes
    resumed = job(spark, source, work_dir=work, max_files_per_trigger=1)
    once = job(spark, source, work_dir=os.path.join(scratch_dir, "once"))
    assert sorted(map(str, resumed.collect())) == sorted(map(str, once.collect()))
    assert once.count() == FINAL_RESULTS[name]


def test_table_in_a_folder_of_files(spark, scratch_dir):
    table = os.path.join(scratch_dir, "txn_wire.parquet")
    os.makedirs(table)
    write_topic_files(table, LATE_FILES)
    assert jobs.read_transaction_stream(spark, scratch_dir).count() == 10
    with pytest.raises(FileNotFoundError):
        jobs.read_transaction_stream(spark, table + "-missing")


def test_late_rule_remembers_earlier_runs(spark, scratch_dir):
    source, work = os.path.join(scratch_dir, "topic"), os.path.join(scratch_dir, "work")
    os.makedirs(source)
    offset = write_topic_files(source, LATE_FILES[:2])
    jobs.velocity_stream_job(spark, source, work_dir=work)
    write_topic_files(source, LATE_FILES[2:], first_offset=offset, start_index=2)
    resumed = jobs.velocity_stream_job(spark, source, work_dir=work)
    assert window_counts(resumed) == [("A", 0, 4), ("B", 10, 2), ("B", 20, 1)]


def split_table(spark, source, target, parts, first_part=0):
    """Rows of a table dealt to ``parts`` files at random."""
    rows = spark.read.parquet(source)
    dealt = rows.withColumn("_part", F.pmod(F.hash(*rows.columns[-3:]), F.lit(parts)))
    for part in range(first_part, parts):
        dealt.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(target)


def test_backfill_in_any_file_order_equals_the_batch_rule(spark, sf001, scratch_dir, monkeypatch):
    monkeypatch.setattr(late_rule, "BLOCK_OFFSETS", 100)
    split_table(spark, f"{sf001}/txn_ledger.parquet", f"{scratch_dir}/txn_ledger.parquet", 5)
    found = jobs.backfill_fraud_app(spark, scratch_dir, work_dir=f"{scratch_dir}/work", size="1 hour", max_files_per_trigger=1)
    counts = found.where("output = 'window_count'").select("subject", "window_start", "txn_count")
    expected = history.strict_window_counts(spark, sf001, size="1 hour").select("userId", "window_start", "txn_count")
    assert Counter(map(tuple, counts.collect())) == Counter(map(tuple, expected.collect()))


def test_topic_in_any_order_over_restarts_equals_one_run(spark, sf001, scratch_dir, monkeypatch):
    monkeypatch.setattr(late_rule, "BLOCK_OFFSETS", 70)
    once = jobs.velocity_stream_job(spark, sf001, work_dir=f"{scratch_dir}/once", size="1 hour").collect()
    rows = spark.read.parquet(f"{sf001}/txn_wire.parquet")
    for part in (1, 0):  # odd offsets first, even ones after a restart
        rows.where(F.col("offset") % 2 == part).repartition(2).write.mode("append").parquet(f"{scratch_dir}/txn_wire.parquet")
        work = dict(work_dir=f"{scratch_dir}/work", size="1 hour", max_files_per_trigger=6)
        twice = jobs.velocity_stream_job(spark, scratch_dir, **work).collect()
    assert Counter(map(tuple, twice)) == Counter(map(tuple, once))
    late = jobs.stream_late_transaction_report(spark, sf001, work_dir=f"{scratch_dir}/late", size="1 hour")
    workspace = jobs.Workspace(f"{scratch_dir}/work")
    assert Counter(map(tuple, jobs.late_records(spark, workspace).collect())) == Counter(map(tuple, late.collect()))


def test_alert_topic_holds_the_alerts(spark, sf001, scratch_dir):
    work = dict(size="1 day", work_dir=f"{scratch_dir}/work")
    found = jobs.fraud_alert_topic_job(spark, sf001, **work).drop("topic", "key", "value")
    expected = jobs.write_fraud_alerts(spark, sf001, size="1 day", work_dir=f"{scratch_dir}/other")
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, expected.collect()))


def wait_for(read, expected, seconds=90):
    """Poll a running job's named table until it holds the expected rows."""
    end = time.time() + seconds
    while (found := sorted(map(tuple, read()))) != expected:
        assert time.time() < end, found
        time.sleep(0.5)


@pytest.mark.parametrize("job,query,first,second", [
    (jobs.user_count_job, "select userId, txn_count from `user-txn-count-store`", [("A", 3)], [("A", 5), ("B", 1)]),
    (jobs.type_total_stream_job, "select type, total_amount from type_total", [("Credit", 30010.0), ("debit", 10.0)], [("Credit", 60010.0), ("debit", 30.0)]),
    (jobs.materialized_user_window_counts, "select userId, second(window_start), txn_count from user_window_counts", [("A", 0, 3)], [("A", 0, 5), ("B", 10, 1)]),
])
def test_named_tables_follow_a_running_job(spark, scratch_dir, job, query, first, second):
    source = os.path.join(scratch_dir, "topic")
    os.makedirs(source)
    following = write_topic_files(source, LATE_FILES[:1])
    running = {q.id for q in spark.streams.active}
    job(spark, source, work_dir=os.path.join(scratch_dir, "work"), trigger={"processingTime": "1 second"})
    try:
        wait_for(lambda: spark.sql(query).collect(), first)
        write_topic_files(source, LATE_FILES[1:2], following, start_index=1)
        wait_for(lambda: spark.sql(query).collect(), second)
    finally:
        for started in spark.streams.active:
            if started.id not in running:
                started.stop()


@pytest.fixture()
def no_small_tables(spark):
    """Joins as Spark plans them between large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("job", [jobs.item_expansion_job, jobs.item_values_job, jobs.debit_credit_routing_job, jobs.transaction_description_job])
def test_rows_of_one_micro_batch_are_read_by_many_tasks(spark, scratch_dir, no_small_tables, job):
    envelopes(spark, [sample_payload(i % 5) for i in range(200)]).write.parquet(f"{scratch_dir}/txn_wire.parquet")
    result = job(spark, scratch_dir, work_dir=f"{scratch_dir}/work")
    tasks = [r["count"] for r in result.select(F.spark_partition_id().alias("task")).groupBy("task").count().collect()]
    assert sum(tasks) >= 200
    assert max(tasks) < sum(tasks) / 2


def test_window_counts_are_read_without_a_join_by_micro_batch(spark, scratch_dir, no_small_tables):
    write_topic_files(scratch_dir, LATE_FILES)
    result = jobs.velocity_stream_job(spark, scratch_dir, work_dir=f"{scratch_dir}/work")
    assert window_counts(result) == [("A", 0, 4), ("B", 10, 2), ("B", 20, 1)]
    assert "SortMergeJoin" not in result._jdf.queryExecution().toString()


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_tables_are_scanned_once_unless_a_micro_batch_was_replayed(spark, scratch_dir):
    handler = sinks.fan_out({"t": lambda b: b.where("n < 9")}, {"t": scratch_dir + "/t"})
    first = spark.createDataFrame([(1, "a"), (None, None), (1, "a")], "n int, s string")
    handler(first, 0)
    handler(first.where("n = 1"), 1)
    once = sinks.read_table(spark, scratch_dir + "/t", first.schema)
    assert plan(once).count("Scan parquet") == 1 and "Join" not in plan(once)
    assert sorted(map(tuple, once.collect())) == [(0, 1, "a"), (0, 1, "a"), (1, 1, "a"), (1, 1, "a")]
    handler(spark.createDataFrame([(2, None)], first.schema), 1)  # replayed: the later attempt counts
    handler(spark.createDataFrame([(9, "no row is written")], first.schema), 0)
    replayed = sinks.read_table(spark, scratch_dir + "/t", first.schema)
    assert replayed.columns == once.columns
    assert sorted(map(tuple, replayed.collect())) == [(0, 1, "a"), (0, 1, "a"), (1, 2, None)]


def test_micro_batches_hold_only_what_their_outputs_use(spark, scratch_dir, monkeypatch):
    held = []
    start = jobs._start_fan_out
    monkeypatch.setattr(jobs, "_start_fan_out", lambda stream, *a, **b: held.append(stream.columns) or start(stream, *a, **b))
    # The second payload is broken on purpose for the test.
    topic = envelopes(spark, [sample_payload(0), b"{broken", sample_payload(1)], keys=[b"U1", b"\xff", None])
    topic.write.parquet(f"{scratch_dir}/txn_wire.parquet")
    items = jobs.item_expansion_job(spark, scratch_dir, work_dir=f"{scratch_dir}/items")
    assert held == [["partition", "offset", "transactionId", "items", "raw_key", "raw_value", "reason", "is_valid"]]
    assert items.count() == 6
    routed = jobs.debit_credit_routing_job(spark, scratch_dir, work_dir=f"{scratch_dir}/routed")
    assert sorted((r.offset, r.topic, r.key and bytes(r.key)) for r in routed.collect()) == [
        (0, "debit_transactions", b"U1"), (2, "credit_transactions", None)]
    expected = decode_envelopes(topic).where("reason is not null").select("partition", "offset", "raw_key", "raw_value", "reason")
    for work in ("items", "routed"):
        rejected = spark.read.parquet(f"{scratch_dir}/{work}/tables/quarantine").drop("batch_id", "attempt")
        assert list(map(tuple, rejected.collect())) == list(map(tuple, expected.collect())) != []


def test_backfill_reads_the_history_once(spark, scratch_dir):
    rows = [dict(userId=u, type=t, amount=a, event_time=at(s), seq=i) for i, (u, t, a, s) in enumerate(
        [("A", "debit", 1.0, 1), ("A", None, 2.0, 2), (None, "debit", 4.0, 30), ("B", "Debit", 8.0, 3), ("B", "debit", 16.0, 15), ("A", "debit", 32.0, 4)])]
    ledger(spark, rows + rows[:2]).write.parquet(f"{scratch_dir}/txn_ledger.parquet")  # two rows landed twice
    found = jobs.backfill_fraud_app(spark, scratch_dir, work_dir=f"{scratch_dir}/work")
    assert sorted((r.subject, r.total_amount) for r in found.where("output = 'type_total'").collect()) == [("Debit", 8.0), ("debit", 53.0)]
    counts = found.where("output = 'window_count'").withColumnRenamed("subject", "userId")
    assert window_counts(counts) == [("A", 0, 2), ("B", 0, 1), ("B", 10, 1)]
    sources = glob.glob(f"{scratch_dir}/work/checkpoints/*/sources/*/0")
    assert len([s for s in sources if "txn_ledger" in open(s).read()]) == 1
