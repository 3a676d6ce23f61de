"""Tumbling windows, the velocity rule and the zero-grace late rule on
made-up rows (seconds after 2024-01-01T10:00:00Z, 10-second windows)."""

from __future__ import annotations

from cardflow.operators import lateness, windows
from samples import at, ledger, sample_ledger


def counts(df):
    return sorted((r.userId, r.window_start.second, r.txn_count) for r in df.collect())


def users_at(spark, pairs, partition=0):
    return ledger(spark, [dict(userId=u, event_time=at(s), seq=i, partition=partition) for i, (u, s) in enumerate(pairs)])


def test_count_three_is_not_an_alert(spark):
    df = users_at(spark, [("A", 0), ("A", 1), ("A", 2)])
    assert counts(windows.user_window_counts(df)) == [("A", 0, 3)]
    assert windows.velocity_alerts(windows.user_window_counts(df)).count() == 0


def test_fourth_record_before_window_end_alerts(spark):
    df = users_at(spark, [("A", 0), ("A", 1), ("A", 2), ("A", 9.999)])
    assert counts(windows.velocity_alerts(windows.user_window_counts(df))) == [("A", 0, 4)]


def test_burst_split_across_windows_escapes(spark):
    df = users_at(spark, [("A", 8), ("A", 9), ("A", 10), ("A", 11)])
    assert counts(windows.user_window_counts(df)) == [("A", 0, 2), ("A", 10, 2)]


def test_updates_alert_on_every_update_above_three(spark):
    df = users_at(spark, [("A", s) for s in range(5)])
    updates = windows.window_count_updates(df).orderBy("seq").collect()
    assert [(u.txn_count, u.is_alert) for u in updates] == [(1, False), (2, False), (3, False), (4, True), (5, True)]
    assert windows.velocity_alerts(windows.user_window_counts(df)).count() == 1


def test_sample_in_one_window_does_not_alert(spark):
    assert windows.velocity_alerts(windows.user_window_counts(sample_ledger(spark))).count() == 0
    doubled = windows.velocity_alerts(windows.user_window_counts(sample_ledger(spark, repeat=2))).collect()
    assert [(r.userId, r.txn_count) for r in doubled] == [("U1", 4)]


def test_null_user_skipped(spark):
    df = ledger(spark, [dict(userId=None, event_time=at(0)), dict(userId="A", event_time=at(1))])
    assert counts(windows.user_window_counts(df)) == [("A", 0, 1)]


LATE_FILES = [
    [("A", 1), ("A", 2), ("A", 3)],
    [("A", 4), ("B", 12), ("A", 5)],
    [("A", 6), ("B", 11)],
    [("A", 7), ("B", 20)],
]


def late_fixture(spark):
    pairs = [p for f in LATE_FILES for p in f]
    return users_at(spark, pairs)


def test_strict_rule_counts(spark):
    strict = counts(lateness.strict_window_counts(late_fixture(spark)))
    assert strict == [("A", 0, 4), ("B", 10, 2), ("B", 20, 1)]
    plain = counts(windows.user_window_counts(late_fixture(spark)))
    assert plain == [("A", 0, 7), ("B", 10, 2), ("B", 20, 1)]


def test_late_report_and_kept_rows_cover_everything(spark):
    late = lateness.late_transactions(late_fixture(spark)).orderBy("seq").collect()
    assert [(r.userId, r.event_time.second, r.stream_time.second) for r in late] == [("A", 5, 12), ("A", 6, 12), ("A", 7, 12)]
    kept = lateness.drop_late_transactions(late_fixture(spark)).count()
    assert kept + len(late) == sum(len(f) for f in LATE_FILES)


def test_clock_domains_are_separate(spark):
    first = users_at(spark, [("A", 1), ("B", 12)], partition=0)
    second = ledger(spark, [dict(userId="A", event_time=at(5), seq=10, partition=1)])
    late = lateness.late_transactions(first.unionByName(second)).count()
    assert late == 0


def test_bucketed_late_rule_matches_single_bucket(spark):
    df = late_fixture(spark)
    single = counts(lateness.strict_window_counts(df))
    split = counts(lateness.strict_window_counts(df, rows_per_bucket=2))
    assert single == split
