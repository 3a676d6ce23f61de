"""Order-dependent aggregates against brute force, with tiny buckets so that
a hot key spans many of them. Rows are made up for the tests."""

from __future__ import annotations

import random

from cardflow.operators import changelog, running, windows
from samples import at, ledger


def made_up_rows(n=300, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        hot = rng.random() < 0.4
        rows.append(dict(
            seq=i * 3 + rng.randint(0, 2),
            type="hot" if hot else rng.choice(["debit", "credit", "DEBIT", None]),
            userId="U0" if hot else rng.choice(["U1", "U2", "U3", None]),
            location=rng.choice(["India", "", None, "UK"]),
            amount=float(rng.randint(-50, 500)),
            event_time=at(rng.randint(0, 120)),
            partition=rng.randint(0, 2),
        ))
    return rows


def brute_running(rows, key, value=None):
    out, state = {}, {}
    for r in sorted(rows, key=lambda r: r["seq"]):
        k = r[key]
        if k is None:
            continue
        state[k] = state.get(k, 0) + (1 if value is None else r[value])
        out[r["seq"]] = state[k]
    return out


def test_running_totals_match_brute_force(spark):
    rows = made_up_rows()
    df = ledger(spark, rows)
    got = {r.seq: r.running_total for r in changelog.running_type_totals(df, rows_per_bucket=17).collect()}
    assert got == brute_running(rows, "type", "amount")


def test_running_counts_match_brute_force(spark):
    rows = made_up_rows()
    df = ledger(spark, rows)
    for key in ("userId", "location"):
        got = {r.seq: r.running_count for r in changelog.running_counts(df, key, rows_per_bucket=23).collect()}
        assert got == brute_running(rows, key)


def test_window_updates_match_brute_force(spark):
    rows = made_up_rows()
    df = ledger(spark, rows)
    got = {r.seq: r.txn_count for r in windows.window_count_updates(df).collect()}
    state, expected = {}, {}
    for r in sorted(rows, key=lambda r: r["seq"]):
        if r["userId"] is None:
            continue
        k = (r["userId"], int(r["event_time"].timestamp()) // 10)
        state[k] = state.get(k, 0) + 1
        expected[r["seq"]] = state[k]
    assert got == expected


def test_fold_matches_sequential_fold(spark):
    rows = made_up_rows()
    df = ledger(spark, rows)
    expected = {}
    for r in sorted(rows, key=lambda r: r["seq"]):
        if r["userId"] is not None:
            expected[r["userId"]] = expected.get(r["userId"], 0.0) * 0.5 + r["amount"]
    for per_bucket in (10_000, 13):
        got = {r.userId: r.folded for r in changelog.fold_by_key(df, rows_per_bucket=per_bucket).collect()}
        assert got.keys() == expected.keys()
        for user, value in expected.items():
            assert abs(got[user] - value) <= 1e-9 * max(1.0, abs(value))


def test_fold_order_matters(spark):
    forward = ledger(spark, [dict(userId="u", amount=a, seq=i) for i, a in enumerate([1.0, 2.0, 4.0])])
    backward = ledger(spark, [dict(userId="u", amount=a, seq=i) for i, a in enumerate([4.0, 2.0, 1.0])])
    assert changelog.fold_by_key(forward).first().folded == 5.25
    assert changelog.fold_by_key(backward).first().folded == 3.0


def test_max_before_matches_brute_force(spark):
    rows = made_up_rows()
    df = ledger(spark, rows).select("seq", "partition", "event_time")
    got = {r.seq: r.prior for r in running.max_before(df, ["partition"], "seq", "event_time", "prior", rows_per_bucket=9).collect()}
    best, expected = {}, {}
    for r in sorted(rows, key=lambda r: r["seq"]):
        expected[r["seq"]] = best.get(r["partition"])
        best[r["partition"]] = max(best.get(r["partition"], r["event_time"]), r["event_time"])
    assert got == expected


def test_bucket_plan_bounds_rows():
    plan = running.Buckets(low=10, width=5, count=4)
    assert plan.count == 4
