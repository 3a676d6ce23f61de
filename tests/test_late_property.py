"""Property: the zero-grace rule computed with arrival-order buckets of any
size equals a direct record-by-record simulation. Records are made up."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from cardflow.operators import lateness
from samples import at, ledger

record = st.tuples(st.sampled_from(["A", "B", "C", None]), st.integers(0, 60), st.integers(0, 2))


def simulate(records, size=10):
    """Walk records in arrival order; per partition keep the greatest earlier time."""
    stream_time, late = {}, set()
    for seq, (user, second, partition) in enumerate(records):
        if user is None:
            continue
        end = (second // size + 1) * size
        seen = stream_time.get(partition)
        if seen is not None and end <= seen:
            late.add(seq)
        stream_time[partition] = max(seen if seen is not None else second, second)
    return late


@settings(max_examples=10, deadline=None)
@given(st.lists(record, min_size=1, max_size=40), st.sampled_from([2, 5, 1000]))
def test_bucketed_rule_matches_simulation(spark, records, per_bucket):
    df = ledger(spark, [dict(userId=u, event_time=at(s), partition=p, seq=i) for i, (u, s, p) in enumerate(records)])
    late = {r.seq for r in lateness.late_transactions(df, rows_per_bucket=per_bucket).collect()}
    kept = lateness.drop_late_transactions(df, rows_per_bucket=per_bucket).count()
    assert late == simulate(records)
    assert kept + len(late) == sum(1 for u, _, _ in records if u is not None)
