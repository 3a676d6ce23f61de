"""Stores carried forward by day, and runs of landed offsets."""

from __future__ import annotations

import datetime as dt

import pytest

from cardflow.operators import rollforward
from cardflow.operators.landing import landed_runs
from samples import at


def test_unfinished_day_is_run_again_and_old_day_refused(spark, scratch_dir):
    start = spark.createDataFrame([("user_count", "a", 5.0, at(0))], "store string, subject string, value double, updated_at timestamp")
    records = spark.createDataFrame([("a", None, 1.0, at(60)), ("b", None, 1.0, at(90_000))], "userId string, type string, amount double, event_time timestamp")
    changes = rollforward.daily_changes(records)
    days = [row.day for row in changes.select("day").distinct().orderBy("day").collect()]
    # A version without its line in the commits stands for a run that broke off.
    start.write.parquet(f"{scratch_dir}/versions/{days[0]}-broken")
    for day in days:
        rollforward.roll_day(spark, scratch_dir, start, day, changes.where(changes.day == day))
    found = {(r.subject, r.opening, r.change, r.closing) for r in rollforward.movements(spark, scratch_dir).collect()}
    assert found == {("a", 5.0, 1.0, 6.0), ("b", 0.0, 1.0, 1.0)}
    with pytest.raises(ValueError, match="older"):
        rollforward.roll_day(spark, scratch_dir, start, days[0] - dt.timedelta(days=1), changes)


def test_runs_copies_and_gaps(spark):
    offsets = [0, 1, 1, 2, 3, 6, 7, 12]
    rows = spark.createDataFrame([("t", 0, o, at(o)) for o in offsets], "landing string, partition int, offset long, timestamp timestamp")
    runs = landed_runs(rows, offsets_per_block=3).orderBy("first_offset").collect()
    assert [(r.first_offset, r.last_offset, r.missing_before, r.n_copies) for r in runs] == [(0, 3, 0, 1), (6, 7, 2, 0), (12, 12, 4, 0)]
    assert [r.last_time for r in runs] == [at(3), at(7), at(12)]
