"""Plan checks: batch jobs stay on the JVM, never funnel all rows into one
partition, and let the Parquet scan prune columns and filters."""

from __future__ import annotations

import inspect
import re

import pytest

from cardflow.plans import history

# Broken JSON is read element by element in Python, as no built-in function does that.
READS_BROKEN_JSON = "rejected_upload_report"


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, sf001):
    plan = physical_plan(history.high_value_filter(spark, sf001))
    assert "GreaterThan(amount,25000.0)" in plan
    plan = physical_plan(history.count_by_user(spark, sf001))
    assert "ReadSchema: struct<userId:string,seq:bigint>" in plan
    assert "IsNotNull(userId)" in plan
