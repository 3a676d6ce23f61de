"""Every named job of the library, by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardflow.plans import history, publish, topic, uploads, window_log
from cardflow.streaming import jobs

_MODULES = (history, topic, uploads, window_log, publish, jobs)
_HELPERS = {"decoded_topic", "valid_transactions", "land_decoded", "window_count_envelopes", "send_transactions",
            "workspace", "run_landing", "quarantined_records", "late_records"}


def named_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Job name to function ``(spark, data_dir, **options) -> DataFrame``."""
    found: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in _MODULES:
        for name, value in vars(module).items():
            if (
                callable(value)
                and getattr(value, "__module__", None) == module.__name__
                and not name.startswith("_")
                and name not in _HELPERS
                and isinstance(value, type(named_jobs))
            ):
                found[name] = value
    return dict(sorted(found.items()))
