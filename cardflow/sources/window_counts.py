"""Read the window-count topic back into typed rows.

A record is well formed when its key holds a user id and an 8-byte window
start aligned to the window size, the user part is valid UTF-8 and the value
is exactly 8 bytes. Malformed records are set aside, not decoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions.binary import bytes_to_long

WINDOW_MILLIS = 10_000
#: Window starts of the years 1 to 9999; other values are no time at all.
FIRST_START, LAST_START = -62_135_596_800_000, 253_402_214_400_000


def _start_millis():
    return bytes_to_long(F.expr("substring(key, length(key) - 7, 8)"))


def _user_text():
    return F.expr("substring(key, 1, length(key) - 8)").cast("string")


def well_formed(window_millis: int = WINDOW_MILLIS):
    """True for a record whose key and value follow the window-count layout."""
    return F.coalesce(
        (F.length("key") >= 9)
        & (F.pmod(_start_millis(), F.lit(window_millis)) == 0)
        & _start_millis().between(FIRST_START, LAST_START)
        & F.is_valid_utf8(_user_text())
        & (F.length("value") == 8),
        F.lit(False),
    )


def decode_window_count_records(envelopes: DataFrame, window_millis: int = WINDOW_MILLIS) -> DataFrame:
    """Well-formed window-count records: user, window bounds, count and send time."""
    start_ms = _start_millis()
    return envelopes.filter(well_formed(window_millis)).select(
        "partition",
        "offset",
        _user_text().alias("userId"),
        F.timestamp_millis(start_ms).alias("window_start"),
        F.timestamp_millis(start_ms + F.lit(window_millis)).alias("window_end"),
        bytes_to_long(F.col("value")).alias("txn_count"),
        "timestamp",
    )


def malformed_window_counts(envelopes: DataFrame, window_millis: int = WINDOW_MILLIS) -> DataFrame:
    """Envelopes of the window-count topic that cannot be decoded, set aside as they are."""
    return envelopes.filter(~well_formed(window_millis))


def latest_window_counts(records: DataFrame) -> DataFrame:
    """Each window's count from its record with the greatest offset.

    Counts of one window only rise, and intermediate updates may have been
    merged away, so the latest record is the only dependable value. A
    ``max_by`` aggregate keeps this to one partial-aggregated shuffle.
    """
    latest = records.groupBy("userId", "window_start").agg(
        F.max_by(F.struct("window_end", "txn_count"), F.struct("offset", "partition")).alias("last")
    )
    return latest.select("userId", "window_start", "last.window_end", "last.txn_count")
