"""Big-endian binary layouts of the window-count topic.

A window-count record's key is the UTF-8 user id followed by the window start
as 8 big-endian bytes of epoch milliseconds; its value is the count as an
8-byte big-endian signed integer. Both directions use built-in hex functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def long_to_bytes(value: Column) -> Column:
    """8 big-endian bytes of a bigint (two's complement for negatives)."""
    return F.unhex(F.lpad(F.hex(value.cast("bigint")), 16, "0"))


def bytes_to_long(value: Column) -> Column:
    """Signed bigint of 8 big-endian bytes."""
    return F.conv(F.hex(value), 16, -10).cast("bigint")


def window_key(user_id: Column, window_start: Column) -> Column:
    """Key bytes: UTF-8 user id followed by the window start in epoch milliseconds."""
    return F.concat(F.encode(user_id, "UTF-8"), long_to_bytes(F.unix_millis(window_start)))


def key_text(key: Column) -> Column:
    """UTF-8 text of record key bytes; null stays null."""
    return key.cast("string")
