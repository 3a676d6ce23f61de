"""Compare a Spark result with rows from DuckDB, ignoring row order.

Values are normalised so both engines' types meet: timestamps become UTC
instants, doubles are compared to 9 significant digits (sums may add in a
different order), structs and lists become tuples.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = [
    "txn_wire",
    "txn_ledger",
    "txn_files",
    "window_count_wire",
    "counted_txn_wire",
    "user_count_store",
    "type_total_store",
]


def normalise(value):
    if value is None:
        return ("<null>",)
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if value == 0:
            return "0"
        # Sums of cents often end in a 5 just behind the last digit kept.
        return f"{value * (1 + 1e-12):.9g}"
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, Row):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def spark_rows(df: DataFrame) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in df.collect())


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    rows = Counter(tuple(normalise(v) for v in row) for row in result.fetchall())
    return names, rows


def differences(df: DataFrame, sql: str, data_dir: str) -> str | None:
    """None when the rows agree, else a short description of the difference."""
    names, expected = duckdb_rows(sql, data_dir)
    if [n.lower() for n in names] != [c.lower() for c in df.columns]:
        return f"columns differ: spark {df.columns} reference {names}"
    got = spark_rows(df)
    if got == expected:
        return None
    missing = list((expected - got).elements())[:3]
    extra = list((got - expected).elements())[:3]
    return (
        f"rows differ: spark {sum(got.values())} reference {sum(expected.values())}; "
        f"missing {missing}; unexpected {extra}"
    )
