"""Small inputs built by the tests.

The five transactions are the application's published sample; every other
row here is made up for the tests (users, ids, timestamps and payloads).
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from cardflow.schema import ENVELOPE, LEDGER

SAMPLE = [
    ("2634hgsa7", "U1", 5000.0, "India", "debit",
     [("I101", "Earphones", 2000.0, 1), ("I102", "Charger", 1500.0, 1), ("I103", "USB Cable", 1500.0, 1)]),
    ("37826jdaj", "U2", 15000.0, "USA", "credit",
     [("I104", "Laptop", 12000.0, 1), ("I105", "Mouse", 1500.0, 1), ("I106", "Keyboard", 1500.0, 1)]),
    ("384jnbdfs", "U1", 200.0, "India", "debit", [("I107", "Pen", 50.0, 2), ("I108", "Notebook", 100.0, 1)]),
    ("239864dbd", "U3", 25000.0, "UK", "credit", [("I109", "Smart TV", 20000.0, 1), ("I110", "Soundbar", 5000.0, 1)]),
    ("316299djd", "U4", 100000.0, "China", "credit",
     [("I111", "iPhone", 50000.0, 1), ("I112", "MacBook", 40000.0, 1), ("I113", "iPad", 10000.0, 1)]),
]

BASE = dt.datetime(2024, 1, 1, 10, 0, 0)


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def ledger(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Ledger rows from dicts; missing fields are null, ``seq`` defaults to position."""
    full = []
    for i, r in enumerate(rows):
        items = r.get("items")
        full.append(
            (
                r.get("key"),
                r.get("transactionId"),
                r.get("userId"),
                float(r.get("amount", 0.0)),
                r.get("location"),
                r.get("type"),
                None if items is None else [tuple(x) for x in items],
                r.get("event_time", at(i)),
                r.get("seq", i),
                r.get("partition", 0),
            )
        )
    return spark.createDataFrame(full, LEDGER)


def sample_ledger(spark: SparkSession, repeat: int = 1) -> DataFrame:
    rows = []
    for copy in range(repeat):
        for i, (tid, uid, amount, loc, typ, items) in enumerate(SAMPLE):
            rows.append(dict(key=tid, transactionId=tid, userId=uid, amount=amount, location=loc, type=typ,
                             items=items, event_time=at(i), seq=copy * len(SAMPLE) + i))
    return ledger(spark, rows)


def sample_payload(i: int) -> bytes:
    tid, uid, amount, loc, typ, items = SAMPLE[i]
    body = {"transactionId": tid, "userId": uid, "amount": amount, "location": loc, "type": typ,
            "items": [dict(itemId=a, name=b, price=c, quantity=d) for a, b, c, d in items]}
    return json.dumps(body).encode()


def envelopes(spark: SparkSession, values: list[bytes | None], keys: list[bytes | None] | None = None,
              times: list[dt.datetime] | None = None, partitions: list[int] | None = None) -> DataFrame:
    n = len(values)
    keys = keys or [None] * n
    times = times or [at(i) for i in range(n)]
    partitions = partitions or [0] * n
    rows = [(keys[i], values[i], "transactions", partitions[i], i, times[i], 0) for i in range(n)]
    return spark.createDataFrame(rows, ENVELOPE)
