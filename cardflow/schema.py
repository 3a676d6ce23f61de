"""Schemas and rule defaults shared by every job.

A transaction is a JSON object with six fields; its ``items`` list holds
objects with four fields. Records travel in Kafka-style envelopes
(``key``, ``value``, ``topic``, ``partition``, ``offset``, ``timestamp``).
Schemas are always given explicitly, never inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Field names of the wire payload, in their published order.
TRANSACTION_FIELDS = ["transactionId", "userId", "amount", "location", "type", "items"]
ITEM_FIELDS = ["itemId", "name", "price", "quantity"]

ITEM = T.StructType(
    [
        T.StructField("itemId", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.IntegerType()),
    ]
)
ITEMS = T.ArrayType(ITEM)
ITEMS_DDL = "array<struct<itemId:string,name:string,price:double,quantity:int>>"

TRANSACTION = T.StructType(
    [
        T.StructField("transactionId", T.StringType()),
        T.StructField("userId", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("location", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("items", ITEMS),
    ]
)

ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

LEDGER = T.StructType(
    [T.StructField("key", T.StringType())]
    + list(TRANSACTION.fields)
    + [
        T.StructField("event_time", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("partition", T.IntegerType()),
    ]
)

TRANSACTION_FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("uploaded_at", T.TimestampType()),
    ]
)

USER_COUNT_STORE = T.StructType(
    [
        T.StructField("userId", T.StringType()),
        T.StructField("txn_count", T.LongType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

TYPE_TOTAL_STORE = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

# Rule defaults: thresholds, window size and alert count.
HIGH_VALUE_THRESHOLD = 25000.0  # alert strictly above this amount
LOW_VALUE_THRESHOLD = 10000.0  # drop strictly below this amount
WINDOW_SIZE = "10 seconds"  # tumbling, epoch-aligned, zero grace
MAX_COUNT = 3  # velocity alert when a window holds more than this

# Topic names used by the application.
TRANSACTIONS_TOPIC = "transactions"
DEBIT_TOPIC = "debit_transactions"
CREDIT_TOPIC = "credit_transactions"
WINDOW_COUNTS_TOPIC = "user-txn-counts"
ALERTS_TOPIC = "fraud-alerts"
USER_COUNT_STORE_NAME = "user-txn-count-store"
