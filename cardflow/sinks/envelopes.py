"""Write records to a topic in its envelope layout.

A destination is either a Kafka topic (pass ``kafka_options`` with at least
``kafka.bootstrap.servers``; each row's ``topic`` column picks the topic) or
a Parquet folder of envelopes partitioned by topic. A folder destination
must not exist yet: a job that is run again refuses to write a second copy
rather than adding rows or deleting what is there.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cardflow.functions.payload import transaction_json


def encode_transactions(df: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One JSON text per record in the topic's wire format, as ``value``."""
    return df.select(*(carry or []), transaction_json().alias("value"))


def to_envelopes(df: DataFrame, key: Column, topic: Column, carry: list[str] | None = None) -> DataFrame:
    """Envelope rows: ``key`` and ``value`` as UTF-8 bytes plus the ``topic``."""
    return df.select(
        *(carry or []),
        F.encode(key, "UTF-8").alias("key"),
        F.encode(transaction_json(), "UTF-8").alias("value"),
        topic.alias("topic"),
    )


@dataclass(frozen=True)
class WriteReport:
    """Where records went and how many were sent."""

    destination: str
    records: int


def write_envelopes(
    envelopes: DataFrame,
    destination: str,
    *,
    kafka_options: dict[str, str] | None = None,
    partition_by_topic: bool = True,
) -> WriteReport:
    """Write envelope rows and report how many were sent.

    The count comes from an observed metric of the same job, so the records
    are not read twice.
    """
    observation = Observation("sent")
    observed = envelopes.observe(observation, F.count(F.lit(1)).alias("records"))
    if kafka_options:
        observed.select("key", "value", "topic").write.format("kafka").options(**kafka_options).save()
    else:
        writer = observed.write.mode("errorifexists")
        if partition_by_topic:
            writer = writer.partitionBy("topic")
        writer.parquet(destination)
    return WriteReport(destination, int(observation.get.get("records", 0)))
