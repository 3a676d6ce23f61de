"""Load uploaded JSON documents, each one array of transactions.

A document is valid when, after an optional byte-order mark and white space,
it is exactly one JSON array whose elements all decode as valid transactions.
Any error rejects the whole document. Elements are decoded as rows; the verdict
of a document is added up from them and joined back by file name.

For the sender of a rejected document, ``first_faults`` finds the place of its
first fault, also where the text is no JSON as a whole.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions.payload import MALFORMED_JSON, decode_frame, decode_variant_frame, keep_last_of_repeated_keys, parse_json

_BOM = "﻿"


def _parsed_documents(files: DataFrame) -> DataFrame:
    keep_last_of_repeated_keys(files.sparkSession)
    parsed = parse_json(F.regexp_replace(F.col("body"), f"^{_BOM}", ""))
    return files.select("file_name", "uploaded_at", "body", parsed.alias("_doc")).withColumn(
        "_elements", F.try_variant_get(F.col("_doc"), "$", "array<variant>")
    )


def decode_documents(files: DataFrame) -> DataFrame:
    """One row per element of every file with the decoded transaction, plus the
    file's ``status`` and first ``reason``; a file that is not a JSON array, or
    an empty one, gives one row with a null ``pos``.

    Elements are decoded as rows, so a large file is decoded by the same
    stages as topic payloads. The verdict per file is a partial-aggregated
    group-by joined back on the file name, so a file holding most of the
    elements is neither sorted nor collected in one task.
    """
    documents = _parsed_documents(files)
    rows = documents.select(
        "file_name",
        "uploaded_at",
        F.when(F.col("_doc").isNull(), F.lit("malformed_json"))
        .when(F.col("_elements").isNull(), F.lit("not_an_array"))
        .alias("_file_reason"),
        F.posexplode_outer("_elements").alias("pos", "_element"),
    )
    decoded = decode_variant_frame(rows, "_element")
    reason = F.coalesce(F.col("_file_reason"), F.when(F.col("pos").isNotNull(), F.col("tx.reason")))
    judged = decoded.select("file_name", "uploaded_at", F.col("pos").cast("int").alias("pos"), "tx", reason.alias("_reason"))
    verdicts = judged.groupBy("file_name").agg(
        F.min_by("_reason", F.when(F.col("_reason").isNotNull(), F.coalesce(F.col("pos"), F.lit(-1)))).alias("reason")
    )
    return judged.drop("_reason").join(verdicts, "file_name").select(
        "file_name",
        "uploaded_at",
        "pos",
        "tx",
        F.when(F.col("reason").isNotNull(), F.lit("rejected")).otherwise(F.lit("published")).alias("status"),
        "reason",
    )


def explode_documents(documents: DataFrame) -> DataFrame:
    """One row per transaction of each valid file: ``file_name``, ``pos`` and the fields."""
    valid = documents.filter((F.col("status") == "published") & F.col("pos").isNotNull())
    return valid.select(
        "file_name",
        "pos",
        "tx.transactionId",
        "tx.userId",
        "tx.amount",
        "tx.location",
        "tx.type",
        "tx.items",
    )


def read_transactions_json(files: DataFrame) -> DataFrame:
    """Typed rows of every valid uploaded file; rejected files give no rows."""
    return explode_documents(decode_documents(files))


def file_verdicts(documents: DataFrame) -> DataFrame:
    """One row per file: ``status``, first ``reason`` and the number of transactions."""
    return documents.groupBy("file_name").agg(
        F.first("status").alias("status"),
        F.first("reason").alias("reason"),
        F.count("pos").alias("n_transactions"),
    )


def rejected_documents(files: DataFrame) -> DataFrame:
    """The files that were rejected whole, with the first reason found."""
    return file_verdicts(decode_documents(files)).filter(F.col("status") == "rejected").select("file_name", "reason")


NOT_AN_ARRAY = "not_an_array"
_SPACE = re.compile(r"[ \t\r\n]*")
_SCALAR_GOES_ON = re.compile(r"[^ \t\r\n,\]]|\Z")
_ELEMENTS_PER_BATCH = 10_000


def array_elements(body: str) -> Iterator[tuple[int, str | None, str | None]]:
    """(position, text, fault) of each element of a JSON array, read up to where
    its syntax breaks; there the text is None and ``fault`` says why."""

    def no_constant(name: str) -> None:
        raise ValueError(f"{name} is not JSON")

    decoder = json.JSONDecoder(parse_constant=no_constant, parse_int=len, parse_float=len)
    skip = lambda at: _SPACE.match(body, at).end()
    at, pos = skip(1 if body.startswith(_BOM) else 0), 0
    if body[at : at + 1] != "[":
        yield 0, None, NOT_AN_ARRAY
        return
    at = skip(at + 1)
    closed = body[at : at + 1] == "]"
    while not closed:
        try:
            end = decoder.raw_decode(body, at)[1]
        except (ValueError, RecursionError):
            break
        if body[at] not in '{["' and _SCALAR_GOES_ON.match(body, end):
            break
        yield pos, body[at:end], None
        pos, at = pos + 1, skip(end)
        closed = body[at : at + 1] == "]"
        if not closed and body[at : at + 1] != ",":
            break
        at = at if closed else skip(at + 1)
    if not closed or skip(at + 1) < len(body):
        yield pos, None, MALFORMED_JSON


def _split_documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns, rows = ["file_name", "uploaded_at", "pos", "element", "fault"], []
    for batch in batches:
        for name, uploaded_at, body in zip(batch["file_name"], batch["uploaded_at"], batch["body"]):
            for element in array_elements(body or ""):
                rows.append((name, uploaded_at, *element))
                if len(rows) >= _ELEMENTS_PER_BATCH:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
    yield pd.DataFrame(rows, columns=columns)


def first_faults(files: DataFrame) -> DataFrame:
    """The rejected documents with the position of the first failing element,
    ``pos``, and the ``reason``: ``not_an_array``, ``malformed_json`` where the
    syntax breaks, or what is wrong with a complete element.

    Documents that parse as a whole are judged by the decoder alone. Only the
    others are read element by element in Python, up to the break; their
    elements then pass through the same decoder. A null body is an empty text.
    """
    documents = _parsed_documents(files)
    place = ["file_name", "uploaded_at", "pos"]
    whole = decode_variant_frame(
        documents.where(F.col("_elements").isNotNull()).select("file_name", "uploaded_at", F.posexplode("_elements").alias("pos", "_element")),
        "_element",
    ).select(*place, "tx.reason")
    broken = documents.where(F.col("_elements").isNull()).select("file_name", "uploaded_at", "body")
    elements = broken.mapInPandas(_split_documents, "file_name string, uploaded_at timestamp, pos int, element string, fault string")
    judged = decode_frame(elements.withColumn("_missing", F.col("element").isNull()), "element", "_missing")
    faults = whole.unionByName(judged.select(*place, F.coalesce("fault", "tx.reason").alias("reason"))).where(F.col("reason").isNotNull())
    return faults.groupBy("file_name", "uploaded_at").agg(F.min("pos").alias("pos"), F.min_by("reason", "pos").alias("reason"))
