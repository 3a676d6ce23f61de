"""Reading corpus tables and cutting lineage through shared storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.session import run_dir, table_path

#: A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The Parquet table ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(table_path(data_dir, table))


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read from
    there, so that a lost executor costs a re-read instead of a recomputation."""
    path = run_dir(df.sparkSession, "corpus")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(id: Column, text: Column) -> Column:
    """Digest by which a row is found again, as ids may be missing or repeated.
    Rows of one id and text have the same; it is never null."""
    return F.md5(F.concat_ws("\n", F.coalesce(id.cast("string"), F.lit("")), text))


def row_without(docs: DataFrame, results: list[str]) -> list[str]:
    """Columns of a struct ``row`` that keeps ``docs``, but for those named like a result."""
    return [f"row.`{c}`" for c in docs.columns if c.lower() not in results]


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


#: A key with more rows than this is joined without a shuffle.
COMMON_ROWS = 1_000_000


def join_common(rows: DataFrame, table: DataFrame, key: str, count: str, common_rows: int = COMMON_ROWS) -> DataFrame:
    """``rows`` left-joined to ``table``, which has one row for each ``key`` and in
    ``count`` the number of rows that have it.

    Keys of more than ``common_rows`` rows would each fill one task. There is at
    most one of them for every ``common_rows`` rows, few enough to send to every
    task, and their rows are dealt out by hash.
    """
    values = [c for c in table.columns if c != key]
    table = saved(table)
    common = table.where(F.col(count) > common_rows).select(F.col(key).alias("_common"), F.struct(*values).alias("_value"))
    marked = rows.join(F.broadcast(common), F.col(key) == F.col("_common"), "left")
    rest = table.where(F.col(count) <= common_rows).select(F.col(key).alias("_rest"), F.struct(*values).alias("_other"))
    spread = F.when(F.col("_common").isNull(), F.col(key)).otherwise(F.unhex(F.md5(F.to_json(F.struct(*rows.columns)))))
    found = marked.withColumn("_place", spread).join(rest, F.col("_place") == F.col("_rest"), "left")
    return found.select(*rows.columns, F.coalesce("_value", "_other").alias("_found")).select(*rows.columns, *[F.col(f"_found.{c}").alias(c) for c in values])
