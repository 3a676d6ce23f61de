"""Mixing sources to target weights by systematic sampling.

Each document of a source is expected ``target / source size`` times. The
running sum of these expectations, shifted by one random offset per source, is
cut at the integers: a document is taken once for each integer its step
crosses. Documents of a source are walked in order of size, so that the words
taken stay close to the target whatever the spread of sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.llm.tables import row_without, saved, word_count

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
ROWS_PER_SLICE = 200_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words each source should give to a mix as large as all sources together.

    ``sizes`` has one row per ``source`` with ``source_size``. Weights repeat
    along the sources in code-point order, null last. A target stops at
    ``max_repeats`` times its source; the excess is shared again by weight.
    Sources are settled in the order in which they reach that limit, so one
    running sum over this small table finds the final share.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights))) + 1).cast("double"))
    limit = F.col("source_size") * max_repeats
    fill = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    shared = weighted.withColumns(
        {
            "limit": limit,
            "left": F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0)),
            "open": F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)),
        }
    ).withColumn("level", F.col("left") / F.col("open"))
    full = F.col("limit") <= F.col("level") * F.col("weight")
    level = F.min(F.when(~full, F.struct(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source", "level"))).over(everything)["level"]
    return shared.withColumn("target", F.when(full, F.col("limit").cast("double")).otherwise(level * F.col("weight"))).select(
        "source", "source_size", "target"
    )


def _mixed_rows(docs: DataFrame, size: Column, id_col: str, source_col: str, weights: tuple[float, ...], max_repeats: int, seed: int) -> DataFrame:
    """Each row of ``docs`` as a struct ``row``, with its place in the mix."""
    rows = docs.select(
        F.struct(*docs.columns).alias("row"), size.alias("size"), F.xxhash64(F.lit(seed), F.col(id_col)).alias("order"), F.col(id_col).alias("id"),
        # Never null, so that the window and the join below share one layout.
        F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit("")).alias("place"),
    )
    # Slices of a size class follow the order of the hashes, so where they are
    # cut changes the layout of the work, never the result.
    slices = max(1, docs.count() // ROWS_PER_SLICE)
    cell = ["place", "class", "slice"]
    rows = rows.withColumns(
        {"class": F.floor(64 * F.log2(F.col("size") + 1)).cast("int"), "slice": F.floor((F.shiftrightunsigned("order", 33) * slices) / F.lit(1 << 31)).cast("int")}
    )
    cells = saved(rows.groupBy(*cell).agg(F.count("*").alias("rows"), F.sum("size").alias("words")))
    source = F.when(F.col("place") != "", F.expr("substring(place, 2)"))
    sizes = cells.groupBy("place").agg(F.sum("words").alias("source_size")).select(source.alias("source"), "source_size")
    targets = source_targets(sizes, weights, max_repeats).select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("place"), "source_size", "target")
    earlier = Window.partitionBy("place").orderBy("class", "slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.withColumn("start", F.coalesce(F.sum("rows").over(earlier), F.lit(0))).join(targets, "place").select(
        *cell, "start", "source_size", "target", F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0)).alias("rate")
    )
    within = Window.partitionBy(*cell).orderBy(F.shiftrightunsigned("order", 1), "order", "id", "size")
    offset = F.pmod(F.xxhash64(F.lit(seed), F.lit("offset"), source), F.lit(1 << 20)) / F.lit(float(1 << 20))
    step = lambda k: F.floor(k * F.col("rate") + offset)
    at = F.col("start") + F.col("k")
    return rows.withColumn("k", F.row_number().over(within)).join(starts, cell).withColumn("copies", (step(at) - step(at - 1)).cast("long"))


def mix_sources(
    docs: DataFrame,
    size: Column,
    id_col: str = "doc_id",
    source_col: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """``docs`` with ``mix_size``, ``mix_source_size``, ``mix_target`` and
    ``mix_copies``, the times the mix takes the row (0 to ``max_repeats``).
    Columns of ``docs`` with these names are replaced.

    The outcome depends only on the rows and ``seed``. Rows of size 0 are
    taken like others; sources without words have target 0 and give no copies.
    Null ids and repeated rows are ordinary rows; an empty table stays empty.
    """
    found = {"mix_size": "size", "mix_source_size": "source_size", "mix_target": "target", "mix_copies": "copies"}
    mixed = _mixed_rows(docs, size, id_col, source_col, weights, max_repeats, seed)
    return mixed.select(*row_without(docs, list(found)), *(F.col(c).alias(name) for name, c in found.items()))


def mixed_documents(
    docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", source_col: str = "source",
    weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 0,
) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as the mix takes it, with its columns as they are."""
    mixed = _mixed_rows(docs, word_count(F.col(text_col)), id_col, source_col, weights, max_repeats, seed).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
