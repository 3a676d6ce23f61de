"""Connected components of a large link table.

Alternating star contraction: every node points at the smallest node it can
see, large neighbours first, small ones next, until no link moves. Each pass
is two aggregations and two joins, so no component is ever held by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.llm.tables import saved


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))


def component_roots(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` has columns ``a`` and ``b`` of one orderable type, in either
    direction; loops, repeated links and nulls are ignored. Returns ``node``
    and ``root`` for every node except the roots themselves; an empty table
    gives an empty result.
    """
    links = saved(links.where("a <> b").select("a", "b").distinct())
    before = _signature(links)
    while before[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (
            both.join(_smallest_neighbour(both), "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .distinct()
        )
        low = _smallest_neighbour(large)
        small = (
            large.join(low, "a")
            .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link"))
            .select("link.*")
            .where("a <> b")
            .distinct()
        )
        links = saved(small)
        after = _signature(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
