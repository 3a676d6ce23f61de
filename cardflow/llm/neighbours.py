"""Nearest neighbours of a query set by blocked int8 matrix products.

Vectors are packed into blocks and the blocks dealt into groups; every query
block visits every group and meets each block there as one tile. Inside a tile
an int8 product gives all distances at once, with a bound on the rounding
error. Only pairs whose smallest possible distance can still reach a query's
best ``k`` are computed again from the original vectors in double precision.
Heaps merge the best of each query, first over the tiles of a task, then over
all tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from heapq import nsmallest

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUERIES_PER_BLOCK = 1024
VECTORS_PER_BLOCK = 4096
#: Query blocks whose best pairs a task merges before it hands them on.
QUERY_BLOCKS_HELD = 64
PAIRS_SCHEMA = "query_id long, vec_id long, score double"

#: Query id, found id, distance.
Pair = tuple[int, int, float]


def _blocks(vectors: DataFrame, id_col: str, vector_col: str, rows: int, per: str) -> DataFrame:
    """Packed blocks of ``rows`` vectors of one length: ``dim``, ``ids`` and
    ``data`` (their doubles), prefixed by ``per``. Unusable vectors are left out."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, tuple[list, list]] = {}

        def block(dim: int) -> pd.DataFrame:
            ids, data = held.pop(dim)
            return pd.DataFrame({"dim": [dim], "ids": [np.array(ids, "<i8").tobytes()], "data": [np.stack(data).tobytes()]})

        for batch in batches:
            for key, vector in zip(batch["id"], batch["vector"]):
                vector = np.asarray(vector, "<f8")
                if not np.isfinite(vector).all() or not vector.any():
                    continue
                ids, data = held.setdefault(len(vector), ([], []))
                ids.append(key)
                data.append(vector)
                if len(ids) == rows:
                    yield block(len(vector))
        for dim in list(held):
            yield block(dim)

    usable = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    )
    packed = usable.mapInPandas(pack, "dim int, ids binary, data binary")
    return packed.select(*(F.col(c).alias(f"{per}_{c}") for c in packed.columns))


def _rounded(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes of each row, their scale, and the length of what rounding lost."""
    scale = np.abs(data).max(1, keepdims=True) / 127
    scale[scale == 0] = 1  # vectors so small that a 127th of them is zero
    codes = np.rint(data / scale).astype(np.int8)
    return codes, scale, np.linalg.norm(data - codes * scale, axis=1)


def best_pairs(found: Iterable[Pair], k: int) -> dict[int, list[tuple[float, int]]]:
    """The ``k`` nearest ids of each query, as (distance, id) in order. An id
    found several times counts once, at its smallest distance."""
    distances: dict[int, dict[int, float]] = defaultdict(dict)
    for query, near, distance in found:
        own = distances[query]
        own[near] = min(distance, own.get(near, np.inf))
    return {query: nsmallest(k, ((distance, near) for near, distance in own.items())) for query, own in distances.items()}


def tile_neighbours(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[Pair]:
    """The ``k`` nearest of ``vectors`` for each query, itself excluded."""
    (qc, qs, q_lost), (vc, vs, v_lost) = _rounded(queries), _rounded(vectors)
    # Sums of int8 products stay exact in float32 up to 1,040 dimensions, in float64 always.
    exact = np.float32 if queries.shape[1] * 127 * 127 < 1 << 24 else np.float64
    product = (qc.astype(exact) @ vc.astype(exact).T).astype(np.float64) * qs * vs.T
    q_norm, v_norm = np.linalg.norm(qc * qs, axis=1), np.linalg.norm(vc * vs, axis=1)
    about = np.sqrt(np.maximum(q_norm[:, None] ** 2 + v_norm**2 - 2 * product, 0))
    # The triangle inequality bounds the true distance; the last term covers float rounding.
    slack = q_lost[:, None] + v_lost + 1e-7 * (q_norm[:, None] + v_norm)
    own = query_ids[:, None] == ids
    most = np.where(own, np.inf, about + slack)
    # Copies of an id fill one place, so k other ids must lie within reach.
    rank = k - 1 + len(ids) - len(np.unique(ids))
    reach = np.partition(most, rank, axis=1)[:, rank] if len(ids) > rank else np.full(len(query_ids), np.inf)
    found = []
    for row, passed in enumerate((about - slack <= reach[:, None]) & ~own):
        at = np.flatnonzero(passed)
        true = np.sqrt(((vectors[at] - queries[row]) ** 2).sum(1))
        order = np.lexsort((ids[at], true))
        first = np.sort(np.unique(ids[at[order]], return_index=True)[1])[:k]
        found += [(query_ids[row], ids[at[i]], true[i]) for i in order[first]]
    return found


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each row of ``queries`` by
    Euclidean distance: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Ties go to the smaller id. A query never finds its own id. Vectors that are
    null, zero, or hold null or non-finite components take no part, on either
    side; vectors of different lengths never meet. Fewer than ``k`` candidates
    give fewer rows; a repeated id counts once, at its smallest distance.
    """
    groups = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = _blocks(queries, id_col, vector_col, QUERIES_PER_BLOCK, "q").withColumn("q_group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    right = _blocks(vectors, id_col, vector_col, VECTORS_PER_BLOCK, "v").withColumn("v_group", F.pmod(F.xxhash64("v_ids"), F.lit(groups)).cast("int"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[bytes, list[Pair]] = {}

        def hand_on() -> pd.DataFrame:
            rows = [pair for pairs in held.values() for pair in pairs]
            held.clear()
            return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

        for batch in batches:
            for tile in batch.itertuples():
                unpack = lambda ids, data: (np.frombuffer(ids, "<i8"), np.frombuffer(data, "<f8").reshape(-1, tile.q_dim))
                found = tile_neighbours(*unpack(tile.q_ids, tile.q_data), *unpack(tile.v_ids, tile.v_data), k)
                if before := held.get(tile.q_ids):
                    found = [(query, near, distance) for query, top in best_pairs(before + found, k).items() for distance, near in top]
                elif len(held) == QUERY_BLOCKS_HELD:
                    yield hand_on()
                held[tile.q_ids] = found
        yield hand_on()

    tiles = left.join(right, (F.col("q_dim") == F.col("v_dim")) & (F.col("q_group") == F.col("v_group")))
    found = tiles.select("q_dim", "q_ids", "q_data", "v_ids", "v_data").mapInPandas(search, PAIRS_SCHEMA)

    def merge(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        top = best_pairs(zip(group["query_id"], group["vec_id"], group["score"]), k)[key[0]]
        return pd.DataFrame({"query_id": key[0], "rank": np.arange(1, len(top) + 1, dtype="int32"), "vec_id": [n for _, n in top], "score": [d for d, _ in top]})

    return found.groupBy("query_id").applyInPandas(merge, "query_id long, rank int, vec_id long, score double")
