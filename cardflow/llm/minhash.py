"""Near-duplicate texts by b-bit MinHash.

A text's set of word shingles is hashed by many permutations, and the smallest
value of each is its minimum. Bands of neighbouring minima name buckets; texts
that share one are candidates. Of each minimum only the low two bits are kept,
packed into eight longs. Equal low bits can be chance, so the share of differing
positions is corrected for that before it is held against the wanted
similarity. What survives is confirmed on the full sets.

Texts with the same set are one node. Links are sought in two rounds: first
between each bucket's first node and the others, which joins most of a large
group at once, then between nodes that share a bucket but are still apart. Pairs
are compared where the nodes of a bucket meet; only links are written.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from cardflow.llm.components import component_roots
from cardflow.llm.tables import join_common, row_key, saved

HASHES = 256
BAND_ROWS = 7
LOW_BITS = 2
SHINGLE_WORDS = 5
SIMILARITY = 85  # per cent
BLOCK_SHINGLES = 1 << 20
BLOCK_TEXTS = 2_000
SKETCHES_AT_ONCE = 20_000
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = np.random.default_rng(11).integers(0, 1 << 32, (2, HASHES), dtype=np.uint32)
_SKETCH = "key binary, n long, bands array<long>, low array<long>"


def shingle_set(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles; a text with fewer
    words is one shingle, one without words has none."""
    words = (text or "").encode().lower().split()
    single = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(shingle_words, len(words))
    hashes = np.full(len(words) - width + 1 if width else 0, width, np.uint64)
    for k in range(width):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * _ODD + single[k : k + len(hashes)]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _ODD
    return np.unique(hashes)


def minima(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of a non-empty set under each permutation."""
    flips, factors = _SEEDS[0], _SEEDS[1] | 1
    values, least = (shingles >> np.uint64(32)).astype(np.uint32), np.full(HASHES, -1, np.int64).astype(np.uint32)
    for at in range(0, len(values), 256):
        np.minimum(least, ((values[at : at + 256, None] ^ flips) * factors).min(0), out=least)
    return least


def sketch_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> tuple[bytes, int, np.ndarray, np.ndarray]:
    """Digest and size of a text's shingle set, its bands and its packed low bits."""
    shingles = shingle_set(text, shingle_words)
    if not len(shingles):
        return b"", 0, np.zeros(0, np.int64), np.zeros(0, np.int64)
    least = minima(shingles)
    bands = np.arange(HASHES // BAND_ROWS, dtype=np.uint64)
    for column in least[: len(bands) * BAND_ROWS].reshape(-1, BAND_ROWS).T:
        bands = (bands ^ (bands >> np.uint64(31))) * _ODD + column
    bits = (least[:, None] >> np.arange(LOW_BITS, dtype=np.uint32) & 1).astype(np.uint8)
    return xxh3_128_digest(shingles.tobytes()), len(shingles), bands.view("<i8"), np.packbits(bits, bitorder="little").view("<i8")


def _sketch(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf(_SKETCH)
    def sketch(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([sketch_of(text, shingle_words) for text in texts], columns=["key", "n", "bands", "low"])

    return sketch(text)


def most_differences(similarity: int) -> int:
    """Positions in which the low bits of two texts of this similarity (in per
    cent) may differ: the expected number plus five standard deviations."""
    differs = (1 - similarity / 100) * (1 - 0.5**LOW_BITS)
    return math.ceil(HASHES * differs + 5 * math.sqrt(HASHES * differs * (1 - differs)))


def _may_link(a: str, b: str, similarity: int) -> str:
    """SQL condition: sizes and low bits of ``a`` and ``b`` allow a link."""
    longs = HASHES * LOW_BITS // 64
    apart = [f"({a}.low[{i}] ^ {b}.low[{i}])" for i in range(longs)]
    count = " + ".join(f"bit_count(({x} | shiftrightunsigned({x}, 1)) & {0x5555555555555555}L)" for x in apart)
    return f"100 * least({a}.n, {b}.n) >= {similarity} * greatest({a}.n, {b}.n) and {count} <= {most_differences(similarity)}"


def _linked(a: np.ndarray, b: np.ndarray, similarity: int) -> bool:
    if len(a) > len(b):
        a, b = b, a
    common = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
    return 100 * common >= similarity * (len(a) + len(b) - common)


def _dealt(rows: DataFrame, cell: list[str], texts: DataFrame) -> GroupedData:
    """``rows`` with their text, grouped for tasks of about ``BLOCK_SHINGLES``
    shingles (column ``n``). Rows of one cell stay together."""
    deals = (rows.agg(F.sum("n")).first()[0] or 0) // BLOCK_SHINGLES + 1
    return rows.join(texts, "node").groupBy(F.pmod(F.xxhash64(*cell), F.lit(deals)).alias("deal"))


def _cells(frame: pd.DataFrame, cell: list[str]) -> Iterator[pd.DataFrame]:
    frame = frame.sort_values([*cell, "node"], ignore_index=True)
    keys = frame[cell].to_numpy()
    cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(frame)]):
        yield frame.iloc[start:end]


def first_links(buckets: DataFrame, nodes: DataFrame, texts: DataFrame, similarity: int, shingle_words: int) -> DataFrame:
    """Links ``a``, ``b`` of each bucket's first node with the others."""
    pairs = buckets.where("node <> first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    left, right = (nodes.select(F.col("node").alias(x), F.struct("n", "low").alias(f"s{x}")) for x in "ab")
    pairs = saved(pairs.join(right, "b").join(left, "a").where(_may_link("sa", "sb", similarity)).select("a", "b", F.col("sb.n").alias("n")))
    # A node that is first for many others meets them in several slices.
    slices = pairs.groupBy("a").agg((F.expr(f"sum(n) div {BLOCK_SHINGLES}") + 1).alias("slices"), F.max("n").alias("n"))
    others = pairs.join(slices.select("a", "slices"), "a").select("a", F.expr("pmod(xxhash64(b), slices)").alias("slice"), F.col("b").alias("node"), "n")
    firsts = slices.select("a", F.explode(F.expr("sequence(0L, slices - 1)")).alias("slice"), F.col("a").alias("node"), "n")

    def check(frame: pd.DataFrame) -> pd.DataFrame:
        links = []
        for own in _cells(frame, ["a", "slice"]):
            sets = {node: shingle_set(text, shingle_words) for node, text in zip(own["node"], own["text"])}
            first = own["a"].iloc[0]
            links += [(first, node) for node, other in sets.items() if node != first and _linked(sets[first], other, similarity)]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return _dealt(saved(others.union(firsts)), ["a", "slice"], texts).applyInPandas(check, "a long, b long")


def _near_rows(own: pd.DataFrame, similarity: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each row of a cell with the later rows it may link to: not joined yet,
    near by size and low bits, and with this bucket as the first they share."""
    band, crossing = own["band"].iloc[0], own["i"].iloc[0] != own["j"].iloc[0]
    low, bands = (np.concatenate(own[c].tolist()).reshape(len(own), -1) for c in ("low", "bands"))
    part, n, block, most = own["part"].to_numpy(), own["n"].to_numpy(), own["block"].to_numpy(), most_differences(similarity)
    for x in range(len(own) - 1):
        open_ = (part[x + 1 :] != part[x]) & (100 * np.minimum(n[x + 1 :], n[x]) >= similarity * np.maximum(n[x + 1 :], n[x]))
        if crossing:
            open_ &= block[x + 1 :] != block[x]
        later = x + 1 + np.flatnonzero(open_)
        apart = low[later] ^ low[x]
        later = later[np.bitwise_count((apart | apart >> 1) & 0x5555555555555555).sum(1, np.int64) <= most]
        if len(later):
            yield x, later[bands[x][(bands[later] == bands[x]).argmax(1)] == band]


def other_links(buckets: DataFrame, nodes: DataFrame, texts: DataFrame, links: DataFrame, similarity: int, shingle_words: int) -> DataFrame:
    """Links between nodes that share a bucket but are not joined by ``links``.

    A bucket is a cell; a large one is cut into blocks, each two of which are a
    cell. Cells first look at the sketches and keep the nodes that are near
    another. Only these get their texts and are compared in full.
    """
    parts = component_roots(links).withColumnRenamed("root", "part")
    joined = buckets.select("band", "node").join(parts, "node", "left").withColumn("part", F.coalesce("part", "node")).join(nodes.select("node", "n"), "node")
    mixed = joined.groupBy("band").agg(F.min("part").alias("least"), F.max("part").alias("most"), F.count("*").alias("size"), F.sum("n").alias("total")).where("least <> most")
    blocks = F.greatest(F.expr(f"size div {BLOCK_TEXTS}"), F.expr(f"total div {BLOCK_SHINGLES}")) + 1
    rows = joined.drop("n").join(mixed.select("band", blocks.alias("blocks")), "band").join(nodes.select("node", "n", "low", "bands"), "node")
    rows = rows.withColumn("block", F.expr("pmod(xxhash64(node), blocks)")).withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    rows = saved(rows.select("band", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "node", "part", "n", "low", "bands"))
    cell = ["band", "i", "j"]

    def keep_near(frame: pd.DataFrame) -> pd.DataFrame:
        kept = [frame.iloc[:0]]
        for own in _cells(frame, cell):
            near = np.zeros(len(own), bool)
            for x, later in _near_rows(own, similarity):
                near[later] = True
                near[x] |= len(later) > 0
            kept.append(own[near])
        return pd.concat(kept)

    def check(frame: pd.DataFrame) -> pd.DataFrame:
        sets: dict[int, np.ndarray] = {}
        links = []
        for own in _cells(frame, cell):
            node, text, joined = own["node"].tolist(), own["text"].tolist(), own["part"].tolist()
            parent = {part: part for part in joined}

            def root(part: int) -> int:
                while parent[part] != part:
                    parent[part] = part = parent[parent[part]]
                return part

            for k, name in enumerate(node):
                if name not in sets:
                    sets[name] = shingle_set(text[k], shingle_words)
            for x, later in _near_rows(own, similarity):
                for y in later.tolist():
                    a, b = root(joined[x]), root(joined[y])
                    if a != b and _linked(sets[node[x]], sets[node[y]], similarity):
                        parent[a] = b
                        links.append((node[x], node[y]))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    deals = F.pmod(F.xxhash64(*cell), F.lit(rows.count() // SKETCHES_AT_ONCE + 1))
    near = saved(rows.groupBy(deals.alias("deal")).applyInPandas(keep_near, rows.schema))
    return _dealt(near, cell, texts).applyInPandas(check, "a long, b long")


def similar_texts(
    docs: DataFrame, similarity: int = SIMILARITY, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Texts link if the intersection of their shingle sets holds at least
    ``similarity`` per cent of the union; ``component_id`` is the smallest id
    reachable over links, the row's own included. A candidate is missed with a
    chance of about one in a million. Null and blank texts have no shingles and
    link with nothing. Rows without an id take part; a group that has no other
    gets a null ``component_id``. Repeated rows stay repeated, and an empty
    table gives an empty result.
    """
    row = row_key(F.col(id_col), F.col(text_col))
    marked = saved(docs.select(F.col(id_col).alias("id"), row.alias("row"), _sketch(F.col(text_col), shingle_words).alias("s")).select("id", "row", "s.*"))
    distinct = marked.where("n > 0").groupBy("key").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.min(F.struct("row", "n", "low", "bands")).alias("s")
    )
    # Written once, so the numbers stay as they are.
    nodes = saved(distinct.select(F.monotonically_increasing_id().alias("node"), "key", "id", "copies", "s.*"))
    members = nodes.select("node", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("node").alias("first"), F.count("*").alias("size")).where("size > 1")
    buckets = saved(members.join(shared, "band"))
    wanted = nodes.join(buckets.select("node").distinct(), "node").select("node", "row")
    texts = saved(docs.select(row.alias("row"), F.col(text_col).alias("text")).join(wanted, "row").dropDuplicates(["node"]).select("node", "text"))
    links = saved(first_links(buckets, nodes, texts, similarity, shingle_words))
    more = other_links(buckets, nodes, texts, links, similarity, shingle_words)
    roots = component_roots(links.union(more))
    placed = nodes.join(roots, "node", "left").select("key", "id", "copies", F.coalesce("root", "node").alias("root"))
    lowest = placed.groupBy("root").agg(F.min("id").alias("component_id"), F.count("*").alias("n_keys"))
    classes = placed.join(lowest, "root").where("copies > 1 or n_keys > 1").select("key", "component_id", "copies")
    found = join_common(marked.select("id", "key", F.col("n").alias("n_shingles")), classes, "key", "copies")
    return found.select("id", "n_shingles", F.when(F.col("copies").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
