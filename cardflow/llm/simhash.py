"""Near-duplicate texts by SimHash fingerprints and anchor points.

Fingerprints that differ in a few bits meet at anchors: codewords of the
perfect [31, 26] Hamming code, whose covering radius is 1. A fingerprint is
cut into two halves, so two fingerprints within ``max_distance`` <= 3 bits
have a half that differs in at most one bit. One side of each pair goes to the
codeword nearest to that half, the other to every codeword within the covering
radius plus one bit (16 at most), and the whole fingerprints are compared
where they meet. Copies share a fingerprint and are collapsed first.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from cardflow.llm.components import component_roots
from cardflow.llm.tables import row_key, saved

HASH_SEED = 42
HASHES_AT_ONCE = 255 << 8
CODE_BITS = 31


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of one text, as a signed integer; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)))) if len(words) >= shingle_words else iter([b" ".join(words)])
    total, ones = max(len(words) - shingle_words + 1, 1), np.zeros(64, np.int64)
    hashed = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    for _ in range(0, total, HASHES_AT_ONCE):
        hashes = np.fromiter(islice(hashed, HASHES_AT_ONCE), np.uint64)
        # One byte for each bit; up to 255 of them are added without overflow, eight at a time.
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").view(np.uint64).reshape(-1, 8)
        ones += np.add.reduceat(bits, np.arange(0, len(bits), 255)).view(np.uint8).sum(0, np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash column over lower-cased word shingles, repeats included. Texts
    shorter than a shingle are hashed whole; null and blank texts give 0."""

    @F.pandas_udf(T.LongType())
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(text, shingle_words) for text in texts], dtype="int64")

    return simhash(text)


def _syndrome(half: str) -> str:
    """SQL for the place of the bit that parts a 31-bit word from its nearest
    codeword; 0 for codewords."""
    parity = [sum(1 << (p - 1) for p in range(1, CODE_BITS + 1) if p >> j & 1) for j in range(5)]
    return " + ".join(f"bit_count({half} & {mask}L) % 2 * {1 << j}" for j, mask in enumerate(parity))


#: The nearest codeword of ``word`` with syndrome ``off``, and all codewords within two bits.
HOME = "if(off = 0, word, word ^ shiftleft(1L, off - 1))"
REACH = f"""concat(array({HOME}), transform(
    filter(sequence(1, {CODE_BITS}), p -> off > 0 and (p ^ off) > p),
    p -> word ^ shiftleft(1L, p - 1) ^ shiftleft(1L, (p ^ off) - 1)))"""


def close_pairs(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct values of column ``fingerprint`` that
    differ in at most ``max_distance`` bits (0 to 3); a pair may appear twice."""
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must lie between 0 and 3")
    halves = fingerprints.selectExpr(
        "fingerprint",
        "explode(array(named_struct('part', 0, 'word', fingerprint & 2147483647L),"
        " named_struct('part', 1, 'word', shiftrightunsigned(fingerprint, 32) & 2147483647L))) as half",
    ).selectExpr("fingerprint", "half.part as part", "half.word as word", f"cast({_syndrome('half.word')} as int) as off")
    left = halves.selectExpr("fingerprint as a", "part", f"{HOME} as anchor")
    right = halves.selectExpr("fingerprint as b", "part", f"explode({REACH}) as anchor")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    return left.alias("l").join(
        right.alias("r"), (F.col("l.part") == F.col("r.part")) & (F.col("l.anchor") == F.col("r.anchor")) & near
    ).select("a", "b")


def fingerprint_groups(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Groups of fingerprints linked, directly or through others.

    ``fingerprints`` has one row per distinct ``fingerprint`` with ``id``, the
    smallest id that has it. Returns ``fingerprint``, ``group`` (the smallest
    fingerprint reached) and ``component_id`` (the smallest id reached; null if
    all ids of the group are null).
    """
    roots = component_roots(close_pairs(fingerprints, max_distance))
    grouped = fingerprints.join(roots, fingerprints["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "id", F.coalesce("root", "fingerprint").alias("group")
    )
    lowest = grouped.groupBy("group").agg(F.min("id").alias("component_id"))
    return grouped.join(lowest, "group").select("fingerprint", "group", "component_id")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """``id``, ``fingerprint`` and ``component_id`` (smallest id of the
    near-duplicate group, its own included) of every document.

    Null and blank texts have fingerprint 0 and are linked like others. Repeated
    rows stay repeated; an empty table gives an empty result.
    """
    marked = saved(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")))
    groups = fingerprint_groups(saved(marked.groupBy("fingerprint").agg(F.min("id").alias("id"))), max_distance)
    return marked.join(groups, "fingerprint").select("id", "fingerprint", "component_id")


def one_per_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, that of its smallest
    id; columns are unchanged."""
    key = row_key(F.col(id_col), F.col(text_col))
    marked = saved(docs.select(key.alias("key"), F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")))
    # Ids before nulls, then the smallest.
    best = F.min(F.struct(F.col("id").isNull().alias("last"), "id", "key")).alias("best")
    first = saved(marked.groupBy("fingerprint").agg(F.min("id").alias("id"), best))
    groups = fingerprint_groups(first.select("fingerprint", "id"), max_distance)
    kept = groups.join(first, "fingerprint").groupBy("group").agg(F.min("best").alias("best")).select("best.key")
    # One key for the join and for repeated rows, so texts are shuffled once.
    rows = docs.select(key.alias("key"), F.struct(*docs.columns).alias("row"))
    return rows.join(kept, "key").dropDuplicates(["key"]).select("row.*")
