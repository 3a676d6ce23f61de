"""Drawing documents that resemble a target collection.

Word n-grams fall into a fixed number of buckets. A bucket's gain is the log
ratio of its share among the target's n-grams and among the corpus's; a
document's weight is the mean gain of its n-grams. Adding Gumbel noise to the
weights and taking the highest scores draws without replacement, with
probabilities in proportion to the exponential of the weights.

N-grams are interned a bounded number at a time in an open-addressed table of
NumPy arrays: keys are XXH64 values, equal keys are verified by their bytes, and
each slot holds an n-gram's bucket and count. An occurrence keeps only the
number of its slot, through which it picks up the gain.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cardflow.llm.tables import saved

BUCKETS = 10_000
ORDER = 2
MIN_WORDS = 20
WORDS_AT_ONCE = 1 << 18
#: Words are runs of digits, letters and everything beyond ASCII; A-Z are lower-cased.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


@dataclass
class GramTable:
    """Distinct n-grams of a list: ``slot`` of each occurrence, and by slot the
    ``bucket`` and ``count`` (0 where the slot is free)."""

    slot: np.ndarray
    bucket: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, grams: list[bytes], buckets: int = BUCKETS) -> GramTable:
        size = 1 << max(3, (2 * len(grams)).bit_length())
        keys = np.fromiter(map(xxh64_intdigest, grams), np.uint64, len(grams))
        texts = np.empty(len(grams), object)
        texts[:] = grams
        slot = (keys & np.uint64(size - 1)).astype(np.int64)
        owner = np.full(size, -1, np.int64)
        left = np.arange(len(grams))
        while len(left):
            at = slot[left]
            free = owner[at] < 0
            owner[at[free]] = left[free]
            holder = owner[at]
            same = keys[holder] == keys[left]
            same[same] = texts[holder[same]] == texts[left[same]]
            left = left[~same]
            slot[left] = (slot[left] + 1) & (size - 1)
        used = np.flatnonzero(owner >= 0)
        bucket = np.zeros(size, np.int64)
        bucket[used] = np.fromiter(map(crc32, texts[owner[used]]), np.int64, len(used)) % buckets
        return cls(slot, bucket, np.bincount(slot, minlength=size))


def gram_blocks(texts: list[str | None], order: int = ORDER) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """All n-grams of ``texts`` with the place of their text, a bounded number at a time."""
    owners, grams = [], []
    for i, text in enumerate(texts):
        words = (text or "").encode().translate(_WORD_BYTES).split()
        for at in range(0, len(words), WORDS_AT_ONCE):
            part = words[at : at + WORDS_AT_ONCE + order - 1]
            before = len(grams)
            grams += part[:WORDS_AT_ONCE]
            for n in range(2, order + 1):
                grams += list(map(b" ".join, zip(*(part[k:] for k in range(n)))))[:WORDS_AT_ONCE]
            owners.append((i, len(grams) - before))
            if len(grams) >= WORDS_AT_ONCE:
                yield np.repeat(*np.array(owners).T), grams
                owners, grams = [], []
    if grams:
        yield np.repeat(*np.array(owners).T), grams


def bucket_counts(docs: DataFrame, text_col: str = "text", order: int = ORDER, buckets: int = BUCKETS) -> np.ndarray:
    """N-gram occurrences of all texts by bucket; each task adds up its own first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, grams in gram_blocks(batch["text"].tolist(), order):
                table = GramTable.of(grams, buckets)
                total += np.bincount(table.bucket, table.count, buckets).astype(np.int64)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    found = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for row in found.collect():  # one row for each bucket
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio, in thousandths, of each bucket's share in ``target`` and in
    ``corpus``, both smoothed by one occurrence."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weighted(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER) -> DataFrame:
    """``id``, ``n_features``, ``n_words`` and ``weight`` of every row; texts
    without words weigh 0."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            n, total = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
            for owner, grams in gram_blocks(texts, order):
                table = GramTable.of(grams, len(gains))
                n += np.bincount(owner, minlength=len(texts))
                total += np.bincount(owner, gains[table.bucket][table.slot], len(texts)).astype(np.int64)
            # A text of w words has w + (w - 1) + ... n-grams; short ones have fewer terms.
            words = np.where(n >= order * (order + 1) // 2, (n + order * (order - 1) // 2) // order, ((np.sqrt(8 * n + 1) - 1) / 2).astype(np.int64))
            yield pd.DataFrame({"id": batch["id"].to_numpy(), "n_features": n, "n_words": words, "weight": total // np.maximum(n, 1)})

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(weigh, f"id {id_type}, n_features long, n_words long, weight long")


def ranked(scored: DataFrame, share: int, eligible: str) -> DataFrame:
    """``scored`` with ``rank`` of the ``share`` per cent of eligible rows with the
    highest ``score``, ties to the smaller ``id``; null for all others.

    Scores are whole thousandths of a logarithm, so there are at most some
    hundred thousand of them, whatever the number of rows: ranks add up rows by
    score first and order only rows of one score.
    """
    scored = saved(scored.withColumn("drawable", F.coalesce(F.expr(eligible), F.lit(False))))
    by_score = scored.where("drawable").groupBy("score").agg(F.count("*").alias("n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    ahead = by_score.select("score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("ahead"), F.lit(True).alias("drawable"))
    wanted = scored.where("drawable").count() * share // 100
    place = F.col("ahead") + F.row_number().over(Window.partitionBy("drawable", "score").orderBy("id"))
    found = scored.join(F.broadcast(ahead), ["drawable", "score"], "left").withColumn("rank", place)
    return found.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank"))).drop("drawable", "ahead")


def importance_sample(
    docs: DataFrame, target: DataFrame, share: int = 25, seed: int = 7, min_words: int = MIN_WORDS,
    id_col: str = "doc_id", text_col: str = "text", target_col: str = "text",
) -> DataFrame:
    """Draw ``share`` per cent of the documents with ``min_words`` words or more,
    those like ``target`` most likely.

    Returns ``id``, ``n_features``, ``weight``, ``score`` and ``rank`` (from 1;
    null if not drawn) of every row. The noise depends on ``seed`` and the id
    alone, so a rerun draws the same rows. Null and blank texts have no features
    and weight 0; rows without an id share one noise value; with an empty target
    or corpus all shares are even, and an empty table gives an empty result.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, target_col))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = weighted(docs, gains, id_col, text_col).withColumn("score", F.col("weight") + noise)
    return ranked(scored, share, f"n_words >= {min_words}").select("id", "n_features", "weight", "score", "rank")
