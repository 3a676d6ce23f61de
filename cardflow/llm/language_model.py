"""Stupid-backoff scores of documents from n-gram counts of the whole corpus.

Every document is scored against all others: its own n-grams are taken out of
the counts first. Counting is a join in both directions. Groups of documents
send each of their distinct n-grams once to the partition of its hash; there
the counts of all groups are added up, and every group gets back what the others
counted, to score its documents. However frequent an n-gram is, a group sends it
once.

N-grams travel as sorted 56-bit hashes, each as its distance from the one before,
and most answers are 0, so both pack tightly. Among 10 billion different n-grams
one in several million shares its hash with another.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

GROUP_BYTES = 8 << 20
BACKOFF = 0.4
_MIX = np.uint64(0x9E3779B97F4A7C15)


def gram_keys(text: str, order: int) -> list[np.ndarray]:
    """Hashes of a text's 1-grams, 2-grams and so on up to ``order``."""
    words = text.encode().split()
    single = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    keys = [single]
    for n in range(1, min(order, len(words))):
        longer = (keys[-1][:-1] * _MIX) ^ single[n:]
        longer ^= longer >> np.uint64(31)
        keys.append(longer * _MIX)
    return keys


def document_score(own: list[np.ndarray], counts: list[np.ndarray], total: int) -> float:
    """Sum over the words of the log of their stupid-backoff score.

    ``own`` and ``counts`` hold, for each n, the counts of the n-gram ending at
    each word in this document and in the corpus; ``total`` is the corpus size.
    A word that no other document has scores as if seen half a time.
    """
    n = len(own[0])
    rest = [c - o for c, o in zip(counts, own)]
    score = np.log(np.maximum(rest[0], 0.5) / max(total - n, 1))
    for k in range(1, len(rest)):
        # The score of a word with k words before it backs off to the one with k - 1.
        seen, before = rest[k], rest[k - 1][: n - k]
        longer = np.log(np.maximum(seen, 1) / np.maximum(before, 1))
        score[k:] = np.where(seen > 0, longer, np.log(BACKOFF) + score[k:])
    return float(score.sum())


def pack(numbers: np.ndarray) -> bytes:
    """Unsigned numbers, compressed byte place by byte place: the high bytes of
    small numbers are all zero."""
    places = np.ascontiguousarray(numbers, "<u8").view(np.uint8).reshape(-1, 8).T
    return pa.compress(places.tobytes(), codec="zstd", asbytes=True)


def unpack(packed: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers given to ``pack``."""
    places = np.frombuffer(pa.decompress(packed, 8 * n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(places.reshape(8, n).T).view("<u8").ravel()


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *parts])


def _group_grams(texts: pd.Series, order: int) -> tuple[list[list[np.ndarray]], np.ndarray, np.ndarray, np.ndarray]:
    """N-gram keys of each text, then their distinct keys, places and counts."""
    grams = [gram_keys(text, order) for text in texts]
    flat = _joined([k for keys in grams for k in keys]) >> np.uint64(8)
    return grams, *np.unique(flat, return_inverse=True, return_counts=True)


def score_documents(docs: DataFrame, order: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_words``, ``log_score`` (natural logarithm, summed over the
    words) and ``perplexity`` (per word) of every whole text.

    Null, empty and blank texts have no words, score 0 and null perplexity.
    Repeated rows are documents of their own. Memory is bounded by the size of
    a group of documents and of a slice of the n-gram table.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = docs.agg(F.sum(F.octet_length(text_col)), F.sum(F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)))).first()
    groups, total = (size[0] or 0) // GROUP_BYTES + 1, size[1] or 0
    by_part = docs.select(
        F.pmod(F.xxhash64(F.col(id_col), F.octet_length(text)), F.lit(groups)).alias("part"), F.col(id_col).alias("id"), text.alias("text")
    ).groupBy("part")

    def send(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        _, keys, _, counts = _group_grams(group.sort_values(["id", "text"])["text"], order)
        slices = ((keys >> np.uint64(24)) * np.uint64(groups)) >> np.uint64(32)
        cuts = np.flatnonzero(np.diff(slices, prepend=~slices[:1])) if len(keys) else []
        split = lambda x: np.split(x, cuts)[1:]
        return pd.DataFrame({
            "slice": [int(slices[c]) for c in cuts],
            "part": key[0],
            "n": [len(k) for k in split(keys)],
            "keys": [pack(np.diff(k, prepend=np.uint64(0))) for k in split(keys)],
            "counts": [pack(c) for c in split(counts)],
        })

    def add_up(key: tuple, sent: pd.DataFrame) -> pd.DataFrame:
        keys = _joined([np.cumsum(unpack(*k), dtype=np.uint64) for k in zip(sent["keys"], sent["n"])])
        counts = _joined([unpack(*c) for c in zip(sent["counts"], sent["n"])])
        _, place = np.unique(keys, return_inverse=True)
        others = np.bincount(place, counts)[place].astype(np.uint64) - counts
        parts = np.split(others, np.cumsum(sent["n"])[:-1])
        return pd.DataFrame({"part": sent["part"], "slice": key[0], "n": sent["n"], "others": [pack(o) for o in parts]})

    def score(key: tuple, group: pd.DataFrame, sums: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["id", "text"])
        grams, _, place, counted = _group_grams(group["text"], order)
        sums = sums.sort_values("slice")
        others = _joined([unpack(*o) for o in zip(sums["others"], sums["n"])]).astype(np.int64)
        corpus = (others + counted)[place]
        rows, at = [], 0
        for keys in grams:
            own, counts = [], []
            for k in keys:
                _, where, n = np.unique(k, return_inverse=True, return_counts=True)
                own.append(n[where])
                counts.append(corpus[at : at + len(k)])
                at += len(k)
            rows.append((len(keys[0]), document_score(own, counts, total) if len(keys[0]) else 0.0))
        return pd.DataFrame(rows, columns=["n_words", "log_score"]).assign(id=group["id"].to_numpy())

    id_type = docs.schema[id_col].dataType.simpleString()
    sums = by_part.applyInPandas(send, "slice long, part long, n long, keys binary, counts binary").groupBy("slice").applyInPandas(add_up, "part long, slice long, n long, others binary")
    scored = by_part.cogroup(sums.groupBy("part")).applyInPandas(score, f"id {id_type}, n_words long, log_score double")
    return scored.withColumn("perplexity", F.when(F.col("n_words") > 0, F.exp(-F.col("log_score") / F.col("n_words"))))
