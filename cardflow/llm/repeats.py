"""Removing passages of a fixed length that also stand elsewhere.

A position's suffix is compared by its first ``length`` bytes only, so whole
suffixes are never sorted and no lengths of longer matches are kept. Suffixes are
ordered by 64-bit fingerprints of these beginnings, which brings equal ones side
by side; the neighbours among equals tell whether the passage also starts earlier
or later.

Only suffixes that can have a match are sorted. Each window of ``length`` bytes
is marked by its smallest 32-byte hash; neighbouring windows with one mark form
a run. Runs whose mark occurs once in all texts have no match; runs whose mark
always stands in the same bytes match as a whole. The suffixes of the others go
to range partitions of the suffix order. Equal suffixes of a group of documents
are merged before they are sent, so a passage that many documents share costs
one entry for each group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.llm.tables import saved

MARK_BYTES = 32
GROUP_BYTES = 8 << 20
WINDOWS_AT_ONCE = 1 << 20
EARLIER, LATER = 1, 2
_ODD = 0x9E3779B97F4A7C15
_BACK = pow(_ODD, -1, 1 << 64)


def _spread(x: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


_BYTE_VALUES = _spread(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n`` - 1 modulo 2**64."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def _slide(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:
        x, reach = pick(x[:-reach], x[reach:]), 2 * reach
    return pick(x[: len(x) - width + reach], x[width - reach :]) if width > reach else x


@dataclass
class Runs:
    """Runs of windows with one mark, for windows from ``at`` on."""

    at: int
    sizes: np.ndarray
    marks: np.ndarray
    contents: np.ndarray  # hash of all bytes under the run
    again: np.ndarray  # the mark occurs more than once in this stretch
    suffixes: np.ndarray  # fingerprint of each window


def window_runs(data: bytes, length: int) -> Iterator[Runs]:
    """The runs of one text, a bounded number of windows at a time."""
    width = length - MARK_BYTES + 1
    for at in range(0, len(data) - length + 1, WINDOWS_AT_ONCE):
        codes = np.frombuffer(data, np.uint8, min(len(data) - at, WINDOWS_AT_ONCE + length - 1), at)
        n = len(codes) - length + 1
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[codes] * _power(_ODD, len(codes)), out=sums[1:])
        back = _power(_BACK, len(codes))
        grams = _spread((sums[MARK_BYTES:] - sums[:-MARK_BYTES]) * back[: len(codes) - MARK_BYTES + 1])
        lowest = _slide(grams, width, np.minimum)
        starts = np.flatnonzero(np.diff(lowest, prepend=~lowest[:1]))
        ends = np.append(starts[1:], n)
        marks = lowest[starts]
        # A gram is the mark of some window if the greatest minimum around it is itself.
        padded = np.concatenate([np.zeros(width - 1, np.uint64), lowest, np.zeros(width - 1, np.uint64)])
        own, seen = np.unique(grams[_slide(padded, width, np.maximum) == grams], return_counts=True)
        yield Runs(
            at, ends - starts, marks, _spread((sums[ends + length - 1] - sums[starts]) * back[starts]) ^ _spread((ends - starts).astype(np.uint64)),
            seen[np.searchsorted(own, marks)] > 1, _spread((sums[length:] - sums[:-length]) * back[:n]),
        )


def _sides(keys: np.ndarray) -> np.ndarray:
    """For each entry, whether an equal one stands earlier or later."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    sides = np.zeros(len(keys), np.uint8)
    sides[order[1:][same]] |= EARLIER
    sides[order[:-1][same]] |= LATER
    return sides


def _group_windows(texts: list[bytes], length: int, marks: pd.DataFrame) -> tuple[list, np.ndarray, np.ndarray]:
    """Runs of a group of texts with the place of their mark in ``marks`` (-1:
    none), and the suffixes to sort, in text order, as unique keys and places."""
    known = marks["mark"].to_numpy("int64")
    mixed = marks["mixed"].to_numpy(bool)
    runs, open_suffixes = [], [np.zeros(0, np.uint64)]
    for text in texts:
        runs.append(own := [])
        for part in window_runs(text, length):
            found = np.searchsorted(known, signed := part.marks.view("int64"))
            found[found == len(known)] = -1
            if len(known):
                found[known[found] != signed] = -1
            own.append((part.at, part.sizes, found))
            if len(known):
                open_suffixes.append(part.suffixes[np.repeat((found >= 0) & mixed[found], part.sizes)])
    return runs, *np.unique(np.concatenate(open_suffixes), return_inverse=True)


def repeated_passages(docs: DataFrame, length: int = 400, keep_first: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document without the bytes of passages that occur more than once.

    A byte goes if it lies in a string of ``length`` bytes that also starts
    elsewhere, in the same document or another; matches may overlap and never
    cross documents. With ``keep_first`` the first copy stays, first meaning in
    the order of hashed ids. Returns ``id``, ``n_bytes``, ``spans`` (removed
    runs of bytes, from ``start`` to before ``end``) and ``kept`` (the other
    bytes). Null texts count as empty; texts shorter than ``length`` stay whole;
    repeated rows are copies of each other.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    groups = total // GROUP_BYTES + 1
    grouped = docs.select(
        F.pmod(F.xxhash64(F.col(id_col), F.octet_length(text)), F.lit(groups)).alias("part"), F.col(id_col).alias("id"), text.alias("text")
    )

    def list_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(part, runs) for part, text in zip(batch["part"], batch["text"]) for runs in window_runs(text.encode(), length)]
            if found:
                yield pd.DataFrame(
                    {
                        "part": np.repeat([part for part, _ in found], [len(runs.marks) for _, runs in found]),
                        "mark": np.concatenate([runs.marks for _, runs in found]).view("int64"),
                        "content": np.concatenate([runs.contents for _, runs in found]).view("int64"),
                        "again": np.concatenate([runs.again for _, runs in found]),
                    }
                )

    runs = saved(
        grouped.mapInPandas(list_runs, "part long, mark long, content long, again boolean")
        .groupBy("mark", "part")
        .agg(F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high"), F.max("again").alias("again"))
    )
    repeated = (
        runs.groupBy("mark")
        .agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"), F.max("again").alias("again"), F.min("part").alias("first"), F.max("part").alias("last"))
        .where("n > 1 or again")
        .select("mark", (F.col("again") | (F.col("low") != F.col("high"))).alias("mixed"), "first", "last")
    )
    marks = saved(runs.select("part", "mark").join(repeated, "mark").select("part", "mark", "mixed", "first", "last"))

    def send(key: tuple, texts: pd.DataFrame, marks: pd.DataFrame) -> pd.DataFrame:
        texts, marks = texts.sort_values(["id", "text"]), marks.sort_values("mark")
        _, keys, _ = _group_windows([t.encode() for t in texts["text"]], length, marks)
        slices = ((keys >> np.uint64(32)) * np.uint64(groups)) >> np.uint64(32)
        cuts = np.flatnonzero(np.diff(slices, prepend=~slices[:1])) if len(keys) else []
        return pd.DataFrame({"slice": [int(slices[c]) for c in cuts], "part": key[0], "keys": [k.tobytes() for k in np.split(keys, cuts)[1:]]})

    def meet(key: tuple, sent: pd.DataFrame) -> pd.DataFrame:
        sent = sent.sort_values("part")
        keys = [np.frombuffer(k, np.uint64) for k in sent["keys"]]
        sides = np.split(_sides(np.concatenate(keys)), np.cumsum([len(k) for k in keys])[:-1])
        return pd.DataFrame({"part": sent["part"], "slice": key[0], "sides": [s.tobytes() for s in sides]})

    by_part = grouped.groupBy("part")
    sent = by_part.cogroup(marks.groupBy("part")).applyInPandas(send, "slice long, part long, keys binary")
    answers = sent.groupBy("slice").applyInPandas(meet, "part long, slice long, sides binary")
    # One table for both, without nulls: pandas would turn 64-bit marks into floats.
    told = marks.select("part", "mark", "mixed", "first", "last", F.lit(-1).cast("long").alias("slice"), F.lit(b"").alias("sides")).union(
        answers.select("part", F.lit(0).cast("long"), F.lit(False), F.lit(0).cast("long"), F.lit(0).cast("long"), "slice", "sides")
    )
    wanted = EARLIER if keep_first else EARLIER | LATER

    def cut(key: tuple, texts: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
        texts = texts.sort_values(["id", "text"])
        answers = told[told["slice"] >= 0].sort_values("slice")
        marks = told[told["slice"] < 0].sort_values("mark")
        data = [t.encode() for t in texts["text"]]
        runs, keys, places = _group_windows(data, length, marks)
        open_sides = np.frombuffer(b"".join(answers["sides"]), np.uint8)[places] | _sides(places) if len(keys) else np.zeros(0, np.uint8)
        beyond = (marks["first"].to_numpy() < key[0]) * EARLIER + (marks["last"].to_numpy() > key[0]) * LATER
        mixed = marks["mixed"].to_numpy()
        found = np.concatenate([np.zeros(0, np.int64), *(f for own in runs for _, _, f in own)])
        whole = _sides(found) | (beyond[found] if len(beyond) else 0)
        rows, run_at, open_at = [], 0, 0
        for text, own in zip(data, runs):
            edges = np.zeros(len(text) + 1, np.int64)
            for at, sizes, f in own:
                sides = np.repeat(np.where(f >= 0, whole[run_at : run_at + len(f)], 0), sizes)
                run_at += len(f)
                if len(mixed):
                    is_open = np.repeat((f >= 0) & mixed[f], sizes)
                    n = int(is_open.sum())
                    sides[is_open] = open_sides[open_at : open_at + n]
                    open_at += n
                hits = at + np.flatnonzero(sides & wanted)
                edges[hits] += 1
                edges[hits + length] -= 1
            gone = np.cumsum(edges[:-1]) > 0
            turns = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
            rows.append((len(text), [{"start": int(a), "end": int(b)} for a, b in turns], np.frombuffer(text, np.uint8)[~gone].tobytes()))
        return pd.DataFrame(rows, columns=["n_bytes", "spans", "kept"]).assign(id=texts["id"].to_numpy())

    id_type = grouped.schema["id"].dataType.simpleString()
    return by_part.cogroup(told.groupBy("part")).applyInPandas(cut, f"id {id_type}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
