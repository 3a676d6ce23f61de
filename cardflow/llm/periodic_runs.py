"""Stretches of a text that repeat with a short period, found on words.

A run is a stretch of words with smallest period q that holds at least
``min_copies`` periods, so each of its words occurs that often in it. Words that
occur less often within a segment can't belong to a run and split the segment;
splitting goes on until nothing changes. Ordinary text falls apart within a few
passes. In what survives, each lag p is tried at every p-th word only: a run
covers several of these places in a row, and its bounds are found from there.

All texts of an Arrow batch are split together, up to a bounded number of words
at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_COPIES = 4
WORDS_AT_ONCE = 1 << 20
_RUNS = "array<struct<start:long,length:long,period:long>>"


def _split(place: np.ndarray, segment: np.ndarray, stay: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """What is left of each segment without the words that don't stay, in pieces
    of ``min_words`` words or more."""
    place, segment = place[stay], segment[stay]
    starts = np.ones(len(place), bool)
    starts[1:] = (np.diff(place) > 1) | (np.diff(segment) != 0)
    segment = np.cumsum(starts) - 1
    long = np.bincount(segment, minlength=1)[segment] >= min_words
    return place[long], segment[long]


def frequent_segments(texts: list[list[bytes]], min_words: int = MIN_WORDS, min_copies: int = MIN_COPIES) -> list[tuple[int, np.ndarray]]:
    """First place and numbered words of each segment that may hold a run;
    places count on from text to text."""
    counts = [np.fromiter(map(Counter(words).__getitem__, words), np.int64, len(words)) for words in texts]
    frequent = np.concatenate([np.zeros(0, np.int64), *counts]) >= min_copies
    text = np.repeat(np.arange(len(texts)), [len(words) for words in texts])
    place, segment = _split(np.arange(len(text)), text, frequent, min_words)
    ends, numbers = np.cumsum([len(words) for words in texts]), {}
    starts = ends - [len(words) for words in texts] if len(texts) else ends
    owner = text[place]
    number = np.fromiter((numbers.setdefault(texts[t][i], len(numbers)) for t, i in zip(owner.tolist(), (place - starts[owner]).tolist())), np.int64, len(place))
    at = np.arange(len(place))
    while len(at):
        _, word, count = np.unique(segment * len(numbers) + number[at], return_inverse=True, return_counts=True)
        stay = count[word] >= min_copies
        if stay.all():
            break
        kept, segment = _split(place[at], segment, stay, min_words)
        at = np.searchsorted(place, kept)
    cuts = np.flatnonzero(np.diff(segment)) + 1
    return [(int(place[own[0]]), number[own]) for own in np.split(at, cuts)] if len(at) else []


def _same_ahead(words: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words from ``a`` and ``b`` on are the same, ahead (``step`` 1) or back (-1)."""
    room = len(words) - b if step > 0 else a + 1
    done, size = 0, 16
    while done < room:
        size = min(size, room - done)
        at = np.arange(done, done + size) * step
        differs = np.flatnonzero(words[a + at] != words[b + at])
        if len(differs):
            return done + int(differs[0])
        done, size = done + size, 4 * size
    return done


def segment_runs(words: np.ndarray, min_words: int = MIN_WORDS, min_copies: int = MIN_COPIES) -> list[tuple[int, int, int]]:
    """``start``, ``length`` and smallest ``period`` of each run in a segment."""
    found: list[tuple[int, int, int]] = []
    wide: list[tuple[int, int, int]] = []  # runs longer than the lag
    for lag in range(1, len(words) // min_copies + 1):
        at = words[::lag]
        same = at[1:] == at[:-1]
        wide = [run for run in wide if run[1] > lag]
        for start, length, period in wide:
            if lag % period == 0:
                # Within a run, multiples of its period find the same run again.
                same[-(-start // lag) : max(0, -(-(start + length - lag) // lag))] = False
        reach = 0
        # A run covers min_copies such places in a row, so as many less one are equal to their next.
        hits = same[: max(0, len(same) - min_copies + 2)].copy()
        for k in range(1, min_copies - 1):
            hits &= same[k : k + len(hits)]
        for place in (np.flatnonzero(hits) * lag).tolist():
            if place < reach:
                continue
            reach = place + _same_ahead(words, place, place + lag, 1)
            start = place - _same_ahead(words, place - 1, place + lag - 1, -1) if place else 0
            length = reach + lag - start
            if length >= max(min_words, min_copies * lag):
                found.append((start, length, lag))
                wide.append(found[-1])
    return sorted(found)


def text_runs(texts: list[str | None], min_words: int = MIN_WORDS, min_copies: int = MIN_COPIES) -> list[tuple[list[bytes], list[tuple[int, int, int]]]]:
    """The words and the runs of each text."""
    split = [(text or "").encode().split() for text in texts]
    ends = np.cumsum([len(words) for words in split])
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for place, words in frequent_segments(split, min_words, min_copies):
        text = int(np.searchsorted(ends, place, "right"))
        offset = place - int(ends[text]) + len(split[text])
        runs[text] += [(offset + start, length, period) for start, length, period in segment_runs(words, min_words, min_copies)]
    return list(zip(split, map(sorted, runs)))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words without those that a run repeats, joined by one space."""
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    gone = np.cumsum(edges[:-1]) > 0
    return b" ".join(w for w, drop in zip(words, gone) if not drop).decode()


def periodic_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_copies: int = MIN_COPIES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id``, ``runs`` and ``collapsed`` of every row of ``docs``.

    ``runs`` lists each stretch of words with smallest period ``period`` that no
    neighbouring word extends and that has ``min_words`` words and ``min_copies``
    (3 or more) periods at least, by start, then period. ``collapsed`` is the
    text, joined by single spaces, without the words after the first period of
    any run. Null, empty and blank texts have no runs and collapse to an empty
    text; repeated rows stay repeated.
    """
    if min_copies < 3:
        raise ValueError("min_copies must be 3 or more")
    id_type = docs.schema[id_col].dataType.simpleString()

    def groups(texts: list[str | None]) -> Iterator[tuple[int, int]]:
        """Neighbouring texts of a bounded size together."""
        start, size = 0, 0
        for i, text in enumerate(texts):
            size += len(text or "") // 2
            if size > WORDS_AT_ONCE:
                yield start, i + 1
                start, size = i + 1, 0
        yield start, len(texts)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for start, end in groups(texts):
                found = text_runs(texts[start:end], min_words, min_copies)
                runs = [[{"start": s, "length": n, "period": p} for s, n, p in own] for _, own in found]
                yield pd.DataFrame({"id": batch["id"].iloc[start:end].to_numpy(), "runs": runs, "collapsed": [collapsed(*f) for f in found]})

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(find, f"id {id_type}, runs {_RUNS}, collapsed string")
