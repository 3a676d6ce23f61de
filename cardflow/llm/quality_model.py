"""Document quality by a generalised additive model with pair interactions.

Ten text statistics are cut into bins. Boosting visits the features in turn
and fits a shallow tree to the remaining error of each; the trees of a feature
add up to one lookup table. The feature pairs that explain most of what is
left get two-dimensional tables in the same way. A document's score is the
logistic of a sum of table entries.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SYMBOLS = b"#*$%&|<>"
FEATURES = ("words", "word_bytes", "distinct", "top_word", "repeats", "symbols", "digits", "capitals", "stops", "same_lines")
TRAINING_ROWS = 20_000
KEEP_AT = 0.3


def text_features(text: str | None) -> list[float]:
    """Statistics of one whole text; all 0 for null, empty and blank texts."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [0.0] * len(FEATURES)
    n, size, counts = len(words), len(data), Counter(words)
    share = lambda kind: (size - len(data.translate(None, kind))) / size
    lines = [line for line in data.split(b"\n") if line.strip()]
    return [
        np.log1p(n), sum(map(len, words)) / n, len(counts) / n**0.9, max(counts.values()) / n,
        sum(map(eq, words, words[1:])) / n, share(SYMBOLS), share(b"0123456789"), share(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        share(b".,;:!?"), 1 - len(set(lines)) / len(lines),
    ]


def features(text: Column) -> Column:
    """``text_features`` as an array column."""

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(text) for text in texts], dtype=object)

    return measure(text)


@dataclass
class AdditiveModel:
    """Bin edges per feature and one table per feature or feature pair."""

    edges: list[np.ndarray]
    tables: dict[tuple[int, ...], np.ndarray]
    start: float

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, rows[:, f], side="right") for f, e in enumerate(self.edges)], axis=1)

    def score(self, rows: np.ndarray) -> np.ndarray:
        bins, total = self.bins(rows), np.full(len(rows), self.start)
        for on, table in self.tables.items():
            total += table[tuple(bins[:, f] for f in on)]
        return 1 / (1 + np.exp(-total))


def _step(shape: tuple[int, ...], bins: tuple[np.ndarray, ...], error: np.ndarray, weight: np.ndarray, leaves: int, ridge: float) -> tuple[np.ndarray, float]:
    """A tree of at most ``leaves`` leaves over the bins, as a table of Newton
    steps, and how much it lowers the loss. Each split halves one box of bins."""
    at = np.ravel_multi_index(bins, shape)
    g = np.bincount(at, error, np.prod(shape)).reshape(shape)
    h = np.bincount(at, weight, np.prod(shape)).reshape(shape)
    gain_of = lambda g, h: g * g / (h + ridge)

    def best_split(box: tuple[slice, ...]) -> tuple[float, int, int]:
        found = (0.0, -1, -1)
        for axis in range(len(shape)):
            others = tuple(a for a in range(len(shape)) if a != axis)
            left_g, left_h = np.cumsum(g[box].sum(others)), np.cumsum(h[box].sum(others))
            if len(left_g) > 1:
                gains = gain_of(left_g, left_h) + gain_of(left_g[-1] - left_g, left_h[-1] - left_h) - gain_of(left_g[-1], left_h[-1])
                cut = int(gains[:-1].argmax())
                found = max(found, (float(gains[cut]), axis, box[axis].start + cut + 1))
        return found

    boxes, total = [tuple(slice(0, n) for n in shape)], 0.0
    while len(boxes) < leaves:
        (gain, axis, cut), box = max(((best_split(box), box) for box in boxes), key=lambda x: x[0])
        if gain <= 1e-9:
            break
        boxes.remove(box)
        boxes += [(*box[:axis], part, *box[axis + 1 :]) for part in (slice(box[axis].start, cut), slice(cut, box[axis].stop))]
        total += gain
    table = np.zeros(shape)
    for box in boxes:
        table[box] = g[box].sum() / (h[box].sum() + ridge)
    return table, total


def fit(rows: np.ndarray, labels: np.ndarray, rounds: int = 150, pairs: int = 5, rate: float = 0.1, n_bins: int = 32, ridge: float = 5.0) -> AdditiveModel:
    """Boost the additive model on binary ``labels``. Without rows, or with one
    label only, every score is that label's share (one half without rows)."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    width = range(rows.shape[1])
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, n_bins + 1)[1:-1])) if len(rows) else np.zeros(0) for f in width]
    model = AdditiveModel(edges, {}, float(np.log(share / (1 - share))))
    if len(np.unique(labels)) < 2:
        return model
    bins, total = model.bins(rows), np.full(len(rows), model.start)

    def tree(on: tuple[int, ...], leaves: int) -> tuple[np.ndarray, float]:
        chance = 1 / (1 + np.exp(-total))
        return _step(tuple(len(edges[f]) + 1 for f in on), tuple(bins[:, f] for f in on), labels - chance, chance * (1 - chance), leaves, ridge)

    def boost(terms: list[tuple[int, ...]], leaves: int) -> None:
        for _ in range(rounds):
            for on in terms:
                table = rate * tree(on, leaves)[0]
                model.tables[on] = model.tables.get(on, 0) + table
                total[:] += table[tuple(bins[:, f] for f in on)]

    boost([(f,) for f in width], 3)
    strongest = sorted(((tree((a, b), 4)[1], (a, b)) for a in width for b in width if a < b), reverse=True)
    boost([on for _, on in strongest[:pairs]], 4)
    return model


def train(examples: DataFrame, max_rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit on ``examples`` (``doc_id``, ``features`` and ``label`` 0 or 1).
    Beyond ``max_rows`` labelled rows, a fixed pseudo-random choice of that many
    is used, drawn by id so that copies of a text are drawn one by one. Only
    the chosen rows' numbers reach the driver. Null labels are left out."""
    labelled = examples.where("label is not null").select("doc_id", "features", "label")
    chosen = labelled.orderBy(F.xxhash64("doc_id"), "label", "features").limit(max_rows).collect()
    rows = np.array([r["features"] for r in chosen], float).reshape(-1, len(FEATURES))
    return fit(rows, np.array([r["label"] for r in chosen], float))


def quality_score(model: AdditiveModel, measured: Column) -> Column:
    """Score from 0 to 1 of a ``features`` column, whole Arrow batches at once."""

    @F.pandas_udf(T.DoubleType())
    def score(batch: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array(batch.tolist(), float).reshape(-1, len(FEATURES))))

    return score(measured)
