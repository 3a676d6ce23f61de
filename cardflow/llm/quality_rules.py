"""Quality rules: fixed text statistics plus an n-gram verdict.

The verdict is a logistic regression over hashed word 1- and 2-grams and
character 4-grams, fitted to labelled rows and calibrated on a part of them
that the fit did not see. Texts are scored whole, in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from cardflow.llm.tables import row_without

SYMBOLS = b"#*$%&|<>"
HASH_BITS = 16
TRAINING_ROWS = 6_000
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
KEEP_AT = 0.3
WINDOW = 5
_MIX = np.uint64(0x9E3779B97F4A7C15)  # odd, spreads bits on multiplication
CHARS_AT_ONCE = 1 << 20


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    joined = (left * _MIX) ^ right
    joined ^= joined >> np.uint64(29)
    return joined * _MIX


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def repeated_words(hashes: np.ndarray) -> int:
    """Words that lie in a window of five words found twice or more."""
    if len(hashes) < WINDOW + 1:
        return 0
    grams = hashes[: 1 - WINDOW]
    for k in range(1, WINDOW):
        grams = _join(grams, hashes[k : len(hashes) - WINDOW + 1 + k])
    order = np.argsort(grams)
    same = np.diff(grams[order]) == 0
    twice = np.zeros(len(hashes) + 1, np.int64)
    starts = order[np.append(same, False) | np.insert(same, 0, False)]
    twice[starts] += 1
    np.subtract.at(twice, starts + WINDOW, 1)
    return int((np.cumsum(twice)[:-1] > 0).sum())


def statistics(text: str, data: bytes, words: list[bytes], hashes: np.ndarray) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines, words in repeats."""
    lines = [line for line in data.split(b"\n") if line.strip()]
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    spaces = len(data) - sum(map(len, words))
    return len(words), len(text) - spaces, symbols, len(lines) - len(set(lines)), repeated_words(hashes)


def gram_slots(data: bytes, hashes: np.ndarray) -> Iterator[np.ndarray]:
    """Hash slots of all n-grams of a text, a bounded number at a time."""
    shift, half = np.uint64(64 - HASH_BITS), np.int64(1 << HASH_BITS)
    yield ((hashes * _MIX) >> shift).astype(np.int64)
    yield (_join(hashes[:-1], hashes[1:]) >> shift).astype(np.int64)
    codes = np.frombuffer(data, np.uint8)
    for at in range(0, len(codes) - 3, CHARS_AT_ONCE):
        part = codes[at : at + CHARS_AT_ONCE + 3].astype(np.uint32)
        four = part[:-3] | part[1:-2] << 8 | part[2:-1] << 16 | part[3:] << 24
        yield (four * np.uint32(2654435769) >> np.uint32(32 - HASH_BITS)).astype(np.int64) + half


@dataclass
class GramModel:
    """Weights per slot (words first, then characters) and the calibration."""

    weights: np.ndarray
    slope: float
    offset: float

    def raw(self, data: bytes, hashes: np.ndarray) -> float:
        total, count = 0.0, 0
        for slots in gram_slots(data, hashes):
            total += float(self.weights[slots].sum(dtype=np.float64))
            count += len(slots)
        return total / max(count, 1)

    def chance(self, raw: float) -> float:
        return float(1 / (1 + np.exp(-(self.slope * raw + self.offset))))


Grams = tuple[np.ndarray, np.ndarray]


def _blocks(texts: list[Grams], size: int = 256) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(text, slot, share)`` of every n-gram, some texts at a time, so that a
    pass over them needs little memory beside them."""
    return [
        (
            np.repeat(np.arange(len(part)), [len(slots) for slots, _ in part]),
            np.concatenate([slots for slots, _ in part]),
            np.concatenate([shares for _, shares in part]),
        )
        for part in (texts[at : at + size] for at in range(0, len(texts), size))
    ]


def _raw(blocks: list[tuple[np.ndarray, ...]], weights: np.ndarray) -> Iterator[np.ndarray]:
    for texts, slots, shares in blocks:
        yield np.bincount(texts, weights[slots] * shares)


def _logistic(texts: list[Grams], labels: np.ndarray, passes: int = 80) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression over shares, by gradient
    steps scaled to each slot's own past gradients."""
    size, blocks = 2 << HASH_BITS, _blocks(texts)
    weights, past, offset = np.zeros(size), np.full(size, 1e-12), 0.0
    for _ in range(passes):
        gradient, missed, at = -1e-9 * weights * len(labels), 0.0, 0
        for (rows, slots, shares), raw in zip(blocks, _raw(blocks, weights)):
            error = labels[at : at + len(raw)] - 1 / (1 + np.exp(-raw - offset))
            gradient += np.bincount(slots, error[rows] * shares, size)
            missed, at = missed + error.sum(), at + len(raw)
        gradient /= len(labels)
        offset += missed / len(labels)
        past += gradient**2
        weights += gradient / np.sqrt(past)
    return weights + offset  # shares sum to 1, so the offset can sit in every slot


def _calibrate(raw: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn raw scores into chances, by Newton steps with
    a weak prior, so that separable rows stay finite."""
    centre, width = raw.mean(), raw.std() + 1e-9
    x = np.stack([(raw - centre) / width, np.ones(len(raw))], axis=1)
    line, prior = np.zeros(2), np.array([0.1, 0.01])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-x @ line))
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + np.diag(prior)
        line += np.linalg.solve(curve, x.T @ (labels - chance) - prior * line)
    return float(line[0] / width), float(line[1] - line[0] * centre / width)


def fit(texts: list[Grams], labels: np.ndarray) -> GramModel:
    """Fit on ``(slots, shares)`` of each text. One row in four is held back to
    calibrate the scores as probabilities. Texts without n-grams are left out.
    With one label only, or no rows, the chance is constant."""
    filled = np.array([len(slots) > 0 for slots, _ in texts], bool)
    texts, labels = [t for t, some in zip(texts, filled) if some], labels[filled]
    held = np.arange(len(labels)) % 4 == 3
    if len(np.unique(labels[~held])) < 2 or not held.any():
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        return GramModel(np.zeros(2 << HASH_BITS, np.float32), 0.0, float(np.log(share / (1 - share))))
    weights = _logistic([t for t, back in zip(texts, held) if not back], labels[~held])
    raw = np.concatenate(list(_raw(_blocks([t for t, back in zip(texts, held) if back]), weights)))
    return GramModel(weights.astype(np.float32), *_calibrate(raw, labels[held]))


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "quality") -> GramModel:
    """Fit on ``labelled`` rows; the caller bounds their number. Only n-gram
    shares reach the driver. Rows without a label are left out."""

    @F.pandas_udf("slots binary, shares binary")
    def grams(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            data = (text or "").encode()
            slots = np.concatenate(list(gram_slots(data, word_hashes(data.split()))))
            found, counts = np.unique(slots, return_counts=True)
            out.append((found.astype("<i4").tobytes(), (counts / max(len(slots), 1)).astype("<f4").tobytes()))
        return pd.DataFrame(out, columns=["slots", "shares"])

    rows = labelled.where(F.col(label_col).isNotNull()).select(grams(text_col).alias("g"), F.col(label_col).cast("double").alias("y")).orderBy(F.xxhash64("g")).collect()
    return fit([(np.frombuffer(r["g"]["slots"], "<i4"), np.frombuffer(r["g"]["shares"], "<f4")) for r in rows], np.array([r["y"] for r in rows], float))


VERDICT = T.StructType(
    [T.StructField(name, T.LongType()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [T.StructField("chance", T.DoubleType())]
)


def judge(model: GramModel, text: Column) -> Column:
    """Statistics and the chance of good quality of each whole text, as a struct.
    Null texts count as empty."""

    @F.pandas_udf(VERDICT)
    def verdicts(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            text = text or ""
            data = text.encode()
            words = data.split()
            hashes = word_hashes(words)
            out.append((*statistics(text, data, words, hashes), model.chance(model.raw(data, hashes))))
        return pd.DataFrame(out, columns=VERDICT.names)

    return verdicts(text)


def apply_rules(docs: DataFrame, model: GramModel, text_col: str = "text", keep_at: float = KEEP_AT) -> DataFrame:
    """``docs`` with column ``rules``: the statistics, ``base_failed`` (too few
    words, or too many in repeats) and ``kept`` (not failed, and chance at least
    ``keep_at``). Other columns stay as they are; one named ``rules`` is replaced."""
    found = F.col("_verdict")
    failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"])
    return docs.select(F.struct(*docs.columns).alias("row"), judge(model, F.col(text_col)).alias("_verdict")).select(
        *row_without(docs, ["rules"]),
        F.struct(*(found[c].alias(c) for c in VERDICT.names), failed.alias("base_failed"), (~failed & (found["chance"] >= keep_at)).alias("kept")).alias("rules"),
    )
