"""Shingle similarity, periodic runs and importance sampling against brute force.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardflow.llm import importance, minhash, periodic_runs, queries

SCHEMA = "doc_id long, text string, node string, score string, runs int, key string, band string"


def rows_of(texts):
    """Rows with columns named like those of the operators, a null id and a repeated row."""
    rows = [(i, text, "n", "s", 1, "k", "b") for i, text in enumerate(texts)]
    return [*rows, (None, "a text without an id", None, None, None, None, None), rows[2]]


def sentence(rng, n):
    return [rng.choice("abcdefghij") + rng.choice("klmnop") + rng.choice("qrstu") for _ in range(n)]


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(["new", "other", "word"])
    return " ".join(words)


@pytest.fixture(scope="module")
def near_texts():
    rng = random.Random(8)
    bases = [sentence(rng, rng.choice([4, 5, 12, 60, 300])) for _ in range(40)]
    texts = [" ".join(b) for b in bases] + [edited(rng, b, rng.randint(0, 5)) for b in bases for _ in range(4)]
    chain = sentence(rng, 200)
    for _ in range(40):  # each text is close to the next, the ends are far apart
        chain[rng.randrange(200)] = "step"
        texts.append(" ".join(chain).upper())
    return [*texts, texts[3], texts[50], None, "", " \t\n", "one", "ONE", "long " * 30_000]


def linked(texts, similarity, width):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))} if words else set())
    low = list(range(len(texts)))
    for _ in texts:
        before = list(low)
        for i, a in enumerate(sets):
            for j in range(i):
                if a and sets[j] and 100 * len(a & sets[j]) >= similarity * len(a | sets[j]):
                    low[i] = low[j] = min(low[i], low[j])
        if low == before:
            return sets, low


@pytest.mark.parametrize(("similarity", "blocks"), [(85, 4_000), (80, 5)])
def test_similar_texts_match_brute_force(spark, near_texts, similarity, blocks, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_TEXTS", blocks)
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", 500 * blocks)
    monkeypatch.setattr(minhash, "SKETCHES_AT_ONCE", 10 * blocks)
    sets, groups = linked(near_texts, similarity, 5)
    found = minhash.similar_texts(spark.createDataFrame(rows_of(near_texts), SCHEMA).repartition(3), similarity).collect()
    assert len(found) == len(near_texts) + 2
    for row in found:
        if row["id"] is None:
            assert (row["n_shingles"], row["component_id"]) == (1, None)
        else:
            assert (row["n_shingles"], row["component_id"]) == (len(sets[row["id"]]), groups[row["id"]])


def test_similar_texts_of_an_empty_table(spark):
    assert minhash.similar_texts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_common_keys_are_joined_without_a_shuffle(spark):
    from cardflow.llm.tables import join_common

    rows = spark.createDataFrame([(i, "big" if i % 2 else f"k{i}") for i in range(200)] + [(999, None)], "id long, k string")
    counts = rows.groupBy("k").agg(F.count("*").alias("n")).where("k is not null")
    found = {r["id"]: r["n"] for r in join_common(rows, counts, "k", "n", 10).collect()}
    assert found == {**{i: 100 if i % 2 else 1 for i in range(200)}, 999: None}


def plain_runs(words, min_words, min_copies):
    runs = []
    for period in range(1, len(words) // min_copies + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            own = words[start : end + period]
            if len(own) >= max(min_words, min_copies * period) and not any(own[p:] == own[:-p] for p in range(1, period)):
                runs.append((start, len(own), period))
            start = end + 1
    return sorted(runs)


@pytest.mark.parametrize("min_copies", [3, 4])
def test_periodic_runs_match_brute_force(spark, min_copies, monkeypatch):
    monkeypatch.setattr(periodic_runs, "WORDS_AT_ONCE", 300)
    rng = random.Random(1)
    texts = [None, "", " \n", "one"]
    for k in range(600):
        letters = "ab" if k % 3 else "abcd"
        words = rng.choices(letters, k=rng.randint(0, 25))
        for _ in range(rng.randint(0, 3)):
            unit = rng.choices(letters, k=rng.randint(1, 6))
            words += unit * rng.randint(1, 7) + unit[: rng.randint(0, len(unit))] + rng.choices("abxyz", k=rng.randint(0, 4))
        texts.append("\n ".join(words))
    found = periodic_runs.periodic_runs(spark.createDataFrame(rows_of(texts), SCHEMA), min_copies=min_copies).collect()
    assert len(found) == len(texts) + 2
    for row in found:
        if row["id"] is None:
            continue
        words = (texts[row["id"]] or "").split()
        runs = plain_runs(words, 6, min_copies)
        assert [tuple(r) for r in row["runs"]] == runs
        again = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in again)


def test_long_runs_take_little_time():
    words = [str(i * i % 9_973) for i in range(30_000)]
    (_, runs), (_, other) = periodic_runs.text_runs([" ".join(words * 5), "a b " * 100_000])
    assert runs[0][1] == 150_000 and other == [(0, 200_000, 2)]


def test_run_digests(spark):
    df = spark.createDataFrame([(1, "x a b a b a b a b a"), (2, None)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in queries.periodic_run_digests(df).collect()}
    assert found[1][1:6] == (1, 1, 9, 2, 4500)
    assert found[1]["runs_sha256"] == hashlib.sha256(b"1,9,2\n").hexdigest()
    assert found[1]["collapsed_sha256"] == hashlib.sha256(b"x a b").hexdigest()
    assert found[2][1:6] == (0, None, None, None, None)


def test_importance_sample_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(importance, "WORDS_AT_ONCE", 70)
    rng = random.Random(3)
    texts = [" ".join(sentence(rng, rng.randint(1, 200))) for _ in range(150)] + [None, "", "É é-A1 b2!", "A a a", "one"]
    target = [" ".join(sentence(rng, 50)) + " É 7" for _ in range(5)] + [None]

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return words, [" ".join(words[i : i + n]).encode() for n in (1, 2) for i in range(len(words) - n + 1)]

    rows = rows_of(texts)
    corpus, wanted = (Counter(zlib.crc32(f) % 10_000 for t in ts for f in features(t)[1]) for ts in ([r[1] for r in rows], target))
    s, t = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
    expected = []
    for doc_id, text, *_ in rows:
        words, grams = features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in (zlib.crc32(g) % 10_000 for g in grams)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        expected.append((doc_id, len(grams), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), len(words) >= 20))
    best = sorted((r for r in expected if r[4]), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    drawn = {(r[0], k) for k, r in enumerate(best[: len(best) // 4], 1)}
    found = importance.importance_sample(spark.createDataFrame(rows, SCHEMA).repartition(4), spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert Counter(tuple(r)[:4] for r in found) == Counter(r[:4] for r in expected)
    assert {(r["id"], r["rank"]) for r in found if r["rank"]} == drawn


def test_importance_sample_of_empty_tables(spark):
    empty, some = spark.createDataFrame([], SCHEMA), spark.createDataFrame(rows_of(["a b"] * 3), SCHEMA)
    assert importance.importance_sample(empty, some).count() == 0
    assert importance.importance_sample(some, empty).count() == 5


def test_equal_keys_are_told_apart_by_their_bytes(monkeypatch):
    monkeypatch.setattr(importance, "xxh64_intdigest", lambda gram: len(gram))
    grams = [b"a", b"b", b"a", b"cc", b"b", b"dd"]
    table = importance.GramTable.of(grams)
    assert [int(table.count[s]) for s in table.slot] == [2, 2, 2, 1, 2, 1]
    assert [int(table.bucket[s]) for s in table.slot] == [zlib.crc32(g) % 10_000 for g in grams]
