"""Each stage of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

#: Columns named like those that the operators add or use inside.
CLASHES = ("_start", "_order", "_source", "_k", "mix_size", "copies", "place", "row", "key", "id", "spans", "fixed", "clean", "rules", "group", "best", "features", "score")


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(9)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))
    texts = [words(rng.randint(20, 80)) for _ in range(60)]
    texts += [texts[0]] * 5 + [None, "", "mail to ann@mail.example.com", " \n"]
    rows = [(i, t, "en", "web" if i % 3 else None, len(t or "")) for i, t in enumerate(texts)]
    df = spark.createDataFrame([*rows, (None, "no id", None, None, None), rows[1]], "doc_id long, text string, lang string, source string, n_chars long")
    return df.withColumns({c: F.concat(F.lit(c), F.lit("-own")) for c in CLASHES}).repartition(3)


def own_columns_stay(before, after):
    assert after.columns == before.columns
    assert all(row[c] == f"{c}-own" for row in after.select(*CLASHES).collect() for c in CLASHES)


def test_one_copy_of_each_group_stays(spark, docs):
    kept = pipeline.keep_one_copy(spark, docs, "")
    own_columns_stay(docs, kept)
    ids = [r["doc_id"] for r in kept.select("doc_id").collect()]
    blank = {65, 66, 68}
    assert len(ids) == len(set(ids)) and set(ids) == {*range(69), None} - set(range(60, 65)) - (blank - {65})


def test_personal_data_is_replaced(spark, docs):
    clean = pipeline.replace_personal_data(spark, docs, "")
    own_columns_stay(docs, clean)
    found = {r["doc_id"]: (r["text"], r["n_chars"]) for r in clean.collect()}
    assert found[67] == ("mail to <email>", 15) and found[65][0] is None and len(found) == 70


def test_mix_takes_whole_documents(spark, docs):
    mixed = pipeline.mix(spark, docs, "")
    own_columns_stay(docs, mixed)
    assert {tuple(r) for r in mixed.collect()} <= {tuple(r) for r in docs.collect()}
    assert 0.5 < mixed.count() / docs.count() < 1.5


def test_packing_holds_every_document(spark, docs):
    packed = pipeline.pack(spark, docs, "")
    assert {r["doc_id"] for r in packed.collect()} == {*range(69), None}


def test_quality_stage_keeps_good_documents(spark, docs, tmp_path):
    rng = random.Random(4)
    good = ["The town council met on Monday to talk about the new bridge. " * rng.randint(3, 6) for _ in range(100)]
    bad = ["$$$ >>> click HERE now!!! 999 ### " * rng.randint(3, 6) for _ in range(100)]
    df = spark.createDataFrame([(i, t, "own") for i, t in enumerate(good + bad)], "doc_id long, text string, features string")
    spark.createDataFrame([(i, int(i < 100), 0) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = pipeline.keep_good(spark, df, str(tmp_path))
    assert kept.columns == df.columns
    assert {r["doc_id"] for r in kept.collect()} == set(range(100))


def test_all_stages_in_a_row(spark, docs, tmp_path):
    docs.select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() > 30
