"""Each operator applied to the corpus tables of one folder.

Functions take ``(spark, data_dir)`` and return one row per document, page or
piece, with digests in place of long texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm import (
    importance, language_model, minhash, mixing, neighbours, packing, page_text, periodic_runs, personal_data, quality_model, quality_rules, repeats, simhash
)
from cardflow.llm.tables import read, saved, word_count


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without passages of 400 bytes or more that also occur
    elsewhere, every copy removed; ``text`` is what is left."""
    found = repeats.repeated_passages(read(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of the sources to target weights takes of each document."""
    sized = saved(read(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mixing.mix_sources(sized, F.col("size")).select(
        "doc_id", "size", F.col("mix_source_size").alias("source_size"), F.col("mix_target").alias("target"), (F.col("mix_copies") * F.col("size")).alias("taken"), "source"
    )


def measured_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, whether the document is held out of training, and features."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return saved(docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), quality_model.features(F.col("text")).alias("features")))


def quality_training(measured: DataFrame, labels: DataFrame) -> quality_model.AdditiveModel:
    """The additive model, fitted to labelled documents that aren't held out."""
    labelled = measured.where("not held_out").join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id")
    return quality_model.train(labelled)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document by the additive model."""
    measured = measured_documents(read(spark, data_dir, "documents"))
    model = quality_training(measured, read(spark, data_dir, "labels"))
    scored = measured.select("doc_id", "held_out", quality_model.quality_score(model, F.col("features")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality_model.KEEP_AT).cast("int"))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules on every document."""
    docs = read(spark, data_dir, "documents")
    chosen = read(spark, data_dir, "labels").where("quality is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(quality_rules.TRAINING_ROWS)
    # At most TRAINING_ROWS short rows, so every task can hold them.
    model = quality_rules.train(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    return quality_rules.apply_rules(docs.select("doc_id", "text"), model).select("doc_id", "rules.*")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stupid-backoff score of every document against all others."""
    return language_model.score_documents(read(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_pages(read(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.personal_spans(docs, personal_data.train(docs))
    count = lambda kind: F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *map(count, personal_data.RULES), F.sha2(listed("fixed"), 256).alias("base_sha256"), listed("spans").alias("spans")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents packed into windows of 1,024 tokens."""
    return packing.pack_documents(read(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = read(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def minhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document by similarity of its word shingles,
    and whether it is the one to keep."""
    found = minhash.similar_texts(read(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, its longest one, and digests of
    all runs and of the text without repeats."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("s"), (-r["period"]).alias("p"))))
    found = periodic_runs.periodic_runs(docs).withColumn("longest", longest)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        F.col("id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"), F.expr("-longest.s as start"), "longest.length", F.expr("-longest.p as period"),
        F.expr("1000 * longest.length div -longest.p").alias("exponent_milli"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of all documents by their likeness to ``benchmark``, and the quarter drawn by them."""
    return importance.importance_sample(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")).withColumnRenamed("id", "doc_id")
