"""The document jobs over a folder of raw tables, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.llm import (centroids, decontamination, jaccard, language, packing, passages, quality_rules, secrets,
                          sharding, simhash, surrogates, toxicity, whitening)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold(folds: int) -> Column:
    """The fold of a document, fixed by its id: held-out rows stay the same from run to run."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def judge_quality_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document and keep those that pass the base test and the learned rules."""
    judged = quality_rules.apply_quality_rules(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "rule")


def identify_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Name the language of every document; fold 1 of 3 is held out from the dictionaries."""
    found = language.identify_languages(table(spark, folder, "documents"), fold(3) != 1)
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score", "accepted")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; fold 1 of 3 is held out from training."""
    docs = table(spark, folder, "documents")
    scored = toxicity.with_toxicity(docs, table(spark, folder, "labels"), fold(3) != 1)
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality; fold 0 of 5 is held out from training."""
    scores = passages.quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"), fold(5) != 0)
    return scores.select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHash fingerprints over three-word shingles differ in at most two bits."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=3, max_distance=2)


def replace_personal_data(spark: SparkSession, folder: str, key: str = "replace-this-key") -> DataFrame:
    """Every document with surrogates for the personal data in its text, and how many were put in."""
    replaced = surrogates.replace_entities(table(spark, folder, "documents"), key, count_as="n_replaced")
    return replaced.select("doc_id", "text", "lang", "source", "n_replaced")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal every document into 16 shards of equal row counts along a curve over source, language and length."""
    sharded = sharding.hilbert_shards(table(spark, folder, "documents"), ["source", "lang", "n_chars"], shards=16)
    text = F.coalesce(F.encode("text", "utf-8"), F.lit(b""))
    return sharded.select("doc_id", (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                          F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words of every document that repeat a ten-word window of a benchmark item."""
    found = decontamination.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def pack_token_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack every document, as ids of the 49k word vocabulary, into sequences of at most 4096 tokens.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(table(spark, folder, "documents"), path, size=4096, keep_ids=True).drop("ids")


def scan_for_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Count and place the secrets of every document; a digest covers the base rules."""
    found = secrets.find_secrets(table(spark, folder, "documents"))
    base = [r.kind for r in secrets.BASE_RULES]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(base))), 256)
                        .alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose sets of four-word shingles are 85% alike."""
    return jaccard.similar_documents(table(spark, folder, "documents"), words=4, percent=85)


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every embedding to one of eight centroids after ten rounds."""
    found = centroids.cluster_vectors(table(spark, folder, "embeddings"), clusters=8, rounds=10).checkpoint()
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256")
    sums = found.groupBy("cluster", "centroid").agg(F.sum("distance").alias("cluster_inertia"))
    # One row a cluster.
    sums = sums.select("cluster", digest, "cluster_inertia", F.sum("cluster_inertia").over(Window.partitionBy()).alias("inertia"))
    return found.join(F.broadcast(sums), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten every embedding along its four strongest components."""
    return whitening.whiten_vectors(table(spark, folder, "embeddings"), components=4)
