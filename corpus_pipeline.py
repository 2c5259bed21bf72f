"""Cleaning of a document corpus, from raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns what it keeps; ``folder``
holds the tables that go with the documents, such as labels and benchmark.
Every stage's result is written before the next one reads it, so a lost
executor never costs more than the stage that runs.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from starload.llm import decontamination, packing, simhash, surrogates, toxicity
from starload.llm.queries import fold, table
from starload.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the models of toxic and ordinary text call toxic."""
    return toxicity.drop_toxic(docs, table(spark, folder, "labels"), fold(3) != 1, threshold=0.7)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose three-word fingerprints are linked by two bits or fewer."""
    return simhash.keep_one_per_component(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat a ten-word window of a benchmark item."""
    return decontamination.drop_contaminated(docs, table(spark, folder, "benchmark"), window=10)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put surrogates in the place of personal data; no document goes.

    Without ``SURROGATE_KEY`` a run draws a key of its own that nobody knows.
    """
    return surrogates.replace_entities(docs, os.environ.get("SURROGATE_KEY") or secrets.token_hex(32))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences of at most 4096; ``ids`` holds the tokens of each piece."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, path, size=4096, keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder`` and return the packed pieces."""
    docs = table(spark, folder, "documents")
    root = new_run_dir(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        path = f"{root}/{n}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
