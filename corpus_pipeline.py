"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the documents that the one before kept and returns documents of the same
columns; the last returns what it wrote. ``run`` applies them in order, writing every stage's
result to the shared checkpoint folder, so that a lost executor or a failed stage costs only
that stage's work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from paystream.llm import jobs, leaks, mixing, near_dedup, quality, token_store
from paystream.llm.common import stored, table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality ranking accepts."""
    model = jobs.quality_model(spark, sf_dir)
    return quality.keep_accepted(docs, model)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: five-word shingles, similarity 0.8 or more."""
    return near_dedup.drop_near_duplicates(docs)


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return leaks.drop_leaks(docs, leaks.question_and_answer(table(spark, sf_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The parts of documents that a mix of the sources takes, by source weight."""
    return mixing.mix_documents(docs, jobs.source_weights(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the mix, and where each document is in them."""
    return token_store.tokenized(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_distinct),
    ("benchmark decontamination", keep_clean),
    ("mixing sources to target weights", mix),
    ("token-ID / binary output", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus-" + "".join(c if c.isalnum() else "-" for c in name))
    return docs
