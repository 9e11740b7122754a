"""The corpus operators as jobs over a folder of tables (``documents``, ``labels``, ``benchmark``)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystream.llm import exact_dedup, fluency, language, leaks, line_dedup, mixing, near_dedup, passages, privacy, quality, token_store
from paystream.llm.common import table

# Weights that the sources get in turn.
SOURCE_WEIGHTS = (5, 2, 1)


def fold(id_col: str, folds: int) -> Column:
    """The fold of a document, from a checksum of its id; null ids belong to fold 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(0))


def source_weights(docs: DataFrame) -> DataFrame:
    """Weights 5, 2, 1 in turn over the sources in order of code points, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return docs.select(F.col("source").cast("string").alias("source")).distinct().withColumn(
        "weight", F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), (place % len(SOURCE_WEIGHTS) + 1).cast("int")))


def mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, by source weight."""
    docs = table(spark, data_dir, "documents")
    return mixing.mixture_report(docs, source_weights(docs)).select("doc_id", "size", "source_size", "target", "taken", "source")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, by classifiers that never saw the held-out fifth."""
    docs = table(spark, data_dir, "documents")
    model = language.fit_language_model(docs.where(fold("doc_id", 5) != 0))
    return language.identify_language(docs, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score", "ambiguous")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which one stays of those with its text."""
    return exact_dedup.exact_duplicates(table(spark, data_dir, "documents"))


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """The quality ranking learned from the labelled documents outside the held-out quarter."""
    docs, labels = (table(spark, data_dir, name).where(fold("doc_id", 4) != 2) for name in ("documents", "labels"))
    labels = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    return quality.fit_quality_model(docs, labels)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is accepted."""
    scored = quality.score_quality(table(spark, data_dir, "documents"), quality_model(spark, data_dir))
    return scored.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= quality.ACCEPTED).cast("int").alias("predicted"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes all documents into token files and reports each document as read back from them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_store.tokenized(table(spark, data_dir, "documents"), tokenizer)


def text_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that it repeats from earlier ones."""
    return line_dedup.remove_repeated_lines(table(spark, data_dir, "documents"))


def text_without_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with personal data replaced; SURROGATE_SECRET in the environment keys the surrogates."""
    return privacy.replace_personal_data(table(spark, data_dir, "documents"), os.environ.get("SURROGATE_SECRET", "no secret set"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that documents hold."""
    return leaks.find_leaks(table(spark, data_dir, "documents"), leaks.question_and_answer(table(spark, data_dir, "benchmark")))


def document_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a language model of all the others."""
    return fluency.fluency(table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the smallest one that a chain of near copies leads to."""
    return near_dedup.near_duplicates(table(spark, data_dir, "documents"), width=4, percent=85)


def text_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words, and a digest of those in no passage of 13 words that an earlier one has."""
    kept = passages.remove_repeated_passages(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
