"""Compares the totals that a stream keeps in its checkpoint with those it has published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.functions.money import cents


def saved_totals(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The running totals saved in the checkpoint of ``start_totals_publish``, as of its last batch.

    Reads the state store itself; nothing is computed from messages.
    """
    state = spark.read.format("statestore").load(checkpoint)
    amount = F.when(~F.col("value.isEmpty"), F.col("value.sum"))
    return state.select("key.merchantId", amount.cast("double").alias("totalAmount"), F.col("value.count").alias("transactionCount"))


def audit_totals(saved: DataFrame, published: DataFrame) -> DataFrame:
    """One row per merchant of either side, with both sides' figures and whether they agree to the cent.

    Both have ``merchantId`` (null is a merchant of its own), ``totalAmount`` and ``transactionCount``.
    """
    ours = saved.select(F.col("merchantId").alias("a"), F.col("totalAmount").alias("stateAmount"), F.col("transactionCount").alias("stateCount"))
    theirs = published.select(F.col("merchantId").alias("b"), F.col("totalAmount").alias("publishedAmount"), F.col("transactionCount").alias("publishedCount"))
    same = F.col("stateCount").eqNullSafe(F.col("publishedCount")) & cents("stateAmount").eqNullSafe(cents("publishedAmount"))
    # A count is never null, so it tells which sides have the merchant.
    both = F.col("stateCount").isNotNull() & F.col("publishedCount").isNotNull()
    return ours.join(theirs, F.col("a").eqNullSafe(F.col("b")), "full_outer").select(
        F.coalesce("a", "b").alias("merchantId"), "stateAmount", "stateCount", "publishedAmount", "publishedCount", (both & same).alias("agrees"))
