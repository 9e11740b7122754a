"""Learned models with Spark ML: a fraud classifier and user spending segments.

Features are built with DataFrame joins and aggregations; training runs on
Spark ML's distributed estimators (tree aggregation, k-means iterations).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.functions.timecols import MICROS_PER_DAY, MICROS_PER_HOUR
from paystream.operators.patterns import user_rolling_features

CATEGORICAL = [
    "transactionType", "paymentMethod", "isInternational", "currency", "channel", "risk_tier", "category",
    "segment", "status",
]
NUMERIC = [
    "amount_log", "amount_z_user", "hour", "away_from_home", "account_age_days", "count24h", "amount24h_log",
    "seconds_since_previous_log", "known_merchant", "known_account",
]


def user_amount_history(ledger: DataFrame) -> DataFrame:
    """Mean and deviation of each user's stored amounts."""
    usable = ledger.filter(F.col("userId").isNotNull() & F.col("amount").isNotNull() & ~F.isnan("amount"))
    return usable.groupBy("userId").agg(F.avg("amount").alias("u_mean"), F.stddev_samp("amount").alias("u_std"))


def fraud_features(rows: DataFrame, ledger: DataFrame, merchants: DataFrame, accounts: DataFrame) -> DataFrame:
    """One feature row per transaction, from the transaction, the user's stored
    history, the user's recent activity and the merchant and account tables."""
    activity = user_rolling_features(rows).select("transactionId", "count24h", "amount24h", "secondsSincePrevious")
    mer = merchants.select("merchantId", "risk_tier", "category", F.lit(1.0).alias("known_merchant"))
    acc = accounts.select("userId", "segment", "status", "home_location", "opened_at", F.lit(1.0).alias("known_account"))
    hist = user_amount_history(ledger)
    joined = (
        rows.join(mer, "merchantId", "left").join(acc, "userId", "left").join(hist, "userId", "left")
        .join(activity, "transactionId", "left")
    )
    amount = F.when(~F.isnan("amount"), F.col("amount"))
    return joined.select(
        "transactionId",
        "transactionTimestamp",
        *[F.coalesce(F.col(c).cast("string"), F.lit("<null>")).alias(c) for c in CATEGORICAL],
        F.log1p(F.abs(amount)).alias("amount_log"),
        F.coalesce(F.try_divide(amount - F.col("u_mean"), F.col("u_std")), F.lit(0.0)).alias("amount_z_user"),
        F.coalesce(
            F.floor(F.pmod(F.unix_micros("transactionTimestamp"), F.lit(MICROS_PER_DAY)) / MICROS_PER_HOUR), F.lit(-1)
        ).cast("double").alias("hour"),
        F.when(F.col("home_location").isNull() | F.col("location").isNull(), F.lit(0.5))
        .when(F.col("home_location") != F.col("location"), F.lit(1.0)).otherwise(F.lit(0.0)).alias("away_from_home"),
        F.coalesce(
            (F.unix_seconds("transactionTimestamp") - F.unix_seconds("opened_at")) / 86400.0, F.lit(-1.0)
        ).alias("account_age_days"),
        F.coalesce(F.col("count24h").cast("double"), F.lit(0.0)).alias("count24h"),
        F.log1p(F.coalesce(F.col("amount24h"), F.lit(0.0))).alias("amount24h_log"),
        F.log1p(F.coalesce(F.col("secondsSincePrevious"), F.lit(1e7))).alias("seconds_since_previous_log"),
        F.coalesce("known_merchant", F.lit(0.0)).alias("known_merchant"),
        F.coalesce("known_account", F.lit(0.0)).alias("known_account"),
    ).fillna(0.0, subset=["amount_log"])


def fraud_labels(disputes: DataFrame) -> DataFrame:
    """label per disputed id: true when any of its disputes is fraud."""
    return disputes.groupBy("transactionId").agg(F.bool_or("is_fraud").alias("label"))


def labelled(features: DataFrame, disputes: DataFrame) -> DataFrame:
    labels = fraud_labels(disputes)
    out = features.join(labels, "transactionId", "left")
    return out.withColumn("label", F.coalesce(F.col("label"), F.lit(False)).cast("double"))


def fraud_pipeline(seed: int = 11) -> Pipeline:
    # One indexer for all columns counts their values in a single pass over the rows.
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[f"{c}_ix" for c in CATEGORICAL] + NUMERIC, outputCol="features", handleInvalid="keep"
    )
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, stepSize=0.1,
                        subsamplingRate=0.8, maxBins=64, seed=seed)
    return Pipeline(stages=[indexer, assembler, gbt])


def train_fraud_model(training: DataFrame) -> PipelineModel:
    return fraud_pipeline().fit(training)


def fraud_scores(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.select("transactionId", vector_to_array("probability")[1].alias("fraudScore"))


def area_under_roc(scored_labelled: DataFrame, score_col: str = "fraudScore") -> float:
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol="label", metricName="areaUnderROC")
    return evaluator.evaluate(scored_labelled)


def feature_importances(model: PipelineModel) -> list[tuple[str, float]]:
    names = [f"{c}" for c in CATEGORICAL] + NUMERIC
    weights = model.stages[-1].featureImportances.toArray().tolist()
    return list(zip(names, weights))


PROFILE_FEATURES = ["count_log", "spend_log", "refund_share", "merchants_log", "international_share", "mean_log"]


def user_profiles(ledger: DataFrame) -> DataFrame:
    rows = ledger.filter(F.col("userId").isNotNull()).withColumn("_amt", F.when(~F.isnan("amount"), F.col("amount")))
    agg = rows.groupBy("userId").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum(F.when(F.col("transactionType") == "purchase", F.col("_amt"))), F.lit(0.0)).alias("spend"),
        F.avg(F.when(F.col("transactionType") == "refund", 1.0).otherwise(0.0)).alias("refund_share"),
        F.count_distinct("merchantId").alias("merchants"),
        F.avg(F.when(F.col("isInternational") == "True", 1.0).otherwise(0.0)).alias("international_share"),
        F.avg("_amt").alias("mean_amount"),
    )
    return agg.select(
        "userId", "transactions", "spend",
        F.log1p("transactions").alias("count_log"),
        F.log1p(F.greatest(F.col("spend"), F.lit(0.0))).alias("spend_log"),
        "refund_share",
        F.log1p("merchants").alias("merchants_log"),
        "international_share",
        F.log1p(F.greatest(F.coalesce("mean_amount", F.lit(0.0)), F.lit(0.0))).alias("mean_log"),
    )


def user_segments(ledger: DataFrame, k: int = 4, seed: int = 5) -> DataFrame:
    """k-means clusters of standardised user profiles."""
    profiles = user_profiles(ledger)
    assembler = VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, maxIter=30, featuresCol="features", predictionCol="segment")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(profiles)
    out = model.transform(profiles)
    return out.select("userId", F.col("segment").cast("int"), "transactions", "spend", "refund_share", "international_share")

