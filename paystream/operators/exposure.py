"""What customers' disputes tell: where cards were exposed, and how good the alert rules are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystream.operators.patterns import RULE_ANOMALY, RULE_BURST, RULE_QUICK_REFUND

ANY_RULE = "any"


def fraud_ids(disputes: DataFrame) -> DataFrame:
    """Distinct ids of transactions disputed as fraud, with ``fraud`` true."""
    return disputes.filter("is_fraud").select("transactionId").distinct().withColumn("fraud", F.lit(True))


def compromise_points(ledger: DataFrame, disputes: DataFrame) -> DataFrame:
    """Per merchant, the share of its users who became victims of fraud after a visit.

    A user's first visit to each merchant is all that matters, so the ledger is reduced to one
    row per user and merchant before anything else, and even a user with very many transactions
    has few rows. ``lift`` compares a merchant's share with that of victims among all users: far
    above 1, cards may have been copied there. It is null if nobody is a victim.
    """
    usable = ledger.filter("userId IS NOT NULL AND merchantId IS NOT NULL AND transactionTime IS NOT NULL")
    visits = usable.join(fraud_ids(disputes), "transactionId", "left").groupBy("userId", "merchantId").agg(
        F.min("transactionTime").alias("visit"), F.min(F.when(F.col("fraud"), F.col("transactionTime"))).alias("fraudTime")
    )
    user = Window.partitionBy("userId")
    first_fraud = F.min("fraudTime").over(user)
    marked = visits.select(
        "merchantId", (F.col("visit") < first_fraud).alias("exposed"), first_fraud.isNotNull().alias("victim"),
        (F.row_number().over(user.orderBy("merchantId")) == 1).alias("once"),
    )
    per_merchant = marked.groupBy("merchantId").agg(
        F.count(F.lit(1)).alias("users"), F.count_if("exposed").alias("exposedVictims"),
        # Each user counts at one merchant only, so these add up to all users and all victims.
        F.count_if("once").alias("_users"), F.count_if(F.col("once") & F.col("victim")).alias("_victims"),
    )
    overall = per_merchant.agg(F.try_divide(F.sum("_victims"), F.sum("_users"))).scalar()
    share = F.col("exposedVictims") / F.col("users")
    return per_merchant.select("merchantId", "users", "exposedVictims", share.alias("exposedShare"), F.try_divide(share, overall).alias("lift"))


def alert_rule_quality(rows: DataFrame, alerts: DataFrame, disputes: DataFrame) -> DataFrame:
    """Precision and recall of each alert rule, and of all together, against fraud disputes.

    ``rows`` has one row per transaction. Its flags are gathered first, one row per flagged
    transaction, and all rules are then counted in one pass, however much they overlap.
    """
    rules = [RULE_ANOMALY, RULE_BURST, RULE_QUICK_REFUND]
    flags = alerts.groupBy("transactionId").agg(*[F.bool_or(F.col("rule") == r).alias(r) for r in rules], F.lit(True).alias(ANY_RULE))
    judged = rows.select("transactionId").join(flags, "transactionId", "left").join(fraud_ids(disputes), "transactionId", "left")
    names = [*rules, ANY_RULE]
    counts = judged.agg(
        F.count_if("fraud").alias("frauds"), *[F.count_if(r).alias(r) for r in names],
        *[F.count_if(F.col(r) & F.col("fraud")).alias(f"hits_{r}") for r in names],
    )
    per_rule = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("flagged"), F.col(f"hits_{r}").alias("hits"), "frauds") for r in names])
    return counts.select(F.inline(per_rule)).select(
        "*", F.try_divide("hits", "flagged").alias("precision"), F.try_divide("hits", "frauds").alias("recall"))
