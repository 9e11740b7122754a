"""Pattern rules over transactions: anomalies, bursts, refund pairs and more.

Per-user sequence rules are computed inside (user, time bucket) partitions
(see ``functions.buckets``) so one very active user never becomes one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystream.functions.buckets import BUCKET, HOME, MICROS, bucket_of, with_spill_buckets, with_trailing_sums
from paystream.functions.money import cents, money_sum
from paystream.functions.timecols import MICROS_PER_SECOND, from_epoch_millis, seconds_between, utc_date, utc_hour

ANOMALY_COLUMNS = [
    "transactionId", "userId", "merchantId", "currency", "amount", "transactionTimestamp",
    "histMean", "histStddev", "zScore",
]


def amount_history(history: DataFrame) -> DataFrame:
    """Mean and sample deviation of raw amounts per (merchant, currency)."""
    usable = history.filter(
        F.col("merchantId").isNotNull() & F.col("currency").isNotNull() & F.col("amount").isNotNull()
        & ~F.isnan("amount")
    )
    return usable.groupBy("merchantId", "currency").agg(
        F.avg("amount").alias("histMean"), F.stddev_samp("amount").alias("histStddev"), F.count(F.lit(1)).alias("_n")
    )


def amount_anomalies(candidates: DataFrame, stats: DataFrame, z: float = 3.0) -> DataFrame:
    """Candidates more than ``z`` sample deviations from their group's history mean.

    ``stats`` has one row per (merchant, currency) and is broadcast when small. An infinite amount in
    the history leaves its group without a usable deviation, so nothing is flagged there.
    """
    usable = candidates.filter(
        F.col("amount").isNotNull() & ~F.isnan("amount") & F.col("merchantId").isNotNull()
        & F.col("currency").isNotNull()
    )
    good = stats.filter((F.col("_n") >= 2) & (F.col("histStddev") > 0)).drop("_n")
    joined = usable.join(good, ["merchantId", "currency"], "inner")
    scored = joined.withColumn("zScore", (F.col("amount") - F.col("histMean")) / F.col("histStddev"))
    return scored.filter((F.abs("zScore") > z) & ~F.isnan("zScore")).select(*ANOMALY_COLUMNS)


def velocity_bursts(rows: DataFrame, n: int = 3, span_seconds: int = 3600) -> DataFrame:
    """Rows whose user has at least ``n`` rows in the trailing span, both ends included."""
    usable = rows.filter(F.col("userId").isNotNull() & F.col("transactionTimestamp").isNotNull()).select(
        "transactionId", "userId", "transactionTimestamp"
    )
    counted = with_trailing_sums(usable, "userId", "transactionTimestamp", span_seconds, {"windowCount": F.lit(1)})
    return counted.filter(F.col("windowCount") >= n).select(
        "transactionId", "userId", "transactionTimestamp", "windowCount"
    )


PAIR_COLUMNS = [
    "purchaseId", "refundId", "userId", "merchantId", "purchaseTime", "refundTime", "purchaseAmount", "refundAmount",
]


def quick_refunds(rows: DataFrame, span_seconds: int = 3600) -> DataFrame:
    """Every (purchase, refund) of one user and merchant with the refund within
    (purchase time, purchase time + span].

    The equi-join key includes an hour-style bucket: each purchase is offered
    to its own bucket and the next, each refund only to its own, so candidate
    pairs are confined to neighbouring buckets instead of a whole user.
    """
    usable = rows.filter(
        F.col("userId").isNotNull() & F.col("merchantId").isNotNull() & F.col("transactionTimestamp").isNotNull()
    )
    purchases = usable.filter(F.col("transactionType") == "purchase").select(
        F.col("transactionId").alias("purchaseId"),
        "userId",
        "merchantId",
        F.col("transactionTimestamp").alias("purchaseTime"),
        F.col("amount").alias("purchaseAmount"),
        F.explode(F.array(F.lit(0), F.lit(1))).alias("_shift"),
    ).withColumn(BUCKET, bucket_of(F.col("purchaseTime"), span_seconds) + F.col("_shift"))
    refunds = usable.filter(F.col("transactionType") == "refund").select(
        F.col("transactionId").alias("refundId"),
        "userId",
        "merchantId",
        F.col("transactionTimestamp").alias("refundTime"),
        F.col("amount").alias("refundAmount"),
    ).withColumn(BUCKET, bucket_of(F.col("refundTime"), span_seconds))
    joined = purchases.join(refunds, ["userId", "merchantId", BUCKET], "inner").filter(
        (F.col("refundTime") > F.col("purchaseTime"))
        & (F.col("refundTime") <= F.col("purchaseTime") + F.expr(f"INTERVAL {span_seconds} SECONDS"))
    )
    return joined.select(*PAIR_COLUMNS)


def orphan_refunds(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Refunds with no purchase by the same user and merchant at or before them.

    The earliest purchase time per (user, merchant) is aggregated first, so
    the join sees one row per pair of ids.
    """
    key = ["userId", "merchantId"]
    topic_purchases = rows.filter(F.col("transactionType") == "purchase").select(
        *key, F.col("transactionTimestamp").alias("t")
    )
    stored_purchases = ledger.filter(F.col("transactionType") == "purchase").select(
        *key, from_epoch_millis("transactionTime").alias("t")
    )
    earliest = (
        topic_purchases.unionByName(stored_purchases)
        .filter(F.col("userId").isNotNull() & F.col("merchantId").isNotNull() & F.col("t").isNotNull())
        .groupBy(*key)
        .agg(F.min("t").alias("firstPurchase"))
    )
    refunds = rows.filter(
        (F.col("transactionType") == "refund") & F.col("userId").isNotNull() & F.col("merchantId").isNotNull()
        & F.col("transactionTimestamp").isNotNull()
    )
    joined = refunds.join(earliest, key, "left")
    orphan = F.col("firstPurchase").isNull() | (F.col("firstPurchase") > F.col("transactionTimestamp"))
    return joined.filter(orphan).select("transactionId", "userId", "merchantId", "amount", "transactionTimestamp")


def location_hops(rows: DataFrame, max_gap_seconds: int = 600) -> DataFrame:
    """Rows whose immediate predecessor (same user, by time then id) was at a
    different location at most ``max_gap_seconds`` earlier."""
    usable = rows.filter(F.col("userId").isNotNull() & F.col("transactionTimestamp").isNotNull()).select(
        "transactionId", "userId", "location", "transactionTimestamp"
    )
    spread = with_spill_buckets(usable, "transactionTimestamp", max_gap_seconds)
    w = Window.partitionBy("userId", BUCKET).orderBy(MICROS, "transactionId")
    prev = (
        spread.withColumn("previousId", F.lag("transactionId").over(w))
        .withColumn("previousLocation", F.lag("location").over(w))
        .withColumn("_prev_ts", F.lag("transactionTimestamp").over(w))
        .filter(F.col(HOME))
    )
    gap = seconds_between("transactionTimestamp", "_prev_ts")
    hops = prev.withColumn("gapSeconds", gap).filter(
        F.col("previousId").isNotNull() & F.col("location").isNotNull() & F.col("previousLocation").isNotNull()
        & (F.col("location") != F.col("previousLocation")) & (F.col("gapSeconds") <= max_gap_seconds)
    )
    return hops.select("transactionId", "previousId", "userId", "location", "previousLocation", "gapSeconds")


def inactive_account_use(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Transactions on suspended accounts, or on closed ones at or after closing."""
    acc = accounts.select("userId", "status", "closed_at")
    joined = rows.filter(F.col("transactionTimestamp").isNotNull()).join(acc, "userId", "inner")
    flagged = (F.col("status") == "suspended") | (
        (F.col("status") == "closed") & (F.col("closed_at") <= F.col("transactionTimestamp"))
    )
    return joined.filter(flagged).select("transactionId", "userId", "transactionTimestamp", "status", "closed_at")


def user_rolling_features(rows: DataFrame, span_seconds: int = 86400) -> DataFrame:
    """Per row: the user's count and amount in the trailing span, and seconds since
    the latest other row at or before it.

    Everything runs in (user, bucket) partitions. The latest earlier row in
    an older bucket comes from a per-(user, bucket) maximum, a short series
    per user.
    """
    usable = rows.filter(F.col("userId").isNotNull() & F.col("transactionTimestamp").isNotNull()).select(
        "transactionId", "userId", "transactionTimestamp", cents("amount").alias("_cents")
    )
    summed = with_trailing_sums(usable, "userId", "transactionTimestamp", span_seconds, {"count24h": F.lit(1), "_amount": F.col("_cents")})
    in_bucket = Window.partitionBy("userId", BUCKET).orderBy(MICROS)
    local = summed.withColumn("_ties", F.count(F.lit(1)).over(in_bucket.rangeBetween(0, 0))).withColumn(
        "_prev_local", F.max(MICROS).over(in_bucket.rangeBetween(Window.unboundedPreceding, -1))
    )
    per_bucket = usable.groupBy("userId", bucket_of(F.col("transactionTimestamp"), span_seconds).alias(BUCKET)).agg(
        F.max(F.unix_micros("transactionTimestamp")).alias("_bmax")
    )
    by_bucket = Window.partitionBy("userId").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    before = per_bucket.withColumn("_prev_bucket", F.max("_bmax").over(by_bucket)).select("userId", BUCKET, "_prev_bucket")
    joined = local.join(before, ["userId", BUCKET], "left")
    prev = F.coalesce("_prev_local", "_prev_bucket")
    since = F.when(F.col("_ties") > 1, F.lit(0.0)).otherwise((F.col(MICROS) - prev) / F.lit(float(MICROS_PER_SECOND)))
    return joined.select(
        "transactionId",
        "userId",
        "transactionTimestamp",
        "count24h",
        F.col("_amount").cast("double").alias("amount24h"),
        since.alias("secondsSincePrevious"),
    )


RULE_ANOMALY = "amount_anomaly"
RULE_BURST = "velocity_burst"
RULE_QUICK_REFUND = "quick_refund"


def alert_rows(anomalies: DataFrame, bursts: DataFrame, pairs: DataFrame) -> DataFrame:
    """(rule, transactionId, userId, eventTime), one row per rule and flagged id."""
    a = anomalies.select(F.lit(RULE_ANOMALY).alias("rule"), "transactionId", "userId",
                         F.col("transactionTimestamp").alias("eventTime"))
    b = bursts.select(F.lit(RULE_BURST).alias("rule"), "transactionId", "userId",
                      F.col("transactionTimestamp").alias("eventTime"))
    q = pairs.select(F.lit(RULE_QUICK_REFUND).alias("rule"), F.col("refundId").alias("transactionId"), "userId",
                     F.col("refundTime").alias("eventTime"))
    return a.unionByName(b).unionByName(q).dropDuplicates(["rule", "transactionId"])


def encode_alerts(alerts: DataFrame) -> DataFrame:
    """Keyed alert envelopes: key the user id, value JSON with ISO-8601 UTC time."""
    value = F.to_json(
        F.struct("rule", "transactionId", "userId", "eventTime"),
        {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
    )
    return alerts.select(
        "rule", "transactionId", "userId", "eventTime",
        F.encode("userId", "UTF-8").alias("key"), F.encode(value, "UTF-8").alias("value"),
    )


def merchant_alert_summary(alerts: DataFrame, rows: DataFrame) -> DataFrame:
    """Alerts per merchant and UTC day, by rule."""
    merchant = rows.select("transactionId", "merchantId")
    joined = alerts.join(merchant, "transactionId", "left")
    agg = joined.groupBy("merchantId", utc_date("eventTime").alias("day")).agg(
        F.count_if(F.col("rule") == RULE_ANOMALY).alias("anomalyAlerts"),
        F.count_if(F.col("rule") == RULE_BURST).alias("burstAlerts"),
        F.count_if(F.col("rule") == RULE_QUICK_REFUND).alias("quickRefundAlerts"),
    )
    return agg.withColumn(
        "totalAlerts", F.col("anomalyAlerts") + F.col("burstAlerts") + F.col("quickRefundAlerts")
    )


def risk_tier_alert_rates(rows: DataFrame, merchants: DataFrame, alerts: DataFrame) -> DataFrame:
    """Alert rates per merchant risk tier; alerts are counted per id before the join."""
    tiers = rows.select("transactionId", "merchantId").join(
        merchants.select("merchantId", "risk_tier"), "merchantId", "left"
    )
    per_id = alerts.groupBy("transactionId").agg(F.count(F.lit(1)).alias("_alerts"))
    joined = tiers.join(per_id, "transactionId", "left")
    agg = joined.groupBy("risk_tier").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum("_alerts"), F.lit(0)).cast("bigint").alias("alerts"),
        F.count_if(F.col("_alerts") > 0).alias("flaggedTransactions"),
    )
    return agg.withColumn("alertRate", F.col("flaggedTransactions") / F.col("transactions"))


def merchant_hourly_spikes(rows: DataFrame, z: float = 3.0, min_hours: int = 3) -> DataFrame:
    """Hours in which a merchant's transaction count is more than ``z`` sample
    deviations above its mean over the hours it was active.

    A merchant-side counterpart of the per-user burst rule: counts are
    aggregated per (merchant, UTC hour) first, and the per-merchant statistics
    come from those hourly rows, so no step handles a merchant's raw rows
    together. Merchants active in fewer than ``min_hours`` hours, or with a
    constant hourly count, flag nothing.
    """
    usable = rows.filter(F.col("merchantId").isNotNull() & F.col("transactionTimestamp").isNotNull())
    hourly = usable.groupBy("merchantId", utc_hour("transactionTimestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("userId").alias("distinctUsers"),
        money_sum("amount").alias("totalAmount"),
    )
    stats = hourly.groupBy("merchantId").agg(
        F.avg("transactions").alias("meanHourly"),
        F.stddev_samp("transactions").alias("stddevHourly"),
        F.count(F.lit(1)).alias("_hours"),
    ).filter((F.col("_hours") >= min_hours) & (F.col("stddevHourly") > 0))
    joined = hourly.join(stats, "merchantId", "inner").withColumn(
        "zScore", (F.col("transactions") - F.col("meanHourly")) / F.col("stddevHourly")
    )
    return joined.filter(F.col("zScore") > z).select(
        "merchantId", "hour", "transactions", "distinctUsers", "totalAmount", "meanHourly", "stddevHourly", "zScore"
    )


def refund_ratio_alerts(rows: DataFrame, share: float = 0.5, min_refunds: int = 2, span_seconds: int = 7 * 86400) -> DataFrame:
    """Refunds after which the user's refunds in the trailing span exceed ``share``
    of their purchases in it.

    For each refund at time t, usable amounts (whole cents) of the same user's
    refunds and purchases with time in [t - span, t] are summed; the refund is
    flagged when there are at least ``min_refunds`` refunds in the span and the
    refunded amount exceeds ``share`` times the purchased amount (any refunded
    amount counts when nothing was purchased). Runs in (user, span bucket)
    partitions, like the other trailing rules.
    """
    usable = rows.filter(
        F.col("userId").isNotNull() & F.col("transactionTimestamp").isNotNull()
        & F.col("transactionType").isin("purchase", "refund")
    ).select(
        "transactionId", "userId", "transactionType", "transactionTimestamp",
        F.coalesce(cents("amount"), F.lit(0).cast("decimal(18,2)")).alias("_cents"),
    )
    is_refund = F.col("transactionType") == "refund"
    summed = with_trailing_sums(usable, "userId", "transactionTimestamp", span_seconds, {
        "refunds7d": F.when(is_refund, 1),
        "refundAmount7d": F.when(is_refund, F.col("_cents")),
        "purchaseAmount7d": F.when(~is_refund, F.col("_cents")),
    }).filter(is_refund)
    summed = summed.withColumns({c: F.col(c).cast("double") for c in ("refundAmount7d", "purchaseAmount7d")})
    flagged = summed.filter(
        (F.col("refunds7d") >= min_refunds) & (F.col("refundAmount7d") > F.lit(share) * F.col("purchaseAmount7d"))
    )
    return flagged.select(
        "transactionId", "userId", "transactionTimestamp", "refunds7d", "refundAmount7d", "purchaseAmount7d"
    )
