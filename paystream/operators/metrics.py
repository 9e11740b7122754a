"""Aggregations: merchant totals, time windows, daily series and business figures.

All aggregations are hash aggregations with map-side partial results, so a
hot merchant or user is combined per task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystream.functions.money import cents, money_sum, money_sum_or_zero
from paystream.functions.timecols import MICROS_PER_SECOND, from_epoch_millis, seconds_between, utc_date, utc_hour

TOTALS_COLUMNS = ["merchantId", "totalAmount", "transactionCount"]


def _totals_aggs() -> list[Column]:
    return [money_sum("amount").alias("totalAmount"), F.count(F.lit(1)).alias("transactionCount")]


def merchant_totals(transactions: DataFrame) -> DataFrame:
    """Sum of usable amounts and row count per merchant; null is its own group."""
    return transactions.groupBy("merchantId").agg(*_totals_aggs())


def encode_totals(totals: DataFrame) -> DataFrame:
    """Keyed JSON messages: key the merchant id, value the totals row without nulls."""
    return totals.select(
        F.col("merchantId").cast("string").alias("key"),
        F.to_json(F.struct(*[F.col(c) for c in TOTALS_COLUMNS])).alias("value"),
    )


def decode_totals(messages: DataFrame) -> DataFrame:
    """Parse totals messages back into rows."""
    schema = "merchantId STRING, totalAmount DOUBLE, transactionCount BIGINT"
    return messages.select(F.from_json(F.col("value").cast("string"), schema).alias("r")).select("r.*")


def windowed_totals(
    event_rows: DataFrame, size: str = "1 hour", slide: str | None = None, ts_col: str = "transactionTimestamp"
) -> DataFrame:
    """Merchant totals per half-open event-time window aligned to UTC."""
    win = F.window(ts_col, size, slide) if slide else F.window(ts_col, size)
    agg = event_rows.filter(F.col(ts_col).isNotNull()).groupBy(win.alias("w"), "merchantId").agg(*_totals_aggs())
    return agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *TOTALS_COLUMNS
    )


def with_ledger_time(ledger: DataFrame, name: str = "ts") -> DataFrame:
    """Ledger rows with their epoch-millisecond time as a UTC timestamp."""
    return ledger.withColumn(name, from_epoch_millis("transactionTime"))


def daily_series(ledger: DataFrame, extra: list[Column] | None = None) -> DataFrame:
    """Per merchant and UTC day: totals, running total and change since the previous active day.

    The window runs over the aggregated days of one merchant, which is a
    short series even for the busiest merchant.
    """
    rows = with_ledger_time(ledger).filter(F.col("ts").isNotNull())
    daily = rows.groupBy("merchantId", utc_date("ts").alias("day")).agg(*_totals_aggs(), *(extra or []))
    by_day = Window.partitionBy("merchantId").orderBy("day")
    running = F.sum("totalAmount").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    previous = F.lag("totalAmount").over(by_day)
    return daily.withColumn("runningTotal", running).withColumn("changeFromPrevious", F.col("totalAmount") - previous)


def timeseries_metrics(ledger: DataFrame) -> DataFrame:
    return daily_series(ledger).select(
        "merchantId", "day", "totalAmount", "transactionCount", "runningTotal", "changeFromPrevious"
    )


def daily_kpis(ledger: DataFrame) -> DataFrame:
    extra = [
        F.count_if(F.col("transactionType") == "refund").alias("refunds"),
        F.count_distinct("userId").alias("distinctUsers"),
    ]
    return daily_series(ledger, extra).select(
        "merchantId", "day", "totalAmount", "transactionCount", "runningTotal", "changeFromPrevious",
        "refunds", "distinctUsers",
    )


def _is(col: str, value: str) -> Column:
    return F.col(col) == F.lit(value)


def _share(numerator: Column, denominator: Column) -> Column:
    return F.when(denominator > 0, numerator / denominator)


def business_kpis(ledger: DataFrame) -> DataFrame:
    """Per merchant and currency: volumes, net, mean, refund rate, international share, users."""
    purchase, refund = _is("transactionType", "purchase"), _is("transactionType", "refund")
    agg = ledger.groupBy("merchantId", "currency").agg(
        F.count(F.lit(1)).alias("transactionCount"),
        F.count_if(purchase).alias("purchases"),
        F.count_if(refund).alias("refunds"),
        money_sum_or_zero("amount", purchase).alias("purchaseAmount"),
        money_sum_or_zero("amount", refund).alias("refundAmount"),
        (F.sum(cents("amount")).cast("double") / F.count(cents("amount"))).alias("meanAmount"),
        F.count_if(_is("isInternational", "True")).alias("_intl"),
        F.count("isInternational").alias("_intl_known"),
        F.count_distinct("userId").alias("distinctUsers"),
    )
    return agg.select(
        "merchantId",
        "currency",
        "transactionCount",
        "purchases",
        "refunds",
        "purchaseAmount",
        "refundAmount",
        (F.col("purchaseAmount") - F.col("refundAmount")).alias("netAmount"),
        "meanAmount",
        _share(F.col("refunds"), F.col("purchases") + F.col("refunds")).alias("refundRate"),
        _share(F.col("_intl"), F.col("_intl_known")).alias("internationalShare"),
        "distinctUsers",
    )


def _net_amount() -> Column:
    c = cents("amount")
    signed = F.when(_is("transactionType", "purchase"), c).when(_is("transactionType", "refund"), -c)
    return F.coalesce(F.sum(signed), F.lit(0).cast("decimal(18,2)")).cast("double")


def top_merchants_daily(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The k merchants with the highest net amount each UTC day.

    Ranking runs over the per-day aggregates; Spark applies the rank limit per
    task before the shuffle (window group limit).
    """
    rows = with_ledger_time(ledger).filter(F.col("ts").isNotNull() & F.col("merchantId").isNotNull())
    daily = rows.groupBy(utc_date("ts").alias("day"), "merchantId").agg(
        _net_amount().alias("netAmount"), F.count(F.lit(1)).alias("transactionCount")
    )
    order = Window.partitionBy("day").orderBy(F.col("netAmount").desc(), F.col("merchantId").asc())
    ranked = daily.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("day", F.col("rank").cast("int"), "merchantId", "netAmount", "transactionCount")


def user_spend_profile(ledger: DataFrame) -> DataFrame:
    rows = with_ledger_time(ledger).filter(F.col("userId").isNotNull())
    return rows.groupBy("userId").agg(
        F.count(F.lit(1)).alias("transactionCount"),
        money_sum_or_zero("amount", _is("transactionType", "purchase")).alias("purchaseAmount"),
        money_sum_or_zero("amount", _is("transactionType", "refund")).alias("refundAmount"),
        F.count_distinct("merchantId").alias("distinctMerchants"),
        F.min("ts").alias("firstSeen"),
        F.max("ts").alias("lastSeen"),
    )


def category_daily_totals(enriched_ledger: DataFrame) -> DataFrame:
    """Daily totals per merchant category; expects ``category`` joined on."""
    rows = with_ledger_time(enriched_ledger).filter(F.col("ts").isNotNull())
    return rows.groupBy("category", utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("transactionCount"),
        money_sum("amount").alias("totalAmount"),
        _net_amount().alias("netAmount"),
        F.count_distinct("merchantId").alias("distinctMerchants"),
    )


def segment_currency_kpis(enriched_ledger: DataFrame) -> DataFrame:
    """Figures per account segment and currency; expects ``segment`` joined on."""
    agg = enriched_ledger.groupBy("segment", "currency").agg(
        F.count(F.lit(1)).alias("transactionCount"),
        money_sum("amount").alias("totalAmount"),
        F.count_distinct("userId").alias("distinctUsers"),
        F.count_if(_is("isInternational", "True")).alias("_intl"),
        F.count("isInternational").alias("_intl_known"),
    )
    return agg.select(
        "segment", "currency", "transactionCount", "totalAmount", "distinctUsers",
        _share(F.col("_intl"), F.col("_intl_known")).alias("internationalShare"),
    )


# Payment methods reported as their own columns, with the output column names.
PAYMENT_METHOD_COLUMNS = [("credit_card", "creditCard"), ("paypal", "paypal"), ("bank_transfer", "bankTransfer")]


def hourly_payment_mix(ledger: DataFrame) -> DataFrame:
    """Counts per UTC hour, one column per payment method (a fixed pivot)."""
    rows = with_ledger_time(ledger).filter(F.col("ts").isNotNull())
    known = [F.count_if(_is("paymentMethod", m)).alias(name) for m, name in PAYMENT_METHOD_COLUMNS]
    methods = [m for m, _ in PAYMENT_METHOD_COLUMNS]
    other = F.count_if(~F.coalesce(F.col("paymentMethod").isin(methods), F.lit(False))).alias("otherMethod")
    return rows.groupBy(utc_hour("ts").alias("hour")).agg(*known, other, F.count(F.lit(1)).alias("total"))


def cross_border_flows(enriched_ledger: DataFrame) -> DataFrame:
    """Flows between account and merchant countries; expects both country columns."""
    agg = enriched_ledger.groupBy("accountCountry", "merchantCountry").agg(
        F.count(F.lit(1)).alias("transactionCount"), money_sum("amount").alias("totalAmount")
    )
    both = F.col("accountCountry").isNotNull() & F.col("merchantCountry").isNotNull()
    return agg.withColumn("crossBorder", F.when(both, F.col("accountCountry") != F.col("merchantCountry")))


def user_sessions(ledger: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = 86400) -> DataFrame:
    """Activity sessions per user: consecutive rows less than ``gap_seconds`` apart share one.

    Sessions are cut in two phases so that no task handles all of a user's rows:
    first within (user, day) partitions, giving session fragments; then only fragments
    that lie less than the gap from a day's start or end are stitched in the user's time
    order, since no other can continue on another day. A fragment starting less
    than the gap after the previous one's last row continues its session.
    """
    gap, width = gap_seconds * MICROS_PER_SECOND, bucket_seconds * MICROS_PER_SECOND
    rows = with_ledger_time(ledger).filter(F.col("userId").isNotNull() & F.col("ts").isNotNull()).select(
        "userId", F.unix_micros("ts").alias("_m"), cents("amount").alias("_c")
    )
    rows = rows.withColumn("_b", F.floor(F.col("_m") / F.lit(width)))
    # Fragments are differences of running figures at their last rows, so one sort serves all and no table of groups is held.
    in_day = Window.partitionBy("userId", "_b").orderBy("_m")
    so_far = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = rows.select(
        "userId", "_b", "_m", F.lead("_m").over(in_day).alias("_next"), F.min("_m").over(so_far).alias("_first"),
        F.count(F.lit(1)).over(so_far).alias("_rows"), F.count("_c").over(so_far).alias("_usable"), F.sum("_c").over(so_far).alias("_sum"),
    )
    ends = running.filter(F.col("_next").isNull() | (F.col("_next") - F.col("_m") >= gap))

    def since_last_end(name: str) -> Column:
        return F.col(name) - F.coalesce(F.lag(name).over(in_day), F.lit(0))

    fragments = ends.select(
        "userId", "_b", F.coalesce(F.lag("_next").over(in_day), "_first").alias("_start"), F.col("_m").alias("_last"),
        since_last_end("_rows").alias("_n"), since_last_end("_usable").alias("_known"), since_last_end("_sum").alias("_sum"),
    ).withColumn("_amt", F.when(F.col("_known") > 0, F.col("_sum")))
    edge = (F.col("_start") - F.col("_b") * width < gap) | ((F.col("_b") + 1) * width - F.col("_last") < gap)
    by_time = Window.partitionBy("userId").orderBy("_start")
    prev_last = F.lag("_last").over(by_time)
    head = F.when(prev_last.isNull() | (F.col("_start") - prev_last >= gap), F.col("_start"))
    stitched = fragments.filter(edge).withColumn("_head", head).withColumn(
        "_head", F.last("_head", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    ).groupBy("userId", "_head").agg(F.sum("_n").alias("_n"), F.sum("_amt").alias("_amt"), F.max("_last").alias("_last"))
    inner = fragments.filter(~F.coalesce(edge, F.lit(False))).select("userId", F.col("_start").alias("_head"), "_n", "_amt", "_last")
    return stitched.unionByName(inner).select(
        "userId",
        F.timestamp_micros("_head").alias("session_start"),
        F.timestamp_micros(F.col("_last") + F.lit(gap)).alias("session_end"),
        F.col("_n").cast("bigint").alias("transactionCount"),
        F.col("_amt").cast("double").alias("totalAmount"),
    )


def late_arrivals(event_rows_with_envelope: DataFrame) -> DataFrame:
    """Per UTC event hour: how late messages were sent relative to event time."""
    rows = event_rows_with_envelope.filter(F.col("transactionTimestamp").isNotNull()).withColumn(
        "lateness", seconds_between("timestamp", "transactionTimestamp")
    )
    return rows.groupBy(utc_hour("transactionTimestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lateness") > 600).alias("lateRows"),
        F.count_if(F.col("lateness") > 3600).alias("veryLateRows"),
        F.max("lateness").alias("maxLatenessSeconds"),
    )


def version_mix_daily(versioned: DataFrame) -> DataFrame:
    """Messages per UTC day of arrival by contract version; expects ``version`` and ``timestamp``."""
    return versioned.groupBy(utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("version") == 1).alias("v1"),
        F.count_if(F.col("version") == 2).alias("v2"),
        F.count_if(F.col("version").isNull()).alias("undecodable"),
    )


def key_skew_report(messages: DataFrame) -> DataFrame:
    """Spread of messages over partitions and keys, with each partition's heaviest key.

    Two aggregations: per (partition, key), then per partition, where the
    heaviest key is the minimum of (-rows, key), so ties go to the smallest key.
    """
    per_key = messages.groupBy("partition", F.col("key").cast("string").alias("k")).agg(
        F.count(F.lit(1)).alias("n")
    )
    top = F.min(F.when(F.col("k").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("k").alias("k"))))
    agg = per_key.groupBy("partition").agg(
        F.sum("n").alias("rows"),
        F.count("k").alias("distinctKeys"),
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).alias("nullKeyRows"),
        top.alias("top"),
    )
    return agg.select(
        "partition",
        F.col("rows").cast("bigint"),
        F.col("distinctKeys").cast("bigint"),
        F.col("nullKeyRows").cast("bigint"),
        F.col("top.k").alias("topKey"),
        (-F.col("top.neg")).cast("bigint").alias("topKeyRows"),
        (-F.col("top.neg") / F.col("rows")).alias("topKeyShare"),
    )
