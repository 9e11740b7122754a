"""Streaming jobs. Each ``start_*`` function takes a streaming DataFrame and
output/checkpoint folders, and returns the started query."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paystream.functions.buckets import BUCKET, bucket_of
from paystream.functions.contract import Contract
from paystream.functions.money import money_sum
from paystream.operators import decode, enrich, metrics, patterns, quality
from paystream.sinks.batches import append_absent, write_absent, write_batch
from paystream.sinks.totals import TotalsStore
from paystream.sources.ledger import LEDGER_COLUMNS, JdbcLedger, LedgerStore
from paystream.streaming.bursts import burst_counter
from paystream.streaming.runner import start

ENVELOPE_KEEP = ("partition", "offset", "timestamp")
EVENT_COLUMNS = [
    "transactionId", "userId", "merchantId", "amount", "transactionTime", "transactionType", "location",
    "paymentMethod", "isInternational", "currency", "channel", "transactionTimestamp",
]


def decoded_stream(messages: DataFrame, contract: Contract) -> DataFrame:
    """Typed, timed transactions with their envelope position, parsed where the source puts the rows."""
    return decode.with_event_time(decode.decode_transactions(messages, contract, keep=ENVELOPE_KEEP))


# --- running totals ------------------------------------------------------------

def start_totals_publish(decoded: DataFrame, out: str | Callable[[DataFrame], None], checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """All-time totals per merchant; each micro-batch publishes the cumulative
    row of every merchant it touched as a keyed JSON message (update mode).

    ``out`` is a folder, or a function that sends a batch of messages to a topic. After a failure
    it may send a batch twice, which leaves each key's last message as it is.
    """
    totals = metrics.merchant_totals(decoded)

    def publish(batch: DataFrame, batch_id: int) -> None:
        messages = metrics.encode_totals(batch)
        if callable(out):
            out(messages)
        else:
            write_batch(messages, out, batch_id)

    return start(totals.writeStream.outputMode("update").foreachBatch(publish), checkpoint, trigger, "totals_publish")


def latest_totals(published: DataFrame) -> DataFrame:
    """The last message per key of a totals changelog, parsed back into columns."""
    latest = published.groupBy("key").agg(F.max_by("value", "batch_id").alias("value"))
    return metrics.decode_totals(latest)


def start_totals_store(decoded: DataFrame, store: TotalsStore, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the latest totals per merchant in a table."""
    totals = metrics.merchant_totals(decoded)
    return start(totals.writeStream.outputMode("update").foreachBatch(store.apply), checkpoint, trigger, "totals_store")


# --- ledger ingest -------------------------------------------------------------

def ingest_batch(ledger: LedgerStore | JdbcLedger, quarantine_dir: str, staging_dir: str):
    """A foreachBatch function loading one micro-batch into the ledger.

    Refused rows go to the quarantine with their reasons; accepted rows keep
    the first message per id by (timestamp, partition, offset) and are
    appended only when the ledger lacks the id, so a repeated batch adds nothing.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        checked = quality.with_constraint_reasons(batch).persist()
        try:
            write_batch(checked.filter(~F.col("accepted")).drop("accepted"), quarantine_dir, batch_id)
            accepted = checked.filter("accepted")
            first = quality.first_arrivals(accepted, [c for c in EVENT_COLUMNS])
            rows = quality.as_ledger_rows(first)
            staged = write_absent(rows, ledger.ids(batch.sparkSession), ["transactionId"], staging_dir, batch_id)
            ledger.append(staged.select(*LEDGER_COLUMNS))
        finally:
            checked.unpersist()

    return load


def start_ledger_ingest(
    decoded: DataFrame, ledger: LedgerStore | JdbcLedger, quarantine_dir: str, staging_dir: str, checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    writer = decoded.writeStream.foreachBatch(ingest_batch(ledger, quarantine_dir, staging_dir))
    return start(writer, checkpoint, trigger, "ledger_ingest")


# --- validation ------------------------------------------------------------------

def start_validated(
    messages: DataFrame, contract: Contract, valid_dir: str, quarantine_dir: str, checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Route each message to the validated output or the quarantine.

    Each output reads the batch from its source. A cached batch would be several times larger than
    the compressed messages, in memory and in what one task reads.
    """
    checked = decode.validate_records(messages, contract)
    names = contract.names

    def route(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.filter("valid").select(*names), valid_dir, batch_id)
        write_batch(batch.filter(~F.col("valid")).select("payload", "reason"), quarantine_dir, batch_id)

    return start(checked.writeStream.foreachBatch(route), checkpoint, trigger, "validated_topic")


# --- windows ---------------------------------------------------------------------

def start_windowed_totals(
    decoded: DataFrame, out_dir: str, checkpoint: str, size: str = "1 hour", slide: str | None = None,
    lateness: str = "10 minutes", trigger: dict | None = None,
) -> StreamingQuery:
    """Merchant totals per event-time window, each window appended once closed."""
    rows = decoded.filter(F.col("transactionTimestamp").isNotNull()).withWatermark("transactionTimestamp", lateness)
    win = F.window("transactionTimestamp", size, slide) if slide else F.window("transactionTimestamp", size)
    agg = rows.groupBy(win.alias("w"), "merchantId").agg(
        money_sum("amount").alias("totalAmount"), F.count(F.lit(1)).alias("transactionCount")
    )
    out = agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *metrics.TOTALS_COLUMNS)
    return start(out.writeStream.outputMode("append").format("parquet").option("path", out_dir), checkpoint, trigger)


def start_session_windows(
    rows: DataFrame, out_dir: str, checkpoint: str, gap: str = "30 minutes", lateness: str = "3 days",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Per-user activity sessions, appended when the watermark closes them."""
    usable = rows.filter(F.col("userId").isNotNull() & F.col("transactionTimestamp").isNotNull())
    agg = usable.withWatermark("transactionTimestamp", lateness).groupBy(
        "userId", F.session_window("transactionTimestamp", gap).alias("s")
    ).agg(F.count(F.lit(1)).alias("transactionCount"), money_sum("amount").alias("totalAmount"))
    out = agg.select(
        "userId", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"),
        "transactionCount", "totalAmount",
    )
    return start(out.writeStream.outputMode("append").format("parquet").option("path", out_dir), checkpoint, trigger)


# --- deduplication and rules -----------------------------------------------------

def start_dedupe(
    decoded: DataFrame, out_dir: str, staging_dir: str, checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the first delivery of each id by (timestamp, partition, offset).

    Within a micro-batch the first copy is chosen by aggregation; copies from
    earlier batches are found in the output itself, however old they are.
    """
    columns = EVENT_COLUMNS + ["timestamp"]

    def dedupe(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            first = quality.first_arrivals(batch, columns)
            append_absent(first, out_dir, ["transactionId"], staging_dir, batch_id)
        finally:
            batch.unpersist()

    return start(decoded.writeStream.foreachBatch(dedupe), checkpoint, trigger, "dedupe")


def start_enrichment(rows: DataFrame, merchants: DataFrame, accounts: DataFrame, out_dir: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Stream-static joins with the merchant and account tables."""
    out = enrich.enrich_transactions(rows, merchants, accounts)
    return start(out.writeStream.format("parquet").option("path", out_dir), checkpoint, trigger)


def start_anomalies(rows: DataFrame, stats: DataFrame, out_dir: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    out = patterns.amount_anomalies(rows, stats)
    return start(out.writeStream.format("parquet").option("path", out_dir), checkpoint, trigger)


def start_velocity(rows: DataFrame, store_dir: str, out_dir: str, checkpoint: str, n: int = 3, span_seconds: int = 3600,
                   trigger: dict | None = None) -> StreamingQuery:
    """Publish velocity bursts as they form and grow; ``store_dir`` keeps the rows that later ones are counted with."""
    def publish(flags: DataFrame, batch_id: int) -> None:
        write_batch(flags, out_dir, batch_id)

    return start(rows.writeStream.foreachBatch(burst_counter(store_dir, publish, n, span_seconds)), checkpoint, trigger, "velocity")


def quick_refund_stream(rows_a: DataFrame, rows_b: DataFrame, span_seconds: int = 3600,
                        lateness: str = "3 days") -> DataFrame:
    """Purchases of ``rows_a`` joined with refunds of ``rows_b`` as they arrive.

    Both sides are watermarked so join state is dropped once no pair can form;
    the time bucket in the key spreads one user's state over many tasks.
    """

    def usable(df):
        return df.filter(
            F.col("userId").isNotNull() & F.col("merchantId").isNotNull() & F.col("transactionTimestamp").isNotNull()
        )

    purchases = usable(rows_a).filter(F.col("transactionType") == "purchase").select(
        F.col("transactionId").alias("purchaseId"), F.col("userId").alias("p_user"),
        F.col("merchantId").alias("p_merchant"), F.col("transactionTimestamp").alias("purchaseTime"),
        F.col("amount").alias("purchaseAmount"), F.explode(F.array(F.lit(0), F.lit(1))).alias("_shift"),
    ).withColumn("p_bucket", bucket_of(F.col("purchaseTime"), span_seconds) + F.col("_shift")).withWatermark(
        "purchaseTime", lateness
    )
    refunds = usable(rows_b).filter(F.col("transactionType") == "refund").select(
        F.col("transactionId").alias("refundId"), "userId", "merchantId",
        F.col("transactionTimestamp").alias("refundTime"), F.col("amount").alias("refundAmount"),
    ).withColumn(BUCKET, bucket_of(F.col("refundTime"), span_seconds)).withWatermark("refundTime", lateness)
    cond = (
        (F.col("p_user") == F.col("userId")) & (F.col("p_merchant") == F.col("merchantId"))
        & (F.col("p_bucket") == F.col(BUCKET)) & (F.col("refundTime") > F.col("purchaseTime"))
        & (F.col("refundTime") <= F.col("purchaseTime") + F.expr(f"INTERVAL {span_seconds} SECONDS"))
    )
    return purchases.join(refunds, cond, "inner").select(*patterns.PAIR_COLUMNS)


def start_quick_refunds(rows_a: DataFrame, rows_b: DataFrame, out_dir: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    out = quick_refund_stream(rows_a, rows_b)
    return start(out.writeStream.format("parquet").option("path", out_dir), checkpoint, trigger)


def publish_alerts_once(alerts_dir: str, staging_dir: str):
    """A foreachBatch function appending alert envelopes not yet published."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("rule", "transactionId", "userId", "eventTime").dropDuplicates(["rule", "transactionId"])
        append_absent(patterns.encode_alerts(rows), alerts_dir, ["rule", "transactionId"], staging_dir, batch_id)

    return publish


def start_alerts(alerts: DataFrame, alerts_dir: str, staging_dir: str, checkpoint: str, name: str,
                 trigger: dict | None = None) -> StreamingQuery:
    return start(alerts.writeStream.foreachBatch(publish_alerts_once(alerts_dir, staging_dir)), checkpoint, trigger, name)


def start_burst_alerts(rows: DataFrame, store_dir: str, alerts_dir: str, staging_dir: str, checkpoint: str, name: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Alert once for each row that becomes part of a velocity burst."""
    once = publish_alerts_once(alerts_dir, staging_dir)

    def publish(flags: DataFrame, batch_id: int) -> None:
        once(flags.select(F.lit(patterns.RULE_BURST).alias("rule"), "transactionId", "userId", F.col("transactionTimestamp").alias("eventTime")), batch_id)

    return start(rows.writeStream.foreachBatch(burst_counter(store_dir, publish)), checkpoint, trigger, name)
