"""Streaming jobs bound to a folder of input tables.

Each function streams ``txn_messages`` from ``data_dir`` as a file source,
drains it with an available-now trigger into a fresh run folder under the
session's checkpoint root, and returns the written result read back.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.operators import patterns
from paystream.plans.inputs import Inputs
from paystream.sinks.totals import TotalsStore
from paystream.sources import topic
from paystream.sources.ledger import LEDGER_COLUMNS, LedgerStore
from paystream.streaming import audit, jobs
from paystream.streaming.bursts import latest_bursts
from paystream.streaming.runner import await_all, drain, new_run_dir, start


def _stream(src: Inputs) -> DataFrame:
    return topic.stream_dump(src.spark, src.path("txn_messages"))


def _decoded(src: Inputs) -> DataFrame:
    return jobs.decoded_stream(_stream(src), src.contract)


def merchant_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Inputs(spark, data_dir)
    run = new_run_dir(spark, "merchant_totals_stream")
    drain(jobs.start_totals_publish(_decoded(src), f"{run}/totals", f"{run}/_chk"))
    return jobs.latest_totals(spark.read.parquet(f"{run}/totals"))


def totals_store(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Inputs(spark, data_dir)
    run = new_run_dir(spark, "totals_store")
    store = TotalsStore(f"{run}/store")
    drain(jobs.start_totals_store(_decoded(src), store, f"{run}/_chk"))
    return store.read(spark)


def run_fan_out(spark: SparkSession, messages: DataFrame, contract, ledger: LedgerStore, run: str,
                trigger: dict | None = None) -> None:
    """Ledger ingest and merchant totals as two queries over one decoded stream;
    each has its own checkpoint under ``run`` and the first failure is raised."""
    decoded = jobs.decoded_stream(messages, contract)
    ingest = jobs.start_ledger_ingest(decoded, ledger, f"{run}/quarantine", f"{run}/_staging", f"{run}/_chk_ledger", trigger)
    totals = jobs.start_totals_publish(decoded, f"{run}/totals", f"{run}/_chk_totals", trigger)
    await_all([ingest, totals])


def _ledger_for(src: Inputs, run: str) -> LedgerStore:
    return LedgerStore(increments=f"{run}/ledger", snapshot=src.path("txn_ledger"))


def ledger_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Inputs(spark, data_dir)
    run = new_run_dir(spark, "ledger_ingest_stream")
    ledger = _ledger_for(src, run)
    decoded = _decoded(src)
    drain(jobs.start_ledger_ingest(decoded, ledger, f"{run}/quarantine", f"{run}/_staging", f"{run}/_chk"))
    return ledger.read(spark).select(*LEDGER_COLUMNS)


def stream_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Inputs(spark, data_dir)
    run = new_run_dir(spark, "stream_fan_out")
    run_fan_out(spark, _stream(src), src.contract, _ledger_for(src, run), run)
    return jobs.latest_totals(spark.read.parquet(f"{run}/totals"))


def validated_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Inputs(spark, data_dir)
    run = new_run_dir(spark, "validated_topic_stream")
    drain(jobs.start_validated(_stream(src), src.contract, f"{run}/validated", f"{run}/quarantine", f"{run}/_chk"))
    return spark.read.schema(src.contract.schema()).parquet(f"{run}/validated")


def _windowed(spark: SparkSession, data_dir: str, name: str, slide: str | None) -> DataFrame:
    src = Inputs(spark, data_dir)
    run = new_run_dir(spark, name)
    decoded = _decoded(src)
    drain(jobs.start_windowed_totals(decoded, f"{run}/windows", f"{run}/_chk", "1 hour", slide))
    return spark.read.parquet(f"{run}/windows")


def streaming_tumbling_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _windowed(spark, data_dir, "streaming_tumbling_totals", None)


def streaming_sliding_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _windowed(spark, data_dir, "streaming_sliding_totals", "15 minutes")


def _deduped_table(src: Inputs, run: str) -> str:
    """Drain the dedupe stream into ``run``; return the folder of first deliveries."""
    decoded = _decoded(src)
    drain(jobs.start_dedupe(decoded, f"{run}/deduped", f"{run}/_staging_dedupe", f"{run}/_chk_dedupe"))
    return f"{run}/deduped"


def _deduped_stream(src: Inputs, path: str) -> DataFrame:
    schema = src.spark.read.parquet(path).schema
    return src.spark.readStream.schema(schema).parquet(path)


def streaming_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Inputs(spark, data_dir)
    run = new_run_dir(spark, "streaming_dedupe")
    return spark.read.parquet(_deduped_table(src, run)).select(*jobs.EVENT_COLUMNS)


def streaming_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Inputs(spark, data_dir)
    run = new_run_dir(spark, "streaming_enrichment")
    rows = _decoded(src).select(*jobs.EVENT_COLUMNS)
    drain(jobs.start_enrichment(rows, src.merchants(), src.accounts(), f"{run}/enriched", f"{run}/_chk"))
    return spark.read.parquet(f"{run}/enriched")


def _amount_history(src: Inputs, run: str) -> DataFrame:
    """The ledger's amount statistics, written once, so that no micro-batch reads the ledger again."""
    patterns.amount_history(src.ledger()).write.parquet(f"{run}/history")
    return src.spark.read.parquet(f"{run}/history")


def streaming_amount_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Inputs(spark, data_dir)
    run = new_run_dir(spark, "streaming_amount_anomalies")
    rows = _deduped_stream(src, _deduped_table(src, run))
    stats = _amount_history(src, run)
    drain(jobs.start_anomalies(rows, stats, f"{run}/anomalies", f"{run}/_chk"))
    return spark.read.parquet(f"{run}/anomalies")


def streaming_velocity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Inputs(spark, data_dir)
    run = new_run_dir(spark, "streaming_velocity_bursts")
    rows = _deduped_stream(src, _deduped_table(src, run))
    drain(jobs.start_velocity(rows, f"{run}/rows", f"{run}/bursts", f"{run}/_chk"))
    return latest_bursts(spark.read.parquet(f"{run}/bursts"))


def streaming_quick_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Inputs(spark, data_dir)
    run = new_run_dir(spark, "streaming_quick_refunds")
    path = _deduped_table(src, run)
    drain(jobs.start_quick_refunds(_deduped_stream(src, path), _deduped_stream(src, path), f"{run}/pairs", f"{run}/_chk"))
    return spark.read.parquet(f"{run}/pairs")


def streaming_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three streaming rules, each publishing alerts once per (rule, id)."""
    src = Inputs(spark, data_dir)
    run = new_run_dir(spark, "streaming_alerts")
    path = _deduped_table(src, run)
    stats = _amount_history(src, run)
    anomalies = patterns.amount_anomalies(_deduped_stream(src, path), stats).select(
        F.lit(patterns.RULE_ANOMALY).alias("rule"), "transactionId", "userId",
        F.col("transactionTimestamp").alias("eventTime"),
    )
    pairs = jobs.quick_refund_stream(_deduped_stream(src, path), _deduped_stream(src, path)).select(
        F.lit(patterns.RULE_QUICK_REFUND).alias("rule"), F.col("refundId").alias("transactionId"), "userId",
        F.col("refundTime").alias("eventTime"),
    )
    alerts_dir = f"{run}/alerts"
    # One folder per rule: each query commits its own files.
    queries = [
        jobs.start_alerts(df, f"{alerts_dir}/{name}", f"{run}/_staging_{name}", f"{run}/_chk_{name}", f"alerts_{name}")
        for name, df in (("anomaly", anomalies), ("quick_refund", pairs))
    ]
    queries.append(jobs.start_burst_alerts(
        _deduped_stream(src, path), f"{run}/rows", f"{alerts_dir}/burst", f"{run}/_staging_burst", f"{run}/_chk_burst", "alerts_burst"))
    await_all(queries)
    return spark.read.parquet(f"{alerts_dir}/*")


def streaming_session_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Inputs(spark, data_dir)
    run = new_run_dir(spark, "streaming_session_windows")
    rows = _deduped_stream(src, _deduped_table(src, run))
    drain(jobs.start_session_windows(rows, f"{run}/sessions", f"{run}/_chk"))
    return spark.read.parquet(f"{run}/sessions")


def topic_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic read as a stream from its earliest message, landed unchanged in a
    folder and read back: one row per message, envelope columns included."""
    src = Inputs(spark, data_dir)
    run = new_run_dir(spark, "topic_scan")
    writer = _stream(src).writeStream.format("parquet").option("path", f"{run}/messages")
    drain(start(writer, f"{run}/_chk"))
    return spark.read.schema(topic.ENVELOPE_SCHEMA).parquet(f"{run}/messages")


def totals_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole running-totals changelog: every keyed message each micro-batch
    published, with its batch id."""
    src = Inputs(spark, data_dir)
    run = new_run_dir(spark, "totals_publish")
    drain(jobs.start_totals_publish(_decoded(src), f"{run}/totals", f"{run}/_chk"))
    return spark.read.parquet(f"{run}/totals").select("batch_id", "key", "value")


def _landed_in_portions(src: Inputs, landing: str) -> Iterator[DataFrame]:
    """The messages' first half, in file order, as a stream; then the same stream after the rest has arrived too."""
    rows = src.messages(spread=False).withColumn("_pos", F.monotonically_increasing_id())
    cut = rows.agg(F.percentile_approx("_pos", 0.5)).first()[0]
    halves = [rows.filter(F.col("_pos") <= cut), rows.filter(F.col("_pos") > cut)] if cut is not None else [rows]
    for k, half in enumerate(halves):
        half.drop("_pos").write.parquet(f"{landing}/part-{k}")
        # A trigger takes all that has landed, up to the stream's usual bound: each micro-batch looks its ids up
        # in the ledger, so one per file would read the ledger as often as there are files.
        yield topic.stream_dump(src.spark, landing, recursive=True)


def stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fan-out stopped after half of the messages and resumed from its checkpoints: the totals it then holds."""
    src = Inputs(spark, data_dir)
    run = new_run_dir(spark, "stream_restart")
    ledger = _ledger_for(src, run)
    for messages in _landed_in_portions(src, f"{run}/landing"):
        run_fan_out(spark, messages, src.contract, ledger, run)
    return jobs.latest_totals(spark.read.parquet(f"{run}/totals"))


def checkpoint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the running totals half-way, resume them, and compare what their checkpoint holds with what they published."""
    src = Inputs(spark, data_dir)
    run = new_run_dir(spark, "checkpoint_audit")
    for messages in _landed_in_portions(src, f"{run}/landing"):
        drain(jobs.start_totals_publish(jobs.decoded_stream(messages, src.contract), f"{run}/totals", f"{run}/_chk"))
    published = jobs.latest_totals(spark.read.parquet(f"{run}/totals"))
    return audit.audit_totals(audit.saved_totals(spark, f"{run}/_chk"), published)
