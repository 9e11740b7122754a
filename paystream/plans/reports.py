"""Batch jobs over a folder of input tables, one function per report.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a lazy DataFrame; nothing runs until it is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.functions import contract as contracts
from paystream.operators import approx, decode, drift, encode, enrich, exposure, metrics, models, patterns, quality, sampling
from paystream.plans.inputs import ENVELOPE_KEEP, Inputs
from paystream.sinks import ledger as ledger_sink
from paystream.sinks import upkeep
from paystream.sinks.topic import publish_to_folder
from paystream.sources import ledger as ledger_source
from paystream.sources.ledger import LedgerStore
from paystream.streaming.runner import new_run_dir

# Moment of arrival at which the running totals are reported by totals_as_of.
DEFAULT_AS_OF = "2026-03-16 00:00:00"
AUDIT_SAMPLE_SIZE = 20
AUDIT_SAMPLE_SEED = 7


# --- decoding and contracts -------------------------------------------------

def payload_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.payload_text(Inputs(spark, data_dir).messages(spread=False))


def decode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payload parsed by the contract into one struct column, before flattening."""
    src = Inputs(spark, data_dir)
    return decode.decode_records(src.messages(), src.contract)


def encode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored transactions as keyed envelopes (user key, JSON value, topic partition), not written."""
    return encode.encode_transactions(Inputs(spark, data_dir).ledger())


def decode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).decoded()


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).event_rows()


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every message in one pass, writing valid rows to the folder
    ``valid=true`` and rejected ones to ``valid=false``; return both, read back."""
    src = Inputs(spark, data_dir)
    run = new_run_dir(spark, "validate_records")
    checked = decode.validate_records(src.messages(), src.contract)
    checked.write.partitionBy("valid").parquet(run)
    return spark.read.schema(checked.schema).parquet(run).select(*checked.columns)


def decode_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Inputs(spark, data_dir)
    return decode.decode_versions(src.messages(), src.contract)


def schema_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return contracts.schema_fields(Inputs(spark, data_dir).table("schema_versions"))


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field found in payloads with its value types, to spot what the contract doesn't expect."""
    src = Inputs(spark, data_dir)
    return drift.payload_field_drift(src.messages(), src.contract)


# --- merchant totals ---------------------------------------------------------

def merchant_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time totals per merchant over every message; the parse is pruned to two fields."""
    return metrics.merchant_totals(Inputs(spark, data_dir).decoded(fields=["merchantId", "amount"]))


def encode_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.encode_totals(merchant_totals(spark, data_dir))


def totals_as_of(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Totals over the messages sent before ``as_of`` (UTC)."""
    src = Inputs(spark, data_dir)
    cutoff = F.to_timestamp(F.lit(as_of.replace(" ", "T") + "Z"))
    messages = src.messages().filter(F.col("timestamp") < cutoff)
    decoded = decode.decode_transactions(messages, src.contract, fields=["merchantId", "amount"])
    return metrics.merchant_totals(decoded)


def tumbling_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.windowed_totals(Inputs(spark, data_dir).event_rows(), "1 hour")


def sliding_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.windowed_totals(Inputs(spark, data_dir).event_rows(), "1 hour", "15 minutes")


def totals_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.totals_overcount(Inputs(spark, data_dir).decoded(fields=["transactionId", "merchantId"]))


# --- the shared events table -------------------------------------------------

def _event_transactions(src: Inputs) -> DataFrame:
    return enrich.transactions_from_events(src.table("events"))


def events_merchant_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.merchant_totals(_event_transactions(Inputs(spark, data_dir)))


def events_customer_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Inputs(spark, data_dir)
    return enrich.customer_enrichment(
        _event_transactions(src), src.table("customer"), src.table("nation"), src.table("region")
    )


def _timed_event_transactions(src: Inputs) -> DataFrame:
    return decode.with_event_time(_event_transactions(src))


def events_velocity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.velocity_bursts(_timed_event_transactions(Inputs(spark, data_dir)))


def events_quick_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.quick_refunds(_timed_event_transactions(Inputs(spark, data_dir)))


def events_amount_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _timed_event_transactions(Inputs(spark, data_dir))
    return patterns.amount_anomalies(rows, patterns.amount_history(rows))


# --- constraints, deduplication, ledger --------------------------------------

def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_constraints(Inputs(spark, data_dir).event_rows())


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).deduped()


def ledger_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).new_ledger_rows()


def ledger_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_source.ledger_scan(Inputs(spark, data_dir).ledger())


def ledger_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_source.ledger_count(Inputs(spark, data_dir).ledger())


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Inputs(spark, data_dir)
    return quality.ledger_reconciliation(quality.as_ledger_rows(src.deduped()), src.ledger())


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Inputs(spark, data_dir)
    fields = ["transactionId", "userId", "merchantId", "amount", "transactionType"]
    return quality.duplicate_deliveries(src.decoded(fields=fields, keep=ENVELOPE_KEEP))


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Inputs(spark, data_dir)
    return quality.delivery_audit(src.table("send_log"), src.decoded(fields=["transactionId"], keep=ENVELOPE_KEEP))


def unknown_references(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Inputs(spark, data_dir)
    return quality.unknown_references(src.decoded(fields=["userId", "merchantId"]), src.merchants(), src.accounts())


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejections per day from contract validation and ledger constraints, with
    each payload parsed once for both."""
    src = Inputs(spark, data_dir)
    validated = decode.validate_records(src.messages(), src.contract, keep=("timestamp",), keep_rejected_values=True)
    classified = quality.with_constraint_reasons(decode.with_event_time(validated))
    return quality.reject_summary(classified)


def republish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows as envelopes keyed by user, written gzip-compressed to one
    folder per topic partition, then read back."""
    path = f"{new_run_dir(spark, 'republish_transactions')}/topic"
    publish_to_folder(encode.encode_transactions(Inputs(spark, data_dir).ledger()), path)
    return spark.read.parquet(path).select("key", "value", F.col("partition").cast("int"))


# --- message-level metrics ---------------------------------------------------

def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.late_arrivals(Inputs(spark, data_dir).event_rows(keep=("timestamp",)))


def version_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Inputs(spark, data_dir)
    staged = src.messages().select(
        "timestamp", decode.payload_version(F.col("value").cast("string")).alias("version")
    )
    return metrics.version_mix_daily(staged)


def key_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.key_skew_report(Inputs(spark, data_dir).messages(spread=False))


def distinct_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.distinct_users_approx(Inputs(spark, data_dir).event_rows())


def frequent_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.frequent_keys(Inputs(spark, data_dir).messages(spread=False), 0.01)


def ingest_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.ingest_latency_quantiles(Inputs(spark, data_dir).event_rows(keep=("timestamp",)))


# --- reports over the loaded ledger ------------------------------------------

def timeseries_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.timeseries_metrics(Inputs(spark, data_dir).loaded_ledger())


def business_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.business_kpis(Inputs(spark, data_dir).loaded_ledger())


def top_merchants_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.top_merchants_daily(Inputs(spark, data_dir).loaded_ledger())


def user_spend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.user_spend_profile(Inputs(spark, data_dir).loaded_ledger())


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.user_sessions(Inputs(spark, data_dir).loaded_ledger())


def hourly_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.hourly_payment_mix(Inputs(spark, data_dir).loaded_ledger())


def category_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Inputs(spark, data_dir)
    enriched = enrich.join_dimension(src.loaded_ledger(), enrich.merchant_dim(src.merchants(), ["category"]), "merchantId")
    return metrics.category_daily_totals(enriched)


def segment_currency_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Inputs(spark, data_dir)
    enriched = enrich.join_dimension(src.loaded_ledger(), enrich.account_dim(src.accounts(), ["segment"]), "userId")
    return metrics.segment_currency_kpis(enriched)


def cross_border_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Inputs(spark, data_dir)
    acc = src.accounts().select("userId", F.col("country").alias("accountCountry"))
    mer = src.merchants().select("merchantId", F.col("country").alias("merchantCountry"))
    enriched = enrich.join_dimension(enrich.join_dimension(src.loaded_ledger(), acc, "userId"), mer, "merchantId")
    return metrics.cross_border_flows(enriched)


def amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.amount_quantiles_approx(Inputs(spark, data_dir).loaded_ledger())


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = Inputs(spark, data_dir).loaded_ledger()
    return sampling.stratified_sample(ledger, "merchantId", AUDIT_SAMPLE_SIZE, AUDIT_SAMPLE_SEED, "transactionId")


# --- enrichment and pattern rules ----------------------------------------------

def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Inputs(spark, data_dir)
    return enrich.enrich_transactions(src.event_rows(), src.merchants(), src.accounts())


def amount_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Inputs(spark, data_dir)
    return patterns.amount_anomalies(src.deduped(), patterns.amount_history(src.ledger()))


def velocity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.velocity_bursts(Inputs(spark, data_dir).deduped())


def quick_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.quick_refunds(Inputs(spark, data_dir).deduped())


def orphan_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Inputs(spark, data_dir)
    return patterns.orphan_refunds(src.deduped(), src.ledger())


def location_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.location_hops(Inputs(spark, data_dir).deduped())


def inactive_account_use(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Inputs(spark, data_dir)
    return patterns.inactive_account_use(src.deduped(), src.accounts())


def user_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.user_rolling_features(Inputs(spark, data_dir).deduped())


def _alerts(src: Inputs, rows: DataFrame) -> DataFrame:
    anomalies = patterns.amount_anomalies(rows, patterns.amount_history(src.ledger()))
    return patterns.alert_rows(anomalies, patterns.velocity_bursts(rows), patterns.quick_refunds(rows))


def alerts_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert envelopes of the three rules, written to an alerts folder and read back."""
    src = Inputs(spark, data_dir)
    path = f"{new_run_dir(spark, 'alerts_publish')}/alerts"
    patterns.encode_alerts(_alerts(src, src.deduped(materialize=True))).write.parquet(path)
    return spark.read.parquet(path)


def merchant_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Inputs(spark, data_dir)
    rows = src.deduped(materialize=True)
    return patterns.merchant_alert_summary(_alerts(src, rows), rows)


def risk_tier_alert_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Inputs(spark, data_dir)
    rows = src.deduped(materialize=True)
    return patterns.risk_tier_alert_rates(rows, src.merchants(), _alerts(src, rows))


def alert_rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the alert rules, judged by fraud disputes."""
    src = Inputs(spark, data_dir)
    rows = src.deduped(materialize=True)
    return exposure.alert_rule_quality(rows, _alerts(src, rows), src.table("disputes"))


def compromise_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants whose users became victims of fraud more often than others."""
    src = Inputs(spark, data_dir)
    return exposure.compromise_points(src.loaded_ledger(), src.table("disputes"))


# --- models ----------------------------------------------------------------------

# Transactions before this moment (UTC) train the fraud model; later ones are scored out of sample.
FRAUD_TRAINING_CUTOFF = "2026-03-20T00:00:00Z"


def _fraud_inputs(src: Inputs):
    rows = src.deduped(materialize=True)
    features = models.fraud_features(rows, src.ledger(), src.merchants(), src.accounts())
    # Training passes over the rows many times, so their joins and windows are computed once.
    data = src.written(models.labelled(features, src.table("disputes")), "fraud_features")
    cutoff = F.to_timestamp(F.lit(FRAUD_TRAINING_CUTOFF))
    training = data.filter(F.col("transactionTimestamp") < cutoff)
    return models, data, training


def fraud_model_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud likelihood for every deduplicated transaction, from a model trained
    on transactions before the cutoff and their dispute labels."""
    models, data, training = _fraud_inputs(Inputs(spark, data_dir))
    model = models.train_fraud_model(training)
    return models.fraud_scores(model, data)


def fraud_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the fraud model and report its fit: row counts, the area under the
    ROC curve before and after the cutoff, and feature importances."""
    src = Inputs(spark, data_dir)
    models, data, training = _fraud_inputs(src)
    model = models.train_fraud_model(training)
    scores = models.fraud_scores(model, data).join(data.select("transactionId", "label", "transactionTimestamp"), "transactionId")
    scored = src.written(scores, "fraud_scores")
    cutoff = F.to_timestamp(F.lit(FRAUD_TRAINING_CUTOFF))
    before, after = scored.filter(F.col("transactionTimestamp") < cutoff), scored.filter(F.col("transactionTimestamp") >= cutoff)
    counts = training.agg(F.count(F.lit(1)), F.sum("label")).first()
    rows = [("training_rows", float(counts[0])), ("training_positives", float(counts[1] or 0.0)),
            ("training_auc", models.area_under_roc(before)), ("holdout_auc", models.area_under_roc(after))]
    rows += [(f"importance:{name}", float(w)) for name, w in models.feature_importances(model)]
    return spark.createDataFrame(rows, "metric STRING, value DOUBLE")


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.user_segments(Inputs(spark, data_dir).loaded_ledger())


# --- ledger loads and stores ---------------------------------------------------------

def ledger_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all messages into a ledger whose stored part is ``txn_ledger``; the
    increments, quarantine and staging folders go to a fresh run folder."""
    src = Inputs(spark, data_dir)
    run = new_run_dir(spark, "ledger_batch_load")
    store = LedgerStore(increments=f"{run}/ledger", snapshot=src.path("txn_ledger"))
    return ledger_sink.load_batch(src.messages(), src.contract, store, f"{run}/quarantine", f"{run}/_staging")


def ledger_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the ledger with a typed table rebuilt from the messages alone."""
    src = Inputs(spark, data_dir)
    run = new_run_dir(spark, "ledger_rebuild")
    return ledger_sink.rebuild_ledger(spark, src.rebuilt_ledger(), "rebuilt_ledger", f"{run}/ledger")


def ledger_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ledger with missing values filled from the messages, written as a table of its own."""
    src = Inputs(spark, data_dir)
    path = f"{new_run_dir(spark, 'ledger_repair')}/ledger"
    rows = upkeep.repaired_ledger(src.ledger(), src.rebuilt_ledger())
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def quarantine_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all messages, then recover quarantined rows with a readable time: the rows that this adds to the ledger."""
    src = Inputs(spark, data_dir)
    run = new_run_dir(spark, "quarantine_reload")
    store = LedgerStore(increments=f"{run}/ledger", snapshot=src.path("txn_ledger"))
    ledger_sink.load_batch(src.messages(), src.contract, store, f"{run}/quarantine", f"{run}/_staging")
    refused = spark.read.parquet(f"{run}/quarantine").drop("load")
    return upkeep.reload_quarantined(refused, store, f"{run}/quarantine_left", f"{run}/_staging_reload")


def reporting_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all messages into the ledger and rewrite the reporting tables from that state; how many rows and transactions each has."""
    run = new_run_dir(spark, "reporting_refresh")
    src = Inputs(spark, data_dir)
    store = LedgerStore(increments=f"{run}/ledger", snapshot=src.path("txn_ledger"))
    loaded = ledger_sink.load_batch(src.messages(), src.contract, store, f"{run}/quarantine", f"{run}/_staging")
    return upkeep.refresh_reporting_tables(loaded, run)


def daily_kpis_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily merchant figures written partitioned by day, then read back."""
    path = f"{new_run_dir(spark, 'daily_kpis_store')}/daily"
    ledger_sink.write_daily(metrics.daily_kpis(Inputs(spark, data_dir).loaded_ledger()), path)
    return spark.read.parquet(path).select(
        "merchantId", "day", "totalAmount", "transactionCount", "runningTotal", "changeFromPrevious",
        "refunds", "distinctUsers",
    )


def merchant_hourly_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant hours with unusually many transactions, over deduplicated messages."""
    return patterns.merchant_hourly_spikes(Inputs(spark, data_dir).deduped())


def refund_ratio_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunds after which a user's refunds over the past week exceed half of their purchases."""
    return patterns.refund_ratio_alerts(Inputs(spark, data_dir).deduped())
