"""Upkeep of the ledger, field drift, exposure and the checkpoint audit. All transactions are made up for the tests."""

import uuid

import pytest
from pyspark.sql import functions as F

from paystream.operators import decode, exposure
from paystream.plans import streams
from paystream.plans.inputs import Inputs
from paystream.sinks import ledger as ledger_sink
from paystream.sinks import upkeep
from paystream.sources.ledger import LEDGER_SCHEMA, LedgerStore
from paystream.streaming import audit
from tests.conftest import envelopes, ts, txn

HOUR = 3_600_000


def ledger_rows(spark, rows):
    """Ledger rows from (id, user, merchant, time in hours), the other columns null."""
    return spark.createDataFrame([(i, u, m, 1.0, None if t is None else t * HOUR, *[None] * 5) for i, u, m, t in rows], LEDGER_SCHEMA)


def disputes(spark, rows):
    return spark.createDataFrame(rows, "transactionId string, is_fraud boolean")


def test_compromise_points(spark):
    ledger = ledger_rows(spark, [
        ("1", "ann", "kiosk", 1), ("2", "ann", "kiosk", 9), ("3", "ann", "shop", 5), ("4", "ann", "online", 5), ("5", "ann", "online", 7),
        ("6", "bob", "kiosk", 2), ("7", "bob", "online", 3), ("8", "cy", "kiosk", 1), ("9", "dee", "shop", 1), ("10", None, "shop", 1), ("11", "eve", "shop", None)])
    fraud = disputes(spark, [("4", True), ("4", True), ("5", True), ("7", True), ("9", False), ("11", True), ("gone", True)])
    got = {r.merchantId: tuple(r)[1:] for r in exposure.compromise_points(ledger, fraud).collect()}
    # Two of the four users are victims. Ann's visit to the shop was at the time of her first fraud, not before.
    assert got == {"kiosk": (3, 2, 2 / 3, pytest.approx(4 / 3)), "shop": (2, 0, 0.0, 0.0), "online": (2, 0, 0.0, 0.0)}
    assert {r.lift for r in exposure.compromise_points(ledger, fraud.limit(0)).collect()} == {None}
    assert exposure.compromise_points(ledger.limit(0), fraud).count() == 0


def test_rule_quality_without_alerts_or_frauds(spark):
    rows, none = ledger_rows(spark, [("1", "ann", "kiosk", 1), ("2", "ann", "kiosk", 1)]), disputes(spark, []).limit(0)
    alerts = spark.createDataFrame([("velocity_burst", "1"), ("quick_refund", "1"), ("quick_refund", "2")], "rule string, transactionId string")
    got = {r.rule: tuple(r)[1:] for r in exposure.alert_rule_quality(rows, alerts, disputes(spark, [("1", True), ("1", True)])).collect()}
    assert got == {"amount_anomaly": (0, 0, 1, None, 0.0), "velocity_burst": (1, 1, 1, 1.0, 1.0), "quick_refund": (2, 1, 1, 0.5, 1.0), "any": (2, 1, 1, 0.5, 1.0)}
    empty = exposure.alert_rule_quality(rows.limit(0), alerts.limit(0), none).collect()
    assert len(empty) == 4 and all(tuple(r)[1:] == (0, 0, 0, None, None) for r in empty)


PAYLOADS = {
    '{"amount": 1, "Amount": "1", "note": null, "tags": [1], "more": {"a": 1}, "ok": true}':
        {("amount", "number"), ("Amount", "string"), ("note", "null"), ("tags", "array"), ("more", "object"), ("ok", "boolean")},
    '{"a": 1, "a": "x", "a": 2}': {("a", "number"), ("a", "string")},
    '{"deep": {"q": 1, "q": 2}, "n": -1.5e3, "s": "text", "z": null}': {("deep", "object"), ("n", "number"), ("s", "string"), ("z", "null")},
    '{"a\\u0041": 1e2}': {("aA", "number")}, " {} \n": set(),
    "{'a': 1}": None, '{"a": 1} more': None, '{"a": 1}{"b": 1}': None, '[{"a": 1}]': None, '{"a": 1': None, "null": None, "": None, None: None,
}


def test_records_before_flattening(spark, contract):
    messages = envelopes(spark, [txn(transactionId="a", amount=1.5), '{"amount": "Infinity", "userId": "u"}', "{'userId': 'u'}", None])
    records = [r.record for r in decode.decode_records(messages, contract).collect()]
    flat = decode.decode_transactions(messages, contract).collect()
    assert [tuple(r) if r else (None,) * len(flat[0]) for r in records] == [tuple(r) for r in flat]


def test_repair_fills_only_what_is_missing(spark):
    stored = spark.createDataFrame([("1", None, "m", None, 5, None, "x", None, None, "USD"), ("2", None, "m", None, 5, *[None] * 5)], LEDGER_SCHEMA)
    topic = spark.createDataFrame([("1", "u", "other", float("nan"), 6, "refund", "y", None, "True", "EUR"), ("3", "u", *[None] * 8)], LEDGER_SCHEMA)
    repaired = upkeep.repaired_ledger(stored, topic)
    assert {tuple(r) for r in repaired.withColumn("filledColumns", F.array_join("filledColumns", ",")).collect()} == {
        ("1", "u", "m", None, 5, "refund", "x", None, "True", "USD", "userId,transactionType,isInternational"), ("2", None, "m", None, 5, *[None] * 5, "")}
    assert upkeep.repaired_ledger(repaired, topic).filter(F.size("filledColumns") > 0).count() == 0


def test_reload_and_refresh_twice(spark, contract, tmp_path):
    def store(name):
        return LedgerStore(increments=f"{tmp_path}/{name}")

    messages = envelopes(spark, [
        txn(transactionId="good", merchantId="m", transactionTime="2026-03-01 10:00:00", amount=2.0),
        txn(transactionId="good", transactionTime="2026-03-01T08:00:00Z"), txn(transactionId="late", transactionTime="2026-03-02T08:00:00Z", amount=5.0),
        txn(transactionId="late", transactionTime="2026-03-01T08:00:00Z", userId="b"), txn(transactionId="late", transactionTime="2026-03-01T08:00:00Z", userId="a"),
        txn(transactionId="no day", transactionTime="2026-02-30T08:00:00Z"), txn(transactionId="zone", transactionTime="2026-03-01T08:00:00+01:00"),
        txn(transactionId="wide", transactionTime="2026-03-01T08:00:00Z", userId="u" * 51), txn(transactionTime="2026-03-01T08:00:00Z"), txn(transactionId="timeless")])
    ledger = store("ledger")
    ledger_sink.load_batch(messages, contract, ledger, f"{tmp_path}/quarantine", f"{tmp_path}/staging")
    refused = spark.read.parquet(f"{tmp_path}/quarantine").drop("load")
    added = upkeep.reload_quarantined(refused, ledger, f"{tmp_path}/left", f"{tmp_path}/staging2").collect()
    assert [(r.transactionId, r.userId, r.transactionTime) for r in added] == [("late", "a", int(ts("2026-03-01 08:00:00").timestamp() * 1000))]
    left = {(r.transactionId, ",".join(r.reasons)) for r in spark.read.parquet(f"{tmp_path}/left").collect()}
    assert left == {("no day", "bad_time"), ("zone", "bad_time"), ("wide", "too_long_userId,bad_time"), (None, "null_id,bad_time")}
    before = sorted(map(str, ledger.read(spark).collect()))
    assert upkeep.reload_quarantined(refused, ledger, f"{tmp_path}/left", f"{tmp_path}/staging2").count() == 0
    assert sorted(map(str, ledger.read(spark).collect())) == before and len(before) == 3

    prefix = f"t{uuid.uuid4().hex[:8]}_"
    for _ in range(2):
        shown = {r.table_name: (r.rows, r.transactionCount) for r in upkeep.refresh_reporting_tables(ledger.read(spark), str(tmp_path), prefix).collect()}
        assert shown == {"ledger": (3, 3), "aggregates": (2, 3), "time_series": (2, 2), "kpis": (2, 3)}
        assert {tuple(r) for r in spark.table(f"{prefix}aggregates").collect()} == {("m", 2.0, 1), (None, None, 2)}
    ledger.append(ledger.read(spark).filter("merchantId = 'm'").withColumn("transactionId", F.lit("new")))
    upkeep.refresh_reporting_tables(ledger.read(spark), str(tmp_path), prefix)
    assert {tuple(r) for r in spark.table(f"{prefix}aggregates").collect()} == {("m", 4.0, 2), (None, None, 2)}


def test_checkpoint_audit_finds_altered_messages(spark, data_root):
    rows = streams.checkpoint_audit(spark, f"{data_root}/sf0.001").collect()
    totals = {r.merchantId: r for r in rows}
    assert len(totals) == len(rows) > 50 and all(r.agrees for r in rows) and None in totals
    saved = spark.createDataFrame([(r.merchantId, r.stateAmount, r.stateCount) for r in rows], "merchantId string, totalAmount double, transactionCount long")
    lost, cent, null = [m for m in totals if m][:2] + [None]
    published = saved.filter(~F.col("merchantId").eqNullSafe(lost) & F.col("merchantId").isNotNull()).withColumn(
        "totalAmount", F.when(F.col("merchantId") == cent, F.col("totalAmount") + 0.01).otherwise(F.col("totalAmount")))
    published = published.unionByName(spark.createDataFrame([("nobody", 1.0, 1)], published.schema))
    assert {r.merchantId for r in audit.audit_totals(saved, published).collect() if not r.agrees} == {lost, cent, null, "nobody"}
