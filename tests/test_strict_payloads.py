"""Payloads that are almost JSON, infinite numbers, and ids that return after days."""

import math

from pyspark.sql import functions as F

from paystream.functions.timecols import event_timestamp
from paystream.operators import decode, metrics, patterns
from tests.conftest import envelopes, txn


def test_only_one_json_object_is_valid(spark, contract):
    good = txn(transactionId="a", amount=1.5)
    # Deliberately broken payloads, made up for the test.
    bad = ["   ", good + " trailing", good + good, "{'transactionId': 'a'}", '{"amount": NaN}', '{"amount": "Infinity"}', "[1]", "7"]
    rows = decode.validate_records(envelopes(spark, [good, *bad, '{"amount": "NaN"}']), contract).select("valid", "reason").collect()
    assert rows[0].valid and rows[-1].valid
    assert [r.reason for r in rows[1:-1]] == ["corrupt"] * len(bad)
    versions = decode.decode_versions(envelopes(spark, [good, good + " trailing"]), contract).select("version").collect()
    assert [r.version for r in versions] == [1, None]


def test_infinite_amounts_are_null(spark, contract):
    rows = decode.decode_transactions(envelopes(spark, ['{"amount": "Infinity"}', '{"amount": "-INF"}', '{"amount": 2}']), contract)
    assert [r.amount for r in rows.collect()] == [None, None, 2.0]


def test_time_text_must_end_with_its_last_digit(spark):
    rows = spark.createDataFrame([("1704067207123\n",), ("2026-03-01 00:00:00\n",)], "t string").select(event_timestamp("t").alias("t")).collect()
    assert [r.t for r in rows] == [None, None]


def test_infinite_history_flags_nothing(spark):
    history = spark.createDataFrame([("m", "USD", 1.0), ("m", "USD", math.inf), ("m", "USD", 2.0)], "merchantId string, currency string, amount double")
    wanted = [c for c in patterns.ANOMALY_COLUMNS if c not in ("merchantId", "currency", "amount", "histMean", "histStddev", "zScore")]
    rows = history.withColumns({c: F.lit(None).cast("string") for c in wanted})
    assert patterns.amount_anomalies(rows, patterns.amount_history(history)).count() == 0
