from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from paystream.operators import enrich, metrics
from paystream.plans import reports
from paystream.plans.inputs import Inputs
from tests import plain

# Merchant totals of the transactions derived from the events table.
EVENTS_TOTALS = {
    "sf0.001": {"merchant_1": (15628.28, 328), "merchant_2": (16575.29, 333), "merchant_3": (17846.62, 339)},
    "sf0.01": {"merchant_1": (171311.57, 3467), "merchant_2": (160464.28, 3285), "merchant_3": (164530.72, 3248)},
}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_events_merchant_totals(spark, data_root, scale):
    got = {r.merchantId: (r.totalAmount, r.transactionCount)
           for r in reports.events_merchant_totals(spark, f"{data_root}/{scale}").collect()}
    assert got.keys() == EVENTS_TOTALS[scale].keys()
    for k, (amount, count) in EVENTS_TOTALS[scale].items():
        assert got[k][0] == pytest.approx(amount, abs=1e-6) and got[k][1] == count


def test_merchant_totals_brute_force(spark, data_root):
    src = Inputs(spark, f"{data_root}/odd")
    rows = src.decoded().select("merchantId", "amount").collect()
    expected = defaultdict(list)
    for r in rows:
        expected[r.merchantId].append(r.amount)
    got = {r.merchantId: r for r in reports.merchant_totals(spark, f"{data_root}/odd").collect()}
    assert got.keys() == expected.keys()
    for k, amounts in expected.items():
        assert got[k].transactionCount == len(amounts)
        want = plain.money_sum(amounts)
        assert (got[k].totalAmount is None and want is None) or got[k].totalAmount == pytest.approx(want, abs=1e-6)
    assert sum(r.transactionCount for r in got.values()) == len(rows)


def test_encode_totals_round_trip(spark):
    totals = spark.createDataFrame([("m", 1.5, 2), (None, None, 1)], "merchantId string, totalAmount double, transactionCount bigint")
    enc = metrics.encode_totals(totals)
    assert {r.key for r in enc.collect()} == {"m", None}
    assert {tuple(r) for r in metrics.decode_totals(enc).collect()} == {("m", 1.5, 2), (None, None, 1)}
    assert '"merchantId"' not in [r.value for r in enc.collect() if r.key is None][0]


def test_window_laws(spark, data_root):
    d = f"{data_root}/odd"
    timed = Inputs(spark, d).event_rows().filter(F.col("transactionTimestamp").isNotNull()).count()
    tumbling = reports.tumbling_totals(spark, d)
    sliding = reports.sliding_totals(spark, d)
    assert tumbling.agg(F.sum("transactionCount")).first()[0] == timed
    assert sliding.agg(F.sum("transactionCount")).first()[0] == 4 * timed
    assert tumbling.filter(F.col("window_end") - F.col("window_start") != F.expr("INTERVAL 1 HOUR")).count() == 0
    assert sliding.filter(F.minute("window_start") % 15 != 0).count() == 0


def _ledger(spark, rows):
    return spark.createDataFrame(rows, "transactionId string, userId string, merchantId string, amount double, "
                                       "transactionTime bigint, transactionType string, location string, "
                                       "paymentMethod string, isInternational string, currency string")


H = 3_600_000


def test_user_sessions_brute_force(spark, data_root):
    ledger = Inputs(spark, f"{data_root}/odd").loaded_ledger()
    got = {(r.userId, r.session_start): r for r in metrics.user_sessions(ledger).collect()}
    rows = [r for r in ledger.collect() if r.userId is not None and r.transactionTime is not None]
    by_user = defaultdict(list)
    for r in rows:
        by_user[r.userId].append(r)
    count = 0
    for user, rs in by_user.items():
        rs.sort(key=lambda r: r.transactionTime)
        sessions = [[rs[0]]]
        for r in rs[1:]:
            if r.transactionTime - sessions[-1][-1].transactionTime < 30 * 60 * 1000:
                sessions[-1].append(r)
            else:
                sessions.append([r])
        for s in sessions:
            count += 1
            start_ms = s[0].transactionTime
            match = [g for (u, st), g in got.items() if u == user and int(st.timestamp() * 1000) == start_ms]
            assert len(match) == 1
            g = match[0]
            assert g.transactionCount == len(s)
            assert g.session_end - g.session_start == timedelta(milliseconds=s[-1].transactionTime - start_ms + 30 * 60 * 1000)
            want = plain.money_sum([r.amount for r in s])
            assert (g.totalAmount is None and want is None) or g.totalAmount == pytest.approx(want, abs=1e-6)
    assert count == len(got)


def test_timeseries_and_top_merchants(spark):
    day = 24 * H
    ledger = _ledger(spark, [
        ("1", "u", "m1", 10.0, 0, "purchase", None, None, "True", "USD"),
        ("2", "u", "m1", 5.0, 2 * day, "refund", None, None, "False", "USD"),
        ("3", "u", "m2", None, 2 * day, "purchase", None, None, None, "EUR"),
        ("4", "u", "m1", 1.005, 3 * day, "purchase", None, None, "True", "USD"),
        ("5", "u", None, 2.0, None, "purchase", None, None, None, None),
        ("6", "v", "m3", 4.0, 2 * day, "Purchase", None, None, None, None),
    ])
    ts = {(r.merchantId, str(r.day)): r for r in metrics.timeseries_metrics(ledger).collect()}
    assert ts[("m1", "1970-01-01")].changeFromPrevious is None and ts[("m1", "1970-01-01")].runningTotal == 10.0
    assert ts[("m1", "1970-01-03")].changeFromPrevious == -5.0 and ts[("m1", "1970-01-03")].runningTotal == 15.0
    assert ts[("m1", "1970-01-04")].totalAmount == 1.01 and ts[("m1", "1970-01-04")].changeFromPrevious == pytest.approx(-3.99)
    assert ts[("m2", "1970-01-03")].totalAmount is None and ts[("m2", "1970-01-03")].runningTotal is None
    top = [(str(r.day), r.rank, r.merchantId, r.netAmount) for r in metrics.top_merchants_daily(ledger).orderBy("day", "rank").collect()]
    assert top == [("1970-01-01", 1, "m1", 10.0), ("1970-01-03", 1, "m2", 0.0), ("1970-01-03", 2, "m3", 0.0),
                   ("1970-01-03", 3, "m1", -5.0), ("1970-01-04", 1, "m1", 1.01)]
    kpis = {(r.merchantId, r.currency): r for r in metrics.business_kpis(ledger).collect()}
    k = kpis[("m1", "USD")]
    assert (k.purchases, k.refunds, k.purchaseAmount, k.refundAmount, k.netAmount) == (2, 1, 11.01, 5.0, pytest.approx(6.01))
    assert k.refundRate == pytest.approx(1 / 3) and k.internationalShare == pytest.approx(2 / 3)
    assert kpis[("m3", None)].refundRate is None and kpis[("m3", None)].internationalShare is None


def test_payment_mix_and_skew(spark):
    ledger = _ledger(spark, [
        ("1", "u", "m", 1.0, 0, None, None, "credit_card", None, None),
        ("2", "u", "m", 1.0, 10, None, None, "Credit_Card", None, None),
        ("3", "u", "m", 1.0, H, None, None, None, None, None),
        ("4", "u", "m", 1.0, H + 1, None, None, "paypal", None, None),
        ("5", "u", "m", 1.0, None, None, None, "paypal", None, None),
    ])
    mix = [tuple(r)[1:] for r in metrics.hourly_payment_mix(ledger).orderBy("hour").collect()]
    assert mix == [(1, 0, 0, 1, 2), (0, 1, 0, 1, 2)]
    msgs = spark.createDataFrame(
        [(b"b", 0), (b"a", 0), (b"a", 0), (b"b", 0), (None, 0), (None, 1)], "key binary, partition int"
    )
    skew = {r.partition: r for r in metrics.key_skew_report(msgs).collect()}
    assert (skew[0].rows, skew[0].distinctKeys, skew[0].nullKeyRows, skew[0].topKey, skew[0].topKeyRows) == (5, 2, 1, "a", 2)
    assert skew[1].topKey is None and skew[1].topKeyRows is None and skew[1].nullKeyRows == 1


def test_enrichment_keeps_rows(spark, data_root):
    src = Inputs(spark, f"{data_root}/odd")
    rows = src.event_rows()
    out = enrich.enrich_transactions(rows, src.merchants(), src.accounts())
    assert out.count() == rows.count()
    padded = out.filter(F.col("merchantId") != F.trim("merchantId"))
    assert padded.filter(F.col("merchant_name").isNotNull()).count() == 0


def test_user_sessions_cross_days(spark):
    day = 24 * H
    m = 60_000
    # Made-up activity: a session running across two midnights, a gap of exactly 30 minutes, ties.
    times = [day - 10 * m, day - 1 * m, day + 20 * m, 2 * day - 5 * m, 2 * day + 5 * m, 2 * day + 35 * m,
             2 * day + 35 * m, 5 * day]
    ledger = _ledger(spark, [(str(i), "u", "m", 1.0, t, None, None, None, None, None) for i, t in enumerate(times)])
    got = sorted((int(r.session_start.timestamp() * 1000), int(r.session_end.timestamp() * 1000), r.transactionCount)
                 for r in metrics.user_sessions(ledger).collect())
    assert got == [(day - 10 * m, day + 50 * m, 3), (2 * day - 5 * m, 2 * day + 35 * m, 2),
                   (2 * day + 35 * m, 2 * day + 65 * m, 2), (5 * day, 5 * day + 30 * m, 1)]
