from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from paystream.operators import patterns
from paystream.plans.inputs import Inputs
from tests import plain

HOUR = timedelta(hours=1)
T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)


def _rows(spark, items):
    """(id, user, merchant, type, amount, offset seconds or None, location) -> timed rows."""
    data = [(i, u, m, t, a, None if s is None else T0 + timedelta(seconds=s), loc) for i, u, m, t, a, s, loc in items]
    return spark.createDataFrame(
        data, "transactionId string, userId string, merchantId string, transactionType string, amount double, "
              "transactionTimestamp timestamp, location string"
    )


@pytest.fixture(scope="module")
def odd_rows(spark, data_root):
    return Inputs(spark, f"{data_root}/odd").deduped().cache()


def _utc(t):
    return t.replace(tzinfo=timezone.utc) if t.tzinfo is None else t


def _brute_velocity(rows, n=3, span=HOUR):
    by_user = defaultdict(list)
    for r in rows:
        if r.userId is not None and r.transactionTimestamp is not None:
            by_user[r.userId].append(r)
    out = {}
    for rs in by_user.values():
        for r in rs:
            t = r.transactionTimestamp
            c = sum(1 for o in rs if t - span <= o.transactionTimestamp <= t)
            if c >= n:
                out[r.transactionId] = c
    return out


def test_velocity_bursts_boundaries(spark):
    # A very active user with ties and rows exactly one span apart; made up for the test.
    items = [(f"h{i}", "hot", "m", "purchase", 1.0, i * 600, "l") for i in range(30)]
    items += [("t1", "u", "m", "purchase", 1.0, 0, "l"), ("t2", "u", "m", "purchase", 1.0, 3600, "l"),
              ("t3", "u", "m", "purchase", 1.0, 3600, "l"), ("t4", "u", "m", "purchase", 1.0, 7201, "l"),
              ("x", None, "m", "purchase", 1.0, 10, "l"), ("y", "u", "m", "purchase", 1.0, None, "l")]
    rows = _rows(spark, items)
    got = {r.transactionId: r.windowCount for r in patterns.velocity_bursts(rows).collect()}
    assert got == _brute_velocity(rows.collect())
    assert got["t2"] == 3 and got["t3"] == 3 and "t4" not in got and got["h29"] == 7


def test_velocity_bursts_odd_table(spark, odd_rows):
    got = {r.transactionId: r.windowCount for r in patterns.velocity_bursts(odd_rows).collect()}
    assert got == _brute_velocity(odd_rows.collect())


def _brute_pairs(rows, span=HOUR):
    ok = [r for r in rows if r.userId is not None and r.merchantId is not None and r.transactionTimestamp is not None]
    ps = [r for r in ok if r.transactionType == "purchase"]
    rs = [r for r in ok if r.transactionType == "refund"]
    return {(p.transactionId, r.transactionId) for p in ps for r in rs
            if p.userId == r.userId and p.merchantId == r.merchantId
            and p.transactionTimestamp < r.transactionTimestamp <= p.transactionTimestamp + span}


def test_quick_refunds(spark, odd_rows):
    items = [("p1", "u", "m", "purchase", 1.0, 0, None), ("r1", "u", "m", "refund", 1.0, 3600, None),
             ("r2", "u", "m", "refund", 1.0, 3601, None), ("r0", "u", "m", "refund", 1.0, 0, None),
             ("p2", "u", "m", "purchase", 1.0, 1800, None), ("r3", "u", "M", "refund", 1.0, 1900, None)]
    rows = _rows(spark, items)
    got = {(r.purchaseId, r.refundId) for r in patterns.quick_refunds(rows).collect()}
    assert got == {("p1", "r1"), ("p2", "r1"), ("p2", "r2")} == _brute_pairs(rows.collect())
    odd = {(r.purchaseId, r.refundId) for r in patterns.quick_refunds(odd_rows).collect()}
    assert odd == _brute_pairs(odd_rows.collect())


def test_location_hops(spark, odd_rows):
    items = [("a", "u", "m", "purchase", 1.0, 0, "l1"), ("b", "u", "m", "purchase", 1.0, 600, "l2"),
             ("c", "u", "m", "purchase", 1.0, 1201, "l3"), ("d", "u", "m", "purchase", 1.0, 1300, None),
             ("e", "u", "m", "purchase", 1.0, 1400, "l4"), ("f", "u", "m", "purchase", 1.0, 1400, "l5")]
    got = {r.transactionId: (r.previousId, r.gapSeconds) for r in patterns.location_hops(_rows(spark, items)).collect()}
    assert got == {"b": ("a", 600.0), "f": ("e", 0.0)}

    def brute(rows):
        by_user = defaultdict(list)
        for r in rows:
            if r.userId is not None and r.transactionTimestamp is not None:
                by_user[r.userId].append(r)
        out = {}
        for rs in by_user.values():
            rs.sort(key=lambda r: (r.transactionTimestamp, r.transactionId))
            for prev, cur in zip(rs, rs[1:]):
                gap = (cur.transactionTimestamp - prev.transactionTimestamp).total_seconds()
                if prev.location is not None and cur.location is not None and prev.location != cur.location and gap <= 600:
                    out[cur.transactionId] = prev.transactionId
        return out

    odd = {r.transactionId: r.previousId for r in patterns.location_hops(odd_rows).collect()}
    assert odd == brute(odd_rows.collect())


def test_rolling_features(spark, odd_rows):
    def brute(rows):
        by_user = defaultdict(list)
        for r in rows:
            if r.userId is not None and r.transactionTimestamp is not None:
                by_user[r.userId].append(r)
        out = {}
        for rs in by_user.values():
            for r in rs:
                t = r.transactionTimestamp
                window = [o for o in rs if t - timedelta(days=1) <= o.transactionTimestamp <= t]
                amount = plain.money_sum([o.amount for o in window]) or 0.0
                earlier = [o.transactionTimestamp for o in rs if o is not r and o.transactionTimestamp <= t]
                since = (t - max(earlier)).total_seconds() if earlier else None
                out[r.transactionId] = (len(window), amount, since)
        return out

    items = [("a", "u", "m", "purchase", 1.005, 0, None), ("b", "u", "m", "purchase", 2.0, 86400, None),
             ("c", "u", "m", "purchase", None, 86400 * 5, None), ("d", "u", "m", "purchase", 3.0, 86400 * 5, None),
             ("e", "u", "m", "purchase", 3.0, 86400 * 9 + 7, None)]
    for rows in (_rows(spark, items), odd_rows):
        got = {r.transactionId: (r.count24h, r.amount24h, r.secondsSincePrevious)
               for r in patterns.user_rolling_features(rows).collect()}
        want = brute(rows.collect())
        assert got.keys() == want.keys()
        for k, (c, a, s) in want.items():
            assert got[k][0] == c and got[k][1] == pytest.approx(a, abs=1e-6) and got[k][2] == s, k


def test_orphan_refunds_and_anomalies(spark):
    rows = _rows(spark, [("p", "u", "m", "purchase", 1.0, 100, None), ("r1", "u", "m", "refund", 1.0, 100, None),
                         ("r2", "u", "m", "refund", 1.0, 50, None), ("r3", "v", "m", "refund", 1.0, 50, None),
                         ("r4", "w", "m", "refund", 1.0, 50, None)])
    ledger = spark.createDataFrame(
        [("old", "v", "m", 1.0, int((T0 - HOUR).timestamp() * 1000), "purchase"),
         ("late", "w", "m", 1.0, int((T0 + HOUR).timestamp() * 1000), "purchase")],
        "transactionId string, userId string, merchantId string, amount double, transactionTime bigint, transactionType string",
    )
    assert {r.transactionId for r in patterns.orphan_refunds(rows, ledger).collect()} == {"r2", "r4"}
    hist = spark.createDataFrame(
        [("m", "USD", float(x)) for x in [10, 11, 9, 10, 10]] + [("m", "EUR", 5.0), ("z", "USD", 1.0), ("z", "USD", 1.0)],
        "merchantId string, currency string, amount double",
    )
    cands = spark.createDataFrame(
        [("a", "u", "m", "USD", 100.0, T0), ("b", "u", "m", "USD", 10.5, T0), ("c", "u", "m", "EUR", 99.0, T0),
         ("d", "u", "z", "USD", 9.0, T0), ("e", "u", "m", "USD", float("nan"), T0)],
        "transactionId string, userId string, merchantId string, currency string, amount double, transactionTimestamp timestamp",
    )
    got = {r.transactionId: r.zScore for r in patterns.amount_anomalies(cands, patterns.amount_history(hist)).collect()}
    assert list(got) == ["a"] and got["a"] == pytest.approx((100 - 10) / (0.5 ** 0.5))


def test_merchant_hourly_spikes(spark, odd_rows):
    # A merchant with a quiet baseline and one busy hour; made up for the test.
    items = [(f"b{h}", "u", "m", "purchase", 1.0, h * 3600 + 5, None) for h in range(12)]
    items += [(f"s{i}", f"u{i % 3}", "m", "purchase", 2.0, 20 * 3600 + i, None) for i in range(10)]
    items += [("q", "u", "q", "purchase", 1.0, 0, None)]
    got = patterns.merchant_hourly_spikes(_rows(spark, items)).collect()
    assert [(r.merchantId, r.hour.hour, r.transactions, r.distinctUsers, r.totalAmount) for r in got] == [
        ("m", 20, 10, 3, 20.0)
    ]

    def brute(rows):
        hourly = defaultdict(int)
        for r in rows:
            if r.merchantId is not None and r.transactionTimestamp is not None:
                t = _utc(r.transactionTimestamp)
                hourly[(r.merchantId, t.replace(minute=0, second=0, microsecond=0))] += 1
        per = defaultdict(list)
        for (m, h), c in hourly.items():
            per[m].append((h, c))
        out = set()
        for m, hs in per.items():
            counts = [c for _, c in hs]
            if len(counts) < 3:
                continue
            mean = sum(counts) / len(counts)
            sd = (sum((c - mean) ** 2 for c in counts) / (len(counts) - 1)) ** 0.5
            if sd > 0:
                out |= {(m, c) for h, c in hs if (c - mean) / sd > 3}
        return out

    odd = {(r.merchantId, r.transactions) for r in patterns.merchant_hourly_spikes(odd_rows).collect()}
    assert odd == brute(odd_rows.collect())


def test_refund_ratio_alerts(spark, odd_rows):
    week = 7 * 86400
    # Made-up history: a refund-heavy week, then a refund exactly one week after a purchase.
    items = [("p1", "u", "m", "purchase", 100.0, 0, None), ("r1", "u", "m", "refund", 30.0, 10, None),
             ("r2", "u", "m", "refund", 30.0, 20, None), ("r3", "u", "m", "refund", 1.0, week, None),
             ("r4", "u", "m", "refund", 1.0, week + 5, None), ("x", "u", "m", "transfer", 999.0, 15, None)]
    got = {r.transactionId: (r.refunds7d, r.refundAmount7d, r.purchaseAmount7d)
           for r in patterns.refund_ratio_alerts(_rows(spark, items)).collect()}
    assert got == {"r2": (2, 60.0, 100.0), "r3": (3, 61.0, 100.0), "r4": (4, 62.0, 0.0)}

    def brute(rows):
        by_user = defaultdict(list)
        for r in rows:
            if r.userId is not None and r.transactionTimestamp is not None and r.transactionType in ("purchase", "refund"):
                by_user[r.userId].append(r)
        out = set()
        for rs in by_user.values():
            for r in rs:
                if r.transactionType != "refund":
                    continue
                t = r.transactionTimestamp
                win = [o for o in rs if t - timedelta(seconds=week) <= o.transactionTimestamp <= t]
                refunds = [o for o in win if o.transactionType == "refund"]
                ref = sum(float(plain.cents(o.amount) or 0) for o in refunds)
                pur = sum(float(plain.cents(o.amount) or 0) for o in win if o.transactionType == "purchase")
                if len(refunds) >= 2 and ref > 0.5 * pur:
                    out.add(r.transactionId)
        return out

    odd = {r.transactionId for r in patterns.refund_ratio_alerts(odd_rows).collect()}
    assert odd == brute(odd_rows.collect())
