"""Ledger reports against plain-Python versions, over the odd ledger (nulls, repeated keys)."""

from collections import defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from paystream.operators import enrich, metrics
from tests import plain


@pytest.fixture(scope="module")
def odd(spark, data_root):
    d = f"{data_root}/odd"
    return {
        "ledger": spark.read.parquet(f"{d}/txn_ledger.parquet"),
        "rows": pq.read_table(f"{d}/txn_ledger.parquet").to_pylist(),
        "merchants": spark.read.parquet(f"{d}/merchants.parquet"),
        "accounts": spark.read.parquet(f"{d}/accounts.parquet"),
        "mrows": {r["merchantId"]: r for r in pq.read_table(f"{d}/merchants.parquet").to_pylist()},
        "arows": {r["userId"]: r for r in pq.read_table(f"{d}/accounts.parquet").to_pylist()},
    }


def _day(ms):
    return datetime.fromtimestamp(ms / 1000, tz=timezone.utc).date()


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and a == pytest.approx(b, abs=1e-6))


def _net(rows):
    total = 0
    for r in rows:
        c = plain.cents(r["amount"])
        if c is None:
            continue
        if r["transactionType"] == "purchase":
            total += c
        elif r["transactionType"] == "refund":
            total -= c
    return float(total)


def test_business_kpis(odd):
    groups = defaultdict(list)
    for r in odd["rows"]:
        groups[(r["merchantId"], r["currency"])].append(r)
    got = {(r.merchantId, r.currency): r for r in metrics.business_kpis(odd["ledger"]).collect()}
    assert got.keys() == groups.keys()
    for k, rs in groups.items():
        g = got[k]
        p = [r for r in rs if r["transactionType"] == "purchase"]
        f = [r for r in rs if r["transactionType"] == "refund"]
        usable = [plain.cents(r["amount"]) for r in rs if plain.cents(r["amount"]) is not None]
        intl = [r for r in rs if r["isInternational"] is not None]
        assert (g.transactionCount, g.purchases, g.refunds) == (len(rs), len(p), len(f))
        assert _close(g.purchaseAmount, plain.money_sum([r["amount"] for r in p]) or 0.0)
        assert _close(g.refundAmount, plain.money_sum([r["amount"] for r in f]) or 0.0)
        assert _close(g.netAmount, _net(rs))
        assert _close(g.meanAmount, float(sum(usable) / len(usable)) if usable else None)
        assert _close(g.refundRate, len(f) / (len(p) + len(f)) if p or f else None)
        assert _close(g.internationalShare,
                      sum(r["isInternational"] == "True" for r in intl) / len(intl) if intl else None)
        assert g.distinctUsers == len({r["userId"] for r in rs if r["userId"] is not None})


def test_category_segment_and_flows(odd):
    ledger, mrows, arows = odd["ledger"], odd["mrows"], odd["arows"]
    cat = enrich.join_dimension(ledger, enrich.merchant_dim(odd["merchants"], ["category"]), "merchantId")
    got = {(r.category, r.day): r for r in metrics.category_daily_totals(cat).collect()}
    want = defaultdict(list)
    for r in odd["rows"]:
        if r["transactionTime"] is not None:
            m = mrows.get(r["merchantId"])
            want[(m["category"] if m else None, _day(r["transactionTime"]))].append(r)
    assert got.keys() == want.keys()
    for k, rs in want.items():
        assert got[k].transactionCount == len(rs)
        assert _close(got[k].totalAmount, plain.money_sum([r["amount"] for r in rs]))
        assert _close(got[k].netAmount, _net(rs))
        assert got[k].distinctMerchants == len({r["merchantId"] for r in rs if r["merchantId"] is not None})

    seg = enrich.join_dimension(ledger, enrich.account_dim(odd["accounts"], ["segment"]), "userId")
    got = {(r.segment, r.currency): r for r in metrics.segment_currency_kpis(seg).collect()}
    want = defaultdict(list)
    for r in odd["rows"]:
        a = arows.get(r["userId"])
        want[(a["segment"] if a else None, r["currency"])].append(r)
    assert got.keys() == want.keys()
    for k, rs in want.items():
        assert got[k].transactionCount == len(rs)
        assert got[k].distinctUsers == len({r["userId"] for r in rs if r["userId"] is not None})

    from pyspark.sql import functions as F

    acc = odd["accounts"].select("userId", F.col("country").alias("accountCountry"))
    mer = odd["merchants"].select("merchantId", F.col("country").alias("merchantCountry"))
    flows = metrics.cross_border_flows(enrich.join_dimension(enrich.join_dimension(ledger, acc, "userId"), mer, "merchantId"))
    got = {(r.accountCountry, r.merchantCountry): r for r in flows.collect()}
    want = defaultdict(list)
    for r in odd["rows"]:
        a, m = arows.get(r["userId"]), mrows.get(r["merchantId"])
        want[(a["country"] if a else None, m["country"] if m else None)].append(r)
    assert got.keys() == want.keys()
    for (ac, mc), rs in want.items():
        g = got[(ac, mc)]
        assert g.transactionCount == len(rs) and _close(g.totalAmount, plain.money_sum([r["amount"] for r in rs]))
        assert g.crossBorder == (None if ac is None or mc is None else ac != mc)


def test_spend_profile_and_daily(odd):
    got = {r.userId: r for r in metrics.user_spend_profile(odd["ledger"]).collect()}
    want = defaultdict(list)
    for r in odd["rows"]:
        if r["userId"] is not None:
            want[r["userId"]].append(r)
    assert got.keys() == want.keys()
    for u, rs in want.items():
        g = got[u]
        times = [r["transactionTime"] for r in rs if r["transactionTime"] is not None]
        assert g.transactionCount == len(rs)
        assert _close(g.purchaseAmount, plain.money_sum([r["amount"] for r in rs if r["transactionType"] == "purchase"]) or 0.0)
        assert g.distinctMerchants == len({r["merchantId"] for r in rs if r["merchantId"] is not None})
        assert (g.firstSeen is None) == (not times)
        if times:
            assert int(g.firstSeen.timestamp() * 1000) == min(times) and int(g.lastSeen.timestamp() * 1000) == max(times)

    series = defaultdict(lambda: defaultdict(list))
    for r in odd["rows"]:
        if r["transactionTime"] is not None:
            series[r["merchantId"]][_day(r["transactionTime"])].append(r)
    got = {(r.merchantId, r.day): r for r in metrics.daily_kpis(odd["ledger"]).collect()}
    count = 0
    for m, days in series.items():
        running, prev = None, "none"
        for d in sorted(days):
            rs = days[d]
            total = plain.money_sum([r["amount"] for r in rs])
            running = total if running is None else (running if total is None else running + total)
            change = None if prev == "none" or prev is None or total is None else total - prev
            g = got[(m, d)]
            count += 1
            assert g.transactionCount == len(rs) and _close(g.totalAmount, total)
            assert _close(g.runningTotal, running) and _close(g.changeFromPrevious, change)
            assert g.refunds == sum(r["transactionType"] == "refund" for r in rs)
            assert g.distinctUsers == len({r["userId"] for r in rs if r["userId"] is not None})
            prev = total
    assert count == len(got)
