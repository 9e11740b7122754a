"""Laws and error bounds of the reports, over the odd tables."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from paystream.functions.timecols import seconds_between
from paystream.plans import reports
from paystream.plans.inputs import Inputs


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return f"{data_root}/odd"


def test_distinct_users_within_bounds(spark, odd_dir):
    rows = Inputs(spark, odd_dir).event_rows().filter(F.col("transactionTimestamp").isNotNull())
    exact = {(r.merchantId, r.day): (r.rows, r.users) for r in rows.groupBy(
        "merchantId", F.to_date(F.convert_timezone(F.lit("UTC"), F.lit("UTC"), F.col("transactionTimestamp").cast("timestamp_ntz"))).alias("day")
    ).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("userId").alias("users")).collect()}
    got = {(r.merchantId, r.day): r for r in reports.distinct_users_approx(spark, odd_dir).collect()}
    assert got.keys() == exact.keys()
    errors = [abs(got[k].distinctUsers - u) / max(u, 1) for k, (_, u) in exact.items()]
    assert all(got[k].rows == n for k, (n, _) in exact.items())
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def _rank_ok(values, reported, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == reported]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


def test_quantiles_within_rank_error(spark, odd_dir):
    ledger = Inputs(spark, odd_dir).loaded_ledger()
    values = defaultdict(list)
    for r in ledger.select("merchantId", "amount").collect():
        if r.amount is not None and not math.isnan(r.amount):
            values[r.merchantId].append(r.amount)
    got = {r.merchantId: r for r in reports.amount_quantiles_approx(spark, odd_dir).collect()}
    assert got.keys() == values.keys()
    for m, vs in values.items():
        assert got[m].n == len(vs)
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
            assert _rank_ok(vs, got[m][name], q)
    lat = Inputs(spark, odd_dir).event_rows(keep=("timestamp",)).filter(F.col("transactionTimestamp").isNotNull())
    per_day = defaultdict(list)
    for r in lat.select(F.to_date(F.convert_timezone(F.lit("UTC"), F.lit("UTC"), F.col("timestamp").cast("timestamp_ntz"))).alias("d"),
                        seconds_between("timestamp", "transactionTimestamp").alias("s")).collect():
        per_day[r.d].append(r.s)
    got = {r.day: r for r in reports.ingest_latency_quantiles(spark, odd_dir).collect()}
    assert got.keys() == per_day.keys()
    for d, vs in per_day.items():
        assert got[d].rows == len(vs)
        assert all(_rank_ok(vs, got[d][n], q) for q, n in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")])


def test_frequent_keys(spark, odd_dir):
    keys = [r.k for r in Inputs(spark, odd_dir).messages(spread=False).select(F.col("key").cast("string").alias("k")).collect()]
    n = len(keys)
    counts = Counter(k for k in keys if k is not None)
    got = {r.userKey: r.estimatedRows for r in reports.frequent_users_approx(spark, odd_dir).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.005 * n and abs(c - counts[k]) <= 0.001 * n for k, c in got.items())


def test_stratified_sample_laws(spark, odd_dir):
    ledger = Inputs(spark, odd_dir).loaded_ledger()
    sizes = Counter(r.merchantId for r in ledger.select("merchantId").collect())
    a = reports.stratified_audit_sample(spark, odd_dir).collect()
    b = reports.stratified_audit_sample(spark, odd_dir).collect()
    assert sorted(r.transactionId for r in a) == sorted(r.transactionId for r in b)
    got = Counter(r.merchantId for r in a)
    assert got == {m: min(n, 20) for m, n in sizes.items()}
    assert len({r.transactionId for r in a}) == len(a)
    def norm(r):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)

    stored = {norm(r) for r in ledger.collect()}
    assert all(norm(r) in stored for r in a)


def test_alert_reports_are_consistent(spark, odd_dir):
    alerts = reports.alerts_publish(spark, odd_dir)
    rows = alerts.collect()
    assert len({(r.rule, r.transactionId) for r in rows}) == len(rows)
    parsed = alerts.select(F.from_json(F.col("value").cast("string"), "rule string, transactionId string, userId string, eventTime string").alias("v")).collect()
    assert all(p.v.eventTime.endswith("Z") for p in parsed if p.v.eventTime)
    summary = reports.merchant_alert_summary(spark, odd_dir)
    assert summary.agg(F.sum("totalAlerts")).first()[0] == len(rows)
    rates = {r.risk_tier: r for r in reports.risk_tier_alert_rates(spark, odd_dir).collect()}
    deduped = Inputs(spark, odd_dir).deduped().count()
    assert sum(r.transactions for r in rates.values()) == deduped
    assert sum(r.alerts for r in rates.values()) == len(rows)
    assert sum(r.flaggedTransactions for r in rates.values()) == len({r.transactionId for r in rows})


def test_reject_and_lateness_laws(spark, odd_dir):
    src = Inputs(spark, odd_dir)
    rejects = {}
    for r in reports.reject_summary(spark, odd_dir).collect():
        rejects[(r.source, r.reason)] = rejects.get((r.source, r.reason), 0) + r.rows
    validated = reports.validate_records(spark, odd_dir)
    assert sum(v for (s, _), v in rejects.items() if s == "validate") == validated.filter("reason IS NOT NULL").count()
    checked = reports.check_constraints(spark, odd_dir)
    assert sum(v for (s, _), v in rejects.items() if s == "constraints") == checked.select(F.sum(F.size("reasons"))).first()[0]
    assert validated.count() == src.messages().count()
    late = reports.late_arrivals(spark, odd_dir)
    timed = src.event_rows().filter(F.col("transactionTimestamp").isNotNull()).count()
    assert late.agg(F.sum("rows")).first()[0] == timed
    assert late.filter(F.col("veryLateRows") > F.col("lateRows")).count() == 0


def test_inactive_accounts(spark, odd_dir):
    src = Inputs(spark, odd_dir)
    accounts = {r.userId: r for r in src.accounts().collect()}
    want = set()
    for r in src.deduped().collect():
        a = accounts.get(r.userId)
        if a is None or r.transactionTimestamp is None:
            continue
        if a.status == "suspended" or (a.status == "closed" and a.closed_at is not None and a.closed_at <= r.transactionTimestamp):
            want.add(r.transactionId)
    assert {r.transactionId for r in reports.inactive_account_use(spark, odd_dir).collect()} == want


def test_model_outputs_have_their_form(spark, data_root):
    d = f"{data_root}/sf0.001"
    scores = reports.fraud_model_score(spark, d)
    rows = scores.collect()
    assert len(rows) == Inputs(spark, d).deduped().count() == len({r.transactionId for r in rows})
    assert all(0.0 <= r.fraudScore <= 1.0 for r in rows)
    segments = reports.user_segments(spark, d).collect()
    assert segments and {r.segment for r in segments} <= set(range(4))
