"""Plan shapes the jobs are designed to have at scale."""

import re

from paystream.operators import patterns
from paystream.plans import reports
from paystream.plans.inputs import Inputs


def _physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_payload_parsed_once_under_filters(spark, data_root):
    plan = _optimized(reports.ledger_new_rows(spark, f"{data_root}/sf0.001"))
    assert plan.count("from_json(") == 1


def test_totals_aggregate_before_shuffle(spark, data_root):
    plan = _physical(reports.merchant_totals(spark, f"{data_root}/sf0.001"))
    assert re.search(r"HashAggregate\(keys=\[merchantId#\d+\], functions=\[partial_", plan)
    assert "from_json(StructField(merchantId,StringType,true), StructField(amount,DoubleType,true), " in plan


def test_send_time_filter_reaches_scan(spark, data_root):
    plan = _physical(reports.totals_as_of(spark, f"{data_root}/sf0.001"))
    assert re.search(r"PushedFilters: \[IsNotNull\(timestamp\), LessThan\(timestamp,", plan)


def test_top_k_limited_per_task(spark, data_root):
    plan = _physical(reports.top_merchants_daily(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_burst_windows_partition_by_time_bucket(spark, data_root):
    rows = Inputs(spark, f"{data_root}/sf0.001").deduped()
    plan = _physical(patterns.velocity_bursts(rows))
    assert re.search(r"Window \[.*windowspecdefinition\(userId#\d+, _bucket#\d+L", plan)


def test_trailing_rules_add_each_row_once(spark, data_root):
    """A frame that slides over the rows would add up a busy user's whole span for each of them."""
    rows = Inputs(spark, f"{data_root}/sf0.001").deduped()
    for rule in (patterns.velocity_bursts, patterns.user_rolling_features, patterns.refund_ratio_alerts):
        plan = _physical(rule(rows))
        assert "RangeFrame, unboundedpreceding$(), currentrow$()" in plan
        assert not re.search(r"RangeFrame, -\d+", plan)


def test_sessions_hold_no_table_of_fragments(spark, data_root):
    plan = _physical(reports.user_sessions(spark, f"{data_root}/sf0.001"))
    grouped = re.findall(r"HashAggregate\(keys=\[(userId.*?)\]", plan)
    assert grouped and all("_head" in keys and "_b#" not in keys for keys in grouped)


def test_fraud_features_are_computed_once(spark, data_root):
    _, data, training = reports._fraud_inputs(Inputs(spark, f"{data_root}/sf0.001"))
    assert "Window" not in _physical(training) and "Join" not in _physical(data)
