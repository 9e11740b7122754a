import os

import pytest

from paystream.operators import metrics
from paystream.sinks import ledger as ledger_sink
from paystream.sinks.totals import TotalsStore
from paystream.sources.ledger import LEDGER_SCHEMA

TOTALS = "merchantId string, totalAmount double, transactionCount bigint"


@pytest.mark.parametrize("renew_after", [1, 2, 20])
def test_totals_store_keeps_the_latest_of_each_merchant(spark, tmp_path, renew_after):
    store = TotalsStore(str(tmp_path / "store"), renew_after)
    assert store.read(spark).count() == 0
    latest = {}
    batches = [[("m1", 1.0, 1), ("m2", 2.0, 1)], [("m1", 3.0, 2), (None, None, 1)], [(None, 5.0, 2)], [], [("m2", 0.5, 2), ("m3", 1.0, 1)]]
    for k, rows in enumerate(batches):
        for _ in range(2):  # the second is a retry
            store.apply(spark.createDataFrame(rows, TOTALS), k)
            latest |= {r[0]: r for r in rows}
            assert {tuple(r) for r in store.read(spark).collect()} == set(latest.values())
    # Only the first batch of a generation copies the table.
    assert len(os.listdir(tmp_path / "store/base")) == -(-len(batches) // renew_after)


def test_daily_store_rerun_replaces_days(spark, tmp_path):
    path = str(tmp_path / "daily")
    day = 86_400_000
    rows = [("a", "u", "m", 1.0, 0, "refund", None, None, None, None),
            ("b", "u", "m", 2.0, day, "purchase", None, None, None, None)]
    ledger = spark.createDataFrame(rows, LEDGER_SCHEMA)
    ledger_sink.write_daily(metrics.daily_kpis(ledger), path)
    ledger_sink.write_daily(metrics.daily_kpis(ledger), path)
    more = ledger.unionByName(spark.createDataFrame([("c", "v", "m", 4.0, day + 5, "purchase", None, None, None, None)], LEDGER_SCHEMA))
    ledger_sink.write_daily(metrics.daily_kpis(more), path, since_day="1970-01-02")
    got = {(r.merchantId, str(r.day)): r for r in spark.read.parquet(path).collect()}
    assert len(got) == 2
    assert got[("m", "1970-01-01")].refunds == 1
    assert got[("m", "1970-01-02")].transactionCount == 2 and got[("m", "1970-01-02")].runningTotal == 7.0
    assert got[("m", "1970-01-02")].distinctUsers == 2


def test_typed_rebuild_enforces_widths(spark, tmp_path):
    ok = spark.createDataFrame([("i" * 36, "u", "m", 1.0, 5, "purchase", None, None, "x" * 25, "USD")], LEDGER_SCHEMA)
    table = ledger_sink.rebuild_ledger(spark, ok, "rebuild_test", str(tmp_path / "t"))
    assert table.count() == 1
    again = ledger_sink.rebuild_ledger(spark, ok, "rebuild_test", str(tmp_path / "t"))
    assert again.count() == 1
    too_long = spark.createDataFrame([("i" * 37, None, None, None, None, None, None, None, None, None)], LEDGER_SCHEMA)
    with pytest.raises(Exception):
        ledger_sink.rebuild_ledger(spark, too_long, "rebuild_test", str(tmp_path / "t2"))
    with pytest.raises(ValueError):
        ledger_sink.rebuild_ledger(spark, ok, "bad name; drop", str(tmp_path / "t3"))
