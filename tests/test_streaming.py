import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paystream.operators import decode, patterns
from paystream.plans.inputs import Inputs
from paystream.plans.streams import _landed_in_portions
from paystream.sources import topic
from paystream.sources.ledger import LEDGER_SCHEMA, LedgerStore
from paystream.streaming import jobs
from paystream.streaming.bursts import burst_counter, latest_bursts
from paystream.streaming.runner import await_all, drain
from tests.conftest import ts, txn

ARROW_ENVELOPE = pa.schema([
    ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
    ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32()),
])


def land(folder, batches, first=0):
    """Write one envelope file per batch, with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    offset = 100 * first
    now = time.time() - 1000
    for i, payloads in enumerate(batches, start=first):
        rows = []
        for p in payloads:
            rows.append({"key": b"u", "value": None if p is None else p.encode(), "topic": "t", "partition": 0,
                         "offset": offset, "timestamp": ts("2024-01-01 01:00:00"), "timestampType": 0})
            offset += 1
        path = f"{folder}/batch-{i:03d}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, ARROW_ENVELOPE), path)
        os.utime(path, (now + 10 * i, now + 10 * i))


def _p(i, m, a, typ, cur, t):
    return txn(transactionId=i, merchantId=m, amount=a, transactionType=typ, currency=cur,
               transactionTime=f"2024-01-01 {t}")


# Micro-batches of a small changelog fixture: batch 3 repeats t1 late.
SEQUENCE = [
    [_p("t1", "m1", 10.0, "purchase", "USD", "00:00:10"), _p("t2", "m2", 20.0, "purchase", "USD", "00:00:20")],
    [_p("t3", "m1", 5.5, "refund", "EUR", "00:10:00")],
    [_p("t4", "m2", None, "purchase", "USD", "00:20:00"), _p("t5", None, None, "purchase", "USD", "00:20:05")],
    [_p("t1", "m1", 10.0, "purchase", "USD", "00:00:10")],
]


def test_running_totals_changelog(spark, contract, tmp_path):
    land(str(tmp_path / "in"), SEQUENCE)
    stream = topic.stream_dump(spark, str(tmp_path / "in"), max_files_per_trigger=1)
    drain(jobs.start_totals_publish(jobs.decoded_stream(stream, contract), str(tmp_path / "out"), str(tmp_path / "chk")))
    published = spark.read.parquet(str(tmp_path / "out"))
    rows = published.select("batch_id", "key", F.from_json("value", "merchantId string, totalAmount double, "
                                                           "transactionCount bigint").alias("v")).collect()
    got = {(r.batch_id, r.key, r.v.totalAmount, r.v.transactionCount) for r in rows}
    assert got == {(0, "m1", 10.0, 1), (0, "m2", 20.0, 1), (1, "m1", 15.5, 2), (2, "m2", 20.0, 2),
                   (2, None, None, 1), (3, "m1", 25.5, 3)}
    assert len(rows) == 6
    latest = {r.merchantId: (r.totalAmount, r.transactionCount) for r in jobs.latest_totals(published).collect()}
    assert latest == {"m1": (25.5, 3), "m2": (20.0, 2), None: (None, 1)}


def test_totals_go_to_any_writer(spark, contract, tmp_path):
    land(str(tmp_path / "in"), SEQUENCE)
    stream = topic.stream_dump(spark, str(tmp_path / "in"), max_files_per_trigger=1)
    sent = []
    drain(jobs.start_totals_publish(jobs.decoded_stream(stream, contract), lambda messages: sent.append({r.key for r in messages.collect()}), str(tmp_path / "chk")))
    assert sent == [{"m1", "m2"}, {"m1"}, {"m2", None}, {"m1"}]


def test_windowed_totals_drop_late_rows(spark, contract, tmp_path):
    land(str(tmp_path / "in"), SEQUENCE)
    stream = topic.stream_dump(spark, str(tmp_path / "in"), max_files_per_trigger=1)
    drain(jobs.start_windowed_totals(jobs.decoded_stream(stream, contract), str(tmp_path / "out"), str(tmp_path / "chk"),
                                     size="1 minute", lateness="2 minutes"))
    got = sorted((str(r.window_start)[11:16], r.merchantId, r.totalAmount, r.transactionCount)
                 for r in spark.read.parquet(str(tmp_path / "out")).collect())
    assert got == [("00:00", "m1", 10.0, 1), ("00:00", "m2", 20.0, 1), ("00:10", "m1", 5.5, 1)]


def test_ledger_ingest_replay_and_restart(spark, contract, tmp_path):
    batches = [
        [_p("a", "m", 1.0, "purchase", "USD", "00:00:01"), _p("a", "m", 2.0, "purchase", "USD", "00:00:00"),
         _p("bad", "m", 1.0, "purchase", "USD", "25:00:00")],
        [_p("a", "m", 3.0, "purchase", "USD", "00:00:02"), _p("b", "m", 4.0, "refund", "USD", "00:00:03")],
    ]
    land(str(tmp_path / "in"), batches[:1])
    snapshot = str(tmp_path / "snap")
    spark.createDataFrame([("old", None, None, 1.0, 5, None, None, None, None, None)], LEDGER_SCHEMA).write.parquet(snapshot)
    ledger = LedgerStore(increments=str(tmp_path / "ledger"), snapshot=snapshot)

    def run():
        stream = topic.stream_dump(spark, str(tmp_path / "in"), max_files_per_trigger=1)
        drain(jobs.start_ledger_ingest(jobs.decoded_stream(stream, contract), ledger, str(tmp_path / "q"),
                                       str(tmp_path / "stage"), str(tmp_path / "chk")))

    run()
    land(str(tmp_path / "in"), batches[1:], first=1)
    run()
    got = {r.transactionId: r.amount for r in ledger.read(spark).collect()}
    assert got == {"old": 1.0, "a": 1.0, "b": 4.0}
    assert [r.reasons for r in spark.read.parquet(str(tmp_path / "q")).collect()] == [["bad_time"]]
    load = jobs.ingest_batch(ledger, str(tmp_path / "q2"), str(tmp_path / "stage2"))
    replay = jobs.decoded_stream(topic.read_dump(spark, str(tmp_path / "in")), contract)
    load(replay, 99)
    assert ledger.read(spark).count() == 3


def test_fan_out_raises_first_failure(spark, contract, tmp_path):
    land(str(tmp_path / "in"), SEQUENCE[:1])
    stream = jobs.decoded_stream(topic.stream_dump(spark, str(tmp_path / "in")), contract)

    def broken(batch, batch_id):
        raise ValueError("sink unavailable")

    ok = jobs.start_totals_publish(stream, str(tmp_path / "out"), str(tmp_path / "chk1"))
    bad = stream.writeStream.foreachBatch(broken).option("checkpointLocation", str(tmp_path / "chk2")).start()
    with pytest.raises(RuntimeError, match="sink unavailable"):
        await_all([ok, bad])


def test_velocity_stream_matches_batch_on_out_of_order_input(spark, contract, tmp_path):
    # Event times deliberately out of order across files; made up for the test.
    offsets = [0, 3000, 500, 3500, 100, 9000, 2000, 7000, 3599, 3600, 3601, 50, 8000, 8100, 8200]
    batches = [[], [], []]
    for i, s in enumerate(offsets):
        t = f"{s // 3600:02d}:{s % 3600 // 60:02d}:{s % 60:02d}"
        batches[i % 3].append(txn(transactionId=f"x{i}", userId="u" if i % 4 else "v", transactionTime=f"2024-01-01 {t}"))
    land(str(tmp_path / "in"), batches)
    stream = jobs.decoded_stream(topic.stream_dump(spark, str(tmp_path / "in"), max_files_per_trigger=1), contract)
    drain(jobs.start_velocity(stream, str(tmp_path / "rows"), str(tmp_path / "out"), str(tmp_path / "chk")))
    published = spark.read.parquet(str(tmp_path / "out"))
    got = {r.transactionId: r.windowCount for r in latest_bursts(published).collect()}
    rows = decode.with_event_time(decode.decode_transactions(topic.read_dump(spark, str(tmp_path / "in")), contract))
    want = {r.transactionId: r.windowCount for r in patterns.velocity_bursts(rows).collect()}
    assert got == want and len(want) > 3
    # A batch that is repeated after a failure counts its rows once and publishes the same.
    last = decode.with_event_time(decode.decode_transactions(topic.read_dump(spark, str(tmp_path / "in/batch-002.parquet")), contract))
    again = []
    burst_counter(str(tmp_path / "rows"), lambda flags, batch_id: again.extend(flags.collect()))(last, 2)
    assert {tuple(r) for r in again} == {tuple(r)[:4] for r in published.filter("batch_id = 2").collect()} != set()


def test_stream_dedupe_keeps_first_arrival(spark, contract, tmp_path):
    batches = [[_p("a", "m", 1.0, "purchase", "USD", "00:00:09"), _p("a", "m", 2.0, "purchase", "USD", "00:00:01")],
               [_p("a", "m", 3.0, "purchase", "USD", "00:00:00"), _p("b", "m", 4.0, "purchase", "USD", "00:00:00")]]
    land(str(tmp_path / "in"), batches)
    stream = jobs.decoded_stream(topic.stream_dump(spark, str(tmp_path / "in"), max_files_per_trigger=1), contract)
    drain(jobs.start_dedupe(stream, str(tmp_path / "out"), str(tmp_path / "stage"), str(tmp_path / "chk")))
    got = {r.transactionId: r.amount for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert got == {"a": 1.0, "b": 4.0}


def test_topic_scan_and_changelog_over_odd_table(spark, data_root):
    from paystream.plans import reports, streams

    d = f"{data_root}/odd"
    scanned = streams.topic_scan(spark, d)
    table = topic.read_dump(spark, f"{d}/txn_messages.parquet")
    assert scanned.count() == table.count()
    assert scanned.exceptAll(table).count() == 0
    changelog = streams.totals_publish(spark, d)
    latest = {r.merchantId: (r.totalAmount, r.transactionCount) for r in jobs.latest_totals(changelog).collect()}
    batch = {r.merchantId: (r.totalAmount, r.transactionCount) for r in reports.merchant_totals(spark, d).collect()}
    assert latest.keys() == batch.keys()
    assert all(latest[k][1] == batch[k][1] and latest[k][0] == pytest.approx(batch[k][0]) for k in batch if batch[k][0] is not None)


def test_messages_are_parsed_where_they_are_read(spark, contract, tmp_path):
    land(str(tmp_path / "in"), SEQUENCE)
    decoded = jobs.decoded_stream(topic.read_dump(spark, str(tmp_path / "in")), contract)
    assert decoded.count() == 6
    assert "Exchange" not in decoded._jdf.queryExecution().executedPlan().toString()


def test_each_portion_is_one_micro_batch_however_many_files(spark, tmp_path):
    land(f"{tmp_path}/txn_messages.parquet", [*SEQUENCE, *SEQUENCE])
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.openCostInBytes", str(128 << 20))
    sizes = []
    try:
        for messages in _landed_in_portions(Inputs(spark, str(tmp_path)), f"{tmp_path}/landing"):
            drain(messages.writeStream.option("checkpointLocation", f"{tmp_path}/chk").foreachBatch(lambda b, _: sizes.append(b.count())).trigger(availableNow=True).start())
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", before)
    assert len(os.listdir(f"{tmp_path}/landing/part-0")) > 4
    assert len(sizes) == 2 and sum(sizes) == 2 * sum(map(len, SEQUENCE))


def test_validated_stream_caches_no_messages(spark, contract, tmp_path):
    land(f"{tmp_path}/in", [[*SEQUENCE[0], "no json"]])
    levels = []

    def watched(batches):
        levels.append(spark.sparkContext._jsc.getPersistentRDDs().size())
        return batches

    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    rows = topic.stream_dump(spark, f"{tmp_path}/in")
    original = jobs.write_batch
    jobs.write_batch = lambda df, root, batch_id: original(watched(df), root, batch_id)
    try:
        drain(jobs.start_validated(rows, contract, f"{tmp_path}/valid", f"{tmp_path}/refused", f"{tmp_path}/chk"))
    finally:
        jobs.write_batch = original
    assert spark.read.parquet(f"{tmp_path}/valid").count() == 2 and spark.read.parquet(f"{tmp_path}/refused").count() == 1
    assert levels == [before, before]
