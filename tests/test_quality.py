from pyspark.sql import functions as F

from paystream.operators import decode, quality
from paystream.sources.ledger import LEDGER_SCHEMA, LedgerStore
from paystream.sinks import ledger as ledger_sink
from tests.conftest import envelopes, txn


def _rows(spark, contract, payloads):
    return decode.with_event_time(decode.decode_transactions(envelopes(spark, payloads), contract,
                                                             keep=("partition", "offset", "timestamp")))


def test_constraint_reasons(spark, contract):
    ok_id = "i" * 36
    payloads = [
        txn(transactionId=ok_id, userId="u" * 50, isInternational="x" * 25, transactionTime="2026-03-01 00:00:00"),
        txn(transactionId=ok_id + "1", userId="u" * 51, isInternational="x" * 26),
        txn(userId="u"),
        txn(transactionId="only-id"),
        txn(transactionId="t", transactionTime="yesterday"),
        txn(transactionId="t2", transactionTime=""),
        txn(transactionId="é" * 36, currency="€" * 50),
    ]
    got = quality.check_constraints(_rows(spark, contract, payloads)).collect()
    assert [r.reasons for r in got] == [
        [],
        ["too_long_transactionId", "too_long_userId", "too_long_isInternational"],
        ["null_id"],
        [],
        ["bad_time"],
        ["bad_time"],
        [],
    ]
    assert [r.accepted for r in got] == [True, False, False, True, False, False, True]


def test_dedupe_keeps_earliest_then_least(spark, contract):
    payloads = [
        txn(transactionId="a", amount=5.0, transactionTime="2026-03-01 00:00:09"),
        txn(transactionId="a", amount=7.0, transactionTime="2026-03-01 00:00:08"),
        txn(transactionId="b", userId="z", transactionTime="2026-03-01 00:00:08"),
        txn(transactionId="b", userId=None, transactionTime="2026-03-01 00:00:08"),
        txn(transactionId="c", amount="NaN"),
        txn(transactionId="c", amount=1e9),
        txn(transactionId="d", transactionTime="junk", userId="x"),
        txn(transactionId="d", transactionTime="2026-03-05 00:00:00", userId="y"),
        txn(userId="no id"),
    ]
    got = {r.transactionId: r for r in quality.dedupe_transactions(_rows(spark, contract, payloads)).collect()}
    assert set(got) == {"a", "b", "c", "d"}
    assert got["a"].amount == 7.0
    assert got["b"].userId is None
    assert got["c"].amount == 1e9
    assert got["d"].userId == "y"


def test_new_rows_rerun_adds_nothing(spark, contract, tmp_path):
    payloads = [
        txn(transactionId="stored", amount=1.0, transactionTime="2026-03-01 00:00:00"),
        txn(transactionId="n1", amount=2.0, transactionTime="1772323200000"),
        txn(transactionId="n1", amount=3.0, transactionTime="2026-03-02 00:00:00"),
        txn(transactionId="n2"),
        txn(transactionId="bad", transactionTime="soon"),
    ]
    msgs = envelopes(spark, payloads)
    snapshot = str(tmp_path / "snapshot")
    spark.createDataFrame([("stored", None, None, 9.0, None, None, None, None, None, None)], LEDGER_SCHEMA) \
        .write.parquet(snapshot)
    store = LedgerStore(increments=str(tmp_path / "inc"), snapshot=snapshot)
    after = ledger_sink.load_batch(msgs, contract, store, str(tmp_path / "q1"), str(tmp_path / "s1"))
    rows = {r.transactionId: r for r in after.collect()}
    assert set(rows) == {"stored", "n1", "n2"}
    assert rows["stored"].amount == 9.0
    assert rows["n1"].transactionTime == 1772323200000 and rows["n1"].amount == 2.0
    assert rows["n2"].transactionTime is None
    quarantined = spark.read.parquet(str(tmp_path / "q1")).collect()
    assert [(r.transactionId, r.reasons) for r in quarantined] == [("bad", ["bad_time"])]
    again = ledger_sink.load_batch(msgs, contract, store, str(tmp_path / "q2"), str(tmp_path / "s2"))
    assert again.count() == 3
    rows_again = decode.with_event_time(decode.decode_transactions(msgs, contract))
    assert quality.ledger_new_rows(rows_again, store.ids(spark)).count() == 0


def test_reconciliation_statuses(spark):
    topic = spark.createDataFrame(
        [("a", "u", "m", 1.0, 5, "purchase", None, None, None, "USD"),
         ("b", "u", "m", float("nan"), None, "refund", None, None, None, None),
         ("t", None, None, None, None, None, None, None, None, None)], LEDGER_SCHEMA)
    ledger = spark.createDataFrame(
        [("a", "u", "M", 1.0, 6, "purchase", None, None, None, "USD"),
         ("b", "u", "m", float("nan"), None, "refund", None, None, None, None),
         ("l", None, None, None, None, None, None, None, None, None)], LEDGER_SCHEMA)
    got = {r.transactionId: r for r in quality.ledger_reconciliation(topic, ledger).collect()}
    assert got["a"].status == "both" and got["a"].differingColumns == ["merchantId", "transactionTime"]
    assert got["b"].differs is False and got["b"].differingColumns == []
    assert got["t"].status == "topic_only" and got["t"].differs is None
    assert got["l"].status == "ledger_only" and got["l"].differingColumns is None


def test_duplicate_deliveries_and_overcount(spark, contract):
    payloads = [
        (txn(transactionId="a", amount=1.0, merchantId="m"), "u", 0, 1, "2026-03-01 00:00:01"),
        (txn(transactionId="a", amount=1.0, merchantId="m"), "u", 0, 1, "2026-03-01 00:00:01"),
        (txn(transactionId="a", amount=2.0, merchantId="m"), "u", 1, 7, "2026-03-01 00:05:00"),
        (txn(transactionId="b", amount="NaN", merchantId="m"), "u", 0, 2, "2026-03-01 00:00:02"),
        (txn(transactionId="b", amount="NaN", merchantId="m"), "u", 2, 2, "2026-03-01 00:00:03"),
        (txn(merchantId="m"), "u", 0, 3, "2026-03-01 00:00:04"),
        ("junk", "u", 0, 4, "2026-03-01 00:00:05"),
    ]
    decoded = decode.decode_transactions(envelopes(spark, payloads), contract, keep=("partition", "offset", "timestamp"))
    dups = {r.transactionId: r for r in quality.duplicate_deliveries(decoded).collect()}
    assert (dups["a"].rows, dups["a"].distinctOffsets, dups["a"].verbatimCopies, dups["a"].conflicting) == (3, 2, 1, True)
    assert (dups["b"].rows, dups["b"].verbatimCopies, dups["b"].conflicting) == (2, 0, False)
    over = {r.merchantId: r for r in quality.totals_overcount(decoded).collect()}
    assert (over["m"].topicRows, over["m"].nullIdRows, over["m"].distinctIds, over["m"].repeatRows) == (6, 1, 2, 3)
    assert over[None].topicRows == 1


def test_delivery_audit(spark, contract):
    sends = spark.createDataFrame(
        [("a", "u1", 1, None, "timeout"), ("a", "u1", 2, 0, None), ("b", "u2", 1, None, "timeout"),
         ("c", "u3", 1, 5, None)],
        "transactionId string, key string, attempt int, partition int, error string",
    ).withColumn("offset", F.lit(None).cast("bigint"))
    payloads = [(txn(transactionId="a"), "u1", 0, 1, None), (txn(transactionId="a"), "u1", 0, 1, None),
                (txn(transactionId="b"), "u2", 1, 1, None), (txn(transactionId="z"), "u9", 1, 2, None)]
    decoded = decode.decode_transactions(envelopes(spark, payloads), contract, keep=("partition", "offset", "timestamp"))
    got = {r.transactionId: r for r in quality.delivery_audit(sends, decoded).collect()}
    assert set(got) == {"a", "b", "c"}
    assert (got["a"].attempts, got["a"].acked, got["a"].copies, got["a"].delivered) == (2, True, 1, True)
    assert (got["b"].acked, got["b"].copies, got["b"].delivered) == (False, 1, True)
    assert (got["c"].acked, got["c"].copies, got["c"].delivered) == (True, 0, False)


def test_ledger_load_reads_each_message_once(spark, contract, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    payloads = [txn(transactionId="a", amount=1.0), txn(transactionId="a", amount=1.0), txn(transactionId="b" * 37), "not json"]
    messages = envelopes(spark, payloads)
    store = LedgerStore(increments=str(tmp_path / "inc"))
    loaded = ledger_sink.load_batch(messages.mapInArrow(counted, messages.schema), contract, store, str(tmp_path / "q"), str(tmp_path / "s"))
    assert [r.transactionId for r in loaded.collect()] == ["a"]
    assert spark.read.parquet(str(tmp_path / "q")).count() == 2
    assert read.value == len(payloads)
