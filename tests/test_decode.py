import pyarrow.parquet as pq

from paystream.operators import decode
from tests import plain
from tests.conftest import envelopes, txn


def test_payload_edge_cases(spark, contract):
    # Payloads made up for the test: every odd shape the decoder must survive.
    cases = [
        ('{"merchantId":"m","amount":1.5}', "m", 1.5, None),
        ('{"merchantId":"m","amount":1.5,"x":1}', "m", 1.5, None),
        ('{"merchantId":12,"amount":3}', "12", 3.0, None),
        ('{"MERCHANTID":"m","amount":1.5}', None, 1.5, None),
        ('{"merchantId":"m","amount":"1.5"}', "m", None, "corrupt"),
        ('{"merchantId":"m","amount":"NaN"}', "m", float("nan"), None),
        ("{}", None, None, None),
        ('{"merchantId":"m","amount":', None, None, "corrupt"),
        ("junk", None, None, "corrupt"),
        ('[{"merchantId":"m"}]', None, None, "corrupt"),
        ("", None, None, "empty"),
        (None, None, None, "empty"),
        ('{"merchantId":" M_1 ","isInternational":true,"amount":2}', " M_1 ", 2.0, None),
    ]
    msgs = envelopes(spark, [c[0] for c in cases])
    got = decode.decode_transactions(msgs, contract).collect()
    assert len(got) == len(cases)
    for row, (_, merchant, amount, _) in zip(got, cases):
        assert row.merchantId == merchant
        assert plain.same(row.amount, amount) or (row.amount is None and amount is None)
    validated = decode.validate_records(msgs, contract).collect()
    assert [r.reason for r in validated] == [c[3] for c in cases]
    assert all(r.valid == (r.reason is None) for r in validated)
    assert all(r.merchantId is None for r in validated if not r.valid)
    assert [r.payload for r in validated] == [c[0] for c in cases]
    assert validated[-1].isInternational == "true"


def test_validate_required_fields(spark, contract):
    msgs = envelopes(spark, [txn(transactionId="a"), txn(userId="u"), txn(transactionId=None)])
    got = decode.validate_records(msgs, contract, required=["transactionId"]).collect()
    assert [r.reason for r in got] == [None, "missing", "missing"]


def test_decode_versions_defaults(spark, contract):
    msgs = envelopes(spark, [txn(transactionId="a"), txn(transactionId="b", channel="web"),
                             txn(transactionId="c", channel=None), "junk", None, '{"amount":"x"}'])
    got = decode.decode_versions(msgs, contract).collect()
    assert [(r.channel, r.version) for r in got] == [
        ("unknown", 1), ("web", 2), (None, 2), (None, None), (None, None), ("unknown", 1)
    ]


def test_decode_matches_plain_python_on_odd_table(spark, contract, data_root):
    path = f"{data_root}/odd/txn_messages.parquet"
    values = pq.read_table(path, columns=["value"]).column("value").to_pylist()
    msgs = spark.read.parquet(path)
    got = decode.decode_transactions(msgs, contract).collect()
    assert len(got) == len(values)
    for row, value in zip(got, values):
        expected = plain.decode(value)
        for f in plain.FIELDS:
            assert plain.same(row[f], expected[f]) or (row[f] is None and expected[f] is None), (f, value)


def test_payload_text_keeps_every_row(spark):
    msgs = envelopes(spark, ["a", "", None, "a"])
    assert [r.value for r in decode.payload_text(msgs).collect()] == ["a", "", None, "a"]


def test_decode_field_pruning_keeps_values(spark, contract):
    msgs = envelopes(spark, [txn(merchantId="m", amount="12", userId=5), txn(merchantId=None, amount=2.5)])
    pruned = decode.decode_transactions(msgs, contract, fields=["merchantId", "amount"]).collect()
    full = decode.decode_transactions(msgs, contract).select("merchantId", "amount").collect()
    assert pruned == full


def test_validate_uses_declared_non_nullable_fields(spark):
    from paystream.functions.contract import parse_contract

    c = parse_contract('{"type":"record","fields":[{"name":"transactionId","type":"string"},'
                       '{"name":"amount","type":["null","double"]}]}')
    assert c.required() == ["transactionId"] and all(f.nullable for f in c.schema().fields)
    msgs = envelopes(spark, [txn(transactionId="a"), txn(amount=1.0), txn(transactionId=None, amount=2.0)])
    assert [r.reason for r in decode.validate_records(msgs, c).collect()] == [None, "missing", "missing"]
    assert decode.decode_transactions(msgs, c).filter("transactionId IS NULL").count() == 2
