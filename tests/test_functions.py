import pytest
from pyspark.sql import functions as F

from paystream.functions.contract import ContractError, parse_contract, schema_fields
from paystream.functions.money import cents, money_sum
from paystream.functions.timecols import event_timestamp, utc_date, utc_hour
from tests.conftest import CONTRACT_V2_TEXT, ts


def test_event_time_cases(spark):
    cases = [
        ("2024-01-01 00:00:07", ts("2024-01-01 00:00:07")),
        ("1704067207123", ts("2024-01-01 00:00:07.123")),
        ("2024-02-30 00:00:00", None),
        ("2024-01-01 00:00:07.123", None),
        ("9223372036854775807", None),
        ("99999999999999999999", None),
        ("junk", None),
        ("", None),
        ("2024-01-01T00:00:07Z", None),
        (" 2024-01-01 00:00:07", None),
        ("0000-01-01 00:00:00", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r[0] for r in df.select(F.unix_micros(event_timestamp("t"))).collect()]
    assert got == [None if e is None else int(e.timestamp() * 1_000_000) for _, e in cases]


def test_event_time_ignores_session_zone(spark):
    df = spark.createDataFrame([("2024-01-01 00:00:07",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = df.select(F.unix_micros(event_timestamp("t"))).first()[0]
        day = df.select(utc_date(event_timestamp("t")), utc_hour(event_timestamp("t"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert shifted == 1704067207 * 1_000_000
    assert str(day[0]) == "2024-01-01"


def test_cents_round_half_away_on_shortest_text(spark):
    values = [1.005, 2.675, -1.005, 123.456, float("nan"), float("inf"), 1e16, 9999999999999998.0, None]
    df = spark.createDataFrame([(v,) for v in values], "a double")
    got = [None if r[0] is None else float(r[0]) for r in df.select(cents("a")).collect()]
    assert got == [1.01, 2.68, -1.01, 123.46, None, None, None, 9999999999999998.0, None]
    total = df.agg(money_sum("a")).first()[0]
    assert total == pytest.approx(1.01 + 2.68 - 1.01 + 123.46 + 9999999999999998.0)
    assert spark.createDataFrame([(None,), (float("nan"),)], "a double").agg(money_sum("a")).first()[0] is None


def test_contract_types_and_errors():
    c = parse_contract(CONTRACT_V2_TEXT)
    assert c.names[-1] == "channel" and c.defaults() == {"channel": "unknown"}
    assert all(f.nullable for f in c.schema().fields)
    text = '{"type":"record","name":"r","fields":[{"name":"a","type":"float"},{"name":"b","type":"bytes"},' \
           '{"name":"c","type":["null","long"]},{"name":"d","type":"int"},{"name":"e","type":"boolean"}]}'
    assert [f.spark_type for f in parse_contract(text).fields] == ["FLOAT", "STRING", "BIGINT", "INT", "BOOLEAN"]
    for bad in ['{"type":"record","fields":[{"name":"x","type":{"type":"record","fields":[]}}]}',
                '{"type":"record","fields":[{"name":"x","type":["null"]}]}',
                '{"type":"record","fields":[{"name":"x","type":{"type":"long","logicalType":"timestamp-millis"}}]}']:
        with pytest.raises(ContractError, match="x"):
            parse_contract(bad)


def test_schema_fields_rows_and_failure(spark):
    reg = spark.createDataFrame(
        [("s", 2, CONTRACT_V2_TEXT)], "subject string, version int, schema_text string"
    )
    rows = schema_fields(reg).orderBy("position").collect()
    assert [r.field for r in rows][:2] == ["transactionId", "userId"]
    assert rows[3].spark_type == "DOUBLE" and rows[10].default_value == "unknown" and rows[0].default_value is None
    assert all(r.nullable for r in rows) and [r.position for r in rows] == list(range(1, 12))
    bad = spark.createDataFrame(
        [("s", 1, '{"type":"record","fields":[{"name":"nested","type":{"type":"map","values":"long"}}]}')],
        "subject string, version int, schema_text string",
    )
    with pytest.raises(Exception, match="nested"):
        schema_fields(bad).collect()
