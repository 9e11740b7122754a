from pyspark.sql import functions as F

from paystream.operators import encode
from paystream.sources.ledger import LEDGER_SCHEMA
from paystream.sinks.topic import publish_to_folder


def test_encode_decode_round_trip(spark, tmp_path):
    ledger = spark.createDataFrame(
        [("a", "user_1", "m", 1.25, 5, "purchase", None, None, "True", "USD"),
         ("b", None, None, None, None, None, None, None, None, None)], LEDGER_SCHEMA)
    env = encode.encode_transactions(ledger)
    publish_to_folder(env, str(tmp_path / "topic"))
    back = spark.read.parquet(str(tmp_path / "topic"))
    assert {r.partition for r in back.collect()} <= set(range(5))
    files = [p.name for p in (tmp_path / "topic").rglob("*.parquet")]
    assert files and all(".gz." in f for f in files)
    parsed = back.select(F.from_json(F.col("value").cast("string"), LEDGER_SCHEMA).alias("r")).select("r.*")
    assert sorted(parsed.collect(), key=lambda r: r.transactionId) == sorted(ledger.collect(), key=lambda r: r.transactionId)
    crc = spark.createDataFrame([(b"user_1",)], "k binary").select(F.pmod(F.crc32("k"), F.lit(5))).first()[0]
    assert [r.partition for r in env.filter(F.col("key").isNotNull()).collect()] == [crc]
    assert all(0 <= r.partition < 5 for r in env.collect())
