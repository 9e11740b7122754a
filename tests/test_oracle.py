import math
from collections import Counter
from datetime import datetime, timezone

import duckdb
import pandas as pd
import pytest

from paystream.plans import oracle, reports, streams

TABLES = ["txn_messages", "txn_ledger", "merchants", "accounts", "events", "customer", "nation", "region", "send_log", "disputes", "schema_versions"]


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None if v is None else "nan"
    if isinstance(v, float):
        return round(v, 4)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _rows(records):
    return Counter(tuple(_norm(x) for x in r) for r in records)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(oracle.ORACLES))
def test_query_matches_oracle(spark, data_root, folder, name):
    d = f"{data_root}/{folder}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    expected = con.execute(oracle.ORACLES[name]).fetchall()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    job = getattr(reports, name, None) or getattr(streams, name)
    got = [tuple(r) for r in job(spark, d).collect()]
    assert _rows(got) == _rows(expected)
