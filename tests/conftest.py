import json
import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import SparkSession

from paystream.functions.contract import parse_contract
from paystream.sources.topic import ENVELOPE_SCHEMA

# Version 2 of the transactions contract: ten nullable fields plus channel with a default.
CONTRACT_V2_TEXT = json.dumps(
    {
        "type": "record",
        "name": "CardTransaction",
        "fields": [
            {"name": n, "type": [t, "null"]}
            for n, t in [
                ("transactionId", "string"), ("userId", "string"), ("merchantId", "string"), ("amount", "double"),
                ("transactionTime", "string"), ("transactionType", "string"), ("location", "string"),
                ("paymentMethod", "string"), ("isInternational", "string"), ("currency", "string"),
            ]
        ]
        + [{"name": "channel", "type": ["string", "null"], "default": "unknown"}],
    }
)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[2]")
        .appName("paystream-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="paystream-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def contract():
    return parse_contract(CONTRACT_V2_TEXT, "card_txn_raw-value", 2)


def ts(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def envelopes(spark, payloads, start="2026-03-01 00:00:00"):
    """Envelope rows around payload texts; each item is a text or (text, key, partition, offset, time)."""
    rows = []
    for i, p in enumerate(payloads):
        if isinstance(p, tuple):
            text, key, part, off, t = p
        else:
            text, key, part, off, t = p, "user_1", 0, i, None
        value = None if text is None else text.encode("utf-8")
        k = None if key is None else key.encode("utf-8")
        when = ts(t) if t else ts(start)
        rows.append((k, value, "card_txn_raw", part, off, when, 0))
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def txn(**fields):
    """A JSON payload from keyword fields (None values are written as JSON null)."""
    return json.dumps(fields)
