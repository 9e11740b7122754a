"""Envelopes for publishing transactions to a keyed topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.sources.ledger import LEDGER_COLUMNS


def topic_partition(key_bytes, fallback_bytes, partitions: int) -> F.Column:
    """CRC-32 of the key bytes modulo the partition count; rows without a key
    are spread by ``fallback_bytes``."""
    return F.pmod(F.crc32(F.coalesce(key_bytes, fallback_bytes)), F.lit(partitions)).cast("int")


def encode_transactions(ledger: DataFrame, partitions: int = 5) -> DataFrame:
    """Key the user id, value the JSON of the ten ledger fields (nulls left out)."""
    key = F.encode("userId", "UTF-8")
    value = F.encode(F.to_json(F.struct(*[F.col(c) for c in LEDGER_COLUMNS])), "UTF-8")
    return ledger.select(
        key.alias("key"),
        value.alias("value"),
        topic_partition(key, F.encode("transactionId", "UTF-8"), partitions).alias("partition"),
    )
