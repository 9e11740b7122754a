"""The ledger: stored transactions keyed by transaction id.

A ``LedgerStore`` is an immutable snapshot (for example the table an earlier
run left) plus an append-only folder of increments written by this library.
Reading the ledger unions both, so loading new rows never rewrites or copies
the snapshot. JDBC access is offered for a relational ledger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("transactionId", T.StringType(), True),
        T.StructField("userId", T.StringType(), True),
        T.StructField("merchantId", T.StringType(), True),
        T.StructField("amount", T.DoubleType(), True),
        T.StructField("transactionTime", T.LongType(), True),
        T.StructField("transactionType", T.StringType(), True),
        T.StructField("location", T.StringType(), True),
        T.StructField("paymentMethod", T.StringType(), True),
        T.StructField("isInternational", T.StringType(), True),
        T.StructField("currency", T.StringType(), True),
    ]
)
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]

# Declared widths of the ledger's text columns, in ledger order.
LEDGER_WIDTHS = [
    ("transactionId", 36),
    ("userId", 50),
    ("merchantId", 50),
    ("transactionType", 50),
    ("location", 50),
    ("paymentMethod", 50),
    ("isInternational", 25),
    ("currency", 50),
]

# Column declarations for a typed relational ledger.
LEDGER_DDL_TYPES = (
    "transactionId VARCHAR(36), userId VARCHAR(50), merchantId VARCHAR(50), amount DOUBLE, "
    "transactionTime BIGINT, transactionType VARCHAR(50), location VARCHAR(50), "
    "paymentMethod VARCHAR(50), isInternational VARCHAR(25), currency VARCHAR(50)"
)


def empty_ledger(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LEDGER_SCHEMA)


@dataclass(frozen=True)
class LedgerStore:
    """Snapshot path (may be None) plus an increments folder owned by this store."""

    increments: str
    snapshot: str | None = None

    def _increments(self, spark: SparkSession) -> DataFrame:
        try:
            return spark.read.schema(LEDGER_SCHEMA).parquet(self.increments)
        except Exception as err:  # an increments folder that was never written
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return empty_ledger(spark)
            raise

    def read(self, spark: SparkSession) -> DataFrame:
        increments = self._increments(spark)
        if self.snapshot is None:
            return increments
        base = spark.read.parquet(self.snapshot).select(*LEDGER_COLUMNS)
        return base.unionByName(increments)

    def ids(self, spark: SparkSession) -> DataFrame:
        """All stored ids."""
        return self.read(spark).select("transactionId")

    def append(self, rows: DataFrame) -> None:
        rows.select(*LEDGER_COLUMNS).write.mode("append").parquet(self.increments)


@dataclass(frozen=True)
class JdbcLedger:
    """A relational ledger table that batches and streams can be loaded into like a ``LedgerStore``."""

    url: str
    table: str
    properties: dict[str, str]
    batch_size: int = 10_000

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.jdbc(self.url, self.table, properties=self.properties).select(*LEDGER_COLUMNS)

    def ids(self, spark: SparkSession) -> DataFrame:
        """All stored ids; the database sends no other column."""
        return self.read(spark).select("transactionId")

    def append(self, rows: DataFrame) -> None:
        rows.select(*LEDGER_COLUMNS).write.option("batchsize", str(self.batch_size)).jdbc(self.url, self.table, "append", self.properties)


def ledger_scan(ledger: DataFrame) -> DataFrame:
    """Every stored row, as stored."""
    return ledger.select(*LEDGER_COLUMNS)


def ledger_count(ledger: DataFrame) -> DataFrame:
    return ledger.agg(F.count(F.lit(1)).alias("rows"))


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    lower_time: int | None = None,
    upper_time: int | None = None,
    num_partitions: int = 16,
) -> DataFrame:
    """Read a relational ledger, range-partitioned on ``transactionTime`` when bounds are given."""
    if lower_time is not None and upper_time is not None:
        return spark.read.jdbc(
            url, table, column="transactionTime", lowerBound=lower_time, upperBound=upper_time,
            numPartitions=num_partitions, properties=properties,
        )
    return spark.read.jdbc(url, table, properties=properties)
