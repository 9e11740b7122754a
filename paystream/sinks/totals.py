"""The latest totals per merchant, kept as a log of changes over a base that is renewed from time to time."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.operators.metrics import TOTALS_COLUMNS
from paystream.sinks.batches import read_parquet_or_empty, write_batch

_TOTALS = "merchantId string, totalAmount double, transactionCount long"


@dataclass(frozen=True)
class TotalsStore:
    """Totals under ``path``. Every ``renew_after`` micro-batches form a generation.

    A micro-batch only writes its own changes, so its work does not grow with the table. The first
    one of a generation also writes the generation's base: all totals up to then. Readers need
    the last base and the changes since. Earlier generations are left to the storage's
    retention rules.
    """

    path: str
    renew_after: int = 20

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Store a micro-batch of totals. Repeating a batch writes the same folders again and changes nothing."""
        spark = changes.sparkSession
        generation = batch_id // self.renew_after
        base = f"{self.path}/base/generation={generation}"
        if not read_parquet_or_empty(spark, base, _TOTALS).inputFiles():
            self.read(spark, generation - 1).write.mode("overwrite").parquet(base)
        write_batch(changes.select(*TOTALS_COLUMNS), f"{self.path}/changes/generation={generation}", batch_id)

    def read(self, spark: SparkSession, until: int | None = None) -> DataFrame:
        """The latest totals per merchant, by default as of the last generation."""
        last = self._last(spark, until)
        if last is None:
            return spark.createDataFrame([], _TOTALS)
        base = spark.read.schema(_TOTALS).parquet(f"{self.path}/base/generation={last}").withColumn("batch_id", F.lit(-1).cast("long"))
        changes = read_parquet_or_empty(spark, f"{self.path}/changes/generation={last}", _TOTALS + ", batch_id long")
        newest = base.unionByName(changes).groupBy("merchantId").agg(F.max_by(F.struct("totalAmount", "transactionCount"), "batch_id").alias("t"))
        return newest.select("merchantId", "t.totalAmount", "t.transactionCount")

    def _last(self, spark: SparkSession, until: int | None) -> int | None:
        """The last generation, or the last one not after ``until``; found from folder names alone."""
        bases = read_parquet_or_empty(spark, f"{self.path}/base", _TOTALS + ", generation int")
        names = [int(f.rsplit("generation=", 1)[1].split("/")[0]) for f in bases.inputFiles()]
        return max((g for g in names if until is None or g <= until), default=None)
