"""Velocity bursts on a stream, with a table of rows by day in place of per-user state.

Rows reach the stream out of event-time order, some of them days late. Each micro-batch adds its
rows to the table, rereads the hours of its users that they can change, and counts there by the
rule that batch reports use. Rows are published when their count reaches the threshold or
grows. Counts only grow, so the highest one published per id is final, however late rows come.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.functions.buckets import bucket_of, with_trailing_sums
from paystream.functions.timecols import utc_date

BURST_COLUMNS = ["transactionId", "userId", "transactionTimestamp", "windowCount"]
_STORED = "transactionId string, userId string, transactionTimestamp timestamp, day date, batch long"


def burst_counter(store_dir: str, publish: Callable[[DataFrame, int], None], n: int = 3, span_seconds: int = 3600) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that hands ``publish`` the bursts that a micro-batch made or raised.

    A repeated batch replaces its own rows in the table and publishes the same again.
    """
    def count(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        usable = batch.filter(F.col("userId").isNotNull() & F.col("transactionTimestamp").isNotNull())
        rows = usable.select("transactionId", "userId", "transactionTimestamp", utc_date("transactionTimestamp").alias("day"),
                             F.lit(batch_id).cast("long").alias("batch"))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(store_dir)
        stored = spark.read.schema(_STORED).parquet(store_dir)
        new = stored.filter(F.col("batch") == batch_id)
        # One date per day that the batch touches, and the days next to it: these folders alone are read.
        days = [r.day for r in new.select(F.explode(F.array(*[F.date_add("day", k) for k in (-1, 0, 1)])).alias("day")).distinct().collect()]
        hour = bucket_of(F.col("transactionTimestamp"), span_seconds)
        near = new.select("userId", F.explode(F.sequence(hour - 1, hour + 1)).alias("hour")).distinct()
        around = stored.filter(F.col("day").isin(days) & (F.col("batch") <= batch_id)).withColumn("hour", hour).join(near, ["userId", "hour"], "left_semi")
        counted = with_trailing_sums(around, "userId", "transactionTimestamp", span_seconds, {
            "windowCount": F.lit(1), "_before": (F.col("batch") < batch_id).cast("int"),
        })
        grown = (F.col("batch") == batch_id) | (F.col("windowCount") > F.col("_before"))
        publish(counted.filter((F.col("windowCount") >= n) & grown).select(*BURST_COLUMNS), batch_id)

    return count


def latest_bursts(flags: DataFrame) -> DataFrame:
    """Final flags: the highest count published for each id."""
    return flags.groupBy("transactionId").agg(
        F.first("userId").alias("userId"), F.first("transactionTimestamp").alias("transactionTimestamp"),
        F.max("windowCount").alias("windowCount"),
    )
