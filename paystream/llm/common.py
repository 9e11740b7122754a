"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystream.streaming.runner import new_run_dir

# ASCII white space, and the words between it, as regular expressions for Spark and Python.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Cuts the lineage, so that a lost executor costs no recomputation, and
    tells Spark the size, so that joins with small tables become broadcasts.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fingerprint(id_col: str, text_col: str) -> Column:
    """A 64-bit hash of a row's id and text: a stable order that is unrelated to the data's own."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def running_start(df: DataFrame, group: Sequence[str], bucket: str, order: Sequence[str], value: str,
                  out: str) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over the rows of the group that come before this one.

    Rows are ordered by ``bucket``, then ``order``. Sums run inside each bucket and over the
    bucket totals, so a group of any size is spread over as many tasks as it has buckets.
    """
    inside = Window.partitionBy(*group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        df.groupBy(*group, bucket).agg(F.sum(value).alias("_total"))
        .select(*group, bucket, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    )
    return (
        df.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(totals, [*group, bucket])
        .withColumn(out, F.col("_before") + F.col("_inside"))
        .drop("_before", "_inside")
    )
