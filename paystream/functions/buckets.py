"""Time buckets that keep per-key window work bounded under key skew.

A trailing window of span S over one key's rows is computed inside
(key, bucket) partitions of width S, where every row is copied into its own
bucket (as a *home* row) and into the next one (as a *spill* row). Any row's
trailing span then lies inside its home partition, so a hot key is split into
as many independent tasks as it has buckets instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystream.functions.timecols import MICROS_PER_SECOND

BUCKET = "_bucket"
HOME = "_home"
MICROS = "_micros"


def with_spill_buckets(df: DataFrame, ts_col: str, width_seconds: int) -> DataFrame:
    """Add ``_micros``, ``_bucket`` and ``_home``; each row appears twice."""
    width = width_seconds * MICROS_PER_SECOND
    micros = F.unix_micros(F.col(ts_col))
    bucket = F.floor(micros / F.lit(width))
    return (
        df.withColumn(MICROS, micros)
        .withColumn("_b", bucket)
        .select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("_shift"))
        .withColumn(BUCKET, F.col("_b") + F.col("_shift"))
        .withColumn(HOME, F.col("_shift") == 0)
        .drop("_b", "_shift")
    )


def bucket_of(ts: Column, width_seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(width_seconds * MICROS_PER_SECOND))


def with_trailing_sums(df: DataFrame, key: str, ts_col: str, span_seconds: int, values: dict[str, Column]) -> DataFrame:
    """Add each of ``values`` summed over the key's rows in the trailing span, both ends included.

    A sliding frame would add up the whole span again for every row. Here a home row joins a
    running sum at its time, and a spill row, which is in the sum from the start, leaves it just after its
    span. So each row is added and taken away once, however many the span holds. ``_micros`` stays in the result.
    """
    spread = with_spill_buckets(df.select("*", *[F.coalesce(v, F.lit(0)).alias(f"_v_{n}") for n, v in values.items()]), ts_col, span_seconds)
    counts_from = F.when(F.col(HOME), F.col(MICROS)).otherwise(F.col(MICROS) + F.lit(span_seconds * MICROS_PER_SECOND + 1))
    bucket = Window.partitionBy(key, BUCKET)
    running = bucket.orderBy("_from").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    summed = spread.withColumn("_from", counts_from).select(
        "*", *[F.sum(F.when(F.col(HOME), F.col(f"_v_{n}")).otherwise(-F.col(f"_v_{n}"))).over(running).alias(f"_r_{n}") for n in values]
    ).select("*", *[F.sum(F.when(~F.col(HOME), F.col(f"_v_{n}")).otherwise(F.lit(0))).over(bucket).alias(f"_s_{n}") for n in values])
    return summed.filter(F.col(HOME)).select(
        *df.columns, MICROS, BUCKET, *[(F.col(f"_r_{n}") + F.col(f"_s_{n}")).alias(n) for n in values]
    )
