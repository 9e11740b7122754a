"""Reproducible stratified samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stratified_sample(rows: DataFrame, stratum: str, per_stratum: int, seed: int, id_col: str) -> DataFrame:
    """min(n, per_stratum) rows of each stratum, uniformly without replacement.

    Rows are ordered by a seeded hash of their id; ``row_number() <= k`` lets
    Spark keep only the k first rows per stratum within each task before the
    shuffle, so a huge stratum ships k rows per task, not all of its rows.
    """
    draw = F.xxhash64(F.lit(seed), F.col(id_col))
    order = Window.partitionBy(stratum).orderBy(draw, F.col(id_col))
    ranked = rows.withColumn("_draw_rank", F.row_number().over(order))
    return ranked.filter(F.col("_draw_rank") <= per_stratum).drop("_draw_rank")
