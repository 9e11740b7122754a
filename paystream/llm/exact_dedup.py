"""Exact deduplication: texts that are equal but for the amount of white space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystream.llm.common import SPACES


def normalised(text: str) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACES, " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     digest: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per input row: which document stays for its text, and the size of its group.

    Columns: the id, ``keep_id`` (smallest id with that text), ``group_size``, ``kept`` and
    ``text_sha256`` (lower-case hex of the normalised text).

    Texts group by ``digest``, a 128-bit hash, and inside it by their bytes, so texts whose
    hashes collide stay apart. Equal texts combine per task before the shuffle: a text that a
    third of all rows hold arrives as one row per task. Each row then finds its group by both
    digests, a join of narrow rows that Spark splits where one key is frequent.

    Null and empty texts form one group. Rows that repeat an id together with its text are
    the same document and are kept or dropped alike. Null ids never win over others; a group
    of null ids only is kept whole with a null ``keep_id``. Other columns are ignored.
    """
    body = normalised(text_col)
    groups = (
        docs.select(F.col(id_col).alias("id"), body.alias("body"))
        .withColumn("digest", digest(F.col("body")))
        .groupBy("digest", "body").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("digest", F.unhex(F.sha2("body", 256)).alias("sha256"), "keep_id", "group_size")
    )
    rows = docs.select(F.col(id_col).alias("id"), digest(body).alias("digest"), F.unhex(F.sha2(body, 256)).alias("sha256"))
    return rows.join(groups, ["digest", "sha256"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text no row with a smaller id holds; ids must be unique and not null."""
    dropped = exact_duplicates(docs, id_col, text_col).where(~F.col("kept")).select(id_col)
    return docs.join(dropped, id_col, "left_anti")
