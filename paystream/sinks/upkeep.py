"""Upkeep of a loaded ledger: filling gaps, replaying the quarantine, and the tables that reports read."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.functions.timecols import iso_timestamp
from paystream.operators import metrics, quality
from paystream.sources.ledger import LEDGER_COLUMNS, LedgerStore


def repaired_ledger(ledger: DataFrame, topic_rows: DataFrame) -> DataFrame:
    """Ledger rows whose missing values are filled from the same transaction's row in ``topic_rows``.

    ``topic_rows`` are ledger-shaped, one per id. Stored values never change. ``filledColumns`` names the
    columns filled, in ledger order, so a fill can be traced and undone.
    """
    others = [c for c in LEDGER_COLUMNS if c != "transactionId"]
    usable = topic_rows.withColumn("amount", F.when(~F.isnan("amount"), F.col("amount")))
    joined = ledger.select(*LEDGER_COLUMNS).join(
        usable.select("transactionId", *[F.col(c).alias(f"_{c}") for c in others]), "transactionId", "left")
    filled = F.array_compact(F.array(*[F.when(F.col(c).isNull() & F.col(f"_{c}").isNotNull(), F.lit(c)) for c in others]))
    return joined.select("transactionId", *[F.coalesce(c, f"_{c}").alias(c) for c in others], filled.alias("filledColumns"))


def reload_quarantined(quarantine: DataFrame, ledger: LedgerStore, remaining_dir: str, staging_dir: str) -> DataFrame:
    """Store quarantined rows whose time is readable as ISO 8601 after all; return the rows added.

    ``quarantine`` has the refused rows with their ``reasons``, as the ledger load leaves them. A row is
    recovered if its time was all that was wrong. Of recovered rows with one id the earliest is stored, unless
    the ledger has the id. All others are written with their reasons to a new folder under ``remaining_dir``:
    the quarantine to go on with. Replaying the same rows again adds nothing.
    """
    spark = quarantine.sparkSession
    run = f"reload={uuid.uuid4().hex}"
    time_only = (F.size("reasons") == 1) & (F.get("reasons", F.lit(0)) == "bad_time")
    timed = quarantine.withColumn("transactionTimestamp", F.when(time_only, iso_timestamp("transactionTime")))
    timed.filter(F.col("transactionTimestamp").isNull()).write.parquet(f"{remaining_dir}/{run}")
    best = quality.dedupe_transactions(timed.filter(F.col("transactionTimestamp").isNotNull()))
    fresh = quality.as_ledger_rows(best.join(ledger.ids(spark), "transactionId", "left_anti"))
    fresh.write.parquet(f"{staging_dir}/{run}")
    added = spark.read.schema(fresh.schema).parquet(f"{staging_dir}/{run}")
    ledger.append(added)
    return added


_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def replace_table(rows: DataFrame, table: str, root: str) -> DataFrame:
    """Write ``rows`` to a new folder under ``root`` and let the catalog's ``table`` point to it.

    Readers see the old contents until all of the new are there. The old folder stays, for those still reading it.
    """
    if not _NAME.match(table):
        raise ValueError(f"invalid table name {table!r}")
    spark = rows.sparkSession
    path = f"{root}/{table}-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=path, source="parquet", schema=rows.schema)
    return spark.table(table)


def refresh_reporting_tables(ledger: DataFrame, root: str, prefix: str = "reporting_") -> DataFrame:
    """Replace the tables aggregates, time_series and kpis from one state of the ledger, and show that they agree.

    One row for the ledger and each table: ``table_name``, ``rows`` and ``transactionCount``, the transactions that
    its rows stand for. Ledger, aggregates and kpis have the same count; time_series lacks the transactions without a time.
    """
    tables = {"aggregates": metrics.merchant_totals, "time_series": metrics.timeseries_metrics, "kpis": metrics.business_kpis}
    summary = ledger.agg(F.lit("ledger").alias("table_name"), F.count(F.lit(1)).alias("rows"), F.count(F.lit(1)).alias("transactionCount"))
    for name, report in tables.items():
        written = replace_table(report(ledger), f"{prefix}{name}", root)
        counted = written.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                              F.coalesce(F.sum("transactionCount"), F.lit(0)).cast("long").alias("transactionCount"))
        summary = summary.unionByName(counted)
    return summary
