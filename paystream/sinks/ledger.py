"""Loading and rebuilding the ledger."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.functions.contract import Contract
from paystream.operators import decode, quality
from paystream.sources.ledger import LEDGER_COLUMNS, LEDGER_DDL_TYPES, LedgerStore


def load_batch(
    messages: DataFrame, contract: Contract, ledger: LedgerStore, quarantine_dir: str, staging_dir: str
) -> DataFrame:
    """Load a dump of messages into the ledger in one batch; return the ledger.

    The messages are parsed and checked once, into a new ``load=<id>`` folder under
    ``staging_dir``. Refused rows are written with their reasons to such a
    folder under ``quarantine_dir``. The new rows (accepted, one per id, id not
    yet stored) are materialised in a new folder under ``staging_dir`` before
    being appended, so the append does not read the table it writes; a second
    load of the same dump appends nothing.
    """
    spark = messages.sparkSession
    load = f"load={uuid.uuid4().hex}"
    rows = decode.with_event_time(decode.decode_transactions(messages, contract, keep=("partition", "offset", "timestamp")))
    checked = quality.with_constraint_reasons(rows)
    checked.write.mode("errorifexists").parquet(f"{staging_dir}/checked/{load}")
    checked = spark.read.schema(checked.schema).parquet(f"{staging_dir}/checked/{load}")
    checked.filter(~F.col("accepted")).drop("accepted").write.mode("errorifexists").parquet(f"{quarantine_dir}/{load}")
    fresh = quality.ledger_new_rows(checked.filter("accepted").drop("accepted", "reasons", "partition", "offset", "timestamp"), ledger.ids(spark))
    fresh.write.mode("errorifexists").parquet(f"{staging_dir}/new/{load}")
    ledger.append(spark.read.schema(fresh.schema).parquet(f"{staging_dir}/new/{load}"))
    return ledger.read(spark)


_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def rebuild_ledger(spark: SparkSession, rows: DataFrame, table: str, location: str) -> DataFrame:
    """Drop and recreate a typed ledger table at ``location`` and load ``rows``.

    Text columns are declared with their widths (Spark checks them on insert)
    and the id is NOT NULL; ``rows`` must hold one row per id, as
    ``dedupe_transactions`` gives.
    """
    if not _NAME.match(table):
        raise ValueError(f"invalid table name {table!r}")
    columns = LEDGER_DDL_TYPES.replace("transactionId VARCHAR(36)", "transactionId VARCHAR(36) NOT NULL")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet LOCATION '{location}'")
    rows.select(*LEDGER_COLUMNS).write.insertInto(table, overwrite=True)
    return spark.table(table)


def write_daily(daily: DataFrame, path: str, since_day: str | None = None) -> None:
    """Write daily figures partitioned by day, replacing only the days written.

    With ``since_day``, only days from it on are rewritten (their running
    totals still come from the whole history).
    """
    out = daily if since_day is None else daily.filter(F.col("day") >= F.lit(since_day).cast("date"))
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def append_jdbc(rows: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 10_000,
                partitions: int | None = None) -> None:
    """Append ledger rows to a relational table (a plain append; run the
    constraint check, dedupe and new-row filter first)."""
    out = rows.select(*LEDGER_COLUMNS)
    if partitions:
        out = out.coalesce(partitions)
    out.write.option("batchsize", str(batch_size)).jdbc(url, table, mode="append", properties=properties)


def rebuild_jdbc(rows: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Replace a relational ledger with typed columns (``createTableColumnTypes``)."""
    (
        rows.select(*LEDGER_COLUMNS).write.mode("overwrite")
        .option("createTableColumnTypes", LEDGER_DDL_TYPES)
        .jdbc(url, table, properties=properties)
    )
