"""Shared inputs of the jobs: the tables of one data folder and the derived
streams of decoded, timed, deduplicated and loaded transactions."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from paystream.functions.contract import Contract, latest_contract
from paystream.operators import decode, quality
from paystream.sources import topic
from paystream.sources.tables import read_table, table_path
from paystream.streaming.runner import new_run_dir, parallelism

ENVELOPE_KEEP = ("partition", "offset", "timestamp")


class Inputs:
    """Tables of a data folder and the transaction views built from them."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    @cached_property
    def contract(self) -> Contract:
        """Latest transactions contract, read once before any job is planned."""
        return latest_contract(self.table("schema_versions"))

    def messages(self, spread: bool = True) -> DataFrame:
        """The topic dump; spread over the cluster's cores when it has few splits.
        ``spread=False`` keeps the file order of rows."""
        dump = topic.read_dump(self.spark, self.path("txn_messages"))
        return topic.spread_scan(dump, parallelism(self.spark)) if spread else dump

    def decoded(self, fields: list[str] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
        return decode.decode_transactions(self.messages(), self.contract, fields=fields, keep=keep)

    def event_rows(self, keep: tuple[str, ...] = ()) -> DataFrame:
        return decode.with_event_time(self.decoded(keep=keep))

    def deduped(self, materialize: bool = False) -> DataFrame:
        """One row per transaction id. ``materialize`` writes it once as a table in
        the session's checkpoint folder (cutting the lineage), for jobs that read
        it in several branches."""
        rows = quality.dedupe_transactions(self.event_rows())
        return self.written(rows, "deduped") if materialize else rows

    def written(self, rows: DataFrame, name: str) -> DataFrame:
        """``rows`` written to a new folder of the session's checkpoint folder and read back."""
        path = f"{new_run_dir(self.spark, name)}/rows"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def ledger(self) -> DataFrame:
        return self.table("txn_ledger")

    def new_ledger_rows(self) -> DataFrame:
        return quality.ledger_new_rows(self.event_rows(), self.ledger().select("transactionId"))

    def rebuilt_ledger(self) -> DataFrame:
        """What the ledger would hold from the messages alone: accepted rows, one per id."""
        accepted = quality.with_constraint_reasons(self.event_rows()).filter("accepted").drop("accepted", "reasons")
        return quality.as_ledger_rows(quality.dedupe_transactions(accepted))

    def loaded_ledger(self) -> DataFrame:
        """The ledger after a batch load of all messages: stored rows plus new ones."""
        return self.ledger().unionByName(self.new_ledger_rows())

    def merchants(self) -> DataFrame:
        return self.table("merchants")

    def accounts(self) -> DataFrame:
        return self.table("accounts")
