"""Joins with merchant, account and customer dimension tables.

Spark broadcasts a dimension while its size is under the session's limit and
shuffles otherwise (AQE splits skewed keys).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_dimension(facts: DataFrame, dim: DataFrame, on: str, how: str = "left") -> DataFrame:
    return facts.join(dim, on, how)


MERCHANT_COLUMNS = ["merchant_name", "category", "risk_tier"]
ACCOUNT_COLUMNS = ["home_location", "account_country", "segment", "status"]


def merchant_dim(merchants: DataFrame, columns: list[str] | None = None) -> DataFrame:
    return merchants.select("merchantId", *(columns or MERCHANT_COLUMNS))


def account_dim(accounts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    renamed = accounts.withColumnRenamed("country", "account_country")
    return renamed.select("userId", *(columns or ACCOUNT_COLUMNS))


def enrich_transactions(rows: DataFrame, merchants: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add merchant and account attributes by exact id match; unmatched rows stay."""
    out = rows.columns + MERCHANT_COLUMNS + ACCOUNT_COLUMNS
    joined = join_dimension(rows, merchant_dim(merchants), "merchantId")
    joined = join_dimension(joined, account_dim(accounts), "userId")
    return joined.select(*out)


def transactions_from_events(events: DataFrame) -> DataFrame:
    """Transactions derived one per event by a fixed mapping of the event columns.

    Ids come from the md5 of the event id cut 8-4-4-4-12; the number in
    ``props`` picks the merchant (of 3) and location (of 50).
    """
    h = F.md5(F.col("event_id").cast("string"))
    k = F.regexp_extract("props", r"([0-9]+)", 1).try_cast("int")
    eid = F.col("event_id")
    return events.select(
        F.concat_ws("-", h.substr(1, 8), h.substr(9, 4), h.substr(13, 4), h.substr(17, 4), h.substr(21, 12)).alias(
            "transactionId"
        ),
        F.concat(F.lit("user_"), F.col("user_id").cast("string")).alias("userId"),
        F.concat(F.lit("merchant_"), (k % 3 + 1).cast("string")).alias("merchantId"),
        F.col("value").alias("amount"),
        F.col("ts").cast("string").substr(1, 19).alias("transactionTime"),
        F.when(F.col("event_type") == "error", "refund").otherwise("purchase").alias("transactionType"),
        F.concat(F.lit("location_"), (k % 50 + 1).cast("string")).alias("location"),
        F.when(eid % 3 == 0, "credit_card").when(eid % 3 == 1, "paypal").otherwise("bank_transfer").alias(
            "paymentMethod"
        ),
        F.when(eid % 2 == 0, "True").otherwise("False").alias("isInternational"),
        F.when(eid % 9 < 3, "USD").when(eid % 9 < 6, "EUR").otherwise("GBP").alias("currency"),
    )


def customer_enrichment(transactions: DataFrame, customer: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """Add customer, nation and region names through the number in ``userId``."""
    custkey = F.regexp_extract("userId", r"^user_([0-9]+)$", 1).try_cast("bigint")
    cust = customer.select(F.col("c_custkey").alias("_ck"), "c_name", "c_mktsegment", "c_nationkey")
    nat = nation.select(F.col("n_nationkey").alias("c_nationkey"), "n_name", "n_regionkey")
    reg = region.select(F.col("r_regionkey").alias("n_regionkey"), "r_name")
    rows = transactions.withColumn("_ck", custkey)
    joined = rows.join(cust, "_ck", "left")
    joined = joined.join(nat, "c_nationkey", "left").join(reg, "n_regionkey", "left")
    return joined.select(
        "transactionId", "userId", "merchantId", "amount", "transactionTime", "c_name", "c_mktsegment", "n_name", "r_name"
    )
