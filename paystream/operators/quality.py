"""Ledger constraints, deduplication, replay-safe loading and data-quality audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.functions.timecols import epoch_millis, utc_date
from paystream.sources.ledger import LEDGER_COLUMNS, LEDGER_WIDTHS

DECODED_ORDER = [
    "userId",
    "merchantId",
    "amount",
    "transactionTime",
    "transactionType",
    "location",
    "paymentMethod",
    "isInternational",
    "currency",
    "channel",
]


def with_constraint_reasons(rows: DataFrame) -> DataFrame:
    """Add ``reasons`` (why the ledger would refuse the row) and ``accepted``.

    Codes, in order: null_id; too_long_<column> per text column over its
    declared width (characters, in ledger order); bad_time when a time is
    present but does not parse. Expects ``transactionTimestamp``.
    """
    checks = [F.when(F.col("transactionId").isNull(), F.lit("null_id"))]
    for column, width in LEDGER_WIDTHS:
        checks.append(F.when(F.length(column) > width, F.lit(f"too_long_{column}")))
    checks.append(
        F.when(F.col("transactionTime").isNotNull() & F.col("transactionTimestamp").isNull(), F.lit("bad_time"))
    )
    reasons = F.array_compact(F.array(*checks))
    return rows.withColumn("reasons", reasons).withColumn("accepted", F.size("reasons") == 0)


def check_constraints(event_rows: DataFrame) -> DataFrame:
    """The ten ledger fields as decoded, plus ``accepted`` and ``reasons``."""
    checked = with_constraint_reasons(event_rows)
    return checked.select(*LEDGER_COLUMNS, "accepted", "reasons")


def as_ledger_rows(event_rows: DataFrame) -> DataFrame:
    """Shape decoded rows as ledger rows: time as epoch milliseconds, no channel."""
    return event_rows.select(
        *[
            epoch_millis("transactionTimestamp").alias(c) if c == "transactionTime" else F.col(c)
            for c in LEDGER_COLUMNS
        ]
    )


def dedupe_transactions(event_rows: DataFrame, extra: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One row per non-null transaction id: earliest event time, nulls last,
    remaining ties to the least row by the other columns in contract order.

    Runs as one hash-partitioned aggregation with map-side partial minima, so
    repeated ids are combined before the shuffle.
    """
    order = [c for c in DECODED_ORDER if c in event_rows.columns] + list(extra)
    ranked = F.struct(
        F.col("transactionTimestamp").isNull().alias("_no_time"),
        F.col("transactionTimestamp").alias("transactionTimestamp"),
        *[F.col(c) for c in order],
    )
    best = (
        event_rows.filter(F.col("transactionId").isNotNull())
        .groupBy("transactionId")
        .agg(F.min(ranked).alias("_best"))
    )
    out = ["transactionId", *order, "transactionTimestamp"]
    return best.select(
        "transactionId", *[F.col(f"_best.{c}").alias(c) for c in out if c != "transactionId"]
    ).select(*out)


def first_arrivals(event_rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per non-null id: the message that comes first by (timestamp, partition, offset)."""
    ranked = F.struct(
        F.col("timestamp").alias("_ts"),
        F.col("partition").alias("_p"),
        F.col("offset").alias("_o"),
        *[F.col(c) for c in columns if c != "transactionId"],
    )
    best = (
        event_rows.filter(F.col("transactionId").isNotNull())
        .groupBy("transactionId")
        .agg(F.min(ranked).alias("_best"))
    )
    return best.select(
        *[F.col("transactionId") if c == "transactionId" else F.col(f"_best.{c}").alias(c) for c in columns]
    )


def ledger_new_rows(event_rows: DataFrame, ledger_ids: DataFrame) -> DataFrame:
    """Accepted rows, one per id by the dedupe rule, whose id the ledger lacks,
    shaped as ledger rows. Adding them to the ledger makes a rerun return nothing."""
    accepted = with_constraint_reasons(event_rows).filter("accepted").drop("accepted", "reasons")
    best = dedupe_transactions(accepted)
    fresh = best.join(ledger_ids.select("transactionId"), "transactionId", "left_anti")
    return as_ledger_rows(fresh)


def ledger_reconciliation(topic_rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Id-by-id comparison of topic rows (ledger-shaped) with stored rows."""
    other = [c for c in LEDGER_COLUMNS if c != "transactionId"]
    t = topic_rows.select("transactionId", *[F.col(c).alias(f"t_{c}") for c in other], F.lit(True).alias("_t"))
    l = ledger.select("transactionId", *[F.col(c).alias(f"l_{c}") for c in other], F.lit(True).alias("_l"))
    joined = t.join(l, "transactionId", "full_outer")
    both = F.col("_t").isNotNull() & F.col("_l").isNotNull()
    diffs = F.array_compact(
        F.array(*[F.when(~F.col(f"t_{c}").eqNullSafe(F.col(f"l_{c}")), F.lit(c)) for c in other])
    )
    status = F.when(both, F.lit("both")).when(F.col("_t").isNotNull(), F.lit("topic_only")).otherwise(F.lit("ledger_only"))
    return joined.select(
        "transactionId",
        status.alias("status"),
        F.when(both, F.size(diffs) > 0).alias("differs"),
        F.when(both, diffs).alias("differingColumns"),
    )


def duplicate_deliveries(decoded_with_envelope: DataFrame) -> DataFrame:
    """Ids delivered in more than one message, with copy counts and disagreement."""
    content = F.struct("userId", "merchantId", "amount", "transactionType")
    per_id = (
        decoded_with_envelope.filter(F.col("transactionId").isNotNull())
        .groupBy("transactionId")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.col("partition"), F.col("offset")).alias("distinctOffsets"),
            (F.min(content) != F.max(content)).alias("conflicting"),
            F.min("timestamp").alias("firstArrival"),
            F.max("timestamp").alias("lastArrival"),
        )
        .filter(F.col("rows") > 1)
    )
    return per_id.select(
        "transactionId",
        "rows",
        "distinctOffsets",
        (F.col("rows") - F.col("distinctOffsets")).alias("verbatimCopies"),
        "conflicting",
        "firstArrival",
        "lastArrival",
    )


def totals_overcount(decoded: DataFrame) -> DataFrame:
    """Per merchant: rows counted by the running totals versus distinct ids."""
    agg = decoded.groupBy("merchantId").agg(
        F.count(F.lit(1)).alias("topicRows"),
        F.count_if(F.col("transactionId").isNull()).alias("nullIdRows"),
        F.count_distinct("transactionId").alias("distinctIds"),
    )
    return agg.withColumn("repeatRows", F.col("topicRows") - F.col("nullIdRows") - F.col("distinctIds"))


def unknown_references(decoded: DataFrame, merchants: DataFrame, accounts: DataFrame) -> DataFrame:
    """Merchant and user ids in messages that the merchant and account tables do not hold.

    Values are counted first, so the anti-joins see one row per distinct id.
    """
    m = (
        decoded.filter(F.col("merchantId").isNotNull())
        .groupBy(F.col("merchantId").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .join(merchants.select(F.col("merchantId").alias("value")), "value", "left_anti")
        .select(F.lit("merchant").alias("kind"), "value", "rows")
    )
    u = (
        decoded.filter(F.col("userId").isNotNull())
        .groupBy(F.col("userId").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .join(accounts.select(F.col("userId").alias("value")), "value", "left_anti")
        .select(F.lit("user").alias("kind"), "value", "rows")
    )
    return m.unionByName(u)


def delivery_audit(send_log: DataFrame, decoded_with_envelope: DataFrame) -> DataFrame:
    """Per attempted transaction: attempts, acknowledgement and copies found on the topic."""
    sends = send_log.groupBy("transactionId").agg(
        F.min(F.struct("attempt", "key")).getField("key").alias("key"),
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.bool_or(F.col("error").isNull()).alias("acked"),
    )
    copies = (
        decoded_with_envelope.filter(F.col("transactionId").isNotNull())
        .groupBy("transactionId")
        .agg(F.count_distinct(F.col("partition"), F.col("offset")).alias("copies"))
    )
    joined = sends.join(copies, "transactionId", "left")
    return joined.select(
        "transactionId",
        "key",
        "attempts",
        "acked",
        F.coalesce("copies", F.lit(0).cast("bigint")).alias("copies"),
        (F.coalesce("copies", F.lit(0)) > 0).alias("delivered"),
    )


def reject_summary(classified: DataFrame) -> DataFrame:
    """Rejections per UTC day of arrival, source and reason, in one pass.

    ``classified`` carries the message ``timestamp``, the validation ``reason``
    and the constraint ``reasons`` of each message; each row contributes its
    validation reason (if any) and each of its constraint codes.
    """
    validate = F.when(
        F.col("reason").isNotNull(), F.array(F.struct(F.lit("validate").alias("source"), F.col("reason").alias("reason")))
    ).otherwise(F.array().cast("array<struct<source: string, reason: string>>"))
    constraints = F.transform("reasons", lambda r: F.struct(F.lit("constraints").alias("source"), r.alias("reason")))
    found = classified.select(utc_date("timestamp").alias("day"), F.explode(F.concat(validate, constraints)).alias("r"))
    return found.groupBy("day", F.col("r.source").alias("source"), F.col("r.reason").alias("reason")).agg(
        F.count(F.lit(1)).alias("rows")
    )
