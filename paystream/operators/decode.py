"""Message payloads: text, typed decoding, validation and version handling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paystream.functions.contract import Contract
from paystream.functions.timecols import event_timestamp

CORRUPT = "_corrupt_record"
# JSON knows double quotes only.
PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
RECORD = "_record"


def payload_text(messages: DataFrame) -> DataFrame:
    """Only the payload, as UTF-8 text."""
    return messages.select(F.col("value").cast("string").alias("value"))


def _text(messages_value: str = "value") -> Column:
    return F.col(messages_value).cast("string")


def one_object(text: Column) -> Column:
    """Whether the text is exactly one JSON object, with nothing but white space around it."""
    inner = F.trim(F.regexp_replace(text, r"[\r\n\t]", " "))
    return F.coalesce(
        inner.startswith("{") & inner.endswith("}") & (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1), F.lit(False))


def object_keys(text: Column) -> Column:
    """The keys of a payload that is exactly one JSON object, in double quotes; null for any other text."""
    return F.when(one_object(text), F.map_keys(F.from_json(text, "map<string,string>", PARSE_OPTIONS)))


def _infinite(value: Column) -> Column:
    return F.coalesce(F.abs(value) == F.lit(float("inf")), F.lit(False))


def _usable(field: T.StructField, value: Column) -> Column:
    """The value, without infinite numbers, which no amount can be."""
    return F.when(~_infinite(value), value) if isinstance(field.dataType, T.DoubleType) else value


def decode_records(messages: DataFrame, contract: Contract) -> DataFrame:
    """Each payload typed by the contract as one struct, ``record``, with the values that ``decode_transactions`` gives."""
    schema = contract.schema()
    record = F.from_json(_text(), schema, PARSE_OPTIONS)
    fields = [_usable(f, F.col(f"{RECORD}.{f.name}")).alias(f.name) for f in schema.fields]
    return messages.select(record.alias(RECORD)).select(F.when(F.col(RECORD).isNotNull(), F.struct(*fields)).alias("record"))


def decode_transactions(
    messages: DataFrame,
    contract: Contract,
    fields: list[str] | None = None,
    keep: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Type each payload by the contract; one output row per message.

    Bad payloads give null fields and keep their row. ``fields`` prunes the
    parse to the fields a caller needs; ``keep`` carries envelope columns along.
    """
    schema = contract.schema(fields)
    parsed = _parsed_once(messages, F.from_json(_text(), schema, PARSE_OPTIONS), schema, keep)
    return parsed.select(*keep, *[_usable(f, F.col(f.name)).alias(f.name) for f in schema.fields])


def _parsed_once(messages: DataFrame, record: Column, schema: T.StructType, keep) -> DataFrame:
    """Expand a parsed record into columns through a one-row generator.

    Filters on the decoded columns then stay above the generator instead of
    being pushed down with the parse copied into every predicate, so each
    payload is parsed exactly once. A null record gives a row of nulls.
    """
    empty = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    return messages.select(*keep, F.inline(F.array(F.coalesce(record, empty))))


def with_event_time(decoded: DataFrame, time_col: str = "transactionTime") -> DataFrame:
    """Append ``transactionTimestamp`` parsed from the transaction time text."""
    return decoded.withColumn("transactionTimestamp", event_timestamp(F.col(time_col)))


def validate_records(
    messages: DataFrame, contract: Contract, required: list[str] | None = None, keep: list[str] | tuple[str, ...] = (),
    keep_rejected_values: bool = False,
) -> DataFrame:
    """Classify each message as valid or rejected with a reason.

    reason is ``empty`` for a null or zero-length payload, ``corrupt`` when it
    is not one JSON object or a value does not fit its type, ``missing`` when
    a required field (by default, one the contract declares without a null
    branch) is absent or null, else null. Rejected rows keep their
    payload; their decoded columns are null unless ``keep_rejected_values``
    (then they are the values decoding gives, as in ``decode_transactions``).
    """
    schema = contract.schema()
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType(), True)])
    record = F.from_json(_text(), with_corrupt, PARSE_OPTIONS | {"columnNameOfCorruptRecord": CORRUPT})
    staged = messages.select(*keep, "value", _text().alias("payload"))
    parsed = _parsed_once(staged, record, with_corrupt, (*keep, "payload"))
    missing, infinite = F.lit(False), F.lit(False)
    for field in schema.fields:
        if isinstance(field.dataType, T.DoubleType):
            infinite = infinite | _infinite(F.col(field.name))
    for name in contract.required() if required is None else required:
        missing = missing | F.col(name).isNull()
    reason = (
        F.when(F.col("payload").isNull() | (F.length("payload") == 0), F.lit("empty"))
        .when(F.col(CORRUPT).isNotNull() | ~one_object(F.col("payload")) | infinite, F.lit("corrupt"))
        .when(missing, F.lit("missing"))
    )
    staged = parsed.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    return staged.select(
        *keep,
        "payload",
        "valid",
        "reason",
        *[(_usable(f, F.col(f.name)) if keep_rejected_values else F.when(F.col("valid"), F.col(f.name))).alias(f.name)
          for f in schema.fields],
    )


def payload_version(text: Column, marker_field: str = "channel") -> Column:
    """2 when the payload object has ``marker_field``, 1 for other objects, else null."""
    keys = object_keys(text)
    return F.when(keys.isNull(), F.lit(None).cast("int")).when(
        F.array_contains(keys, marker_field), F.lit(2)
    ).otherwise(F.lit(1))


def decode_versions(
    messages: DataFrame, contract: Contract, marker_field: str = "channel", keep: list[str] | tuple[str, ...] = ()
) -> DataFrame:
    """Decode payloads of any contract version into the latest shape.

    A field absent from a payload object takes its declared default; an
    explicit null stays null; non-object payloads give nulls. ``version`` is 2
    when the object carries ``marker_field`` (the field version 2 added), 1 for
    other objects.
    """
    schema = contract.schema()
    text = _text()
    defaults = contract.defaults()
    staged = messages.select(
        *keep,
        F.from_json(text, schema, PARSE_OPTIONS).alias(RECORD),
        object_keys(text).alias("_keys"),
    )
    cols = []
    for f in schema.fields:
        value = _usable(f, F.col(f"{RECORD}.{f.name}"))
        if f.name in defaults:
            absent = F.col("_keys").isNotNull() & ~F.array_contains(F.col("_keys"), f.name)
            value = F.when(absent, F.lit(defaults[f.name]).cast(f.dataType)).otherwise(value)
        cols.append(value.alias(f.name))
    version = F.when(F.col("_keys").isNull(), F.lit(None).cast("int")).when(
        F.array_contains(F.col("_keys"), marker_field), F.lit(2)
    ).otherwise(F.lit(1))
    return staged.select(*keep, *cols, version.alias("version"))
