"""Registry contracts: Avro record definitions turned into Spark schemas.

A contract is read once, before any job is planned, so that an unsupported
declaration fails with a clear error naming the field.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Avro primitive names and the Spark type each decodes to.
AVRO_TO_SPARK = {
    "string": "STRING",
    "long": "BIGINT",
    "double": "DOUBLE",
    "int": "INT",
    "boolean": "BOOLEAN",
    "float": "FLOAT",
    "bytes": "STRING",
}

_SPARK_TYPES = {
    "STRING": T.StringType(),
    "BIGINT": T.LongType(),
    "DOUBLE": T.DoubleType(),
    "INT": T.IntegerType(),
    "BOOLEAN": T.BooleanType(),
    "FLOAT": T.FloatType(),
}

TRANSACTIONS_SUBJECT = "card_txn_raw-value"
TOTALS_SUBJECT = "merchant_totals-value"


class ContractError(ValueError):
    """A contract declares something the decoder cannot represent."""


@dataclass(frozen=True)
class ContractField:
    name: str
    spark_type: str
    has_default: bool = False
    default: object = None
    declared_nullable: bool = True


@dataclass(frozen=True)
class Contract:
    subject: str
    version: int
    fields: tuple[ContractField, ...]

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    def schema(self, fields: list[str] | None = None) -> T.StructType:
        """Nullable Spark schema of the contract, optionally pruned to ``fields``."""
        chosen = [f for f in self.fields if fields is None or f.name in fields]
        return T.StructType([T.StructField(f.name, _SPARK_TYPES[f.spark_type], True) for f in chosen])

    def required(self) -> list[str]:
        """Fields declared without a null branch; decoding keeps them nullable,
        validation rejects rows that lack them."""
        return [f.name for f in self.fields if not f.declared_nullable]

    def defaults(self) -> dict[str, object]:
        return {f.name: f.default for f in self.fields if f.has_default and f.default is not None}


def _field_type(name: str, declared: object) -> str:
    branch = declared
    if isinstance(declared, list):
        non_null = [b for b in declared if b != "null"]
        if not non_null:
            raise ContractError(f"field {name!r}: a union of null alone has no type")
        branch = non_null[0]
    if isinstance(branch, str) and branch in AVRO_TO_SPARK:
        return AVRO_TO_SPARK[branch]
    raise ContractError(f"field {name!r}: unsupported type {json.dumps(branch)}")


def parse_contract(schema_text: str, subject: str = "", version: int = 0) -> Contract:
    """Parse an Avro record definition into a flat, all-nullable contract."""
    record = json.loads(schema_text)
    if not isinstance(record, dict) or record.get("type") != "record":
        raise ContractError("contract is not an Avro record")
    fields = []
    for field in record.get("fields", []):
        name = field["name"]
        declared = field.get("type")
        nullable = isinstance(declared, list) and "null" in declared
        fields.append(ContractField(name, _field_type(name, declared), "default" in field, field.get("default"), nullable))
    return Contract(subject, int(version), tuple(fields))


def latest_contract(schema_versions: DataFrame, subject: str = TRANSACTIONS_SUBJECT) -> Contract:
    """Fetch the latest registered version of ``subject`` (one row) and parse it."""
    row = (
        schema_versions.filter(F.col("subject") == subject)
        .orderBy(F.col("version").desc())
        .select("version", "schema_text")
        .limit(1)
        .collect()
    )
    if not row:
        raise ContractError(f"no contract registered under {subject!r}")
    return parse_contract(row[0]["schema_text"], subject, row[0]["version"])


_FIELDS_SCHEMA = "fields ARRAY<STRUCT<name: STRING, type: STRING, default: STRING>>"


def _spark_type_of(avro_type_text: Column, field_name: Column) -> Column:
    """Spark type name for the JSON text of an Avro field type, or a job error."""
    is_union = avro_type_text.startswith("[")
    branches = F.from_json(avro_type_text, "ARRAY<STRING>")
    first = F.element_at(F.filter(branches, lambda b: b != F.lit("null")), 1)
    primitive = F.when(is_union, first).otherwise(F.from_json(F.concat(F.lit("["), avro_type_text, F.lit("]")), "ARRAY<STRING>")[0])
    mapping = F.create_map(*[x for k, v in AVRO_TO_SPARK.items() for x in (F.lit(k), F.lit(v))])
    mapped = F.try_element_at(mapping, primitive)
    return F.when(mapped.isNotNull(), mapped).otherwise(
        F.raise_error(F.concat(F.lit("unsupported contract type for field "), field_name, F.lit(": "), avro_type_text))
    )


def schema_fields(schema_versions: DataFrame) -> DataFrame:
    """One row per declared field of every registered contract version."""
    parsed = schema_versions.select(
        "subject", "version", F.from_json("schema_text", _FIELDS_SCHEMA).alias("record")
    )
    fields = parsed.select("subject", "version", F.posexplode("record.fields").alias("pos", "f"))
    return fields.select(
        "subject",
        "version",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("f.name").alias("field"),
        _spark_type_of(F.col("f.type"), F.col("f.name")).alias("spark_type"),
        F.lit(True).alias("nullable"),
        F.col("f.default").alias("default_value"),
    )
