"""Avro record schemas from a schema registry table, flattened to Spark column types.

The registry holds one row per (subject, version) with the schema as JSON text. The
flattening runs as Spark expressions, so a registry of any size is handled the same way;
only the chosen subject's field list (a handful of rows) reaches the driver, to build the
``StructType`` a reader needs.

Type rules: a union takes its member other than ``"null"`` (the first member when neither
is ``"null"``); an object takes its ``logicalType``; a bare name is itself. Every column is
nullable, whatever the contract says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Avro type names accepted in a contract and the Spark SQL types they become.
AVRO_TO_SPARK = {
    "string": "string",
    "int": "int",
    "long": "bigint",
    "boolean": "boolean",
    "double": "double",
    "float": "float",
    "date": "date",
    "timestamp-millis": "timestamp",
}

_SPARK_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
    "float": T.FloatType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}

_FIELDS = "struct<fields: array<struct<name: string, type: string>>>"


class UnsupportedContractType(ValueError):
    """A contract field has a type this library does not load."""


def _resolve(type_text: Column) -> Column:
    """Avro type name of one field type given as JSON text (or a bare name)."""
    members = F.from_json(type_text, "array<string>")
    non_null = F.filter(members, lambda m: m != F.lit("null"))
    member = F.when(type_text.startswith("["), F.coalesce(non_null[0], members[0])).otherwise(type_text)
    return F.when(member.startswith("{"), F.get_json_object(member, "$.logicalType")).otherwise(member)


def latest_versions(contracts: DataFrame) -> DataFrame:
    """The highest version of each subject: one aggregate, no join."""
    return contracts.groupBy("subject").agg(
        F.max("version").alias("version"), F.max_by("schema_json", "version").alias("schema_json")
    )


def contract_fields(contracts: DataFrame) -> DataFrame:
    """One row per field of the latest schema of each subject.

    Columns: subject, version, position (from 1), field_name as written, spark_type (NULL
    for a type outside :data:`AVRO_TO_SPARK`), avro_type and nullable (always true).
    """
    mapping = F.create_map(*[x for k, v in AVRO_TO_SPARK.items() for x in (F.lit(k), F.lit(v))])
    parsed = latest_versions(contracts).select(
        "subject", "version", F.posexplode(F.from_json("schema_json", _FIELDS)["fields"]).alias("pos", "field")
    )
    avro = _resolve(F.col("field.type"))
    return parsed.select(
        "subject",
        "version",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("field.name").alias("field_name"),
        mapping[avro].alias("spark_type"),
        avro.alias("avro_type"),
        F.lit(True).alias("nullable"),
    )


def contract_schema(contracts: DataFrame, subject: str) -> T.StructType:
    """``StructType`` of the latest schema registered for ``subject``.

    Raises :class:`UnsupportedContractType` before any data is read when a field's type is
    not supported, and ``LookupError`` when the subject is unknown.
    """
    rows = (
        contract_fields(contracts.where(F.col("subject") == F.lit(subject)))
        .select("position", "field_name", "spark_type", "avro_type")
        .orderBy("position")
        .collect()
    )
    if not rows:
        raise LookupError(f"no contract registered for subject {subject!r}")
    bad = [(r.field_name, r.avro_type) for r in rows if r.spark_type is None]
    if bad:
        raise UnsupportedContractType(f"unsupported types in contract {subject!r}: {bad}")
    return T.StructType([T.StructField(r.field_name, _SPARK_TYPES[r.spark_type], True) for r in rows])
