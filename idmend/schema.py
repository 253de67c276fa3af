"""Column names and types of the three customer-system tables, and a schema check."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The fourteen columns of a customer record, in table order.
CUSTOMER_COLUMNS: tuple[str, ...] = (
    "pk",
    "customer_id",
    "name",
    "customer_type",
    "national_id",
    "personal_code",
    "reg_place",
    "reg_no",
    "legal_account",
    "legal_bank",
    "cert_place",
    "cert_no",
    "natural_account",
    "natural_bank",
)

CUSTOMER_SCHEMA = StructType(
    [
        StructField(c, LongType() if c == "pk" else IntegerType() if c == "customer_type" else StringType())
        for c in CUSTOMER_COLUMNS
    ]
)

CHANGE_COLUMNS: tuple[str, ...] = ("change_id", "pk", "op", "changed_at", "received_at") + CUSTOMER_COLUMNS[1:]

CHANGE_SCHEMA = StructType(
    [
        StructField("change_id", LongType()),
        StructField("pk", LongType()),
        StructField("op", StringType()),
        StructField("changed_at", TimestampType()),
        StructField("received_at", TimestampType()),
    ]
    + list(CUSTOMER_SCHEMA.fields[1:])
)

REVIEW_SCHEMA = StructType(
    [
        StructField("review_id", LongType()),
        StructField("pk", LongType()),
        StructField("proposed_national_id", StringType()),
        StructField("how", StringType()),
        StructField("stage", IntegerType()),
        StructField("verdict", StringType()),
        StructField("reviewer", StringType()),
        StructField("reviewed_at", TimestampType()),
        StructField("comment", StringType()),
    ]
)

# The output of every backfill job.
FILLED_SCHEMA = StructType(
    [
        StructField("pk", LongType()),
        StructField("national_id", StringType()),
        StructField("how", StringType()),
        StructField("stage", IntegerType()),
    ]
)

_SAFE_CASTS: dict[type, tuple[type, ...]] = {
    LongType: (LongType, IntegerType),
    IntegerType: (IntegerType, LongType),
    StringType: (StringType,),
    TimestampType: (TimestampType,),
    BooleanType: (BooleanType,),
}


class SchemaError(ValueError):
    """Raised when a source lacks a required column or carries an incompatible type."""


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: check names and types, cast, and keep column order.

    Integral widenings and narrowings are allowed (a source may store the type code as
    bigint); anything else is rejected rather than silently cast, so that identifiers
    stored as numbers (which lose leading zeros) are caught at the door.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaError(f"missing columns: {', '.join(missing)}")
    bad = []
    for field in schema.fields:
        allowed = _SAFE_CASTS.get(type(field.dataType), (type(field.dataType),))
        if not isinstance(present[field.name], allowed):
            bad.append(f"{field.name} is {present[field.name].simpleString()}, wanted {field.dataType.simpleString()}")
    if bad:
        raise SchemaError("; ".join(bad))
    return df.select([_cast(field.name, present[field.name], field.dataType) for field in schema.fields])


def _cast(name: str, have: DataType, want: DataType):
    column = F.col(name)
    return column if have == want else column.cast(want).alias(name)
