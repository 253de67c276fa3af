"""Per-record classification and the split into recipients and donors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from idmend.functions import MIN_ID_LENGTH, domestic, id_status, name_key


def classify(snapshot: DataFrame, target: str = "national_id", min_length: int = MIN_ID_LENGTH) -> DataFrame:
    """Add ``name_key``, ``domestic`` and ``id_status`` (of ``target``) to every record."""
    return (
        snapshot.withColumn("name_key", name_key("name"))
        .withColumn("domestic", domestic("name_key"))
        .withColumn("id_status", id_status(target, min_length))
    )


def is_recipient(customer_type: int, target: str = "national_id", min_length: int = MIN_ID_LENGTH) -> Column:
    """Domestic records of ``customer_type`` whose ``target`` is null or too short.

    The type test is null-safe, so a record of unknown type is never a recipient and its
    negation is never null: such records are donors.
    """
    value = F.col(target)
    bad_value = value.isNull() | (F.length(value) < F.lit(min_length))
    return F.col("domestic") & F.col("customer_type").eqNullSafe(F.lit(customer_type)) & bad_value


def with_roles(
    classified: DataFrame, customer_type: int, target: str = "national_id", min_length: int = MIN_ID_LENGTH
) -> DataFrame:
    """Label each domestic record 'recipient' or 'donor' for one pipeline; drop the rest.

    Recipients carry ``short`` (false when the value is missing), which orders them:
    missing before short, then by ``pk``. Donors are every other domestic record, of any
    type and with or without a value.
    """
    recipient = is_recipient(customer_type, target, min_length)
    return (
        classified.filter(F.col("domestic"))
        .withColumn("role", F.when(recipient, F.lit("recipient")).otherwise(F.lit("donor")))
        .withColumn("short", F.col(target).isNotNull())
    )


def recipients(classified: DataFrame, customer_type: int, target: str = "national_id", min_length: int = MIN_ID_LENGTH) -> DataFrame:
    """Recipient records of one pipeline."""
    return with_roles(classified, customer_type, target, min_length).filter(F.col("role") == "recipient")


def donors(classified: DataFrame, customer_type: int, target: str = "national_id", min_length: int = MIN_ID_LENGTH) -> DataFrame:
    """Donor records of one pipeline."""
    return with_roles(classified, customer_type, target, min_length).filter(F.col("role") == "donor")
