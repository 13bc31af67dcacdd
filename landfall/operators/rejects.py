"""Flagging and filtering of rows that cannot be loaded.

Rejected rows stay in the same DataFrame as valid rows, flagged with a `reject_reason`, until a job
splits them out. This way the input is parsed once for both the target table and the reject report.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.basics import column

REASON = "reject_reason"
# The raw, untyped record. Retained on rejected rows for troubleshooting and dropped from valid ones.
RAW = "raw_record"


def flag_rejected(df: DataFrame, reason: Column) -> DataFrame:
    """Flag rows as rejected where `reason` is not null. An existing reason takes precedence."""
    return df.withColumn(
        REASON, F.coalesce(REASON, reason) if REASON in df.columns else reason
    )


def flag_missing(df: DataFrame, *required_cols: str) -> DataFrame:
    """Flag rows as rejected where any required column is null."""
    reasons = [
        F.when(F.isnull(name), f"missing or unreadable {name}")
        for name in required_cols
    ]
    return flag_rejected(df, F.coalesce(*reasons, F.lit(None).cast("string")))


def is_rejected(df: DataFrame) -> Column:
    """Return a boolean column that is true for the rejected rows of `df`."""
    return F.isnotnull(REASON) if REASON in df.columns else F.lit(False)


def drop_rejected(df: DataFrame) -> DataFrame:
    """Filter out rejected rows and drop the reject reason and raw record columns."""
    return df.where(~is_rejected(df)).drop(REASON, RAW)


def reject_payload(df: DataFrame) -> Column:
    """Serialize a rejected row, excluding its reason, to a JSON string. Return null for valid rows."""
    payload = F.struct(*(column(name) for name in df.columns if name != REASON))
    return F.when(F.isnotnull(REASON), F.to_json(payload, {"timeZone": "UTC"}))
