"""Build tombstones from archive flags, history logs and inline delete markers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.basics import is_true
from landfall.operators.changes import DELETED, ChangeOrder


def deletes_from_archive(
    records: DataFrame, order: ChangeOrder, archived_col: str, archived_at_col: str
) -> DataFrame:
    """Return deletes for archived records, sequenced by archive time or, if null, their last change."""
    sequence = F.coalesce(archived_at_col, order.sequence).alias(order.sequence)
    return records.where(F.col(archived_col)).select(*order.keys, sequence, *order.ties)


def deletes_from_log(log_df: DataFrame, order: ChangeOrder) -> DataFrame:
    """Deduplicate the deletes in a history log, keeping the earliest for each key."""
    return (
        log_df.dropna(subset=order.required)
        .groupBy(*order.keys)
        .agg(F.min(order.sequence).alias(order.sequence))
    )


def deletes_from_markers(
    feed: DataFrame, order: ChangeOrder, is_delete: Column, deleted_at: Column
) -> DataFrame:
    """Mark the feed's rows that match `is_delete` as tombstones, sequenced by `deleted_at`."""
    sequence = F.when(is_delete, deleted_at).otherwise(F.col(order.sequence))
    root_col, _, nested_path = order.sequence.partition(".")
    resequenced = (
        F.col(root_col).withField(nested_path, sequence) if nested_path else sequence
    )
    return feed.withColumns({DELETED: is_true(is_delete), root_col: resequenced})
