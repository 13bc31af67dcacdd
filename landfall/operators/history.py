"""SCD Type 2 history from a change feed: one row per version, valid in `[valid_from, valid_to)`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.basics import is_true
from landfall.operators.changes import (
    DELETED,
    ChangeOrder,
    drop_tombstones,
    tracked_state,
)
from landfall.operators.incremental import to_cursor_position
from landfall.operators.partitions import compute_block_bounds, with_block

VALID_FROM = "valid_from"
VALID_TO = "valid_to"


def build_version_history(
    changes: DataFrame,
    order: ChangeOrder,
    tracked: Sequence[Column | str] | None = None,
    bounds: Sequence | None = None,
) -> DataFrame:
    """Return the upserts that start a new version, each with its validity range.

    Changes are deduplicated by key and sequence. An upsert starts a new version unless the current
    one has the same `tracked` values, which default to all columns not named in `order`. The next
    version or a delete closes it; until then, `valid_to` is null.

    To handle skewed keys, changes are shuffled once by key and sequence block, then deduplicated and
    compared with adjacent rows within each block. Only the first and last change of each block are
    shuffled again. Block `bounds` are `to_cursor_position` values and are sampled if not provided.
    """
    state = tracked_state(
        changes, order.payload(changes) if tracked is None else tracked
    )
    if DELETED in changes.columns:
        state = F.when(~is_true(DELETED), state)

    valid_df = changes.dropna(subset=order.required)
    position = to_cursor_position(valid_df, order.sequence)
    if bounds is None:
        bounds = compute_block_bounds(valid_df, position)
    blocked_df = with_block(valid_df, "_block", position, bounds).withColumn(
        VALID_FROM, F.col(order.sequence)
    )
    dedup_window = Window.partitionBy(*order.keys, "_block").orderBy(
        VALID_FROM, *order.tie_breaks(changes)
    )
    deduped_df = (
        blocked_df.withColumn(
            "_tied", F.equal_null(F.lag(VALID_FROM).over(dedup_window), VALID_FROM)
        )
        .where("NOT _tied")
        .withColumn("_state", state)
    )
    versions_df = _changes_within_blocks(deduped_df, order.keys)
    if bounds:
        is_boundary = F.col("_first") | F.isnull(VALID_TO)
        versions_df = versions_df.where(~is_boundary).unionByName(
            _link_blocks(versions_df.where(is_boundary), order.keys)
        )
    return drop_tombstones(versions_df).drop(
        "_state", "_block", "_tied", "_first", "_repeats"
    )


def _changes_within_blocks(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep each block's first row and state changes, setting `valid_to` from the next retained row."""
    block_window = Window.partitionBy(*keys, "_block").orderBy(VALID_FROM)
    flagged_df = df.withColumns(
        {
            "_first": F.isnull(F.lag(VALID_FROM).over(block_window)),
            "_repeats": F.equal_null(F.lag("_state").over(block_window), "_state"),
        }
    )
    return flagged_df.where("_first OR NOT _repeats").withColumn(
        VALID_TO, F.lead(VALID_FROM).over(block_window)
    )


def _link_blocks(boundary_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop each block's first row if its state is unchanged, and close its last row at the next change."""
    key_window = Window.partitionBy(*keys).orderBy(VALID_FROM)
    is_unchanged = F.col("_first") & F.equal_null(
        F.lag("_state").over(key_window), "_state"
    )
    changes_at = F.expr(f"IF(_repeats, {VALID_TO}, {VALID_FROM})")
    return (
        boundary_df.withColumn("_repeats", is_unchanged)
        .where(F.isnotnull(changes_at))
        .withColumn(VALID_TO, F.coalesce(VALID_TO, F.lead(changes_at).over(key_window)))
        .where("NOT _repeats")
    )
