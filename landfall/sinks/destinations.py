"""Idempotent table write strategies. Reapplying a load leaves the table unchanged."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from landfall.functions.times import EPOCH
from landfall.operators.changes import (
    ChangeOrder,
    build_change_feed,
    compare_states,
    get_latest_changes,
)
from landfall.operators.history import build_version_history
from landfall.operators.incremental import (
    CURSOR,
    merge_spans,
    cursors_before_gaps,
    next_cursors,
    summarize_runs,
)
from landfall.operators.joins import union_by_name
from landfall.operators.snapshots import (
    get_latest_listings,
    deduplicate_snapshot,
    snapshot_history,
)
from landfall.sinks.layouts import PartitionLayout
from landfall.sinks.tables import Table
from landfall.sources.landing import SYNC_RUN


def upsert(
    table: Table,
    load: int,
    changes: DataFrame,
    order: ChangeOrder,
    layout: PartitionLayout | None = None,
) -> None:
    """Merge upserts and deletes into a latest-state table, retaining deletes as tombstones.

    The layout defaults to hash partitioning on the keys and must depend only on the keys.
    """
    layout = layout or PartitionLayout(order.keys)
    table.merge(
        changes,
        layout,
        lambda rows: get_latest_changes(rows, order),
        load,
        layout.keys == order.keys,
    )


def record_history(
    table: Table,
    load: int,
    changes: DataFrame,
    order: ChangeOrder,
    log: Table,
    tracked: Sequence[Column | str] | None = None,
) -> None:
    """Apply changes to a history table.

    A late-arriving change can fall between two identical changes already collapsed into one version,
    so all changes are kept in `log` and the history of each affected key is rebuilt from it.
    """
    log.append(changes, load, PartitionLayout(order.keys))
    table.update(
        changes,
        order.keys,
        lambda affected: build_version_history(affected.of(log), order, tracked),
        load,
    )


def apply_snapshot(
    table: Table, load: int, snapshot: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Overwrite a table with a deduplicated full snapshot and return each key's `change_type`."""
    previous_df = table.stored()
    current_df = table.replace(deduplicate_snapshot(snapshot, keys), load).read()
    return compare_states(
        current_df.limit(0) if previous_df is None else previous_df, current_df, keys
    )


def append_snapshots(
    table: Table,
    snapshots: DataFrame,
    keys: Sequence[str],
    version_col: str,
    versions: Sequence[int],
) -> None:
    """Add the snapshots in `versions` to a history table, skipping those already recorded.

    Out-of-order snapshots are rejected because their position in the history can no longer be determined.
    """
    last_version = table.last_load()
    pending_versions = [v for v in versions if last_version is None or v > last_version]
    validate_snapshot_order(table, versions)
    if pending_versions or last_version is None:
        for start, end in merge_spans((v, v) for v in pending_versions):
            table.mark("snapshots", f"{start}_{end}")
        history_df = snapshot_history(
            snapshots, keys, version_col, pending_versions, table.stored()
        )
        table.replace(history_df, max(pending_versions, default=-1))


def validate_snapshot_order(table: Table, versions: Sequence[int]) -> None:
    """Raise `ValueError` if any of `versions` is at or before the last load but was never recorded."""
    recorded_spans = [
        tuple(map(int, span.split("_"))) for span in table.marks("snapshots")
    ]
    last_version = table.last_load()
    past_versions = (
        v for v in versions if last_version is not None and v <= last_version
    )
    if late := [
        v
        for v in past_versions
        if not any(start <= v <= end for start, end in recorded_spans)
    ]:
        raise ValueError(
            f"Snapshots {late} came after snapshot {last_version}; load the history into a new table"
        )


def relist(
    table: Table, load: int, rows: DataFrame, order: ChangeOrder, listings: DataFrame
) -> None:
    """Replace the rows in each scope, such as an account, with those from its latest listing.

    `listings` holds the scope columns and `order.sequence` for every listing that was read. Its rows
    are stored as tombstones so that an empty listing also clears its scope.
    """
    scope_cols = [name for name in listings.columns if name != order.sequence]
    changes = build_change_feed(rows, listings)
    table.merge(
        changes,
        PartitionLayout(scope_cols),
        lambda df: get_latest_listings(df, scope_cols, order),
        load,
    )


def advance_cursors(
    table: Table,
    load: int,
    increment: DataFrame,
    position: Column | str,
    per: Sequence[str] = (),
    cap: object | None = None,
) -> DataFrame:
    """Advance each scope's stored `cursor` past an incremental batch and return the cursor updates."""
    updates_df = next_cursors(table.stored(before=load), increment, position, per, cap)
    table.replace(updates_df.select(*per, F.col("new_cursor").alias(CURSOR)), load)
    return updates_df


def advance_cursors_to_gaps(
    table: Table,
    load: int,
    increment: DataFrame,
    position: Column | str,
    per: Sequence[str],
    cap: object | None,
    gaps: DataFrame,
    runs: Table,
    requested: Table,
) -> None:
    """Like `advance_cursors`, but stop each cursor before the first run that left a gap in its scope.

    `runs` stores each run's high-water mark, so runs can arrive in any order. Gaps up to the last
    `record_request_cursors` call are ignored because their data has already been requested again.
    """
    runs.append(summarize_runs(increment, gaps, position, [*per, SYNC_RUN], cap), load)
    runs_df = runs.read()
    cutoff_run = requested.last_load()
    if cutoff_run is not None:
        baseline_df = requested.read().select(
            *per, F.lit(cutoff_run).alias(SYNC_RUN), F.col(CURSOR).alias("reached")
        )
        runs_df = union_by_name(
            [runs_df.where(F.col(SYNC_RUN) > cutoff_run), baseline_df]
        )
    table.replace(cursors_before_gaps(runs_df, per, SYNC_RUN), load)


def record_request_cursors(cursors: Table, runs: Table, requested: Table) -> DataFrame:
    """Return the stored cursors and record them as the starting point for runs after the last loaded run."""
    cursors_df = cursors.read()
    runs_df = runs.stored()
    last_run = None if runs_df is None else runs_df.agg(F.max(SYNC_RUN)).first()[0]
    if last_run is not None:
        requested.replace(cursors_df, last_run)
    return cursors_df


def read_stored_cursor(table: Table) -> object | None:
    """Return the value of a single-cursor table, or None if unset. Timestamps are returned in UTC."""
    cursors_df = table.stored()
    if cursors_df is None:
        return None
    if not isinstance(cursors_df.schema[CURSOR].dataType, TimestampType):
        return cursors_df.agg(F.max(CURSOR)).first()[0]
    epoch_micros = cursors_df.agg(F.max(F.unix_micros(CURSOR))).first()[0]
    return (
        None if epoch_micros is None else EPOCH + timedelta(microseconds=epoch_micros)
    )
