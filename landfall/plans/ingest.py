"""Entry point for spec-driven ingestion of typed source tables into destination tables."""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, fields, replace
from enum import StrEnum

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.times import to_micros, utc
from landfall.operators.changes import ChangeOrder
from landfall.operators.deletes import deletes_from_markers
from landfall.operators.filters import TableFilter
from landfall.operators.rejects import REASON, is_rejected
from landfall.operators.snapshots import snapshot_numbers
from landfall.plans.checkpoints import Backfill, Checkpoint
from landfall.plans.concurrency import ConcurrentActions
from landfall.plans.loads import Load, SyncJob
from landfall.sinks import destinations
from landfall.sinks.tables import Transform, Warehouse
from landfall.sources.landing import DELIVERY_COLUMNS, SYNC_RUN

# Column that records which batch of a capped backfill loaded the row.
BATCH = "batch_no"

_TABLE_SUFFIXES = ("", "_rejects", "_changes", "_cursors")


class Mode(StrEnum):
    """A source table's ingestion mode, which determines how its destination is written."""

    APPEND = "append"
    CDC = "cdc"
    CDC_WITH_DELETES = "cdc_with_deletes"
    SNAPSHOT = "snapshot"


class InvalidSpec(ValueError):
    """Raised when the spec fails validation, before anything is written."""


@dataclass(frozen=True)
class SourceTable:
    """A source table and its ingestion metadata.

    Attributes:
        read: Returns a batch DataFrame with a `sync_run` column, or a streaming DataFrame.
            Snapshots must be batch.
        sequence: The column that orders changes. In snapshot mode it holds the snapshot number;
            if omitted, each read is treated as a new snapshot.
        ties: Tiebreaker columns for changes with the same sequence value.
        deleted_when: A SQL predicate that identifies deletes.
        deleted_at: A SQL expression for the sequence of deletes, if it differs from that of upserts.
        untracked: Ingestion metadata columns, whose changes do not create a new version.
        allowed: The allowed values for a spec's `one_of` option, per column.
        sequence_optional: Whether to keep rows with a null sequence. Any row with a sequence
            takes precedence over them.
        as_version: A transform applied to changes before they are written to a history table.
    """

    read: Callable[[], DataFrame]
    mode: Mode = Mode.CDC
    keys: Sequence[str] = ()
    sequence: str | None = None
    ties: Sequence[str] = ()
    deleted_when: str | None = None
    deleted_at: str | None = None
    untracked: Sequence[str] = DELIVERY_COLUMNS
    allowed: Mapping[str, Collection[object]] = field(default_factory=dict)
    sequence_optional: bool = False
    as_version: Transform = lambda df: df


@dataclass(frozen=True)
class TableSpec:
    """Configuration for one destination table. Unset values default to those of the source table.

    `history` keeps every version instead of only the latest. `start` (ISO 8601 for dates and
    timestamps) is the inclusive lower bound on the sequence; after the first load, the checkpoint
    takes precedence. `batch_cap` loads that many rows per batch, oldest first and including ties,
    and adds a `batch_no` column.
    """

    source: str
    destination: str | None = None
    mode: Mode | str | None = None
    keys: Sequence[str] | None = None
    sequence: str | None = None
    history: bool = False
    options: TableFilter = field(default_factory=TableFilter)
    start: object | None = None
    batch_cap: int | None = None

    @classmethod
    def from_mapping(cls, config: Mapping[str, object]) -> "TableSpec":
        """Build a spec from a parsed JSON object whose keys match the field names."""
        if unknown_keys := set(config) - {
            spec_field.name for spec_field in fields(cls)
        }:
            raise InvalidSpec(f"Unknown settings {sorted(unknown_keys)}")
        try:
            return cls(
                **{**config, "options": TableFilter(**config.get("options", {}))}
            )
        except TypeError as error:
            raise InvalidSpec(str(error)) from error


@dataclass(frozen=True)
class Flow:
    """A table spec resolved and validated against its source."""

    destination: str
    table: SourceTable
    rows: DataFrame
    wanted: Column
    history: bool
    settings: str
    backfill: Backfill


def ingest(
    sources: Mapping[str, SourceTable],
    spec: Sequence[TableSpec | Mapping[str, object]],
    warehouse: Warehouse,
    max_batches: int | None = None,
) -> list[Flow]:
    """Validate the whole spec, then load all destination tables concurrently.

    Each destination has its own checkpoint, so a rerun only processes outstanding work.
    `max_batches` limits the number of batches that each capped backfill loads in this call.
    """
    table_specs = [
        TableSpec.from_mapping(entry) if isinstance(entry, Mapping) else entry
        for entry in spec
    ]
    if not table_specs:
        raise InvalidSpec("The spec names no table")
    flows = [
        _resolve_flow(table_spec, sources, warehouse) for table_spec in table_specs
    ]
    table_names = [
        flow.destination + suffix for flow in flows for suffix in _TABLE_SUFFIXES
    ]
    if duplicates := {name for name in table_names if table_names.count(name) > 1}:
        raise InvalidSpec(f"Several tables would be written to {sorted(duplicates)}")
    with ConcurrentActions(warehouse.spark) as actions:
        for flow in flows:
            if flow.table.mode is Mode.SNAPSHOT:
                actions.start(_load_snapshots, flow, warehouse)
            else:
                actions.start(_load_increments, flow, warehouse, max_batches)
    return flows


def _resolve_flow(
    table_spec: TableSpec, sources: Mapping[str, SourceTable], warehouse: Warehouse
) -> Flow:
    if table_spec.source not in sources:
        raise InvalidSpec(f"Unknown source table {table_spec.source!r}")
    source_table = sources[table_spec.source]
    destination = table_spec.destination or table_spec.source
    try:
        warehouse.table(destination)
        keys = (
            [table_spec.keys] if isinstance(table_spec.keys, str) else table_spec.keys
        )
        table = replace(
            source_table,
            mode=Mode(table_spec.mode or source_table.mode),
            keys=keys or source_table.keys,
            sequence=table_spec.sequence or source_table.sequence,
        )
        df = table.read()
        row_filter = table_spec.options.condition(table.allowed)
        _validate_table(table, df.where(row_filter), table_spec.history)
        settings = _settings(table, table_spec)
        backfill = _build_backfill(table, df, table_spec)
        Checkpoint(warehouse, destination, settings, df.isStreaming).check()
    except (ValueError, AnalysisException) as error:
        raise InvalidSpec(f"{destination}: {error}") from error
    return Flow(
        destination, table, df, row_filter, table_spec.history, settings, backfill
    )


def _build_backfill(
    table: SourceTable, df: DataFrame, table_spec: TableSpec
) -> Backfill:
    start = table_spec.start
    batch_cap = table_spec.batch_cap
    if start is None and batch_cap is None:
        return Backfill(table.sequence)
    if table.mode is Mode.SNAPSHOT or df.isStreaming or table.sequence is None:
        raise ValueError(
            "a start or a batch cap needs a batch of increments with a sequence"
        )
    if batch_cap is not None and not (isinstance(batch_cap, int) and batch_cap > 0):
        raise ValueError("a batch must admit at least one row")
    sequence_type = df.select(table.sequence).dtypes[0][1]
    if start is not None and sequence_type in ("timestamp", "date"):
        start = (
            to_micros(utc(str(start)))
            if sequence_type == "timestamp"
            else str(utc(str(start)).date())
        )
    return Backfill(table.sequence, start, batch_cap)


def _settings(table: SourceTable, table_spec: TableSpec) -> str:
    """Serialize the settings that cannot change after loading, since existing rows would not reflect them."""
    resolved_spec = replace(
        table_spec, mode=table.mode, keys=table.keys, sequence=table.sequence
    )
    mutable_fields = ("destination", "start", "batch_cap")
    immutable_settings = {
        name: value
        for name, value in asdict(resolved_spec).items()
        if name not in mutable_fields
    }
    return json.dumps(immutable_settings, sort_keys=True, default=str)


def _validate_table(table: SourceTable, df: DataFrame, track_history: bool) -> None:
    if table.mode is Mode.SNAPSHOT and df.isStreaming:
        raise ValueError("a snapshot cannot be read from a stream")
    if (
        table.mode is not Mode.SNAPSHOT
        and not df.isStreaming
        and SYNC_RUN not in df.columns
    ):
        raise ValueError(f"an incremental batch source needs a {SYNC_RUN} column")
    if table.mode is Mode.APPEND:
        if track_history:
            raise ValueError("an append-only table has no versions")
        return
    if not table.keys:
        raise ValueError(f"mode {table.mode} needs keys")
    if table.mode is not Mode.SNAPSHOT and table.sequence is None:
        raise ValueError(f"mode {table.mode} needs a sequence")
    if table.mode is Mode.CDC_WITH_DELETES and table.deleted_when is None:
        raise ValueError("the source does not report deletes")
    # The select raises an AnalysisException if any configured column does not exist.
    selected_df = df.select(*table.keys, *table.ties, *filter(None, [table.sequence]))
    if (
        table.mode is Mode.SNAPSHOT
        and table.sequence
        and selected_df.dtypes[-1][1] not in ("int", "bigint")
    ):
        raise ValueError("snapshots must be numbered by an integer column")


def _load_increments(flow: Flow, warehouse: Warehouse, max_batches: int | None) -> None:
    table, backfill = flow.table, flow.backfill
    order = ChangeOrder(table.keys, table.sequence, table.ties)
    has_cursor = backfill.start is not None or backfill.batch_cap is not None
    required_cols = [] if table.mode is Mode.APPEND else list(table.keys)
    if flow.history or ((required_cols or has_cursor) and not table.sequence_optional):
        required_cols.append(table.sequence)

    def process_load(load: Load) -> None:
        df = (
            load.accept(load.rows, *required_cols)
            if required_cols or REASON in load.rows.columns
            else load.rows
        )
        tracked_cols = (
            order.payload(df.drop(*table.untracked)) if flow.history else None
        )
        if backfill.batch_cap:
            df = df.withColumn(BATCH, F.lit(load.number))
        if table.mode is Mode.APPEND:
            load.append(flow.destination, df)
        elif flow.history:
            load.record_history(
                flow.destination, table.as_version(df), order, tracked_cols
            )
        else:
            load.upsert(flow.destination, df, order)
        if has_cursor:
            load.advance_cursors(df, table.sequence)

    source_df = flow.rows.where(flow.wanted | is_rejected(flow.rows))
    if table.mode is Mode.CDC_WITH_DELETES:
        deleted_at = (
            F.expr(table.deleted_at) if table.deleted_at else F.col(table.sequence)
        )
        source_df = deletes_from_markers(
            source_df, order, F.expr(table.deleted_when), deleted_at
        )
    job = SyncJob(
        flow.destination, process_load, settings=flow.settings, backfill=backfill
    )
    job.run(source_df, warehouse, max_batches)


def _load_snapshots(flow: Flow, warehouse: Warehouse) -> None:
    checkpoint_id = Checkpoint(
        warehouse, flow.destination, flow.settings, is_streaming=False
    ).claim()
    target = warehouse.table(flow.destination)
    df, keys, snapshot_col = flow.rows, flow.table.keys, flow.table.sequence
    last_loaded = target.last_load()
    if snapshot_col is None:
        snapshot_col, pending_snapshots = "_snapshot_no", [(last_loaded or 0) + 1]
        df = df.withColumn(snapshot_col, F.lit(pending_snapshots[0]))
    else:
        available_snapshots = snapshot_numbers(df, snapshot_col)
        pending_snapshots = [
            n for n in available_snapshots if last_loaded is None or n > last_loaded
        ]
        if flow.history:
            destinations.validate_snapshot_order(target, available_snapshots)
    if not pending_snapshots and last_loaded is not None:
        return
    snapshots_to_load = pending_snapshots if flow.history else pending_snapshots[-1:]

    def process_load(load: Load) -> None:
        valid_df = load.accept(load.rows, *keys)
        # The target's last load number acts as the checkpoint, so the rejects must be written first.
        load.report_rejects()
        load.wait()
        if flow.history:
            tracked_df = valid_df.drop(
                *(name for name in flow.table.untracked if name != snapshot_col)
            )
            destinations.append_snapshots(
                target, tracked_df, keys, snapshot_col, snapshots_to_load
            )
        else:
            destinations.apply_snapshot(
                target, load.number, valid_df.drop(snapshot_col), keys
            )

    # Filter only after selecting snapshots: a snapshot with no matching rows must still delete every key.
    filtered_df = df.where(
        F.col(snapshot_col).isin(snapshots_to_load) & (flow.wanted | is_rejected(df))
    )
    Load(
        flow.destination,
        max(snapshots_to_load, default=-1),
        filtered_df,
        warehouse,
        checkpoint_id,
    ).perform(process_load)
