"""Incremental load jobs that can be stopped and resumed at any point.

A job runs as a series of numbered loads. Each load's input is checkpointed before any write, so an
interrupted load is retried with the same input and number. Retries are idempotent: tables that
have already committed that load number skip it.
"""

import logging
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.changes import ChangeOrder
from landfall.operators.joins import union_by_name
from landfall.operators.rejects import (
    RAW,
    REASON,
    drop_rejected,
    reject_payload,
    flag_rejected,
    flag_missing,
    is_rejected,
)
from landfall.plans.checkpoints import Backfill, Checkpoint, CheckpointMismatch
from landfall.plans.concurrency import ConcurrentActions
from landfall.session import materialize
from landfall.sinks import destinations
from landfall.sinks.layouts import PartitionLayout
from landfall.sinks.tables import Partitions, Table, AffectedKeys, Transform, Warehouse
from landfall.sources.landing import read_landing
from landfall.streaming.running import run_available_now

_log = logging.getLogger(__name__)


class Load:
    """One batch of input `rows` and the writes derived from it.

    Writes start immediately and run concurrently. Call `wait` before reading their output.
    `owner` is the ID of the checkpoint that assigned the load number.
    """

    def __init__(
        self, job: str, number: int, rows: DataFrame, warehouse: Warehouse, owner: str
    ) -> None:
        self.job = job
        self.number = number
        self.rows = rows
        self.warehouse = warehouse
        self.started_at = datetime.now(UTC)
        self._owner = owner
        self._writes = ConcurrentActions(warehouse.spark)
        self._cleanup = ExitStack()
        self._rejects: list[DataFrame] = []

    def perform(self, step: Callable[["Load"], None]) -> None:
        """Run a job's step, write its rejected records, and wait for all writes."""
        _log.info("Starting load %d of %s", self.number, self.job)
        with self._cleanup, self._writes:
            step(self)
            self.report_rejects()

    def keep(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame shared by several writes until the load ends."""
        self._cleanup.callback(df.persist().unpersist)
        return df

    def screen(self, df: DataFrame, *required_cols: str) -> DataFrame:
        """Flag records missing a value in `required_cols`, and queue all flagged records as rejects.

        Records parsed from raw text are cached so that they are parsed only once. For plain
        columns, another pruned scan is cheaper than caching.
        """
        flagged_df = flag_missing(df, *required_cols)
        validated_df = flagged_df.withColumn("_evidence", reject_payload(flagged_df))
        if RAW in df.columns:
            validated_df = self.keep(validated_df.drop(RAW))
        rejected_df = validated_df.where(is_rejected(validated_df))
        self._rejects.append(rejected_df.selectExpr(REASON, "_evidence AS record"))
        return validated_df.drop("_evidence")

    def accept(self, df: DataFrame, *required_cols: str) -> DataFrame:
        """Validate records with `screen` and return only the valid ones."""
        return drop_rejected(self.screen(df, *required_cols))

    def reject(self, df: DataFrame, reason: str) -> None:
        """Queue every record in `df` as a reject."""
        self.screen(flag_rejected(df, F.lit(reason)))

    def report_rejects(self) -> None:
        """Append the queued rejects and their reasons to the `JOB_rejects` table."""
        if self._rejects:
            self.append(f"{self.job}_rejects", union_by_name(self._rejects))
            self._rejects = []

    def append(
        self, table: str, rows: DataFrame, layout: PartitionLayout | None = None
    ) -> None:
        """Add rows to an append-only table."""
        self._writes.start(self._target(table).append, rows, self.number, layout)

    def replace(
        self,
        table: str,
        rows: DataFrame,
        layout: PartitionLayout | None = None,
        partitions: Partitions = None,
    ) -> None:
        """Overwrite a table or the given partitions."""
        self._writes.start(
            self._target(table).replace, rows, self.number, layout, partitions
        )

    def update(
        self,
        table: str,
        affected_df: DataFrame,
        keys: Sequence[str],
        rebuild_fn: Callable[[AffectedKeys], DataFrame],
        layout: PartitionLayout | None = None,
    ) -> None:
        """Recompute a derived table's rows for the affected keys; see `Table.update`."""
        self._writes.start(
            self._target(table).update,
            affected_df,
            keys,
            rebuild_fn,
            self.number,
            layout,
        )

    def merge(
        self,
        table: str,
        changes_df: DataFrame,
        keys: Sequence[str],
        merge_fn: Transform,
    ) -> None:
        """Merge changes into a table using a custom merge function; see `Table.merge`."""
        self._writes.start(
            self._target(table).merge,
            changes_df,
            PartitionLayout(keys),
            merge_fn,
            self.number,
        )

    def upsert(
        self,
        table: str,
        changes_df: DataFrame,
        order: ChangeOrder,
        layout: PartitionLayout | None = None,
    ) -> None:
        """Merge upserts and deletes into a latest-state table."""
        self._apply(table, destinations.upsert, changes_df, order, layout)

    def record_history(
        self,
        table: str,
        changes_df: DataFrame,
        order: ChangeOrder,
        tracked_cols: Sequence[Column | str] | None = None,
    ) -> None:
        """Write upserts and deletes to a history table and its change log, `TABLE_changes`."""
        change_log = self._target(f"{table}_changes")
        self._apply(
            table,
            destinations.record_history,
            changes_df,
            order,
            change_log,
            tracked_cols,
        )

    def relist(
        self, table: str, rows: DataFrame, order: ChangeOrder, listings_df: DataFrame
    ) -> None:
        """Replace the rows of each scope that has a new listing; see `destinations.relist`."""
        self._apply(table, destinations.relist, rows, order, listings_df)

    def advance_cursors(
        self,
        batch_df: DataFrame,
        position: Column | str,
        scope_cols: Sequence[str] = (),
        cap: object | None = None,
        gaps: DataFrame | None = None,
    ) -> None:
        """Advance the cursors in the `JOB_cursors` table, which tell the extractor where to resume.

        `gaps` holds the scope and sync run of each failed request. The cursor of an affected scope
        does not advance until the missing data has been requested again.
        """
        args = batch_df, position, scope_cols, cap
        if gaps is None:
            self._apply(f"{self.job}_cursors", destinations.advance_cursors, *args)
        else:
            state_tables = self._target(f"{self.job}_runs"), self.warehouse.table(
                f"{self.job}_requested"
            )
            self._apply(
                f"{self.job}_cursors",
                destinations.advance_cursors_to_gaps,
                *args,
                gaps,
                *state_tables,
            )

    def wait(self) -> None:
        """Wait for the writes started so far."""
        self._writes.wait()

    def _target(self, name: str) -> Table:
        """Claim and return the target table. One owned by another checkpoint could silently skip the load."""
        table = self.warehouse.table(name)
        if not table.claim(self._owner):
            raise CheckpointMismatch(
                f"{name} was not loaded from the checkpoint of {self.job}: "
                "that was lost, or another job writes to the table"
            )
        return table

    def _apply(
        self, table: str, write_fn: Callable[..., object], *args: object
    ) -> None:
        self._writes.start(write_fn, self._target(table), self.number, *args)


@dataclass(frozen=True)
class SyncJob:
    """A named incremental job that calls `step` to process and write each load.

    `source` is the job's landing table, and `where` is a SQL predicate that filters its input.
    `settings` holds the configuration that must not change after the first load.
    """

    name: str
    step: Callable[[Load], None]
    source: str | None = None
    where: str = "true"
    settings: str = ""
    backfill: Backfill | None = None

    def run(
        self, landing_df: DataFrame, warehouse: Warehouse, max_loads: int | None = None
    ) -> None:
        """Load the rows of `landing_df` that this job has not yet loaded into `warehouse`.

        Streaming input is tracked by its checkpoint, and all available data is processed. Batch
        input is tracked by `sync_run`: runs may arrive out of order or more than once, but each
        must be complete when passed in. A backfill stops after `max_loads` batches and resumes on
        the next call.
        """
        landing_df = landing_df.where(self.where)
        checkpoint = Checkpoint(
            warehouse, self.name, self.settings, landing_df.isStreaming
        )
        checkpoint_id = checkpoint.claim()

        def process_batch(rows: DataFrame, number: int) -> None:
            Load(self.name, number, rows, warehouse, checkpoint_id).perform(self.step)

        if landing_df.isStreaming:
            run_available_now(
                landing_df.writeStream.foreachBatch(process_batch), checkpoint.uri
            )
        else:
            for number, rows in islice(
                checkpoint.pending_loads(landing_df, self.backfill), max_loads
            ):
                process_batch(rows, number)
                checkpoint.finish(number)

    def run_live(self, source_df: DataFrame, warehouse: Warehouse) -> None:
        """Like `run`, but first materialize a batch from a live service so it is fetched only once."""
        self.run(materialize(source_df, "fetched"), warehouse)

    def run_fresh(self, spark: SparkSession, landing_folder: str) -> Warehouse:
        """Load the job's landing table into a new scratch warehouse in the shared folder."""
        warehouse = Warehouse.scratch(spark)
        self.run(read_landing(spark, landing_folder, self.source), warehouse)
        return warehouse
