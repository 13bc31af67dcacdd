"""Maintain latest-state and history tables from a stream of upserts and a stream of deletes.

State is kept in the target table rather than Spark's state store, so it can be queried, and no
watermark limits how late a change may arrive. Rejected rows are written to `TABLE_rejects`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from landfall.operators.changes import ChangeOrder, build_change_feed
from landfall.plans.loads import Load, SyncJob
from landfall.sinks.tables import Warehouse


def maintain_latest(
    upserts: DataFrame,
    deletes: DataFrame,
    order: ChangeOrder,
    warehouse: Warehouse,
    table: str,
) -> None:
    """Merge each micro-batch of upserts and deletes into a latest-state table."""

    def process_batch(load: Load) -> None:
        load.upsert(table, load.accept(load.rows, *order.required), order)

    SyncJob(table, process_batch).run(build_change_feed(upserts, deletes), warehouse)


def maintain_history(
    upserts: DataFrame,
    deletes: DataFrame,
    order: ChangeOrder,
    warehouse: Warehouse,
    table: str,
    tracked_cols: Sequence[Column | str] | None = None,
) -> None:
    """Apply each micro-batch of upserts and deletes to a history table, correcting it for late-arriving changes."""

    def process_batch(load: Load) -> None:
        load.record_history(
            table, load.accept(load.rows, *order.required), order, tracked_cols
        )

    SyncJob(table, process_batch).run(build_change_feed(upserts, deletes), warehouse)
