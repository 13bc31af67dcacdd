"""CDC queries: latest state, SCD Type 2 history and snapshots."""

import math
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.basics import or_default
from landfall.functions.nested import length_or_zero
from landfall.functions.times import utc
from landfall.operators import deletes
from landfall.operators.changes import (
    DELETED,
    build_change_feed,
    compare_states,
    get_latest_state,
    get_states_as_of,
)
from landfall.operators.joins import union_sources
from landfall.operators.snapshots import snapshot_numbers
from landfall.packs import chat, crm, mail, polls
from landfall.packs.tables import source_tables
from landfall.plans.ingest import BATCH, TableSpec, ingest
from landfall.plans.loads import Load, SyncJob
from landfall.sinks.destinations import apply_snapshot, append_snapshots
from landfall.sinks.tables import Warehouse
from landfall.sources.landing import read_landing


def ingest_tables(spark: SparkSession, landing: str) -> DataFrame:
    """Ingest five tables and return each destination's ingestion mode, row count and latest timestamp."""
    specs_with_time_cols = [
        (TableSpec("crm_records", "crm_current"), "updated_at"),
        (TableSpec("poll_responses", "poll_current"), "date_modified"),
        (
            TableSpec(
                "event_frames", "frames_current", "cdc", ["frame_webid"], "sync_run"
            ),
            "start_time",
        ),
        (TableSpec("roster_snapshots", "roster_current"), "created_at"),
        (TableSpec("chat_messages", "chat_log", "append"), "modified_at"),
    ]
    specs, time_cols = zip(*specs_with_time_cols)
    warehouse = Warehouse.scratch(spark)
    summaries = {
        flow.destination: warehouse.read(flow.destination).agg(
            F.lit(flow.table.mode.value).alias("ingestion_type"),
            F.count("*").alias("row_count"),
            F.max(time_col).alias("newest"),
        )
        for flow, time_col in zip(
            ingest(source_tables(spark, landing), specs, warehouse), time_cols
        )
    }
    return union_sources(summaries, "destination")


def ingest_backfill(
    spark: SparkSession, landing: str, start: str = "2024-10-02T00:00:00Z"
) -> DataFrame:
    """Backfill two tables from `start` in batches of about 25%, stopping after two batches and resuming."""
    sources = source_tables(spark, landing)
    warehouse = Warehouse.scratch(spark)

    def build_backfill_spec(spec: TableSpec) -> TableSpec:
        table = sources[spec.source]
        row_count = table.read().where(F.col(table.sequence) >= utc(start)).count()
        return replace(spec, start=start, batch_cap=max(1, math.ceil(row_count / 4)))

    base_specs = [
        TableSpec("poll_responses", "poll_current"),
        TableSpec("chat_messages", "chat_log", "append"),
    ]
    specs = list(map(build_backfill_spec, base_specs))
    ingest(sources, specs, warehouse, max_batches=2)
    tables = {
        flow.destination: warehouse.read(flow.destination).selectExpr(
            "delivery_id",
            f"{flow.table.keys[0]} AS record_id",
            f"{flow.table.sequence} AS cursor_time",
            BATCH,
        )
        for flow in ingest(sources, specs, warehouse)
    }
    return union_sources(tables, "destination")


def ingest_history(spark: SparkSession, landing: str) -> DataFrame:
    """Ingest questionnaire responses with history enabled and return every version."""
    warehouse = Warehouse.scratch(spark)
    ingest(
        source_tables(spark, landing),
        [TableSpec("poll_responses", history=True)],
        warehouse,
    )
    return warehouse.read("poll_responses").select(
        "response_id", "valid_from", "valid_to", "delivery_id", "response_status"
    )


def ingest_ticket_history(spark: SparkSession, landing: str) -> DataFrame:
    """Ingest the helpdesk pack's tickets table with history enabled and return every version."""
    warehouse = Warehouse.scratch(spark)
    ingest(
        source_tables(spark, landing),
        [TableSpec("helpdesk.tickets", history=True)],
        warehouse,
    )
    return warehouse.read("helpdesk.tickets").select(
        "account", "id", "valid_from", "valid_to", "status"
    )


def cdc_latest(spark: SparkSession, landing: str) -> DataFrame:
    """Return the latest version of each questionnaire response from a change feed without deletes."""
    responses = read_landing(spark, landing, "poll_responses")
    return get_latest_state(responses, polls.ORDER).select(
        "response_id", "delivery_id", "survey_id", "response_status", "date_modified"
    )


def cdc_latest_deletes(
    spark: SparkSession, landing: str, loaded_through: int = 3
) -> DataFrame:
    """Merge CRM runs after `loaded_through` into the earlier state and return the action for each key."""

    def merge_changes(load: Load) -> None:
        change_feed = build_change_feed(crm.upserts(load.rows), crm.deletes(load.rows))
        load.upsert(load.job, load.accept(change_feed, *crm.ORDER.required), crm.ORDER)

    records = read_landing(spark, landing, "crm_records")
    job = SyncJob("crm.records", merge_changes)
    warehouse = Warehouse.scratch(spark)
    job.run(records.where(F.col("sync_run") <= loaded_through), warehouse)
    previous_state = warehouse.read(job.name)
    job.run(records, warehouse)
    return compare_states(
        previous_state, warehouse.read(job.name), crm.ORDER.keys, ["delivery_id"]
    ).selectExpr(
        *crm.ORDER.keys,
        "change_type AS action",
        "delivery_id",
        "updated_at",
        "props_json",
    )


def cdc_history(spark: SparkSession, landing: str) -> DataFrame:
    """Build the SCD Type 2 history of chat messages, skipping no-op edits."""

    def write_history(load: Load) -> None:
        tracked_cols = ["subject", "importance", "body", "reactions", "deleted_at"]
        load.record_history(
            load.job, load.accept(load.rows, "modified_at"), chat.ORDER, tracked_cols
        )

    job = SyncJob("chat.history", write_history, "chat_messages")
    return (
        job.run_fresh(spark, landing)
        .read(job.name)
        .select(
            "message_id",
            "valid_from",
            "valid_to",
            "delivery_id",
            "body.content",
            length_or_zero("reactions").alias("reaction_count"),
            "deleted_at",
        )
    )


def cdc_history_deletes(spark: SparkSession, landing: str) -> DataFrame:
    """Build the SCD Type 2 history of each CRM record's stage and owner, with gaps while it was deleted."""
    tracked_cols = ["stage", "owner_id"]

    def write_history(load: Load) -> None:
        changes = crm.with_properties(
            load.accept(crm.changes(load.rows), *crm.ORDER.required)
        )
        projected_changes = changes.select(
            *crm.ORDER.required, *crm.ORDER.ties, DELETED, *tracked_cols
        )
        load.record_history(load.job, projected_changes, crm.ORDER)

    job = SyncJob("crm.stage_history", write_history, "crm_records")
    history = job.run_fresh(spark, landing).read(job.name)
    return history.select(*crm.ORDER.keys, "valid_from", "valid_to", *tracked_cols)


def deals_as_of(spark: SparkSession, landing: str) -> DataFrame:
    """Return the deal count and total amount per stage as of five weekly cutoffs."""
    cutoffs = [utc("2024-10-08") + timedelta(weeks=week) for week in range(5)]
    deals = read_landing(spark, landing, "crm_records").where("object_type = 'deals'")
    return (
        get_states_as_of(crm.with_properties(crm.changes(deals)), crm.ORDER, cutoffs)
        .groupBy("as_of", or_default("stage", "(none)").alias("stage"))
        .agg(
            F.count("*").alias("deal_count"),
            or_default(F.sum("amount"), 0)
            .try_cast("decimal(18,2)")
            .alias("total_amount"),
        )
    )


def snapshot_latest(spark: SparkSession, landing: str) -> DataFrame:
    """Apply the latest roster snapshot on top of the previous one and return the changes."""
    snapshots = read_landing(spark, landing, "roster_snapshots")
    table = Warehouse.scratch(spark).table("chat.roster")
    for snapshot_no in snapshot_numbers(snapshots, "snapshot_no")[-2:] or [0]:
        snapshot = snapshots.where(F.col("snapshot_no") == snapshot_no).drop(
            "snapshot_no"
        )
        changes = apply_snapshot(table, snapshot_no, snapshot, chat.ROSTER_KEYS)
    return changes.select(
        *chat.ROSTER_KEYS,
        "change_type",
        "team_id",
        "display_name",
        "email",
        "is_archived",
    )


def snapshot_history(spark: SparkSession, landing: str) -> DataFrame:
    """Build the roster's SCD Type 2 history from earlier snapshots, then apply the latest incrementally."""
    snapshots = read_landing(spark, landing, "roster_snapshots")
    table = Warehouse.scratch(spark).table("chat.roster_history")
    snapshot_nos = snapshot_numbers(snapshots, "snapshot_no")
    for batch_snapshot_nos in (snapshot_nos[:-1] or snapshot_nos, snapshot_nos):
        append_snapshots(
            table, snapshots, chat.ROSTER_KEYS, "snapshot_no", batch_snapshot_nos
        )
    return table.read().select(
        *chat.ROSTER_KEYS,
        "valid_from",
        "valid_to",
        "team_id",
        "display_name",
        "email",
        "is_archived",
    )


def deletes_from_archive(spark: SparkSession, landing: str) -> DataFrame:
    """Return tombstones for CRM records archived after a checkpoint."""
    tombstones = crm.deletes(read_landing(spark, landing, "crm_records"))
    return tombstones.dropna().where(F.col("updated_at") > utc("2024-10-08"))


def deletes_from_log(spark: SparkSession, landing: str) -> DataFrame:
    """Return a tombstone for each message that a mailbox's history log reports as deleted."""
    delete_events = mail.history_mentions(
        read_landing(spark, landing, "api_pages"), "messagesDeleted"
    )
    return deletes.deletes_from_log(delete_events, mail.ORDER)


def deletes_from_markers(spark: SparkSession, landing: str) -> DataFrame:
    """Return each row of the chat change feed with its sequence value and delete flag."""
    return chat.changes(read_landing(spark, landing, "chat_messages")).selectExpr(
        "delivery_id",
        "message_id",
        "modified_at AS sequence",
        f"{DELETED} AS is_delete",
    )
