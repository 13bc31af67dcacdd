"""Chat workspace source: full snapshots of teams, channels and members, and a message change feed."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.changes import (
    DELETED,
    ChangeOrder,
    build_change_feed,
    get_latest_state,
)
from landfall.operators.deletes import deletes_from_markers
from landfall.operators.joins import salted_join
from landfall.operators.ranking import top_per_group, top_rows
from landfall.operators.reshape import stringify_nested
from landfall.operators.snapshots import snapshot_numbers
from landfall.plans.concurrency import ConcurrentActions
from landfall.plans.loads import Load, SyncJob
from landfall.plans.packs import Landing, Pack
from landfall.sinks.destinations import apply_snapshot
from landfall.sinks.tables import Warehouse

ORDER = ChangeOrder(("message_id",), "modified_at", ("delivery_id",))
# Deletes arrive as bare markers or soft deletes. Markers without a timestamp fall back to `fetched_at`.
DELETED_WHEN = "removed OR deleted_at IS NOT NULL"
DELETED_AT = "coalesce(deleted_at, modified_at, fetched_at)"
MESSAGE_TABLES = ("messages", "message_replies")

ROSTER_KEYS = ("entity", "entity_id")
ROSTER_TABLES = {
    "team": "chat.teams",
    "channel": "chat.channels",
    "member": "chat.members",
}


def changes(feed: DataFrame) -> DataFrame:
    """Convert deletes in `chat_messages` to tombstones and add each row's target `table_name`."""
    change_feed = deletes_from_markers(
        feed, ORDER, F.expr(DELETED_WHEN), F.expr(DELETED_AT)
    )
    messages_table, replies_table = MESSAGE_TABLES
    return change_feed.withColumn(
        "table_name", F.nvl2("reply_to_id", F.lit(replies_table), F.lit(messages_table))
    )


def get_active_messages(feed: DataFrame) -> DataFrame:
    """Return the latest version of each message and reply that has not been deleted."""
    return get_latest_state(changes(feed), ORDER)


def _load_messages(load: Load) -> None:
    valid_changes = load.accept(
        stringify_nested(changes(load.rows), ["event_detail"]), *ORDER.required
    )
    # Delete markers don't identify their table, and an edit may move a message between tables, so any
    # change that is not an upsert for a table is applied to it as a delete. Unlike real deletes, these
    # synthetic deletes must not win ties, so each change's precedence is computed first.
    ranked = valid_changes.withColumn(
        "precedence", F.struct(ORDER.sequence, DELETED, *ORDER.ties)
    )
    order = replace(ORDER, sequence="precedence")
    for table_name in MESSAGE_TABLES:
        upsert_filter = f"table_name = '{table_name}' AND NOT {DELETED}"
        deletes = ranked.where(f"NOT ({upsert_filter})").select(
            *order.required, *order.ties
        )
        load.upsert(
            f"chat.{table_name}",
            build_change_feed(ranked.where(upsert_filter), deletes),
            order,
        )
    load.advance_cursors(
        valid_changes, ORDER.sequence, ["team_id", "channel_id"], load.started_at
    )


def get_latest_roster(snapshots: DataFrame) -> DataFrame:
    """Return the rows of the latest roster snapshot."""
    latest_ids = snapshot_numbers(snapshots, "snapshot_no")[-1:]
    return snapshots.where(F.col("snapshot_no").isin(latest_ids))


def refresh_roster(landing: Landing, warehouse: Warehouse) -> None:
    """Sync the teams, channels and members tables with the latest snapshot."""
    snapshots = landing("roster_snapshots")
    latest_id = max(snapshot_numbers(snapshots, "snapshot_no"), default=-1)
    with ConcurrentActions(warehouse.spark) as writes:
        for entity, table_name in ROSTER_TABLES.items():
            entity_snapshot = snapshots.where(
                f"snapshot_no = {latest_id} AND entity = '{entity}'"
            )
            writes.start(
                apply_snapshot,
                warehouse.table(table_name),
                latest_id,
                entity_snapshot,
                ROSTER_KEYS,
            )


def with_roster_names(
    rows: DataFrame, roster: DataFrame, row_keys: Sequence[str]
) -> DataFrame:
    """Look up `team_name` and `channel_name` in the roster; unmatched IDs get null."""
    for entity in ("team", "channel"):
        name_lookup = roster.where(F.col("entity") == entity).selectExpr(
            f"entity_id AS {entity}_id", f"display_name AS {entity}_name"
        )
        rows = salted_join(
            rows, name_lookup.distinct(), [f"{entity}_id"], row_keys, salts=4
        )
    return rows


def get_top_channels(
    messages: DataFrame, roster: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the channels with the most top-level messages, grouped by team and channel name."""
    activity = (
        messages.where(F.isnull("reply_to_id"))
        .groupBy("team_id", "channel_id")
        .agg(
            F.count("*").alias("messages"),
            F.min("created_at").alias("oldest"),
            F.max("modified_at").alias("latest"),
        )
    )
    enriched = with_roster_names(activity, roster, ["team_id", "channel_id"])
    channel_stats = enriched.groupBy("team_name", "channel_name").agg(
        F.sum("messages").alias("message_count"),
        F.min("oldest").alias("oldest_message"),
        F.max("latest").alias("latest_message"),
    )
    order = [
        F.desc("message_count"),
        *map(F.asc_nulls_last, ("team_name", "channel_name")),
    ]
    return top_rows(channel_stats, order, limit)


def get_top_threads(messages: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top-level messages with the most replies, including `reply_count` and `latest_reply`."""
    is_reply = F.isnotnull("reply_to_id")
    root_message = F.struct(
        "subject", "created_at", F.col("body.content").alias("content")
    )
    threads = messages.groupBy(
        F.coalesce("reply_to_id", "message_id").alias("message_id")
    ).agg(
        F.max(F.when(~is_reply, root_message)).alias("opening"),
        F.count_if(is_reply).alias("reply_count"),
        F.max(F.when(is_reply, F.col("modified_at"))).alias("latest_reply"),
    )
    threads_with_replies = threads.where("opening IS NOT NULL AND reply_count > 0")
    order = [F.desc("reply_count"), F.desc("latest_reply"), "message_id"]
    return (
        top_rows(threads_with_replies, order, limit)
        .select("*", "opening.*")
        .drop("opening")
    )


def get_recent_messages(messages: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recently modified messages and replies, up to `limit` of each."""
    return top_per_group(
        messages, ["table_name"], [F.desc("modified_at"), "message_id"], limit
    )


MESSAGES = SyncJob("chat.messages", _load_messages, "chat_messages")

PACK = Pack("chat", [MESSAGES], refreshes=[refresh_roster])
