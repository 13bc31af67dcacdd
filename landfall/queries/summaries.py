"""Aggregate queries over grid load, survey answers and chat activity."""

from pyspark.sql import DataFrame, SparkSession

from landfall.packs import chat, grid, polls
from landfall.sinks.tables import Warehouse
from landfall.sources.landing import read_landing


def peak_valley(spark: SparkSession, landing: str) -> DataFrame:
    """Compute each zone's daily maximum and minimum load, broken down by supply type."""
    return grid.daily_extremes(
        grid.deduplicate_loads(read_landing(spark, landing, "grid_load"))
    )


def period_totals(spark: SparkSession, landing: str) -> DataFrame:
    """Compute monthly and yearly energy totals by zone and supply type, with a monthly index."""
    deduplicated = grid.deduplicate_loads(read_landing(spark, landing, "grid_load"))
    return grid.monthly_energy(grid.month_totals(deduplicated))


def survey_rollup(spark: SparkSession, landing: str) -> DataFrame:
    """Compute the count and percentage of respondents who selected each choice."""
    responses = polls.get_latest_responses(
        read_landing(spark, landing, "poll_responses")
    )
    return Warehouse.scratch(spark).publish(
        "polls.choice_rollups", polls.choice_rollup(responses)
    )


def survey_rollup_numbers(spark: SparkSession, landing: str) -> DataFrame:
    """Compute the minimum, maximum, mean and exact median for each numeric question."""
    return polls.number_rollup(
        polls.get_latest_responses(read_landing(spark, landing, "poll_responses"))
    )


def _messages(spark: SparkSession, landing: str) -> DataFrame:
    return chat.get_active_messages(read_landing(spark, landing, "chat_messages"))


def channel_activity(spark: SparkSession, landing: str) -> DataFrame:
    """Return the top 20 chat channels by number of non-deleted messages."""
    roster = chat.get_latest_roster(read_landing(spark, landing, "roster_snapshots"))
    return chat.get_top_channels(_messages(spark, landing), roster, 20).select(
        "rank_no",
        "team_name",
        "channel_name",
        "message_count",
        "oldest_message",
        "latest_message",
    )


def thread_activity(spark: SparkSession, landing: str) -> DataFrame:
    """Return the top 10 chat messages by number of non-deleted replies."""
    return chat.get_top_threads(_messages(spark, landing), 10).selectExpr(
        "rank_no",
        "message_id",
        "subject",
        "left(content, 80) AS message_content",
        "created_at",
        "reply_count",
        "latest_reply",
    )


def top_recent(spark: SparkSession, landing: str) -> DataFrame:
    """Return the most recently modified messages and replies (10 of each), with a content preview."""
    return chat.get_recent_messages(_messages(spark, landing), 10).selectExpr(
        "table_name",
        "rank_no",
        "message_id",
        "channel_id",
        "modified_at",
        "left(body.content, 100) AS content_preview",
    )
