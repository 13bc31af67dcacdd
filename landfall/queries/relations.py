"""Joins and unions across tables, hierarchy levels and sources."""

from pyspark.sql import DataFrame, SparkSession

from landfall.operators import joins
from landfall.operators.changes import ChangeOrder, get_latest_state
from landfall.operators.rejects import drop_rejected
from landfall.operators.reports import run_report
from landfall.packs import chat, imaging, leads, web
from landfall.sources.landing import read_landing
from landfall.sources.pages import PAGE_ORDER, filter_by_endpoint


def join_inherit(spark: SparkSession, landing: str) -> DataFrame:
    """Return each imaging series, filling in a missing study UID or date from its parent study."""
    pages = read_landing(spark, landing, "api_pages")
    series, studies = (
        get_latest_state(
            imaging.parse_tagged_records(pages, level),
            imaging.delivery_order(uid_column),
        )
        for level, uid_column in (
            ("series", imaging.SERIES),
            ("studies", imaging.STUDY),
        )
    )
    return imaging.enrich_series_from_studies(series, studies).select(
        imaging.SERIES, imaging.STUDY, "study_date", "modality"
    )


def join_lookup(spark: SparkSession, landing: str) -> DataFrame:
    """Return each active chat message with its team and channel names, if they are in the roster."""
    messages = chat.get_active_messages(read_landing(spark, landing, "chat_messages"))
    roster = chat.get_latest_roster(read_landing(spark, landing, "roster_snapshots"))
    return chat.with_roster_names(messages, roster, ["message_id"]).select(
        "message_id", "team_name", "channel_name"
    )


def join_junction(spark: SparkSession, landing: str) -> DataFrame:
    """Return the distinct campaign-lead pairs listed in each sync run."""
    pages = read_landing(spark, landing, "api_pages")
    junction = leads.CAMPAIGN_LEADS
    pairs = junction.pairs(
        drop_rejected(junction.parents(pages)), drop_rejected(junction.children(pages))
    )
    return pairs.select("account", "sync_run", "junction_id").dropna().distinct()


def union_sources(spark: SparkSession, landing: str) -> DataFrame:
    """Union daily traffic by country from API reports and from raw hits, for all properties."""
    pages = filter_by_endpoint(
        read_landing(spark, landing, "api_pages"), web.TRAFFIC.endpoint
    )
    order = ChangeOrder(web.TRAFFIC.keys, "sync_run", PAGE_ORDER)
    hits = read_landing(spark, landing, "web_hits")
    sources = {
        "reported": get_latest_state(web.TRAFFIC.rows(pages), order),
        "computed": run_report(hits, web.PRESETS["traffic_by_country"]),
    }
    return joins.union_sources(sources, "origin").select(
        "origin", *web.TRAFFIC.keys, "active_users", "sessions"
    )
