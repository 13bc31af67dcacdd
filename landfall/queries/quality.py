"""Data quality audits of landing data and loaded tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.basics import evaluate_once
from landfall.functions.json import Json, parse_json
from landfall.functions.text import is_blank
from landfall.operators import quality
from landfall.operators.joins import union_sources
from landfall.operators.partitions import repartition_small_input
from landfall.operators.rejects import RAW, drop_rejected
from landfall.packs import chat, mail
from landfall.sources.landing import read_landing
from landfall.sources.pages import (
    RECORD,
    filter_by_endpoint,
    find_page_gaps,
    extract_page_records,
)

DECLARED_EVENT = """
    event string,
    properties struct<
        time bigint, distinct_id string, `$insert_id` string, `$browser` string,
        `$browser_version` bigint, `$city` string, `$os` string, `$region` string,
        cart struct<id string, lines array<struct<sku string, qty bigint>>>,
        limits map<string, bigint>>"""


def schema_drift(spark: SparkSession, landing: str) -> DataFrame:
    """Compare the field paths of all exported events with the declared schema."""
    lines = read_landing(spark, landing, "event_lines")
    drift = quality.detect_schema_drift(lines, "line_text", DECLARED_EVENT)
    return drift.withColumnRenamed("record_count", "line_count")


def contract_audit(spark: SparkSession, landing: str) -> DataFrame:
    """Count data contract violations in event lines and CRM rows per sync run."""
    lines = read_landing(spark, landing, "event_lines")
    missing_key = RECORD.is_object & ~RECORD["properties"]["$insert_id"].has_value
    missing_cursor = RECORD.is_object & ~RECORD["properties"]["time"].has_value
    line_checks = {
        "blank": is_blank("line_text"),
        "unparsable": ~is_blank("line_text") & ~RECORD.is_object,
        "null_key": missing_key,
        "null_cursor": missing_cursor,
        "all_null": missing_key & missing_cursor & ~RECORD["event"].has_value,
    }
    record_checks = {
        "null_key": F.expr("archived IS NOT TRUE AND record_id IS NULL"),
        "null_cursor": F.expr("archived IS NOT TRUE AND updated_at IS NULL"),
        "keyless_delete": F.expr("archived AND record_id IS NULL"),
        "unparsable": F.isnotnull("props_json")
        & ~Json(parse_json("props_json")).is_object,
    }
    parsed_lines = repartition_small_input(lines).withColumn(
        RAW, evaluate_once(parse_json("line_text"))
    )
    records = read_landing(spark, landing, "crm_records")
    audits = {
        "event_lines": quality.run_checks(parsed_lines, ["sync_run"], line_checks),
        "crm_records": quality.run_checks(records, ["sync_run"], record_checks),
    }
    return union_sources(audits, "source_table")


def reconcile_rows(spark: SparkSession, landing: str) -> DataFrame:
    """Find messages that were recorded as added in the history log but never fetched."""
    pages = read_landing(spark, landing, "api_pages")
    expected = drop_rejected(mail.history_mentions(pages, "messagesAdded"))
    fetched = extract_page_records(
        filter_by_endpoint(pages, "mail/message"), None, "id string, threadId string"
    )
    column_mapping = {"account": "account", "message_id": "id", "thread_id": "threadId"}
    return quality.find_missing_rows(expected, drop_rejected(fetched), column_mapping)


def table_row_counts(spark: SparkSession, landing: str) -> DataFrame:
    """Load the chat workspace and count the rows of its five tables."""
    warehouse = chat.MESSAGES.run_fresh(spark, landing)
    chat.refresh_roster(partial(read_landing, spark, landing), warehouse)
    table_names = ("teams", "channels", "members", *chat.MESSAGE_TABLES)
    return quality.row_counts(
        {name: warehouse.read(f"chat.{name}") for name in table_names}
    )


def failed_requests(spark: SparkSession, landing: str) -> DataFrame:
    """Find page requests for which no attempt in the same run returned a valid response."""
    return find_page_gaps(read_landing(spark, landing, "api_pages"))
