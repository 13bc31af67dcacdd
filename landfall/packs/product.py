"""Product analytics ingestion: exported events, user profiles and cohorts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.scalars import if_matches
from landfall.functions.text import non_empty
from landfall.functions.times import TIME, DATE, from_epoch, iso_timestamp
from landfall.operators.changes import ChangeOrder
from landfall.operators.reshape import split_properties
from landfall.plans.loads import Load, SyncJob
from landfall.plans.packs import Pack
from landfall.plans.resources import Resource
from landfall.sources.files import parse_json_lines
from landfall.sources.pages import (
    PAGE_ORDER,
    RECORD,
    filter_by_endpoint,
    find_page_gaps,
    extract_page_records,
)

# Standard properties set by the service. All others are customer-defined.
EVENT_PROPERTIES = """
    time bigint, distinct_id string, `$browser` string, `$browser_version` bigint, `$city` string,
    `$current_url` string, `$os` string, `$screen_width` bigint"""
PROFILE_PROPERTIES = """
    `$name` string, `$first_name` string, `$last_name` string, `$email` string, `$phone` string,
    `$city` string, `$region` string, `$country_code` string, `$timezone` string,
    `$browser` string, `$os` string, `$created` string, `$last_seen` string"""

EVENT_ORDER = ChangeOrder(("$insert_id",), "properties.time", ("line_id",))
PROFILE_ORDER = ChangeOrder(("account", "$distinct_id"), "last_seen", PAGE_ORDER)


def events(lines: DataFrame, standard_schema: str = EVENT_PROPERTIES) -> DataFrame:
    """Parse exported events, with typed standard `properties` and a `custom_properties` map."""
    standard_props, custom_props = split_properties(
        RECORD["properties"], standard_schema
    )
    parsed = parse_json_lines(lines).withColumns(
        {
            "$insert_id": RECORD["properties"]["$insert_id"].text,
            "event": RECORD["event"].text,
            "properties": F.struct(*standard_props),
            "custom_properties": custom_props,
        }
    )
    return parsed.withColumn("event_time", from_epoch(F.col("properties.time")))


def profiles(pages: DataFrame) -> DataFrame:
    """Parse user profiles, splitting properties as in `events` and adding a `last_seen` timestamp."""
    standard_props, custom_props = split_properties(
        RECORD["$properties"], PROFILE_PROPERTIES
    )
    timestamp_pattern = rf"{DATE} {TIME}|{DATE}T{TIME}(?:\.[0-9]+)?Z?"
    records = extract_page_records(
        filter_by_endpoint(pages, "product/profiles"),
        "results",
        "`$distinct_id` string",
    )
    parsed = records.withColumns(
        {
            "properties": F.struct(*standard_props),
            "custom_properties": custom_props,
            "last_seen": if_matches(
                RECORD["$properties"]["$last_seen"].text, timestamp_pattern
            ),
        }
    )
    return parsed.withColumn("last_seen", iso_timestamp(F.col("last_seen")))


def _load_events(load: Load) -> None:
    rows = load.accept(events(load.rows), *EVENT_ORDER.required)
    load.upsert(load.job, rows, EVENT_ORDER)
    load.advance_cursors(rows, "event_time", cap=load.started_at)


def _load_profiles(load: Load) -> None:
    # Keep profiles with a null `last_seen`; any version with a timestamp takes precedence.
    rows = load.accept(profiles(load.rows), *PROFILE_ORDER.keys)
    load.upsert(load.job, rows, PROFILE_ORDER)
    load.advance_cursors(
        rows, "last_seen", ["account"], load.started_at, find_page_gaps(load.rows)
    )


def _parse_memberships(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {
            "cohort_id": non_empty(F.col("parent_key")),
            "distinct_id": non_empty(RECORD["$distinct_id"].text),
        }
    )


EVENTS = SyncJob("product.events", _load_events, "event_lines")
PROFILES = SyncJob(
    "product.profiles", _load_profiles, "api_pages", "endpoint = 'product/profiles'"
)
COHORT_MEMBERS = Resource(
    "product.cohort_members",
    "product/cohort_members",
    schema=None,
    listed="results",
    keys=("account", "cohort_id", "distinct_id"),
    reshape=_parse_memberships,
)
COHORTS = Resource(
    "product.cohorts",
    "product/cohorts",
    "id bigint, name string, description string, count bigint, created timestamp",
    keep_record=True,
)

PACK = Pack("product", [EVENTS, PROFILES], [COHORT_MEMBERS, COHORTS])
