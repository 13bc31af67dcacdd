"""Schemas and readers for the landing tables: raw extractor output, one `NAME.parquet` per table.

`sync_run` identifies the extraction run that delivered a row. `delivery_id`, `line_id`, `page_id` and
`file_id` are unique and monotonically increasing, so a redelivered record gets a new ID.
"""

from pyspark.sql import DataFrame, SparkSession

from landfall.folders import Folder
from landfall.sources.files import read_export_folder, read_lines_folder

SYNC_RUN = "sync_run"
# Ingestion metadata columns, which are not part of the record payload.
DELIVERY_COLUMNS = (
    SYNC_RUN,
    "fetched_at",
    "page_id",
    "page_no",
    "position",
    "loaded_at",
)

_PAGES_SCHEMA = """
    page_id bigint, sync_run int, endpoint string, account string, parent_key string,
    page_no int, fetched_at timestamp, http_status int, body string"""

SCHEMAS = {
    "api_pages": _PAGES_SCHEMA,
    "historian_pages": _PAGES_SCHEMA,
    "listing_pages": _PAGES_SCHEMA,
    "chat_messages": """
        delivery_id bigint, sync_run int, fetched_at timestamp, team_id string, channel_id string,
        message_id bigint, reply_to_id bigint, removed boolean, created_at timestamp,
        modified_at timestamp, deleted_at timestamp, message_type string, importance string,
        subject string, sender struct<user_id string, display_name string>,
        body struct<content_type string, content string>,
        reactions array<struct<reaction_type string, user_id string>>,
        event_detail struct<detail_type string, member_ids array<string>>""",
    "crm_records": """
        delivery_id bigint, sync_run int, object_type string, record_id string,
        created_at timestamp, updated_at timestamp, archived boolean, archived_at timestamp,
        props_json string, associations_json string""",
    "event_frames": """
        delivery_id bigint, sync_run int, frame_webid string, frame_name string,
        template_name string, start_time timestamp, end_time timestamp, primary_webid string,
        referenced_webids array<string>, attributes_json string""",
    "event_lines": "line_id bigint, sync_run int, line_text string",
    "export_files": """
        file_id bigint, sync_run int, file_kind string, owner_key string, file_bytes binary""",
    "grid_load": """
        bidding_zone string, local_time string, date_tz string, date_offset string,
        supply_type string, load_mw string, forecast_mw string, sync_run int""",
    "plant_assets": """
        webid string, asset_kind string, parent_webid string, asset_name string,
        template_name string, descriptor_text string, engineering_units string,
        category_names array<string>, links_json string""",
    "poll_responses": """
        delivery_id bigint, sync_run int, response_id bigint, survey_id string,
        collector_id string, response_status string, date_created timestamp,
        date_modified timestamp, total_time bigint, contact struct<first_name string, email string>,
        answer_pages array<struct<id string, questions array<struct<
            id string, answers array<struct<choice_id string, text string>>>>>>""",
    "roster_snapshots": """
        entity_id string, entity string, snapshot_no int, team_id string, display_name string,
        email string, role_names array<string>, is_archived boolean, created_at timestamp""",
    "sensor_readings": """
        tag_webid string, reading_time timestamp, raw_value string, good boolean,
        questionable boolean, substituted boolean, annotated boolean, units string, sync_run int""",
    "web_hits": """
        hit_id bigint, property_id string, visitor_id bigint, hit_time timestamp,
        received_at timestamp, event_name string, page_path string, page_title string,
        traffic_source string, traffic_medium string, channel_group string, country string,
        lang string, device_category string, browser string, operating_system string,
        audience_name string, item_id string, item_name string, promotion_name string,
        quantity int, revenue decimal(12,2), ad_cost decimal(12,2)""",
}
# Tables that may land as a `NAME/` directory of raw files instead of Parquet.
_RAW_FOLDER_READERS = {
    "export_files": read_export_folder,
    "event_lines": read_lines_folder,
}


def landing_table_exists(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether a landing table exists, either as Parquet or as a directory of raw files."""
    return bool(Folder(spark, folder).find(f"{{{name},{name}.parquet}}"))


def read_landing(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a landing table with its declared schema from a single file or a directory."""
    if name in _RAW_FOLDER_READERS and Folder(spark, folder).find(name):
        return _RAW_FOLDER_READERS[name](spark, f"{folder}/{name}")
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a landing table as a stream of the files arriving in its directory."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{name}.parquet")
