"""Queries that flatten raw pages, files and nested records into rows, before any merging."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.json import Json, parse_json
from landfall.functions.json_paths import extract_leaves
from landfall.functions.text import snake_case
from landfall.functions.times import utc
from landfall.operators import reshape
from landfall.operators.rejects import REASON, drop_rejected
from landfall.packs import (
    attribution,
    code,
    crm,
    helpdesk,
    historian,
    imaging,
    polls,
    product,
    surveys,
    web,
)
from landfall.session import new_scratch_path
from landfall.sinks import blobs
from landfall.sinks.tables import Warehouse
from landfall.sources.files import export_path, parse_json_lines
from landfall.sources.landing import read_landing
from landfall.sources.pages import RECORD, filter_by_endpoint, extract_page_records


def _read_api_pages(spark: SparkSession, landing: str, *endpoints: str) -> DataFrame:
    return filter_by_endpoint(read_landing(spark, landing, "api_pages"), *endpoints)


def read_json_pages(spark: SparkSession, landing: str) -> DataFrame:
    """Extract the ID of every record from the sales suite's response envelopes."""
    endpoints = ("leads/records", "leads/deleted", "leads/campaigns", "leads/related")
    records = extract_page_records(
        _read_api_pages(spark, landing, *endpoints), "data", "id string"
    )
    return drop_rejected(records).select("page_id", "position", "account", "id")


def read_jsonl(spark: SparkSession, landing: str) -> DataFrame:
    """Count event export lines per run and event, with malformed lines counted separately."""
    lines = parse_json_lines(read_landing(spark, landing, "event_lines"))
    return lines.groupBy(
        "sync_run",
        F.isnotnull(REASON).alias("is_bad"),
        RECORD["event"].text.alias("event"),
    ).agg(F.count("*").alias("line_count"))


def read_csv_report(spark: SparkSession, landing: str) -> DataFrame:
    """Parse the records of every attribution report, using each file's own header."""
    records = attribution.report_rows(read_landing(spark, landing, "export_files"))
    return drop_rejected(records).drop("other_fields")


def read_zip_json(spark: SparkSession, landing: str) -> DataFrame:
    """Return each response in the zipped exports as a JSON string, and each invalid archive's reject reason."""
    responses = surveys.raw_responses(read_landing(spark, landing, "export_files"))
    return responses.dropna(how="all", subset=["position", REASON]).select(
        "file_id",
        "position",
        "survey_id",
        F.col("record_text").alias("response"),
        REASON,
    )


def write_blobs(spark: SparkSession, landing: str) -> DataFrame:
    """Write every download to a directory tree by run, kind and owner, and return the file manifest."""
    files = read_landing(spark, landing, "export_files")
    files_with_paths = files.select(
        "file_id", export_path().alias("relative_path"), "file_bytes"
    )
    manifest = blobs.write_blobs(
        files_with_paths,
        new_scratch_path(spark, "exports"),
        "relative_path",
        "file_bytes",
    )
    return Warehouse.scratch(spark).publish(
        "exported_files", manifest.drop("relative_path")
    )


def snake_case_keys(spark: SparkSession, landing: str) -> DataFrame:
    """Flatten each survey definition into one row per scalar value, with its path in snake case."""

    def rename_key(parent: Column, key: Column) -> Column:
        return F.when(parent.isNotNull(), snake_case(key)).when(key == "result", key)

    pages = _read_api_pages(spark, landing, "survey/definition").where(
        "http_status = 200"
    )
    return (
        pages.where(Json(parse_json("body"))["result"].is_object)
        .select("page_id", F.inline(extract_leaves(F.col("body"), rename_key)))
        .withColumn("path", F.substr("path", F.lit(len("result.") + 1)))
    )


def normalize_responses(spark: SparkSession, landing: str) -> DataFrame:
    """Normalize the irregular answer maps of the exports into rows with a uniform schema."""
    responses = surveys.responses(read_landing(spark, landing, "export_files"))
    return responses.select(
        "*", F.explode("answers").alias("question_key", "answer")
    ).select("file_id", "position", "question_key", "survey_id", "answer.*")


def normalize_readings(spark: SparkSession, landing: str) -> DataFrame:
    """Return the sensor readings that have a timestamp, with a numeric value and default quality flags."""
    return historian.get_timestamped_readings(
        read_landing(spark, landing, "sensor_readings")
    )


def explode_children(spark: SparkSession, landing: str) -> DataFrame:
    """Explode the latest version of each response into one row per answer, with page and question IDs."""
    return polls.explode_answers(
        polls.get_latest_responses(read_landing(spark, landing, "poll_responses"))
    )


def explode_typed_events(spark: SparkSession, landing: str) -> DataFrame:
    """Extract every comment from the children of ticket audit events, including duplicates."""
    comments = helpdesk.COMMENTS.records(
        _read_api_pages(spark, landing, helpdesk.COMMENTS.endpoint)
    )
    return drop_rejected(comments).select(
        "page_id", "position", "child_position", "id", "ticket_id", "created_at", "body"
    )


def nullify_empty(spark: SparkSession, landing: str) -> DataFrame:
    """Explode the properties of each CRM row, replacing empty strings with null."""
    records = crm.with_properties(read_landing(spark, landing, "crm_records"))
    return records.select(
        "delivery_id", F.explode("properties").alias("property", "value")
    )


def stringify_nested(spark: SparkSession, landing: str) -> DataFrame:
    """Serialize the nested columns of each chat row as JSON strings."""
    nested_columns = ["sender", "reactions", "event_detail"]
    messages = read_landing(spark, landing, "chat_messages")
    return reshape.stringify_nested(messages, nested_columns).select(
        "delivery_id", *nested_columns
    )


def flatten_fields(spark: SparkSession, landing: str) -> DataFrame:
    """Extract each commit's author and timestamp by coalescing several nested fields."""
    field_specs = {
        "sha": ("string", "sha"),
        "author": (
            "string",
            "author.login",
            "commit.author.email",
            "commit.committer.email",
        ),
        "committed_at": ("timestamp", "commit.committer.date", "commit.author.date"),
    }
    records = extract_page_records(
        _read_api_pages(spark, landing, "code/commits")
    ).where(F.isnull(REASON))
    return records.select(
        "page_id", "position", *reshape.flatten_fields(RECORD, field_specs)
    )


def split_properties(spark: SparkSession, landing: str) -> DataFrame:
    """Return selected standard properties and the custom property names of each exported event."""
    return drop_rejected(
        product.events(read_landing(spark, landing, "event_lines"))
    ).selectExpr(
        "line_id",
        "properties.time AS epoch_seconds",
        "properties.`$os` AS os",
        "properties.`$screen_width` AS screen_width",
        "array_join(sort_array(map_keys(custom_properties)), ',') AS custom_keys",
    )


def association_ids(spark: SparkSession, landing: str) -> DataFrame:
    """Return each CRM row's associated IDs per related object type."""
    return (
        read_landing(spark, landing, "crm_records")
        .select(
            "delivery_id", F.explode(crm.associations()).alias("related_type", "ids")
        )
        .withColumn("ids", F.array_join("ids", ","))
    )


def project_tags(spark: SparkSession, landing: str) -> DataFrame:
    """Return every listed imaging series with its tags as named columns."""
    tag_columns = [imaging.SERIES, imaging.STUDY, "series_number", "modality"]
    records = imaging.parse_tagged_records(
        read_landing(spark, landing, "api_pages"), "series", tag_columns
    )
    return drop_rejected(records).select("page_id", "position", *tag_columns)


def zip_report_rows(spark: SparkSession, landing: str) -> DataFrame:
    """Map the values of each traffic report row to columns using its page's headers."""
    records = web.TRAFFIC.rows(_read_api_pages(spark, landing, web.TRAFFIC.endpoint))
    return drop_rejected(records).select("page_id", "position", *web.TRAFFIC.columns)


def stamp_lineage(spark: SparkSession, landing: str) -> DataFrame:
    """Add source, repository and load timestamp columns to every ingested pull request."""
    records = drop_rejected(
        extract_page_records(
            _read_api_pages(spark, landing, "code/pulls"), schema="id bigint"
        )
    )
    pull_requests = code.with_repository(
        records.select("page_id", "position", "id", "account")
    )
    return reshape.add_lineage_columns(
        pull_requests, source="code", loaded_at=utc("2024-11-05")
    )
