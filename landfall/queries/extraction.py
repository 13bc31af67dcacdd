"""Extraction queries: table filters, incremental cursors, time windows and batch limits."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.times import utc, utc_date, wall_clock
from landfall.operators import incremental
from landfall.operators.changes import get_latest_changes
from landfall.operators.filters import TableFilter, resolve_time_range
from landfall.operators.incremental import CURSOR, after_cursor, with_lookback
from landfall.operators.joins import union_sources, semi_join
from landfall.operators.rejects import REASON, drop_rejected
from landfall.operators.reshape import label_matches
from landfall.packs import code, mail, polls, surveys
from landfall.packs.extraction import plan_extraction_windows
from landfall.plans.loads import Load, SyncJob
from landfall.session import materialize
from landfall.sinks.destinations import advance_cursors, read_stored_cursor
from landfall.sinks.tables import Warehouse
from landfall.sources.landing import read_landing

UNITS = ("%", "bar", "kW", "m3/h", "rpm", "°C")


def filter_options(spark: SparkSession, landing: str) -> DataFrame:
    """Return the plant assets matching each of four table filters, individually and combined."""
    filter_configs = {
        "equals": {"equals": {"asset_kind": "point"}},
        "in_list": {"one_of": {"engineering_units": ["bar", "rpm", "kW"]}},
        "wildcard": {"wildcard": {"asset_name": "*.p?"}},
        "label": {"has_label": {"category_names": "Critical"}},
    }
    filter_configs["all"] = {
        key: value
        for options in filter_configs.values()
        for key, value in options.items()
    }
    conditions = {
        name: TableFilter(**options).condition(allowed={"engineering_units": UNITS})
        for name, options in filter_configs.items()
    }
    assets = read_landing(spark, landing, "plant_assets")
    return label_matches(assets, conditions, "option_name").select(
        "option_name", "webid", "asset_name"
    )


def filter_time_range(spark: SparkSession, landing: str) -> DataFrame:
    """Summarize each tag's readings over five time ranges relative to a fixed reference time."""
    now = utc("2024-11-05")
    ranges = {
        "default": resolve_time_range(now),
        "minutes": resolve_time_range(now, "*-90m"),
        "hours": resolve_time_range(now, "*-12h", "*-2h"),
        "days": resolve_time_range(now, "2daysAgo"),
        "checkpoint": resolve_time_range(
            now, "*-1d", checkpoint=utc("2024-11-04T18:00")
        ),
    }
    conditions = {
        name: time_range.includes("reading_time") for name, time_range in ranges.items()
    }
    bounds = [
        F.coalesce(
            *(
                F.when(F.col("range_name") == name, time_range[i])
                for name, time_range in ranges.items()
            )
        )
        for i in (0, 1)
    ]
    return (
        label_matches(
            read_landing(spark, landing, "sensor_readings"), conditions, "range_name"
        )
        .groupBy("range_name", "tag_webid")
        .agg(
            bounds[0].alias("range_start"),
            bounds[1].alias("range_end"),
            F.count("*").alias("row_count"),
            F.min("reading_time").alias("first_time"),
            F.max("reading_time").alias("last_time"),
        )
    )


def incremental_since(spark: SparkSession, landing: str) -> DataFrame:
    """Return the CRM rows matching each of two cursor filters: exclusive with an upper bound, and inclusive."""
    cursor = utc("2024-10-15")
    conditions = {
        "strict": after_cursor("updated_at", cursor, until=utc("2024-10-29")),
        "inclusive": after_cursor("updated_at", cursor, inclusive=True, keep_null=True),
    }
    return label_matches(
        read_landing(spark, landing, "crm_records"), conditions, "rule_name"
    ).select("rule_name", "delivery_id", "object_type", "record_id", "updated_at")


def incremental_lookback(
    spark: SparkSession, landing: str, loaded_through: int = 3
) -> DataFrame:
    """Upsert responses incrementally with a five-minute lookback and label each row's origin."""
    warehouse = Warehouse.scratch(spark)
    cursor_table = warehouse.table("polls.responses_cursors")

    def load_increment(load: Load) -> None:
        in_window = with_lookback(
            "date_modified", read_stored_cursor(cursor_table), timedelta(seconds=300)
        )
        load.upsert(load.job, load.rows.where(in_window), polls.ORDER)
        load.wait()
        load.advance_cursors(load.rows.where(in_window), "date_modified")

    job = SyncJob("polls.responses", load_increment)
    responses = read_landing(spark, landing, "poll_responses")
    was_loaded = F.col("sync_run") <= loaded_through
    job.run(responses.where(was_loaded), warehouse)
    is_new = after_cursor("date_modified", read_stored_cursor(cursor_table))
    job.run(responses, warehouse)
    origin = F.when(was_loaded, "loaded").when(is_new, "new").otherwise("overlap")
    return warehouse.read(job.name).select(
        "response_id",
        "delivery_id",
        "date_modified",
        "response_status",
        origin.alias("origin"),
    )


def incremental_per_parent(
    spark: SparkSession, landing: str, loaded_through: int = 3
) -> DataFrame:
    """Advance each questionnaire's cursor over the later exports. A corrupt export blocks the advance."""
    responses = surveys.responses(read_landing(spark, landing, "export_files"))
    response_times = responses.select("survey_id", "sync_run", "recorded_date", REASON)
    materialized_times = materialize(response_times, "response-times")
    cursor_table = Warehouse.scratch(spark).table("surveys.responses_cursors")
    was_loaded = F.col("sync_run") <= loaded_through
    surveys.advance_survey_cursors(
        cursor_table, 1, materialized_times.where(was_loaded).drop(REASON)
    )
    surveys.advance_survey_cursors(
        cursor_table, 2, materialized_times.where(~was_loaded)
    )
    return cursor_table.read().withColumnRenamed(CURSOR, "new_cursor")


def cursor_advance(
    spark: SparkSession, landing: str, loaded_through: int = 3
) -> DataFrame:
    """Return each questionnaire's next cursor after the later runs, capped at their start time."""
    responses = read_landing(spark, landing, "poll_responses")
    cursor_table = Warehouse.scratch(spark).table("polls.responses_cursors")
    was_loaded = F.col("sync_run") <= loaded_through
    advance_cursors(
        cursor_table, 1, responses.where(was_loaded), "date_modified", ["survey_id"]
    )
    cursor_updates = advance_cursors(
        cursor_table,
        2,
        responses.where(~was_loaded),
        "date_modified",
        ["survey_id"],
        utc("2024-11-01"),
    )
    return cursor_updates.withColumn(
        "advanced", ~F.equal_null("old_cursor", "new_cursor")
    )


def cursor_safe_resume(spark: SparkSession, landing: str) -> DataFrame:
    """Return each run's safe resume point across all tags and the number of rows that would be reread."""
    readings = read_landing(spark, landing, "sensor_readings")
    resume_points = incremental.safe_resume_points(
        readings, ["sync_run"], "tag_webid", "reading_time"
    )
    return resume_points.withColumnsRenamed(
        {"series_count": "tag_count", "slowest": "slowest_tag"}
    )


def slice_time_windows(spark: SparkSession, landing: str) -> DataFrame:
    """Split two backfills into extraction windows, hourly and 60-day, and count the rows in each."""
    hourly_windows = incremental.slice_by_duration(
        read_landing(spark, landing, "crm_records"),
        "updated_at",
        cursor=utc("2024-09-30T23:20"),
        until=utc("2024-11-05"),
        width=timedelta(seconds=3600),
    )
    date_windows = incremental.slice_by_days(
        read_landing(spark, landing, "grid_load"),
        utc_date(wall_clock(F.col("local_time"))),
        first=date(2024, 9, 1),
        last=date(2024, 11, 4),
        days=60,
    )
    return union_sources(
        {"seconds": hourly_windows, "days": date_windows}, "scheme"
    ).select("scheme", "window_no", "window_start", "window_end", "row_count")


def limit_batch(spark: SparkSession, landing: str, batch_size: int = 200) -> DataFrame:
    """Return the oldest `batch_size` rows after the cursor for each CRM object type, including ties."""
    records = read_landing(spark, landing, "crm_records")
    candidates = records.where(after_cursor("updated_at", utc("2024-10-08")))
    return incremental.limit_batch(
        candidates, "updated_at", batch_size, ["object_type"]
    ).select("delivery_id", "object_type", "record_id", "updated_at", "next_cursor")


def join_changed_keys(
    spark: SparkSession, landing: str, loaded_through: int = 3
) -> DataFrame:
    """Return the latest version of each mail message the history log reports as added since a checkpoint."""
    pages = read_landing(spark, landing, "api_pages")
    add_events = mail.history_mentions(
        pages.where(F.col("sync_run") > loaded_through), "messagesAdded"
    )
    latest_messages = get_latest_changes(
        drop_rejected(mail.message_versions(pages)), mail.ORDER
    )
    return semi_join(
        latest_messages, add_events.dropna(subset=["message_id"]), mail.ORDER.keys
    ).select("account", "message_id", "thread_id", "history_id", "snippet")


def extraction_windows(spark: SparkSession, landing: str) -> DataFrame:
    """Load the commits and return the pending weekly extraction windows for each repository."""
    job = code.COMMITS.job
    return plan_extraction_windows(
        job.run_fresh(spark, landing), job.name, utc("2024-11-05")
    )
