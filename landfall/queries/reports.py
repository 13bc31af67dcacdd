"""Web analytics reports computed from raw hits."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.text import matches_wildcard
from landfall.functions.times import utc
from landfall.operators.joins import union_sources
from landfall.operators.reports import (
    DATE,
    PROPERTY,
    Report,
    estimate_users,
    run_report,
)
from landfall.packs import web
from landfall.sinks.tables import Warehouse
from landfall.sources.landing import read_landing


def _materialize_presets(
    spark: SparkSession, landing: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    warehouse = Warehouse.scratch(spark)
    web.write_presets(read_landing(spark, landing, "web_hits"), names, warehouse)
    return {name: warehouse.read(f"web.{name}") for name in names}


def _materialize_preset(spark: SparkSession, landing: str, name: str) -> DataFrame:
    return _materialize_presets(spark, landing, [name])[name]


def _union_presets(
    tables: Mapping[str, DataFrame], metrics: Sequence[str]
) -> DataFrame:
    """Union preset tables, mapping their dimensions to `dimension_1` and `dimension_2`."""

    def align_schema(name: str, df: DataFrame) -> DataFrame:
        first_dim, second_dim = [*web.PRESETS[name].dimensions[1:], "''"][:2]
        return df.selectExpr(
            PROPERTY,
            DATE,
            f"{first_dim} AS dimension_1",
            f"{second_dim} AS dimension_2",
            *metrics,
        )

    return union_sources(
        {name: align_schema(name, df) for name, df in tables.items()}, "report"
    )


def _preset_names_for_metrics(metrics: Sequence[str]) -> list[str]:
    return [name for name, report in web.PRESETS.items() if report.metrics == metrics]


def _materialize_preset_group(
    spark: SparkSession, landing: str, metrics: Sequence[str]
) -> DataFrame:
    return _union_presets(
        _materialize_presets(spark, landing, _preset_names_for_metrics(metrics)),
        metrics,
    )


def report_metrics(spark: SparkSession, landing: str) -> DataFrame:
    """Report events, views, users, new users, key events and revenue by date and event name."""
    return _materialize_preset(spark, landing, "events_summary")


def report_filtered(spark: SparkSession, landing: str) -> DataFrame:
    """Report mobile and tablet shop traffic by country, excluding very small groups."""
    report = Report(
        dimensions=("country", "device_category"),
        metrics=("event_count", "active_users", "total_revenue"),
        where=F.col("device_category").isin("mobile", "tablet")
        & matches_wildcard("page_path", "/shop/*"),
        having="active_users >= 2 AND event_count > 5",
    )
    report_df = run_report(read_landing(spark, landing, "web_hits"), report)
    return Warehouse.scratch(spark).publish("web.mobile_shop", report_df)


def report_sessions(spark: SparkSession, landing: str) -> DataFrame:
    """Report session engagement, duration and revenue by date and landing page."""
    return _materialize_preset(spark, landing, "landing_page_performance")


def report_session_presets(spark: SparkSession, landing: str) -> DataFrame:
    """Report daily sessions by country, acquisition, device, technology, language and audience."""
    return _materialize_preset_group(spark, landing, web.SESSION_BREAKDOWN)


def report_page_performance(spark: SparkSession, landing: str) -> DataFrame:
    """Report daily views per page, with the duration and bounce rate of the sessions that viewed it."""
    return _materialize_preset(spark, landing, "page_performance")


def report_item_presets(spark: SparkSession, landing: str) -> DataFrame:
    """Report daily item sales and promotion performance."""
    return _materialize_preset_group(spark, landing, web.ITEM_BREAKDOWN)


def report_new_returning(spark: SparkSession, landing: str) -> DataFrame:
    """Report daily users, sessions and engagement for new (first-day) and returning users."""
    return _materialize_preset(spark, landing, "user_retention")


def report_refresh(spark: SparkSession, landing: str) -> DataFrame:
    """Load the advertising report up to an October cutoff, then incrementally refresh its latest days."""
    hits = read_landing(spark, landing, "web_hits")
    warehouse = Warehouse.scratch(spark)
    report = web.PRESETS["advertising_channels"]
    table_name = "web.advertising_channels"
    initial_hits = hits.where(F.col("received_at") < utc("2024-10-22"))
    web.refresh_report(initial_hits, report, warehouse, table_name, refresh_no=1)
    web.refresh_report(hits, report, warehouse, table_name, refresh_no=2)
    return warehouse.read(table_name).selectExpr(
        *report.keys, *report.metrics, "refresh_no > 1 AS refreshed"
    )


def web_presets_sync(spark: SparkSession, landing: str) -> DataFrame:
    """Run three loads of all presets and return the session reports, with the load that last wrote each row."""
    hits = read_landing(spark, landing, "web_hits")
    warehouse = Warehouse.scratch(spark)
    cutoff_filters = [
        *(F.col("received_at") < utc(day) for day in ("2024-10-15", "2024-10-29")),
        F.lit(True),
    ]
    load_numbers = []
    for cutoff_filter in cutoff_filters:
        web.refresh_presets(hits.where(cutoff_filter), warehouse)
        load_numbers.append(warehouse.table("web.presets_cursors").last_load())
    preset_names = [
        *_preset_names_for_metrics(web.SESSION_BREAKDOWN),
        "landing_page_performance",
    ]
    report_df = _union_presets(
        {name: warehouse.read(f"web.{name}") for name in preset_names},
        ["sessions", "active_users", "new_users", "load_no"],
    )
    # Renumber by position, since a load without new hits does not increment the load number.
    return report_df.withColumn(
        "load_no", F.array_position(F.lit(load_numbers), F.col("load_no")).cast("int")
    )


def report_users_approx(spark: SparkSession, landing: str) -> DataFrame:
    """Estimate distinct users per day, per month and over all time."""
    return estimate_users(read_landing(spark, landing, "web_hits"))
