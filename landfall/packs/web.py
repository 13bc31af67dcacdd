"""Web analytics: reports computed from raw hits, and precomputed report pages from an analytics service."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.basics import any_of, evaluate_once
from landfall.functions.json import Json
from landfall.functions.scalars import to_double, to_whole_number
from landfall.functions.text import snake_case_name
from landfall.functions.times import compact_date, utc
from landfall.operators.changes import ChangeOrder
from landfall.operators.incremental import with_lookback
from landfall.operators.joins import join_parents, union_by_name
from landfall.operators.reports import (
    DATE,
    ITEM_EVENTS,
    PROPERTY,
    Grain,
    Report,
    run_report,
    run_reports,
)
from landfall.operators.reshape import values_by_position, header_positions
from landfall.plans.checkpoints import RefreshProgress
from landfall.plans.concurrency import ConcurrentActions
from landfall.plans.loads import Load, SyncJob
from landfall.plans.packs import Landing, Pack
from landfall.session import materialize, materialize_partitioned
from landfall.sinks.destinations import advance_cursors, read_stored_cursor, upsert
from landfall.sinks.layouts import PartitionLayout
from landfall.sinks.tables import Warehouse
from landfall.sources.landing import SYNC_RUN
from landfall.sources.pages import (
    PAGE_ORDER,
    RECORD,
    find_page_gaps,
    parse_page_bodies,
    explode_records,
    parse_valid_bodies,
)

# Hits can arrive late, so a refresh recomputes this far back from its last date.
LOOKBACK = timedelta(days=3)

_BY_DATE = PartitionLayout(time=DATE)
# The only columns that presets need from historical hits, to derive sessions, engagement and landing pages.
_SHAPING = ("hit_id", PROPERTY, "visitor_id", "hit_time", "event_name", "page_path")
_EVENTS = (
    "event_count",
    "page_views",
    "key_events",
    "active_users",
    "new_users",
    "total_revenue",
)
SESSION_BREAKDOWN = (
    "sessions",
    "engaged_sessions",
    "engagement_rate",
    "active_users",
    "new_users",
    "page_views",
    "key_events",
)
ITEM_BREAKDOWN = (*ITEM_EVENTS, "item_revenue")
_LANDING = (
    "sessions",
    "active_users",
    "new_users",
    "engagement_rate",
    "bounce_rate",
    "average_duration",
    "sessions_per_user",
    "views_per_session",
    "key_events",
    "total_revenue",
)

# Prebuilt daily reports. The two journey reports count events by name; they are not funnels.
PRESETS = {
    "events_summary": Report((DATE, "event_name"), _EVENTS),
    "purchase_journey": Report((DATE, "event_name"), ("active_users", "event_count")),
    "checkout_journey": Report((DATE, "event_name"), ("active_users", "event_count")),
    "advertising_channels": Report(
        (DATE, "channel_group"),
        ("event_count", "key_events", "ad_cost", "total_revenue"),
    ),
    "ecommerce_purchases": Report(
        (DATE, "item_id", "item_name"), ITEM_BREAKDOWN, where="item_id IS NOT NULL"
    ),
    "promotions_performance": Report(
        (DATE, "promotion_name"), ITEM_BREAKDOWN, where="promotion_name IS NOT NULL"
    ),
    "traffic_by_country": Report((DATE, "country"), SESSION_BREAKDOWN),
    "user_acquisition": Report(
        (DATE, "traffic_source", "traffic_medium"), SESSION_BREAKDOWN
    ),
    "device_breakdown": Report((DATE, "device_category", "browser"), SESSION_BREAKDOWN),
    "tech_details": Report((DATE, "browser", "operating_system"), SESSION_BREAKDOWN),
    "demographic_details": Report((DATE, "lang", "country"), SESSION_BREAKDOWN),
    "audience_performance": Report((DATE, "audience_name"), SESSION_BREAKDOWN),
    "landing_page_performance": Report((DATE, "landing_page"), _LANDING),
    "user_retention": Report(
        (DATE, "visitor_type"), ("active_users", "sessions", "engagement_rate")
    ),
    "page_performance": Report(
        (DATE, "page_path", "page_title"),
        ("page_views", "sessions", "average_duration", "bounce_rate"),
        where="event_name = 'page_view'",
    ),
}


def write_presets(hits: DataFrame, names: Sequence[str], warehouse: Warehouse) -> None:
    """Compute the named presets together and write each to its `web.NAME` table."""
    if unknown := set(names) - set(PRESETS):
        raise ValueError(
            f"Unknown presets {sorted(unknown)}; choose from {sorted(PRESETS)}"
        )
    results = run_reports(hits, {name: PRESETS[name] for name in names})
    if len(names) > 1:
        results = materialize(results, "reports")
    with ConcurrentActions(warehouse.spark) as writes:
        for name in names:
            columns = [*PRESETS[name].keys, *PRESETS[name].metrics]
            rows = results.where(F.col("report") == name).select(columns)
            writes.start(warehouse.table(f"web.{name}").replace, rows)


def _get_hits_with_history(
    hits: DataFrame, start_date: date, history_columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Return hits from `start_date` onward, plus the same visitors' earlier hits, which sessionization needs."""
    visitor_keys = [PROPERTY, "visitor_id"]
    is_recent = F.col("hit_time") >= utc(str(start_date))
    recent_visitors = hits.where(is_recent).select(*visitor_keys).distinct()
    history = join_parents(
        hits.where(~is_recent).select(*history_columns),
        recent_visitors,
        visitor_keys,
        ["hit_id"],
    )
    return union_by_name([hits.where(is_recent), history])


def refresh_presets(
    hits: DataFrame, warehouse: Warehouse, lookback: timedelta = LOOKBACK
) -> None:
    """Upsert each preset into its date-partitioned table, starting `lookback` before its last date.

    Earlier dates are neither computed nor written, and the refresh is a no-op without new hits. Rows
    record the `load_no` that wrote them, and `web.presets_cursors` tracks each report's last date.
    """
    cursors = warehouse.table("web.presets_cursors")
    state = hits.agg(
        F.count("*").alias("hits"), F.max(F.unix_micros("received_at")).alias("newest")
    ).first()
    for refresh_no, _ in RefreshProgress(warehouse, "web.presets").pending(
        state.asDict()
    ):
        stored = cursors.stored(before=refresh_no)
        last_dates = dict.fromkeys(PRESETS) | dict(
            [] if stored is None else stored.collect()
        )
        cursor_dates = list(filter(None, last_dates.values()))
        # Reports with no rows yet get a full backfill.
        groups = [
            (
                hits,
                [name for name, last_date in last_dates.items() if not last_date],
                None,
            )
        ]
        if cursor_dates:
            start_date = min(cursor_dates) - lookback
            incremental_hits = _get_hits_with_history(hits, start_date, _SHAPING)
            groups.append(
                (
                    incremental_hits,
                    [name for name, last_date in last_dates.items() if last_date],
                    start_date,
                )
            )
        computed = union_by_name(
            run_reports(group_hits, {n: PRESETS[n] for n in names}, since=since)
            for group_hits, names, since in groups
            if names
        )
        in_refresh_window = any_of(
            (F.col("report") == name) & with_lookback(DATE, last_date, lookback)
            for name, last_date in last_dates.items()
        )
        results = materialize_partitioned(
            computed.where(in_refresh_window).withColumn("load_no", F.lit(refresh_no)),
            "reports",
            "report",
        )
        with ConcurrentActions(warehouse.spark) as writes:
            for name, report in PRESETS.items():
                rows = results.where(F.col("report") == name).select(
                    *report.keys, *report.metrics, "load_no"
                )
                order = ChangeOrder(report.keys, "load_no", (DATE,))
                writes.start(
                    upsert,
                    warehouse.table(f"web.{name}"),
                    refresh_no,
                    rows,
                    order,
                    _BY_DATE,
                )
        advance_cursors(cursors, refresh_no, results, DATE, ["report"])


def _refresh_presets(landing: Landing, warehouse: Warehouse) -> None:
    refresh_presets(landing("web_hits"), warehouse)


def refresh_report(
    hits: DataFrame,
    report: Report,
    warehouse: Warehouse,
    table: str,
    refresh_no: int,
    lookback: timedelta = LOOKBACK,
) -> None:
    """Recompute a daily report from `lookback` before its last date, and upsert those dates.

    Rows record the `refresh_no` that wrote them. Replaying an already applied `refresh_no` is a no-op.
    """
    if DATE not in report.dimensions:
        raise ValueError("Only a report by date can be refreshed in part")
    target = warehouse.table(table)
    cursors = warehouse.table(f"{table}_cursors")
    last_date = read_stored_cursor(cursors)
    # Sessions and first visits depend on earlier hits; other reports can push the filter down to the scan.
    if last_date and report.grain is Grain.HITS and "new_users" not in report.metrics:
        hits = hits.where(with_lookback("hit_time", utc(str(last_date)), lookback))
    in_refresh_window = with_lookback(DATE, last_date, lookback)
    rows = (
        run_report(hits, report)
        .where(in_refresh_window)
        .withColumn("refresh_no", F.lit(refresh_no))
    )
    order = ChangeOrder(report.keys, "refresh_no", (DATE,))
    upsert(target, refresh_no, materialize(rows, "report"), order, _BY_DATE)
    advance_cursors(cursors, refresh_no, target.read().where(in_refresh_window), DATE)


@dataclass(frozen=True)
class ReportPages:
    """The definition of a report requested from the analytics service. Each account is a property.

    `metrics` maps each metric name to its type in the service. A report with a `date` dimension is
    upserted by day, with the latest fetch replacing earlier ones; any other report is fully replaced.
    """

    table: str
    endpoint: str
    dimensions: Sequence[str]
    metrics: Mapping[str, str]

    @property
    def job(self) -> SyncJob:
        """The job that syncs the table."""
        return SyncJob(
            self.table, self._load, "api_pages", f"endpoint = '{self.endpoint}'"
        )

    @property
    def keys(self) -> list[str]:
        """The columns that identify a row."""
        return [
            PROPERTY,
            *(DATE if n == "date" else snake_case_name(n) for n in self.dimensions),
        ]

    @property
    def order(self) -> ChangeOrder:
        """The change order, in which the most recently fetched row takes precedence."""
        return ChangeOrder(self.keys, SYNC_RUN, PAGE_ORDER)

    @property
    def columns(self) -> list[str]:
        """The key columns followed by the metric columns."""
        return [*self.keys, *map(snake_case_name, self.metrics)]

    def rows(self, pages: DataFrame) -> DataFrame:
        """Parse pages into typed rows, matching values to each page's headers by position."""

        def extract_strings(array_field: str, key: str) -> Column:
            return F.transform(
                RECORD[array_field].items, lambda item: Json(item)[key].text
            )

        fields_by_kind = {
            "dimension": list(self.dimensions),
            "metric": list(self.metrics),
        }
        rows, raw_values = parse_page_bodies(pages), {}
        for kind, names in fields_by_kind.items():
            headers = extract_strings(f"{kind}Headers", "name")
            rows = rows.withColumn(f"{kind}_places", header_positions(headers, names))
        rows = explode_records(rows, "rows")
        for kind, names in fields_by_kind.items():
            rows = rows.withColumn(
                f"{kind}_values",
                evaluate_once(extract_strings(f"{kind}Values", "value")),
            )
            raw_values |= values_by_position(f"{kind}_values", f"{kind}_places", names)
        typed_values = [
            F.col("account"),
            *(self._typed(name, text) for name, text in raw_values.items()),
        ]
        temp_columns = (
            f"{kind}_{suffix}"
            for kind in fields_by_kind
            for suffix in ("places", "values")
        )
        return rows.withColumns(dict(zip(self.columns, typed_values))).drop(
            *temp_columns
        )

    def _typed(self, name: str, text: Column) -> Column:
        if name in self.metrics:
            return (
                to_whole_number(text)
                if self.metrics[name] == "TYPE_INTEGER"
                else to_double(text)
            )
        return compact_date(text) if name == "date" else text

    def _load(self, load: Load) -> None:
        rows = load.accept(self.rows(load.rows), *self.keys)
        if DATE in self.keys:
            load.upsert(self.table, rows, self.order)
            page_gaps = find_page_gaps(load.rows).withColumnRenamed("account", PROPERTY)
            load.advance_cursors(
                rows, DATE, [PROPERTY], load.started_at.date(), page_gaps
            )
        else:
            listings = parse_valid_bodies(load.rows).selectExpr(
                f"account AS {PROPERTY}", SYNC_RUN
            )
            load.relist(self.table, rows, self.order, load.keep(listings))


TRAFFIC = ReportPages(
    "web.traffic",
    "report/traffic",
    dimensions=("date", "country"),
    metrics={
        "activeUsers": "TYPE_INTEGER",
        "sessions": "TYPE_INTEGER",
        "screenPageViews": "TYPE_INTEGER",
        "engagementRate": "TYPE_FLOAT",
    },
)

PACK = Pack("web", [TRAFFIC.job], refreshes=[_refresh_presets])
