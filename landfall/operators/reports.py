"""Web-analytics reports: metrics by dimensions for each property, computed from raw hits."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.basics import any_of, or_default
from landfall.functions.times import time_bucket, utc_date
from landfall.operators.joins import join_parents, union_by_name
from landfall.operators.ranking import first_per_group
from landfall.operators.sessions import session_slots
from landfall.session import materialize, materialize_partitioned

PROPERTY = "property_id"
DATE = "report_date"
NOT_SET = "(not set)"
MAX_DIMENSIONS = 9
MAX_METRICS = 10

# Hit dimensions vary within a session, visit dimensions come from the session's first hit, and
# session dimensions exist only at session level.
HIT_DIMENSIONS = (
    "event_name",
    "page_path",
    "page_title",
    "item_id",
    "item_name",
    "promotion_name",
)
VISIT_DIMENSIONS = (
    DATE,
    "traffic_source",
    "traffic_medium",
    "channel_group",
    "country",
    "lang",
    "device_category",
    "browser",
    "operating_system",
    "audience_name",
)
SESSION_DIMENSIONS = ("landing_page", "visitor_type")

# Maps each item metric to the event whose quantities it sums.
ITEM_EVENTS = {
    "items_viewed": "view_item",
    "items_added_to_cart": "add_to_cart",
    "items_purchased": "purchase",
    "items_viewed_in_promotion": "view_promotion",
    "items_clicked_in_promotion": "select_promotion",
}
_COUNTS = ("event_count", "page_views", "key_events", "new_users", *ITEM_EVENTS)
_AMOUNTS = ("total_revenue", "item_revenue", "ad_cost")

HIT_METRICS = {
    **{name: f"coalesce(sum({name}), 0)" for name in _COUNTS},
    **{name: f"CAST(coalesce(sum({name}), 0) AS DECIMAL(18, 2))" for name in _AMOUNTS},
    "active_users": "count(DISTINCT visitor_id)",
}
SESSION_METRICS = {
    "sessions": "count(*)",
    "engaged_sessions": "count_if(engaged)",
    "engagement_rate": "count_if(engaged) / count(*)",
    "bounce_rate": "count_if(NOT engaged) / count(*)",
    "average_duration": "avg(seconds)",
    "sessions_per_user": "count(*) / count(DISTINCT visitor_id)",
    "views_per_session": "sum(page_views) / count(*)",
}

Condition = Column | str | None

_VISITOR = (PROPERTY, "visitor_id")
# False for lookback hits, which are used only for sessionization and first-visit detection.
_IS_REPORTED = "_is_reported"


class Grain(Enum):
    """The grain of the fact rows that a report aggregates."""

    HITS = "hits, by their own dimensions"
    SESSIONS = "sessions, by the dimensions of their first hit"
    TOUCHES = (
        "sessions, once under every combination of dimensions that their hits have"
    )


@dataclass(frozen=True)
class EngagementRules:
    """Session inactivity timeout, engagement thresholds and key event names."""

    gap: timedelta = timedelta(minutes=30)
    engaged_after: timedelta = timedelta(seconds=10)
    engaged_views: int = 2
    key_events: Sequence[str] = ("purchase", "sign_up")


@dataclass(frozen=True)
class Report:
    """A report definition: the metrics to compute and the dimensions to group by.

    `where` filters on dimensions before aggregation and `having` on metrics after it. Each is a
    column or a SQL expression.
    """

    dimensions: Sequence[str]
    metrics: Sequence[str]
    where: Condition = None
    having: Condition = None

    def __post_init__(self) -> None:
        known_dimensions = {*HIT_DIMENSIONS, *VISIT_DIMENSIONS, *SESSION_DIMENSIONS}
        if unknown := set(self.dimensions) - known_dimensions:
            raise ValueError(f"Unknown dimensions: {sorted(unknown)}")
        if unknown := set(self.metrics) - {*HIT_METRICS, *SESSION_METRICS}:
            raise ValueError(f"Unknown metrics: {sorted(unknown)}")
        if len(self.dimensions) > MAX_DIMENSIONS:
            raise ValueError(f"A report has at most {MAX_DIMENSIONS} dimensions")
        if not 1 <= len(self.metrics) <= MAX_METRICS:
            raise ValueError(f"A report has from 1 to {MAX_METRICS} metrics")
        if len({*self.dimensions, *self.metrics}) < len(self.dimensions) + len(
            self.metrics
        ):
            raise ValueError("A report names each dimension and metric once")

    @property
    def keys(self) -> list[str]:
        """The columns that uniquely identify a report row."""
        return [PROPERTY, *self.dimensions]

    @property
    def grain(self) -> Grain:
        """The fact grain required by the report's metrics and dimensions."""
        if not {*self.metrics, *self.dimensions} & {
            *SESSION_METRICS,
            *SESSION_DIMENSIONS,
        }:
            return Grain.HITS
        return (
            Grain.TOUCHES
            if set(self.dimensions) & set(HIT_DIMENSIONS)
            else Grain.SESSIONS
        )


def run_report(
    hits: DataFrame, report: Report, rules: EngagementRules = EngagementRules()
) -> DataFrame:
    """Compute metrics per property and combination of dimensions, deduplicating hits on `hit_id`."""
    return run_reports(hits, {"": report}, rules).select(*report.keys, *report.metrics)


def run_reports(
    hits: DataFrame,
    reports: Mapping[str, Report],
    rules: EngagementRules = EngagementRules(),
    since: date | None = None,
) -> DataFrame:
    """Compute and union several reports, labeled in `report`. Dimensions a report does not use are null.

    Reports of the same grain share one pass over the hits and one aggregation. `since` sets a start date
    for reports grouped by date; earlier hits are used only for sessionization and first-visit detection.
    """
    if since and any(DATE not in report.dimensions for report in reports.values()):
        raise ValueError("Only reports by date can start at a date")
    is_reported = F.col(DATE) >= since if since else F.lit(True)
    metric_exprs = HIT_METRICS | SESSION_METRICS
    results = []
    for grain_reports, facts in _facts_by_grain(
        _with_date(hits).withColumn(_IS_REPORTED, is_reported), reports, rules
    ):
        metrics = dict.fromkeys(
            name for report in grain_reports.values() for name in report.metrics
        )
        grouped = facts.where(is_reported).groupBy(
            "report", PROPERTY, *_dimension_names(grain_reports)
        )
        metrics_df = grouped.agg(
            *(F.expr(f"{metric_exprs[name]} AS {name}") for name in metrics)
        )
        labels = (
            F.when(F.col("report") == names[0], F.lit(names))
            for names in _group_equivalent_reports(grain_reports)
        )
        results.append(metrics_df.withColumn("report", F.explode(F.coalesce(*labels))))
    having_filters = (
        (F.col("report") == name) & _to_condition(r.having)
        for name, r in reports.items()
    )
    return union_by_name(results).where(any_of(having_filters))


def _facts_by_grain(
    hits: DataFrame, reports: Mapping[str, Report], rules: EngagementRules
) -> Iterator[tuple[Mapping[str, Report], DataFrame]]:
    """Yield the reports of each grain together with the fact rows they aggregate.

    Combining the touch grain with another takes four or more passes over the hits, so in that case
    they are deduplicated once and materialized. Otherwise each pass deduplicates only the rows and
    columns it reads.
    """
    hit_reports, session_reports, touch_reports = (
        {name: report for name, report in reports.items() if report.grain is grain}
        for grain in (Grain.HITS, Grain.SESSIONS, Grain.TOUCHES)
    )
    materialize_hits = bool(touch_reports and (hit_reports or session_reports))
    if materialize_hits:
        hits = materialize_partitioned(
            first_per_group(hits, ["hit_id"], [F.isnull("visitor_id")]),
            "hits",
            _IS_REPORTED,
        )
    if hit_reports:
        yield hit_reports, _hit_facts(
            hits, hit_reports, rules, may_repeat=not materialize_hits
        )
    if session_reports or touch_reports:
        visitor_hits = _with_measures(
            hits.dropna(subset=["visitor_id"]), rules, may_repeat=not materialize_hits
        )
        sessions = _aggregate_sessions(
            _build_session_slots(visitor_hits, session_reports, rules), rules
        )
        if session_reports and touch_reports:
            sessions = materialize(
                sessions.drop(*_unused_sums(session_reports)), "sessions"
            )
            # Repartition by visitor so that counting distinct users needs no shuffle per report.
            yield session_reports, _session_facts(
                sessions.repartition(*_VISITOR), session_reports
            )
        elif session_reports:
            yield session_reports, _session_facts(sessions, session_reports)
        if touch_reports:
            yield touch_reports, _touch_facts(
                visitor_hits.where(_IS_REPORTED), sessions, touch_reports, rules
            )


def _to_condition(condition: Condition) -> Column:
    return condition if isinstance(condition, Column) else F.expr(condition or "true")


def _dimension_names(reports: Mapping[str, Report]) -> list[str]:
    return list(
        dict.fromkeys(name for report in reports.values() for name in report.dimensions)
    )


def _group_equivalent_reports(reports: Mapping[str, Report]) -> list[list[str]]:
    """Group report names by dimensions and `where` filter (same SQL text or same Column object)."""
    groups = {}
    for name, report in reports.items():
        filter_key = (
            id(report.where) if isinstance(report.where, Column) else report.where
        )
        groups.setdefault((frozenset(report.dimensions), filter_key), []).append(name)
    return list(groups.values())


def _additive_measures(rules: EngagementRules) -> dict[str, Column]:
    """Return the per-hit expression for each additive metric."""
    return {
        "event_count": F.lit(1),
        "page_views": F.expr("int(event_name = 'page_view')"),
        "key_events": F.col("event_name").isin(list(rules.key_events)).cast("int"),
        **{
            name: F.expr(f"IF(event_name = '{event}', coalesce(quantity, 1), 0)")
            for name, event in ITEM_EVENTS.items()
        },
        "total_revenue": F.expr("revenue"),
        "item_revenue": F.expr("IF(event_name = 'purchase', revenue, NULL)"),
        "ad_cost": F.expr("ad_cost"),
    }


def _sum_aggregates() -> list[Column]:
    return [
        F.expr(f"sum({name}) AS {name}")
        for name in _COUNTS + _AMOUNTS
        if name != "new_users"
    ]


def _unused_sums(reports: Mapping[str, Report]) -> set[str]:
    """Return the session sum columns that neither the touch facts nor these reports need.

    A `where` filter may reference any of them, so the result is empty if any report has one.
    """
    if any(report.where is not None for report in reports.values()):
        return set()
    requested_metrics = {name for report in reports.values() for name in report.metrics}
    return {*_COUNTS, *_AMOUNTS} - {*requested_metrics, "page_views", "new_users"}


def _with_date(hits: DataFrame) -> DataFrame:
    return hits.withColumn(DATE, utc_date("hit_time"))


def _with_measures(
    hits: DataFrame, rules: EngagementRules, may_repeat: bool
) -> DataFrame:
    return (hits.dropDuplicates(["hit_id"]) if may_repeat else hits).withColumns(
        _additive_measures(rules)
    )


def _explode_by_report(facts: DataFrame, reports: Mapping[str, Report]) -> DataFrame:
    """Explode each fact into one row per report whose filter it matches, with that report's dimensions.

    Equivalent reports share a single row, labeled with the first report's name.
    """
    dimensions = _dimension_names(reports)
    distinct_reports = {
        label: reports[label] for label, *_ in _group_equivalent_reports(reports)
    }

    def get_dimension_value(name: str, report: Report) -> Column:
        if name not in report.dimensions:
            return F.lit(None)
        return F.col(name) if name == DATE else or_default(name, NOT_SET)

    report_structs = [
        F.when(
            _to_condition(report.where),
            F.struct(
                F.lit(label).alias("report"),
                *(get_dimension_value(n, report).alias(n) for n in dimensions),
            ),
        )
        for label, report in distinct_reports.items()
    ]
    exploded_df = facts.withColumn("_cell", F.explode(F.array(*report_structs))).where(
        F.isnotnull("_cell")
    )
    return exploded_df.drop(*dimensions).select("*", "_cell.*")


def _hit_facts(
    hits: DataFrame,
    reports: Mapping[str, Report],
    rules: EngagementRules,
    may_repeat: bool,
) -> DataFrame:
    hit_filter = F.col(_IS_REPORTED) & any_of(
        _to_condition(r.where) for r in reports.values()
    )
    facts = _with_measures(hits.where(hit_filter), rules, may_repeat)
    if any("new_users" in report.metrics for report in reports.values()):
        # To avoid a join, union in each visitor's first hit as an extra row that counts only as a new user.
        first_hits = first_per_group(
            hits.dropna(subset=["visitor_id"]), _VISITOR, ["hit_time", "hit_id"]
        )
        facts = union_by_name(
            [facts, first_hits.drop(*_AMOUNTS).withColumn("new_users", F.lit(1))]
        )
    return _explode_by_report(facts, reports)


def _build_session_slots(
    hits: DataFrame, reports: Mapping[str, Report], rules: EngagementRules
) -> DataFrame:
    """Build session slots with summed measures and the first hit's dimensions in `opening`."""
    has_filter = any(report.where is not None for report in reports.values())
    dimensions = [
        name
        for name in VISIT_DIMENSIONS
        if has_filter or name in _dimension_names(reports)
    ]
    hit_struct = F.struct(
        "hit_time", "hit_id", F.col("page_path").alias("landing_page"), *dimensions
    )
    return session_slots(
        hits,
        _VISITOR,
        "hit_time",
        rules.gap,
        [*_sum_aggregates(), F.min(hit_struct).alias("opening")],
    )


def _aggregate_sessions(slots: DataFrame, rules: EngagementRules) -> DataFrame:
    """Aggregate slots into one row per session, with summed measures and session-level attributes."""
    duration_seconds = (
        F.unix_micros(F.max("ended_at")) - F.unix_micros(F.min("started_at"))
    ) / 1e6
    is_first_day = utc_date(F.min("started_at")) == utc_date(F.min("first_seen_at"))
    sessions = slots.groupBy(*_VISITOR, "session_no").agg(
        *_sum_aggregates(),
        duration_seconds.alias("seconds"),
        F.when(is_first_day, "new").otherwise("returning").alias("visitor_type"),
        F.min("opening").alias("opening"),
        F.sequence(F.min("slot"), F.max("slot")).alias("slots"),
    )
    is_engaged = (
        (F.col("seconds") > rules.engaged_after.total_seconds())
        | (F.col("page_views") >= rules.engaged_views)
        | (F.col("key_events") > 0)
    )
    return sessions.withColumns(
        {"engaged": is_engaged, "new_users": F.expr("int(session_no = 1)")}
    )


def _session_facts(sessions: DataFrame, reports: Mapping[str, Report]) -> DataFrame:
    return _explode_by_report(sessions.select("*", "opening.*"), reports)


def _touch_facts(
    hits: DataFrame,
    sessions: DataFrame,
    reports: Mapping[str, Report],
    rules: EngagementRules,
) -> DataFrame:
    session_cols = ["session_no", "seconds", "engaged", "new_users"]
    sessions_by_slot = sessions.select(
        *_VISITOR,
        *session_cols,
        "visitor_type",
        "opening.landing_page",
        F.explode("slots").alias("slot"),
    )
    slotted_hits = hits.withColumn("slot", time_bucket("hit_time", rules.gap))
    joined_df = join_parents(
        slotted_hits, sessions_by_slot, [*_VISITOR, "slot"], ["hit_id"]
    )
    return (
        _explode_by_report(
            joined_df.where(any_of(_to_condition(r.where) for r in reports.values())),
            reports,
        )
        .groupBy("report", *_VISITOR, *session_cols, *_dimension_names(reports))
        .agg(*_sum_aggregates())
    )


def estimate_users(hits: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Estimate `active_users` per property for each `day`, each `month` and `all` time.

    One HyperLogLog sketch is built per day, and the daily sketches are merged for the longer periods.
    The standard error is 1.04 / sqrt(2 ** log2_registers), which is 0.8% by default.
    """
    daily_sketches = (
        hits.dropna(subset=["visitor_id"])
        .groupBy(PROPERTY, utc_date("hit_time").alias(DATE))
        .agg(F.hll_sketch_agg("visitor_id", log2_registers).alias("sketch"))
    )
    periods_expr = (
        f"stack(3, 'day', string({DATE}), 'month', left({DATE}, 7), 'all', 'all')"
    )
    merged_sketches = (
        daily_sketches.selectExpr(
            PROPERTY, f"{periods_expr} AS (grain, period)", "sketch"
        )
        .groupBy(PROPERTY, "grain", "period")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )
    # Union each sketch with itself: a sketch's estimate depends on input order until it has been merged.
    estimate = F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
    return merged_sketches.withColumn("active_users", estimate).drop("sketch")
