import random
from datetime import date, timedelta
from decimal import Decimal
from statistics import median

import pytest
from pyspark.sql import functions as F

from landfall.operators import rollups
from landfall.operators.joins import union_by_name
from landfall.operators.reports import (
    DATE,
    HIT_METRICS,
    VISIT_DIMENSIONS,
    EngagementRules,
    Report,
    estimate_users,
    run_report,
    run_reports,
)
from landfall.packs import web
from landfall.session import materialize
from landfall.sources.landing import read_landing
from tests.builders import at, make_landing_df
from tests.compare import assert_rows, collect_rows

SECONDS_PER_DAY = 86_400


def _make_web_hits(spark, *seconds, **overrides):
    base_row = {"property_id": "p", "visitor_id": 1, "event_name": "scroll"} | overrides
    rows = [
        base_row | {"hit_id": n, "hit_time": at(s), "page_path": f"/{n}"}
        for n, s in enumerate(seconds)
    ]
    return make_landing_df(spark, "web_hits", rows + rows[:1])


def test_gap_equal_to_timeout_continues_session_across_midnight(spark):
    hits = _make_web_hits(spark, -900, -900, 900, 2700.000001, 2710.000001)
    report = Report(
        (DATE, "landing_page", "visitor_type"),
        ("event_count", "average_duration", "bounce_rate"),
    )
    assert_rows(
        run_report(hits, report),
        [
            ("p", date(2024, 3, 9), "/0", "new", 3, 1800.0, 0.0),
            ("p", date(2024, 3, 10), "/3", "returning", 2, 10.0, 1.0),
        ],
    )
    long_timeout_rules = EngagementRules(gap=timedelta(hours=1))
    assert_rows(
        run_report(hits, Report((), ("sessions",)), long_timeout_rules), [("p", 1)]
    )


def test_filters_apply_before_and_after_aggregation(spark):
    hits = _make_web_hits(spark, 0, 1, SECONDS_PER_DAY, country="X")
    where_report = Report((), ("event_count", "new_users"), where="page_path != '/0'")
    assert_rows(run_report(hits, where_report), [("p", 2, 0)])
    having_report = Report(
        (DATE, "browser"),
        ("sessions", "event_count"),
        "country = 'X'",
        "event_count > 1",
    )
    assert_rows(
        run_report(hits, having_report), [("p", date(2024, 3, 10), "(not set)", 1, 2)]
    )


@pytest.mark.parametrize(
    ("dimensions", "metrics"),
    [
        (["colour"], ["sessions"]),
        ([DATE], ["joy"]),
        ([DATE], []),
        ([DATE], list(HIT_METRICS)[:11]),
        (VISIT_DIMENSIONS, ["sessions"]),
        ([DATE, DATE], ["sessions"]),
    ],
)
def test_report_rejects_invalid_dimensions_and_metrics(dimensions, metrics):
    with pytest.raises(ValueError):
        Report(dimensions, metrics)


def test_batched_presets_match_individual_reports(spark, small_landing, warehouse):
    hits = read_landing(spark, small_landing, "web_hits")
    names = [
        "events_summary",
        "ecommerce_purchases",
        "user_retention",
        "page_performance",
    ]
    web.write_presets(hits, names, warehouse)
    for name in names:
        assert_rows(
            warehouse.read(f"web.{name}"),
            collect_rows(run_report(hits, web.PRESETS[name])),
        )
    with pytest.raises(ValueError, match="Unknown presets"):
        web.write_presets(hits, ["funnel"], warehouse)


def test_refresh_preserves_old_dates_and_is_idempotent(spark, warehouse):
    report = Report((DATE,), ("event_count",))
    initial = [0, SECONDS_PER_DAY, 4 * SECONDS_PER_DAY]
    late = [1, SECONDS_PER_DAY + 1, 9 * SECONDS_PER_DAY]
    for refresh_no, seconds in (
        (1, initial),
        (2, initial + late),
        (2, initial + late + late),
    ):
        web.refresh_report(
            _make_web_hits(spark, *seconds), report, warehouse, "daily", refresh_no
        )
    assert_rows(
        warehouse.read("daily").selectExpr(f"day({DATE})", "event_count", "refresh_no"),
        [(10, 1, 1), (11, 2, 2), (14, 1, 2), (19, 1, 2)],
    )


def test_preset_refresh_rewrites_only_lookback_window_and_is_noop_without_new_hits(
    spark, warehouse
):
    # The third hit continues a session that began before the lookback window.
    initial = [
        0,
        2 * SECONDS_PER_DAY - 60,
        2 * SECONDS_PER_DAY + 60,
        5 * SECONDS_PER_DAY,
    ]
    late = [1, 6 * SECONDS_PER_DAY]
    for seconds in (initial, initial, initial + late):
        web.refresh_presets(_make_web_hits(spark, *seconds), warehouse)
    table = warehouse.table("web.traffic_by_country")
    assert table.last_load() == 2 and table.changed_after(1) == {
        "2024-03-15",
        "2024-03-16",
    }
    assert_rows(
        table.read().selectExpr(f"day({DATE})", "sessions", "new_users", "load_no"),
        [(10, 1, 1, 1), (11, 1, 0, 1), (15, 1, 0, 2), (16, 1, 0, 2)],
    )


def test_lookback_does_not_broadcast_visitors_or_sessions(spark, tmp_path, capsys):
    returning_hits = _make_web_hits(spark, 0, 5 * SECONDS_PER_DAY)
    inactive_hits = _make_web_hits(spark, 0, visitor_id=2).replace(0, 9, "hit_id")
    returning_hits.union(inactive_hits).write.parquet(path := str(tmp_path / "hits"))
    hits = web._get_hits_with_history(
        spark.read.parquet(path), at(2 * SECONDS_PER_DAY).date()
    )
    assert_rows(hits, collect_rows(returning_hits))
    run_report(hits, web.PRESETS["page_performance"]).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_batched_presets_scan_each_hit_once(spark):
    hits = _make_web_hits(spark, 0, 60, SECONDS_PER_DAY, event_name="page_view")
    read_count = spark.sparkContext.accumulator(0)
    instrumented_hits = spark.createDataFrame(
        hits.rdd.map(lambda hit: read_count.add(1) or hit), hits.schema
    )
    assert run_reports(instrumented_hits, web.PRESETS).collect()
    assert read_count.value == hits.count()


def test_batched_reports_since_date_match_individual_reports_with_nulls_and_duplicates(
    spark,
):
    # Each visitor's second session starts before start_date and continues into it.
    seconds = (
        0,
        2 * SECONDS_PER_DAY - 60,
        2 * SECONDS_PER_DAY + 1,
        3 * SECONDS_PER_DAY,
    )
    start_date = at(2 * SECONDS_PER_DAY).date()
    variants = [
        {},
        {"visitor_id": None},
        {"property_id": None},
        {"visitor_id": 2, "country": "X"},
    ]
    hits = union_by_name(
        _make_web_hits(spark, *seconds, event_name="page_view", **overrides).withColumn(
            "hit_id", F.col("hit_id") + 10 * n
        )
        for n, overrides in enumerate(variants + variants[:2])
    )
    hits = materialize(hits.coalesce(1), "hits")
    names = (
        "events_summary",
        "traffic_by_country",
        "user_retention",
        "page_performance",
    )
    reports = {name: web.PRESETS[name] for name in names}
    pruned_hits = web._get_hits_with_history(hits, start_date, web._SHAPING)
    batched_df = materialize(
        run_reports(pruned_hits, reports, since=start_date), "reports"
    )
    full_hits = materialize(web._get_hits_with_history(hits, start_date), "hits")
    for name, report in reports.items():
        expected = collect_rows(
            run_report(full_hits, report).where(F.col(DATE) >= start_date)
        )
        assert expected
        assert_rows(
            batched_df.where(F.col("report") == name).select(
                *report.keys, *report.metrics
            ),
            expected,
        )
    assert run_reports(hits.limit(0), reports, since=start_date).isEmpty()
    with pytest.raises(ValueError, match="by date"):
        run_reports(hits, {"total": Report((), ("event_count",))}, since=start_date)


def test_large_user_estimates_are_within_tolerance_and_ignore_order_and_duplicates(
    spark,
):
    hits = spark.range(200_000).selectExpr(
        "'p' property_id", "id visitor_id", "timestamp(0) hit_time"
    )
    estimates = collect_rows(estimate_users(hits.coalesce(1)))
    assert [row[3] for row in estimates] == pytest.approx([200_000] * 3, rel=0.03)
    assert_rows(estimate_users(hits.union(hits).repartition(7)), estimates)


def test_median_is_exact_for_any_group_size(spark):
    rng = random.Random(5)
    groups = {
        size: [rng.lognormvariate(0, 3) for _ in range(size)]
        for size in (1, 2, 3, 1000, 60_001)
    }
    groups[0] = [1.0] * 15_000 + [3.0] * 15_000
    df = spark.createDataFrame(
        [(k, v) for k, values in groups.items() for v in [*values, None]], ["k", "v"]
    )
    summary = rollups.numeric_summary(df, ["k"], "v").select(
        "k", "value_count", "median_value"
    )
    assert_rows(
        summary, [(key, len(values), median(values)) for key, values in groups.items()]
    )


def test_peak_ties_resolve_to_earliest_timestamp(spark):
    loads = [
        ("sun", 0, 2),
        ("wind", 0, 3),
        ("wind", 1, 5),
        ("wind", 2, -1),
        ("sun", 3, -1),
    ]
    df = spark.createDataFrame(
        [("d", component, at(t), Decimal(n)) for component, t, n in loads], list("dptn")
    )
    assert_rows(
        rollups.compute_peaks_and_valleys(df, ["d"], "p", "t", "n"),
        [
            ("d", "sun", 5, at(0), -1, at(2), 2, None),
            ("d", "wind", 5, at(0), -1, at(2), 3, -1),
        ],
    )


def test_monthly_index_uses_earliest_year_as_baseline(spark):
    months = [date(2023, 1, 1), date(2023, 5, 1), date(2024, 1, 1)]
    amounts = [("a", *row) for row in zip(months, (1, 3, 5))] + [("zero", months[0], 0)]
    assert_rows(
        rollups.with_year_totals(
            rollups.month_totals(
                spark.createDataFrame(amounts, list("kdn")), ["k"], "d", "n"
            ),
            ["k"],
        ),
        [
            ("a", months[0], 1, 1, 4, 50.0),
            ("a", months[1], 1, 3, 4, 150.0),
            ("a", months[2], 1, 5, 5, 250.0),
            ("zero", months[0], 1, 0, 0, None),
        ],
    )
