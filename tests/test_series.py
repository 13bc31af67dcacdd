"""Test series and interval operators against pure Python references with varying time block boundaries."""

import random
from datetime import timedelta
from functools import partial
from itertools import pairwise
from statistics import fmean

import pytest

from landfall.functions.times import to_micros
from landfall.operators import intervals, series
from landfall.operators.filters import TimeRange
from landfall.operators.revisions import BLOCK_START
from landfall.packs import historian, resampled
from tests.builders import at, make_landing_df
from tests.compare import assert_rows, collect_rows

RNG = random.Random(7)
SIGNALS = {
    "dense": {
        t / 4: float(RNG.randint(-3, 3))
        for t in sorted(RNG.sample(range(-40, 900), 150))
    },
    "sparse": {-500.0: 1.0, 60.0: 5.0, 5000.0: -2.0},
    "single": {99.5: 4.0},
    "none": {},
}
PARAMETRIZE_BLOCK_BOUNDS = pytest.mark.parametrize(
    "bounds",
    [None, [to_micros(at(s)) for s in range(-20, 260, 8)]],
    ids=["one block", "many blocks"],
)


@pytest.fixture(scope="module")
def readings(spark):
    rows = [
        (tag, at(t), value)
        for tag, signal in SIGNALS.items()
        for t, value in signal.items()
    ]
    return spark.createDataFrame(
        rows, "tag_webid string, reading_time timestamp, value double"
    )


def before(tag, time):
    return max(
        (t for t in SIGNALS[tag] if time is not None and t <= time), default=None
    )


def linear(tag, time):
    signal = SIGNALS[tag]
    prev_time = before(tag, time)
    if prev_time is None:
        return None
    next_time = min((t for t in signal if t > time), default=None)
    slope = (
        0
        if next_time is None
        else (signal[next_time] - signal[prev_time]) / (next_time - prev_time)
    )
    return signal[prev_time] + slope * (time - prev_time)


@PARAMETRIZE_BLOCK_BOUNDS
def test_interpolation_and_asof_join_at_arbitrary_timestamps(spark, readings, bounds):
    probe_points = [
        (tag, t)
        for tag in SIGNALS
        for t in (None, -9999, 60, 60, 99.5, 9999, *range(-12, 240, 8))
    ]
    probes = spark.createDataFrame(
        [(tag, at(t)) for tag, t in probe_points], "tag_webid string, t timestamp"
    )
    assert_rows(
        series.values_at(probes, readings, "t", bounds),
        [
            (tag, at(t), linear(tag, t), SIGNALS[tag].get(before(tag, t)))
            for tag, t in probe_points
        ],
    )
    assert_rows(
        series.join_asof(probes, readings, "t", bounds),
        [
            (tag, at(t), at(before(tag, t)), SIGNALS[tag].get(before(tag, t)))
            for tag, t in probe_points
        ],
    )


def test_interpolation_onto_regular_grid(readings):
    time_range = TimeRange(at(0), at(205))
    step = timedelta(seconds=20)
    grid = [
        (tag, t) for tag, signal in SIGNALS.items() if signal for t in range(0, 206, 20)
    ]
    assert_rows(
        series.interpolate(readings, time_range, step),
        [(tag, at(t), linear(tag, t)) for tag, t in grid],
    )
    assert_rows(
        series.interpolate(readings, time_range, step, "step"),
        [(tag, at(t), SIGNALS[tag].get(before(tag, t))) for tag, t in grid],
    )


@PARAMETRIZE_BLOCK_BOUNDS
def test_time_weighted_totals(readings, bounds):
    expected = []
    for tag, signal in SIGNALS.items():
        for start, end in pairwise([0, 30, 60, 90, 120, 150, 170]):
            knots = sorted({t for t in (start, end, *signal) if start <= t <= end})
            knots = [t for t in knots if linear(tag, t) is not None]
            if len(knots) > 1:
                total = sum(
                    (linear(tag, a) + linear(tag, b)) / 2 * (b - a)
                    for a, b in pairwise(knots)
                )
                covered_seconds = float(knots[-1] - knots[0])
                expected.append(
                    (tag, at(start), covered_seconds, total, total / covered_seconds)
                )
    time_range = TimeRange(at(0), at(170))
    assert_rows(
        series.compute_time_weighted_stats(
            readings, time_range, timedelta(seconds=30), bounds
        ),
        expected,
    )


def test_plot_downsampling_keeps_endpoints_and_earliest_extrema(readings):
    expected = set()
    for tag, signal in SIGNALS.items():
        for bucket in range(5):
            if times := [t for t in signal if bucket * 20 <= t < bucket * 20 + 20]:
                sampled_times = (
                    times[0],
                    times[-1],
                    min(times, key=signal.get),
                    max(times, key=signal.get),
                )
                expected |= {(tag, bucket, at(t), signal[t]) for t in sampled_times}
    assert_rows(
        series.downsample_for_plot(readings, TimeRange(at(0), at(100)), 5), expected
    )


@PARAMETRIZE_BLOCK_BOUNDS
@pytest.mark.parametrize("resolution", [1, 0.125])
def test_aggregation_handles_overlapping_open_ended_and_empty_intervals(
    spark, readings, bounds, resolution
):
    random_choice = random.Random(3).choice
    offsets = [
        n * resolution for n in range(int(-30 / resolution), int(260 / resolution))
    ]
    endpoints = [(random_choice(offsets), random_choice(offsets)) for _ in range(60)]
    endpoints += [
        (60, None),
        (-9999, None),
        (60, 60),
        (60, 61),
        (None, 60),
        (9999, None),
    ]
    rows = [
        (n, tag, at(start), at(end))
        for n, (start, end) in enumerate(endpoints)
        for tag in SIGNALS
    ]
    intervals_df = spark.createDataFrame(
        rows, "n int, tag_webid string, start_time timestamp, end_time timestamp"
    )
    expected = []
    for n, tag, start, end in rows:
        values = [
            v
            for t, v in SIGNALS[tag].items()
            if start and start <= at(t) < (end or at(1e6))
        ]
        if values:
            expected.append(
                (n, tag, len(values), min(values), max(values), fmean(values))
            )
    assert_rows(
        intervals.aggregate_over_intervals(intervals_df, readings, ["n"], bounds),
        expected,
    )


def test_interval_join_emits_each_matching_pair_once(spark):
    endpoints = [
        (start, end) for start in range(-5, 50, 5) for end in (None, 0, 10, 12, 40, 99)
    ]
    ranges = [(0, 10), (10, 20), (3, 40)]
    expected = []
    for start, end in endpoints:
        for low, high in ranges:
            ends_in_range = end is not None and low <= end < high
            match_flags = (
                start < high and (end is None or end > low),
                low <= start < high,
                ends_in_range,
            )
            if any(match_flags):
                expected.append((*map(at, (start, end, low, high)), *match_flags))
    intervals_df, ranges_df = (
        spark.createDataFrame([(at(a), at(b)) for a, b in rows], columns)
        for rows, columns in (
            (endpoints, ["start_time", "end_time"]),
            (ranges, ["range_start", "range_end"]),
        )
    )
    assert_rows(
        intervals.join_intervals(intervals_df, ranges_df, timedelta(seconds=7)),
        expected,
    )


def test_resampling_resumes_incrementally_and_recomputes_only_affected_partitions(
    spark, warehouse
):
    minutes_per_day = 24 * 60
    readings = [
        (0, 0, 1),
        (minutes_per_day, minutes_per_day, 1),
        (3 * minutes_per_day, 3 * minutes_per_day, 1),
        (4 * minutes_per_day, 4 * minutes_per_day, 1),
        (3 * minutes_per_day, minutes_per_day, 2),
    ]
    rows = [
        {
            "tag_webid": "t",
            "reading_time": at(minute * 60),
            "raw_value": str(value),
            "sync_run": run,
        }
        for minute, value, run in readings
    ]
    table = warehouse.table("historian.interpolated")
    views = {"interpolated": resampled.VIEWS["interpolated"]}
    for run, end in (
        (1, 61),
        (1, 63),
        (1, 4 * minutes_per_day),
        (2, 4 * minutes_per_day),
    ):
        historian.SIGNAL.run(
            make_landing_df(spark, "sensor_readings", rows).where(f"sync_run <= {run}"),
            warehouse,
        )
        resampled.extend(warehouse, TimeRange(at(0), at(60 * end)), views)
    assert table.last_load() == 3 and table.changed_after(2) == {
        "2024-03-11",
        "2024-03-12",
        "2024-03-13",
    }
    assert_rows(
        table.read().select("period_start", "value", "first_value"),
        [
            (
                at(m * 60),
                float(min(m, minutes_per_day) + 3 * max(0, m - 3 * minutes_per_day)),
                float(m),
            )
            for m in range(4 * minutes_per_day)
        ],
    )
    assert_rows(
        warehouse.read("historian.recorded_at_time"),
        [("t", *[at(240 * minutes_per_day)] * 2, 4.0 * minutes_per_day)],
    )


def _resample(spark, warehouse, readings, hours, views):
    rows = [
        {
            "tag_webid": "t",
            "reading_time": at(minute * 60),
            "raw_value": str(value),
            "sync_run": run,
        }
        for minute, value, run in readings
    ]
    historian.SIGNAL.run(make_landing_df(spark, "sensor_readings", rows), warehouse)
    resampled.extend(warehouse, TimeRange(at(0), at(hours * 3600)), views)


def test_late_readings_rewrite_only_affected_hours(spark, warehouse):
    views = {name: resampled.VIEWS[name] for name in ("interpolated", "plot")}
    initial = [(minute, 0, 1) for minute in range(10, 360, 20)]
    late = [(90, 20, 2), (250, 20, 2), (5, 0, 2)]
    for readings in (initial, initial + late):
        _resample(spark, warehouse, readings, 6, views)
    table = warehouse.table("historian.interpolated")
    # The reading at minute 250 is the first in its hour, so it also affects the previous hour.
    assert_rows(
        table.added_since(2).select(BLOCK_START),
        [(at(hour * 3600),) for hour in (0, 1, 3, 4)],
    )
    assert_rows(
        table.read().select("period_start", "value", "first_value"),
        [
            (
                at(m * 60),
                max(0.0, 20.0 - abs(m - 90), 20.0 - abs(m - 250)),
                None if m < 10 else 0.0,
            )
            for m in range(5, 360)
        ],
    )
    first_hour = warehouse.read("historian.plot").where(
        TimeRange(at(0), at(3600)).holds("period_start")
    )
    assert_rows(
        first_hour.select("period_start", "first_value"),
        [(at(300), None), *((at(m * 60), 0.0) for m in (10, 30, 50))],
    )


def test_intermediate_materializations_do_not_scan_stored_readings(
    spark, warehouse, monkeypatch
):
    scanned_files, plans = [], []

    def spy_on(name):
        original = getattr(resampled, name)

        def record_input_files(df, *args, **kwargs):
            scanned_files.extend(df.inputFiles())
            return original(df, *args, **kwargs)

        monkeypatch.setattr(resampled, name, record_input_files)

    def record_input_plan(readings, time_range):
        plans.append(readings._jdf.queryExecution().executedPlan().toString())
        return resampled.VIEWS["calculated"](readings, time_range)

    spy_on("materialize")
    spy_on("materialize_measured")
    initial = [(10, 1, 1), (70, 2, 1)]
    for hours, readings in ((1, initial), (2, [*initial, (20, 3, 2)])):
        _resample(spark, warehouse, readings, hours, {"calculated": record_input_plan})
    assert scanned_files and not set(scanned_files) & set(
        warehouse.read(resampled.SIGNAL).inputFiles()
    )
    assert len(plans) == 2 and "rangepartitioning" not in "".join(plans)


@pytest.mark.parametrize("history", ["one load", "two loads", "digests without hours"])
def test_recomputation_and_snapshots_handle_corrections_duplicates_nulls_and_nan(
    spark, warehouse, history
):
    readings = [("t", minute, "0", 1) for minute in range(0, 240, 20)]
    readings += [
        ("t", 20, "20", 2),
        ("t", 20, "20", 2),
        ("t", 140, "20", 3),
        ("t", 140, "-5", 3),
    ]
    readings += [
        (None, 70, "7", 1),
        ("t", None, "7", 2),
        ("t", 75, None, 2),
        ("t", 80, "NaN", 3),
    ]
    rows = [
        {
            "tag_webid": tag,
            "reading_time": at(minute and minute * 60),
            "raw_value": value,
            "sync_run": run,
        }
        for tag, minute, value, run in readings
    ]
    rows = make_landing_df(spark, "sensor_readings", rows)
    views = {"interpolated": resampled.VIEWS["interpolated"]}
    historian.SIGNAL.run(rows.where("sync_run = 1"), warehouse)
    resampled.extend(warehouse, time_range := TimeRange(at(0), at(3 * 3600)), views)
    if history == "two loads":
        historian.SIGNAL.run(rows.where("sync_run = 2"), warehouse)
    historian.SIGNAL.run(rows, warehouse)
    if history == "digests without hours":
        warehouse.publish(
            resampled.DIGESTS, warehouse.read(resampled.DIGESTS).drop("hours")
        )
    resampled.extend(warehouse, time_range, views)
    table = warehouse.table("historian.interpolated")
    assert_rows(table.added_since(2).select(BLOCK_START), [(at(0),), (at(7200),)])
    assert_rows(
        table.read().select("period_start", "value", "first_value"),
        [
            (at(m * 60), max(0.0, 20.0 - abs(m - 20), 20.0 - abs(m - 140)), 0.0)
            for m in range(180)
        ],
    )
    assert_rows(
        warehouse.read("historian.recorded_at_time"),
        [
            ("t", time_range.end, time_range.end, 0.0),
            (None, time_range.end, at(4200), 7.0),
        ],
    )
    assert_rows(
        warehouse.read("historian.value_at_time"),
        [("t", time_range.end, 0.0, 0.0), (None, time_range.end, 7.0, 7.0)],
    )
    assert_rows(
        warehouse.read("historian.summary"),
        collect_rows(series.summarize(historian.signal(rows))),
    )


def test_all_views_share_one_shuffle_of_readings(spark, warehouse):
    shuffle_counts = {}

    def record_shuffle_count(name, readings, time_range):
        df = resampled.VIEWS[name](readings, time_range)
        plan = df._jdf.queryExecution().executedPlan().toString()
        shuffle_counts[name] = plan.partition("InMemoryTableScan")[0].count("Exchange")
        return df

    views = {name: partial(record_shuffle_count, name) for name in resampled.VIEWS}
    _resample(spark, warehouse, [(0, 0, 1), (120, 120, 1)], 2, views)
    assert shuffle_counts == dict.fromkeys(resampled.VIEWS, 0)
    assert_rows(
        warehouse.read("historian.hourly_summary").select("period_start", "average"),
        [(at(0), 30.0), (at(3600), 90.0)],
    )


def test_asof_join_applies_corrections_in_one_shuffle_of_readings(spark, capsys):
    readings = [
        ("t", at(0), 9.0, 1),
        ("t", at(0), 1.0, 2),
        ("t", at(8), 5.0, 2),
        ("t", at(8), 7.0, 1),
    ]
    join_args = (
        spark.createDataFrame(
            [("t", at(time)) for time in (0, 4, 8)], "tag_webid string, asked timestamp"
        ),
        spark.createDataFrame(
            readings, "tag_webid string, reading_time timestamp, value double, run int"
        ),
        "asked",
    )
    for bounds in ([], [to_micros(at(2)), to_micros(at(6))]):
        result = series.values_at(*join_args, bounds, "run").drop("tag_webid", "asked")
        assert_rows(result, [(1.0, 1.0), (3.0, 1.0), (5.0, 5.0)])
    series.join_asof(*join_args, bounds, "run").explain()
    # One exchange shuffles the readings; the other two move only one row per tag and block.
    assert capsys.readouterr().out.count("Exchange") == 3
