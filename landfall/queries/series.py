"""Time series queries over sensor readings: raw, resampled, downsampled and aggregated."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.basics import any_of
from landfall.functions.text import matches_wildcard
from landfall.functions.times import utc
from landfall.operators import series
from landfall.operators.changes import get_latest_changes
from landfall.operators.filters import TimeRange
from landfall.operators.intervals import aggregate_over_intervals
from landfall.operators.joins import join_small_lookup, union_sources
from landfall.operators.series import TAG, TIME, VALUE
from landfall.packs import historian, plant, resampled
from landfall.sinks.tables import Warehouse
from landfall.sources.landing import SYNC_RUN, read_landing

TWO_DAY_RANGE = TimeRange(utc("2024-11-03"), utc("2024-11-05"))


def _read_valid_readings(spark: SparkSession, landing: str) -> DataFrame:
    return historian.usable(read_landing(spark, landing, "sensor_readings"))


def _read_signal(spark: SparkSession, landing: str) -> DataFrame:
    return historian.signal(read_landing(spark, landing, "sensor_readings"))


def _read_frame_tags(spark: SparkSession, landing: str) -> DataFrame:
    frames, assets = (
        read_landing(spark, landing, name) for name in ("event_frames", "plant_assets")
    )
    return historian.join_frame_tags(frames, assets)


def _compute_time_bounds(
    spark: SparkSession, landing: str, *frame_time_cols: str
) -> list[int]:
    reading_times = read_landing(spark, landing, "sensor_readings").select(TIME)
    frame_times = (
        read_landing(spark, landing, "event_frames").select(time_col)
        for time_col in frame_time_cols
    )
    return series.time_bounds(reading_times, *frame_times)


def series_recorded(spark: SparkSession, landing: str) -> DataFrame:
    """Return 36 hours of readings for temperature and speed tags, including bad-quality readings."""
    name_filter = any_of(
        matches_wildcard("asset_name", f"*.{metric}.*")
        for metric in ("temperature", "speed")
    )
    tags = plant.points(read_landing(spark, landing, "plant_assets")).where(name_filter)
    time_range = TimeRange(utc("2024-11-03T06:00"), utc("2024-11-04T18:00"))
    readings = read_landing(spark, landing, "sensor_readings").where(
        time_range.includes(TIME)
    )
    matched_readings = join_small_lookup(
        readings, tags.selectExpr(f"webid AS {TAG}", "asset_name"), [TAG], [TIME]
    )
    deduplicated = get_latest_changes(
        historian.get_timestamped_readings(matched_readings), historian.CORRECTIONS
    )
    return deduplicated.select(TAG, TIME, "asset_name", VALUE, "good")


def series_interpolate(spark: SparkSession, landing: str) -> DataFrame:
    """Resample each tag to one-minute intervals over two days."""
    return historian.interpolated(
        read_landing(spark, landing, "sensor_readings"), TWO_DAY_RANGE
    )


def series_value_at(spark: SparkSession, landing: str) -> DataFrame:
    """Return the value of each tag on an event frame's equipment at the frame's start time."""
    probes = _read_frame_tags(spark, landing).selectExpr(
        "frame_webid", TAG, "start_time AS probe_time"
    )
    bounds = _compute_time_bounds(spark, landing, "start_time")
    return series.values_at(
        probes.dropna(),
        _read_valid_readings(spark, landing),
        "probe_time",
        bounds,
        SYNC_RUN,
    )


def join_asof(spark: SparkSession, landing: str) -> DataFrame:
    """Return the latest reading of each tag on an event frame's equipment as of the frame's end time."""
    probes = _read_frame_tags(spark, landing).selectExpr(
        "frame_webid", TAG, "end_time AS query_time"
    )
    bounds = _compute_time_bounds(spark, landing, "end_time")
    return series.join_asof(
        probes.dropna(),
        _read_valid_readings(spark, landing),
        "query_time",
        bounds,
        SYNC_RUN,
    )


def series_plot(spark: SparkSession, landing: str) -> DataFrame:
    """Downsample each tag's readings for a two-day plot with 300 intervals."""
    downsampled = series.downsample_for_plot(
        _read_signal(spark, landing), TWO_DAY_RANGE, 300
    )
    return downsampled.select(TAG, TIME, "interval_no", VALUE)


def series_summary(spark: SparkSession, landing: str) -> DataFrame:
    """Compute the total, average, minimum, maximum and count for each tag."""
    return series.summarize(_read_signal(spark, landing))


def series_time_weighted(spark: SparkSession, landing: str) -> DataFrame:
    """Compute each tag's hourly time-weighted total and average over two days."""
    return historian.hourly_summary(
        read_landing(spark, landing, "sensor_readings"), TWO_DAY_RANGE
    )


def series_calculated(spark: SparkSession, landing: str) -> DataFrame:
    """Compute each tag's average per minute."""
    return series.aggregate_by_period(
        _read_signal(spark, landing), timedelta(minutes=1)
    ).selectExpr(TAG, "period_start AS interval_start", "reading_count", "average")


def series_latest(spark: SparkSession, landing: str) -> DataFrame:
    """Return the latest value of each tag, regardless of quality."""
    job = historian.CURRENT_VALUES
    return job.run_fresh(spark, landing).read(job.name).select(TAG, TIME, VALUE, "good")


def frame_reading_stats(spark: SparkSession, landing: str) -> DataFrame:
    """Aggregate the readings of each sensor on an event frame's equipment over the frame's interval."""
    frames = _read_frame_tags(spark, landing)
    bounds = _compute_time_bounds(spark, landing, "start_time", "end_time")
    return aggregate_over_intervals(
        frames, _read_signal(spark, landing), ["frame_webid"], bounds
    )


def historian_resampled_sync(
    spark: SparkSession, landing: str, num_loads: int = 6
) -> DataFrame:
    """Incrementally append per-minute values and hourly integrals, one time range per load.

    `value` reflects all readings; `first_value` reflects only those available when its range was appended.
    """
    readings = read_landing(spark, landing, "sensor_readings")
    warehouse = Warehouse.scratch(spark)
    view_names = {"interpolated": "interpolated", "summary": "hourly_summary"}
    views = {name: resampled.VIEWS[name] for name in view_names.values()}
    for load_no in range(1, num_loads + 1):
        historian.SIGNAL.run(
            (
                readings.where(F.col(SYNC_RUN) <= load_no)
                if load_no < num_loads
                else readings
            ),
            warehouse,
        )
        end = (
            TWO_DAY_RANGE.start
            + (TWO_DAY_RANGE.end - TWO_DAY_RANGE.start) * load_no / num_loads
        )
        resampled.extend(warehouse, TWO_DAY_RANGE._replace(end=end), views)
    tables = {
        label: warehouse.read(f"historian.{name}") for label, name in view_names.items()
    }
    return union_sources(tables, "table_name").select(
        "table_name", TAG, "period_start", VALUE, "first_value"
    )
