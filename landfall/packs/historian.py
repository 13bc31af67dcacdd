"""Plant historian pack: sensor readings, their asset hierarchy and event frames."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.basics import or_default
from landfall.functions.json import parse_string_map
from landfall.functions.scalars import to_double
from landfall.functions.times import to_micros
from landfall.operators import series
from landfall.operators.changes import ChangeOrder, get_latest_changes
from landfall.operators.filters import TimeRange
from landfall.operators.joins import salted_join
from landfall.operators.partitions import repartition_small_input
from landfall.operators.ranking import first_per_group
from landfall.operators.rejects import flag_rejected, flag_missing
from landfall.operators.reshape import add_lineage_columns
from landfall.operators.series import TAG, TIME, VALUE
from landfall.packs import plant, plant_catalogs, resampled
from landfall.plans.loads import Load, SyncJob
from landfall.plans.packs import Landing, Pack
from landfall.sinks.tables import Warehouse

# For rows with the same tag and timestamp, a later sync run supersedes an earlier one.
CORRECTIONS = ChangeOrder((TAG, TIME), "sync_run", (VALUE, "good"))
NEWEST = ChangeOrder((TAG,), TIME, ("sync_run", VALUE, "good"))

# Defaults for quality flags and units that the historian omits.
DEFAULTS = {
    "good": True,
    "questionable": False,
    "substituted": False,
    "annotated": False,
    "units": "",
}

_MINUTE = timedelta(minutes=1)
_HOUR = timedelta(hours=1)


def normalize_readings(readings: DataFrame) -> DataFrame:
    """Fill in `sensor_readings` defaults and parse `value`, which is null for non-numeric input."""
    filled_cols = {
        name: or_default(name, default) for name, default in DEFAULTS.items()
    }
    return readings.withColumns(
        filled_cols | {VALUE: to_double(F.col("raw_value"))}
    ).drop("raw_value")


def checked(readings: DataFrame) -> DataFrame:
    """Normalize readings and flag those without a timestamp as rejected."""
    return flag_missing(normalize_readings(readings), TIME)


def get_timestamped_readings(readings: DataFrame) -> DataFrame:
    """Return the normalized readings that have a timestamp, regardless of quality."""
    return normalize_readings(readings.where(F.isnotnull(TIME)))


def usable(readings: DataFrame) -> DataFrame:
    """Return timestamped, good-quality numeric readings, without deduplicating corrections."""
    return get_timestamped_readings(readings).where(f"good AND {VALUE} IS NOT NULL")


def signal(readings: DataFrame) -> DataFrame:
    """Deduplicate valid readings by tag and timestamp, as the series operators require."""
    return get_latest_changes(usable(readings), CORRECTIONS).select(TAG, TIME, VALUE)


def get_signal_with_boundaries(readings: DataFrame, time_range: TimeRange) -> DataFrame:
    """Return the `signal` within a time range, plus each tag's nearest reading before and after it.

    No other readings affect results for the range, so the remaining history is dropped before the shuffle.
    """
    time_micros = F.unix_micros(TIME)
    clamped_micros = F.least(
        F.greatest(time_micros, F.lit(to_micros(time_range.start))),
        F.lit(to_micros(time_range.end)),
    )
    sort_order = [
        F.abs(time_micros - clamped_micros),
        F.desc("sync_run"),
        F.desc(VALUE),
    ]
    return first_per_group(usable(readings), [TAG, clamped_micros], sort_order).select(
        TAG, TIME, VALUE
    )


def join_frame_tags(frames: DataFrame, assets: DataFrame) -> DataFrame:
    """Join the latest version of each event frame to every tag of its primary element."""
    tags = plant.points(assets).selectExpr(
        "parent_webid AS primary_webid", f"webid AS {TAG}"
    )
    return salted_join(
        plant.get_latest_frames(frames),
        tags,
        ["primary_webid"],
        ["frame_webid"],
        "inner",
        salts=4,
    )


def _parse_attributes() -> Column:
    entries = F.coalesce(parse_string_map("attributes_json"), F.create_map())
    return F.transform_values(entries, lambda _, value: or_default(value, ""))


def _load_readings(load: Load) -> None:
    valid_rows = load.accept(checked(load.rows))
    load.append(load.job, add_lineage_columns(valid_rows, loaded_at=load.started_at))


def _load_current_values(load: Load) -> None:
    load.upsert(load.job, get_timestamped_readings(load.rows), NEWEST)


def _load_frames(load: Load) -> None:
    frames = repartition_small_input(load.rows).fillna(
        "", ["frame_name", "template_name"]
    )
    parsed_frames = frames.withColumn("attributes", _parse_attributes()).drop(
        "attributes_json"
    )
    valid_rows = load.accept(
        flag_rejected(
            parsed_frames, F.when(F.col("frame_webid") == "", "empty frame_webid")
        )
    )
    load.append(load.job, add_lineage_columns(valid_rows, loaded_at=load.started_at))


def interpolated(readings: DataFrame, time_range: TimeRange) -> DataFrame:
    """Interpolate each tag's value at one-minute intervals over a time range, end inclusive."""
    return series.interpolate(
        get_signal_with_boundaries(readings, time_range), time_range, _MINUTE
    )


def hourly_summary(readings: DataFrame, time_range: TimeRange) -> DataFrame:
    """Compute each tag's hourly time-weighted total and average over a time range."""
    bounds = series.time_bounds(readings.where(time_range.holds(TIME)).select(TIME))
    return series.compute_time_weighted_stats(
        get_signal_with_boundaries(readings, time_range), time_range, _HOUR, bounds
    )


def _load_signal(load: Load) -> None:
    resampled.store_signal(load, usable(load.rows))


def refresh_series(_: Landing, warehouse: Warehouse) -> None:
    """Incrementally resample the stored readings, computing only new or changed days."""
    if warehouse.table(resampled.DIGESTS).parts():
        resampled.extend(
            warehouse, resampled.covered_range(warehouse, datetime.now(UTC))
        )


READINGS = SyncJob("historian.readings", _load_readings, "sensor_readings")
SIGNAL = SyncJob(resampled.SIGNAL, _load_signal, "sensor_readings")
CURRENT_VALUES = SyncJob(
    "historian.current_values", _load_current_values, "sensor_readings"
)
FRAMES = SyncJob("historian.frames", _load_frames, "event_frames")

PACK = Pack(
    "historian",
    [SIGNAL, READINGS, CURRENT_VALUES, FRAMES],
    plant_catalogs.RESOURCES,
    [refresh_series, plant.refresh_annotations, plant.refresh_structure],
)
