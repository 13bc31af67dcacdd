"""Resampled views of sensor readings, extended incrementally and recomputed for late-arriving data.

Readings are partitioned by day, with a digest per tag and day. A digest holds the day's first and last
reading, so a day can be resampled from its own readings and the digests alone. It also holds each hour's
first and last reading, which identify what a load changed without scanning the readings. Views are
computed and stored in blocks of one tag and hour, and recomputation appends only the affected hours.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.basics import integer_range
from landfall.functions.times import (
    EPOCH,
    bucket_start,
    floor_time,
    to_micros,
    time_bucket,
    utc,
)
from landfall.operators import series
from landfall.operators.changes import ChangeOrder, get_latest_changes
from landfall.operators.filters import TimeRange
from landfall.operators.joins import join_small_lookup, union_by_name
from landfall.operators.ranking import first_per_group
from landfall.operators.revisions import (
    BLOCK_START,
    IS_ORIGINAL,
    PERIOD,
    REVISION,
    pack_period_blocks,
)
from landfall.operators.series import TAG, TIME, VALUE
from landfall.plans.checkpoints import CheckpointMismatch, RefreshProgress
from landfall.plans.concurrency import ConcurrentActions
from landfall.plans.loads import Load
from landfall.session import materialize, materialize_measured
from landfall.sinks.layouts import PartitionLayout
from landfall.sinks.tables import Table, AffectedKeys, Warehouse
from landfall.sources.landing import SYNC_RUN

SIGNAL = "historian.signal"
DIGESTS = "historian.signal_days"

# Computes a tag's rows, each with `period_start` and `value`, from the readings that affect a time range.
# Each hour of a tag is passed in as a separate tag, shifted to the epoch. Additional readings may change
# an hour's rows, but must not remove all of them.
View = Callable[[DataFrame, TimeRange], DataFrame]

_MINUTE = timedelta(minutes=1)
_HOUR = timedelta(hours=1)
_DAY = timedelta(days=1)
_PLOT_INTERVAL = timedelta(minutes=5)
_BLOCK = TimeRange(EPOCH, EPOCH + _HOUR)
_TAG_DAY = [TAG, "day"]
_BY_DAY = PartitionLayout(time="day")
_CORRECTIONS = ChangeOrder((TAG, TIME), SYNC_RUN, (VALUE,))
# Number of readings and per-minute rows that a task can sort in memory.
_ROWS_PER_TASK = 1_000_000
# Each task writes one file per day in its partition.
_DAYS_PER_TASK = 7


def _interpolated_view(readings: DataFrame, span: TimeRange) -> DataFrame:
    grid = series.interpolate(readings, span._replace(end=span.end - _MINUTE), _MINUTE)
    return grid.dropna(subset=VALUE).withColumnRenamed("grid_time", PERIOD)


def _hourly_summary_view(readings: DataFrame, span: TimeRange) -> DataFrame:
    hourly_stats = series.compute_time_weighted_stats(readings, span, _HOUR, bounds=[])
    return hourly_stats.where("covered_seconds > 0").withColumnRenamed("total", VALUE)


def _calculated_view(readings: DataFrame, span: TimeRange) -> DataFrame:
    return series.aggregate_by_period(
        readings.where(span.holds(TIME)), _MINUTE
    ).withColumnRenamed("average", VALUE)


def _plot_view(readings: DataFrame, span: TimeRange) -> DataFrame:
    downsampled = series.downsample_for_plot(
        readings, span, (span.end - span.start) // _PLOT_INTERVAL
    )
    return downsampled.select(TAG, F.col(TIME).alias(PERIOD), VALUE)


VIEWS: dict[str, View] = {
    "interpolated": _interpolated_view,
    "hourly_summary": _hourly_summary_view,
    "calculated": _calculated_view,
    "plot": _plot_view,
}


def store_signal(load: Load, valid_readings: DataFrame) -> None:
    """Append a load's valid readings and rebuild the digest of each affected tag and day."""
    with_day = valid_readings.select(
        TAG, TIME, VALUE, SYNC_RUN, floor_time(TIME, _DAY).alias("day")
    )
    load.append(SIGNAL, with_day, PartitionLayout(time="day", order=(TAG, TIME)))
    load.wait()
    signal = load.warehouse.table(SIGNAL)
    added = signal.added_since(load.number)

    def build_digests(affected: AffectedKeys) -> DataFrame:
        existing = signal.stored(load.number, affected.partitions)
        readings = (
            _union_with_new_flag(affected.of(signal))
            if existing is None
            else _union_with_new_flag(added, affected.among(existing))
        )
        return _build_daily_digests(readings).withColumn("load_no", F.lit(load.number))

    load.update(DIGESTS, added, _TAG_DAY, build_digests, _BY_DAY)


def _union_with_new_flag(
    new: DataFrame | None, existing: DataFrame | None = None
) -> DataFrame:
    """Union new and existing readings, adding an `is_new` flag."""
    batches = {False: existing, True: new}
    return union_by_name(
        rows.withColumn("is_new", F.lit(is_new))
        for is_new, rows in batches.items()
        if rows is not None
    )


def _build_daily_digests(readings: DataFrame) -> DataFrame:
    """Build a digest per tag and day from corrected readings, with its `_hourly_boundaries` in `hours`."""
    # Shuffling by timestamp would spread an hour across all tasks, each emitting a partial digest for it.
    hourly = readings.withColumn("own", time_bucket(TIME, _HOUR)).repartition(
        TAG, "own"
    )
    corrected = get_latest_changes(
        hourly, ChangeOrder((TAG, "own", TIME), SYNC_RUN, (VALUE,))
    )
    hourly_digests = corrected.groupBy(TAG, "own").agg(
        *series.digest(),
        F.min_by("is_new", TIME).alias("is_first_new"),
        F.max_by("is_new", TIME).alias("is_last_new"),
        F.bool_or("is_new").alias("has_new"),
    )
    boundaries = (
        F.col(name).withField("is_new", F.col(f"is_{name}_new")).alias(name)
        for name in ("first", "last")
    )
    hour_struct = F.struct(
        "own", *boundaries, "has_new", F.col("reading_count").alias("size")
    )
    by_day = hourly_digests.groupBy(TAG, floor_time(f"first.{TIME}", _DAY).alias("day"))
    return by_day.agg(
        *series.digest_merge_aggregates(), F.collect_list(hour_struct).alias("hours")
    )


def _day_number(instant: datetime) -> int:
    return (instant - EPOCH) // _DAY


def _format_day(number: int) -> str:
    return str((EPOCH + number * _DAY).date())


def _affected_days(
    digests: DataFrame,
    target_range: TimeRange,
    done_until: datetime,
    last_seen_load: int,
) -> list[int]:
    """Return the days in the new range, plus those between the neighbours of each tag-day with new readings."""
    day_number = time_bucket("day", _DAY)
    window = Window.partitionBy(TAG).orderBy("day")
    first_day = F.lit(_day_number(target_range.start))
    last_day = F.lit(_day_number(target_range.end - timedelta.resolution))
    extend_from = (
        F.greatest(day_number, F.lit(_day_number(done_until)))
        if done_until < target_range.end
        else last_day + 1
    )
    recompute_from = F.coalesce(F.lag(day_number).over(window), day_number)
    day_ranges = digests.select(
        F.greatest(
            F.when(F.col("load_no") > last_seen_load, recompute_from).otherwise(
                extend_from
            ),
            first_day,
        ).alias("first"),
        F.least(F.lead(day_number).over(window), last_day).alias("last"),
    )
    days = day_ranges.select(
        F.explode(integer_range(F.col("first"), F.col("last") + 1))
    )
    return [day for (day,) in days.distinct().collect()]


def _boundary_readings(digests: DataFrame, *extra_columns: Column) -> DataFrame:
    return digests.select(
        TAG, *extra_columns, F.inline(F.array_distinct(F.array("first", "last")))
    )


def _hourly_boundaries(readings: DataFrame) -> DataFrame:
    """Return the corrected `first` and `last` reading, a `has_new` flag and the reading count per tag and hour."""
    micros = F.unix_micros(TIME)
    reading = F.struct(TIME, VALUE, "is_new")
    return readings.groupBy(TAG, time_bucket(TIME, _HOUR).alias("own")).agg(
        F.max_by(reading, F.struct(F.negative(micros), SYNC_RUN, VALUE)).alias("first"),
        F.max_by(reading, F.struct(micros, SYNC_RUN, VALUE)).alias("last"),
        F.bool_or("is_new").alias("has_new"),
        F.count("*").alias("size"),
    )


def _stored_hourly_boundaries(digests: DataFrame, last_seen_load: int) -> DataFrame:
    """Read `_hourly_boundaries` from digests. A digest flags only the readings from its own load as new."""
    is_unseen = F.col("load_no") > last_seen_load
    boundaries = {
        name: F.col(name).withField("is_new", is_unseen & F.col(f"{name}.is_new"))
        for name in ("first", "last")
    }
    hours = digests.select(TAG, "load_no", F.inline("hours"))
    return hours.withColumns(
        boundaries | {"has_new": is_unseen & F.col("has_new")}
    ).drop("load_no")


def _affected_hours(
    boundaries: DataFrame, target_range: TimeRange, done_until: datetime
) -> DataFrame:
    """Return each tag's hours that are new or affected by a new reading, with the adjacent readings in `around`."""
    start_hour, resume_hour, end_hour = (
        (instant - EPOCH) // _HOUR
        for instant in (target_range.start, done_until, target_range.end)
    )
    window = Window.partitionBy(TAG).orderBy("own")
    hour = F.col("hour")
    neighbours = {
        "before": F.lag("last").over(window),
        "after": F.lead("first").over(window),
        "next": F.lead("own").over(window),
    }
    # An hour with readings also covers the empty hours that follow it.
    covered_hours = integer_range(
        F.greatest("own", F.lit(start_hour)), F.least("next", F.lit(end_hour))
    )
    has_readings = hour == F.col("own")
    return (
        boundaries.withColumns(neighbours)
        .withColumn("hour", F.explode(covered_hours))
        .withColumn(
            "before", F.when(has_readings, F.col("before")).otherwise(F.col("last"))
        )
        .where(
            (hour >= resume_hour)
            | (has_readings & F.col("has_new"))
            | F.col("before.is_new")
            | F.col("after.is_new")
        )
        .withColumn("size", F.when(has_readings, F.col("size")).otherwise(0))
        .select(
            TAG,
            "hour",
            "size",
            F.array_compact(F.array("before", "after")).alias("around"),
        )
    )


def _filter_to_hours(readings: DataFrame, hours: DataFrame) -> DataFrame:
    """Filter readings to the given hours of each tag, adding an `hour` column."""
    day = floor_time(bucket_start(F.col("hour"), _HOUR), _DAY)
    hours_by_day = hours.groupBy(TAG, day.alias("day")).agg(
        F.collect_list("hour").alias("hours")
    )
    joined = join_small_lookup(readings, hours_by_day, _TAG_DAY, [TIME]).withColumn(
        "hour", time_bucket(TIME, _HOUR)
    )
    return joined.where(F.array_contains("hours", F.col("hour")))


def _block_readings(
    warehouse: Warehouse,
    target_range: TimeRange,
    done_until: datetime,
    last_seen_load: int,
) -> DataFrame:
    """Return the readings needed for each affected tag and hour, in the format that a `View` expects.

    The readings are shuffled only here: each block is co-located, and no view groups by a coarser key.
    """
    signal = warehouse.table(SIGNAL)
    digests = warehouse.table(DIGESTS)
    all_digests = warehouse.read(DIGESTS)
    days = _affected_days(all_digests, target_range, done_until, last_seen_load)
    partitions = list(map(_format_day, days))
    # Digests cannot identify new readings across multiple loads, but the initial range computes every hour anyway.
    if "hours" in all_digests.columns and (
        digests.last_load() <= last_seen_load + 1 or done_until == target_range.start
    ):
        inner_boundaries = _stored_hourly_boundaries(
            digests.read(partitions), last_seen_load
        )
    else:
        inner_boundaries = _hourly_boundaries(
            _union_with_new_flag(
                signal.added_since(last_seen_load + 1, partitions),
                signal.stored(last_seen_load + 1, partitions),
            )
        )
    other_days = all_digests.where(~time_bucket("day", _DAY).isin(days))
    outer_readings = _boundary_readings(
        other_days,
        (F.col("load_no") > last_seen_load).alias("is_new"),
        F.lit(0).alias(SYNC_RUN),
    )
    boundaries = (
        union_by_name([inner_boundaries, _hourly_boundaries(outer_readings)])
        if digests.partitions().difference(partitions)
        else inner_boundaries
    )
    affected = _affected_hours(boundaries.dropna(subset=TAG), target_range, done_until)
    hours, metrics = materialize_measured(
        affected, "hours", rows=F.sum(F.col("size") + _HOUR // _MINUTE)
    )
    blocks = union_by_name(
        [
            _filter_to_hours(signal.read(partitions), hours),
            hours.select(TAG, "hour", F.inline("around")),
        ]
    ).select(
        F.struct("hour", TAG).alias(TAG),
        F.timestamp_micros(
            F.unix_micros(TIME) - F.col("hour") * to_micros(_HOUR)
        ).alias(TIME),
        VALUE,
        SYNC_RUN,
    )
    num_tasks = max(
        warehouse.spark.sparkContext.defaultParallelism,
        (metrics["rows"] or 0) // _ROWS_PER_TASK,
    )
    # Range partitioning limits the days per task in a long backfill, but sampling the bounds costs an extra pass.
    repartitioned = (
        blocks.repartitionByRange(num_tasks, TAG)
        if len(days) > _DAYS_PER_TASK
        else blocks.repartition(num_tasks, TAG)
    )
    return get_latest_changes(repartitioned, _CORRECTIONS).drop(SYNC_RUN)


@contextmanager
def _cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame eagerly, since downstream plans see its partitioning only once it is materialized."""
    try:
        frame.persist().count()
        yield frame
    finally:
        frame.unpersist()


def _append_blocks(
    table: Table, number: int, rows: DataFrame, done_until: datetime
) -> None:
    """Append a view's hourly blocks. Blocks before `done_until` are revisions of processed hours."""
    block_start = bucket_start(F.col(f"{TAG}.hour"), _HOUR)
    block_columns = {
        TAG: F.col(f"{TAG}.{TAG}"),
        "day": floor_time(block_start, _DAY),
        BLOCK_START: block_start,
        REVISION: F.lit(number),
        IS_ORIGINAL: block_start >= done_until,
    }
    stored = table.stored(partitions=())
    if stored is not None and REVISION not in stored.columns:
        raise CheckpointMismatch(
            "This view is stored row by row, not in blocks; resample into a new warehouse"
        )
    table.append(
        pack_period_blocks(rows, [TAG]).withColumns(block_columns),
        number,
        _BY_DAY,
        is_gathered=True,
    )


def _nearest_readings(warehouse: Warehouse, instant: datetime) -> DataFrame:
    """Return each tag's last reading at or before the hour-aligned `instant`, and its first reading after it.

    If a reading falls exactly on the hour, any later reading may be returned in place of the next one.
    """
    day_number = _day_number(instant)
    other_days = _boundary_readings(
        warehouse.read(DIGESTS).where(time_bucket("day", _DAY) != day_number)
    )
    digests = warehouse.table(DIGESTS).read([_format_day(day_number)])
    if "hours" in digests.columns:
        same_day = _boundary_readings(
            digests.select(TAG, F.inline("hours")), F.lit(0).alias(SYNC_RUN)
        )
    else:
        same_day = warehouse.table(SIGNAL).read([_format_day(day_number)])
    readings = union_by_name([same_day, other_days])
    precedence = [
        F.abs(F.unix_micros(TIME) - to_micros(instant)),
        F.desc(SYNC_RUN),
        F.desc(VALUE),
    ]
    return first_per_group(readings, [TAG, F.col(TIME) > instant], precedence).select(
        TAG, TIME, VALUE
    )


def _refresh_snapshots(warehouse: Warehouse, number: int, instant: datetime) -> None:
    nearest = materialize(_nearest_readings(warehouse, instant), "nearest")
    queries = nearest.select(TAG).distinct().withColumn("query_time", F.lit(instant))
    for name, lookup in (
        ("value_at_time", series.values_at),
        ("recorded_at_time", series.join_asof),
    ):
        warehouse.table(f"historian.{name}").replace(
            lookup(queries, nearest, "query_time", []), number
        )
    warehouse.table("historian.summary").replace(
        series.summarize_digests(warehouse.read(DIGESTS)), number
    )


def extend(
    warehouse: Warehouse, target_range: TimeRange, views: Mapping[str, View] = VIEWS
) -> None:
    """Incrementally refresh the `historian.VIEW` tables from the stored readings for the whole hours of a range.

    The end of the range is checkpointed and the next call appends from there. Later calls must use the same
    views and a start no later than the original one. Earlier days affected by new readings are recomputed,
    and each row keeps the `first_value` from its original range. The `value_at_time` and `recorded_at_time`
    snapshots are taken at the end of the range, and `summary` covers all readings. Nothing is written
    unless the range grows or there are new readings.
    """
    digests = warehouse.table(DIGESTS)
    progress = RefreshProgress(warehouse, "historian.resampled")
    start, end = (EPOCH + (bound - EPOCH) // _HOUR * _HOUR for bound in target_range)
    done_until = utc(progress.done().get("end", str(start)))
    target_range = TimeRange(start, max(end, done_until))

    for refresh_no, previous_state in progress.pending(
        {"end": str(target_range.end), "load": digests.last_load()}
    ):
        blocks = _block_readings(
            warehouse, target_range, done_until, previous_state.get("load", -1)
        )
        with _cached(blocks) as readings, ConcurrentActions(warehouse.spark) as writes:
            writes.start(_refresh_snapshots, warehouse, refresh_no, target_range.end)
            for name, view in views.items():
                rows = view(readings, _BLOCK).where(_BLOCK.holds(PERIOD))
                writes.start(
                    _append_blocks,
                    warehouse.table(f"historian.{name}"),
                    refresh_no,
                    rows,
                    done_until,
                )


def covered_range(warehouse: Warehouse, now: datetime) -> TimeRange:
    """Return the range from the earliest stored reading through the hour of the latest, capping both readings at `now`."""

    def to_epoch_seconds(timestamp: Column) -> Column:
        return F.coalesce(F.unix_seconds(timestamp), F.lit(0))

    bounds = F.min(f"first.{TIME}"), F.max(f"last.{TIME}")
    first, last = (
        EPOCH + timedelta(seconds=n)
        for n in warehouse.read(DIGESTS).agg(*map(to_epoch_seconds, bounds)).first()
    )
    return TimeRange(min(first, now), min(last, now) + _HOUR)
