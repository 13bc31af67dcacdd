"""Time series operators for long-format data: `tag_webid`, `reading_time` and `value`.

Every function expects at most one reading per tag and timestamp, unless a `revision` column is given.
Timestamps and values must be non-null. To avoid sorting a whole tag in a single task, readings are
partitioned into time blocks, and only each block's first and last readings are compared across the tag.
Block `bounds` are sampled from the input unless provided; `time_bounds` is cheaper to compute on a raw
table than on a derived one.
"""

from collections.abc import Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.basics import ceil_div, floor_div, integer_range, or_default
from landfall.functions.times import bucket_start, floor_time, to_micros, time_bucket
from landfall.operators.filters import TimeRange
from landfall.operators.joins import union_by_name
from landfall.operators.partitions import compute_block_bounds, with_block

TAG = "tag_webid"
TIME = "reading_time"
VALUE = "value"

Bounds = Sequence[int] | None
Interpolation = Literal["linear", "step"]


def time_bounds(*time_dfs: DataFrame) -> list[int]:
    """Compute bounds, in microseconds, of evenly sized blocks from single-column timestamp DataFrames."""
    return compute_block_bounds(
        union_by_name(df.toDF(TIME) for df in time_dfs), F.unix_micros(TIME)
    )


def _point_struct(time_micros: Column, value: Column) -> Column:
    """Build a point: a struct of epoch microseconds and value."""
    return F.struct(time_micros.alias("at"), value.alias(VALUE))


def _to_points(readings: DataFrame) -> DataFrame:
    return readings.select(TAG, F.unix_micros(TIME).alias("at"), VALUE)


def _boundary_aggregates() -> list[Column]:
    """Return aggregates for the `first` and `last` points of a group."""
    return [
        _point_struct(F.min("at"), F.min_by(VALUE, "at")).alias("first"),
        _point_struct(F.max("at"), F.max_by(VALUE, "at")).alias("last"),
    ]


def _interpolate_linear(before: Column, after: Column, time_micros: Column) -> Column:
    """Interpolate linearly between two points, using the value of `before` if `after` is null."""
    fraction = F.try_divide(time_micros - before["at"], after["at"] - before["at"])
    interpolated = before[VALUE] + (after[VALUE] - before[VALUE]) * fraction
    return F.when(fraction > 0, interpolated).otherwise(before[VALUE])


def _with_neighbours(
    probes: DataFrame,
    readings: DataFrame,
    time: str,
    bounds: Bounds,
    revision: str | None,
    sides: Sequence[str],
) -> DataFrame:
    """Add each probe's nearest point on the given `sides`: `_before` (inclusive) or `_after`.

    Probes and readings are shuffled once and sorted together within each tag and block. Each block
    that contains probes first receives copies of the nearest readings outside it, at any distance.
    Among readings with the same timestamp, the highest `revision` is used, then the highest value.
    """
    probe_rows = probes.select(
        TAG, F.unix_micros(time).alias("at"), F.struct("*").alias("probe")
    )
    if bounds is None:
        bounds = time_bounds(probes.select(time), readings.select(TIME))
    revision_expr = F.col(revision) if revision else F.lit(0)
    points = readings.select(
        TAG, F.unix_micros(TIME).alias("at"), revision_expr.alias("revision"), VALUE
    )
    timeline = with_block(
        union_by_name([points, probe_rows]), "block", F.col("at"), bounds
    )

    # In each direction, the maximum ranking struct is the latest revision of the nearest reading.
    proximity = {"_before": F.col("at"), "_after": F.negative("at")}
    directions = {side: F.asc if side == "_before" else F.desc for side in sides}
    rank_keys = {
        side: F.when(
            F.isnotnull(VALUE),
            F.struct(proximity[side].alias("nearness"), "revision", VALUE, "at"),
        )
        for side in sides
    }
    blocks = timeline.groupBy(TAG, "block").agg(
        *(F.max(key).alias(side) for side, key in rank_keys.items()),
        F.bool_or(F.isnull(VALUE)).alias("has_probes"),
    )

    def find_nearest(
        point: Column | str, partition_cols: Sequence[str], *order: Column
    ) -> Column:
        preceding = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.max(point).over(preceding)

    neighbours = F.array(
        *(
            find_nearest(side, [TAG], direction("block"))
            for side, direction in directions.items()
        )
    )
    boundary_points = (
        blocks.withColumn("outside", neighbours)
        .where("has_probes")
        .select(TAG, "block", F.inline(F.array_compact("outside")))
    )
    neighbour_cols = {
        side: find_nearest(
            rank_keys[side], [TAG, "block"], direction("at"), direction(F.isnull(VALUE))
        )
        for side, direction in directions.items()
    }
    return (
        union_by_name([timeline, boundary_points])
        .withColumns(neighbour_cols)
        .where(F.isnull(VALUE))
        .select("probe.*", *neighbour_cols)
    )


def join_asof(
    probes: DataFrame,
    readings: DataFrame,
    time: str,
    bounds: Bounds = None,
    revision: str | None = None,
) -> DataFrame:
    """Join each probe to its tag's latest reading at or before `time`; null if there is none."""
    asof_cols = {
        TIME: F.timestamp_micros("_before.at"),
        VALUE: F.col(f"_before.{VALUE}"),
    }
    return (
        _with_neighbours(probes, readings, time, bounds, revision, ["_before"])
        .withColumns(asof_cols)
        .drop("_before")
    )


def values_at(
    probes: DataFrame,
    readings: DataFrame,
    time: str,
    bounds: Bounds = None,
    revision: str | None = None,
) -> DataFrame:
    """Add the interpolated `linear_value` and `step_value` for each probe's tag at `time`.

    Both are null before the first reading and forward-filled after the last.
    """
    values = {
        "linear_value": _interpolate_linear(
            F.col("_before"), F.col("_after"), F.unix_micros(time)
        ),
        "step_value": F.col(f"_before.{VALUE}"),
    }
    sides = ["_before", "_after"]
    return (
        _with_neighbours(probes, readings, time, bounds, revision, sides)
        .withColumns(values)
        .drop(*sides)
    )


def interpolate(
    readings: DataFrame,
    time_range: TimeRange,
    step: timedelta = timedelta(minutes=1),
    method: Interpolation = "linear",
) -> DataFrame:
    """Resample each tag's `value` at every `grid_time` in `time_range`, including both endpoints.

    Only the first and last readings between two grid times affect the result, so the input is
    reduced to those before sorting.
    """
    if method not in ("linear", "step"):
        raise ValueError(f"The method must be linear or step, not {method!r}")
    grid_size = (time_range.end - time_range.start) // step + 1
    # A reading's cell is the index of the first grid time at or after it.
    cell = ceil_div(F.col("at") - to_micros(time_range.start), to_micros(step))
    cells = (
        _to_points(readings)
        .groupBy(
            TAG, F.least(F.greatest(cell, F.lit(0)), F.lit(grid_size)).alias("cell")
        )
        .agg(*_boundary_aggregates())
    )
    tag_window = Window.partitionBy(TAG).orderBy("cell")
    gaps = cells.withColumns(
        {
            "from_cell": F.when(F.isnull(F.lag("cell").over(tag_window)), 0).otherwise(
                F.col("cell")
            ),
            "next_cell": F.lead("cell", default=grid_size).over(tag_window),
            "next": F.lead("first").over(tag_window),
        }
    )
    grid = gaps.withColumn(
        "number", F.explode(integer_range(F.col("from_cell"), F.col("next_cell")))
    )
    grid_time = bucket_start(F.col("number"), step, time_range.start)
    value = F.col(f"last.{VALUE}")
    if method == "linear":
        value = _interpolate_linear(
            F.col("last"), F.col("next"), F.unix_micros(grid_time)
        )
    has_started = F.col("number") >= F.col("cell")
    return grid.select(
        TAG, grid_time.alias("grid_time"), F.when(has_started, value).alias(VALUE)
    )


def compute_time_weighted_stats(
    readings: DataFrame,
    time_range: TimeRange,
    period: timedelta = timedelta(hours=1),
    bounds: Bounds = None,
) -> DataFrame:
    """Compute `covered_seconds`, the integral `total` and `average` per tag and period of `time_range`.

    The signal is undefined before a tag's first reading, linear between readings and constant
    after the last. The total is in value-seconds.
    """
    start = to_micros(time_range.start)
    end = to_micros(time_range.end)
    width = to_micros(period)
    time_micros = F.col("at")
    if bounds is None:
        bounds = time_bounds(readings.select(TIME))
    # Split blocks at period boundaries and at the end of the time range.
    points = _to_points(readings).withColumn(
        "period", floor_div(time_micros - start, width)
    )
    points = with_block(points, "block", time_micros, sorted({*bounds, end}))
    block_window = Window.partitionBy(TAG, "period", "block").orderBy("at")
    mean_value = (F.col(VALUE) + F.lead(VALUE).over(block_window)) / 2
    blocks = (
        points.withColumn(
            "area", mean_value * (F.lead("at").over(block_window) - time_micros)
        )
        .groupBy(TAG, "period", "block")
        .agg(
            *_boundary_aggregates(), or_default(F.sum("area"), 0.0).alias("inner_area")
        )
        .withColumn(
            "next", F.lead("first").over(Window.partitionBy(TAG).orderBy("first.at"))
        )
        .where(F.col("first.at") < end)
    )

    # Each block covers its own readings and the gap to the next block, which may span periods.
    coverage_end = F.least("next.at", F.lit(end))
    periods = integer_range(
        F.greatest("period", F.lit(0)), ceil_div(coverage_end - start, width)
    )
    period_index = F.col("part")
    left = F.greatest("last.at", period_index * width + start)
    right = F.least(coverage_end, (period_index + 1) * width + start)
    edge_values = [
        _interpolate_linear(F.col("last"), F.col("next"), edge)
        for edge in (left, right)
    ]
    is_block_period = period_index == F.col("period")
    covered_micros = (
        right
        - left
        + F.when(is_block_period, F.col("last.at") - F.col("first.at")).otherwise(0)
    )
    area = (edge_values[0] + edge_values[1]) / 2 * (right - left) + F.when(
        is_block_period, F.col("inner_area")
    ).otherwise(0)
    return (
        blocks.withColumn("part", F.explode(periods))
        .groupBy(
            TAG,
            bucket_start(period_index, period, time_range.start).alias("period_start"),
        )
        .agg(
            (F.sum(covered_micros) / 1e6).alias("covered_seconds"),
            (F.sum(area) / 1e6).alias("total"),
        )
        .withColumn("average", F.try_divide("total", "covered_seconds"))
    )


def _reading_struct(time: Column, value: Column) -> Column:
    return F.struct(time.alias(TIME), value.alias(VALUE))


def _min_max_aggregates() -> tuple[Column, Column]:
    """Return aggregates for the minimum and maximum readings, breaking ties by earliest time."""
    return (
        _reading_struct(F.min(F.struct(VALUE, TIME))[TIME], F.min(VALUE)),
        _reading_struct(F.min(F.struct(F.negative(VALUE), TIME))[TIME], F.max(VALUE)),
    )


def downsample_for_plot(
    readings: DataFrame, time_range: TimeRange, num_intervals: int = 300
) -> DataFrame:
    """Keep the first, last, minimum and maximum readings per tag and `interval_no` of the half-open range.

    A line plot of the result matches the full series when each interval is one pixel wide (M4:
    Jugel et al., VLDB 2014).
    """
    width = -((time_range.start - time_range.end) // num_intervals)
    interval_index = time_bucket(TIME, width, time_range.start)
    first = _reading_struct(F.min(TIME), F.min_by(VALUE, TIME))
    last = _reading_struct(F.max(TIME), F.max_by(VALUE, TIME))
    m4_readings = F.array_distinct(F.array(first, last, *_min_max_aggregates()))
    return (
        readings.where(time_range.holds(TIME))
        .groupBy(TAG, interval_index.cast("int").alias("interval_no"))
        .agg(m4_readings.alias("chosen"))
        .select(TAG, "interval_no", F.inline("chosen"))
    )


def digest() -> list[Column]:
    """Return partial aggregates for a group of readings that can be merged and summarized later."""
    min_reading, max_reading = _min_max_aggregates()
    return [
        F.count("*").alias("reading_count"),
        F.sum(VALUE).alias("total"),
        min_reading.alias("lowest"),
        max_reading.alias("highest"),
        _reading_struct(F.min(TIME), F.min_by(VALUE, TIME)).alias("first"),
        _reading_struct(F.max(TIME), F.max_by(VALUE, TIME)).alias("last"),
    ]


def digest_merge_aggregates() -> list[Column]:
    """Return aggregates that merge multiple `digest` rows into one."""
    return [
        F.sum("reading_count").alias("reading_count"),
        F.sum("total").alias("total"),
        F.min_by("lowest", F.struct(f"lowest.{VALUE}", f"lowest.{TIME}")).alias(
            "lowest"
        ),
        F.min_by(
            "highest", F.struct(F.negative(f"highest.{VALUE}"), f"highest.{TIME}")
        ).alias("highest"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    ]


def summarize(readings: DataFrame) -> DataFrame:
    """Return one row per tag and `summary_type`, with a `value_time` for the minimum and maximum."""
    return _summary_rows(readings, F.sum(VALUE), F.count("*"))


def summarize_digests(digests: DataFrame) -> DataFrame:
    """Compute the same output as `summarize` from pre-aggregated `digest` rows."""
    extremes = digests.select(
        "*", F.posexplode(F.array("lowest", "highest")).alias("which", "reading")
    )
    totals = (
        F.sum(F.when(F.col("which") == 0, F.col(name)))
        for name in ("total", "reading_count")
    )
    return _summary_rows(extremes.select("*", "reading.*"), *totals)


def _summary_rows(readings: DataFrame, total: Column, count: Column) -> DataFrame:
    min_reading, max_reading = _min_max_aggregates()
    null_timestamp = F.lit(None).cast("timestamp")
    statistics = {
        "Total": (total, null_timestamp),
        "Average": (total / count, null_timestamp),
        "Minimum": (min_reading[VALUE], min_reading[TIME]),
        "Maximum": (max_reading[VALUE], max_reading[TIME]),
        "Count": (count.cast("double"), null_timestamp),
    }
    rows = [
        F.struct(
            F.lit(name).alias("summary_type"),
            value.alias(VALUE),
            time.alias("value_time"),
        )
        for name, (value, time) in statistics.items()
    ]
    return (
        readings.groupBy(TAG)
        .agg(F.array(*rows).alias("rows"))
        .select(TAG, F.inline("rows"))
    )


def statistics_aggregates() -> list[Column]:
    """Return unweighted count, sum, average, minimum and maximum aggregates for a group of readings."""
    return [
        F.count("*").alias("reading_count"),
        F.sum(VALUE).alias("total"),
        F.avg(VALUE).alias("average"),
        F.min(VALUE).alias("min_value"),
        F.max(VALUE).alias("max_value"),
    ]


def aggregate_by_period(readings: DataFrame, period: timedelta) -> DataFrame:
    """Compute `statistics_aggregates` per tag and `period_start`, omitting periods without readings."""
    return readings.groupBy(TAG, floor_time(TIME, period).alias("period_start")).agg(
        *statistics_aggregates()
    )
