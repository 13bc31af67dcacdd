"""Range joins of time intervals to search ranges and readings, implemented as equi-joins.

Intervals are half-open, `[start_time, end_time)`. A null `end_time` means the interval is open-ended.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.basics import (
    ceil_div,
    floor_div,
    integer_range,
    is_true,
    or_default,
)
from landfall.functions.times import time_bucket
from landfall.operators.joins import salted_join, join_parents, union_by_name
from landfall.operators.partitions import with_block
from landfall.operators.series import TAG, TIME, VALUE, Bounds, time_bounds
from landfall.session import materialize, materialize_measured

START = "start_time"
END = "end_time"

# Ratio of cell widths between consecutive levels of the segment tree.
_FAN_OUT = 10


def join_intervals(
    intervals: DataFrame, ranges: DataFrame, bucket_width: timedelta = timedelta(days=1)
) -> DataFrame:
    """Join intervals to the ranges `[range_start, range_end)` they overlap, start in or end in.

    Adds `is_overlapping`, `starts_in` and `ends_in`. Both sides are exploded into the time buckets
    they span and matched in the first shared bucket, so `bucket_width` should be close to the
    typical range length.
    """
    range_from = time_bucket("range_start", bucket_width)
    range_to = time_bucket("range_end", bucket_width)
    ranges = ranges.withColumns(
        {"_range_from": F.least(range_from, range_to), "_range_to": range_to}
    )
    extent = ranges.agg(F.min("_range_from"), F.max("_range_to")).first()
    min_bucket, max_bucket = (F.lit(bound or 0) for bound in extent)

    start_bucket = time_bucket(START, bucket_width)
    end_bucket = F.coalesce(time_bucket(END, bucket_width), max_bucket)
    exploded_intervals_df = (
        intervals.dropna(subset=[START])
        .withColumn("_from", F.greatest(F.least(start_bucket, end_bucket), min_bucket))
        .withColumn("_to", F.least(F.greatest(start_bucket, end_bucket), max_bucket))
        .withColumn(
            "_bucket", F.explode(integer_range(F.col("_from"), F.col("_to") + 1))
        )
    )
    exploded_ranges_df = ranges.withColumn(
        "_bucket",
        F.explode(integer_range(F.col("_range_from"), F.col("_range_to") + 1)),
    )

    def is_in_range(time_col: str) -> Column:
        return is_true(
            (F.col(time_col) >= F.col("range_start"))
            & (F.col(time_col) < F.col("range_end"))
        )

    ends_after_range_start = or_default(F.col(END) > F.col("range_start"), True)
    match_flags = {
        "is_overlapping": (F.col(START) < F.col("range_end")) & ends_after_range_start,
        "starts_in": is_in_range(START),
        "ends_in": is_in_range(END),
    }
    return (
        salted_join(
            exploded_intervals_df,
            exploded_ranges_df,
            ["_bucket"],
            [START, END],
            "inner",
        )
        .where(F.col("_bucket") == F.greatest("_from", "_range_from"))
        .withColumns(match_flags)
        .where(" OR ".join(match_flags))
        .drop("_bucket", "_from", "_to", "_range_from", "_range_to")
    )


def aggregate_over_intervals(
    intervals: DataFrame,
    readings: DataFrame,
    keys: Sequence[str],
    bounds: Bounds = None,
) -> DataFrame:
    """Compute a tag's `reading_count`, `min_value`, `max_value` and `mean_value` for each interval.

    `keys` and the tag identify an interval; intervals without readings are omitted. A direct join to
    the readings would be quadratic, because open-ended intervals all contain the same readings.
    Instead, each tag's readings are split into numbered segments at its interval boundaries. These
    are aggregated into a segment tree with cells of width 1, 10, 100 and so on, and each interval is
    computed from the few cells that cover it exactly.
    """
    spans = intervals.dropna(subset=[START, TAG]).select(
        *keys, TAG, F.unix_micros(START).alias("start"), F.unix_micros(END).alias("end")
    )
    spans = materialize(
        spans.where(or_default(F.col("start") < F.col("end"), True)), "spans"
    )
    if bounds is None:
        bounds = time_bounds(intervals.select(START), readings.select(TIME))
    partials_df, metrics = materialize_measured(
        _number_segments(
            materialize(
                _preaggregate_readings(spans, readings, bounds), "reading-pieces"
            )
        ),
        "numbered-pieces",
        size=or_default(F.max("size"), 0),
    )
    num_levels = next(
        count for count in range(1, 20) if _FAN_OUT**count > metrics["size"]
    )
    widths = F.explode(
        F.lit([_FAN_OUT**level for level in range(num_levels)]).cast("array<bigint>")
    )
    cells_df = (
        partials_df.where("reading_count > 0")
        .withColumn("width", widths)
        .where("width < size")
        .groupBy(
            TAG, "width", floor_div(F.col("stretch"), F.col("width")).alias("cell")
        )
        .agg(*_merged_statistics())
    )
    span_cells_df = (
        _with_segment_ranges(spans, partials_df)
        .withColumn("width", widths)
        .withColumn(
            "cell",
            F.explode(_covering_cells(F.col("_first"), F.col("_stop"), F.col("width"))),
        )
    )
    return (
        join_parents(span_cells_df, cells_df, [TAG, "width", "cell"], keys)
        .groupBy(*keys, TAG)
        .agg(*_merged_statistics())
        .withColumn("mean_value", F.col("total") / F.col("reading_count"))
        .drop("total")
    )


def _preaggregate_readings(
    spans: DataFrame, readings: DataFrame, bounds: Sequence[int]
) -> DataFrame:
    """Compute partial aggregates of the readings between consecutive span or block boundaries.

    Each partial aggregate starts at a span boundary (`cut`) or at the start of its block. `place` is
    the running count of span boundaries within the block.
    """
    boundaries_df = spans.select(
        TAG, F.explode(F.array_compact(F.array("start", "end"))).alias("at")
    )
    points_df = readings.select(TAG, F.unix_micros(TIME).alias("at"), VALUE)
    df = with_block(
        union_by_name([points_df, boundaries_df.distinct()]),
        "block",
        F.col("at"),
        bounds,
    )
    boundary = F.when(F.isnull(VALUE), F.col("at"))
    return (
        df.withColumn(
            "place",
            F.count_if(F.isnull(VALUE)).over(
                Window.partitionBy(TAG, "block").orderBy("at")
            ),
        )
        .groupBy(TAG, "block", "place")
        .agg(
            F.max(boundary).alias("cut"),
            F.count(VALUE).alias("reading_count"),
            F.min(VALUE).alias("min_value"),
            F.max(VALUE).alias("max_value"),
            F.sum(VALUE).alias("total"),
        )
    )


def _number_segments(partials_df: DataFrame) -> DataFrame:
    """Add the segment index (`stretch`) and the tag's segment count (`size`) to each partial aggregate.

    Only tags with both spans and readings are kept. The per-tag window processes one row per block,
    regardless of how many spans the tag has.
    """
    blocks_df = partials_df.groupBy(TAG, "block").agg(
        F.max("place").alias("cuts"), F.sum("reading_count").alias("readings")
    )
    tag_window = Window.partitionBy(TAG)
    totals = {
        "offset": F.sum("cuts").over(tag_window.orderBy("block")) - F.col("cuts"),
        "size": F.sum("cuts").over(tag_window) + 1,
        "readings": F.sum("readings").over(tag_window),
    }
    offsets_df = (
        blocks_df.withColumns(totals)
        .where("readings > 0 AND size > 1")
        .select(TAG, "block", "offset", "size")
    )
    joined_df = partials_df.join(offsets_df.hint("merge"), [TAG, "block"])
    return joined_df.withColumn("stretch", F.col("offset") + F.col("place")).drop(
        "block", "offset", "place"
    )


def _with_segment_ranges(spans: DataFrame, partials_df: DataFrame) -> DataFrame:
    """Replace each span's time bounds with the range of segments it covers, `[_first, _stop)`."""
    boundaries_df = partials_df.dropna(subset=["cut"]).hint("merge")
    starts_df = boundaries_df.selectExpr(
        TAG, "cut AS start", "stretch AS _first", "size AS _size"
    )
    ends_df = boundaries_df.selectExpr(TAG, "cut AS end", "stretch AS _stop")
    joined_df = spans.join(starts_df, [TAG, "start"]).join(
        ends_df, [TAG, "end"], "left"
    )
    # Materialize because `join_parents` scans its input twice.
    return materialize(
        joined_df.withColumn("_stop", F.coalesce("_stop", "_size")).drop(
            "start", "end", "_size"
        ),
        "spans",
    )


def _merged_statistics() -> list[Column]:
    agg_funcs = {
        "reading_count": F.sum,
        "min_value": F.min,
        "max_value": F.max,
        "total": F.sum,
    }
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


def _covering_cells(start: Column, end: Column, width: Column) -> Column:
    """Return the cells of `width` within `[start, end)` whose parent cell is not fully in that range."""
    first = ceil_div(start, width)
    stop = floor_div(end, width)
    parent_first = ceil_div(start, width * _FAN_OUT) * _FAN_OUT
    parent_stop = floor_div(end, width * _FAN_OUT) * _FAN_OUT
    return F.concat(
        integer_range(first, F.least(parent_first, stop)),
        integer_range(F.greatest(parent_first, parent_stop), stop),
    )
