"""Cursor-based incremental extraction: select each run's rows and compute the next cursor."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from landfall.functions.basics import (
    ceil_div,
    floor_div,
    integer_range,
    is_true,
    or_default,
)
from landfall.functions.times import bucket_start, to_micros, utc
from landfall.operators.joins import salted_join, join_small_lookup, union_by_name
from landfall.operators.partitions import compute_block_bounds, with_block
from landfall.operators.ranking import top_per_group

CURSOR = "cursor"


def to_cursor_position(df: DataFrame, sequence_col: str) -> Column:
    """Map a column to a monotonically non-decreasing number or string. Timestamps become microseconds."""
    value = F.col(sequence_col)
    match dtype := df.select(value).schema[0].dataType:
        case TimestampType():
            return F.unix_micros(value)
        case DecimalType():
            return value.cast("double")
        case NumericType():
            return value
        case StringType() | DateType() | TimestampNTZType():
            return value.cast("string")
        case StructType():
            return to_cursor_position(df, f"{sequence_col}.`{dtype[0].name}`")
    raise TypeError(f"Changes cannot be sequenced by {dtype.simpleString()}")


def merge_spans(spans: Iterable[Sequence[int]]) -> list[list[int]]:
    """Merge overlapping or adjacent integer ranges, given as inclusive `[start, end]` pairs."""
    merged: list[list[int]] = []
    for start, end in sorted(map(tuple, spans)):
        if merged and start <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def after_cursor(
    position_col: str,
    cursor: object | None,
    until: object | None = None,
    inclusive: bool = False,
    keep_null: bool = False,
) -> Column:
    """Return a predicate for rows with `position_col` after `cursor`, up to and including `until`."""
    value = F.col(position_col)
    predicate = value.isNotNull()
    if cursor is not None:
        predicate = value >= cursor if inclusive else value > cursor
    if until is not None:
        predicate &= value <= until
    return predicate | value.isNull() if keep_null else predicate


def with_lookback(
    position_col: str, cursor: datetime | date | None, lookback: timedelta
) -> Column:
    """Return a predicate for rows at or after `cursor - lookback`, to catch late-arriving changes."""
    return after_cursor(
        position_col, None if cursor is None else cursor - lookback, inclusive=True
    )


def filter_after_parent_cursor(
    df: DataFrame, cursors: DataFrame, parent_keys: Sequence[str], position_col: str
) -> DataFrame:
    """Keep rows after their parent's `cursor`, or all rows with a non-null position if it has none."""
    joined_df = salted_join(
        df.dropna(subset=[position_col]), cursors, parent_keys, [position_col]
    )
    return joined_df.where(or_default(F.col(position_col) > F.col(CURSOR), True)).drop(
        CURSOR
    )


def next_cursors(
    cursors: DataFrame | None,
    batch_df: DataFrame,
    position: Column | str,
    group_keys: Sequence[str] = (),
    cap: object | None = None,
) -> DataFrame:
    """Compute each group's `old_cursor`, `rows_seen`, `max_seen` and `new_cursor` after a batch.

    The new cursor is the maximum position seen, limited to `cap`. The cap is usually the run's start
    time, because rows that change during the run must be read again. The cursor never moves backward.
    """
    batch_stats_df = batch_df.groupBy(*group_keys).agg(
        F.count("*").alias("rows_seen"), F.max(position).alias("max_seen")
    )
    if cursors is None:
        combined_df = batch_stats_df.withColumn(
            "old_cursor", F.lit(None).cast(batch_stats_df.schema["max_seen"].dataType)
        )
    else:
        combined_df = (
            union_by_name([batch_stats_df, cursors.select(*group_keys, CURSOR)])
            .groupBy(*group_keys)
            .agg(
                or_default(F.sum("rows_seen"), 0).alias("rows_seen"),
                F.max("max_seen").alias("max_seen"),
                F.max(CURSOR).alias("old_cursor"),
            )
        )
    high_watermark = F.when(F.isnotnull("max_seen"), F.least("max_seen", F.lit(cap)))
    new_cursor = F.greatest("old_cursor", high_watermark).alias("new_cursor")
    return combined_df.select(
        *group_keys, "old_cursor", "rows_seen", "max_seen", new_cursor
    )


def summarize_runs(
    batch_df: DataFrame,
    gaps: DataFrame,
    position: Column | str,
    group_keys: Sequence[str],
    cap: object | None,
) -> DataFrame:
    """Return each group's maximum position (`reached`), limited to `cap`, and its `has_gap` flag."""
    positions_df = batch_df.select(*group_keys, position).toDF(*group_keys, "reached")
    high_watermark = F.when(
        F.count("reached") > 0, F.least(F.max("reached"), F.lit(cap))
    )
    return (
        union_by_name(
            [positions_df, gaps.select(*group_keys, F.lit(True).alias("has_gap"))]
        )
        .groupBy(*group_keys)
        .agg(
            high_watermark.alias("reached"), is_true(F.max("has_gap")).alias("has_gap")
        )
    )


def cursors_before_gaps(
    run_summaries: DataFrame, group_keys: Sequence[str], run_col: str
) -> DataFrame:
    """Compute each group's `cursor` from the runs before `held_by_run`, its first run with a gap."""
    first_gap = F.min(F.when(F.col("has_gap"), F.col(run_col))).over(
        Window.partitionBy(*group_keys)
    )
    is_before_gap = ~is_true(F.col(run_col) >= F.col("held_by_run"))
    return (
        run_summaries.withColumn("held_by_run", first_gap)
        .groupBy(*group_keys)
        .agg(
            F.max(F.when(is_before_gap, F.col("reached"))).alias(CURSOR),
            F.max("held_by_run").alias("held_by_run"),
        )
    )


def advance_cursors_per_parent(
    cursors: DataFrame,
    fetched_df: DataFrame,
    parent_keys: Sequence[str],
    position_col: str,
    is_failed: Column,
) -> DataFrame:
    """Compute each parent's `old_cursor`, `failed`, `new_rows` and `new_cursor` after a fetch.

    A parent with any row matching `is_failed` keeps its cursor, so the next run retries it.
    """
    status_df = fetched_df.groupBy(*parent_keys).agg(
        F.bool_or(is_failed).alias("failed")
    )
    new_row_stats_df = (
        filter_after_parent_cursor(
            fetched_df.select(*parent_keys, position_col),
            cursors,
            parent_keys,
            position_col,
        )
        .groupBy(*parent_keys)
        .agg(F.count("*").alias("rows"), F.max(position_col).alias("reached"))
    )
    has_failed = is_true(F.max("failed"))
    return (
        union_by_name([cursors, status_df, new_row_stats_df])
        .groupBy(*parent_keys)
        .agg(
            F.max(CURSOR).alias("old_cursor"),
            has_failed.alias("failed"),
            or_default(F.when(~has_failed, F.sum("rows")), 0).alias("new_rows"),
            F.coalesce(F.when(~has_failed, F.max("reached")), F.max(CURSOR)).alias(
                "new_cursor"
            ),
        )
    )


def safe_resume_points(
    df: DataFrame, group_keys: Sequence[str], series_col: str, time_col: str
) -> DataFrame:
    """Find where a multi-series read can resume without skipping data: the earliest series end time.

    Returns `series_count`, `resume_after`, the `slowest` series, and `rows_reread`, the number of
    rows that are read again when resuming from that point.
    """
    valid_df = df.select(*group_keys, series_col, time_col).dropna(subset=[time_col])
    series_ends_df = valid_df.groupBy(*group_keys, series_col).agg(
        F.max(time_col).alias(time_col)
    )
    slowest = F.min(F.struct(time_col, series_col))
    resume_points_df = series_ends_df.groupBy(*group_keys).agg(
        F.count("*").alias("series_count"),
        slowest[time_col].alias("resume_after"),
        slowest[series_col].alias("slowest"),
    )
    return (
        join_small_lookup(
            valid_df, resume_points_df, group_keys, [series_col, time_col]
        )
        .groupBy(*resume_points_df.columns)
        .agg(F.count_if(F.col(time_col) > F.col("resume_after")).alias("rows_reread"))
    )


def limit_batch(
    candidates: DataFrame, position_col: str, cap: int, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the oldest `cap` candidates per group, including ties, with a `next_cursor` column.

    Ties stay in the same batch because an exclusive cursor would skip the remaining tied rows.
    """
    if cap < 1:
        raise ValueError("A batch must admit at least one row")
    # Each distinct position has at least one row, so the cutoff is within the first `cap` positions.
    counts_df = (
        candidates.dropna(subset=[position_col])
        .groupBy(*group_keys, position_col)
        .count()
    )
    oldest_df = top_per_group(counts_df, group_keys, [position_col], cap)
    rows_before = F.sum("count").over(
        Window.partitionBy(*group_keys).orderBy(position_col)
    ) - F.col("count")
    cutoffs_df = (
        oldest_df.withColumn("_before", rows_before)
        .where(F.col("_before") < cap)
        .groupBy(*group_keys)
        .agg(F.max(position_col).alias("next_cursor"))
    )
    joined_df = join_small_lookup(candidates, cutoffs_df, group_keys, [position_col])
    return joined_df.where(F.col(position_col) <= F.col("next_cursor"))


def find_batch_end(df: DataFrame, cursor: str, cap: int) -> object | None:
    """Return the `to_cursor_position` of the `cap`-th oldest row, or None if no later position exists.

    Rows are counted per block of positions and only the block containing the cutoff is sorted, so
    `cap` can be arbitrarily large.
    """
    position = F.col("at")
    positions_df = df.select(to_cursor_position(df, cursor).alias("at")).dropna()
    blocked_df = with_block(
        positions_df, "block", position, compute_block_bounds(positions_df, position)
    )
    block_stats = sorted(
        blocked_df.groupBy("block").agg(F.count("*"), F.max(position)).collect()
    )
    for block, row_count, _ in block_stats:
        if cap <= row_count:
            counts_df = (
                blocked_df.where(F.col("block") == block)
                .groupBy("block", position)
                .count()
            )
            running_total = F.sum("count").over(
                Window.partitionBy("block").orderBy(position)
            )
            (end,) = (
                counts_df.withColumn("so_far", running_total)
                .where(F.col("so_far") >= cap)
                .agg(F.min(position))
                .first()
            )
            return None if end == block_stats[-1][2] else end
        cap -= row_count
    return None


class CursorRule(NamedTuple):
    """A source's lookback period and maximum extraction window length."""

    lookback: timedelta = timedelta(0)
    window: timedelta | None = None


def pending_windows(cursors: DataFrame, rule: CursorRule, now: datetime) -> DataFrame:
    """Generate extraction windows, numbered from 1, from each cursor minus the lookback up to `now`.

    A cursor is a timestamp, a date or epoch seconds. A null cursor yields one window with a null start.
    """
    match dict(cursors.dtypes)[CURSOR]:
        case "timestamp":
            cursor_micros = F.unix_micros(CURSOR)
        case "date":
            cursor_micros = F.unix_date(CURSOR).cast("bigint") * to_micros(
                timedelta(days=1)
            )
        case _:
            cursor_micros = F.col(CURSOR).cast("bigint") * to_micros(
                timedelta(seconds=1)
            )
    start = cursor_micros - to_micros(rule.lookback)
    end = F.lit(to_micros(now))
    width = F.lit(to_micros(rule.window)) if rule.window else end - start
    num_windows = or_default(
        F.when(start >= end, 0).otherwise(ceil_div(end - start, width)), 1
    )
    window_start = start + (F.col("window_no") - 1) * width
    return cursors.withColumn(
        "window_no", F.explode(integer_range(F.lit(1), num_windows + 1))
    ).withColumns(
        {
            "window_start": F.timestamp_micros(window_start),
            "window_end": F.timestamp_micros(F.least(window_start + width, end)),
        }
    )


def slice_by_duration(
    df: DataFrame, time_col: str, cursor: datetime, until: datetime, width: timedelta
) -> DataFrame:
    """Return extraction windows `(window_start, window_end]` from `cursor` to `until`, with row counts."""
    window_no = ceil_div(F.unix_micros(time_col) - to_micros(cursor), to_micros(width))
    num_windows = -((cursor - until) // width)
    return _count_rows_per_window(
        df.where(after_cursor(time_col, cursor, until)), window_no, num_windows
    ).withColumns(
        {
            "window_start": bucket_start(F.col("window_no") - 1, width, cursor),
            "window_end": F.least(
                bucket_start(F.col("window_no"), width, cursor), F.lit(until)
            ),
        }
    )


def slice_by_days(
    df: DataFrame, day: Column, first: date, last: date, days: int
) -> DataFrame:
    """Split a date range into windows of `days` days, with row counts. Both bounds are inclusive."""
    width = timedelta(days=days)
    origin = utc(str(first))
    window_no = floor_div(F.date_diff(day, F.lit(first)), days) + 1
    num_windows = (last - first) // width + 1
    last_day = bucket_start(F.col("window_no"), width, origin - timedelta(days=1))
    return _count_rows_per_window(
        df.where(day.between(first, last)), window_no, num_windows
    ).withColumns(
        {
            "window_start": bucket_start(F.col("window_no") - 1, width, origin),
            "window_end": F.least(last_day, F.lit(utc(str(last)))),
        }
    )


def _count_rows_per_window(
    df: DataFrame, window_no: Column, num_windows: int
) -> DataFrame:
    """Return the `row_count` for each `window_no` from 1 to `num_windows`, including empty windows."""
    all_windows_df = df.sparkSession.range(1, num_windows + 1).withColumn(
        "rows", F.lit(0)
    )
    return (
        all_windows_df.union(df.select(window_no, F.lit(1)))
        .groupBy(F.col("id").cast("int").alias("window_no"))
        .agg(F.sum("rows").alias("row_count"))
    )
