from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from landfall.functions.times import utc
from landfall.operators import incremental
from landfall.operators.filters import resolve_time_range
from tests.builders import at
from tests.compare import assert_rows


def test_cursor_filter_boundaries(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "n int")
    assert_rows(df.where(incremental.after_cursor("n", 2, until=3)), [(3,)])
    assert_rows(
        df.where(incremental.after_cursor("n", 4, inclusive=True, keep_null=True)),
        [(4,), (None,)],
    )
    assert df.where(incremental.with_lookback("n", None, timedelta(0))).count() == 4


def test_cursor_is_capped_and_monotonic(spark):
    cursors = spark.createDataFrame(
        [("idle", 5), ("late", 5), ("ahead", 12), ("null", 5)], ["p", "cursor"]
    )
    fetched = [("late", 3), ("ahead", 20), ("null", None), ("new", 7), ("new", 99)]
    cursor_updates = incremental.next_cursors(
        cursors, spark.createDataFrame(fetched, ["p", "n"]), "n", ["p"], cap=10
    )
    assert_rows(
        cursor_updates.select("p", "rows_seen", "new_cursor"),
        [
            ("idle", 0, 5),
            ("late", 1, 5),
            ("ahead", 1, 12),
            ("null", 1, 5),
            ("new", 2, 10),
        ],
    )


def test_cursor_does_not_advance_for_failed_parent(spark):
    cursors = spark.createDataFrame(
        [("fine", 5), ("broken", 5), ("idle", 5)], ["p", "cursor"]
    )
    fetched = [
        ("fine", 5),
        ("fine", 6),
        ("fine", 6),
        ("broken", 9),
        ("broken", None),
        ("new", 1),
    ]
    cursor_updates = incremental.advance_cursors_per_parent(
        cursors, spark.createDataFrame(fetched, ["p", "n"]), ["p"], "n", F.isnull("n")
    )
    assert_rows(
        cursor_updates,
        [
            ("fine", 5, False, 2, 6),
            ("broken", 5, True, 0, 5),
            ("idle", 5, False, 0, 5),
            ("new", None, False, 1, 1),
        ],
    )


def test_capped_batches_keep_ties_together_and_cover_all_non_null_rows(spark):
    df = spark.createDataFrame([(n,) for n in (1, 2, 2, 2, 3, 4, 5, None)], "n int")
    cursor, batches = None, []
    while batch := incremental.limit_batch(
        df.where(incremental.after_cursor("n", cursor)), "n", 2
    ).collect():
        batches.append(sorted(row.n for row in batch))
        cursor = batch[0].next_cursor
    assert batches == [[1, 2, 2, 2], [3, 4], [5]]


def test_windows_are_start_exclusive_and_last_window_is_clipped(spark):
    df = spark.createDataFrame(
        [(at(s),) for s in (0, 10, 10, 21, 25, 26, None)], "t timestamp"
    )
    assert_rows(
        incremental.slice_by_duration(df, "t", at(0), at(25), timedelta(seconds=10)),
        [(1, 2, at(0), at(10)), (2, 0, at(10), at(20)), (3, 2, at(20), at(25))],
    )


def test_slice_by_days_includes_single_day_chunk(spark):
    df = spark.createDataFrame(
        [(date(2024, 3, day),) for day in (8, 9, 10, 11, 12)], "d date"
    )
    assert_rows(
        incremental.slice_by_days(
            df, F.col("d"), date(2024, 3, 9), date(2024, 3, 11), days=2
        ),
        [
            (1, 2, utc("2024-03-09"), utc("2024-03-10")),
            (2, 1, utc("2024-03-11"), utc("2024-03-11")),
        ],
    )


def test_pending_windows_apply_lookback_and_end_at_current_time(spark):
    cursors = spark.createDataFrame(
        [("old", at(0)), ("never", None), ("ahead", at(99))], ["p", "cursor"]
    )
    rule = incremental.CursorRule(timedelta(seconds=5), timedelta(seconds=20))
    expected = [
        ("old", 1, at(-5), at(15)),
        ("old", 2, at(15), at(30)),
        ("never", 1, None, at(30)),
    ]
    for stored_cursors in (
        cursors,
        cursors.withColumn("cursor", F.unix_seconds("cursor")),
    ):
        assert_rows(
            incremental.pending_windows(stored_cursors, rule, at(30)).drop("cursor"),
            expected,
        )
    date_cursors = spark.createDataFrame([(at(0).date(),)], ["cursor"])
    windows = incremental.pending_windows(
        date_cursors, incremental.CursorRule(), at(30)
    )
    assert_rows(windows.drop("cursor"), [(1, at(0), at(30))])


def test_resolves_relative_time_ranges():
    now = utc("2024-03-10T12:30")
    assert resolve_time_range(now) == (utc("2024-03-10T11:30"), now)
    assert resolve_time_range(now, "*-1d", "*-2h") == (
        utc("2024-03-09T10:30"),
        utc("2024-03-10T10:30"),
    )
    assert resolve_time_range(now, "yesterday", "today") == (
        utc("2024-03-09"),
        utc("2024-03-10"),
    )
    assert resolve_time_range(now, "2024-01-01T01:00+01:00").start == utc("2024-01-01")
    assert resolve_time_range(now, "9daysAgo", checkpoint=at(5)).start == at(5)
    with pytest.raises(ValueError):
        resolve_time_range(now, "*-2w")
