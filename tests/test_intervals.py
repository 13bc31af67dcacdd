"""Test aggregation of readings over intervals, covering edge cases and shuffle volume."""

import pytest

from landfall.functions.times import to_micros
from landfall.operators import intervals
from landfall.operators.joins import join_parents
from tests.builders import at
from tests.compare import assert_rows


def _compute_statistics(spark, spans, readings, bounds):
    intervals_df = spark.createDataFrame(
        [(n, tag, at(start), at(end)) for n, tag, start, end in spans],
        "n int, tag_webid string, start_time timestamp, end_time timestamp",
    )
    readings_df = spark.createDataFrame(
        [(tag, at(time), value) for tag, time, value in readings],
        "tag_webid string, reading_time timestamp, value double",
    )
    return intervals.aggregate_over_intervals(
        intervals_df, readings_df, ["n"], [to_micros(at(bound)) for bound in bounds]
    )


def test_non_overlapping_interval_joins_one_cell_regardless_of_length(
    spark, monkeypatch
):
    join_input_counts = []

    def spy_join_parents(cells_df, *args):
        join_input_counts.append(cells_df.count())
        return join_parents(cells_df, *args)

    monkeypatch.setattr(intervals, "join_parents", spy_join_parents)
    spans = [
        (1, "t", 0.123456, 98_765.4321),
        (2, "t", 100_001, None),
        (3, "silent", 1, 99_999),
    ]
    readings = [("t", time, 1.0) for time in range(0, 200_000, 1000)]
    result_df = _compute_statistics(spark, spans, readings, range(0, 200_000, 30_000))
    assert_rows(result_df, [(1, "t", 98, 1.0, 1.0, 1.0), (2, "t", 99, 1.0, 1.0, 1.0)])
    assert join_input_counts == [2]


def test_null_keys_and_duplicate_intervals(spark):
    spans = [
        (1, "t", 0, 10),
        (1, "t", 0, 10),
        (None, "t", 5, None),
        (2, None, 0, None),
        (3, "t", None, 10),
    ]
    spans += [(4, "t", 5, 5), (5, "t", 10, 0), (6, "t", 6, 10), (7, "t", 10, None)]
    readings = [
        ("t", -1, 9.0),
        ("t", 0, 1.0),
        ("t", 5, 3.0),
        ("t", 10, 5.0),
        (None, 5, 7.0),
        ("unasked", 5, 7.0),
    ]
    assert_rows(
        _compute_statistics(spark, spans, readings, [5, 8]),
        [
            (1, "t", 4, 1.0, 3.0, 2.0),
            (None, "t", 2, 3.0, 5.0, 4.0),
            (7, "t", 1, 5.0, 5.0, 5.0),
        ],
    )


@pytest.mark.parametrize(
    ("spans", "readings"), [([], [("t", 0, 1.0)]), ([(1, "t", 0, None)], [])]
)
def test_empty_intervals_or_readings_return_no_rows(spark, spans, readings):
    assert_rows(_compute_statistics(spark, spans, readings, []), [])
