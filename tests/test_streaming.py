from datetime import timedelta

import pytest

from landfall.operators.changes import ChangeOrder
from landfall.streaming.append import (
    append_deduplicated,
    append_stream,
    deduplicate_stream,
)
from landfall.streaming.changes import maintain_history, maintain_latest
from landfall.streaming.summaries import (
    append_closed_periods,
    aggregate_closed_periods,
    read_closed_periods_with_late_counts,
    maintain_summaries,
)
from tests.builders import at
from tests.compare import assert_rows

HOUR = 3600
READINGS_SCHEMA = "tag_webid string, reading_time timestamp, value double, run int"


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a helper that appends rows to a Parquet directory and returns a new stream reading it."""

    def write_batch(rows, schema, subdir="in"):
        path = str(tmp_path / subdir)
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(
            path
        )
        return spark.readStream.schema(schema).parquet(path)

    return write_batch


@pytest.fixture
def append(tmp_path):
    return lambda stream: append_stream(
        stream, str(tmp_path / "out"), str(tmp_path / "progress")
    )


def test_rows_are_appended_exactly_once_across_restarts(arrive, append):
    assert_rows(append(arrive([], "n int")), [])
    append(arrive([(1,), (1,), (None,)], "n int"))
    stream = arrive([(2,)], "n int")
    append(stream)
    assert_rows(append(stream), [(1,), (1,), (None,), (2,)])


@pytest.mark.parametrize("horizon", ["1 day", None])
def test_stream_is_deduplicated_across_restarts(arrive, append, horizon):
    late_event = (3, at(-9999 * HOUR), at(HOUR))
    for rows in (
        [(1, at(0), at(0))] * 2,
        [(1, at(0), at(0)), (2, at(0), at(0)), late_event],
    ):
        stream = arrive(rows, "id int, happened timestamp, arrived timestamp")
        result = append(deduplicate_stream(stream, ["id"], "arrived", horizon))
    assert_rows(result.select("id"), [(1,), (2,), (3,)])


def test_table_append_deduplicates_regardless_of_arrival_order(arrive, warehouse):
    first_batch = [(1, at(0)), (1, at(0)), (2, at(9999 * HOUR)), (3, None)]
    for rows in (first_batch, [(3, None)], [(1, at(0)), (4, at(0)), (4, at(0))]):
        result = append_deduplicated(
            arrive(rows, "id int, seen timestamp"), ["id"], "seen", warehouse, "t"
        )
    assert_rows(result.select("id"), [(1,), (2,), (3,), (4,)])


def test_upsert_and_delete_streams_maintain_latest_state_and_history(arrive, warehouse):
    change_order = ChangeOrder(["key"], "seq")
    batches = [
        ([("a", 1, "x"), ("a", 5, "x"), (None, 1, "x")], [("b", 9)]),
        ([("a", 3, "y"), ("b", 8, "x")], [("a", 4)]),
    ]
    for upsert_rows, delete_rows in batches:
        upserts = arrive(upsert_rows, "key string, seq int, value string", "upserts")
        deletes = arrive(delete_rows, "key string, seq int", "deletes")
        maintain_latest(upserts, deletes, change_order, warehouse, "latest")
        maintain_history(upserts, deletes, change_order, warehouse, "history")
    assert_rows(warehouse.read("latest"), [("a", 5, "x")])
    assert_rows(
        warehouse.read("history").drop("seq"),
        [("a", "x", 1, 3), ("a", "y", 3, 4), ("a", "x", 5, None), ("b", "x", 8, 9)],
    )
    assert warehouse.read("latest_rejects").count() == 1


def test_correction_retracts_previous_minimum(arrive, warehouse):
    change_order = ChangeOrder(["tag_webid", "reading_time"], "run")
    first_batch = [("t", at(0), -9.0, 1), ("t", at(1), 2.0, 1), ("t", at(HOUR), 7.0, 1)]
    for rows in (first_batch, [("t", at(0), 4.0, 2), ("t", at(-99 * HOUR), 1.0, 2)]):
        maintain_summaries(
            arrive(rows, READINGS_SCHEMA), change_order, warehouse, "hours"
        )
    assert_rows(
        warehouse.read("hours").select(
            "period_start", "reading_count", "total", "min_value"
        ),
        [(at(0), 2, 6.0, 2.0), (at(HOUR), 1, 7.0, 7.0), (at(-99 * HOUR), 1, 1.0, 1.0)],
    )


def test_single_hour_batch_writes_only_its_date_partition(arrive, warehouse):
    for hours in ((0, 24, 48), (25,)):
        readings = arrive(
            [("t", at(hour * HOUR), 1.0, 1) for hour in hours], READINGS_SCHEMA
        )
        maintain_summaries(
            readings,
            ChangeOrder(["tag_webid", "reading_time"], "run"),
            warehouse,
            "hours",
        )
    assert [
        warehouse.table(name).changed_after(0) for name in ("hours", "hours_readings")
    ] == [{"2024-03-11"}] * 2
    assert warehouse.read("hours").count() == 4


def test_open_period_accepts_corrections_and_closed_period_only_counts_late_readings(
    arrive, warehouse
):
    batches = [
        [(0, 9.0), (2 * HOUR - 1, 0.0)],
        [(0, 1.0), (2 * HOUR, 0.0)],
        [(0, 5.0), (0, 5.0), (-1, 5.0)],
    ]
    for run, batch in enumerate(batches):
        readings = arrive(
            [("t", at(second), value, run) for second, value in batch], READINGS_SCHEMA
        )
        append_closed_periods(
            readings,
            ChangeOrder(["tag_webid", "reading_time"], "run"),
            warehouse,
            "hours",
        )
    closed_periods = read_closed_periods_with_late_counts(warehouse, "hours").select(
        "period_start", "reading_count", "total", "late_count"
    )
    assert_rows(closed_periods, [(at(0), 1, 1.0, 2), (at(-HOUR), 0, None, 1)])
    assert warehouse.read("hours_open").count() == 2


def test_period_is_appended_only_after_it_closes(arrive, append):
    for seconds in ((0, HOUR + 60), (HOUR - 60, 2 * HOUR)):
        stream = arrive(
            [("t", at(second), 1.0, 1) for second in seconds], READINGS_SCHEMA
        )
        result = append(
            aggregate_closed_periods(stream, timedelta(hours=1), timedelta(minutes=10))
        )
    assert_rows(result.select("period_start", "reading_count"), [(at(0), 2)])
