import json

import pytest

from landfall.plans.checkpoints import CheckpointMismatch
from landfall.plans.loads import SyncJob
from landfall.sinks.destinations import read_stored_cursor
from landfall.sinks.tables import Warehouse
from tests.compare import assert_rows

SCHEMA = "sync_run int, key string, seq int"
ROWS = [(1, "a", 10), (1, None, 11), (2, "b", 5), (3, "c", 30)]


def _copy_rows(load):
    valid_df = load.accept(load.rows, "key")
    load.append("first", valid_df)
    load.append("second", valid_df)
    load.advance_cursors(valid_df, "seq")


def _crash_between_tables(load):
    load.append("first", load.accept(load.rows, "key"))
    load.wait()
    raise InterruptedError


def _assert_loaded_once(warehouse):
    for name in ("first", "second"):
        assert_rows(warehouse.read(name), [row for row in ROWS if row[1]])
    ((reason, record),) = warehouse.read("job_rejects").collect()
    assert (reason, json.loads(record)) == (
        "missing or unreadable key",
        {"sync_run": 1, "seq": 11},
    )
    assert read_stored_cursor(warehouse.table("job_cursors")) == 30


def test_interrupted_load_completes_before_processing_new_runs(spark, warehouse):
    with pytest.raises(InterruptedError):
        SyncJob("job", _crash_between_tables).run(
            spark.createDataFrame(ROWS[:3], SCHEMA), warehouse
        )
    reopened_warehouse = Warehouse(spark, warehouse.root)
    SyncJob("job", _copy_rows).run(
        spark.createDataFrame(ROWS, SCHEMA), reopened_warehouse
    )
    _assert_loaded_once(reopened_warehouse)


def test_late_and_replayed_runs_are_loaded_exactly_once(spark, warehouse):
    for rows in ([], ROWS[3:], ROWS, ROWS):
        SyncJob("job", _copy_rows).run(spark.createDataFrame(rows, SCHEMA), warehouse)
    _assert_loaded_once(warehouse)
    assert warehouse.table("first").last_load() == 3


def test_writing_to_another_jobs_tables_raises_checkpoint_mismatch(spark, warehouse):
    SyncJob("job", _copy_rows).run(spark.createDataFrame(ROWS[:1], SCHEMA), warehouse)
    for _ in ("first attempt", "second attempt"):
        with pytest.raises(CheckpointMismatch, match="another job"):
            SyncJob("other", _copy_rows).run(
                spark.createDataFrame(ROWS, SCHEMA), warehouse
            )


def test_background_write_failure_fails_job(spark, warehouse):
    def append_with_error(load):
        load.append(
            "broken", load.rows.selectExpr("string(raise_error('disk full')) AS x")
        )

    with pytest.raises(Exception, match="disk full"):
        SyncJob("job", append_with_error).run(
            spark.createDataFrame(ROWS, SCHEMA), warehouse
        )


def test_stream_replays_interrupted_batch(spark, warehouse, tmp_path):
    input_dir = str(tmp_path / "arrivals")
    spark.createDataFrame(ROWS[:3], SCHEMA).write.parquet(input_dir)
    stream_df = spark.readStream.schema(SCHEMA).parquet(input_dir)
    with pytest.raises(Exception, match="InterruptedError"):
        SyncJob("job", _crash_between_tables).run(stream_df, warehouse)
    spark.createDataFrame(ROWS[3:], SCHEMA).write.mode("append").parquet(input_dir)
    SyncJob("job", _copy_rows).run(stream_df, warehouse)
    _assert_loaded_once(warehouse)
    with pytest.raises(ValueError, match="between batch and stream"):
        SyncJob("job", _copy_rows).run(spark.read.parquet(input_dir), warehouse)
