from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from landfall.operators.changes import ChangeOrder
from landfall.session import get_shared_folder
from landfall.sinks.destinations import record_history, upsert
from landfall.sinks.layouts import PartitionLayout
from landfall.sinks.tables import Warehouse, table_name
from tests.compare import assert_rows

ORDER = ChangeOrder(["key"], "seq")


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("numbers")
    table.append(spark.range(2), 1)
    with pytest.raises(SparkRuntimeException):
        table.append(
            spark.range(2, 9).selectExpr("IF(id = 8, raise_error('lost'), id) AS id"), 2
        )
    assert table.last_load() == 1
    for _ in range(2):
        table.append(spark.range(2, 4), 2)
    assert_rows(
        Warehouse(spark, warehouse.root).read("numbers"), [(0,), (1,), (2,), (3,)]
    )


def _corrupt_files(paths):
    """Zero out the part files in the given directories and return a function that restores them."""
    original_contents = {
        file: file.read_bytes()
        for path in paths
        for file in Path(path.removeprefix("file:")).glob("part-*")
    }
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    return lambda: [
        file.write_bytes(content) for file, content in original_contents.items()
    ]


def test_load_for_single_nested_key_reads_and_writes_only_its_partition(
    spark, warehouse
):
    change_order = ChangeOrder(["sender.id"], "seq")
    latest, history, log = tables = list(
        map(warehouse.table, ("latest", "history", "log"))
    )

    def apply_changes(load_no, num_keys):
        changes = spark.range(num_keys).selectExpr(
            "struct(id) AS sender", f"{load_no} AS seq", f"{load_no} AS value"
        )
        upsert(latest, load_no, changes, change_order)
        record_history(history, load_no, changes, change_order, log)

    apply_changes(1, 30)
    (target_bucket,) = spark.sql("SELECT pmod(hash(0L), 3)").first()
    unaffected_paths = {
        path
        for table in tables
        for path in table.paths()
        if not path.endswith(f"={target_bucket}")
    }
    restore_files = _corrupt_files(unaffected_paths)
    apply_changes(2, 1)
    restore_files()
    assert len(unaffected_paths) == 6 and unaffected_paths < {
        path for table in tables for path in table.paths()
    }
    assert (
        all(table.changed_after(1) == {str(target_bucket)} for table in tables)
        and len(latest.superseded()) == 1
    )
    parquet_df = spark.read.parquet(
        *Warehouse(spark, warehouse.root, buckets=7).table("latest").paths()
    )
    assert_rows(
        parquet_df.select("sender.id", "seq"),
        [(key, 1 if key else 2) for key in range(30)],
    )
    assert_rows(
        history.read().where("sender.id < 2").select("seq", "valid_to"),
        [(1, 2), (2, None), (1, None)],
    )


def test_update_can_empty_partitions_and_preserves_bucket_count(spark, warehouse):
    keys = spark.range(9).selectExpr("nullif(id, 0) AS key")
    warehouse.table("t").update(keys, ["key"], lambda partitions: keys, 1)
    reopened = Warehouse(spark, warehouse.root, buckets=7)
    reopened.table("t").update(
        keys.where("key IS DISTINCT FROM 8"),
        ["key"],
        lambda partitions: keys.limit(0),
        2,
    )
    assert reopened.buckets == 3 and len(reopened.table("t").paths()) == 1
    assert_rows(warehouse.read("t"), [(8,)])


def test_compaction_preserves_rows_and_load_numbers(spark, warehouse):
    table = warehouse.table("t")
    for load_no in (1, 2, 2, 3):
        table.compact()
        table.append(spark.range(load_no, load_no + 1), load_no)
    assert [part.kind for part in table.parts()] == ["whole", "added"]
    assert_rows(table.read(), [(1,), (2,), (3,)])


def test_superseded_directories_are_listed_but_not_deleted(spark, warehouse):
    for _ in range(2):
        warehouse.publish("t", spark.range(1))
    (superseded_path,) = warehouse.table("t").superseded()
    assert (
        "whole_000001" in superseded_path
        and Path(superseded_path.removeprefix("file:")).exists()
    )


def test_upsert_evolves_schema_and_rejects_lossy_casts(spark, warehouse):
    table = warehouse.table("t")
    upsert(
        table,
        1,
        spark.sql("FROM VALUES (1, 1, '5'), (2, 1, '500') AS t(key, seq, size)"),
        ORDER,
    )
    upsert(
        table,
        2,
        spark.sql("SELECT 3 AS key, 1 AS seq, 7 AS size, true AS extra"),
        ORDER,
    )
    with pytest.raises(Exception, match="size does not fit its new type"):
        upsert(
            table, 3, spark.sql("SELECT 4 AS key, 1 AS seq, tinyint(7) AS size"), ORDER
        )
    assert_rows(table.read(), [(1, 1, 5, None), (2, 1, 500, None), (3, 1, 7, True)])


@pytest.mark.parametrize("name", ["", "../up", "a/b", "_checkpoints", "a..b", "a*"])
def test_unsafe_table_names_are_rejected_unless_sanitized(warehouse, name):
    with pytest.raises(ValueError, match="not a valid table name"):
        warehouse.table(name)
    assert warehouse.table(table_name(name)).parts() == []


def test_sanitized_table_names_do_not_collide():
    raw_names = ["deals", "Deals", "deals ", "", "é"]
    assert table_name("deals") == "deals" and len(
        set(map(table_name, raw_names))
    ) == len(raw_names)


def test_cluster_requires_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_added_since_reads_appends_incrementally(spark, warehouse):
    log = warehouse.table("log")
    for load_no, id_range in enumerate([(0, 2), (2, 4), (4, 4)]):
        log.append(spark.range(*id_range), load_no, PartitionLayout(["id"]))
    assert_rows(log.added_since(1), [(2,), (3,)])
    assert_rows(log.added_since(2), [])
    assert log.added_since(3) is None
    log.compact()
    assert_rows(log.added_since(2), [(0,), (1,), (2,), (3,)])
