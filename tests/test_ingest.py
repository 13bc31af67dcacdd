import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from landfall.__main__ import main
from landfall.operators.filters import TableFilter
from landfall.packs import PACKS
from landfall.packs.tables import source_tables
from landfall.plans.ingest import InvalidSpec, Mode, SourceTable, TableSpec, ingest
from landfall.plans.packs import run_jobs
from landfall.sources.landing import read_landing
from tests.compare import assert_rows, collect_rows

SCHEMA = "sync_run int, id string, owner string, version int, gone boolean"
ROWS = [
    (1, "a", "x", 1, False),
    (1, "b", "x", 2, False),
    (2, "a", "y", 3, False),
    (2, "b", None, 4, True),
]


def _make_sources(spark, rows):
    def read():
        return spark.createDataFrame(rows, SCHEMA)

    orders = SourceTable(
        read,
        Mode.CDC_WITH_DELETES,
        ["id"],
        "version",
        deleted_when="gone",
        allowed={"owner": {"x", "y"}},
    )
    latest_snapshot = SourceTable(
        lambda: read().where(f"sync_run = {rows[-1][0]}"), Mode.SNAPSHOT, ["id"]
    )
    return {"orders": orders, "listing": latest_snapshot, "bare": SourceTable(read)}


def test_all_modes_and_overrides_across_two_runs(spark, warehouse):
    spec = [
        TableSpec("orders"),
        TableSpec("orders", "sales.history", history=True),
        TableSpec("orders", "by_owner", "cdc", keys=["owner"]),
        {
            "source": "orders",
            "destination": "log",
            "mode": "append",
            "options": {"equals": {"id": "a"}},
        },
        TableSpec("listing"),
        TableSpec("listing", "listing_history", history=True),
        TableSpec("bare", "numbered", "snapshot", ["id"], "sync_run"),
        TableSpec(
            "bare",
            "of_x",
            "snapshot",
            ["id"],
            "sync_run",
            options=TableFilter({"owner": "x"}),
        ),
    ]
    for rows in (ROWS[:2], ROWS):
        ingest(_make_sources(spark, rows), spec, warehouse)

    def assert_table(table, columns, expected):
        assert_rows(warehouse.read(table).select(*columns.split()), expected)

    assert_table("orders", "id owner", [("a", "y")])
    assert_table(
        "sales.history",
        "id valid_from valid_to",
        [("a", 1, 3), ("a", 3, None), ("b", 2, 4)],
    )
    assert_table("by_owner", "owner id", [("x", "b"), ("y", "a")])
    assert_table(
        "by_owner_rejects", "reject_reason", [("missing or unreadable owner",)]
    )
    assert_table("log", "version", [(1,), (3,)])
    assert_table("listing", "version", [(3,), (4,)])
    assert_table("numbered", "version", [(3,), (4,)])
    assert_table("of_x", "version", [])
    assert_table(
        "listing_history", "version valid_to", [(1, 2), (2, 2), (3, None), (4, None)]
    )


def test_rerun_writes_no_files(spark, warehouse):
    spec = [
        TableSpec("orders"),
        TableSpec("bare", "numbered", "snapshot", ["id"], "sync_run"),
    ]
    ingest(_make_sources(spark, ROWS), spec, warehouse)
    files = sorted(Path(warehouse.root).rglob("*"))
    ingest(_make_sources(spark, ROWS), spec, warehouse)
    assert sorted(Path(warehouse.root).rglob("*")) == files


def test_rejects_settings_change_for_existing_destination(spark, warehouse):
    ingest(_make_sources(spark, ROWS), [TableSpec("orders")], warehouse)
    ingest(
        _make_sources(spark, ROWS),
        [TableSpec("orders", "orders", keys=("id",))],
        warehouse,
    )
    with pytest.raises(InvalidSpec, match="other settings"):
        ingest(
            _make_sources(spark, ROWS), [TableSpec("orders", history=True)], warehouse
        )


@pytest.mark.parametrize(
    ("entry", "complaint"),
    [
        ({"source": "nowhere"}, "Unknown source"),
        ({"destination": "x"}, "source"),
        ({"source": "bare", "colour": "red"}, "Unknown settings"),
        ({"source": "orders"}, "Several tables"),
        ({"source": "orders", "destination": "orders_rejects"}, "Several tables"),
        ({"source": "bare", "mode": "merge"}, "not a valid Mode"),
        ({"source": "bare"}, "needs keys"),
        ({"source": "bare", "keys": ["id"]}, "needs a sequence"),
        ({"source": "bare", "keys": ["nope"], "sequence": "version"}, "nope"),
        ({"source": "bare", "mode": "append", "history": True}, "no versions"),
        ({"source": "listing", "sequence": "owner"}, "integer column"),
        (
            {"source": "listing", "mode": "cdc_with_deletes", "sequence": "version"},
            "report deletes",
        ),
        ({"source": "listing", "destination": "../x"}, "valid table name"),
        ({"source": "orders", "batch_cap": 0}, "at least one row"),
        ({"source": "listing", "start": 1}, "increments with a sequence"),
        (
            {"source": "orders", "options": {"one_of": {"owner": ["z"]}}},
            "owner cannot be",
        ),
    ],
)
def test_rejects_invalid_spec_before_any_write(spark, warehouse, entry, complaint):
    with pytest.raises(InvalidSpec, match=complaint):
        ingest(_make_sources(spark, ROWS), [TableSpec("orders"), entry], warehouse)
    assert not Path(warehouse.root).exists()


def test_landing_sources_support_scd2_history(spark, small_landing, warehouse):
    sources = source_tables(spark, small_landing)
    names = """
        attribution.apps attribution.installs_report code.commits historian.readings imaging.studies
        leads.leads mail.messages product.events product.profiles surveys.responses web.traffic
    """.split()
    mode_overrides = {
        name: "cdc" if sources[name].mode is Mode.APPEND else None for name in names
    }
    spec = [TableSpec(name, mode=mode) for name, mode in mode_overrides.items()]
    spec += [
        TableSpec(name, f"history.{name}", mode, history=True)
        for name, mode in mode_overrides.items()
    ]
    ingest(sources, spec, warehouse)
    for name in names:
        sequenced_df = warehouse.read(name).dropna(
            subset=[sources[name].sequence or sources[name].keys[0]]
        )
        current_keys = collect_rows(sequenced_df.select(*sources[name].keys))
        open_versions_df = warehouse.read(f"history.{name}").where("valid_to IS NULL")
        assert current_keys
        assert_rows(open_versions_df.select(*sources[name].keys), current_keys)


def test_capped_batches_load_all_rows_from_initial_cursor(spark, warehouse):
    rows = [(1, "a", "x", version, False) for version in (None, 1, 2, 3, 3, 3, 4, 5, 6)]
    late_rows = [(2, "a", "x", version, False) for version in (1, 2)]
    spec = {"source": "orders", "mode": "append", "start": 2, "batch_cap": 2}
    ingest(_make_sources(spark, rows), [spec], warehouse, max_batches=1)
    assert_rows(warehouse.read("orders_cursors"), [(3,)])
    for _ in ("resume", "rerun"):
        ingest(_make_sources(spark, rows + late_rows), [spec | {"start": 6}], warehouse)
    assert_rows(
        warehouse.read("orders").select("version", "batch_no"),
        [(2, 1), (3, 1), (3, 1), (3, 1), (4, 2), (5, 2), (6, 3), (2, 4)],
    )
    assert warehouse.read("orders_rejects").count() == 1


@pytest.mark.parametrize("pack", PACKS.values(), ids=PACKS)
def test_spec_and_pack_produce_same_rows_and_rejects(
    spark, small_landing, warehouse, other_warehouse, pack
):
    sources = source_tables(spark, small_landing)
    source_jobs = (job for job in pack.all_jobs if job.name in sources)
    jobs = [
        job
        for job in source_jobs
        if not read_landing(spark, small_landing, job.source).where(job.where).isEmpty()
    ]
    run_jobs(jobs, small_landing, warehouse)
    ingest(sources, [TableSpec(job.name) for job in jobs], other_warehouse)
    for job in jobs:
        synced_df, ingested_df = (
            target.read(job.name) for target in (warehouse, other_warehouse)
        )
        row_json = F.to_json(
            F.struct(*sorted(set(synced_df.columns) - {"loaded_at", "deleted_in"}))
        )
        assert_rows(
            ingested_df.select(row_json), collect_rows(synced_df.select(row_json))
        )
        rejects = warehouse.table(f"{job.name}_rejects").stored()
        reasons = other_warehouse.read(f"{job.name}_rejects").select("reject_reason")
        assert_rows(
            reasons,
            [] if rejects is None else collect_rows(rejects.select("reject_reason")),
        )


def test_cli_commands(small_landing, warehouse, tmp_path, capsys):
    spec = tmp_path / "spec.json"
    spec.write_text(json.dumps([{"source": "grid.load", "destination": "raw.load"}]))
    path_args = ["--landing", small_landing, "--warehouse", warehouse.root]
    main(["ingest", str(spec), *path_args])
    main(["sync", "helpdesk", *path_args])
    main(["show", "raw.load", "--warehouse", warehouse.root])
    main(["windows", "helpdesk.tickets", "--warehouse", warehouse.root])
    main(["sources", "--landing", small_landing])
    stdout = capsys.readouterr().out
    for expected in (
        "helpdesk.tickets_cursors",
        "bidding_zone",
        "window_end",
        "mail.labels",
    ):
        assert expected in stdout
    with pytest.raises(SystemExit):
        main(["show", "unknown", "--warehouse", warehouse.root])
