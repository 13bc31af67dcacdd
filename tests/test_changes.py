"""Check latest state and version history against a sequential replay of the change feed."""

from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from landfall.operators.changes import ChangeOrder, get_latest_state, get_states_as_of
from landfall.operators.deletes import deletes_from_markers
from landfall.operators.history import build_version_history
from landfall.operators.partitions import compute_block_bounds, with_block
from landfall.operators.snapshots import deduplicate_snapshot
from landfall.sinks import destinations
from tests.builders import FEW_EXAMPLES, at
from tests.compare import assert_rows, collect_rows

SCHEMA = "key int, seq int, _deleted boolean, value string, tie int"
ORDER = ChangeOrder(["key"], "seq", ["tie"])
CHANGE_STRATEGY = st.tuples(
    st.integers(0, 6),
    st.integers(0, 20),
    st.sampled_from([False, False, True]),
    st.sampled_from(["a", "b", None]),
)
CHANGE_FEED_STRATEGY = st.lists(CHANGE_STRATEGY, min_size=80, max_size=120).map(
    lambda rows: [(*row, tiebreaker) for tiebreaker, row in enumerate(rows)]
)


def replay(feed):
    """Replay a change feed in order and return its `(key, value, valid_from, valid_to)` versions."""
    versions, open_versions = [], {}
    sorted_changes = sorted(feed, key=lambda row: (*row[:3], row[4]))
    for (key, seq), tied_changes in groupby(sorted_changes, key=lambda row: row[:2]):
        _, _, deleted, value, _ = list(tied_changes)[-1]
        if key in open_versions and (deleted or open_versions[key][1] != value):
            open_versions.pop(key)[3] = seq
        if key not in open_versions and not deleted:
            versions.append(open_versions.setdefault(key, [key, value, seq, None]))
    return versions


def spans(history_df):
    return history_df.select("key", "value", "valid_from", "valid_to")


@FEW_EXAMPLES
@given(CHANGE_FEED_STRATEGY, st.sets(st.integers(0, 21)))
def test_history_and_state_are_unaffected_by_duplicates_or_block_bounds(
    spark, feed, bounds
):
    changes_df = spark.createDataFrame(
        feed + feed[::-3] + [(None, 1, False, "x", 0), (1, None, True, None, 0)], SCHEMA
    )
    versions = replay(feed)
    assert_rows(
        spans(build_version_history(changes_df, ORDER, bounds=sorted(bounds))), versions
    )
    expected_latest = [(key, value) for key, value, _, end in versions if end is None]
    assert_rows(
        get_latest_state(changes_df, ORDER).select("key", "value"), expected_latest
    )


@FEW_EXAMPLES
@given(CHANGE_FEED_STRATEGY)
def test_as_of_states_match_version_history(spark, feed):
    timestamped_feed = [(key, at(seq), *rest) for key, seq, *rest in feed]
    changes_df = spark.createDataFrame(
        timestamped_feed, SCHEMA.replace("seq int", "seq timestamp")
    )
    expected = [
        (at(as_of), key, value)
        for key, value, start, end in replay(feed)
        for as_of in (0, 7, 8, 15)
        if start <= as_of < (99 if end is None else end)
    ]
    states_df = get_states_as_of(changes_df, ORDER, [at(15), at(0), at(7), at(8)])
    assert_rows(states_df.select("as_of", "key", "value"), expected)


LATE_BATCHES = [
    [
        (1, 1, False, "a", 1),
        (1, 5, False, "a", 2),
        (2, 9, True, None, 3),
        (3, 4, False, "a", 4),
    ],
    [(1, 3, False, "b", 5), (2, 8, False, "a", 6), (4, 1, False, "a", 7)],
    [],
    [(3, 4, True, None, 0), (2, 10, False, "a", 8)],
]


def test_upsert_and_history_handle_late_arriving_changes(spark, warehouse):
    latest_table, history_table, log_table = map(
        warehouse.table, ("latest", "history", "log")
    )
    applied_changes = []
    for load_id, batch in enumerate(LATE_BATCHES):
        changes_df = spark.createDataFrame(batch, SCHEMA)
        for _ in ("first attempt", "replay"):
            destinations.upsert(latest_table, load_id, changes_df, ORDER)
            destinations.record_history(
                history_table, load_id, changes_df, ORDER, log_table
            )
        applied_changes += batch
        assert_rows(spans(history_table.read()), replay(applied_changes))
        assert_rows(
            latest_table.read().select("key", "value"),
            [v[:2] for v in replay(applied_changes) if v[3] is None],
        )


def test_skewed_key_is_split_evenly_across_blocks(spark):
    changes_df = spark.range(60_000).selectExpr(
        "1 AS key",
        "timestamp_micros(id) AS seq",
        "string(id div 7000) AS value",
        "id AS tie",
    )
    position = F.unix_micros("seq")
    blocks_df = with_block(
        changes_df, "block", position, compute_block_bounds(changes_df, position)
    )
    block_sizes = blocks_df.groupBy("block").count().collect()
    assert max(size for _, size in block_sizes) < 20_000
    history_df = build_version_history(changes_df, ORDER).select(
        "value", "tie", F.unix_micros("valid_to")
    )
    assert_rows(
        history_df,
        [(str(n), n * 7000, (n + 1) * 7000 if n < 8 else None) for n in range(9)],
    )


def test_reordered_map_and_variant_keys_do_not_create_new_version(spark):
    changes_df = spark.sql(
        """SELECT 1 AS `$id`, named_struct('at', 9) AS meta, map('a', 1, 'b', 2) AS m,
                  parse_json('{"x":1,"y":2}') AS v
           UNION ALL SELECT 1, named_struct('at', 10), map('b', 2, 'a', 1), parse_json('{"y":2,"x":1}')
           UNION ALL SELECT 1, named_struct('at', 11), map(), parse_json('{"y":2,"x":1}')
           UNION ALL SELECT 1, named_struct('at', 0), NULL, NULL"""
    )
    order = ChangeOrder(["$id"], "meta.at")
    feed = deletes_from_markers(changes_df, order, F.isnull("m"), F.lit(12))
    assert_rows(
        build_version_history(feed, order).select("valid_from", "valid_to"),
        [(9, 11), (11, 12)],
    )


def test_ties_resolve_deterministically_without_tiebreaker_column(spark):
    rows = [(1, 1, text) for text in "abcdef"]
    forward_result, reversed_result = (
        collect_rows(
            get_latest_state(
                spark.createDataFrame(feed, "k int, s int, v string"),
                ChangeOrder(["k"], "s"),
            )
        )
        for feed in (rows, rows[::-1])
    )
    assert forward_result == reversed_result


SNAPSHOTS = {
    1: [("same", "a"), ("same", "a"), ("gone", "a"), ("edit", None)],
    3: [("same", "a"), ("edit", ""), ("new", "a")],
    4: [],
    7: [("same", "a"), ("gone", "a")],
}


def _make_snapshots_df(spark):
    rows = [
        (snapshot_id, *row)
        for snapshot_id, snapshot_rows in SNAPSHOTS.items()
        for row in snapshot_rows
    ]
    return spark.createDataFrame(rows, "number int, key string, value string")


@pytest.mark.parametrize("offers", [[[1, 3, 4, 7]], [[], [1], [3], [1, 3], [4], [7]]])
def test_bulk_and_incremental_loads_build_same_snapshot_history(
    spark, warehouse, offers
):
    for snapshot_ids in offers:
        destinations.append_snapshots(
            warehouse.table("t"),
            _make_snapshots_df(spark),
            ["key"],
            "number",
            snapshot_ids,
        )
    assert_rows(
        spans(warehouse.read("t")),
        [
            ("same", "a", 1, 4),
            ("same", "a", 7, None),
            ("gone", "a", 1, 3),
            ("gone", "a", 7, None),
            ("edit", None, 1, 3),
            ("edit", "", 3, 4),
            ("new", "a", 3, 4),
        ],
    )


def test_apply_snapshot_reports_changes_and_is_idempotent(spark, warehouse):
    def load_snapshot(snapshot_id):
        snapshot_df = (
            _make_snapshots_df(spark)
            .where(F.col("number") == snapshot_id)
            .drop("number")
        )
        changes_df = destinations.apply_snapshot(
            warehouse.table("t"), snapshot_id, snapshot_df, ["key"]
        )
        return dict(collect_rows(changes_df.select("key", "change_type")))

    assert set(load_snapshot(1).values()) == {"insert"}
    assert load_snapshot(3) == {
        "same": "unchanged",
        "gone": "delete",
        "edit": "update",
        "new": "insert",
    }
    assert set(load_snapshot(3).values()) == {"unchanged"}
    assert set(load_snapshot(4).values()) == {"delete"}


def test_deduplicate_snapshot_raises_on_conflicting_rows_for_same_key(spark):
    snapshot_df = spark.sql("SELECT 1 AS key, map('a', id) AS m FROM range(2)")
    with pytest.raises(SparkRuntimeException, match="differing rows"):
        deduplicate_snapshot(snapshot_df, ["key"]).select("key").collect()


def test_single_block_history_uses_one_shuffle(spark, capsys):
    build_version_history(
        spark.createDataFrame(LATE_BATCHES[0], SCHEMA), ORDER, bounds=[]
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_rejects_out_of_order_snapshot(spark, warehouse):
    snapshots_df = spark.createDataFrame(
        [("a", n) for n in (1, 2, 3)], "key string, number int"
    )
    for _ in ("first attempt", "replay"):
        destinations.append_snapshots(
            warehouse.table("t"), snapshots_df, ["key"], "number", [1, 3]
        )
    with pytest.raises(ValueError, match=r"Snapshots \[2\] came after"):
        destinations.append_snapshots(
            warehouse.table("t"), snapshots_df, ["key"], "number", [1, 2, 3]
        )
