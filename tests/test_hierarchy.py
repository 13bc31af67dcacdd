from pyspark.sql import functions as F

from landfall.operators.hierarchy import flatten_hierarchy, roll_up
from landfall.packs import plant
from tests.builders import make_landing_df
from tests.compare import assert_rows

SCHEMA = "id string, up string, name string"


def test_flattens_deep_hierarchy_and_excludes_unrooted_nodes(spark):
    chain = [
        (str(n), str(n - 1) if n else None, "x" if n % 2 else None) for n in range(130)
    ]
    unrooted_nodes = [
        ("a", "b", ""),
        ("b", "a", ""),
        ("c", "a", ""),
        ("s", "s", ""),
        ("o", "?", ""),
        ("p", "o", ""),
    ]
    flattened_df = flatten_hierarchy(
        spark.createDataFrame(chain + unrooted_nodes, SCHEMA),
        "id",
        F.col("up"),
        "name",
        "/",
    )
    names = [name or "" for _, _, name in chain]
    assert_rows(
        flattened_df,
        [
            (node, parent, "0", n, "/".join(names[: n + 1]))
            for n, (node, parent, _) in enumerate(chain)
        ],
    )


def test_facts_are_rolled_up_to_every_ancestor(spark):
    nodes = spark.createDataFrame(
        [("r", None, ""), ("a", "r", ""), ("b", "a", ""), ("c", "r", "")], SCHEMA
    )
    facts = spark.createDataFrame(
        [("b", 1), ("c", 10), ("unknown", 100)], "id string, n int"
    )
    totals = roll_up(
        nodes, "id", F.col("up"), facts, {"size": F.count("*"), "n": F.sum("n")}
    )
    assert_rows(totals, [("r", 4, 11), ("a", 2, 1), ("b", 1, 1), ("c", 1, 10)])


def test_deduplicates_categories_and_frame_values(spark):
    assets = make_landing_df(
        spark,
        "plant_assets",
        [{"webid": "E", "category_names": ["Hot", "Hot", None]}, {"webid": "P"}],
    )
    assert_rows(plant.asset_categories(assets), [("E", "Hot")])
    deliveries = [
        {
            "frame_webid": "F",
            "delivery_id": 1,
            "sync_run": run,
            "attributes_json": f'{{"Reason":"{reason}"}}',
        }
        for run, reason in ((1, "unknown"), (2, "wear"))
    ]
    assert_rows(
        plant.frame_values(make_landing_df(spark, "event_frames", deliveries)),
        [("F", "Reason", "wear")],
    )
