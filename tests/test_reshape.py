from pyspark.sql import functions as F

from landfall.operators import joins, quality, reshape
from landfall.operators.ranking import number_rows, top_per_group
from tests.builders import assert_json_cases
from tests.compare import assert_rows


def test_columns_fields_and_map_keys_become_snake_case(spark):
    df = spark.sql(
        """SELECT array(named_struct('innerID', map('aB', 1, 'Other', 2, 'a_b', 3)), NULL) AS TopLevel,
                  1 AS `dotted.Name`"""
    )
    renamed = reshape.snake_case_columns(df)
    assert renamed.columns == ["top_level", "dotted._name"]
    assert_rows(renamed, [([{"inner_id": [("other", 2), ("a_b", 3)]}, None], 1)])


def test_empty_strings_and_objects_become_null_and_array_length_is_preserved(spark):
    schema = "items array<struct<name string, extra map<string, string>>>"
    df = spark.createDataFrame(
        [([("", {"k": ""}), (None, None), ("x", {})],), ([],)], schema
    )
    assert_rows(
        reshape.nullify_empty(df, ["items"]),
        [
            (
                [
                    {"name": None, "extra": [("k", None)]},
                    None,
                    {"name": "x", "extra": None},
                ],
            ),
            ([],),
        ],
    )


def test_association_ids_are_extracted_from_wrapped_and_bare_arrays(spark):
    cases = {
        '{"results":[{"id":1},{}]}': ["1", ""],
        '[{"id":"a"},2,2]': ["a", "2", "2"],
    }
    assert_json_cases(
        spark, reshape.association_ids, cases | dict.fromkeys(["{}", "7", None], [])
    )


def test_values_are_selected_by_header_position(spark):
    df = spark.createDataFrame(
        [
            (["b", "a", "a"], ["1", "2", "3"]),
            (["a", "b"], ["4"]),
            (None, ["5"]),
            (["c"], ["6"]),
        ],
        "headers array<string>, cells array<string>",
    ).withColumn("places", reshape.header_positions(F.col("headers"), ["a", "b"]))
    result = df.select(*reshape.values_by_position("cells", "places", "ab").values())
    assert_rows(result, [("3", "1"), ("4", None), (None, None), (None, None)])


def test_salted_join_matches_unsalted_join(spark):
    df = spark.range(300).selectExpr("id", "nullif(IF(id < 200, 0, id % 7), 3) AS key")
    lookup = spark.range(5).selectExpr("id AS key", "id * 10 AS detail")
    for how in ("left", "inner", "left_semi", "left_anti"):
        expected = df.join(lookup, "key", how).collect()
        assert_rows(joins.salted_join(df, lookup, ["key"], ["id"], how), expected)


def test_derived_lookup_is_broadcast_only_within_row_limit(spark, monkeypatch, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(30).selectExpr("id % 3 AS key", "id")
    for max_rows, is_broadcast in ((3, True), (2, False)):
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_rows)
        joined = joins.join_small_lookup(df, df.groupBy("key").count(), ["key"], ["id"])
        joined.explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
        assert_rows(joined, [(n % 3, n, 10) for n in range(30)])


def test_large_lookup_is_not_broadcast_despite_small_file_size(spark, tmp_path, capsys):
    for size, is_broadcast in ((10, True), (50_000, False)):
        spark.range(size).write.parquet(path := str(tmp_path / str(size)))
        df = spark.read.parquet(path)
        joined = joins.salted_join(
            df, df.groupBy("id").count(), ["id"], ["id"], salts=4
        )
        joined.explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
        assert_rows(joined.selectExpr("count(*)", "sum(count)"), [(size, size)])


def test_find_missing_rows_uses_null_safe_equality(spark):
    source = spark.createDataFrame(
        [("a", None), ("b", None), ("b", None), ("A", "1")], "k string, v string"
    )
    destination = spark.createDataFrame(
        [("a", None), ("a", "1"), ("b", "")], "key string, value string"
    )
    missing = quality.find_missing_rows(source, destination, {"k": "key", "v": "value"})
    assert_rows(missing, [("b", None, 2), ("A", "1", 1)])


def test_schema_drift_detects_keys_in_mixed_type_arrays(spark):
    lines = [
        '{"l":[1,{"a":1}]}',
        '{"l":[1,{"b":1}]}',
        '{"m":{"x":{"y":null}}}',
        '{"m":{}}',
        "[]",
        None,
    ]
    records = spark.createDataFrame([(line,) for line in lines * 2], "text string")
    assert_rows(
        quality.detect_schema_drift(
            records, "text", "l array<struct<a int>>, m map<string, string>, n int"
        ),
        [
            ("l", "matching", 4),
            ("l.a", "matching", 2),
            ("l.b", "undeclared", 2),
            ("m", "matching", 4),
            ("m.x", "covered", 2),
            ("m.x.y", "covered", 2),
            ("n", "absent", 0),
        ],
    )


def test_top_per_group_is_exact_for_large_n(spark):
    df = spark.range(5000).selectExpr("id", "id % 2 AS side")
    top_df = top_per_group(df, ["side"], [F.desc("id")], 1500)
    assert_rows(top_df, [(n, n % 2, (5001 - n) // 2) for n in range(2000, 5000)])


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_rows(
        number_rows(session.range(999), [F.desc("id")]),
        [(n, 999 - n) for n in range(999)],
    )
    assert_rows(number_rows(session.range(0), ["id"]), [])
