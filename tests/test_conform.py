"""Tests for schema conformance and type coercion. The records with invalid types are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from landfall.functions import convert
from landfall.functions.times import utc
from landfall.operators import conform
from landfall.operators.quality import detect_schema_drift
from landfall.packs import crm
from landfall.sources.pages import RECORD
from tests.builders import (
    assert_json_cases,
    assert_text_cases,
    make_landing_df,
    page,
    pages,
)
from tests.compare import assert_rows

SCHEMA = "id bigint NOT NULL, box struct<size int, tags array<string>>, counts map<int, double>"
RECORDS = {
    "fits": '{"id": "7.9", "box": {"size": 2, "tags": "x", "extra": 1}, "counts": {"1": "2.5"}}',
    "sparse": '{"id": 8, "box": null}',
    "null id": '{"id": null}',
    "empty box": '{"id": 1, "box": {}}',
    "deep": '{"id": 2, "box": {"size": 3000000000}, "counts": {"1": 1, "01": 2}}',
}


def _make_lenient_converter(kind):
    return lambda node: convert.read_as(node, kind, lenient=True)


def _conform_records(spark, on_error):
    raw_df = spark.createDataFrame(RECORDS.items(), "name string, text string")
    return conform.conform_records(
        conform.parse_json_objects(raw_df, "text"), RECORD, SCHEMA, on_error
    )


def test_quarantine_mode_separates_invalid_rows_and_lists_failed_fields(spark):
    valid_df, quarantined_df = _conform_records(spark, "quarantine")
    assert_rows(
        valid_df.select("name", "id", "box", "counts"),
        [
            ("fits", 7, {"size": 2, "tags": ["x"]}, [(1, 2.5)]),
            ("sparse", 8, None, None),
        ],
    )
    assert_rows(
        quarantined_df.select("name", conform.ERRORS),
        [("null id", ["id"]), ("empty box", ["box"]), ("deep", ["box", "counts"])],
    )


def test_null_mode_keeps_rows_and_nulls_invalid_fields(spark):
    conformed_df, quarantined_df = _conform_records(spark, "null")
    assert_rows(
        conformed_df.where("name = 'deep'").select("id", "box", "counts"),
        [(2, None, None)],
    )
    assert (conformed_df.count(), quarantined_df.count()) == (len(RECORDS), 0)


def test_fail_mode_raises_even_if_invalid_field_is_not_selected(spark):
    with pytest.raises(SparkRuntimeException, match="Bad values in fields"):
        _conform_records(spark, "fail").rows.select("name").collect()
    with pytest.raises(ValueError, match="on_error"):
        _conform_records(spark, "ignore")


def test_parses_timestamps_from_date_formats_and_epochs(spark):
    date_strings = [
        '"2024-03-04"',
        '"03/04/2024"',
        '"04-03-2024"',
        '"2024/03/04"',
        '"20240304"',
    ]
    cases = dict.fromkeys(
        [*date_strings, "1709510400", "1709510400000", "1.7095104e9"], utc("2024-03-04")
    )
    cases |= {
        "-0.5": utc("1969-12-31T23:59:59.5"),
        '"2024/03/04 05:06:07"': utc("2024-03-04T05:06:07"),
    }
    cases |= dict.fromkeys(
        ['"02/30/2024"', '"1709510400"', '" 2024-03-04"', "1e30", "true", "[]"]
    )
    assert_json_cases(spark, _make_lenient_converter("timestamp"), cases)


def test_parses_dates_without_timezone_conversion(spark):
    cases = {
        '"2024-03-04T23:00:00-08:00"': date(2024, 3, 4),
        "1709510399": date(2024, 3, 3),
    }
    assert_json_cases(
        spark, _make_lenient_converter("date"), cases | {'"2024-03-04T25:00:00"': None}
    )


def test_coerces_booleans_with_and_without_default(spark):
    assert_json_cases(
        spark,
        _make_lenient_converter("boolean"),
        {"-2.5": True, "0.0": False, '"2"': None, '" y "': None},
    )
    cases_with_default = {'" n "': False, '"maybe"': True, "null": True}
    assert_json_cases(
        spark,
        lambda node: convert.coerce_boolean(node, default=True),
        cases_with_default,
    )


def test_decodes_binary_from_all_supported_encodings(spark):
    cases = {
        '"aGk="': b"hi",
        '"686921"': b"hi!",
        '"é!"': "é!".encode(),
        "[0,255]": b"\0\xff",
    }
    cases |= {'""': b"", "[]": b"", "1234": b"1234"} | dict.fromkeys(
        ["[256]", '["1"]', "true", "{}"]
    )
    assert_json_cases(spark, _make_lenient_converter("binary"), cases)


def test_casts_to_narrow_numeric_types_and_variant(spark):
    assert_json_cases(
        spark, _make_lenient_converter("float"), {"0.5": 0.5, "1e300": None}
    )
    assert_json_cases(
        spark, _make_lenient_converter("tinyint"), {"127.9": 127, "128": None}
    )
    cases = {
        '"{\\"a\\":1}"': '{"a":1}',
        '"plain"': '"plain"',
        "[1]": "[1]",
        "null": None,
    }
    assert_json_cases(
        spark, lambda node: F.to_json(convert.read_as(node, "variant")), cases
    )
    with pytest.raises(TypeError, match="cannot be converted"):
        convert.cast_text(F.lit("1"), "interval day")


def test_property_types_come_from_latest_catalog(spark):
    entries = [
        {"name": "size", "type": "bool"},
        {"name": "size", "type": "Number"},
        {"type": "bool"},
    ]
    entries.append({"name": "Size", "type": "geo"})
    catalog_pages_df = pages(
        spark,
        page("crm/properties", entries, parent_key="deals", sync_run=2),
        page("crm/properties", [{"name": "old"}], parent_key="deals"),
        page("crm/properties", {"error": 1}, parent_key="deals", sync_run=3),
    )
    records_df = make_landing_df(
        spark, "crm_records", [{"object_type": "deals", "props_json": '{"size":"1.5"}'}]
    )
    typed_df = conform.conform_properties(
        records_df,
        crm.parse_properties(),
        crm.property_catalog(catalog_pages_df),
        "object_type",
        ["record_id"],
        crm.PROPERTY_TYPES,
    )
    assert_rows(
        typed_df.select("property", "value_kind", "number_value"),
        [("size", "number", Decimal("1.5")), ("Size", "text", None)],
    )


def test_integer_cast_truncates_scientific_notation(spark):
    cases = {
        "9.99999999999999999999e-1": 0,
        "-1.99999999999999999999999E+0": -1,
        "9.223372036854775807999e18": 2**63 - 1,
        "9.223372036854775808e18": None,
        " 0.0012e5 ": 120,
        "12000e-3": 12,
        "5e-999999999999": 0,
        "0e999999999": 0,
        "1e999999999": None,
    }
    assert_text_cases(spark, lambda text: convert.cast_text(text, "bigint"), cases)


def test_schema_drift_detection_is_case_sensitive(spark):
    raw_df = spark.createDataFrame(
        [('{"x":[{"sku":1}]}',), ('{"x":[{"sku":1},{"SKU":"a\\":"}]}',)], "line string"
    )
    assert_rows(
        detect_schema_drift(raw_df, "line", "x array<struct<sku int>>"),
        [("x", "matching", 2), ("x.sku", "matching", 2), ("x.SKU", "undeclared", 1)],
    )
