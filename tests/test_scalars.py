from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from landfall.functions import scalars, text, times
from landfall.functions.times import utc
from tests.builders import assert_text_cases

NON_NUMERIC_CASES = dict.fromkeys(
    [None, "", " ", "NaN", "Infinity", "1,5", "0x10", "1d", "1\n", "٣", "--1"]
)


def test_to_double_parses_only_finite_numbers(spark):
    cases = {"1": 1.0, " -2.50 ": -2.5, "+1.5e2": 150.0, "1e-400": 0.0, "1e400": None}
    assert_text_cases(spark, scalars.to_double, cases | NON_NUMERIC_CASES)


def test_integers_truncate_toward_zero_without_precision_loss(spark):
    cases = {
        "-3.7": -3,
        "-0.5": 0,
        "0.999999999999999999999999999": 0,
        "9007199254740993": 9007199254740993,
        "9.007199254740993e15": 9007199254740993,
        "-9223372036854775808.9": -(2**63),
        "9223372036854775808": None,
        "1e-999999999": 0,
    }
    assert_text_cases(spark, scalars.to_long, cases | NON_NUMERIC_CASES)
    assert_text_cases(
        spark,
        scalars.to_whole_number,
        {"12": 12, "12.5": None, "1e2": None} | NON_NUMERIC_CASES,
    )


def test_decimals_round_half_away_from_zero(spark):
    cases = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "0e400": 0,
        "999.995": None,
    }
    assert_text_cases(
        spark, lambda value: scalars.to_decimal(value, 5, 2), cases | NON_NUMERIC_CASES
    )


def test_boolean_tokens(spark):
    cases = (
        dict.fromkeys(["true", "T", "Yes", "y", "1"], True)
        | dict.fromkeys(["FALSE", "f", "no", "N", "0"], False)
        | dict.fromkeys([None, "", " y ", "maybe", "10", "yes\n"])
    )
    assert_text_cases(spark, scalars.to_boolean, cases)


def test_explicit_encoding_overrides_detection_for_ambiguous_text(spark):
    assert_text_cases(
        spark,
        scalars.guess_encoding,
        {"cafe": "base64", "cafe00": "hex", "a===": "utf8"},
    )
    assert_text_cases(
        spark,
        lambda value: scalars.to_bytes(value, "hex"),
        {"cafe": b"\xca\xfe", "caf": None},
    )


def test_iso_timestamps_without_offset_default_to_utc(spark):
    cases = {
        "2024-03-10": utc("2024-03-10"),
        "2024-03-10 02:30:00": utc("2024-03-10T02:30"),
        "2024-03-10T02:30:00.1234569Z": utc("2024-03-10T02:30:00.123456"),
        "2024-03-10T02:30:00+05:30": utc("2024-03-09T21:00"),
    }
    invalid = dict.fromkeys(
        ["2024-02-30", "2024-03-10 25:00:00", "2024", "now", "0000-01-01", None]
    )
    assert_text_cases(spark, times.iso_timestamp, cases | invalid)


def test_utc_offset_disambiguates_dst_fall_back_hour(spark):
    cases = {
        "+02:00": utc("2024-10-27T00:00"),
        "+01:00": utc("2024-10-27T01:00"),
        "CET": None,
    }
    assert_text_cases(
        spark,
        lambda offset: times.wall_clock(F.lit("2024-10-27 02:00:00"), offset),
        cases,
    )


def test_compact_dates(spark):
    cases = {
        "20240229": date(2024, 2, 29),
        "20230229": None,
        "2024-02-29": None,
        "202402": None,
    }
    assert_text_cases(spark, times.compact_date, cases)


def test_pre_epoch_timestamps_are_floored(spark):
    def floor_to_hour(value):
        return times.floor_time(times.iso_timestamp(value), timedelta(hours=1))

    assert_text_cases(
        spark, floor_to_hour, {"1969-12-31 23:59:59.999999": utc("1969-12-31T23:00")}
    )


def test_snake_case_is_consistent_for_values_and_names(spark):
    cases = {
        "BrandBaseURL": "brand_base_url",
        "QID1": "qid1",
        "EOSRedirectURL": "eos_redirect_url",
        "page2Title": "page2_title",
        "Last_Name": "last__name",
        "": "",
    }
    assert_text_cases(spark, text.snake_case, cases)
    assert {name: text.snake_case_name(name) for name in cases} == cases


def test_non_wildcard_characters_match_literally(spark):
    cases = {
        "a b.PV%": True,
        "\n.p🙂%": True,
        "axpv%": False,
        "a.pvv%": False,
        None: None,
    }
    assert_text_cases(spark, lambda value: text.matches_wildcard(value, "*.p?%"), cases)


def test_strip_trims_unicode_whitespace(spark):
    assert_text_cases(spark, text.strip, {"\t a  b \n": "a  b", "  ": "", None: None})
