"""Parse numbers, booleans and bytes from strings. Invalid input returns null and never raises."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from landfall.functions.basics import bind

# Boolean tokens used by source systems, matched case-insensitively.
TRUE_TOKENS = ("true", "t", "yes", "y", "1")
FALSE_TOKENS = ("false", "f", "no", "n", "0")

_INTEGER = r"[+-]?[0-9]+"
_FIXED_POINT = _INTEGER + r"(?:\.[0-9]+)?"
_DECIMAL_NUMBER = _FIXED_POINT + r"(?:[eE][+-]?[0-9]+)?"
_BASE64 = r"(?:[A-Za-z0-9+/]{4})*+(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?"
_HEX = r"(?:[0-9A-Fa-f]{2})*+"

# Magnitudes below this threshold round to zero at every decimal scale.
_UNDERFLOW_THRESHOLD = 1e-40


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether `text` fully matches the regular expression."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def if_matches(text: Column, pattern: str) -> Column:
    """Return `text` if it fully matches the regular expression, otherwise null."""
    return F.when(matches(text, pattern), text)


def to_double(text: Column) -> Column:
    """Parse a decimal string to the nearest finite double. `NaN`, `Infinity` and `1,5` return null."""
    value = text.try_cast("double")
    return F.when(
        matches(text, f" *{_DECIMAL_NUMBER} *") & (F.abs(value) < float("inf")), value
    )


def to_decimal(text: Column, precision: int, scale: int) -> Column:
    """Parse a string to an exact decimal, rounding half away from zero. Return null on overflow."""
    number = if_matches(text, f" *{_DECIMAL_NUMBER} *")
    # Treat underflow as zero, since rescaling a value such as 1e-999999999 exactly would take minutes.
    is_underflow = F.abs(number.try_cast("double")) < _UNDERFLOW_THRESHOLD
    return F.coalesce(F.when(is_underflow, "0"), number).try_cast(
        DecimalType(precision, scale)
    )


def _scientific_integer_part(number: Column) -> Column:
    """Return the integer part of a number in scientific notation, as a string."""
    pattern = r"([+-]?)([0-9]+)\.?([0-9]*)[eE](\S+)"
    sign, whole, fraction, exponent = (
        F.regexp_extract(number, pattern, group) for group in (1, 2, 3, 4)
    )
    digits = F.rpad(
        F.concat(whole, fraction), F.length(whole) + exponent.try_cast("int"), "0"
    )
    magnitude = F.abs(number.try_cast("double"))
    return F.when(magnitude < 0.5, "0").when(
        magnitude < 1e19, F.concat(sign, F.lit("0"), digits)
    )


def to_long(text: Column) -> Column:
    """Parse a decimal string to a bigint, truncating toward zero with no intermediate rounding."""
    fixed_point = F.substring_index(if_matches(text, f" *{_FIXED_POINT} *"), ".", 1)
    scientific = bind(
        if_matches(text, f" *{_DECIMAL_NUMBER} *"), _scientific_integer_part
    )
    return F.coalesce(fixed_point, scientific).try_cast("bigint")


def to_whole_number(text: Column) -> Column:
    """Parse an integer literal to a bigint. Unlike `to_long`, return null for `12.5`."""
    return if_matches(text, f" *{_INTEGER} *").try_cast("bigint")


def to_boolean(text: Column) -> Column:
    """Parse a boolean using `TRUE_TOKENS` and `FALSE_TOKENS`. Return null for any other string."""
    return F.coalesce(
        F.when(matches(text, "(?i)" + "|".join(TRUE_TOKENS)), True),
        F.when(matches(text, "(?i)" + "|".join(FALSE_TOKENS)), False),
    )


def guess_encoding(text: Column) -> Column:
    """Return the first valid encoding for `text`, trying `base64`, `hex` and `utf8` in order."""
    return (
        F.when(matches(text, _BASE64), "base64")
        .when(matches(text, _HEX), "hex")
        .when(text.isNotNull(), "utf8")
    )


def to_bytes(text: Column, encoding: Column | str) -> Column:
    """Convert `text` to bytes using the given encoding: `base64`, `hex` or `utf8`."""
    encoding = F.lit(encoding)
    return (
        F.when(encoding == "base64", F.unbase64(if_matches(text, _BASE64)))
        .when(encoding == "hex", F.unhex(if_matches(text, _HEX)))
        .when(encoding == "utf8", text.cast("binary"))
    )
