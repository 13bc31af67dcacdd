"""String cleaning, pattern matching and case conversion."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.basics import or_default
from landfall.functions.scalars import matches

# A word starts at an uppercase letter after a lowercase letter or digit, or before a lowercase letter.
_WORD_START = r"(?<=[a-z0-9])(?=[A-Z])|(?!\A)(?=[A-Z][a-z])"


def snake_case(text: Column) -> Column:
    """Convert a string column to snake case, e.g. `BrandBaseURL` to `brand_base_url`."""
    return F.lower(F.regexp_replace(text, _WORD_START, "_"))


def snake_case_name(name: str) -> str:
    """Convert a column or field name using the same rules as `snake_case`."""
    return re.sub(_WORD_START, "_", name).lower()


def non_empty(text: Column) -> Column:
    """Return `text`, or null if it is empty."""
    return F.when(text != "", text)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace from `text`."""
    return F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def is_blank(text: Column | str) -> Column:
    """Check whether `text` is null, empty or only whitespace."""
    return or_default(matches(text, r"(?U)\s*+"), True)


def matches_wildcard(text: Column | str, pattern: str) -> Column:
    """Check for a full, case-insensitive match, where `*` matches any sequence and `?` one character."""
    wildcard_to_regex = {"*": ".*", "?": "."}
    return matches(
        text,
        "(?isu)" + "".join(wildcard_to_regex.get(c) or re.escape(c) for c in pattern),
    )
