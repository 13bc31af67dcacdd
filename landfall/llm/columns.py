"""Text and array column expressions shared by several operators."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.basics import bind, ceil_div, integer_range, or_default

# Words are delimited by ASCII whitespace: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"\x20\x09-\x0D"
WORD = f"[^{SPACES}]+"

_SCAN_BLOCK = 128


def find_all(text: Column, pattern: str) -> Column:
    """Return all non-overlapping regex matches from left to right, or an empty array for null text."""
    return F.regexp_extract_all(or_default(text, ""), F.lit(pattern), 0)


def word_count(text: Column) -> Column:
    """Return the number of words, or 0 for null text."""
    return F.size(find_all(text, WORD)).cast("long")


def document_key(doc_id: Column, text: Column) -> Column:
    """Build a compact key that distinguishes documents even when ids are null or duplicated.

    Keys sort by id, with nulls last.
    """
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
    )


def constant_array(values: Iterable[float]) -> Column:
    """Build an array of doubles from a single JSON literal that is constant-folded during query planning."""
    return F.variant_get(
        F.parse_json(F.lit(json.dumps(list(values)))), "$", "array<double>"
    )


def sum_of_weights(indexes: Column, weights: Iterable[float]) -> Column:
    """Return the sum of `weights` at the given `indexes`."""
    weight_array = constant_array(weights)
    return F.aggregate(
        indexes, F.lit(0.0), lambda acc, index: acc + F.get(weight_array, index)
    )


def _prefix_sums_from(start: Column, values: Column) -> Column:
    def append_running_sum(acc: Column, value: Column) -> Column:
        return F.concat(acc, F.array(F.element_at(acc, -1) + value))

    return F.slice(
        F.aggregate(values, F.array(start), append_running_sum), 1, F.size(values)
    )


def exclusive_prefix_sums(values: Column) -> Column:
    """Return the sum of all preceding elements for each element of an integer array.

    Each step of a fold copies the accumulator array. To limit copying, the fold runs within small
    blocks and once over the block sums.
    """

    def split_into_blocks(array: Column) -> Column:
        num_blocks = ceil_div(F.size(array), _SCAN_BLOCK).cast("int")
        return F.transform(
            integer_range(F.lit(0), num_blocks),
            lambda i: F.slice(array, i * _SCAN_BLOCK + 1, _SCAN_BLOCK),
        )

    def scan_blocks(blocks: Column) -> Column:
        block_sums = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), lambda acc, x: acc + x)
        )
        return F.flatten(
            F.zip_with(
                _prefix_sums_from(F.lit(0), block_sums), blocks, _prefix_sums_from
            )
        )

    return bind(bind(values, split_into_blocks), scan_blocks)
