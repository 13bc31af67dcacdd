"""Traverse JSON of arbitrary structure and depth without exploding rows.

These functions operate on JSON strings rather than variants, because a variant sorts keys and
reformats numbers. The input must be valid JSON.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.json import STRING_CONTENT
from landfall.functions.nested import deduplicate_entries

_NODES = "array<struct<path:string,value:string>>"


def _mark_scalars(text: Column) -> Column:
    """Rewrite every key, string and number as a marker-prefixed string.

    Once an object is parsed as a string map, only the marker distinguishes the string "{}" from an
    empty object.
    """
    return F.regexp_replace(
        text, f'"({STRING_CONTENT})"|(-?[0-9][0-9.eE+-]*+)', '"=$1$2"'
    )


def _strip_marker(text: Column) -> Column:
    return F.when(text.startswith("="), F.substr(text, F.lit(2))).otherwise(text)


def _node(path: Column, value: Column) -> Column:
    return F.named_struct(F.lit("path"), path, F.lit("value"), value)


def _child(parent: Column, segment: Column, value: Column) -> Column:
    return _node(F.concat_ws(".", parent["path"], segment), value)


def _max_depth(text: Column) -> Column:
    """Return the maximum nesting depth of objects and arrays."""

    def update_depth(acc: Column, bracket: Column) -> Column:
        depth = acc["now"] + F.when(bracket.isin("{", "["), 1).otherwise(-1)
        return F.struct(
            depth.alias("now"), F.greatest(depth, acc["most"]).alias("most")
        )

    brackets = F.regexp_replace(text, rf'(?:"{STRING_CONTENT}"|[^"\[\]{{}}]++)++', "")
    initial = F.struct(F.lit(0).alias("now"), F.lit(0).alias("most"))
    return F.aggregate(F.split(brackets, ""), initial, update_depth)["most"]


def _descendants(
    text: Column,
    expand_object: Callable[[Column, Column], Column],
    expand_array: Callable[[Column, Column], Column],
) -> Column:
    """Return all descendants of the root in breadth-first order.

    `expand_object` and `expand_array` take a node and its entries or elements and return its children.
    """
    empty_nodes = F.array().cast(_NODES)

    def get_children(node: Column) -> Column:
        value = node["value"]
        entries = F.map_entries(F.from_json(value, "map<string,string>"))
        return F.coalesce(
            F.when(value.startswith("{"), expand_object(node, entries)),
            F.when(
                value.startswith("["),
                expand_array(node, F.from_json(value, "array<string>")),
            ),
            empty_nodes,
        )

    def append_next_level(levels: Column, _: Column) -> Column:
        current_level = F.element_at(levels, -1)
        next_level = F.array(F.flatten(F.transform(current_level, get_children)))
        return F.when(F.size(current_level) == 0, levels).otherwise(
            F.concat(levels, next_level)
        )

    root = _node(F.lit(None), _mark_scalars(F.ltrim(text, F.lit(" \t\r\n"))))
    iterations = F.array_repeat(F.lit(0), _max_depth(text))
    levels = F.aggregate(
        iterations, F.array(F.array(root)).cast(f"array<{_NODES}>"), append_next_level
    )
    return F.filter(F.flatten(levels), lambda node: node["path"].isNotNull())


def key_paths(text: Column) -> Column:
    """Return the distinct dotted paths of all keys. Objects in an array inherit the array's path."""

    def expand_object(node: Column, entries: Column) -> Column:
        return F.transform(
            entries, lambda e: _child(node, _strip_marker(e["key"]), e["value"])
        )

    def expand_array(node: Column, elements: Column) -> Column:
        objects = F.filter(elements, lambda element: element.startswith("{"))
        return F.transform(objects, lambda element: _node(node["path"], element))

    return F.array_distinct(_descendants(text, expand_object, expand_array)["path"])


def extract_leaves(
    text: Column, rename_key: Callable[[Column, Column], Column]
) -> Column:
    """Return the non-null scalars as `(path, value)`, with keys and array indexes joined by dots.

    `rename_key(parent_path, key)` returns each key's new name, or null to prune its subtree. The
    root's path is null. If renamed keys collide within an object, the last one in the input is kept.
    """

    def expand_object(node: Column, entries: Column) -> Column:
        def rename_entry(entry: Column) -> Column:
            return F.struct(
                rename_key(node["path"], _strip_marker(entry["key"])).alias("key"),
                entry["value"],
            )

        included_entries = F.filter(
            F.transform(entries, rename_entry), lambda entry: entry["key"].isNotNull()
        )
        return F.transform(
            deduplicate_entries(included_entries),
            lambda e: _child(node, e["key"], e["value"]),
        )

    def expand_array(node: Column, elements: Column) -> Column:
        return F.transform(
            elements, lambda value, index: _child(node, index.cast("string"), value)
        )

    nodes = _descendants(text, expand_object, expand_array)
    scalars = F.filter(
        nodes, lambda node: ~F.left(node["value"], F.lit(1)).isin("{", "[")
    )
    return F.transform(
        scalars, lambda node: _node(node["path"], _strip_marker(node["value"]))
    )
