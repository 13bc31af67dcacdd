"""Flattening, unnesting and renaming of records. Nothing here shuffles."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.functions.basics import any_of, bind, column, evaluate_once, or_default
from landfall.functions.convert import data_type, read_as, read_fields
from landfall.functions.json import Json
from landfall.functions.nested import with_snake_case_keys, nullify_empty_values
from landfall.functions.text import snake_case_name
from landfall.operators.rejects import is_rejected


class NestingLevel(NamedTuple):
    """One level of nesting: the list to explode, and the names for its element and position."""

    items: str
    element: str
    position: str


def flatten_fields(record: Json, fields: Mapping[str, Sequence[str]]) -> list[Column]:
    """Nested values as columns.

    Each name maps to a type and one or more dotted paths, of which the first with a value counts.
    """
    return [
        F.coalesce(*(read_as(record.at(path), kind) for path in paths)).alias(name)
        for name, (kind, *paths) in fields.items()
    ]


def split_properties(
    properties: Json, standard: StructType | str
) -> tuple[list[Column], Column]:
    """The standard properties as typed columns, and a map of all the others as text."""
    schema = data_type(standard)
    custom = F.map_filter(
        properties.text_entries, lambda key, _: ~key.isin(schema.fieldNames())
    )
    return read_fields(properties, schema), custom


def association_ids(association: Json) -> Column:
    """The ids in `{"results": [...]}` or in a bare list of objects or ids; empty if there is none.

    An object without an id gives empty text, so that the list keeps its length.
    """

    def identifier(item: Column) -> Column:
        entry = Json(item)
        return F.when(entry.is_object, or_default(entry["id"].text, "")).otherwise(
            entry.text
        )

    listed = F.coalesce(association["results"].items, association.items)
    return F.coalesce(F.transform(listed, identifier), F.array())


def header_positions(headers: Column, names: Column | list[str]) -> Column:
    """The array of the positions of `names` among the headers; a repeated header's last counts.

    An absent name gets -1, at which `by_place` finds null. Compute this once per file or page.
    """

    def places(backward: Column) -> Column:
        from_end = F.transform(
            F.lit(names), lambda name: F.array_position(backward, name)
        )
        return F.transform(
            from_end, lambda n: F.when(n > 0, F.size(backward) - n).otherwise(-1)
        )

    return bind(F.reverse(headers), places).cast("array<int>")


def values_by_position(
    values: str, places: str, names: Sequence[str]
) -> dict[str, Column]:
    """For each of the `names` given to `header_places`, its entry in a positional list of values."""
    return {name: F.get(values, F.get(places, n)) for n, name in enumerate(names)}


def explode_children(frame: DataFrame, *levels: NestingLevel) -> DataFrame:
    """One row per element of the deepest level, with every ancestor and its position from 0."""
    for level in levels:
        frame = frame.select(
            "*", F.posexplode(level.items).alias(level.position, level.element)
        )
    return frame


def explode_typed_children(
    frame: DataFrame,
    parent: Json,
    children: str,
    kind: tuple[str, str],
    schema: StructType | str,
    inherited: Sequence[str],
) -> DataFrame:
    """One row per child whose key `kind[0]` is `kind[1]`, with its fields and `child_position`.

    A child takes the `inherited` fields from its parent unless it has them itself, even as null.
    Rejected rows stay as they are.
    """
    defaults = F.struct(*(parent[name].value.alias(name) for name in inherited))
    rows = frame.withColumn("_defaults", evaluate_once(defaults)).select(
        "*",
        F.posexplode_outer(parent[children].items).alias("child_position", "_child"),
    )
    child = Json("_child")

    def source(name: str) -> Json:
        if name in inherited:
            return Json(F.coalesce(child[name].value, F.col("_defaults")[name]))
        return child[name]

    fields = {
        field.name: read_as(source(field.name), field.dataType)
        for field in data_type(schema)
    }
    wanted = rows.where((child[kind[0]].text == kind[1]) | is_rejected(frame))
    return wanted.withColumns(fields).drop("_defaults", "_child")


def explode_map(frame: DataFrame, entries: Column, key: str, value: str) -> DataFrame:
    """One row per entry of a map whose value is not null."""
    return frame.select("*", F.explode(entries).alias(key, value)).dropna(
        subset=[value]
    )


def label_matches(
    frame: DataFrame, conditions: Mapping[str, Column], label: str
) -> DataFrame:
    """One row per row and condition that it meets, named in `label`, from a single scan."""
    met = F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    candidates = frame.where(any_of(conditions.values()))
    return candidates.select(F.explode(met).alias(label), "*").where(F.isnotnull(label))


def nullify_empty(
    frame: DataFrame, names: Sequence[str], text: bool = True
) -> DataFrame:
    """Turn empty objects, and with `text` empty strings, into null at every depth of the columns."""
    return frame.withColumns(
        {
            name: nullify_empty_values(column(name), frame.schema[name].dataType, text)
            for name in names
        }
    )


def stringify_nested(frame: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace nested columns by their JSON text, null fields included. Null stays null."""
    options = {"ignoreNullFields": "false", "timeZone": "UTC"}
    return frame.withColumns({name: F.to_json(column(name), options) for name in names})


def snake_case_columns(frame: DataFrame) -> DataFrame:
    """Rename columns, struct fields and map keys to snake case; the later of two alike wins."""
    fields = {snake_case_name(field.name): field for field in frame.schema}
    return frame.select(
        [
            with_snake_case_keys(column(f.name), f.dataType).alias(name)
            for name, f in fields.items()
        ]
    )


def add_lineage_columns(frame: DataFrame, **stamps: object) -> DataFrame:
    """Add columns that say where and when the rows were loaded; values are literals or columns."""
    return frame.withColumns({name: F.lit(value) for name, value in stamps.items()})
