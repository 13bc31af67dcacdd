"""Cast raw records to typed columns using a declared schema or a field catalog."""

from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.functions.basics import all_of, column, evaluate_once
from landfall.functions.convert import data_type, cast_text, violates_schema, read_as
from landfall.functions.json import Json, parse_json
from landfall.functions.text import non_empty
from landfall.operators.joins import join_small_lookup
from landfall.operators.partitions import repartition_small_input
from landfall.operators.rejects import RAW

ERRORS = "_errors"
BAD_TEXT = "bad_text"

OnError = Literal["fail", "null", "quarantine"]


class ConformResult(NamedTuple):
    """Typed rows, plus quarantined rows with the names of their invalid fields."""

    rows: DataFrame
    quarantined: DataFrame


def parse_json_objects(df: DataFrame, json_col: str) -> DataFrame:
    """Parse `json_col` into `raw_record`, keeping only rows that contain a valid JSON object."""
    return (
        repartition_small_input(df)
        .withColumn(RAW, evaluate_once(parse_json(json_col)))
        .where(Json(RAW).is_object)
    )


def validate_records(
    df: DataFrame, record: Json, schema: StructType | str
) -> DataFrame:
    """Add a typed column for each field in `schema` and list the invalid fields in `_errors`.

    An invalid value at any nesting depth sets the entire top-level field to null.
    """
    fields = list(data_type(schema))
    violations = [
        F.when(violates_schema(record[f.name], f.dataType, f.nullable), f.name)
        for f in fields
    ]
    typed_cols = {
        field.name: F.when(
            ~F.array_contains(ERRORS, field.name),
            read_as(record[field.name], field.dataType, True),
        )
        for field in fields
    }
    errors = evaluate_once(F.array_compact(F.array(*violations)))
    return df.withColumn(ERRORS, errors).withColumns(typed_cols)


def handle_errors(validated_df: DataFrame, on_error: OnError) -> ConformResult:
    """Apply an error-handling policy to validated records.

    `fail` aborts the job on the first invalid row, `null` keeps the row with its invalid fields set
    to null, and `quarantine` routes the row to the quarantined output.
    """
    is_valid = F.size(ERRORS) == 0
    match on_error:
        case "fail":
            error_message = F.concat(
                F.lit("Bad values in fields: "), F.array_join(ERRORS, ", ")
            )
            should_keep = F.isnull(F.assert_true(is_valid, error_message))
            should_quarantine = F.lit(False)
        case "null":
            should_keep = F.lit(True)
            should_quarantine = F.lit(False)
        case "quarantine":
            should_keep = is_valid
            should_quarantine = ~is_valid
        case _:
            raise ValueError(
                f"on_error must be fail, null or quarantine, not {on_error!r}"
            )
    return ConformResult(
        validated_df.where(should_keep).drop(ERRORS),
        validated_df.where(should_quarantine),
    )


def conform_records(
    df: DataFrame, record: Json, schema: StructType | str, on_error: OnError = "fail"
) -> ConformResult:
    """Cast the JSON object at `record` to a nested `schema`. See `handle_errors` for `on_error`."""
    return handle_errors(validate_records(df, record, schema), on_error)


def conform_properties(
    records: DataFrame,
    properties: Column,
    catalog: DataFrame,
    scope: str,
    record_keys: Sequence[str],
    types: Mapping[str, str],
) -> DataFrame:
    """Return one typed row per record and catalog entry `(scope, name, type)` in the same scope.

    `properties` is the record's map of string properties. The catalog is joined as a DataFrame, so it
    can be any size. `types` maps lowercase type names to Spark types; other names fall back to `text`.
    The resulting `value_kind` selects which `KIND_value` column is populated. Empty strings become
    null, and values that fail to cast are preserved in `bad_text`.
    """
    declared_type = F.lower("type")
    value_kind = F.when(declared_type.isin(list(types)), declared_type).otherwise(
        "text"
    )
    entries_df = catalog.select(
        scope, F.col("name").alias("property"), value_kind.alias("value_kind")
    )
    properties_df = repartition_small_input(records).select(
        scope, *record_keys, evaluate_once(properties).alias("_bag")
    )
    raw_value = F.col("_text")
    value_cols = {
        f"{name}_value": F.when(
            F.col("value_kind") == name, cast_text(raw_value, target_type)
        )
        for name, target_type in {"text": "string", **types}.items()
    }
    return (
        join_small_lookup(properties_df, entries_df, [scope], record_keys)
        .withColumn("_text", non_empty(F.try_element_at("_bag", "property")))
        .withColumns(value_cols)
        .withColumn(
            BAD_TEXT,
            F.when(all_of(F.isnull(column(name)) for name in value_cols), raw_value),
        )
        .drop("_bag", "_text")
    )
