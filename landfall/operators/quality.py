"""Table-level data quality checks against the source's schema and expectations."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from landfall.functions.basics import any_of, evaluate_once
from landfall.functions.convert import data_type
from landfall.functions.json import STRING_CONTENT
from landfall.functions.json_paths import key_paths
from landfall.operators.conform import parse_json_objects
from landfall.operators.joins import union_sources, anti_join


def _declared_paths(kind: DataType, prefix: str = "") -> Iterator[tuple[str, DataType]]:
    if isinstance(kind, StructType):
        for field in kind:
            field_type = field.dataType
            field_type = (
                field_type.elementType
                if isinstance(field_type, ArrayType)
                else field_type
            )
            yield prefix + field.name, field_type
            yield from _declared_paths(field_type, f"{prefix}{field.name}.")


def _group_by_shape(df: DataFrame, json_col: str) -> DataFrame:
    """Group JSON objects that differ only in scalar values, keeping one sample and a `records` count."""
    string_pattern = f'"{STRING_CONTENT}"'
    shape = F.regexp_replace(
        json_col, rf"({string_pattern}\s*+:)|{string_pattern}|[\w.+-]++", "$1"
    )
    shapes_df = parse_json_objects(df.select(json_col), json_col).withColumn(
        "_shape", evaluate_once(shape)
    )
    return shapes_df.groupBy(F.xxhash64("_shape"), "_shape").agg(
        F.first(json_col).alias(json_col), F.count("*").alias("records")
    )


def detect_schema_drift(
    df: DataFrame, json_col: str, schema: StructType | str
) -> DataFrame:
    """Return every observed or declared JSON `path` with its `status` and `record_count`.

    The status is `matching`, `absent` (declared but never observed), `covered` (nested under a declared
    map or variant) or `undeclared` (observed, but silently dropped on load).
    """
    declared_types = dict(_declared_paths(data_type(schema)))
    dynamic_paths = [
        p
        for p, dtype in declared_types.items()
        if isinstance(dtype, MapType | VariantType)
    ]
    observed_df = _group_by_shape(df, json_col).select(
        F.explode(key_paths(F.col(json_col))).alias("path"), "records"
    )
    expected_df = df.sparkSession.range(1).select(
        F.explode(F.lit(list(declared_types))), F.lit(0)
    )
    path = F.col("path")
    status = (
        F.when(F.col("record_count") == 0, "absent")
        .when(path.isin(list(declared_types)), "matching")
        .when(
            any_of(path.startswith(f"{parent}.") for parent in dynamic_paths), "covered"
        )
        .otherwise("undeclared")
    )
    counts_df = (
        observed_df.union(expected_df)
        .groupBy(path)
        .agg(F.sum("records").alias("record_count"))
    )
    return counts_df.select(path, status.alias("status"), "record_count")


def run_checks(
    df: DataFrame, group_keys: Sequence[str], checks: Mapping[str, Column]
) -> DataFrame:
    """Count `rows_checked` and `violations` for each group and `check_name`.

    A row is a violation when the check's condition is true. All checks run in a single pass.
    """
    check_results = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.count("*").alias("rows_checked"),
            F.count_if(is_violated).alias("violations"),
        )
        for name, is_violated in checks.items()
    ]
    results_df = df.groupBy(*group_keys).agg(F.array(*check_results).alias("_outcomes"))
    return results_df.select(*group_keys, F.inline("_outcomes"))


def find_missing_rows(
    source_df: DataFrame, target_df: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Return the distinct source values missing from the target, with their count in `source_rows`.

    `column_mapping` maps each source column to its target column. The comparison is null-safe.
    """
    source_counts_df = source_df.groupBy(*column_mapping).agg(
        F.count("*").alias("source_rows")
    )
    target_keys_df = target_df.select(
        [F.col(target).alias(source) for source, target in column_mapping.items()]
    )
    return anti_join(source_counts_df, target_keys_df, list(column_mapping))


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `row_count` for each `table_name`."""
    counts = {
        name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_sources(counts, "table_name")
