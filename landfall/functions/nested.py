"""Schema-driven transformations of structs, arrays and maps."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from landfall.functions.basics import any_of, bind, or_default
from landfall.functions.text import non_empty, snake_case, snake_case_name


def length_or_zero(items: Column | str) -> Column:
    """Return the length of an array, or 0 if it is null."""
    return or_default(F.array_size(items), 0)


def total(numbers: Column) -> Column:
    """Sum an array of integers, ignoring nulls. Return null on bigint overflow."""
    accumulator_type = "decimal(38,0)"
    exact_sum = F.aggregate(
        F.array_compact(numbers),
        F.lit(0).cast(accumulator_type),
        lambda acc, x: (acc + x).cast(accumulator_type),
    )
    return exact_sum.try_cast("bigint")


def has_duplicates(items: Column) -> Column:
    """Check whether an array contains duplicate values."""
    return F.size(F.array_distinct(items)) < F.size(items)


def argsort(items: Column) -> Column:
    """Return the zero-based indexes that would stably sort an array in ascending order."""
    indexed = F.transform(
        items, lambda item, index: F.struct(item.alias("item"), index.alias("position"))
    )
    return F.sort_array(indexed)["position"]


def deduplicate_entries(entries: Column) -> Column:
    """Deduplicate an array of structs by `key`, keeping the last occurrence."""

    def keep_last_per_key(items: Column) -> Column:
        def get_last_indexes(sorted_indexes: Column) -> Column:
            def get_key(rank: Column) -> Column:
                return F.get(items, F.get(sorted_indexes, rank))["key"]

            return F.filter(
                sorted_indexes,
                lambda _, rank: ~get_key(rank).eqNullSafe(get_key(rank + 1)),
            )

        last_indexes = F.sort_array(bind(argsort(items["key"]), get_last_indexes))
        deduplicated = F.transform(last_indexes, lambda index: F.get(items, index))
        return F.when(has_duplicates(items["key"]), deduplicated).otherwise(items)

    return bind(entries, keep_last_per_key)


def is_comparable(kind: DataType) -> bool:
    """Check whether Spark supports equality on this type, which excludes maps and variants."""
    match kind:
        case StructType():
            return all(is_comparable(field.dataType) for field in kind)
        case ArrayType():
            return is_comparable(kind.elementType)
    return not isinstance(kind, MapType | VariantType)


def to_comparable(value: Column, kind: DataType) -> Column:
    """Convert `value` to a canonical form that Spark can compare and sort, independent of key order."""
    if is_comparable(kind):
        return value
    match kind:
        case StructType():
            fields = (
                to_comparable(value[f.name], f.dataType).alias(f.name) for f in kind
            )
            return F.when(value.isNotNull(), F.struct(*fields))
        case ArrayType():
            return F.transform(
                value, lambda item: to_comparable(item, kind.elementType)
            )
        case MapType():
            normalized_map = F.transform_values(
                value, lambda _, item: to_comparable(item, kind.valueType)
            )
            return F.sort_array(F.map_entries(normalized_map))
    return F.to_json(value)


def nullify_empty_values(
    value: Column, kind: DataType, include_strings: bool = True
) -> Column:
    """Replace empty maps, all-null structs and, if `include_strings` is set, empty strings with null.

    Nested values are processed recursively. Array lengths are preserved.
    """
    match kind:
        case StringType() if include_strings:
            return non_empty(value)
        case StructType():
            fields = [(value[field.name], field) for field in kind]
            cleaned = (
                nullify_empty_values(col, f.dataType, include_strings).alias(f.name)
                for col, f in fields
            )
            return F.when(
                any_of(F.isnotnull(col) for col, _ in fields), F.struct(*cleaned)
            )
        case ArrayType(elementType=element_type):
            return F.transform(
                value,
                lambda item: nullify_empty_values(item, element_type, include_strings),
            )
        case MapType(valueType=value_type):
            cleaned = F.transform_values(
                value,
                lambda _, item: nullify_empty_values(item, value_type, include_strings),
            )
            return F.when(F.size(value) > 0, cleaned)
    return value


def with_snake_case_keys(value: Column, kind: DataType) -> Column:
    """Recursively rename struct fields and string map keys to snake case, keeping the last on collision."""
    match kind:
        case StructType():
            fields = {snake_case_name(field.name): field for field in kind}
            renamed = (
                with_snake_case_keys(value[field.name], field.dataType).alias(name)
                for name, field in fields.items()
            )
            return F.when(value.isNotNull(), F.struct(*renamed))
        case ArrayType(elementType=element_type):
            return F.transform(
                value, lambda item: with_snake_case_keys(item, element_type)
            )
        case MapType(keyType=key_type, valueType=value_type):
            renamed = (
                _snake_case_map(value) if isinstance(key_type, StringType) else value
            )
            return F.transform_values(
                renamed, lambda _, item: with_snake_case_keys(item, value_type)
            )
    return value


def _snake_case_map(value: Column) -> Column:
    renamed = F.transform(
        F.map_entries(value),
        lambda entry: F.struct(snake_case(entry["key"]).alias("key"), entry["value"]),
    )
    return F.map_from_entries(deduplicate_entries(renamed))
