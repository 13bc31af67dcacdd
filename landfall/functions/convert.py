"""Convert JSON values to a Spark schema.

The default rules suit APIs that follow their documented schema: numbers may arrive as strings, and
timestamps are ISO 8601. The `lenient` rules also accept values typical of manual data entry: other
date formats, epoch timestamps, numeric booleans, byte arrays, and a single value in place of an array.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    MapType,
    StringType,
    StructType,
    TimestampType,
    VariantType,
)

from landfall.functions import scalars, times
from landfall.functions.basics import any_of, bind, is_true, or_default
from landfall.functions.json import Json

_BYTE = "(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_BYTE_LIST = rf"\[(?:{_BYTE}(?:,{_BYTE})*+)?\]"


def data_type(type_or_ddl: DataType | str) -> DataType:
    """Parse a Spark DDL string into a type or schema. Return a `DataType` unchanged."""
    return (
        DataType.fromDDL(type_or_ddl) if isinstance(type_or_ddl, str) else type_or_ddl
    )


def cast_text(text: Column, target_type: DataType | str) -> Column:
    """Cast `text` to the scalar `target_type`, returning null if it is invalid or out of range."""
    match target_type := data_type(target_type):
        case StringType():
            return text
        case LongType():
            return scalars.to_long(text)
        case IntegralType():
            return scalars.to_long(text).try_cast(target_type)
        case DoubleType():
            return scalars.to_double(text)
        case FloatType():
            float_value = scalars.to_double(text).cast(target_type)
            return F.when(F.abs(float_value) < float("inf"), float_value)
        case DecimalType():
            return scalars.to_decimal(text, target_type.precision, target_type.scale)
        case BooleanType():
            return scalars.to_boolean(text)
        case TimestampType():
            return times.iso_timestamp(text)
        case DateType():
            return times.iso_date(text)
        case BinaryType():
            return scalars.to_bytes(text, scalars.guess_encoding(text))
    raise TypeError(f"Text cannot be converted to {target_type.simpleString()}")


def coerce(node: Json, target_type: DataType) -> Column:
    """Coerce a JSON value to the scalar `target_type` using the lenient rules."""
    match target_type:
        case BooleanType():
            return coerce_boolean(node)
        case TimestampType():
            return coerce_timestamp(node)
        case DateType():
            return coerce_date(node)
        case BinaryType():
            return coerce_binary(node.text, detect_binary_encoding(node))
    return cast_text(node.text, target_type)


def coerce_boolean(node: Json, default: bool | None = None) -> Column:
    """Coerce a JSON boolean, string token or number to a boolean. Nonzero numbers are true.

    If `default` is set, tokens are trimmed of surrounding spaces, and missing or unparseable values
    fall back to the default.
    """
    token = node.text if default is None else F.trim(node.text)
    is_nonzero = F.when(node.is_number, node.text.try_cast("double") != 0)
    return or_default(F.coalesce(scalars.to_boolean(token), is_nonzero), default)


def coerce_timestamp(node: Json) -> Column:
    """Parse a timestamp from an epoch number or a string in any supported format."""
    parsed_timestamp = bind(times.normalize_to_iso(node.text), times.iso_timestamp)
    return F.when(node.is_number, bind(node.text, times.from_epoch_text)).otherwise(
        parsed_timestamp
    )


def coerce_date(node: Json) -> Column:
    """Parse a date from an epoch number (in UTC) or any supported string format (ignoring offsets)."""
    epoch_date = bind(bind(node.text, times.from_epoch_text), times.utc_date)
    return F.when(node.is_number, epoch_date).otherwise(
        bind(times.normalize_to_iso(node.text), times.iso_date)
    )


def detect_binary_encoding(node: Json) -> Column:
    """Detect a value's binary encoding: `base64`, `hex`, `utf8`, `list` (byte array) or null if none."""
    return (
        F.when(node.is_string, scalars.guess_encoding(node.text))
        .when(node.is_number, "utf8")
        .when(scalars.matches(node.text, _BYTE_LIST), "list")
    )


def coerce_binary(text: Column, encoding: Column) -> Column:
    """Decode `text` to bytes using the encoding returned by `detect_binary_encoding`."""
    hex_bytes = F.transform(
        F.from_json(text, "array<int>"), lambda byte: F.lpad(F.hex(byte), 2, "0")
    )
    return bind(
        encoding,
        lambda name: F.when(
            name == "list", F.unhex(F.array_join(hex_bytes, ""))
        ).otherwise(scalars.to_bytes(text, name)),
    )


def _as_array(node: Json) -> Column:
    """Return a JSON array's elements, wrapping any other non-null value in a single-element array."""
    return F.coalesce(node.items, F.when(node.has_value, F.array(node.value)))


def _as_typed_map(node: Json, key_type: DataType) -> Column:
    """Convert an object to a map of variants, or null if keys fail to cast or collide once cast."""
    if isinstance(key_type, StringType):
        return node.entries
    return bind(
        F.transform(F.map_keys(node.entries), lambda key: cast_text(key, key_type)),
        lambda keys: F.when(
            F.size(F.array_distinct(F.array_compact(keys))) == F.size(keys),
            F.map_from_arrays(keys, F.map_values(node.entries)),
        ),
    )


def read_as(node: Json, target_type: DataType | str, lenient: bool = False) -> Column:
    """Recursively convert a value to `target_type`, dropping extra keys and nulling invalid values."""
    match target_type := data_type(target_type):
        case StructType():
            return F.when(
                node.is_object, F.struct(*read_fields(node, target_type, lenient))
            )
        case ArrayType(elementType=element_type):
            items = _as_array(node) if lenient else node.items
            return F.transform(
                items, lambda item: read_as(type(node)(item), element_type, lenient)
            )
        case MapType(keyType=key_type, valueType=value_type):
            return F.transform_values(
                _as_typed_map(node, key_type),
                lambda _, item: read_as(type(node)(item), value_type, lenient),
            )
        case VariantType():
            embedded_json = F.when(node.is_string, F.try_parse_json(node.text))
            return F.coalesce(embedded_json, F.when(node.has_value, node.value))
    return coerce(node, target_type) if lenient else cast_text(node.text, target_type)


def read_fields(
    node: Json, schema: StructType | str, lenient: bool = False
) -> list[Column]:
    """Return one column per field in `schema`, read from the JSON key with the same name."""
    return [
        read_as(node[field.name], field.dataType, lenient).alias(field.name)
        for field in data_type(schema)
    ]


def violates_schema(node: Json, target_type: DataType, nullable: bool = True) -> Column:
    """Check whether the value or any nested value violates `target_type` under the lenient rules.

    A null or missing value is a violation only if not `nullable`. An empty object is an invalid struct.
    """
    match target_type:
        case StringType() | VariantType():
            is_invalid = F.lit(False)
        case StructType():
            violations = (
                violates_schema(node[field.name], field.dataType, field.nullable)
                for field in target_type
            )
            is_invalid = any_of([~node.is_object, node.text == "{}", *violations])
        case ArrayType(elementType=element_type, containsNull=allows_null):
            is_invalid = F.exists(
                _as_array(node),
                lambda item: violates_schema(Json(item), element_type, allows_null),
            )
        case MapType(
            keyType=key_type, valueType=value_type, valueContainsNull=allows_null
        ):
            values = F.map_values(_as_typed_map(node, key_type))
            all_valid = F.forall(
                values,
                lambda item: ~violates_schema(Json(item), value_type, allows_null),
            )
            is_invalid = ~is_true(all_valid)
        case _:
            is_invalid = F.isnull(coerce(node, target_type))
    return F.when(node.has_value, is_invalid).otherwise(not nullable)
