"""DuckDB SQL equivalents of the queries in `conversions`."""

from landfall.queries.shared_sql import (
    EVENT_OBJECTS,
    boolean,
    elements,
    qualify_latest,
    parse_timestamp,
    json_long,
    number,
    pages,
    records,
    tag_value,
    text,
    parse_truncated_integer,
)

_NUMERIC_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def _event_property_sql(name: str) -> str:
    """Build a subquery that selects one event property's text as `v` and its JSON type as `kind`."""
    return f"(SELECT line_id, {text(name)} AS v, json_type(r, '$.{name}') AS kind FROM {EVENT_OBJECTS})"


def _as_list(path: str) -> str:
    return f"""CASE WHEN json_type(r, '$.{path}') = 'ARRAY' THEN json_extract(r, '$.{path}[*]')
                    WHEN {text(path)} IS NOT NULL THEN [r -> '$.{path}'] END"""


def _is_invalid_integer(value: str) -> str:
    return f"({value} IS NOT NULL AND {parse_truncated_integer(value)} IS NULL)"


CONFORM_RECORDS = f"""
WITH parts AS (
    SELECT line_id, r, {json_long("time")} AS epoch_seconds, {_as_list("cart.lines")} AS lines,
           json_extract_string(r, '$.limits.*') AS limits
    FROM {EVENT_OBJECTS}),
checked AS (
    SELECT *,
           {text("cart")} IS NOT NULL AND ({text("cart.id")} IS NULL OR coalesce(len(list_filter(
               lines, lambda e: (e ->> '$') IS NOT NULL
                                AND (len(json_keys(e)) = 0 OR {_is_invalid_integer(text("qty", "e"))})
           )), 0) > 0) AS bad_cart,
           {text("limits")} IS NOT NULL AND (json_type(r, '$.limits') != 'OBJECT'
               OR len(list_filter(limits, lambda e: {_is_invalid_integer("e")})) > 0) AS bad_limits
    FROM parts)
SELECT line_id,
       concat_ws(',', CASE WHEN epoch_seconds IS NULL THEN 'time' END,
                 CASE WHEN bad_cart THEN 'cart' END, CASE WHEN bad_limits THEN 'limits' END)
       AS bad_fields,
       epoch_seconds, len({_as_list("tags")})::INT AS tag_count,
       CASE WHEN NOT bad_cart THEN {text("cart.id")} END AS cart_id,
       CASE WHEN cart_id IS NOT NULL THEN
           coalesce(list_sum(list_transform(lines, lambda e: {json_long("qty", "e")})), 0)::BIGINT
       END AS cart_qty,
       CASE WHEN NOT bad_limits AND {text("limits")} IS NOT NULL THEN
           coalesce(list_sum(list_transform(limits, lambda e: {parse_truncated_integer("e")})), 0)::BIGINT
       END AS limits_total
FROM checked"""

CONFORM_NUMBERS = f"""
SELECT line_id, {parse_truncated_integer("v")} AS as_long, {number("v")} AS as_double,
       {number("v", "DECIMAL(18, 2)")} AS as_decimal,
       as_long IS NULL OR as_double IS NULL OR as_decimal IS NULL AS is_bad
FROM {_event_property_sql("price")} WHERE v IS NOT NULL"""

CONFORM_BOOLEANS = f"""
SELECT line_id,
       CASE WHEN kind IN {_NUMERIC_TYPES} THEN v::DOUBLE != 0 ELSE {boolean("v")} END AS strict_value,
       v IS NOT NULL AND strict_value IS NULL AS is_bad,
       coalesce(strict_value, {boolean("trim(v, ' ')")}, false) AS with_default
FROM {_event_property_sql("trial")}"""

CONFORM_DATETIMES = rf"""
WITH parsed AS (
    SELECT line_id, v, {parse_timestamp("v")} AS iso,
           CASE WHEN kind IN {_NUMERIC_TYPES} THEN make_timestamp(
                    (TRY_CAST(v AS DECIMAL(24, 6)) * IF(v::DOUBLE < 1e11, 1000000, 1000))::BIGINT)
                WHEN regexp_full_match(v, '\d\d/\d\d/\d{{4}}') THEN try_strptime(v, '%m/%d/%Y')
                WHEN regexp_full_match(v, '\d\d-\d\d-\d{{4}}') THEN try_strptime(v, '%d-%m-%Y')
                WHEN regexp_full_match(v, '\d{{8}}') THEN try_strptime(v, '%Y%m%d')
                WHEN regexp_full_match(v, '\d{{4}}/\d\d/\d\d( \d\d:\d\d:\d\d)?')
                THEN try_strptime(v, ['%Y/%m/%d', '%Y/%m/%d %H:%M:%S']) END AS other
    FROM {_event_property_sql("renewal")} WHERE v IS NOT NULL)
SELECT line_id, coalesce(iso, other::TIMESTAMPTZ) AS as_timestamp,
       CASE WHEN iso IS NULL THEN other::DATE ELSE v[:10]::DATE END AS as_date,
       as_timestamp IS NULL AS is_bad
FROM parsed"""

CONFORM_BINARY = rf"""
WITH named AS (
    SELECT *, CASE
        WHEN kind = 'VARCHAR' AND len(v) % 4 = 0 AND regexp_full_match(v, '[A-Za-z0-9+/]*={{0,2}}')
        THEN 'base64'
        WHEN kind = 'VARCHAR' AND len(v) % 2 = 0 AND regexp_full_match(v, '[0-9A-Fa-f]*') THEN 'hex'
        WHEN kind = 'VARCHAR' OR kind IN {_NUMERIC_TYPES} THEN 'utf8'
        WHEN regexp_full_match(v, '\[[0-9,]*\]')
             AND coalesce(list_max(TRY_CAST(v AS DOUBLE[])), 0) < 256 THEN 'list'
        ELSE 'bad' END AS encoding
    FROM {_event_property_sql("receipt")} WHERE v IS NOT NULL)
SELECT line_id, encoding,
       lower(CASE encoding WHEN 'base64' THEN hex(from_base64(v)) WHEN 'hex' THEN v
                           WHEN 'utf8' THEN hex(encode(v))
                           WHEN 'list' THEN coalesce(list_aggregate(list_transform(
                               v::INT[], lambda b: printf('%02x', b)), 'string_agg', ''), '') END)
       AS bytes_hex,
       (len(bytes_hex) // 2)::INT AS byte_count
FROM named"""

_CATALOGS = f"""(
    FROM {pages("crm/properties")} WHERE json_type(doc) = 'ARRAY'
    {qualify_latest("parent_key", "sync_run", "page_id")})"""
CONFORM_FROM_CATALOG = f"""
WITH entries AS (
    SELECT parent_key AS object_type, {text("name")} AS property,
           IF(lower({text("type")}) IN ('number', 'bool'), lower({text("type")}), 'text') AS value_kind
    FROM {elements(_CATALOGS, "json_extract(doc, '$[*]')")} WHERE property != ''
    {qualify_latest("parent_key, property", "position")}),
inputs AS (
    SELECT *, nullif(TRY_CAST(props_json AS JSON) ->> ('/' || property), '') AS v
    FROM crm_records JOIN entries USING (object_type))
SELECT delivery_id, property, value_kind, CASE value_kind WHEN 'text' THEN v END AS text_value,
       CASE value_kind WHEN 'number' THEN {number("v", "DECIMAL(18, 3)")} END AS number_value,
       CASE value_kind WHEN 'bool' THEN {boolean("v")} END AS bool_value,
       v IS NOT NULL AND text_value IS NULL AND number_value IS NULL AND bool_value IS NULL AS is_bad
FROM inputs"""

VARIANT_QUERY = f"""
SELECT page_id, position, {tag_value("00080018")} AS sop_instance_uid,
       {parse_truncated_integer(tag_value("00280010"))} AS image_rows, {number(tag_value("00180050"))} AS slice_thickness,
       {number(tag_value("00280030", "[1]"))} AS column_spacing,
       {tag_value("00081140", '[0]."00081155".Value[0]')} AS referenced_uid
FROM {records("imaging/metadata")} WHERE {tag_value("00080060")} = 'CT'"""
