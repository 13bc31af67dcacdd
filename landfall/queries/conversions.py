"""Type conversion queries for fields with mixed types, formats and encodings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions import convert, scalars
from landfall.functions.basics import evaluate_once, or_default
from landfall.functions.json import Json, get_raw_text
from landfall.functions.nested import total
from landfall.operators import conform
from landfall.operators.joins import union_by_name
from landfall.operators.rejects import RAW
from landfall.packs import crm
from landfall.plans.loads import Load, SyncJob
from landfall.sources.landing import read_landing
from landfall.sources.pages import RECORD, filter_by_endpoint, extract_page_records

PROPERTIES = RECORD["properties"]
PURCHASE_SCHEMA = """
    time bigint NOT NULL,
    tags array<string>,
    cart struct<id string NOT NULL, lines array<struct<sku string, qty bigint>>>,
    limits map<string, bigint>"""


def _read_events(spark: SparkSession, landing: str) -> DataFrame:
    return conform.parse_json_objects(
        read_landing(spark, landing, "event_lines"), "line_text"
    )


def conform_records(spark: SparkSession, landing: str) -> DataFrame:
    """Cast events to a nested schema, quarantine invalid ones and return a summary row for every event."""

    def validate_and_route(load: Load) -> None:
        events = conform.parse_json_objects(load.rows, "line_text")
        validated_events = load.keep(
            conform.validate_records(events, PROPERTIES, PURCHASE_SCHEMA).drop(RAW)
        )
        valid_events, quarantined_events = conform.handle_errors(
            validated_events, "quarantine"
        )
        load.append("product.typed_events", valid_events.drop("line_text"))
        load.append("product.quarantined_events", quarantined_events)

    warehouse = SyncJob(
        "product.typed_events", validate_and_route, "event_lines"
    ).run_fresh(spark, landing)
    cart_qty = F.when(
        F.isnotnull("cart"), total(F.coalesce("cart.lines.qty", F.array()))
    )
    return union_by_name(
        map(warehouse.read, ["product.typed_events", "product.quarantined_events"])
    ).select(
        "line_id",
        F.concat_ws(",", conform.ERRORS).alias("bad_fields"),
        F.col("time").alias("epoch_seconds"),
        F.array_size("tags").alias("tag_count"),
        F.col("cart.id").alias("cart_id"),
        cart_qty.alias("cart_qty"),
        total(F.map_values("limits")).alias("limits_total"),
    )


def conform_numbers(spark: SparkSession, landing: str) -> DataFrame:
    """Parse each event's price as a long, a double and a decimal."""
    price = F.col("price")
    return (
        _read_events(spark, landing)
        .withColumn(
            "price", evaluate_once(get_raw_text(PROPERTIES["price"], "line_text"))
        )
        .where(price.isNotNull())
        .select(
            "line_id",
            scalars.to_long(price).alias("as_long"),
            scalars.to_double(price).alias("as_double"),
            scalars.to_decimal(price, 18, 2).alias("as_decimal"),
        )
        .withColumn(
            "is_bad",
            F.expr("as_long IS NULL OR as_double IS NULL OR as_decimal IS NULL"),
        )
    )


def conform_booleans(spark: SparkSession, landing: str) -> DataFrame:
    """Parse each event's trial flag as a boolean, both strictly and with a default."""
    trial = PROPERTIES["trial"]
    strict_value = convert.coerce_boolean(trial)
    return _read_events(spark, landing).select(
        "line_id",
        strict_value.alias("strict_value"),
        (trial.has_value & strict_value.isNull()).alias("is_bad"),
        convert.coerce_boolean(trial, default=False).alias("with_default"),
    )


def conform_datetimes(spark: SparkSession, landing: str) -> DataFrame:
    """Parse each event's renewal time as a timestamp and as a date in its original time zone."""
    renewal = PROPERTIES["renewal"]
    return (
        _read_events(spark, landing)
        .where(renewal.has_value)
        .select(
            "line_id",
            convert.coerce_timestamp(renewal).alias("as_timestamp"),
            convert.coerce_date(renewal).alias("as_date"),
        )
        .withColumn("is_bad", F.isnull("as_timestamp"))
    )


def conform_binary(spark: SparkSession, landing: str) -> DataFrame:
    """Decode each event's receipt to bytes and report the detected encoding."""
    receipt = PROPERTIES["receipt"]
    return (
        _read_events(spark, landing)
        .where(receipt.has_value)
        .withColumn("text", evaluate_once(get_raw_text(receipt, "line_text")))
        .withColumn("encoding", convert.detect_binary_encoding(receipt))
        .withColumn("bytes", convert.coerce_binary(F.col("text"), F.col("encoding")))
        .select(
            "line_id",
            or_default("encoding", "bad").alias("encoding"),
            F.translate(F.hex("bytes"), "ABCDEF", "abcdef").alias("bytes_hex"),
            F.octet_length("bytes").alias("byte_count"),
        )
    )


def conform_from_catalog(spark: SparkSession, landing: str) -> DataFrame:
    """Extract every catalog property for each CRM row and cast it to its declared type."""
    catalog = crm.property_catalog(read_landing(spark, landing, "api_pages"))
    records = read_landing(spark, landing, "crm_records")
    typed_properties = conform.conform_properties(
        records,
        crm.parse_properties(),
        catalog,
        "object_type",
        ["delivery_id"],
        crm.PROPERTY_TYPES,
    )
    return typed_properties.withColumn("is_bad", F.isnotnull(conform.BAD_TEXT)).drop(
        "object_type", conform.BAD_TEXT
    )


def variant_query(spark: SparkSession, landing: str) -> DataFrame:
    """Extract selected CT image metadata by path from each record, without a declared schema."""

    def get_tag_value(tag: str, index: int = 0, parent: Json = RECORD) -> Json:
        return parent[tag]["Value"][index]

    pages = filter_by_endpoint(
        read_landing(spark, landing, "api_pages"), "imaging/metadata"
    )
    return (
        extract_page_records(pages)
        .where(get_tag_value("00080060").text == "CT")
        .select(
            "page_id",
            "position",
            get_tag_value("00080018").text.alias("sop_instance_uid"),
            convert.read_as(get_tag_value("00280010"), "bigint").alias("image_rows"),
            convert.read_as(get_tag_value("00180050"), "double").alias(
                "slice_thickness"
            ),
            convert.read_as(get_tag_value("00280030", 1), "double").alias(
                "column_spacing"
            ),
            get_tag_value("00081155", parent=get_tag_value("00081140")).text.alias(
                "referenced_uid"
            ),
        )
    )
