"""The historian's plant asset model: the hierarchy of elements and points, and event frames."""

from collections.abc import Mapping
from contextlib import suppress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.basics import or_default
from landfall.functions.json import parse_string_map
from landfall.functions.text import non_empty, strip
from landfall.operators.changes import ChangeOrder, get_latest_changes
from landfall.operators.hierarchy import flatten_hierarchy, roll_up
from landfall.operators.joins import union_references
from landfall.operators.ranking import RANK, number_rows
from landfall.operators.reshape import explode_map
from landfall.operators.series import TAG, TIME
from landfall.plans.checkpoints import RefreshProgress
from landfall.plans.concurrency import ConcurrentActions
from landfall.plans.packs import Landing, NotLanded
from landfall.sinks.tables import Transform, Warehouse

FRAME_ORDER = ChangeOrder(("frame_webid",), "sync_run", ("delivery_id",))


def points(assets: DataFrame) -> DataFrame:
    """Filter assets to measurement points, whose `webid` is the time series tag."""
    return assets.where("asset_kind = 'point'")


def elements(assets: DataFrame) -> DataFrame:
    """Filter assets to elements: sites, lines and equipment."""
    return assets.where("asset_kind = 'element'")


def get_latest_frames(frames: DataFrame) -> DataFrame:
    """Return the latest version of each event frame; earlier versions may show it as still open."""
    return get_latest_changes(frames, FRAME_ORDER)


def _parent() -> Column:
    return non_empty(F.col("parent_webid"))


def hierarchy(assets: DataFrame) -> DataFrame:
    """Return each element's parent (empty for roots), root, depth and name path."""
    return flatten_hierarchy(
        elements(assets), "webid", _parent(), "asset_name"
    ).selectExpr(
        "webid",
        "coalesce(parent, '') AS parent_webid",
        "root AS root_webid",
        "depth",
        "path",
    )


def compute_sensor_coverage(assets: DataFrame, readings: DataFrame) -> DataFrame:
    """Roll up element, point and reading counts and the latest reading time over each element's subtree."""
    tag_stats = (
        readings.dropna(subset=[TIME])
        .groupBy(F.col(TAG).alias("webid"))
        .agg(F.count_distinct(TIME).alias("readings"), F.max(TIME).alias("last"))
    )
    element_stats = (
        points(assets)
        .join(tag_stats, "webid", "left")
        .groupBy(F.col("parent_webid").alias("webid"))
        .agg(
            F.count("*").alias("points"),
            F.sum("readings").alias("n"),
            F.max("last").alias("last"),
        )
    )
    aggregations = {
        "element_count": F.count("*"),
        "point_count": or_default(F.sum("points"), 0),
        "reading_count": or_default(F.sum("n"), 0),
        "last_reading": F.max("last"),
    }
    return roll_up(elements(assets), "webid", _parent(), element_stats, aggregations)


def links(assets: DataFrame) -> DataFrame:
    """Explode each asset's links into one row per link."""
    return explode_map(
        assets, parse_string_map("links_json"), "rel", "href"
    ).selectExpr("webid", "rel", "asset_kind AS entity_type", "href")


def frame_elements(frames: DataFrame) -> DataFrame:
    """Return the primary and referenced elements of each frame's latest version."""
    element_refs = union_references(
        get_latest_frames(frames), "primary_webid", "referenced_webids", "element_webid"
    )
    return element_refs.select(
        "frame_webid", "element_webid", "relationship_type", "start_time", "end_time"
    )


def point_types(assets: DataFrame) -> DataFrame:
    """Count points by the first word of their descriptor and by unit, then rank by count."""
    first_word = F.substring_index(strip("descriptor_text"), " ", 1)
    counts = (
        points(assets)
        .groupBy(
            or_default(non_empty(first_word), "Unknown").alias("point_type"),
            or_default(strip("engineering_units"), "").alias("engineering_units"),
        )
        .agg(F.count("*").alias("count_points"))
    )
    ranked = number_rows(
        counts, [F.desc("count_points"), "point_type", "engineering_units"]
    )
    return ranked.withColumn(RANK, F.col(RANK).cast("int"))


def asset_categories(assets: DataFrame) -> DataFrame:
    """Explode each asset's categories into one row per distinct category."""
    category_names = F.array_distinct(F.array_compact("category_names"))
    return assets.select(
        F.col("webid").alias("asset_webid"), F.explode(category_names).alias("name")
    )


def frame_values(frames: DataFrame) -> DataFrame:
    """Return the attribute names and values of each frame's latest version."""
    attributes = explode_map(
        get_latest_frames(frames), parse_string_map("attributes_json"), "name", "value"
    )
    return attributes.select("frame_webid", "name", "value")


# Tables derived from a single landing table: target table -> (source table, transform).
ANNOTATIONS = {
    "historian.asset_categories": ("plant_assets", asset_categories),
    "historian.frame_values": ("event_frames", frame_values),
}
STRUCTURE = {
    "historian.hierarchy": ("plant_assets", hierarchy),
    "historian.links": ("plant_assets", links),
    "historian.point_types": ("plant_assets", point_types),
    "historian.frame_elements": ("event_frames", frame_elements),
}


def _refresh_tables(
    tables: Mapping[str, tuple[str, Transform]], landing: Landing, warehouse: Warehouse
) -> None:
    """Overwrite tables whose source has changed, detected by checksum because assets have no sync runs."""

    def refresh_table(name: str, rows: DataFrame, transform: Transform) -> None:
        fingerprint = rows.agg(
            F.count("*").alias("rows"), F.bit_xor(F.xxhash64("*")).alias("checksum")
        ).first()
        for version, _ in RefreshProgress(warehouse, name).pending(
            fingerprint.asDict()
        ):
            warehouse.table(name).replace(transform(rows), version)

    with ConcurrentActions(warehouse.spark) as writes:
        for name, (source, transform) in tables.items():
            with suppress(NotLanded):
                writes.start(refresh_table, name, landing(source), transform)


def refresh_annotations(landing: Landing, warehouse: Warehouse) -> None:
    """Refresh the asset category and frame attribute value tables."""
    _refresh_tables(ANNOTATIONS, landing, warehouse)


def refresh_structure(landing: Landing, warehouse: Warehouse) -> None:
    """Refresh the hierarchy, link, point type and frame element tables."""
    _refresh_tables(STRUCTURE, landing, warehouse)
