"""A CRM: contacts, companies, deals and other objects, each a bag of text properties."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.convert import cast_text
from landfall.functions.json import Json, parse_json
from landfall.functions.text import non_empty
from landfall.operators.changes import (
    DELETED,
    ChangeOrder,
    build_change_feed,
    get_latest_changes,
)
from landfall.operators.conform import conform_properties
from landfall.operators.deletes import deletes_from_archive, deletes_from_markers
from landfall.operators.partitions import repartition_small_input
from landfall.operators.ranking import first_per_group
from landfall.operators.rejects import RAW, REASON, drop_rejected
from landfall.operators.reshape import association_ids, nullify_empty
from landfall.plans.catalogs import TypedValues
from landfall.plans.loads import Load, SyncJob
from landfall.plans.packs import Landing, Pack
from landfall.sinks.layouts import PartitionLayout
from landfall.sinks.tables import Warehouse
from landfall.sources.pages import (
    RECORD,
    filter_by_endpoint,
    only_lists,
    parse_page_bodies,
    explode_records,
)

ORDER = ChangeOrder(("object_type", "record_id"), "updated_at", ("delivery_id",))
DELETED_AT = "coalesce(archived_at, updated_at)"
# Each object type has partitions of its own, and so can be read as a table by itself.
BY_TYPE = PartitionLayout(ORDER.keys, kind="object_type")

# Properties that get a typed column in every object's table.
COMMON_PROPERTIES = {
    "name": "string",
    "stage": "string",
    "owner_id": "string",
    "amount": "decimal(18,2)",
    "is_priority": "boolean",
}
# The catalog's property types that are not text.
PROPERTY_TYPES = {"number": "decimal(18,3)", "bool": "boolean"}

_NEWEST_CATALOG = ChangeOrder(("parent_key",), "sync_run", ("page_id",))


def upserts(records: DataFrame) -> DataFrame:
    """The rows of `crm_records` that create or change an object."""
    return records.where("archived IS NOT TRUE").drop("archived", "archived_at")


def deletes(records: DataFrame) -> DataFrame:
    """A tombstone for every archived row of `crm_records`."""
    return deletes_from_archive(records, ORDER, "archived", "archived_at")


def changes(records: DataFrame) -> DataFrame:
    """Upserts and deletes as one feed, from a single scan."""
    return deletes_from_markers(records, ORDER, F.col("archived"), F.expr(DELETED_AT))


def parse_properties() -> Column:
    """`props_json` as a map of text; null if it is not a valid JSON object."""
    return Json(parse_json("props_json")).text_entries


def with_properties(records: DataFrame) -> DataFrame:
    """Add the `properties` as a map, with null for empty text, and the common ones typed."""
    bags = repartition_small_input(records).withColumn("properties", parse_properties())
    typed = {
        name: cast_text(F.col("properties")[name], kind)
        for name, kind in COMMON_PROPERTIES.items()
    }
    return nullify_empty(bags, ["properties"]).withColumns(typed)


def canonical_properties() -> Column:
    """`props_json` with its keys in order, to compare versions by; null if it is not valid JSON."""
    return F.to_json(parse_json("props_json"))


def associations() -> Column:
    """The ids of the related records, as a list for each related object type."""
    related = Json(parse_json("associations_json")).entries
    return F.transform_values(related, lambda _, listed: association_ids(Json(listed)))


def property_catalog(pages: DataFrame) -> DataFrame:
    """The `name` and `type` of each `object_type`'s properties, from its newest usable catalog."""
    catalogs = only_lists(
        parse_page_bodies(filter_by_endpoint(pages, "crm/properties"))
    ).where(F.isnull(REASON))
    return _parse_catalog_entries(get_latest_changes(catalogs, _NEWEST_CATALOG))


def _parse_catalog_entries(newest: DataFrame) -> DataFrame:
    entries = explode_records(newest).withColumns(
        {"name": non_empty(RECORD["name"].text), "type": RECORD["type"].text}
    )
    named = drop_rejected(entries).dropna(subset=["name"])
    return first_per_group(
        named, ["parent_key", "name"], [F.desc("position")]
    ).selectExpr("parent_key AS object_type", "name", "type")


def typed_changes(records: DataFrame) -> DataFrame:
    """Upserts with their properties and associations as maps, and deletes, as one feed."""
    typed = with_properties(upserts(records)).withColumn("associations", associations())
    tombstones = changes(records.where("archived")).select(
        *ORDER.required, *ORDER.ties, "sync_run"
    )
    return build_change_feed(typed.drop("props_json", "associations_json"), tombstones)


def _load_objects(load: Load) -> None:
    placed = load.accept(load.keep(typed_changes(load.rows)), *ORDER.required)
    load.upsert(load.job, placed, ORDER, BY_TYPE)
    by_feed = placed.withColumn("feed", F.expr(f"IF({DELETED}, 'deletes', 'upserts')"))
    load.advance_cursors(
        by_feed, ORDER.sequence, ["object_type", "feed"], load.started_at
    )


def _load_catalogs(load: Load) -> None:
    """Keep each object type's newest usable catalog page."""
    pages = load.accept(
        only_lists(parse_page_bodies(load.rows)).withColumn("entries", F.col(RAW))
    )
    load.upsert(load.job, pages, _NEWEST_CATALOG)


def _parse_stored_catalogs(catalogs: DataFrame) -> DataFrame:
    return _parse_catalog_entries(catalogs.withColumnRenamed("entries", RAW))


def _cast_properties(objects: DataFrame, entries: DataFrame) -> DataFrame:
    own = ["record_id", "updated_at"]
    return conform_properties(
        objects, F.col("properties"), entries, "object_type", own, PROPERTY_TYPES
    )


def refresh_properties(_: Landing, warehouse: Warehouse) -> None:
    """Type every catalog property of the objects that were loaded, or whose catalog has changed."""
    PROPERTIES.refresh(warehouse)


OBJECTS = SyncJob("crm.objects", _load_objects, "crm_records")
CATALOGS = SyncJob(
    "crm.catalogs", _load_catalogs, "api_pages", "endpoint = 'crm/properties'"
)
PROPERTIES = TypedValues(
    "crm.properties",
    OBJECTS.name,
    BY_TYPE,
    CATALOGS.name,
    _parse_stored_catalogs,
    _cast_properties,
)

PACK = Pack("crm", [OBJECTS, CATALOGS], refreshes=[refresh_properties])
