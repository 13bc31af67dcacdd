"""Sales CRM pack: modules with catalog-defined fields, and the many-to-many relationships between them."""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.basics import is_true
from landfall.functions.convert import read_fields
from landfall.functions.json import Json
from landfall.operators.changes import ChangeOrder, build_change_feed
from landfall.operators.conform import conform_properties
from landfall.operators.joins import join_junction
from landfall.operators.rejects import RAW, REASON
from landfall.operators.reshape import flatten_fields, add_lineage_columns
from landfall.plans.catalogs import TypedValues
from landfall.plans.concurrency import ConcurrentActions
from landfall.plans.loads import Load, SyncJob
from landfall.plans.packs import Landing, Pack
from landfall.plans.resources import Resource
from landfall.sinks.layouts import PartitionLayout
from landfall.sinks.tables import Warehouse, table_name
from landfall.sources.landing import SYNC_RUN
from landfall.sources.pages import (
    PAGE_ORDER,
    RECORD,
    filter_by_endpoint,
    find_page_gaps,
    parse_page_bodies,
    extract_page_records,
    explode_records,
    parse_valid_bodies,
)

ORDER = ChangeOrder(("account", "record_id"), "changed_at", PAGE_ORDER)

# Maps each non-string catalog field type to the value type it is stored as.
FIELD_KINDS = {
    "bigint": "integer",
    "integer": "integer",
    "double": "number",
    "currency": "number",
    "percent": "number",
    "boolean": "bool",
    "date": "date",
    "datetime": "time",
}
VALUE_TYPES = {
    "integer": "bigint",
    "number": "double",
    "bool": "boolean",
    "date": "date",
    "time": "timestamp",
}
# Fields common to all leads, stored as columns. Each account's custom fields are cast and stored in long format.
STANDARD_LEAD_FIELDS = """
    Last_Name string, Email string, Lead_Status string, Annual_Revenue double,
    No_of_Employees bigint, Converted boolean, Owner string"""


def _changes(pages: DataFrame, endpoint: str, time: str) -> DataFrame:
    field_specs = {"record_id": ("string", "id"), "changed_at": ("timestamp", time)}
    return extract_page_records(filter_by_endpoint(pages, endpoint), "data").select(
        "*", *flatten_fields(RECORD, field_specs)
    )


def module_changes(pages: DataFrame, module: str, standard_fields: str) -> DataFrame:
    """Build a module's change feed of deletes and upserts. Upserts include the standard fields and raw `record`."""
    upserts = _changes(pages, f"{module}/records", "Modified_Time")
    return build_change_feed(
        upserts.select(
            "*", *read_fields(RECORD, standard_fields), F.col(RAW).alias("record")
        ),
        _changes(pages, f"{module}/deleted", "deleted_time"),
    )


def lead_changes(pages: DataFrame) -> DataFrame:
    """Build the change feed for the leads module using `module_changes`."""
    return module_changes(pages, "leads", STANDARD_LEAD_FIELDS)


def _parse_field_catalog(fields: DataFrame) -> DataFrame:
    """Return each account's field types. Objects and arrays are stored as JSON strings regardless of `data_type`."""
    type_map = F.create_map(
        *(F.lit(name) for pair in FIELD_KINDS.items() for name in pair)
    )
    is_nested = is_true(F.col("json_type").isin("jsonobject", "jsonarray"))
    value_type = F.when(~is_nested, F.try_element_at(type_map, F.lower("data_type")))
    return fields.where("api_name != ''").select(
        "account", F.col("api_name").alias("name"), value_type.alias("type")
    )


def _cast_values(records: DataFrame, fields: DataFrame) -> DataFrame:
    return conform_properties(
        records,
        Json("record").text_entries,
        fields,
        "account",
        ["record_id"],
        VALUE_TYPES,
    )


def _load_module(
    load: Load, module: str, standard_fields: str, has_changes: bool
) -> None:
    """Load a module's records, its field catalog (`JOB_fields`) and its values cast to catalog types (`JOB_values`)."""
    field_definitions = extract_page_records(
        filter_by_endpoint(load.rows, f"{module}/fields"),
        "fields",
        "api_name string, data_type string, json_type string, required boolean",
    )
    catalog_order = ChangeOrder(("account", "api_name"), SYNC_RUN, PAGE_ORDER)
    load.upsert(
        f"{load.job}_fields", load.accept(field_definitions, "api_name"), catalog_order
    )
    if has_changes:
        pages = filter_by_endpoint(load.rows, f"{module}/records", f"{module}/deleted")
        changes = load.accept(
            module_changes(pages, module, standard_fields), *ORDER.required
        )
        load.upsert(load.job, changes, ORDER)
        load.advance_cursors(
            changes, ORDER.sequence, ["account"], load.started_at, find_page_gaps(pages)
        )
    else:
        pages = filter_by_endpoint(load.rows, f"{module}/records")
        snapshot_records = load.accept(
            module_changes(pages, module, standard_fields), *ORDER.keys
        )
        snapshot_runs = load.keep(parse_valid_bodies(pages).select("account", SYNC_RUN))
        load.relist(
            load.job, snapshot_records, replace(ORDER, sequence=SYNC_RUN), snapshot_runs
        )
    load.report_rejects()
    load.wait()
    typed_values = TypedValues(
        f"{load.job}_values",
        load.job,
        PartitionLayout(ORDER.keys if has_changes else ["account"]),
        f"{load.job}_fields",
        _parse_field_catalog,
        _cast_values,
    )
    typed_values.refresh(load.warehouse)


def module_job(
    module: str, standard_fields: str = "id string", has_changes: bool = True
) -> SyncJob:
    """Build the sync job for a module with the endpoints `MODULE/fields`, `/records` and `/deleted`.

    A module without change timestamps is loaded as a full snapshot on every run.
    """
    load_fn = partial(
        _load_module,
        module=module,
        standard_fields=standard_fields,
        has_changes=has_changes,
    )
    endpoints = ", ".join(
        f"'{module}/{suffix}'" for suffix in ("fields", "records", "deleted")
    )
    return SyncJob(
        f"leads.{table_name(module)}",
        load_fn,
        "api_pages",
        f"endpoint IN ({endpoints})",
    )


def load_other_modules(landing: Landing, warehouse: Warehouse) -> None:
    """Discover and load all other modules that have a landed field catalog, such as custom modules."""
    pages = landing("api_pages")
    catalogs = pages.where("endpoint LIKE '%/fields' AND endpoint != 'leads/fields'")
    modules = (
        explode_records(
            parse_page_bodies(catalogs, origin=["endpoint"]).where(F.isnull(REASON)),
            "fields",
        )
        .groupBy(F.regexp_extract("endpoint", r"\A(\w+)/fields", 1).alias("module"))
        .agg(F.bool_or(RECORD["api_name"].text == "Modified_Time"))
        .where("module != ''")
    )
    with ConcurrentActions(warehouse.spark) as actions:
        for module, has_changes in modules.collect():
            actions.start(
                module_job(module, has_changes=bool(has_changes)).run, pages, warehouse
            )


@dataclass(frozen=True)
class Junction:
    """A junction table linking a parent module's records to their related child records."""

    table: str
    parent_module: str
    parents_endpoint: str
    children_endpoint: str
    child_fields: str

    @property
    def job(self) -> SyncJob:
        """The sync job that stores each account's latest snapshot of parent-child pairs."""
        predicate = (
            f"endpoint IN ('{self.parents_endpoint}', '{self.children_endpoint}')"
        )
        return SyncJob(self.table, self._load, "api_pages", predicate)

    def parents(self, pages: DataFrame) -> DataFrame:
        """Extract the parent records from each sync run."""
        return extract_page_records(
            filter_by_endpoint(pages, self.parents_endpoint), "data", "id string"
        )

    def children(self, pages: DataFrame) -> DataFrame:
        """Extract the child records from each sync run."""
        schema = f"id string, {self.child_fields}"
        return extract_page_records(
            filter_by_endpoint(pages, self.children_endpoint), "data", schema
        )

    def pairs(self, parents: DataFrame, children: DataFrame) -> DataFrame:
        """Return the child records whose parent appears in the same sync run."""
        keyed_parents = parents.withColumn("parent_key", F.col("id"))
        joined = join_junction(
            keyed_parents, children, ["account", SYNC_RUN], "parent_key", "id"
        )
        return add_lineage_columns(joined, parent_module=self.parent_module)

    def _load(self, load: Load) -> None:
        parents = load.accept(self.parents(load.rows), "id")
        children = load.accept(self.children(load.rows), "parent_key", "id")
        parent_pages = parse_valid_bodies(
            filter_by_endpoint(load.rows, self.parents_endpoint)
        )
        load.relist(
            self.table,
            self.pairs(parents, children),
            ChangeOrder(("account", "parent_key", "id"), SYNC_RUN, PAGE_ORDER),
            load.keep(parent_pages.select("account", SYNC_RUN)),
        )


_PERSON = "First_Name string, Last_Name string, Email string, Phone string"

LEADS = module_job("leads", STANDARD_LEAD_FIELDS)
CAMPAIGN_LEADS = Junction(
    "leads.campaign_leads",
    "Campaigns",
    "leads/campaigns",
    "leads/related",
    f"{_PERSON}, Company string, Lead_Status string, Member_Status string",
)
JUNCTIONS = (
    CAMPAIGN_LEADS,
    Junction(
        "leads.campaign_contacts",
        "Campaigns",
        "leads/campaigns",
        "leads/related_contacts",
        f"{_PERSON}, Member_Status string",
    ),
    Junction(
        "leads.deal_contacts",
        "Deals",
        "leads/deals",
        "leads/contact_roles",
        f"{_PERSON}, Contact_Role string",
    ),
)

_listing_resource = partial(Resource, keep_record=True)
CAMPAIGNS = _listing_resource(
    "leads.campaigns", "leads/campaigns", "id string, Campaign_Name string", "data"
)
RESOURCES = (
    CAMPAIGNS,
    _listing_resource(
        "leads.users",
        "leads/users",
        "id string, name string, email string, status string, Modified_Time timestamp",
        "users",
        mode="cdc",
        cursor="Modified_Time",
    ),
    _listing_resource("leads.roles", "leads/roles", "id string, name string", "roles"),
    _listing_resource(
        "leads.profiles", "leads/profiles", "id string, name string", "profiles"
    ),
    _listing_resource(
        "leads.attachments", "leads/attachments", "id string", "data", mode="append"
    ),
)

PACK = Pack(
    "leads",
    [LEADS, *(junction.job for junction in JUNCTIONS)],
    RESOURCES,
    [load_other_modules],
)
