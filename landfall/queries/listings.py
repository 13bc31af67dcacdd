"""Sync jobs for service directories, statistics and catalogs, with results as flat DataFrames."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.basics import or_default
from landfall.operators.changes import ChangeOrder, get_latest_changes
from landfall.operators.joins import salted_join, union_by_name, union_sources
from landfall.packs import (
    code,
    grid,
    helpdesk,
    mail,
    plant,
    plant_catalogs,
    polls,
    surveys,
)
from landfall.plans.packs import run_jobs
from landfall.plans.resources import Resource
from landfall.sinks.tables import Warehouse
from landfall.sources.landing import DELIVERY_COLUMNS, read_landing
from landfall.sources.pages import PAGE_ORDER


def _load_tables(
    spark: SparkSession, landing: str, *resources: Resource | mail.DetailedListing
) -> Warehouse:
    return run_jobs(
        (resource.job for resource in resources), landing, Warehouse.scratch(spark)
    )


def _union_tables(
    warehouse: Warehouse, names: Iterable[str], source_column: str, suffix: str = ""
) -> DataFrame:
    """Union the given tables of a pack, recording each unqualified table name in `source_column`."""
    return union_sources(
        {name.partition(".")[2]: warehouse.read(name + suffix) for name in names},
        source_column,
    )


def helpdesk_directory_sync(spark: SparkSession, landing: str) -> DataFrame:
    """Return current helpdesk users and organizations, each with its account's next sync cursor."""
    warehouse = _load_tables(spark, landing, helpdesk.USERS, helpdesk.ORGANIZATIONS)
    table_names = [helpdesk.USERS.table, helpdesk.ORGANIZATIONS.table]
    entries, cursors = (
        _union_tables(warehouse, table_names, "table_name", suffix)
        for suffix in ("", "_cursors")
    )
    custom_fields = F.transform(
        F.sort_array(F.map_entries(F.coalesce("user_fields", "organization_fields"))),
        lambda entry: F.concat_ws("=", entry["key"], or_default(entry["value"], "")),
    )
    return salted_join(entries, cursors, ["account", "table_name"], ["id"]).select(
        "account",
        "table_name",
        "id",
        "name",
        "external_id",
        "email",
        "role",
        "active",
        "organization_id",
        *(F.array_join(name, ",").alias(name) for name in ("tags", "domain_names")),
        F.array_join(custom_fields, ";").alias("custom_fields"),
        "created_at",
        "updated_at",
        F.col("cursor").alias("next_cursor"),
    )


def grid_statistics_sync(spark: SparkSession, landing: str) -> DataFrame:
    """Return one row per measure of the grid's prices and yearly statistics, flagging the latest per key."""
    table_names = [resource.table for resource in grid.STATISTICS]
    records = _union_tables(
        _load_tables(spark, landing, *grid.STATISTICS), table_names, "table_name"
    )
    key_columns = ["account", "table_name", "record_key"]
    delivery_order = F.struct(*PAGE_ORDER)
    latest_per_key = records.groupBy(*key_columns).agg(
        F.max(delivery_order).alias("latest")
    )
    joined = salted_join(records, latest_per_key, key_columns, PAGE_ORDER, salts=4)
    return joined.select("*", F.explode("figures").alias("measure", "amount")).select(
        *PAGE_ORDER,
        "measure",
        "account",
        "table_name",
        "period",
        "record_key",
        "amount",
        (delivery_order == F.col("latest")).alias("is_latest"),
    )


def code_repositories_sync(spark: SparkSession, landing: str) -> DataFrame:
    """Return each owner's repositories with their branches, from the latest complete listings."""
    warehouse = _load_tables(spark, landing, code.REPOSITORIES, code.BRANCHES)
    dedup_order = ChangeOrder(("account", "id"), "page_id", ("position",))
    repositories = get_latest_changes(
        warehouse.read(code.REPOSITORIES.table), dedup_order
    )
    branches = warehouse.read(code.BRANCHES.table).selectExpr(
        "account",
        "parent_key AS name",
        "name AS branch",
        "commit.sha AS commit_sha",
        "protected",
    )
    join_keys = ["account", "name"]
    with_branches = salted_join(branches, repositories, join_keys, ["branch"], "inner")
    without_branches = repositories.join(
        branches.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    return union_by_name([with_branches, without_branches]).selectExpr(
        "account",
        "id AS repository_id",
        "coalesce(branch, '') AS branch_name",
        "owner.login AS repository_owner",
        "name AS repository_name",
        "private",
        "archived",
        "stargazers_count",
        "default_branch",
        "array_join(topics, ',') AS topics",
        "pushed_at",
        "commit_sha",
        "protected",
    )


def mail_labels_drafts_sync(spark: SparkSession, landing: str) -> DataFrame:
    """Return each mailbox's labels and drafts, enriched with their detail responses."""
    warehouse = _load_tables(spark, landing, mail.LABELS, mail.DRAFTS)
    return _union_tables(
        warehouse, [mail.LABELS.table, mail.DRAFTS.table], "table_name"
    ).selectExpr(
        "account",
        "table_name",
        "id",
        "has_detail",
        "name",
        "type AS label_type",
        "messages_total",
        "messages_unread",
        "color.background_color",
        "message.id AS message_id",
        "message.thread_id",
        "message.snippet",
        "internal_date",
    )


def survey_distributions_sync(spark: SparkSession, landing: str) -> DataFrame:
    """Return the latest version of each survey distribution with its delivery statistics."""
    return (
        _load_tables(spark, landing, surveys.DISTRIBUTIONS)
        .read(surveys.DISTRIBUTIONS.table)
        .selectExpr(
            "account",
            "id AS distribution_id",
            "survey_id",
            "parent_distribution_id",
            "request_type",
            "request_status",
            "send_date",
            "modified_date",
            "headers.from_email",
            "headers.subject",
            "recipients.mailing_list_id",
            "survey_link.expiration_date AS link_expires",
            *(
                f"stats.{name}"
                for name in (
                    "sent",
                    "failed",
                    "bounced",
                    "opened",
                    "started",
                    "finished",
                )
            ),
        )
    )


def poll_collectors_sync(spark: SparkSession, landing: str) -> DataFrame:
    """Return every collector joined to its survey, plus the surveys without collectors."""
    warehouse = _load_tables(spark, landing, polls.SURVEYS, polls.COLLECTORS)
    join_keys = ["account", "survey_id"]
    collectors = warehouse.read(polls.COLLECTORS.table).withColumn(
        "survey_id", or_default("parent_key", "")
    )
    survey_details = warehouse.read(polls.SURVEYS.table).selectExpr(
        "account",
        "id AS survey_id",
        "title AS survey_title",
        "date_modified AS survey_modified",
    )
    unmatched_surveys = survey_details.join(
        collectors.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    return union_by_name(
        [salted_join(collectors, survey_details, join_keys, ["id"]), unmatched_surveys]
    ).selectExpr(
        *join_keys,
        "coalesce(id, '') AS collector_id",
        "survey_title",
        "survey_modified",
        "name",
        "type AS collector_type",
        "status",
        "redirect_url",
        "thank_you_page.message AS thank_you_message",
        "response_count",
        "date_modified",
    )


def historian_lookup_rows_sync(spark: SparkSession, landing: str) -> DataFrame:
    """Return one row per cell of the historian's lookup tables, from each table's latest complete listing."""
    resource = plant_catalogs.LOOKUP_ROWS
    cells = F.explode("cells").alias("column_name", "cell_value")
    return (
        _load_tables(spark, landing, resource)
        .read(resource.table)
        .select(*resource.keys, cells)
    )


def historian_catalog_sync(spark: SparkSession, landing: str) -> DataFrame:
    """Return the entries of all historian catalogs, each with its `owner_webid`.

    Sixteen catalogs are listed by the server. Asset categories and frame attribute values are
    extracted from the asset and frame records.
    """
    warehouse = _load_tables(spark, landing, *plant_catalogs.CATALOGS)
    plant.refresh_annotations(
        lambda name: read_landing(spark, landing, name), warehouse
    )
    table_names = [
        *(catalog.table for catalog in plant_catalogs.CATALOGS),
        *plant.ANNOTATIONS,
    ]
    parent_columns = {
        name for catalog in plant_catalogs.CATALOGS for name in catalog.scope[1:]
    }
    owner_webid = F.coalesce("parent_key", "asset_webid", "frame_webid")
    entries = _union_tables(warehouse, table_names, "catalog").withColumn(
        "owner_webid", owner_webid
    )
    return entries.drop("parent_key", "asset_webid", *parent_columns, *DELIVERY_COLUMNS)
