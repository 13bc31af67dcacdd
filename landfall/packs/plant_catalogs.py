"""Per-site historian catalogs, each loaded as a typed snapshot table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.basics import or_default
from landfall.functions.json import keep_number_text
from landfall.functions.scalars import if_matches, to_boolean
from landfall.functions.text import non_empty
from landfall.plans.resources import Resource
from landfall.sources.pages import (
    VERBATIM_RECORD,
    not_found_is_empty,
    with_record_offsets,
)

_NAME_FIELDS = {"webid": "WebId", "name": "Name"}
_PATH_FIELDS = _NAME_FIELDS | {"path": "Path"}
_DESCRIPTION_FIELDS = _PATH_FIELDS | {"description": "Description"}
_TYPE_FIELDS = _DESCRIPTION_FIELDS | {"value_type": "Type AttributeType"}
_ATTRIBUTE_FIELDS = _TYPE_FIELDS | {
    "units": "DefaultUnitsName DefaultUnits",
    "data_reference": "DataReferencePlugIn DataReferencePlugin DataReference",
    "is_configuration_item": "IsConfigurationItem",
}


def _coalesce_field_aliases(name: str, aliases: str) -> Column:
    """Return the first non-empty value among a field's aliases, which vary by server version."""
    text = F.coalesce(
        *(non_empty(VERBATIM_RECORD[alias].text) for alias in aliases.split())
    )
    return to_boolean(text) if name.startswith("is_") else text


def _listing_resource(
    name: str, endpoint: str, scope: Sequence[str], key: str, **settings: object
) -> Resource:
    return Resource(
        f"historian.{name}",
        f"historian/{endpoint}",
        schema=None,
        listed="Items",
        keys=(*scope, key),
        scope=scope,
        landing="historian_pages",
        rewrite=keep_number_text,
        complete_only=True,
        **settings,
    )


def _catalog_resource(
    table: str, endpoint: str, parent: str | None, /, **fields: str
) -> Resource:
    """Build a catalog resource scoped to a site, or to a `parent` within it. The first field is the key."""

    def parse_records(records: DataFrame) -> DataFrame:
        parent_cols = {parent: F.col("parent_key")} if parent else {}
        return records.withColumns(
            parent_cols
            | {
                name: _coalesce_field_aliases(name, aliases)
                for name, aliases in fields.items()
            }
        )

    scope = ("account", parent) if parent else ("account",)
    return _listing_resource(
        table,
        endpoint,
        scope,
        next(iter(fields)),
        reshape=parse_records,
        review=not_found_is_empty,
    )


def _prepare_lookup_pages(bodies: DataFrame) -> DataFrame:
    return with_record_offsets(not_found_is_empty(bodies), "Items")


def _parse_lookup_rows(items: DataFrame) -> DataFrame:
    """Parse each row's cells into a string map. A missing index defaults to the row's listing position."""
    index, capitalized_columns, lowercase_columns = (
        VERBATIM_RECORD[key] for key in ("Index", "Columns", "columns")
    )
    explicit_index = if_matches(index.text, "[0-9]+").try_cast("bigint")
    cells = F.when(
        F.size(capitalized_columns.entries) > 0, capitalized_columns.text_entries
    ).otherwise(lowercase_columns.text_entries)
    return items.withColumns(
        {
            "table_webid": F.col("parent_key"),
            "row_index": F.when(index.has_value, explicit_index).otherwise(
                F.expr("records_before + position")
            ),
            "cells": F.transform_values(cells, lambda _, text: or_default(text, "")),
        }
    ).drop("records_before")


CATALOGS = (
    _catalog_resource("data_servers", "dataservers", None, **_NAME_FIELDS),
    _catalog_resource("asset_servers", "assetservers", None, **_PATH_FIELDS),
    _catalog_resource(
        "units",
        "units",
        None,
        **_NAME_FIELDS,
        symbol="Abbreviation Symbol",
        quantity="QuantityType Quantity",
    ),
    _catalog_resource(
        "points",
        "points",
        "server_webid",
        **_PATH_FIELDS,
        description="Descriptor",
        units="EngineeringUnits",
    ),
    _catalog_resource(
        "point_attributes",
        "point_attributes",
        "point_webid",
        name="Name",
        value="Value",
        value_type="Type ValueType",
    ),
    _catalog_resource("databases", "assetdatabases", "server_webid", **_PATH_FIELDS),
    _catalog_resource(
        "element_templates",
        "element_templates",
        "database_webid",
        **_DESCRIPTION_FIELDS,
    ),
    _catalog_resource(
        "frame_templates",
        "eventframe_templates",
        "database_webid",
        **_DESCRIPTION_FIELDS,
    ),
    _catalog_resource(
        "analysis_templates",
        "analysis_templates",
        "database_webid",
        **_DESCRIPTION_FIELDS,
    ),
    _catalog_resource(
        "lookup_tables", "tables", "database_webid", **_DESCRIPTION_FIELDS
    ),
    _catalog_resource(
        "categories",
        "categories",
        "database_webid",
        **_NAME_FIELDS,
        description="Description",
        category_type="CategoryType Type",
    ),
    _catalog_resource(
        "analyses",
        "analyses",
        "database_webid",
        **_DESCRIPTION_FIELDS,
        template_name="AnalysisTemplateName TemplateName",
        target_webid="TargetElementWebId TargetElement",
    ),
    _catalog_resource(
        "element_attributes", "element_attributes", "element_webid", **_ATTRIBUTE_FIELDS
    ),
    _catalog_resource(
        "frame_attributes", "eventframe_attributes", "frame_webid", **_ATTRIBUTE_FIELDS
    ),
    _catalog_resource(
        "element_template_attributes",
        "element_template_attributes",
        "template_webid",
        **_ATTRIBUTE_FIELDS,
    ),
    _catalog_resource(
        "frame_template_attributes",
        "eventframe_template_attributes",
        "template_webid",
        **_TYPE_FIELDS,
    ),
)
_NOTE_FIELDS = {
    "id": "Id",
    "author": "Creator User",
    "noted_at": "Timestamp CreationDate",
}
FRAME_NOTES = (
    _catalog_resource(
        "frame_acknowledgements",
        "frame_acknowledgements",
        "frame_webid",
        **_NOTE_FIELDS,
        comment="Comment",
    ),
    _catalog_resource(
        "frame_annotations",
        "frame_annotations",
        "frame_webid",
        **_NOTE_FIELDS,
        name="Name",
        value="Value",
    ),
)
LOOKUP_ROWS = _listing_resource(
    "lookup_rows",
    "table_rows",
    ("account", "table_webid"),
    "row_index",
    ties=("page_no", "position"),
    reshape=_parse_lookup_rows,
    review=_prepare_lookup_pages,
)

RESOURCES = (*CATALOGS, *FRAME_NOTES, LOOKUP_ROWS)
