"""Mobile attribution source: an app listing and CSV reports of installs and events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.json import Json
from landfall.functions.scalars import if_matches, to_boolean, to_double
from landfall.functions.times import utc_date, wall_clock
from landfall.operators.changes import ChangeOrder
from landfall.operators.rejects import drop_rejected
from landfall.plans.loads import Load, SyncJob
from landfall.plans.packs import Pack
from landfall.plans.resources import Resource
from landfall.sinks.layouts import PartitionLayout
from landfall.sources.files import parse_csv_records
from landfall.sources.pages import RECORD

REPORT_KINDS = tuple(
    f"{origin}{subject}_report"
    for origin in ("", "organic_")
    for subject in ("installs", "in_app_events", "uninstall_events")
)
# A device can have several in-app events in one second, so the event name is part of the key.
EVENT_REPORTS = tuple(kind for kind in REPORT_KINDS if "in_app_events" in kind)
REPORT_FILES = "endswith(file_kind, '_report')"
# Keep each key's last record from the latest file. Each report can be read as a standalone table.
ORDER = ChangeOrder(
    ("report", "app_id", "device_id", "event_time", "event_key"),
    "file_id",
    ("position",),
)
BY_REPORT = PartitionLayout(ORDER.keys, kind="report")

TEXT_COLUMNS = (
    "device_id",
    "event_name",
    "media_source",
    "campaign",
    "event_value",
    "store_front",
)
TYPED_COLUMNS = {
    "event_time": wall_clock,
    "install_time": wall_clock,
    "event_revenue": to_double,
    "is_receipt_validated": lambda text: to_boolean(if_matches(text, "(?i)true|false")),
}
# JSON path of each app column in records that nest their fields under `attributes`.
APP_PATHS = {
    "app_id": "id",
    "app_name": "attributes.name",
    "bundle_id": "id",
    "platform": "attributes.platform",
    "currency": "attributes.currency",
    "time_zone": "attributes.time_zone",
    "status": "attributes.status",
}


def report_rows(files: DataFrame, kind: str | None = None) -> DataFrame:
    """Parse reports of one `kind` (default: all) into typed rows, with a rejected row per unreadable file."""
    reports = files.where(REPORT_FILES if kind is None else F.col("file_kind") == kind)
    records = parse_csv_records(reports, [*TEXT_COLUMNS, *TYPED_COLUMNS])
    typed_cols = {name: convert(F.col(name)) for name, convert in TYPED_COLUMNS.items()}
    return records.withColumns(typed_cols).withColumnsRenamed(
        {"file_kind": "report", "owner_key": "app_id"}
    )


def keyed_rows(files: DataFrame, kind: str | None = None) -> DataFrame:
    """Return `report_rows` with an `event_key`: the event name for in-app events, otherwise empty."""
    event_key = F.when(
        F.col("report").isin(*EVENT_REPORTS), F.col("event_name")
    ).otherwise("")
    return report_rows(files, kind).withColumn("event_key", event_key)


def _load_reports(load: Load) -> None:
    validated = load.screen(keyed_rows(load.rows), *ORDER.keys)
    load.upsert(load.job, drop_rejected(validated), ORDER, BY_REPORT)
    event_date = utc_date("event_time")
    today = load.started_at.date()
    unreadable_files = validated.where(F.isnull("position"))
    load.advance_cursors(
        drop_rejected(validated),
        event_date,
        ["report", "app_id"],
        today,
        unreadable_files,
    )


def _extract_apps(body: Json) -> Column:
    apps = body["apps"]
    return F.coalesce(
        body.items, F.when(apps[0].is_present, apps.items), body["data"].items
    )


def _flatten_apps(records: DataFrame) -> DataFrame:
    is_nested = RECORD["attributes"].is_present
    return records.withColumns(
        {
            name: F.when(is_nested, RECORD.at(path).text).otherwise(RECORD[name].text)
            for name, path in APP_PATHS.items()
        }
    )


REPORTS = SyncJob("attribution.reports", _load_reports, "export_files", REPORT_FILES)
APPS = Resource(
    "attribution.apps",
    "attribution/apps",
    schema=None,
    listed=_extract_apps,
    keys=("account", "app_id"),
    reshape=_flatten_apps,
)

PACK = Pack("attribution", [REPORTS], [APPS])
