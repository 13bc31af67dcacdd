"""Registry of the tables that `ingest` can load, each with its mode, keys and sequence column."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from landfall.operators.changes import DELETED, ChangeOrder
from landfall.operators.joins import union_by_name
from landfall.operators.rejects import RAW
from landfall.operators.reports import run_report
from landfall.operators.series import TAG
from landfall.packs import (
    PACKS,
    attribution,
    chat,
    code,
    crm,
    grid,
    historian,
    imaging,
    leads,
    mail,
    plant,
    polls,
    product,
    surveys,
    web,
)
from landfall.plans.ingest import Mode, SourceTable
from landfall.plans.loads import SyncJob
from landfall.sinks.tables import Warehouse
from landfall.sources.landing import read_landing
from landfall.sources.pages import filter_by_endpoint

Reader = Callable[[], DataFrame]

# Tables derived from multiple endpoints or nesting levels, mapped to their job and key columns.
_DERIVED: dict[str, tuple[SyncJob, Sequence[str]]] = {
    **{
        f"chat.{name}": (chat.MESSAGES, chat.ORDER.keys) for name in chat.MESSAGE_TABLES
    },
    "code.reviews": (code.REVIEWS, ("account", "parent_key", "position")),
    "historian.current_values": (historian.CURRENT_VALUES, (TAG,)),
    "imaging.instances": (imaging.INSTANCES, (imaging.INSTANCE,)),
    "imaging.series": (imaging.INSTANCES, (imaging.SERIES,)),
    **{
        junction.table: (junction.job, ("account", "parent_key", "id"))
        for junction in leads.JUNCTIONS
    },
    **{
        listing.table: (listing.job, ("account", "id"))
        for listing in (mail.LABELS, mail.DRAFTS)
    },
    "mail.settings": (mail.SETTINGS, ("account",)),
    "mail.threads": (mail.THREADS, mail.THREAD),
    "mail.threads_messages": (mail.THREADS, (*mail.THREAD, "chunk")),
    "polls.pages": (polls.QUESTIONS, ("survey_id", "survey_page_id")),
    "polls.questions": (polls.QUESTIONS, polls.QUESTION),
}


def _cdc_source_table(
    reader: Reader,
    order: ChangeOrder,
    deleted_when: str | None = None,
    deleted_at: str | None = None,
) -> SourceTable:
    mode = Mode.CDC_WITH_DELETES if deleted_when else Mode.CDC
    return SourceTable(
        reader, mode, order.keys, order.sequence, order.ties, deleted_when, deleted_at
    )


def _derived_tables(spark: SparkSession, landing: str) -> dict[str, SourceTable]:
    """Expose each derived table as a snapshot source that its job builds from all landed data."""

    @cache
    def run_staging_job(job: SyncJob) -> Warehouse:
        return job.run_fresh(spark, landing)

    def read_with_rejects(job: SyncJob, table: str) -> DataFrame:
        rejects = run_staging_job(job).table(f"{job.name}_rejects").stored()
        return union_by_name(
            [
                run_staging_job(job).read(table),
                rejects and rejects.withColumnRenamed("record", RAW),
            ]
        )

    return {
        table: SourceTable(partial(read_with_rejects, job, table), Mode.SNAPSHOT, keys)
        for table, (job, keys) in _DERIVED.items()
    }


def source_tables(spark: SparkSession, landing: str) -> dict[str, SourceTable]:
    """Return the typed landing tables under their own names, and the pack tables as `PACK.TABLE`."""

    def make_reader(
        name: str, parse: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> Reader:
        return lambda: parse(read_landing(spark, landing, name))

    make_page_reader = partial(make_reader, "api_pages")
    make_export_reader = partial(make_reader, "export_files")
    typed_tables = {
        "crm_records": _cdc_source_table(
            make_reader("crm_records"), crm.ORDER, "archived", crm.DELETED_AT
        ),
        "chat_messages": _cdc_source_table(
            make_reader("chat_messages"), chat.ORDER, chat.DELETED_WHEN, chat.DELETED_AT
        ),
        "poll_responses": _cdc_source_table(make_reader("poll_responses"), polls.ORDER),
        "roster_snapshots": SourceTable(
            make_reader("roster_snapshots"),
            Mode.SNAPSHOT,
            chat.ROSTER_KEYS,
            "snapshot_no",
            allowed={"entity": chat.ROSTER_TABLES},
        ),
        "event_frames": SourceTable(
            make_reader("event_frames"),
            Mode.APPEND,
            keys=("frame_webid", "start_time"),
            sequence="start_time",
            ties=("delivery_id",),
        ),
    }
    parsed_tables = {
        "crm.objects": _cdc_source_table(
            make_reader("crm_records", crm.typed_changes), crm.ORDER, DELETED
        ),
        "grid.load": SourceTable(
            make_reader("grid_load", grid.hours), Mode.APPEND, sequence="load_time"
        ),
        "historian.readings": SourceTable(
            make_reader("sensor_readings", historian.checked),
            Mode.APPEND,
            **vars(historian.CORRECTIONS),
        ),
        "imaging.studies": _cdc_source_table(
            make_page_reader(imaging.study_records), imaging.STUDY_ORDER
        ),
        "leads.leads": _cdc_source_table(
            make_page_reader(leads.lead_changes), leads.ORDER, DELETED
        ),
        "mail.messages": _cdc_source_table(
            make_page_reader(mail.message_changes), mail.ORDER, DELETED
        ),
        "polls.responses": _cdc_source_table(
            make_reader("poll_responses", polls.cleaned), polls.ORDER
        ),
        "product.events": _cdc_source_table(
            make_reader("event_lines", product.events), product.EVENT_ORDER
        ),
        "product.profiles": replace(
            _cdc_source_table(
                make_page_reader(product.profiles), product.PROFILE_ORDER
            ),
            sequence_optional=True,
        ),
        "surveys.responses": SourceTable(
            make_export_reader(surveys.listed_responses),
            Mode.APPEND,
            keys=("response_id",),
            sequence="recorded_date",
            ties=("file_id", "position"),
        ),
        web.TRAFFIC.table: _cdc_source_table(
            make_page_reader(
                lambda df: web.TRAFFIC.rows(
                    filter_by_endpoint(df, web.TRAFFIC.endpoint)
                )
            ),
            web.TRAFFIC.order,
        ),
    }
    report_tables = {
        f"attribution.{kind}": _cdc_source_table(
            make_export_reader(partial(attribution.keyed_rows, kind=kind)),
            attribution.ORDER,
        )
        for kind in attribution.REPORT_KINDS
    }
    snapshot_specs = {
        "historian.hierarchy": ("plant_assets", plant.hierarchy, ["webid"]),
        "historian.links": ("plant_assets", plant.links, ["webid", "rel"]),
        "historian.point_types": (
            "plant_assets",
            plant.point_types,
            ["point_type", "engineering_units"],
        ),
        "historian.frame_elements": (
            "event_frames",
            plant.frame_elements,
            ["frame_webid", "element_webid"],
        ),
    } | {
        f"web.{name}": ("web_hits", partial(run_report, report=report), report.keys)
        for name, report in web.PRESETS.items()
    }
    snapshot_tables = {
        name: SourceTable(make_reader(source, transform), Mode.SNAPSHOT, keys)
        for name, (source, transform, keys) in snapshot_specs.items()
    }
    resource_tables = {
        resource.table: resource.as_source(make_reader(resource.landing))
        for pack in PACKS.values()
        for resource in pack.resources
    }
    return (
        typed_tables
        | parsed_tables
        | report_tables
        | snapshot_tables
        | resource_tables
        | _derived_tables(spark, landing)
    )
