"""Medical imaging archive pack: DICOM studies, series, instances and image files."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.json import Json
from landfall.functions.scalars import matches, to_whole_number
from landfall.functions.text import non_empty
from landfall.functions.times import compact_date
from landfall.operators.changes import ChangeOrder, get_latest_changes
from landfall.operators.joins import inherit_from_parents, union_by_name, semi_join
from landfall.operators.rejects import RAW
from landfall.operators.reshape import add_lineage_columns
from landfall.plans.loads import Load, SyncJob
from landfall.plans.packs import Landing, Pack
from landfall.sinks.blobs import write_blobs
from landfall.sinks.layouts import PartitionLayout
from landfall.sinks.tables import Table, AffectedKeys, Warehouse
from landfall.sources.pages import (
    PAGE_ORDER,
    RECORD,
    filter_by_endpoint,
    find_page_gaps,
    extract_page_records,
)

STUDY = "study_instance_uid"
SERIES = "series_instance_uid"
INSTANCE = "sop_instance_uid"
STUDY_ORDER = ChangeOrder((STUDY,), "study_date", PAGE_ORDER)

# Maps each output column to its DICOM tag and value type.
TAGS = {
    "sop_class_uid": ("00080016", "text"),
    INSTANCE: ("00080018", "text"),
    "study_date": ("00080020", "text"),
    "series_date": ("00080021", "date"),
    "content_date": ("00080023", "date"),
    "study_time": ("00080030", "text"),
    "content_time": ("00080033", "text"),
    "accession_number": ("00080050", "text"),
    "modality": ("00080060", "text"),
    "modalities": ("00080061", "list"),
    "study_description": ("00081030", "text"),
    "series_description": ("0008103E", "text"),
    "patient_name": ("00100010", "name"),
    "patient_id": ("00100020", "text"),
    "body_part_examined": ("00180015", "text"),
    STUDY: ("0020000D", "text"),
    SERIES: ("0020000E", "text"),
    "series_number": ("00200011", "integer"),
    "instance_number": ("00200013", "integer"),
    "series_count": ("00201206", "integer"),
    "instance_count": ("00201208", "integer"),
}
COLUMNS = {
    "studies": (
        STUDY,
        "study_date",
        "study_time",
        "accession_number",
        "patient_id",
        "patient_name",
        "study_description",
        "modalities",
        "series_count",
        "instance_count",
    ),
    "series": (
        SERIES,
        STUDY,
        "study_date",
        "series_date",
        "series_number",
        "series_description",
        "modality",
        "body_part_examined",
    ),
    "instances": (
        INSTANCE,
        SERIES,
        STUDY,
        "study_date",
        "sop_class_uid",
        "instance_number",
        "content_date",
        "content_time",
    ),
    "metadata": (INSTANCE,),
}
# DICOM person name component groups, in order of preference.
NAME_GROUPS = ("Alphabetic", "Ideographic", "Phonetic")
# File extension for each download type.
FILE_ENDINGS = {"image_full": ".dcm", "image_frame": ".jpg"}

_UID = r"[0-9]++(?:\.[0-9]++)*+"


def tag_values(record: Json, tag: str) -> Json:
    """Return a tag's `Value` array. Archives may use uppercase or lowercase tag keys."""
    if tag.upper() == tag.lower():
        return record[tag]["Value"]
    return Json(F.coalesce(record[tag.upper()].value, record[tag.lower()].value))[
        "Value"
    ]


def _tag_column(values: Json, kind: str) -> Column:
    first = values[0]
    match kind:
        case "integer":
            return to_whole_number(first.text)
        case "date":
            return compact_date(first.text)
        case "list":
            return F.when(first.is_present, values.text_items)
        case "name":
            preferred_name = F.coalesce(
                *(non_empty(first[group].text) for group in NAME_GROUPS)
            )
            return F.when(first.is_object, preferred_name).otherwise(
                non_empty(first.text)
            )
    return non_empty(first.text)


def project_tags(record: Json, tags: Mapping[str, tuple[str, str]]) -> list[Column]:
    """Extract named, typed columns from a record keyed by DICOM tag."""
    return [
        _tag_column(tag_values(record, tag), kind).alias(name)
        for name, (tag, kind) in tags.items()
    ]


def parse_tagged_records(
    pages: DataFrame, level: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Parse one level's records, adding the source archive as lineage. `study_date` remains a string."""
    records = extract_page_records(filter_by_endpoint(pages, f"imaging/{level}"))
    columns = project_tags(
        RECORD, {name: TAGS[name] for name in names or COLUMNS[level]}
    )
    return add_lineage_columns(
        records.select("*", *columns), connection_name=F.col("account")
    )


def delivery_order(uid_col: str) -> ChangeOrder:
    """Return the ordering that keeps the last delivered record for each UID."""
    return ChangeOrder((uid_col,), "page_id", ("position",))


def _parse_study_date(records: DataFrame) -> DataFrame:
    return records.withColumn("study_date", compact_date(F.col("study_date")))


def enrich_series_from_studies(series: DataFrame, studies: DataFrame) -> DataFrame:
    """Fill in missing study UIDs and dates from the parent study, dropping series with an unknown study."""
    return inherit_from_parents(
        series, studies, ("parent_key", STUDY), [STUDY, "study_date"], [SERIES]
    )


def get_series_ancestry(series: DataFrame, studies: DataFrame) -> DataFrame:
    """Return each series that has a known parent study, with that study's UID and date."""
    null_string = F.lit(None).cast("string")
    series_keys = series.select(
        SERIES, "parent_key", null_string.alias(STUDY), null_string.alias("study_date")
    )
    return enrich_series_from_studies(series_keys, studies)


def with_ancestors(instances: DataFrame, ancestry: DataFrame) -> DataFrame:
    """Fill in each instance's missing parent UIDs and study date from `get_series_ancestry` output.

    Instances with an unknown series or study are dropped.
    """
    inherited_cols = [SERIES, STUDY, "study_date"]
    return _parse_study_date(
        inherit_from_parents(
            instances, ancestry, ("parent_key", SERIES), inherited_cols, PAGE_ORDER
        )
    )


def study_records(pages: DataFrame) -> DataFrame:
    """Parse all study records into typed columns."""
    return _parse_study_date(parse_tagged_records(pages, "studies"))


def _load_studies(load: Load) -> None:
    studies = load.accept(study_records(load.rows), *STUDY_ORDER.required)
    load.upsert(load.job, studies, STUDY_ORDER)
    load.advance_cursors(
        studies,
        "study_date",
        ["account"],
        load.started_at.date(),
        find_page_gaps(load.rows),
    )


def _load_instances(load: Load) -> None:
    """Stage the records for each level, then derive the series and instance tables from them.

    An instance may arrive before its series or metadata, so records are staged as received.
    Only rows affected by this load are recomputed; for other instances, only the two ID columns are read.
    """
    new_studies = load.accept(
        parse_tagged_records(load.rows, "studies", [STUDY, "study_date"]), STUDY
    )
    new_series = load.accept(parse_tagged_records(load.rows, "series"), SERIES)
    new_instances = load.accept(parse_tagged_records(load.rows, "instances"), INSTANCE)
    metadata_records = parse_tagged_records(load.rows, "metadata").withColumn(
        "metadata", F.col(RAW)
    )
    new_metadata = load.accept(metadata_records, INSTANCE)
    load.upsert("imaging.listed.studies", new_studies, delivery_order(STUDY))
    load.upsert("imaging.listed.series", new_series, delivery_order(SERIES))
    load.upsert("imaging.listed.metadata", new_metadata, delivery_order(INSTANCE))
    load.append("imaging.listed.instances", new_instances, PartitionLayout([INSTANCE]))
    load.wait()

    studies, series, instances, metadata = (
        load.warehouse.table(f"imaging.listed.{level}")
        for level in ("studies", "series", "instances", "metadata")
    )
    ancestry = load.keep(get_series_ancestry(series.read(), studies.read()))

    def filter_by_parents(
        children: Table, parents: DataFrame, uid_col: str
    ) -> DataFrame:
        return semi_join(
            children.read(),
            parents.selectExpr(f"{uid_col} AS parent_key"),
            ["parent_key"],
        )

    def recompute_series(affected_keys: AffectedKeys) -> DataFrame:
        return _parse_study_date(
            enrich_series_from_studies(affected_keys.of(series), studies.read())
        )

    def recompute_instances(affected_keys: AffectedKeys) -> DataFrame:
        valid_instances = with_ancestors(affected_keys.of(instances), ancestry).dropna(
            subset=["study_date"]
        )
        latest = get_latest_changes(
            valid_instances, ChangeOrder((INSTANCE,), "study_date", PAGE_ORDER)
        )
        return latest.join(
            affected_keys.of(metadata).select(INSTANCE, "metadata"), INSTANCE, "left"
        )

    affected_series = union_by_name(
        [new_series, filter_by_parents(series, new_studies, STUDY)]
    )
    affected_instances = union_by_name(
        [
            new_instances,
            new_metadata,
            filter_by_parents(instances, affected_series, SERIES),
        ]
    )
    load.update(load.job, affected_instances, [INSTANCE], recompute_instances)
    load.update("imaging.series", affected_series, [SERIES], recompute_series)
    valid_new_instances = with_ancestors(new_instances, ancestry).dropna(
        subset=["study_date"]
    )
    load.reject(
        new_instances.join(
            valid_new_instances, ["account", "parent_key", *PAGE_ORDER], "left_anti"
        ),
        "unknown series or study, or no valid study date",
    )


def _load_files(load: Load, folder: str) -> None:
    """Write the highest-priority download for each instance, unless a higher-priority one was already written."""
    extension_map = F.create_map(
        *(F.lit(item) for pair in FILE_ENDINGS.items() for item in pair)
    )
    is_valid = matches("owner_key", f"{_UID}/{_UID}/{_UID}") & F.isnotnull("file_bytes")
    downloads = load.rows.select(
        "owner_key",
        "file_id",
        F.struct(
            is_valid.alias("usable"), F.expr("file_kind = 'image_full' AS full")
        ).alias("merit"),
        F.when(
            is_valid, F.concat("owner_key", extension_map[F.col("file_kind")])
        ).alias("relative_path"),
        F.when(is_valid, F.col("file_bytes")).alias("file_bytes"),
        F.lit(True).alias("is_new"),
    )
    order = ChangeOrder(("owner_key",), "merit", ("file_id",))
    existing = load.warehouse.table(load.job).stored(before=load.number)
    to_write = (
        get_latest_changes(union_by_name([downloads, existing]), order)
        .where("is_new")
        .select(downloads.columns)
    )
    written = write_blobs(
        to_write.drop("is_new"), folder, "relative_path", "file_bytes"
    )
    load.upsert(load.job, written if existing is None else load.keep(written), order)


def files_job(folder: str) -> SyncJob:
    """Build the job that writes `study/series/instance` files under `folder` and records their paths in a table."""
    if not folder:
        raise ValueError("Image files need an output folder")
    predicate = f"file_kind IN {tuple(FILE_ENDINGS)}"
    return SyncJob(
        "imaging.files", partial(_load_files, folder=folder), "export_files", predicate
    )


def write_files(landing: Landing, warehouse: Warehouse) -> None:
    """Run `files_job` with an output folder under the warehouse root."""
    files_job(f"{warehouse.root}/_files/imaging").run(
        landing("export_files"), warehouse
    )


STUDIES = SyncJob(
    "imaging.studies", _load_studies, "api_pages", "endpoint = 'imaging/studies'"
)
INSTANCES = SyncJob(
    "imaging.instances", _load_instances, "api_pages", "endpoint LIKE 'imaging/%'"
)

PACK = Pack("imaging", [STUDIES, INSTANCES], refreshes=[write_files])
