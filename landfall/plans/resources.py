"""Declarative definitions of tables that each load the records of one API endpoint."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.convert import read_fields
from landfall.functions.json import Json, keep_number_text
from landfall.functions.text import snake_case, snake_case_name
from landfall.operators.changes import ChangeOrder, build_change_feed, drop_tombstones
from landfall.operators.joins import salted_join, union_by_name
from landfall.operators.rejects import RAW, drop_rejected, flag_missing, is_rejected
from landfall.operators.reshape import add_lineage_columns
from landfall.operators.snapshots import get_latest_listings
from landfall.plans.ingest import Mode, SourceTable
from landfall.plans.loads import Load, SyncJob
from landfall.sinks.tables import Transform
from landfall.sources.landing import SYNC_RUN
from landfall.sources.pages import (
    PAGE_ORDER,
    RECORD,
    VERBATIM_RECORD,
    RecordSelector,
    filter_by_endpoint,
    get_complete_listings,
    parse_page_bodies,
    get_failed_requests,
    explode_records,
)


@dataclass(frozen=True)
class Resource:
    """Configuration for loading the response pages of an `endpoint` into a `table`.

    Attributes:
        schema: A DDL schema of the fields to extract as typed columns.
        listed: Selects the records in a response body; None if the body is a single record.
        mode: `cdc` keeps the record with the greatest `cursor` per key, `snapshot` keeps the latest
            listing of each `scope`, and `append` keeps all records.
        cursor: The timestamp field that orders record versions and determines, per scope, where
            the next extraction starts. It does not advance while the scope has a failed page request.
        scope: Columns that identify an independently extracted subset. Any that are missing from
            the pages are populated from `parent_key`.
        cursor_unit: Converts the cursor timestamp to the format that the service expects.
        caps_cursor: Whether to cap the cursor at the start time of the load that advances it.
        reshape: A transform that adds or changes columns, with access to the full record.
        keep_record: Whether to store the full record in the variant column `record`, so that fields
            outside the schema can be queried by path.
        landing: The landing table that contains the pages.
        rewrite: Preprocesses the body text before parsing. With `keep_number_text`, numbers read
            as strings keep their original formatting, and `reshape` must read `VERBATIM_RECORD`.
        review: A transform that rejects, accepts or drops parsed pages using service-specific rules.
        complete_only: Whether to ignore a listing with a failed page request and keep the previous one.
    """

    table: str
    endpoint: str
    schema: str | None
    listed: RecordSelector | None = ""
    mode: Literal["cdc", "snapshot", "append"] = "snapshot"
    keys: Sequence[str] = ("account", "id")
    cursor: str | None = None
    ties: Sequence[str] = PAGE_ORDER
    scope: Sequence[str] = ("account",)
    cursor_unit: Callable[[Column], Column] = F.lit
    caps_cursor: bool = True
    reshape: Transform | None = None
    keep_record: bool = False
    landing: str = "api_pages"
    rewrite: Callable[[str], Column] = F.col
    review: Transform | None = None
    complete_only: bool = False

    def __post_init__(self) -> None:
        if self.mode == "cdc" and self.cursor is None:
            raise ValueError(f"{self.table} needs a cursor to order its changes")
        if self.mode == "snapshot" and not set(self.scope) <= set(self.keys):
            raise ValueError(f"The keys of {self.table} must include its scope")

    @property
    def job(self) -> SyncJob:
        """The sync job that keeps the table up to date."""
        return SyncJob(
            self.table, self._load, self.landing, f"endpoint = '{self.endpoint}'"
        )

    def records(self, pages_df: DataFrame) -> DataFrame:
        """Parse the endpoint's pages into typed records, with one rejected row per skipped page."""
        record = VERBATIM_RECORD if self.rewrite is keep_number_text else RECORD
        records_df = explode_records(self._bodies(pages_df), self.listed)
        if self.schema:
            records_df = records_df.select("*", *read_fields(record, self.schema))
        if self.reshape:
            records_df = self.reshape(records_df)
        if record is VERBATIM_RECORD:
            records_df = records_df.withColumn(RAW, F.try_parse_json(record.json_text))
        return (
            records_df.withColumn("record", F.col(RAW))
            if self.keep_record
            else records_df
        )

    def as_source(self, read_pages: Callable[[], DataFrame]) -> SourceTable:
        """Return the resource as a `SourceTable` for `ingest`, whose spec may override the keys or mode."""

        def read_records() -> DataFrame:
            pages_df = filter_by_endpoint(read_pages(), self.endpoint)
            if self.mode != Mode.SNAPSHOT:
                return self.records(pages_df)
            flagged_df = flag_missing(self.records(pages_df), *self.keys)
            listings_df = self._listings(pages_df)
            changes_df = build_change_feed(
                self._within(drop_rejected(flagged_df), listings_df), listings_df
            )
            latest_df = drop_tombstones(
                get_latest_listings(
                    changes_df, self.scope, ChangeOrder(self.keys, SYNC_RUN, self.ties)
                )
            )
            return union_by_name([latest_df, flagged_df.where(is_rejected(flagged_df))])

        sequence = None if self.mode == Mode.SNAPSHOT else self.cursor
        return SourceTable(
            read_records,
            Mode(self.mode),
            self.keys,
            sequence,
            self.ties,
            as_version=self._as_version,
        )

    def _as_version(self, records_df: DataFrame) -> DataFrame:
        """Drop the cursor field from `record` so that cursor-only changes do not create history versions."""
        if not (self.keep_record and self.cursor):
            return records_df
        cursor_field = snake_case_name(self.cursor)
        other_fields = F.map_filter(
            Json("record").entries, lambda key, _: snake_case(key) != cursor_field
        )
        return records_df.withColumn("record", F.to_variant_object(other_fields))

    def _bodies(self, pages_df: DataFrame) -> DataFrame:
        bodies_df = parse_page_bodies(pages_df, self.rewrite("body"))
        return self.review(bodies_df) if self.review else bodies_df

    def _scoped_bodies(self, pages_df: DataFrame) -> DataFrame:
        missing_cols = {
            name: F.col("parent_key")
            for name in self.scope
            if name not in pages_df.columns
        }
        return (
            self._bodies(pages_df).withColumns(missing_cols)
            if missing_cols
            else self._bodies(pages_df)
        )

    def _listings(self, pages_df: DataFrame) -> DataFrame:
        bodies_df = self._scoped_bodies(pages_df)
        if self.complete_only:
            return get_complete_listings(bodies_df, self.scope)
        return drop_rejected(bodies_df).select(*self.scope, SYNC_RUN)

    def _within(self, df: DataFrame, listings_df: DataFrame) -> DataFrame:
        if not self.complete_only:
            return df
        return salted_join(
            df, listings_df, listings_df.columns, self.keys, "left_semi", salts=4
        )

    def _load(self, load: Load) -> None:
        records_df = add_lineage_columns(
            self.records(load.rows), loaded_at=load.started_at
        )
        match self.mode:
            case "append":
                valid_df = load.accept(records_df)
                load.append(self.table, valid_df)
            case "cdc":
                valid_df = load.accept(records_df, *self.keys, self.cursor)
                load.upsert(
                    self.table, valid_df, ChangeOrder(self.keys, self.cursor, self.ties)
                )
            case "snapshot":
                listings_df = load.keep(self._listings(load.rows))
                valid_df = self._within(
                    load.accept(records_df, *self.keys), listings_df
                )
                load.relist(
                    self.table,
                    valid_df,
                    ChangeOrder(self.keys, SYNC_RUN, self.ties),
                    listings_df,
                )
        if self.cursor:
            position, cap = map(
                self.cursor_unit, (F.col(self.cursor), F.lit(load.started_at))
            )
            failed_requests_df = get_failed_requests(self._scoped_bodies(load.rows))
            load.advance_cursors(
                valid_df,
                position,
                self.scope,
                cap if self.caps_cursor else None,
                failed_requests_df,
            )
