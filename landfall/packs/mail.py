"""Mailbox ingestion: messages, deletes from the history log, threads and settings."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.basics import ceil_div, or_default
from landfall.functions.convert import read_as, read_fields
from landfall.functions.json import Json
from landfall.functions.scalars import to_long, to_whole_number
from landfall.functions.text import non_empty
from landfall.functions.times import from_epoch
from landfall.operators.changes import DELETED, ChangeOrder, build_change_feed
from landfall.operators.deletes import deletes_from_log
from landfall.operators.joins import salted_join, union_by_name, semi_join
from landfall.operators.ranking import first_per_group
from landfall.operators.rejects import RAW, REASON, flag_missing, is_rejected
from landfall.operators.reshape import flatten_fields, snake_case_columns
from landfall.plans.loads import Load, SyncJob
from landfall.plans.packs import Pack
from landfall.plans.resources import Resource
from landfall.sinks.tables import Transform
from landfall.sources.landing import SYNC_RUN
from landfall.sources.pages import (
    PAGE_ORDER,
    RECORD,
    filter_by_endpoint,
    get_complete_listings,
    find_page_gaps,
    parse_page_bodies,
    explode_records,
)

ORDER = ChangeOrder(("account", "message_id"), "history_id", ("page_id",))
THREAD = ["account", "thread_id"]
MESSAGES_PER_CHUNK = 1000

_MILLISECOND = timedelta(milliseconds=1)
_PART = """
    partId string, mimeType string, filename string,
    headers array<struct<name string, value string>>, body struct<attachmentId string, data string>"""
_PAYLOAD = f"struct<{_PART}, parts array<struct<{_PART}, parts string>>>"
CONTENT_FIELDS = {
    "size_estimate": ("bigint", "sizeEstimate"),
    "payload": (_PAYLOAD, "payload"),
}
# Schemas of the mailbox settings sections, each of which is fetched separately.
SETTINGS_SECTIONS = {
    "autoForwarding": "enabled boolean, emailAddress string, disposition string",
    "imap": "enabled boolean, autoExpunge boolean, expungeBehavior string",
    "pop": "accessWindow string, disposition string",
    "language": "displayLanguage string",
    "vacation": "enableAutoReply boolean, responseSubject string, responseBodyPlainText string",
}


def message_versions(
    pages: DataFrame, extra_fields: Mapping | None = None
) -> DataFrame:
    """Return one row per fetched message, plus a rejected row for each skipped page."""
    sent_at = from_epoch(to_long(RECORD["internalDate"].text), _MILLISECOND)
    fields = {
        "message_id": ("string", "id"),
        "thread_id": ("string", "threadId"),
        "label_ids": ("array<string>", "labelIds"),
        "snippet": ("string", "snippet"),
        **(extra_fields or {}),
    }
    return parse_page_bodies(filter_by_endpoint(pages, "mail/message")).select(
        "*",
        to_whole_number(RECORD["historyId"].text).alias("history_id"),
        sent_at.alias("internal_date"),
        *flatten_fields(RECORD, fields),
    )


def history_mentions(pages: DataFrame, change_type: str) -> DataFrame:
    """Return the history log's message references for `change_type`, such as `messagesDeleted`.

    The sequence number is the history record's ID, falling back to the page's `historyId`.
    """
    bodies = parse_page_bodies(filter_by_endpoint(pages, "mail/history"))
    records = explode_records(
        bodies.withColumn("history_id", RECORD["historyId"].text), "history"
    )
    sequence = to_whole_number(F.coalesce(RECORD["id"].text, "history_id"))
    message_refs = records.withColumn("history_id", sequence).withColumn(
        RAW, F.explode_outer(RECORD[change_type].items)
    )
    message = RECORD["message"]
    return message_refs.where(F.isnotnull(RAW) | is_rejected(message_refs)).withColumns(
        {"message_id": message["id"].text, "thread_id": message["threadId"].text}
    )


def message_changes(pages: DataFrame) -> DataFrame:
    """Combine fetched messages and history log deletes into a single change feed."""
    delete_events = flag_missing(
        history_mentions(pages, "messagesDeleted"), *ORDER.required
    )
    per_run_order = replace(ORDER, keys=(*ORDER.keys, "sync_run"))
    deletes = union_by_name(
        [
            deletes_from_log(delete_events, per_run_order),
            delete_events.where(is_rejected(delete_events)),
        ]
    )
    return build_change_feed(message_versions(pages, CONTENT_FIELDS), deletes)


def _resolve_message_state(rows: DataFrame) -> DataFrame:
    """Return each message's latest version, its earliest delete, and whether it is currently deleted.

    Both are kept because a late-arriving page may show that the delete preceded the version.
    """
    value_cols = [
        name
        for name in rows.columns
        if name not in (*ORDER.keys, "deleted_in", DELETED)
    ]
    state = rows.groupBy(*ORDER.keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(ORDER.sequence, *ORDER.ties)).alias(
            "version"
        ),
        F.min("deleted_in").alias("deleted_in"),
    )
    is_deleted = (
        "version.history_id IS NULL OR (deleted_in >= version.history_id) IS TRUE"
    )
    return state.selectExpr(
        *ORDER.keys, "version.*", "deleted_in", f"{is_deleted} AS {DELETED}"
    )


def _merge_messages(
    load: Load, table: str, extra_fields: Mapping | None = None
) -> DataFrame:
    """Start merging the load's messages and deletes into `table`, and return those changes."""
    versions = load.accept(message_versions(load.rows, extra_fields), *ORDER.required)
    delete_events = load.accept(
        history_mentions(load.rows, "messagesDeleted"), *ORDER.required
    )
    deletes = deletes_from_log(delete_events, ORDER).withColumnRenamed(
        ORDER.sequence, "deleted_in"
    )
    changes = union_by_name([versions, deletes])
    load.merge(table, changes, ORDER.keys, _resolve_message_state)
    load.advance_cursors(
        union_by_name([versions, delete_events]),
        ORDER.sequence,
        ["account"],
        gaps=find_page_gaps(load.rows),
    )
    return changes


def _load_messages(load: Load) -> None:
    _merge_messages(load, load.job, CONTENT_FIELDS)


def summarize_threads(messages: DataFrame) -> DataFrame:
    """Return each thread's `message_count` and its latest message's `history_id` and `snippet`."""
    latest = F.max(F.struct("history_id", "message_id", "snippet"))
    return (
        messages.dropna(subset=["thread_id"])
        .groupBy(*THREAD)
        .agg(
            F.count("*").alias("message_count"),
            *(latest[name].alias(name) for name in ("history_id", "snippet")),
        )
    )


def chunk_thread_messages(
    messages: DataFrame, chunk_size: int = MESSAGES_PER_CHUNK
) -> DataFrame:
    """Hash-bucket each thread into `messages` arrays of about `chunk_size`, with chunks numbered from 0."""
    messages = messages.dropna(subset=["thread_id"])
    chunk_counts = messages.groupBy(*THREAD).agg(
        ceil_div(F.count("*"), chunk_size).alias("chunks")
    )
    chunk_id = F.pmod(F.xxhash64("message_id"), or_default("chunks", 1))
    message_struct = F.struct(
        "history_id", "message_id", "internal_date", "label_ids", "snippet"
    )
    return (
        salted_join(messages, chunk_counts.where("chunks > 1"), THREAD, ["message_id"])
        .groupBy(*THREAD, chunk_id.alias("chunk"))
        .agg(F.sort_array(F.collect_list(message_struct)).alias("messages"))
    )


def _load_threads(load: Load) -> None:
    """Update thread summaries in the job's table and nested thread messages in `JOB_messages`."""
    members_table = load.warehouse.table(f"{load.job}_members")
    affected = _merge_messages(load, f"{load.job}_members")
    load.wait()
    if (
        previous := members_table.stored(
            load.number, members_table.changed_after(load.number - 1)
        )
    ) is not None:
        affected = union_by_name([affected, semi_join(previous, affected, ORDER.keys)])
    load.update(
        load.job,
        affected,
        THREAD,
        lambda scope: summarize_threads(scope.among(members_table.read())),
    )
    load.update(
        f"{load.job}_messages",
        affected,
        THREAD,
        lambda scope: chunk_thread_messages(scope.among(members_table.read())),
    )


def _load_settings(load: Load) -> None:
    """Pivot the latest valid page of each settings section into one row per requested mailbox."""
    bodies = parse_page_bodies(load.rows)
    section_cols = {
        name: F.when(
            (F.col("parent_key") == name) & F.isnull(REASON),
            F.struct("sync_run", "page_id", read_as(RECORD, schema).alias("value")),
        )
        for name, schema in SETTINGS_SECTIONS.items()
    }
    valid_rows = load.accept(bodies.withColumns(section_cols)).select(
        "account", *section_cols
    )

    def get_latest_settings(rows: DataFrame) -> DataFrame:
        return rows.groupBy("account").agg(
            *(F.max(name).alias(name) for name in section_cols)
        )

    load.merge(
        load.job,
        union_by_name([valid_rows, load.rows.select("account")]),
        ["account"],
        get_latest_settings,
    )


_MESSAGE_PAGES = "endpoint IN ('mail/message', 'mail/history')"
MESSAGES = SyncJob("mail.messages", _load_messages, "api_pages", _MESSAGE_PAGES)
THREADS = SyncJob("mail.threads", _load_threads, "api_pages", _MESSAGE_PAGES)
SETTINGS = SyncJob(
    "mail.settings", _load_settings, "api_pages", "endpoint = 'mail/settings'"
)


@dataclass(frozen=True)
class DetailedListing:
    """A listing whose entries are each enriched by a detail request from the same sync run.

    If the detail request failed, the listed record is used instead, unless `needs_detail` is set.
    If a listing page has no response, the mailbox's previous listing is retained.
    """

    name: str
    detail_endpoint: str
    schema: str
    needs_detail: bool = False
    reshape: Transform = lambda entries: entries

    @property
    def table(self) -> str:
        """The target table name."""
        return f"mail.{self.name}"

    @property
    def job(self) -> SyncJob:
        """The sync job that loads the target table."""
        predicate = f"endpoint IN ('mail/{self.name}', '{self.detail_endpoint}')"
        return SyncJob(self.table, self._load, "listing_pages", predicate)

    def _load(self, load: Load) -> None:
        list_pages, detail_pages = (
            parse_page_bodies(filter_by_endpoint(load.rows, e))
            for e in (f"mail/{self.name}", self.detail_endpoint)
        )
        entry_keys = ["account", SYNC_RUN, "id"]
        listings = load.keep(get_complete_listings(list_pages, ["account"]))
        entry_cols = {"id": non_empty(RECORD["id"].text), "listed": F.col(RAW)}
        entries = load.accept(
            explode_records(list_pages, self.name).withColumns(entry_cols), "id"
        )
        responses = load.accept(
            detail_pages.withColumns({"id": F.col("parent_key"), "detail": F.col(RAW)})
        )
        details = first_per_group(responses, entry_keys, [F.desc("page_id")]).select(
            *entry_keys, "detail"
        )

        deduplicated = first_per_group(
            entries, entry_keys, list(map(F.desc, PAGE_ORDER))
        )
        current = salted_join(
            deduplicated, listings, listings.columns, ["id"], "left_semi"
        ).join(details, entry_keys, "left")
        if self.needs_detail:
            current = load.accept(current, "detail")
        fields = read_fields(Json(F.coalesce("detail", "listed")), self.schema)
        parsed = current.select(
            "*", F.isnotnull("detail").alias("has_detail"), *fields
        ).drop("detail", "listed")
        order = ChangeOrder(("account", "id"), SYNC_RUN, PAGE_ORDER)
        load.relist(
            self.table, self.reshape(snake_case_columns(parsed)), order, listings
        )


def _with_sent_time(drafts: DataFrame) -> DataFrame:
    return drafts.withColumn(
        "internal_date", from_epoch(F.col("message.internal_date"), _MILLISECOND)
    )


LABELS = DetailedListing(
    "labels",
    "mail/label",
    """
    name string, type string, labelListVisibility string, messageListVisibility string,
    messagesTotal bigint, messagesUnread bigint, threadsTotal bigint, threadsUnread bigint,
    color struct<textColor string, backgroundColor string>""",
)
DRAFTS = DetailedListing(
    "drafts",
    "mail/draft",
    f"""
    message struct<id string, threadId string, labelIds array<string>, snippet string,
        internalDate bigint, sizeEstimate bigint, payload {_PAYLOAD}>""",
    needs_detail=True,
    reshape=_with_sent_time,
)


def _listing_resource(name: str, listed: str | None, key: str, fields: str) -> Resource:
    settings = {
        "keys": ("account", key),
        "keep_record": True,
        "landing": "listing_pages",
    }
    return Resource(
        f"mail.{name}", f"mail/{name}", f"{key} string, {fields}", listed, **settings
    )


RESOURCES = (
    _listing_resource(
        "filters",
        "filter",
        "id",
        "criteria map<string, string>, action map<string, string>",
    ),
    _listing_resource(
        "profile",
        None,
        "emailAddress",
        "messagesTotal bigint, threadsTotal bigint, historyId bigint",
    ),
    _listing_resource(
        "send_as",
        "sendAs",
        "sendAsEmail",
        """
        displayName string, replyToAddress string, signature string, isPrimary boolean,
        isDefault boolean, verificationStatus string""",
    ),
    _listing_resource(
        "delegates", "delegates", "delegateEmail", "verificationStatus string"
    ),
    _listing_resource(
        "forwarding_addresses",
        "forwardingAddresses",
        "forwardingEmail",
        "verificationStatus string",
    ),
)

PACK = Pack("mail", [MESSAGES, THREADS, SETTINGS, LABELS.job, DRAFTS.job], RESOURCES)
