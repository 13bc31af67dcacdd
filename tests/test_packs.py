"""Test the source packs. The pages and messages built here are synthetic."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, MapType, StructType, TimestampType

from landfall.functions.convert import data_type
from landfall.operators.rejects import REASON, flag_missing
from landfall.packs import PACKS, chat, code, helpdesk, imaging, leads, mail, web
from landfall.queries import series, whole_packs
from landfall.sinks.destinations import read_stored_cursor
from landfall.sources.landing import read_landing
from tests.builders import at, make_landing_df, page, pages
from tests.compare import assert_rows, collect_rows

TIMESTAMP = "2024-03-10T00:00:00Z"


def _run_incrementally(job, df, warehouse, runs=(1, 2, 3)):
    for run in runs:
        job.run(df.where(F.col("sync_run") == run), warehouse)
        yield warehouse.read(job.name)


@pytest.mark.parametrize("pack", PACKS.values(), ids=PACKS)
def test_incremental_load_with_late_runs_matches_full_load(
    spark, small_landing, warehouse, other_warehouse, pack
):
    def run_full_and_incremental(job):
        source_df = read_landing(spark, small_landing, job.source).where(job.where)
        if not source_df.isEmpty():
            job.run(source_df, warehouse)
            job.run(source_df.where("sync_run IN (2, 3, 5)"), other_warehouse)
            job.run(source_df, other_warehouse)

    def serialize_rows(df):
        return df.select(F.to_json(F.struct(*sorted(set(df.columns) - {"loaded_at"}))))

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(run_full_and_incremental, pack.all_jobs))
    # Skip tables that describe individual loads rather than the source data.
    per_load_suffixes = (
        "_rejects",
        "code.reviews",
        "surveys.responses_cursors",
        "historian.signal_days",
    )
    table_names = [
        name
        for name in warehouse.names(pack.name)
        if not name.endswith(per_load_suffixes)
    ]
    assert table_names
    for name in table_names:
        assert_rows(
            serialize_rows(other_warehouse.read(name)),
            collect_rows(serialize_rows(warehouse.read(name))),
        )


def _append_to_landing(spark, source_dir, target_dir, condition):
    """Append the sample rows matching `condition` to the target landing directory."""
    for name in ("sensor_readings", "grid_load", "poll_responses", "crm_records"):
        read_landing(spark, source_dir, name).where(condition).write.mode(
            "append"
        ).parquet(f"{target_dir}/{name}.parquet")


@pytest.mark.parametrize(
    ("pack", "tables"),
    [
        (
            "historian",
            "interpolated hourly_summary calculated plot summary value_at_time recorded_at_time",
        ),
        ("grid", "daily_extremes monthly_energy"),
        ("polls", "choice_rollups number_rollups"),
    ],
)
def test_incremental_summaries_match_full_load_and_rerun_is_noop(
    spark, small_landing, warehouse, other_warehouse, tmp_path, pack, tables
):
    landing_dir = str(tmp_path / "landing")
    for runs in ((2, 3, 5), (1, 4, 6)):
        _append_to_landing(spark, small_landing, landing_dir, f"sync_run IN {runs}")
        PACKS[pack].run(landing_dir, other_warehouse)
    PACKS[pack].run(landing_dir, warehouse)
    for name in tables.split():
        full_load_df = warehouse.read(f"{pack}.{name}").drop("first_value")
        assert_rows(
            other_warehouse.read(f"{pack}.{name}").select(full_load_df.columns),
            collect_rows(full_load_df),
        )
        assert not full_load_df.isEmpty()
    files_before = sorted(Path(warehouse.root).rglob("*"))
    PACKS[pack].run(landing_dir, warehouse)
    assert sorted(Path(warehouse.root).rglob("*")) == files_before


def test_historian_pack_loads_all_landing_data(spark, small_landing):
    row_counts = dict(collect_rows(whole_packs.load_historian(spark, small_landing)))
    reading_count = read_landing(spark, small_landing, "sensor_readings").count()
    assert (
        row_counts["historian.readings"] + row_counts["historian.readings_rejects"]
        == reading_count
    )
    assert (
        row_counts["historian.hourly_summary"]
        == series.series_time_weighted(spark, small_landing).count()
    )
    assert (
        row_counts["historian.calculated"]
        == series.series_calculated(spark, small_landing).count()
    )
    assert all(
        row_counts[f"historian.{name}"]
        for name in ("hierarchy", "points", "lookup_rows", "value_at_time")
    )


def test_pack_skips_missing_landing_tables(warehouse, tmp_path):
    assert PACKS["historian"].run(str(tmp_path), warehouse) == []


def _make_example_value(kind):
    match kind:
        case StructType():
            return {field.name: _make_example_value(field.dataType) for field in kind}
        case ArrayType():
            return [_make_example_value(kind.elementType)]
        case MapType():
            return {"key": _make_example_value(kind.valueType)}
    return TIMESTAMP if isinstance(kind, TimestampType | DateType) else "1"


RESOURCES_WITH_SCHEMA = [
    resource
    for pack in PACKS.values()
    for resource in pack.resources
    if resource.schema and not callable(resource.listed)
]


@pytest.mark.parametrize(
    "resource", RESOURCES_WITH_SCHEMA, ids=lambda resource: resource.table
)
def test_resource_parses_record_matching_its_schema(spark, resource):
    body = _make_example_value(data_type(resource.schema))
    if "date_offset" in body:
        body |= {"date": "2024-03-10 00:00:00", "date_offset": "+01:00"}
    periods = {"year": "2024", "reference_date": "2024-03-10 00:00:00"}
    body |= {name: text for name, text in periods.items() if name in body}
    if resource.listed is not None:
        body = [body]
        for key in reversed(resource.listed.split(".") if resource.listed else []):
            body = {key: body}
    records_df = resource.records(
        pages(spark, page(resource.endpoint, body, account="o/r", parent_key="p"))
    )
    required_keys = [] if resource.mode == "append" else resource.keys
    (row,) = flag_missing(
        records_df, *required_keys, *filter(None, [resource.cursor])
    ).collect()
    assert [name for name, value in row.asDict().items() if value is None] == [REASON]


def test_empty_listing_clears_account_but_failed_listing_does_not(spark, warehouse):
    def make_campaigns_page(run, account, *ids, **columns):
        body = {"data": [{"id": key, "extra": 7} for key in ids]}
        return page("leads/campaigns", body, sync_run=run, account=account, **columns)

    pages_df = pages(
        spark,
        *(
            make_campaigns_page(1, account, "old")
            for account in ("emptied", "failed", "renewed")
        ),
        make_campaigns_page(2, "emptied"),
        make_campaigns_page(2, "failed", "new", http_status=500),
        make_campaigns_page(2, "renewed", "new", "new", None),
    )
    *_, result_df = _run_incrementally(leads.CAMPAIGNS.job, pages_df, warehouse, (2, 1))
    assert_rows(
        result_df.select("account", "id", F.variant_get("record", "$.extra", "int")),
        [("failed", "old", 7), ("renewed", "new", 7)],
    )
    reasons_df = warehouse.read("leads.campaigns_rejects").select(REASON)
    assert_rows(reasons_df, [("HTTP status 500",), ("missing or unreadable id",)])


def test_comment_fields_override_event_fields_even_when_null(spark, warehouse):
    child_events = [
        {"event_type": "Comment"},
        {"event_type": "Comment", "id": 2, "ticket_id": None},
        {"id": 3},
    ]
    event = {
        "id": 1,
        "ticket_id": 9,
        "updated_at": TIMESTAMP,
        "child_events": child_events,
    }
    endpoint = helpdesk.COMMENTS.endpoint
    pages_df = pages(
        spark, page(endpoint, {"ticket_events": [event]}), page(endpoint, '{"ticket')
    )
    helpdesk.COMMENTS.job.run(pages_df, warehouse)
    assert_rows(
        warehouse.read("helpdesk.comments").select("id", "ticket_id"),
        [(1, 9), (2, None)],
    )
    assert_rows(
        warehouse.read("helpdesk.comments_rejects").select(REASON),
        [("body is not valid JSON",)],
    )
    assert (
        read_stored_cursor(warehouse.table("helpdesk.comments_cursors"))
        == at(0).timestamp()
    )


def test_lead_values_include_fields_added_to_catalog(spark, warehouse):
    def make_lead_page(run, key, score):
        record = {
            "id": key,
            "Modified_Time": TIMESTAMP,
            "Score": score,
            "Tags": ["x"],
            "Account": "mine",
        }
        return page("leads/records", {"data": [record]}, sync_run=run)

    fields = [
        {"api_name": "Score", "data_type": "integer"},
        {"api_name": "Tags", "data_type": "integer", "json_type": "jsonarray"},
        {"api_name": "Account", "data_type": "never seen"},
    ]
    pages_df = pages(
        spark,
        make_lead_page(1, "1", "7"),
        make_lead_page(3, "2", "high"),
        page("leads/fields", {"fields": fields}, sync_run=2),
    )
    list(_run_incrementally(leads.LEADS, pages_df, warehouse))
    text_rows = [
        (key, name, text, None)
        for key in "12"
        for name, text in (("Tags", '["x"]'), ("Account", "mine"))
    ]
    assert_rows(
        warehouse.read("leads.leads_values").select(
            "record_id", "property", "text_value", "integer_value"
        ),
        [*text_rows, ("1", "Score", None, 7), ("2", "Score", None, None)],
    )
    assert_rows(
        warehouse.read("leads.leads_values_rejects").select("record_id"), [("2",)]
    )


def test_loads_distinct_lead_fields_for_many_accounts(spark, warehouse):
    def make_account_pages(account):
        field_values = {f"Field_{account}_{n}": n for n in range(21)}
        fields = [{"api_name": name, "data_type": "integer"} for name in field_values]
        yield page("leads/fields", {"fields": fields}, account=account)
        yield page(
            "leads/records",
            {"data": [field_values | {"id": "1", "Modified_Time": TIMESTAMP}]},
            account=account,
        )

    leads.LEADS.run(
        pages(spark, *(row for n in range(100) for row in make_account_pages(str(n)))),
        warehouse,
    )
    assert_rows(
        warehouse.read("leads.leads_values").selectExpr(
            "count(*)", "sum(integer_value)"
        ),
        [(2100, 21_000)],
    )


def test_discovered_modules_infer_load_mode_from_catalog(spark, warehouse):
    def make_catalog_page(module, *names):
        return page(
            f"{module}/fields", {"fields": [{"api_name": name} for name in names]}
        )

    def make_records_page(module, run):
        return page(
            f"{module}/records",
            {"data": [{"id": run, "Modified_Time": TIMESTAMP}]},
            sync_run=run,
        )

    pages_df = pages(
        spark,
        make_catalog_page("visits", "Modified_Time"),
        make_catalog_page("regions", "Name"),
        *(
            make_records_page(module, run)
            for module in ("visits", "regions")
            for run in (1, 2)
        ),
    )
    leads.load_other_modules(lambda _: pages_df, warehouse)
    assert_rows(warehouse.read("leads.visits").select("id"), [("1",), ("2",)])
    assert_rows(warehouse.read("leads.regions").select("id"), [("2",)])
    assert_rows(
        warehouse.read("leads.regions_values").select("property", "text_value"),
        [("Name", None)],
    )


def _make_mail_message_page(run, key, thread_id, history_id):
    return page(
        "mail/message",
        {"id": key, "threadId": thread_id, "historyId": history_id},
        sync_run=run,
    )


def _make_mail_delete_page(run, key, history_id):
    body = {
        "historyId": history_id,
        "history": [{"messagesDeleted": [{"message": {"id": key}}]}],
    }
    return page("mail/history", body, sync_run=run)


def test_thread_is_deleted_only_when_no_messages_remain(spark, warehouse):
    pages_df = pages(
        spark,
        _make_mail_message_page(1, "a", "t", "9"),
        _make_mail_message_page(1, "b", "t", "10"),
        _make_mail_message_page(1, "c", "moved", "1"),
        _make_mail_delete_page(2, "b", "10"),
        _make_mail_message_page(2, "c", "u", "2"),
        _make_mail_delete_page(3, "a", "100"),
    )
    expected = [
        [("t", 2, 10), ("moved", 1, 1)],
        [("t", 1, 9), ("u", 1, 2)],
        [("u", 1, 2)],
    ]
    for result_df, expected_threads in zip(
        _run_incrementally(mail.THREADS, pages_df, warehouse), expected
    ):
        assert_rows(
            result_df.select("thread_id", "message_count", "history_id"),
            expected_threads,
        )


def test_only_first_delete_per_message_is_applied(spark, warehouse):
    pages_df = pages(
        spark,
        _make_mail_message_page(1, "a", "t", "5"),
        _make_mail_delete_page(2, "a", "9"),
        _make_mail_delete_page(3, "a", "2"),
    )
    assert [
        df.count() for df in _run_incrementally(mail.MESSAGES, pages_df, warehouse)
    ] == [1, 0, 1]


def test_long_and_short_threads_use_same_chunked_schema(spark, warehouse):
    sizes = {"long": 5000, "short": 5}
    pages_df = pages(
        spark,
        *(
            _make_mail_message_page(1, f"{name}{n}", name, n)
            for name, size in sizes.items()
            for n in range(size)
        ),
    )
    mail.THREADS.run(pages_df, warehouse)
    assert_rows(
        warehouse.read("mail.threads"),
        [("a", name, size, size - 1, None) for name, size in sizes.items()],
    )
    chunks_df = warehouse.read("mail.threads_messages")
    exploded_df = chunks_df.select("thread_id", F.explode("messages.history_id"))
    assert_rows(
        exploded_df, [(name, n) for name, size in sizes.items() for n in range(size)]
    )
    assert chunks_df.where("size(messages) > 1200").isEmpty()


def test_keeps_all_pages_of_latest_complete_fetch_per_parent_without_duplicates(
    spark, warehouse
):
    def make_reviews_page(run, pull_number, page_no, *ids, **columns):
        metadata = {
            "sync_run": run,
            "parent_key": pull_number,
            "page_no": page_no,
            "page_id": 100 * run + page_no,
        }
        return page("code/reviews", [{"id": key} for key in ids], **metadata, **columns)

    pages_df = pages(
        spark,
        page("code/pulls", [{"number": 7}, {"number": 8}]),
        make_reviews_page(1, "7", 1, 70),
        make_reviews_page(1, "8", 1, 80),
        make_reviews_page(2, "7", 1, 1, 2),
        make_reviews_page(3, "7", 1, 1, 2),
        make_reviews_page(3, "7", 2, 3),
        make_reviews_page(3, "7", 3, 4),
        make_reviews_page(3, "8", 1, 81),
        make_reviews_page(3, "8", 2, http_status=500),
    )
    *_, result_df = _run_incrementally(code.REVIEW_LISTS.job, pages_df, warehouse)
    assert_rows(
        result_df.select("pull_number", "position", "id"),
        [(8, 0, 80), *((7, n, n + 1) for n in range(4))],
    )
    code.REVIEWS.run(pages_df.where("sync_run = 1"), warehouse)
    code.REVIEWS.run(pages_df.where("sync_run = 2"), warehouse)
    assert_rows(code.get_current_reviews(warehouse).select("id"), [(1,), (2,), (80,)])


def test_commit_preserves_author_committer_and_url(spark, warehouse):
    commit = {
        "sha": "s",
        "author": {"id": 1},
        "committer": {"login": "c", "id": 2},
        "html_url": "h",
    }
    code.COMMITS.job.run(pages(spark, page("code/commits", [commit])), warehouse)
    result_df = warehouse.read("code.commits").select(
        "author_id", "committer_login", "committer_id", "html_url"
    )
    assert_rows(result_df, [(1, "c", 2, "h")])


def test_edit_with_same_timestamp_can_move_chat_message_between_tables(
    spark, warehouse
):
    defaults = {
        "sync_run": 1,
        "message_id": 1,
        "modified_at": at(0),
        "team_id": "t",
        "channel_id": "c",
    }
    tombstone = {
        "delivery_id": 4,
        "message_id": 2,
        "modified_at": None,
        "removed": True,
        "fetched_at": at(1),
    }
    changes = [{"delivery_id": 1}, {"delivery_id": 2, "reply_to_id": 7}]
    changes += [{"delivery_id": 3, "message_id": 2, "reply_to_id": 7}, tombstone]
    chat.MESSAGES.run(
        make_landing_df(
            spark, "chat_messages", [defaults | change for change in changes]
        ),
        warehouse,
    )
    assert warehouse.read("chat.messages").isEmpty()
    assert_rows(warehouse.read("chat.message_replies").select("delivery_id"), [(2,)])


def test_instance_is_joined_to_late_arriving_ancestors_and_metadata(spark, warehouse):
    def make_imaging_page(run, level, parent_key, tags):
        body = [{tag: {"Value": [value]} for tag, value in tags.items()}]
        return page(f"imaging/{level}", body, sync_run=run, parent_key=parent_key)

    pages_df = pages(
        spark,
        make_imaging_page(1, "instances", "1.2", {"00080018": "1.2.3", "0020000E": ""}),
        make_imaging_page(
            1, "series", "1", {"0020000e": "1.2", "00080020": "20200101"}
        ),
        make_imaging_page(
            2, "studies", None, {"0020000D": "1", "00080020": "20240310"}
        ),
        make_imaging_page(3, "metadata", "1.2", {"00080018": "1.2.3"}),
    )
    ancestor_values = ("1.2", "1", at(0).date())
    expected = [
        [],
        [(*ancestor_values, None)],
        [(*ancestor_values, '{"00080018":{"Value":["1.2.3"]}}')],
    ]
    for result_df, expected_instances in zip(
        _run_incrementally(imaging.INSTANCES, pages_df, warehouse), expected
    ):
        assert_rows(
            result_df.select(
                imaging.SERIES, imaging.STUDY, "study_date", F.to_json("metadata")
            ),
            expected_instances,
        )


def test_failed_review_fetch_recovers_in_later_run(spark, warehouse):
    pages_df = pages(
        spark,
        page("code/pulls", [{"number": 1}, {"number": 2}, {"number": "x"}]),
        page("code/reviews", [], parent_key="1"),
        page("code/reviews", {"message": "busy"}, parent_key="2"),
        page("code/reviews", [{"id": 5}], parent_key="2", sync_run=2),
    )
    for _, expected in zip(
        _run_incrementally(code.REVIEWS, pages_df, warehouse, (1, 2)),
        [(2, None, True), (2, 5, False)],
    ):
        assert_rows(
            code.get_current_reviews(warehouse).select("pull_number", "id", "failed"),
            [expected],
        )


def test_report_without_date_dimension_is_fully_overwritten(spark, warehouse):
    def make_report_page(run, country):
        row = {
            "dimensionValues": [{"value": country}],
            "metricValues": [{"value": "2.5"}],
        }
        headers = {
            "dimensionHeaders": [{"name": "country"}],
            "metricHeaders": [{"name": "adCost"}],
        }
        return page("report/cost", headers | {"rows": [row]}, sync_run=run)

    job = web.ReportPages(
        "web.cost", "report/cost", ["country"], {"adCost": "TYPE_CURRENCY"}
    ).job
    job.run(
        pages(spark, make_report_page(1, "old"), make_report_page(2, "")), warehouse
    )
    assert_rows(
        warehouse.read("web.cost").select("property_id", "country", "ad_cost"),
        [("a", "", 2.5)],
    )
