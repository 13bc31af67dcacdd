"""Test the listing jobs against plain Python references on sample pages, and on handwritten pages."""

import json
import re
from collections import defaultdict
from contextlib import suppress
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from landfall.functions.times import EPOCH, utc
from landfall.packs import code, grid, helpdesk, plant_catalogs
from landfall.packs.extraction import plan_extraction_windows
from landfall.queries import listings
from tests.builders import at, page, pages
from tests.compare import assert_rows

TIMESTAMP = "2024-03-10T00:00:00Z"
INVALID_DOC = object()


def _build_json_object(pairs):
    if len(dict(pairs)) < len(pairs):
        raise ValueError("repeated key")
    return dict(pairs)


def _read_pages(folder, table, endpoint, lists_only=False):
    """Yield an endpoint's pages in delivery order, parsing each body into `doc` with numbers as strings."""
    rows = pq.read_table(
        f"{folder}/{table}.parquet", filters=[("endpoint", "=", endpoint)]
    )
    for row in rows.sort_by("page_id").to_pylist():
        doc = INVALID_DOC
        with suppress(ValueError, TypeError):
            doc = json.loads(
                row["body"],
                object_pairs_hook=_build_json_object,
                parse_int=str,
                parse_float=str,
            )
        is_valid = row["http_status"] == 200 and (
            isinstance(doc, list) or not lists_only
        )
        yield row | {"doc": doc if is_valid else INVALID_DOC}


@pytest.fixture
def listed(landing):
    return lambda endpoint, **options: list(
        _read_pages(landing, "listing_pages", endpoint, **options)
    )


def _get_path(value, path):
    for key in path.split(".") if path else ():
        value = value.get(key) if isinstance(value, dict) else None
    return value


def _iter_records(rows, path=""):
    for row in rows:
        items = _get_path(row["doc"], path)
        yield from ((row, item) for item in (items if isinstance(items, list) else ()))


def _text(value, path=""):
    value = _get_path(value, path)
    return value if value is None or isinstance(value, str) else json.dumps(value)


def _get_decimal(value, path=""):
    text = _text(value, path) or ""
    return (
        Decimal(text)
        if re.fullmatch(r" *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *", text)
        else None
    )


def _get_long(value, path):
    number = _get_decimal(value, path)
    return None if number is None or abs(number) >= 2**63 else int(number)


def _get_timestamp(value, path):
    with suppress(ValueError, TypeError):
        return utc(_get_path(value, path))


def _get_boolean(value, path):
    return {"true": True, "false": False}.get(_text(value, path))


def _join_array(value, path):
    items = _get_path(value, path)
    return (
        ",".join(_text(item) for item in items if item is not None)
        if isinstance(items, list)
        else None
    )


def _flag_incomplete_runs(rows, *scope):
    """Return, for each scope and sync run, whether any page lacks a valid response."""
    page_succeeded = defaultdict(bool)
    runs = defaultdict(lambda: defaultdict(bool))
    for row in rows:
        page_succeeded[tuple(map(row.get, scope)), row["sync_run"], row["page_no"]] |= (
            row["doc"] is not INVALID_DOC
        )
    for (scope_key, run, _), succeeded in page_succeeded.items():
        runs[scope_key][run] |= not succeeded
    return runs


def _filter_latest_complete_runs(rows, *scope):
    runs = _flag_incomplete_runs(rows, *scope)
    latest = {
        key: max(
            (run for run, has_gap in runs[key].items() if not has_gap), default=None
        )
        for key in runs
    }
    return [
        row for row in rows if row["sync_run"] == latest[tuple(map(row.get, scope))]
    ]


def _get_latest_records(rows, path, key, ts_field):
    valid = [
        (row, item)
        for row, item in _iter_records(rows, path)
        if None not in (key(item), _get_timestamp(item, ts_field))
    ]
    return {
        (row["account"], key(item)): (row, item)
        for row, item in sorted(valid, key=lambda x: _get_timestamp(x[1], ts_field))
    }


def test_helpdesk_directory(spark, landing, listed):
    expected = []
    for table, custom_fields_key in (
        ("users", "user_fields"),
        ("organizations", "organization_fields"),
    ):
        rows = listed(f"helpdesk/{table}")
        cursors = defaultdict(list)
        runs = _flag_incomplete_runs(rows, "account")
        for row, item in _iter_records(rows, table):
            cursor_blocked = any(
                has_gap and run <= row["sync_run"]
                for run, has_gap in runs[row["account"],].items()
            )
            if not cursor_blocked and None not in (
                _get_long(item, "id"),
                _get_timestamp(item, "updated_at"),
            ):
                cursors[row["account"]].append(_get_timestamp(item, "updated_at"))
        for (account, key), (_, item) in _get_latest_records(
            rows, table, lambda x: _get_long(x, "id"), "updated_at"
        ).items():
            fields = item.get(custom_fields_key)
            pairs = isinstance(fields, dict) and [
                f"{k}={_text(fields[k]) or ''}" for k in sorted(fields)
            ]
            expected.append(
                (
                    account,
                    table,
                    key,
                    *(
                        _text(item, name)
                        for name in ("name", "external_id", "email", "role")
                    ),
                    _get_boolean(item, "active"),
                    _get_long(item, "organization_id"),
                    _join_array(item, "tags"),
                    _join_array(item, "domain_names"),
                    None if pairs is False else ";".join(pairs),
                    _get_timestamp(item, "created_at"),
                    _get_timestamp(item, "updated_at"),
                    max(cursors[account], default=None),
                )
            )
    assert_rows(listings.helpdesk_directory_sync(spark, landing), expected)


def test_grid_statistics(spark, landing, listed):
    expected = []
    for resource in grid.STATISTICS:
        name, keys, measurements, latest_offsets = (
            resource.listed,
            resource.keys[1:],
            [],
            {},
        )
        for row in listed(resource.endpoint):
            for position, (_, item) in enumerate(_iter_records([row], name)):
                period = _text(item, keys[0]) or ""
                pattern = r"\d{4}" if keys[0] == "year" else r"[\d-]{10} [\d:]{8}"
                if re.fullmatch(pattern, period) and (
                    keys[0] == "year" or _get_timestamp(item, keys[0])
                ):
                    key = (
                        row["account"],
                        name,
                        period,
                        "|".join(_text(item, k) or "" for k in keys),
                    )
                    latest_offsets[key] = row["page_id"], position
                    measurements += [
                        (latest_offsets[key], m, key, _get_decimal(item[m]))
                        for m in item
                        if m.endswith(("_GWh", "MWh"))
                    ]
        for offset, measure, key, amount in measurements:
            in_range = amount is not None and abs(amount) < 10**15
            rounded = (
                amount.quantize(Decimal("0.001"), ROUND_HALF_UP) + 0
                if in_range
                else None
            )
            expected.append(
                (*offset, measure, *key, rounded, offset == latest_offsets[key])
            )
    assert_rows(listings.grid_statistics_sync(spark, landing), expected)


def test_repositories_and_branches(spark, landing, listed):
    def iter_current_records(endpoint):
        return _iter_records(
            _filter_latest_complete_runs(
                listed(endpoint, lists_only=True), "account", "parent_key"
            )
        )

    repositories = {
        (row["account"], _get_long(item, "id")): item
        for row, item in iter_current_records("code/repositories")
    }
    branches = defaultdict(dict)
    for row, item in iter_current_records("code/branches"):
        if _text(item, "name"):
            branches[row["account"], row["parent_key"]][item["name"]] = item
    expected = [
        (
            account,
            key,
            name,
            _text(item, "owner.login"),
            _text(item, "name"),
            _get_boolean(item, "private"),
            _get_boolean(item, "archived"),
            _get_long(item, "stargazers_count"),
            _text(item, "default_branch"),
            _join_array(item, "topics"),
            _get_timestamp(item, "pushed_at"),
            _text(branch, "commit.sha"),
            _get_boolean(branch, "protected"),
        )
        for (account, key), item in repositories.items()
        if key is not None
        for name, branch in (
            (_text(item, "name") and branches[account, item["name"]]) or {"": None}
        ).items()
    ]
    assert_rows(listings.code_repositories_sync(spark, landing), expected)


def test_labels_and_drafts(spark, landing, listed):
    expected = {}
    for table in ("labels", "drafts"):
        valid_pages = (
            row for row in listed(f"mail/{table[:-1]}") if row["doc"] is not INVALID_DOC
        )
        details = {
            (row["account"], row["sync_run"], row["parent_key"]): row["doc"]
            for row in valid_pages
        }
        for row, entry in _iter_records(
            _filter_latest_complete_runs(listed(f"mail/{table}"), "account"), table
        ):
            detail_key = row["account"], row["sync_run"], _text(entry, "id")
            item = details.get(detail_key, entry)
            timestamp_ms = _get_long(item, "message.internalDate")
            if detail_key[2] and (table == "labels" or detail_key in details):
                expected[row["account"], table, detail_key[2]] = (
                    detail_key in details,
                    _text(item, "name"),
                    _text(item, "type"),
                    _get_long(item, "messagesTotal"),
                    _get_long(item, "messagesUnread"),
                    _text(item, "color.backgroundColor"),
                    *(
                        _text(item, f"message.{name}")
                        for name in ("id", "threadId", "snippet")
                    ),
                    (
                        None
                        if timestamp_ms is None
                        else EPOCH + timedelta(milliseconds=timestamp_ms)
                    ),
                )
    assert_rows(
        listings.mail_labels_drafts_sync(spark, landing),
        [key + values for key, values in expected.items()],
    )


def test_distributions(spark, landing, listed):
    latest = _get_latest_records(
        listed("survey/distributions"),
        "result.elements",
        lambda x: _text(x, "id"),
        "modifiedDate",
    )
    expected = [
        (
            *key,
            row["parent_key"],
            *(
                _text(item, name)
                for name in ("parentDistributionId", "requestType", "requestStatus")
            ),
            _get_timestamp(item, "sendDate"),
            _get_timestamp(item, "modifiedDate"),
            *(
                _text(item, name)
                for name in (
                    "headers.fromEmail",
                    "headers.subject",
                    "recipients.mailingListId",
                )
            ),
            _get_timestamp(item, "surveyLink.expirationDate"),
            *(
                _get_long(item, f"stats.{name}")
                for name in "sent failed bounced opened started finished".split()
            ),
        )
        for key, (row, item) in latest.items()
    ]
    assert_rows(listings.survey_distributions_sync(spark, landing), expected)


def test_collectors(spark, landing, listed):
    def get_text(item, path):
        return None if _get_path(item, path) == {} else _text(item, path)

    surveys, collectors = (
        _get_latest_records(
            listed(f"poll/{name}"),
            "data",
            lambda item: get_text(item, "id") or None,
            "date_modified",
        )
        for name in ("surveys", "collectors")
    )
    collector_rows = [
        ((account, row["parent_key"] or ""), key, item)
        for (account, key), (row, item) in collectors.items()
    ]
    unmatched_surveys = [
        (survey_key, "", None)
        for survey_key in surveys.keys()
        - {survey_key for survey_key, *_ in collector_rows}
    ]
    expected = [
        (
            *survey_key,
            key,
            get_text(survey, "title"),
            _get_timestamp(survey, "date_modified"),
            *(
                get_text(item, name)
                for name in (
                    "name",
                    "type",
                    "status",
                    "redirect_url",
                    "thank_you_page.message",
                )
            ),
            _get_long(item, "response_count"),
            _get_timestamp(item, "date_modified"),
        )
        for survey_key, key, item in collector_rows + unmatched_surveys
        for _, survey in [surveys.get(survey_key, (None, None))]
    ]
    assert_rows(listings.poll_collectors_sync(spark, landing), expected)


def test_lookup_rows(spark, landing):
    rows = [
        row | {"doc": {}} if row["http_status"] == 404 else row
        for row in _read_pages(landing, "historian_pages", "historian/table_rows")
        if row["parent_key"] is not None
    ]
    tables, cells = defaultdict(dict), {}
    for row in _filter_latest_complete_runs(rows, "account", "parent_key"):
        if row["doc"] is not INVALID_DOC:
            tables[row["account"], row["parent_key"]][row["page_no"]] = row
    for table_key, responses in tables.items():
        for position, (_, item) in enumerate(
            _iter_records(map(responses.get, sorted(responses)), "Items")
        ):
            index = (
                str(position)
                if _get_path(item, "Index") is None
                else _text(item, "Index")
            )
            if index.isascii() and index.isdigit():
                cells[*table_key, int(index)] = (
                    _get_path(item, "Columns") or _get_path(item, "columns") or {}
                )
    expected = [
        (*key, name, _text(value) or "")
        for key, columns in cells.items()
        for name, value in columns.items()
    ]
    assert_rows(listings.historian_lookup_rows_sync(spark, landing), expected)


def test_cursor_does_not_advance_past_failed_page_until_refetched(spark, warehouse):
    def make_tickets_page(account, run, page_no, hour, **columns):
        body = {"tickets": [{"id": hour, "updated_at": at(3600 * hour).isoformat()}]}
        return page(
            "helpdesk/tickets",
            body,
            account=account,
            sync_run=run,
            page_no=page_no,
            **columns,
        )

    pages_df = pages(
        spark,
        make_tickets_page("gap", 1, 1, 1),
        make_tickets_page("gap", 2, 1, 2, http_status=500),
        make_tickets_page("gap", 2, 2, 3),
        make_tickets_page("retried", 2, 1, 2, http_status=500),
        make_tickets_page("retried", 2, 1, 2),
        make_tickets_page("gap", 3, 1, 4),
        make_tickets_page("gap", 4, 1, 5),
    )
    job = helpdesk.TICKETS.job
    for last_run, hour in ((3, 1), (4, 5)):
        job.run(pages_df.where(F.col("sync_run") <= last_run), warehouse)
        windows_df = plan_extraction_windows(warehouse, job.name, at(86_400)).select(
            "account", "window_start"
        )
        assert_rows(windows_df, [("gap", at(3600 * hour)), ("retried", at(7200))])


def test_user_custom_fields_preserve_number_formatting(spark, warehouse):
    user = f'{{"id": 1e1, "updated_at": "{TIMESTAMP}", "user_fields": {{"rate": 1.50, "box": {{"n": 2.0}}}}}}'
    helpdesk.USERS.job.run(
        pages(spark, page("helpdesk/users", f'{{"users": [{user}]}}')), warehouse
    )
    rate_type = F.schema_of_variant(
        F.variant_get("record", "$.user_fields.rate", "variant")
    )
    assert_rows(
        warehouse.read("helpdesk.users").select("id", "user_fields", rate_type),
        [(10, [("box", '{"n":2.0}'), ("rate", "1.50")], "DECIMAL(2,1)")],
    )


def test_incomplete_listing_preserves_previous_snapshot(spark, warehouse):
    def make_repos_page(run, page_no, *ids):
        body = [{"id": key, "permissions": {"push": True}} for key in ids]
        return page("code/repositories", body, sync_run=run, page_no=page_no)

    error_page = page("code/repositories", {"message": "busy"}, sync_run=2, page_no=2)
    pages_df = pages(
        spark,
        make_repos_page(1, 1, 1, 2),
        make_repos_page(2, 1, 1, 3),
        error_page,
        make_repos_page(3, 1),
    )
    for run, expected in ((1, [1, 2]), (2, [1, 2]), (3, [])):
        code.REPOSITORIES.job.run(pages_df.where(F.col("sync_run") == run), warehouse)
        result_df = warehouse.read("code.repositories").select(
            "id", "permissions.push", "sync_run"
        )
        assert_rows(result_df, [(key, True, 1) for key in expected])


def test_yearly_statistic_uses_year_in_key_and_cursor(spark, warehouse):
    records = [
        {"year": "2022", "region": "North", "source": "Wind", "coverage_GWh": "1.2345"},
        {"year": "22"},
    ]
    (coverage,) = (
        resource
        for resource in grid.STATISTICS
        if resource.listed == "coverage_by_source"
    )
    coverage.job.run(
        pages(spark, page("grid/coverage_by_source", {"coverage_by_source": records})),
        warehouse,
    )
    result_df = warehouse.read(coverage.table).select(*coverage.keys, "coverage_GWh")
    assert_rows(result_df, [("a", 2022, "North", "Wind", Decimal("1.235"))])
    assert_rows(
        warehouse.read(f"{coverage.table}_cursors"), [("a", utc("2022-01-01"), None)]
    )
    assert warehouse.read(f"{coverage.table}_rejects").count() == 1


@pytest.mark.parametrize(
    ("endpoint", "item", "expected"),
    [
        (
            "points",
            '{"WebId": "P", "Descriptor": "Flow in", "EngineeringUnits": "bar"}',
            {
                "server_webid": "owner",
                "webid": "P",
                "description": "Flow in",
                "units": "bar",
            },
        ),
        (
            "point_attributes",
            '{"Name": "span", "Value": 50.00, "Type": "", "ValueType": "Double"}',
            {
                "point_webid": "owner",
                "name": "span",
                "value": "50.00",
                "value_type": "Double",
            },
        ),
        (
            "element_template_attributes",
            '{"WebId": "A", "DefaultUnits": "%", "DataReferencePlugin": "Point", "IsConfigurationItem": true}',
            {
                "template_webid": "owner",
                "units": "%",
                "data_reference": "Point",
                "is_configuration_item": True,
            },
        ),
    ],
)
def test_historian_catalog_is_typed_and_cleared_on_404(
    spark, warehouse, endpoint, item, expected
):
    (catalog,) = (
        resource
        for resource in plant_catalogs.CATALOGS
        if resource.endpoint == f"historian/{endpoint}"
    )
    pages_df = pages(
        spark,
        *(
            page(catalog.endpoint, f'{{"Items": [{item}]}}', parent_key=key)
            for key in ("owner", "gone")
        ),
        page(
            catalog.endpoint,
            "no such object",
            parent_key="gone",
            sync_run=2,
            http_status=404,
        ),
    )
    catalog.job.run(pages_df, warehouse)
    assert_rows(
        warehouse.read(catalog.table).select(*expected), [tuple(expected.values())]
    )
