"""Code hosting source: issues, pull requests, commits and reviews. An account is `owner/repository`."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.convert import read_fields
from landfall.functions.scalars import to_whole_number
from landfall.operators.joins import union_by_name
from landfall.operators.ranking import first_per_group
from landfall.operators.rejects import RAW
from landfall.operators.reshape import (
    flatten_fields,
    nullify_empty,
    add_lineage_columns,
)
from landfall.plans.loads import Load, SyncJob
from landfall.plans.packs import Pack
from landfall.plans.resources import Resource
from landfall.sinks.tables import Warehouse
from landfall.sources.landing import SYNC_RUN
from landfall.sources.paged import PagedService, fetch_child_pages
from landfall.sources.pages import (
    RECORD,
    filter_by_endpoint,
    only_lists,
    parse_page_bodies,
    extract_page_records,
    explode_records,
    with_record_offsets,
)

_USER = "struct<login string, id bigint>"
_TIMES = "created_at timestamp, updated_at timestamp"
ISSUE = f"""
    id bigint, number bigint, title string, body string, state string, comments bigint,
    user {_USER}, labels array<struct<name string>>, {_TIMES}, closed_at timestamp"""
REVIEW = f"id bigint, user {_USER}, state string, body string, submitted_at timestamp"
COMMIT_FIELDS = {
    "sha": ("string", "sha"),
    "commit_message": ("string", "commit.message"),
    **{
        f"commit_{role}_{name}": (data_type, f"commit.{role}.{name}")
        for role in ("author", "committer")
        for name, data_type in (
            ("name", "string"),
            ("email", "string"),
            ("date", "timestamp"),
        )
    },
    **{
        f"{role}_{name}": (data_type, f"{role}.{name}")
        for role in ("author", "committer")
        for name, data_type in (("login", "string"), ("id", "bigint"))
    },
    **{name: ("string", name) for name in ("node_id", "url", "html_url")},
    "parents": ("array<struct<sha string>>", "parents"),
}

_PARENT = ["account", "parent_key"]


def with_repository(records: DataFrame) -> DataFrame:
    """Add `repository_owner` and `repository_name` lineage columns parsed from `account`."""
    parts = F.split("account", "/", 2)
    return add_lineage_columns(
        records, repository_owner=F.get(parts, 0), repository_name=F.get(parts, 1)
    )


def _flatten_commits(records: DataFrame) -> DataFrame:
    return with_repository(records.select("*", *flatten_fields(RECORD, COMMIT_FIELDS)))


def extract_pull_numbers(pages: DataFrame) -> DataFrame:
    """Return one row per pull request occurrence, with the `parent_key` used to request its reviews."""
    return (
        extract_page_records(filter_by_endpoint(pages, "code/pulls"))
        .select(
            "account",
            SYNC_RUN,
            to_whole_number(RECORD["number"].text).alias("pull_number"),
        )
        .dropna()
        .withColumn("parent_key", F.col("pull_number").cast("string"))
    )


def fetch_reviews(
    pages: DataFrame, service: PagedService, tasks: int | None = None
) -> DataFrame:
    """Fetch review pages from a live service for every pull request in `pages`."""
    pulls = (
        extract_pull_numbers(pages)
        .groupBy(*_PARENT)
        .agg(F.max(SYNC_RUN).alias(SYNC_RUN))
    )
    return fetch_child_pages(pulls, service, tasks)


def _load_reviews(load: Load) -> None:
    """Append the reviews from each pull request's latest response and record its page ID.

    Use this for services that return a single page; use `REVIEW_LISTS` for paginated responses.
    """
    list_pages = only_lists(
        parse_page_bodies(filter_by_endpoint(load.rows, "code/reviews"))
    )
    valid_pages = load.accept(list_pages.withColumn("answer", F.col(RAW)), "parent_key")
    latest_pages = first_per_group(
        valid_pages, _PARENT, [F.desc("page_id")]
    ).withColumnRenamed("answer", RAW)
    reviews = (
        explode_records(latest_pages)
        .select("*", *read_fields(RECORD, REVIEW))
        .drop(RAW)
    )
    pull_number = to_whole_number(F.col("parent_key"))
    load.append(
        load.job, add_lineage_columns(with_repository(reviews), pull_number=pull_number)
    )

    def get_latest_page_ids(df: DataFrame) -> DataFrame:
        return df.groupBy(*_PARENT).agg(
            *(F.max(name).alias(name) for name in ("pull_number", "page_id"))
        )

    known_pulls = union_by_name(
        [
            extract_pull_numbers(load.rows).drop(SYNC_RUN),
            valid_pages.select(*_PARENT, "page_id"),
        ]
    )
    load.merge(f"{load.job}_answers", known_pulls, _PARENT, get_latest_page_ids)


def get_current_reviews(warehouse: Warehouse) -> DataFrame:
    """Return the reviews in each pull request's latest response, or one `failed` row if it has no response."""
    pulls = warehouse.read(f"{REVIEWS.name}_answers").dropna(subset=["pull_number"])
    current_reviews = warehouse.read(REVIEWS.name).join(
        pulls, [*_PARENT, "page_id"], "left_semi"
    )
    failed_pulls = pulls.where(F.isnull("page_id")).withColumn("position", F.lit(-1))
    return union_by_name([current_reviews, failed_pulls]).withColumn(
        "failed", F.isnull("page_id")
    )


def _with_review_positions(reviews: DataFrame) -> DataFrame:
    derived_cols = {
        "position": F.expr("int(records_before + position)"),
        "pull_number": to_whole_number(F.col("parent_key")),
    }
    return with_repository(reviews).withColumns(derived_cols).drop("records_before")


def _validate_owner_pages(bodies: DataFrame) -> DataFrame:
    return only_lists(bodies).fillna("", ["parent_key"])


_listing_resource = partial(
    Resource, reshape=with_repository, keep_record=True, landing="listing_pages"
)
_cdc_resource = partial(
    _listing_resource,
    mode="cdc",
    keys=("id",),
    cursor="updated_at",
    landing="api_pages",
)
_child_resource = partial(
    Resource, scope=_PARENT, review=only_lists, complete_only=True
)
_PERSON = "id bigint, login string, type string, site_admin boolean"

ISSUES = _cdc_resource("code.issues", "code/issues", ISSUE)
PULL_REQUESTS = _cdc_resource(
    "code.pull_requests", "code/pulls", f"{ISSUE}, merged_at timestamp"
)
COMMITS = Resource(
    "code.commits",
    "code/commits",
    schema=None,
    mode="append",
    keys=("sha",),
    cursor="commit_committer_date",
    reshape=_flatten_commits,
)
REVIEWS = SyncJob(
    "code.reviews",
    _load_reviews,
    "api_pages",
    "endpoint IN ('code/pulls', 'code/reviews')",
)
# Loads all pages of each pull request's latest complete fetch.
REVIEW_LISTS = _child_resource(
    "code.review_lists",
    "code/reviews",
    REVIEW,
    keys=(*_PARENT, "position"),
    review=lambda bodies: with_record_offsets(only_lists(bodies)),
    reshape=_with_review_positions,
)
# For repositories and branches, `account` contains only the owner.
REPOSITORIES = _child_resource(
    "code.repositories",
    "code/repositories",
    f"""
    id bigint, name string, full_name string, owner {_USER}, description string, language string,
    private boolean, fork boolean, archived boolean, default_branch string, topics array<string>,
    stargazers_count bigint, forks_count bigint, open_issues_count bigint,
    permissions struct<admin boolean, push boolean, pull boolean>, {_TIMES}, pushed_at timestamp""",
    keys=(*_PARENT, "id"),
    review=_validate_owner_pages,
    keep_record=True,
    landing="listing_pages",
)
BRANCHES = _child_resource(
    "code.branches",
    "code/branches",
    "name string, commit struct<sha string, url string>, protected boolean",
    keys=(*_PARENT, "name"),
    reshape=partial(nullify_empty, names=["name"]),
    landing="listing_pages",
)
RESOURCES = (
    ISSUES,
    PULL_REQUESTS,
    COMMITS,
    _cdc_resource(
        "code.comments",
        "code/comments",
        f"id bigint, issue_url string, body string, user {_USER}, {_TIMES}",
    ),
    REPOSITORIES,
    BRANCHES,
    _listing_resource(
        "code.users", "code/users", f"{_PERSON}, name string, email string", listed=None
    ),
    _listing_resource(
        "code.organizations", "code/organizations", "id bigint, login string"
    ),
    _listing_resource(
        "code.teams",
        "code/teams",
        "id bigint, name string, slug string, privacy string",
    ),
    _listing_resource("code.assignees", "code/assignees", _PERSON),
    _listing_resource(
        "code.collaborators",
        "code/collaborators",
        f"{_PERSON}, permissions map<string, boolean>",
    ),
)

PACK = Pack("code", [REVIEWS], RESOURCES)
