"""Survey service ingestion: a change feed of responses, with answers nested by page and question."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.json import nullify_empty_objects
from landfall.functions.scalars import to_double
from landfall.operators.changes import ChangeOrder, get_latest_state
from landfall.operators.joins import semi_join
from landfall.operators.rejects import RAW
from landfall.operators.reshape import (
    NestingLevel,
    explode_children,
    flatten_fields,
    nullify_empty,
)
from landfall.operators.rollups import compute_choice_shares, numeric_summary
from landfall.plans.loads import Load, SyncJob
from landfall.plans.packs import Landing, Pack
from landfall.plans.resources import Resource
from landfall.sinks.tables import Warehouse
from landfall.sources.pages import RECORD, parse_page_bodies

ORDER = ChangeOrder(("response_id",), "date_modified", ("delivery_id",))
QUESTION = ["survey_id", "question_id"]

PAGE_FIELDS = {
    "survey_page_id": ("string", "id"),
    "title": ("string", "title"),
    "description": ("string", "description"),
}
QUESTION_FIELDS = {
    "question_id": ("string", "id"),
    "question_position": ("bigint", "position"),
    "family": ("string", "family"),
    "subtype": ("string", "subtype"),
    "validation": ("string", "validation"),
    "answers": ("string", "answers"),
}


def get_latest_responses(feed: DataFrame) -> DataFrame:
    """Return the latest version of each response in `poll_responses`."""
    return get_latest_state(feed, ORDER)


def explode_answers(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per answer, with the IDs and positions of its page and question."""
    exploded = explode_children(
        responses,
        NestingLevel("answer_pages", "page", "page_pos"),
        NestingLevel("page.questions", "question", "question_pos"),
        NestingLevel("question.answers", "answer", "answer_pos"),
    )
    return exploded.selectExpr(
        "response_id",
        "page_pos",
        "question_pos",
        "answer_pos",
        "survey_id",
        "page.id AS survey_page_id",
        "question.id AS question_id",
        "answer.choice_id",
        "answer.text AS answer_text",
    )


def choice_rollup(responses: DataFrame) -> DataFrame:
    """Compute each choice's response count and its share of the responses that answered the question."""
    answers = explode_answers(responses).dropna(subset=["question_id"])
    return compute_choice_shares(answers, QUESTION, "response_id", "choice_id")


def number_rollup(responses: DataFrame) -> DataFrame:
    """Compute the count, range, mean and median of each question's numeric answers."""
    answers = explode_answers(responses).dropna(subset=["question_id"])
    numeric_answers = answers.withColumn("number", to_double(F.col("answer_text")))
    return numeric_summary(numeric_answers, QUESTION, "number").withColumnRenamed(
        "value_count", "answer_count"
    )


def _load_rollups(load: Load, feed: DataFrame) -> None:
    """Recompute rollups for the surveys that changed responses belong to or previously belonged to."""
    affected = semi_join(feed, load.rows, ORDER.keys)
    responses = load.warehouse.read(RESPONSES.name)
    load.update(
        "polls.choice_rollups",
        affected,
        ["survey_id"],
        lambda scope: choice_rollup(scope.among(responses)),
    )
    load.update(
        "polls.number_rollups",
        affected,
        ["survey_id"],
        lambda scope: number_rollup(scope.among(responses)),
    )


def refresh_rollups(landing: Landing, warehouse: Warehouse) -> None:
    """Refresh the choice and number rollups from the loaded responses."""
    feed = landing(RESPONSES.source)
    if warehouse.table(RESPONSES.name).parts():
        SyncJob("polls.rollups", partial(_load_rollups, feed=feed)).run(feed, warehouse)


def cleaned(feed: DataFrame) -> DataFrame:
    """Replace empty objects in `poll_responses` with null."""
    return nullify_empty(feed, ["contact", "answer_pages"], text=False)


def _load_responses(load: Load) -> None:
    responses = load.accept(cleaned(load.rows), *ORDER.required)
    load.upsert(load.job, responses, ORDER)
    load.advance_cursors(responses, ORDER.sequence, cap=load.started_at)


def _load_details(load: Load) -> None:
    """Replace each survey's pages and questions with those from its latest details payload."""
    details = parse_page_bodies(load.rows, nullify_empty_objects("body")).withColumns(
        {
            "survey_id": F.col("parent_key"),
            "listing": F.struct("sync_run", "page_id"),
            "pages": RECORD["pages"].items,
        }
    )
    surveys = load.accept(details, "survey_id").select("survey_id", "listing", "pages")
    listings = surveys.drop("pages")

    pages = explode_children(surveys, NestingLevel("pages", RAW, "page_pos")).drop(
        "pages"
    )
    pages = pages.select("*", *flatten_fields(RECORD, PAGE_FIELDS))
    pages_with_counts = pages.withColumn(
        "question_count", F.array_size(RECORD["questions"].items)
    )
    page_order = ChangeOrder(("survey_id", "survey_page_id"), "listing", ("page_pos",))
    load.relist(
        "polls.pages",
        load.accept(pages_with_counts, "survey_page_id"),
        page_order,
        listings,
    )

    exploded_questions = F.posexplode(RECORD["questions"].items).alias(
        "question_pos", RAW
    )
    questions = pages.select(
        "survey_id", "listing", "survey_page_id", "page_pos", exploded_questions
    ).select(
        "*",
        *flatten_fields(RECORD, QUESTION_FIELDS),
        RECORD["headings"][0]["heading"].text.alias("heading"),
        F.array_size(RECORD["answers"]["choices"].items).alias("choice_count"),
    )
    question_order = ChangeOrder(QUESTION, "listing", ("page_pos", "question_pos"))
    load.relist(
        load.job, load.accept(questions, "question_id"), question_order, listings
    )


RESPONSES = SyncJob("polls.responses", _load_responses, "poll_responses")
QUESTIONS = SyncJob(
    "polls.questions", _load_details, "api_pages", "endpoint = 'poll/details'"
)


def _collection_resource(
    name: str, fields: str, listed: str | None = "data", **settings: object
) -> Resource:
    return Resource(
        f"polls.{name}",
        f"poll/{name}",
        f"id string, {fields}",
        listed,
        reshape=partial(nullify_empty, names=["id"]),
        keep_record=True,
        landing="listing_pages",
        rewrite=nullify_empty_objects,
        **settings,
    )


_cdc_resource = partial(_collection_resource, mode="cdc", cursor="date_modified")
_CHANGING = "response_count bigint, date_created timestamp, date_modified timestamp"

SURVEYS = _cdc_resource(
    "surveys",
    f"""
    title string, nickname string, language string, folder_id string, page_count bigint,
    question_count bigint, custom_variables map<string, string>, {_CHANGING}""",
)
COLLECTORS = _cdc_resource(
    "collectors",
    f"""
    name string, type string, status string, url string, redirect_url string, close_date timestamp,
    thank_you_page struct<is_enabled boolean, message string>, {_CHANGING}""",
)
RESOURCES = (
    SURVEYS,
    COLLECTORS,
    _collection_resource(
        "contacts",
        "email string, first_name string, last_name string, custom_fields map<string, string>",
    ),
    _collection_resource("contact_lists", "name string"),
    _collection_resource("folders", "title string, num_surveys bigint"),
    _collection_resource(
        "webhooks",
        "name string, event_type string, object_type string, object_ids array<string>, subscription_url string",
    ),
    _collection_resource(
        "benchmark_bundles", "title string, description string, country_code string"
    ),
    _collection_resource(
        "groups",
        "name string, member_count bigint, max_invites bigint, date_created timestamp",
    ),
    _collection_resource(
        "group_members",
        "username string, email string, type string, status string, date_created timestamp",
        keys=("account", "parent_key", "id"),
        scope=("account", "parent_key"),
    ),
    _collection_resource(
        "workgroups",
        "name string, description string, is_visible boolean, members_count bigint",
    ),
    _collection_resource("categories", "name string"),
    _collection_resource(
        "templates", "name string, title string, category string, num_questions bigint"
    ),
    _collection_resource("languages", "name string, native_name string"),
    _collection_resource(
        "users",
        "username string, email string, first_name string, last_name string",
        None,
    ),
)

PACK = Pack("polls", [RESPONSES, QUESTIONS], RESOURCES, [refresh_rollups])
