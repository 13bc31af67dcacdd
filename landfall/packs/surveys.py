"""Ingestion for a survey platform that delivers responses as zipped exports."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.basics import bind
from landfall.functions.convert import cast_text
from landfall.functions.json import Json, RawJson
from landfall.functions.nested import has_duplicates, deduplicate_entries, argsort
from landfall.functions.text import non_empty, snake_case, snake_case_name
from landfall.operators.incremental import CURSOR, advance_cursors_per_parent
from landfall.operators.rejects import REASON, drop_rejected, is_rejected
from landfall.operators.reshape import flatten_fields, snake_case_columns
from landfall.plans.loads import Load, SyncJob
from landfall.plans.packs import Pack
from landfall.plans.resources import Resource
from landfall.sinks.tables import Table
from landfall.sources.files import parse_zipped_json
from landfall.sources.pages import RECORD, VERBATIM_RECORD

# Response metadata fields, found either at the top level of a response or among its answers.
METADATA = {
    "responseId": "string",
    "recordedDate": "timestamp",
    "startDate": "timestamp",
    "endDate": "timestamp",
    "status": "bigint",
    "ipAddress": "string",
    "progress": "bigint",
    "duration": "bigint",
    "finished": "boolean",
    "distributionChannel": "string",
    "userLanguage": "string",
    "locationLatitude": "double",
    "locationLongitude": "double",
}
# How the survey was displayed to the respondent, and the data embedded in the invitation.
PRESENTATION = {
    "labels": ("map<string, string>", "labels"),
    "displayed_fields": ("array<string>", "displayedFields"),
    "displayed_values": ("map<string, string>", "displayedValues"),
    "embedded_data": (
        "map<string, string>",
        "embeddedData",
        "values.embeddedData.textEntry",
    ),
}
NOT_ANSWERS = (*METADATA, "_recordId", "surveyId")
# Parts of a definition whose schema varies between surveys, so they are stored as JSON strings.
IRREGULAR_SUBTREES = (
    "Questions",
    "Blocks",
    "SurveyFlow",
    "SurveyOptions",
    "ResponseSets",
    "Scoring",
)
EXPORTS = "file_kind = 'survey_zip'"


def raw_responses(files: DataFrame) -> DataFrame:
    """Return one row per response in each export.

    An archive with no responses yields one row with a null `position`, rejected if the archive is unreadable.
    """
    archives = (
        files.where(EXPORTS)
        .drop("file_kind")
        .withColumnRenamed("owner_key", "survey_id")
    )
    return parse_zipped_json(archives, "responses")


def _field_or_answer(name: str) -> Column:
    """Return the text of a top-level field, falling back to the answer with the same name."""
    entry = VERBATIM_RECORD["values"][name]
    answer_text = F.when(entry.is_object, entry["textEntry"].text).otherwise(entry.text)
    return F.coalesce(VERBATIM_RECORD[name].text, answer_text)


def _normalize_answer(entry: Json) -> Column:
    return F.struct(
        entry["choiceId"].text.alias("choice_id"),
        entry["choiceText"].text.alias("choice_text"),
        F.when(entry.is_object, entry["textEntry"].text)
        .otherwise(entry.text)
        .alias("text_entry"),
    )


def _sort_by_source_order(answers: Column) -> Column:
    """Sort `(written, key, value)` answers by their source JSON key order, which a variant does not preserve."""
    keys = F.json_object_keys(F.get_json_object("record_text", "$.values"))
    positions = argsort(F.array_except(keys, F.lit(list(NOT_ANSWERS))))
    indexed = F.arrays_zip(
        positions.alias("position"), F.sort_array(answers).alias("answer")
    )
    return F.sort_array(indexed)["answer"]


def _answers() -> Column:
    """Build a map of normalized answers with snake-case keys, keeping the last answer when keys collide."""

    def parse_answer(entry: Column) -> Column:
        raw_key = entry["key"]
        value = _normalize_answer(RawJson(entry["value"]))
        return F.struct(
            raw_key.alias("written"),
            snake_case(raw_key).alias("key"),
            value.alias("value"),
        )

    def deduplicate(answers: Column) -> Column:
        deduplicated = deduplicate_entries(_sort_by_source_order(answers))
        return F.when(has_duplicates(answers["key"]), deduplicated).otherwise(answers)

    raw_answers = F.map_filter(
        RECORD["values"].entries, lambda key, _: ~key.isin(*NOT_ANSWERS)
    )
    answers = bind(F.transform(F.map_entries(raw_answers), parse_answer), deduplicate)
    return F.map_from_entries(
        F.transform(answers, lambda entry: entry.dropFields("written"))
    )


def responses(files: DataFrame) -> DataFrame:
    """Return `raw_responses` with typed metadata, the `PRESENTATION` fields and an `answers` map."""
    raw_metadata = {name: _field_or_answer(name) for name in METADATA}
    raw_metadata["responseId"] = F.coalesce(
        non_empty(raw_metadata["responseId"]), _field_or_answer("_recordId")
    )
    column_names = {name: snake_case_name(name) for name in METADATA}
    typed_metadata = {
        column: cast_text(F.col(column), METADATA[name])
        for name, column in column_names.items()
    }
    return (
        raw_responses(files)
        .withColumns({column_names[name]: text for name, text in raw_metadata.items()})
        .withColumns(typed_metadata | {"answers": _answers()})
        .select("*", *flatten_fields(VERBATIM_RECORD, PRESENTATION))
        .drop("record_text")
    )


def listed_responses(files: DataFrame) -> DataFrame:
    """Return `responses` without the placeholder rows for empty archives."""
    return responses(files).dropna(how="all", subset=["position", REASON])


def advance_survey_cursors(cursors: Table, load: int, fetched: DataFrame) -> None:
    """Advance each survey's cursor past its `fetched` responses, unless one of its exports is corrupt.

    The table also records how each cursor changed in this load.
    """
    stored = cursors.stored(before=load)
    if stored is None:
        stored = fetched.selectExpr("survey_id", f"recorded_date AS {CURSOR}").limit(0)
    cursor_updates = advance_cursors_per_parent(
        stored.select("survey_id", CURSOR),
        fetched,
        ["survey_id"],
        "recorded_date",
        is_rejected(fetched),
    )
    cursors.replace(cursor_updates.withColumnRenamed("new_cursor", CURSOR), load)


def _load_responses(load: Load) -> None:
    fetched = load.screen(responses(load.rows))
    load.append(load.job, drop_rejected(fetched).dropna(subset=["position"]))
    advance_survey_cursors(
        load.warehouse.table(f"{load.job}_cursors"), load.number, fetched
    )


def _serialize_subtrees(definitions: DataFrame) -> DataFrame:
    json_columns = {name: RECORD[name].json_text for name in IRREGULAR_SUBTREES}
    return snake_case_columns(definitions.withColumns(json_columns))


RESPONSES = SyncJob("surveys.responses", _load_responses, "export_files", EXPORTS)
DEFINITIONS = Resource(
    "surveys.definitions",
    "survey/definition",
    """
    SurveyID string, SurveyName string, SurveyStatus string, OwnerID string, BrandBaseURL string,
    LastModified timestamp, QuestionCount bigint""",
    listed=lambda body: F.array(body["result"].value),
    mode="cdc",
    keys=("survey_id",),
    cursor="last_modified",
    scope=("survey_id",),
    reshape=_serialize_subtrees,
)


def _listing_resource(name: str, key: str, fields: str, **settings: object) -> Resource:
    return Resource(
        f"surveys.{name}",
        f"survey/{name}",
        f"{key} string, {fields}",
        listed="result.elements",
        keys=(*settings.get("scope", ("account",)), snake_case_name(key)),
        reshape=snake_case_columns,
        keep_record=True,
        landing="listing_pages",
        **settings,
    )


_cdc_resource = partial(_listing_resource, mode="cdc")
_child_resource = partial(_listing_resource, scope=("account", "parent_key"))
_CONTACT = "firstName string, lastName string, email string, phone string, unsubscribed boolean"
_OUTCOMES = (
    "sent failed bounced opened started finished skipped complaints blocked".split()
)

DISTRIBUTIONS = Resource(
    "surveys.distributions",
    "survey/distributions",
    f"""
    id string, parentDistributionId string, ownerId string, organizationId string, requestType string,
    requestStatus string, sendDate timestamp, createdDate timestamp, modifiedDate timestamp,
    headers struct<fromEmail string, fromName string, replyToEmail string, subject string>,
    recipients struct<mailingListId string, contactId string>, message struct<messageType string>,
    surveyLink struct<surveyId string, expirationDate timestamp, linkType string>,
    stats struct<{", ".join(f"{outcome} bigint" for outcome in _OUTCOMES)}>""",
    listed="result.elements",
    mode="cdc",
    cursor="modified_date",
    scope=("account", "survey_id"),
    reshape=lambda df: snake_case_columns(
        df.withColumn("survey_id", F.col("parent_key"))
    ),
    landing="listing_pages",
)
RESOURCES = (
    DEFINITIONS,
    DISTRIBUTIONS,
    _cdc_resource(
        "surveys",
        "id",
        "name string, ownerId string, isActive boolean, creationDate timestamp, lastModified timestamp",
        cursor="last_modified",
    ),
    _listing_resource(
        "users", "id", "username string, email string, accountStatus string"
    ),
    _listing_resource("directories", "directoryId", "name string, contactCount bigint"),
    _child_resource(
        "mailing_lists", "mailingListId", "name string, contactCount bigint"
    ),
    _child_resource("mailing_list_contacts", "contactId", _CONTACT),
    _child_resource("directory_contacts", "contactId", _CONTACT),
)

PACK = Pack("surveys", [RESPONSES], RESOURCES)
