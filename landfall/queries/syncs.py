"""Queries that run each source's sync job in a new warehouse and return its main table, flattened."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.basics import or_default
from landfall.functions.nested import length_or_zero
from landfall.operators.joins import union_by_name, union_sources
from landfall.packs import (
    attribution,
    chat,
    code,
    crm,
    grid,
    helpdesk,
    historian,
    imaging,
    leads,
    mail,
    polls,
    product,
    surveys,
    web,
)
from landfall.plans.concurrency import ConcurrentActions
from landfall.plans.loads import SyncJob
from landfall.plans.packs import run_jobs
from landfall.session import new_scratch_path
from landfall.sinks.tables import Warehouse
from landfall.sources.landing import read_landing


def _run_sync_job(job: SyncJob, spark: SparkSession, landing: str) -> DataFrame:
    return job.run_fresh(spark, landing).read(job.name)


def crm_objects_sync(spark: SparkSession, landing: str) -> DataFrame:
    """Sync non-archived CRM objects, with typed properties and association IDs."""
    return _run_sync_job(crm.OBJECTS, spark, landing).selectExpr(
        "object_type",
        "record_id",
        "created_at",
        "updated_at",
        "name",
        "stage",
        "amount",
        "is_priority",
        "concat_ws(',', associations['companies']) AS company_ids",
        "concat_ws(',', associations['contacts']) AS contact_ids",
    )


def crm_typed_sync(spark: SparkSession, landing: str, cutoff_run: int = 3) -> DataFrame:
    """Sync all catalog properties of current CRM objects as typed values, in two loads as the catalog grows."""
    warehouse = Warehouse.scratch(spark)
    for run_filter in (F.col("sync_run") <= cutoff_run, F.lit(True)):
        with ConcurrentActions(spark) as actions:
            for job in (crm.OBJECTS, crm.CATALOGS):
                actions.start(
                    job.run,
                    read_landing(spark, landing, job.source).where(run_filter),
                    warehouse,
                )
        crm.PROPERTIES.refresh(warehouse)
    return warehouse.read(crm.PROPERTIES.table).select(
        "object_type",
        "record_id",
        "property",
        "updated_at",
        "text_value",
        "number_value",
        "bool_value",
    )


def leads_sync(spark: SparkSession, landing: str) -> DataFrame:
    """Sync non-deleted leads and return their standard fields."""
    fields = (
        "Last_Name",
        "Email",
        "Lead_Status",
        "Annual_Revenue",
        "No_of_Employees",
        "Converted",
    )
    return _run_sync_job(leads.LEADS, spark, landing).select(
        "account",
        F.col("record_id").alias("lead_id"),
        F.col("changed_at").alias("modified_time"),
        *(F.col(name).alias(name.lower()) for name in fields),
        F.get_json_object("Owner", "$.id").alias("owner_id"),
    )


def campaign_leads_sync(spark: SparkSession, landing: str) -> DataFrame:
    """Sync the campaign memberships of leads from each account's latest snapshot."""
    return _run_sync_job(leads.CAMPAIGN_LEADS.job, spark, landing).selectExpr(
        "account",
        "parent_key AS campaign_id",
        "id AS lead_id",
        "junction_id",
        "parent_module",
        "Last_Name AS last_name",
        "Email AS email",
        "Member_Status AS member_status",
    )


def scan_snapshot(spark: SparkSession, landing: str) -> DataFrame:
    """Sync each account's latest full snapshot of campaigns using the declared schema."""
    return _run_sync_job(leads.CAMPAIGNS.job, spark, landing).selectExpr(
        "account", "id AS campaign_id", "Campaign_Name AS campaign_name", "sync_run"
    )


def helpdesk_tickets_sync(spark: SparkSession, landing: str) -> DataFrame:
    """Sync the latest version of each helpdesk ticket."""
    return _run_sync_job(helpdesk.TICKETS.job, spark, landing).selectExpr(
        "account",
        "id AS ticket_id",
        "subject",
        "status",
        "priority",
        "requester_id",
        "assignee_id",
        "via.channel AS via_channel",
        "array_join(tags, ',') AS tags",
        "created_at",
        "updated_at",
    )


def helpdesk_comments_sync(spark: SparkSession, landing: str) -> DataFrame:
    """Sync the latest version of each comment extracted from ticket audit events."""
    return _run_sync_job(helpdesk.COMMENTS.job, spark, landing).selectExpr(
        "account",
        "id AS comment_id",
        "ticket_id",
        "author_id",
        "public AS is_public",
        "body",
        "created_at",
        "updated_at",
    )


def code_issues_sync(spark: SparkSession, landing: str) -> DataFrame:
    """Sync the latest version of each issue and pull request, with its repository owner and name."""
    jobs = {"issues": code.ISSUES.job, "pull_requests": code.PULL_REQUESTS.job}
    warehouse = run_jobs(jobs.values(), landing, Warehouse.scratch(spark))
    tables = {name: warehouse.read(job.name) for name, job in jobs.items()}
    return union_sources(tables, "table_name").selectExpr(
        "table_name",
        "id",
        "repository_owner",
        "repository_name",
        "number",
        "state",
        "title",
        "`user`.login AS user_login",
        "array_join(labels.name, ',') AS label_names",
        "created_at",
        "updated_at",
        "closed_at",
    )


def code_commits_sync(spark: SparkSession, landing: str) -> DataFrame:
    """Sync all ingested commits and return them as a flattened log."""
    return _run_sync_job(code.COMMITS.job, spark, landing).select(
        "page_id",
        "position",
        "sha",
        "repository_owner",
        "repository_name",
        "commit_message",
        "commit_author_name",
        "commit_author_email",
        "commit_author_date",
        "commit_committer_date",
        "author_login",
    )


def code_reviews_sync(spark: SparkSession, landing: str) -> DataFrame:
    """Sync reviews, with a placeholder row for each pull request whose reviews could not be fetched."""
    return read_flattened_reviews(code.REVIEWS.run_fresh(spark, landing))


def read_flattened_reviews(warehouse: Warehouse) -> DataFrame:
    """Read the current reviews from a warehouse, flattening nested columns."""
    return code.get_current_reviews(warehouse).selectExpr(
        "account",
        "pull_number",
        "position",
        "id AS review_id",
        "state",
        "`user`.login AS user_login",
        "submitted_at",
        "failed",
    )


def chat_messages_sync(spark: SparkSession, landing: str) -> DataFrame:
    """Sync non-deleted chat messages and replies."""
    warehouse = chat.MESSAGES.run_fresh(spark, landing)
    return union_by_name(
        warehouse.read(f"chat.{name}") for name in chat.MESSAGE_TABLES
    ).select(
        "message_id",
        "table_name",
        "team_id",
        "channel_id",
        "reply_to_id",
        "created_at",
        "modified_at",
        F.col("sender.user_id").alias("sender_id"),
        "body.content",
        length_or_zero("reactions").alias("reaction_count"),
        F.col("event_detail").alias("event_detail_json"),
    )


def mail_messages_sync(spark: SparkSession, landing: str) -> DataFrame:
    """Sync mail messages, excluding those marked as deleted in the mailbox's history log."""
    return _run_sync_job(mail.MESSAGES, spark, landing).selectExpr(
        "account",
        "message_id",
        "thread_id",
        "history_id",
        "internal_date",
        "array_join(label_ids, ',') AS label_ids",
        "snippet",
        "size_estimate",
        "payload.mimeType AS mime_type",
    )


def mail_threads_sync(spark: SparkSession, landing: str) -> DataFrame:
    """Sync mail threads that have at least one remaining message."""
    return _run_sync_job(mail.THREADS, spark, landing)


def mail_settings_sync(spark: SparkSession, landing: str) -> DataFrame:
    """Sync mail settings as one row per mailbox."""
    return _run_sync_job(mail.SETTINGS, spark, landing).selectExpr(
        "account",
        "autoForwarding.value.enabled AS forwarding_enabled",
        "autoForwarding.value.emailAddress AS forwarding_address",
        "imap.value.enabled AS imap_enabled",
        "pop.value.accessWindow AS pop_access",
        "language.value.displayLanguage AS display_language",
        "vacation.value.enableAutoReply AS auto_reply",
    )


def imaging_studies_sync(spark: SparkSession, landing: str) -> DataFrame:
    """Sync imaging studies, mapping their DICOM tags to named columns."""
    return _run_sync_job(imaging.STUDIES, spark, landing).selectExpr(
        imaging.STUDY,
        "study_date",
        "patient_id",
        "patient_name",
        "study_description",
        "array_join(modalities, ',') AS modalities",
        "instance_count",
        "connection_name",
    )


def imaging_instances_sync(spark: SparkSession, landing: str) -> DataFrame:
    """Sync imaging instances, filling missing fields from the parent series and study."""
    return _run_sync_job(imaging.INSTANCES, spark, landing).selectExpr(
        imaging.INSTANCE,
        imaging.SERIES,
        imaging.STUDY,
        "study_date",
        "instance_number",
        "metadata IS NOT NULL AS has_metadata",
    )


def imaging_files_write(spark: SparkSession, landing: str) -> DataFrame:
    """Write one image file per instance and return its path, size and checksum."""
    job = imaging.files_job(new_scratch_path(spark, "images"))
    return _run_sync_job(job, spark, landing).select(
        "owner_key", "relative_path", "byte_count", "sha256_hex"
    )


def survey_exports_sync(spark: SparkSession, landing: str) -> DataFrame:
    """Sync all survey responses from the zipped exports, with typed metadata."""
    return _run_sync_job(surveys.RESPONSES, spark, landing).select(
        "file_id",
        "position",
        "survey_id",
        "response_id",
        "recorded_date",
        "progress",
        "duration",
        "finished",
        "user_language",
    )


def survey_definitions_sync(spark: SparkSession, landing: str) -> DataFrame:
    """Sync the latest definition of each survey, keeping semi-structured fields as JSON strings."""
    return _run_sync_job(surveys.DEFINITIONS.job, spark, landing).select(
        "survey_id",
        "survey_name",
        "survey_status",
        "brand_base_url",
        "last_modified",
        "question_count",
        "questions",
        "blocks",
        "survey_options",
    )


def poll_responses_sync(spark: SparkSession, landing: str) -> DataFrame:
    """Sync the latest version of each response and return it with page and answer counts."""
    questions = F.flatten(F.array_compact("answer_pages.questions"))
    return _run_sync_job(polls.RESPONSES, spark, landing).select(
        "response_id",
        "survey_id",
        "collector_id",
        "response_status",
        "date_created",
        "date_modified",
        "total_time",
        F.isnotnull("contact").alias("has_contact"),
        length_or_zero("answer_pages").alias("page_count"),
        length_or_zero(F.flatten(F.array_compact(questions["answers"]))).alias(
            "answer_count"
        ),
    )


def poll_questions_sync(spark: SparkSession, landing: str) -> DataFrame:
    """Sync the questions from each survey's latest definition."""
    return _run_sync_job(polls.QUESTIONS, spark, landing).selectExpr(
        "survey_id",
        "question_id",
        "survey_page_id",
        "question_position",
        "family",
        "heading",
        "validation IS NOT NULL AS has_validation",
        "choice_count",
    )


def attribution_reports_sync(spark: SparkSession, landing: str) -> DataFrame:
    """Sync deduplicated installs, events and uninstalls from all CSV reports."""
    return _run_sync_job(attribution.REPORTS, spark, landing).select(
        "report",
        "app_id",
        "device_id",
        "event_time",
        "event_name",
        "install_time",
        "media_source",
        "campaign",
        "event_value",
        "event_revenue",
        "is_receipt_validated",
    )


def attribution_apps_sync(spark: SparkSession, landing: str) -> DataFrame:
    """Sync the apps from each account's latest snapshot."""
    return _run_sync_job(attribution.APPS.job, spark, landing).select(
        "account", *attribution.APP_PATHS
    )


def product_events_sync(spark: SparkSession, landing: str) -> DataFrame:
    """Sync deduplicated product events from the exports, with their custom property names."""
    return _run_sync_job(product.EVENTS, spark, landing).selectExpr(
        "`$insert_id` AS insert_id",
        "event",
        "event_time",
        "properties.distinct_id",
        *(
            f"properties.`${name}` AS {name}"
            for name in ("browser", "browser_version", "city")
        ),
        "array_join(sort_array(map_keys(custom_properties)), ',') AS custom_keys",
        "custom_properties['plan'] AS plan",
    )


def product_profiles_sync(spark: SparkSession, landing: str) -> DataFrame:
    """Sync each user's latest profile by last-seen time."""
    return _run_sync_job(product.PROFILES, spark, landing).selectExpr(
        "account",
        "`$distinct_id` AS distinct_id",
        "last_seen",
        *(f"properties.`${name}` AS {name}" for name in ("name", "email", "city")),
        *(f"custom_properties['{name}'] AS {name}" for name in ("plan", "logins")),
    )


def product_cohorts_sync(spark: SparkSession, landing: str) -> DataFrame:
    """Sync cohort memberships from each account's latest snapshot."""
    members = product.COHORT_MEMBERS
    return _run_sync_job(members.job, spark, landing).select(*members.keys)


def web_reports_sync(spark: SparkSession, landing: str) -> DataFrame:
    """Sync the traffic report for all properties, keeping the most recently fetched metrics for each day."""
    return _run_sync_job(web.TRAFFIC.job, spark, landing).select(*web.TRAFFIC.columns)


def historian_readings_sync(
    spark: SparkSession, landing: str, cutoff_run: int = 3
) -> DataFrame:
    """Append all timestamped sensor readings in two incremental loads, resuming after `cutoff_run`."""
    readings = read_landing(spark, landing, "sensor_readings")
    job = historian.READINGS
    warehouse = Warehouse.scratch(spark)
    job.run(readings.where(F.col("sync_run") <= cutoff_run), warehouse)
    job.run(readings, warehouse)
    return warehouse.read(job.name).select(
        "tag_webid", "reading_time", "value", *historian.DEFAULTS
    )


def historian_frames_sync(spark: SparkSession, landing: str) -> DataFrame:
    """Sync all ingested event frames and return them with attributes as sorted key=value pairs."""
    entries = F.sort_array(F.map_entries("attributes"))
    attribute_pairs = F.transform(
        entries, lambda entry: F.concat_ws("=", entry["key"], entry["value"])
    )
    return _run_sync_job(historian.FRAMES, spark, landing).select(
        "delivery_id",
        "frame_webid",
        "frame_name",
        "template_name",
        "start_time",
        "end_time",
        "primary_webid",
        or_default(F.array_join(attribute_pairs, ";"), "").alias("attributes"),
    )


def grid_load_sync(spark: SparkSession, landing: str) -> DataFrame:
    """Sync all hourly grid load rows that have a valid zone and timestamp, with typed columns."""
    return _run_sync_job(grid.LOAD, spark, landing).select(
        "bidding_zone",
        "supply_type",
        "load_time",
        "local_date",
        "load_mw",
        "forecast_mw",
        "sync_run",
    )


def imaging_series_sync(spark: SparkSession, landing: str) -> DataFrame:
    """Sync imaging series, filling missing fields from the parent study."""
    series = imaging.INSTANCES.run_fresh(spark, landing).read("imaging.series")
    return series.select(imaging.SERIES, imaging.STUDY, "study_date", "modality")


def poll_pages_sync(spark: SparkSession, landing: str) -> DataFrame:
    """Sync the pages from each survey's latest definition."""
    pages = polls.QUESTIONS.run_fresh(spark, landing).read("polls.pages")
    return pages.select("survey_id", "survey_page_id", "page_pos", "question_count")
