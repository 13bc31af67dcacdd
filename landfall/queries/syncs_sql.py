"""DuckDB SQL equivalents of the `syncs` queries, except CSV and ZIP syncs, which SQL cannot express."""

from landfall.queries.changes_sql import DELETES_FROM_LOG
from landfall.queries.conversions_sql import CONFORM_FROM_CATALOG
from landfall.queries.relations_sql import JOIN_INHERIT
from landfall.queries.shared_sql import (
    CURRENT_ANSWERS,
    CURRENT_RESPONSES,
    CURRENT_TRAFFIC,
    CUSTOM_KEYS,
    EVENT_OBJECTS,
    LISTED_STUDIES_AND_SERIES,
    ACTIVE_CHAT_MESSAGES,
    ACTIVE_CRM_RECORDS,
    LOCALIZED_GRID_LOAD,
    MAIL_VERSIONS,
    REPOSITORY_COLUMNS,
    TICKET_COMMENTS,
    TIMED_READINGS,
    association_ids,
    boolean,
    parse_compact_date,
    crm_property,
    elements,
    qualify_latest,
    integer,
    join_with_commas,
    join_json_array,
    json_long,
    latest_run_pages,
    number,
    pages,
    records,
    tag_value,
    tag_text,
    text,
    json_timestamp,
)

CRM_OBJECTS_SYNC = f"""
SELECT object_type, record_id, created_at, updated_at, {crm_property("name")} AS name,
       {crm_property("stage")} AS stage, {number(crm_property("amount"), "DECIMAL(18, 2)")} AS amount,
       {boolean(crm_property("is_priority"))} AS is_priority,
       {association_ids("(related -> 'companies')")} AS company_ids,
       {association_ids("(related -> 'contacts')")} AS contact_ids
FROM (SELECT *, TRY_CAST(associations_json AS JSON) AS related FROM {ACTIVE_CRM_RECORDS})"""

CRM_TYPED_SYNC = f"""
SELECT object_type, record_id, property, updated_at, text_value, number_value, bool_value
FROM {ACTIVE_CRM_RECORDS} JOIN ({CONFORM_FROM_CATALOG}) USING (delivery_id)"""

LEADS_SYNC = f"""
WITH changes AS (
    SELECT *, {json_timestamp("Modified_Time")} AS seq, false AS is_delete
    FROM {records("leads/records", "data")}
    UNION ALL SELECT *, {json_timestamp("deleted_time")}, true FROM {records("leads/deleted", "data")})
SELECT account, {text("id")} AS lead_id, seq AS modified_time, {text("Last_Name")} AS last_name,
       {text("Email")} AS email, {text("Lead_Status")} AS lead_status,
       {number(text("Annual_Revenue"))} AS annual_revenue,
       {json_long("No_of_Employees")} AS no_of_employees, {boolean(text("Converted"))} AS converted,
       {text("Owner.id")} AS owner_id
FROM changes WHERE lead_id IS NOT NULL AND seq IS NOT NULL
{qualify_latest("account, lead_id", "seq", "is_delete", "page_id", "position")} AND NOT is_delete"""

SCAN_SNAPSHOT = f"""
SELECT account, {text("id")} AS campaign_id, {text("Campaign_Name")} AS campaign_name, sync_run
FROM {elements(latest_run_pages("leads/campaigns"), "json_extract(doc, '$.data[*]')")}
WHERE campaign_id IS NOT NULL {qualify_latest("account, campaign_id", "page_id", "position")}"""

CAMPAIGN_LEADS_SYNC = f"""
WITH campaigns AS ({SCAN_SNAPSHOT})
SELECT account, campaign_id, {text("id")} AS lead_id, campaign_id || '_' || lead_id AS junction_id,
       'Campaigns' AS parent_module, {text("Last_Name")} AS last_name, {text("Email")} AS email,
       {text("Member_Status")} AS member_status
FROM (SELECT *, parent_key AS campaign_id FROM {records("leads/related", "data")})
JOIN campaigns USING (account, sync_run, campaign_id)
WHERE lead_id IS NOT NULL {qualify_latest("account, campaign_id, lead_id", "page_id", "position")}"""

HELPDESK_TICKETS_SYNC = f"""
SELECT account, {json_long("id")} AS ticket_id, {text("subject")} AS subject,
       {text("status")} AS status, {text("priority")} AS priority,
       {json_long("requester_id")} AS requester_id, {json_long("assignee_id")} AS assignee_id,
       {text("via.channel")} AS via_channel, {join_json_array("tags")} AS tags,
       {json_timestamp("created_at")} AS created_at, {json_timestamp("updated_at")} AS updated_at
FROM {records("helpdesk/tickets", "tickets")} WHERE ticket_id IS NOT NULL AND updated_at IS NOT NULL
{qualify_latest("account, ticket_id", "updated_at", "page_id", "position")}"""

HELPDESK_COMMENTS_SYNC = f"""
SELECT account, id AS comment_id, ticket_id, {json_long("author_id", "c")} AS author_id,
       {boolean(text("public", "c"))} AS is_public, body, created_at, updated_at
FROM {TICKET_COMMENTS} WHERE id IS NOT NULL AND updated_at IS NOT NULL
{qualify_latest("account, id", "updated_at", "page_id", "position", "child_position")}"""

CODE_ISSUES_SYNC = f"""
SELECT CASE endpoint WHEN 'code/issues' THEN 'issues' ELSE 'pull_requests' END AS table_name,
       {json_long("id")} AS id, {REPOSITORY_COLUMNS}, {json_long("number")} AS number, {text("state")} AS state,
       {text("title")} AS title, {text("user.login")} AS user_login,
       {join_json_array("labels", ".name")} AS label_names, {json_timestamp("created_at")} AS created_at,
       {json_timestamp("updated_at")} AS updated_at, {json_timestamp("closed_at")} AS closed_at
FROM (FROM {records("code/issues")} UNION ALL FROM {records("code/pulls")})
WHERE id IS NOT NULL AND updated_at IS NOT NULL
{qualify_latest("endpoint, id", "updated_at", "page_id", "position")}"""

CODE_COMMITS_SYNC = f"""
SELECT page_id, position, {text("sha")} AS sha, {REPOSITORY_COLUMNS},
       {text("commit.message")} AS commit_message, {text("commit.author.name")} AS commit_author_name,
       {text("commit.author.email")} AS commit_author_email,
       {json_timestamp("commit.author.date")} AS commit_author_date,
       {json_timestamp("commit.committer.date")} AS commit_committer_date,
       {text("author.login")} AS author_login
FROM {records("code/commits")}"""

CODE_REVIEWS_SYNC = f"""
WITH pulls AS (
    SELECT DISTINCT account, {integer(text("number"))} AS pull_number,
           pull_number::VARCHAR AS parent_key
    FROM {records("code/pulls")} WHERE pull_number IS NOT NULL),
answers AS (
    FROM {pages("code/reviews")} WHERE json_type(doc) = 'ARRAY'
    {qualify_latest("account, parent_key", "page_id")})
SELECT account, pull_number, position, {json_long("id")} AS review_id, {text("state")} AS state,
       {text("user.login")} AS user_login, {json_timestamp("submitted_at")} AS submitted_at, false AS failed
FROM pulls JOIN {elements("answers", "json_extract(doc, '$[*]')")} USING (account, parent_key)
UNION ALL SELECT account, pull_number, -1, NULL, NULL, NULL, NULL, true
FROM pulls ANTI JOIN answers USING (account, parent_key)"""

CHAT_MESSAGES_SYNC = f"""
SELECT message_id, table_name, team_id, channel_id, reply_to_id, created_at, modified_at,
       sender.user_id AS sender_id, body.content AS content,
       coalesce(len(reactions), 0)::INT AS reaction_count,
       to_json(event_detail)::VARCHAR AS event_detail_json
FROM {ACTIVE_CHAT_MESSAGES}"""

MAIL_MESSAGES_SYNC = f"""
SELECT account, message_id, thread_id, v.history_id,
       epoch_ms({json_long("internalDate")})::TIMESTAMPTZ AS internal_date,
       {join_json_array("labelIds")} AS label_ids, snippet, {json_long("sizeEstimate")} AS size_estimate,
       {text("payload.mimeType")} AS mime_type
FROM (FROM {MAIL_VERSIONS} WHERE message_id IS NOT NULL AND history_id IS NOT NULL
      {qualify_latest("account, message_id", "history_id", "page_id")}) v
LEFT JOIN ({DELETES_FROM_LOG}) d USING (account, message_id)
WHERE d.history_id IS NULL OR d.history_id < v.history_id"""

MAIL_THREADS_SYNC = f"""
SELECT account, thread_id, count(*) OVER (PARTITION BY account, thread_id) AS message_count,
       history_id, snippet
FROM ({MAIL_MESSAGES_SYNC}) WHERE thread_id IS NOT NULL
{qualify_latest("account, thread_id", "history_id", "message_id")}"""


def _mail_setting(section: str, name: str) -> str:
    return f"(max({text(name, 'doc')}) FILTER (parent_key = '{section}'))"


MAIL_SETTINGS_SYNC = f"""
SELECT account, {boolean(_mail_setting("autoForwarding", "enabled"))} AS forwarding_enabled,
       {_mail_setting("autoForwarding", "emailAddress")} AS forwarding_address,
       {boolean(_mail_setting("imap", "enabled"))} AS imap_enabled,
       {_mail_setting("pop", "accessWindow")} AS pop_access,
       {_mail_setting("language", "displayLanguage")} AS display_language,
       {boolean(_mail_setting("vacation", "enableAutoReply"))} AS auto_reply
FROM (SELECT DISTINCT account FROM api_pages WHERE endpoint = 'mail/settings')
LEFT JOIN (FROM {pages("mail/settings")} {qualify_latest("account, parent_key", "sync_run", "page_id")})
USING (account) GROUP BY account"""

_PATIENT_NAME_VARIANTS = ", ".join(
    tag_text("00100010", f"[0].{group}")
    for group in ("Alphabetic", "Ideographic", "Phonetic")
)
IMAGING_STUDIES_SYNC = f"""
SELECT {tag_text("0020000D")} AS study_instance_uid, {parse_compact_date(tag_value("00080020"))} AS study_date,
       {tag_text("00100020")} AS patient_id,
       CASE WHEN json_type(r, '$."00100010".Value[0]') = 'OBJECT' THEN coalesce({_PATIENT_NAME_VARIANTS})
            ELSE {tag_text("00100010")} END AS patient_name,
       {tag_text("00081030")} AS study_description,
       CASE WHEN len({tag_value("00080061", "[*]")}) > 0 THEN {join_with_commas(tag_value("00080061", "[*]"))} END
       AS modalities,
       {integer(tag_value("00201208"))} AS instance_count, account AS connection_name
FROM {records("imaging/studies")} WHERE study_instance_uid IS NOT NULL AND study_date IS NOT NULL
{qualify_latest("study_instance_uid", "study_date", "page_id", "position")}"""

IMAGING_INSTANCES_SYNC = f"""
WITH {LISTED_STUDIES_AND_SERIES},
instances AS (
    SELECT {tag_text("00080018")} AS sop_instance_uid,
           coalesce({tag_text("0020000E")}, series.uid) AS series_instance_uid,
           coalesce({tag_text("0020000D")}, studies.uid) AS study_instance_uid,
           {parse_compact_date(f"coalesce({tag_text('00080020')}, studies.day)")} AS study_date,
           {integer(tag_value("00200013"))} AS instance_number
    FROM {records("imaging/instances")}
    JOIN series ON parent_key = series.uid
    JOIN studies ON series.study = studies.uid
    WHERE sop_instance_uid IS NOT NULL AND study_date IS NOT NULL
    {qualify_latest("sop_instance_uid", "study_date", "page_id", "position")})
SELECT *, EXISTS (FROM {records("imaging/metadata")} WHERE {tag_value("00080018")} = sop_instance_uid)
          AS has_metadata
FROM instances"""

IMAGING_FILES_WRITE = rf"""
WITH images AS (FROM export_files WHERE file_kind IN ('image_full', 'image_frame')),
best AS (
    FROM images
    WHERE file_bytes IS NOT NULL AND regexp_full_match(owner_key, '\d+(\.\d+)*(/\d+(\.\d+)*){{2}}')
    {qualify_latest("owner_key", "file_kind = 'image_full'", "file_id")})
SELECT owner_key,
       owner_key || CASE file_kind WHEN 'image_full' THEN '.dcm' WHEN 'image_frame' THEN '.jpg' END
       AS relative_path,
       octet_length(file_bytes) AS byte_count, sha256(file_bytes) AS sha256_hex
FROM (SELECT DISTINCT owner_key FROM images) LEFT JOIN best USING (owner_key)"""

SURVEY_DEFINITIONS_SYNC = f"""
SELECT {text("SurveyID")} AS survey_id, {text("SurveyName")} AS survey_name,
       {text("SurveyStatus")} AS survey_status, {text("BrandBaseURL")} AS brand_base_url,
       {json_timestamp("LastModified")} AS last_modified, {json_long("QuestionCount")} AS question_count,
       nullif(json_normalize(r -> 'Questions')::VARCHAR, 'null') AS questions,
       nullif(json_normalize(r -> 'Blocks')::VARCHAR, 'null') AS blocks,
       nullif(json_normalize(r -> 'SurveyOptions')::VARCHAR, 'null') AS survey_options
FROM (SELECT *, doc -> 'result' AS r FROM {pages("survey/definition")})
WHERE survey_id IS NOT NULL AND last_modified IS NOT NULL
{qualify_latest("survey_id", "last_modified", "page_id")}"""

POLL_RESPONSES_SYNC = f"""
SELECT response_id, survey_id, collector_id, response_status, date_created, date_modified, total_time,
       contact.first_name IS NOT NULL OR contact.email IS NOT NULL AS has_contact,
       coalesce(len(answer_pages), 0)::INT AS page_count, coalesce(answers, 0)::INT AS answer_count
FROM {CURRENT_RESPONSES}
LEFT JOIN (SELECT response_id, count(*) AS answers FROM {CURRENT_ANSWERS} GROUP BY ALL)
USING (response_id)"""

_LATEST_POLL_DETAILS = f"""(
    FROM {pages("poll/details")} WHERE parent_key IS NOT NULL
    {qualify_latest("parent_key", "sync_run", "page_id")})"""
_DETAIL_PAGES = elements(
    _LATEST_POLL_DETAILS, "json_extract(doc, '$.pages[*]')", "p", "page_pos"
)
POLL_QUESTIONS_SYNC = f"""
SELECT parent_key AS survey_id, nullif({text("id")}, '{{}}') AS question_id,
       nullif({text("id", "p")}, '{{}}') AS survey_page_id, {json_long("position")} AS question_position,
       nullif({text("family")}, '{{}}') AS family,
       nullif({text("headings[0].heading")}, '{{}}') AS heading,
       coalesce({text("validation")} != '{{}}', false) AS has_validation,
       CASE WHEN json_type(r, '$.answers.choices') = 'ARRAY'
            THEN json_array_length(r, '$.answers.choices')::INT END AS choice_count
FROM {elements(_DETAIL_PAGES, "json_extract(p, '$.questions[*]')")}
WHERE question_id IS NOT NULL {qualify_latest("parent_key, question_id", "page_pos", "position")}"""


def _app_field(name: str, nested_path: str) -> str:
    return f"IF(json_exists(r, '$.attributes'), {text(nested_path)}, {text(name)}) AS {name}"


_APP_LIST = """json_extract(
    CASE WHEN json_type(doc) = 'ARRAY' THEN doc
         WHEN json_array_length(doc, '$.apps') > 0 THEN doc -> 'apps' ELSE doc -> 'data' END, '$[*]')"""
ATTRIBUTION_APPS_SYNC = f"""
SELECT account, {_app_field("app_id", "id")}, {_app_field("app_name", "attributes.name")},
       {_app_field("bundle_id", "id")}, {_app_field("platform", "attributes.platform")},
       {_app_field("currency", "attributes.currency")}, {_app_field("time_zone", "attributes.time_zone")},
       {_app_field("status", "attributes.status")}
FROM {elements(latest_run_pages("attribution/apps"), _APP_LIST)}
WHERE app_id IS NOT NULL {qualify_latest("account, app_id", "page_id", "position")}"""

PRODUCT_EVENTS_SYNC = f"""
SELECT {text('"$insert_id"')} AS insert_id, {text("event", "doc")} AS event,
       to_timestamp({json_long("time")}) AS event_time, {text("distinct_id")} AS distinct_id,
       {text('"$browser"')} AS browser, {json_long('"$browser_version"')} AS browser_version,
       {text('"$city"')} AS city, {CUSTOM_KEYS} AS custom_keys, {text("plan")} AS plan
FROM {EVENT_OBJECTS} WHERE insert_id IS NOT NULL AND event_time IS NOT NULL
{qualify_latest("insert_id", "event_time", "line_id")}"""

PRODUCT_PROFILES_SYNC = rf"""
SELECT account, {text('"$distinct_id"')} AS distinct_id,
       CASE WHEN regexp_full_match(seen, '[\d-]{{10}}( [\d:]{{8}}|T[\d:]{{8}}(\.\d+)?Z?)')
            THEN TRY_CAST(seen AS TIMESTAMPTZ) END AS last_seen,
       {text('"$name"', "p")} AS name, {text('"$email"', "p")} AS email,
       {text('"$city"', "p")} AS city, {text("plan", "p")} AS plan, {text("logins", "p")} AS logins
FROM (SELECT *, r -> '$."$properties"' AS p, {text('"$last_seen"', "p")} AS seen
      FROM {records("product/profiles", "results")})
WHERE distinct_id IS NOT NULL
{qualify_latest("account, distinct_id", "last_seen", "page_id", "position")}"""

PRODUCT_COHORTS_SYNC = f"""
SELECT DISTINCT account, parent_key AS cohort_id, {text('"$distinct_id"')} AS distinct_id
FROM {elements(latest_run_pages("product/cohort_members"), "json_extract(doc, '$.results[*]')")}
WHERE cohort_id != '' AND distinct_id != ''"""

WEB_REPORTS_SYNC = f"FROM {CURRENT_TRAFFIC}"

HISTORIAN_READINGS_SYNC = f"""
SELECT tag_webid, reading_time, value, good, questionable, substituted, annotated, units
FROM {TIMED_READINGS}"""

HISTORIAN_FRAMES_SYNC = """
SELECT delivery_id, frame_webid, coalesce(frame_name, '') AS frame_name,
       coalesce(template_name, '') AS template_name, start_time, end_time, primary_webid,
       coalesce(list_aggregate(
           list_transform(list_sort(json_keys(doc)),
                          lambda k: k || '=' || coalesce(doc ->> ('$."' || k || '"'), '')),
           'string_agg', ';'), '') AS attributes
FROM (SELECT *, TRY_CAST(attributes_json AS JSON) AS doc FROM event_frames)
WHERE frame_webid != ''"""

GRID_LOAD_SYNC = f"""
SELECT bidding_zone, supply_type, load_time, local_date,
       {number("load_mw", "DECIMAL(18, 3)")} AS load_mw,
       {number("forecast_mw", "DECIMAL(18, 3)")} AS forecast_mw, sync_run
FROM {LOCALIZED_GRID_LOAD} WHERE bidding_zone IS NOT NULL AND load_time IS NOT NULL"""

IMAGING_SERIES_SYNC = f"""
SELECT * REPLACE ({parse_compact_date("study_date")} AS study_date) FROM ({JOIN_INHERIT})"""

POLL_PAGES_SYNC = f"""
SELECT parent_key AS survey_id, nullif({text("id", "p")}, '{{}}') AS survey_page_id, page_pos,
       CASE WHEN json_type(p, '$.questions') = 'ARRAY'
            THEN json_array_length(p, '$.questions')::INT END AS question_count
FROM {_DETAIL_PAGES} WHERE survey_page_id IS NOT NULL
{qualify_latest("parent_key, survey_page_id", "page_pos")}"""
