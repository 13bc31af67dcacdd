"""DuckDB SQL equivalents of the queries in `changes`."""

from landfall.queries.shared_sql import (
    CHAT_CHANGES,
    CRM_CHANGES,
    CRM_DEDUP_CLAUSE,
    CURRENT_FRAMES,
    CURRENT_RESPONSES,
    ACTIVE_CRM_RECORDS,
    LATEST_ROSTER,
    crm_property,
    qualify_latest,
    history,
    json_long,
    mail_history_entries,
    number,
    records,
    text,
    json_timestamp,
)

INGEST_TABLES = f"""
SELECT 'crm_current' AS destination, 'cdc_with_deletes' AS ingestion_type, count(*) AS row_count,
       max(updated_at) AS newest FROM {ACTIVE_CRM_RECORDS}
UNION ALL SELECT 'poll_current', 'cdc', count(*), max(date_modified) FROM {CURRENT_RESPONSES}
UNION ALL SELECT 'frames_current', 'cdc', count(*), max(start_time) FROM {CURRENT_FRAMES}
UNION ALL SELECT 'roster_current', 'snapshot', count(*), max(created_at) FROM {LATEST_ROSTER}
UNION ALL SELECT 'chat_log', 'append', count(*), max(modified_at) FROM chat_messages"""

_RESPONSES = """(
    SELECT *, date_modified AS seq, false AS is_delete FROM poll_responses WHERE seq IS NOT NULL)"""
_RESPONSE_CONTENT = """struct_pack(
    survey_id, collector_id, response_status, date_created, total_time, contact, answer_pages)"""
INGEST_HISTORY = f"""
SELECT response_id, valid_from, valid_to, delivery_id, response_status
FROM {history(_RESPONSES, "response_id", _RESPONSE_CONTENT)}"""

_TICKETS = f"""(
    SELECT account, {json_long("id")} AS id, {json_timestamp("updated_at")} AS seq, false AS is_delete,
           [page_id, position] AS delivery_id, {text("status")} AS status,
           json_normalize(json_merge_patch('{{}}', r, '{{"updated_at": null}}')) AS content
    FROM {records("helpdesk/tickets", "tickets")} WHERE id IS NOT NULL AND seq IS NOT NULL)"""
INGEST_TICKET_HISTORY = f"""
SELECT account, id, valid_from, valid_to, status FROM {history(_TICKETS, "account, id", "content")}"""

CDC_LATEST = f"""
SELECT response_id, delivery_id, survey_id, response_status, date_modified FROM {CURRENT_RESPONSES}"""

CDC_LATEST_DELETES = f"""
WITH earlier AS (FROM (FROM {CRM_CHANGES} WHERE sync_run <= 3 {CRM_DEDUP_CLAUSE}) WHERE NOT is_delete)
SELECT object_type, record_id,
       CASE WHEN earlier.delivery_id IS NULL THEN 'insert' WHEN merged.delivery_id IS NULL THEN 'delete'
            WHEN earlier.delivery_id = merged.delivery_id THEN 'unchanged' ELSE 'update' END AS action,
       merged.delivery_id, merged.updated_at, merged.props_json
FROM earlier FULL JOIN {ACTIVE_CRM_RECORDS} merged USING (object_type, record_id)"""

_EDITS = "(SELECT *, modified_at AS seq, false AS is_delete FROM chat_messages WHERE seq IS NOT NULL)"
_CONTENT = "struct_pack(subject, importance, body, reactions, deleted_at)"
CDC_HISTORY = f"""
SELECT message_id, valid_from, valid_to, delivery_id, body.content AS content,
       coalesce(len(reactions), 0)::INT AS reaction_count, deleted_at
FROM {history(_EDITS, "message_id", _CONTENT)}"""

_STAGES = f"""(
    SELECT *, {crm_property("stage")} AS stage, {crm_property("owner_id")} AS owner_id
    FROM {CRM_CHANGES})"""
CDC_HISTORY_DELETES = f"""
SELECT object_type, record_id, valid_from, valid_to, stage, owner_id
FROM {history(_STAGES, "object_type, record_id", "[stage, owner_id]")}"""

DEALS_AS_OF = f"""
WITH states AS (
    FROM (SELECT *, unnest(generate_series(TIMESTAMPTZ '2024-10-08', TIMESTAMPTZ '2024-11-05',
                                           INTERVAL 7 DAY)) AS as_of
          FROM {CRM_CHANGES} WHERE object_type = 'deals')
    WHERE seq <= as_of {qualify_latest("record_id, as_of", "seq", "is_delete", "delivery_id")})
SELECT as_of, coalesce({crm_property("stage")}, '(none)') AS stage, count(*) AS deal_count,
       coalesce(sum({number(crm_property("amount"), "DECIMAL(18, 2)")}), 0)::DECIMAL(18, 2)
       AS total_amount
FROM states WHERE NOT is_delete GROUP BY ALL"""

_LISTING_CTES = """
numbers AS (
    SELECT snapshot_no, lead(snapshot_no) OVER (ORDER BY snapshot_no) AS next_no,
           row_number() OVER (ORDER BY snapshot_no DESC) AS age
    FROM (SELECT DISTINCT snapshot_no FROM roster_snapshots)),
listings AS (
    SELECT DISTINCT *, to_json(struct_pack(team_id, display_name, email, role_names, is_archived,
                                           created_at))::VARCHAR AS state
    FROM roster_snapshots JOIN numbers USING (snapshot_no))"""

SNAPSHOT_LATEST = f"""
WITH {_LISTING_CTES}
SELECT entity, entity_id,
       CASE WHEN a.state IS NULL THEN 'insert' WHEN b.state IS NULL THEN 'delete'
            WHEN a.state = b.state THEN 'unchanged' ELSE 'update' END AS change_type,
       b.team_id, b.display_name, b.email, b.is_archived
FROM (FROM listings WHERE age = 2) a
FULL JOIN (FROM listings WHERE age = 1) b USING (entity, entity_id)"""

SNAPSHOT_HISTORY = f"""
WITH {_LISTING_CTES},
runs AS (
    SELECT *, age - row_number() OVER (PARTITION BY entity, entity_id, state ORDER BY age) AS run
    FROM listings)
SELECT entity, entity_id, min(snapshot_no) AS valid_from, first(next_no ORDER BY age) AS valid_to,
       team_id, display_name, email, is_archived
FROM runs GROUP BY entity, entity_id, state, run, team_id, display_name, email, is_archived"""

DELETES_FROM_ARCHIVE = f"""
SELECT object_type, record_id, seq AS updated_at, delivery_id FROM {CRM_CHANGES}
WHERE is_delete AND seq > TIMESTAMPTZ '2024-10-08'"""

DELETES_FROM_LOG = f"""
SELECT account, message_id, min(history_id) AS history_id FROM {mail_history_entries("messagesDeleted")}
WHERE message_id IS NOT NULL AND history_id IS NOT NULL GROUP BY ALL"""

DELETES_FROM_MARKERS = f"""
SELECT delivery_id, message_id, seq AS sequence, is_delete FROM {CHAT_CHANGES}"""


def _batched_backfill_sql(table: str, key: str, cursor: str) -> str:
    return f"""(
        WITH RECURSIVE candidates AS (
            SELECT delivery_id, {key} AS record_id, {cursor} AS cursor_time,
                   count(*) OVER (ORDER BY {cursor}) AS so_far, (count(*) OVER () + 3) // 4 AS cap
            FROM {table} WHERE {cursor} >= TIMESTAMPTZ '2024-10-02'),
        batches (batch_no, loaded) AS (
            SELECT 1, 0::BIGINT
            UNION ALL SELECT batch_no + 1, (SELECT min(so_far) FROM candidates WHERE so_far >= loaded + cap)
            FROM batches WHERE loaded IS NOT NULL)
        SELECT delivery_id, record_id, cursor_time, max(batch_no) AS batch_no
        FROM candidates JOIN batches ON so_far > loaded GROUP BY ALL)"""


INGEST_BACKFILL = f"""
(SELECT 'poll_current' AS destination, *
 FROM {_batched_backfill_sql("poll_responses", "response_id", "date_modified")}
 {qualify_latest("record_id", "cursor_time", "delivery_id")})
UNION ALL SELECT 'chat_log', * FROM {_batched_backfill_sql("chat_messages", "message_id", "modified_at")}"""
