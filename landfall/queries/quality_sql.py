"""DuckDB SQL equivalents of the `quality` queries."""

from landfall.queries.shared_sql import (
    EVENT_OBJECTS,
    ACTIVE_CHAT_MESSAGES,
    MAIL_VERSIONS,
    LATEST_ROSTER,
    mail_history_entries,
)

SCHEMA_DRIFT = f"""
WITH RECURSIVE nodes (line_id, path, node) AS (
    SELECT line_id, NULL::VARCHAR, doc FROM {EVENT_OBJECTS}
    UNION ALL
    SELECT line_id, concat_ws('.', path, unnest(json_keys(o))), unnest(json_extract(o, '$.*'))
    FROM (SELECT line_id, path, unnest(list_append(json_extract(node, '$[*]'), node)) AS o FROM nodes)),
found AS (
    SELECT path, count(DISTINCT line_id) AS lines FROM nodes WHERE path IS NOT NULL GROUP BY ALL),
declared AS (
    SELECT unnest(['event', 'properties']) AS path
    UNION ALL
    SELECT 'properties.' || unnest([
        'time', 'distinct_id', '$insert_id', '$browser', '$browser_version', '$city', '$os',
        '$region', 'cart', 'cart.id', 'cart.lines', 'cart.lines.sku', 'cart.lines.qty', 'limits']))
SELECT path,
       CASE WHEN found.path IS NULL THEN 'absent' WHEN declared.path IS NOT NULL THEN 'matching'
            WHEN starts_with(path, 'properties.limits.') THEN 'covered' ELSE 'undeclared' END AS status,
       coalesce(lines, 0) AS line_count
FROM found FULL JOIN declared USING (path)"""

CONTRACT_AUDIT = r"""
WITH lines AS (
    SELECT sync_run, coalesce(regexp_full_match(line_text, '\s*'), true) AS blank,
           NOT blank AND NOT is_object AS unparsable,
           is_object AND (doc ->> '$.properties."$insert_id"') IS NULL AS null_key,
           is_object AND (doc ->> '$.properties.time') IS NULL AS null_cursor,
           null_key AND null_cursor AND (doc ->> 'event') IS NULL AS all_null
    FROM (SELECT *, TRY_CAST(line_text AS JSON) AS doc,
                 coalesce(json_type(doc) = 'OBJECT', false) AS is_object
          FROM event_lines)),
records AS (
    SELECT sync_run, archived IS NOT TRUE AND record_id IS NULL AS null_key,
           archived IS NOT TRUE AND updated_at IS NULL AS null_cursor,
           archived IS TRUE AND record_id IS NULL AS keyless_delete,
           props_json IS NOT NULL AND json_type(TRY_CAST(props_json AS JSON)) IS DISTINCT FROM 'OBJECT'
           AS unparsable
    FROM crm_records)
SELECT source_table, sync_run, check_name, count(*) AS rows_checked,
       count(*) FILTER (is_broken) AS violations
FROM (SELECT 'event_lines' AS source_table, *
      FROM lines UNPIVOT (is_broken FOR check_name IN (COLUMNS(* EXCLUDE (sync_run))))
      UNION ALL SELECT 'crm_records', *
      FROM records UNPIVOT (is_broken FOR check_name IN (COLUMNS(* EXCLUDE (sync_run)))))
GROUP BY ALL"""

RECONCILE_ROWS = f"""
SELECT account, message_id, thread_id, count(*) AS source_rows FROM {mail_history_entries("messagesAdded")} s
WHERE NOT EXISTS (FROM {MAIL_VERSIONS} d WHERE d.account = s.account
                  AND d.message_id IS NOT DISTINCT FROM s.message_id
                  AND d.thread_id IS NOT DISTINCT FROM s.thread_id)
GROUP BY ALL"""

TABLE_ROW_COUNTS = f"""
SELECT table_name, count(loaded.table_name) AS row_count
FROM (SELECT unnest(['teams', 'channels', 'members', 'messages', 'message_replies']) AS table_name)
LEFT JOIN (SELECT entity || 's' AS table_name FROM {LATEST_ROSTER}
           UNION ALL SELECT table_name FROM {ACTIVE_CHAT_MESSAGES}) loaded USING (table_name)
GROUP BY ALL"""

FAILED_REQUESTS = """
SELECT endpoint, account, parent_key, sync_run, page_no, count(*) AS attempts,
       arg_max(IF(http_status = 200, 'body is not valid JSON', 'HTTP status ' || http_status), page_id)
       AS last_reason
FROM api_pages GROUP BY ALL
HAVING NOT bool_or(http_status = 200 AND TRY_CAST(body AS JSON) IS NOT NULL)"""
