"""DuckDB SQL equivalents of the `reshaping` queries. Those that parse CSV or ZIP files have no equivalent."""

from landfall.queries.shared_sql import (
    CURRENT_ANSWERS,
    CUSTOM_KEYS,
    EVENT_OBJECTS,
    REPOSITORY_COLUMNS,
    TICKET_COMMENTS,
    TIMED_READINGS,
    TRAFFIC_ROWS,
    association_ids,
    elements,
    integer,
    json_long,
    pages,
    records,
    tag_value,
    tag_text,
    text,
    json_timestamp,
)

_LEADS_PAGES = pages(
    "leads/records", "leads/deleted", "leads/campaigns", "leads/related"
)
READ_JSON_PAGES = f"""
SELECT page_id, position, account, {text("id")} AS id
FROM {elements(_LEADS_PAGES, "json_extract(doc, '$.data[*]')")}"""

READ_JSONL = r"""
SELECT sync_run, json_type(doc) IS DISTINCT FROM 'OBJECT' AS is_bad, doc ->> 'event' AS event,
       count(*) AS line_count
FROM (SELECT *, TRY_CAST(line_text AS JSON) AS doc FROM event_lines)
WHERE NOT regexp_full_match(line_text, '\s*') GROUP BY ALL"""

WRITE_BLOBS = """
SELECT file_id, octet_length(file_bytes) AS byte_count, sha256(file_bytes) AS sha256_hex
FROM export_files"""

# Scan each character: a non-leading uppercase letter starts a new word if it follows a lowercase
# letter or digit, or precedes a lowercase letter.
_SNAKE_CASE = """lower(array_to_string([
    IF(i > 1 AND k[i] GLOB '[A-Z]' AND (k[i - 1] GLOB '[a-z0-9]' OR k[i + 1] GLOB '[a-z]'), '_', '') || k[i]
    FOR i IN range(1, len(k) + 1)], ''))"""
SNAKE_CASE_KEYS = f"""
WITH RECURSIVE nodes (page_id, path, node) AS (
    SELECT page_id, NULL::VARCHAR, doc -> 'result' FROM {pages("survey/definition")}
    WHERE json_type(doc, '$.result') = 'OBJECT'
    UNION ALL
    SELECT page_id, concat_ws('.', path, steps[n]), children[n]
    FROM (SELECT *, generate_subscripts(steps, 1) AS n
          FROM (SELECT page_id, path,
                       list_concat(json_extract(node, '$.*'), json_extract(node, '$[*]')) AS children,
                       IF(json_type(node) = 'OBJECT',
                          list_transform(json_keys(node), lambda k: {_SNAKE_CASE}),
                          range(len(children))::VARCHAR[]) AS steps
                FROM nodes))
    WHERE NOT list_contains(steps[n + 1:], steps[n]))
SELECT page_id, path, node ->> '$' AS value FROM nodes
WHERE json_type(node) NOT IN ('OBJECT', 'ARRAY', 'NULL')"""

NORMALIZE_READINGS = f"FROM {TIMED_READINGS}"

EXPLODE_CHILDREN = f"FROM {CURRENT_ANSWERS}"

EXPLODE_TYPED_EVENTS = f"""
SELECT page_id, position, child_position, id, ticket_id, created_at, body FROM {TICKET_COMMENTS}"""

NULLIFY_EMPTY = """
SELECT delivery_id, unnest(json_keys(doc)) AS property,
       nullif(unnest(json_extract_string(doc, '$.*')), '') AS value
FROM (SELECT *, TRY_CAST(props_json AS JSON) AS doc FROM crm_records)"""

STRINGIFY_NESTED = """
SELECT delivery_id, to_json(sender)::VARCHAR AS sender, to_json(reactions)::VARCHAR AS reactions,
       to_json(event_detail)::VARCHAR AS event_detail
FROM chat_messages"""

FLATTEN_FIELDS = f"""
SELECT page_id, position, {text("sha")} AS sha,
       coalesce({text("author.login")}, {text("commit.author.email")},
                {text("commit.committer.email")}) AS author,
       coalesce({json_timestamp("commit.committer.date")}, {json_timestamp("commit.author.date")}) AS committed_at
FROM {records("code/commits")}"""

SPLIT_PROPERTIES = f"""
SELECT line_id, {json_long("time")} AS epoch_seconds, {text('"$os"')} AS os,
       {json_long('"$screen_width"')} AS screen_width, {CUSTOM_KEYS} AS custom_keys
FROM {EVENT_OBJECTS}"""

ASSOCIATION_IDS = f"""
SELECT delivery_id, related_type, {association_ids("listed")} AS ids
FROM (SELECT delivery_id, unnest(json_keys(doc)) AS related_type,
             unnest(json_extract(doc, '$.*')) AS listed
      FROM (SELECT *, TRY_CAST(associations_json AS JSON) AS doc FROM crm_records))"""

PROJECT_TAGS = f"""
SELECT page_id, position, {tag_text("0020000E")} AS series_instance_uid,
       {tag_text("0020000D")} AS study_instance_uid, {integer(tag_value("00200011"))} AS series_number,
       {tag_text("00080060")} AS modality
FROM {records("imaging/series")}"""

ZIP_REPORT_ROWS = f"SELECT * EXCLUDE (sync_run) FROM {TRAFFIC_ROWS}"

STAMP_LINEAGE = f"""
SELECT page_id, position, {json_long("id")} AS id, account, {REPOSITORY_COLUMNS}, 'code' AS source,
       TIMESTAMPTZ '2024-11-05' AS loaded_at
FROM {records("code/pulls")}"""
