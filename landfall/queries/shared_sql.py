"""DuckDB SQL fragments shared by multiple queries.

The queries read the landing tables through views of the same names, with the session time zone set
to UTC. They are written for simplicity rather than performance at scale.
"""


def _cast_if_matches(pattern: str, expr: str, target_type: str) -> str:
    return f"IF(regexp_full_match({expr}, '{pattern}'), TRY_CAST({expr} AS {target_type}), NULL)"


def number(expr: str, target_type: str = "DOUBLE") -> str:
    """Parse a decimal string as `target_type`."""
    return _cast_if_matches(
        r" *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *", expr, target_type
    )


def parse_truncated_integer(expr: str) -> str:
    """Parse a decimal string and truncate it to an integer."""
    return f"TRY_CAST(trunc({number(expr, 'DECIMAL(38, 12)')}) AS BIGINT)"


def integer(expr: str) -> str:
    """Parse an integer string as BIGINT."""
    return _cast_if_matches(" *[+-]?[0-9]+ *", expr, "BIGINT")


def boolean(expr: str) -> str:
    """Parse a string as a boolean, returning null for unknown tokens."""
    return f"""(CASE WHEN lower({expr}) IN ('true', 't', 'yes', 'y', '1') THEN true
                     WHEN lower({expr}) IN ('false', 'f', 'no', 'n', '0') THEN false END)"""


def parse_timestamp(expr: str) -> str:
    """Parse an ISO 8601 string as a timestamp."""
    pattern = r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)?"
    return _cast_if_matches(pattern, expr, "TIMESTAMPTZ")


def parse_compact_date(expr: str) -> str:
    """Parse a yyyyMMdd string as a date."""
    return f"IF(regexp_full_match({expr}, '[0-9]{{8}}'), try_strptime({expr}, '%Y%m%d')::DATE, NULL)"


def text(path: str, json_expr: str = "r") -> str:
    """Extract the string at a JSON path."""
    return f"json_extract_string({json_expr}, '$.{path}')"


def json_long(path: str, json_expr: str = "r") -> str:
    """Extract the number at a JSON path, truncated to an integer."""
    return parse_truncated_integer(text(path, json_expr))


def json_timestamp(path: str, json_expr: str = "r") -> str:
    """Extract the timestamp at a JSON path."""
    return parse_timestamp(text(path, json_expr))


def join_with_commas(list_expr: str) -> str:
    """Join a list of strings with commas, skipping nulls."""
    return f"coalesce(list_aggregate({list_expr}, 'string_agg', ','), '')"


def join_json_array(path: str, element_path: str = "") -> str:
    """Join the record's JSON array at `path` with commas, or return null if there is no array."""
    list_expr = f"json_extract_string(r, '$.{path}[*]{element_path}')"
    return f"(CASE WHEN json_type(r, '$.{path}') = 'ARRAY' THEN {join_with_commas(list_expr)} END)"


def pages(*endpoints: str) -> str:
    """Select the valid pages (HTTP 200, parseable JSON) of `endpoints`, with the parsed body as `doc`."""
    return f"""(
        SELECT * FROM (SELECT *, TRY_CAST(body AS JSON) AS doc FROM api_pages)
        WHERE endpoint IN {list(endpoints)} AND http_status = 200 AND doc IS NOT NULL)"""


def elements(
    relation: str,
    list_expr: str,
    element_col: str = "r",
    position_col: str = "position",
) -> str:
    """Explode a list into one row per element, with its zero-based position."""
    return f"""(
        SELECT * EXCLUDE (items), unnest(items) AS {element_col},
               (generate_subscripts(items, 1) - 1)::INT AS {position_col}
        FROM (SELECT *, {list_expr} AS items FROM {relation}))"""


def records(endpoint: str, records_key: str = "") -> str:
    """Explode an endpoint's valid pages into records `r`, from the array at `records_key` or the root."""
    path = f"$.{records_key}[*]" if records_key else "$[*]"
    return elements(pages(endpoint), f"json_extract(doc, '{path}')")


def latest_run_pages(endpoint: str) -> str:
    """Select the valid pages from each account's latest sync run, ignoring runs with no valid pages."""
    return f"(FROM {pages(endpoint)} QUALIFY sync_run = max(sync_run) OVER (PARTITION BY account))"


def qualify_latest(keys: str, *order_by: str) -> str:
    """Build a QUALIFY clause that keeps the first row per key, sorted by `order_by` descending, nulls last."""
    sort_order = ", ".join(f"{column} DESC NULLS LAST" for column in order_by)
    return f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {sort_order}) = 1"


def crm_property(name: str) -> str:
    """Extract a property from a CRM record, converting empty strings to null."""
    return f"nullif({text(name, 'TRY_CAST(props_json AS JSON)')}, '')"


def association_ids(json_expr: str) -> str:
    """Extract the IDs of a CRM association as a comma-separated string."""
    list_expr = f"list_concat(json_extract({json_expr}, '$.results[*]'), json_extract({json_expr}, '$[*]'))"
    id_expr = "CASE WHEN json_type(e) = 'OBJECT' THEN coalesce(e ->> 'id', '') ELSE e ->> '$' END"
    return join_with_commas(f"list_transform({list_expr}, lambda e: {id_expr})")


def tag_value(code: str, path_suffix: str = "[0]") -> str:
    """Extract the DICOM tag value selected by `path_suffix`, defaulting to the first value."""
    tag_expr = f"""coalesce(json_extract(r, '$."{code}"'), json_extract(r, '$."{code.lower()}"'))"""
    return text(f"Value{path_suffix}", tag_expr)


def tag_text(code: str, path_suffix: str = "[0]") -> str:
    """Extract a value with `tag_value`, converting empty strings to null."""
    return f"nullif({tag_value(code, path_suffix)}, '')"


def history(changes: str, keys: str, state_expr: str) -> str:
    """Build SCD Type 2 history from `changes`, which must have `seq`, `is_delete` and `delivery_id`."""
    return f"""(
        WITH winners AS (
            SELECT *, CASE WHEN NOT is_delete THEN to_json({state_expr})::VARCHAR END AS state
            FROM {changes} {qualify_latest(f"{keys}, seq", "is_delete", "delivery_id")}),
        steps AS (
            FROM winners
            QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY {keys} ORDER BY seq))
        SELECT *, seq AS valid_from, lead(seq) OVER (PARTITION BY {keys} ORDER BY seq) AS valid_to
        FROM steps QUALIFY NOT is_delete)"""


def mail_history_entries(change_type: str) -> str:
    """Select the mail history log entries of the given change type."""
    entries = elements(
        records("mail/history", "history"),
        f"json_extract(r, '$.{change_type}[*]')",
        "m",
        "mention_no",
    )
    return f"""(
        SELECT account, sync_run, {text("message.id", "m")} AS message_id,
               {text("message.threadId", "m")} AS thread_id,
               {integer(f"coalesce({text('id')}, {text('historyId', 'doc')})")} AS history_id
        FROM {entries})"""


def _value_by_header(field_type: str, header_name: str) -> str:
    headers = f"list_transform(json_extract(doc, '$.{field_type}Headers[*]'), lambda h: h ->> 'name')"
    return f"(json_extract(r, '$.{field_type}Values[*]')[list_position({headers}, '{header_name}')] ->> 'value')"


REPOSITORY_COLUMNS = """
    split_part(account, '/', 1) AS repository_owner,
    CASE WHEN contains(account, '/') THEN account[strpos(account, '/') + 1:] END AS repository_name"""

CRM_CHANGES = """(
    SELECT *, archived IS TRUE AS is_delete,
           CASE WHEN archived THEN coalesce(archived_at, updated_at) ELSE updated_at END AS seq
    FROM crm_records WHERE record_id IS NOT NULL AND seq IS NOT NULL)"""
CRM_DEDUP_CLAUSE = qualify_latest(
    "object_type, record_id", "seq", "is_delete", "delivery_id"
)
ACTIVE_CRM_RECORDS = (
    f"(FROM (FROM {CRM_CHANGES} {CRM_DEDUP_CLAUSE}) WHERE NOT is_delete)"
)

CHAT_CHANGES = """(
    SELECT *, removed IS TRUE OR deleted_at IS NOT NULL AS is_delete,
           coalesce(deleted_at, modified_at, CASE WHEN removed THEN fetched_at END) AS seq,
           CASE WHEN reply_to_id IS NULL THEN 'messages' ELSE 'message_replies' END AS table_name
    FROM chat_messages)"""
ACTIVE_CHAT_MESSAGES = f"""(
    FROM (FROM {CHAT_CHANGES} WHERE seq IS NOT NULL
          {qualify_latest("message_id", "seq", "is_delete", "delivery_id")})
    WHERE NOT is_delete)"""
LATEST_ROSTER = """(
    SELECT DISTINCT * FROM roster_snapshots
    WHERE snapshot_no = (SELECT max(snapshot_no) FROM roster_snapshots))"""

CURRENT_RESPONSES = f"""(
    FROM poll_responses WHERE date_modified IS NOT NULL
    {qualify_latest("response_id", "date_modified", "delivery_id")})"""
_PAGES = elements(CURRENT_RESPONSES, "answer_pages", "p", "page_pos")
_QUESTIONS = elements(_PAGES, "p.questions", "q", "question_pos")
CURRENT_ANSWERS = f"""(
    SELECT response_id, page_pos, question_pos, answer_pos, survey_id, p.id AS survey_page_id,
           q.id AS question_id, a.choice_id AS choice_id, a.text AS answer_text
    FROM {elements(_QUESTIONS, "q.answers", "a", "answer_pos")})"""

CURRENT_FRAMES = (
    f"(FROM event_frames {qualify_latest('frame_webid', 'sync_run', 'delivery_id')})"
)
TIMED_READINGS = f"""(
    SELECT tag_webid, reading_time, coalesce(good, true) AS good,
           coalesce(questionable, false) AS questionable, coalesce(substituted, false) AS substituted,
           coalesce(annotated, false) AS annotated, coalesce(units, '') AS units, sync_run,
           {number("raw_value")} AS value
    FROM sensor_readings WHERE reading_time IS NOT NULL)"""
SIGNAL = f"""(
    SELECT tag_webid, reading_time, value FROM {TIMED_READINGS} WHERE good AND value IS NOT NULL
    {qualify_latest("tag_webid, reading_time", "sync_run", "value")})"""

LOCALIZED_GRID_LOAD = r"""(
    SELECT *, clock::DATE AS local_date,
           CASE WHEN clock IS NOT NULL AND regexp_full_match(date_offset, '[+-]\d\d:\d\d')
                THEN TRY_CAST(local_time || date_offset AS TIMESTAMPTZ) END AS load_time
    FROM (SELECT *, try_strptime(local_time, '%Y-%m-%d %H:%M:%S') AS clock FROM grid_load))"""

EVENT_OBJECTS = """(
    FROM (SELECT *, TRY_CAST(line_text AS JSON) AS doc, doc -> 'properties' AS r FROM event_lines)
    WHERE json_type(doc) = 'OBJECT')"""
_STANDARD_KEYS = """('time', 'distinct_id', '$browser', '$browser_version', '$city', '$current_url',
                     '$os', '$screen_width')"""
CUSTOM_KEYS = f"""CASE WHEN json_type(r) = 'OBJECT' THEN
    {join_with_commas(f"list_sort(list_filter(json_keys(r), lambda k: k NOT IN {_STANDARD_KEYS}))")} END"""

MAIL_VERSIONS = f"""(
    SELECT account, page_id, doc AS r, {text("id", "doc")} AS message_id,
           {text("threadId", "doc")} AS thread_id, {text("snippet", "doc")} AS snippet,
           {integer(text("historyId", "doc"))} AS history_id
    FROM {pages("mail/message")})"""


def _child_or_parent_field(name: str) -> str:
    return f"(CASE WHEN json_exists(c, '$.{name}') THEN {text(name, 'c')} ELSE {text(name)} END)"


_EVENTS = records("helpdesk/ticket_events", "ticket_events")
TICKET_COMMENTS = f"""(
    SELECT account, page_id, position, child_position, c, {text("body", "c")} AS body,
           {parse_truncated_integer(_child_or_parent_field("id"))} AS id,
           {parse_truncated_integer(_child_or_parent_field("ticket_id"))} AS ticket_id,
           {parse_timestamp(_child_or_parent_field("created_at"))} AS created_at,
           {parse_timestamp(_child_or_parent_field("updated_at"))} AS updated_at
    FROM {elements(_EVENTS, "json_extract(r, '$.child_events[*]')", "c", "child_position")}
    WHERE {text("event_type", "c")} = 'Comment')"""

LISTED_STUDIES_AND_SERIES = f"""
studies AS (
    SELECT {tag_text("0020000D")} AS uid, {tag_text("00080020")} AS day
    FROM {records("imaging/studies")} WHERE uid IS NOT NULL {qualify_latest("uid", "page_id", "position")}),
series AS (
    SELECT {tag_text("0020000E")} AS uid, parent_key AS study, {tag_text("0020000D")} AS own_study,
           {tag_text("00080020")} AS day, {tag_text("00080060")} AS modality
    FROM {records("imaging/series")} WHERE uid IS NOT NULL {qualify_latest("uid", "page_id", "position")})"""

TRAFFIC_ROWS = f"""(
    SELECT page_id, position, sync_run, account AS property_id,
           {parse_compact_date(_value_by_header("dimension", "date"))} AS report_date,
           {_value_by_header("dimension", "country")} AS country,
           {integer(_value_by_header("metric", "activeUsers"))} AS active_users,
           {integer(_value_by_header("metric", "sessions"))} AS sessions,
           {integer(_value_by_header("metric", "screenPageViews"))} AS screen_page_views,
           {number(_value_by_header("metric", "engagementRate"))} AS engagement_rate
    FROM {records("report/traffic", "rows")})"""
CURRENT_TRAFFIC = f"""(
    SELECT * EXCLUDE (page_id, position, sync_run) FROM {TRAFFIC_ROWS}
    WHERE report_date IS NOT NULL AND country IS NOT NULL
    {qualify_latest("property_id, report_date, country", "sync_run", "page_id", "position")})"""

HITS = """(
    SELECT DISTINCT *, hit_time::DATE AS report_date, event_name = 'page_view' AS is_view,
           event_name IN ('purchase', 'sign_up') AS is_key
    FROM web_hits)"""
SESSION_HITS = f"""(
    SELECT *, sum(starts::INT) OVER visits AS session_no
    FROM (SELECT *, coalesce(epoch_us(hit_time) - epoch_us(lag(hit_time) OVER earlier) > 1800e6, true)
                    AS starts
          FROM {HITS} WHERE visitor_id IS NOT NULL
          WINDOW earlier AS (PARTITION BY property_id, visitor_id ORDER BY hit_time, hit_id))
    WINDOW visits AS (PARTITION BY property_id, visitor_id ORDER BY hit_time, hit_id))"""
SESSIONS = f"""(
    SELECT *, count(*) FILTER (is_view) OVER whole AS views,
           count(*) FILTER (is_key) OVER whole AS key_hits, sum(revenue) OVER whole AS income,
           (epoch_us(max(hit_time) OVER whole) - epoch_us(hit_time)) / 1e6 AS seconds,
           seconds > 10 OR views >= 2 OR key_hits > 0 AS engaged
    FROM {SESSION_HITS} WINDOW whole AS (PARTITION BY property_id, visitor_id, session_no)
    QUALIFY starts)"""
