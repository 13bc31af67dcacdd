"""DuckDB SQL equivalents of the `relations` queries."""

from landfall.queries.shared_sql import (
    CURRENT_TRAFFIC,
    LISTED_STUDIES_AND_SERIES,
    ACTIVE_CHAT_MESSAGES,
    LATEST_ROSTER,
    SESSIONS,
    records,
    text,
)

JOIN_INHERIT = f"""
WITH {LISTED_STUDIES_AND_SERIES}
SELECT series.uid AS series_instance_uid, coalesce(own_study, studies.uid) AS study_instance_uid,
       coalesce(series.day, studies.day) AS study_date, modality
FROM series JOIN studies ON series.study = studies.uid"""

JOIN_LOOKUP = f"""
SELECT message_id, t.display_name AS team_name, c.display_name AS channel_name
FROM {ACTIVE_CHAT_MESSAGES} m
LEFT JOIN {LATEST_ROSTER} t ON t.entity = 'team' AND t.entity_id = m.team_id
LEFT JOIN {LATEST_ROSTER} c ON c.entity = 'channel' AND c.entity_id = m.channel_id"""

JOIN_JUNCTION = f"""
SELECT DISTINCT account, sync_run, parent_key || '_' || {text("id")} AS junction_id
FROM {records("leads/related", "data")}
SEMI JOIN (SELECT account, sync_run, {text("id")} AS parent_key
           FROM {records("leads/campaigns", "data")}) USING (account, sync_run, parent_key)
WHERE junction_id IS NOT NULL"""

UNION_SOURCES = f"""
SELECT 'reported' AS origin, property_id, report_date, country, active_users, sessions
FROM {CURRENT_TRAFFIC}
UNION ALL
SELECT 'computed', property_id, report_date, coalesce(country, '(not set)'),
       count(DISTINCT visitor_id), count(*)
FROM {SESSIONS} GROUP BY ALL"""
