"""DuckDB reference queries for the `assets` module."""

from landfall.queries.shared_sql import CURRENT_FRAMES

_TREE_CTE = r"""
WITH RECURSIVE tree (webid, parent_webid, ancestors, path) AS (
    SELECT webid, '', [webid], coalesce(asset_name, '') FROM plant_assets
    WHERE asset_kind = 'element' AND coalesce(parent_webid, '') = ''
    UNION ALL
    SELECT a.webid, a.parent_webid, list_append(ancestors, a.webid),
           path || '\' || coalesce(asset_name, '')
    FROM plant_assets a JOIN tree ON a.parent_webid = tree.webid WHERE asset_kind = 'element')"""

FLATTEN_HIERARCHY = f"""{_TREE_CTE}
SELECT webid, parent_webid, ancestors[1] AS root_webid, (len(ancestors) - 1)::INT AS depth, path
FROM tree"""

HIERARCHY_ROLLUP = f"""{_TREE_CTE}
SELECT ancestor AS webid, count(DISTINCT element) AS element_count,
       count(DISTINCT p.webid) AS point_count, count(reading_time) AS reading_count,
       max(reading_time) AS last_reading
FROM (SELECT webid AS element, unnest(ancestors) AS ancestor FROM tree)
LEFT JOIN plant_assets p ON p.parent_webid = element AND p.asset_kind = 'point'
LEFT JOIN (SELECT DISTINCT tag_webid, reading_time FROM sensor_readings) ON tag_webid = p.webid
GROUP BY ancestor"""

JOIN_INTERVALS = f"""
SELECT range_start, frame_webid, start_time, end_time,
       start_time < range_end AND (end_time IS NULL OR end_time > range_start) AS is_overlapping,
       start_time >= range_start AND start_time < range_end AS starts_in,
       coalesce(end_time >= range_start AND end_time < range_end, false) AS ends_in
FROM (SELECT *, range_start + INTERVAL 8 HOUR AS range_end
      FROM (SELECT *, unnest(range(TIMESTAMPTZ '2024-10-01', TIMESTAMPTZ '2024-11-05',
                                   INTERVAL 8 HOUR)) AS range_start
            FROM {CURRENT_FRAMES} WHERE start_time IS NOT NULL))
WHERE is_overlapping OR starts_in OR ends_in"""

UNION_REFERENCES = f"""
SELECT DISTINCT frame_webid, element_webid,
       IF(element_webid = primary_webid, 'primary', 'referenced') AS relationship_type,
       start_time, end_time
FROM (SELECT *, unnest(list_append(referenced_webids, primary_webid)) AS element_webid
      FROM {CURRENT_FRAMES})
WHERE element_webid != ''"""

EXPLODE_MAP = """
FROM (SELECT webid, unnest(json_keys(doc)) AS rel, asset_kind AS entity_type,
             unnest(json_extract_string(doc, '$.*')) AS href
      FROM (SELECT *, TRY_CAST(links_json AS JSON) AS doc FROM plant_assets))
WHERE href IS NOT NULL"""

TYPE_CATALOG = r"""
WITH stripped AS (
    SELECT regexp_replace(coalesce(descriptor_text, ''), '^\s+|\s+$', '', 'g') AS descriptor,
           regexp_replace(coalesce(engineering_units, ''), '^\s+|\s+$', '', 'g') AS engineering_units
    FROM plant_assets WHERE asset_kind = 'point')
SELECT *, row_number() OVER (ORDER BY count_points DESC, point_type, engineering_units)::INT AS rank_no
FROM (SELECT IF(descriptor = '', 'Unknown', split_part(descriptor, ' ', 1)) AS point_type,
             engineering_units, count(*) AS count_points
      FROM stripped GROUP BY ALL)"""
