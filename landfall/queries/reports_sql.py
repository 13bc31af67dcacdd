"""DuckDB SQL equivalents of the `reports` queries."""

from landfall.queries.shared_sql import HITS, SESSION_HITS, SESSIONS, qualify_latest


def _sum_amount(expr: str) -> str:
    return f"coalesce(sum({expr}), 0)::DECIMAL(18, 2)"


def _dimension_columns(report: str, first_dim: str, second_dim: str = "''") -> str:
    return f"""'{report}' AS report, property_id, report_date,
        coalesce({first_dim}, '(not set)') AS dimension_1, coalesce({second_dim}, '(not set)') AS dimension_2"""


def _sum_quantity(event_name: str) -> str:
    return f"sum(IF(event_name = '{event_name}', coalesce(quantity, 1), 0))::BIGINT"


REPORT_METRICS = f"""
SELECT property_id, report_date, event_name, count(*) AS event_count,
       count(*) FILTER (is_view) AS page_views, count(*) FILTER (is_key) AS key_events,
       count(DISTINCT visitor_id) AS active_users, count(visitor_id) FILTER (hit_no = 1) AS new_users,
       {_sum_amount("revenue")} AS total_revenue
FROM (SELECT *, row_number() OVER (PARTITION BY property_id, visitor_id ORDER BY hit_time, hit_id)
                AS hit_no
      FROM {HITS})
GROUP BY ALL"""

REPORT_FILTERED = f"""
SELECT property_id, coalesce(country, '(not set)') AS country, device_category,
       count(*) AS event_count, count(DISTINCT visitor_id) AS active_users,
       {_sum_amount("revenue")} AS total_revenue
FROM {HITS} WHERE device_category IN ('mobile', 'tablet') AND page_path ILIKE '/shop/%'
GROUP BY ALL HAVING active_users >= 2 AND event_count > 5"""

REPORT_SESSIONS = f"""
SELECT property_id, report_date, coalesce(page_path, '(not set)') AS landing_page,
       count(*) AS sessions, count(DISTINCT visitor_id) AS active_users,
       count(*) FILTER (session_no = 1) AS new_users, avg(engaged::INT) AS engagement_rate,
       avg((NOT engaged)::INT) AS bounce_rate, avg(seconds) AS average_duration,
       count(*) / count(DISTINCT visitor_id) AS sessions_per_user, avg(views) AS views_per_session,
       sum(key_hits)::BIGINT AS key_events, {_sum_amount("income")} AS total_revenue
FROM {SESSIONS} GROUP BY ALL"""

REPORT_SESSION_PRESETS = f"WITH visits AS {SESSIONS}" + " UNION ALL ".join(
    f"""
    SELECT {_dimension_columns(*preset)}, count(*) AS sessions, count(*) FILTER (engaged) AS engaged_sessions,
           avg(engaged::INT) AS engagement_rate, count(DISTINCT visitor_id) AS active_users,
           count(*) FILTER (session_no = 1) AS new_users, sum(views)::BIGINT AS page_views,
           sum(key_hits)::BIGINT AS key_events
    FROM visits GROUP BY ALL"""
    for preset in (
        ("traffic_by_country", "country"),
        ("user_acquisition", "traffic_source", "traffic_medium"),
        ("device_breakdown", "device_category", "browser"),
        ("tech_details", "browser", "operating_system"),
        ("demographic_details", "lang", "country"),
        ("audience_performance", "audience_name"),
    )
)

REPORT_PAGE_PERFORMANCE = f"""
WITH viewed AS (
    SELECT property_id, visitor_id, session_no, report_date,
           coalesce(page_path, '(not set)') AS page_path,
           coalesce(page_title, '(not set)') AS page_title, count(*) AS hits
    FROM {SESSION_HITS} WHERE is_view GROUP BY ALL)
SELECT property_id, v.report_date, v.page_path, v.page_title, sum(hits)::BIGINT AS page_views,
       count(*) AS sessions, avg(seconds) AS average_duration, avg((NOT engaged)::INT) AS bounce_rate
FROM viewed v JOIN {SESSIONS} USING (property_id, visitor_id, session_no) GROUP BY ALL"""

REPORT_ITEM_PRESETS = " UNION ALL ".join(
    f"""
    SELECT {_dimension_columns(*preset)}, {_sum_quantity("view_item")} AS items_viewed,
           {_sum_quantity("add_to_cart")} AS items_added_to_cart,
           {_sum_quantity("purchase")} AS items_purchased,
           {_sum_quantity("view_promotion")} AS items_viewed_in_promotion,
           {_sum_quantity("select_promotion")} AS items_clicked_in_promotion,
           {_sum_amount("IF(event_name = 'purchase', revenue, 0)")} AS item_revenue
    FROM {HITS} WHERE {preset[1]} IS NOT NULL GROUP BY ALL"""
    for preset in (
        ("ecommerce_purchases", "item_id", "item_name"),
        ("promotions_performance", "promotion_name"),
    )
)

REPORT_NEW_RETURNING = f"""
SELECT property_id, report_date, IF(report_date = first_day, 'new', 'returning') AS visitor_type,
       count(DISTINCT visitor_id) AS active_users, count(*) AS sessions,
       avg(engaged::INT) AS engagement_rate
FROM (SELECT *, min(report_date) OVER (PARTITION BY property_id, visitor_id) AS first_day
      FROM {SESSIONS})
GROUP BY ALL"""

_ADVERTISING_REPORT = f"""
    SELECT property_id, report_date, coalesce(channel_group, '(not set)') AS channel_group,
           count(*) AS event_count, count(*) FILTER (is_key) AS key_events,
           {_sum_amount("ad_cost")} AS ad_cost, {_sum_amount("revenue")} AS total_revenue
    FROM {HITS}"""
REPORT_REFRESH = f"""
WITH first_load AS ({_ADVERTISING_REPORT} WHERE received_at < TIMESTAMPTZ '2024-10-22' GROUP BY ALL),
since AS (SELECT coalesce(max(report_date) - 3, DATE '0001-01-01') FROM first_load)
SELECT *, false AS refreshed FROM first_load WHERE report_date < (FROM since)
UNION ALL SELECT *, true FROM ({_ADVERTISING_REPORT} WHERE report_date >= (FROM since) GROUP BY ALL)"""

# The exact user counts that `report_users_approx` estimates.
EXACT_USERS = f"""
SELECT property_id, grain, period, count(DISTINCT visitor_id) AS active_users
FROM (SELECT *, unnest(['day', 'month', 'all']) AS grain,
             unnest([report_date::VARCHAR, strftime(report_date, '%Y-%m'), 'all']) AS period
      FROM {HITS} WHERE visitor_id IS NOT NULL)
GROUP BY ALL"""

_SESSION_REPORTS = " UNION ALL ".join(
    f"""SELECT {_dimension_columns(*report)}, count(*) AS sessions, count(DISTINCT visitor_id) AS active_users,
               count(*) FILTER (session_no = 1) AS new_users
        FROM visits GROUP BY ALL"""
    for report in (
        ("traffic_by_country", "country"),
        ("user_acquisition", "traffic_source", "traffic_medium"),
        ("device_breakdown", "device_category", "browser"),
        ("tech_details", "browser", "operating_system"),
        ("demographic_details", "lang", "country"),
        ("audience_performance", "audience_name"),
        ("landing_page_performance", "page_path"),
    )
)


def _load(load_no: int, received_before: str, existing_table: str) -> str:
    return f"""(
        WITH web_hits AS (FROM main.web_hits WHERE received_at < TIMESTAMPTZ '{received_before}'),
        visits AS {SESSIONS}
        SELECT *, {load_no} AS load_no FROM ({_SESSION_REPORTS})
        WHERE (report_date < (SELECT max(report_date) - 3 FROM {existing_table})) IS NOT TRUE)"""


WEB_PRESETS_SYNC = f"""
WITH one AS {_load(1, "2024-10-15", "(SELECT NULL::DATE AS report_date)")},
two AS (FROM one UNION ALL {_load(2, "2024-10-29", "one")})
FROM (FROM two UNION ALL {_load(3, "infinity", "two")})
{qualify_latest("report, property_id, report_date, dimension_1, dimension_2", "load_no")}"""
