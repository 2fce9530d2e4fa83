"""DuckDB reference SQL for the final streaming outputs that have no equivalent batch query."""

from tallyhouse.queries.activity_sql import (
    ACTIVITY_CTES,
    HITS_CTE,
    TIMESTAMPED_REQUESTS,
)
from tallyhouse.queries.metrics_sql import build_monthly_arrays_sql

LATEST_DATELISTS = f"""
WITH {ACTIVITY_CTES}
SELECT user_id, list(day ORDER BY day) AS dates_active, date_current,
    sum(if(date_current - day <= 30, 2 ** (31 - (date_current - day)), 0))::BIGINT AS activity_mask
FROM (SELECT *, max(day) OVER () AS date_current FROM active) GROUP BY user_id, date_current"""

HIT_ARRAYS_TO_LAST_HIT = build_monthly_arrays_sql(
    "site_hits", "count(event_ts)", "last_hit"
)

ON_TIME_ACTIVE_USERS = f"""
WITH {HITS_CTE}
SELECT day AS active_date, count(DISTINCT user_id) FILTER (in_time) AS active_users,
    count(*) FILTER (in_time) AS num_hits, count(*) FILTER (NOT in_time) AS late_hits
FROM (SELECT *, received_at::DATE <= day + 1 AS in_time FROM hits) GROUP BY day"""

DISTINCT_REQUESTS = f"""
SELECT DISTINCT user_id, event_ts, url, event_ts::DATE AS event_date
FROM ({TIMESTAMPED_REQUESTS}) WHERE event_ts IS NOT NULL"""
