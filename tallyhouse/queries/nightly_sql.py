"""DuckDB reference SQL for the ``nightly`` queries."""

from tallyhouse.queries.activity_sql import HITS_CTE

_RECEIVED_HITS_CTES = f"""{HITS_CTE}, daily AS (
    SELECT user_id, day, date_trunc('month', day)::DATE AS month_start, count(*) AS num_hits
    FROM hits WHERE greatest(day, received_at::DATE) <= DATE '2023-02-02' GROUP BY ALL
)"""

DATELISTS_AS_RECEIVED = f"""
WITH {_RECEIVED_HITS_CTES}
SELECT user_id::VARCHAR AS user_id, list(day ORDER BY day) AS dates_active, date_current
FROM daily JOIN (SELECT DATE '2023-01-30' + unnest([0, 1, 2, 3])) snapshots(date_current)
    ON day <= date_current
GROUP BY ALL"""

HIT_ARRAYS_AS_RECEIVED = f"""
WITH {_RECEIVED_HITS_CTES}, slots AS (
    SELECT *, unnest(generate_series(
        month_start, least(last_day(month_start), DATE '2023-02-02'), INTERVAL 1 DAY
    ))::DATE AS day
    FROM (SELECT DISTINCT user_id, month_start FROM daily)
)
SELECT user_id, month_start, 'site_hits' AS metric_name,
    list(coalesce(num_hits, 0)::FLOAT ORDER BY day) AS metric_array
FROM slots LEFT JOIN daily USING (user_id, month_start, day) GROUP BY user_id, month_start"""
