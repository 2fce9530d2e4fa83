"""DuckDB reference SQL for the ``metrics`` queries."""

from tallyhouse.queries.activity_sql import HITS_CTE

_KEY = "user_id, month_start, metric_name"


def build_monthly_arrays_sql(
    metric_name: str, agg_sql: str, end_date_sql: str, condition: str = "true"
) -> str:
    """Build SQL for monthly arrays of a daily aggregate over filtered hits, padded to an end date."""
    return f"""
WITH {HITS_CTE}, used AS (FROM hits WHERE {condition}), months AS (
    SELECT user_id, date_trunc('month', day)::DATE AS month_start, max(day) AS last_hit
    FROM used GROUP BY ALL
), slots AS (
    SELECT user_id, month_start, unnest(
        generate_series(month_start, least(last_day(month_start), {end_date_sql}), INTERVAL 1 DAY)
    )::DATE AS day FROM months
), daily AS (
    SELECT user_id, month_start, day, {agg_sql}::FLOAT AS amount
    FROM slots LEFT JOIN used USING (user_id, day) GROUP BY ALL
)
SELECT user_id, month_start, '{metric_name}' AS metric_name, list(amount ORDER BY day) AS metric_array
FROM daily GROUP BY user_id, month_start"""


DAILY_HITS = f"""
WITH {HITS_CTE} SELECT user_id, day AS date_current, count(*) AS num_hits FROM hits GROUP BY ALL"""

_INITIAL_HIT_ARRAYS = build_monthly_arrays_sql(
    "site_hits",
    "count(event_ts)",
    "DATE '2023-01-08'",
    "day BETWEEN '2023-01-01' AND '2023-01-08'",
)

METRICS_AFTER_DAILY_UPSERTS = f"""
SELECT {_KEY}, CASE WHEN month_start = '2023-01-01' AND metric_name = 'site_hits'
    THEN list_concat(coalesce(fresh.metric_array, repeat([0::FLOAT], 8)), kept.metric_array[9:])
    ELSE kept.metric_array END AS metric_array
FROM stored_metrics kept FULL JOIN ({_INITIAL_HIT_ARRAYS}) fresh USING ({_KEY})"""

HIT_ARRAYS_INTO_FEBRUARY = build_monthly_arrays_sql(
    "site_hits", "count(event_ts)", "DATE '2023-02-01'", "day <= '2023-02-01'"
)

_LAST_DAY = "(SELECT max(day) FROM used)"

HIT_AND_URL_ARRAYS = f"""
FROM ({build_monthly_arrays_sql("site_hits", "count(event_ts)", _LAST_DAY)})
UNION ALL FROM ({build_monthly_arrays_sql("distinct_urls", "count(DISTINCT url)", _LAST_DAY)})"""

RESTATED_ARRAY_ELEMENTS = f"""
WITH {HITS_CTE}
SELECT user_id, date_trunc('month', day)::DATE AS month_start, dayofmonth(day)::INTEGER AS slot,
    count(*) FILTER (received_at::DATE <= day) AS old_hits, count(*) AS new_hits
FROM hits GROUP BY user_id, day HAVING old_hits < new_hits"""

METRICS_AFTER_BATCH = f"""
WITH accepted AS (
    FROM metric_updates
    WHERE user_id IS NOT NULL AND month_start IS NOT NULL AND metric_name IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY {_KEY}) = 1
)
FROM accepted UNION ALL FROM stored_metrics ANTI JOIN accepted USING ({_KEY})"""

_ARRAY_ELEMENTS = f"""
FROM (
    SELECT {_KEY}, month_start + (generate_subscripts(metric_array, 1) - 1)::INTEGER AS metric_date,
        unnest(metric_array) AS metric_value
    FROM stored_metrics
) WHERE metric_value IS NOT NULL AND metric_date <= last_day(month_start)"""

EXPLODED_METRICS = f"""
SELECT *, sum(metric_value::DOUBLE) OVER (PARTITION BY {_KEY} ORDER BY metric_date) AS month_to_date
FROM ({_ARRAY_ELEMENTS})"""

DAILY_TOTALS = f"""
SELECT metric_name, metric_date, sum(metric_value::DOUBLE) AS total_value, count(*) AS num_values,
    count(*) FILTER (metric_value > 0) AS num_active
FROM ({_ARRAY_ELEMENTS}) GROUP BY ALL"""

MONTH_OVER_MONTH = f"""
WITH totals AS (
    SELECT {_KEY}, coalesce(sum(metric_value::DOUBLE), 0) AS month_total
    FROM stored_metrics LEFT JOIN ({_ARRAY_ELEMENTS}) USING ({_KEY}) GROUP BY ALL
)
SELECT now.*, past.month_total AS previous_total,
    now.month_total / if(past.month_total = 0, 1, past.month_total) AS growth
FROM totals now LEFT JOIN totals past
    ON past.user_id = now.user_id AND past.metric_name = now.metric_name
    AND past.month_start = date_trunc('month', now.month_start) - INTERVAL 1 MONTH"""
