"""DuckDB reference SQL for the expected results of the ``activity`` queries."""

TIMESTAMPED_REQUESTS = r"""
SELECT *, CASE WHEN event_time >= '0001' AND regexp_full_match(
    event_time, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
) THEN try_cast(event_time AS TIMESTAMP) END AS event_ts
FROM web_events"""

HITS_CTE = f"""hits AS (
    SELECT *, event_ts::DATE AS day FROM ({TIMESTAMPED_REQUESTS})
    WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
)"""

ACTIVITY_CTES = f"""{HITS_CTE}, active AS (
    SELECT DISTINCT user_id::VARCHAR AS user_id, day FROM hits
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM active
), users AS (
    SELECT user_id, min(day) AS first_day FROM active GROUP BY user_id
)"""

LOG_VOLUMES = f"""
SELECT coalesce(event_ts, received_at)::DATE AS log_date, count(event_ts) AS num_requests,
    count(event_ts) FILTER (user_id IS NULL) AS num_anonymous,
    count(*) FILTER (received_at::DATE > event_ts::DATE) AS num_late,
    count(*) - count(event_ts) AS num_quarantined
FROM ({TIMESTAMPED_REQUESTS}) GROUP BY ALL"""

ACTIVE_DAYS = f"WITH {ACTIVITY_CTES} SELECT user_id, day AS active_date FROM active"


def _build_datelists_sql(snapshot_dates_sql: str) -> str:
    return f"""
WITH {ACTIVITY_CTES}
SELECT user_id, list(day ORDER BY day) AS dates_active, date_current
FROM active JOIN ({snapshot_dates_sql}) snapshots(date_current) ON day <= date_current
GROUP BY user_id, date_current"""


MONTH_END_DATELISTS = _build_datelists_sql("SELECT DATE '2023-01-31'")
CAUGHT_UP_DATELISTS = _build_datelists_sql(
    "SELECT DATE '2023-01-28' + unnest([0, 1, 2, 3])"
)
ALL_DATELISTS = _build_datelists_sql("FROM calendar")
RESTATED_DATELISTS = _build_datelists_sql("""
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE
    FROM hits WHERE received_at::DATE <= day""")

_ACTIVITY_AGES = f"""
WITH {ACTIVITY_CTES}
SELECT user_id, DATE '2023-01-31' - day AS age FROM active WHERE day <= DATE '2023-01-31'"""

BITMASKS = f"""
SELECT user_id, sum(if(age <= 30, 2 ** (31 - age), 0))::BIGINT AS activity_mask,
    lpad(bin(activity_mask), 32, '0') AS activity_bits,
    sum(if(age BETWEEN 1 AND 30, 2 ** (32 - age), 0))::BIGINT AS prior_days_mask,
    activity_mask > 0 AS is_monthly_active
FROM ({_ACTIVITY_AGES}) GROUP BY user_id"""

ACTIVITY_FLAGS = f"""
SELECT user_id, (count(*) FILTER (age < 31))::INTEGER AS active_days_31,
    (count(*) FILTER (age < 7))::INTEGER AS active_days_7,
    min(age) < 31 AS is_monthly_active, min(age) < 7 AS is_weekly_active
FROM ({_ACTIVITY_AGES}) GROUP BY user_id"""

MONTH_CALENDAR = f"""
SELECT user_id, DATE '2023-01-31' - age::INTEGER AS calendar_date, age IN ages AS is_active
FROM (
    SELECT user_id, list(age) AS ages, unnest(range(31)) AS age FROM ({_ACTIVITY_AGES}) GROUP BY user_id
)"""

STREAKS = f"""
WITH {ACTIVITY_CTES}, islands AS (
    SELECT *, day - (row_number() OVER (PARTITION BY user_id ORDER BY day))::INTEGER AS island
    FROM active
)
SELECT user_id, min(day) AS start_date, max(day) AS end_date, count(*)::INTEGER AS num_days,
    row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, island) = 1 AS is_longest,
    max(day) = (SELECT max(day) FROM active) AS is_open
FROM islands GROUP BY user_id, island"""

ACTIVE_USERS = f"""
WITH {ACTIVITY_CTES}
SELECT calendar_date, count(DISTINCT user_id) FILTER (day = calendar_date) AS daily_users,
    count(DISTINCT user_id) FILTER (day > calendar_date - 7) AS weekly_users,
    count(DISTINCT user_id) AS monthly_users, daily_users / nullif(monthly_users, 0) AS stickiness
FROM calendar LEFT JOIN active ON day BETWEEN calendar_date - 30 AND calendar_date
GROUP BY calendar_date"""

_USER_DAYS = f"""
WITH {ACTIVITY_CTES}
SELECT users.user_id, first_day, calendar_date, day IS NOT NULL AS today,
    lag(day IS NOT NULL) OVER (PARTITION BY users.user_id ORDER BY calendar_date) AS yesterday
FROM users JOIN calendar ON calendar_date >= first_day
LEFT JOIN active ON active.user_id = users.user_id AND day = calendar_date"""

GROWTH_ACCOUNTING = f"""
SELECT calendar_date, count(*) FILTER (calendar_date = first_day) AS new_users,
    count(*) FILTER (today AND yesterday) AS retained_users,
    count(*) FILTER (today AND NOT yesterday) AS resurrected_users,
    count(*) FILTER (NOT today AND yesterday) AS churned_users,
    count(*) FILTER (NOT today AND NOT yesterday) AS stale_users
FROM ({_USER_DAYS}) GROUP BY calendar_date"""

COHORT_RETENTION = f"""
SELECT first_day AS cohort_date, (calendar_date - first_day)::INTEGER AS days_since,
    count(*) AS cohort_size, count(*) FILTER (today) AS active_users,
    avg(today::INTEGER) AS retention
FROM ({_USER_DAYS}) GROUP BY first_day, calendar_date"""
