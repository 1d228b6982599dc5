"""DuckDB reference queries used by the tests to validate the Spark audience jobs."""

from daymark.cross_check import (
    CONTACT,
    DATED_USERS,
    IS_COUNTED,
    IS_PROVIDER,
    PAIRS,
    PLATFORM_NAME,
    date_range_sql,
    epoch_to_date_sql,
)

ACCOUNT_CONTACTS_SQL = f"""
    SELECT id, device_type, uuid, {PLATFORM_NAME} AS platform,
           device_type || '_' || {CONTACT} AS contact_key, reg_day, count(*) AS links
    FROM {DATED_USERS} JOIN user_devices ON user_id = uuid
    WHERE status = 0 AND device_type != 0 GROUP BY ALL"""

COMBINATIONS_SQL = f"""
    SELECT array_to_string(types, ',') AS device_types, len(types)::INTEGER AS type_count,
           count(*) AS contacts, count(*) / sum(count(*)) OVER () AS share
    FROM (SELECT list_sort(list(DISTINCT device_type)) AS types FROM {PAIRS} GROUP BY contact)
    GROUP BY types"""

OVERLAPS_SQL = f"""
    WITH audiences AS (SELECT DISTINCT device_type, contact FROM {PAIRS}),
    sizes AS (SELECT device_type, count(*) AS n FROM audiences GROUP BY ALL),
    common AS (
        SELECT a.device_type AS type_a, b.device_type AS type_b, count(*) AS n
        FROM audiences a JOIN audiences b USING (contact) GROUP BY ALL)
    SELECT a.device_type AS type_a, b.device_type AS type_b, a.n AS contacts_a, b.n AS contacts_b,
           coalesce(c.n, 0) AS shared, shared / (a.n + b.n - shared) AS jaccard
    FROM sizes a JOIN sizes b ON a.device_type < b.device_type
    LEFT JOIN common c ON c.type_a = a.device_type AND c.type_b = b.device_type"""

PROVIDER_TOTALS_SQL = f"""
    SELECT coalesce(p.reg_platform, 'Total') AS reg_platform,
           coalesce(p.device_type, -1) AS device_type,
           count(DISTINCT contact) AS contacts, count(*) AS summed_contacts
    FROM (SELECT DISTINCT reg_platform, device_type, contact FROM {PAIRS} WHERE {IS_PROVIDER}) p
    GROUP BY CUBE (p.reg_platform, p.device_type)"""

_SIGN_INS = (
    f"(FROM user_devices WHERE {IS_COUNTED} AND linked_at BETWEEN 0 AND 2147483647)"
)

ACTIVATION_BY_COHORT_SQL = f"""
    WITH accounts AS (
        SELECT reg_platform, date_trunc('week', min(reg_day))::DATE AS cohort_week,
               min(linked_at) - min(created_at) AS delay
        FROM {DATED_USERS} LEFT JOIN {_SIGN_INS} ON user_id = uuid
        WHERE {IS_PROVIDER} AND uuid IS NOT NULL AND reg_day IS NOT NULL
        GROUP BY reg_platform, uuid)
    SELECT reg_platform, cohort_week, count(*) AS accounts,
           count(*) FILTER (delay <= 86400) AS within_1d,
           count(*) FILTER (delay <= 604800) AS within_7d,
           count(*) FILTER (delay <= 2419200) AS within_28d, count(delay) AS activated
    FROM accounts GROUP BY ALL"""

ADOPTION_PATHS_SQL = f"""
    WITH adoptions AS (
        SELECT user_id, device_type, min(linked_at) AS adopted
        FROM {_SIGN_INS} WHERE user_id IS NOT NULL GROUP BY ALL),
    steps AS (
        SELECT device_type AS from_type, lead(device_type) OVER w AS to_type,
               lead(adopted) OVER w - adopted AS gap, row_number() OVER w AS step
        FROM adoptions WINDOW w AS (PARTITION BY user_id ORDER BY adopted, device_type))
    SELECT from_type, to_type, count(*) AS accounts, count(*) FILTER (step = 1) AS first_steps,
           avg(gap) AS mean_gap_seconds
    FROM steps WHERE to_type IS NOT NULL GROUP BY ALL"""

TOP_ACCOUNTS_BY_DEVICE_COUNT_SQL = f"""
    SELECT device_type,
           (row_number() OVER (PARTITION BY device_type ORDER BY devices DESC, user_id))::INTEGER
           AS place, user_id, devices, links
    FROM (SELECT device_type, user_id, count(DISTINCT device_id) AS devices, count(*) AS links
          FROM user_devices WHERE {IS_COUNTED} AND user_id IS NOT NULL AND device_id != ''
          GROUP BY ALL)
    QUALIFY place <= 10"""

_ACTIVE_DAYS = f"""(
    SELECT unnest([device_type, -1]) AS device_type, user_id, {epoch_to_date_sql("linked_at")} AS day
    FROM {_SIGN_INS} WHERE user_id IS NOT NULL AND day <= '2024-03-10')"""

_ACCOUNT_DAYS = f"""(
    FROM {_ACTIVE_DAYS} WHERE user_id IN (SELECT uuid FROM app_users WHERE status = 0))"""

ACTIVE_ACCOUNTS_SQL = f"""
    SELECT as_of, device_type, count(DISTINCT user_id) FILTER (day = as_of) AS active_1d,
           count(DISTINCT user_id) FILTER (day BETWEEN as_of - 6 AND as_of) AS active_7d,
           count(DISTINCT user_id) FILTER (day BETWEEN as_of - 27 AND as_of) AS active_28d
    FROM {date_range_sql("2023-09-01", "2024-03-10")}, {_ACCOUNT_DAYS} GROUP BY ALL"""

WEEKLY_FLOWS_SQL = f"""
    WITH presence AS (
        SELECT device_type, week, user_id, bool_or(day BETWEEN week AND week + 6) AS this_week,
               bool_or(day BETWEEN week - 7 AND week - 1) AS last_week, bool_or(day < week) AS known
        FROM {date_range_sql("2023-08-28", "2024-03-10", "week")}, {_ACCOUNT_DAYS}
        WHERE isodow(week) = 1 GROUP BY ALL)
    SELECT device_type, week, count(*) FILTER (this_week) AS active,
           count(*) FILTER (this_week AND NOT known) AS new,
           count(*) FILTER (this_week AND last_week) AS retained,
           count(*) FILTER (this_week AND known AND NOT last_week) AS returned,
           count(*) FILTER (last_week AND NOT this_week) AS lapsed
    FROM presence GROUP BY ALL"""

RETENTION_BY_COHORT_SQL = f"""
    WITH accounts AS (
        SELECT uuid, reg_platform, date_trunc('week', min(reg_day))::DATE AS cohort_week
        FROM {DATED_USERS} WHERE {IS_PROVIDER} AND uuid IS NOT NULL GROUP BY uuid, reg_platform
        HAVING min(reg_day) BETWEEN '2023-09-01' AND '2024-03-10')
    SELECT reg_platform, cohort_week, week_no::INTEGER AS week_no, count(DISTINCT uuid) AS accounts,
           count(DISTINCT user_id) AS active,
           count(DISTINCT user_id) / count(DISTINCT uuid) AS share
    FROM accounts JOIN range(30) weeks (week_no)
      ON cohort_week + 7 * week_no::INTEGER <= '2024-03-10'
    LEFT JOIN {_ACTIVE_DAYS} ON user_id = uuid AND day - cohort_week - 7 * week_no BETWEEN 0 AND 6
    GROUP BY reg_platform, cohort_week, week_no"""
