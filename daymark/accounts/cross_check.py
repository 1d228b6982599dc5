"""DuckDB reference queries used by the tests to validate the Spark account jobs."""

from daymark.cross_check import DATED_USERS, GROWTH, IS_PROVIDER, date_range_sql

LATEST_ACCOUNTS_SQL = f"""
    SELECT a.uuid, id, reg_platform, status, mobile, email, first_created_at, row_count,
           channel_count
    FROM (SELECT uuid, max(id) AS id, count(*) AS row_count,
                 min(created_at) FILTER (reg_day IS NOT NULL) AS first_created_at,
                 count(DISTINCT reg_platform) AS channel_count
          FROM {DATED_USERS} WHERE uuid IS NOT NULL GROUP BY uuid) a
    JOIN app_users USING (id)"""

PERIOD_GROWTH_SQL = f"""
    WITH periods AS (
        SELECT DISTINCT grain, date_trunc(grain, as_of)::DATE AS period_start
        FROM {date_range_sql("2023-09-01", "2024-03-10")}, (VALUES ('week'), ('month')) grains (grain)),
    figures AS (
        SELECT grain, period_start, reg_platform,
            count(DISTINCT uuid)
                FILTER (date_trunc(grain, reg_day) = date_trunc(grain, period_start - 1)) AS prev,
            count(DISTINCT uuid)
                FILTER (date_trunc(grain, reg_day) = period_start AND reg_day <= '2024-03-10')
                AS curr
        FROM periods, {DATED_USERS} WHERE {IS_PROVIDER} GROUP BY ALL)
    SELECT *, {GROWTH} FROM figures"""

ROLLING_ACCOUNTS_SQL = f"""
    SELECT as_of, reg_platform,
           count(DISTINCT uuid) FILTER (reg_day = as_of) AS accounts_1d,
           count(DISTINCT uuid) FILTER (reg_day BETWEEN as_of - 6 AND as_of) AS accounts_7d,
           count(DISTINCT uuid) FILTER (reg_day BETWEEN as_of - 27 AND as_of) AS accounts_28d
    FROM {date_range_sql("2023-09-01", "2024-03-10")}, {DATED_USERS}
    WHERE reg_platform IS NOT NULL GROUP BY ALL"""

ANOMALIES_SQL = f"""
    WITH daily AS (
        SELECT day, reg_platform, count(DISTINCT uuid) FILTER (reg_day = day) AS accounts
        FROM {date_range_sql("2023-09-01", "2024-03-10", "day")}, {DATED_USERS}
        WHERE {IS_PROVIDER} GROUP BY ALL),
    compared AS (
        SELECT d.day AS reg_day, d.reg_platform, d.accounts,
               median(e.accounts::DOUBLE) AS baseline, mad(e.accounts::DOUBLE) AS spread
        FROM daily d JOIN daily e
          ON d.reg_platform = e.reg_platform AND e.day BETWEEN d.day - 28 AND d.day - 1
        WHERE d.day >= '2023-09-29' GROUP BY ALL)
    SELECT *, CASE WHEN accounts > baseline + 5 * greatest(spread, 1) THEN 'spike'
                   WHEN accounts < baseline - 5 * greatest(spread, 1) THEN 'dip'
                   ELSE 'normal' END AS verdict
    FROM compared"""

LATE_ARRIVALS_SQL = f"""
    SELECT reg_day, count(*) AS row_count, count(*) FILTER (delay > 0) AS late_rows,
           max(delay)::INTEGER AS max_delay_days
    FROM (SELECT reg_day, max(reg_day) OVER (ORDER BY id) - reg_day AS delay
          FROM {DATED_USERS} WHERE reg_day <= '2024-03-10')
    GROUP BY reg_day"""

BURSTS_SQL = f"""
    WITH slotted AS (
        SELECT *, created_at // 900 AS slot FROM {DATED_USERS}
        WHERE {IS_PROVIDER} AND reg_day IS NOT NULL),
    busy AS (
        SELECT * FROM slotted
        QUALIFY count(*) OVER (PARTITION BY reg_platform, slot)
             >= greatest(5, 0.1 * count(*) OVER (PARTITION BY reg_platform, reg_day)))
    SELECT reg_platform, to_timestamp(min(slot) * 900) AS burst_start,
           to_timestamp(max(slot) * 900 + 900) AS burst_end,
           count(*) AS row_count, count(DISTINCT uuid) AS accounts
    FROM (SELECT *, slot - dense_rank() OVER (PARTITION BY reg_platform ORDER BY slot) AS burst
          FROM busy)
    GROUP BY reg_platform, burst"""

CHANNEL_SWITCHES_SQL = f"""
    WITH entries AS (
        SELECT uuid, reg_platform, min(created_at) AS entered_at FROM {DATED_USERS}
        WHERE uuid IS NOT NULL AND reg_platform IS NOT NULL AND reg_day IS NOT NULL GROUP BY ALL)
    SELECT first_channel, later_channel, count(*) AS accounts, avg(seconds) / 86400 AS mean_days
    FROM (SELECT first(reg_platform) OVER w AS first_channel, reg_platform AS later_channel,
                 entered_at - first(entered_at) OVER w AS seconds
          FROM entries WINDOW w AS (PARTITION BY uuid ORDER BY entered_at, reg_platform))
    WHERE first_channel != later_channel GROUP BY ALL"""
