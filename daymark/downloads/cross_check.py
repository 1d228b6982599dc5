"""DuckDB reference queries used by the tests to verify the download counter jobs."""

from daymark.cross_check import (
    COUNTERS,
    GROWTH,
    INTEGER_VALUE,
    IS_REPORTED,
    JSON_OBJECT,
    READINGS,
    json_entries_sql,
)

READINGS_SQL = f"SELECT * FROM {READINGS}"

MALFORMED_COUNTERS_SQL = f"""
    WITH counters AS (SELECT DISTINCT * FROM {COUNTERS} WHERE meta_value IS NOT NULL)
    SELECT meta_id, modified_at, 'not_object' AS problem, []::TEXT[] AS bad_keys, meta_value
    FROM counters WHERE {JSON_OBJECT} IS NULL
    UNION ALL
    SELECT meta_id, modified_at, 'bad_value', list(json_key ORDER BY json_key), meta_value
    FROM {json_entries_sql("counters")}
    WHERE written_as != 'NULL' AND {INTEGER_VALUE} IS NULL
    GROUP BY meta_id, modified_at, meta_value"""

COUNTER_DROPS_SQL = f"""
    SELECT *, lag(modified_at) OVER w AS previous_at, lag(downloads) OVER w AS previous_downloads
    FROM (SELECT meta_id, platform, modified_at, max(downloads) AS downloads
          FROM {READINGS} WHERE downloads IS NOT NULL GROUP BY ALL)
    WINDOW w AS (PARTITION BY meta_id, platform ORDER BY modified_at)
    QUALIFY downloads < previous_downloads"""

DAILY_GAINS_SQL = f"""
    WITH highest AS (
        SELECT platform, record_date, max(downloads) AS downloads
        FROM {READINGS} WHERE downloads IS NOT NULL GROUP BY ALL),
    days AS (
        SELECT platform,
            unnest(generate_series(min(record_date), max(record_date), INTERVAL 1 DAY))::DATE AS day
        FROM highest GROUP BY platform)
    SELECT d.platform, day AS record_date, downloads, day != h.record_date AS carried,
           downloads - lag(downloads) OVER (PARTITION BY d.platform ORDER BY day) AS gain
    FROM days d ASOF JOIN highest h ON d.platform = h.platform AND day >= h.record_date"""

COLLECTOR_LAG_SQL = f"""
    WITH own AS (
        SELECT meta_id, platform, max(downloads) AS curr,
               max(max(downloads)) OVER (PARTITION BY platform) AS prev
        FROM {READINGS}
        WHERE record_date = '2024-03-10' AND downloads IS NOT NULL AND {IS_REPORTED}
        GROUP BY meta_id, platform)
    SELECT meta_id, count(*) AS platforms, count(*) FILTER (curr < prev) AS behind,
           min(growth_pct) FILTER (prev > 0) AS worst_gap_pct
    FROM (SELECT *, {GROWTH} FROM own) GROUP BY meta_id"""
