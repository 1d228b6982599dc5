"""Reference DuckDB queries that the tests use to validate the Spark report jobs."""

from daymark.cross_check import (
    DATED_USERS,
    GROWTH,
    IS_COUNTED,
    IS_PROVIDER,
    IS_REPORTED,
    PAIRS,
    PLATFORM_NAME,
    READINGS,
    date_range_sql,
    epoch_to_date_sql,
)


def _with_total_sql(metrics_sql: str) -> str:
    return f"""(
    WITH figures AS ({metrics_sql})
    SELECT *, {GROWTH} FROM (
        SELECT label, false AS is_total, prev, curr FROM figures
        UNION ALL SELECT 'Total', true, sum(prev)::BIGINT, sum(curr)::BIGINT FROM figures))"""


def _section_sql(metrics_sql: str, order_by: str, column_names: str) -> str:
    return f"""SELECT * FROM (
    SELECT (row_number() OVER (ORDER BY {order_by}))::INTEGER, label, prev, curr, growth, growth_pct
    FROM {_with_total_sql(metrics_sql)}) named (row_no, {column_names})"""


def _account_counts_sql(
    prev_filter: str, curr_filter: str, channel_filter: str = IS_PROVIDER
) -> str:
    return f"""SELECT reg_platform AS label,
        count(DISTINCT uuid) FILTER ({prev_filter}) AS prev, count(DISTINCT uuid) FILTER ({curr_filter}) AS curr
    FROM {DATED_USERS} WHERE {channel_filter} GROUP BY ALL"""


def _by_date_sql(
    source: str,
    label_col: str,
    total_label: str,
    key: str,
    prev_filter: str,
    curr_filter: str,
) -> str:
    return f"""
    WITH days AS {date_range_sql("2023-09-01", "2024-03-10")},
    figures AS (
        SELECT as_of, {label_col}, count(DISTINCT {key}) FILTER ({prev_filter}) AS prev,
               count(DISTINCT {key}) FILTER ({curr_filter}) AS curr
        FROM days, {source} GROUP BY ALL)
    SELECT *, {GROWTH} FROM (
        SELECT * FROM figures
        UNION ALL
        SELECT as_of, {total_label}, sum(prev)::BIGINT, sum(curr)::BIGINT
        FROM days LEFT JOIN figures USING (as_of) GROUP BY as_of)"""


REGISTERED_DAILY_SQL = _section_sql(
    _account_counts_sql("reg_day = '2024-03-09'", "reg_day = '2024-03-10'"),
    "prev, label",
    "reg_platform, users_registered_yesterday, users_registered_today, difference, "
    "growth_percentage",
)

REGISTERED_UNTIL_SQL = _section_sql(
    _account_counts_sql("reg_day <= '2024-03-09'", "reg_day <= '2024-03-10'"),
    "prev, label",
    "reg_platform, users_till_yesterday_date, users_till_today_date, difference, "
    "growth_percentage_date",
)

PLATFORM_USERS_SQL = _section_sql(
    f"""SELECT {PLATFORM_NAME} AS label,
        count(DISTINCT contact) FILTER (reg_day <= '2024-03-09') AS prev,
        count(DISTINCT contact) AS curr
    FROM {PAIRS} GROUP BY device_type""",
    "is_total, curr, label",
    "platform, yesterday_user_count, users, growth_count, growth_percentage",
)

DOWNLOADS_SQL = _section_sql(
    f"""SELECT platform AS label,
        coalesce(max(downloads) FILTER (record_date = '2024-03-09'), 0) AS prev,
        coalesce(max(downloads) FILTER (record_date = '2024-03-10'), 0) AS curr
    FROM {READINGS} WHERE record_date IN ('2024-03-09', '2024-03-10') AND {IS_REPORTED}
    GROUP BY platform""",
    "is_total, growth DESC, label",
    "platform, downloads_till_yesterday, downloads_till_today, growth_count, growth_percentage",
)

DAILY_REPORT_SQL = f"""SELECT * FROM (
    SELECT 1, 'Registered Users', * FROM ({PLATFORM_USERS_SQL})
    UNION ALL SELECT 2, 'BBNL & BSNL Users', * FROM ({REGISTERED_DAILY_SQL})
    UNION ALL SELECT 3, 'Platform-wise Downloads', * FROM ({DOWNLOADS_SQL})
    UNION ALL SELECT 4, 'BBNL & BSNL provisioned Users', * FROM ({REGISTERED_UNTIL_SQL})
) sections (section_no, section, row_no, label, prev, curr, growth, growth_pct)"""

_STATUS_METRICS = f"""
    SELECT CASE WHEN status = 0 THEN 'Active' WHEN status != 0 THEN 'Closed' ELSE 'Unknown' END
           AS label, count(*) FILTER (first_day <= '2024-03-09') AS prev,
           count(*) FILTER (first_day <= '2024-03-10') AS curr
    FROM (SELECT status, min(reg_day) OVER (PARTITION BY uuid) AS first_day
          FROM {DATED_USERS} WHERE uuid IS NOT NULL QUALIFY id = max(id) OVER (PARTITION BY uuid))
    GROUP BY ALL"""

_SIGN_IN_METRICS = f"""
    SELECT {PLATFORM_NAME} AS label, count(DISTINCT user_id) FILTER (day = '2024-03-09') AS prev,
           count(DISTINCT user_id) FILTER (day = '2024-03-10') AS curr
    FROM (SELECT *, {epoch_to_date_sql("linked_at")} AS day FROM user_devices WHERE {IS_COUNTED})
    GROUP BY device_type HAVING prev + curr > 0"""

_LARGEST_FIRST = ("is_total, curr DESC, label", "label, prev, curr, growth, growth_pct")

EXTENDED_REPORT_SQL = f"""{DAILY_REPORT_SQL}
    UNION ALL SELECT 5, 'Accounts by Status', * FROM ({_section_sql(_STATUS_METRICS, *_LARGEST_FIRST)})
    UNION ALL SELECT 6, 'Signed-in Accounts', * FROM ({_section_sql(_SIGN_IN_METRICS, *_LARGEST_FIRST)})
"""

DISPLAY_CELLS_SQL = f"""
    WITH report AS ({DAILY_REPORT_SQL}),
    lines AS (
        SELECT section_no, section, row_no,
            [label, prev::TEXT, curr::TEXT, growth::TEXT, printf('%.2f', growth_pct)] AS cells
        FROM report
        UNION
        SELECT section_no, section, 0, [if(section_no IN (1, 3), 'Platform', 'Provider'),
            '09 Mar 2024', '10 Mar 2024', 'Growth', 'Growth %']
        FROM report)
    SELECT section_no, row_no, col_no::INTEGER AS col_no, section || ' - 10 Mar 2024' AS title,
           coalesce(cells[col_no], '') AS cell
    FROM lines, range(1, 6) numbers (col_no)"""

_WEEKLY_METRICS = _account_counts_sql(
    "reg_day <= '2024-03-03'", "reg_day <= '2024-03-10'", "reg_platform IS NOT NULL"
)

CHANNELS_SORTED_SQL = f"""
    SELECT (row_number() OVER (ORDER BY is_total, growth_pct DESC NULLS LAST, label))::INTEGER
           AS row_no, * RENAME (label AS reg_platform)
    FROM {_with_total_sql(_WEEKLY_METRICS)}"""

_LOCAL_DAY = epoch_to_date_sql("created_at", offset=19800)
_LOCAL_DAY_METRICS = _account_counts_sql(
    f"{_LOCAL_DAY} = '2024-03-09'", f"{_LOCAL_DAY} = '2024-03-10'"
)

REGISTERED_LOCAL_DAY_SQL = f"""
    SELECT label AS reg_platform, prev, curr, growth, growth_pct
    FROM {_with_total_sql(_LOCAL_DAY_METRICS)}"""

REGISTERED_CASE_INSENSITIVE_SQL = f"""
    WITH figures AS (
        SELECT upper(trim(reg_platform, ' ')) AS provider,
            count(DISTINCT uuid) FILTER (reg_day <= '2024-03-09') AS prev,
            count(DISTINCT uuid) FILTER (reg_day <= '2024-03-10') AS curr,
            curr - count(DISTINCT uuid) FILTER (reg_day <= '2024-03-10' AND {IS_PROVIDER}) AS missed
        FROM {DATED_USERS} WHERE regexp_full_match(reg_platform, ' *[Bb][BbSs][Nn][Ll] *')
        GROUP BY provider)
    SELECT *, {GROWTH} FROM (
        SELECT * FROM figures
        UNION ALL
        SELECT 'Total', sum(prev)::BIGINT, sum(curr)::BIGINT, sum(missed)::BIGINT FROM figures)"""

DOWNLOAD_CONVERSION_SQL = f"""
    SELECT platform, users, downloads_till_today AS downloads,
           u.growth_count AS new_users, d.growth_count AS new_downloads,
           CASE WHEN downloads > 0 THEN users / downloads END AS conversion,
           CASE WHEN new_downloads > 0 THEN new_users / new_downloads END AS daily_conversion
    FROM (FROM ({PLATFORM_USERS_SQL}) QUALIFY row_no < max(row_no) OVER ()) u
    FULL JOIN (FROM ({DOWNLOADS_SQL}) QUALIFY row_no < max(row_no) OVER ()) d USING (platform)"""

_PROVIDER_ROWS = f"(SELECT * FROM {DATED_USERS} WHERE {IS_PROVIDER})"

REGISTERED_DAILY_BY_DATE_SQL = _by_date_sql(
    _PROVIDER_ROWS,
    "reg_platform",
    "'Total'",
    "uuid",
    "reg_day = as_of - 1",
    "reg_day = as_of",
)

REGISTERED_UNTIL_BY_DATE_SQL = _by_date_sql(
    _PROVIDER_ROWS,
    "reg_platform",
    "'Total'",
    "uuid",
    "reg_day < as_of",
    "reg_day <= as_of",
)

PLATFORM_USERS_BY_DATE_SQL = _by_date_sql(
    PAIRS, "device_type", "-1", "contact", "reg_day < as_of", "reg_day <= as_of"
)

DOWNLOADS_BY_DATE_SQL = f"""
    WITH days AS {date_range_sql("2024-01-15", "2024-03-10")},
    figures AS (
        SELECT as_of, platform, false AS is_total,
               coalesce(max(downloads) FILTER (record_date < as_of), 0) AS prev,
               coalesce(max(downloads) FILTER (record_date = as_of), 0) AS curr
        FROM days JOIN {READINGS} ON record_date BETWEEN as_of - 1 AND as_of
        WHERE {IS_REPORTED} GROUP BY as_of, platform)
    SELECT *, {GROWTH} FROM (
        SELECT * FROM figures
        UNION ALL
        SELECT as_of, 'Total', true, sum(prev)::BIGINT, sum(curr)::BIGINT
        FROM days LEFT JOIN figures USING (as_of) GROUP BY as_of)"""

HEADED_PLATFORM_USERS_SQL = f"""
    SELECT platform AS "Platform", yesterday_user_count AS "09 Mar 2024", users AS "10 Mar 2024",
           growth_count AS "Growth", growth_percentage AS "Growth %"
    FROM ({PLATFORM_USERS_SQL})"""

_DOWNLOADS_AS_OF = "coalesce(last(downloads ORDER BY record_date, downloads) FILTER (record_date <= '{}'), 0)"
_WEEKLY_GAINS = f"""
    SELECT platform AS label,
           {_DOWNLOADS_AS_OF.format("2024-03-03")} - {_DOWNLOADS_AS_OF.format("2024-02-25")} AS prev,
           {_DOWNLOADS_AS_OF.format("2024-03-10")} - {_DOWNLOADS_AS_OF.format("2024-03-03")} AS curr
    FROM {READINGS}
    WHERE downloads IS NOT NULL AND record_date <= '2024-03-10' AND {IS_REPORTED}
    GROUP BY platform"""

WEEKLY_DOWNLOADS_SQL = _section_sql(
    _WEEKLY_GAINS,
    "is_total, growth DESC, label",
    "label, prev, curr, growth, growth_pct",
)
