"""DuckDB reference queries used by the tests to verify the Spark data quality jobs."""

from daymark.cross_check import (
    CONTACT,
    DATED_USERS,
    IS_COUNTED,
    PAIRS,
    epoch_to_date_sql,
    json_entries_sql,
)
from daymark.sources.tables import SCHEMAS

ACCOUNT_PROBLEMS_SQL = f"""
    SELECT id, problems = '' AS accepted, problems FROM (
        SELECT id, concat_ws(',',
            CASE WHEN uuid IS NULL OR uuid = '' THEN 'no_uuid' END,
            CASE WHEN uuid != '' AND id > min(id) OVER (PARTITION BY uuid) THEN 'repeated_uuid' END,
            CASE WHEN reg_platform IS NULL OR reg_platform = '' THEN 'no_provider' END,
            CASE WHEN reg_day IS NULL THEN 'bad_time' END,
            CASE WHEN created_at BETWEEN 1710115200 AND 2147483647 THEN 'future' END,
            CASE WHEN status IS NULL THEN 'no_status' END,
            CASE WHEN concat(mobile, email) = '' THEN 'no_contact' END) AS problems
        FROM {DATED_USERS})"""

_SIZE_EXPR_BY_TYPE = {
    "string": "length({})",
    "timestamp": "epoch_us({})",
    "int": "{}",
    "bigint": "{}",
}


def _column_profile_sql(table: str, column: str, data_type: str) -> str:
    size_expr = _SIZE_EXPR_BY_TYPE[data_type].format(column)
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count,
           count(*) FILTER ({column}::TEXT = '') AS empty_count,
           count(DISTINCT {column}) AS distinct_count,
           (SELECT coalesce(max(n), 0)
            FROM (SELECT count({column}) AS n FROM {table} GROUP BY {column})) AS top_count,
           min({size_expr})::BIGINT AS low, max({size_expr})::BIGINT AS high
    FROM {table}"""


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    _column_profile_sql(table, field.name, field.dataType.simpleString())
    for table, schema in SCHEMAS.items()
    for field in schema
)

JSON_KEY_PROFILE_SQL = f"""
    SELECT meta_name, json_key,
           CASE WHEN written_as = 'VARCHAR' THEN 'string'
                WHEN written_as IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(written_as)
                ELSE 'number' END AS json_type,
           count(*) AS entries, count(DISTINCT meta_id) AS id_count,
           min(modified_at) AS first_seen, max(modified_at) AS last_seen
    FROM {json_entries_sql("(SELECT DISTINCT * FROM meta_snapshots)")}
    WHERE meta_name IS NOT NULL GROUP BY ALL"""

RECONCILIATION_SQL = f"""
    SELECT device_type, outcome, count(*) AS row_count, count(DISTINCT user_id) AS user_count
    FROM (SELECT *, CASE
            WHEN user_id IS NULL THEN 'no_user_id'
            WHEN NOT EXISTS (FROM app_users WHERE uuid = user_id) THEN 'unknown_user'
            WHEN NOT EXISTS (FROM app_users WHERE uuid = user_id AND status = 0) THEN 'not_active'
            WHEN device_type IS NULL OR NOT {IS_COUNTED} THEN 'type_not_counted'
            ELSE 'counted' END AS outcome
          FROM user_devices)
    GROUP BY ALL"""

UNCOUNTED_ACCOUNTS_SQL = f"""
    SELECT uuid, id, reg_platform,
           (SELECT count(*) FROM user_devices WHERE user_id = uuid) AS other_links
    FROM app_users
    WHERE status = 0 AND uuid IS NOT NULL
      AND NOT EXISTS (FROM user_devices WHERE user_id = uuid AND {IS_COUNTED})
    QUALIFY id = min(id) OVER (PARTITION BY uuid)"""

SHARED_CONTACTS_SQL = f"""
    SELECT contact, count(DISTINCT uuid) AS accounts, count(*) AS row_count, min(id) AS first_id,
           count(DISTINCT [coalesce(mobile, ''), coalesce(email, '')]) AS pair_count,
           contact = '_' AS is_blank
    FROM (SELECT *, {CONTACT} AS contact FROM app_users WHERE status = 0 AND uuid IS NOT NULL)
    GROUP BY contact HAVING accounts >= 2"""

GROWTH_SOURCES_SQL = f"""
    SELECT device_type, count(*) FILTER (day IS NULL OR day >= '2024-03-10') AS growth,
           count(*) FILTER (day = '2024-03-10') AS registered_today,
           count(*) FILTER (day > '2024-03-10') AS future_dated,
           count(*) FILTER (day IS NULL) AS undated
    FROM (SELECT device_type, contact, min(reg_day) AS day FROM {PAIRS} GROUP BY ALL)
    GROUP BY ALL"""

BACKDATED_CONTACTS_SQL = f"""
    SELECT device_type, count(first_day) AS prev, count(*) AS curr,
           count(*) FILTER (first_day = '2024-03-10') AS backdated,
           count(*) FILTER (first_day > '2024-03-10') AS signed_in_later,
           curr - prev + backdated AS full_growth
    FROM (SELECT device_type, contact,
                 min(coalesce({epoch_to_date_sql("linked_at")}, DATE '1970-01-01'))
                     FILTER (reg_day < '2024-03-10') AS first_day
          FROM {PAIRS} GROUP BY ALL)
    GROUP BY device_type"""
