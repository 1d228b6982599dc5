"""Shared SQL fragments for the ``cross_check`` modules.

Each package provides DuckDB reference queries for its Spark jobs, using the default parameters.
The queries favor obvious correctness over performance, and the tests compare job output against
them.
"""


def epoch_to_date_sql(epoch_col: str, offset: int = 0) -> str:
    """Build a SQL expression that converts epoch seconds to a date, or null if out of range."""
    return (
        f"CASE WHEN {epoch_col} BETWEEN 0 AND 2147483647 "
        f"THEN DATE '1970-01-01' + (({epoch_col} + {offset}) // 86400)::INTEGER END"
    )


def date_range_sql(start_date: str, end_date: str, alias: str = "as_of") -> str:
    """Build a subquery with one row per date in the inclusive range."""
    return (
        f"(SELECT unnest(generate_series(DATE '{start_date}', DATE '{end_date}', INTERVAL 1 DAY))::DATE "
        f"AS {alias})"
    )


STAMP_DAY = "(modified_at AT TIME ZONE 'UTC')::DATE"
IS_PROVIDER = "reg_platform IN ('BBNL', 'BSNL')"
IS_COUNTED = "device_type IN (1, 2, 3, 4, 5, 7, 8, 9, 10)"
IS_REPORTED = "platform NOT IN ('Roku', 'Vidaa')"
CONTACT = "coalesce(mobile, '') || '_' || coalesce(email, '')"

PLATFORM_NAME = """CASE device_type
    WHEN 1 THEN 'Android' WHEN 2 THEN 'iOS' WHEN 3 THEN 'Website' WHEN 4 THEN 'Android TV'
    WHEN 5 THEN 'Fire TV Stick' WHEN 7 THEN 'Apple TV' WHEN 8 THEN 'LG' WHEN 9 THEN 'Samsung'
    WHEN 10 THEN 'Jio TV' ELSE 'Unknown' END"""

# Round half away from zero using integer arithmetic.
GROWTH = """(curr - prev)::BIGINT AS growth,
    (sign(curr - prev) * sign(prev)
     * ((abs(curr - prev)::HUGEINT * 20000 + abs(prev)) // nullif(abs(prev)::HUGEINT * 2, 0))
    )::DOUBLE / 100 AS growth_pct"""

DATED_USERS = f"(SELECT *, {epoch_to_date_sql('created_at')} AS reg_day FROM app_users)"

PAIRS = f"""(
    SELECT u.*, device_type, linked_at, {CONTACT} AS contact
    FROM {DATED_USERS} u JOIN user_devices ON user_id = uuid
    WHERE status = 0 AND {IS_COUNTED})"""

JSON_OBJECT = """CASE WHEN json_valid(meta_value)
    THEN CASE WHEN json_type(meta_value) = 'OBJECT' THEN meta_value END END"""

INTEGER_VALUE = """CASE WHEN regexp_full_match(json_value ->> '$', '-?[0-9]+')
    THEN try_cast(json_value ->> '$' AS BIGINT) END"""


def json_entries_sql(relation: str) -> str:
    """Build a subquery that explodes each snapshot's JSON object, keeping the last entry per key."""
    return f"""(
    SELECT s.*, e.key AS json_key, e.value AS json_value, e.type AS written_as
    FROM (SELECT *, row_number() OVER () AS source_row FROM {relation}) s, json_each({JSON_OBJECT}) e
    QUALIFY e.id = max(e.id) OVER (PARTITION BY source_row, e.key))"""


COUNTERS = "(SELECT * FROM meta_snapshots WHERE meta_name = 'APP_DOWNLOADS')"

READINGS = f"""(
    SELECT meta_id, modified_at, {STAMP_DAY} AS record_date,
           replace(json_key, '_', ' ') AS platform, {INTEGER_VALUE} AS downloads
    FROM {json_entries_sql(COUNTERS)}
    WHERE written_as = 'NULL' OR downloads IS NOT NULL)"""

NEW_SNAPSHOT = """SELECT meta_id, meta_name, meta_value,
    TIMESTAMPTZ '2024-03-10 22:00:00+00' AS modified_at FROM meta_information"""
