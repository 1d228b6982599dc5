"""DuckDB reference queries that the tests use to validate the Spark snapshot jobs."""

from daymark.cross_check import NEW_SNAPSHOT, STAMP_DAY, date_range_sql

EXTENDED_HISTORY_SQL = f"SELECT * FROM meta_snapshots UNION ALL {NEW_SNAPSHOT}"

REPLACED_DAY_SQL = f"""
    SELECT *, {STAMP_DAY} AS snapshot_date
    FROM (SELECT * FROM meta_snapshots WHERE {STAMP_DAY} != '2024-03-10' UNION ALL {NEW_SNAPSHOT})"""

COMPACTED_SQL = f"""
    SELECT *, {STAMP_DAY} AS snapshot_date, count(*) AS copies FROM meta_snapshots GROUP BY ALL"""

RETENTION_SQL = f"""
    WITH runs AS (
        SELECT modified_at, count(*) AS rows_before, date_trunc('week', {STAMP_DAY}) AS week,
               {STAMP_DAY} < '2024-03-04' AS is_old
        FROM meta_snapshots GROUP BY modified_at),
    weekly AS (SELECT max(modified_at) AS survivor FROM runs WHERE is_old GROUP BY week)
    SELECT modified_at, NOT is_old OR survivor IS NOT NULL AS kept, rows_before,
           if(kept, rows_before, 0) AS rows_after
    FROM runs LEFT JOIN weekly ON survivor = modified_at"""

STATE_AT_MOMENTS_SQL = """
    SELECT DISTINCT as_of, s.*
    FROM unnest(['2024-01-01 00:00:00+00', '2024-02-15 12:00:00+00', '2024-03-09 23:59:59+00',
                 '2024-03-10 00:00:00+00']::TIMESTAMPTZ[]) moments (as_of), meta_snapshots s
    WHERE modified_at = (SELECT max(modified_at) FROM meta_snapshots WHERE modified_at <= as_of)"""


def _diff_sql(old_relation: str, new_relation: str) -> str:
    return f"""
    SELECT DISTINCT meta_id,
           CASE WHEN o.meta_id IS NULL THEN 'added' WHEN n.meta_id IS NULL THEN 'removed'
                ELSE 'changed' END AS change_kind,
           o.meta_name AS old_name, o.meta_value AS old_value,
           n.meta_name AS new_name, n.meta_value AS new_value
    FROM {old_relation} o FULL JOIN {new_relation} n USING (meta_id)
    WHERE change_kind != 'changed' OR old_name IS DISTINCT FROM new_name
       OR old_value IS DISTINCT FROM new_value"""


def _last_run_sql(predicate: str = "true") -> str:
    return f"(FROM meta_snapshots WHERE {predicate} QUALIFY modified_at = max(modified_at) OVER ())"


DAY_CHANGES_SQL = _diff_sql(
    _last_run_sql(f"{STAMP_DAY} = '2024-03-09'"),
    _last_run_sql(f"{STAMP_DAY} = '2024-03-10'"),
)

PENDING_CHANGES_SQL = _diff_sql(_last_run_sql(), "meta_information")

ROW_VERSIONS_SQL = """
    WITH marked AS (
        SELECT *, [meta_name, meta_value] IS DISTINCT FROM lag([meta_name, meta_value])
                  OVER (PARTITION BY meta_id ORDER BY modified_at) AS opens
        FROM (SELECT DISTINCT * FROM meta_snapshots)),
    numbered AS (
        SELECT *, (count(*) FILTER (opens)
                   OVER (PARTITION BY meta_id ORDER BY modified_at))::INTEGER AS version_no
        FROM marked)
    SELECT meta_id, version_no, meta_name, meta_value, min(modified_at) AS valid_from,
           lead(min(modified_at)) OVER (PARTITION BY meta_id ORDER BY version_no) AS valid_to,
           count(*) AS runs_seen
    FROM numbered GROUP BY meta_id, version_no, meta_name, meta_value"""

RUN_AUDIT_SQL = f"""
    WITH per_run AS (
        SELECT {STAMP_DAY} AS snapshot_date, count(*) AS n, count(DISTINCT meta_id) AS ids
        FROM meta_snapshots GROUP BY modified_at),
    days AS (
        SELECT snapshot_date, count(n) AS runs, coalesce(sum(n), 0)::BIGINT AS row_count,
               coalesce(sum(n - ids), 0)::BIGINT AS repeated_rows,
               coalesce(min(ids), 0) AS smallest_run, coalesce(max(ids), 0) AS largest_run
        FROM {date_range_sql("2024-01-15", "2024-03-10", "snapshot_date")}
        LEFT JOIN per_run USING (snapshot_date) GROUP BY snapshot_date)
    SELECT d.*, CASE WHEN d.runs = 0 THEN 'missing'
                     WHEN d.largest_run < 0.9 * earlier.largest_run THEN 'short'
                     ELSE 'ok' END AS verdict
    FROM days d ASOF LEFT JOIN (FROM days WHERE runs > 0) earlier
      ON d.snapshot_date > earlier.snapshot_date"""
