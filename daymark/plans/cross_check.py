"""DuckDB reference queries used by the tests to verify the end-to-end Spark pipelines."""

from daymark.cross_check import DATED_USERS
from daymark.reports.cross_check import DAILY_REPORT_SQL
from daymark.snapshots.cross_check import EXTENDED_HISTORY_SQL

REPORT_AFTER_INGEST_SQL = DAILY_REPORT_SQL.replace(
    "meta_snapshots", f"({EXTENDED_HISTORY_SQL})"
)

ACCOUNTS_WITH_DEVICE_SQL = f"""
    SELECT reg_day, reg_platform, count(DISTINCT uuid) AS accounts,
           count(DISTINCT user_id) AS with_device
    FROM {DATED_USERS} LEFT JOIN user_devices ON user_id = uuid
    WHERE reg_day <= '2024-03-10' AND reg_platform IS NOT NULL GROUP BY ALL"""
