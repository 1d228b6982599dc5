"""DuckDB reference queries that the tests use to validate the Spark forecast jobs."""

from daymark.cross_check import DATED_USERS, IS_REPORTED, READINGS, date_range_sql

_DAILY_ACCOUNTS = f"""(
    SELECT reg_platform, day, dayofweek(day) AS weekday, day - DATE '2023-09-01' AS x,
           count(DISTINCT uuid) FILTER (reg_day = day) AS y
    FROM {date_range_sql("2023-09-01", "2024-03-09", "day")}, {DATED_USERS}
    WHERE reg_platform IS NOT NULL AND reg_day BETWEEN '2023-09-01' AND '2024-03-09'
    GROUP BY reg_platform, day)"""


def _forecast_sql(first: str, last: str) -> str:
    return f"""
    WITH daily AS (FROM {_DAILY_ACCOUNTS} WHERE day < '{first}'),
    means AS (SELECT reg_platform, weekday, avg(x) AS mx, avg(y) AS my FROM daily GROUP BY ALL),
    trends AS (
        SELECT reg_platform, regr_slope(y - my, x - mx) AS daily_trend
        FROM daily JOIN means USING (reg_platform, weekday) GROUP BY ALL)
    SELECT reg_platform, forecast_day,
           my + daily_trend * (forecast_day - DATE '2023-09-01' - mx) AS forecast, daily_trend
    FROM means JOIN trends USING (reg_platform)
    JOIN {date_range_sql(first, last, "forecast_day")} ON dayofweek(forecast_day) = weekday"""


REGISTRATIONS_FORECAST_SQL = _forecast_sql("2024-03-10", "2024-03-23")

FORECAST_ERRORS_SQL = f"""
    WITH observed AS {_DAILY_ACCOUNTS}
    SELECT f.reg_platform, sum(actual.y)::BIGINT AS accounts, sum(f.forecast) AS forecast,
           avg(abs(f.forecast - actual.y)) AS model_error,
           avg(abs(naive.y - actual.y)) AS naive_error
    FROM ({_forecast_sql("2024-02-25", "2024-03-09")}) f
    JOIN observed actual ON actual.reg_platform = f.reg_platform AND actual.day = forecast_day
    JOIN observed naive ON naive.reg_platform = f.reg_platform AND naive.weekday = actual.weekday
    WHERE naive.day BETWEEN '2024-02-18' AND '2024-02-24' GROUP BY f.reg_platform"""

DOWNLOADS_FORECAST_SQL = f"""
    SELECT platform, count(*) AS points, regr_slope(y, x) AS daily_gain,
           regr_intercept(y, x) AS forecast
    FROM (SELECT platform, record_date - DATE '2024-03-17' AS x, max(downloads) AS y
          FROM {READINGS}
          WHERE downloads IS NOT NULL AND record_date <= '2024-03-10' AND {IS_REPORTED}
          GROUP BY ALL)
    GROUP BY platform HAVING points >= 7"""
