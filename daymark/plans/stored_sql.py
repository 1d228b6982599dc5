"""Jobs that run report queries from SQL template files."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daymark.defaults import REPORT_DATE
from daymark.reports.downloads import read_counters
from daymark.reports.scope import DEFAULT_SCOPE, ReportScope
from daymark.reports.stored import WEEKLY_DOWNLOADS, history_tables
from daymark.sinks.results import save
from daymark.sinks.workspace import new_work_folder
from daymark.sources.tables import SCHEMAS, read_table
from daymark.sources.templates import load_template, run_sql


def sql_template_run(
    spark: SparkSession,
    data_dir: str,
    template: str = "accounts_with_device",
    as_of: date = REPORT_DATE,
    output: str | None = None,
) -> DataFrame:
    """Run a SQL template on the input tables, binding ``:as_of``, and save the full typed result."""
    query = load_template(spark, template, __package__)
    tables = {
        name: read_table(spark, data_dir, name)
        for name in SCHEMAS
        if name in query.lower()
    }
    result = run_sql(spark, query, tables, as_of=as_of)
    return save(result, output or new_work_folder(spark, "sql_result"))


def sql_section_weekly_downloads(
    spark: SparkSession,
    data_dir: str,
    template: str = WEEKLY_DOWNLOADS.template,
    as_of: date = REPORT_DATE,
    output: str | None = None,
    scope: ReportScope = DEFAULT_SCOPE,
) -> DataFrame:
    """Run the week-over-week downloads SQL section on the full history and save the result."""
    section = replace(WEEKLY_DOWNLOADS, template=template)
    snapshots = read_counters(spark, data_dir)
    tables = history_tables(snapshots, scope.downloads_row, scope.unreported_platforms)
    section_df = section.layout(1).finish(section.figures(spark, tables, as_of))
    return save(
        section_df, output or new_work_folder(spark, "weekly_downloads")
    ).orderBy("row_no")
