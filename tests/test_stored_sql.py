"""Tests for SQL queries stored as template files."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from daymark.plans.stored_sql import sql_section_weekly_downloads, sql_template_run
from tests.tables import counter, collect_rows, write_tables


def test_runs_utf8_template_with_typed_date_parameter(spark, hostile_dir, tmp_path):
    template_path = tmp_path / "query.sql"
    output_dir = str(tmp_path / "result")
    sql_text = "SELECT :as_of - 1 AS eve, 'é' AS mark, count(*) AS n FROM APP_USERS;\n"
    template_path.write_text(sql_text, encoding="utf-8-sig")
    sql_template_run(
        spark, hostile_dir, str(template_path), date(2024, 3, 1), output_dir
    )
    assert collect_rows(spark.read.parquet(output_dir)) == [
        (date(2024, 2, 29), "é", 500)
    ]


@pytest.mark.parametrize("template", ["no_such_template", "/no/such/template.sql"])
def test_missing_template_raises_file_not_found(spark, hostile_dir, template):
    with pytest.raises(FileNotFoundError):
        sql_template_run(spark, hostile_dir, template)


def test_invalid_query_raises_and_writes_no_output(spark, hostile_dir, tmp_path):
    template_path = tmp_path / "query.sql"
    template_path.write_text("SELECT no_such_column FROM app_users", encoding="utf-8")
    with pytest.raises(AnalysisException):
        sql_template_run(
            spark, hostile_dir, str(template_path), output=str(tmp_path / "result")
        )
    assert not (tmp_path / "result").exists()


def test_weekly_section_reads_full_history_and_preserves_existing_temp_views(
    spark, tmp_path
):
    counters = [
        counter(1, '{"LG":10,"Old_TV":4}', "2024-01-20"),
        counter(1, '{"LG":30,"iOS":9}', "2024-03-03 23:59"),
        counter(2, '{"LG":25}', "2024-03-03"),
        counter(1, '{"LG":35,"iOS":5,"Roku":1,"New":null}', "2024-03-08"),
        counter(1, '{"LG":99}', "2024-03-11"),
    ]
    session = spark.newSession()
    session.range(3).createTempView("meta_snapshots")
    section_df = sql_section_weekly_downloads(
        session, write_tables(tmp_path, meta_snapshots=counters)
    )
    assert collect_rows(section_df) == [
        (1, "Old TV", 0, 0, 0, None),
        (2, "iOS", 9, -4, -13, -144.44),
        (3, "LG", 20, 5, -15, -75.0),
        (4, "Total", 29, 1, -28, -96.55),
    ]
    assert session.table("meta_snapshots").count() == 3
    assert session.sql("SHOW VIEWS").count() == 1
