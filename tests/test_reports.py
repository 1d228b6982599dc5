"""Tests for the report sections, using datasets small enough to verify by hand."""

import json
from datetime import date
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest
from daymark.plans.storage import stored_table
from daymark.reports.backfill import downloads_backfill, registered_until_backfill
from tests.tables import (
    DAY,
    TODAY,
    YESTERDAY,
    counter,
    sign_in,
    sorted_rows,
    user,
    write_tables,
)

# Phone numbers and email addresses are synthetic.
USERS = [
    user(1, "u1", "BBNL", YESTERDAY, 0, "900", "a@x"),
    user(2, "u2", "BBNL", TODAY - 1, 0, "901", None),
    user(3, "u3", "BBNL", TODAY, 0, None, "c@x"),
    user(4, "u3", "BBNL", TODAY + 1200, 0, None, "c@x"),
    user(5, "u4", "BSNL", TODAY, 0, None, None),
    user(6, "u5", "BSNL", YESTERDAY - DAY, 1, "905", "e@x"),
    user(7, "u6", "BSNL", TODAY + DAY, 0, "", ""),
    user(8, "u7", "BSNL", None, 0, "907", "g@x"),
    user(9, "u8", "WEB", YESTERDAY, 0, "900", "a@x"),
    user(10, None, "BBNL", TODAY, 0, "908", "h@x"),
    user(11, "u9", None, YESTERDAY, 0, "909", "i@x"),
]
DEVICE_TYPES_BY_ACCOUNT = {
    "u1": [1, 3, 6],
    "u2": [1, 0],
    "u3": [1, None],
    "u4": [2],
    "u5": [1],
    "u6": [2],
    "u7": [2],
    "u8": [1],
    "uX": [1],
}
DEVICES = [
    sign_in(uuid, code)
    for uuid, codes in DEVICE_TYPES_BY_ACCOUNT.items()
    for code in codes
]
COUNTERS = [
    counter(1, '{"Android":"50","Old":"1"}', "2024-03-08 09:00"),
    counter(1, '{"Android":"100","Fire_TV":"7","Roku":"5"}', "2024-03-09 09:00"),
    counter(1, '{"Android":"110","Fire TV":"9"}', "2024-03-09 18:00"),
    counter(1, '{"Android":"120","Apple_TV":"4","Fire_TV":null,"Vidaa":"3"}'),
    counter(2, '{"Android":"999"}', name="OTHER"),
    counter(1, None, "2024-03-10 10:00"),
]


class ReportPageParser(HTMLParser):
    """Extract the headings and table cells from an HTML report."""

    def __init__(self, html_text):
        super().__init__()
        self.headings = []
        self.tables = []
        self._open = None
        self.feed(html_text)

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables.append([])
        elif tag == "tr":
            self.tables[-1].append([])
        elif tag in ("h2", "th", "td"):
            self._open = self.headings if tag == "h2" else self.tables[-1][-1]
            self._open.append("")

    def handle_endtag(self, tag):
        self._open = None

    def handle_data(self, data):
        if self._open:
            self._open[-1] += data


def write_tables_with_counters(folder, *extra_counters):
    counters = [*COUNTERS, *extra_counters]
    return write_tables(
        folder, app_users=USERS, user_devices=DEVICES, meta_snapshots=counters
    )


@pytest.fixture
def tables(tmp_path):
    return write_tables_with_counters(tmp_path / "tables")


def test_backfill_logs_malformed_counts_even_if_no_rows_are_valid(
    spark, tmp_path, caplog
):
    counters = [counter(1, "damaged on purpose"), counter(2, '{"LG":"N/A","iOS":true}')]
    downloads_backfill(spark, write_tables(tmp_path / "once", meta_snapshots=counters))
    assert "skipped 1 damaged counter texts and 2 damaged values" in caplog.text
    downloads_backfill(
        spark, write_tables(tmp_path / "copied", meta_snapshots=counters * 3)
    )
    assert "skipped 3 damaged counter texts and 6 damaged values" in caplog.text


def test_backfill_returns_null_total_and_logs_date_on_bigint_overflow(
    spark, tmp_path, caplog
):
    counters = [
        counter(1, f'{{"A":{2**63 - 1},"B":1}}', "2024-02-01"),
        counter(1, '{"A":3}'),
    ]
    totals_df = downloads_backfill(
        spark, write_tables(tmp_path, meta_snapshots=counters)
    )
    totals_df = totals_df.where(
        "platform = 'Total' AND as_of IN ('2024-02-01', '2024-03-10')"
    )
    assert sorted_rows(totals_df.select("curr")) == [(3,), (None,)]
    assert "total of 2024-02-01 exceeds 64 bits" in caplog.text
