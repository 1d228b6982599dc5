"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from types import UnionType
from typing import Any, get_args, get_origin

from daymark.accounts import arrivals, channels, deduplicate, trends
from daymark.audience import adoption, contacts, engagement, overlap
from daymark.downloads import collectors, quarantine, readings, series
from daymark.estimates import counters, reach, sign_ins
from daymark.identity import clusters, returning
from daymark.models import closure, forecasts, segments
from daymark.plans import daily_run, extracts, loads, storage, stored_sql, watch
from daymark.quality import coverage, profiles, validation
from daymark.reports import backfill, daily, downloads, platform_users, registered
from daymark.reports.scope import ReportScope
from daymark.session import build_session
from daymark.sinks.catalog import TableLocation
from daymark.sinks.results import write_parquet
from daymark.snapshots import audit, ingest, upkeep, versions
from daymark.sources.database import Connection, DatabaseTable

JOBS = (
    daily_run.daily_run,
    daily.daily_report,
    daily.daily_report_extended,
    daily.report_publish_edition,
    daily.report_current_edition,
    daily.report_section_table,
    daily.report_display_cells,
    platform_users.report_platform_users,
    registered.report_registered_daily,
    registered.report_registered_until,
    registered.report_registered_local_day,
    registered.report_registered_caseless,
    registered.report_channels_sorted,
    downloads.report_downloads,
    downloads.download_conversion,
    backfill.registered_daily_backfill,
    backfill.registered_until_backfill,
    backfill.platform_users_backfill,
    backfill.downloads_backfill,
    stored_sql.sql_template_run,
    stored_sql.sql_section_weekly_downloads,
    extracts.database_extract,
    extracts.database_query,
    extracts.database_ingest,
    extracts.database_daily_run,
    ingest.snapshot_ingest,
    ingest.snapshot_replace_day,
    upkeep.snapshot_compact_by_day,
    upkeep.snapshot_retention,
    versions.snapshot_as_of,
    versions.snapshot_day_diff,
    versions.snapshot_pending_changes,
    versions.snapshot_change_history,
    audit.snapshot_run_audit,
    readings.download_readings,
    quarantine.downloads_quarantine,
    series.downloads_daily_gains,
    series.download_counter_drops,
    collectors.download_collector_lag,
    deduplicate.users_deduplicate,
    trends.registrations_period_growth,
    trends.registrations_rolling,
    trends.registration_anomalies,
    arrivals.late_registrations,
    arrivals.provisioning_bursts,
    channels.channel_switches,
    validation.users_quarantine,
    profiles.source_column_profile,
    profiles.meta_json_key_profile,
    coverage.platform_report_reconciliation,
    coverage.platform_growth_sources,
    coverage.platform_backdated_users,
    coverage.users_without_platform,
    coverage.shared_contact_keys,
    contacts.user_device_contacts,
    overlap.platform_overlap,
    overlap.platform_combinations,
    overlap.provider_platform_totals,
    adoption.cohort_activation,
    adoption.platform_adoption_paths,
    adoption.top_accounts_by_devices,
    engagement.platform_active_accounts,
    engagement.weekly_growth_accounting,
    engagement.cohort_retention,
    clusters.identity_clusters,
    clusters.report_platform_people,
    returning.closed_account_distance,
    reach.approx_platform_users,
    reach.approx_platform_overlap,
    reach.approx_registered_until,
    sign_ins.approx_activation_quantiles,
    sign_ins.approx_heavy_accounts,
    counters.approx_download_consensus,
    forecasts.registrations_forecast,
    forecasts.registrations_forecast_accuracy,
    forecasts.downloads_forecast,
    closure.closed_account_scores,
    closure.closed_account_rescore,
    segments.device_mix_segments,
    loads.load_accounts,
    loads.load_current_state,
    loads.load_daily_registrations,
    loads.load_contacts,
    loads.load_identities,
    watch.watch,
    watch.watch_platform_users,
    watch.watch_snapshots,
    storage.stored_table,
    storage.stored_table_unused_folders,
    storage.snapshot_unused_folders,
)

# Dates and the history table location must be explicit. The CLI never falls back to the library's
# fixed default dates, or to a temporary table where a snapshot would be lost.
ALWAYS_REQUIRED = ("as_of", "run_time", "last", "cutoff", "moments", "location")


def main(argv: Sequence[str] | None = None, jobs: Sequence[Callable] = JOBS) -> None:
    """Run one job, then save or show its result. The process exits non-zero if the job fails."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save_to")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("daymark").setLevel(logging.INFO)
    result = job(build_session(f"daymark {job.__name__}"), **options)
    if output_path:
        write_parquet(result, output_path)
    elif num_rows:
        result.show(num_rows, truncate=False)


def build_parser(jobs: Sequence[Callable] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser from the jobs' signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="daymark", description="Growth reports on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in jobs:
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=docstring.splitlines()[0],
            description=docstring,
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_build_option_kwargs(parameter),
            )
        subparser.add_argument(
            "--save-to", metavar="FOLDER", help="write the result as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=50, metavar="ROWS", help="rows to print"
        )
    return parser


def _build_option_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    if parameter.default is parameter.empty or parameter.name in ALWAYS_REQUIRED:
        kwargs = {"required": True}
    else:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    if param_type is bool:
        return {**kwargs, "action": argparse.BooleanOptionalAction}
    if get_origin(param_type) is Sequence:
        param_type = get_args(param_type)[0]
        kwargs = {**kwargs, "nargs": "*"}
    converter, metavar = _VALUE_FORMATS[param_type]
    return {**kwargs, "type": converter, "metavar": metavar}


def _utc_offset(text: str) -> timedelta:
    return datetime.strptime(text, "%z").utcoffset()


def _table_location(text: str) -> TableLocation:
    qualified_name, folder = text.split("=", 1)
    database, table = qualified_name.split(".")
    return TableLocation(folder, database, table)


def _connection(path: str) -> Connection:
    """Load connection settings from a JSON file to keep the password off the command line."""
    options = json.loads(Path(path).read_text(encoding="utf-8"))
    return Connection(options.pop("url"), options)


def _database_table(text: str) -> DatabaseTable:
    return DatabaseTable(*text.split(":"))


def _report_scope(path: str) -> ReportScope:
    return ReportScope.from_json(Path(path).read_text(encoding="utf-8"))


def _names_by_code(text: str) -> dict[int, str]:
    return {
        int(code): name
        for code, name in (pair.split("=", 1) for pair in text.split(","))
    }


_VALUE_FORMATS: dict[Any, tuple[Callable[[str], Any], str]] = {
    str: (str, "TEXT"),
    int: (int, "N"),
    float: (float, "X"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (datetime.fromisoformat, "YYYY-MM-DDTHH:MM"),
    timedelta: (_utc_offset, "+HH:MM"),
    TableLocation: (_table_location, "DATABASE.TABLE=FOLDER"),
    Connection: (_connection, "JSON_FILE"),
    DatabaseTable: (_database_table, "TABLE:SPLIT_COLUMN[:KEY_COLUMN]"),
    ReportScope: (_report_scope, "JSON_FILE"),
    Mapping[int, str]: (_names_by_code, "CODE=NAME,..."),
}
