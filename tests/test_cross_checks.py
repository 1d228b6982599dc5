"""Check each deterministic job against reference SQL on realistic, adversarial and empty tables."""

import pytest

from daymark.accounts import arrivals, channels, deduplicate, trends
from daymark.accounts import cross_check as accounts_sql
from daymark.audience import adoption, contacts, engagement, overlap
from daymark.audience import cross_check as audience_sql
from daymark.downloads import collectors, quarantine, readings, series
from daymark.downloads import cross_check as downloads_sql
from daymark.identity import clusters, returning
from daymark.identity import cross_check as identity_sql
from daymark.models import cross_check as models_sql
from daymark.models import forecasts
from daymark.plans import cross_check as plans_sql
from daymark.plans import stored_sql
from daymark.quality import coverage, profiles, validation
from daymark.quality import cross_check as quality_sql
from daymark.reports import backfill
from daymark.reports import cross_check as reports_sql
from daymark.snapshots import audit, upkeep, versions
from daymark.snapshots import cross_check as snapshots_sql
from tests.comparison import assert_matches_sql

SQL_BY_JOB = {
    backfill.registered_daily_backfill: reports_sql.REGISTERED_DAILY_BY_DATE_SQL,
    backfill.registered_until_backfill: reports_sql.REGISTERED_UNTIL_BY_DATE_SQL,
    backfill.platform_users_backfill: reports_sql.PLATFORM_USERS_BY_DATE_SQL,
    backfill.downloads_backfill: reports_sql.DOWNLOADS_BY_DATE_SQL,
    stored_sql.sql_template_run: plans_sql.ACCOUNTS_WITH_DEVICE_SQL,
    stored_sql.sql_section_weekly_downloads: reports_sql.WEEKLY_DOWNLOADS_SQL,
    upkeep.snapshot_compact_by_day: snapshots_sql.COMPACTED_SQL,
    upkeep.snapshot_retention: snapshots_sql.RETENTION_SQL,
    versions.snapshot_as_of: snapshots_sql.STATE_AT_MOMENTS_SQL,
    versions.snapshot_day_diff: snapshots_sql.DAY_CHANGES_SQL,
    versions.snapshot_pending_changes: snapshots_sql.PENDING_CHANGES_SQL,
    versions.snapshot_change_history: snapshots_sql.ROW_VERSIONS_SQL,
    audit.snapshot_run_audit: snapshots_sql.RUN_AUDIT_SQL,
    readings.download_readings: downloads_sql.READINGS_SQL,
    quarantine.downloads_quarantine: downloads_sql.MALFORMED_COUNTERS_SQL,
    series.download_counter_drops: downloads_sql.COUNTER_DROPS_SQL,
    series.downloads_daily_gains: downloads_sql.DAILY_GAINS_SQL,
    collectors.download_collector_lag: downloads_sql.COLLECTOR_LAG_SQL,
    deduplicate.users_deduplicate: accounts_sql.LATEST_ACCOUNTS_SQL,
    arrivals.late_registrations: accounts_sql.LATE_ARRIVALS_SQL,
    arrivals.provisioning_bursts: accounts_sql.BURSTS_SQL,
    channels.channel_switches: accounts_sql.CHANNEL_SWITCHES_SQL,
    trends.registrations_period_growth: accounts_sql.PERIOD_GROWTH_SQL,
    trends.registrations_rolling: accounts_sql.ROLLING_ACCOUNTS_SQL,
    trends.registration_anomalies: accounts_sql.ANOMALIES_SQL,
    validation.users_quarantine: quality_sql.ACCOUNT_PROBLEMS_SQL,
    profiles.source_column_profile: quality_sql.COLUMN_PROFILE_SQL,
    profiles.meta_json_key_profile: quality_sql.JSON_KEY_PROFILE_SQL,
    coverage.platform_report_reconciliation: quality_sql.RECONCILIATION_SQL,
    coverage.platform_backdated_users: quality_sql.BACKDATED_CONTACTS_SQL,
    coverage.platform_growth_sources: quality_sql.GROWTH_SOURCES_SQL,
    coverage.users_without_platform: quality_sql.UNCOUNTED_ACCOUNTS_SQL,
    coverage.shared_contact_keys: quality_sql.SHARED_CONTACTS_SQL,
    contacts.user_device_contacts: audience_sql.ACCOUNT_CONTACTS_SQL,
    overlap.provider_platform_totals: audience_sql.PROVIDER_TOTALS_SQL,
    overlap.platform_overlap: audience_sql.OVERLAPS_SQL,
    overlap.platform_combinations: audience_sql.COMBINATIONS_SQL,
    adoption.cohort_activation: audience_sql.ACTIVATION_BY_COHORT_SQL,
    adoption.platform_adoption_paths: audience_sql.ADOPTION_PATHS_SQL,
    adoption.top_accounts_by_devices: audience_sql.TOP_ACCOUNTS_BY_DEVICE_COUNT_SQL,
    engagement.platform_active_accounts: audience_sql.ACTIVE_ACCOUNTS_SQL,
    engagement.weekly_growth_accounting: audience_sql.WEEKLY_FLOWS_SQL,
    engagement.cohort_retention: audience_sql.RETENTION_BY_COHORT_SQL,
    clusters.identity_clusters: identity_sql.CLUSTERS_SQL,
    clusters.report_platform_people: identity_sql.PLATFORM_IDENTITIES_SQL,
    returning.closed_account_distance: identity_sql.DISTANCE_TO_CLOSED_SQL,
    forecasts.registrations_forecast_accuracy: models_sql.FORECAST_ERRORS_SQL,
    forecasts.registrations_forecast: models_sql.REGISTRATIONS_FORECAST_SQL,
    forecasts.downloads_forecast: models_sql.DOWNLOADS_FORECAST_SQL,
}


@pytest.fixture(params=SQL_BY_JOB, ids=lambda job: job.__name__)
def job(request):
    return request.param


def test_job_matches_reference_sql(spark, job, data_dir):
    assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)
