"""Every job over the data folder against its expected-result SQL, run by DuckDB."""

import pytest

from meterline.plans import expected_sql as sql
from meterline.plans import jobs

from compare import assert_same

CASES = [
    ("daily_metrics", sql.DAILY_METRICS_SQL, False),
    ("date_hour_metrics", sql.DATE_HOUR_METRICS_SQL, False),
    ("hour_of_day_metrics", sql.HOUR_OF_DAY_METRICS_SQL, False),
    ("vendor_metrics", sql.VENDOR_METRICS_SQL, False),
    ("vendor_day_metrics", sql.VENDOR_DAY_METRICS_SQL, False),
    ("weekday_hour_metrics", sql.WEEKDAY_HOUR_METRICS_SQL, False),
    ("monthly_metrics", sql.MONTHLY_METRICS_SQL, False),
    ("vendor_hour_metrics", sql.VENDOR_HOUR_METRICS_SQL, False),
    ("ordered_metrics", sql.ORDERED_DAILY_METRICS_SQL, True),
    ("cleaning_funnel", sql.CLEANING_FUNNEL_SQL, False),
    ("reconcile_totals", sql.RECONCILE_TOTALS_SQL, False),
    ("bronze_snapshot", sql.BRONZE_SNAPSHOT_SQL, False),
    ("incremental_silver", sql.INCREMENTAL_SILVER_SQL, False),
    ("layer_profile", sql.LAYER_PROFILE_SQL, False),
    ("verify_silver", sql.VERIFY_SILVER_SQL, False),
    ("missing_columns", sql.MISSING_COLUMNS_SQL, False),
    ("verify_gold", sql.VERIFY_GOLD_SQL, False),
    ("silver_trips", sql.STRICT_SILVER_SQL, False),
    ("silver_trips_lenient", sql.LENIENT_SILVER_SQL, False),
    ("gold_tables", sql.GOLD_TABLES_SQL, False),
    ("demand_heatmap", sql.DEMAND_HEATMAP_SQL, True),
    ("date_bounds", sql.DATE_BOUNDS_SQL, False),
    ("vendor_keys", sql.VENDOR_KEYS_SQL, False),
    ("vendor_table", sql.VENDOR_TABLE_SQL, True),
    ("preview_rows", sql.PREVIEW_ROWS_SQL, True),
    ("key_uniqueness", sql.KEY_UNIQUENESS_SQL, False),
    ("value_frequencies", sql.VALUE_FREQUENCIES_SQL, True),
    ("column_summary", sql.COLUMN_SUMMARY_SQL, False),
    ("null_counts", sql.NULL_COUNTS_SQL, False),
    ("has_nulls", sql.HAS_NULLS_SQL, False),
    ("invalid_vendors", sql.INVALID_VENDORS_SQL, False),
    ("null_vendors", sql.NULL_VENDORS_SQL, False),
    ("nonpositive_durations", sql.NONPOSITIVE_DURATIONS_SQL, False),
    ("daily_slice", sql.DAILY_SLICE_SQL, True),
    ("hourly_slice", sql.HOURLY_SLICE_SQL, True),
    ("vendor_slice", sql.VENDOR_SLICE_SQL, False),
    ("vendor_labels", sql.VENDOR_LABELS_SQL, False),
    ("period_labels", sql.PERIOD_LABELS_SQL, False),
    ("weighted_mean", sql.WEIGHTED_MEAN_SQL, False),
    ("network_kpis", sql.NETWORK_KPIS_SQL, False),
    ("vendor_kpis", sql.VENDOR_KPIS_SQL, False),
    ("hour_profile", sql.HOUR_PROFILE_SQL, True),
    ("landing_file_audit", sql.LANDING_FILE_AUDIT_SQL, False),
    ("rejected_trip_quarantine", sql.REJECTED_TRIPS_SQL, False),
    ("rule_violation_counts", sql.RULE_VIOLATION_COUNTS_SQL, False),
    ("quality_threshold_gate", sql.QUALITY_GATE_SQL, False),
    ("silver_partitioned_by_date", sql.SILVER_BY_DATE_SQL, False),
    ("latest_trip_per_id", sql.LATEST_TRIP_PER_ID_SQL, False),
    ("exact_duplicate_removal", sql.EXACT_DUPLICATE_REMOVAL_SQL, False),
    ("duplicate_id_report", sql.DUPLICATE_ID_REPORT_SQL, False),
    ("duration_clock_disagreement", sql.DURATION_CLOCK_DISAGREEMENT_SQL, False),
    ("drop_incomplete", sql.DROP_INCOMPLETE_SQL, False),
    ("business_rules", sql.BUSINESS_RULES_SQL, False),
    ("measure_ranges", sql.MEASURE_RANGES_SQL, False),
    ("coordinate_ranges", sql.COORDINATE_RANGES_SQL, False),
    ("chronology", sql.CHRONOLOGY_SQL, False),
    ("trip_features", sql.TRIP_FEATURES_SQL, False),
    ("plausible_trips", sql.PLAUSIBLE_TRIPS_SQL, False),
    ("corrected_daily_metrics", sql.CORRECTED_DAILY_METRICS_SQL, False),
    ("recall_arrivals", sql.RECALLED_ARRIVALS_SQL, False),
    ("peak_trips_under_way", sql.PEAK_TRIPS_UNDER_WAY_SQL, False),
    ("vendor_volume_alerts", sql.VENDOR_VOLUME_ALERTS_SQL, False),
    ("origin_destination_flows", sql.ORIGIN_DESTINATION_FLOWS_SQL, False),
    ("dashboard_page", sql.DASHBOARD_PAGE_SQL, False),
]


#: The date ranges that the expected SQL covers.
RANGES = {"daily_slice": ("2026-02-01", "2026-02-28"), "hourly_slice": ("2026-02-01", "2026-02-28"),
          "network_kpis": ("2026-03-01", "2026-03-31"), "hour_profile": ("2026-01-05", "2026-01-11"),
          "dashboard_page": ("2026-02-01", "2026-02-28")}


@pytest.mark.parametrize("name,statement,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_dir, name, statement, ordered):
    assert_same(getattr(jobs, name)(spark, data_dir, *RANGES.get(name, ())), data_dir, statement, ordered=ordered)

