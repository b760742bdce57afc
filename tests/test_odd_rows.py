"""Jobs over the small copy of the tables that carries nulls, repeated rows and
repeated keys, against their expected-result SQL."""

import os

import pytest

from meterline.plans import expected_sql as sql
from meterline.plans import jobs

from compare import assert_same

ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")

CASES = [
    ("silver_trips", sql.STRICT_SILVER_SQL),
    ("daily_metrics", sql.DAILY_METRICS_SQL),
    ("vendor_metrics", sql.VENDOR_METRICS_SQL),
    ("cleaning_funnel", sql.CLEANING_FUNNEL_SQL),
    ("rule_violation_counts", sql.RULE_VIOLATION_COUNTS_SQL),
    ("rejected_trip_quarantine", sql.REJECTED_TRIPS_SQL),
    ("key_uniqueness", sql.KEY_UNIQUENESS_SQL),
    ("null_counts", sql.NULL_COUNTS_SQL),
    ("landing_file_audit", sql.LANDING_FILE_AUDIT_SQL),
    ("latest_trip_per_id", sql.LATEST_TRIP_PER_ID_SQL),
    ("exact_duplicate_removal", sql.EXACT_DUPLICATE_REMOVAL_SQL),
    ("duplicate_id_report", sql.DUPLICATE_ID_REPORT_SQL),
    ("duration_clock_disagreement", sql.DURATION_CLOCK_DISAGREEMENT_SQL),
]


@pytest.mark.skipif(not os.path.isdir(ODD), reason="no odd-rows folder")
@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_odd_rows_match_sql(spark, name, statement):
    assert_same(getattr(jobs, name)(spark, ODD), ODD, statement)
