import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterline.operators import rules
from meterline.schema import SILVER_COLUMNS

from rows import trip, trips_df


def test_missing_required_column_fails_before_filtering(spark):
    df = spark.createDataFrame([("id1", 1)], "id string, vendor_id int")
    with pytest.raises(ValueError, match="pickup_datetime"):
        rules.clean_trips(df)


def test_incomplete_rows_dropped(spark):
    df = trips_df(spark, [trip(), trip(id="id2", vendor_id=None), trip(id=None), trip(pickup_latitude=float("nan")),
                          trip(store_and_fwd_flag=None)])
    out = rules.clean_trips(df).collect()
    assert [r.id for r in out] == ["id1", "id1"]
    assert out[1].store_and_fwd_flag is None


def test_business_rules_and_bounds(spark):
    rows = [
        trip(),
        trip(vendor_id=0), trip(vendor_id=-1),
        trip(passenger_count=0), trip(passenger_count=1, id="p1"), trip(passenger_count=8, id="p8"),
        trip(passenger_count=9),
        trip(trip_duration=0), trip(trip_duration=1, id="d1"), trip(trip_duration=86400, id="d86400"),
        trip(trip_duration=86401),
        trip(pickup_latitude=-91.0), trip(dropoff_longitude=181.0),
        trip(dropoff_datetime=dt.datetime(2016, 1, 1, 10, 0, 0)),
    ]
    ids = sorted(r.id for r in rules.clean_trips(trips_df(spark, rows)).collect())
    # d1: 1.39 km in one second is implausibly fast; the other bound rows stay.
    assert ids == ["d86400", "id1", "p1", "p8"]


def test_lenient_keeps_nonpositive_vendors(spark):
    df = trips_df(spark, [trip(), trip(vendor_id=0), trip(vendor_id=-99), trip(vendor_id=None)])
    assert rules.clean_trips(df, strict=False).count() == 3
    assert rules.clean_trips(df, strict=True).count() == 1


def test_plausibility_bounds(spark):
    df = spark.createDataFrame(
        [(3.5, 20.0), (-1.0, 20.0), (3.5, 250.0), (0.0, 0.0), (500.0, 200.0), (500.1, 1.0),
         (float("nan"), 1.0), (None, 1.0)],
        "trip_distance_km double, trip_speed_kmh double",
    )
    kept = [tuple(r) for r in df.where(rules.plausible()).collect()]
    assert kept == [(3.5, 20.0), (0.0, 0.0), (500.0, 200.0)]


def test_silver_columns_and_features(spark):
    out = rules.clean_trips(trips_df(spark, [trip()]))
    assert out.columns == SILVER_COLUMNS
    row = out.first()
    assert abs(row.trip_distance_km - 1.394962) < 1e-6
    assert abs(row.trip_speed_kmh - 1.394962 * 6) < 1e-5
    assert (row.pickup_hour, row.pickup_day_of_week, row.pickup_month) == (10, 6, 1)


def test_funnel_violations_and_reasons_agree(spark):
    rows = [trip(), trip(id=None), trip(vendor_id=0), trip(passenger_count=9, trip_duration=0),
            trip(dropoff_latitude=-91.0), trip(dropoff_datetime=dt.datetime(2016, 1, 1, 9, 0, 0)),
            trip(trip_duration=5)]
    df = trips_df(spark, rows)
    funnel = rules.cleaning_funnel(df).first().asDict()
    assert funnel == dict(bronze_rows=7, after_completeness=6, after_rules=2, silver_rows=1, removed_rows=6)
    violations = {r.rule: r.violations for r in rules.rule_violation_counts(df).collect()}
    assert violations == dict(missing_required=1, nonpositive_vendor=1, passenger_range=1, duration_range=1,
                              coordinate_range=1, chronology=1, implausible=3)
    reasons = sorted(r.reject_reason for r in rules.reject_reasons(df).collect())
    assert reasons == sorted(["missing_required", "nonpositive_vendor", "passenger_range", "coordinate_range",
                              "chronology", "implausible"])
    assert rules.reject_reasons(df).count() + rules.clean_trips(df).count() == df.count()


def test_reject_share_gate(spark):
    df = trips_df(spark, [trip(), trip(vendor_id=0), trip(), trip()])
    row = rules.reject_share(df, 0.10).first()
    assert (row.input_rows, row.rejected_rows, row.reject_share, row.passed) == (4, 1, 0.25, False)
    assert rules.reject_share(df.limit(0), 0.1).first().reject_share == 0.0
