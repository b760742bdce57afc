import datetime as dt
import math

from pyspark.sql import functions as F

from meterline.functions.calendar import time_features
from meterline.functions.geo import haversine_km, speed_kmh
from meterline.functions.labels import date_label, hour_label, natural_order, vendor_key, vendor_label


def _distance(spark, lat1, lon1, lat2, lon2):
    df = spark.createDataFrame([(lat1, lon1, lat2, lon2)], "a double, b double, c double, d double")
    return df.select(haversine_km("a", "b", "c", "d")).first()[0]


def test_distance_known_values(spark):
    assert math.isclose(_distance(spark, 40.7128, -74.0060, 40.7306, -73.9352), 6.286267, abs_tol=1e-6)
    assert math.isclose(_distance(spark, 40.75, -73.99, 40.76, -73.98), 1.394962, abs_tol=1e-6)
    assert math.isclose(_distance(spark, 0.0, 179.5, 0.0, -179.5), 111.194927, abs_tol=1e-6)
    assert _distance(spark, 40.7128, -74.0060, 40.7128, -74.0060) < 0.001


def test_distance_null_coordinate_is_null(spark):
    assert _distance(spark, None, -74.0, 40.7, -73.9) is None


def test_speed_uses_duration_and_guards_nonpositive(spark):
    df = spark.createDataFrame([(10.0, 1800), (10.0, 0), (10.0, -5), (10.0, None)], "d double, s int")
    got = [r[0] for r in df.select(speed_kmh("d", "s")).collect()]
    assert got == [20.0, None, None, None]


def test_time_features_wall_clock(spark):
    df = spark.createDataFrame([(dt.datetime(2016, 4, 4, 22, 10, 50),)], "pickup_datetime timestamp_ntz")
    row = df.select(*[c.alias(n) for n, c in time_features().items()]).first()
    assert row.pickup_date == dt.date(2016, 4, 4)
    assert (row.pickup_hour, row.pickup_day_of_week, row.pickup_month) == (22, 2, 4)


def test_vendor_keys_and_labels(spark):
    df = spark.createDataFrame([(1.0,), (2.5,), (10.0,)], "v double")
    got = df.select(vendor_key("v").alias("k")).select("k", vendor_label("k")).collect()
    assert [tuple(r) for r in got] == [("1", "Vendor 1"), ("2.5", "Vendor 2.5"), ("10", "Vendor 10")]


def test_natural_order(spark):
    df = spark.createDataFrame([("10",), ("B",), ("2",), ("a",)], "k string")
    assert [r.k for r in df.orderBy(*natural_order("k")).collect()] == ["2", "10", "a", "B"]


def test_period_labels(spark):
    df = spark.createDataFrame([(dt.date(2026, 1, 5), 7), (dt.date(2026, 12, 31), 23)], "d date, h int")
    got = [tuple(r) for r in df.select(date_label("d"), hour_label("h")).collect()]
    assert got == [("2026-01-05", "07:00"), ("2026-12-31", "23:00")]


def test_calendar_and_clock_ignore_session_time_zone(spark):
    from meterline.operators.profiling import duration_clock_disagreement

    rows = [("a", dt.datetime(2026, 3, 8, 1, 30), dt.datetime(2026, 3, 8, 3, 30), 600)]
    df = spark.createDataFrame(rows, "id string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
                                     "trip_duration int")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        feats = df.select(*[c.alias(n) for n, c in time_features().items()]).first()
        clock = duration_clock_disagreement(df).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (feats.pickup_date, feats.pickup_hour) == (dt.date(2026, 3, 8), 1)
    # Two wall-clock hours, although the zone skips an hour that night.
    assert clock.clock_seconds == 7200 and clock.difference == 600 - 7200
