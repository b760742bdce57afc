import datetime as dt

import pytest

from meterline.operators import checks, serving

D = "pickup_date date, total_trips bigint, total_passengers bigint, avg_trip_duration_sec double, " \
    "avg_trip_distance_km double, avg_trip_speed_kmh double"
H = "pickup_date date, pickup_hour int, total_trips bigint, total_passengers bigint, " \
    "avg_trip_duration_sec double, avg_trip_distance_km double, avg_trip_speed_kmh double"


def _daily(spark, rows):
    return spark.createDataFrame(rows, D)


def _metric(spark, rows):
    df = _daily(spark, rows)
    return {r.metric: r.value for r in serving.weighted_means(df).collect()}


def test_weighted_mean_cases(spark):
    day = dt.date(2026, 1, 1)
    assert _metric(spark, [(day, 1, 1, 10.0, 1.0, 1.0), (day, 3, 3, 20.0, 1.0, 1.0)])["avg_trip_duration_sec"] == 17.5
    assert _metric(spark, [(day, 1, 1, None, 1.0, 1.0), (day, 3, 3, 20.0, 1.0, 1.0)])["avg_trip_duration_sec"] == 15.0
    assert _metric(spark, [(day, 0, 0, 10.0, 1.0, 1.0), (day, 0, 0, 20.0, 1.0, 1.0)])["avg_trip_duration_sec"] == 15.0
    assert _metric(spark, [])["avg_trip_duration_sec"] == 0.0


def test_network_kpis_empty_slice_gives_zeros(spark):
    df = _daily(spark, [(dt.date(2026, 1, 1), 3, 4, 10.0, 2.0, 5.0)])
    row = serving.network_kpis(df, "2026-02-01", "2026-02-02").first()
    assert tuple(row) == (0, 0, 0.0, 0.0, 0.0)
    row = serving.network_kpis(df, "2026-01-01", "2026-01-01").first()
    assert tuple(row) == (3, 4, 10.0, 2.0, 5.0)


def test_reversed_range_raises(spark):
    df = _daily(spark, [(dt.date(2026, 1, 1), 3, 4, 10.0, 2.0, 5.0)])
    with pytest.raises(ValueError):
        serving.daily_slice(df, "2026-02-01", "2026-01-01")


def test_missing_bound_uses_data_bound_and_single_day(spark):
    days = [(dt.date(2026, 1, d), d, d, 1.0, 1.0, 1.0) for d in (1, 2, 3)]
    df = _daily(spark, days)
    assert [r.pickup_date.day for r in serving.daily_slice(df, "2026-01-02", None).collect()] == [2, 3]
    assert [r.pickup_date.day for r in serving.daily_slice(df, None, "2026-01-02").collect()] == [1, 2]
    assert [r.pickup_date.day for r in serving.daily_slice(df, "2026-01-02", single_day=True).collect()] == [2]


def test_hour_profile_fills_hours_and_empty_gives_none(spark):
    day = dt.date(2026, 1, 1)
    df = spark.createDataFrame([(day, 5, 2, 3, 100.0, 1.0, 10.0), (day, 24, 9, 9, 1.0, 1.0, 1.0)], H)
    rows = serving.hour_profile(df, "2026-01-01", "2026-01-01").collect()
    assert [r.pickup_hour for r in rows] == list(range(24))
    assert [r.total_trips for r in rows if r.total_trips] == [2]
    assert rows[0].avg_trip_duration_sec == 0.0 and rows[5].avg_trip_duration_sec == 100.0
    assert serving.hour_profile(df, "2026-02-01", "2026-02-02").count() == 0


def test_heatmap_zero_fills_hours(spark):
    rows = [(dt.date(2026, 1, 1), 0, 2, 2, 1.0, 1.0, 1.0), (dt.date(2026, 1, 3), 23, 5, 5, 1.0, 1.0, 1.0)]
    out = serving.demand_heatmap(spark.createDataFrame(rows, H)).collect()
    assert len(out) == 2 and len(out[0]) == 25
    assert out[0].h00 == 2 and out[0].h23 == 0 and out[1].h23 == 5 and sum(out[1][1:]) == 5


def test_normalize_metrics_drops_undated_and_zeroes(spark):
    rows = [(None, 1, 1, 1, 1.0, 1.0, 1.0), (dt.date(2026, 1, 1), None, None, 3, float("nan"), None,
                                                float("inf"))]
    out = serving.normalize_metrics(spark.createDataFrame(rows, H)).collect()
    assert len(out) == 1
    assert tuple(out[0])[1:] == (0, 0, 3, 0.0, 0.0, float("inf"))


def test_normalize_metrics_reads_text_measures(spark):
    df = spark.createDataFrame([("2026-01-01", "x", "x", "2", "x", "1.5", "junk"), ("junk", "1", "1", "1", "1", "1", "1")],
                               "pickup_date string, pickup_hour string, total_trips string, total_passengers string, "
                               "avg_trip_duration_sec string, avg_trip_distance_km string, avg_trip_speed_kmh string")
    out = serving.normalize_metrics(df).collect()
    assert [tuple(r) for r in out] == [(dt.date(2026, 1, 1), 0, 0, 2, 0.0, 1.5, 0.0)]


def test_vendor_views(spark):
    v = spark.createDataFrame([(10, 1, 1, 1.0, 1.0, 1.0), (2, 5, None, None, 1.0, 1.0), (None, 1, 1, 1.0, 1.0, 1.0)],
                              "vendor_id int, total_trips bigint, total_passengers bigint, avg_trip_duration_sec double,"
                              " avg_trip_distance_km double, avg_trip_speed_kmh double")
    keys = [tuple(r) for r in serving.vendor_keys(v).collect()]
    assert keys == [("2", 1, 2), ("10", 2, 2)]
    table = serving.vendor_table(v).collect()
    assert [(r.vendor_key, r.vendor_label, r.total_passengers, r.position) for r in table] == [
        ("2", "Vendor 2", 0, 1), ("10", "Vendor 10", 1, 2)]
    assert serving.vendor_slice(v, "2").first().avg_trip_duration_sec == 0.0
    assert serving.vendor_slice(v, "ALL").count() == 3
    assert serving.vendor_slice(v, "7").count() == 0
    assert tuple(serving.vendor_kpis(v, "7").first()) == (0, 0, 0.0, 0.0, 0.0)
    assert tuple(serving.vendor_kpis(v, "2").first()) == (5, 0, 0.0, 1.0, 1.0)


def test_checks_fail_on_damaged_metrics(spark):
    rows = [(dt.date(2026, 1, 1), 0, 1, 1, 1.0, 1.0, 1.0),
            (dt.date(2026, 1, 1), 24, 0, 1, 1.0, 1.0, 1.0),
            (dt.date(2026, 1, 1), None, 1, 1, 1.0, None, 1.0),
            (dt.date(2026, 1, 1), -1, 1, 1, float("nan"), 1.0, float("-inf"))]
    df = spark.createDataFrame(rows, H)
    assert checks.invalid_hours(df).first()[0] == 3
    assert checks.invalid_metrics(df).first()[0] == 2
    assert checks.invalid_or_null_metrics(df).first()[0] == 3


def test_vendor_checks(spark):
    df = spark.createDataFrame([(1,), (0,), (-1,), (None,)], "vendor_id int")
    assert checks.invalid_vendors(df).first()[0] == 3
    assert checks.null_vendors(df).first()[0] == 1


def test_verify_gold_fails_when_a_date_is_missing(spark):
    from meterline.operators import metrics, rules
    from rows import trip, trips_df

    silver = rules.clean_trips(trips_df(spark, [trip(), trip(pickup_datetime=dt.datetime(2016, 1, 2, 10, 0),
                                                            dropoff_datetime=dt.datetime(2016, 1, 2, 10, 10))]))
    daily = metrics.grain_metrics(silver, "daily")
    hourly = metrics.grain_metrics(silver, "date_hour")
    vendor = metrics.grain_metrics(silver, "vendor")
    report = checks.verify_gold(silver, daily, hourly, vendor)
    assert report.count() == 11 and checks.verdict(report)
    assert not checks.verdict(report.limit(0)) and not checks.verdict(report.limit(5))
    damaged = daily.where("pickup_date <> date'2016-01-02'")
    report = checks.verify_gold(silver, damaged, hourly, vendor)
    failed = [(r.check, r.gold_table, r.violations) for r in report.where("not passed").collect()]
    assert failed == [("reconciliation", "daily", 1)]
    assert not checks.verdict(report)
    recon = {r.gold_table: r.matches for r in checks.reconcile_totals(silver, {"daily": damaged, "vendor": vendor}).collect()}
    assert recon == {"daily": False, "vendor": True}


def test_empty_gold_reconciles_with_empty_silver(spark):
    from meterline.operators import metrics, rules
    from rows import trip, trips_df

    silver = rules.clean_trips(trips_df(spark, [trip(vendor_id=0)]))
    daily = metrics.grain_metrics(silver, "daily")
    row = checks.reconcile_totals(silver, {"daily": daily}).first()
    assert (row.gold_trips, row.silver_rows, row.matches) == (0, 0, True)
    assert tuple(serving.date_bounds(daily).first()) == (None, None)
