"""Demand operators on small made-up trips, the load gate, and serving from stored Gold."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from meterline.operators import demand, profiling
from meterline.plans import jobs
from meterline.schema import RAW_SCHEMA

from rows import trip

TRIPS = "vendor_id int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"


def test_peaks_equal_counting_at_every_second_moment(spark):
    draw, start = random.Random(4), dt.datetime(2026, 3, 1, 20)
    rows = []
    for _ in range(150):
        begin = start + dt.timedelta(minutes=draw.randint(0, 600))
        rows.append((draw.randint(1, 2), begin, begin + dt.timedelta(minutes=draw.choice([5, 10, 60, 300, 1800]))))
    want = {}
    for vendor in (1, 2):
        own = [(a, b) for v, a, b in rows if v == vendor]
        for step in range(0, 60 * 24 * 4):
            now = dt.datetime(2026, 3, 1) + dt.timedelta(minutes=step)
            n = sum(a <= now < b for a, b in own)
            if n > want.get((vendor, now.date()), (0,))[0]:
                want[vendor, now.date()] = (n, now)
    found = demand.peak_trips_under_way(spark.createDataFrame(rows, TRIPS)).collect()
    assert {(r["vendor_id"], r["service_date"]): (r["peak_trips"], r["peak_at"]) for r in found} == want


def test_a_trip_ending_as_another_starts_does_not_overlap_it(spark):
    at = lambda day, hour: dt.datetime(2026, 3, day, hour)
    rows = [(1, at(1, 10), at(1, 11)), (1, at(1, 11), at(2, 0)), (1, at(3, 23), at(5, 1))]
    found = demand.peak_trips_under_way(spark.createDataFrame(rows, TRIPS)).orderBy("service_date").collect()
    assert [(r["service_date"].day, r["peak_trips"], r["peak_at"]) for r in found] == [(1, 1, at(1, 10)), (3, 1, at(3, 23)), (4, 1, at(4, 0)), (5, 1, at(5, 0))]


def test_forecast_beats_repeating_last_week(spark, data_dir):
    data_dir = os.path.join(os.path.dirname(data_dir), "sf0.1")
    hourly = jobs.date_hour_metrics(spark, data_dir).select("pickup_date", "pickup_hour", "total_trips").toPandas()
    counts = {(r.pickup_date, r.pickup_hour): r.total_trips for r in hourly.itertuples()}
    history = spark.createDataFrame(hourly[hourly["pickup_date"] < dt.date(2026, 6, 1)], "pickup_date date, pickup_hour int, total_trips long")
    forecast = demand.forecast_demand(history, horizon_days=30).collect()
    assert {r["pickup_date"] for r in forecast} == {dt.date(2026, 6, d) for d in range(1, 31)} and len(forecast) == 720
    error = naive = 0
    for day, hour, expected in forecast:
        seen = counts.get((day, hour), 0)
        week_before = dt.date(2026, 5, 25) + dt.timedelta(days=day.weekday())
        error += (expected - seen) ** 2
        naive += (counts.get((week_before, hour), 0) - seen) ** 2
    assert error**0.5 <= 0.85 * naive**0.5


def test_forecast_of_little_or_no_history(spark):
    one = spark.createDataFrame([(dt.date(2026, 3, 2), 8, 24)], "pickup_date date, pickup_hour int, total_trips long")
    found = {(r["pickup_date"], r["pickup_hour"]): r["expected_trips"] for r in demand.forecast_demand(one).collect()}
    assert len(found) == 168 and found[dt.date(2026, 3, 9), 8] == 24 and sum(found.values()) == 24
    assert demand.forecast_demand(one.limit(0)).collect() == []


def test_a_silent_vendor_raises_an_alert(spark):
    days = [dt.date(2026, 3, 1) + dt.timedelta(days=i) for i in range(40)]
    rows = [(1, d, 100 if d.day != 31 else 140) for d in days] + [(2, d, 16) for d in days[:33]]
    found = demand.volume_alerts(spark.createDataFrame(rows, "vendor_id int, pickup_date date, total_trips long")).collect()
    assert {(r["vendor_id"], r["pickup_date"], r["trips"], r["expected_trips"], r["direction"]) for r in found} == {
        (1, dt.date(2026, 3, 31), 140, 100.0, "surge"), *((2, d, 0, 16.0, "drop") for d in days[33:])}


@pytest.mark.parametrize("limit,passed", [(0.99, True), (0.0001, False)])
def test_gold_appears_only_if_the_gate_passes(spark, data_dir, scratch, limit, passed):
    row = jobs.quality_threshold_gate(spark, data_dir, limit, out=scratch).first()
    assert row["passed"] == passed and os.path.exists(f"{scratch}/silver") and os.path.exists(f"{scratch}/gold") == passed


def test_dashboard_reads_stored_gold_only(spark, data_dir, scratch):
    jobs.gold_tables(spark, data_dir, scratch)
    page = jobs.dashboard_page(spark, "/no/such/folder", "2026-02-01", "2026-02-02", "1", gold=scratch)
    assert "trip_records" not in page._jdf.queryExecution().toString()
    views = {r["view"]: r["count"] for r in page.groupBy("view").count().collect()}
    assert views["daily"] == 2 and views["hour_of_day"] == 24 and views["kpi"] == 1
    vendor = page.where("view = 'vendor' and vendor_id = 1").first()
    assert page.where("view = 'kpi'").first()["total_trips"] == vendor["total_trips"]
    nothing = jobs.dashboard_page(spark, "", "2031-01-01", "2031-01-02", "no vendor", gold=scratch)
    assert {r["view"] for r in nothing.collect()} == {"vendor", "kpi"} and nothing.where("view = 'kpi'").first()["total_trips"] == 0


def test_vendor_filter_reaches_the_scan(spark, data_dir):
    shown = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "5000")
    for job in (jobs.vendor_slice, jobs.vendor_kpis):
        assert "EqualTo(vendor_id,7)" in job(spark, data_dir, "7")._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.maxMetadataStringLength", shown)
    assert jobs.vendor_slice(spark, data_dir, "07").isEmpty()


def test_longest_trips_with_ties_and_nulls(spark):
    rows = [tuple(trip(id=i, trip_duration=d).get(c) for c in RAW_SCHEMA.names) for i, d in
            [("a", None), ("b", 50), (None, 70), *((f"t{k:02}", 60) for k in range(30))]]
    found = profiling.longest_trips(spark.createDataFrame(rows, RAW_SCHEMA)).collect()
    assert len(found) == 20 and found[0]["trip_duration"] == 70 and {r["trip_duration"] for r in found[1:]} == {60}
