"""Relations that must hold between layers and views, on the sf0.01 tables."""

import math

from pyspark.sql import functions as F

from meterline.operators import metrics, serving
from meterline.plans import jobs, layers


def _close(a, b):
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_every_grain_sums_to_silver(spark, data_dir):
    silver = jobs.strict_silver(spark, data_dir)
    n = silver.count()
    for grain in metrics.GRAINS:
        assert metrics.grain_metrics(silver, grain).agg(F.sum("total_trips")).first()[0] == n, grain


def test_hour_profile_over_everything_equals_hour_of_day(spark, data_dir):
    hourly = jobs.date_hour_metrics(spark, data_dir)
    profile = {r.pickup_hour: r for r in serving.hour_profile(hourly).collect()}
    for r in jobs.hour_of_day_metrics(spark, data_dir).collect():
        p = profile[r.pickup_hour]
        assert (p.total_trips, p.total_passengers) == (r.total_trips, r.total_passengers)
        assert _close(p.avg_trip_duration_sec, r.avg_trip_duration_sec)
        assert _close(p.avg_trip_speed_kmh, r.avg_trip_speed_kmh)


def test_network_kpis_over_everything_equal_silver_means(spark, data_dir):
    kpis = serving.network_kpis(jobs.daily_metrics(spark, data_dir)).first()
    direct = jobs.strict_silver(spark, data_dir).agg(
        F.count(F.lit(1)), F.sum("passenger_count"), F.avg("trip_duration"), F.avg("trip_distance_km"),
        F.avg("trip_speed_kmh")).first()
    assert (kpis.total_trips, kpis.total_passengers) == (direct[0], direct[1])
    for got, want in zip((kpis.avg_duration, kpis.avg_distance, kpis.avg_speed), direct[2:]):
        assert _close(got, want)


def test_rerun_replaces_instead_of_appending(spark, data_dir, scratch):
    landed = jobs.landed_trips(spark, data_dir)
    first = layers.write_silver(landed, f"{scratch}/silver")
    second = layers.write_silver(landed, f"{scratch}/silver")
    assert first.counts == second.counts
    assert spark.read.parquet(f"{scratch}/silver").count() == first.counts["silver_rows"]
    layers.write_bronze(landed, f"{scratch}/bronze")
    layers.write_bronze(landed, f"{scratch}/bronze")
    assert spark.read.parquet(f"{scratch}/bronze").count() == landed.count()


def test_heatmap_rows_sum_to_daily_trips(spark, data_dir):
    heat = jobs.demand_heatmap(spark, data_dir)
    total = sum(F.col(f"h{h:02d}") for h in range(24))
    joined = heat.select("pickup_date", total.alias("t")).join(jobs.daily_metrics(spark, data_dir), "pickup_date")
    assert joined.where(F.col("t") != F.col("total_trips")).count() == 0
    assert joined.count() == heat.count()


def test_date_partitioned_silver_reads_back_whole(spark, data_dir, scratch):
    from meterline.schema import SILVER_COLUMNS

    landed = jobs.landed_trips(spark, data_dir)
    run = layers.write_silver(landed, f"{scratch}/by-date", partition_by=["pickup_date"])
    stored = spark.read.parquet(run.path).select(*SILVER_COLUMNS)
    silver = jobs.strict_silver(spark, data_dir)
    assert stored.count() == run.counts["silver_rows"] == silver.count()
    assert stored.exceptAll(silver).count() == 0 and silver.exceptAll(stored).count() == 0
    # A date filter on the store prunes to that day's folder.
    plan = stored.where("pickup_date = date'2026-02-01'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_date" in plan


def test_layer_jobs_replace_the_layer_at_their_output_path(spark, data_dir, scratch):
    for job in (jobs.bronze_snapshot, jobs.silver_trips, jobs.rejected_trip_quarantine):
        path = f"{scratch}/{job.__name__}"
        once = job(spark, data_dir, out=path).count()
        job(spark, data_dir, out=path)
        assert spark.read.parquet(path).count() == once
