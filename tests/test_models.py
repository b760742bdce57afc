from pyspark.sql import functions as F

from meterline.operators import clustering, estimates
from meterline.plans import jobs


def test_hotspot_clusters_are_a_fixed_point(spark, data_dir):
    silver = jobs.strict_silver(spark, data_dir)
    out = clustering.pickup_hotspots(silver, k=8).collect()
    assert len(out) == 8 and all(r.trips > 0 for r in out)
    assert sum(r.trips for r in out) == silver.count()
    centers = [(r.center_latitude, r.center_longitude) for r in out]
    # Brute force: every point's nearest center must be the one it was counted under.
    nearest = F.array(*[
        F.struct((F.pow(F.col("pickup_latitude") - a, 2) + F.pow(F.col("pickup_longitude") - b, 2)).alias("d"),
                 F.lit(i).alias("c")) for i, (a, b) in enumerate(centers)])
    counts = silver.select(F.array_min(nearest)["c"].alias("c")).groupBy("c").count().collect()
    by_center = {r.c: r["count"] for r in counts}
    assert [by_center.get(i, 0) for i in range(8)] == [r.trips for r in out]


def test_approximate_statistics_within_bounds(spark, data_dir):
    raw = jobs.landed_trips(spark, data_dir)
    exact = raw.where("id is not null").select("id").distinct().count()
    est = estimates.approx_distinct(raw).first()[0]
    assert abs(est - exact) <= 0.05 * exact
    silver = jobs.strict_silver(spark, data_dir)
    values = sorted(r[0] for r in silver.select("trip_duration").collect())
    n = len(values)
    q = estimates.approx_quantiles(silver, "trip_duration").collect()
    for row in q:
        lo = sum(1 for v in values if v < row.value)
        hi = sum(1 for v in values if v <= row.value)
        target = row.p * n
        assert lo - 0.001 * n <= target <= hi + 0.001 * n
    assert [r.value for r in q] == sorted(r.value for r in q)


def test_approximate_hourly_medians_within_rank_bound(spark, data_dir):
    silver = jobs.strict_silver(spark, data_dir)
    medians = {r.pickup_hour: r.median_speed_kmh for r in jobs.approx_median_speed_by_hour(spark, data_dir).collect()}
    speeds = {}
    for r in silver.select("pickup_hour", "trip_speed_kmh").collect():
        speeds.setdefault(r.pickup_hour, []).append(r.trip_speed_kmh)
    assert set(medians) == set(speeds)
    for hour, values in speeds.items():
        n, m = len(values), medians[hour]
        below = sum(1 for v in values if v < m)
        at_most = sum(1 for v in values if v <= m)
        assert m in values
        assert below - 0.001 * n <= 0.5 * n <= at_most + 0.001 * n
