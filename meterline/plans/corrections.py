"""Daily measures in which every trip counts once, kept current while corrections arrive.

Trips are delivered again when their data changes. A batch of cleaned rows is compared with the
stored version of the same trips: where it is newer, the old version's contribution is taken back
from its date and the new one's added to its own. What a batch changes is stored as one row of sums
per date, beside the trips and under the same commit, so a stopped run never counts twice; the
measures are the totals of these rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators import dedup
from meterline.plans import keyed
from meterline.plans.incremental import Commit, arrivals_after, commit_run, last_commit, read_runs, split_points, write_run

#: What a date's measures are made of, and the summed columns.
SUMS = {"total_passengers": "passenger_count", "duration": "trip_duration", "distance": "trip_distance_km", "speed": "trip_speed_kmh"}
KEPT = ["id", "received_at", "source_file", "pickup_date", *SUMS.values()]


def apply_batch(spark: SparkSession, silver: DataFrame, root: str) -> None:
    """Take a batch of cleaned trips (with arrival time and file) into the stored daily sums."""
    last = last_commit(spark, root)
    run, rows = last.run + 1, silver.select(*KEPT)
    new = dedup.latest_per_key(rows)
    stored = read_runs(spark, root, [r for r, _ in last.live]).select(*KEPT) if last.live else rows.limit(0)
    old = dedup.latest_per_key(stored.join(new.select("id"), "id", "left_semi"))
    old = old.select("id", F.struct(*(c for c in KEPT if c != "id")).alias("replaced"))
    version = lambda at: F.struct(*(F.col(f"{at}{c}") for c in keyed.BY_ARRIVAL))
    changed = new.join(old, "id", "left").where(F.col("replaced").isNull() | (version("") > version("replaced.")))
    count = write_run(changed, root, run)

    changed = read_runs(spark, root, [run])
    part = lambda sign, at: F.struct(F.lit(sign).alias("sign"), *(F.col(f"{at}{c}").alias(c) for c in ("pickup_date", *SUMS.values())))
    signed = changed.select(F.inline(F.array(part(1, ""), part(-1, "replaced.")))).where("pickup_date is not null")
    sums = signed.groupBy("pickup_date").agg(F.sum("sign").alias("total_trips"), *(F.sum(F.col("sign") * F.col(c)).alias(name) for name, c in SUMS.items()))
    published = rows.groupBy("pickup_date").agg(F.count("*").alias("published_trips"))
    published.join(sums, "pickup_date", "full").write.mode("overwrite").parquet(f"{root}/daily/run={run}")
    commit_run(spark, root, Commit(run, last.upper, (*last.live, (run, count))), count)
    keyed.fold(spark, root, "id")


def corrected_daily(spark: SparkSession, root: str) -> DataFrame:
    """One row per date that ever had a trip: ``published_trips``, resends and corrections counted, and the measures."""
    sums = spark.read.parquet(f"{root}/daily").where(F.col("run") <= last_commit(spark, root).run)
    total = sums.groupBy("pickup_date").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("published_trips", "total_trips", *SUMS)))
    mean = lambda c: F.when(F.col("total_trips") > 0, F.col(c) / F.col("total_trips"))
    return total.select("pickup_date", "published_trips", "total_trips", "total_passengers", mean("duration").alias("avg_trip_duration_sec"),
                        mean("distance").alias("avg_trip_distance_km"), mean("speed").alias("avg_trip_speed_kmh"))


def corrected_in_arrival_runs(spark: SparkSession, silver: DataFrame, root: str, runs: int = 3) -> DataFrame:
    """Take cleaned trips in as ``runs`` arrival-time batches and return the corrected measures."""
    lower = None
    for upper in split_points(silver, runs) or [0]:
        apply_batch(spark, arrivals_after(silver, lower, upper), root)
        lower = upper
    return corrected_daily(spark, root)
