"""Withdraw faulty deliveries from stored layers.

Silver is a table of arrival runs (``incremental``), daily Gold a keyed table (``keyed``). A recall
rewrites only the Silver runs that hold recalled rows, and replaces only the Gold dates these rows
fed. Gold goes first: a recall that stops half-way still finds the recalled rows in Silver and gives
the same Gold when it is run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators import metrics
from meterline.plans import keyed
from meterline.plans.incremental import ARRIVAL, Commit, commit_run, last_commit, read_committed, read_runs, write_run
from meterline.schema import MEASURE_COLUMNS


def _utc_micros(moment: str | dt.datetime) -> int:
    moment = dt.datetime.fromisoformat(moment) if isinstance(moment, str) else moment
    moment = moment.replace(tzinfo=dt.timezone.utc) if moment.tzinfo is None else moment
    return (moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def store_daily_gold(spark: SparkSession, silver_root: str, gold_root: str) -> None:
    """Build daily Gold from stored Silver."""
    daily = metrics.grain_metrics(read_committed(spark, silver_root), "daily")
    keyed.upsert(spark, daily, gold_root, "pickup_date", keyed.BY_RUN)


def read_daily_gold(spark: SparkSession, gold_root: str) -> DataFrame:
    """Stored daily Gold; dates left without trips are not in it."""
    return keyed.read_latest(spark, gold_root, "pickup_date", keyed.BY_RUN).where("total_trips > 0")


def recall_arrivals(spark: SparkSession, silver_root: str, gold_root: str, recall_from, recall_to, report: str) -> DataFrame:
    """Remove the rows with ``recall_from`` <= arrival < ``recall_to`` (UTC) and mend the dates they fed.

    Returns one row per such date, stored at ``report``: ``removed_trips`` and the measures of what
    remains. Running it again changes nothing and returns no rows.
    """
    bounds = [F.timestamp_micros(F.lit(_utc_micros(m))) for m in (recall_from, recall_to)]
    recalled = (F.col(ARRIVAL) >= bounds[0]) & (F.col(ARRIVAL) < bounds[1])
    last = last_commit(spark, silver_root)
    silver = read_runs(spark, silver_root, [run for run, _ in last.live])
    # One row per run and date: as many as there are days.
    hit = silver.where(recalled).groupBy("run", "pickup_date").count().collect()
    runs, dates = {r["run"] for r in hit}, {r["pickup_date"] for r in hit}
    removed = spark.createDataFrame([(r["pickup_date"], r["count"]) for r in hit], "pickup_date date, n long")
    removed = removed.groupBy("pickup_date").agg(F.sum("n").alias("removed_trips"))
    rest = metrics.grain_metrics(silver.where(F.col("pickup_date").isin(dates) & ~recalled), "daily")
    zero = [F.coalesce(c, F.lit(0)).alias(c) if c.startswith("total_") else F.col(c) for c in MEASURE_COLUMNS]
    removed.join(rest, "pickup_date", "left").select("pickup_date", "removed_trips", *zero).write.mode("overwrite").parquet(report)
    mended = spark.read.parquet(report)
    if hit:
        keyed.upsert(spark, mended.drop("removed_trips"), gold_root, "pickup_date", keyed.BY_RUN)
        rows = write_run(read_runs(spark, silver_root, sorted(runs)).where(~recalled).drop("run"), silver_root, last.run + 1)
        kept = tuple((run, n) for run, n in last.live if run not in runs)
        commit_run(spark, silver_root, Commit(last.run + 1, last.upper, (*kept, (last.run + 1, rows))), rows)
    return mended
