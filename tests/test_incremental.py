import datetime as dt

from pyspark.sql import functions as F

from meterline.operators import dedup, rules
from meterline.plans import incremental, keyed
from meterline.schema import LANDING_COLUMNS, SILVER_COLUMNS

from rows import trip

LANDED = ("id string, vendor_id int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
          "passenger_count int, pickup_longitude double, pickup_latitude double, dropoff_longitude double, "
          "dropoff_latitude double, store_and_fwd_flag string, trip_duration int, source_file string, "
          "received_at timestamp")


def _landed(spark):
    rows = []
    for i in range(12):
        t = trip(id=f"id{i % 8}", trip_duration=600 + i, vendor_id=0 if i == 5 else 1)
        rows.append(tuple(t[c] for c in LANDING_COLUMNS[:11]) + (f"f{i % 3}", dt.datetime(2026, 1, 1 + i // 2)))
    rows.append(rows[0])  # a repeated delivery stays repeated in Silver
    return spark.createDataFrame(rows, LANDED)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_runs_with_a_stopped_run_lose_and_repeat_nothing(spark, scratch):
    landed = _landed(spark)
    cuts = incremental.split_points(landed, 3)
    incremental.run_silver_increment(spark, landed, scratch, cuts[0])
    # A run stopped after writing but before committing is invisible and redone.
    incremental.run_silver_increment(spark, landed, scratch, cuts[1], commit=False)
    assert incremental.read_committed(spark, scratch).count() == rules.clean_trips(
        landed.where(F.col("received_at") <= F.timestamp_micros(F.lit(cuts[0])))).count()
    incremental.run_silver_increment(spark, landed, scratch, cuts[1])
    incremental.run_silver_increment(spark, landed, scratch)
    assert incremental.run_silver_increment(spark, landed, scratch) == 0
    got = incremental.read_committed(spark, scratch, [*SILVER_COLUMNS, "received_at"])
    want = rules.clean_trips(landed, keep=("received_at",))
    assert _sorted(got) == _sorted(want)


def test_merge_latest_is_split_independent(spark, scratch):
    landed = _landed(spark)
    whole = dedup.latest_per_key(landed)
    merged = keyed.upsert_in_arrival_runs(spark, landed, scratch, runs=4)
    assert _sorted(merged) == _sorted(whole)
    one = dedup.merge_latest(None, landed)
    assert _sorted(one) == _sorted(whole)
    assert whole.count() == 8


def test_duplicate_report_and_exact_removal(spark):
    landed = _landed(spark)
    report = {r.id: (r.row_count, r.versions) for r in dedup.duplicate_id_report(landed).collect()}
    assert report["id0"] == (3, 2) and report["id3"] == (2, 2) and "id4" not in report
    assert dedup.exact_duplicates_removed(landed).count() == 12


def test_rows_that_land_late_with_the_committed_arrival_time_are_taken(spark, scratch):
    landed = _landed(spark)
    last = landed.agg(F.max("received_at")).first()[0]
    late = landed.where(F.col("received_at") == F.lit(last)).limit(1)
    incremental.run_silver_increment(spark, landed, scratch)
    before = incremental.read_committed(spark, scratch).count()
    assert incremental.run_silver_increment(spark, landed.unionByName(late), scratch) == 1
    assert incremental.run_silver_increment(spark, landed.unionByName(late), scratch) == 0
    assert incremental.read_committed(spark, scratch).count() == before + 1


def test_an_empty_table_gives_an_empty_silver(spark, scratch):
    assert incremental.catch_up(spark, _landed(spark).limit(0), scratch).count() == 0
