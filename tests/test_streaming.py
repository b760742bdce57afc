"""Streaming jobs over a landing folder filled in two waves, restarted between them."""

import datetime as dt
import os

from meterline.operators import dedup, metrics, rules
from meterline.schema import LANDING_COLUMNS
from meterline.streaming import jobs as streaming

from rows import trip

LANDED = ("id string, vendor_id int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
          "passenger_count int, pickup_longitude double, pickup_latitude double, dropoff_longitude double, "
          "dropoff_latitude double, store_and_fwd_flag string, trip_duration int, source_file string, "
          "received_at timestamp")


def _wave(spark, rows):
    return spark.createDataFrame(rows, LANDED)


def _row(i, day, received, source):
    t = trip(id=f"id{i % 5}", trip_duration=600 + i, vendor_id=0 if i == 3 else 1,
             pickup_datetime=dt.datetime(2026, 1, day, 10, 0), dropoff_datetime=dt.datetime(2026, 1, day, 10, 10))
    return tuple(t[c] for c in LANDING_COLUMNS[:11]) + (source, received)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_streams_equal_batch_after_restart(spark, scratch):
    landing = os.path.join(scratch, "landing")
    first = [_row(i, 1 + i % 2, dt.datetime(2026, 1, 2, 1), "a") for i in range(6)]
    # A late second wave: new rows for old dates, resends of known ids, and a tie
    # on arrival time broken by the file name.
    second = [_row(i, 1 + i % 3, dt.datetime(2026, 1, 9, 1), "b" if i % 2 else "c") for i in range(4, 12)]
    schema = _wave(spark, first).schema
    paths = {k: os.path.join(scratch, k) for k in ("silver", "daily", "first", "c1", "c2", "c3")}

    def run():
        streaming.clean_stream(spark, landing, paths["silver"], paths["c1"], schema)
        streaming.daily_metrics_stream(spark, landing, paths["daily"], paths["c2"], schema)
        streaming.first_seen_stream(spark, landing, paths["first"], paths["c3"], schema)

    _wave(spark, first).write.parquet(landing, mode="append")
    run()
    _wave(spark, second).write.parquet(landing, mode="append")
    run()
    run()  # nothing new: no rows added, nothing double counted

    everything = _wave(spark, first + second)
    silver = rules.clean_trips(everything)
    assert _sorted(spark.read.parquet(paths["silver"])) == _sorted(silver)
    assert _sorted(streaming.served_daily_metrics(spark, paths["daily"])) == _sorted(
        metrics.grain_metrics(silver, "daily"))
    assert _sorted(streaming.served_first_seen(spark, paths["first"])) == _sorted(
        dedup.earliest_per_key(everything))


def test_wall_clock_instants_round_trip(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(dt.datetime(2026, 3, 8, 2, 30),), (dt.datetime(2026, 11, 1, 1, 30),)],
                               "t timestamp_ntz")
    out = df.select(streaming.instant_wall_clock(streaming.wall_clock_instant(F.col("t"))).alias("u"))
    assert [r.u for r in out.collect()] == [r.t for r in df.collect()]


def test_watermark_closes_hours_and_drops_later_arrivals(spark, scratch):
    landing = os.path.join(scratch, "landing")
    out, ckpt = os.path.join(scratch, "hourly"), os.path.join(scratch, "ckpt")

    def at(i, day, hour):
        t = trip(id=f"w{i}", pickup_datetime=dt.datetime(2026, 1, day, hour, 5),
                 dropoff_datetime=dt.datetime(2026, 1, day, hour, 15))
        return tuple(t[c] for c in LANDING_COLUMNS[:11]) + ("f", dt.datetime(2026, 1, day, 23))

    waves = [
        [at(1, 1, 10), at(2, 1, 10), at(3, 1, 11)],
        [at(4, 2, 10)],                 # moves the watermark past day 1
        [at(5, 1, 10), at(6, 2, 10)],   # day 1 arrives too late; day 2, hour 10 is still open
        [at(7, 3, 12)],                 # closes day 2, hour 10
    ]
    schema = _wave(spark, waves[0]).schema
    for rows in waves:
        _wave(spark, rows).write.parquet(landing, mode="append")
        streaming.hourly_demand_stream(spark, landing, out, ckpt, schema, lateness="2 hours")
    got = {(r.hour_start.day, r.hour_start.hour): r.trips for r in spark.read.parquet(out).collect()}
    assert got == {(1, 10): 2, (1, 11): 1, (2, 10): 2}


def test_first_seen_passes_each_id_downstream_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    served, ckpt = os.path.join(scratch, "served"), os.path.join(scratch, "ckpt")
    first = [_row(i, 1, dt.datetime(2026, 1, 2, 1), "a") for i in range(3)]
    resends = [_row(i, 1, dt.datetime(2026, 1, 5, 1), "b") for i in range(3)]
    earlier = [_row(7, 1, dt.datetime(2026, 1, 1, 1), "z")]   # arrives late but was received first
    schema = _wave(spark, first).schema
    for rows in (first, resends, earlier):
        _wave(spark, rows).write.parquet(landing, mode="append")
        streaming.first_seen_stream(spark, landing, served, ckpt, schema)
    ids = [r.id for r in spark.read.parquet(f"{served}/data").collect()]
    # id0..id2 once from the first wave, nothing for the resends, and id2's
    # replacement (row 7 maps to id2) when the earlier-received row shows up.
    assert sorted(ids) == ["id0", "id1", "id2", "id2"]
    final = {r.id: r.source_file for r in streaming.served_first_seen(spark, served).collect()}
    assert final == {"id0": "a", "id1": "a", "id2": "z"}


def test_seen_ids_are_kept_on_disk(spark, scratch):
    landing, ckpt = os.path.join(scratch, "landing"), os.path.join(scratch, "ckpt")
    rows = _wave(spark, [_row(1, 1, dt.datetime(2026, 1, 2, 1), "a")])
    rows.write.parquet(landing)
    before = {name: spark.conf.get(name, None) for name in streaming.STATE_ON_DISK}
    streaming.first_seen_stream(spark, landing, os.path.join(scratch, "served"), ckpt, rows.schema)
    with open(os.path.join(ckpt, "offsets", "0")) as f:
        assert "RocksDBStateStoreProvider" in f.read()
    assert {name: spark.conf.get(name, None) for name in streaming.STATE_ON_DISK} == before
