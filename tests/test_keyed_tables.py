"""Stored tables that change in small steps: keyed deltas, recalls, corrections."""

import datetime as dt
import random

from pyspark.sql import functions as F

from meterline.operators import dedup, rules
from meterline.plans import corrections, incremental, keyed, recall
from meterline.schema import LANDING_COLUMNS

from rows import trip
from test_incremental import LANDED

KEYED = "id string, n int, source_file string, received_at timestamp"


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str) if columns else sorted((tuple(r) for r in df.collect()), key=str)


def test_a_small_batch_is_stored_alone_and_folded_later(spark, scratch):
    day = dt.datetime(2026, 1, 1)
    batch = lambda ids, n: spark.createDataFrame([(i, n, "f", day + dt.timedelta(days=n)) for i in ids], KEYED)
    ids = [f"id{i}" for i in range(100)]
    keyed.upsert(spark, batch(ids, 0), scratch)
    assert keyed.upsert(spark, batch(ids[:3] + [None], 1), scratch) == 3
    live = incremental.last_commit(spark, scratch).live
    assert [rows for _, rows in live] == [100, 3]  # the large folder was not written again
    for n in range(2, 40):
        keyed.upsert(spark, batch([ids[n], f"new{n}"], n), scratch)
    live = incremental.last_commit(spark, scratch).live
    assert len(live) <= 6 and all(older > 2 * newer for (_, older), (_, newer) in zip(live, live[1:]))
    expected = {i: 0 for i in ids} | {i: 1 for i in ids[:3]} | {ids[n]: n for n in range(2, 40)} | {f"new{n}": n for n in range(2, 40)}
    assert dict(_rows(keyed.read_latest(spark, scratch), "id", "n")) == expected
    before = incremental.last_commit(spark, scratch)
    assert keyed.upsert(spark, batch([], 1), scratch) == 0 and incremental.last_commit(spark, scratch) == before


def test_older_deliveries_never_replace_newer_ones(spark, scratch):
    late = [("a", 1, "f2", dt.datetime(2026, 1, 5)), ("a", 2, "f9", dt.datetime(2026, 1, 1)), ("a", 3, "f1", dt.datetime(2026, 1, 5))]
    for row in late:
        keyed.upsert(spark, spark.createDataFrame([row], KEYED), scratch)
    assert _rows(keyed.read_latest(spark, scratch), "n") == [(1,)]


def _landed(spark, seed, n=80):
    """Made-up deliveries: ids come again with other dates, and some versions are invalid."""
    draw, rows = random.Random(seed), []
    for i in range(n):
        day = draw.randint(1, 6)
        t = trip(id=f"id{draw.randint(0, 25)}", vendor_id=draw.choice([1, 1, 1, 0]), trip_duration=draw.randint(300, 900),
                 pickup_datetime=dt.datetime(2026, 3, day, 12), dropoff_datetime=dt.datetime(2026, 3, day, 12, 20))
        rows.append(tuple(t[c] for c in LANDING_COLUMNS[:11]) + (f"f{i % 3}", dt.datetime(2026, 3, 7 + i // 10, tzinfo=dt.timezone.utc)))
    return spark.createDataFrame(rows, LANDED)


def test_corrections_do_not_depend_on_how_arrivals_are_split(spark, scratch):
    silver = rules.clean_trips(_landed(spark, 1), keep=("source_file", "received_at"))
    current = dedup.latest_per_key(silver)
    counts = dict(_rows(current.groupBy("pickup_date").count()))
    published = dict(_rows(silver.groupBy("pickup_date").count()))
    for runs in (1, 6):
        found = corrections.corrected_in_arrival_runs(spark, silver, f"{scratch}/{runs}", runs)
        assert {r["pickup_date"]: (r["published_trips"], r["total_trips"]) for r in found.collect()} == {
            day: (n, counts.get(day, 0)) for day, n in published.items()}
        total = found.agg(F.sum(F.col("avg_trip_duration_sec") * F.col("total_trips"))).first()[0]
        assert abs(total - current.agg(F.sum("trip_duration")).first()[0]) < 1e-6


def test_a_date_left_without_trips_has_no_averages(spark, scratch):
    moved = [(dict(day=1), 1), (dict(day=2), 2)]
    for where, arrived in moved:
        t = trip(id="x", pickup_datetime=dt.datetime(2026, 3, where["day"], 12), dropoff_datetime=dt.datetime(2026, 3, where["day"], 12, 20))
        row = tuple(t[c] for c in LANDING_COLUMNS[:11]) + ("f", dt.datetime(2026, 3, 5 + arrived))
        corrections.apply_batch(spark, rules.clean_trips(spark.createDataFrame([row], LANDED), keep=("source_file", "received_at")), scratch)
    first, second = corrections.corrected_daily(spark, scratch).orderBy("pickup_date").collect()
    assert (first["published_trips"], first["total_trips"], first["total_passengers"], first["avg_trip_speed_kmh"]) == (1, 0, 0, None)
    assert second["total_trips"] == 1 and second["avg_trip_duration_sec"] == 600


def test_recall_mends_only_its_dates_and_can_be_run_again(spark, scratch):
    landed = _landed(spark, 2)
    silver, gold = f"{scratch}/silver", f"{scratch}/gold"
    incremental.catch_up(spark, landed, silver, runs=4)
    recall.store_daily_gold(spark, silver, gold)
    window = ("2026-03-09", dt.datetime(2026, 3, 11, tzinfo=dt.timezone.utc))
    runs_before = dict(incremental.last_commit(spark, silver).live)
    report = recall.recall_arrivals(spark, silver, gold, *window, f"{scratch}/report")
    assert report.count() > 0
    # Runs without recalled rows were left alone.
    kept = set(dict(incremental.last_commit(spark, silver).live)) & set(runs_before)
    assert 0 < len(kept) < len(runs_before)
    rest = landed.where(~F.to_date("received_at").between("2026-03-09", "2026-03-10"))
    want = rules.clean_trips(rest)
    assert _rows(incremental.read_committed(spark, silver, want.columns)) == _rows(want)
    assert dict(_rows(recall.read_daily_gold(spark, gold), "pickup_date", "total_trips")) == dict(_rows(want.groupBy("pickup_date").count()))
    state = incremental.last_commit(spark, silver), incremental.last_commit(spark, gold)
    assert recall.recall_arrivals(spark, silver, gold, *window, f"{scratch}/again").count() == 0
    assert state == (incremental.last_commit(spark, silver), incremental.last_commit(spark, gold))


def test_recalling_everything_empties_both_layers(spark, scratch):
    incremental.catch_up(spark, _landed(spark, 3, 20), f"{scratch}/silver", runs=2)
    recall.store_daily_gold(spark, f"{scratch}/silver", f"{scratch}/gold")
    report = recall.recall_arrivals(spark, f"{scratch}/silver", f"{scratch}/gold", "2026-01-01", "2027-01-01", f"{scratch}/report")
    assert {(r["total_trips"], r["total_passengers"], r["avg_trip_distance_km"]) for r in report.collect()} == {(0, 0, None)}
    assert incremental.read_committed(spark, f"{scratch}/silver").isEmpty() and recall.read_daily_gold(spark, f"{scratch}/gold").isEmpty()
