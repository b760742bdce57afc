"""Silver rules against a plain-Python restatement, over seeded random rows
that mix valid values, bounds, nulls, NaN and infinities (all made up)."""

import datetime as dt
import math
import random

from pyspark.sql import types as T

from meterline.operators import rules
from meterline.schema import RAW_SCHEMA

from rows import trip


def _python_reason(r):
    req = ["id", "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count", "pickup_longitude",
           "pickup_latitude", "dropoff_longitude", "dropoff_latitude", "trip_duration"]
    coords = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]
    if any(r[c] is None for c in req) or any(math.isnan(r[c]) for c in coords):
        return "missing_required"
    if not r["vendor_id"] > 0:
        return "nonpositive_vendor"
    if not 0 < r["passenger_count"] <= 8:
        return "passenger_range"
    if not 0 < r["trip_duration"] <= 86400:
        return "duration_range"
    lat_ok = all(-90 <= r[c] <= 90 for c in ("pickup_latitude", "dropoff_latitude"))
    lon_ok = all(-180 <= r[c] <= 180 for c in ("pickup_longitude", "dropoff_longitude"))
    if not (lat_ok and lon_ok):
        return "coordinate_range"
    if not r["dropoff_datetime"] > r["pickup_datetime"]:
        return "chronology"
    lat1, lon1, lat2, lon2 = (math.radians(r[c]) for c in
                              ("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"))
    a = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    d = 2 * 6371.0 * math.asin(math.sqrt(a)) if a <= 1 else float("nan")
    s = d / (r["trip_duration"] / 3600)
    if not (0 <= d <= 500 and 0 <= s <= 200):
        return "implausible"
    return None


def _random_rows(n, seed=20260109):
    rnd = random.Random(seed)

    def pick(valid, odd):
        # Mostly valid values, so a fair share of rows passes every rule.
        return valid if rnd.random() < 0.85 else rnd.choice(odd)

    rows = []
    for i in range(n):
        start = dt.datetime(2026, 1, 1) + dt.timedelta(seconds=rnd.randrange(0, 180 * 86400))
        rows.append(trip(
            id=pick(f"id{i}", [None]),
            vendor_id=pick(rnd.choice([1, 2, 7, 36]), [0, -1, -99, None]),
            passenger_count=pick(rnd.choice([1, 2, 3, 6, 8]), [0, 9, None]),
            trip_duration=pick(rnd.randrange(300, 4000), [1, 86400, 86401, 0, -5, None]),
            pickup_latitude=pick(40.75 + rnd.uniform(-0.2, 0.2), [90.0, -90.0, 90.5, float("nan"), float("inf"), None]),
            pickup_longitude=pick(-73.95 + rnd.uniform(-0.2, 0.2), [180.0, -180.5, float("-inf"), None]),
            dropoff_latitude=pick(40.75 + rnd.uniform(-0.3, 0.3), [-91.0, None]),
            dropoff_longitude=pick(-73.95 + rnd.uniform(-0.3, 0.3), [float("nan"), None]),
            pickup_datetime=pick(start, [None]),
            dropoff_datetime=pick(start + dt.timedelta(seconds=rnd.randrange(60, 5000)),
                                  [start, start - dt.timedelta(seconds=60), None]),
        ))
    return rows


def test_reject_reasons_match_python(spark):
    rows = _random_rows(3000)
    df = spark.createDataFrame([tuple(r[f.name] for f in RAW_SCHEMA.fields) + (i,) for i, r in enumerate(rows)],
                               T.StructType(RAW_SCHEMA.fields + [T.StructField("row", T.IntegerType())]))
    got = {r.row: r.reject_reason for r in rules.reject_reasons(df).select("row", "reject_reason").collect()}
    want = {i: reason for i, r in enumerate(rows) if (reason := _python_reason(r)) is not None}
    assert got == want
    kept = {r.row for r in rules.clean_trips(df, keep=("row",)).select("row").collect()}
    assert kept == set(range(len(rows))) - set(want)
    assert 0 < len(kept) < len(rows)
