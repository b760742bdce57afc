"""Small trip rows built by the tests. All values are made up."""

from __future__ import annotations

import datetime as dt

from meterline.schema import RAW_SCHEMA

BASE = dict(
    id="id1",
    vendor_id=1,
    pickup_datetime=dt.datetime(2016, 1, 1, 10, 0, 0),
    dropoff_datetime=dt.datetime(2016, 1, 1, 10, 10, 0),
    passenger_count=2,
    pickup_longitude=-73.99,
    pickup_latitude=40.75,
    dropoff_longitude=-73.98,
    dropoff_latitude=40.76,
    store_and_fwd_flag="N",
    trip_duration=600,
)


def trip(**changes):
    row = dict(BASE)
    row.update(changes)
    return row


def trips_df(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in RAW_SCHEMA.fields) for r in rows], RAW_SCHEMA)
