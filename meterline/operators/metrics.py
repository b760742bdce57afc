"""Gold trip measures.

One measure set is aggregated at several grains; a grain is a list of
key columns. Spark plans each as a partial aggregate before the shuffle
and a final aggregate after it, so a hot key (one vendor holding a large
share of trips) costs one partial row per task, not a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.schema import MEASURE_COLUMNS

GRAINS: dict[str, list[str]] = {
    "daily": ["pickup_date"],
    "date_hour": ["pickup_date", "pickup_hour"],
    "hour_of_day": ["pickup_hour"],
    "vendor": ["vendor_id"],
    "vendor_day": ["vendor_id", "pickup_date"],
    "weekday_hour": ["pickup_day_of_week", "pickup_hour"],
    "monthly": ["pickup_month"],
    "vendor_hour": ["vendor_id", "pickup_hour"],
}

# The Gold tables stored by the batch flow, and the keys of their union.
GOLD_GRAINS = ["daily", "date_hour", "hour_of_day", "vendor"]
GOLD_KEYS = ["pickup_date", "pickup_hour", "vendor_id"]


TRIP_MEASURES_SQL = [
    "count(1) AS total_trips",
    "CAST(sum(passenger_count) AS BIGINT) AS total_passengers",
    "avg(trip_duration) AS avg_trip_duration_sec",
    "avg(trip_distance_km) AS avg_trip_distance_km",
    "avg(trip_speed_kmh) AS avg_trip_speed_kmh",
]


def trip_measures() -> list[Column]:
    """Row count, passenger sum and plain means of duration, distance and per-trip speed."""
    return [F.expr(m) for m in TRIP_MEASURES_SQL]


def aggregate_trips(silver: DataFrame, keys: list[str]) -> DataFrame:
    """The five measures per group of ``keys``; groups without trips have no row."""
    return silver.groupBy(*keys).agg(*trip_measures())


def grain_metrics(silver: DataFrame, grain: str) -> DataFrame:
    return aggregate_trips(silver, GRAINS[grain])


def ordered(gold: DataFrame, keys: list[str]) -> DataFrame:
    """Gold sorted ascending by its keys, for consumers that read in order."""
    return gold.orderBy(*[F.col(k).asc() for k in keys])


def gold_grain_sets(silver: DataFrame, grains: list[str] = GOLD_GRAINS) -> DataFrame:
    """All Gold grains from one scan and one shuffle, using grouping sets.

    Output: ``grain``, the union of the grains' keys (null where a grain does
    not use one), then the five measures.
    """
    keys: list[str] = []
    for g in grains:
        keys += [k for k in GRAINS[g] if k not in keys]
    sets = [[F.col(k) for k in GRAINS[g]] for g in grains]
    gid_of = {}
    for g in grains:
        gid = 0
        for k in keys:
            gid = (gid << 1) | (0 if k in GRAINS[g] else 1)
        gid_of[gid] = g
    agg = silver.groupingSets(sets, *[F.col(k) for k in keys]).agg(
        *trip_measures(), F.grouping_id().alias("_gid")
    )
    label = None
    for gid, g in gid_of.items():
        cond = F.col("_gid") == gid
        label = F.when(cond, F.lit(g)) if label is None else label.when(cond, F.lit(g))
    return agg.select(label.alias("grain"), *keys, *MEASURE_COLUMNS)


def split_grain(combined: DataFrame, grain: str) -> DataFrame:
    """One grain's rows and columns from ``gold_grain_sets`` output."""
    return combined.where(F.col("grain") == grain).select(*GRAINS[grain], *MEASURE_COLUMNS)


_KEY_TYPES = {
    "pickup_date": T.DateType(),
    "pickup_hour": T.IntegerType(),
    "vendor_id": T.IntegerType(),
    "pickup_day_of_week": T.IntegerType(),
    "pickup_month": T.IntegerType(),
}
_MEASURE_TYPES = [T.LongType(), T.LongType(), T.DoubleType(), T.DoubleType(), T.DoubleType()]


def grain_schema(grain: str) -> T.StructType:
    """Schema of a stored Gold table: the grain's keys, then the five measures."""
    fields = [T.StructField(k, _KEY_TYPES[k]) for k in GRAINS[grain]]
    fields += [T.StructField(m, t) for m, t in zip(MEASURE_COLUMNS, _MEASURE_TYPES)]
    return T.StructType(fields)
