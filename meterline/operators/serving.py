"""Dashboard views over Gold.

These take Gold tables, never Silver: Gold is small (one row per date,
hour or vendor), so slicing and re-aggregating it stays cheap however
large the trip history grows.
"""

from __future__ import annotations

import datetime as dt
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.labels import date_label, hour_label, natural_order, vendor_key, vendor_label
from meterline.schema import AVERAGE_COLUMNS, MEASURE_COLUMNS

ALL_VENDORS = "ALL"
VENDOR_KEY_LIMIT = 1000
VENDOR_TABLE_LIMIT = 10000
PREVIEW_ROWS = 500

_MEASURE_TYPES = {
    "total_trips": "bigint",
    "total_passengers": "bigint",
    "avg_trip_duration_sec": "double",
    "avg_trip_distance_km": "double",
    "avg_trip_speed_kmh": "double",
}


def _as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_bounds(daily: DataFrame) -> DataFrame:
    """Earliest and latest pickup date; one row of nulls when there are none."""
    return daily.agg(F.min("pickup_date").alias("min_date"), F.max("pickup_date").alias("max_date"))


def resolve_date_range(daily: DataFrame, start=None, end=None, single_day: bool = False):
    """Concrete inclusive bounds for a date filter.

    A missing bound is the data's own bound; ``single_day`` with one date
    means that day alone. A start after the end raises ``ValueError``.
    """
    start, end = _as_date(start), _as_date(end)
    if single_day:
        days = {d for d in (start, end) if d is not None}
        if len(days) != 1:
            raise ValueError("a single day needs exactly one date")
        return min(days), min(days)
    if start is None or end is None:
        lo, hi = date_bounds(daily).first()
        start = lo if start is None else start
        end = hi if end is None else end
    if start is not None and end is not None and start > end:
        raise ValueError(f"start date {start} is after end date {end}")
    return start, end


def zero_fill(df: DataFrame) -> DataFrame:
    """Null measures shown as 0."""
    present = [c for c in MEASURE_COLUMNS if c in df.columns]
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(_MEASURE_TYPES[c])) for c in present})


def _date_filter(df: DataFrame, start, end) -> DataFrame:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("pickup_date") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("pickup_date") <= F.lit(end))
    return df.where(cond)


def daily_slice(daily: DataFrame, start=None, end=None, single_day: bool = False) -> DataFrame:
    """Daily Gold rows in an inclusive date range, zero-filled, in date order.

    Bounds are typed date literals, so on stored Gold they reach the Parquet
    scan as pushed filters.
    """
    lo, hi = resolve_date_range(daily, start, end, single_day)
    out = _date_filter(daily, lo, hi).select("pickup_date", *MEASURE_COLUMNS)
    return zero_fill(out).orderBy("pickup_date")


def hourly_slice(hourly: DataFrame, start=None, end=None, single_day: bool = False) -> DataFrame:
    """Date-and-hour Gold rows in an inclusive date range, in date and hour order."""
    lo, hi = resolve_date_range(hourly, start, end, single_day)
    out = _date_filter(hourly, lo, hi).select("pickup_date", "pickup_hour", *MEASURE_COLUMNS)
    return zero_fill(out).orderBy("pickup_date", "pickup_hour")


def has_vendor_key(key: str) -> Column:
    """Whether a row is of the vendor with this text key, as a test of ``vendor_id`` that scans can push down."""
    key = str(key)
    return F.col("vendor_id") == int(key) if re.fullmatch(r"0|-?[1-9][0-9]{0,9}", key) else F.lit(False)


def vendor_slice(vendor: DataFrame, key: str = ALL_VENDORS) -> DataFrame:
    """Vendor Gold rows for one vendor key, or every row for ``ALL``."""
    out = vendor.select("vendor_id", *MEASURE_COLUMNS)
    if key != ALL_VENDORS:
        out = out.where(has_vendor_key(key))
    return zero_fill(out)


def vendor_labels(vendor: DataFrame) -> DataFrame:
    """Canonical text key and display label of every vendor Gold row."""
    key = vendor_key("vendor_id")
    return vendor.select("vendor_id", key.alias("vendor_key"), vendor_label(key).alias("vendor_label"))


def period_labels(hourly: DataFrame) -> DataFrame:
    """Display labels of hourly Gold periods: ``YYYY-MM-DD`` and ``HH:00``."""
    return hourly.select(
        "pickup_date",
        "pickup_hour",
        date_label("pickup_date").alias("date_label"),
        hour_label("pickup_hour").alias("hour_label"),
    )


def _ranked(df: DataFrame, key: str) -> DataFrame:
    # A global window: only ever applied after a bounded limit.
    return df.withColumn("position", F.row_number().over(Window.orderBy(*natural_order(key))).cast("int"))


def vendor_keys(vendor: DataFrame, limit: int = VENDOR_KEY_LIMIT) -> DataFrame:
    """The ``limit`` smallest distinct vendor ids as text keys, in natural order.

    Output: ``vendor_key``, ``position``, ``key_count``.
    """
    ids = vendor.where(F.col("vendor_id").isNotNull()).select("vendor_id").distinct()
    top = ids.orderBy("vendor_id").limit(limit).select(vendor_key("vendor_id").alias("vendor_key"))
    ranked = _ranked(top, "vendor_key")
    return ranked.withColumn("key_count", F.count(F.lit(1)).over(Window.partitionBy()).cast("bigint"))


def vendor_table(vendor: DataFrame, limit: int = VENDOR_TABLE_LIMIT) -> DataFrame:
    """Labelled, zero-filled vendor Gold rows in natural key order, with ``position``."""
    top = vendor.where(F.col("vendor_id").isNotNull()).orderBy("vendor_id").limit(limit)
    key = vendor_key("vendor_id")
    out = zero_fill(top).select(
        key.alias("vendor_key"), vendor_label(key).alias("vendor_label"), *MEASURE_COLUMNS
    )
    return _ranked(out, "vendor_key").orderBy("position")


def preview(df: DataFrame, keys: list[str], n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` rows in key order (a top-k, not a full sort)."""
    return df.orderBy(*keys).limit(n)


def weighted_average(metric: str, weight: str = "total_trips", fallback_to_mean: bool = True) -> Column:
    """Average of per-group means weighted by trip counts, as one aggregate.

    A null mean or weight counts as 0. When the weights sum to 0 or less the
    plain mean is used (or 0.0 without the fallback); no rows give 0.0.
    """
    m = F.coalesce(F.col(metric).cast("double"), F.lit(0.0))
    w = F.coalesce(F.col(weight).cast("double"), F.lit(0.0))
    total = F.sum(w)
    fallback = F.coalesce(F.avg(m), F.lit(0.0)) if fallback_to_mean else F.lit(0.0)
    return F.when(total > 0, F.sum(m * w) / total).otherwise(fallback)


def weighted_means(daily: DataFrame) -> DataFrame:
    """Overall averages recombined from per-day averages. Output: ``metric``, ``value``."""
    row = daily.agg(*[weighted_average(m).alias(m) for m in AVERAGE_COLUMNS])
    return row.select(
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in AVERAGE_COLUMNS]))
    )


_KPI_NAMES = {"avg_trip_duration_sec": "avg_duration", "avg_trip_distance_km": "avg_distance", "avg_trip_speed_kmh": "avg_speed"}


def network_kpis(daily: DataFrame, start=None, end=None, single_day: bool = False) -> DataFrame:
    """Headline KPIs of a daily slice; an empty slice gives one row of zeros."""
    lo, hi = resolve_date_range(daily, start, end, single_day)
    rows = _date_filter(daily, lo, hi)
    return rows.agg(
        F.coalesce(F.sum("total_trips"), F.lit(0)).cast("bigint").alias("total_trips"),
        F.coalesce(F.sum("total_passengers"), F.lit(0)).cast("bigint").alias("total_passengers"),
        *[weighted_average(m).alias(k) for m, k in _KPI_NAMES.items()],
    )


def vendor_kpis(vendor: DataFrame, key: str) -> DataFrame:
    """One vendor's five KPIs from its Gold row; an unknown key gives zeros."""
    rows = vendor.where(has_vendor_key(key))
    return rows.agg(
        F.coalesce(F.max("total_trips"), F.lit(0)).cast("bigint").alias("total_trips"),
        F.coalesce(F.max("total_passengers"), F.lit(0)).cast("bigint").alias("total_passengers"),
        *[F.coalesce(F.max(m), F.lit(0.0)).cast("double").alias(k) for m, k in _KPI_NAMES.items()],
    )


def hour_profile(hourly: DataFrame, start=None, end=None, single_day: bool = False) -> DataFrame:
    """A date range of hourly Gold rolled up to 24 hours.

    Totals are summed and averages weighted by trips (0.0 for a zero
    weight); an hour without rows is all zeros; an empty slice gives no rows.
    The slice is grouped by hour first, so everything after that works on
    at most one row per distinct hour value.
    """
    lo, hi = resolve_date_range(hourly, start, end, single_day)
    rows = _date_filter(hourly, lo, hi)
    spark = hourly.sparkSession
    per_hour = rows.groupBy("pickup_hour").agg(
        F.sum("total_trips").cast("bigint").alias("total_trips"),
        F.sum("total_passengers").cast("bigint").alias("total_passengers"),
        *[weighted_average(m, fallback_to_mean=False).alias(m) for m in AVERAGE_COLUMNS],
        F.count(F.lit(1)).alias("_rows"),
    )
    hours = spark.range(24).select(F.col("id").cast("int").alias("_hour"))
    # A full join keeps the slice's hours outside 0-23 long enough to count
    # them towards "the slice is not empty", then only the 24 hours remain.
    joined = hours.join(per_hour, hours["_hour"] == per_hour["pickup_hour"], "full_outer")
    slice_rows = F.sum(F.coalesce(F.col("_rows"), F.lit(0))).over(Window.partitionBy())
    kept = joined.withColumn("_slice_rows", slice_rows).where(
        F.col("_hour").isNotNull() & (F.col("_slice_rows") > 0)
    )
    out = kept.drop("pickup_hour").withColumnRenamed("_hour", "pickup_hour")
    return zero_fill(out).select("pickup_hour", *MEASURE_COLUMNS).orderBy("pickup_hour")


def dashboard_page(gold: dict[str, DataFrame], start=None, end=None, key: str = ALL_VENDORS, single_day: bool = False) -> DataFrame:
    """All views of the dashboard for one date range and vendor choice, from the ``daily``,
    ``date_hour`` and ``vendor`` Gold tables.

    ``view`` is ``daily``, ``date_hour``, ``hour_of_day``, ``vendor`` or ``kpi``; keys that a view does
    not use are null. The vendor choice changes the ``kpi`` row only, which then covers all dates.
    """
    start, end = resolve_date_range(gold["daily"], start, end, single_day)
    kpis = network_kpis(gold["daily"], start, end) if key == ALL_VENDORS else vendor_kpis(gold["vendor"], key)
    views = {
        "daily": zero_fill(_date_filter(gold["daily"], start, end)),
        "date_hour": zero_fill(_date_filter(gold["date_hour"], start, end)),
        "hour_of_day": hour_profile(gold["date_hour"], start, end),
        "vendor": zero_fill(gold["vendor"]),
        "kpi": kpis.withColumnsRenamed({kpi: measure for measure, kpi in _KPI_NAMES.items()}),
    }
    keys = {"pickup_date": "date", "pickup_hour": "int", "vendor_id": "int"}
    parts = [df.select(F.lit(view).alias("view"), *((F.col(k) if k in df.columns else F.lit(None)).cast(t).alias(k) for k, t in keys.items()), *MEASURE_COLUMNS)
             for view, df in views.items()]
    return reduce(DataFrame.unionByName, parts)


def demand_heatmap(hourly: DataFrame) -> DataFrame:
    """One row per date with trips summed into 24 zero-filled hour columns ``h00``..``h23``."""
    hours = list(range(24))
    pivoted = hourly.groupBy("pickup_date").pivot("pickup_hour", hours).agg(F.sum("total_trips"))
    return pivoted.select(
        "pickup_date",
        *[F.coalesce(F.col(str(h)), F.lit(0)).cast("bigint").alias(f"h{h:02d}") for h in hours],
    ).orderBy("pickup_date")


def normalize_metrics(df: DataFrame) -> DataFrame:
    """Make a possibly damaged date-and-hour metrics table safe to serve.

    Unparseable keys and measures are read as null; rows without a date are
    dropped, a missing hour becomes 0, and a null or NaN measure becomes 0
    (infinities stay). Sorted by date and hour.
    """
    date = F.col("pickup_date").try_cast("date")
    hour = F.coalesce(F.col("pickup_hour").try_cast("int"), F.lit(0))
    measures = {}
    for c, t in _MEASURE_TYPES.items():
        v = F.col(c).try_cast(t)
        if t == "double":
            v = F.when(F.isnan(v), F.lit(0.0)).otherwise(v)
        measures[c] = F.coalesce(v, F.lit(0).cast(t)).alias(c)
    out = df.select(date.alias("pickup_date"), hour.alias("pickup_hour"), *measures.values())
    return out.where(F.col("pickup_date").isNotNull()).orderBy("pickup_date", "pickup_hour")
