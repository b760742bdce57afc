"""Expected results of the jobs in ``meterline.plans.jobs``, as SQL.

Plain SQL (DuckDB dialect) over the raw tables registered as views under
their table names. Each statement restates what one job returns, written
independently of the Spark code, and the tests compare the two.
"""

from __future__ import annotations

_REQUIRED = [
    "id", "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count",
    "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude", "trip_duration",
]
_COORDS = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]
_RAW = (
    "id, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, pickup_longitude, "
    "pickup_latitude, dropoff_longitude, dropoff_latitude, store_and_fwd_flag, trip_duration"
)

COMPLETE_SQL = " AND ".join(
    [f"{c} IS NOT NULL" for c in _REQUIRED] + [f"NOT isnan({c})" for c in _COORDS]
)
VALID_SQL = (
    "passenger_count > 0 AND passenger_count <= 8 AND trip_duration > 0 AND trip_duration <= 86400 "
    "AND " + " AND ".join(
        f"NOT isnan({c}) AND {c} BETWEEN {lo} AND {hi}"
        for c, lo, hi in (("pickup_latitude", -90, 90), ("dropoff_latitude", -90, 90),
                          ("pickup_longitude", -180, 180), ("dropoff_longitude", -180, 180))
    )
    + " AND dropoff_datetime > pickup_datetime"
)
DISTANCE_SQL = (
    "12742e0 * asin(sqrt(pow(sin(radians(dropoff_latitude - pickup_latitude) / 2), 2) "
    "+ cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude)) "
    "* pow(sin(radians(dropoff_longitude - pickup_longitude) / 2), 2)))"
)


def silver_sql(vendor_rule: str, extra: str = "", source: str = "trip_records") -> str:
    """Silver over ``source`` (a table name or a parenthesised query with the raw columns)."""
    return f"""
SELECT {_RAW}, trip_distance_km, trip_speed_kmh, pickup_date, pickup_hour, pickup_day_of_week, pickup_month{extra}
FROM (
  SELECT *, trip_distance_km / (trip_duration / 3600e0) AS trip_speed_kmh,
         CAST(pickup_datetime AS DATE) AS pickup_date,
         CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
         CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS pickup_day_of_week,
         CAST(month(pickup_datetime) AS INTEGER) AS pickup_month
  FROM (SELECT {_RAW}{extra}, {DISTANCE_SQL} AS trip_distance_km FROM {source} AS raw_rows
        WHERE {COMPLETE_SQL} AND {vendor_rule} AND {VALID_SQL})
)
WHERE trip_distance_km BETWEEN 0 AND 500 AND trip_speed_kmh BETWEEN 0 AND 200
"""


STRICT_SILVER_SQL = silver_sql("vendor_id > 0")
LENIENT_SILVER_SQL = silver_sql("TRUE")


def _measures_over(keys: str, source: str = STRICT_SILVER_SQL) -> str:
    return f"""
SELECT {keys}, CAST(count(*) AS BIGINT) AS total_trips,
       CAST(sum(passenger_count) AS BIGINT) AS total_passengers,
       avg(trip_duration) AS avg_trip_duration_sec,
       avg(trip_distance_km) AS avg_trip_distance_km,
       avg(trip_speed_kmh) AS avg_trip_speed_kmh
FROM ({source}) GROUP BY {keys}
"""


DAILY_METRICS_SQL = _measures_over("pickup_date")
DATE_HOUR_METRICS_SQL = _measures_over("pickup_date, pickup_hour")
HOUR_OF_DAY_METRICS_SQL = _measures_over("pickup_hour")
VENDOR_METRICS_SQL = _measures_over("vendor_id")
VENDOR_DAY_METRICS_SQL = _measures_over("vendor_id, pickup_date")
WEEKDAY_HOUR_METRICS_SQL = _measures_over("pickup_day_of_week, pickup_hour")
MONTHLY_METRICS_SQL = _measures_over("pickup_month")
VENDOR_HOUR_METRICS_SQL = _measures_over("vendor_id, pickup_hour")
ORDERED_DAILY_METRICS_SQL = DAILY_METRICS_SQL + " ORDER BY pickup_date"

GOLD_TABLES_SQL = f"""
SELECT 'daily' AS grain, pickup_date, CAST(NULL AS INTEGER) AS pickup_hour, CAST(NULL AS INTEGER) AS vendor_id,
       total_trips, total_passengers, avg_trip_duration_sec, avg_trip_distance_km, avg_trip_speed_kmh
FROM ({DAILY_METRICS_SQL})
UNION ALL
SELECT 'date_hour', pickup_date, pickup_hour, NULL, total_trips, total_passengers, avg_trip_duration_sec,
       avg_trip_distance_km, avg_trip_speed_kmh FROM ({DATE_HOUR_METRICS_SQL})
UNION ALL
SELECT 'hour_of_day', NULL, pickup_hour, NULL, total_trips, total_passengers, avg_trip_duration_sec,
       avg_trip_distance_km, avg_trip_speed_kmh FROM ({HOUR_OF_DAY_METRICS_SQL})
UNION ALL
SELECT 'vendor', NULL, NULL, vendor_id, total_trips, total_passengers, avg_trip_duration_sec,
       avg_trip_distance_km, avg_trip_speed_kmh FROM ({VENDOR_METRICS_SQL})
"""

_RAW_SPEED = f"CASE WHEN trip_duration > 0 THEN ({DISTANCE_SQL}) / (trip_duration / 3600e0) END"
_PLAUSIBLE = f"({DISTANCE_SQL}) BETWEEN 0 AND 500 AND ({_RAW_SPEED}) BETWEEN 0 AND 200"

CLEANING_FUNNEL_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS bronze_rows,
       CAST(count(*) FILTER (WHERE {COMPLETE_SQL}) AS BIGINT) AS after_completeness,
       CAST(count(*) FILTER (WHERE {COMPLETE_SQL} AND vendor_id > 0 AND {VALID_SQL}) AS BIGINT) AS after_rules,
       CAST(count(*) FILTER (WHERE {COMPLETE_SQL} AND vendor_id > 0 AND {VALID_SQL} AND {_PLAUSIBLE}) AS BIGINT)
         AS silver_rows,
       CAST(count(*) - count(*) FILTER (WHERE {COMPLETE_SQL} AND vendor_id > 0 AND {VALID_SQL} AND {_PLAUSIBLE})
         AS BIGINT) AS removed_rows
FROM trip_records
"""

_RULES_SQL = [
    ("missing_required", COMPLETE_SQL),
    ("nonpositive_vendor", "vendor_id > 0"),
    ("passenger_range", "passenger_count > 0 AND passenger_count <= 8"),
    ("duration_range", "trip_duration > 0 AND trip_duration <= 86400"),
    ("coordinate_range", "pickup_latitude BETWEEN -90 AND 90 AND dropoff_latitude BETWEEN -90 AND 90 "
                         "AND pickup_longitude BETWEEN -180 AND 180 AND dropoff_longitude BETWEEN -180 AND 180"),
    ("chronology", "dropoff_datetime > pickup_datetime"),
    ("implausible", _PLAUSIBLE),
]

RULE_VIOLATION_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce({pred}, FALSE)) AS BIGINT) AS violations "
    f"FROM trip_records"
    for name, pred in _RULES_SQL
)

_REASON = "CASE " + " ".join(f"WHEN NOT coalesce({p}, FALSE) THEN '{n}'" for n, p in _RULES_SQL) + " END"

REJECTED_TRIPS_SQL = f"""
SELECT * FROM (SELECT *, {_REASON} AS reject_reason FROM trip_records) WHERE reject_reason IS NOT NULL
"""

QUALITY_GATE_SQL = f"""
SELECT input_rows, rejected_rows,
       CASE WHEN input_rows > 0 THEN rejected_rows / input_rows ELSE 0e0 END AS reject_share,
       0.10e0 AS max_reject_share,
       (CASE WHEN input_rows > 0 THEN rejected_rows / input_rows ELSE 0e0 END) <= 0.10e0 AS passed
FROM (SELECT CAST(count(*) AS BIGINT) AS input_rows,
             CAST(count(*) FILTER (WHERE {_REASON} IS NOT NULL) AS BIGINT) AS rejected_rows
      FROM trip_records)
"""

_STRICT_COUNT = f"(SELECT count(*) FROM ({STRICT_SILVER_SQL}))"

RECONCILE_TOTALS_SQL = f"""
SELECT g AS gold_table, CAST(t AS BIGINT) AS gold_trips, CAST({_STRICT_COUNT} AS BIGINT) AS silver_rows,
       t = {_STRICT_COUNT} AS matches
FROM (SELECT 'daily' AS g, coalesce(sum(total_trips), 0) AS t FROM ({DAILY_METRICS_SQL})
      UNION ALL SELECT 'date_hour', coalesce(sum(total_trips), 0) FROM ({DATE_HOUR_METRICS_SQL})
      UNION ALL SELECT 'vendor', coalesce(sum(total_trips), 0) FROM ({VENDOR_METRICS_SQL}))
"""

KEY_UNIQUENESS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_ids
FROM trip_records
"""

VALUE_FREQUENCIES_SQL = """
SELECT passenger_count, CAST(count(*) AS BIGINT) AS row_count FROM trip_records
GROUP BY passenger_count ORDER BY passenger_count NULLS FIRST
"""

COLUMN_SUMMARY_SQL = """
SELECT CAST(count(trip_duration) AS BIGINT) AS count, avg(trip_duration) AS mean,
       stddev_samp(trip_duration) AS stddev, min(trip_duration) AS min, max(trip_duration) AS max
FROM trip_records
"""

LONGEST_TRIPS_SQL = """
SELECT id, pickup_datetime, dropoff_datetime, trip_duration FROM trip_records
WHERE trip_duration IS NOT NULL
ORDER BY trip_duration DESC, id ASC NULLS FIRST, pickup_datetime ASC NULLS FIRST LIMIT 20
"""

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count FROM trip_records"
    for c in _RAW.split(", ") + ["source_file", "received_at"]
)

INVALID_VENDORS_SQL = """
SELECT CAST(count(*) FILTER (WHERE vendor_id IS NULL OR vendor_id <= 0) AS BIGINT) AS invalid_vendors
FROM trip_records
"""

NULL_VENDORS_SQL = """
SELECT CAST(count(*) FILTER (WHERE vendor_id IS NULL) AS BIGINT) AS null_vendors FROM trip_records
"""

NONPOSITIVE_DURATIONS_SQL = """
SELECT CAST(count(*) FILTER (WHERE trip_duration <= 0) AS BIGINT) AS nonpositive_durations FROM trip_records
"""

LANDING_FILE_AUDIT_SQL = """
SELECT source_file, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT id) AS BIGINT) AS distinct_ids,
       CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_ids,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM trip_records GROUP BY source_file
"""

DURATION_CLOCK_DISAGREEMENT_SQL = """
SELECT id, pickup_datetime, trip_duration, clock_seconds, trip_duration - clock_seconds AS difference
FROM (SELECT id, pickup_datetime, trip_duration,
             CAST(date_diff('second', pickup_datetime, dropoff_datetime) AS BIGINT) AS clock_seconds
      FROM trip_records
      WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AND trip_duration IS NOT NULL)
WHERE abs(trip_duration - clock_seconds) > 60
"""

EXACT_DUPLICATE_REMOVAL_SQL = "SELECT DISTINCT * FROM trip_records"

DUPLICATE_ID_REPORT_SQL = f"""
SELECT id, CAST(sum(n) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS versions,
       min(f) AS first_received_at, max(l) AS last_received_at
FROM (SELECT {_RAW}, count(*) AS n, min(received_at) AS f, max(received_at) AS l
      FROM trip_records WHERE id IS NOT NULL GROUP BY ALL)
GROUP BY id HAVING sum(n) >= 2
"""

LATEST_TRIP_PER_ID_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, source_file DESC,
         {", ".join(f"{c} DESC NULLS LAST" for c in _RAW.split(", "))}) AS rn
  FROM trip_records WHERE id IS NOT NULL)
WHERE rn = 1
"""

SILVER_BY_DATE_SQL = f"""
SELECT pickup_date, CAST(count(*) AS BIGINT) AS row_count FROM ({STRICT_SILVER_SQL}) GROUP BY pickup_date
"""

DATE_BOUNDS_SQL = f"SELECT min(pickup_date) AS min_date, max(pickup_date) AS max_date FROM ({DAILY_METRICS_SQL})"

PREVIEW_ROWS_SQL = DATE_HOUR_METRICS_SQL + " ORDER BY pickup_date, pickup_hour LIMIT 500"

PERIOD_LABELS_SQL = f"""
SELECT pickup_date, pickup_hour, strftime(pickup_date, '%Y-%m-%d') AS date_label,
       lpad(CAST(pickup_hour AS VARCHAR), 2, '0') || ':00' AS hour_label
FROM ({DATE_HOUR_METRICS_SQL})
"""

VENDOR_LABELS_SQL = f"""
SELECT vendor_id, CAST(vendor_id AS VARCHAR) AS vendor_key, 'Vendor ' || CAST(vendor_id AS VARCHAR) AS vendor_label
FROM ({VENDOR_METRICS_SQL})
"""

VENDOR_KEYS_SQL = f"""
SELECT CAST(vendor_id AS VARCHAR) AS vendor_key, CAST(row_number() OVER (ORDER BY vendor_id) AS INTEGER) AS position,
       CAST(count(*) OVER () AS BIGINT) AS key_count
FROM (SELECT DISTINCT vendor_id FROM ({VENDOR_METRICS_SQL}) WHERE vendor_id IS NOT NULL ORDER BY vendor_id LIMIT 1000)
"""

VENDOR_TABLE_SQL = f"""
SELECT CAST(vendor_id AS VARCHAR) AS vendor_key, 'Vendor ' || CAST(vendor_id AS VARCHAR) AS vendor_label,
       coalesce(total_trips, 0) AS total_trips, coalesce(total_passengers, 0) AS total_passengers,
       coalesce(avg_trip_duration_sec, 0) AS avg_trip_duration_sec,
       coalesce(avg_trip_distance_km, 0) AS avg_trip_distance_km,
       coalesce(avg_trip_speed_kmh, 0) AS avg_trip_speed_kmh,
       CAST(row_number() OVER (ORDER BY vendor_id) AS INTEGER) AS position
FROM (SELECT * FROM ({VENDOR_METRICS_SQL}) WHERE vendor_id IS NOT NULL ORDER BY vendor_id LIMIT 10000)
ORDER BY position
"""

DAILY_SLICE_SQL = f"""
SELECT * FROM ({DAILY_METRICS_SQL}) WHERE pickup_date BETWEEN DATE '2026-02-01' AND DATE '2026-02-28'
ORDER BY pickup_date
"""

HOURLY_SLICE_SQL = f"""
SELECT * FROM ({DATE_HOUR_METRICS_SQL}) WHERE pickup_date BETWEEN DATE '2026-02-01' AND DATE '2026-02-28'
ORDER BY pickup_date, pickup_hour
"""

VENDOR_SLICE_SQL = f"SELECT * FROM ({VENDOR_METRICS_SQL}) WHERE CAST(vendor_id AS VARCHAR) = '1'"


def _weighted(metric: str) -> str:
    m, w = f"coalesce({metric}, 0)", "coalesce(total_trips, 0)"
    return (f"CASE WHEN sum({w}) > 0 THEN sum({m} * {w}) / sum({w}) "
            f"ELSE coalesce(avg({m}), 0e0) END")


WEIGHTED_MEAN_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS metric, CAST({_weighted(m)} AS DOUBLE) AS value FROM ({DAILY_METRICS_SQL})"
    for m in ("avg_trip_duration_sec", "avg_trip_distance_km", "avg_trip_speed_kmh")
)

NETWORK_KPIS_SQL = f"""
SELECT CAST(coalesce(sum(total_trips), 0) AS BIGINT) AS total_trips,
       CAST(coalesce(sum(total_passengers), 0) AS BIGINT) AS total_passengers,
       CAST({_weighted('avg_trip_duration_sec')} AS DOUBLE) AS avg_duration,
       CAST({_weighted('avg_trip_distance_km')} AS DOUBLE) AS avg_distance,
       CAST({_weighted('avg_trip_speed_kmh')} AS DOUBLE) AS avg_speed
FROM ({DAILY_METRICS_SQL}) WHERE pickup_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'
"""

VENDOR_KPIS_SQL = f"""
SELECT CAST(coalesce(max(total_trips), 0) AS BIGINT) AS total_trips,
       CAST(coalesce(max(total_passengers), 0) AS BIGINT) AS total_passengers,
       CAST(coalesce(max(avg_trip_duration_sec), 0) AS DOUBLE) AS avg_duration,
       CAST(coalesce(max(avg_trip_distance_km), 0) AS DOUBLE) AS avg_distance,
       CAST(coalesce(max(avg_trip_speed_kmh), 0) AS DOUBLE) AS avg_speed
FROM ({VENDOR_METRICS_SQL}) WHERE CAST(vendor_id AS VARCHAR) = '1'
"""

_HOURLY_WEEK = f"""
SELECT * FROM ({DATE_HOUR_METRICS_SQL})
WHERE pickup_date BETWEEN DATE '2026-01-05' AND DATE '2026-01-11'
"""


def _weighted_hour(metric: str) -> str:
    return (f"CASE WHEN sum(coalesce(total_trips, 0)) > 0 THEN sum(coalesce({metric}, 0) * coalesce(total_trips, 0)) "
            f"/ sum(coalesce(total_trips, 0)) ELSE 0e0 END")


HOUR_PROFILE_SQL = f"""
SELECT CAST(h.hour AS INTEGER) AS pickup_hour,
       CAST(coalesce(a.total_trips, 0) AS BIGINT) AS total_trips,
       CAST(coalesce(a.total_passengers, 0) AS BIGINT) AS total_passengers,
       coalesce(a.d, 0e0) AS avg_trip_duration_sec, coalesce(a.k, 0e0) AS avg_trip_distance_km,
       coalesce(a.s, 0e0) AS avg_trip_speed_kmh
FROM (SELECT range AS hour FROM range(24)) h
LEFT JOIN (SELECT pickup_hour, sum(total_trips) AS total_trips, sum(total_passengers) AS total_passengers,
                  {_weighted_hour('avg_trip_duration_sec')} AS d, {_weighted_hour('avg_trip_distance_km')} AS k,
                  {_weighted_hour('avg_trip_speed_kmh')} AS s
           FROM ({_HOURLY_WEEK}) WHERE pickup_hour BETWEEN 0 AND 23 GROUP BY pickup_hour) a
  ON a.pickup_hour = h.hour
WHERE EXISTS (SELECT 1 FROM ({_HOURLY_WEEK}))
ORDER BY 1
"""

DEMAND_HEATMAP_SQL = (
    "SELECT pickup_date, "
    + ", ".join(
        f"CAST(coalesce(sum(total_trips) FILTER (WHERE pickup_hour = {h}), 0) AS BIGINT) AS h{h:02d}" for h in range(24)
    )
    + f" FROM ({DATE_HOUR_METRICS_SQL}) GROUP BY pickup_date ORDER BY pickup_date"
)

HAS_NULLS_SQL = f"""
SELECT 'trip_records' AS table_name,
       coalesce(bool_or({' OR '.join(f'{c} IS NULL' for c in _RAW.split(', ') + ['source_file', 'received_at'])}), FALSE)
         AS has_nulls FROM trip_records
UNION ALL
SELECT 'trip_lines', coalesce(bool_or(file_name IS NULL OR line_no IS NULL OR line IS NULL), FALSE) FROM trip_lines
UNION ALL
SELECT 'trip_requests', coalesce(bool_or(id IS NULL OR vendor_id IS NULL OR pickup_datetime IS NULL
       OR passenger_count IS NULL OR pickup_longitude IS NULL OR pickup_latitude IS NULL OR dropoff_longitude IS NULL
       OR dropoff_latitude IS NULL OR store_and_fwd_flag IS NULL), FALSE) FROM trip_requests
"""


DROP_INCOMPLETE_SQL = f"SELECT {_RAW} FROM trip_records WHERE {COMPLETE_SQL}"

BUSINESS_RULES_SQL = f"SELECT {_RAW} FROM trip_records WHERE vendor_id > 0 AND {VALID_SQL}"

MEASURE_RANGES_SQL = f"""
SELECT {_RAW} FROM trip_records
WHERE passenger_count > 0 AND passenger_count <= 8 AND trip_duration > 0 AND trip_duration <= 86400
"""

COORDINATE_RANGES_SQL = f"""
SELECT {_RAW} FROM trip_records
WHERE NOT isnan(pickup_latitude) AND pickup_latitude BETWEEN -90 AND 90
  AND NOT isnan(dropoff_latitude) AND dropoff_latitude BETWEEN -90 AND 90
  AND NOT isnan(pickup_longitude) AND pickup_longitude BETWEEN -180 AND 180
  AND NOT isnan(dropoff_longitude) AND dropoff_longitude BETWEEN -180 AND 180
"""

CHRONOLOGY_SQL = f"SELECT {_RAW} FROM trip_records WHERE dropoff_datetime > pickup_datetime"

TRIP_FEATURES_SQL = f"""
SELECT {_RAW}, {DISTANCE_SQL} AS trip_distance_km,
       CASE WHEN trip_duration > 0 THEN ({DISTANCE_SQL}) / (trip_duration / 3600e0) END AS trip_speed_kmh,
       CAST(pickup_datetime AS DATE) AS pickup_date, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
       CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS pickup_day_of_week,
       CAST(month(pickup_datetime) AS INTEGER) AS pickup_month
FROM trip_records
"""

PLAUSIBLE_TRIPS_SQL = f"""
SELECT * FROM ({TRIP_FEATURES_SQL})
WHERE trip_distance_km BETWEEN 0 AND 500 AND trip_speed_kmh BETWEEN 0 AND 200
"""

BRONZE_SNAPSHOT_SQL = f"SELECT {_RAW} FROM trip_records"

INCREMENTAL_SILVER_SQL = silver_sql("vendor_id > 0", ", received_at")

_LANDED_TYPES = [
    ("id", "string"), ("vendor_id", "int"), ("pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "timestamp_ntz"), ("passenger_count", "int"), ("pickup_longitude", "double"),
    ("pickup_latitude", "double"), ("dropoff_longitude", "double"), ("dropoff_latitude", "double"),
    ("store_and_fwd_flag", "string"), ("trip_duration", "int"), ("source_file", "string"),
    ("received_at", "timestamp"),
]
_SILVER_TYPES = _LANDED_TYPES[:11] + [
    ("trip_distance_km", "double"), ("trip_speed_kmh", "double"), ("pickup_date", "date"),
    ("pickup_hour", "int"), ("pickup_day_of_week", "int"), ("pickup_month", "int"),
]


def _profile(columns, count_sql: str) -> str:
    values = ", ".join(f"({i + 1}, '{n}', '{t}')" for i, (n, t) in enumerate(columns))
    return (f"SELECT CAST(p AS INTEGER) AS position, c AS column_name, t AS data_type, "
            f"CAST(({count_sql}) AS BIGINT) AS row_count, {len(columns)} AS column_count "
            f"FROM (VALUES {values}) AS s(p, c, t)")


LAYER_PROFILE_SQL = _profile(_LANDED_TYPES, "SELECT count(*) FROM trip_records")
VERIFY_SILVER_SQL = _profile(_SILVER_TYPES, f"SELECT count(*) FROM ({STRICT_SILVER_SQL})")

MISSING_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, c AS column_name, CAST(p AS INTEGER) AS position "
    f"FROM (VALUES {', '.join(f'({i + 1}, {chr(39)}{c}{chr(39)})' for i, c in enumerate(_REQUIRED))}) AS r(p, c) "
    f"WHERE c NOT IN (SELECT column_name FROM information_schema.columns WHERE table_name = '{t}')"
    for t in ("trip_records", "trip_requests")
)

_MEASURES = ["total_trips", "total_passengers", "avg_trip_duration_sec", "avg_trip_distance_km", "avg_trip_speed_kmh"]
_INVALID_OR_NULL = (
    "coalesce(total_trips <= 0 OR total_passengers <= 0 OR avg_trip_duration_sec <= 0 "
    "OR avg_trip_distance_km < 0 OR avg_trip_speed_kmh < 0, FALSE) OR "
    + " OR ".join(f"{m} IS NULL" for m in _MEASURES)
)


def _gold_checks(name: str, source: str, keys: list[str], extra: list[tuple[str, str]], silver_count: str) -> str:
    any_null = " OR ".join(f"{c} IS NULL" for c in keys + _MEASURES)
    parts = [
        f"SELECT 'reconciliation' AS check, '{name}' AS gold_table, "
        f"CAST(abs(coalesce(sum(total_trips), 0) - {silver_count}) AS BIGINT) AS violations FROM ({source})",
        f"SELECT 'invalid_or_null_metrics', '{name}', CAST(count(*) FILTER (WHERE {_INVALID_OR_NULL}) AS BIGINT) "
        f"FROM ({source})",
        f"SELECT 'null_values', '{name}', CAST(count(*) FILTER (WHERE {any_null}) AS BIGINT) FROM ({source})",
    ]
    parts += [f"SELECT '{c}', '{name}', CAST(count(*) FILTER (WHERE {p}) AS BIGINT) FROM ({source})" for c, p in extra]
    return " UNION ALL ".join(parts)


def verify_gold_sql(silver: str) -> str:
    """The eleven Gold checks over Gold built from the Silver query ``silver``."""
    count = f"(SELECT count(*) FROM ({silver}))"
    return "SELECT *, violations = 0 AS passed FROM (" + " UNION ALL ".join([
        _gold_checks("daily", _measures_over("pickup_date", silver), ["pickup_date"], [], count),
        _gold_checks("date_hour", _measures_over("pickup_date, pickup_hour", silver), ["pickup_date", "pickup_hour"],
                     [("invalid_hours", "pickup_hour IS NULL OR pickup_hour < 0 OR pickup_hour > 23")], count),
        _gold_checks("vendor", _measures_over("vendor_id", silver), ["vendor_id"],
                     [("null_vendors", "vendor_id IS NULL")], count),
    ]) + ")"


VERIFY_GOLD_SQL = verify_gold_sql(STRICT_SILVER_SQL)

_VERSIONED_SILVER = silver_sql("vendor_id > 0", ", source_file, received_at")
_CURRENT_TRIPS = f"""
SELECT * FROM ({_VERSIONED_SILVER})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, source_file DESC) = 1
"""
_FIVE_MEASURES = """
count(*) AS total_trips, CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS total_passengers,
avg(trip_duration) AS avg_trip_duration_sec, avg(trip_distance_km) AS avg_trip_distance_km, avg(trip_speed_kmh) AS avg_trip_speed_kmh
"""

CORRECTED_DAILY_METRICS_SQL = f"""
SELECT pickup_date, published_trips, coalesce(total_trips, 0) AS total_trips, coalesce(total_passengers, 0) AS total_passengers,
       avg_trip_duration_sec, avg_trip_distance_km, avg_trip_speed_kmh
FROM (SELECT pickup_date, count(*) AS published_trips FROM ({STRICT_SILVER_SQL}) GROUP BY 1)
LEFT JOIN (SELECT pickup_date, {_FIVE_MEASURES} FROM ({_CURRENT_TRIPS}) GROUP BY 1) USING (pickup_date)
"""

RECALLED_ARRIVALS_SQL = f"""
WITH silver AS (SELECT *, received_at >= TIMESTAMPTZ '2026-03-10 00:00:00+00' AND received_at < TIMESTAMPTZ '2026-03-11 00:00:00+00' AS recalled
                FROM ({_VERSIONED_SILVER}))
SELECT pickup_date, removed_trips, coalesce(total_trips, 0) AS total_trips, coalesce(total_passengers, 0) AS total_passengers,
       avg_trip_duration_sec, avg_trip_distance_km, avg_trip_speed_kmh
FROM (SELECT pickup_date, count(*) AS removed_trips FROM silver WHERE recalled GROUP BY 1)
LEFT JOIN (SELECT pickup_date, {_FIVE_MEASURES} FROM silver WHERE NOT recalled GROUP BY 1) USING (pickup_date)
"""

# At every pickup of a vendor, and at every midnight, as many trips are under way as span that moment.
PEAK_TRIPS_UNDER_WAY_SQL = f"""
WITH trips AS ({_CURRENT_TRIPS}),
moments AS (
  SELECT DISTINCT vendor_id, CAST(pickup_datetime AS DATE) AS service_date, pickup_datetime AS moment FROM trips
  UNION
  SELECT vendor_id, CAST(day AS DATE), CAST(day AS TIMESTAMP)
  FROM (SELECT vendor_id, pickup_datetime, dropoff_datetime,
               unnest(generate_series(CAST(pickup_datetime AS DATE) + 1, CAST(dropoff_datetime AS DATE), INTERVAL 1 DAY)) AS day FROM trips)
  WHERE dropoff_datetime > day),
counted AS (
  SELECT m.vendor_id, service_date, moment, count(*) AS under_way FROM moments m
  JOIN trips t ON t.vendor_id = m.vendor_id AND t.pickup_datetime <= moment AND t.dropoff_datetime > moment GROUP BY ALL)
SELECT vendor_id, service_date, under_way AS peak_trips, moment AS peak_at FROM counted
QUALIFY row_number() OVER (PARTITION BY vendor_id, service_date ORDER BY under_way DESC, moment) = 1
"""

VENDOR_VOLUME_ALERTS_SQL = f"""
WITH daily AS (SELECT vendor_id, pickup_date, count(*) AS n FROM ({STRICT_SILVER_SQL}) GROUP BY ALL),
days AS (SELECT CAST(unnest(generate_series(min(pickup_date), max(pickup_date), INTERVAL 1 DAY)) AS DATE) AS pickup_date FROM daily),
grid AS (SELECT vendor_id, pickup_date, coalesce(n, 0) AS trips
         FROM (SELECT DISTINCT vendor_id FROM daily) CROSS JOIN days LEFT JOIN daily USING (vendor_id, pickup_date)),
compared AS (SELECT *, (lag(trips, 7) OVER w + lag(trips, 14) OVER w + lag(trips, 21) OVER w + lag(trips, 28) OVER w) / 4e0 AS expected_trips
             FROM grid WINDOW w AS (PARTITION BY vendor_id ORDER BY pickup_date))
SELECT vendor_id, pickup_date, trips, expected_trips, CASE WHEN trips < expected_trips THEN 'drop' ELSE 'surge' END AS direction
FROM compared WHERE abs(trips - expected_trips) > 3 * sqrt(greatest(expected_trips, 1))
"""

ORIGIN_DESTINATION_FLOWS_SQL = f"""
SELECT CAST(floor(pickup_latitude * 100) AS INTEGER) AS pickup_cell_lat, CAST(floor(pickup_longitude * 100) AS INTEGER) AS pickup_cell_lon,
       CAST(floor(dropoff_latitude * 100) AS INTEGER) AS dropoff_cell_lat, CAST(floor(dropoff_longitude * 100) AS INTEGER) AS dropoff_cell_lon,
       count(*) AS total_trips, avg(trip_duration) AS avg_trip_duration_sec, avg(trip_distance_km) AS avg_trip_distance_km
FROM ({STRICT_SILVER_SQL}) GROUP BY ALL
"""


def _page_view(view: str, source: str, keys: tuple[str, ...] = ()) -> str:
    shown = ", ".join(f"{k if k in keys else 'NULL'} AS {k}" for k in ("pickup_date", "pickup_hour", "vendor_id"))
    return f"""SELECT '{view}' AS view, {shown}, total_trips, total_passengers, avg_trip_duration_sec, avg_trip_distance_km, avg_trip_speed_kmh
FROM ({source})"""


_FEBRUARY = f"SELECT * FROM ({STRICT_SILVER_SQL}) WHERE pickup_date BETWEEN DATE '2026-02-01' AND DATE '2026-02-28'"
DASHBOARD_PAGE_SQL = " UNION ALL ".join([
    _page_view("daily", _measures_over("pickup_date", _FEBRUARY), ("pickup_date",)),
    _page_view("date_hour", _measures_over("pickup_date, pickup_hour", _FEBRUARY), ("pickup_date", "pickup_hour")),
    _page_view("hour_of_day", f"""
SELECT CAST(hour AS INTEGER) AS pickup_hour, coalesce(total_trips, 0) AS total_trips, coalesce(total_passengers, 0) AS total_passengers,
       coalesce(avg_trip_duration_sec, 0) AS avg_trip_duration_sec, coalesce(avg_trip_distance_km, 0) AS avg_trip_distance_km,
       coalesce(avg_trip_speed_kmh, 0) AS avg_trip_speed_kmh
FROM range(24) AS hours(hour) LEFT JOIN ({_measures_over("pickup_hour", _FEBRUARY)}) ON hour = pickup_hour""", ("pickup_hour",)),
    _page_view("vendor", VENDOR_METRICS_SQL, ("vendor_id",)),
    _page_view("kpi", f"SELECT {_FIVE_MEASURES} FROM ({_FEBRUARY})"),
])
