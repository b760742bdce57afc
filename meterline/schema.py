"""Column layouts of the trip layers."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven raw trip fields, in export order.
RAW_COLUMNS = [
    "id",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "store_and_fwd_flag",
    "trip_duration",
]

RAW_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("vendor_id", T.IntegerType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("pickup_longitude", T.DoubleType()),
        T.StructField("pickup_latitude", T.DoubleType()),
        T.StructField("dropoff_longitude", T.DoubleType()),
        T.StructField("dropoff_latitude", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("trip_duration", T.IntegerType()),
    ]
)

# Landing metadata carried by landed trip rows next to the raw fields.
LANDING_COLUMNS = RAW_COLUMNS + ["source_file", "received_at"]

# Columns Silver needs, in the order reports list them (the flag is optional).
REQUIRED_COLUMNS = [
    "id",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "trip_duration",
]

COORDINATE_COLUMNS = [
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
]

DERIVED_COLUMNS = [
    "trip_distance_km",
    "trip_speed_kmh",
    "pickup_date",
    "pickup_hour",
    "pickup_day_of_week",
    "pickup_month",
]

SILVER_COLUMNS = RAW_COLUMNS + DERIVED_COLUMNS

SILVER_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [
        T.StructField("trip_distance_km", T.DoubleType()),
        T.StructField("trip_speed_kmh", T.DoubleType()),
        T.StructField("pickup_date", T.DateType()),
        T.StructField("pickup_hour", T.IntegerType()),
        T.StructField("pickup_day_of_week", T.IntegerType()),
        T.StructField("pickup_month", T.IntegerType()),
    ]
)

MEASURE_COLUMNS = [
    "total_trips",
    "total_passengers",
    "avg_trip_duration_sec",
    "avg_trip_distance_km",
    "avg_trip_speed_kmh",
]

AVERAGE_COLUMNS = MEASURE_COLUMNS[2:]


def missing_required_columns(columns, required=REQUIRED_COLUMNS) -> list[str]:
    """Required names absent from ``columns``, in required order, case-sensitively."""
    present = set(columns)
    return [c for c in required if c not in present]


def require_columns(df, required=REQUIRED_COLUMNS) -> None:
    """Raise ``ValueError`` naming every required column ``df`` lacks."""
    missing = missing_required_columns(df.columns, required)
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
