"""Distance and speed of a trip, as Spark SQL expressions.

Builders return SQL text over column names; ``F.expr`` turns the text into
a Column with a single call, which keeps plan construction cheap when a
predicate combines many terms.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Great-circle distance in km between two points given in degrees.

    ``2R * asin(sqrt(a))`` with ``a = sin^2(dlat/2) + cos(lat1) cos(lat2) sin^2(dlon/2)``.
    The haversine term is not clamped: a null coordinate gives null and a
    term above one gives NaN, both of which the plausibility rule rejects.
    """
    a = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    return f"(CAST({2 * EARTH_RADIUS_KM!r} AS DOUBLE) * asin(sqrt({a})))"


def trip_distance_sql() -> str:
    return haversine_sql("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude")


def speed_sql(distance: str, duration: str) -> str:
    """Distance over the reported duration in hours; null unless the duration is positive."""
    return f"(CASE WHEN {duration} > 0 THEN {distance} / ({duration} / CAST(3600 AS DOUBLE)) END)"


def haversine_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    return F.expr(haversine_sql(lat1, lon1, lat2, lon2))


def trip_distance_km() -> Column:
    return F.expr(trip_distance_sql())


def speed_kmh(distance: str, duration: str) -> Column:
    return F.expr(speed_sql(distance, duration))
