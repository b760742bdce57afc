"""Calendar fields of the pickup wall clock."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def time_feature_sql(ts: str = "pickup_datetime") -> dict[str, str]:
    """Date, hour, weekday (1 = Sunday to 7 = Saturday) and month of ``ts`` as SQL.

    On a zone-free timestamp these are wall-clock values, independent of the
    session time zone.
    """
    return {
        "pickup_date": f"to_date({ts})",
        "pickup_hour": f"CAST(hour({ts}) AS INT)",
        "pickup_day_of_week": f"CAST(dayofweek({ts}) AS INT)",
        "pickup_month": f"CAST(month({ts}) AS INT)",
    }


def time_features(ts: str = "pickup_datetime") -> dict[str, Column]:
    return {name: F.expr(sql) for name, sql in time_feature_sql(ts).items()}
