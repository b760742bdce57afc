"""Demand over time and space: trips under way, forecasts, volume alerts and flows between places.

Trips under way and flows take Silver rows. Alerts and forecasts take Gold, which has a row per date
and vendor or hour, so they work on the calendar and never see the trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEEKS_BACK = 4
#: Cells of a hundredth of a degree, about a kilometre.
CELLS_PER_DEGREE = 100


def peak_trips_under_way(trips: DataFrame) -> DataFrame:
    """Per vendor and date, the most trips under way at one moment and the earliest such moment.

    Each row counts as one trip, from its pickup up to but not including its dropoff. A trip that
    runs past midnight is cut there and counts on every date it touches.
    """
    last_day = F.to_date(F.expr("dropoff_datetime - INTERVAL 1 MICROSECOND"))
    days = trips.select("vendor_id", "pickup_datetime", "dropoff_datetime",
                        F.explode(F.sequence(F.to_date("pickup_datetime"), last_day)).alias("service_date"))
    midnight = F.col("service_date").cast("timestamp_ntz")
    start = F.greatest("pickup_datetime", midnight)
    # An end at the next midnight changes nothing on this date.
    end = F.when(F.to_date("dropoff_datetime") == F.col("service_date"), F.col("dropoff_datetime"))
    steps = F.array(F.struct(start.alias("moment"), F.lit(1).alias("change")), F.struct(end.alias("moment"), F.lit(-1).alias("change")))
    changes = (days.select("vendor_id", "service_date", F.inline(steps)).where("moment is not null")
               .groupBy("vendor_id", "service_date", "moment").agg(F.sum("change").alias("change")))
    so_far = Window.partitionBy("vendor_id", "service_date").orderBy("moment")
    running = changes.withColumn("under_way", F.sum("change").over(so_far))
    # The smallest of these pairs has the greatest number, and of equal ones the earliest moment.
    peak = F.min(F.struct((-F.col("under_way")).alias("less"), "moment"))
    return running.groupBy("vendor_id", "service_date").agg(peak.alias("peak")).select(
        "vendor_id", "service_date", (-F.col("peak.less")).cast("bigint").alias("peak_trips"), F.col("peak.moment").alias("peak_at"))


def volume_alerts(vendor_day: DataFrame, weeks: int = WEEKS_BACK, deviations: float = 3.0) -> DataFrame:
    """Vendors and dates of Gold by vendor and day whose trips differ from the mean of the same weekday in the last weeks.

    A difference counts when it exceeds ``deviations`` times the square root of what was expected (of
    1 below that), as counts vary by chance. Each day's count is sent to the dates that it helps
    to predict, so a vendor that fell silent is noticed without a grid of all vendors and dates. Dates
    without ``weeks`` full weeks before them are not checked.
    """
    daily = vendor_day.select("vendor_id", "pickup_date", F.col("total_trips").alias("trips"))
    first, last = daily.agg(F.min("pickup_date"), F.max("pickup_date")).first()
    seen = F.struct(F.col("pickup_date"), F.col("trips"), F.lit(0).cast("long").alias("earlier"))
    later = [F.struct(F.date_add("pickup_date", 7 * w).alias("pickup_date"), F.lit(0).cast("long").alias("trips"), F.col("trips").alias("earlier"))
             for w in range(1, weeks + 1)]
    compared = (daily.select("vendor_id", F.inline(F.array(seen, *later)))
                .where(F.col("pickup_date").between(F.date_add(F.lit(first), 7 * weeks), F.lit(last)))
                .groupBy("vendor_id", "pickup_date").agg(F.sum("trips").alias("trips"), (F.sum("earlier") / weeks).alias("expected_trips")))
    unusual = F.abs(F.col("trips") - F.col("expected_trips")) > deviations * F.sqrt(F.greatest("expected_trips", F.lit(1.0)))
    direction = F.when(F.col("trips") < F.col("expected_trips"), "drop").otherwise("surge")
    return compared.where(unusual).withColumn("direction", direction)


def forecast_demand(hourly: DataFrame, horizon_days: int = 7, half_life_weeks: float = 6.0, level_weeks: int = 4) -> DataFrame:
    """Expected trips for each hour of the ``horizon_days`` dates after those of date-and-hour Gold.

    The model is a weekly profile times a level. The profile holds what share of a week's trips falls
    in each of its 168 hours; older weeks weigh less, by half every ``half_life_weeks``. The level is
    the mean of the last ``level_weeks`` weeks, so growth is followed but not carried on. Hours
    without a row count as 0. Weeks are counted back from the last date; what is left of a first week
    is used only if there is no other. Without any trips there is no forecast.
    """
    first, last = hourly.agg(F.min("pickup_date"), F.max("pickup_date")).first()
    if last is None:
        return hourly.select("pickup_date", "pickup_hour", F.lit(0.0).alias("expected_trips")).limit(0)
    weeks = max(((last - first).days + 1) // 7, 1)
    week = F.floor(F.datediff(F.lit(last), "pickup_date") / 7)
    dated = hourly.where(week < weeks).select(F.weekday("pickup_date").alias("weekday"), "pickup_hour", "total_trips", week.alias("week"))
    weight = F.pow(F.lit(0.5), F.col("week") / half_life_weeks)
    by_hour = dated.groupBy("weekday", "pickup_hour").agg(
        F.sum(weight * F.col("total_trips")).alias("weighted"), F.sum(F.when(F.col("week") < level_weeks, F.col("total_trips")).otherwise(0)).alias("recent"))
    whole = Window.partitionBy()  # over at most 168 rows
    level = F.sum("recent").over(whole) / min(weeks, level_weeks)
    profile = by_hour.select("weekday", "pickup_hour", (level * F.col("weighted") / F.sum("weighted").over(whole)).alias("expected_trips"))
    hours = (hourly.sparkSession.range(1, horizon_days + 1).select(F.date_add(F.lit(last), F.col("id").cast("int")).alias("pickup_date"))
             .select("pickup_date", F.weekday("pickup_date").alias("weekday"), F.explode(F.sequence(F.lit(0), F.lit(23))).alias("pickup_hour")))
    return hours.join(profile, ["weekday", "pickup_hour"], "left").select(
        "pickup_date", "pickup_hour", F.coalesce("expected_trips", F.lit(0.0)).alias("expected_trips"))


def origin_destination_flows(trips: DataFrame) -> DataFrame:
    """Trips between pairs of map cells, with their mean duration and distance; one row per direction."""
    ends = [F.floor(F.col(f"{end}_{axis}") * CELLS_PER_DEGREE).cast("int").alias(f"{end}_cell_{axis[:3]}")
            for end in ("pickup", "dropoff") for axis in ("latitude", "longitude")]
    return trips.groupBy(*ends).agg(F.count("*").alias("total_trips"), F.avg("trip_duration").alias("avg_trip_duration_sec"),
                                    F.avg("trip_distance_km").alias("avg_trip_distance_km"))
