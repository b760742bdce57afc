"""Exploration and profiling of raw and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_uniqueness(df: DataFrame, key: str = "id") -> DataFrame:
    """Row count against distinct key count, a null key counting as one value.

    Grouping by the key (with partial counts before the shuffle) counts the
    null group, which a distinct count would skip.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_ids"),
    )


def value_frequencies(df: DataFrame, column: str = "passenger_count") -> DataFrame:
    """Rows per value, the null group first, in value order."""
    return (
        df.groupBy(column)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy(F.col(column).asc_nulls_first())
    )


def column_summary(df: DataFrame, column: str = "trip_duration") -> DataFrame:
    """Typed count, mean, sample standard deviation, min and max of one column."""
    c = F.col(column)
    return df.agg(
        F.count(c).cast("bigint").alias("count"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("stddev"),
        F.min(c).alias("min"),
        F.max(c).alias("max"),
    )


def longest_trips(df: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` trips with the longest reported duration, ties by id then pickup."""
    return (
        df.where(F.col("trip_duration").isNotNull())
        .orderBy(
            F.col("trip_duration").desc(),
            F.col("id").asc_nulls_first(),
            F.col("pickup_datetime").asc_nulls_first(),
        )
        .limit(n)
        .select("id", "pickup_datetime", "dropoff_datetime", "trip_duration")
    )


def layer_profile(df: DataFrame) -> DataFrame:
    """Row count, column count and each column's position, name and type.

    Output: ``position``, ``column_name``, ``data_type``, ``row_count``,
    ``column_count``. The schema is attached as literals to one count.
    """
    fields = df.schema.fields
    structs = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
        )
        for i, f in enumerate(fields)
    ]
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.inline(F.array(*structs)), "row_count", F.lit(len(fields)).alias("column_count"))


def landing_file_audit(df: DataFrame) -> DataFrame:
    """Rows, distinct ids, null ids and arrival span per landing file."""
    return df.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_if(F.col("id").isNull()).cast("bigint").alias("null_ids"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )


def duration_clock_disagreement(df: DataFrame, tolerance_sec: int = 60) -> DataFrame:
    """Trips whose reported duration differs from the clock gap by more than a tolerance."""
    # Wall-clock difference: independent of the session time zone and its DST shifts.
    clock = F.timestamp_diff("SECOND", F.col("pickup_datetime"), F.col("dropoff_datetime"))
    rows = df.where(
        F.col("pickup_datetime").isNotNull() & F.col("dropoff_datetime").isNotNull() & F.col("trip_duration").isNotNull()
    )
    out = rows.select(
        "id",
        "pickup_datetime",
        "trip_duration",
        clock.cast("bigint").alias("clock_seconds"),
    ).withColumn("difference", F.col("trip_duration").cast("bigint") - F.col("clock_seconds"))
    return out.where(F.abs(F.col("difference")) > tolerance_sec)
