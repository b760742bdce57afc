"""Approximate statistics from mergeable sketches.

Each sketch is built per task and merged after the shuffle, so the cost
is one pass and a few kilobytes of state per group, at any data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative rank error of the quantile sketch is 1 / accuracy.
QUANTILE_ACCURACY = 10000
DURATION_PROBABILITIES = [0.25, 0.5, 0.75, 0.9, 0.99]


def approx_distinct(df: DataFrame, column: str = "id", rsd: float = 0.01) -> DataFrame:
    """Estimated count of distinct non-null values (HyperLogLog++, relative error ``rsd``)."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("double").alias("distinct_ids_estimate"))


def approx_quantiles(df: DataFrame, column: str, probabilities=DURATION_PROBABILITIES,
                     accuracy: int = QUANTILE_ACCURACY, value_name: str = "value") -> DataFrame:
    """One row per probability: ``p`` and an input value of about that rank."""
    qs = df.agg(F.percentile_approx(F.col(column).cast("double"), list(probabilities), accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probabilities]).alias("p"), F.col("q").alias("v"))
    return qs.select(F.inline(pairs)).select(F.col("p").alias("p"), F.col("v").alias(value_name))


def approx_median_by(df: DataFrame, key: str, column: str, accuracy: int = QUANTILE_ACCURACY,
                     value_name: str = "median") -> DataFrame:
    """Approximate median of ``column`` per ``key`` group."""
    return df.groupBy(key).agg(F.percentile_approx(column, 0.5, accuracy).alias(value_name))
