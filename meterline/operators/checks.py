"""Data-quality checks. Each returns a small report DataFrame.

Checks on one table share one aggregate, so a table is scanned once no
matter how many checks run on it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.schema import MEASURE_COLUMNS, REQUIRED_COLUMNS, missing_required_columns


def _count(pred: Column, name: str) -> Column:
    return F.count_if(pred).cast("bigint").alias(name)


def invalid_hour() -> Column:
    h = F.col("pickup_hour")
    return h.isNull() | (h < 0) | (h > 23)


def invalid_vendor() -> Column:
    v = F.col("vendor_id")
    return v.isNull() | (v <= 0)


def invalid_measure() -> Column:
    """True for a non-positive count, passenger total or duration, or a negative
    distance or speed. Null when only null measures could decide; NaN never
    counts, negative infinity does."""
    return (
        (F.col("total_trips") <= 0)
        | (F.col("total_passengers") <= 0)
        | (F.col("avg_trip_duration_sec") <= 0)
        | (F.col("avg_trip_distance_km") < 0)
        | (F.col("avg_trip_speed_kmh") < 0)
    )


def invalid_or_null_measure() -> Column:
    """``invalid_measure`` that also counts any null measure."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in MEASURE_COLUMNS])
    return F.coalesce(invalid_measure(), F.lit(False)) | any_null


def any_null(columns: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def invalid_hours(df: DataFrame) -> DataFrame:
    return df.agg(_count(invalid_hour(), "invalid_hours"))


def invalid_vendors(df: DataFrame) -> DataFrame:
    return df.agg(_count(invalid_vendor(), "invalid_vendors"))


def null_vendors(df: DataFrame) -> DataFrame:
    return df.agg(_count(F.col("vendor_id").isNull(), "null_vendors"))


def invalid_metrics(df: DataFrame) -> DataFrame:
    return df.agg(_count(F.coalesce(invalid_measure(), F.lit(False)), "invalid_metrics"))


def invalid_or_null_metrics(df: DataFrame) -> DataFrame:
    return df.agg(_count(invalid_or_null_measure(), "invalid_or_null_metrics"))


def nonpositive_durations(df: DataFrame) -> DataFrame:
    return df.agg(_count(F.col("trip_duration") <= 0, "nonpositive_durations"))


def null_counts(df: DataFrame) -> DataFrame:
    """Nulls per column (NaN is a value). Output: ``column_name``, ``null_count``."""
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"c{i}") for i, c in enumerate(df.columns)])
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").cast("bigint").alias("null_count"))
                    for i, c in enumerate(df.columns)
                ]
            )
        )
    )


def has_nulls(df: DataFrame, table_name: str) -> DataFrame:
    """Whether any row has a null in any column; false for an empty table."""
    return df.agg(
        F.coalesce(F.bool_or(any_null(df.columns)), F.lit(False)).alias("has_nulls")
    ).select(F.lit(table_name).alias("table_name"), "has_nulls")


def missing_columns(spark, tables: dict[str, list[str]], required=REQUIRED_COLUMNS) -> DataFrame:
    """Required columns each table lacks. Output: ``table_name``, ``column_name``, ``position``.

    Works on schemas alone; no data is read.
    """
    rows = [
        (name, col, required.index(col) + 1)
        for name, cols in tables.items()
        for col in missing_required_columns(cols, required)
    ]
    return spark.createDataFrame(rows, "table_name string, column_name string, position int")


def gold_trip_total(gold: DataFrame) -> Column:
    return F.coalesce(F.sum("total_trips"), F.lit(0)).cast("bigint")


def _with_silver_rows(reports: DataFrame, silver: DataFrame, label_column: str) -> DataFrame:
    """Attach the Silver row count to every row of a small report.

    The count travels as one extra report row and a window over the report
    (a handful of rows) copies it to the others, so no join is needed.
    """
    silver_row = silver.agg(F.count(F.lit(1)).alias("_value")).select(
        F.lit(None).cast("string").alias(label_column), F.lit("silver").alias("_kind"), "_value"
    )
    everything = reports.unionByName(silver_row, allowMissingColumns=True)
    silver_rows = F.max(F.when(F.col("_kind") == "silver", F.col("_value"))).over(Window.partitionBy())
    return everything.withColumn("silver_rows", silver_rows).where(F.col("_kind") != "silver")


def reconcile_totals(silver: DataFrame, golds: dict[str, DataFrame]) -> DataFrame:
    """Whether each Gold table's trip total equals the Silver row count.

    Output: ``gold_table``, ``gold_trips``, ``silver_rows``, ``matches``.
    """
    totals = reduce(
        DataFrame.unionByName,
        [
            gold.agg(gold_trip_total(gold).alias("_value")).select(
                F.lit(name).alias("gold_table"), F.lit("gold").alias("_kind"), "_value"
            )
            for name, gold in golds.items()
        ],
    )
    out = _with_silver_rows(totals, silver, "gold_table")
    return out.select(
        "gold_table",
        F.col("_value").alias("gold_trips"),
        F.coalesce(F.col("silver_rows"), F.lit(0)).cast("bigint").alias("silver_rows"),
    ).withColumn("matches", F.col("gold_trips") == F.col("silver_rows"))


def verify_gold(silver: DataFrame, daily: DataFrame, date_hour: DataFrame, vendor: DataFrame) -> DataFrame:
    """Eleven checks of stored Gold against Silver, one aggregate per table.

    Output: ``check``, ``gold_table``, ``violations``, ``passed``. Checks:
    reconciliation, invalid_or_null_metrics and null_values on each table,
    invalid_hours on date_hour and null_vendors on vendor.
    """
    tables = {"daily": daily, "date_hour": date_hour, "vendor": vendor}
    extra = {"date_hour": [("invalid_hours", invalid_hour())], "vendor": [("null_vendors", F.col("vendor_id").isNull())]}
    parts = []
    for name, gold in tables.items():
        checks = [("invalid_or_null_metrics", invalid_or_null_measure()), ("null_values", any_null(gold.columns))]
        checks += extra.get(name, [])
        row = gold.agg(gold_trip_total(gold).alias("gold_trips"), *[_count(p, c) for c, p in checks])
        structs = [F.struct(F.lit("reconciliation").alias("check"), F.lit(name).alias("gold_table"),
                            F.col("gold_trips").alias("_value"))]
        structs += [F.struct(F.lit(c).alias("check"), F.lit(name).alias("gold_table"), F.col(c).alias("_value"))
                    for c, _ in checks]
        parts.append(row.select(F.inline(F.array(*structs))).withColumn("_kind", F.lit("check")))
    out = _with_silver_rows(reduce(DataFrame.unionByName, parts), silver, "check")
    silver_rows = F.coalesce(F.col("silver_rows"), F.lit(0))
    violations = F.when(F.col("check") == "reconciliation", F.abs(F.col("_value") - silver_rows)).otherwise(
        F.col("_value")
    )
    return out.select("check", "gold_table", violations.cast("bigint").alias("violations")).withColumn(
        "passed", F.col("violations") == 0
    )


#: Checks of a whole Gold report.
GOLD_CHECKS = 11


def verdict(report: DataFrame, checks: int = GOLD_CHECKS) -> bool:
    """True only when the report holds all its checks and every one passed."""
    row = report.agg(F.count_if("passed").alias("passed"), F.count("*").alias("all")).first()
    return row["passed"] == row["all"] == checks
