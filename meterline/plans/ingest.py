"""Ingest of CSV trip exports: Bronze, its reconciliation with the raw lines,
and quarantine of lines that do not give a typed trip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators import profiling
from meterline.operators.quarantine import split_lines
from meterline.plans import layers
from meterline.sources.csv import line_counts, read_inferred_csv, read_numbered_lines, read_trip_csv
from meterline.sources.tables import overwrite_layer, read_layer


def bronze_ingest(spark: SparkSession, csv_path, bronze_path: str) -> layers.LayerRun:
    """Load CSV exports into Bronze (replacing it) and report the Bronze row count.

    Line 1 of every file is dropped whatever it holds, a blank one included.
    """
    return layers.ingest_csv(spark, csv_path, bronze_path)


def ingest_reconciliation(spark: SparkSession, csv_path, file_column: Column | None = None) -> DataFrame:
    """Per file: its lines, header and blank lines, and the Bronze rows read from it.

    Output: ``file``, ``total_lines``, ``header_lines``, ``blank_lines``,
    ``bronze_rows``. For every file bronze_rows = total_lines - header_lines
    - blank_lines, which shows the ingest dropped nothing else.
    """
    per_file = line_counts(spark, csv_path, file_column)
    bronze = read_trip_csv(spark, csv_path, file_column, with_source=True)
    rows = bronze.groupBy("file").agg(F.count(F.lit(1)).alias("bronze_rows"))
    out = per_file.join(rows, "file", "left")
    return out.select(
        "file", "total_lines", "header_lines", "blank_lines",
        F.coalesce(F.col("bronze_rows"), F.lit(0)).cast("bigint").alias("bronze_rows"),
    )


def quarantine_malformed_lines(spark: SparkSession, csv_path, quarantine_path: str, bronze_path: str,
                               file_column: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Write malformed data lines to a quarantine table and the rest to Bronze.

    Returns both stored tables, read back: quarantine (``file``, ``line_no``,
    ``line``) and Bronze (the raw schema).
    """
    lines = read_numbered_lines(spark, csv_path, file_column)
    malformed, bronze = split_lines(lines)
    overwrite_layer(malformed, quarantine_path)
    overwrite_layer(bronze, bronze_path)
    return read_layer(spark, quarantine_path), read_layer(spark, bronze_path)


def verify_bronze(spark: SparkSession, bronze_path: str, sample_rows: int = 10) -> DataFrame:
    """Profile stored Bronze: row count and each column's position, name and type.

    Shows up to ``sample_rows`` rows; asserts nothing.
    """
    bronze = read_layer(spark, bronze_path)
    bronze.show(sample_rows, truncate=False)
    return profiling.layer_profile(bronze)


def explore_csv(spark: SparkSession, csv_path) -> DataFrame:
    """CSV exports with header names and inferred types, for exploration."""
    return read_inferred_csv(spark, csv_path)
