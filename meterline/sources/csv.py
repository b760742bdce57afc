"""CSV trip exports.

Exports are headed, comma-separated files in the raw field order. The
typed reader binds fields by position against a fixed schema and keeps
every data line: a field that does not parse as its type becomes null and
the row stays. Text is read exactly, surrounding spaces included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.schema import RAW_COLUMNS, RAW_SCHEMA
from meterline.sources.workspace import checkpoint_root

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Reader options shared by batch and streaming scans.
CSV_OPTIONS = {
    "header": "true",
    "mode": "PERMISSIVE",
    "enforceSchema": "true",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "nanValue": "NaN",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

#: Files whose first lines' positions (one number each) are broadcast; beyond, Spark joins by shuffling.
BROADCAST_FILES = 1_000_000


def file_path() -> Column:
    """Lineage of a row read from files: the path of the file it came from."""
    return F.col("_metadata.file_path")


def read_trip_csv(spark: SparkSession, path, file_column: Column | None = None,
                  with_source: bool = False) -> DataFrame:
    """Typed raw trips from headed CSV files under ``path``.

    The first line of each file is dropped as its header, whatever it holds
    (Spark's own header option would look for the first line with text);
    empty lines are skipped. Short rows are padded with nulls and extra fields
    ignored. A missing path is an error. ``with_source`` adds ``file``, the
    file a row came from (``file_column``, by default the file's path).

    A first pass finds where files start; the rows are read in a second one.
    """
    lines = _positioned_lines(spark, path, file_column)
    checkpoint_root(spark)
    firsts = lines.where("_block = 0").groupBy("_path").agg(F.min("_pos").alias("_pos")).select("_pos").checkpoint()
    if firsts.count() <= BROADCAST_FILES:
        firsts = F.broadcast(firsts)
    data = lines.where(F.col("line") != "").join(firsts, "_pos", "left_anti")
    typed = data.select(parse_trip_line(F.col("line")).alias("_t"), "file")
    return typed.select(*(F.col("_t")[c].alias(c) for c in RAW_COLUMNS), *(["file"] if with_source else []))


def read_inferred_csv(spark: SparkSession, path) -> DataFrame:
    """Headed CSV with names from the header and types inferred from the data.

    For exploration only: inference costs an extra pass over the files and
    the types depend on the data seen.
    """
    return spark.read.options(header="true", inferSchema="true", timestampFormat=TIMESTAMP_FORMAT).csv(path)


def parse_trip_line(line: Column) -> Column:
    """A raw CSV line parsed into the typed raw-trip struct, as the file reader would."""
    opts = {k: v for k, v in CSV_OPTIONS.items() if k not in ("header", "enforceSchema")}
    return F.from_csv(line, RAW_SCHEMA.simpleString(), opts)


def _positioned_lines(spark: SparkSession, path, file_column: Column | None = None) -> DataFrame:
    """Text lines with the start of their file split and a number that grows along the split."""
    return spark.read.text(path).select(
        (file_path() if file_column is None else file_column).alias("file"),
        file_path().alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )


def line_counts(spark: SparkSession, path, file_column: Column | None = None) -> DataFrame:
    """Per file: ``total_lines``, ``header_lines`` (its first line) and ``blank_lines`` (empty ones after it)."""
    first = F.min(F.struct("_block", "_pos", (F.col("line") == "").cast("long").alias("blank")))
    return _positioned_lines(spark, path, file_column).groupBy("file").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.lit(1).cast("bigint").alias("header_lines"),
        (F.count_if(F.col("line") == "") - first["blank"]).cast("bigint").alias("blank_lines"),
    )


def read_numbered_lines(spark: SparkSession, path, file_column: Column | None = None) -> DataFrame:
    """Every text line under ``path`` with its file and 1-based line number.

    Output: ``file``, ``line_no``, ``line``. A file larger than one split is
    read by several tasks; each line's number is its position within its
    split plus the line count of the file's earlier splits. Positions come
    from ``monotonically_increasing_id``, which is consecutive within a task
    and taken straight off the scan. The per-split table has one row per
    split, so Spark broadcasts it when small and sort-merges it otherwise.
    """
    raw = _positioned_lines(spark, path, file_column)
    splits = raw.groupBy("file", "_block").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    by_file = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_before", F.coalesce(F.sum("_n").over(by_file), F.lit(0)))
    numbered = raw.join(offsets, ["file", "_block"])
    line_no = F.col("_pos") - F.col("_first") + F.col("_before") + 1
    return numbered.select("file", line_no.cast("long").alias("line_no"), "line")
