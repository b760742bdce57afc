"""Quarantine of rows and lines that cannot enter a clean layer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.schema import RAW_SCHEMA
from meterline.sources.csv import parse_trip_line

_INT_TEXT = r"^[+-]?[0-9]+$"
_DOUBLE_TEXT = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)$"
_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def _unquote(field: Column) -> Column:
    return F.regexp_replace(field, r'^"(.*)"$', "$1")


def field_parses(field: Column, type_name: str) -> Column:
    """Whether a non-empty text field is a value of a raw-schema type."""
    if type_name == "int":
        as_long = field.try_cast("long")
        return field.rlike(_INT_TEXT) & as_long.between(INT32_MIN, INT32_MAX)
    if type_name == "double":
        return field.rlike(_DOUBLE_TEXT)
    if type_name == "timestamp_ntz":
        return field.rlike(_TIMESTAMP_TEXT) & F.try_to_timestamp(field, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    return F.lit(True)


def malformed_line(line: Column) -> Column:
    """True when a CSV data line does not give a fully typed raw trip.

    After removing surrounding double quotes from each field, the line is
    malformed when it does not hold exactly eleven fields or a non-empty
    field does not parse as its type. Empty fields are nulls, not defects.
    """
    fields = F.split(line, ",", -1)
    n = len(RAW_SCHEMA.fields)
    checks = []
    for i, f in enumerate(RAW_SCHEMA.fields):
        t = f.dataType.simpleString()
        if t == "string":
            continue
        v = _unquote(F.get(fields, i))
        checks.append(F.when(v.isNull() | (v == ""), F.lit(True)).otherwise(field_parses(v, t)))
    well_formed = (F.size(fields) == n) & reduce(lambda a, b: a & b, checks)
    return ~well_formed


def data_lines(lines: DataFrame, line_no: str = "line_no", line: str = "line") -> DataFrame:
    """Numbered CSV lines without each file's first line (its header, whatever
    it holds) and without empty lines."""
    return lines.where((F.col(line_no) > 1) & (F.col(line) != ""))


def parse_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Typed raw trips parsed from CSV lines, by the same rules as the file reader."""
    return lines.select(parse_trip_line(F.col(line)).alias("_t")).select("_t.*")


def split_lines(lines: DataFrame, line_no: str = "line_no", line: str = "line"):
    """Data lines of numbered CSV lines, split into malformed ones and typed Bronze rows.

    The first line of each file (its header, whatever it holds) and empty
    lines are skipped. Returns ``(malformed, bronze)``: malformed keeps the
    line's location and text unchanged; bronze parses the remaining lines
    with the same rules as the file reader.
    """
    flagged = data_lines(lines, line_no, line).withColumn("_bad", malformed_line(F.col(line)))
    malformed = flagged.where("_bad").drop("_bad")
    bronze = parse_lines(flagged.where(~F.col("_bad")), line)
    return malformed, bronze
