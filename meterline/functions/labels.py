"""Display keys and labels for serving."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VENDOR_LABEL_PREFIX = "Vendor "


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vendor_key(value) -> Column:
    """Canonical text key of a vendor id: whole numbers print without a decimal part.

    ``1`` and ``1.0`` both give ``"1"``; other numbers keep their text, and
    text keys pass through unchanged.
    """
    c = _col(value)
    as_double = c.try_cast("double")
    whole = as_double.isNotNull() & ~F.isnan(as_double) & (as_double == F.floor(as_double))
    return F.when(whole, F.floor(as_double).cast("long").cast("string")).otherwise(c.cast("string"))


def vendor_label(key) -> Column:
    return F.concat(F.lit(VENDOR_LABEL_PREFIX), _col(key))


def natural_order(key) -> list[Column]:
    """Sort expressions for natural key order: numbers by value (2 before 10),
    then text keys ignoring case."""
    c = _col(key)
    return [c.try_cast("double").asc_nulls_last(), F.lower(c).asc(), c.asc()]


def date_label(date) -> Column:
    return F.date_format(_col(date), "yyyy-MM-dd")


def hour_label(hour) -> Column:
    return F.format_string("%02d:00", _col(hour))
