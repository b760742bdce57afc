"""Repeated deliveries and repeated trip ids.

Every operator here reduces with aggregates that Spark computes partially
before the shuffle (count, min, max, distinct), so an id or a row
repeated across a large share of the input shrinks to one partial row per
task instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.schema import RAW_COLUMNS


def exact_duplicates_removed(df: DataFrame) -> DataFrame:
    """Distinct rows over all columns; nulls equal nulls and NaN equals NaN."""
    return df.distinct()


def _pick(df: DataFrame, key: str, order_cols: list[str], newest: bool) -> DataFrame:
    # One struct with the ordering columns first and the rest of the row after
    # them: its max (or min) is the wanted row, rows tied on ``order_cols`` are
    # decided by the whole row (the same pick on every run), and the
    # aggregation buffer holds a single copy of the row.
    cols = df.columns
    rest = [c for c in cols if c not in order_cols]
    ordered = F.struct(*[F.col(c) for c in order_cols + rest])
    chooser = F.max if newest else F.min
    picked = df.where(F.col(key).isNotNull()).groupBy(key).agg(chooser(ordered).alias("_row"))
    return picked.select(*[(F.col(key) if c == key else F.col(f"_row.{c}")).alias(c) for c in cols])


def latest_per_key(df: DataFrame, key: str = "id", order_cols=("received_at", "source_file")) -> DataFrame:
    """One row per non-null key: the one greatest in ``order_cols``."""
    return _pick(df, key, list(order_cols), newest=True)


def earliest_per_key(df: DataFrame, key: str = "id", order_cols=("received_at", "source_file")) -> DataFrame:
    """One row per non-null key: the one smallest in ``order_cols``."""
    return _pick(df, key, list(order_cols), newest=False)


def merge_latest(table: DataFrame | None, batch: DataFrame, key: str = "id",
                 order_cols=("received_at", "source_file")) -> DataFrame:
    """Upsert a batch into a keyed table: replace when newer, insert when new.

    Never deletes a key. Merging batches in any split gives the same table,
    since the result is the latest version per key over everything merged.
    """
    both = batch if table is None else table.unionByName(batch)
    return latest_per_key(both, key, order_cols)


def duplicate_id_report(df: DataFrame, key: str = "id", version_cols=RAW_COLUMNS) -> DataFrame:
    """Keys occurring in two or more rows, with row and version counts and arrival span.

    Two aggregation levels: first per (key, version), which collapses exact
    repeats before any key-level grouping, then per key.
    """
    per_version = (
        df.where(F.col(key).isNotNull())
        .groupBy(*version_cols)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
        )
    )
    per_key = per_version.groupBy(key).agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.min("first_at").alias("first_received_at"),
        F.max("last_at").alias("last_received_at"),
    )
    return per_key.where(F.col("row_count") >= 2)
