"""Incremental maintenance of stored tables from landed rows.

Landed rows carry their arrival time (``received_at``). A run takes the
rows that arrived after the last committed point, up to a fixed upper
bound chosen before the run reads anything, and writes them to a folder
of its own; only then is the run committed in a small commit log. A run
stopped before its commit leaves a folder that readers ignore and the
next attempt of that run replaces, so no row is lost or repeated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterline.operators import rules
from meterline.schema import SILVER_COLUMNS
from meterline.sources.tables import list_folder

ARRIVAL = "received_at"


#: Arrival bounds are microseconds since 1970, which no time zone can shift.
COMMIT_SCHEMA = "run int, upper long, rows long, live array<struct<run: int, rows: long>>"


@dataclass(frozen=True)
class Commit:
    """The last committed run: how far arrivals were taken, and the run folders that make up the table."""

    run: int = 0
    upper: int | None = None
    live: tuple[tuple[int, int], ...] = ()  # (run, rows), oldest first


def committed_runs(spark: SparkSession, root: str) -> list[int]:
    """Committed run numbers, from the commit log's folder names (no Spark job)."""
    names = list_folder(spark, f"{root}/_commits")
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("run="))


def last_commit(spark: SparkSession, root: str) -> Commit:
    runs = committed_runs(spark, root)
    if not runs:
        return Commit()
    row = spark.read.schema(COMMIT_SCHEMA).parquet(f"{root}/_commits/run={runs[-1]}").first()
    return Commit(runs[-1], row["upper"], tuple((r["run"], r["rows"]) for r in row["live"]))


def commit_run(spark: SparkSession, root: str, entry: Commit, rows: int) -> None:
    """Make ``entry`` the state that readers see."""
    df = spark.createDataFrame([(entry.run, entry.upper, rows, list(entry.live))], COMMIT_SCHEMA)
    df.coalesce(1).write.mode("overwrite").parquet(f"{root}/_commits/run={entry.run}")


def write_run(df: DataFrame, root: str, run: int) -> int:
    """Write a run's folder, replacing what a stopped attempt left there; the number of rows."""
    counted = Observation(f"run-{run}")
    df.observe(counted, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(f"{root}/data/run={run}")
    return counted.get["rows"]


def read_runs(spark: SparkSession, root: str, runs: list[int]) -> DataFrame:
    """The rows of some run folders, with their number in ``run``."""
    return spark.read.option("basePath", f"{root}/data").parquet(*(f"{root}/data/run={r}" for r in runs))


def _instant(micros: int):
    return F.timestamp_micros(F.lit(micros))


def arrivals_after(landed: DataFrame, lower: int | None, upper: int) -> DataFrame:
    """Rows that arrived after ``lower`` (None: ever) and up to ``upper``, in microseconds."""
    cond = F.col(ARRIVAL) <= _instant(upper)
    if lower is not None:
        cond = cond & (F.col(ARRIVAL) > _instant(lower))
    return landed.where(cond)


def run_silver_increment(spark: SparkSession, landed: DataFrame, root: str, upper=None,
                         commit: bool = True) -> int:
    """Clean the rows that arrived after the committed point (up to ``upper``) into Silver.

    Rows that share the committed point's arrival time but landed after its run are taken too:
    of that one instant, the landed rows are compared with the stored ones.
    Appends one run folder and records the new committed point; returns the
    number of rows appended. ``commit=False`` writes without committing, as
    a run stopped before its commit would.
    """
    last = last_commit(spark, root)
    lower = last.upper
    if upper is None:
        pending = landed if lower is None else landed.where(F.col(ARRIVAL) > _instant(lower))
        upper = pending.agg(F.unix_micros(F.max(ARRIVAL))).first()[0]
        if upper is None:
            upper = 0 if lower is None else lower
    clean = lambda rows: rules.clean_trips(rows, strict=True, keep=(ARRIVAL,))
    batch = clean(arrivals_after(landed, lower, upper))
    if lower is not None:
        at_bound = F.col(ARRIVAL) == _instant(lower)
        stored = read_committed(spark, root, batch.columns).where(at_bound)
        batch = batch.unionByName(clean(landed.where(at_bound)).exceptAll(stored))
    rows = write_run(batch, root, last.run + 1)
    if commit:
        commit_run(spark, root, Commit(last.run + 1, upper, (*last.live, (last.run + 1, rows))), rows)
    return rows


def read_committed(spark: SparkSession, root: str, columns=None) -> DataFrame:
    """The stored table as of the last commit; other run folders are ignored."""
    data = read_runs(spark, root, [run for run, _ in last_commit(spark, root).live]).drop("run")
    return data if columns is None else data.select(*columns)


def split_points(landed: DataFrame, runs: int) -> list[int]:
    """Upper bounds, in microseconds, cutting the arrival span into ``runs`` equal time ranges."""
    lo, hi = landed.agg(F.unix_micros(F.min(ARRIVAL)), F.unix_micros(F.max(ARRIVAL))).first()
    if lo is None:
        return []
    return [lo + (hi - lo) * (i + 1) // runs for i in range(runs - 1)] + [hi]


def catch_up(spark: SparkSession, landed: DataFrame, root: str, runs: int = 3) -> DataFrame:
    """Process everything landed in ``runs`` increments and return the committed Silver."""
    for upper in split_points(landed, runs) or [0]:  # an empty table gives an empty Silver
        run_silver_increment(spark, landed, root, upper)
    return read_committed(spark, root, [*SILVER_COLUMNS, ARRIVAL])
