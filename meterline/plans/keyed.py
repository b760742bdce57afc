"""Stored tables with one row per key, kept current by small batches of changes.

A batch is stored on its own and merged with the rest on reading, so its cost depends on its size
and not on the table's. Batches are folded together once the newer ones have grown to half the
size of an older one: a table then consists of few folders, each at least twice the size of the
next, and a row is rewritten only about once each time the table doubles. Commits work as in
``incremental``: a stopped run leaves nothing that readers see, and folders that were folded stay
readable for queries that have begun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.operators import dedup
from meterline.plans.incremental import ARRIVAL, Commit, arrivals_after, commit_run, last_commit, read_runs, split_points, write_run

#: Which of a key's rows is the current one: the greatest in these columns.
BY_ARRIVAL = (ARRIVAL, "source_file")
#: For rows that replace whatever was there before.
BY_RUN = ("run",)


def upsert(spark: SparkSession, changes: DataFrame, root: str, key: str = "id", order: tuple[str, ...] = BY_ARRIVAL) -> int:
    """Store a batch of changes: keys are replaced when newer and inserted when new, never deleted.

    Rows without a key are dropped; a batch without rows leaves no commit. Returns the number of rows
    written, foldings not counted.
    """
    last = last_commit(spark, root)
    within = [c for c in order if c != "run"]
    rows = write_run(dedup.latest_per_key(changes, key, within), root, last.run + 1)
    if rows or not last.live:
        commit_run(spark, root, Commit(last.run + 1, last.upper, (*last.live, (last.run + 1, rows))), rows)
        fold(spark, root, key, order)
    return rows


def fold(spark: SparkSession, root: str, key: str, order: tuple[str, ...] = BY_ARRIVAL) -> None:
    """Fold the newest folders into one while they hold at least half as many rows as the one before."""
    last = last_commit(spark, root)
    taken, newer = 0, 0
    for _, rows in reversed(last.live):
        if taken and rows > 2 * newer:
            break
        taken, newer = taken + 1, newer + rows
    if taken < 2:
        return
    kept, folded = last.live[:-taken], [run for run, _ in last.live[-taken:]]
    merged = dedup.latest_per_key(read_runs(spark, root, folded), key, order).drop("run")
    rows = write_run(merged, root, last.run + 1)
    commit_run(spark, root, Commit(last.run + 1, last.upper, (*kept, (last.run + 1, rows))), rows)


def read_latest(spark: SparkSession, root: str, key: str = "id", order: tuple[str, ...] = BY_ARRIVAL) -> DataFrame:
    """The table: the current row of every key. It must hold at least one commit."""
    runs = [run for run, _ in last_commit(spark, root).live]
    rows = read_runs(spark, root, runs)
    return (rows if len(runs) == 1 else dedup.latest_per_key(rows, key, order)).drop("run")


def upsert_in_arrival_runs(spark: SparkSession, landed: DataFrame, root: str, runs: int = 3) -> DataFrame:
    """Merge landed rows into the table of latest versions in ``runs`` arrival-time batches; return it."""
    lower = None
    for upper in split_points(landed, runs):
        upsert(spark, arrivals_after(landed, lower, upper), root)
        lower = upper
    return landed.limit(0) if lower is None else read_latest(spark, root).select(*landed.columns)
