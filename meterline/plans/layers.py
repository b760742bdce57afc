"""The batch layers: Bronze, Silver and Gold, each written as Parquet and read back.

Each layer is written once and later stages read the stored layer, so a
run scans the raw input once and a lost executor recomputes from the
last stored layer rather than from the raw files.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterline.operators import checks, metrics, profiling, rules
from meterline.schema import RAW_COLUMNS, RAW_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA, require_columns
from meterline.sources.csv import read_trip_csv
from meterline.sources.tables import overwrite_layer, read_layer
from meterline.sources.workspace import checkpoint_root


log = logging.getLogger(__name__)


@dataclass
class LayerRun:
    """Where a layer was written and the row counts observed while writing it."""

    path: str
    counts: dict[str, int] = field(default_factory=dict)


def _observed(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def write_bronze(raw: DataFrame, path: str) -> LayerRun:
    """Store raw trips unfiltered with the eleven raw columns, replacing the previous Bronze."""
    df, obs = _observed(raw.select(*RAW_COLUMNS), "bronze")
    overwrite_layer(df, path)
    run = LayerRun(path, {"bronze_rows": obs.get["rows"]})
    log.info("Bronze at %s: %d rows", path, run.counts["bronze_rows"])
    return run


def ingest_csv(spark: SparkSession, csv_path, bronze_path: str) -> LayerRun:
    """CSV exports to Bronze; the row count is observed on the write."""
    return write_bronze(read_trip_csv(spark, csv_path), bronze_path)


def write_silver(bronze: DataFrame, path: str, strict: bool = True,
                 partition_by: list[str] | None = None) -> LayerRun:
    """Clean Bronze into Silver and store it, counting rows after each filter stage.

    Stops before any work when a required column is missing. The counts
    are observed during the single write job.
    """
    require_columns(bronze)
    stage_rules = rules.silver_rules(strict=strict, on_raw=False)
    df, o_in = _observed(bronze, "silver_input")
    observations = {"bronze_rows": o_in}
    for stage, label in (("completeness", "after_completeness"), ("rules", "after_rules")):
        df = df.where(rules.passes_all([r for r in stage_rules if r.stage == stage]))
        df, observations[label] = _observed(df, label)
    df = rules.add_trip_features(df).where(
        rules.passes_all([r for r in stage_rules if r.stage == "plausibility"])
    ).select(*SILVER_COLUMNS)
    df, observations["silver_rows"] = _observed(df, "silver_rows")
    if partition_by:
        # Rebalance lets adaptive execution split a hot date across tasks and
        # merge small ones, so each stored partition gets a few right-sized files.
        df = df.hint("rebalance", *partition_by)
    overwrite_layer(df, path, partition_by)
    counts = {k: o.get["rows"] for k, o in observations.items()}
    counts["removed_rows"] = counts["bronze_rows"] - counts["silver_rows"]
    log.info("Silver at %s: %s", path, counts)
    return LayerRun(path, counts)


def write_gold(silver: DataFrame, root: str, grains=metrics.GOLD_GRAINS) -> dict[str, str]:
    """Aggregate every Gold grain in one pass and store each as its own table.

    The grouping-sets aggregate is checkpointed once; Gold is small, so the
    per-grain writes then read the checkpoint instead of Silver again.
    """
    checkpoint_root(silver.sparkSession)
    combined = metrics.gold_grain_sets(silver, list(grains)).checkpoint(eager=True)
    paths = {}
    for g in grains:
        paths[g] = f"{root}/{g}"
        overwrite_layer(metrics.split_grain(combined, g), paths[g])
    return paths


def read_gold(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    return {g: read_layer(spark, p, metrics.grain_schema(g)) for g, p in paths.items()}


def gold_union(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Stored Gold tables as one frame: ``grain``, every key (null where unused), measures."""
    parts = []
    for g, p in paths.items():
        df = read_layer(spark, p, metrics.grain_schema(g))
        keys = {k: (F.col(k) if k in df.columns else F.lit(None)) for k in metrics.GOLD_KEYS}
        parts.append(
            df.select(
                F.lit(g).alias("grain"),
                keys["pickup_date"].cast("date").alias("pickup_date"),
                keys["pickup_hour"].cast("int").alias("pickup_hour"),
                keys["vendor_id"].cast("int").alias("vendor_id"),
                *[c for c in df.columns if c not in metrics.GOLD_KEYS],
            )
        )
    return reduce(DataFrame.unionByName, parts)


@dataclass
class FlowResult:
    bronze: LayerRun
    silver: LayerRun
    gold: dict[str, str]
    bronze_profile: list
    silver_profile: list
    report_path: str
    passed: bool


class VerificationFailed(RuntimeError):
    pass


class QualityGateFailed(RuntimeError):
    """Silver rejected a larger ``share`` of its input than allowed."""

    def __init__(self, share: float, limit: float):
        super().__init__(f"rejected share {share:.4f} exceeds {limit}")
        self.share = share


def check_reject_share(silver: LayerRun, max_reject_share: float) -> float:
    """Stop the run when Silver rejected more than ``max_reject_share`` of its input.

    Uses the counts observed while Silver was written, so it costs no job.
    """
    total = silver.counts["bronze_rows"]
    share = silver.counts["removed_rows"] / total if total else 0.0
    if share > max_reject_share:
        raise QualityGateFailed(share, max_reject_share)
    return share


def run_flow(spark: SparkSession, csv_path, out_root: str, raise_on_failure: bool = True,
             max_reject_share: float | None = None) -> FlowResult:
    """CSV exports to Bronze, strict Silver and Gold, then Gold verification.

    Each stage reads the layer the previous one stored. With
    ``max_reject_share`` the run stops before Gold when Silver rejected a
    larger share of Bronze. The verification report is written before the
    run fails on any failed check.
    """
    bronze = ingest_csv(spark, csv_path, f"{out_root}/bronze")
    bronze_df = read_layer(spark, bronze.path, RAW_SCHEMA)
    silver = write_silver(bronze_df, f"{out_root}/silver")
    if max_reject_share is not None:
        check_reject_share(silver, max_reject_share)
    silver_df = read_layer(spark, silver.path, SILVER_SCHEMA)
    gold = write_gold(silver_df, f"{out_root}/gold", ["daily", "date_hour", "vendor"])
    g = read_gold(spark, gold)
    report = checks.verify_gold(silver_df, g["daily"], g["date_hour"], g["vendor"])
    report_path = f"{out_root}/verification"
    overwrite_layer(report.coalesce(1), report_path)
    stored = read_layer(spark, report_path)
    passed = checks.verdict(stored)
    # The profiles are a few rows each (one per column); collecting them records
    # the layer shapes with the run.
    result = FlowResult(
        bronze, silver, gold,
        profiling.layer_profile(bronze_df).collect(), profiling.layer_profile(silver_df).collect(),
        report_path, passed,
    )
    if raise_on_failure and not passed:
        raise VerificationFailed(f"Gold verification failed; report at {report_path}")
    return result
