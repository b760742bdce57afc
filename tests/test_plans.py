"""Physical plan properties that keep the jobs fast at scale."""

import datetime as dt

from meterline.operators import metrics, serving
from meterline.plans import jobs, layers


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_has_no_shuffle_and_no_python(spark, data_dir):
    plan = _plan(jobs.strict_silver(spark, data_dir))
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(id)" in plan


def test_gold_grains_share_one_shuffle(spark, data_dir):
    plan = _plan(metrics.gold_grain_sets(jobs.strict_silver(spark, data_dir)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Expand" in plan


def test_daily_slice_pushes_date_bounds_into_the_scan(spark, data_dir, scratch):
    path = f"{scratch}/daily"
    layers.overwrite_layer(jobs.daily_metrics(spark, data_dir), path)
    daily = spark.read.parquet(path)
    plan = _plan(serving.daily_slice(daily, dt.date(2026, 2, 1), dt.date(2026, 2, 28)))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    assert "GreaterThanOrEqual(pickup_date,2026-02-01)" in pushed
    assert "2026-02-28" in plan


def test_measure_reads_prune_columns(spark, data_dir):
    plan = _plan(jobs.vendor_metrics(spark, data_dir))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "store_and_fwd_flag" not in scan and "source_file" not in scan


def test_keyed_reductions_aggregate_before_the_shuffle(spark, data_dir):
    from meterline.operators import dedup, profiling

    landed = jobs.landed_trips(spark, data_dir)
    for df, partial in [
        (dedup.latest_per_key(landed), "partial_max("),
        (dedup.earliest_per_key(landed), "partial_min("),
        (profiling.key_uniqueness(landed), "partial_count"),
        (dedup.duplicate_id_report(landed), "partial_count"),
    ]:
        plan = _plan(df)
        assert partial in plan
        assert "collect_list" not in plan and "collect_set" not in plan


READ_ONLY_JOBS = [
    "daily_metrics", "date_hour_metrics", "vendor_day_metrics", "cleaning_funnel", "rule_violation_counts",
    "key_uniqueness", "value_frequencies", "column_summary", "longest_trips", "null_counts", "landing_file_audit",
    "duplicate_id_report", "exact_duplicate_removal", "duration_clock_disagreement", "demand_heatmap",
    "vendor_table", "weighted_mean", "hour_profile", "approx_duration_quantiles", "approx_median_speed_by_hour",
    "network_kpis", "vendor_kpis", "daily_slice", "missing_columns", "has_nulls", "quality_threshold_gate",
]


def test_read_only_jobs_stay_in_the_jvm(spark, data_dir):
    for name in READ_ONLY_JOBS:
        plan = _plan(getattr(jobs, name)(spark, data_dir))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_gold_checks_need_no_join(spark, data_dir):
    from meterline.operators import checks

    silver = jobs.strict_silver(spark, data_dir)
    golds = {g: metrics.grain_metrics(silver, g) for g in ("daily", "date_hour", "vendor")}
    for df in (checks.reconcile_totals(silver, golds),
               checks.verify_gold(silver, golds["daily"], golds["date_hour"], golds["vendor"])):
        plan = _plan(df)
        assert "Join" not in plan and "CartesianProduct" not in plan
