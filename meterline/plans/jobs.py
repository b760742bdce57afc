"""Jobs over a data folder of trip tables.

Each job takes a SparkSession and the folder holding ``trip_records``,
``trip_lines`` and ``trip_requests`` as Parquet, and returns a DataFrame.
Read-only jobs stay lazy; jobs that store layers return what they stored,
read back. They replace the layer at ``out``, or without it write to a new
folder under the session's checkpoint folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators import checks, dedup, demand, metrics, profiling, rules, serving
from meterline.plans import layers
from meterline.schema import LANDING_COLUMNS, RAW_COLUMNS, RAW_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA
from meterline.sources.tables import TRIP_LINES, TRIP_RECORDS, TRIP_REQUESTS, read_layer, read_table
from meterline.sources.workspace import new_output_dir


def landed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed trip rows of the data folder, unfiltered."""
    return read_table(spark, data_dir, TRIP_RECORDS)


def strict_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict Silver computed from the landed rows (lazy; nothing is stored)."""
    return rules.clean_trips(landed_trips(spark, data_dir), strict=True)


def _grain(spark, data_dir, grain):
    return metrics.grain_metrics(strict_silver(spark, data_dir), grain)


# Gold measures at each grain, computed from strict Silver.

def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five trip measures per pickup date: the flagship Gold table."""
    return _grain(spark, data_dir, "daily")


def date_hour_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five trip measures per pickup date and hour, the hourly Gold table."""
    return _grain(spark, data_dir, "date_hour")


def hour_of_day_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five trip measures per hour of day across all dates."""
    return _grain(spark, data_dir, "hour_of_day")


def vendor_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five trip measures per fleet vendor across all dates."""
    return _grain(spark, data_dir, "vendor")


def vendor_day_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five trip measures per vendor and pickup date."""
    return _grain(spark, data_dir, "vendor_day")


def weekday_hour_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five trip measures per day of week (1 = Sunday) and hour: a weekly demand profile."""
    return _grain(spark, data_dir, "weekday_hour")


def monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five trip measures per pickup month."""
    return _grain(spark, data_dir, "monthly")


def vendor_hour_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five measures per vendor and hour of day: each fleet's daily demand profile."""
    return _grain(spark, data_dir, "vendor_hour")


def ordered_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily Gold sorted ascending by date, the order consumers read it in."""
    return metrics.ordered(daily_metrics(spark, data_dir), ["pickup_date"])


# Layers.

def bronze_snapshot(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Landed rows stored as Bronze (eleven raw columns, unfiltered), replacing any earlier copy."""
    out = out or new_output_dir(spark, "bronze")
    run = layers.write_bronze(landed_trips(spark, data_dir), out)
    return read_layer(spark, run.path, RAW_SCHEMA)


def silver_trips(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Strict Silver stored as Parquet; the rows after each cleaning stage are observed and logged."""
    out = out or new_output_dir(spark, "silver")
    run = layers.write_silver(landed_trips(spark, data_dir), out, strict=True)
    return read_layer(spark, run.path, SILVER_SCHEMA)


def silver_trips_lenient(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Lenient Silver (no positive-vendor rule) stored as Parquet."""
    out = out or new_output_dir(spark, "silver-lenient")
    run = layers.write_silver(landed_trips(spark, data_dir), out, strict=False)
    return read_layer(spark, run.path, SILVER_SCHEMA)


def silver_partitioned_by_date(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Silver stored with one folder per pickup date; rows per stored partition."""
    out = out or new_output_dir(spark, "silver-by-date")
    run = layers.write_silver(landed_trips(spark, data_dir), out, strict=True, partition_by=["pickup_date"])
    stored = read_layer(spark, run.path)
    return stored.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("row_count"))


def gold_tables(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Daily, date-and-hour, hour-of-day and vendor Gold stored as separate tables, returned as one frame."""
    out = out or new_output_dir(spark, "gold")
    paths = layers.write_gold(strict_silver(spark, data_dir), out)
    return layers.gold_union(spark, paths)


def _stored_gold(spark, data_dir, grains=("daily", "date_hour", "vendor")):
    """Store strict Silver, then Gold built from the stored Silver.

    The raw rows are scanned once; the checks then count stored Silver (from
    Parquet metadata) and read stored Gold.
    """
    out = new_output_dir(spark, "layers")
    run = layers.write_silver(landed_trips(spark, data_dir), f"{out}/silver", strict=True)
    silver = read_layer(spark, run.path, SILVER_SCHEMA)
    paths = layers.write_gold(silver, f"{out}/gold", list(grains))
    return silver, layers.read_gold(spark, paths)


# Quality checks and reconciliation.

def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows surviving each cleaning stage from Bronze to strict Silver, in one pass."""
    return rules.cleaning_funnel(landed_trips(spark, data_dir))


def rule_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each cleaning rule, each rule counted on its own."""
    return rules.rule_violation_counts(landed_trips(spark, data_dir))


def rejected_trip_quarantine(spark: SparkSession, data_dir: str, out: str | None = None, silver: str | None = None) -> DataFrame:
    """Rejected rows with their first broken rule, stored at ``out``, and strict Silver beside them.

    Silver goes to ``silver``, by default ``out`` with ``-silver`` added. Rows per reject reason are
    logged from the stored table.
    """
    out = (out or new_output_dir(spark, "quarantine")).rstrip("/")
    landed = landed_trips(spark, data_dir)
    layers.write_silver(landed, silver or f"{out}-silver")
    layers.overwrite_layer(rules.reject_reasons(landed), out)
    stored = read_layer(spark, out)
    per_reason = {r["reject_reason"]: r["count"] for r in stored.groupBy("reject_reason").count().collect()}
    layers.log.info("quarantine at %s: %s", out, per_reason)
    return stored


def quality_threshold_gate(spark: SparkSession, data_dir: str, max_reject_share: float = 0.10, out: str | None = None) -> DataFrame:
    """Load the landed rows up to Gold, but stop before Gold if Silver rejects too large a share of them.

    Silver is stored under ``out``, and Gold beside it only if the share stays within
    ``max_reject_share``. The one row returned tells the counts and whether the load passed.
    """
    out = out or new_output_dir(spark, "gated-load")
    silver = layers.write_silver(landed_trips(spark, data_dir), f"{out}/silver")
    passed = True
    try:
        share = layers.check_reject_share(silver, max_reject_share)
    except layers.QualityGateFailed as failure:
        share, passed = failure.share, False
        layers.log.error("no Gold written: %s", failure)
    if passed:
        layers.write_gold(read_layer(spark, silver.path, SILVER_SCHEMA), f"{out}/gold")
    row = (silver.counts["bronze_rows"], silver.counts["removed_rows"], share, float(max_reject_share), passed)
    return spark.createDataFrame([row], "input_rows long, rejected_rows long, reject_share double, max_reject_share double, passed boolean")


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each stored Gold table's trip total equals the Silver row count."""
    silver, gold = _stored_gold(spark, data_dir)
    return checks.reconcile_totals(silver, gold)


def verify_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven checks of stored Gold against Silver.

    Reconciliation, invalid or null measures and nulls on each table, hours
    on hourly Gold and vendors on vendor Gold. The report is stored, and the verdict, which takes
    all checks, is logged.
    """
    silver, gold = _stored_gold(spark, data_dir)
    out = new_output_dir(spark, "gold-verification")
    layers.overwrite_layer(checks.verify_gold(silver, gold["daily"], gold["date_hour"], gold["vendor"]), out)
    report = read_layer(spark, out)
    layers.log.log(*((logging.INFO, "Gold passed verification") if checks.verdict(report) else (logging.ERROR, "Gold failed verification: %s", out)))
    return report


def verify_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored strict Silver profiled; a sample is shown first.

    One row per column: position, name and type, with the row count.
    """
    silver = silver_trips(spark, data_dir)
    silver.show(10, truncate=False)
    return profiling.layer_profile(silver)


def missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required trip columns each input table lacks, in required order."""
    tables = {name: read_table(spark, data_dir, name).columns for name in (TRIP_RECORDS, TRIP_REQUESTS)}
    return checks.missing_columns(spark, tables)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls in every column of the landed rows (NaN is a value)."""
    return checks.null_counts(landed_trips(spark, data_dir))


def has_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each input table holds any null at all."""
    parts = [checks.has_nulls(read_table(spark, data_dir, t), t) for t in (TRIP_RECORDS, TRIP_LINES, TRIP_REQUESTS)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def invalid_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows whose vendor id is missing, zero or negative."""
    return checks.invalid_vendors(landed_trips(spark, data_dir))


def null_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows whose vendor id is missing."""
    return checks.null_vendors(landed_trips(spark, data_dir))


def nonpositive_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows whose reported duration is zero or negative."""
    return checks.nonpositive_durations(landed_trips(spark, data_dir))


# Exploration and profiling of the raw rows.

def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed row count against distinct trip ids (null counted once), exposing repeated ids."""
    return profiling.key_uniqueness(landed_trips(spark, data_dir))


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows per passenger count, the null group first."""
    return profiling.value_frequencies(landed_trips(spark, data_dir))


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed summary of the reported duration: count, mean, sample deviation, min and max."""
    return profiling.column_summary(landed_trips(spark, data_dir))


def longest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 landed trips with the longest reported duration, to inspect stuck meters."""
    return profiling.longest_trips(landed_trips(spark, data_dir))


def layer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed table profiled: each column's position, name and type with the row count."""
    return profiling.layer_profile(landed_trips(spark, data_dir))


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct ids, null ids and arrival span per landing file."""
    return profiling.landing_file_audit(landed_trips(spark, data_dir))


def duration_clock_disagreement(spark: SparkSession, data_dir: str, tolerance_sec: int = 60) -> DataFrame:
    """Trips whose reported duration differs from the clock gap by more than ``tolerance_sec``."""
    return profiling.duration_clock_disagreement(landed_trips(spark, data_dir), tolerance_sec)


# Repeats.

def exact_duplicate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows with repeated deliveries collapsed to one copy."""
    return dedup.exact_duplicates_removed(landed_trips(spark, data_dir).select(*LANDING_COLUMNS))


def duplicate_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip ids landed more than once, with row and version counts and arrival span."""
    return dedup.duplicate_id_report(landed_trips(spark, data_dir))


def latest_trip_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows upserted, in arrival-time batches, into a keyed table of latest versions."""
    from meterline.plans import keyed

    out = new_output_dir(spark, "latest-by-id")
    return keyed.upsert_in_arrival_runs(spark, landed_trips(spark, data_dir), out)


def incremental_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver maintained in runs over arrival-time ranges, then read back whole."""
    from meterline.plans import incremental

    out = new_output_dir(spark, "silver-incremental")
    return incremental.catch_up(spark, landed_trips(spark, data_dir), out, runs=3)


def recall_arrivals(spark: SparkSession, data_dir: str, recall_from="2026-03-10 00:00", recall_to="2026-03-11 00:00") -> DataFrame:
    """Silver and daily Gold stored from the landed rows, then one arrival window withdrawn from both.

    One row per pickup date that lost trips, with the number removed and the measures of the rest.
    """
    from meterline.plans import incremental, recall

    out = new_output_dir(spark, "recall")
    incremental.catch_up(spark, landed_trips(spark, data_dir), f"{out}/silver")
    recall.store_daily_gold(spark, f"{out}/silver", f"{out}/daily")
    return recall.recall_arrivals(spark, f"{out}/silver", f"{out}/daily", recall_from, recall_to, f"{out}/report")


def corrected_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily measures with every trip counted once, in its latest valid version, beside the count with repeats."""
    from meterline.plans import corrections

    silver = rules.clean_trips(landed_trips(spark, data_dir), keep=("source_file", "received_at"))
    return corrections.corrected_in_arrival_runs(spark, silver, new_output_dir(spark, "corrected-daily"))


# Demand.

def peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most trips each vendor has under way at once per day: no smaller fleet could have served them."""
    silver = rules.clean_trips(landed_trips(spark, data_dir), keep=("source_file", "received_at"))
    return demand.peak_trips_under_way(dedup.latest_per_key(silver.select("id", "vendor_id", "pickup_datetime", "dropoff_datetime", "source_file", "received_at")))


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips between map cells with their usual duration and distance, to see where empty taxis are needed."""
    return demand.origin_destination_flows(strict_silver(spark, data_dir))


def _gold_table(spark, data_dir, grain):
    paths = layers.write_gold(strict_silver(spark, data_dir), new_output_dir(spark, "gold"), [grain])
    return layers.read_gold(spark, paths)[grain]


def vendor_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendors and dates whose trips break from recent weeks: a feed that falls silent or delivers twice."""
    return demand.volume_alerts(_gold_table(spark, data_dir, "vendor_day"))


def hourly_demand_forecast(spark: SparkSession, data_dir: str, horizon_days: int = 7) -> DataFrame:
    """Expected trips for each hour of the coming days, to plan how many drivers each hour needs."""
    return demand.forecast_demand(_gold_table(spark, data_dir, "date_hour"), horizon_days)


# Serving views over Gold.

def dashboard_page(spark: SparkSession, data_dir: str, start_date=None, end_date=None, vendor_key: str = "ALL",
                   gold: str | None = None) -> DataFrame:
    """Everything the dashboard shows for one date range and vendor choice, read from stored Gold.

    ``gold`` names the folder where an earlier ``gold_tables`` run stored its tables; the trips are
    not read then. Without it Gold is built first.
    """
    if gold is None:
        gold = new_output_dir(spark, "gold")
        gold_tables(spark, data_dir, gold)
    tables = layers.read_gold(spark, {grain: f"{gold}/{grain}" for grain in ("daily", "date_hour", "vendor")})
    return serving.dashboard_page(tables, start_date, end_date, vendor_key)


def demand_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per date and hour pivoted to 24 zero-filled hour columns."""
    return serving.demand_heatmap(date_hour_metrics(spark, data_dir))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest pickup date of daily Gold, the default range of date filters."""
    return serving.date_bounds(daily_metrics(spark, data_dir))


def vendor_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor filter choices: text keys of the smallest vendor ids in natural order, with their count."""
    return serving.vendor_keys(vendor_metrics(spark, data_dir))


def vendor_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled, zero-filled vendor Gold in natural key order."""
    return serving.vendor_table(vendor_metrics(spark, data_dir))


def vendor_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical text key and display label of every vendor."""
    return serving.vendor_labels(vendor_metrics(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 500 rows of hourly Gold in key order."""
    return serving.preview(date_hour_metrics(spark, data_dir), ["pickup_date", "pickup_hour"])


def period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display labels of hourly Gold periods: dates as YYYY-MM-DD, hours as HH:00."""
    return serving.period_labels(date_hour_metrics(spark, data_dir))


def weighted_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall averages recombined from daily averages, weighted by trips."""
    return serving.weighted_means(daily_metrics(spark, data_dir))


def daily_slice(spark: SparkSession, data_dir: str, start_date=None, end_date=None,
                single_day: bool = False) -> DataFrame:
    """Daily Gold within an inclusive date range, zero-filled, in date order."""
    return serving.daily_slice(daily_metrics(spark, data_dir), start_date, end_date, single_day)


def hourly_slice(spark: SparkSession, data_dir: str, start_date=None, end_date=None,
                 single_day: bool = False) -> DataFrame:
    """Hourly Gold within an inclusive date range, in date and hour order."""
    return serving.hourly_slice(date_hour_metrics(spark, data_dir), start_date, end_date, single_day)


def vendor_slice(spark: SparkSession, data_dir: str, vendor_key: str = "1") -> DataFrame:
    """Vendor Gold rows for one vendor key, or all of them for ``ALL``."""
    return serving.vendor_slice(vendor_metrics(spark, data_dir), vendor_key)


def network_kpis(spark: SparkSession, data_dir: str, start_date=None, end_date=None,
                 single_day: bool = False) -> DataFrame:
    """Headline KPIs over a date range: totals and trip-weighted averages."""
    return serving.network_kpis(daily_metrics(spark, data_dir), start_date, end_date, single_day)


def vendor_kpis(spark: SparkSession, data_dir: str, vendor_key: str = "1") -> DataFrame:
    """The five headline KPIs of one vendor."""
    return serving.vendor_kpis(vendor_metrics(spark, data_dir), vendor_key)


def hour_profile(spark: SparkSession, data_dir: str, start_date=None, end_date=None,
                 single_day: bool = False) -> DataFrame:
    """A date range of hourly Gold rolled up to a 24-hour profile."""
    return serving.hour_profile(date_hour_metrics(spark, data_dir), start_date, end_date, single_day)


# Estimates and models.

def approx_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct trip ids (HyperLogLog, 1% relative error)."""
    from meterline.operators import estimates

    return estimates.approx_distinct(landed_trips(spark, data_dir), "id")


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate duration quartiles and upper percentiles over strict Silver."""
    from meterline.operators import estimates

    return estimates.approx_quantiles(strict_silver(spark, data_dir), "trip_duration", value_name="duration_sec")


def approx_median_speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median trip speed per hour of day over strict Silver."""
    from meterline.operators import estimates

    return estimates.approx_median_by(strict_silver(spark, data_dir), "pickup_hour", "trip_speed_kmh",
                                      value_name="median_speed_kmh")


def pickup_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight pickup hot spots by k-means over strict Silver pickup positions."""
    from meterline.operators import clustering

    return clustering.pickup_hotspots(strict_silver(spark, data_dir), k=8)


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on strict Silver and time every pending request."""
    from meterline.operators import duration_model

    model = duration_model.fit_duration_model(strict_silver(spark, data_dir))
    return duration_model.predict_durations(model, read_table(spark, data_dir, TRIP_REQUESTS))


# Single cleaning steps over the landed rows, each on its own.

def _raw(spark, data_dir):
    return landed_trips(spark, data_dir).select(*RAW_COLUMNS)


def _rule(name, strict=True):
    return [r for r in rules.silver_rules(strict=strict) if r.name == name]


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows with every required column present and no NaN coordinate."""
    return _raw(spark, data_dir).where(rules.passing_sql(_rule("missing_required")))


def business_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows passing the vendor, passenger, duration, coordinate and chronology rules."""
    chosen = [r for r in rules.silver_rules(strict=True) if r.stage == "rules"]
    return _raw(spark, data_dir).where(rules.passing_sql(chosen))


def measure_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows with passengers in (0, 8] and duration in (0, 86400] seconds."""
    return _raw(spark, data_dir).where(rules.passing_sql(_rule("passenger_range") + _rule("duration_range")))


def coordinate_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows whose latitudes and longitudes are within their ranges."""
    return _raw(spark, data_dir).where(rules.passing_sql(_rule("coordinate_range")))


def chronology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows whose dropoff comes strictly after pickup."""
    return _raw(spark, data_dir).where(rules.passing_sql(_rule("chronology")))


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row in the 17-column Silver layout: raw fields plus distance,
    speed and calendar fields, unfiltered."""
    return rules.add_trip_features(_raw(spark, data_dir)).select(*SILVER_COLUMNS)


def plausible_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows with features whose distance and speed are plausible, no other rule applied."""
    return trip_features(spark, data_dir).where(rules.plausible_sql())
