"""Silver cleaning rules.

A rule is a name and a Spark SQL predicate that is true for rows that
pass. One ordered rule list drives the Silver filters, the cleaning
funnel, the per-rule violation report and the quarantine's reject
reason, so the four can never disagree. A null operand never passes.

Rules are SQL text so a conjunction of all of them becomes one Column
with one call; Catalyst plans it exactly as the equivalent Column tree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.calendar import time_feature_sql
from meterline.functions.geo import speed_sql, trip_distance_sql
from meterline.schema import COORDINATE_COLUMNS, RAW_COLUMNS, REQUIRED_COLUMNS, SILVER_COLUMNS, require_columns

# Bounds of the cleaning rules.
MAX_PASSENGERS = 8
MAX_DURATION_SEC = 86400
MAX_DISTANCE_KM = 500.0
MAX_SPEED_KMH = 200.0


@dataclass(frozen=True)
class Rule:
    name: str
    sql: str
    # Stage of the funnel the rule belongs to.
    stage: str

    @property
    def passes(self) -> Column:
        return F.expr(self.sql)


def _and(parts) -> str:
    return " AND ".join(f"({p})" for p in parts)


def complete_sql() -> str:
    """Every required column present and no coordinate NaN."""
    return _and([f"{c} IS NOT NULL" for c in REQUIRED_COLUMNS] + [f"NOT isnan({c})" for c in COORDINATE_COLUMNS])


def plausible_sql(distance: str = "trip_distance_km", speed: str = "trip_speed_kmh") -> str:
    """Distance in [0, 500] km and speed in [0, 200] km/h; NaN and null fail."""
    return (
        f"{distance} BETWEEN CAST(0 AS DOUBLE) AND CAST({MAX_DISTANCE_KM!r} AS DOUBLE) AND "
        f"{speed} BETWEEN CAST(0 AS DOUBLE) AND CAST({MAX_SPEED_KMH!r} AS DOUBLE)"
    )


def raw_plausible_sql() -> str:
    """``plausible_sql`` evaluated from the raw columns, for rows without features."""
    d = trip_distance_sql()
    return plausible_sql(d, speed_sql(d, "trip_duration"))


def plausible() -> Column:
    return F.expr(plausible_sql())


def silver_rules(strict: bool = True, on_raw: bool = True) -> list[Rule]:
    """The Silver rules in evaluation order.

    ``strict`` adds the positive-vendor rule. ``on_raw`` states the
    plausibility rule over raw columns, so the list applies to rows that do
    not yet carry distance and speed.
    """
    rules = [Rule("missing_required", complete_sql(), "completeness")]
    if strict:
        rules.append(Rule("nonpositive_vendor", "vendor_id > 0", "rules"))
    rules += [
        Rule("passenger_range", f"passenger_count > 0 AND passenger_count <= {MAX_PASSENGERS}", "rules"),
        Rule("duration_range", f"trip_duration > 0 AND trip_duration <= {MAX_DURATION_SEC}", "rules"),
        Rule(
            "coordinate_range",
            _and(
                [
                    "pickup_latitude BETWEEN -90.0D AND 90.0D",
                    "dropoff_latitude BETWEEN -90.0D AND 90.0D",
                    "pickup_longitude BETWEEN -180.0D AND 180.0D",
                    "dropoff_longitude BETWEEN -180.0D AND 180.0D",
                ]
            ),
            "rules",
        ),
        Rule("chronology", "dropoff_datetime > pickup_datetime", "rules"),
        Rule("implausible", raw_plausible_sql() if on_raw else plausible_sql(), "plausibility"),
    ]
    return rules


def passing_sql(rules: list[Rule]) -> str:
    """True when a row passes every rule; null (an unknown) when an operand is missing.

    Filters and ``count_if`` keep only true rows, so a null result fails the
    row, and the plain conjunction stays pushable into the Parquet scan.
    """
    return _and([r.sql for r in rules])


def passes_all(rules: list[Rule]) -> Column:
    return F.expr(passing_sql(rules))


def first_failed_rule_sql(rules: list[Rule]) -> str:
    """Name of the first rule a row breaks, or null when it passes them all."""
    branches = " ".join(f"WHEN NOT coalesce({r.sql}, false) THEN '{r.name}'" for r in rules)
    return f"CASE {branches} END"


def add_trip_features(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw columns plus distance, speed and pickup calendar fields (and any ``keep`` columns)."""
    with_distance = df.selectExpr(*RAW_COLUMNS, *keep, f"{trip_distance_sql()} AS trip_distance_km")
    derived = [f"{speed_sql('trip_distance_km', 'trip_duration')} AS trip_speed_kmh"]
    derived += [f"{sql} AS {name}" for name, sql in time_feature_sql().items()]
    return with_distance.selectExpr(*RAW_COLUMNS, "trip_distance_km", *derived, *keep)


def clean_trips(df: DataFrame, strict: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Silver: complete, valid and plausible trips with six derived columns.

    Fails before any work when a required column is missing. Filters come
    first so Catalyst pushes the null and range tests into the scan; the
    derived columns are computed only for rows that pass them. No shuffle.
    ``keep`` names extra input columns to carry after the Silver columns.
    """
    require_columns(df)
    rules = silver_rules(strict=strict, on_raw=False)
    early = [r for r in rules if r.stage != "plausibility"]
    late = [r for r in rules if r.stage == "plausibility"]
    kept = df.where(passing_sql(early))
    return add_trip_features(kept, keep).where(passing_sql(late)).select(*SILVER_COLUMNS, *keep)


def _stack(pairs: list[tuple[str, str]], names: tuple[str, str]) -> str:
    body = ", ".join(f"'{label}', {expr}" for label, expr in pairs)
    return f"stack({len(pairs)}, {body}) AS ({names[0]}, {names[1]})"


def rule_violation_counts(df: DataFrame, strict: bool = True) -> DataFrame:
    """Rows breaking each rule, counted independently, in one pass.

    Output: ``rule``, ``violations``.
    """
    rules = silver_rules(strict=strict)
    counts = df.selectExpr(
        *[f"CAST(count_if(NOT coalesce({r.sql}, false)) AS BIGINT) AS {r.name}" for r in rules]
    )
    return counts.selectExpr(_stack([(r.name, r.name) for r in rules], ("rule", "violations")))


def cleaning_funnel(df: DataFrame, strict: bool = True) -> DataFrame:
    """Rows at each cleaning stage, cumulatively, in one pass.

    Output: ``bronze_rows``, ``after_completeness``, ``after_rules``,
    ``silver_rows``, ``removed_rows``.
    """
    rules = silver_rules(strict=strict)
    completeness = passing_sql([r for r in rules if r.stage == "completeness"])
    valid = passing_sql([r for r in rules if r.stage != "plausibility"])
    silver = passing_sql(rules)
    out = df.selectExpr(
        "count(1) AS bronze_rows",
        f"CAST(count_if({completeness}) AS BIGINT) AS after_completeness",
        f"CAST(count_if({valid}) AS BIGINT) AS after_rules",
        f"CAST(count_if({silver}) AS BIGINT) AS silver_rows",
    )
    return out.selectExpr("*", "bronze_rows - silver_rows AS removed_rows")


def reject_reasons(df: DataFrame, strict: bool = True) -> DataFrame:
    """Rows strict Silver rejects, unchanged, with ``reject_reason`` = first broken rule."""
    rules = silver_rules(strict=strict)
    return df.selectExpr("*", f"{first_failed_rule_sql(rules)} AS reject_reason").where(
        "reject_reason IS NOT NULL"
    )


def reject_share(df: DataFrame, max_reject_share: float, strict: bool = True) -> DataFrame:
    """One row judging whether the rejected share of rows stays within a threshold.

    Output: ``input_rows``, ``rejected_rows``, ``reject_share``,
    ``max_reject_share``, ``passed``.
    """
    silver = passing_sql(silver_rules(strict=strict))
    limit = f"CAST({float(max_reject_share)!r} AS DOUBLE)"
    counts = df.selectExpr(
        "count(1) AS input_rows", f"CAST(count_if(NOT coalesce({silver}, false)) AS BIGINT) AS rejected_rows"
    )
    share = "CASE WHEN input_rows > 0 THEN CAST(rejected_rows AS DOUBLE) / input_rows ELSE CAST(0 AS DOUBLE) END"
    return counts.selectExpr(
        "input_rows", "rejected_rows", f"{share} AS reject_share", f"{limit} AS max_reject_share",
        f"{share} <= {limit} AS passed",
    )
