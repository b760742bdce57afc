"""CSV exports written by the test, with odd lines, read back as Bronze."""

import datetime as dt
import os

from pyspark.sql import functions as F

from meterline.operators.quarantine import split_lines
from meterline.plans import ingest
from meterline.sources.csv import read_numbered_lines, read_trip_csv

HEADER = ("id,vendor_id,pickup_datetime,dropoff_datetime,passenger_count,pickup_longitude,pickup_latitude,"
          "dropoff_longitude,dropoff_latitude,store_and_fwd_flag,trip_duration")
GOOD = "id1,1,2026-01-01 10:00:00,2026-01-01 10:10:00,2,-73.99,40.75,-73.98,40.76,N,600"
# Made-up export lines covering the defects raw exports carry.
ODD = [
    "",
    "id2,oops,2026-01-01 10:00:00,2026-01-01 10:10:00,2,-73.99,40.75,-73.98,40.76, Y ,600.0",
    "id3,1,2026-02-30 25:61:00,2026-01-01 10:10:00,2,NaN,inf,-73.98,40.76,N",
    '"id4",1,2026-01-01 10:00:00,2026-01-01 10:10:00,2,-73.99,40.75,-73.98,40.76,"N",600,extra',
    "id5,1,2026-01-01 10:00:00",
    HEADER,
    "id6,,2026-01-01 10:00:00,,,-73.99,40.75,,,,",
]


def _write(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def _exports(scratch):
    folder = os.path.join(scratch, "exports")
    os.makedirs(folder)
    _write(folder, "a.csv", [HEADER, GOOD] + ODD)
    # A file without a header: its first line, a trip, is dropped as the header.
    _write(folder, "b.csv", [GOOD.replace("id1", "idx"), GOOD.replace("id1", "idy")])
    return folder


def test_typed_read_keeps_every_data_line(spark, scratch):
    folder = _exports(scratch)
    rows = {r.id: r for r in read_trip_csv(spark, folder).collect()}
    assert sorted(k for k in rows if k) == ["id", "id1", "id2", "id3", "id4", "id5", "id6", "idy"]
    assert rows["id2"].vendor_id is None and rows["id2"].trip_duration is None
    assert rows["id2"].store_and_fwd_flag == " Y "
    r3 = rows["id3"]
    assert r3.pickup_datetime is None and r3.pickup_latitude is None
    assert r3.pickup_longitude != r3.pickup_longitude and r3.trip_duration is None
    assert rows["id4"].store_and_fwd_flag == "N" and rows["id4"].trip_duration == 600
    assert rows["id5"].pickup_datetime == dt.datetime(2026, 1, 1, 10) and rows["id5"].trip_duration is None
    assert rows["id"].store_and_fwd_flag == "store_and_fwd_flag" and rows["id"].vendor_id is None


def test_numbered_lines_and_reconciliation(spark, scratch):
    folder = _exports(scratch)
    lines = read_numbered_lines(spark, folder).withColumn("name", F.element_at(F.split("file", "/"), -1))
    a = [(r.line_no, r.line) for r in lines.where("name = 'a.csv'").orderBy("line_no").collect()]
    assert a == list(enumerate([HEADER, GOOD] + ODD, start=1))
    report = ingest.ingest_reconciliation(spark, folder).withColumn("name", F.element_at(F.split("file", "/"), -1))
    got = {r.name: (r.total_lines, r.header_lines, r.blank_lines, r.bronze_rows) for r in report.collect()}
    assert got == {"a.csv": (9, 1, 1, 7), "b.csv": (2, 1, 0, 1)}


def test_numbered_lines_across_splits(spark, scratch):
    folder = os.path.join(scratch, "big")
    os.makedirs(folder)
    lines = [f"line {i}" for i in range(1, 30001)]
    _write(folder, "big.csv", lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        numbered = read_numbered_lines(spark, folder)
        assert numbered.rdd.getNumPartitions() > 1
        bad = numbered.where(F.col("line") != F.concat(F.lit("line "), F.col("line_no").cast("string")))
        assert numbered.count() == 30000 and bad.count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_malformed_lines_split_from_bronze(spark, scratch):
    folder = _exports(scratch)
    malformed, bronze = split_lines(read_numbered_lines(spark, folder))
    bad = sorted((r.file.rsplit("/", 1)[-1], r.line_no) for r in malformed.collect())
    assert bad == [("a.csv", 4), ("a.csv", 5), ("a.csv", 6), ("a.csv", 7), ("a.csv", 8)]
    assert sorted(r.id for r in bronze.collect()) == ["id1", "id6", "idy"]


def test_missing_folder_is_an_error(spark, scratch):
    import pytest

    with pytest.raises(Exception):
        ingest.bronze_ingest(spark, os.path.join(scratch, "absent"), os.path.join(scratch, "bronze"))


def test_flow_from_files_verifies_gold(spark, scratch):
    from meterline.plans import layers

    folder = _exports(scratch)
    result = layers.run_flow(spark, folder, os.path.join(scratch, "flow"))
    assert result.passed
    assert result.bronze.counts["bronze_rows"] == 8
    # Complete and valid: id1, id4 (its extra field is ignored) and idy.
    assert result.silver.counts == dict(bronze_rows=8, after_completeness=3, after_rules=3, silver_rows=3,
                                        removed_rows=5)
    assert [r.column_name for r in result.silver_profile][-1] == "pickup_month"


def test_quality_gate_stops_before_gold(spark, scratch):
    import pytest

    from meterline.plans import layers
    from meterline.sources.tables import path_exists

    folder = _exports(scratch)
    out = os.path.join(scratch, "gated")
    with pytest.raises(layers.QualityGateFailed):
        layers.run_flow(spark, folder, out, max_reject_share=0.10)
    assert path_exists(spark, os.path.join(out, "silver"))
    assert not path_exists(spark, os.path.join(out, "gold"))


def test_inferred_scan_takes_names_from_the_header(spark, scratch):
    folder = os.path.join(scratch, "clean")
    os.makedirs(folder)
    _write(folder, "c.csv", [HEADER, GOOD, GOOD.replace("id1", "id2")])
    df = ingest.explore_csv(spark, folder)
    assert df.columns == HEADER.split(",")
    types = dict(df.dtypes)
    assert types["vendor_id"] == "int" and types["pickup_latitude"] == "double"
    assert types["pickup_datetime"].startswith("timestamp")
    assert df.count() == 2


def test_only_line_one_is_dropped_and_only_empty_lines_are_skipped(spark, scratch):
    folder = os.path.join(scratch, "blank-first")
    os.makedirs(folder)
    _write(folder, "d.csv", ["", GOOD, GOOD.replace("id1", "id2")])
    _write(folder, "e.csv", [HEADER, "  ", "", GOOD.replace("id1", "id3")])
    bronze = ingest.bronze_ingest(spark, folder, os.path.join(scratch, "bronze"))
    assert sorted(r.id for r in spark.read.parquet(bronze.path).collect()) == ["  ", "id1", "id2", "id3"]
    report = {r.file[-5:]: tuple(r)[1:] for r in ingest.ingest_reconciliation(spark, folder).collect()}
    assert report == {"d.csv": (3, 1, 0, 2), "e.csv": (4, 1, 1, 2)}


def test_header_is_dropped_once_from_a_file_read_in_many_splits(spark, scratch):
    folder = os.path.join(scratch, "long")
    os.makedirs(folder)
    _write(folder, "f.csv", [HEADER] + [GOOD.replace("id1", f"id{i}") for i in range(2000)])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        rows = read_trip_csv(spark, folder)
        assert rows.count() == 2000 and rows.where("id = 'id'").count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
