"""Streaming trip jobs.

Sources are folders where files land over time. Each job is started
with ``trigger(availableNow=True)`` by default, which processes what has
landed and stops; starting it again with the same checkpoint picks up
only files it has not seen. A processing-time trigger runs it
continuously instead.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from meterline.operators import metrics, rules
from meterline.plans import keyed
from meterline.schema import LANDING_COLUMNS, MEASURE_COLUMNS, RAW_COLUMNS
from meterline.sources.csv import CSV_OPTIONS, RAW_SCHEMA



def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _run(writer, available_now: bool, processing_time: str | None) -> StreamingQuery:
    if processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now and processing_time is None:
        query.awaitTermination()
    return query


#: Keeps state in RocksDB on the executors' disks with bounded memory, not as objects in their heaps.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]):
    """Settings for the streams started within; a stream keeps those it was started with."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def csv_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed raw trips from CSV exports as they land, parsed as the batch reader does."""
    reader = spark.readStream.options(**CSV_OPTIONS).schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(landing).select(*RAW_COLUMNS)


def landed_stream(spark: SparkSession, landing: str, schema: StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed trip rows (Parquet files) as they arrive."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing).select(*LANDING_COLUMNS)


def ingest_csv_stream(spark: SparkSession, landing: str, bronze: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Append each landed CSV file to Bronze once; the checkpoint remembers files read."""
    stream = csv_stream(spark, landing, max_files_per_trigger)
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", bronze)
    return _run(writer.outputMode("append"), available_now, processing_time)


def clean_stream(spark: SparkSession, landing: str, silver: str, checkpoint: str, schema: StructType,
                 max_files_per_trigger: int | None = None, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Strict Silver rows appended as landed rows arrive; each row is judged on its own."""
    stream = rules.clean_trips(landed_stream(spark, landing, schema, max_files_per_trigger))
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", silver)
    return _run(writer.outputMode("append"), available_now, processing_time)


def _table_sink(path: str, key: str):
    """A foreachBatch sink that takes each batch's updated rows into a keyed table.

    Small batches are stored alone and folded together as they grow, so the table stays in few
    folders while the stream goes on. A batch replayed after a restart brings the same rows again,
    which then replace themselves.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        keyed.upsert(batch.sparkSession, batch, path, key, keyed.BY_RUN)

    return write


def daily_metrics_stream(spark: SparkSession, landing: str, served: str, checkpoint: str, schema: StructType,
                         max_files_per_trigger: int | None = None, available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    """Keep daily Gold current as trips land, late arrivals included.

    A stateful aggregate keeps each date's running measures in the state
    store; every batch emits the dates it changed (update mode) to the
    served table. There is no watermark: a trip weeks late
    still updates its date, and state grows with the number of dates only.
    """
    silver = rules.clean_trips(landed_stream(spark, landing, schema, max_files_per_trigger))
    daily = metrics.grain_metrics(silver, "daily")
    writer = (
        daily.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_table_sink(served, "pickup_date"))
    )
    return _run(writer, available_now, processing_time)


def served_daily_metrics(spark: SparkSession, served: str) -> DataFrame:
    return keyed.read_latest(spark, served, "pickup_date", keyed.BY_RUN).select("pickup_date", *MEASURE_COLUMNS)


def first_seen_stream(spark: SparkSession, landing: str, served: str, checkpoint: str, schema: StructType,
                      max_files_per_trigger: int | None = None, available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Keep each trip id's first arrival: smallest ``received_at``, then ``source_file``
    (then the whole row, so ties resolve the same way on every run).

    The state store holds one row per seen id across batches and restarts, on disk, as
    there may be more ids than memory holds; a checkpoint made with another store keeps that.
    The minimum is an aggregate that Spark pre-reduces before the shuffle,
    so an id repeated across a large share of a batch stays cheap, and the
    result does not depend on how rows were split into batches. Repeats and
    resends of a known id are not passed downstream again.
    """
    stream = landed_stream(spark, landing, schema, max_files_per_trigger).where(F.col("id").isNotNull())
    rest = [c for c in LANDING_COLUMNS if c not in ("id", "received_at", "source_file")]
    # In a stream, current_timestamp() is the micro-batch's own timestamp, kept
    # in the offset log, so a replayed batch sees the same value. The smallest
    # struct (arrival time, file, the rest of the row, then the batch) is the
    # first row; an identical resend keeps the earlier batch. A row is passed
    # on only when the batch that delivered the current first row is the
    # latest batch that touched the id: when it is new, or an earlier-received
    # row replaced it, never when a later repeat merely touched the id.
    first = (
        stream.withColumn("_batch", F.current_timestamp())
        .groupBy("id")
        .agg(
            F.min(F.struct("received_at", "source_file", *rest, "_batch")).alias("_first"),
            F.max("_batch").alias("_latest_batch"),
        )
        .where(F.col("_first._batch") == F.col("_latest_batch"))
        .select(*[(F.col("id") if c == "id" else F.col(f"_first.{c}")).alias(c) for c in LANDING_COLUMNS])
    )
    writer = first.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        _table_sink(served, "id")
    )
    with _settings(spark, STATE_ON_DISK):
        return _run(writer, available_now, processing_time)


def served_first_seen(spark: SparkSession, served: str) -> DataFrame:
    return keyed.read_latest(spark, served, "id", keyed.BY_RUN).select(*LANDING_COLUMNS)


def wall_clock_instant(ts: Column) -> Column:
    """A zone-free timestamp as the instant whose UTC wall clock it shows.

    Event-time watermarks need instants; this conversion is exact and
    independent of the session time zone and its DST shifts.
    """
    return F.timestamp_seconds(F.timestamp_diff("SECOND", _epoch_ntz(), ts))


def instant_wall_clock(ts: Column) -> Column:
    """Inverse of ``wall_clock_instant``."""
    return F.timestamp_add("SECOND", F.unix_seconds(ts), _epoch_ntz())


def hourly_demand_stream(spark: SparkSession, landing: str, output: str, checkpoint: str, schema: StructType,
                         lateness: str = "6 hours", max_files_per_trigger: int | None = None,
                         available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Strict Silver trips counted per pickup hour, each hour closed after a lateness allowance.

    The watermark trails the latest pickup seen by ``lateness``; an hour is
    written once the watermark passes its end (append mode) and trips for
    a closed hour are dropped. State holds only the open hours.
    """
    silver = rules.clean_trips(landed_stream(spark, landing, schema, max_files_per_trigger))
    events = silver.withColumn("_event", wall_clock_instant(F.col("pickup_datetime")))
    counts = (
        events.withWatermark("_event", lateness)
        .groupBy(F.window("_event", "1 hour"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .select(
            instant_wall_clock(F.col("window.start")).alias("hour_start"),
            instant_wall_clock(F.col("window.end")).alias("hour_end"),
            "trips",
        )
    )
    writer = counts.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", output)
    return _run(writer.outputMode("append"), available_now, processing_time)
