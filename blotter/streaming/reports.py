"""Structured Streaming over extract files as they land in a folder.

Each new file of the current extract is read with the declared all-text
schema and converted exactly as the batch ingest converts it. Progress lives
in a checkpoint folder, so a stopped query resumes where it stopped: the file
source remembers which files it has taken, and the sinks below commit each
micro-batch exactly once (the Parquet file sink through its metadata log, the
count table by overwriting the batch's own partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions import LEGACY_PI, haversine_km, is_firearm, is_located
from blotter.operators.joins import has_at_most
from blotter.plans.ingest import typed_reports
from blotter.plans.stations import usable_stations
from blotter.sources.extracts import RAW_REPORT_SCHEMA

INGEST_COLUMNS = (
    "dr_no", "date_rptd", "date_occ", "time_occ", "area", "crm_cd", "premis_desc",
    "weapon_used_cd", "vict_descent", "status", "lat", "lon",
)

# Lookup tables joined to a stream are broadcast only up to this many rows.
MAX_STATIC_ROWS = 100_000


def report_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None, file_format: str = "parquet") -> DataFrame:
    """Typed incidents of the extract files arriving in `landing` (a streaming DataFrame)."""
    reader = spark.readStream.schema(RAW_REPORT_SCHEMA).format(file_format)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return typed_reports(reader.load(landing))


def start_ingest(
    spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Append newly landed extract rows, converted, to the Parquet incidents table at `table`.

    Runs until every file present has been taken (`availableNow`), then stops;
    run it again later (or on a schedule) to take the files that arrived since.
    """
    stream = report_stream(spark, landing, files_per_batch).select(*INGEST_COLUMNS)
    return (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(table)
    )


def _write_count_batch(table: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        (
            batch.withColumn("epoch", F.lit(epoch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("epoch")
            .parquet(table)
        )

    return write


def start_daily_area_counts(
    spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Keep per-area daily report counts current as extract files land.

    A stateful count per (area, report day) in update mode: each micro-batch
    writes the groups it changed, with their new totals, to its own `epoch`
    partition (rewritten as a whole if the batch is replayed after a failure).
    There is deliberately no watermark: rows may arrive years after later
    report dates and must still count. The state holds one row per area and
    calendar day, so it stays small however many rows stream in.
    """
    counts = (
        report_stream(spark, landing, files_per_batch)
        .where(F.col("date_rptd").isNotNull())
        .groupBy("area", F.col("date_rptd").alias("day"))
        .agg(F.count(F.lit(1)).alias("crime_count"))
    )
    return (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_count_batch(table))
        .trigger(availableNow=True)
        .start()
    )


def read_daily_area_counts(spark: SparkSession, table: str) -> DataFrame:
    """Current counts: for each (area, day), the total written by the latest batch."""
    rows = spark.read.parquet(table)
    latest = rows.groupBy("area", "day").agg(F.max_by("crime_count", "epoch").alias("crime_count"))
    return latest.select("area", "day", F.col("crime_count").cast("long"))


def firearm_station_distances(reports: DataFrame, stations: DataFrame, pi: float = LEGACY_PI) -> DataFrame:
    """Located firearm incidents of a (streaming or batch) report table with the distance to
    their area's station. Incidents whose station is missing or lacks coordinates are dropped."""
    st = usable_stations(stations).where(F.col("station_lat").isNotNull() & F.col("station_lon").isNotNull())
    side = F.broadcast(st) if has_at_most(st, MAX_STATIC_ROWS) else st
    rows = reports.where(is_firearm("weapon_used_cd") & is_located("lat", "lon"))
    joined = rows.join(side, F.col("area") == F.col("prec"), "inner")
    return joined.select(
        "dr_no",
        "date_occ",
        "area",
        "division",
        haversine_km("lat", "lon", "station_lat", "station_lon", pi=pi).alias("distance_km"),
    )


def start_firearm_station_distances(
    spark: SparkSession,
    landing: str,
    stations: DataFrame,
    table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    pi: float = LEGACY_PI,
) -> StreamingQuery:
    """Emit each landed located firearm incident with its distance to its area's station,
    appended to the Parquet table at `table` (stream-static join with the station lookup)."""
    out = firearm_station_distances(report_stream(spark, landing, files_per_batch), stations, pi=pi)
    return (
        out.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(table)
    )


__all__ = [
    "INGEST_COLUMNS",
    "firearm_station_distances",
    "read_daily_area_counts",
    "report_stream",
    "start_daily_area_counts",
    "start_firearm_station_distances",
    "start_ingest",
]
