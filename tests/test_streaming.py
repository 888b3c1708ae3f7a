"""Streaming jobs over files landed in a folder, stopped and resumed."""

from __future__ import annotations

import datetime as dt
import tempfile

from blotter.sources import RAW_REPORT_SCHEMA, REPORT_COLUMNS
from blotter.streaming import read_daily_area_counts, start_daily_area_counts, start_firearm_station_distances, start_ingest


def raw_row(dr_no, day, area="01", weapon=None, lat="34.05", lon="-118.25"):
    row = {c: None for c in REPORT_COLUMNS}
    row.update(dr_no=dr_no, date_rptd=f"{day} 12:00:00 AM", date_occ=f"{day} 12:00:00 AM", area=area,
               weapon_used_cd=weapon, lat=lat, lon=lon)
    return tuple(row[c] for c in REPORT_COLUMNS)


def land(spark, folder, rows):
    spark.createDataFrame(rows, RAW_REPORT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_ingest_resumes_without_loss_or_repeats(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    landing, table, ckpt = f"{base}/landing", f"{base}/table", f"{base}/ckpt"
    first = [raw_row(1, "01/02/2020"), raw_row(1, "01/02/2020"), raw_row(2, "2020-01-03")]
    land(spark, landing, first)
    start_ingest(spark, landing, table, ckpt).awaitTermination()
    assert spark.read.parquet(table).count() == 3
    land(spark, landing, [raw_row(3, "12/30/2019")])
    start_ingest(spark, landing, table, ckpt).awaitTermination()
    start_ingest(spark, landing, table, ckpt).awaitTermination()  # nothing new: no repeats
    rows = sorted((r["dr_no"], r["date_rptd"]) for r in spark.read.parquet(table).collect())
    assert rows == [(1, dt.date(2020, 1, 2)), (1, dt.date(2020, 1, 2)), (2, None), (3, dt.date(2019, 12, 30))]


def test_daily_counts_accept_late_rows(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    landing, table, ckpt = f"{base}/landing", f"{base}/table", f"{base}/ckpt"
    land(spark, landing, [raw_row(1, "01/02/2020"), raw_row(2, "01/05/2020")])
    start_daily_area_counts(spark, landing, table, ckpt).awaitTermination()
    land(spark, landing, [raw_row(3, "01/02/2020"), raw_row(4, "01/02/2020", area="7")])  # late rows for an old day
    start_daily_area_counts(spark, landing, table, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in read_daily_area_counts(spark, table).collect())
    assert got == [(1, dt.date(2020, 1, 2), 2), (1, dt.date(2020, 1, 5), 1), (7, dt.date(2020, 1, 2), 1)]


def test_firearm_distances_stream(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    landing, table, ckpt = f"{base}/landing", f"{base}/table", f"{base}/ckpt"
    stations = spark.createDataFrame(
        [(1, "NORTH", "1 A ST", "1", "-118.25", "34.05"), (2, "SOUTH", "2 B ST", "2", None, None)],
        "fid long, division string, location string, prec string, x string, y string")
    land(spark, landing, [raw_row(1, "01/02/2020", weapon="102"), raw_row(2, "01/02/2020", area="02", weapon="102"),
                          raw_row(3, "01/02/2020", weapon="400"), raw_row(4, "01/02/2020", weapon="1AB", lat="0")])
    start_firearm_station_distances(spark, landing, stations, table, ckpt).awaitTermination()
    got = [tuple(r) for r in spark.read.parquet(table).collect()]
    assert got == [(1, dt.date(2020, 1, 2), 1, "NORTH", 0.0)]
