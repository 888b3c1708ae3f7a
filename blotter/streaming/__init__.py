"""Structured Streaming jobs over arriving extract files."""

from blotter.streaming.reports import (
    INGEST_COLUMNS,
    firearm_station_distances,
    read_daily_area_counts,
    report_stream,
    start_daily_area_counts,
    start_firearm_station_distances,
    start_ingest,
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
