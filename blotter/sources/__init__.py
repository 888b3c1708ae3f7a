"""Sources and sinks: the raw extracts, lookup tables, and comma-separated text."""
from blotter.sources.extracts import (
    RAW_REPORT_SCHEMA,
    REPORT_COLUMNS,
    read_archive,
    read_coded_reports,
    read_csv_extract,
    read_current,
    read_extract,
    read_geocodes,
    read_police_stations,
    read_table,
    read_zip_income,
    table_path,
)

__all__ = [
    "RAW_REPORT_SCHEMA",
    "REPORT_COLUMNS",
    "read_archive",
    "read_coded_reports",
    "read_csv_extract",
    "read_current",
    "read_extract",
    "read_geocodes",
    "read_police_stations",
    "read_table",
    "read_zip_income",
    "table_path",
]
