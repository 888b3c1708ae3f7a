"""Readers for the raw crime-report extracts and their lookup tables.

Every reader declares its schema instead of inferring it: inference costs an
extra pass over the data, and an export whose layout drifts should fail loudly
rather than silently change types. The extracts keep every field as text; the
ingest converts them once (see `blotter.plans.ingest`).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from blotter.sources.delimited import read_csv

# Column layout of both report extracts, in file order.
REPORT_COLUMNS = (
    "dr_no",
    "date_rptd",
    "date_occ",
    "time_occ",
    "area",
    "area_name",
    "rpt_dist_no",
    "crm_cd",
    "crm_cd_desc",
    "mocodes",
    "vict_age",
    "vict_sex",
    "vict_descent",
    "premis_cd",
    "premis_desc",
    "weapon_used_cd",
    "weapon_desc",
    "status",
    "status_desc",
    "location",
    "cross_street",
    "lat",
    "lon",
)

# The record number is exported as a number; every other field is raw text.
RAW_REPORT_SCHEMA = StructType(
    [StructField("dr_no", LongType())] + [StructField(c, StringType()) for c in REPORT_COLUMNS[1:]]
)

GEOCODE_SCHEMA = StructType(
    [StructField("lat", StringType()), StructField("lon", StringType()), StructField("zip_code", StringType())]
)

ZIP_INCOME_SCHEMA = StructType(
    [
        StructField("zip_code", StringType()),
        StructField("community", StringType()),
        StructField("income_text", StringType()),
    ]
)

POLICE_STATION_SCHEMA = StructType(
    [
        StructField("fid", LongType()),
        StructField("division", StringType()),
        StructField("location", StringType()),
        StructField("prec", StringType()),
        StructField("x", StringType()),
        StructField("y", StringType()),
    ]
)

CODED_REPORT_SCHEMA = StructType(
    [
        StructField("review_no", LongType()),
        StructField("date_rptd", StringType()),
        StructField("crm_cd", StringType()),
        StructField("mocodes", StringType()),
    ]
)

TABLE_SCHEMAS = {
    "reports_archive": RAW_REPORT_SCHEMA,
    "reports_current": RAW_REPORT_SCHEMA,
    "geocodes": GEOCODE_SCHEMA,
    "zip_income": ZIP_INCOME_SCHEMA,
    "police_stations": POLICE_STATION_SCHEMA,
    "reports_coded": CODED_REPORT_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of a named table under a data folder (`<root>/<name>.parquet`)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the known tables from a data folder with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read a report extract (a Parquet file or folder) with the all-text report schema."""
    return spark.read.schema(RAW_REPORT_SCHEMA).parquet(path)


def column_name(header: str) -> str:
    """A published header as a column name: `Date Rptd` is `date_rptd`, `AREA ` is `area`."""
    return re.sub(r"[^a-z0-9]+", "_", header.lower()).strip("_")


def read_csv_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read a report extract as published: a folder or file of comma-separated text with a header line in each file.

    Columns are found by header, whatever their order, and unknown ones are
    ignored; a missing one raises ValueError. Fields may hold line breaks, so a
    file is read by one task: publish large extracts as many files. Empty fields are NULL.
    """
    lines = read_csv(spark, path, multiline=True)
    headers = {column_name(h): h for h in reversed(lines.columns)}
    missing = [c for c in REPORT_COLUMNS if c not in headers]
    if missing:
        raise ValueError(f"{path} has no column for {', '.join(missing)}")
    text = {c: F.nullif(F.col("`" + headers[c].replace("`", "``") + "`"), F.lit("")) for c in REPORT_COLUMNS}
    return lines.select(*[text[f.name].try_cast(f.dataType).alias(f.name) for f in RAW_REPORT_SCHEMA])


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reports_archive")


def read_current(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reports_current")


def read_geocodes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "geocodes")


def read_zip_income(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "zip_income")


def read_police_stations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "police_stations")


def read_coded_reports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reports_coded")
