"""Ingest: from the two raw report extracts to one typed incidents table.

The extracts arrive as all-text exports. `typed_reports` converts the five
kinds of typed fields once, with total conversions (bad text becomes NULL),
and every analysis starts from its output. Everything here is a projection or
a union, so it pipelines into the scan: column pruning reaches the Parquet
reader, and no row moves between tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import decimal, integer, report_date
from blotter.sources.extracts import REPORT_COLUMNS, read_archive, read_csv_extract, read_current, read_extract

DATE_COLUMNS = ("date_rptd", "date_occ")
INTEGER_COLUMNS = ("time_occ", "area", "vict_age")
DECIMAL_COLUMNS = ("lat", "lon")

# Order in which failing conversions are named by `invalid_rows`.
CHECKED_COLUMNS = DATE_COLUMNS + INTEGER_COLUMNS + DECIMAL_COLUMNS

SOURCE_ARCHIVE = "archive"
SOURCE_CURRENT = "current"


def _converted(name: str):
    if name in DATE_COLUMNS:
        return report_date(name)
    if name in INTEGER_COLUMNS:
        return integer(name)
    if name in DECIMAL_COLUMNS:
        return decimal(name)
    return None


def typed_reports(raw: DataFrame) -> DataFrame:
    """Convert a raw extract's text fields: dates, integers (time, area, age) and coordinates.

    Other columns pass through unchanged. Column order is the extract's.
    """
    cols = []
    for name in REPORT_COLUMNS:
        conv = _converted(name)
        cols.append(F.col(name) if conv is None else conv.alias(name))
    return raw.select(*cols)


def append_extracts(archive: DataFrame, current: DataFrame) -> DataFrame:
    """Both extracts as one table, matched by column name, every row kept."""
    return archive.unionByName(current)


def incidents_from(archive: DataFrame, current: DataFrame) -> DataFrame:
    """Typed incidents of the two raw extracts: all rows, repeats and revisions included."""
    return typed_reports(append_extracts(archive, current))


def load_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Typed incidents of the extracts stored under a data folder (lazy; nothing is read yet)."""
    return incidents_from(read_archive(spark, root), read_current(spark, root))


def save_incidents(archive: DataFrame, current: DataFrame, output_path: str) -> DataFrame:
    """Append both raw extracts, convert them, and write the typed incidents as Parquet.

    The table at `output_path` is replaced. Returns the table read back from
    storage, so later steps start from the written files rather than repeating
    the conversion.
    """
    incidents_from(archive, current).write.mode("overwrite").parquet(output_path)
    return archive.sparkSession.read.parquet(output_path)


def prepare_incidents(spark: SparkSession, archive_path: str, current_path: str, output_path: str) -> DataFrame:
    """Save the typed incidents of two extracts stored as Parquet."""
    return save_incidents(read_extract(spark, archive_path), read_extract(spark, current_path), output_path)


def ingest_csv_exports(spark: SparkSession, archive_path: str, current_path: str, output_path: str) -> DataFrame:
    """Save the typed incidents of two extracts as published, in headed comma-separated files."""
    return save_incidents(read_csv_extract(spark, archive_path), read_csv_extract(spark, current_path), output_path)


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: its name, its Spark SQL type name and the table's row count.

    The count is a single aggregate (partial counts per task, one merge); the
    column list comes from the schema, which needs no data.
    """
    names = [f.name for f in df.schema.fields]
    types = [f.dataType.simpleString() for f in df.schema.fields]
    total = df.agg(F.count(F.lit(1)).alias("row_count"))
    columns = F.inline(
        F.array(
            *[
                F.struct(F.lit(i).alias("position"), F.lit(n).alias("column_name"), F.lit(t).alias("data_type"))
                for i, (n, t) in enumerate(zip(names, types))
            ]
        )
    )
    return total.select(columns, "row_count").select("column_name", "data_type", "row_count")


def tagged_raw_reports(archive: DataFrame, current: DataFrame) -> DataFrame:
    """Both raw extracts with a `source` column naming the extract of each row."""
    return archive.withColumn("source", F.lit(SOURCE_ARCHIVE)).unionByName(
        current.withColumn("source", F.lit(SOURCE_CURRENT))
    )


def flag_invalid(raw: DataFrame) -> DataFrame:
    """Raw rows with `bad_columns`: the checked columns whose non-NULL text fails conversion.

    Rows where every conversion succeeds get an empty array.
    """
    flags = [F.when(F.col(c).isNotNull() & _converted(c).isNull(), F.lit(c)) for c in CHECKED_COLUMNS]
    return raw.withColumn("bad_columns", F.filter(F.array(*flags), lambda x: x.isNotNull()))


def invalid_rows(archive: DataFrame, current: DataFrame) -> DataFrame:
    """Raw rows of both extracts with at least one failing conversion, with their raw text,
    the extract they came from and the failing columns."""
    flagged = flag_invalid(tagged_raw_reports(archive, current))
    return flagged.where(F.size("bad_columns") > 0)


def quarantine_invalid_rows(archive: DataFrame, current: DataFrame, quarantine_path: str) -> DataFrame:
    """Write failing raw rows to a quarantine table apart from the incidents; return it read back."""
    invalid_rows(archive, current).write.mode("overwrite").parquet(quarantine_path)
    return archive.sparkSession.read.parquet(quarantine_path)


def duplicate_rows(archive: DataFrame, current: DataFrame) -> DataFrame:
    """Row contents exported more than once, compared on every column (NULL equals NULL).

    One row per repeated content: dr_no, status, copies. Grouping on all
    columns is a hash aggregate with map-side combining, so a content repeated
    a million times reaches the shuffle as one partial count per task.
    """
    counts = append_extracts(archive, current).groupBy(*REPORT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") >= 2).select("dr_no", "status", "copies")


def one_row_per_record(typed: DataFrame, preference: str | None = None, together: Sequence[str] = ()) -> DataFrame:
    """Keep one row per record number: the one with the highest `preference`, then the
    largest row content, so the choice is deterministic and survives task retries.

    A grouped `max` over a struct is a hash aggregate with partial aggregation:
    every task reduces its rows to one per record number before the shuffle, so
    a record number repeated a million times costs one row per task. Rows that are
    already partitioned by `together`, columns that follow from the record number, stay in their tasks.
    """
    payload = [c for c in typed.columns if c not in ("dr_no", preference, *together)]
    keys = ([preference] if preference else []) + payload
    best = typed.groupBy(*together, "dr_no").agg(F.max(F.struct(*keys)).alias("_row"))
    return best.select(*together, "dr_no", *[F.col(f"_row.{c}").alias(c) for c in payload])


def latest_per_record(archive: DataFrame, current: DataFrame) -> DataFrame:
    """One typed row per record number, taken from the current extract when it has the number."""
    tagged = typed_reports(archive).withColumn("_pref", F.lit(0)).unionByName(
        typed_reports(current).withColumn("_pref", F.lit(1))
    )
    return one_row_per_record(tagged, "_pref")
