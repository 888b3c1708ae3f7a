"""Round trips and invariants of the ingest and storage jobs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from blotter import jobs
from blotter.plans import ingest
from blotter.sources import RAW_REPORT_SCHEMA, REPORT_COLUMNS, read_csv_extract


def raw_row(dr_no, **fields):
    row = {c: None for c in REPORT_COLUMNS}
    row.update(dr_no=dr_no, **fields)
    return tuple(row[c] for c in REPORT_COLUMNS)


def test_published_csv_is_read_by_header(spark, tmp_path):
    # Made-up export files for the test: columns in another order, one unknown, awkward text.
    headers = {c: c.replace("_", " ").upper() for c in REPORT_COLUMNS}
    texts = {"location": ' 1, "A" \\ST\nREAR  ', "premis_desc": "", "rpt_dist_no": "0335", "area": "07", "weapon_desc": 'x\\"'}
    quoted = lambda t: '"' + t.replace('"', '""') + '"' if t else t
    for folder, number in (("archive", "1"), ("current", "2")):
        order = ["dr_no", "unknown", *sorted(REPORT_COLUMNS[1:])] if folder == "current" else list(REPORT_COLUMNS)
        fields = {"dr_no": number, "unknown": "9", **texts}
        lines = [",".join(headers.get(c, "Part 1-2") for c in order), ",".join(quoted(fields.get(c, "")) for c in order)]
        (tmp_path / folder).mkdir()
        for part in ("a.csv", "b.csv"):
            (tmp_path / folder / part).write_text("\n".join(lines) + "\n")
    saved = ingest.ingest_csv_exports(spark, *(f"{tmp_path}/{x}" for x in ("archive", "current", "incidents")))
    expected = raw_row(1, **(texts | {"premis_desc": None, "area": 7}))
    assert sorted(map(tuple, saved.collect()), key=str) == [expected] * 2 + [(2, *expected[1:])] * 2


def test_published_csv_without_a_column_is_refused(spark, tmp_path):
    (tmp_path / "a.csv").write_text("DR_NO,AREA\n1,7\n")  # made up for the test
    with pytest.raises(ValueError, match="date_rptd"):
        read_csv_extract(spark, str(tmp_path))


def test_dedupe_prefers_current_rows(spark, sf001):
    result = jobs.dedupe_incidents(spark, sf001)
    assert result.count() == result.select("dr_no").distinct().count()
    raw = ingest.typed_reports(ingest.append_extracts(*(spark.read.parquet(f"{sf001}/{t}.parquet")
                                                       for t in ("reports_archive", "reports_current"))))
    assert result.count() == raw.select("dr_no").distinct().count()
    current_ids = spark.read.parquet(f"{sf001}/reports_current.parquet").select("dr_no").distinct()
    picked = result.join(current_ids, "dr_no", "left_semi")
    current_rows = ingest.typed_reports(spark.read.parquet(f"{sf001}/reports_current.parquet")).select(*result.columns)
    assert picked.exceptAll(current_rows).count() == 0


def test_merge_job_equals_dedupe_keys(spark, sf001):
    merged = jobs.merge_current_into_incidents(spark, sf001)
    deduped = jobs.dedupe_incidents(spark, sf001)
    assert merged.count() == deduped.count() == merged.select("dr_no").distinct().count()


def test_row_ids_are_unique_and_complete(spark, odd):
    ids = jobs.incident_row_ids(spark, odd)
    total = jobs.incidents_table_profile(spark, odd).first()["row_count"]
    assert ids.count() == total == ids.select("incident_id").distinct().count()
    assert ids.where(F.col("incident_id").isNull()).count() == 0


def test_invalid_rows_name_failing_columns(spark):
    rows = [raw_row(1, date_rptd="2016-02-03", area="07", lat="34.1"),
            raw_row(2, date_occ="02/30/2016 12:00:00 AM", time_occ="3.7", vict_age="-1"),
            raw_row(3)]
    flagged = ingest.invalid_rows(spark.createDataFrame(rows, RAW_REPORT_SCHEMA), spark.createDataFrame([], RAW_REPORT_SCHEMA))
    got = {r["dr_no"]: r["bad_columns"] for r in flagged.collect()}
    assert got == {1: ["date_rptd"], 2: ["date_occ", "time_occ"]}


def test_prepare_writes_and_profile_counts(spark, tiny):
    written = jobs.prepare_incidents(spark, tiny)
    profile = jobs.incidents_table_profile(spark, tiny).collect()
    assert written.count() == profile[0]["row_count"]
    assert [r["data_type"] for r in profile][:5] == ["bigint", "date", "date", "int", "int"]
    assert written.schema == ingest.load_incidents(spark, tiny).schema


def test_date_types_survive(spark):
    rows = [raw_row(1, date_rptd="12/31/2019 12:00:00 AM")]
    typed = ingest.typed_reports(spark.createDataFrame(rows, RAW_REPORT_SCHEMA))
    assert typed.first()["date_rptd"] == dt.date(2019, 12, 31)
