"""Analyses without exact SQL: checked against exact values, bounds or held-out quality."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from blotter import jobs
from blotter.functions import is_located
from blotter.plans import ingest, models


def test_distinct_point_estimates_within_five_percent(spark, sf001):
    inc = ingest.load_incidents(spark, sf001)
    exact = {r["area"]: r["n"] for r in inc.where(is_located("lat", "lon")).groupBy("area").agg(
        F.countDistinct("lat", "lon").alias("n")).collect()}
    est = {r["area"]: r["distinct_points"] for r in jobs.approx_distinct_locations_by_area(spark, sf001).collect()}
    assert set(est) == set(exact)
    for area, n in exact.items():
        assert abs(est[area] - n) <= 0.05 * n


def test_delay_quantiles_within_rank_tolerance(spark, sf001):
    inc = ingest.load_incidents(spark, sf001).where(F.col("date_rptd").isNotNull() & F.col("date_occ").isNotNull())
    delays = {}
    for r in inc.select("crm_cd", F.datediff("date_rptd", "date_occ").alias("d")).collect():
        delays.setdefault(r["crm_cd"], []).append(r["d"])
    for row in jobs.approx_delay_quantiles_by_crime_type(spark, sf001).collect():
        values = sorted(delays[row["crm_cd"]])
        n = len(values)
        assert row["incidents"] == n
        for q, got in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def _auc(pairs):
    pos = [p for p, y in pairs if y]
    neg = [p for p, y in pairs if not y]
    wins = 0.0
    negs = sorted(neg)
    import bisect
    for p in pos:
        lo = bisect.bisect_left(negs, p)
        hi = bisect.bisect_right(negs, p)
        wins += lo + 0.5 * (hi - lo)
    return wins / (len(pos) * len(neg))


def test_arrest_model_ranks_held_out_years(spark, sf001):
    scored = jobs.arrest_outcome_model(spark, sf001)
    inc = ingest.load_incidents(spark, sf001)
    expected = inc.where(F.year("date_rptd").between(2022, 2023)).count()
    rows = scored.collect()
    assert len(rows) == expected
    assert all(0.0 <= r["arrest_probability"] <= 1.0 for r in rows)
    assert _auc([(r["arrest_probability"], r["status"] in ("AA", "JA")) for r in rows]) >= 0.65


def test_crime_type_model_beats_guessing_by_frequency(spark, sf001):
    """Held-out accuracy must beat drawing a code at random with the training frequencies.

    In the given tables the modus operandi codes are spread evenly over crime
    codes, so the class priors are all there is to learn.
    """
    pred = jobs.crime_type_from_mocodes(spark, sf001).collect()
    assert pred
    accuracy = sum(r["crm_cd"] == r["predicted_crm_cd"] for r in pred) / len(pred)
    inc = ingest.load_incidents(spark, sf001)
    train = inc.where(F.col("mocodes").isNotNull() & (F.year("date_rptd") <= 2021))
    total = train.count()
    share = {r["crm_cd"]: r["count"] / total for r in train.groupBy("crm_cd").count().collect()}
    guessing = sum(share.get(r["crm_cd"], 0.0) for r in pred) / len(pred)
    assert accuracy > guessing
    assert all(0.0 < r["probability"] <= 1.0 for r in pred)


def test_crime_type_model_learns_alike_reports_as_one_row(spark, monkeypatch):
    """Made-up reports of two crime codes with two sets of codes each, 50 times in each of three years."""
    from pyspark.ml.classification import LogisticRegression

    learned, fit = [], LogisticRegression.fit
    monkeypatch.setattr(LogisticRegression, "fit", lambda self, data: learned.append(data.count()) or fit(self, data))
    kinds = [("A", "0100 0200"), ("A", "0200 0100 0300"), ("B", "0400"), ("B", "0400 0500")]
    rows = [(n, *kind, f"{year}-05-01") for year in (2020, 2021, 2022) for kind in kinds for n in range(50)]
    reports = spark.createDataFrame(rows, "dr_no long, crm_cd string, mocodes string, day string").withColumn("date_rptd", F.to_date("day"))
    found = models.crime_type_from_mocodes(reports).collect()
    assert len(found) == 200 and all(r.crm_cd == r.predicted_crm_cd for r in found)
    assert learned == [4] * len(models.REG_GRID) + [8]


def test_forecast_covers_six_months_per_area(spark, sf001):
    fc = jobs.monthly_count_forecast(spark, sf001)
    per_area = {r["area"]: r["n"] for r in fc.groupBy("area").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per_area and all(n == 6 for n in per_area.values())
    assert fc.where(F.col("forecast_count") < 0).count() == 0


def test_forecast_learns_from_all_months_of_every_area(spark):
    """Made-up counts that level off in the last three of ten years, for a known and an unreadable area."""
    counts = [5 + min(i, 84) // 4 + 9 * (i % 12 == 2) for i in range(120)]
    counts[50] = 0
    months = spark.createDataFrame([(a, i, n) for a in (7, None) for i, n in enumerate(counts) if n], "area int, i int, n int")
    reports = months.selectExpr("area", "add_months(date'2010-01-01', i) AS date_rptd", "explode(sequence(1, n)) AS n")
    mistyped = spark.createDataFrame([(7, "2099-01-01"), (7, "1910-01-01")], "area int, day string").selectExpr("area", "date(day)", "1")
    reports = reports.union(mistyped)
    slope, level = np.polyfit(range(120), counts, 1)
    season = [np.mean([counts[i] - level - slope * i for i in range(m, 120, 12)]) for m in range(6)]
    got = {(r["area"], r["year"], r["month"]): r["forecast_count"] for r in models.monthly_count_forecast(reports).collect()}
    assert got.keys() == {(a, 2020, m + 1) for a in (7, None) for m in range(6)}
    assert all(math.isclose(n, level + slope * (119 + m) + season[m - 1]) for (_, _, m), n in got.items())


def test_kmeans_assigns_every_located_incident(spark, sf001):
    clusters = jobs.hotspot_kmeans(spark, sf001).collect()
    located = ingest.load_incidents(spark, sf001).where(is_located("lat", "lon")).count()
    assert sum(r["incidents"] for r in clusters) == located
    assert len(clusters) == 21


def test_nearest_never_farther_than_assigned(spark, sf001):
    nearest = jobs.nearest_station_per_incident(spark, sf001).withColumnRenamed("distance_km", "near")
    assigned = jobs.assigned_station_per_incident(spark, sf001).where(F.col("distance_km").isNotNull())
    a = assigned.groupBy("dr_no").agg(F.min("distance_km").alias("own"))
    n = nearest.groupBy("dr_no").agg(F.max("near").alias("near"))
    assert a.join(n, "dr_no").where(F.col("near") > F.col("own") + 1e-9).count() == 0


def test_day_parts_sum_to_street_total(spark, sf001):
    parts = sum(r["crime_count"] for r in jobs.street_day_parts(spark, sf001).collect())
    street = ingest.load_incidents(spark, sf001).where(F.col("premis_desc") == "STREET").count()
    assert parts == street
