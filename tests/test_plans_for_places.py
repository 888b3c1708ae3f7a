"""Station sites, join strategies and the yearly report."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from blotter import jobs
from blotter.operators.joins import join_with_strategy, physical_plan
from blotter.plans import calendar, enrichment, ingest
from blotter.plans.siting import station_site_plan
from tests.test_operators import haversine

INCIDENT = "weapon_used_cd string, date_occ date, area int, lat double, lon double"
STATION = "fid long, division string, location string, prec string, x string, y string"


def incidents_at(spark, spots):
    return spark.createDataFrame([("101", dt.date(2020, 1, 1), 1, *s) for s in spots], INCIDENT)


def stations_at(spark, spots):
    return spark.createDataFrame([(i, f"D{i}", "", str(i), str(lon), str(lat)) for i, (lat, lon) in enumerate(spots)], STATION)


def best_sites(spots, station_spots, sites=5):
    """Every candidate tried each time."""
    km = lambda a, b: haversine(*a, *b, pi=3.14)
    cells = sorted({(math.floor(a * 100.0), math.floor(b * 100.0)) for a, b in spots})
    at = {c: ((c[0] + 0.5) / 100, (c[1] + 0.5) / 100) for c in cells}
    way = [min(km(s, t) for t in station_spots) for s in spots]
    out = []
    for number in range(1, min(sites, len(cells)) + 1):
        mean = lambda c: round(sum(min(w, km(s, at[c])) for s, w in zip(spots, way)) / len(spots), 9)
        cell = min(cells, key=lambda c: (mean(c), c))
        gained = sum(km(s, at[cell]) < w for s, w in zip(spots, way))
        way = [min(w, km(s, at[cell])) for s, w in zip(spots, way)]
        out.append((number, *cell, sum(way) / len(way), gained))
        cells.remove(cell)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_sites_equal_trying_every_candidate(spark, seed):
    rnd = random.Random(seed)
    spots = [(round(34 + rnd.random() * 0.12, 3), round(-118.3 + rnd.random() * 0.12, 3)) for _ in range(150)]
    spots += [spots[0]] * 30 + [(10.0, 100.0)]  # a busy point and a misplaced one
    station_spots = [(34.02, -118.25), (34.1, -118.2)]
    found = station_site_plan(incidents_at(spark, spots), stations_at(spark, station_spots)).collect()
    expected = best_sites(spots, station_spots)
    assert [tuple(r)[:3] + (r.incidents_gained,) for r in found] == [e[:3] + (e[4],) for e in expected]
    assert all(math.isclose(r.mean_distance_km, e[3], rel_tol=1e-9) for r, e in zip(found, expected))


def test_equal_sites_go_to_the_smallest_cell(spark):
    """Incidents on stations gain nothing anywhere, so that all candidates are equal."""
    spots = [(34.055, -118.295), (34.015, -118.295), (34.015, -118.305)]
    found = station_site_plan(incidents_at(spark, spots), stations_at(spark, spots)).collect()
    assert [r.site_number for r in found] == [1, 2, 3] and all(r.incidents_gained == 0 for r in found)
    assert [(r.cell_lat, r.cell_lon) for r in found] == sorted((r.cell_lat, r.cell_lon) for r in found)


def test_no_sites_without_stations_or_incidents(spark):
    assert station_site_plan(incidents_at(spark, [(34.0, -118.0)]), stations_at(spark, [])).count() == 0
    assert station_site_plan(incidents_at(spark, []), stations_at(spark, [(34.0, -118.0)])).count() == 0


@pytest.mark.parametrize("strategy, operator", [
    ("merge", "SortMergeJoin"), ("shuffle_hash", "ShuffledHashJoin"), ("broadcast", "BroadcastHashJoin")])
def test_plan_holds_the_named_join(spark, strategy, operator):
    left, right = spark.range(50).withColumnRenamed("id", "k"), spark.range(9).withColumnRenamed("id", "k")
    joined = join_with_strategy(left, right, "k", "left", strategy)
    joined.collect()
    assert operator in physical_plan(joined)


def test_zip_join_is_equal_under_every_strategy(spark, odd):
    found = jobs.zip_join_strategies(spark, odd).collect()
    joined = jobs.incidents_with_zip(spark, odd)
    assert [r.strategy for r in found] == ["merge", "shuffle_hash", "broadcast"]
    assert {(r.joined_rows, r.zip_codes) for r in found} == {(joined.count(), joined.select("zip_code").distinct().where("zip_code is not null").count())}
    assert len({r.matched_rows for r in found}) == 1 and all(r.seconds > 0 for r in found)


def by_year(df, *columns):
    return {r.year: tuple(r[c] for c in columns) for r in df.collect()}


def test_yearly_report_agrees_with_each_analysis(spark, odd):
    found = {r.year: r for r in jobs.yearly_city_report(spark, odd).collect()}
    incidents = ingest.load_incidents(spark, odd)
    counts = by_year(incidents.selectExpr("year(date_rptd) as year").where("year is not null").groupBy("year").count(), "count")
    months = by_year(calendar.top_months_per_year(incidents, k=1), "month")
    nearest = by_year(jobs.nearest_distance_by_year(spark, odd), "crime_count", "average_distance")
    assigned = by_year(jobs.assigned_distance_by_year(spark, odd), "average_distance")
    assert found.keys() == counts.keys()
    for year, r in found.items():
        assert (r.incidents,) == counts[year] and (r.busiest_month,) == months[year]
        assert r.firearm_incidents == nearest.get(year, (0,))[0]
        assert r.nearest_station_km == pytest.approx(nearest.get(year, (0, None))[1])
        assert r.assigned_station_km == pytest.approx(assigned.get(year, (None,))[0])
    parts = jobs.street_day_parts_by_year(spark, odd).collect()
    for year in found:
        own = sorted((-p.crime_count, p.part_of_day) for p in parts if p.year == year)
        assert found[year].street_part_of_day == (own[0][1] if own else None)
    for side in enrichment.SIDES:
        rows = [r for r in jobs.descent_extreme_zips_every_year(spark, odd).collect() if r.side == side]
        for year in found:
            own = sorted((-r.victim_count, r.vict_descent) for r in rows if r.year == year)
            assert found[year][f"{side}_descent"] == (own[0][1] if own else None)


def test_saved_incidents_leave_nothing_of_earlier_ones(spark, odd, tiny, tmp_path):
    """The folder that a job reads gets other extracts; the second run holds only these."""
    source = str(tmp_path / "extracts")
    for folder in (odd, tiny):
        for name in ("reports_archive", "reports_current"):
            spark.read.parquet(f"{folder}/{name}.parquet").write.mode("overwrite").parquet(f"{source}/{name}.parquet")
        saved = jobs.prepare_incidents(spark, source)
        expected = ingest.load_incidents(spark, folder)
        assert saved.exceptAll(expected).count() == 0 and saved.count() == expected.count()
    again = spark.read.parquet(saved.inputFiles()[0].rsplit("/", 1)[0])
    assert again.count() == saved.count()
