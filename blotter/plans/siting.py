"""Where new police stations would help most."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import LEGACY_PI, haversine_km
from blotter.operators.nearby import nearby_pairs
from blotter.plans.stations import located_firearm_incidents, with_nearest_station
from blotter.session import materialize

CELL = ["cell_lat", "cell_lon"]
KM_PARTS = 1_000_000_000  # gains are summed in whole parts of a kilometre, so that equal ones are found equal


def _gains(points: DataFrame, cells: DataFrame, cells_per_degree: float, pi: float) -> DataFrame:
    """`cells` with `gain`: by how much a station at their middle would shorten all incidents' way together.

    Incidents gain only from sites nearer than their present one, so a point
    meets no others.
    """
    middle = lambda c: (F.col(c) + 0.5) / cells_per_degree
    sites = cells.select(*CELL, middle("cell_lat").alias("other_lat"), middle("cell_lon").alias("other_lon"))
    near = nearby_pairs(points, sites, F.col("km"), pi=pi)
    shorter = F.floor((F.col("km") - F.col("distance_km")) * KM_PARTS).cast("decimal(18,0)")
    sums = near.groupBy(*CELL).agg(F.sum(shorter * F.col("n").cast("decimal(18,0)")).cast("decimal(38,0)").alias("gain"))
    return cells.select(*CELL).join(sums, CELL, "left").fillna(0, ["gain"])


def station_site_plan(
    incidents: DataFrame, stations: DataFrame, sites: int = 5, cells_per_degree: float = 100.0, pi: float = LEGACY_PI
) -> DataFrame:
    """Sites for new stations, each chosen to bring firearm incidents closest to a station.

    Candidates are the middles of the map cells that hold such incidents. One
    after another, the site is taken that gives the lowest mean distance to the
    nearest station or earlier site; equal means go to the smallest cell. Returns
    `site_number`, the cell, `mean_distance_km` with the site added, and
    `incidents_gained`, those nearer to it than to any other.

    What a candidate gains never grows as sites are added, so earlier gains are
    bounds: the likeliest candidate is looked at first, and then only those whose
    bound is no lower than what it still gains.
    """
    counts = located_firearm_incidents(incidents).groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n"))
    placed = with_nearest_station(counts, stations, pi=pi)
    points = materialize(placed.select("lat", "lon", "n", F.col("distance_km").alias("km")))
    cell = lambda c: F.floor(F.col(c) * cells_per_degree)
    cells = points.select(cell("lat").alias("cell_lat"), cell("lon").alias("cell_lon")).distinct()
    best_first = [F.desc("gain"), *CELL]
    bounds = materialize(_gains(points, cells, cells_per_degree, pi))
    plan = []
    while len(plan) < sites:
        likeliest = bounds.orderBy(*best_first).limit(1)
        if plan:
            sure = _gains(points, materialize(likeliest), cells_per_degree, pi).first()
            if sure is None:
                break
            rivals = _gains(points, bounds.where(F.col("gain") >= sure["gain"]), cells_per_degree, pi)
            bounds = materialize(rivals.unionByName(bounds.where(F.col("gain") < sure["gain"])))
            likeliest = bounds.orderBy(*best_first).limit(1)
        chosen = likeliest.first()
        if chosen is None:
            break
        at = [F.lit((chosen[c] + 0.5) / cells_per_degree) for c in CELL]
        moved = points.withColumn("_to_site", haversine_km("lat", "lon", *at, pi=pi))
        found = moved.agg(
            (F.sum(F.least("km", "_to_site") * F.col("n")) / F.sum("n")).alias("mean"),
            F.coalesce(F.sum(F.when(F.col("_to_site") < F.col("km"), F.col("n"))), F.lit(0)).alias("gained"),
        ).first()
        plan.append((len(plan) + 1, chosen["cell_lat"], chosen["cell_lon"], found["mean"], found["gained"]))
        points = materialize(moved.select("lat", "lon", "n", F.least("km", "_to_site").alias("km")))
        bounds = bounds.where((F.col("cell_lat") != chosen["cell_lat"]) | (F.col("cell_lon") != chosen["cell_lon"]))
    schema = "site_number int, cell_lat long, cell_lon long, mean_distance_km double, incidents_gained long"
    return incidents.sparkSession.createDataFrame(plan, schema)
