"""Where incidents fall economically: ZIP codes by exact coordinates, and ZIP incomes.

Reverse geocodes grow with the incidents, so incidents and geocodes are joined
with a shuffle on the coordinates (adaptive execution splits a hot coordinate,
such as a busy address, across tasks). Counting analyses aggregate incidents
per coordinate before the join, which turns a busy address into one row per
group key. The income table is a small lookup (one row per ZIP) and is
broadcast after a size check.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import currency, decimal, is_located, label_of, normalized_address
from blotter.operators.joins import join_lookup, join_with_strategy, physical_plan
from blotter.operators.nearest import nearest_site
from blotter.operators.ranking import rank_within
from blotter.session import materialize

LOG = logging.getLogger(__name__)
SIDES = ("richest", "poorest")


def parsed_geocodes(geocodes: DataFrame) -> DataFrame:
    """Geocode rows with coordinates read as doubles (so `34.05` equals `34.0500`), ZIP text unchanged.

    Rows whose coordinates do not parse can never match and are dropped.
    """
    return geocodes.select(
        decimal("lat").alias("g_lat"), decimal("lon").alias("g_lon"), F.col("zip_code")
    ).where(F.col("g_lat").isNotNull() & F.col("g_lon").isNotNull())


def zip_income_parsed(zip_income: DataFrame) -> DataFrame:
    """Distinct (ZIP, income) pairs, income parsed from its money text (NULL when it has no number)."""
    return zip_income.select("zip_code", currency("income_text").alias("median_income")).distinct()


def zip_top_income(zip_income: DataFrame) -> DataFrame:
    """One row per ZIP with its highest parsed income (NULL when none parses)."""
    return zip_income_parsed(zip_income).groupBy("zip_code").agg(F.max("median_income").alias("median_income"))


def _geo_join(left: DataFrame, geocodes: DataFrame, how: str) -> DataFrame:
    """`left` with the geocode rows of the same point.

    Rows without coordinates match nothing. A left join keeps them, so they get a
    spread of other keys, or all of them would meet in one task.
    """
    geo = parsed_geocodes(geocodes).withColumn("_other", F.lit(0))
    cond = (F.col("lat") == F.col("g_lat")) & (F.col("lon") == F.col("g_lon"))
    if how == "left":
        unplaced = F.col("lat").isNull() | F.col("lon").isNull()
        spread = F.when(unplaced, 1 + F.pmod(F.xxhash64(*left.columns), F.lit(10_000))).otherwise(0).cast("int")
        left = left.withColumn("_spread", spread)
        cond = cond & (F.col("_spread") == F.col("_other"))
    return left.join(geo, cond, how).drop("g_lat", "g_lon", "_other", "_spread")


def incidents_with_zip(incidents: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Every incident row once per geocode row at its exact coordinates; NULL ZIP when none.

    A point with two geocode rows gives two rows; NULL coordinates never match.
    """
    rows = incidents.select("dr_no", "date_rptd", "lat", "lon")
    return _geo_join(rows, geocodes, "left").select("dr_no", "date_rptd", "lat", "lon", "zip_code")


def incidents_with_income(incidents: DataFrame, geocodes: DataFrame, zip_income: DataFrame) -> DataFrame:
    """Geocoded incident rows joined to every income row of their exact ZIP text, income parsed.

    Rows whose ZIP has no income row are dropped; rows whose income text has no number keep NULL.
    """
    zipped = incidents_with_zip(incidents, geocodes).where(F.col("zip_code").isNotNull())
    income = zip_income.select("zip_code", currency("income_text").alias("median_income"))
    return join_lookup(zipped, income, "zip_code", "inner").select("dr_no", "date_rptd", "zip_code", "median_income")


def zips_without_income(incidents: DataFrame, geocodes: DataFrame, zip_income: DataFrame) -> DataFrame:
    """ZIP texts that geocoded incidents fall in but that have no income figure that parses."""
    per_point = incidents.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n"))
    zipped = _geo_join(per_point, geocodes, "inner").where(F.col("zip_code").isNotNull())
    counts = zipped.groupBy("zip_code").agg(F.sum("n").alias("incident_count"))
    usable = zip_income_parsed(zip_income).where(F.col("median_income").isNotNull()).select("zip_code")
    return join_lookup(counts, usable, "zip_code", "left_anti")


def ungeocoded_incidents_by_area(incidents: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Per area: incidents, those without usable coordinates, and located ones with no geocode row.

    Incidents are counted per area and point before the join, which only marks
    whether a geocode row exists.
    """
    located = F.coalesce((F.col("lat") != 0) & (F.col("lon") != 0), F.lit(False))
    points = parsed_geocodes(geocodes).select("g_lat", "g_lon").distinct().withColumn("_matched", F.lit(True))
    rows = incidents.groupBy("area", "lat", "lon").agg(F.count(F.lit(1)).alias("n")).withColumn("_located", located)
    cond = F.col("_located") & (F.col("lat") == F.col("g_lat")) & (F.col("lon") == F.col("g_lon"))
    marked = rows.join(points, cond, "left")
    agg = marked.groupBy("area").agg(
        F.sum("n").alias("incidents"),
        F.sum(F.when(~F.col("_located"), F.col("n")).otherwise(0)).alias("unlocated_count"),
        F.sum(F.when(F.col("_located") & F.col("_matched").isNull(), F.col("n")).otherwise(0)).alias("unmatched_count"),
    )
    located_count = F.col("incidents") - F.col("unlocated_count")
    share = F.when(located_count > 0, F.col("unmatched_count") / located_count)
    return agg.withColumn("unmatched_share", share)


def geocode_conflicts(geocodes: DataFrame) -> DataFrame:
    """Points the reverse geocoding maps to two or more distinct ZIP texts, with the sorted texts."""
    geo = parsed_geocodes(geocodes).where(F.col("zip_code").isNotNull())
    agg = geo.groupBy(F.col("g_lat").alias("lat"), F.col("g_lon").alias("lon")).agg(
        F.array_sort(F.collect_set("zip_code")).alias("zips")
    )
    return agg.select("lat", "lon", F.size("zips").cast("long").alias("zip_count"), "zips").where("zip_count >= 2")


def descent_zip_counts(incidents: DataFrame, geocodes: DataFrame, zip_income: DataFrame, year: int | None) -> DataFrame:
    """Victim counts per (report year, ZIP, income, descent) over joined rows.

    Candidates are incidents with a report date (in `year` when given) and a
    descent other than X or NULL. They are counted per coordinate first, then
    joined to the geocodes (each matching row counts) and to every income row
    of the ZIP text (each counts again), so only aggregated rows are shuffled.
    """
    rows = incidents.where(
        F.col("date_rptd").isNotNull() & F.col("vict_descent").isNotNull() & (F.col("vict_descent") != "X")
    )
    if year is not None:
        # A date range rather than year(...) = year, so a year-partitioned table prunes files.
        rows = rows.where(
            (F.col("date_rptd") >= F.make_date(F.lit(year), F.lit(1), F.lit(1)))
            & (F.col("date_rptd") < F.make_date(F.lit(year + 1), F.lit(1), F.lit(1)))
        )
    per_point = rows.groupBy(F.year("date_rptd").alias("year"), "lat", "lon", "vict_descent").agg(F.count(F.lit(1)).alias("n"))
    zipped = _geo_join(per_point, geocodes, "inner")
    income = zip_income.select("zip_code", currency("income_text").alias("median_income"))
    joined = join_lookup(zipped, income, "zip_code", "inner")
    return joined.groupBy("year", "zip_code", "median_income", "vict_descent").agg(F.sum("n").alias("n"))


def extreme_zips(counts: DataFrame, k: int = 3) -> DataFrame:
    """Per year, the k richest ZIPs (highest income first) and the k poorest (lowest first),
    among ZIPs with a non-NULL income in the joined rows; ties by ZIP text ascending."""
    incomes = counts.where(F.col("median_income").isNotNull()).groupBy("year", "zip_code").agg(
        F.max("median_income").alias("top_income"), F.min("median_income").alias("low_income")
    )
    rich = rank_within(
        incomes, [F.col("top_income").desc(), F.col("zip_code").asc()], partition_by=["year"], ties="row_number", k=k
    ).select("year", F.lit("richest").alias("side"), "rank", "zip_code", F.col("top_income").alias("median_income"))
    poor = rank_within(
        incomes, [F.col("low_income").asc(), F.col("zip_code").asc()], partition_by=["year"], ties="row_number", k=k
    ).select("year", F.lit("poorest").alias("side"), "rank", "zip_code", F.col("low_income").alias("median_income"))
    return rich.unionByName(poor).withColumn("rank", F.col("rank").cast("int"))


def descent_at_extreme_zips(counts: DataFrame, chosen: DataFrame) -> DataFrame:
    """Victims per (year, side, descent) pooled over the chosen ZIPs, with descent labels.

    `chosen` has at most 2k rows per year, so it is broadcast.
    """
    picked = counts.join(F.broadcast(chosen.select("year", "side", "zip_code")), ["year", "zip_code"], "inner")
    agg = picked.groupBy("year", "side", "vict_descent").agg(F.sum("n").cast("long").alias("victim_count"))
    return agg.select("year", "side", "vict_descent", label_of("vict_descent").alias("descent"), "victim_count")


def extreme_income_zips(incidents: DataFrame, geocodes: DataFrame, zip_income: DataFrame, year: int = 2015, k: int = 3) -> DataFrame:
    """The k richest and k poorest ZIPs among those with candidate incidents reported in `year`."""
    chosen = extreme_zips(descent_zip_counts(incidents, geocodes, zip_income, year), k)
    return chosen.select("side", "rank", "zip_code", "median_income")


def descent_extreme_zips(incidents: DataFrame, geocodes: DataFrame, zip_income: DataFrame, side: str, year: int = 2015, k: int = 3) -> DataFrame:
    """Victims by descent pooled over the k richest (or poorest) ZIPs of one report year."""
    # The counts feed both the ZIP ranking and the pooled sum; checkpointing the
    # (small, aggregated) table once keeps the incidents from being scanned twice.
    counts = materialize(descent_zip_counts(incidents, geocodes, zip_income, year))
    chosen = extreme_zips(counts, k).where(F.col("side") == side)
    result = descent_at_extreme_zips(counts, chosen)
    return result.select("vict_descent", "descent", "victim_count").orderBy(F.col("victim_count").desc(), "vict_descent")


def descent_richest_zips(incidents: DataFrame, geocodes: DataFrame, zip_income: DataFrame, year: int = 2015, k: int = 3) -> DataFrame:
    return descent_extreme_zips(incidents, geocodes, zip_income, "richest", year, k)


def descent_poorest_zips(incidents: DataFrame, geocodes: DataFrame, zip_income: DataFrame, year: int = 2015, k: int = 3) -> DataFrame:
    return descent_extreme_zips(incidents, geocodes, zip_income, "poorest", year, k)


def descent_extreme_zips_every_year(incidents: DataFrame, geocodes: DataFrame, zip_income: DataFrame, k: int = 3) -> DataFrame:
    """The richest-versus-poorest comparison for every report year at once, in one pass."""
    counts = materialize(descent_zip_counts(incidents, geocodes, zip_income, None))
    return descent_at_extreme_zips(counts, extreme_zips(counts, k))


def descent_by_zip_year(incidents: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Victims per (ZIP, report year, descent) over geocoded rows; X and NULL descent left out."""
    rows = incidents.where(
        F.col("date_rptd").isNotNull() & F.col("vict_descent").isNotNull() & (F.col("vict_descent") != "X")
    )
    per_point = rows.groupBy("lat", "lon", F.year("date_rptd").alias("year"), "vict_descent").agg(F.count(F.lit(1)).alias("n"))
    zipped = _geo_join(per_point, geocodes, "inner").where(F.col("zip_code").isNotNull())
    return zipped.groupBy("zip_code", "year", "vict_descent").agg(F.sum("n").cast("long").alias("victim_count"))


def descent_by_income_quintile(incidents: DataFrame, geocodes: DataFrame, zip_income: DataFrame) -> DataFrame:
    """Victim descent shares in five ZIP income groups, 1 = poorest.

    ZIPs with a parsed income are numbered by income (ties by ZIP text); the
    i-th of n falls in group floor((i-1)·5/n)+1. The numbering runs over the
    small ZIP table only.
    """
    zips = zip_top_income(zip_income).where(F.col("median_income").isNotNull())
    numbered = rank_within(zips, [F.col("median_income").asc(), F.col("zip_code").asc()], ties="row_number", name="i")
    # The numbering and the count run over the ZIP table (one row per ZIP), not incidents.
    total = F.count(F.lit(1)).over(Window.partitionBy())
    quint = numbered.withColumn("n", total).select(
        "zip_code", (F.floor((F.col("i") - 1) * 5 / F.col("n")) + 1).cast("int").alias("quintile")
    )
    rows = incidents.where(F.col("vict_descent").isNotNull() & (F.col("vict_descent") != "X"))
    per_point = rows.groupBy("lat", "lon", "vict_descent").agg(F.count(F.lit(1)).alias("n"))
    zipped = _geo_join(per_point, geocodes, "inner")
    joined = join_lookup(zipped, quint, "zip_code", "inner")
    agg = joined.groupBy("quintile", "vict_descent").agg(F.sum("n").cast("long").alias("victim_count"))
    share = F.col("victim_count") / F.sum("victim_count").over(Window.partitionBy("quintile"))
    return agg.withColumn("share", share)


def zip_incident_counts_with_income(incidents: DataFrame, geocodes: DataFrame, zip_income: DataFrame) -> DataFrame:
    """Geocoded incidents per ZIP and report year, with the ZIP's highest parsed income."""
    rows = incidents.where(F.col("date_rptd").isNotNull())
    per_point = rows.groupBy("lat", "lon", F.year("date_rptd").alias("year")).agg(F.count(F.lit(1)).alias("n"))
    zipped = _geo_join(per_point, geocodes, "inner").where(F.col("zip_code").isNotNull())
    counts = zipped.groupBy("zip_code", "year").agg(F.sum("n").cast("long").alias("incident_count"))
    return join_lookup(counts, zip_top_income(zip_income), "zip_code", "left")


def nearest_zip_for_ungeocoded(incidents: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Located incidents with no geocode row at their exact point, given the ZIP of the nearest
    geocoded point (great-circle distance; ties to the smallest ZIP text) and the distance.

    Geocoded points grow with the data, so the nearest search switches to
    its grid strategy when they are too many to ship to every task.
    """
    geo = parsed_geocodes(geocodes)
    rows = incidents.where(is_located("lat", "lon")).select("dr_no", "lat", "lon")
    points = geo.select("g_lat", "g_lon").distinct()
    unmatched = rows.join(points, (F.col("lat") == F.col("g_lat")) & (F.col("lon") == F.col("g_lon")), "left_anti")
    refs = geo.where(F.col("zip_code").isNotNull())
    found = nearest_site(unmatched, refs, "lat", "lon", "g_lat", "g_lon", tiebreak=["zip_code"])
    return found.select("dr_no", "lat", "lon", "zip_code", "distance_km")


def restore_missing_coordinates(incidents: DataFrame) -> DataFrame:
    """Incidents without usable coordinates, with the point that other reports record for their address.

    Candidates come from located incidents with the same address and area. The
    one that most different record numbers support is taken, then the one with
    the smallest latitude and longitude. Incidents without a candidate, such as
    those without an address or area, keep NULL coordinates and counts of 0.
    """
    rows = incidents.select("dr_no", "area", normalized_address("location").alias("address"), "lat", "lon")
    known = rows.where(is_located("lat", "lon") & (F.col("address") != "") & F.col("area").isNotNull())
    points = known.groupBy("area", "address", "lat", "lon").agg(F.count_distinct("dr_no").alias("records"))
    best = points.groupBy("area", "address").agg(
        F.min(F.struct(-F.col("records"), "lat", "lon")).alias("_best"), F.count(F.lit(1)).alias("candidate_points")
    )
    votes = best.select(
        "area", "address", "_best.lat", "_best.lon", (-F.col("_best.col1")).alias("supporting_records"), "candidate_points"
    )
    lost = rows.where(~is_located("lat", "lon")).drop("lat", "lon")
    found = lost.join(votes, ["area", "address"], "left").fillna(0, ["supporting_records", "candidate_points"])
    return found.select("dr_no", "area", "address", "lat", "lon", "supporting_records", "candidate_points")


def zip_join_strategies(
    incidents: DataFrame, geocodes: DataFrame, strategies: Sequence[str] = ("merge", "shuffle_hash", "broadcast")
) -> DataFrame:
    """The join of `incidents_with_zip` under each of the named strategies, with the time it took.

    Both tables are saved first, so that `seconds` is the join's own time. The
    plan that ran is logged for each strategy. A broadcast is done whatever the
    size of the geocodes: leave it out where they may not fit an executor.
    """
    rows = materialize(incidents.select("lat", "lon"))
    points = materialize(parsed_geocodes(geocodes).withColumn("_matched", F.lit(True)))
    same_point = (F.col("lat") == F.col("g_lat")) & (F.col("lon") == F.col("g_lon"))
    timed = []
    for strategy in strategies:
        joined = join_with_strategy(rows, points, same_point, "left", strategy)
        counts = joined.agg(F.count(F.lit(1)), F.count("_matched"), F.count_distinct("zip_code"))
        start = time.perf_counter()
        found = counts.collect()[0]
        timed.append((strategy, *found, time.perf_counter() - start))
        LOG.info("%s join:\n%s", strategy, physical_plan(counts))
    schema = "strategy string, joined_rows long, matched_rows long, zip_codes long, seconds double"
    return incidents.sparkSession.createDataFrame(timed, schema)


def crime_types_by_income(incidents: DataFrame, geocodes: DataFrame, zip_income: DataFrame) -> DataFrame:
    """Whether each crime code makes up more of the crime in richer ZIP codes (1) or in poorer ones (-1).

    `income_correlation` is the rank correlation of a ZIP's income and of the
    crime code's share of its incidents, over all ZIPs with an income and
    incidents. ZIPs without the crime code share the lowest ranks, which are
    added as sums, so no row is made for them.
    """
    per_point = incidents.groupBy("lat", "lon", "crm_cd").agg(F.count(F.lit(1)).alias("n"))
    counts = _geo_join(per_point, geocodes, "inner").groupBy("zip_code", "crm_cd").agg(F.sum("n").alias("n"))
    incomes = zip_top_income(zip_income).where("median_income is not null")
    counts = materialize(join_lookup(counts, incomes, "zip_code"))

    def mean_rank(value: str, *group: str):
        """Place by ascending value from 1; equal values get the mean of their places."""
        same = F.count(F.lit(1)).over(Window.partitionBy(*group, value))
        return F.rank().over(Window.partitionBy(*group).orderBy(value)) + (same - 1) / 2

    # One row per ZIP: the lookup of incomes bounds this table.
    zips = counts.groupBy("zip_code", "median_income").agg(F.sum("n").alias("all_n"))
    zips = materialize(zips.select("zip_code", "all_n", mean_rank("median_income").alias("r")))
    total = zips.agg(F.count(F.lit(1)).alias("z"), F.sum("r").alias("sum_r"), F.sum(F.col("r") * F.col("r")).alias("sum_rr"))
    shares = counts.join(zips, "zip_code").withColumn("share", F.col("n") / F.col("all_n"))
    ranked = shares.withColumn("above_none", mean_rank("share", "crm_cd"))
    sums = ranked.groupBy("crm_cd").agg(
        F.sum("n").alias("incidents"), F.count(F.lit(1)).alias("k"), F.sum("r").alias("r"), F.sum("above_none").alias("s"),
        F.sum(F.col("r") * F.col("above_none")).alias("rs"), F.sum(F.col("above_none") * F.col("above_none")).alias("ss"),
    )
    z, sum_r, sum_rr = (total.select(c).scalar() for c in ("z", "sum_r", "sum_rr"))
    none = z - F.col("k")  # ZIPs without the crime code, at rank (none + 1) / 2; the others come after them
    low = (none + 1) / 2
    sum_s = F.col("s") + none * F.col("k") + none * low
    sum_ss = F.col("ss") + 2 * none * F.col("s") + none * none * F.col("k") + none * low * low
    sum_rs = F.col("rs") + none * F.col("r") + (sum_r - F.col("r")) * low
    spread = (z * sum_rr - sum_r * sum_r) * (z * sum_ss - sum_s * sum_s)
    correlation = F.when(spread > 0, (z * sum_rs - sum_r * sum_s) / F.sqrt(spread))
    return sums.select("crm_cd", "incidents", correlation.alias("income_correlation"))
