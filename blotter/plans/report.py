"""The city's standing questions, answered together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.plans import calendar, enrichment, profiles, stations as distances


def yearly_city_report(incidents: DataFrame, geocodes: DataFrame, zip_income: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per report year: how many incidents, when, to whom, and how far from a police station.

    Busiest month, busiest part of the day for street crime, commonest victim
    descent in the richest and poorest ZIP codes, and firearm incidents with
    their mean distance to the nearest and to the assigned station (these by year
    of occurrence). What a year has no rows for is NULL. `incidents` is read by
    every question, so pass a saved table.
    """
    reported = incidents.where(F.col("date_rptd").isNotNull())
    years = reported.groupBy(F.year("date_rptd").alias("year")).agg(F.count(F.lit(1)).alias("incidents"))
    month = calendar.top_months_per_year(incidents, k=1).select("year", F.col("month").alias("busiest_month"))

    def most_frequent(rows: DataFrame, value: str, count: str, name: str) -> DataFrame:
        first = F.min(F.struct(-F.col(count), F.col(value)))[value]
        return rows.groupBy("year").agg(first.alias(name))

    parts = profiles.street_day_parts_by_year(incidents)
    descents = enrichment.descent_extreme_zips_every_year(incidents, geocodes, zip_income)
    nearest = distances.nearest_distance_by_year(incidents, stations)
    assigned = distances.assigned_distance_by_year(incidents, stations)
    answers = [
        month,
        most_frequent(parts, "part_of_day", "crime_count", "street_part_of_day"),
        *[most_frequent(descents.where(F.col("side") == s), "vict_descent", "victim_count", f"{s}_descent") for s in enrichment.SIDES],
        nearest.select("year", F.col("crime_count").alias("firearm_incidents"), F.col("average_distance").alias("nearest_station_km")),
        assigned.select("year", F.col("average_distance").alias("assigned_station_km")),
    ]
    return reduce(lambda report, answer: report.join(answer, "year", "left"), answers, years).fillna(0, ["firearm_incidents"])
