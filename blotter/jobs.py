"""Runnable jobs: each takes a Spark session and the folder holding the tables.

The folder holds `reports_archive`, `reports_current`, `reports_coded`, `geocodes`,
`zip_income` and `police_stations` as Parquet (see `blotter.sources`). Each job
reads what it needs, runs one analysis and returns its result as a DataFrame;
some run Spark jobs before they return. Jobs that write tables put them under
the session's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans import (
    calendar, enrichment, hotspots, ingest, models, profiles, release, report, series, siting, stations, storage,
)
from blotter.session import output_dir, table_dir
from blotter.sources import (
    read_archive, read_coded_reports, read_current, read_geocodes, read_police_stations, read_zip_income, table_path,
)

LOG = logging.getLogger(__name__)
TYPED_SUBSET = ("dr_no", "date_rptd", "date_occ", "time_occ", "area", "crm_cd", "status", "lat", "lon")


def _incidents(spark: SparkSession, root: str) -> DataFrame:
    return ingest.load_incidents(spark, root)


# Ingest and storage -----------------------------------------------------------


def prepare_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Append and convert both extracts, save the typed incidents table in place of an earlier one, return it read back.

    The saved table's row count and column types are logged.
    """
    saved = ingest.prepare_incidents(
        spark,
        table_path(root, "reports_archive"),
        table_path(root, "reports_current"),
        table_dir(spark, "incidents", root),
    )
    for row in ingest.table_profile(saved).collect():
        LOG.info("incidents: %s", row.asDict())
    return saved


def incidents_table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row count and each column's type of the typed incidents."""
    return ingest.table_profile(_incidents(spark, root))


def export_incidents_csv(spark: SparkSession, root: str) -> DataFrame:
    """Typed incidents written as a header-bearing CSV folder and read back with their types."""
    return storage.export_csv(_incidents(spark, root), table_dir(spark, "incidents-csv", root))


def export_incidents_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Typed incidents written as a Parquet table partitioned by report year, read back."""
    cols = (
        "dr_no", "date_rptd", "date_occ", "time_occ", "area", "crm_cd", "premis_desc",
        "weapon_used_cd", "vict_descent", "status", "lat", "lon",
    )
    written = storage.export_by_year(_incidents(spark, root).select(*cols), table_dir(spark, "incidents-by-year", root))
    return written.select("year", *cols)


def incident_row_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every incident row with an identifier unique to the row (identical rows get different ids)."""
    rows = _incidents(spark, root).select("dr_no", "date_occ", "area")
    return rows.select(F.monotonically_increasing_id().alias("incident_id"), "dr_no", "date_occ", "area")


def invalid_incident_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows failing a conversion, written to a quarantine table; source, record and failing columns."""
    quarantined = ingest.quarantine_invalid_rows(
        read_archive(spark, root), read_current(spark, root), output_dir(spark, "quarantine")
    )
    return quarantined.select("source", "dr_no", "bad_columns")


def duplicate_report_rows(spark: SparkSession, root: str) -> DataFrame:
    """Row contents exported more than once, with the number of copies."""
    return ingest.duplicate_rows(read_archive(spark, root), read_current(spark, root))


def dedupe_incidents(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per record number, the current extract's version preferred."""
    return ingest.latest_per_record(read_archive(spark, root), read_current(spark, root)).select(*TYPED_SUBSET)


def merge_current_into_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the current extract into a one-row-per-record table built from the archive."""
    path = output_dir(spark, "incidents-merged")
    archive = ingest.typed_reports(read_archive(spark, root))
    storage.write_merge_target(archive, path)
    current = ingest.typed_reports(read_current(spark, root))
    return storage.merge_into(spark, path, current).select(*TYPED_SUBSET)


# Calendar --------------------------------------------------------------------


def top_months_per_year(spark: SparkSession, root: str) -> DataFrame:
    return calendar.top_months_per_year(_incidents(spark, root), k=3, ties="row_number")


def top_months_per_year_ties(spark: SparkSession, root: str) -> DataFrame:
    return calendar.top_months_per_year(_incidents(spark, root), k=3, ties="rank")


def top_months_per_area(spark: SparkSession, root: str) -> DataFrame:
    return calendar.top_months_per_area(_incidents(spark, root), k=3)


def monthly_counts_by_area(spark: SparkSession, root: str) -> DataFrame:
    return calendar.monthly_counts_by_area(_incidents(spark, root))


def yearly_counts_by_crime_type(spark: SparkSession, root: str) -> DataFrame:
    return calendar.yearly_counts_by_crime_type(_incidents(spark, root))


def crime_type_yoy_change(spark: SparkSession, root: str) -> DataFrame:
    return calendar.crime_type_yoy_change(_incidents(spark, root))


def rolling_30_day_area_counts(spark: SparkSession, root: str) -> DataFrame:
    return calendar.rolling_30_day_area_counts(_incidents(spark, root))


def daily_area_spikes(spark: SparkSession, root: str) -> DataFrame:
    return calendar.daily_area_spikes(_incidents(spark, root))


def reporting_delay_by_year(spark: SparkSession, root: str) -> DataFrame:
    return calendar.reporting_delay_by_year(_incidents(spark, root))


def late_reports_by_crime_type(spark: SparkSession, root: str) -> DataFrame:
    return calendar.late_reports_by_crime_type(_incidents(spark, root))


def report_before_occurrence(spark: SparkSession, root: str) -> DataFrame:
    return calendar.report_before_occurrence(_incidents(spark, root))


def approx_delay_quantiles_by_crime_type(spark: SparkSession, root: str) -> DataFrame:
    return calendar.approx_delay_quantiles_by_crime_type(_incidents(spark, root))


def hourly_profile_by_area(spark: SparkSession, root: str) -> DataFrame:
    return calendar.hourly_profile_by_area(_incidents(spark, root))


def weekday_hour_matrix(spark: SparkSession, root: str) -> DataFrame:
    return calendar.weekday_hour_matrix(_incidents(spark, root))


# Profiles --------------------------------------------------------------------


def street_day_parts(spark: SparkSession, root: str) -> DataFrame:
    return profiles.street_day_parts(_incidents(spark, root), ties="dense_rank")


def street_day_parts_ordinal(spark: SparkSession, root: str) -> DataFrame:
    return profiles.street_day_parts(_incidents(spark, root), ties="row_number")


def street_day_parts_by_year(spark: SparkSession, root: str) -> DataFrame:
    return profiles.street_day_parts_by_year(_incidents(spark, root))


def day_parts_by_premises(spark: SparkSession, root: str) -> DataFrame:
    return profiles.day_parts_by_premises(_incidents(spark, root))


def part_of_day_pivot_by_area(spark: SparkSession, root: str) -> DataFrame:
    return profiles.part_of_day_pivot_by_area(_incidents(spark, root))


def weapon_category_by_part_of_day(spark: SparkSession, root: str) -> DataFrame:
    return profiles.weapon_category_by_part_of_day(_incidents(spark, root))


def victims_by_descent(spark: SparkSession, root: str) -> DataFrame:
    return profiles.victims_by_descent(_incidents(spark, root))


def victim_age_bands(spark: SparkSession, root: str) -> DataFrame:
    return profiles.victim_age_bands(_incidents(spark, root))


def victim_sex_by_crime_type(spark: SparkSession, root: str) -> DataFrame:
    return profiles.victim_sex_by_crime_type(_incidents(spark, root))


def firearm_share_by_area_year(spark: SparkSession, root: str) -> DataFrame:
    return profiles.firearm_share_by_area_year(_incidents(spark, root))


def clearance_rate_by_area_year(spark: SparkSession, root: str) -> DataFrame:
    return profiles.clearance_rate_by_area_year(_incidents(spark, root))


def clearance_rate_by_crime_type(spark: SparkSession, root: str) -> DataFrame:
    return profiles.clearance_rate_by_crime_type(_incidents(spark, root))


def top_crime_types_per_area(spark: SparkSession, root: str) -> DataFrame:
    return profiles.top_crime_types_per_area(_incidents(spark, root), k=5)


def top_premises_per_area(spark: SparkSession, root: str) -> DataFrame:
    return profiles.top_premises_per_area(_incidents(spark, root), k=3)


def top_addresses(spark: SparkSession, root: str) -> DataFrame:
    return profiles.top_addresses(_incidents(spark, root), k=20)


def area_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return profiles.area_name_variants(_incidents(spark, root))


def incident_counts_rollup(spark: SparkSession, root: str) -> DataFrame:
    return profiles.incident_counts_rollup(_incidents(spark, root))


def mocode_frequencies(spark: SparkSession, root: str) -> DataFrame:
    return profiles.mocode_frequencies(_incidents(spark, root))


def mocode_pairs(spark: SparkSession, root: str) -> DataFrame:
    return profiles.mocode_pairs(_incidents(spark, root), k=100)


# Stations --------------------------------------------------------------------


def _stations(spark: SparkSession, root: str) -> DataFrame:
    return read_police_stations(spark, root)


def located_firearm_incidents(spark: SparkSession, root: str) -> DataFrame:
    return stations.located_firearm_incidents(_incidents(spark, root))


def assigned_distance_by_year(spark: SparkSession, root: str) -> DataFrame:
    return stations.assigned_distance_by_year(_incidents(spark, root), _stations(spark, root))


def assigned_distance_by_division(spark: SparkSession, root: str) -> DataFrame:
    return stations.assigned_distance_by_division(_incidents(spark, root), _stations(spark, root))


def nearest_distance_by_year(spark: SparkSession, root: str) -> DataFrame:
    return stations.nearest_distance_by_year(_incidents(spark, root), _stations(spark, root))


def nearest_distance_by_division(spark: SparkSession, root: str) -> DataFrame:
    return stations.nearest_distance_by_division(_incidents(spark, root), _stations(spark, root))


def firearm_station_pairs(spark: SparkSession, root: str) -> DataFrame:
    return stations.firearm_station_pairs(_incidents(spark, root), _stations(spark, root))


def nearest_station_per_incident(spark: SparkSession, root: str) -> DataFrame:
    return stations.nearest_station_per_incident(_incidents(spark, root), _stations(spark, root))


def assigned_station_per_incident(spark: SparkSession, root: str) -> DataFrame:
    return stations.assigned_station_per_incident(_incidents(spark, root), _stations(spark, root))


def station_catchment_stats(spark: SparkSession, root: str) -> DataFrame:
    return stations.station_catchment_stats(_incidents(spark, root), _stations(spark, root))


def nearest_vs_assigned_by_area(spark: SparkSession, root: str) -> DataFrame:
    return stations.nearest_vs_assigned_by_area(_incidents(spark, root), _stations(spark, root))


def distance_band_histogram(spark: SparkSession, root: str) -> DataFrame:
    return stations.distance_band_histogram(_incidents(spark, root), _stations(spark, root))


# Enrichment ------------------------------------------------------------------


def incidents_with_zip(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.incidents_with_zip(_incidents(spark, root), read_geocodes(spark, root))


def incidents_with_income(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.incidents_with_income(_incidents(spark, root), read_geocodes(spark, root), read_zip_income(spark, root))


def zip_income_parsed(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.zip_income_parsed(read_zip_income(spark, root))


def zips_without_income(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.zips_without_income(_incidents(spark, root), read_geocodes(spark, root), read_zip_income(spark, root))


def ungeocoded_incidents_by_area(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.ungeocoded_incidents_by_area(_incidents(spark, root), read_geocodes(spark, root))


def geocode_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.geocode_conflicts(read_geocodes(spark, root))


def extreme_income_zips(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.extreme_income_zips(
        _incidents(spark, root), read_geocodes(spark, root), read_zip_income(spark, root), year=2015, k=3
    )


def descent_richest_zips(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.descent_richest_zips(
        _incidents(spark, root), read_geocodes(spark, root), read_zip_income(spark, root), year=2015, k=3
    )


def descent_poorest_zips(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.descent_poorest_zips(
        _incidents(spark, root), read_geocodes(spark, root), read_zip_income(spark, root), year=2015, k=3
    )


def descent_extreme_zips_every_year(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.descent_extreme_zips_every_year(
        _incidents(spark, root), read_geocodes(spark, root), read_zip_income(spark, root), k=3
    )


def descent_by_zip_year(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.descent_by_zip_year(_incidents(spark, root), read_geocodes(spark, root))


def descent_by_income_quintile(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.descent_by_income_quintile(
        _incidents(spark, root), read_geocodes(spark, root), read_zip_income(spark, root)
    )


def zip_incident_counts_with_income(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.zip_incident_counts_with_income(
        _incidents(spark, root), read_geocodes(spark, root), read_zip_income(spark, root)
    )


def nearest_zip_for_ungeocoded(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.nearest_zip_for_ungeocoded(_incidents(spark, root), read_geocodes(spark, root))


def restore_missing_coordinates(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.restore_missing_coordinates(_incidents(spark, root))


def zip_join_strategies(spark: SparkSession, root: str) -> DataFrame:
    """Row counts and time of the ZIP join under each join strategy."""
    return enrichment.zip_join_strategies(_incidents(spark, root), read_geocodes(spark, root))


# Series and reports ----------------------------------------------------------


def linked_crime_series(spark: SparkSession, root: str) -> DataFrame:
    return series.linked_crime_series(_incidents(spark, root))


def near_repeat_risk(spark: SparkSession, root: str) -> DataFrame:
    return series.near_repeat_risk(_incidents(spark, root))


def crime_concentration_by_year(spark: SparkSession, root: str) -> DataFrame:
    return hotspots.crime_concentration_by_year(_incidents(spark, root))


def crime_types_by_income(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.crime_types_by_income(_incidents(spark, root), read_geocodes(spark, root), read_zip_income(spark, root))


def district_station_review(spark: SparkSession, root: str) -> DataFrame:
    return stations.district_station_review(_incidents(spark, root), read_police_stations(spark, root))


def occurrence_count_nowcast(spark: SparkSession, root: str) -> DataFrame:
    return calendar.occurrence_count_nowcast(_incidents(spark, root))


def mocode_signatures(spark: SparkSession, root: str) -> DataFrame:
    return profiles.mocode_signatures(read_coded_reports(spark, root))


def station_site_plan(spark: SparkSession, root: str) -> DataFrame:
    return siting.station_site_plan(_incidents(spark, root), read_police_stations(spark, root))


def anonymised_victim_release(spark: SparkSession, root: str) -> DataFrame:
    return release.anonymised_victim_release(_incidents(spark, root))


def yearly_city_report(spark: SparkSession, root: str) -> DataFrame:
    """Save the typed incidents in place of earlier ones and answer the standing questions from that table."""
    return report.yearly_city_report(
        prepare_incidents(spark, root), read_geocodes(spark, root), read_zip_income(spark, root), read_police_stations(spark, root)
    )


# Hotspots --------------------------------------------------------------------


def repeat_location_intervals(spark: SparkSession, root: str) -> DataFrame:
    return hotspots.repeat_location_intervals(_incidents(spark, root))


def location_incident_sessions(spark: SparkSession, root: str) -> DataFrame:
    return hotspots.location_incident_sessions(_incidents(spark, root), max_gap_days=1, min_incidents=3)


def hotspot_grid_cells(spark: SparkSession, root: str) -> DataFrame:
    return hotspots.hotspot_grid_cells(_incidents(spark, root), cells_per_degree=100.0, k=50)


def approx_distinct_locations_by_area(spark: SparkSession, root: str) -> DataFrame:
    return hotspots.approx_distinct_locations_by_area(_incidents(spark, root))


def hotspot_density_clusters(spark: SparkSession, root: str) -> DataFrame:
    return hotspots.hotspot_density_clusters(_incidents(spark, root), radius_km=0.1, min_incidents=50)


def hotspot_kmeans(spark: SparkSession, root: str) -> DataFrame:
    return hotspots.hotspot_kmeans(_incidents(spark, root))


def emerging_hotspots(spark: SparkSession, root: str) -> DataFrame:
    return hotspots.emerging_hotspots(_incidents(spark, root))


# Models ----------------------------------------------------------------------


def arrest_outcome_model(spark: SparkSession, root: str) -> DataFrame:
    return models.arrest_outcome_model(_incidents(spark, root))


def crime_type_from_mocodes(spark: SparkSession, root: str) -> DataFrame:
    return models.crime_type_from_mocodes(_incidents(spark, root))


def monthly_count_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.monthly_count_forecast(_incidents(spark, root))
