"""Column expressions: parsing, classification and geometry, all built-in Spark functions."""

from blotter.functions.codes import (
    AGE_BANDS,
    ARREST_STATUSES,
    DAY_PARTS,
    DESCENT_LABELS,
    age_band,
    hour_of,
    is_arrest,
    is_clock_time,
    is_firearm,
    is_located,
    label_of,
    mocode_set,
    normalized_address,
    part_of_day,
    weapon_category,
)
from blotter.functions.geo import EARTH_RADIUS_KM, LEGACY_PI, grid_cell, haversine_km
from blotter.functions.parse import currency, decimal, integer, report_date

__all__ = [
    "AGE_BANDS",
    "ARREST_STATUSES",
    "DAY_PARTS",
    "DESCENT_LABELS",
    "EARTH_RADIUS_KM",
    "LEGACY_PI",
    "age_band",
    "currency",
    "decimal",
    "grid_cell",
    "haversine_km",
    "hour_of",
    "integer",
    "is_arrest",
    "is_clock_time",
    "is_firearm",
    "is_located",
    "label_of",
    "mocode_set",
    "normalized_address",
    "part_of_day",
    "report_date",
    "weapon_category",
]
