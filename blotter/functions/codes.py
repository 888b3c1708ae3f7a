"""Expressions that classify incidents: part of day, weapon, victim, address and codes."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.columns import ColumnLike, as_column

# Victim descent codes and their labels, as published with the crime data.
DESCENT_LABELS = {
    "A": "Other Asian",
    "B": "Black",
    "C": "Chinese",
    "D": "Cambodian",
    "F": "Filipino",
    "G": "Guamanian",
    "H": "Hispanic/Latin/Mexican",
    "I": "American Indian/Alaskan Native",
    "J": "Japanese",
    "L": "Laotian",
    "O": "Other",
    "P": "Pacific Islander",
    "S": "Samoan",
    "U": "Hawaiian",
    "V": "Vietnamese",
    "W": "White",
    "Z": "Asian Indian",
}

# Part-of-day buckets on the HHMM occurrence time: [start, end) and label.
DAY_PARTS = (
    (500, 1200, "morning"),
    (1200, 1700, "afternoon"),
    (1700, 2100, "evening"),
)
NIGHT = "night"

# Victim age bands: inclusive bounds and label; 0 means "no person victim".
AGE_BANDS = (
    (1, 17, "1-17"),
    (18, 24, "18-24"),
    (25, 34, "25-34"),
    (35, 44, "35-44"),
    (45, 54, "45-54"),
    (55, 64, "55-64"),
    (65, 120, "65+"),
)

# Weapon category by the first character of the weapon code.
WEAPON_CATEGORIES = {"1": "firearm", "2": "blade", "3": "blunt", "4": "bodily_force"}

# Case statuses that mean somebody was arrested: adult and juvenile arrest.
ARREST_STATUSES = ("AA", "JA")


def label_of(code: ColumnLike, labels: dict[str, str] = DESCENT_LABELS) -> Column:
    """Label of a code from a fixed mapping; unmapped codes and NULL give NULL.

    The mapping becomes a literal map, so the lookup runs in generated code
    rather than in a Python worker.
    """
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable(labels.items())])
    return F.try_element_at(mapping, as_column(code))


def part_of_day(hhmm: ColumnLike) -> Column:
    """morning [500, 1200), afternoon [1200, 1700), evening [1700, 2100), else night.

    NULL and out-of-range times are night, as in the published analyses.
    """
    t = as_column(hhmm)
    expr = None
    for start, end, name in DAY_PARTS:
        cond = (t >= start) & (t < end)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(NIGHT)


def is_clock_time(hhmm: ColumnLike) -> Column:
    """True when an HHMM integer is a real clock time (00:00 to 23:59); NULL is not."""
    t = as_column(hhmm)
    return F.coalesce((t >= 0) & (F.floor(t / 100) <= 23) & (t % 100 <= 59), F.lit(False))


def hour_of(hhmm: ColumnLike) -> Column:
    """Hour of an HHMM integer."""
    return (as_column(hhmm) / 100).cast("int")


def is_firearm(weapon_code: ColumnLike) -> Column:
    """Firearm codes are exactly three characters starting with 1 (`102`, also `1AB`)."""
    return F.coalesce(as_column(weapon_code).like("1__"), F.lit(False))


def weapon_category(weapon_code: ColumnLike) -> Column:
    """none, firearm, blade, blunt, bodily_force or other, by the code's first character that is no white space."""
    code = F.regexp_replace(as_column(weapon_code), r"^\s+", "")
    first = F.substring(code, 1, 1)
    expr = F.when(code.isNull(), "none")
    for key, name in WEAPON_CATEGORIES.items():
        expr = expr.when(first == key, name)
    return expr.otherwise("other")


def is_arrest(status: ColumnLike) -> Column:
    """True when the case status records an arrest."""
    return F.coalesce(as_column(status).isin(*ARREST_STATUSES), F.lit(False))


def age_band(age: ColumnLike) -> Column:
    """Age band label for ages 1 to 120; NULL outside (0 means no person victim)."""
    a = as_column(age)
    expr = None
    for low, high, name in AGE_BANDS:
        cond = (a >= low) & (a <= high)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def normalized_address(location: ColumnLike) -> Column:
    """Address text trimmed, with white-space runs collapsed to one space, upper-cased."""
    return F.upper(F.trim(F.regexp_replace(as_column(location), r"\s+", " ")))


def mocode_set(mocodes: ColumnLike) -> Column:
    """The distinct non-empty modus operandi codes of a report, sorted ascending."""
    pieces = F.split(F.trim(F.regexp_replace(as_column(mocodes), r"\s+", " ")), " ")
    return F.array_sort(F.array_distinct(F.filter(pieces, lambda x: x != "")))


def is_located(lat: ColumnLike, lon: ColumnLike) -> Column:
    """True when both coordinates are known and non-zero (0 marks an unknown place)."""
    la, lo = as_column(lat), as_column(lon)
    return F.coalesce((la != 0) & (lo != 0), F.lit(False))
