"""Every analysis that has reference SQL returns exactly the rows the SQL states.

Runs on the regular tables and on the small copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from blotter import jobs
from blotter.plans import reference_sql
from tests.compare import assert_same_rows

NAMES = [n for n in reference_sql.available() if hasattr(jobs, n)]

# Distances go through different but equivalent float expressions in the two engines.
TOLERANT = {
    "assigned_distance_by_year", "assigned_distance_by_division", "nearest_distance_by_year",
    "nearest_distance_by_division", "firearm_station_pairs", "nearest_station_per_incident",
    "assigned_station_per_incident", "station_catchment_stats", "nearest_zip_for_ungeocoded",
}


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference(spark, data_root, name, folder):
    root = f"{data_root}/{folder}"
    result = getattr(jobs, name)(spark, root)
    tol = 1e-7 if name in TOLERANT else 1e-9
    assert_same_rows(result, root, reference_sql.load(name), rel=tol, abs_tol=tol)
