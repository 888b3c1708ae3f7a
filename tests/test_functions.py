"""Hand-worked cases for the column expressions."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from blotter.functions import (
    LEGACY_PI,
    age_band,
    currency,
    decimal,
    haversine_km,
    integer,
    is_firearm,
    is_located,
    label_of,
    mocode_set,
    normalized_address,
    part_of_day,
    report_date,
    weapon_category,
)


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_report_dates(spark):
    values = ["02/03/2001 12:00:00 AM", "02/30/2001 12:00:00 AM", "junk", "2001-02-03", "12/31/2019 11:59:59 PM",
              "2/3/2001 12:00:00 AM", None]
    assert one_column(spark, values, report_date) == [
        dt.date(2001, 2, 3), None, None, None, dt.date(2019, 12, 31), None, None]


def test_integers(spark):
    values = ["07", "3.7", "", " 830 ", "-1", "99999999999", None, "1a"]
    assert one_column(spark, values, integer) == [7, None, None, 830, -1, None, None, None]


def test_decimals(spark):
    values = ["34.0500", "34.05", "0", "-118.2437", "abc", "", None, "1.2.3"]
    assert one_column(spark, values, decimal) == [34.05, 34.05, 0.0, -118.2437, None, None, None, None]


def test_currency(spark):
    values = ["$52,500", "-$1,000.50", "---", " $1,200.50", "N/A", None]
    assert one_column(spark, values, currency) == [52500.0, 1000.5, None, 1200.5, None, None]


def test_part_of_day_boundaries(spark):
    values = [459, 500, 1159, 1200, 1659, 1700, 2059, 2100, None, 2500, -5]
    assert one_column(spark, values, part_of_day, "int") == [
        "night", "morning", "morning", "afternoon", "afternoon", "evening", "evening", "night", "night", "night", "night"]


def test_firearm_codes(spark):
    values = ["102", "1AB", "10", "1020", "400", None, "102.0"]
    assert one_column(spark, values, is_firearm) == [True, True, False, False, False, False, False]


def test_weapon_categories(spark):
    values = [None, "102", " 200", "306", "400", "500", "103.0"]
    assert one_column(spark, values, weapon_category) == [
        "none", "firearm", "blade", "blunt", "bodily_force", "other", "firearm"]


def test_located(spark):
    df = spark.createDataFrame(
        [(0.0, 0.0), (0.0, -118.0), (34.0, 0.0), (None, -118.0), (34.0, -118.0)], "lat double, lon double")
    assert [r[0] for r in df.select(is_located("lat", "lon")).collect()] == [False, False, False, False, True]


def test_haversine_known_distances(spark):
    df = spark.createDataFrame([(34.0, -118.0, 35.0, -118.0), (34.0, -118.0, 34.0, -118.0), (None, -118.0, 34.0, -118.0)],
                               "a double, b double, c double, d double")
    true_pi = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    legacy = [r[0] for r in df.select(haversine_km("a", "b", "c", "d", pi=LEGACY_PI)).collect()]
    assert true_pi[0] == pytest.approx(111.1949, abs=1e-4)
    assert legacy[0] == pytest.approx(111.1386, abs=1e-4)
    assert true_pi[1] == 0.0 and true_pi[2] is None


def test_descent_labels(spark):
    values = ["H", "K", "-", "X", None, "W"]
    assert one_column(spark, values, label_of) == ["Hispanic/Latin/Mexican", None, None, None, None, "White"]


def test_address_normalisation(spark):
    values = ["  100  main   st ", "100 MAIN ST", "100\tMain St"]
    assert one_column(spark, values, normalized_address) == ["100 MAIN ST"] * 3


def test_mocode_sets(spark):
    values = ["1822 0344  1822", "", "  ", "0416"]
    assert one_column(spark, values, mocode_set) == [["0344", "1822"], [], [], ["0416"]]


def test_age_bands(spark):
    values = [0, 1, 17, 18, 64, 65, 120, 121, -1, None]
    assert one_column(spark, values, age_band, "int") == [
        None, "1-17", "1-17", "18-24", "55-64", "65+", "65+", None, None, None]


def test_legacy_pi_is_shorter():
    assert LEGACY_PI < math.pi
