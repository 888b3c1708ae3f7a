"""Operators checked against brute force on small inputs built here."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F
from blotter.operators.components import connected_components
from blotter.operators.joins import has_at_most, join_with_strategy
from blotter.operators.ranking import rank_within


def haversine(a, b, c, d, pi=math.pi):
    p = pi / 180
    x = math.sin((c - a) * p / 2) ** 2 + math.cos(a * p) * math.cos(c * p) * math.sin((d - b) * p / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1.0, x)))


def test_tie_rules(spark):
    df = spark.createDataFrame([(m, c) for m, c in zip(range(1, 6), [9, 9, 7, 7, 5])], "month int, n int")
    def kept(ties):
        order = [F.col("n").desc()] + ([F.col("month").asc()] if ties == "row_number" else [])
        return sorted(r["rank"] for r in rank_within(df, order, ties=ties, k=3).collect())
    assert kept("row_number") == [1, 2, 3]
    assert kept("rank") == [1, 1, 3, 3]
    assert kept("dense_rank") == [1, 1, 2, 2, 3]


def _sites_and_points(spark, n_sites, n_points, seed=3):
    rnd = random.Random(seed)
    sites = [(i, f"S{i:03d}", round(34 + rnd.random() * 0.5, 4), round(-118.6 + rnd.random() * 0.5, 4)) for i in range(n_sites)]
    # Two sites on one spot: the lower id must win.
    sites.append((n_sites, "TWIN", sites[0][2], sites[0][3]))
    points = [(j, round(33.9 + rnd.random() * 0.7, 4), round(-118.7 + rnd.random() * 0.7, 4)) for j in range(n_points)]
    points.append((n_points, sites[0][2], sites[0][3]))  # exactly on the twin sites
    points.append((n_points + 1, 10.0, 10.0))  # far from every site
    s = spark.createDataFrame(sites, "sid int, name string, s_lat double, s_lon double")
    p = spark.createDataFrame(points, "pid int, lat double, lon double")
    return sites, points, s, p


def _brute(sites, points, pi=math.pi):
    out = {}
    for pid, lat, lon in points:
        out[pid] = min((haversine(lat, lon, sl, so, pi), sid) for sid, _, sl, so in sites)
    return out


def _check(result, expected):
    got = {r["pid"]: (r["distance_km"], r["sid"]) for r in result.collect()}
    assert set(got) == set(expected)
    for pid, (d, sid) in expected.items():
        assert got[pid][1] == sid, (pid, got[pid], (d, sid))
        assert math.isclose(got[pid][0], d, rel_tol=1e-9, abs_tol=1e-9)


def test_connected_components_of_a_long_chain(spark):
    n = 40
    v = spark.createDataFrame([(i,) for i in range(n)] + [(100,), (101,)], "id int")
    e = spark.createDataFrame([(i, i + 1) for i in range(n - 1)] + [(101, 100)], "src int, dst int")
    labels = {r["id"]: r["component"] for r in connected_components(v, e).collect()}
    assert all(labels[i] == 0 for i in range(n))
    assert labels[100] == labels[101] == 100


def test_connected_components_of_a_chain_in_no_order(spark):
    ids = list(range(1, 3000))
    random.Random(2).shuffle(ids)
    v = spark.createDataFrame([(i,) for i in [*ids, 5000]], "id int")
    e = spark.createDataFrame(list(zip(ids, ids[1:])), "src int, dst int")
    labels = {r["id"]: r["component"] for r in connected_components(v, e).collect()}
    assert labels == {**dict.fromkeys(ids, 1), 5000: 5000}


def test_size_checked_broadcast(spark):
    small = spark.range(5)
    assert has_at_most(small, 5) and not has_at_most(small, 4)


def test_join_strategies_give_equal_rows(spark):
    left = spark.range(200).withColumn("k", F.col("id") % 7)
    right = spark.range(7).withColumnRenamed("id", "k").withColumn("v", F.col("k") * 10)
    results = []
    for strategy in (None, "broadcast", "merge", "shuffle_hash", "shuffle_replicate_nl"):
        rows = join_with_strategy(left, right, "k", "inner", strategy).orderBy("id").collect()
        results.append([tuple(r) for r in rows])
    assert all(r == results[0] for r in results)
