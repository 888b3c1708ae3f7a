"""Linked series and near repeats, against comparing all pairs of rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from blotter.operators.near_counts import count_places, near_counts
from tests.test_operators import haversine

SCHEMA = "dr_no long, crm_cd string, date_occ date, lat double, lon double, mocodes string"
DAY = dt.date(2020, 1, 1)


def made_up_incidents(seed: int, rows: int = 400, busy: int = 150) -> list[tuple]:
    """Random incidents, one very busy point, repeated rows, repeated record numbers and unusable rows."""
    rnd = random.Random(seed)
    codes = ["0100", "0200", "0300", "0400", "0500", "0600", "0700"]

    def row(number, place=None):
        lat, lon = place or (round(34 + rnd.random() * 0.03, 3), round(-118 + rnd.random() * 0.03, 3))
        noted = "  ".join(rnd.sample(codes, rnd.randint(1, 3)))
        return (number, rnd.choice("AB"), DAY + dt.timedelta(rnd.randint(0, 500)), lat, lon, noted)

    out = [row(n) for n in range(rows)] + [row(1000 + n, (34.01, -117.99)) for n in range(busy)]
    out += [row(n) for n in range(0, 40, 2)] + out[:25]
    out += [(5000, "A", None, 34.0, -118.0, "0100 0200"), (5001, "A", DAY, 0.0, 0.0, "0100 0200"),
            (5002, "A", DAY, None, -118.0, "0100 0200"), (5003, "A", DAY, 34.0, -118.0, None), (5004, "A", DAY, 34.0, -118.0, "")]
    return out


def series_of(rows: list[tuple]) -> dict:
    usable = [r for r in set(rows) if r[2] and r[3] and r[4] and r[5]]
    leader = {}

    def find(x):
        while leader.setdefault(x, x) != x:
            x = leader[x]
        return x

    for a, b in combinations(usable, 2):
        if (a[0] != b[0] and a[1] == b[1] and abs((a[2] - b[2]).days) <= 30
                and len(set(a[5].split()) & set(b[5].split())) >= 2 and haversine(a[3], a[4], b[3], b[4]) <= 1):
            low, high = sorted((find(a[0]), find(b[0])))
            leader[high] = low
    sizes = Counter(find(x) for x in leader)
    return {x: (find(x), sizes[find(x)]) for x in list(leader)}


def risk_of(rows: list[tuple]) -> dict:
    usable = sorted({r[:5] for r in rows if r[2] and r[3] and r[4]})
    near, soon, both, every = Counter(), Counter(), Counter(), Counter()
    for a, b in combinations(usable, 2):
        if a[1] != b[1] or a[0] == b[0]:
            continue
        km, days = haversine(a[3], a[4], b[3], b[4]), abs((a[2] - b[2]).days)
        place = "same point" if a[3:] == b[3:] else "to 200 m" if km <= 0.2 else "to 400 m" if km <= 0.4 else None
        time = "0-7" if days <= 7 else "8-14" if days <= 14 else "15-28" if days <= 28 else None
        every[a[1]] += 1
        near[a[1], place] += 1
        soon[a[1], time] += 1
        both[a[1], place, time] += 1
    return {(c, p, t): (both[c, p, t], near[c, p] * soon[c, t] / every[c])
            for c, p in near for c2, t in soon if c == c2 and p and t}


def test_near_counts_anywhere_on_the_globe(spark):
    rnd = random.Random(6)
    spots = [(rnd.choice([0, 60, 89.99, -89.99]) + rnd.random() * 0.009, rnd.choice([179.995, -179.999, 0.0]) + rnd.random() * 0.004)
             for _ in range(200)]
    made = {(rnd.randint(1, 2), *rnd.choice(spots), DAY + dt.timedelta(rnd.randint(0, 60))) for _ in range(600)}
    made = [(*r, rnd.randint(1, 3)) for r in sorted(made)]
    expected = Counter()
    for a, b in combinations(made, 2):
        km, days = haversine(*a[1:3], *b[1:3]), abs((a[3] - b[3]).days)
        distance = 0 if a[1:3] == b[1:3] else 1 if km <= 0.2 else 2 if km <= 0.4 else None
        if a[0] == b[0] and distance is not None:
            if distance:
                expected[distance, None] += a[4] * b[4]
            if days <= 28:
                expected[distance, 0 if days <= 7 else 1 if days <= 14 else 2] += a[4] * b[4]
    rows = spark.createDataFrame([("A", *r) for r in made], "crm_cd string, k long, lat double, lon double, date_occ date, n long")
    found = near_counts(rows, "crm_cd", "k", [0.2, 0.4], [7, 14, 28]).collect()
    assert len(expected) == 11 and {(r.distance, r.days): int(r.pairs) for r in found} == expected


def test_places_of_a_crowded_block_are_counted_without_their_pairs():
    """90,000 points within 50 m: listing their 4 billion pairs would take minutes."""
    line, spot = np.divmod(np.arange(90_000), 300)
    ones = np.ones(90_000, int)
    found = count_places(ones, 34 + line / 1e6, -118 + spot / 1e6, ones, ones > 0, [0.2, 0.4])
    assert found == [90_000 * 89_999 // 2] * 2
