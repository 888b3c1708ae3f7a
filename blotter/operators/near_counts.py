"""Counts of pairs that are close in place, at any time or within some days, without joining the pairs.

Rows go to tiles a few kilometres wide, with those from just outside that may be
near. Places of one latitude are kept in order of longitude with running totals,
so the places within reach of another are counted by where that stretch begins and ends.
Coordinates with few decimals have few latitudes within reach, however many
places there are. Only pairs that are close in time too are compared one by one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.geo import EARTH_RADIUS_KM

TILES_AROUND = 8192  # tiles on a circle of latitude, which are 360 / 8192 degrees high and wide
COMPARED_TOGETHER = 1_000_000


def _half_chord(km):
    """The haversine of a distance."""
    return math.sin(km / EARTH_RADIUS_KM / 2) ** 2


def _stretch(km: float, lat, other_lat):
    """Degrees of longitude within `km` between two latitudes: negative if none, 360 if all."""
    left = _half_chord(km) - np.sin(np.radians(other_lat - lat) / 2) ** 2
    share = left / np.maximum(np.cos(np.radians(lat)) * np.cos(np.radians(other_lat)), 1e-300)
    return np.where(left < 0, -1.0, np.where(share >= 1, 360.0, np.degrees(2 * np.arcsin(np.sqrt(np.clip(share, 0, 1))))))


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before."""
    out = np.ones(len(columns[0]), bool)
    out[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return out


def count_places(of, lat, lon, n, home, bands_km: Sequence[float]) -> list[int]:
    """Pairs of rows at two places at most each of `bands_km` apart, the first place, in order of latitude, being `home`.

    Places are distinct and in order of `of`, `lat` and `lon`. Only those of one `of` are compared.
    """
    starts = np.flatnonzero(_changes(of, lat))
    line = np.cumsum(_changes(of, lat)) - 1
    line_of, line_lat = of[starts], lat[starts]
    degrees, rank = np.unique(lon, return_inverse=True)
    width = len(degrees) + 1
    place = line * width + rank
    total = np.concatenate([[0], np.cumsum(n)])
    reach = math.degrees(max(bands_km) / EARTH_RADIUS_KM) * (1 + 1e-9)
    found = [0] * len(bands_km)
    at, step = np.flatnonzero(home), 0
    while len(at):
        other = line[at] + step
        inside = other < len(starts)
        at, other = at[inside], other[inside]
        inside = (line_of[other] == of[at]) & (line_lat[other] - lat[at] <= reach)
        at, other = at[inside], other[inside]
        for band, km in enumerate(bands_km):
            far = _stretch(km, lat[at], line_lat[other])
            for turn in (0.0, 360.0, -360.0):  # a stretch may run on past 180 degrees
                low, high = lon[at] - far + turn, lon[at] + far + turn
                near = (far >= 0) & ((turn == 0) | (far < 180) & (low <= degrees[-1]) & (high >= degrees[0]))
                if not near.any():
                    continue
                own, base = at[near], other[near] * width
                first = np.searchsorted(place, base + np.searchsorted(degrees, low[near], "left"))
                last = np.searchsorted(place, base + np.searchsorted(degrees, high[near], "right"))
                if step == 0:
                    first = np.maximum(first, own + 1)
                    last = np.maximum(first, last)
                found[band] += int((n[own] * (total[last] - total[first])).sum())
        step += 1
    return found


def count_visits(of, lat, lon, day, n, home, bands_km: Sequence[float], bands_days: Sequence[int]) -> np.ndarray:
    """Pairs of rows by distance and days apart: one line for the same point and one for each of `bands_km`.

    Rows are distinct and in order of `of`, `lat`, `lon` and `day`; the first of a pair is `home`. Each pair counts in its narrowest bands.
    """
    found = np.zeros((len(bands_km) + 1, len(bands_days)), np.int64)
    reach = math.degrees(max(bands_km) / EARTH_RADIUS_KM) * (1 + 1e-9)
    polar = min(90.0, float(np.abs(lat).max()) + reach)
    widest = float(_stretch(max(bands_km) * (1 + 1e-9), polar, polar))
    columns = int(360 / widest)
    columns = columns if columns >= 3 else 1
    column = np.floor((lon + 180) / 360 * columns).astype(np.int64) % columns
    strip = np.floor((lat - lat.min()) / reach).astype(np.int64)
    strips = int(strip.max()) + 2
    group = np.cumsum(_changes(of)) - 1
    cell = (group * strips + strip) * columns + column
    cells, number = np.unique(cell, return_inverse=True)
    longest = max(bands_days)
    day = day.astype(np.int64) - int(day.min()) + longest
    days = int(day.max()) + longest + 1
    moment = number * days + day
    order = np.argsort(moment, kind="stable")
    moment = moment[order]
    limits = [_half_chord(km) for km in bands_km]
    lat_rad, lon_rad, cosine = np.radians(lat), np.radians(lon), np.cos(np.radians(lat))
    own = np.flatnonzero(home)
    for up in (0, 1):
        for aside in (-1, 0, 1) if columns > 1 else (0,):
            beside = (group[own] * strips + strip[own] + up) * columns + (column[own] + aside) % columns
            near = np.minimum(np.searchsorted(cells, beside), len(cells) - 1)
            met = cells[near] == beside
            source, base = own[met], near[met] * days + day[own[met]]
            first, last = np.searchsorted(moment, base - longest), np.searchsorted(moment, base + longest, "right")
            ends = np.cumsum(last - first)
            begin = 0
            while begin < len(source):
                done = int(ends[begin - 1]) if begin else 0
                end = max(begin + 1, int(np.searchsorted(ends, done + COMPARED_TOGETHER, "right")))
                sizes = (last - first)[begin:end]
                a = np.repeat(source[begin:end], sizes)
                b = order[np.arange(len(a)) + np.repeat(first[begin:end] - (ends[begin:end] - sizes - done), sizes)]
                begin = end
                a, b = a[b > a], b[b > a]
                chord = np.sin((lat_rad[b] - lat_rad[a]) / 2) ** 2 + cosine[a] * cosine[b] * np.sin((lon_rad[b] - lon_rad[a]) / 2) ** 2
                close = chord <= limits[-1]
                a, b, chord = a[close], b[close], chord[close]
                distance = np.where((lat[a] == lat[b]) & (lon[a] == lon[b]), 0, np.searchsorted(limits, chord) + 1)
                time = np.searchsorted(bands_days, np.abs(day[b] - day[a]))
                pairs = n[a] * n[b]
                for i, j in np.ndindex(found.shape):
                    found[i, j] += pairs[(distance == i) & (time == j)].sum()
    return found


def near_counts(rows: DataFrame, same: str, of: str | None, bands_km: Sequence[float], bands_days: Sequence[int]) -> DataFrame:
    """How many pairs of `rows` with equal `same` (and `of`, a number) are near: `same`, `distance`, `days` and `pairs`.

    `rows` are distinct by these, `lat`, `lon` and `date_occ`, and each stands for `n`. `distance` is 0
    for the same point, else the number of the band from 1. `days` is the number of its band from 0, or NULL for pairs of
    different points at any time. Pairs of the same point and day are not counted. Bands rise; a pair counts in its narrowest.
    """
    angle = max(bands_km) / EARTH_RADIUS_KM * (1 + 1e-9)
    side = 360.0 / TILES_AROUND
    lat = F.radians(F.abs("lat"))
    edge = F.least(lat + angle, F.lit(math.pi / 2 - 1e-9))
    span = F.degrees(F.asin(F.least(F.lit(1.0), F.lit(math.sin(angle / 2)) / F.sqrt(F.cos(lat) * F.cos(edge)))) * 2)
    tile = lambda at: F.floor(at / side)
    around = F.transform(F.sequence(tile(F.col("lon") - span), tile(F.col("lon") + span)), lambda c: F.pmod(c, F.lit(TILES_AROUND)))
    tiled = (
        rows.select(same, F.col(of).cast("long").alias("of") if of else F.lit(0).cast("long").alias("of"), "lat", "lon",
                    F.unix_date("date_occ").alias("day"), F.col("n").cast("long").alias("n"))
        .withColumn("column", F.explode(F.array_distinct(around)))
        .withColumn("row", F.explode(F.sequence(tile(F.col("lat") - math.degrees(angle)), tile(F.col("lat")))))
        .withColumn("home", (F.col("row") == tile(F.col("lat"))) & (F.col("column") == F.pmod(tile(F.col("lon")), F.lit(TILES_AROUND))))
    )

    def count(part: pa.Table) -> pa.Table:
        columns = [part.column(c).to_numpy() for c in ("of", "lat", "lon", "day", "n", "home")]
        order = np.lexsort(columns[3::-1])
        of, lat, lon, day, n, home = (c[order] for c in columns)
        visits = count_visits(of, lat, lon, day, n, home, bands_km, bands_days)
        first = np.flatnonzero(_changes(of, lat, lon))
        within = count_places(of[first], lat[first], lon[first], np.add.reduceat(n, first), home[first], bands_km)
        out = [(i, j, int(visits[i, j])) for i, j in np.ndindex(visits.shape)]
        out += [(i, None, pairs) for i, pairs in enumerate(np.diff([0, *within]).tolist(), 1)]
        distance, days, pairs = zip(*[r for r in out if r[2]] or [(None, None, 0)])
        key = pa.repeat(part.column(same)[0], len(pairs))
        return pa.table([key, pa.array(distance, pa.int32()), pa.array(days, pa.int32()), pa.array(pairs, pa.int64())],
                        names=[same, "distance", "days", "pairs"])

    kind = rows.schema[same].dataType.simpleString()
    counted = tiled.groupBy(same, "row", "column").applyInArrow(count, f"`{same}` {kind}, distance int, days int, pairs long")
    return counted.where("distance is not null").groupBy(same, "distance", "days").agg(F.sum(F.col("pairs").cast("decimal(38,0)")).alias("pairs"))
