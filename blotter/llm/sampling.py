"""Bounded samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def place_of(key: str, seed: int = 7) -> Column:
    """A number from 0 up to 1 that depends on the key alone."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 30)) / (1 << 30)


def bounded_sample(rows: DataFrame, key: str, max_rows: int, seed: int = 7) -> DataFrame:
    """About `max_rows` rows and never more, chosen by the hash of `key`; all rows if there are no more.

    The choice does not depend on the order of rows. Rows are counted first, so
    each task keeps only its share and no sort is needed.
    """
    total = rows.count()
    if total <= max_rows:
        return rows
    return rows.where(place_of(key, seed) < 0.97 * max_rows / total).limit(max_rows)


def crc32_of(key: str) -> Column:
    """Unsigned CRC-32 of the key written as text, for splits that any tool can repeat."""
    return F.crc32(F.col(key).cast("string").cast("binary"))
