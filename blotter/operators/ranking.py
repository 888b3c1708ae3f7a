"""Ranking and top-k operators.

A rank filter written as `rank <= k` over a window lets Spark plan a
`WindowGroupLimit` on both sides of the window's shuffle, so each task keeps
only its k best rows (plus ties) per group before anything moves. Even a
ranking over the whole table then shuffles at most about k rows per task,
not the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.columns import ColumnLike, as_column

# How equal values are numbered: 1,2,3 (row_number), 1,1,3 (rank) or 1,1,2 (dense_rank).
TIE_RULES = {
    "row_number": F.row_number,
    "rank": F.rank,
    "dense_rank": F.dense_rank,
}


def rank_within(
    df: DataFrame,
    order: Sequence[Column],
    partition_by: Sequence[ColumnLike] = (),
    ties: str = "rank",
    k: int | None = None,
    name: str = "rank",
) -> DataFrame:
    """Number rows within each group by `order` and optionally keep those numbered k or better.

    `ties` chooses the numbering (see TIE_RULES). For `row_number`, put a
    tie-breaker at the end of `order` so the result is deterministic.
    Without `partition_by` the whole input is one group: use that only on
    aggregated input or together with `k`.
    """
    if ties not in TIE_RULES:
        raise ValueError(f"ties must be one of {sorted(TIE_RULES)}, not {ties!r}")
    keys = [as_column(c) for c in partition_by]
    window = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    ranked = df.withColumn(name, TIE_RULES[ties]().over(window))
    if k is not None:
        ranked = ranked.where(F.col(name) <= F.lit(k))
    return ranked


def top_k(df: DataFrame, by: ColumnLike, k: int, tiebreak: Sequence[ColumnLike] = ()) -> DataFrame:
    """The k rows with the largest `by` (NULLs last), ties broken by `tiebreak` ascending.

    Planned as a per-task top-k followed by one merge of k rows per task.
    """
    order = [as_column(by).desc_nulls_last()] + [as_column(c).asc() for c in tiebreak]
    return df.orderBy(*order).limit(k)


def bottom_k(df: DataFrame, by: ColumnLike, k: int, tiebreak: Sequence[ColumnLike] = ()) -> DataFrame:
    """The k rows with the smallest `by` (NULLs first), ties broken by `tiebreak` ascending."""
    order = [as_column(by).asc_nulls_first()] + [as_column(c).asc() for c in tiebreak]
    return df.orderBy(*order).limit(k)
