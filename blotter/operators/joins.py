"""Join helpers: size-checked broadcasts and caller-chosen join strategies."""

from __future__ import annotations

import contextlib
import io
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup table (rows) that is broadcast to every task without further thought.
# Police stations, ZIP incomes and similar dimension tables are far below it.
BROADCAST_ROW_LIMIT = 100_000

JOIN_STRATEGIES = ("broadcast", "merge", "shuffle_hash", "shuffle_replicate_nl")


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when `df` has no more than `max_rows` rows.

    Runs a job that stops after `max_rows + 1` rows, so checking a table that
    turns out to be huge costs no more than reading a few of its rows.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def join_lookup(
    fact: DataFrame,
    lookup: DataFrame,
    on: Column | str | Sequence[str],
    how: str = "inner",
    max_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join a fact table to a lookup table, broadcasting the lookup when its size is proven small.

    If the lookup has more than `max_rows` rows the join is left to Spark, which
    shuffles both sides (and adaptive execution may still broadcast at run time).
    """
    side = F.broadcast(lookup) if has_at_most(lookup, max_rows) else lookup
    return fact.join(side, on=on, how=how)


def join_with_strategy(
    left: DataFrame,
    right: DataFrame,
    on: Column | str | Sequence[str],
    how: str = "inner",
    strategy: str | None = None,
) -> DataFrame:
    """Join under a strategy the caller picks; the rows are the same for every strategy.

    `strategy` is a Spark join hint for the right side: broadcast, merge
    (sort-merge), shuffle_hash or shuffle_replicate_nl; None lets Spark choose.
    The named strategy is used whatever the sizes: name `broadcast` only for a
    right side that fits every executor's memory (`join_lookup` checks that itself).
    """
    if strategy is None:
        return left.join(right, on=on, how=how)
    if strategy not in JOIN_STRATEGIES:
        raise ValueError(f"strategy must be one of {JOIN_STRATEGIES}, not {strategy!r}")
    return left.join(right.hint(strategy), on=on, how=how)


def physical_plan(df: DataFrame) -> str:
    """How Spark carries out `df`; once it has been collected, the plan that ran."""
    with contextlib.redirect_stdout(io.StringIO()) as text:
        df.explain()
    return text.getvalue()
