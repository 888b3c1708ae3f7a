"""Exact k highest inner products for many queries at once.

Method: dual-tree search over cover trees. Queries and data are both indexed: a
node is a centre with a radius that covers its vectors. For a pair of nodes the
centres and radii bound every inner product between them; the pair is dropped if
that bound is under the worst k-th score of the node's queries so far.

Spark deals the data into chunks of near vectors and the queries into blocks;
each task searches one block in one chunk, starting from scores that a small
sample already guarantees. Equal vectors are one vector with its first ids.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.sampling import bounded_sample
from blotter.session import materialize

LEAF, BRANCHES = 1024, 16  # products of large leaves cost less than the bounds of many small ones
SAMPLE, CELLS = 2048, 32
CHUNK, BLOCK = 16_384, 8192  # vectors and queries in a tree


@dataclass
class Node:
    """Rows that lie within `radius` of `centre`, themselves or through children."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Children are centred on points far from one another and cover the points nearest to them."""
    rows = np.arange(len(vectors)) if rows is None else rows
    own = vectors[rows]
    centre = own[0]
    apart = distances(own, centre)
    node = Node(rows, centre, float(apart.max()))
    if len(rows) > LEAF and node.radius > 0:
        nearest, owner = apart, np.zeros(len(rows), np.int64)
        for k in range(1, BRANCHES):
            far = int(nearest.argmax())
            if nearest[far] == 0:
                break
            to_new = distances(own, own[far])
            owner[to_new < nearest] = k
            nearest = np.minimum(nearest, to_new)
        parts = [rows[owner == k] for k in range(int(owner.max()) + 1)]
        node.children = [cover_tree(vectors, p) for p in parts if len(p)]
    return node


def distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors - point) ** 2).sum(axis=1))


def search(queries: np.ndarray, data: np.ndarray, floor: np.ndarray, keep: int) -> tuple[np.ndarray, ...]:
    """Query row, data row and score of every pair that can be among a query's `keep` highest scores.

    `floor` holds a score for each query that its `keep`-th highest is known to reach.
    """
    exact = max(np.abs(queries).max(), 1) * float(max(np.abs(data).max(), 1)) * data.shape[1] < 2**52
    q, d = (queries.astype(float), data.astype(float))
    top = np.full((len(q), keep), -np.inf)
    least = floor.astype(float)
    found = []
    waiting = [(cover_tree(q), cover_tree(d))]
    while waiting:
        a, b = waiting.pop()
        reach = a.centre @ b.centre + a.radius * np.linalg.norm(b.centre) + b.radius * np.linalg.norm(a.centre)
        reach += a.radius * b.radius
        if reach + 1e-9 * abs(reach) + 1e-6 < least[a.rows].min():
            continue
        if b.children and (len(b.rows) >= len(a.rows) or not a.children):
            # The likeliest child comes off the stack first, which raises the least scores early.
            length = float(np.linalg.norm(a.centre))
            waiting += [(a, c) for c in sorted(b.children, key=lambda c: a.centre @ c.centre + c.radius * length)]
        elif a.children:
            waiting += [(c, b) for c in a.children]
        else:
            scores = q[a.rows] @ d[b.rows].T if exact else queries[a.rows] @ data[b.rows].T
            i, j = np.nonzero(scores >= least[a.rows, None])
            if len(i):
                found.append((a.rows[i], b.rows[j], scores[i, j].astype(np.int64)))
                merged = np.concatenate([top[a.rows], scores], axis=1)
                top[a.rows] = np.partition(merged, merged.shape[1] - keep, axis=1)[:, -keep:]
                least[a.rows] = np.maximum(least[a.rows], top[a.rows].min(axis=1))
    if not found:
        none = np.zeros(0, np.int64)
        return none, none, none
    i, j, scores = (np.concatenate(x) for x in zip(*found))
    good = scores >= least[i]
    return i[good], j[good], scores[good]


def top_inner_products(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "vector",
                       k: int = 20) -> DataFrame:
    """The `k` rows of `vectors` with the highest inner product, for every row of `queries`.

    Vectors are arrays of whole numbers whose inner products fit 64 bits; a
    shorter one counts as if it ended in zeros. NULL vectors and vectors that
    hold NULL take no part. A row is no candidate for a query with its own id.
    Returns `query_id`, `rank` (from 1), `id_col` and `score`; equal scores go to
    the smaller id, and queries with fewer candidates have fewer rows.
    """
    spark = vectors.sparkSession

    def clean(df: DataFrame) -> DataFrame:
        v = F.col(vector_col).cast("array<long>")
        whole = "id is not null and v is not null and forall(v, x -> x is not null)"
        return df.select(F.col(id_col).alias("id"), v.alias("v")).where(whole)

    first = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    data = clean(vectors).distinct().withColumn("_n", first).where(F.col("_n") <= k + 1)
    data = materialize(data.groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    asked = clean(queries).distinct()
    size = data.agg(F.max(F.size("v"))).first()[0] or 0
    size = max(size, asked.agg(F.max(F.size("v"))).first()[0] or 0, 1)
    padded = F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("v"))).alias("v")
    data, asked = data.select("ids", padded), asked.select("id", padded)

    table = bounded_sample(data.select("v"), "v", SAMPLE).toArrow()
    sample = spark.sparkContext.broadcast(_matrix(table.column("v").combine_chunks(), size))
    cells = _cells(sample, min(CELLS, -(-data.count() // CHUNK)))
    placed = materialize(data.withColumn("cell", cells("v")))
    counts = {r["cell"]: r["count"] for r in placed.groupBy("cell").count().collect()}  # CELLS rows at most
    parts = F.create_map(*[F.lit(x) for c, n in (counts or {0: 1}).items() for x in (c, -(-n // CHUNK))])
    blocks = max(1, -(-asked.count() // BLOCK))

    salted = placed.withColumn("part", F.pmod(F.xxhash64("v"), parts[F.col("cell")])).select(
        "ids", "v", "cell", "part", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    )
    every = [(c, p) for c, n in sorted(counts.items()) for p in range(-(-n // CHUNK))]
    chunk = lambda c, p: F.struct(F.lit(c).alias("cell"), F.lit(p).cast("long").alias("part"))
    chunks = F.array(*[chunk(c, p) for c, p in every or [(0, 0)]])
    spread = asked.select(
        "id", "v", _floors(sample, size, k + 1)("v").alias("floor"),
        F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.explode(chunks).alias("chunk"),
    ).select("id", "v", "floor", "block", "chunk.*")

    id_type = dict(data.select(F.explode("ids").alias("i")).dtypes)["i"]
    keys = ["cell", "part", "block"]
    found = spread.groupBy(*keys).cogroup(salted.groupBy(*keys)).applyInArrow(
        _search_chunk(size, k + 1), f"query_id {id_type}, ids array<{id_type}>, score long"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), id_col))
    rows = found.select("query_id", F.explode("ids").alias(id_col), "score").where(F.col("query_id") != F.col(id_col))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", id_col, "score")


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _cells(sample, most: int):
    """The nearest of up to `most` sampled vectors that lie far apart."""

    @F.pandas_udf("int")
    def cell(vectors):
        import pandas as pd

        known = sample.value.astype(float)
        if not len(known):
            return pd.Series(np.zeros(len(vectors), np.int32))
        centres, nearest = [0], distances(known, known[0])
        while len(centres) < min(most, len(known)):
            centres.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, distances(known, known[centres[-1]]))
        points = known[centres]
        v = np.stack(vectors.to_numpy()).astype(float)
        return pd.Series(((points**2).sum(axis=1) - 2 * v @ points.T).argmin(axis=1).astype(np.int32))

    return cell


def _floors(sample, size: int, keep: int):
    """A score that each query's `keep`-th highest reaches at least."""

    @F.pandas_udf("double")
    def floor(vectors):
        import pandas as pd

        known = sample.value.astype(float)
        if len(known) < keep:
            return pd.Series(np.full(len(vectors), -np.inf))
        scores = np.stack(vectors.to_numpy()).astype(float) @ known.T
        low = np.partition(scores, scores.shape[1] - keep, axis=1)[:, -keep]
        return pd.Series(low - 1e-9 * np.abs(low))  # scores beyond 2**53 are rounded

    return floor


def _search_chunk(size: int, keep: int):
    def run(asked: pa.Table, data: pa.Table) -> pa.Table:
        i = j = scores = np.zeros(0, np.int64)
        if asked.num_rows and data.num_rows:
            q, d = (_matrix(t.column("v").combine_chunks(), size) for t in (asked, data))
            i, j, scores = search(q, d, asked.column("floor").to_numpy(), keep)
        ids = data.column("ids").take(pa.array(j))
        ids = ids.cast(pa.list_(pa.field("element", ids.type.value_type)))  # elements may be NULL, as declared
        return pa.table({"query_id": asked.column("id").take(pa.array(i)), "ids": ids, "score": pa.array(scores)})

    return run
