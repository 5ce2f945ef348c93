"""Find the vectors with the greatest inner products, exactly, in buckets of similar length.

A product is at most the product of both lengths, so what a query still needs to
beat sets a cosine that the vectors of a bucket must reach. Where no cosine can do,
the bucket is skipped, and with it all shorter ones. Where a low one will do, the
bucket is cut by length alone. Where only a high one will do, vectors must resemble
the query in its strongest coordinates, and sorted coordinates tell which ones do.
What is left is verified by its product.

On the cluster, the longest vectors give each query a first bound. Queries with
similar bounds form blocks, and a vector only travels to the blocks it is long
enough for.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formtable.llm.storage import numbered, stored
from formtable.sources.tables import read_table

LONGEST = 1024  # vectors that give the first bounds
CELL_BYTES = 32_000_000  # of queries, and of vectors, that a task compares at once
CELLS = 64  # tasks for each block of queries, where there are enough vectors
LEAST_IN_CELL = 1024
BUCKET = 2048
QUERIES_AT_ONCE = 256
SHARP = 0.9  # the cosine from which coordinates rule out more than they cost
FOCUS = 4  # coordinates looked at
SLACK = 1e-9  # for the rounding of lengths and angles
NO_ID = np.iinfo(np.int64).max


def _packed(steps: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.and_(batch.column("id").is_valid(), batch.column("vector").is_valid()))
            vectors = batch.column("vector")
            values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * steps)
            sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(len(sizes)), sizes)
            whole = np.bincount(row, ~np.isfinite(values), len(sizes)) == 0
            with np.errstate(invalid="ignore", over="ignore"):
                length = np.sqrt(np.bincount(row, values * values, len(sizes)))
            ends = np.concatenate([[0], np.cumsum(sizes)])
            blobs = [values[a:b].tobytes() for a, b in zip(ends[:-1][whole], ends[1:][whole])]
            yield pa.RecordBatch.from_arrays([batch.column("id").filter(pa.array(whole)), pa.array(length[whole]),
                                              pa.array(blobs, pa.binary())], names=["id", "length", "vector"])
    return run


def packed(vectors: DataFrame, id_col: str, vector_col: str, steps: int) -> DataFrame:
    """``(id, length, vector)``: the vectors in whole steps, as bytes, without incomplete ones."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return rows.mapInArrow(_packed(steps), "id long, length double, vector binary")


def matrix(vectors: list[bytes], width: int) -> np.ndarray:
    """One row per packed vector; shorter ones end in zeros."""
    return np.frombuffer(b"".join(v.ljust(8 * width, b"\0") for v in vectors)).reshape(len(vectors), width)


class Coordinates:
    """The directions of a bucket's vectors, sorted in each coordinate."""

    def __init__(self, vectors: np.ndarray, lengths: np.ndarray):
        self.directions = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(self.directions, axis=0)
        self.sorted = np.take_along_axis(self.directions, self.order, axis=0)

    def near(self, direction: np.ndarray, cosine: float) -> np.ndarray:
        """Vectors that can have this ``cosine`` or more with ``direction``, by its strongest coordinates."""
        focus = np.argsort(-np.abs(direction))[:FOCUS]
        angle, most = np.arccos(np.clip(direction[focus], -1, 1)), np.arccos(min(cosine, 1.0)) + 1e-6
        low, high = np.cos(np.minimum(angle + most, np.pi)) - SLACK, np.cos(np.maximum(angle - most, 0)) + SLACK
        ranges = [(np.searchsorted(self.sorted[:, c], a), np.searchsorted(self.sorted[:, c], b, "right"))
                  for c, a, b in zip(focus, low, high)]
        best = min(range(len(focus)), key=lambda i: ranges[i][1] - ranges[i][0])
        rows = self.order[slice(*ranges[best]), focus[best]]
        seen = self.directions[rows[:, None], focus]
        return rows[((seen >= low) & (seen <= high)).all(axis=1)]


class Best:
    """The ``k`` best ``(score, id)`` of each query so far, and what a further one must beat or equal."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int, bound: np.ndarray, bound_id: np.ndarray):
        self.ids, self.queries, self.k = ids, queries, k
        self.bound, self.bound_id = bound.copy(), bound_id.copy()
        self.score = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), NO_ID)

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in scores of ``rows``; the lesser id wins a tie, and no row finds its own id."""
        good = (scores > self.bound[rows]) | (scores == self.bound[rows]) & (ids <= self.bound_id[rows])
        good &= ids != self.ids[rows]
        rows, scores, ids = rows[good], scores[good], ids[good]
        if not len(rows):
            return
        own = np.unique(rows)
        rows = np.concatenate([rows, np.repeat(own, self.k)])
        scores = np.concatenate([scores, self.score[own].ravel()])
        ids = np.concatenate([ids, self.found[own].ravel()])
        order = np.lexsort((ids, -scores, rows))
        rows, scores, ids = rows[order], scores[order], ids[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        kept = place < self.k
        self.score[rows[kept], place[kept]] = scores[kept]
        self.found[rows[kept], place[kept]] = ids[kept]
        last, last_id = self.score[own, -1], self.found[own, -1]
        better = (last > self.bound[own]) | (last == self.bound[own]) & (last_id < self.bound_id[own])
        self.bound[own[better]], self.bound_id[own[better]] = last[better], last_id[better]

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Look through ``vectors``, longest first."""
        lengths = np.sqrt((vectors * vectors).sum(axis=1))
        order = np.argsort(-lengths, kind="stable")
        ids, vectors, lengths = ids[order], vectors[order], lengths[order]
        own = np.sqrt((self.queries * self.queries).sum(axis=1))
        for at in range(0, len(ids), BUCKET):
            part = slice(at, at + BUCKET)
            # The least length that a vector needs, and the cosine that the longest one here needs.
            needed = np.where(self.bound > 0, self.bound / np.maximum(own, 1e-300), 0) * (1 - SLACK)
            cosine = needed / max(lengths[at], 1e-300)
            if not (needed <= lengths[at]).any():
                break
            wide = np.flatnonzero((needed <= lengths[at]) & (cosine < SHARP))
            for i in range(0, len(wide), QUERIES_AT_ONCE):
                rows = wide[i:i + QUERIES_AT_ONCE]
                long = int(np.searchsorted(-lengths[part], -needed[rows].min(), "right"))
                scores = self.queries[rows] @ vectors[part][:long].T
                r, c = np.nonzero(scores >= self.bound[rows][:, None])
                self.add(rows[r], scores[r, c], ids[part][c])
            sharp = np.flatnonzero((needed <= lengths[at]) & (cosine >= SHARP))
            if len(sharp):
                index = Coordinates(vectors[part], lengths[part])
                for row in sharp:
                    near = index.near(self.queries[row] / own[row], cosine[row])
                    self.add(np.full(len(near), row), vectors[part][near] @ self.queries[row], ids[part][near])


def _first_bounds(longest: list[tuple[int, bytes]], k: int):
    @F.pandas_udf("bound double, bound_id long")
    def bounds(ids: pd.Series, vectors: pd.Series) -> pd.DataFrame:
        width = max(map(len, [*vectors, *(v for _, v in longest)]), default=0) // 8
        none = np.full(len(ids), -np.inf), np.full(len(ids), NO_ID)
        best = Best(ids.to_numpy(), matrix(list(vectors), width), k, *none)
        best.search(np.array([i for i, _ in longest], np.int64), matrix([v for _, v in longest], width))
        return pd.DataFrame({"bound": best.bound, "bound_id": best.bound_id})
    return bounds


def _search_cell(k: int):
    def run(cell: pd.DataFrame) -> pd.DataFrame:
        width = cell["vector"].map(len).max() // 8
        asked, held = cell[cell["asks"]], cell[~cell["asks"]]
        best = Best(asked["id"].to_numpy(), matrix(list(asked["vector"]), width), k, asked["bound"].to_numpy(),
                    asked["bound_id"].to_numpy())
        best.search(held["id"].to_numpy(), matrix(list(held["vector"]), width))
        row, place = np.nonzero(best.found != NO_ID)
        score = np.clip(best.score[row, place], -2.0**63, 2.0**63 - 1024).astype(np.int64)
        return pd.DataFrame({"query_id": best.ids[row], "vec_id": best.found[row, place], "score": score})
    return run


def _size(rows: DataFrame) -> tuple[int, int]:
    """Number of rows, and bytes of their vectors."""
    return tuple(rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("vector")), F.lit(0))).first())


def _cells(asked: DataFrame, vectors: DataFrame) -> DataFrame:
    """Queries and vectors in a ``cell`` for each block of queries and share of the vectors.

    A vector shorter than all that a block of queries can use is not sent there.
    """
    n, held = _size(vectors)
    shares = max(min(CELLS, math.ceil(n / LEAST_IN_CELL)), math.ceil(held / CELL_BYTES), 1)
    n, held = _size(asked)
    in_block = math.ceil(n / max(1, math.ceil(held / CELL_BYTES))) or 1
    asked = asked.withColumn("block", F.floor(F.col("place") / in_block).cast("int"))
    reaches = [r[1] for r in asked.groupBy("block").agg(F.min("reach")).orderBy("block").collect()]
    asked = asked.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    # Blocks stand in the order of their reach, so a vector serves the first ones.
    served = F.size(F.filter(F.array(*map(F.lit, reaches)).cast("array<double>"), lambda reach: reach <= F.col("length")))
    sent = vectors.withColumn("block", F.explode(F.when(served > 0, F.sequence(F.lit(0), served - 1))))
    sent = sent.withColumn("share", F.pmod(F.xxhash64("id"), F.lit(shares)).cast("int"))
    columns = ["block", "share", "id", "vector"]
    return asked.select(*columns, "bound", "bound_id", F.lit(True).alias("asks")).union(
        sent.select(*columns, F.lit(None), F.lit(None), F.lit(False)))


def greatest_products(queries: DataFrame, vectors: DataFrame, k: int = 5, steps: int = 256,
                      id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors with the greatest inner product with each query.

    Components are rounded down to whole ``1 / steps``, and scores count such steps
    squared, so they are exact and the same in any order while squared lengths stay
    below 2**53. Equal scores rank by the lesser id. A query never finds its own id;
    of queries that share an id, one takes part. Repeated rows of ``vectors`` are
    vectors of their own. Rows without an id, and vectors that are null or hold a null
    or non-finite component, take no part. Of vectors of different sizes, the shorter
    ones end in zeros.
    """
    vectors = stored(packed(vectors, id_col, vector_col, steps), "vectors")
    longest = vectors.orderBy(F.col("length").desc(), "id").limit(LONGEST).select("id", "vector").collect()
    asked = packed(queries, id_col, vector_col, steps).groupBy("id").agg(F.min(F.struct("vector", "length")).alias("v"))
    asked = asked.select("id", "v.*").withColumn("b", _first_bounds([tuple(r) for r in longest], k)("id", "vector"))
    reach = F.when(F.col("b.bound") > 0, F.col("b.bound") / F.col("length") * (1 - SLACK)).otherwise(0.0)
    asked = numbered(asked.select("id", "vector", "b.*", reach.alias("reach")), [], ["reach", "id"], "place", "queries")
    found = _cells(asked, vectors).groupBy("block", "share").applyInPandas(
        _search_cell(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, by inner product."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return greatest_products(vectors.where("vec_id % 50 = 0"), vectors)
