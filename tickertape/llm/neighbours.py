"""Nearest vectors by cross-polytope hashing with multiprobe tables and exact reranking.

A table turns every vector by a random pseudo-rotation (signs, then a fast Hadamard
transform, three times) and puts it into the bucket of the signed axis it lies nearest to.  A
query looks into the buckets whose axes lie nearest to it, in every table, and the vectors
found there are ranked by their true inner product.  Vectors of unequal length first get one
more component that makes them equally long, which turns the largest inner product into the
smallest angle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertape.llm.batches import append_columns

TABLES = 8
PROBES = 16
# A query sees at least so many vectors in every table, so a small set of vectors is searched whole.
SEEN = 500
# Candidates of one bucket that are compared in one go; a larger bucket is dealt over several tasks.
BLOCK = 4096
_HIT = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class CrossPolytope:
    """The pseudo-rotations of all tables, for vectors of `width` components and one for their length."""

    width: int
    longest: float | None  # None: all vectors are equally long
    signs: np.ndarray      # (tables, 3, turned width)

    @classmethod
    def create(cls, width: int, longest: float | None, tables: int, seed: int = 11) -> CrossPolytope:
        turned = 1 << (width + (longest is not None) - 1).bit_length()
        return cls(width, longest, np.random.default_rng(seed).choice([-1.0, 1.0], (tables, 3, turned)))

    def turn(self, vectors: np.ndarray, table: int, query: bool) -> np.ndarray:
        """The turned vectors; the lengths of queries do not matter, so they get no further component."""
        turned = np.zeros((len(vectors), self.signs.shape[2]))
        turned[:, :self.width] = vectors
        if self.longest is not None and not query:
            turned[:, self.width] = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0))
        for signs in self.signs[table]:
            turned *= signs
            half = 1
            while half < turned.shape[1]:
                pairs = turned.reshape(len(turned), -1, 2, half)
                turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(turned), -1)
                half *= 2
            turned /= np.sqrt(turned.shape[1])
        return turned

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table: the nearest axis, and whether at its negative end."""
        found = np.empty((len(vectors), len(self.signs)), np.int64)
        for table in range(len(self.signs)):
            turned = self.turn(vectors, table, query=False)
            axis = np.abs(turned).argmax(axis=1)
            negative = turned[np.arange(len(turned)), axis] < 0
            found[:, table] = (table * turned.shape[1] + axis) * 2 + negative
        return found

    def probes(self, queries: np.ndarray, sizes: np.ndarray, probes: int, least: int) -> list[np.ndarray]:
        """The buckets each query looks into: in every table the nearest `probes` that hold vectors, and on until they hold `least`."""
        found: list[list[np.ndarray]] = [[] for _ in queries]
        width = 2 * self.signs.shape[2]
        for table in range(len(self.signs)):
            turned = self.turn(queries, table, query=True)
            nearness = np.stack([turned, -turned], axis=2).reshape(len(queries), -1)
            held = np.flatnonzero(sizes[table * width:(table + 1) * width])
            order = held[np.argsort(-nearness[:, held], axis=1, kind="stable")] + table * width
            enough = (np.cumsum(sizes[order], axis=1) < least).sum(axis=1) + 1
            for i, row in enumerate(order):
                found[i].append(row[:max(probes, enough[i])])
        return [np.concatenate(rows) for rows in found]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)


def _best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The k best vectors for each query, ties to the smaller id, never the query itself; `ids` ascend."""
    rough = queries @ vectors.T
    rough[query_ids[:, None] == ids[None, :]] = -np.inf
    if len(ids) > k:
        # Rounding may differ between products of different shapes, so near ties stay in.
        limit = np.partition(rough, len(ids) - k, axis=1)[:, len(ids) - k]
        rough[rough < (limit - 1e-9 * (1 + np.abs(limit)))[:, None]] = -np.inf
    row, column = np.nonzero(rough > -np.inf)
    score = (queries[row] * vectors[column]).sum(axis=1)
    order = np.lexsort([column, -score, row])
    row, column, score = row[order], column[order], score[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return pd.DataFrame({"query_id": query_ids[row], "vec_id": ids[column], "score": score})[place < k]


def _search(batches: Iterator[pa.RecordBatch], width: int, k: int) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by group; in each group the vectors by id, then the queries."""
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
    current, vectors, ids = None, [], []
    for batch in batches:
        groups = batch.column("group").to_numpy()
        is_query = batch.column("is_query").to_numpy(zero_copy_only=False)
        own_ids, own = batch.column("vec_id").to_numpy(), _matrix(batch.column("vector"), width)
        cuts = np.flatnonzero((np.diff(groups) != 0) | (np.diff(is_query.astype(int)) != 0)) + 1
        out = []
        for start, end in zip([0, *cuts], [*cuts, len(groups)], strict=True):
            if start == end:
                continue
            if groups[start] != current:
                current, vectors, ids = groups[start], [], []
            if not is_query[start]:
                vectors.append(own[start:end])
                ids.append(own_ids[start:end])
            elif vectors:
                vectors, ids = [np.concatenate(vectors)], [np.concatenate(ids)]
                for at in range(start, end, 1024):
                    part = slice(at, min(end, at + 1024))
                    out.append(_best(own[part], own_ids[part], vectors[0], ids[0], k))
        if out:
            yield pa.RecordBatch.from_pandas(pd.concat(out), schema=schema, preserve_index=False)


def usable(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """vec_id and vector of the rows that take part: complete, finite and not zero.

    Of a repeated vec_id one vector stays, the first by its components.
    """
    value = F.col(vector)
    whole = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.where(F.col(vec_id).isNotNull() & whole)
    return rows.groupBy(F.col(vec_id).cast("long").alias("vec_id")).agg(F.min(vector).alias("vector"))


def nearest(vectors: DataFrame, is_query, k: int = 20, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """query_id, rank, vec_id and score of the `k` nearest vectors found for each row that `is_query` selects.

    `vectors` comes from `usable`.  A query finds k vectors if there are so many.  Vectors whose
    width is not the most frequent one take no part.
    """
    vectors = vectors.withColumn("width", F.size("vector")).checkpoint()
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    widths = vectors.groupBy("width").agg(F.count(F.lit(1)).alias("n"), F.max(length).alias("longest"), F.min(length).alias("shortest"))
    shape = widths.orderBy(F.desc("n"), "width").first()
    if shape is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = shape["width"]
    hashing = CrossPolytope.create(width, shape["longest"] if shape["longest"] > 1.001 * shape["shortest"] else None, tables)
    vectors = vectors.where(F.col("width") == width).select("vec_id", "vector")

    def bucket_kernel(column: pa.Array) -> dict:
        return {"buckets": pa.array(hashing.buckets(_matrix(column, width)).tolist(), pa.list_(pa.int64()))}

    indexed = append_columns(vectors, "vector", bucket_kernel, "buckets array<long>").checkpoint()
    # As many counts as there are axes in all tables, whatever the number of vectors.
    sizes = np.zeros(2 * hashing.signs.shape[0] * hashing.signs.shape[2], np.int64)
    for row in indexed.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().collect():
        sizes[row["bucket"]] = row["count"]
    blocks = -(-sizes // BLOCK)

    def probe_kernel(column: pa.Array) -> dict:
        found = hashing.probes(_matrix(column, width), sizes, probes, max(SEEN, k + 1))
        return {"buckets": pa.array([row.tolist() for row in found], pa.list_(pa.int64()))}

    of_bucket = F.element_at(F.lit(blocks.tolist()), (F.col("bucket") + 1).cast("int"))
    stored = indexed.select("vec_id", "vector", F.explode("buckets").alias("bucket")).select(
        "vec_id", "vector", "bucket", F.pmod(F.xxhash64("vec_id"), of_bucket).alias("block"), F.lit(False).alias("is_query"))
    asked = append_columns(vectors.where(is_query), "vector", probe_kernel, "buckets array<long>")
    asked = asked.select("vec_id", "vector", F.explode("buckets").alias("bucket")).select(
        "vec_id", "vector", "bucket", F.explode(F.sequence(F.lit(0).cast("long"), of_bucket - 1)).alias("block"), F.lit(True).alias("is_query"))
    grouped = stored.union(asked).select("vec_id", "vector", "is_query", F.xxhash64("bucket", "block").alias("group"))
    hits = grouped.repartition("group").sortWithinPartitions("group", "is_query", "vec_id").mapInArrow(
        lambda batches: _search(batches, width, k), _HIT)
    best = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
