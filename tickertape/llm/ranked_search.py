"""Ranked lexical search: the highest-scoring documents for each query text, found exactly.

A score adds, over the query's terms, the term's weight times how much the document is about
it (term frequency, dampened by length).  So a query and a document are vectors over the
terms, and the score is their product.

Each task searches its documents with two trees, one over the queries and one over the
documents.  A node holds the greatest value of every coordinate below it, and the product of
two nodes is a bound for all pairs below them.  Pairs whose bound is under the weakest
k-th score of the node's queries are left out as a whole; nothing is approximated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertape.llm.batches import append_columns, as_bytes

# A term is a run of ASCII letters and digits and of any characters beyond ASCII; A-Z count as a-z.
_TERM_BYTES = bytes(ord(chr(c).lower()) if chr(c).isalnum() and c < 128 else c if c > 127 else 32 for c in range(256))

# Cells of the matrices of queries × terms and of documents × terms that a task holds.
CELLS = 4_000_000
_FAN = 8
# Directions along which similar rows are brought together.
_DIRECTIONS = 48
# Partial rankings that one task merges before the last step.
_MERGED = 200


def terms(data: bytes | None) -> list[bytes]:
    return (data or b"").translate(_TERM_BYTES).split()


def _in_blocks(items: DataFrame, item_id: str, text: str) -> Iterator[tuple[list, list[set[bytes]]]]:
    """Queries with the set of their terms, as many at a time as their matrix has room for."""
    ids, sets, known = [], [], set()
    for row in items.select(item_id, text).toLocalIterator():
        own = set(terms(row[1] and row[1].encode()))
        if ids and (len(ids) + 1) * len(known | own) > CELLS:
            yield ids, sets
            ids, sets, known = [], [], set()
        ids.append(row[0]), sets.append(own)
        known |= own
    if ids:
        yield ids, sets


def _postings(docs: DataFrame, places: dict[bytes, int]) -> DataFrame:
    """doc_id, its number of terms, and places and frequencies of those in `places`."""

    def kernel(texts: pa.Array) -> dict:
        sizes, found, counts = [], [], []
        for data in as_bytes(texts):
            words = terms(data)
            at = np.fromiter(map(places.get, words, repeat(-1)), np.int32, len(words))
            at, count = np.unique(at[at >= 0], return_counts=True)
            sizes.append(len(words)), found.append(at.tobytes()), counts.append(count.astype(np.int32).tobytes())
        return {"size": pa.array(sizes, pa.int64()), "at": pa.array(found, pa.binary()), "tf": pa.array(counts, pa.binary())}

    return append_columns(docs, "text", kernel, "size long, at binary, tf binary", drop_source=True)


def _holders(postings: DataFrame, width: int) -> np.ndarray:
    """How many documents hold each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column("at").to_pylist()), np.int32), minlength=width)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int64()), pa.array(total[held])], names=["term", "docs"])

    held = np.zeros(width, np.int64)
    for term, docs in postings.select("at").mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs")).collect():
        held[term] = docs
    return held


def side_by_side(rows: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """An order in which rows that share heavy terms are neighbours: halved again and again between two unlike rows."""
    random = np.random.default_rng(7).standard_normal((rows.shape[1], _DIRECTIONS)).astype(np.float32)
    spots = (rows > 0).astype(np.float32) @ (random * weight[:, None].astype(np.float32))
    spots /= np.maximum(np.linalg.norm(spots, axis=1, keepdims=True), 1e-9)
    done, todo = [], [np.arange(len(rows))]
    while todo:
        part = todo.pop()
        if len(part) <= _FAN:
            done.append(part)
            continue
        own = spots[part]
        one = own[np.argmin(own @ own[0])]
        other = own[np.argmin(own @ one)]
        part = part[np.argsort(own @ (one - other), kind="stable")]
        # Whole nodes on either side.
        half = _FAN
        while 2 * half < len(part):
            half *= 2
        todo += [part[half:], part[:half]]
    return np.concatenate(done)


def tree(rows: np.ndarray) -> list[np.ndarray]:
    """The rows, then the coordinate maxima of every 8 nodes of the level before, up to one root."""
    levels = [rows]
    while len(levels[-1]) > 1 or len(levels) == 1:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), _FAN), axis=0))
    return levels


class Search:
    """The k best documents of every query among those seen so far."""

    def __init__(self, weights: np.ndarray, k: int):
        self.heaviest = weights.max(axis=0)
        self.order = side_by_side(weights, self.heaviest)
        self.queries = tree(weights[self.order])
        self.scores = np.zeros((len(weights), k), np.int64)
        self.ids = np.zeros((len(weights), k), np.int64)
        self._lower_bounds()

    def _lower_bounds(self) -> None:
        """The weakest k-th score below every node of the query tree."""
        self.weakest = [self.scores[:, -1]]
        for level in self.queries[1:]:
            self.weakest.append(np.minimum.reduceat(self.weakest[-1], np.arange(0, len(self.weakest[-1]), _FAN)))

    def see(self, ids: np.ndarray, rows: np.ndarray) -> None:
        order = side_by_side(rows, self.heaviest)
        docs = tree(rows[order])
        self._visit(docs, ids[order], len(docs) - 1, 0, len(self.queries) - 1, np.zeros(1, np.int64))

    def _visit(self, docs: list[np.ndarray], ids: np.ndarray, level: int, node: int, height: int, nodes: np.ndarray) -> None:
        """Compares what lies below a node of the documents with what lies below `nodes` of the queries."""
        first = node * _FAN
        # Terms that no document below the node holds add nothing.
        held = np.flatnonzero(docs[level][node])
        # Both trees are followed down together; single documents meet single queries.
        while height and (height >= level or level == 1):
            height -= 1
            nodes = (nodes[:, None] * _FAN + np.arange(_FAN)).ravel()
            nodes = nodes[nodes < len(self.queries[height])]
            bounds = self.queries[height][np.ix_(nodes, held)] @ docs[level][node, held]
            nodes = nodes[bounds >= self.weakest[height][nodes]]
        bounds = self.queries[height][np.ix_(nodes, held)] @ docs[level - 1][first:first + _FAN, held].T
        if level == 1:
            self._offer(nodes, ids[first:first + _FAN], bounds)
            return
        for child in np.argsort(-bounds.max(axis=0, initial=0)).tolist():
            # What the children before it have found counts already.
            alive = nodes[(bounds[:, child] > 0) & (bounds[:, child] >= self.weakest[height][nodes])]
            if len(alive):
                self._visit(docs, ids, level - 1, first + child, height, alive)

    def _offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        good = (scores > 0) & (scores >= self.weakest[0][queries][:, None])
        for row in np.flatnonzero(good.any(axis=1)).tolist():
            query = queries[row]
            score = np.concatenate([self.scores[query], scores[row, good[row]].astype(np.int64)])
            doc = np.concatenate([self.ids[query], ids[good[row]]])
            best = np.lexsort((doc, -score))[:self.scores.shape[1]]
            self.scores[query], self.ids[query] = score[best], doc[best]
        if good.any():
            self._lower_bounds()

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, document and score of every place that is taken."""
        query, place = np.nonzero(self.scores)
        return self.order[query], self.ids[query, place], self.scores[query, place]


def _search(postings: DataFrame, weights: np.ndarray, docs: int, length: int, k: int) -> DataFrame:
    """The k best documents of every query in each partition."""
    # Products of doubles are exact up to 2^53; queries of several 100,000 terms need integers.
    exact = np.float64 if weights.sum(axis=1).max() * 1_000_000 < 2**53 else np.int64
    width = weights.shape[1]
    room = max(_FAN, CELLS // width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(weights.astype(exact), k)
        for batch in (whole.slice(at, room) for whole in batches for at in range(0, whole.num_rows, room)):
            held = [np.frombuffer(data, np.int32) for data in batch.column("at").to_pylist()]
            tf = np.frombuffer(b"".join(batch.column("tf").to_pylist()), np.int32).astype(np.int64)
            damping = np.array([10 + 90 * size * docs // length for size in batch.column("size").to_pylist()], np.int64)
            row = np.repeat(np.arange(len(held)), list(map(len, held)))
            rows = np.zeros((len(held), width), exact)
            rows[row, np.concatenate(held)] = 1_000_000_000 * tf // (1000 * tf + 8 * damping[row])
            search.see(batch.column("doc_id").to_numpy(), rows)
        query, doc, score = search.found()
        yield pa.RecordBatch.from_arrays(list(map(pa.array, (query, doc, score))), names=["query", "doc_id", "score"])

    return postings.mapInArrow(run, "query long, doc_id long, score long")


def _best(found: DataFrame, k: int, *groups: str) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def rank_documents(items: DataFrame, docs: DataFrame, k: int = 10, item_id: str = "item_id", item_text: str = "text",
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the k best documents with a score above 0 for each row of `items`.

    Equal scores are ranked by doc_id (a long).  Texts without terms match nothing.  Documents
    without an id count in the term statistics but are not reported; a repeated id is reported
    as often as it occurs, and so is a repeated item.  `items` pass through the driver in blocks,
    and every block reads all documents.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    names = T.StructType([T.StructField("query", T.LongType()), T.StructField("item_id", items.schema[item_id].dataType)])
    ranked = spark.createDataFrame([], T.StructType([
        names["item_id"], T.StructField("rank", T.IntegerType()), T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())]))
    for ids, sets in _in_blocks(items, item_id, item_text):
        places = {term: place for place, term in enumerate(sorted(set().union(*sets)))}
        postings = _postings(texts, places).where("size > 0").checkpoint()
        count, length = postings.agg(F.count(F.lit(1)), F.sum("size")).first()
        if not places or not count:
            continue
        held = _holders(postings, len(places))
        weight = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * int(n) + 1))) for n in held])
        weights = np.zeros((len(ids), len(places)), np.int64)
        for query, own in enumerate(sets):
            at = [places[term] for term in own]
            weights[query, at] = weight[at]
        matching = postings.where("doc_id is not null and length(at) > 0")
        found = _search(matching, weights, count, length, k).withColumn("part", F.spark_partition_id() % _MERGED)
        best = _best(_best(found, k, "query", "part").drop("rank"), k, "query")
        named = best.join(F.broadcast(spark.createDataFrame(list(enumerate(ids)), names)), "query")
        ranked = ranked.union(named.select("item_id", "rank", "doc_id", "score"))
    return ranked
