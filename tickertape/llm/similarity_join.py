"""The n-gram Jaccard join: which documents share at least 80% of their five-word runs.

Texts with the same runs are one text from here on.  MinHash bands bring similar texts
together; within a band, signatures are compared a few hashes at a time, and a pair is dropped
once its chance of reaching the threshold falls below a tolerance (Bayesian pruning).  The
pairs that remain tie texts into clusters.  In each cluster the runs themselves are compared,
so every link reported is exact.

No step writes out the pairs of a group: a band reports a chain of its texts, and a cluster
reports for each text its number of links and one of them.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertape.llm.batches import append_columns, as_bytes, whole_groups
from tickertape.llm.components import connected_components
from tickertape.llm.quality import window_hashes

WORDS = 5
THRESHOLD = 0.8
# A pair at the threshold shares none of 25 bands of 5 hashes once in 20,000 times.
BANDS, ROWS = 25, 5
HASHES = 128
STEP = 32
TOLERANCE = 1e-4
# Texts of one band that are compared in one task, and runs of one cluster.
BLOCK_TEXTS, BLOCK_RUNS = 4096, 2_000_000

_FACTORS = np.random.default_rng(20).integers(0, 2**31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1)


def shingles(data: bytes | None) -> np.ndarray:
    """Sorted distinct hashes of the five-word runs; a shorter text is one run, one without words has none."""
    words = (data or b"").split()
    return np.unique(window_hashes(words, min(WORDS, len(words)))) if words else np.empty(0, np.uint64)


def signature(runs: np.ndarray) -> np.ndarray:
    short = (runs >> np.uint64(32)).astype(np.uint32) ^ runs.astype(np.uint32)
    least = np.full(HASHES, np.uint32(2**32 - 1))
    for start in range(0, len(short), 4096):
        part = short[start:start + 4096]
        for k in range(HASHES):
            least[k] = min(least[k], (part * _FACTORS[k]).min())
    return least


def text_key(runs: np.ndarray) -> int:
    """A 64-bit key of the set of runs."""
    place = np.arange(1, 2 * len(runs), 2, dtype=np.uint64)
    mixed = (runs ^ (runs >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) * place
    return int((mixed ^ (mixed >> np.uint64(29))).sum(dtype=np.uint64).view(np.int64))


def _sign_batch(texts: pa.Array) -> dict:
    keys, sizes, signs, bands = [], [], [], []
    for data in as_bytes(texts):
        runs = shingles(data)
        if not len(runs):
            keys.append(None), sizes.append(0), signs.append(None), bands.append([])
            continue
        least = signature(runs)
        mixed = least[:BANDS * ROWS].reshape(BANDS, ROWS).astype(np.uint64)
        band = np.arange(BANDS, dtype=np.uint64)
        for k in range(ROWS):
            band = (band ^ mixed[:, k]) * np.uint64(0x9E3779B97F4A7C15)
            band ^= band >> np.uint64(32)
        keys.append(text_key(runs)), sizes.append(len(runs))
        signs.append(least.astype("<u2").tobytes()), bands.append(band.view(np.int64).tolist())
    return {"key": pa.array(keys, pa.int64()), "runs": pa.array(sizes, pa.int64()),
            "sign": pa.array(signs, pa.binary()), "bands": pa.array(bands, pa.list_(pa.int64()))}


def least_matches(step: int = STEP, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> list[tuple[int, int]]:
    """(hashes compared, fewest equal ones to go on) after each step.

    With a uniform prior, the similarity given m of n equal hashes follows Beta(m + 1, n - m + 1);
    its upper tail at the threshold is a binomial sum.
    """
    found = []
    for n in range(step, HASHES + 1, step):
        tail = 0.0
        for m in range(n + 1):
            tail += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
            if tail >= tolerance:
                found.append((n, m))
                break
    return found


def _may_be_similar(signs: np.ndarray, left: np.ndarray, right: np.ndarray, limits: list[tuple[int, int]]) -> np.ndarray:
    """Which of the pairs go on after every step of the comparison."""
    alive, equal, done = np.arange(len(left)), np.zeros(len(left), np.int64), 0
    for hashes, fewest in limits:
        equal = equal + (signs[left[alive], done:hashes] == signs[right[alive], done:hashes]).sum(axis=1)
        alive, equal, done = alive[equal >= fewest], equal[equal >= fewest], hashes
    return alive


def _tie_bands(batches: Iterator[pd.DataFrame], limits: list[tuple[int, int]]) -> Iterator[pd.DataFrame]:
    """Links that tie the possibly similar texts of each band together, fewer than there are texts.

    Texts at distance 1, 2, ... in the sorted rows are compared, unless they are tied already.
    """
    for rows in whole_groups(batches):
        group, key = rows["group"].to_numpy(), rows["key"].to_numpy()
        signs = np.frombuffer(b"".join(rows["sign"]), "<u2").reshape(len(rows), HASHES)
        tied, links = np.arange(len(rows)), []
        for distance in range(1, len(rows)):
            left = np.flatnonzero(group[distance:] == group[:-distance])
            if not len(left):
                break
            left = left[tied[left] != tied[left + distance]]
            for at in left[_may_be_similar(signs, left, left + distance, limits)].tolist():
                ends = tied[at], tied[at + distance]
                if ends[0] != ends[1]:
                    first = int(np.searchsorted(group, group[at]))
                    own = tied[first:first + int(np.searchsorted(group[first:], group[at], "right"))]
                    own[own == max(ends)] = min(ends)
                    links.append((key[at], key[at + distance]))
        yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _compare_cluster(sets: list[np.ndarray], copies: np.ndarray, block: np.ndarray, between: bool) -> tuple[np.ndarray, np.ndarray]:
    """For each text, its number of linked documents and the text that stands for those linked in any number of steps.

    If the texts come from two blocks (`between`), only pairs from one to the other count here.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(int(ids.max()) + 1, np.int64)
    links, tied = np.zeros(len(sets), np.int64), np.arange(len(sets))
    for i in range(len(sets) - 1):
        own = ids[starts[i]:starts[i + 1]]
        marked[own] = 1
        common = np.add.reduceat(marked[ids[starts[i + 1]:]], starts[i + 1:-1] - starts[i + 1])
        marked[own] = 0
        similar = 5 * common >= 4 * (sizes[i] + sizes[i + 1:] - common)
        if between:
            similar &= block[i + 1:] != block[i]
        found = i + 1 + np.flatnonzero(similar)
        if len(found):
            links[i] += copies[found].sum()
            links[found] += copies[i]
            ends = np.unique(tied[np.append(found, i)])
            tied[np.isin(tied, ends)] = ends[0]
    return links, tied


def _compare_clusters(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in whole_groups(batches):
        key, copies, block = (rows[name].to_numpy() for name in ("key", "copies", "block"))
        sets = [np.frombuffer(data, np.uint64) for data in rows["set"]]
        cuts = np.flatnonzero(np.diff(rows["group"].to_numpy(), prepend=rows["group"].iloc[0] - 1))
        out = []
        for start, end in zip(cuts, [*cuts[1:], len(rows)], strict=True):
            links, tied = _compare_cluster(sets[start:end], copies[start:end], block[start:end], bool(rows["between"].iloc[start]))
            out.append(pd.DataFrame({"a": key[start:end], "b": key[start:end][tied], "links": links}))
        yield pd.concat(out)


def _in_blocks(rows: DataFrame, key: str, blocks) -> DataFrame:
    """Rows with `group`, such that any two rows with the same `key` meet in one group.

    A key with several `blocks` deals its rows over them, and every two blocks make a group.
    """
    rows = rows.withColumn("blocks", F.greatest(blocks.cast("int"), F.lit(1)))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("key", F.lit(3)), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return rows.select("*", other.alias("other")).withColumns({
        "group": F.xxhash64(key, F.least("block", "other"), F.greatest("block", "other")),
        "between": F.col("block") != F.col("other"),
    })


def _set_batch(texts: pa.Array) -> dict:
    return {"set": pa.array([shingles(data).tobytes() for data in as_bytes(texts)], pa.binary())}


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, class_id and n_links of every row.

    Documents linked directly or through others form a class, named by its smallest doc_id.
    n_links counts the other documents that are at least 80% similar, exact copies included.
    A text of one to four words is similar to its copies only; one without words, or null, to none.
    """
    return _linked(_tagged(docs.select(doc_id, text)), doc_id, text).select("doc_id", "class_id", "n_links")


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with one row of each class of similar documents: one with the smallest doc_id.

    Texts without words are in no class, so all of them stay.
    """
    tagged = _tagged(docs)
    linked = _linked(tagged, doc_id, text).where(F.col("class").isNotNull()).select("_row", "doc_id", "class", "class_id").checkpoint()
    first = linked.where(F.col("doc_id").eqNullSafe(F.col("class_id"))).groupBy("class").agg(F.min("_row").alias("_row"))
    return tagged.join(linked.join(first, "_row", "left_anti"), "_row", "left_anti").select(docs.columns)


def _tagged(docs: DataFrame) -> DataFrame:
    """`docs` with `_row`, which finds a row again also where doc_id is null or repeated."""
    return docs.withColumn("_row", F.monotonically_increasing_id()).checkpoint()


def _linked(tagged: DataFrame, doc_id: str, text: str) -> DataFrame:
    """_row, doc_id, class, class_id and n_links of every row; class is null for a text without words."""
    if os.environ.get("PYTHONHASHSEED") == "random":
        raise RuntimeError("PYTHONHASHSEED is random: workers would hash equal words differently; unset it or give a number")
    texts = tagged.select("_row", F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    signed = append_columns(texts, "text", _sign_batch, "key long, runs long, sign binary, bands array<long>", True).checkpoint()
    keyed = signed.where(F.col("key").isNotNull())
    distinct = keyed.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.min("_row").alias("first_row"),
                                        F.count(F.lit(1)).alias("copies"), F.max("runs").alias("runs"))

    # Texts that share a band with another one, band by band.
    banded = keyed.select("key", F.explode("bands").alias("band")).distinct()
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    met = banded.join(shared, "band")
    signs = keyed.join(met.select("key").distinct(), "key", "left_semi").groupBy("key").agg(F.max("sign").alias("sign"))
    met = _in_blocks(met.join(signs, "key"), "band", F.ceil(2 * F.col("texts") / BLOCK_TEXTS)).select("group", "key", "sign")
    links = met.repartition("group").sortWithinPartitions("group", "key").mapInPandas(
        partial(_tie_bands, limits=least_matches()), "a long, b long")
    clusters = connected_components(links).withColumnsRenamed({"node": "key", "root": "cluster"})

    # The runs of every text in a cluster, read again from one of its rows.
    members = clusters.join(distinct, "key")
    total = members.groupBy("cluster").agg(F.sum("runs").alias("all_runs"))
    members = members.join(total, "cluster").checkpoint()
    chosen = texts.select("_row", "text").join(members, F.col("_row") == F.col("first_row"))
    sets = append_columns(chosen, "text", _set_batch, "set binary", True)
    sets = _in_blocks(sets, "cluster", F.ceil(2 * F.col("all_runs") / BLOCK_RUNS))
    compared = sets.select("group", "key", "copies", "block", "between", "set").repartition("group").sortWithinPartitions(
        "group", "key").mapInPandas(_compare_clusters, "a long, b long, links long").checkpoint()

    classes = connected_components(compared.select("a", "b")).withColumnsRenamed({"node": "key", "root": "class"})
    named = classes.join(distinct, "key").groupBy("class").agg(F.min("first_id").alias("class_id"))
    linked = compared.groupBy(F.col("a").alias("key")).agg(F.sum("links").alias("links"))
    verdicts = distinct.join(classes, "key", "left").join(named, "class", "left").join(linked, "key", "left").select(
        "key", F.coalesce("class", "key").alias("class"), F.coalesce("class_id", "first_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select("_row", "doc_id", "key").join(verdicts, "key", "left").select(
        "_row", "doc_id", "class", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
