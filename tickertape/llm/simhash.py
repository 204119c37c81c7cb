"""SimHash near-duplicates: texts whose 64-bit fingerprints differ in at most two bits.

Two such fingerprints agree in one of any three parts of their bits.  So each goes into three
buckets, one for the bits of each part.  A bucket with too many fingerprints is dealt again
by three parts of its remaining bits, until 2^13 values at most are possible in it.  No bucket
grows with the corpus, and no pair is lost.

In its bucket a fingerprint is looked up in a hierarchy over Gray order, in which neighbours
differ in few bits.  An upper node holds the bits that all its fingerprints share, a lower one
only what its parent does not hold yet.  Differences add up on the way down, and a whole group
is left out once they exceed two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertape.llm.batches import append_columns, as_bytes, whole_groups
from tickertape.llm.components import connected_components

WORDS = 3
SEED = 42
DISTANCE = 2
# Fingerprints of a bucket that are compared in one task, and the depth at which no more can differ.
BUCKET = 4096
DEALS = 4
_FAN = 8
# Fingerprint and node pairs held at once.
_PAIRS = 2_000_000


def fingerprint(data: bytes | None) -> int:
    """Per bit, what over half the three-word runs have there; a shorter text is one run, one without words gives 0."""
    words = (data or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    width = min(WORDS, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    digest = xxhash.xxh64_intdigest
    runs = zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist(), strict=True)
    hashes = np.array([digest(line[a:b], SEED) for a, b in runs], ">u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at:at + 65_536]
        counts += np.unpackbits(part.view(np.uint8).reshape(len(part), 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big", signed=True)


def _fingerprint_batch(texts: pa.Array) -> dict:
    return {"bits": pa.array(map(fingerprint, as_bytes(texts)), pa.int64())}


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """The place of each fingerprint (unsigned) in the order in which neighbours differ in one bit."""
    rank = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _levels(bits: np.ndarray, group: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The hierarchy from one root for each group down to the single fingerprints.

    A level is (first child, number of children, shared bits that no upper node holds, their values).
    """
    all_ones, some_ones, owner = bits, bits, group
    shared = [~np.zeros(len(bits), np.uint64)]
    values, children = [bits], [(np.zeros(len(bits), np.int64), np.zeros(len(bits), np.int64))]
    while np.any(owner[1:] == owner[:-1]):
        new = np.flatnonzero(np.diff(owner, prepend=owner[0] - 1))
        place = np.arange(len(owner)) - np.repeat(new, np.diff(new, append=len(owner)))
        first = np.flatnonzero(place % _FAN == 0)
        children.append((first, np.diff(first, append=len(owner))))
        all_ones, some_ones = np.bitwise_and.reduceat(all_ones, first), np.bitwise_or.reduceat(some_ones, first)
        owner = owner[first]
        shared.append(~(all_ones ^ some_ones))
        values.append(all_ones)
        # What the parent holds is factored out of its children.
        shared[-2] = shared[-2] & ~np.repeat(shared[-1], children[-1][1])
    return [(*c, s, v) for c, s, v in zip(children, shared, values, strict=True)][::-1]


def near_pairs(bits: np.ndarray, group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places whose fingerprints share a group and differ in at most two bits, each pair once.

    The rows must be sorted by group and Gray rank.
    """
    levels = _levels(bits, group)
    cuts = np.flatnonzero(np.diff(group, prepend=group[0] - 1))
    sizes = np.diff(cuts, append=len(group))
    reach = np.cumsum(np.repeat(sizes, sizes))
    start = 0
    while start < len(bits):
        end = max(start + 1, int(np.searchsorted(reach, (reach[start - 1] if start else 0) + _PAIRS, "right")))
        query = np.arange(start, end)
        node = np.repeat(np.arange(len(cuts)), sizes)[start:end]
        apart = np.zeros(len(query), np.int64)
        for depth, (first, count, shared, values) in enumerate(levels):
            apart = apart + np.bitwise_count((bits[query] ^ values[node]) & shared[node])
            near = apart <= DISTANCE
            query, node, apart = query[near], node[near], apart[near]
            if depth < len(levels) - 1:
                many = count[node]
                offset = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                query, node, apart = np.repeat(query, many), np.repeat(first[node], many) + offset, np.repeat(apart, many)
        later = node > query
        yield query[later], node[later]
        start = end


def _tie(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links that tie the near fingerprints of each bucket together, fewer than there are fingerprints."""
    for rows in whole_groups(batches):
        bits, group = rows["bits"].to_numpy().view(np.uint64), rows["group"].to_numpy()
        order = np.lexsort((gray_rank(bits), group))
        bits, group = bits[order], group[order]
        root = np.arange(len(bits))
        links = []
        for left, right in near_pairs(bits, group):
            for a, b in zip(left.tolist(), right.tolist(), strict=True):
                ends = a, b
                while root[a] != a:
                    root[a] = a = root[root[a]]
                while root[b] != b:
                    root[b] = b = root[root[b]]
                if a != b:
                    root[max(a, b)] = min(a, b)
                    links.append(ends)
        ends = np.array(links, np.int64).reshape(-1, 2)
        yield pd.DataFrame({"a": bits[ends[:, 0]].view(np.int64), "b": bits[ends[:, 1]].view(np.int64)})


def _parts(free: list[int]) -> list[list[int]]:
    """The bit places of `free` in three parts of nearly equal size."""
    third = len(free) / 3
    return [free[round(k * third):round((k + 1) * third)] for k in range(3)]


def _bucketed(distinct: DataFrame) -> DataFrame:
    """`bits` and `group` of every fingerprint in each bucket it shares with others."""
    ready, rest = None, distinct.select("bits", F.lit(0).alias("fixed"))
    masks = {0: 0}
    for deal in range(DEALS):
        # `fixed` numbers the sets of bits that a bucket's members agree in.
        finer, masks_next = [], {}
        for number, mask in masks.items():
            free = [place for place in range(64) if not mask >> place & 1]
            for part in _parts(free):
                grown = mask | sum(1 << place for place in part)
                masks_next[len(masks_next)] = grown
                signed = grown - (1 << 64) if grown >> 63 else grown
                finer.append(F.struct(F.lit(number).alias("of"), F.lit(len(masks_next) - 1).alias("fixed"), F.lit(signed).alias("mask")))
        dealt = rest.select("bits", "fixed", F.explode(F.filter(F.array(*finer), lambda x: x["of"] == F.col("fixed"))).alias("to"))
        dealt = dealt.select("bits", F.col("to.fixed").alias("fixed"),
                             F.xxhash64("to.fixed", F.col("bits").bitwiseAND(F.col("to.mask"))).alias("group"))
        sizes = dealt.groupBy("group").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        dealt = dealt.join(sizes, "group").checkpoint()
        last = deal == DEALS - 1
        small = dealt if last else dealt.where(F.col("size") <= BUCKET)
        ready = small.select("group", "bits") if ready is None else ready.union(small.select("group", "bits"))
        rest, masks = dealt.where(F.col("size") > BUCKET).select("bits", "fixed"), masks_next
        if last or rest.isEmpty():
            return ready


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row.

    Texts are linked if their fingerprints differ in at most two bits; a component is named by
    the smallest doc_id that links lead to.  Null and empty texts have the fingerprint 0, which
    is linked like any other.  Null ids name a component only if it has no others (then null).
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    marked = append_columns(texts, "text", _fingerprint_batch, "bits long", True).checkpoint()
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    links = _bucketed(distinct).repartition("group").sortWithinPartitions("group").mapInPandas(_tie, "a long, b long")
    members = connected_components(links).withColumnsRenamed({"node": "bits"})
    named = members.join(distinct, "bits").groupBy("root").agg(F.min("first_id").alias("component_id"))
    tied = members.join(named, "root").select("bits", "component_id")
    components = distinct.join(tied, "bits", "left").select("bits", F.coalesce("component_id", "first_id").alias("component_id"))
    return marked.join(components, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
