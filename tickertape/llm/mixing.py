"""Mixing sources to target weights, exact to the word.

Every source gets a budget of words.  Whole copies of the source are taken while they fit;
for the rest, documents are counted by length, each length gives its share, and a bounded
knapsack over the remaining lengths fills what is left of the budget.  Which documents of a
length are taken depends only on a seeded hash of their ids and texts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertape.llm.batches import append_columns, as_bytes

MAX_REPEATS = 2
WEIGHTS = (5, 2, 1)
# Documents get a place among so many, and those of one source and length are counted in so many ranges of it.
_ORDERS = 1 << 60
_LANES = 1024


def _count_words(texts: pa.Array) -> dict:
    return {"size": pa.array([len((data or b"").split()) for data in as_bytes(texts)], pa.int64())}


def word_counts(docs: DataFrame, text: str = "text", drop_text: bool = True) -> DataFrame:
    """`docs` with `size`, the number of words; 0 for a null text."""
    return append_columns(docs, text, _count_words, "size long", drop_text)


def budgets(sizes: dict[str | None, int], share: float = 1.5) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in order of name (null last) weigh 5, 2, 1 and so on, and share `share` times all
    words.  A source stops at twice its own size; the others share what it leaves, by weight.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: WEIGHTS[i % len(WEIGHTS)] for i, name in enumerate(names)}
    target, rest, open_names = {}, share * sum(sizes.values()), names
    while open_names:
        unit = rest / sum(weight[name] for name in open_names)
        full = [name for name in open_names if weight[name] * unit > MAX_REPEATS * sizes[name]]
        if not full:
            return target | {name: weight[name] * unit for name in open_names}
        target |= {name: float(MAX_REPEATS * sizes[name]) for name in full}
        rest -= sum(MAX_REPEATS * sizes[name] for name in full)
        open_names = [name for name in open_names if name not in target]
    return target


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come as near `budget` as can be from below.

    Each length first gives the same share of its documents, rounded down.  Then one more of
    each length is added, longest first, while it fits.  Last, a bounded knapsack over what is
    left finds the largest sum within the rest, which is shorter than the longest document.
    """
    total = int(lengths @ counts)
    taken = counts * min(1.0, budget / total) if total else counts * 0.0
    taken = np.minimum(np.floor(taken).astype(np.int64), counts)
    rest = int(budget - lengths @ taken)
    for i in np.argsort(-lengths, kind="stable"):
        if taken[i] < counts[i] and 0 < lengths[i] <= rest:
            taken[i] += 1
            rest -= int(lengths[i])
    longest = int(lengths[taken < counts].max(initial=0))
    for i in np.argsort(-lengths, kind="stable"):
        if rest <= longest:
            break
        if lengths[i] > 0:
            more = min(int(counts[i] - taken[i]), rest // int(lengths[i]))
            taken[i] += more
            rest -= more * int(lengths[i])
    # item[s]: the last pack of equal lengths in the first way found to reach the sum s.
    item, packs = np.full(rest + 1, -1, np.int64), []
    reached = np.zeros(rest + 1, bool)
    reached[0] = True
    for i in np.argsort(lengths, kind="stable"):
        left, pack = int(counts[i] - taken[i]), 1
        while left > 0 and 0 < lengths[i] * pack <= rest and not reached[rest]:
            pack = min(pack, left)
            step = int(lengths[i]) * pack
            if step > rest:
                break
            new = np.zeros_like(reached)
            new[step:] = reached[:-step]
            new &= ~reached
            item[new] = len(packs)
            packs.append((i, pack, step))
            reached |= new
            left, pack = left - pack, pack * 2
        if reached[rest]:
            break
    place = int(np.flatnonzero(reached)[-1])
    while place:
        i, pack, step = packs[item[place]]
        taken[i] += pack
        place -= step
    return taken


def _quota(group: pd.DataFrame) -> pd.DataFrame:
    full = int(group["target"].iloc[0] // max(1, group["source_size"].iloc[0]))
    budget = round(group["target"].iloc[0] - full * group["source_size"].iloc[0])
    extra = fit_budget(group["size"].to_numpy(), group["docs"].to_numpy(), budget)
    return group[["source", "size"]].assign(full=full, extra=extra)


def selection(counted: DataFrame, source: str = "source") -> tuple[DataFrame, DataFrame]:
    """What to take of `counted` (columns `source`, size and order), for each source and size; and the sources' targets.

    All documents are taken `full` times, and once more those whose `order` is at most `cut`.
    Sources are few, as each is given a weight: one row for each is brought to the driver.
    """
    rows = counted.select(F.col(source).alias("source"), "size", "order", _lane().alias("lane"))
    lanes = rows.groupBy("source", "size", "lane").agg(F.count(F.lit(1)).alias("docs"))
    histogram = lanes.groupBy("source", "size").agg(F.sum("docs").alias("docs"))
    totals = {row.source: row.words for row in
              histogram.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("words")).collect()}
    target = budgets(totals)
    sources = counted.sparkSession.createDataFrame(
        [(name, int(totals[name]), float(target[name])) for name in totals],
        "source string, source_size long, target double")
    quota = join_null_safe(histogram, F.broadcast(sources), ["source"]).groupBy("source").applyInPandas(
        _quota, "source string, size long, full int, extra long")

    # The lanes of a length are used up in turn; only the one that the quota ends in is ranked.
    before = Window.partitionBy("source", "size").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    lanes = lanes.withColumn("before", F.coalesce(F.sum("docs").over(before), F.lit(0)))
    last = join_null_safe(lanes, quota, ["source", "size"]).where(
        (F.col("before") < F.col("extra")) & (F.col("extra") <= F.col("before") + F.col("docs")))
    last = last.select("source", "size", "lane", (F.col("extra") - F.col("before")).alias("place"))
    rank = F.row_number().over(Window.partitionBy("source", "size", "lane").orderBy("order"))
    cuts = join_null_safe(rows, last, ["source", "size", "lane"]).withColumn("rank", rank).where(F.col("rank") == F.col("place"))
    cuts = cuts.select("source", "size", F.col("order").alias("cut"))
    return join_null_safe(quota, cuts, ["source", "size"], "left").select("source", "size", "full", "cut"), sources


def _lane():
    """Which of the equal ranges of `order` a document lies in."""
    return F.floor(F.col("order") / (_ORDERS // _LANES)).cast("int")


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """An equi-join in which a null key equals a null key."""
    named = right.withColumnsRenamed({key: f"_{key}" for key in keys})
    same = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]
    return left.join(named, same, how).drop(*[f"_{key}" for key in keys])


def with_order(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 17) -> DataFrame:
    """`docs` with `order`, a seeded hash of id and text; repeated rows share one and so one decision."""
    return docs.withColumn("order", F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)), F.lit(_ORDERS)))


def with_copies(docs: DataFrame, selected: DataFrame, source: str = "source") -> DataFrame:
    """`docs`, which need size and order, with `copies`: how often the mix takes each, 0 to 2."""
    selected = selected.withColumnsRenamed({"source": "_source", "size": "_size"})
    joined = docs.join(selected, F.col(source).eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")))
    extra = F.coalesce((F.col("order") <= F.col("cut")).cast("int"), F.lit(0))
    return joined.withColumn("copies", F.col("full") + extra).drop("_source", "_size", "full", "cut")
