"""The trie of conversation openings: which first turns conversations share, and what that saves.

A node stands for the conversations that begin with the same turns.  Its figures come from
matrices of turn ids, padded to one width.  After sorting, a row starts a new node at every
depth from its first changed column on, so each depth is one pass over sorted rows.

- Conversations are cut into stretches of 16 turns.  Stretches that follow the same turns form
  a trie of their own, so the matrices stay narrow however long a conversation is.
- Equal stretches are one row.  The rest are dealt over the cluster in sorted ranges.  Only the
  nodes at the edges of a range may go on in the next one; their parts are added up afterwards.
"""

from __future__ import annotations

import hashlib
import math
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WIDTH = 16
# Rows of one matrix.
ROWS = 20_000
_ID = 16
_START = ["level", "before1", "before2"]
# Conversation ids that go into one row of text.
_BUCKET = 256
_DEEPER = ["deep_children", "deep_leaves", "deep_saved"]
_PART = ("conv_id long, level int, column int, n_convs long, n_children long, n_leaves long, saved long, words long, longer boolean, "
         "ends binary, parent_conv_id long, key binary, shard int, side int, parent_side int")


def _stretches(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """conv_id, level, path (turn ids) and words of every stretch, and what identifies all turns before it.

    A conversation that ends with a full stretch has an empty one behind it.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    at = F.col("place") - 1
    cells = turns.select(
        "conv_id", F.floor(at / WIDTH).cast("int").alias("level"),
        F.struct((at % WIDTH).cast("int").alias("column"), F.unhex(F.md5(F.concat(F.length(role), F.lit(":"), role, text))).alias("id"),
                 F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")).alias("cell"))
    none = F.lit(None).cast(cells.schema["cell"].dataType).alias("cell")
    full = cells.where(F.col("cell.column") == WIDTH - 1).select("conv_id", (F.col("level") + 1).alias("level"), none)
    cells = cells.union(full).union(conversations.select("conv_id", F.lit(0).alias("level"), none))
    # collect_list leaves out nulls, and a stretch has 16 turns at most.
    rows = cells.groupBy("conv_id", "level").agg(F.array_sort(F.collect_list("cell")).alias("cells")).select(
        "conv_id", "level", F.aggregate("cells", F.lit(b""), lambda path, cell: F.concat(path, cell["id"])).alias("path"),
        F.col("cells.words").alias("words"))
    earlier = Window.partitionBy("conv_id").orderBy("level").rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumns({
        name: F.coalesce(F.bit_xor(F.xxhash64(F.lit(seed), "level", "path")).over(earlier), F.lit(0).cast("long"))
        for seed, name in enumerate(_START[1:])})


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for all sorted rows of a stretch; the ids of its conversations go into one digest."""
    state, out = None, []

    def made(rows: list[dict]) -> pa.RecordBatch:
        # Conversations that end with a full stretch are those of the empty stretch behind it.
        ends = [row["deep_ends"] if len(row["path"]) == WIDTH * _ID else row["ends"].digest() for row in rows]
        return pa.RecordBatch.from_pylist([row | {"ends": end} for row, end in zip(rows, ends, strict=True)], schema=schema)

    for batch in batches:
        schema = batch.schema.remove(batch.schema.get_field_index("ids")).append(pa.field("ends", pa.binary()))
        for row in batch.to_pylist():
            ids = row.pop("ids").encode()
            if state and all(state[name] == row[name] for name in (*_START, "path")):
                state["ends"].update(b"," + ids)
                state["conv_id"] = min(state["conv_id"], row["conv_id"])
                state["deep_ends"] = state["deep_ends"] or row["deep_ends"]
                for name in ("convs", *_DEEPER):
                    state[name] += row[name]
            else:
                state = row | {"ends": hashlib.sha256(ids)}
                out.append(state)
        if len(out) > 1:
            yield made(out[:-1])
            out = out[-1:]
    if out:
        yield made(out)


def _merged(rows: DataFrame) -> DataFrame:
    """Equal stretches after equal turns as one row: its conversations, the smallest of them and a digest of all."""
    parts = rows.groupBy(*_START, "path", "words", F.expr(f"conv_id div {_BUCKET}").alias("bucket")).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("convs"), *[F.sum(name).alias(name) for name in _DEEPER],
        F.max("deep_ends").alias("deep_ends"), F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    parts = parts.repartition(*_START, "path").sortWithinPartitions(*_START, "path", "bucket").drop("bucket")
    return parts.mapInArrow(_merge_batches, parts.drop("ids").withColumn("ends", F.col("deep_ends")).schema)


def _differs(column: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], column[1:] != column[:-1]])


def trie_nodes(rows: pa.Table, shard: int) -> pa.RecordBatch:
    """The nodes of one range of stretches; those that may go on in other ranges have a `key`."""
    paths = rows.column("path").to_pylist()
    length = np.array([len(path) // _ID for path in paths])
    start = np.stack([rows.column(name).to_numpy().astype(np.int64) for name in _START])
    ids, words = np.zeros((len(paths), WIDTH, 2), np.uint64), np.zeros((len(paths), WIDTH), np.int64)
    filled = np.arange(WIDTH) < length[:, None]
    ids[filled] = np.frombuffer(b"".join(paths), ">u8").reshape(-1, 2)
    words[filled] = np.concatenate([*rows.column("words").to_pylist(), []])

    order = np.lexsort([*ids.reshape(len(ids), -1).T[::-1], *start[::-1]])
    ids, words, length, start = ids[order], words[order], length[order], start[:, order]
    first, convs, *deeper = (rows.column(name).to_numpy()[order] for name in ("conv_id", "convs", *_DEEPER))
    changed = np.stack([np.any([_differs(name) for name in start], axis=0),
                        *[_differs(ids[:, k, 0]) | _differs(ids[:, k, 1]) for k in range(WIDTH)]], axis=1)
    changed = np.logical_or.accumulate(changed, axis=1)

    # Per depth: where nodes start, their smallest conversation, and whether they touch an edge (1 first, 2 last).
    cuts = [np.flatnonzero(changed[:, depth]) for depth in range(WIDTH + 1)]
    least = [np.minimum.reduceat(first, cut) for cut in cuts]
    sides = [np.where(cut == 0, 1, np.where(cut == cut[-1], 2, 0)) for cut in cuts]
    children, leaves, saved = deeper[0].copy(), deeper[1].copy(), deeper[2].copy()
    made = []
    for depth in range(WIDTH, -1, -1):
        cut, side = cuts[depth], sides[depth]
        real = length[cut] >= depth
        inner = real & (side == 0)
        total = np.add.reduceat(convs, cut)
        longer = np.add.reduceat(length > depth, cut, dtype=np.int64) > 0
        own = words[cut, depth - 1] if depth else np.zeros(len(cut), np.int64)
        # What comes after a full stretch is known from the stretches behind it.
        leaves[cut[inner]] += (~longer & (depth < WIDTH))[inner]
        saved[cut[inner]] += ((total - 1) * own)[inner]
        above = np.searchsorted(cuts[depth - 1], cut, "right") - 1 if depth else np.zeros(len(cut), np.int64)
        figures = {
            "conv_id": least[depth], "level": start[0, cut], "column": np.full(len(cut), depth), "n_convs": total,
            "n_children": np.add.reduceat(children, cut), "n_leaves": np.add.reduceat(leaves, cut), "saved": np.add.reduceat(saved, cut),
            "words": own, "longer": longer | (depth == WIDTH), "parent_conv_id": least[depth - 1][above] if depth else least[0],
            "shard": np.full(len(cut), shard), "side": side, "parent_side": sides[depth - 1][above] if depth else side,
        }
        columns = {name: pa.array(values[real]) for name, values in figures.items()}
        ends, kept = rows.column("ends"), np.flatnonzero(real)
        columns["ends"] = pa.array([ends[int(order[cut[k]])].as_py() if length[cut[k]] == depth else None for k in kept], pa.binary())
        columns["key"] = pa.array([
            struct.pack(">qqq", *start[:, cut[k]].tolist()) + ids[cut[k], :depth].astype(">u8").tobytes() if side[k] else None
            for k in kept], pa.binary())
        made.append(pa.table(columns))
        children = np.zeros(len(first), np.int64)
        children[cut[inner]] = 1
    return pa.concat_tables(made)


def _nodes(merged: DataFrame) -> DataFrame:
    """All nodes with their figures, nodes at the edges of ranges put together again."""
    merged = merged.checkpoint()
    names = [part.split()[0] for part in _PART.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if held:
            found = trie_nodes(pa.Table.from_batches(held), TaskContext.get().partitionId()).select(names)
            types = {"level": pa.int32(), "column": pa.int32(), "shard": pa.int32(), "side": pa.int32(), "parent_side": pa.int32()}
            yield from found.cast(pa.schema([(f.name, types.get(f.name, f.type)) for f in found.schema])).to_batches()

    ranges = max(1, math.ceil(merged.count() / ROWS))
    parts = merged.repartitionByRange(ranges, *_START, "path").mapInArrow(run, _PART).checkpoint()

    edge = parts.where("key is not null")
    whole = edge.groupBy("key", "level", "column").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved")],
        F.max("words").alias("words"), F.max("longer").alias("longer"), F.max("ends").alias("ends")).checkpoint()
    # An edge node counts once, in itself and in all nodes above it, which are edge nodes too.
    above = F.explode(F.sequence(F.lit(0), F.col("column")))
    counted = whole.select("key", "column", above.alias("to"), (~F.col("longer")).cast("long").alias("leaf"),
                           ((F.col("n_convs") - 1) * F.col("words")).alias("saves"))
    counted = counted.groupBy(F.expr(f"substring(key, 1, {3 * 8} + {_ID} * to)").alias("key")).agg(
        F.count_if(F.col("to") == F.col("column") - 1).alias("more_children"), F.sum("leaf").alias("more_leaves"),
        F.sum("saves").alias("more_saved"))
    parents = whole.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    figures = ["conv_id", "level", "column", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends"]
    edges = whole.join(counted, "key").withColumns({
        "n_children": F.col("n_children") + F.col("more_children"), "n_leaves": F.col("n_leaves") + F.col("more_leaves"),
        "saved": F.col("saved") + F.col("more_saved"),
        "parent_key": F.when(F.col("column") > 0, F.expr(f"substring(key, 1, length(key) - {_ID})")),
    }).join(parents, "parent_key", "left").select(figures)

    inner = parts.where("key is null")
    known = edge.select("key", "shard", "column", "side").join(whole.select("key", F.col("conv_id").alias("whole_conv_id")), "key").select(
        "shard", (F.col("column") + 1).alias("column"), F.col("side").alias("parent_side"), "whole_conv_id")
    inner = inner.join(known, ["shard", "column", "parent_side"], "left").withColumn(
        "parent_conv_id", F.coalesce("whole_conv_id", "parent_conv_id")).select(figures)
    return inner.union(edges)


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for every sequence of first turns that some conversation begins with, the empty one included.

    `turns` has conv_id (long), place (1, 2, ... in each conversation), role and text, where null
    equals empty.  `conversations` has every conv_id once, also of those without turns.

    conv_id names the node by its smallest conversation; with depth it is unique.  n_leaves and
    saved_tokens (words that need no second pass, as their opening was seen before) cover the
    whole subtree.  ends_sha256 digests the ids of the conversations that end here.  Without
    conversations there are no nodes.
    """
    rows = _stretches(turns, conversations).checkpoint()
    # What lies behind full stretches is credited to the smallest conversation that goes through there.
    later = rows.where("level > 0").withColumns(
        {name: F.lit(0).cast("long") for name in _DEEPER} | {"deep_ends": F.lit(None).cast("binary")})
    behind = _nodes(_merged(later)).where("column = 0").select(
        "conv_id", "level", F.col("n_children").alias("own_children"), F.col("n_leaves").alias("own_leaves"), F.col("saved").alias("own_saved"),
        F.col("ends").alias("own_ends"))
    backwards = Window.partitionBy("conv_id").orderBy(F.col("level").desc())
    before = backwards.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.join(behind, ["conv_id", "level"], "left").withColumns({
        "deep_children": F.coalesce(F.lag("own_children").over(backwards), F.lit(0)),
        "deep_leaves": F.coalesce(F.sum("own_leaves").over(before), F.lit(0)),
        "deep_saved": F.coalesce(F.sum("own_saved").over(before), F.lit(0)),
        "deep_ends": F.lag("own_ends").over(backwards),
    }).drop("own_children", "own_leaves", "own_saved", "own_ends")
    nodes = _nodes(_merged(rows)).where("level = 0 or column > 0")
    return nodes.select(
        "conv_id", (F.col("level") * WIDTH + F.col("column")).cast("long").alias("depth"),
        F.when((F.col("level") > 0) | (F.col("column") > 0), F.col("parent_conv_id")).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce(F.lower(F.hex("ends")), F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
