"""Packing documents into training sequences of fixed length with little padding.

Documents longer than a sequence are cut into full sequences and a rest.  Rests are counted
by size; the patterns of sizes that fill the sequences best come from a cutting-stock program
over those counts, and the ranked pieces of each size then take the places of their size.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertape.llm.batches import append_columns, once_per_worker
from tickertape.llm.cutting_stock import cut_patterns
from tickertape.llm.tokens import _ID_BYTES, END_OF_TEXT, WordEncoder

CAPACITY = 4096
_ROW_BITS = 33  # monotonically_increasing_id keeps the row's place in its partition in these bits


def size_classes(capacity: int = CAPACITY) -> np.ndarray:
    """Sizes that pieces are rounded up to: every length to 64, then steps of at most a 64th."""
    sizes = [1]
    while sizes[-1] < capacity:
        sizes.append(min(capacity, sizes[-1] + max(1, sizes[-1] // 64)))
    return np.array(sizes)


def pieces(docs: DataFrame, tokenizer: str, text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """One row for each piece: start, length, ids_crc32 and doc_tokens beside the other columns of `docs`.

    `tokenizer` is the path of the vocabulary, the same on every machine.  Each document ends
    with an end-of-text id, so a null or empty text is one piece of one id.
    """
    end = np.array([END_OF_TEXT], "<u4").tobytes()
    step = capacity * _ID_BYTES

    def kernel(texts: pa.Array) -> dict:
        encoder = once_per_worker(f"encoder {tokenizer}", lambda: WordEncoder(tokenizer))
        rows, totals = [], []
        for ids in encoder.encode(texts):
            ids += end
            totals.append(len(ids) // _ID_BYTES)
            rows.append([{"start": at // _ID_BYTES, "length": len(part := ids[at:at + step]) // _ID_BYTES,
                          "ids_crc32": zlib.crc32(part)} for at in range(0, len(ids), step)])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]))
        return {"doc_tokens": pa.array(totals, pa.int64()), "_pieces": pa.array(rows, kind)}

    found = append_columns(docs, text, kernel, "doc_tokens long, _pieces array<struct<start:long,length:long,ids_crc32:long>>", True)
    return found.withColumn("_piece", F.explode("_pieces")).select(
        *[name for name in found.columns if name != "_pieces"], "_piece.*")


def _class_of(length: Column, sizes: np.ndarray) -> Column:
    """Index of the smallest size that holds `length`."""
    by_length = np.searchsorted(sizes, np.arange(1, sizes[-1] + 1))
    return F.element_at(F.lit(by_length.tolist()), length.cast("int"))


def pack(cut: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """`cut`, which needs `length`, with sequence_id and offset: every piece has a place of its own.

    Only as many sequences stay partly filled as the patterns leave over, whatever the corpus.
    """
    sizes = size_classes(capacity)
    # The ranking below needs the same rows in the same partitions each time.
    kept = cut.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    placed = kept.withColumns({"_part": F.shiftright("_row", _ROW_BITS), "_class": _class_of(F.col("length"), sizes)})
    parts = placed.groupBy("_class", "_part").agg(F.count(F.lit(1)).alias("_rows"))
    counts = np.zeros(len(sizes), np.int64)
    for row in parts.groupBy("_class").agg(F.sum("_rows").alias("n")).collect():
        counts[row["_class"]] = row["n"]

    # Places: of each size, the ranks from `first` fill `each` places in each sequence from `sequence`.
    full = np.zeros(len(sizes), np.int64)
    full[-1] = 1
    rests = np.append(counts[:-1], 0)
    places, used, sequence = [], np.zeros(len(sizes), np.int64), 0
    for pattern, times in [(full, int(counts[-1])), *cut_patterns(sizes, rests, capacity)]:
        for i in np.flatnonzero(pattern) if times else ():
            places.append((int(i), int(used[i]), int(used[i] + pattern[i] * times), int(pattern[i]), sequence))
        used += pattern * times
        sequence += times
    plan = cut.sparkSession.createDataFrame(places, "_of int, _first long, _next long, _each long, _sequence long")

    earlier = Window.partitionBy("_class").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("_class", "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("_class", "_part").orderBy("_row")) - 1
    ranked = placed.withColumn("_local", rank).join(before, ["_class", "_part"]).withColumn("_rank", F.col("_before") + F.col("_local"))
    # The plan has a few rows for each of the sizes.
    seated = ranked.join(F.broadcast(plan), (F.col("_class") == F.col("_of")) & (F.col("_rank") >= F.col("_first"))
                         & (F.col("_rank") < F.col("_next")))
    sequence_id = F.col("_sequence") + F.floor((F.col("_rank") - F.col("_first")) / F.col("_each"))
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "_row")
    return seated.withColumn("sequence_id", sequence_id.cast("long")).withColumn(
        "offset", (F.sum("length").over(inside) - F.col("length")).cast("long")).select(*cut.columns, "sequence_id", "offset")
