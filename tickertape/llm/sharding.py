"""Contiguous shards of nearly equal byte size.

Sizes are summed within each partition and the partition totals are added up, which gives
every row its place in the byte stream of the whole table.  The stream is cut at equal
targets.  Only the small table of sizes is kept for this, never the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROW_OVERHEAD = 16
_ROW_BITS = 33  # monotonically_increasing_id keeps the row's place in its partition in these bits


def row_sizes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, size in bytes (UTF-8 text plus a fixed 16) and text_crc32; a null text counts as empty."""
    content = F.coalesce(F.col(text), F.lit(""))
    return docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(content) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"),
    )


def balanced_shards(sizes: DataFrame, shards: int = 40) -> DataFrame:
    """`sizes` with shard (0 to shards - 1) and slot, the row's place in its shard.

    Rows keep their stored order across shards.  A row belongs to the shard that holds the
    middle of its bytes, so no shard is off its target by more than a row at either end.
    Fewer rows than shards leave some shards empty.
    """
    # Both passes below must see the same rows in the same partitions, also after a lost executor.
    kept = sizes.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    placed = kept.withColumn("_part", F.shiftright("_row", _ROW_BITS))
    parts = placed.groupBy("_part").agg(F.sum("size").alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
    # One row for each partition of the table, and one for each shard: both bounded, whatever the rows.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select(
        "_part",
        F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        F.sum("_bytes").over(Window.partitionBy()).alias("_total"),
    )
    within = Window.partitionBy("_part").orderBy("_row")
    numbered = placed.withColumns({
        "_end": F.sum("size").over(within), "_place": F.row_number().over(within),
    }).join(F.broadcast(before), "_part")
    middle = F.col("_bytes_before") + F.col("_end") - F.col("size") / 2
    numbered = numbered.select(
        *sizes.columns, "_row",
        F.least(F.floor(middle * shards / F.col("_total")), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("_rows_before") + F.col("_place") - 1).alias("_index"),
    )
    firsts = numbered.groupBy("shard").agg(F.min("_index").alias("_first"))
    return numbered.join(F.broadcast(firsts), "shard").select(
        *sizes.columns, "shard", (F.col("_index") - F.col("_first")).cast("long").alias("slot"))
