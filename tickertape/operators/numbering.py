"""Distributed 1-based numbering of a totally ordered DataFrame, globally or per group.

A window with no partition (`row_number().over(Window.orderBy(...))`) moves every row
into one task, and a window per group moves a whole group into one task.  Here the
rows are range-partitioned and sorted by Spark, numbered inside each partition, and
shifted by the row counts of the partitions before them; without groups only one
count per partition (a few thousand numbers at most) is broadcast.  The
sorted rows are checkpointed to the shared checkpoint folder first so both passes see
the same partitions, even if an executor is lost in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def number_rows(df: DataFrame, order: list[Column], name: str = "position",
                groups: list[str] | None = None, kind: str = "int") -> DataFrame:
    """Adds `name` (of type `kind`), the 1-based place of each row in `order` (a total order within each group).

    With `groups`, numbering restarts for every group (whose values must not be null).
    Rows of a group are contiguous after the sort; a group spread over several partitions
    is shifted by the counts of its earlier partitions, so a huge group is numbered by
    many tasks.  The per-(partition, group) counts hold at most partitions + groups rows.
    """
    groups = list(groups or [])
    ordered = df.orderBy(*[F.col(g) for g in groups], *order).withColumn(
        "_row_tag", F.monotonically_increasing_id()
    ).checkpoint(eager=True)
    tagged = ordered.withColumns({
        "_part": F.shiftright(F.col("_row_tag"), _LOCAL_BITS),
        "_local": F.col("_row_tag").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
    })
    counts = tagged.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", *groups, "_first", F.sum("_n").over(earlier).alias("_offset"))
    if not groups:
        offsets = F.broadcast(offsets)
    return (
        tagged.join(offsets, ["_part", *groups])
        .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") - F.col("_first") + 1).cast(kind))
        .drop("_row_tag", "_part", "_local", "_offset", "_first")
    )


def number_top(df: DataFrame, order: list[Column], n: int, name: str = "position") -> DataFrame:
    """The first `n` rows in `order`, numbered; Spark keeps only a top-n per task before one merge."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
