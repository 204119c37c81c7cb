"""Price and market-cap time series per symbol and snapshot instant.

A cell is (timestamp, symbol); rows sharing a cell, repeats and different assets with
one symbol alike, are averaged as exact decimal sum over count.  The long form is the
distributed result; the wide form (one column per symbol) is its pivot for charts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertape.functions.casts import utc_day
from tickertape.operators.history import in_days


def select_rows(history: DataFrame, symbols=None, start=None, end=None) -> DataFrame:
    """Rows with a timestamp, an exact symbol from `symbols` (default: any) and a UTC date in range."""
    rows = in_days(history, start, end).where(F.col("symbol").isNotNull())
    return rows if symbols is None else rows.where(F.col("symbol").isin(list(symbols)))


def cells(selection: DataFrame, measure: str, name: str) -> DataFrame:
    """Mean of a decimal measure per (timestamp, symbol): exact sum as a double over the count."""
    agg = selection.groupBy("timestamp", "symbol").agg(
        F.sum(measure).alias("_total"), F.count(F.lit(1)).alias("rows")
    )
    return agg.select(
        "timestamp", "symbol", (F.col("_total").cast("double") / F.col("rows")).alias(name), "rows"
    )


def price_series(history: DataFrame, start=None, end=None, symbols=None) -> DataFrame:
    """Mean price per (timestamp, symbol) over the range, ordered by timestamp then symbol."""
    return cells(select_rows(history, symbols, start, end), "priceUsd", "price_usd").orderBy("timestamp", "symbol")


def market_cap_series(history: DataFrame, start=None, end=None, symbols=None) -> DataFrame:
    """Mean market cap per (timestamp, symbol) over the range, ordered by timestamp then symbol."""
    return cells(select_rows(history, symbols, start, end), "marketCapUsd", "market_cap_usd").orderBy(
        "timestamp", "symbol"
    )


def check_pivot_symbols(symbols) -> list[str]:
    """The symbols as pivot columns; names differing only by case would make ambiguous columns."""
    chosen = [s for s in dict.fromkeys(symbols) if s is not None]
    folded = {}
    for s in chosen:
        if s.upper() in folded:
            raise ValueError(f"symbols {folded[s.upper()]!r} and {s!r} differ only by case")
        folded[s.upper()] = s
    return chosen


def wide(series: DataFrame, value: str, symbols) -> DataFrame:
    """One row per instant and one column per symbol; a missing cell is null."""
    columns = check_pivot_symbols(symbols)
    return series.groupBy("timestamp").pivot("symbol", columns).agg(F.first(value)).orderBy("timestamp")


def price_series_wide(history: DataFrame, symbols, start=None, end=None) -> DataFrame:
    """The charted price series: timestamp plus one price column per chosen symbol."""
    long = cells(select_rows(history, check_pivot_symbols(symbols), start, end), "priceUsd", "price_usd")
    return wide(long, "price_usd", symbols)


def market_cap_series_wide(history: DataFrame, symbols, start=None, end=None) -> DataFrame:
    """The charted market-cap series: timestamp plus one market-cap column per chosen symbol."""
    long = cells(select_rows(history, check_pivot_symbols(symbols), start, end), "marketCapUsd", "market_cap_usd")
    return wide(long, "market_cap_usd", symbols)


def forward_filled_price_series(history: DataFrame, symbols, start=None, end=None) -> DataFrame:
    """Prices of chosen symbols on a shared axis, carrying the last cell forward.

    The axis is every instant where any chosen symbol has a cell; each symbol appears
    from its first cell on.  `filled` marks instants where the value was carried.  Cells
    are carried within each day, and the last one of each day over the days after it, so
    a long range is filled by many tasks.
    """
    chosen = [s for s in dict.fromkeys(symbols) if s is not None]
    long = cells(select_rows(history, chosen, start, end), "priceUsd", "price_usd")
    axis = long.select("timestamp").distinct()
    grid = axis.select("timestamp", F.explode(F.array(*[F.lit(s) for s in chosen])).alias("symbol"))
    merged = grid.join(long.select("timestamp", "symbol", "price_usd", F.col("timestamp").alias("_src")),
                       ["timestamp", "symbol"], "left")
    cell = F.when(F.col("_src").isNotNull(), F.struct("_src", "price_usd"))
    merged = merged.select("timestamp", "symbol", utc_day(F.col("timestamp")).alias("_day"), cell.alias("_cell"))
    within = Window.partitionBy("symbol", "_day").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("symbol").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = merged.groupBy("symbol", "_day").agg(F.max("_cell").alias("_last")).select(
        "symbol", "_day", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    carried = merged.withColumn("_cell", F.last("_cell", ignorenulls=True).over(within)).join(
        before, ["symbol", "_day"]).withColumn("_cell", F.coalesce("_cell", "_before"))
    return carried.where(F.col("_cell").isNotNull()).select(
        "timestamp", "symbol", F.col("_cell.price_usd").alias("price_usd"),
        (F.col("_cell._src") < F.col("timestamp")).alias("filled"),
    )


def price_series_gaps_by_symbol(history: DataFrame) -> DataFrame:
    """Per symbol and UTC day, the longest unbroken series of stored instants at which the symbol has no price.

    An instant knows its place in its day and its neighbours, so a hole follows from the two
    cells around it.  Instants without a cell are never written out.
    """
    stored = history.where(F.col("timestamp").isNotNull()).withColumn("day", utc_day(F.col("timestamp")))
    in_day = Window.partitionBy("day").orderBy("timestamp")
    grid = stored.select("day", "timestamp").distinct().select(
        "day", "timestamp", F.row_number().over(in_day).cast("long").alias("place"),
        F.lag("timestamp").over(in_day).alias("earlier"), F.lead("timestamp").over(in_day).alias("later"))
    days = grid.groupBy("day").agg(F.min("timestamp").alias("opens"), F.max("timestamp").alias("closes"), F.count(F.lit(1)).alias("size"))

    cells = stored.where(F.col("symbol").isNotNull()).select("symbol", "day", "timestamp").distinct()
    by_time = Window.partitionBy("symbol", "day").orderBy("timestamp")
    placed = cells.join(grid, ["day", "timestamp"]).join(days, "day").withColumns({
        "next": F.lead(F.struct("place", "earlier")).over(by_time), "first": F.row_number().over(by_time) == 1})
    hole = lambda start, end, instants: F.struct(start.alias("hole_start"), end.alias("hole_end"), instants.cast("long").alias("instants"))
    after = hole(F.col("later"), F.coalesce("next.earlier", "closes"), F.coalesce(F.col("next.place") - 1, F.col("size")) - F.col("place"))
    before = hole(F.col("opens"), F.col("earlier"), F.when(F.col("first"), F.col("place") - 1).otherwise(0))
    inside = placed.select("symbol", "day", F.explode(F.array(before, after)).alias("hole")).where("hole.instants > 0").select(
        "symbol", "day", "hole.*")

    every_day = days.agg(F.collect_set("day")).scalar()
    absent = cells.groupBy("symbol").agg(F.collect_set("day").alias("quoted")).select(
        "symbol", F.explode(F.array_except(every_day, F.col("quoted"))).alias("day"))
    whole = absent.join(days, "day").select("symbol", "day", F.col("opens").alias("hole_start"), F.col("closes").alias("hole_end"),
                                            F.col("size").alias("instants"))
    return inside.union(whole)
