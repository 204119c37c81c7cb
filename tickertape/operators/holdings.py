"""Holdings valued in US dollars at stored prices.

Prices are pre-aggregated to one row per symbol (or per symbol and day) before the
join, so the join's build side grows with the number of symbols, not with history.
Adaptive execution broadcasts it when its measured size is small and otherwise runs
a sort-merge join whose skewed partitions (a hot symbol) it splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertape.functions.casts import utc_day
from tickertape.functions.formatting import convert_to_usd
from tickertape.functions.ordering import newest_first

# Leading or trailing white space, Unicode-aware.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def distinct_holdings(holdings: DataFrame) -> DataFrame:
    """One row per holding_id; exported copies of a holding are identical rows."""
    return holdings.dropDuplicates(["holding_id"])


def latest_prices(history: DataFrame) -> DataFrame:
    """Per exact symbol, the price of its newest row (ties: lowest rank, lowest id, latest write)."""
    rows = history.where(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull())
    picked = rows.groupBy("symbol").agg(F.min(F.struct(newest_first().alias("k"), F.col("priceUsd").alias("p"))).alias("m"))
    return picked.select("symbol", F.col("m.p").cast("double").alias("price_usd"))


def daily_closes(history: DataFrame) -> DataFrame:
    """Per exact symbol and UTC day, the price of the day's newest row."""
    rows = history.where(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull())
    picked = rows.groupBy("symbol", utc_day(F.col("timestamp")).alias("day")).agg(
        F.min(F.struct(newest_first().alias("k"), F.col("priceUsd").alias("p"))).alias("m")
    )
    return picked.select("symbol", "day", F.col("m.p").cast("double").alias("close"))


def holdings_value_usd(holdings: DataFrame, history: DataFrame) -> DataFrame:
    """Every distinct holding with the latest price of its exact symbol and its USD value."""
    held = distinct_holdings(holdings)
    prices = latest_prices(history).where(F.col("symbol") != "")
    valued = held.join(prices, "symbol", "left")
    return valued.select(
        "holding_id", "account_id", "symbol", "quantity", "price_usd",
        convert_to_usd(F.col("quantity"), F.col("price_usd")).alias("value_usd"),
    )


def portfolio_value_latest(holdings: DataFrame, history: DataFrame) -> DataFrame:
    """Per account: distinct holdings, how many are priced, and their total USD value."""
    valued = holdings_value_usd(holdings, history)
    priced = F.col("price_usd").isNotNull() & F.col("quantity").isNotNull()
    return valued.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("holdings"),
        F.count_if(priced).alias("priced"),
        F.coalesce(F.sum(F.when(priced, F.col("value_usd"))), F.lit(0.0)).alias("value_usd"),
    )


def portfolio_value_daily(holdings: DataFrame, history: DataFrame) -> DataFrame:
    """Per account and UTC day, the value of its holdings at each symbol's closing price.

    An account's holdings of one symbol are added up first, so each takes part in the join
    with the daily prices once.
    """
    held = distinct_holdings(holdings).where(F.col("quantity").isNotNull() & F.col("symbol").isNotNull())
    positions = held.groupBy("account_id", "symbol").agg(
        F.count(F.lit(1)).alias("holdings"), F.sum(F.col("quantity").cast("double")).alias("quantity")
    )
    valued = positions.join(daily_closes(history), "symbol").select(
        "account_id", "day", "holdings", convert_to_usd(F.col("quantity"), F.col("close")).alias("value")
    )
    return valued.groupBy("account_id", "day").agg(
        F.sum("holdings").alias("priced"), F.sum("value").alias("value_usd")
    )


def normalized_symbol(col: str = "symbol") -> F.Column:
    """A symbol without edge white space, upper-cased, for matching near-misses."""
    return F.upper(F.regexp_replace(F.col(col), _EDGE_SPACE, ""))


def holdings_unmatched_symbols(holdings: DataFrame, history: DataFrame) -> DataFrame:
    """Holding symbols with no exact stored symbol, with the stored symbols they match loosely."""
    held = distinct_holdings(holdings).where(F.col("symbol").isNotNull())
    per_symbol = held.groupBy("symbol").agg(F.count(F.lit(1)).alias("holdings"))
    stored = history.where(F.col("symbol").isNotNull()).select("symbol").distinct()
    unmatched = per_symbol.join(stored, "symbol", "left_anti")
    loose = stored.select(normalized_symbol().alias("_norm"), F.col("symbol").alias("_candidate"))
    matched = unmatched.withColumn("_norm", normalized_symbol()).join(loose, "_norm", "left")
    return matched.groupBy("symbol", "holdings").agg(
        F.array_sort(F.collect_set("_candidate")).alias("candidates")
    ).select("symbol", "holdings", "candidates")


def holdings_gain_since_update(holdings: DataFrame, history: DataFrame) -> DataFrame:
    """Every distinct holding with its symbol's price when it was updated, the newest price, and the gain between them.

    An as-of join: the symbol's prices of the update's hour come as a short list, the price
    before that hour with it.  Holdings meet them on symbol and hour, so a join splits a hot
    symbol, and windows hold one row for each hour only.
    """
    hour = lambda at: F.floor(F.unix_seconds(at) / 3600)
    rows = history.where(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull())
    prices = rows.groupBy("symbol", "timestamp").agg(F.min_by("priceUsd", newest_first()).cast("double").alias("price"))
    quoted = prices.groupBy("symbol", hour(F.col("timestamp")).alias("hour")).agg(
        F.array_sort(F.collect_list(F.struct("timestamp", "price"))).alias("quotes"))
    held = distinct_holdings(holdings).withColumn("hour", hour(F.col("updated_at")))
    asked = held.where(F.col("symbol").isNotNull()).select("symbol", "hour").distinct()

    by_hour = Window.partitionBy("symbol").orderBy("hour")
    close = F.element_at("quotes", -1)["price"]
    known = asked.join(quoted, ["symbol", "hour"], "full").select(
        "symbol", "hour", "quotes",
        F.last(close, ignorenulls=True).over(by_hour.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.last(close, ignorenulls=True).over(by_hour.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("price_now"))
    upto = F.filter("quotes", lambda quote: quote["timestamp"] <= F.col("updated_at"))
    return held.join(known, ["symbol", "hour"], "left").withColumn(
        "price_then", F.coalesce(F.try_element_at(upto, F.lit(-1))["price"], "before")
    ).select("holding_id", "account_id", "symbol", "quantity", "updated_at", "price_then", "price_now",
             convert_to_usd(F.col("quantity"), F.col("price_now") - F.col("price_then")).alias("gain_usd"))
