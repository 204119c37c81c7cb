"""How assets and the whole market moved from day to day, from one closing row per asset and day.

Closes are picked by a partial aggregate.  What follows runs per asset over its days, so its
size does not depend on how often an asset is quoted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertape.functions.casts import utc_day
from tickertape.functions.ordering import newest_first
from tickertape.operators.holdings import distinct_holdings


def asset_closes(history: DataFrame, *columns: str) -> DataFrame:
    """id, day and `columns` of the newest row of every asset and UTC day (then the latest write), where all `columns` are above 0."""
    rows = history.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull())
    picked = rows.groupBy("id", utc_day(F.col("timestamp")).alias("day")).agg(
        F.max_by(F.struct(*columns), F.struct("timestamp", "_id")).alias("close")).select("id", "day", "close.*")
    for column in columns:
        picked = picked.where(F.col(column) > 0)
    return picked.select("id", "day", *[F.col(column).cast("double").alias(column) for column in columns])


def asset_risk_report(history: DataFrame) -> DataFrame:
    """Per asset: its closes, total return, volatility of daily returns and deepest fall from an earlier high."""
    by_day = Window.partitionBy("id").orderBy("day")
    close, high = F.col("priceUsd"), F.max("priceUsd").over(by_day)
    moves = asset_closes(history, "priceUsd").select(
        "id", "day", "priceUsd", (close / F.lag(close).over(by_day) - 1).alias("move"), (1 - close / high).alias("fall"))
    return moves.groupBy("id").agg(
        F.count(F.lit(1)).alias("days"), (F.max_by("priceUsd", "day") / F.min_by("priceUsd", "day") - 1).alias("total_return"),
        F.stddev_samp("move").alias("volatility"), F.max("fall").alias("max_drawdown"))


def market_index_daily(history: DataFrame) -> DataFrame:
    """Per day: the market's capitalisation, its return weighted by the day before's, and an index level chained from 100."""
    by_day = Window.partitionBy("id").orderBy("day")
    before = F.lag(F.struct("day", "priceUsd", "marketCapUsd")).over(by_day)
    closes = asset_closes(history, "priceUsd", "marketCapUsd").withColumn("before", before)
    closes = closes.withColumn("before", F.when(F.date_add("before.day", 1) == F.col("day"), F.col("before")))
    weight = F.col("before.marketCapUsd")
    days = closes.groupBy("day").agg(
        F.count("before").alias("members"), F.sum("marketCapUsd").alias("market_cap_usd"),
        (F.sum(weight * (F.col("priceUsd") / F.col("before.priceUsd") - 1)) / F.sum(weight)).alias("daily_return"))
    # One row for each day from here on.
    growth = F.product(1 + F.coalesce("daily_return", F.lit(0.0))).over(Window.orderBy("day"))
    return days.withColumn("index_level", 100 * growth)


def portfolio_risk_report(holdings: DataFrame, history: DataFrame) -> DataFrame:
    """Per account: what its present holdings would have lost on the worst stored day, and on the worst one in twenty.

    A holding stands for the asset that last had its symbol.  An asset's daily losses per dollar
    become one list, and an account's quantities of an asset one sum, before the two meet.
    """
    by_day = Window.partitionBy("id").orderBy("day")
    before = F.lag(F.struct("day", "priceUsd")).over(by_day)
    closes = asset_closes(history, "priceUsd").withColumn("before", before)
    loss = F.when(F.date_add("before.day", 1) == F.col("day"), 1 - F.col("priceUsd") / F.col("before.priceUsd"))
    assets = closes.withColumn("loss", loss).groupBy("id").agg(
        F.max_by("priceUsd", "day").alias("price"), F.collect_list(F.when(F.col("loss").isNotNull(), F.struct("day", "loss"))).alias("moves"))

    named = history.where("symbol is not null and id is not null and timestamp is not null").groupBy("symbol").agg(
        F.min_by("id", newest_first()).alias("id"))
    held = distinct_holdings(holdings).where("quantity is not null and symbol is not null")
    positions = held.groupBy("account_id", "symbol").agg(F.sum("quantity").alias("quantity")).join(named, "symbol")
    valued = positions.join(assets, "id").select("account_id", (F.col("quantity") * F.col("price")).alias("value"), "moves")
    # The entry without a day holds the value itself.
    entries = F.concat(F.array(F.struct(F.lit(None).cast("date").alias("day"), F.lit(1.0).alias("loss"))), "moves")
    days = valued.select("account_id", "value", F.inline(entries)).groupBy("account_id", "day").agg(
        F.sum(F.col("value") * F.col("loss")).alias("usd"))
    losses = F.sort_array(F.collect_list(F.when(F.col("day").isNotNull(), F.col("usd"))), asc=False)
    accounts = days.groupBy("account_id").agg(
        F.count("day").alias("days"), F.max(F.when(F.col("day").isNull(), F.col("usd"))).alias("value_usd"), losses.alias("losses"))
    return accounts.where("days > 0").select(
        "account_id", "days", "value_usd", F.get("losses", F.lit(0)).alias("worst_loss_usd"),
        F.get("losses", (F.ceil(F.col("days") / 20) - 1).cast("int")).alias("value_at_risk_usd"))
