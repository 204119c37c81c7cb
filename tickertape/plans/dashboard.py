"""The dashboard's answers as DataFrames: leaderboard, default view, series."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertape.functions.casts import date_literal
from tickertape.functions.formatting import classify_change, format_percent, format_price
from tickertape.operators import history as hist
from tickertape.operators import series, summary

# Display labels of the leaderboard columns, in order.
LEADERBOARD_LABELS = ["#", "Name", "Price USD", "Change Percent 24Hr", "Volume USD 24Hr", "VWAP 24Hr"]


def leaderboard(history: DataFrame, n: int = 100) -> DataFrame:
    """The formatted leaderboard of the newest snapshot, with the change's colour class."""
    top = hist.top_ranked(history, n)
    change = F.col("changePercent24Hr").cast("double") / F.lit(100.0)
    return top.orderBy("position").select(
        F.col("rank").alias(LEADERBOARD_LABELS[0]),
        F.col("name").alias(LEADERBOARD_LABELS[1]),
        format_price(F.col("priceUsd").cast("double")).alias(LEADERBOARD_LABELS[2]),
        format_percent(change, grouping=False).alias(LEADERBOARD_LABELS[3]),
        format_price(F.col("volumeUsd24Hr").cast("double")).alias(LEADERBOARD_LABELS[4]),
        format_price(F.col("vwap24Hr").cast("double")).alias(LEADERBOARD_LABELS[5]),
        classify_change(change).alias("change_class"),
    )


def default_request(history: DataFrame) -> DataFrame:
    """One request row: the first symbol by rank over the newest stored date, quantity 0."""
    day = hist.default_date_range(history).select("start_date").scalar()
    return summary.default_symbol(history).select(
        F.lit(0).cast("long").alias("request_id"), "symbol",
        day.alias("start_date"), day.alias("end_date"), F.lit(0.0).alias("quantity"),
    ).where(F.col("start_date").isNotNull())


class DashboardView(NamedTuple):
    summary: DataFrame
    price_series: DataFrame
    market_cap_series: DataFrame
    leaderboard: DataFrame


def view(history: DataFrame, symbol: str, start, end, quantity: float = 0.0, n: int = 100) -> DashboardView:
    """The page for a chosen symbol, inclusive date range and quantity to convert.

    Only the chosen rows are summarised and charted; the leaderboard is that of the newest snapshot.
    """
    selected = series.select_rows(history, [symbol], start, end)
    request = history.sparkSession.range(1).select(
        F.col("id").alias("request_id"), F.lit(symbol).alias("symbol"), date_literal(start).alias("start_date"),
        date_literal(end).alias("end_date"), F.lit(float(quantity)).alias("quantity"))
    return DashboardView(
        summary=summary.asset_summary(selected, request).drop("request_id"),
        price_series=series.price_series(selected),
        market_cap_series=series.market_cap_series(selected),
        leaderboard=leaderboard(history, n),
    )


def default_view(history: DataFrame, n: int = 100) -> DashboardView:
    """The opening page: the first symbol by rank over the newest stored date.

    The symbol and date are found first, so that the summary reads that day alone.
    """
    request = default_request(history).first()
    if request is None:
        return view(history.limit(0), "", "1970-01-01", "1970-01-01", n=n)
    return view(history, request.symbol, request.start_date, request.end_date, n=n)
