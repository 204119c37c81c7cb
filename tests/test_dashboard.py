"""Dashboard answers over the golden history: leaderboard, symbol picker, summaries, series."""

import datetime as dt

from pyspark.sql import functions as F

from golden import golden_history
from tickertape.operators import series
from tickertape.plans import dashboard


def test_leaderboard_of_newest_snapshot(spark):
    board = dashboard.leaderboard(golden_history(spark)).collect()
    got = [(r["#"], r["Name"], r["Price USD"], r["Change Percent 24Hr"], r["Volume USD 24Hr"], r["VWAP 24Hr"],
            r["change_class"]) for r in board]
    assert got == [
        (1, "Beta", "3.00", "200.00%", "0.00000", "0.00000", "green"),
        (2, "Alpha", "19,000.50", "-5.00%", "0.00000", "0.00000", "red"),
        (3, "Beta Two", "0.50000", "0.00%", "0.00000", "0.00000", "black"),
        (None, "Dust", "0.00000", "0.00%", "0.00000", "0.00000", "black"),
    ]


def test_price_series_averages_shared_symbols(spark):
    cells = series.price_series(golden_history(spark), symbols=["ALP", "BET", "DST"]).collect()
    got = {(r.timestamp.day, r.symbol): r.price_usd for r in cells}
    assert got == {(1, "ALP"): 20000.12346, (1, "BET"): 1.0, (2, "ALP"): 19000.5, (2, "BET"): 1.75, (2, "DST"): 0.0}
    wide = series.price_series_wide(golden_history(spark), ["ALP", "BET", "DST"]).collect()
    assert [(r.ALP, r.BET, r.DST) for r in wide] == [(20000.12346, 1.0, None), (19000.5, 1.75, 0.0)]


def test_forward_fill_carries_last_cell(spark):
    filled = series.forward_filled_price_series(golden_history(spark), ["DST", "ALP"]).collect()
    got = sorted((r.timestamp.day, r.symbol, r.price_usd, r.filled) for r in filled)
    assert got == [(1, "ALP", 20000.12346, False), (2, "ALP", 19000.5, False), (2, "DST", 0.0, False)]


def test_default_view(spark):
    view = dashboard.default_view(golden_history(spark))
    row = view.summary.collect()[0]
    assert (row.symbol, row.quantity, row.value_usd, row.name) == ("ALP", 0.0, 0.0, "Alpha")
    assert view.price_series.where(F.col("symbol") == "ALP").count() == 1
    assert view.leaderboard.count() == 4
