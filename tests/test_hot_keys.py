"""Results stay the same when many requests, holdings or instants share one symbol.  All rows are made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tickertape.operators import holdings, series
from tickertape.schema import HISTORY_SCHEMA

random.seed(5)
START = dt.datetime(2026, 2, 1, 22)


def _history(spark, cells):
    """Stored rows of (symbol, hours after START, price)."""
    rows = [(f"{i:024x}", s, s, START + dt.timedelta(hours=h), float(p)) for i, (s, h, p) in enumerate(cells)]
    given = spark.createDataFrame(rows, "_id string, id string, symbol string, timestamp timestamp, priceUsd double")
    return given.select(*[(F.col(f.name) if f.name in given.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                          for f in HISTORY_SCHEMA])


def test_prices_are_carried_over_days_without_a_cell(spark):
    cells = {("A", h): random.randint(1, 99) for h in random.sample(range(200), 40)}
    cells |= {("B", 3): 7, ("B", 150): 8}
    got = series.forward_filled_price_series(_history(spark, [(*k, p) for k, p in cells.items()]), ["A", "B"])
    want = set()
    for symbol in "AB":
        last = None
        for hour in sorted({h for _, h in cells}):
            last = cells.get((symbol, hour), last)
            if last is not None:
                want.add((START + dt.timedelta(hours=hour), symbol, float(last), (symbol, hour) not in cells))
    assert {tuple(r) for r in got.collect()} == want


def test_many_holdings_of_one_symbol_count_one_by_one(spark):
    history = _history(spark, [("HOT", 0, 5), ("HOT", 30, 6)])
    rows = [(i, i % 2, "HOT", 2.0) for i in range(500)] + [(500, 0, None, 1.0), (501, 1, "HOT", None)]
    held = spark.createDataFrame(rows, "holding_id long, account_id long, symbol string, quantity double")
    got = {(r.account_id, r.day.day): (r.priced, r.value_usd) for r in holdings.portfolio_value_daily(held, history).collect()}
    assert got == {(a, d): (250, 500.0 * p) for a in (0, 1) for d, p in ((1, 5), (3, 6))}
