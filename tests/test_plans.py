"""Physical plans keep Python out of analytics, push date bounds to the scan and limit early."""

import pytest

from tickertape.operators import series
from tickertape.plans import catalog
from tickertape.sources import tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "top_ranked", "leaderboard_history", "asset_summary", "all_symbols_summary", "price_series",
    "holdings_value_usd", "portfolio_value_daily", "snapshot_stats", "moving_average_price", "rank_movers",
    "refine_messages", "late_messages", "upsert_history",
])
def test_no_python_in_the_plan(spark, small_dir, name):
    text = plan_text(getattr(catalog, name)(spark, small_dir))
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_date_range_reaches_the_scan(spark, small_dir, capsys):
    df = series.price_series(tables.history(spark, small_dir), "2026-02-10", "2026-02-12", ["AAA"])
    df.explain("formatted")
    text = capsys.readouterr().out
    assert "GreaterThanOrEqual(timestamp,2026-02-10" in text and "LessThan(timestamp,2026-02-13" in text
    assert "In(symbol, [AAA])" in text or "EqualTo(symbol,AAA)" in text


def test_leaderboards_keep_a_top_n_before_the_shuffle(spark, small_dir):
    df = catalog.leaderboard_history(spark, small_dir)
    df.write.format("noop").mode("overwrite").save()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text
