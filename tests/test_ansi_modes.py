"""Results are the same with ANSI mode on and off."""

import pytest

from tickertape.plans import catalog
from tickertape.testing import compare_rows

QUERIES = ["refine_messages", "ingest_raw_assets", "asset_summary", "snapshot_stats", "late_messages",
           "holdings_value_usd", "moving_average_price", "market_dominance"]


@pytest.mark.parametrize("name", QUERIES)
def test_results_do_not_depend_on_ansi_mode(spark, data_root, name):
    def rows(ansi):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            return [tuple(r) for r in getattr(catalog, name)(spark, f"{data_root}/odd").collect()]
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")

    assert not compare_rows(rows("true"), rows("false"))
