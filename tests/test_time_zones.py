"""Dates are UTC dates whatever the session time zone."""

import pytest

from tickertape.plans import catalog
from tickertape.testing import compare_rows

QUERIES = ["default_date_range", "fill_quality_report", "daily_price_summary", "asset_summary",
           "approx_distinct_assets_daily", "compact_history_by_date", "refine_messages", "portfolio_value_daily"]


@pytest.mark.parametrize("name", QUERIES)
def test_results_do_not_depend_on_the_session_zone(spark, small_dir, name):
    def rows(zone):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            return getattr(catalog, name)(spark, small_dir).toPandas().astype(str).values.tolist()
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")

    utc, new_york = rows("UTC"), rows("America/New_York")
    # Timestamps render in the session zone, so compare the zone-free columns.
    frame = getattr(catalog, name)(spark, small_dir)
    keep = [i for i, f in enumerate(frame.schema.fields) if f.dataType.simpleString() != "timestamp"]
    assert not compare_rows([tuple(r[i] for i in keep) for r in utc], [tuple(r[i] for i in keep) for r in new_york])
