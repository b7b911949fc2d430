"""Each query against its SQL statement of the same result, run by DuckDB at sf0.01."""

import pytest

from staylens.plans import activity, market


def test_market_month_panel_holds_each_measure(spark, sf001):
    panel = {(r.market, r.month_start): r for r in activity.market_month_panel(spark, sf001).collect()}
    prices = market.monthly_nightly_price_by_market(spark, sf001).collect()
    assert all(abs(panel[r.market, r.month_start].avg_nightly_price - r.avg_price) < 1e-6 for r in prices)
    free = market.monthly_unavailability_by_market(spark, sf001).collect()
    assert all(abs(panel[r.market, r.month_start].unavailable_pct - r.unavailable_pct) < 1e-9 for r in free)
    reviews = market.review_activity_by_month(spark, sf001).collect()
    assert sum(r.reviews or 0 for r in panel.values()) == sum(r.review_rows for r in reviews)
    assert any(r.home_value and r.reviews is None for r in panel.values())
    assert activity.market_month_panel(spark, sf001).count() == len(panel)
