"""The unpaid curve and the forecast, on invoices small enough to count by hand, and their laws on whole tables."""

import pytest

from receivables.operators import collection_curve as curve
from tests.edge import EDGE_AS_OF, _invoice, make_tables

# Made-up invoices of one payer: paid after 10, 10 and 20 days, open for 15 and 30; the rest play no part.
ROWS = [
    _invoice(1, None, "2026-01-01", "2026-01-11", "COBRADA TOTAL", 1, 1),
    _invoice(2, None, "2026-01-01", "2026-01-11", "cobrada parcial", 1, 1),
    _invoice(2, None, "2026-01-01", "2026-01-11", "cobrada parcial", 1, 1),
    _invoice(3, None, "2026-01-01", "2026-01-21", "COBRADA TOTAL", 1, 1),
    _invoice(4, None, "2026-02-15", None, "PENDIENTE", 1, 1),
    _invoice(5, None, "2026-01-31", "2026-02-01", "PENDIENTE", 1, 1),
    _invoice(6, None, "2026-03-03", None, "PENDIENTE", 1, 1),
    _invoice(7, None, "2026-01-02", "2026-01-01", "COBRADA TOTAL", 1, 1),
    _invoice(8, None, "2026-02-15", None, "PENDIENTE", 2, 1),
    _invoice(9, None, None, None, "PENDIENTE", 2, 1),
]


def test_curve_by_hand(spark):
    t = make_tables(spark, invoices=ROWS)
    got = sorted(map(tuple, curve.payer_unpaid_curve(t.invoices, t.payers, t.services, EDGE_AS_OF).collect()))
    assert got == [(1, 10, 5, 2, pytest.approx(0.6)), (1, 20, 2, 1, pytest.approx(0.3))]


def test_forecast_by_hand(spark):
    t = make_tables(spark, invoices=ROWS)
    got = curve.collections_forecast_weekly(t.invoices, t.payers, t.services, EDGE_AS_OF, weeks=2).collect()
    # The invoice open for 15 days meets the fall from 0.6 to 0.3 at day 20; payer 2 has never paid.
    assert {(r.payer_id, r.week): (r.open_invoices, round(r.expected_invoices, 9), round(r.expected_amount, 9)) for r in got} == {
        (1, 1): (2, 0.5, 50.0), (1, 2): (2, 0.0, 0.0), (2, 1): (1, 0.0, 0.0), (2, 2): (1, 0.0, 0.0),
    }
    assert curve.collections_forecast_weekly(t.invoices.limit(0), t.payers, t.services, EDGE_AS_OF).count() == 0


def test_curve_never_rises_and_forecast_stays_within_the_open_invoices(medium_tables):
    t = medium_tables
    last = {}
    for r in sorted(curve.payer_unpaid_curve(t.invoices, t.payers, t.services, EDGE_AS_OF).collect()):
        assert 0 <= r.unpaid_share <= last.get(r.payer_id, 1)
        last[r.payer_id] = r.unpaid_share
    forecast = curve.collections_forecast_weekly(t.invoices, t.payers, t.services, EDGE_AS_OF, weeks=200)
    for r in forecast.groupBy("payer_id", "open_invoices").sum("expected_invoices").collect():
        assert -1e-9 <= r[2] <= r.open_invoices + 1e-9
