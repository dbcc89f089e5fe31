"""Invoices are all accounted for, and balances carry over from month to month."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from receivables.operators import billing, reconciliation
from receivables.operators import status_log as log
from receivables.schemas import STATUS_LOG
from receivables.sources.tables import load_status_log
from tests.edge import EDGE_AS_OF, _invoice, make_tables

D = dt.date


def test_every_invoice_has_one_outcome(edge):
    got = reconciliation.invoice_reconciliation(edge.invoices, edge.payers, edge.services, EDGE_AS_OF)
    counts = {r.outcome: r["sum(invoices)"] for r in got.groupBy("outcome").sum("invoices").collect()}
    assert counts == {
        "unknown_payer": 1, "unknown_service": 1, "no_issue_date": 2, "rejected_issue_date": 2, "overdue": 3, "pending_other_year": 1,
        "pending_recent": 2, "collected_on_time": 3, "collected_late": 1, "collected_unreported": 4, "other_status": 2,
    }
    assert sum(counts.values()) == edge.invoices.select("invoice_key").distinct().count()


def test_balances_carry_over(spark, medium_tables, data_dir):
    t = medium_tables
    got = log.receivables_rollforward(t.invoices, t.payers, t.services, load_status_log(spark, f"{data_dir}/sf0.01"), "2025-03-01", "2025-09-30")
    rows = {(r.payer_id, r.month): r for r in got.collect()}
    assert {month for _, month in rows} == {D(2025, m, 1) for m in range(3, 10)}
    for (payer, month), r in rows.items():
        for kind in ("invoices", "amount"):
            assert r[f"opening_{kind}"] + r[f"added_{kind}"] == r[f"collected_{kind}"] + r[f"other_{kind}"] + r[f"closing_{kind}"]
        following = rows.get((payer, (month + dt.timedelta(days=32)).replace(day=1)))
        if following:
            assert following.opening_invoices == r.closing_invoices and following.opening_amount == r.closing_amount


def test_status_flow_by_hand(spark):
    at = lambda day, hour=0: dt.datetime(2026, 1, day, hour)
    # Made-up changes: the first invoice comes back to pending, the second has two statuses at one time.
    rows = [(1, "pendiente", at(1)), (1, "PENDIENTE", at(2)), (1, "Rechazada", at(3)), (1, "PENDIENTE", at(5, 12)), (1, None, None)]
    rows += [(2, "PENDIENTE", at(1)), (2, "ANULADA", at(1)), (2, "PENDIENTE ", at(9)), (2, "ANULADA", at(20))]
    got = log.status_flow(spark.createDataFrame(rows * 2, STATUS_LOG), at(10)).collect()
    assert {(r.status, r.next_status): (r.stays, r.avg_days, r.max_days) for r in got} == {
        ("PENDIENTE", "RECHAZADA"): (1, 2.0, 2.0), ("RECHAZADA", "PENDIENTE"): (1, 2.5, 2.5), ("PENDIENTE", None): (1, 4.5, 4.5),
        ("PENDIENTE", "other"): (1, 8.0, 8.0), ("other", None): (1, 1.0, 1.0),
    }


def test_months_without_an_assistant(spark):
    def bill(key, period, service, status="PENDIENTE"):
        return (*_invoice(key, None, None, None, status, 1, service)[:7], period, None, 1, service)

    # Made-up bills of service 3, staffed from February to December 2025, of service 5, staffed from 15 November, and others.
    rows = [bill(1, "01/2025", 3), bill(2, "02/2025", 3), bill(3, "01/2026", 3), bill(4, "10/2025", 5), bill(5, "11/2025", 5), bill(6, "05/2030", 5)]
    rows += [bill(7, "01/2025", 6), bill(8, "01/2025", 8), bill(9, "01/2025", 2), bill(10, "01/2026", 3, "anulada"), bill(11, "13/2025", 3), bill(3, "01/2026", 3)]
    t = make_tables(spark, invoices=rows)
    got = billing.billed_without_assistant(t.invoices, t.services, t.assignments)
    assert {(r.invoice_key, r.month, r.last_covered_on) for r in got.collect()} == {
        (1, D(2025, 1, 1), None), (3, D(2026, 1, 1), D(2025, 12, 31)), (4, D(2025, 10, 1), None), (9, D(2025, 1, 1), None),
    }
    assert got.count() == 4


def test_credit_notes_take_back_double_bills(spark):
    rows = [(k, None, amount, None, None, None, None, "05/2025", None, 1, 1) for k, amount in enumerate([5, 5, 5, -5, 7, 7, -7, 0, 0, None])]
    t = make_tables(spark, invoices=[(*r[:2], None if r[2] is None else Decimal(r[2]), *r[3:]) for r in rows + rows[:1]])
    got = billing.double_billed_months(t.invoices).withColumn("keys", F.size("invoice_keys")).collect()
    assert [(int(r.amount), r.invoices, r.credit_notes, int(r.excess_amount), r.invoice_keys) for r in got] == [(5, 3, 1, 5, [0, 1, 2])]
