from collections import Counter
from decimal import Decimal

from tests.edge import EDGE_INVOICES, make_tables, multiset
from receivables.operators import quality as qa


def test_duplicates(spark):
    # The edge invoices with one exact copy and one altered copy added.
    rows = list(EDGE_INVOICES) + [EDGE_INVOICES[0]]
    changed = list(EDGE_INVOICES[1])
    changed[2] = Decimal("5.00")
    rows.append(tuple(changed))
    t = make_tables(spark, invoices=rows)
    got = {r["invoice_key"]: (r["copies"], r["identical"]) for r in qa.duplicate_invoice_rows(t.invoices).collect()}
    assert got == {1: (2, True), 2: (2, False)}


def test_duplicates_treat_null_as_equal(spark):
    t = make_tables(spark, invoices=[EDGE_INVOICES[5], EDGE_INVOICES[5]])
    assert [tuple(r) for r in qa.duplicate_invoice_rows(t.invoices).collect()] == [(6, 2, True)]


def test_orphans(spark, edge):
    t = make_tables(spark, tags=[(1, "a"), (999, "x"), (999, None), (998, "y")])
    assert multiset(qa.orphan_invoice_tags(t.invoice_tags, t.invoices)) == Counter({(999, 2): 1, (998, 1): 1})


def test_dropped(edge):
    got = {r["invoice_key"]: (r["payer_problem"], r["service_problem"]) for r in qa.dropped_invoices(edge.invoices, edge.payers, edge.services).collect()}
    assert got == {10: ("unknown", None), 11: (None, "null")}


def test_date_text_profile_adds_up(edge):
    rows = qa.date_text_profile(edge.invoices).collect()
    n = edge.invoices.count()
    per_column = Counter()
    for r in rows:
        per_column[r["column_name"]] += r["rows"]
    assert per_column == Counter({"issued_at": n, "submitted_on": n, "paid_on": n})
    issued = {r["form"]: r["rows"] for r in rows if r["column_name"] == "issued_at"}
    assert issued["null"] == 1 and issued["empty"] == 1 and issued["lenient_only"] == 1 and issued["unreadable"] == 1


def test_unparsed_collection_dates(spark):
    # Made-up invoices with deliberately unreadable date text.
    rows = [
        (1, "F-1", None, "2025-01-01", "07/01/2025", "2025-01-09", "COBRADA TOTAL", None, None, 1, 1),
        (2, "F-2", None, "2025-01-01", "2025-01-02 10:00", "", "cobrada parcial", None, None, 1, 1),
        (3, "F-3", None, "2025-01-01", "junk", "junk", "PENDIENTE", None, None, 1, 1),
    ]
    t = make_tables(spark, invoices=rows)
    got = multiset(qa.unparsed_collection_dates(t.invoices))
    assert got == Counter({(1, "F-1", "submitted_on", "07/01/2025"): 1})


def test_status_spelling_suggestions(spark):
    # Made-up status spellings, some deliberately mistyped.
    statuses = ["PENDIENTE", "PENDIENTE ", "PENDIENTE ", "Cobrada  Total", "cobrada-parcial.", "ANULADA", None, "Pendiénte", "COBRADATOTAL", "PEN DIENTE"]
    rows = [(i, f"F-{i}", None, "2025-01-01", None, None, s, None, None, 1, 1) for i, s in enumerate(statuses)]
    t = make_tables(spark, invoices=rows)
    got = {r["status"]: (r["rows"], r["suggested_status"]) for r in qa.status_spelling_suggestions(t.invoices).collect()}
    assert got == {
        "PENDIENTE ": (2, "PENDIENTE"),
        "Cobrada  Total": (1, "COBRADA TOTAL"),
        "cobrada-parcial.": (1, "COBRADA PARCIAL"),
        "COBRADATOTAL": (1, "COBRADA TOTAL"),
        "PEN DIENTE": (1, "PENDIENTE"),
    }


def test_invoice_number_collisions(spark):
    # Made-up invoices: number A-1 printed on keys 1 and 2 (key 1 twice), B-1 on key 3 only.
    base = [(1, "A-1"), (1, "A-1"), (2, "A-1"), (3, "B-1"), (4, None), (5, None)]
    rows = [(k, no, None, "2025-01-01", None, None, "PENDIENTE", None, None, 1, 1) for k, no in base]
    t = make_tables(spark, invoices=rows)
    got = [tuple(r) for r in qa.invoice_number_collisions(t.invoices).collect()]
    assert got == [("A-1", 2, 3, 1, 2)]
