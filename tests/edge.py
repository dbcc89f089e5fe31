"""Invented edge-case tables for the tests, and helpers to compare results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from receivables.schemas import ASSIGNMENTS, INVOICE_TAGS, INVOICES, PAYERS, SERVICES
from receivables.sources.tables import Tables

EDGE_AS_OF = "2026-03-02 11:00:00"


def _invoice(key, issued, sent, paid, status, payer, service):
    return (key, f"F-{key}", Decimal("100.00"), issued, sent, paid, status, "2026-01", None, payer, service)


# Invented rows covering the boundaries of every report: ages 45 and 46,
# payment on days 0, 60 and 61, accents and spaces in statuses, unknown and
# NULL keys, impossible and time-stamped dates.
EDGE_INVOICES = [
    _invoice(1, "2026-01-15", "2026-01-16", None, "PENDIENTE", 1, 1),
    _invoice(2, "2026-01-16", None, None, "PENDIENTE", 1, 1),
    _invoice(3, "2024-12-31", None, None, "PENDIENTE", 2, 1),
    _invoice(4, "2025-1-5", None, None, "Pendiénte", 2, 1),
    _invoice(5, "2025-06-01", None, None, "PENDIENTE ", 1, 1),
    _invoice(6, None, None, None, "PENDIENTE", 1, 1),
    _invoice(7, "2025-02-30", None, None, "PENDIENTE", 1, 1),
    _invoice(8, "2025-06-01 10:00:00", None, None, "PENDIENTE", 1, 1),
    _invoice(9, "2026-03-05", None, None, "PENDIENTE", 1, 1),
    _invoice(10, "2025-06-01", None, None, "PENDIENTE", 99, 1),
    _invoice(11, "2025-06-01", None, None, "PENDIENTE", 1, None),
    _invoice(12, "2025-06-01", None, None, "pendiente", 1, 2),
    _invoice(13, "", None, None, "PENDIENTE", 1, 1),
    _invoice(20, "2025-03-01", "2025-03-10", "2025-03-10", "COBRADA TOTAL", 1, 1),
    _invoice(21, "2025-03-01", "2025-03-10", "2025-05-09", "cobrada parcial", 2, 1),
    _invoice(22, "2025-03-01", "2025-03-10", "2025-05-10", "COBRADA TOTAL", 1, 1),
    _invoice(23, "2025-03-01", "2025-03-10", "2025-03-09", "COBRADA TOTAL", 1, 1),
    _invoice(24, "2025-03-01", None, "2025-03-20", "COBRADA TOTAL", 1, 1),
    _invoice(25, "2025-03-01", "2025-03-10", None, "COBRADA TOTAL", 1, 1),
    _invoice(26, "2024-12-20", "2025-01-05", "2025-01-20", "COBRADA TOTAL", 1, 1),
    _invoice(27, "2025-03-01", "2025-03-10 08:00:00", "2025-05-09 23:59:00", "COBRADA TOTAL", 1, 1),
    _invoice(28, "2025-03-01", "2025-03-10", "2025-03-20", "ANULADA", 1, 1),
]
EDGE_TAGS = [(1, "claim"), (1, "audit"), (21, "instalment"), (21, "instalment"), (999, "orphan")]
EDGE_PAYERS = [(1, "North"), (2, "South")]
D = dt.date
EDGE_SERVICES = [
    (1, 101, "Ana", "Ríos", "ESCOLAR", 9, 1, D(2025, 1, 1)),
    (2, 102, None, "Sosa", "ESCOLAR", None, 1, D(2025, 12, 1)),
    (3, 103, "Leo", "Paz", "ESCOLAR", None, 1, D(2025, 1, 1)),
    (4, 104, "Eva", "Gil", "ESCOLAR", None, 1, D(2025, 1, 1)),
    (5, 105, "Ian", "Rey", "ESCOLAR", None, 1, D(2025, 10, 1)),
    (6, 106, "Sol", "Mar", "Terapias", None, 1, D(2025, 1, 1)),
    (7, 107, "Teo", "Luz", None, None, 1, D(2025, 1, 1)),
    (8, 522, "Mia", "Roa", "ESCOLAR", None, 1, D(2025, 1, 1)),
    (9, None, "Noa", "Vega", "ESCOLAR", None, 1, D(2025, 1, 1)),
    (10, 110, "Ivo", "Mena", "ESCOLAR", None, 0, D(2025, 1, 1)),
    (11, 111, "Luz", "Cano", "ESCOLAR", None, 1, None),
    (12, 112, "Ada", "Soto", "ESCOLAR", None, 1, D(2025, 1, 1)),
]
EDGE_ASSIGNMENTS = [
    (3, D(2025, 2, 1), D(2025, 6, 30)),
    (3, D(2025, 7, 1), D(2025, 12, 31)),
    (4, D(2025, 2, 1), D(2026, 1, 1)),
    (5, D(2025, 11, 15), None),
    (5, D(2025, 12, 10), None),
    (12, D(2025, 2, 1), D(2025, 9, 1)),
    (12, D(2026, 2, 1), None),
]


def make_tables(spark, invoices=EDGE_INVOICES, tags=EDGE_TAGS, payers=EDGE_PAYERS, services=EDGE_SERVICES,
                assignments=EDGE_ASSIGNMENTS) -> Tables:
    return Tables(
        invoices=spark.createDataFrame(invoices, INVOICES),
        invoice_tags=spark.createDataFrame(tags, INVOICE_TAGS),
        payers=spark.createDataFrame(payers, PAYERS),
        services=spark.createDataFrame(services, SERVICES),
        assignments=spark.createDataFrame(assignments, ASSIGNMENTS),
    )


def multiset(df, columns=None):
    from collections import Counter

    cols = columns or df.columns
    return Counter(tuple(r) for r in df.select(*cols).collect())


def assert_same_rows(got, expected):
    """The same rows in any order; numbers with fractions may differ by rounding."""
    from collections import defaultdict

    def grouped(rows):
        out = defaultdict(list)
        for row in rows:
            exact = tuple(tuple(v) if isinstance(v, list) else "number" if isinstance(v, float) else v for v in row)
            out[exact].append([v for v in row if isinstance(v, float)])
        return out

    got, expected = grouped(got), grouped(expected)
    assert {k: len(v) for k, v in got.items()} == {k: len(v) for k, v in expected.items()}
    for key, rows in expected.items():
        for a, b in zip(sorted(got[key]), sorted(rows)):
            assert all(abs(x - y) <= 1e-9 * max(1, abs(y)) for x, y in zip(a, b)), (key, a, b)
