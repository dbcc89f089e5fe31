import math
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from tests.edge import EDGE_AS_OF, EDGE_INVOICES, make_tables
from receivables.operators import history as hist
from receivables.operators import invoices as inv
from receivables.operators import rollups as ru


def test_overdue_by_payer_counts_each_invoice_once(spark):
    t = make_tables(spark, invoices=list(EDGE_INVOICES) + [EDGE_INVOICES[0]])
    got = {r["payer_id"]: r for r in ru.overdue_by_payer(t.invoices, t.payers, t.services, EDGE_AS_OF).collect()}
    north, south = got[1], got[2]
    assert north["pending_invoices"] == 4  # F-1, F-2, F-9, F-12
    assert north["overdue_invoices"] == 2  # F-1, F-12
    assert north["pending_amount"] == Decimal("400.00") and north["overdue_amount"] == Decimal("200.00")
    assert north["max_age_days"] == 274
    assert south["pending_invoices"] == 2 and south["overdue_invoices"] == 1 and south["max_age_days"] == 426


def test_overdue_tag_lists(spark):
    t = make_tables(spark, tags=[(1, "b"), (1, "a"), (1, "a"), (1, None), (1, "A"), (1, "a ")])
    got = {r["invoice_key"]: list(r["tags"]) for r in ru.overdue_tag_lists(t.invoices, t.invoice_tags, t.payers, t.services, EDGE_AS_OF).collect()}
    assert got == {1: ["A", "a", "a ", "b"], 4: [], 12: []}


def test_collection_delay_by_payer(edge):
    got = {r["payer_id"]: tuple(r)[2:] for r in ru.collection_delay_by_payer(edge.invoices, edge.payers, edge.services).collect()}
    # North: F-20 (0), F-22 (61), F-26 (15), F-27 (60); South: F-21 (60).
    assert got[1] == (4, 3, 34.0, 61)
    assert got[2] == (1, 1, 60.0, 60)


def _rank_ok(values, answer, q):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == answer]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_age_quantiles_are_within_rank_tolerance(medium_tables):
    t = medium_tables
    got = ru.age_quantiles_by_payer(t.invoices, t.payers, t.services, EDGE_AS_OF).collect()
    per_invoice = ru.pending_invoices_by_key(
        t.invoices, t.payers, t.services, EDGE_AS_OF, years=None, overdue_after_days=45, pending_statuses=("PENDIENTE",)
    ).collect()
    ages = defaultdict(list)
    for r in per_invoice:
        ages[r["payer_id"]].append(r["age_days"])
    assert len(got) == len(ages)
    for r in got:
        assert r["invoices"] == len(ages[r["payer_id"]])
        assert _rank_ok(ages[r["payer_id"]], r["p50_age_days"], 0.5)
        assert _rank_ok(ages[r["payer_id"]], r["p90_age_days"], 0.9)


def test_payment_delay_quantiles_are_within_rank_tolerance(medium_tables):
    t = medium_tables
    got = ru.payment_delay_quantiles(t.invoices, t.payers, t.services).collect()
    days = defaultdict(list)
    for r in ru.collected_delays_by_key(t.invoices, t.payers, t.services, collected_statuses=("COBRADA TOTAL", "COBRADA PARCIAL")).collect():
        days[r["payer_id"]].append(r["days_to_payment"])
    for r in got:
        assert r["invoices"] == len(days[r["payer_id"]])
        assert _rank_ok(days[r["payer_id"]], r["p50_days"], 0.5)
        assert _rank_ok(days[r["payer_id"]], r["p90_days"], 0.9)


def test_distinct_students_within_five_percent(medium_tables):
    t = medium_tables
    got = ru.distinct_students_pending_approx(t.invoices, t.invoice_tags, t.payers, t.services, EDGE_AS_OF)
    rows = inv.pending_rows(t.invoices, t.invoice_tags, t.payers, t.services, EDGE_AS_OF)
    exact = rows.groupBy("payer_id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("student_id").alias("d"))
    truth = {r["payer_id"]: (r["n"], r["d"]) for r in exact.collect()}
    for r in got.collect():
        n, d = truth[r["payer_id"]]
        assert r["exact_rows"] == n
        assert abs(r["students"] - d) <= 0.05 * d


def test_students_overdue_and_unstaffed(spark):
    # Service 2 (student 102) is unstaffed and bills overdue invoice F-12.
    t = make_tables(spark)
    got = [tuple(r) for r in ru.students_overdue_and_unstaffed(t.invoices, t.payers, t.services, t.assignments, EDGE_AS_OF).collect()]
    assert got == [(102, 1, 1)]


def test_weekly_replays_match_running_each_week(spark, small_tables):
    import datetime as dt

    t = small_tables
    first, last = dt.date(2025, 12, 1), dt.date(2026, 3, 2)
    got = {r["as_of"]: (r["overdue_rows"], r["overdue_invoices"]) for r in hist.overdue_history_weekly(t.invoices, t.invoice_tags, t.payers, t.services, first, last).collect()}
    staffed = {r["as_of"]: (r["unstaffed"], r["max_gap_days"]) for r in hist.unstaffed_history_weekly(t.services, t.assignments, first, last).collect()}
    from receivables.operators import staffing as stf

    assert len(got) == 14 and len(staffed) == 14
    for week in range(0, 14, 4):
        as_of = dt.datetime.combine(first + dt.timedelta(days=7 * week), dt.time(11))
        rows = inv.overdue_rows(t.invoices, t.invoice_tags, t.payers, t.services, as_of)
        assert got[as_of] == (rows.count(), rows.select("invoice_key").distinct().count())
        unstaffed = stf.unstaffed_services(t.services, t.assignments, as_of).collect()
        assert staffed[as_of] == (len(unstaffed), max((r["gap_days"] for r in unstaffed), default=None))


def test_ageing_buckets(edge):
    got = {r["payer_id"]: r for r in ru.ageing_buckets_by_payer(edge.invoices, edge.payers, edge.services, EDGE_AS_OF).collect()}
    north, south = got[1], got[2]
    # North: F-9 (-3 days), F-1 (46), F-2 (45), F-12 (274); South: F-3 (426), F-4 (421).
    assert (north["invoices_0_30"], north["invoices_31_60"], north["invoices_61_90"], north["invoices_over_90"]) == (1, 2, 0, 1)
    assert north["amount_31_60"] == Decimal("200.00") and north["amount_61_90"] is None
    assert (south["invoices_over_90"], south["pending_invoices"], south["pending_amount"]) == (2, 2, Decimal("200.00"))


def test_collection_rate_by_issue_month(edge):
    import datetime as dt

    rows = ru.collection_rate_by_issue_month(edge.invoices, edge.payers, edge.services).collect()
    got = {(r["payer_id"], r["issue_month"]): r for r in rows}
    march = got[(1, dt.date(2025, 3, 1))]
    # North's March invoices: F-20, F-22 to F-25, F-27 collected; F-28 annulled; F-20 and F-27 on time.
    assert (march["issued_invoices"], march["collected_invoices"], march["collected_on_time"]) == (7, 6, 2)
    assert math.isclose(march["on_time_share"], 2 / 7)
    assert got[(2, dt.date(2025, 3, 1))]["collected_on_time"] == 1
