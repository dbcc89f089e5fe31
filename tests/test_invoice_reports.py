from collections import Counter

from pyspark.sql import functions as F

from tests.edge import EDGE_AS_OF, make_tables, multiset
from receivables.operators import invoices as inv


def _reports(t, as_of=EDGE_AS_OF):
    return {
        "overdue": inv.overdue_invoices(t.invoices, t.invoice_tags, t.payers, t.services, as_of),
        "pending": inv.pending_ageing(t.invoices, t.invoice_tags, t.payers, t.services, as_of),
        "collected": inv.collected_on_time(t.invoices, t.invoice_tags, t.payers, t.services),
        "rejected": inv.rejected_dates(t.invoices, t.invoice_tags, t.payers, t.services),
    }


def test_overdue_edge_rows(edge):
    got = multiset(_reports(edge)["overdue"], ["invoice_no", "age_days", "student", "tag"])
    assert got == Counter(
        {
            ("F-1", 46, "Ríos, Ana", "claim"): 1,
            ("F-1", 46, "Ríos, Ana", "audit"): 1,
            ("F-4", 421, "Ríos, Ana", None): 1,
            ("F-12", 274, "Sosa, None", None): 1,
        }
    )


def test_overdue_columns(edge):
    df = _reports(edge)["overdue"]
    assert df.columns == [
        "invoice_no", "amount", "issued_on", "submitted_on", "age_days", "status", "period",
        "payer_name", "student", "follow_up", "notes", "tag",
    ]
    assert {r["follow_up"] for r in df.collect()} == {""}
    assert dict(df.dtypes)["age_days"] == "bigint"
    assert dict(df.dtypes)["issued_on"] == "date"


def test_pending_ageing_edge_rows(edge):
    got = multiset(_reports(edge)["pending"], ["invoice_no", "age_days", "student", "tag"])
    assert got == Counter(
        {
            ("F-1", 46, "Ríos, Ana", "claim"): 1,
            ("F-1", 46, "Ríos, Ana", "audit"): 1,
            ("F-2", 45, "Ríos, Ana", None): 1,
            ("F-3", 426, "Ríos, Ana", None): 1,
            ("F-4", 421, "Ríos, Ana", None): 1,
            ("F-9", -3, "Ríos, Ana", None): 1,
            ("F-12", 274, "Sosa, None", None): 1,
        }
    )
    assert "follow_up" not in _reports(edge)["pending"].columns


def test_collected_on_time_edge_rows(edge):
    import datetime as dt

    got = multiset(_reports(edge)["collected"], ["invoice_no", "submitted_on", "paid_on", "tag"])
    d = dt.date
    assert got == Counter(
        {
            ("F-20", d(2025, 3, 10), d(2025, 3, 10), None): 1,
            ("F-21", d(2025, 3, 10), d(2025, 5, 9), "instalment"): 2,
            ("F-27", d(2025, 3, 10), d(2025, 5, 9), None): 1,
        }
    )


def test_rejected_dates_edge_rows(edge):
    got = multiset(_reports(edge)["rejected"])
    assert got == Counter({("F-7", "2025-02-30"): 1, ("F-8", "2025-06-01 10:00:00"): 1})


def test_late_collections_are_the_counterpart(edge):
    late = inv.late_collections(edge.invoices, edge.invoice_tags, edge.payers, edge.services)
    assert multiset(late, ["invoice_no", "days_to_payment"]) == Counter({("F-22", 61): 1})


def test_enrichment_fans_out_per_tag(edge):
    rows = inv.enrich_invoices(edge.invoices, edge.invoice_tags, edge.payers, edge.services)
    per_key = Counter(r["invoice_key"] for r in rows.collect())
    assert per_key[1] == 2 and per_key[21] == 2 and per_key[2] == 1
    assert 10 not in per_key and 11 not in per_key and 999 not in per_key


def test_overdue_is_contained_in_pending(medium_tables):
    t = medium_tables
    r = _reports(t)
    overdue = multiset(r["overdue"].drop("follow_up"))
    pending = multiset(r["pending"])
    assert not (overdue - pending)


def test_raising_the_threshold_never_adds_rows(medium_tables):
    t = medium_tables
    base = multiset(inv.overdue_invoices(t.invoices, t.invoice_tags, t.payers, t.services, EDGE_AS_OF))
    higher = multiset(
        inv.overdue_invoices(t.invoices, t.invoice_tags, t.payers, t.services, EDGE_AS_OF, overdue_after_days=90)
    )
    assert not (higher - base) and sum(higher.values()) < sum(base.values())


def test_rows_per_invoice_are_max_one_tags(medium_tables):
    t = medium_tables
    rows = inv.enrich_invoices(t.invoices, t.invoice_tags, t.payers, t.services)
    per_row = rows.groupBy("invoice_key").agg(F.count(F.lit(1)).alias("n"))
    copies = t.invoices.groupBy("invoice_key").agg(F.count(F.lit(1)).alias("copies"))
    tags = t.invoice_tags.groupBy("invoice_key").agg(F.count(F.lit(1)).alias("tags"))
    check = per_row.join(copies, "invoice_key").join(tags, "invoice_key", "left").where(
        F.col("n") != F.col("copies") * F.greatest(F.coalesce("tags", F.lit(0)), F.lit(1))
    )
    assert check.count() == 0


def test_repartitioning_changes_nothing(spark, medium_tables):
    t = medium_tables
    shuffled = t.invoices.repartition(13, "payer_id")
    a = multiset(inv.pending_ageing(t.invoices, t.invoice_tags, t.payers, t.services, EDGE_AS_OF))
    b = multiset(inv.pending_ageing(shuffled, t.invoice_tags, t.payers, t.services, EDGE_AS_OF))
    assert a == b


def test_years_none_disables_the_year_test(edge):
    rows = inv.overdue_invoices(edge.invoices, edge.invoice_tags, edge.payers, edge.services, EDGE_AS_OF, years=None)
    assert "F-3" in {r["invoice_no"] for r in rows.collect()}


def test_status_match_classes(spark, edge):
    got = {r["status"]: (r["rows"], r["is_pending"], r["is_collected"]) for r in inv.status_match(edge.invoices).collect()}
    assert got["Pendiénte"] == (1, True, False)
    assert got["PENDIENTE "] == (1, False, False)
    assert got["cobrada parcial"] == (1, False, True)
    assert got["ANULADA"] == (1, False, False)
    assert sum(v[0] for v in got.values()) == len(edge.invoices.collect())


def test_date_parsing_and_age(edge):
    rows = {r["invoice_key"]: r for r in inv.date_parsing(edge.invoices).collect()}
    assert rows[6]["issued_state"] == "missing" and rows[13]["issued_state"] == "missing"
    assert rows[7]["issued_state"] == "rejected" and rows[7]["issue_year"] is None
    assert rows[8]["issued_state"] == "rejected" and rows[8]["issue_year"] == 2025
    ages = {r["invoice_key"]: r["age_days"] for r in inv.invoice_age(edge.invoices, EDGE_AS_OF).collect()}
    assert ages[1] == 46 and ages[2] == 45 and ages[9] == -3 and 7 not in ages


def test_payment_window(edge):
    rows = {r["invoice_key"]: (r["days_to_payment"], r["within_window"]) for r in inv.payment_window(edge.invoices).collect()}
    assert rows[20] == (0, True) and rows[21] == (60, True) and rows[22] == (61, False)
    assert rows[23] == (-1, False) and rows[27] == (60, True) and 24 not in rows and 25 not in rows


def test_issue_year_filter(edge):
    keys = {r["invoice_key"] for r in inv.issue_year_filter(edge.invoices).collect()}
    assert 8 in keys and 4 in keys and 7 not in keys and 3 not in keys and 26 not in keys


def test_odd_tables_keep_every_pending_row(spark, data_dir):
    import os

    import pytest

    from receivables.sources.tables import load_tables

    odd = f"{data_dir}/odd"
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    t = load_tables(spark, odd)
    pending = inv.pending_ageing(t.invoices, t.invoice_tags, t.payers, t.services, EDGE_AS_OF).count()
    rejected_rows = (
        inv.enrich_invoices(t.invoices, t.invoice_tags, t.payers, t.services)
        .where(inv.pending_filter())
        .where(F.col("issued_at").isNotNull() & (F.col("issued_at") != ""))
    )
    from receivables.functions import dates as D

    readable = rejected_rows.where(D.strict_date("issued_at").isNotNull()).count()
    assert pending == readable


def test_typed_issue_dates(spark):
    import datetime as dt

    from receivables.schemas import INVOICES
    from pyspark.sql import types as T

    schema = T.StructType([f if f.name != "issued_at" else T.StructField("issued_at", T.TimestampNTZType()) for f in INVOICES.fields])
    rows = [(1, "F-1", None, dt.datetime(2026, 1, 15, 11, 0, 1), None, None, "PENDIENTE", None, None, 1, 1)]
    t = make_tables(spark)
    typed = spark.createDataFrame(rows, schema)
    out = inv.pending_ageing(typed, t.invoice_tags, t.payers, t.services, EDGE_AS_OF).collect()
    assert {(r["invoice_no"], r["age_days"]) for r in out} == {("F-1", 45)}


def test_submitted_not_collected(edge):
    rows = inv.submitted_not_collected(edge.invoices, edge.payers, edge.services, EDGE_AS_OF).collect()
    # Only F-1 is pending with a submission date (2026-01-16, 45 days back); its two tags give one row.
    assert [(r["invoice_no"], r["days_since_submission"], r["has_payment_date"]) for r in rows] == [("F-1", 45, False)]
    later = inv.submitted_not_collected(edge.invoices, edge.payers, edge.services, EDGE_AS_OF, after_days=45).collect()
    assert later == []
