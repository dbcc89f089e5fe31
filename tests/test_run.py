import datetime as dt

import pytest

from tests.edge import EDGE_AS_OF, EDGE_INVOICES, make_tables, multiset
from receivables.operators import invoices as inv
from receivables.plans import bundle, run, snapshots
from receivables.session import new_work_dir


def test_extract_counts_edge(edge):
    assert [tuple(r) for r in run.extract_counts(edge, EDGE_AS_OF).collect()] == [(7, 11, 4, 4)]


@pytest.mark.parametrize(
    "keys, published",
    [((1,), True), ((20,), True), ((2, 3), False)],
)
def test_publish_gate(spark, keys, published):
    t = make_tables(spark, invoices=[r for r in EDGE_INVOICES if r[0] in keys])
    row = run.publish_gate(t, EDGE_AS_OF).first()
    assert row["published"] is published


def test_weekly_run_writes_a_complete_bundle(spark, edge):
    root = new_work_dir(spark, "test-bundle")
    out = {r["dataset"]: (r["rows"], r["published"]) for r in run.run_weekly(spark, edge, EDGE_AS_OF, root).collect()}
    assert out == {
        "overdue_invoices": (4, True),
        "pending_ageing": (7, True),
        "collected_on_time": (4, True),
        "unstaffed_services": (4, True),
        "rejected_dates": (2, True),
    }
    assert bundle.bundle_state(spark, root, EDGE_AS_OF) == "complete"
    back = bundle.read_complete_bundle(spark, root, EDGE_AS_OF, run.BUNDLE_DATASETS)
    expected = run.build_run(edge, EDGE_AS_OF, materialise=False).reports
    for name in run.BUNDLE_DATASETS:
        assert multiset(back[name]) == multiset(expected[name]), name
    ordered = back["unstaffed_services"].orderBy("gap_days", "service_id").collect()
    assert [r["service_id"] for r in ordered] == [3, 2, 5, 12]


def test_nothing_is_written_unless_published(spark):
    t = make_tables(spark, invoices=[r for r in EDGE_INVOICES if r[0] in (2, 3)])
    root = new_work_dir(spark, "test-unpublished")
    out = run.run_weekly(spark, t, EDGE_AS_OF, root).collect()
    assert {r["published"] for r in out} == {False}
    assert {r["dataset"]: r["rows"] for r in out}["pending_ageing"] == 2
    assert bundle.bundle_state(spark, root, EDGE_AS_OF) is None


def test_rerun_replaces_the_day_and_keeps_other_days(spark, edge):
    root = new_work_dir(spark, "test-rerun")
    other_day = "2026-02-23 11:00:00"
    run.run_weekly(spark, edge, other_day, root)
    run.run_weekly(spark, edge, EDGE_AS_OF, root)
    fewer = make_tables(spark, invoices=[r for r in EDGE_INVOICES if r[0] in (1, 20)])
    run.run_weekly(spark, fewer, EDGE_AS_OF, root)
    assert bundle.read_dataset(spark, root, EDGE_AS_OF, "pending_ageing").count() == 2
    assert bundle.read_dataset(spark, root, EDGE_AS_OF, "rejected_dates").count() == 0
    assert bundle.read_dataset(spark, root, other_day, "pending_ageing").count() == 7


def test_empty_dataset_keeps_its_schema(spark):
    t = make_tables(spark, invoices=[r for r in EDGE_INVOICES if r[0] == 20])
    root = new_work_dir(spark, "test-empty")
    run.run_weekly(spark, t, EDGE_AS_OF, root)
    empty = bundle.read_dataset(spark, root, EDGE_AS_OF, "overdue_invoices")
    assert empty.count() == 0 and empty.columns[:2] == ["invoice_no", "amount"]


def test_csv_bundle_with_labels(spark, edge):
    root = new_work_dir(spark, "test-csv")
    result = run.build_run(edge, EDGE_AS_OF, materialise=False)
    bundle.write_bundle(spark, {"unstaffed_services": result.reports["unstaffed_services"]}, root, EDGE_AS_OF, fmt="csv", with_labels=True)
    back = bundle.read_dataset(spark, root, EDGE_AS_OF, "unstaffed_services", fmt="csv")
    assert back.columns == ["PRESTACION ID", "ALUMNO", "FEC. DE ÚLTIMA BAJA", "DÍAS SIN PA"]
    assert back.count() == 4


def test_ageing_history_replaces_only_its_date(spark, edge):
    path = f"{new_work_dir(spark, 'test-history')}/history"
    pending = inv.pending_ageing(edge.invoices, edge.invoice_tags, edge.payers, edge.services, EDGE_AS_OF)
    earlier = "2026-02-23 11:00:00"
    snapshots.append_ageing_snapshot(
        inv.pending_ageing(edge.invoices, edge.invoice_tags, edge.payers, edge.services, earlier), path, earlier
    )
    first = snapshots.append_ageing_snapshot(pending, path, EDGE_AS_OF).count()
    again = snapshots.append_ageing_snapshot(pending, path, EDGE_AS_OF)
    assert again.count() == first == 7
    assert multiset(again.drop("run_date")) == multiset(pending)
    everything = spark.read.parquet(path)
    assert {r["run_date"] for r in everything.select("run_date").distinct().collect()} == {dt.date(2026, 2, 23), dt.date(2026, 3, 2)}
    assert everything.count() == 14


def test_staged_upsert_is_idempotent(spark, edge):
    table = f"{new_work_dir(spark, 'test-staged')}/invoices"
    base = snapshots.collapse_repeats(edge.invoices.unionByName(edge.invoices), "invoice_key")
    snapshots.write_staged(base, table)
    # A made-up batch: one changed invoice and one new one.
    batch = spark.createDataFrame(
        [(1, "F-1", None, "2026-01-15", "2026-01-16", "2026-01-16", "COBRADA TOTAL", None, None, 1, 1),
         (500, "F-500", None, "2026-01-15", None, None, "PENDIENTE", None, None, 1, 1)],
        edge.invoices.schema,
    )
    once = multiset(snapshots.upsert_staged(spark, table, batch, "invoice_key"))
    twice = multiset(snapshots.upsert_staged(spark, table, batch, "invoice_key"))
    assert once == twice
    rows = {r["invoice_key"]: r for r in snapshots.read_staged(spark, table).collect()}
    assert len(rows) == len(EDGE_INVOICES) + 1
    assert rows[1]["status"] == "COBRADA TOTAL" and rows[500]["invoice_no"] == "F-500"
    assert rows[2]["status"] == "PENDIENTE"


def test_empty_csv_dataset_keeps_its_header(spark):
    t = make_tables(spark, invoices=[r for r in EDGE_INVOICES if r[0] == 20])
    root = new_work_dir(spark, "test-empty-csv")
    result = run.build_run(t, EDGE_AS_OF, materialise=False)
    bundle.write_bundle(spark, {"overdue_invoices": result.reports["overdue_invoices"]}, root, EDGE_AS_OF, fmt="csv", with_labels=True)
    back = bundle.read_dataset(spark, root, EDGE_AS_OF, "overdue_invoices", fmt="csv")
    assert back.count() == 0
    assert back.columns[:3] == ["ID_Factura", "Importe", "Fecha de fact."]


def test_run_leaves_no_intermediate_copy(spark, edge):
    from pathlib import Path

    from receivables.session import checkpoint_root

    work = Path(checkpoint_root(spark).removeprefix("file:")) / "receivables"
    before = set(work.glob("weekly-run-*"))
    run.run_weekly(spark, edge, EDGE_AS_OF, new_work_dir(spark, "test-bundle"))
    assert set(work.glob("weekly-run-*")) == before
