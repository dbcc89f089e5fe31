"""The backlog from the log of status changes: ties, late rows, repeats, restarts and rows that leave again."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from receivables.operators import status_log as log
from receivables.plans import status_log as plan
from receivables.schemas import STATUS_LOG
from receivables.session import new_work_dir
from receivables.sources.tables import load_status_log
from receivables.streaming import keyed
from receivables.streaming import status_log as stream
from receivables.streaming.reports import StreamPaths
from tests.edge import EDGE_AS_OF, _invoice, make_tables, multiset

MONDAY = dt.datetime(2026, 3, 2, 11)


def at(days=0, seconds=0):
    return MONDAY + dt.timedelta(days=days, seconds=seconds)


# Made-up changes: what each invoice of EDGE_STATES went through before and after the Monday above.
EDGE_LOG = [
    (1, "PENDIENTE", at(-100)), (1, "PENDIENTE", at(-100)),
    (2, "PENDIENTE", at(-100)), (2, "COBRADA TOTAL", at(-3)), (2, "ANULADA", at(-3)),
    (3, "ANULADA", at(-90)), (3, "pendiénte", at(0)),
    (4, "PENDIENTE", at(-100)), (4, "RECHAZADA", at(0, 1)),
    (5, "RECHAZADA", at(-5)), (5, "PENDIENTE", at(-5)), (5, None, at(-50)),
    (6, "PENDIENTE", None), (7, "PENDIENTE", at(-40)), (8, "PENDIENTE", at(-100)), (8, None, at(-1)), (99, "PENDIENTE", at(-9)),
]
EDGE_STATES = [_invoice(k, "2025-11-01", None, None, "ANULADA", 1, 1) for k in (1, 2, 3, 4, 5, 6, 8)]
EDGE_STATES += [_invoice(7, "2026-01-15", None, None, None, 1, 1), _invoice(1, "2025-11-01", None, None, "ANULADA", 1, 1)]


@pytest.fixture(scope="module")
def states(spark):
    return make_tables(spark, invoices=EDGE_STATES), spark.createDataFrame(EDGE_LOG, STATUS_LOG)


def test_changes_between_two_runs(states):
    t, changes = states
    got = log.overdue_changes_between_runs(t.invoices, t.payers, t.services, changes, MONDAY).collect()
    assert {r.invoice_key: (r.change, r.new_status) for r in got} == {
        2: ("left", "ANULADA"), 3: ("reopened", None), 5: ("reopened", None), 7: ("aged", None), 8: ("left", None),
    }
    with pytest.raises(ValueError):
        log.overdue_changes_between_runs(t.invoices, t.payers, t.services, changes, MONDAY, at(1))


def test_backlog_of_single_weeks(states):
    t, changes = states
    got = log.overdue_backlog_as_recorded(t.invoices, t.payers, t.services, changes, "2026-02-23", "2026-03-09").collect()
    assert [(r.as_of, r.pending_invoices, r.overdue_invoices) for r in got] == [(at(-7), 5, 4), (at(0), 5, 5), (at(7), 4, 4)]
    assert str(got[0].overdue_amount) == "400.00"
    empty = log.overdue_backlog_as_recorded(t.invoices, t.payers, t.services, changes.limit(0), "2026-02-23", "2026-03-09")
    assert [tuple(r)[1:] for r in empty.collect()] == [(0, 0, None)] * 3


def test_backlog_agrees_with_the_changes_of_every_week(spark, medium_tables, data_dir):
    t, changes = medium_tables, load_status_log(spark, f"{data_dir}/sf0.01")
    weeks = log.overdue_backlog_as_recorded(t.invoices, t.payers, t.services, changes, "2026-02-16", "2026-03-02").collect()
    for before, now in zip(weeks, weeks[1:]):
        moved = log.overdue_changes_between_runs(t.invoices, t.payers, t.services, changes, now.as_of, before.as_of)
        left = moved.where("change = 'left'").count()
        assert now.overdue_invoices - before.overdue_invoices == moved.count() - 2 * left


def land(rows, folder, seed, files):
    """Write log rows as several files in random order."""
    rows = list(rows)
    random.Random(seed).shuffle(rows)
    return [rows[i::files] for i in range(files)]


def test_stream_of_shuffled_changes_with_restarts(spark, medium_tables, data_dir):
    t = medium_tables
    rows = load_status_log(spark, f"{data_dir}/sf0.01").collect()
    root = new_work_dir(spark, "test-stream")
    paths = StreamPaths(f"{root}/out", f"{root}/ckpt")
    parts = land(rows + rows[:500], root, 5, 5)
    for arrived in (parts[:3], parts[3:], []):
        for part in arrived:
            spark.createDataFrame(part, STATUS_LOG).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        source = stream.status_stream(spark, f"{root}/landing", max_files_per_trigger=1)
        stream.overdue_list_from_status_stream(source, t.invoices, t.payers, t.services, EDGE_AS_OF, paths, full_every=2)
    got = stream.read_overdue_list(spark, paths.output)
    backlog = log.overdue_backlog_as_recorded(
        t.invoices, t.payers, t.services, spark.createDataFrame(rows, STATUS_LOG), "2026-03-02", "2026-03-02"
    ).first()
    assert got.count() == got.select("invoice_key").distinct().count() == backlog.overdue_invoices
    assert got.agg(F.sum("amount")).first()[0] == backlog.overdue_amount


def test_stream_lets_invoices_enter_and_leave(spark, states):
    t, changes = states
    root = new_work_dir(spark, "test-stream")
    paths = StreamPaths(f"{root}/out", f"{root}/ckpt")
    seen = []
    for rows in ([r for r in EDGE_LOG if r[2] and r[2] < at(-3)], [r for r in EDGE_LOG if not r[2] or r[2] >= at(-3)], [(3, "ANULADA", at(-1))]):
        spark.createDataFrame(rows, STATUS_LOG).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        source = stream.status_stream(spark, f"{root}/landing")
        stream.overdue_list_from_status_stream(source, t.invoices, t.payers, t.services, MONDAY, paths)
        seen.append({r.invoice_key: r.recorded_at for r in stream.read_overdue_list(spark, paths.output).collect()})
    assert set(seen[0]) == {1, 2, 4, 5, 7, 8}
    assert seen[1] == seen[2] == {1: at(-100), 3: at(0), 4: at(-100), 5: at(-5), 7: at(-40)}


def test_a_repeated_batch_counts_once(spark):
    path = new_work_dir(spark, "test-keyed")
    table = lambda rows: spark.createDataFrame(rows, "k long, v string, present boolean")
    keyed.create_if_missing(table([]).drop("present"), path)
    assert keyed.read_current(spark, path, "k").count() == 0
    for batch, rows in enumerate([[(1, "a", True), (2, "b", True)], [(1, None, False)], [(1, "c", True)], [(2, "d", True)]]):
        for _ in range(2):
            keyed.apply_changes(table(rows), path, "k", batch, full_every=3)
    keyed.create_if_missing(table([]).drop("present"), path)
    assert multiset(keyed.read_current(spark, path, "k")) == {(1, "c"): 1, (2, "d"): 1}


def test_log_update_adds_each_entry_once(spark, states):
    t, changes = states
    path = new_work_dir(spark, "test-log")
    changes.write.parquet(path)
    added = plan.update_status_log(spark, t.invoices, path, MONDAY)
    # 2 was recorded as ANULADA at its latest time, among others.
    assert multiset(added) == {(k, None if k == 7 else "ANULADA", MONDAY): 1 for k in (1, 3, 4, 5, 6, 7, 8)}
    assert plan.update_status_log(spark, t.invoices, path, MONDAY).count() == 0
    assert multiset(spark.read.parquet(path)) == multiset(changes.unionByName(added))


def test_log_update_after_a_stop_adds_the_rest(spark, states):
    t, changes = states
    path = new_work_dir(spark, "test-log")
    # As if a run had stopped after one of its files.
    changes.unionByName(plan.missing_entries(t.invoices, changes, MONDAY).where("invoice_key < 5")).write.parquet(path)
    plan.update_status_log(spark, t.invoices, path, MONDAY)
    whole = changes.unionByName(plan.missing_entries(t.invoices, changes, MONDAY))
    assert multiset(spark.read.parquet(path)) == multiset(whole)
