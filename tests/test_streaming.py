"""Streams over invoice and assignment files give the batch reports, across stops and restarts."""

from pyspark.sql import functions as F

from tests.edge import EDGE_AS_OF, multiset
from receivables.operators import invoices as inv
from receivables.operators import staffing as stf
from receivables.session import new_work_dir
from receivables.streaming import reports as streams


def _land(df, folder, parts):
    """Write ``df`` as ``parts`` files, one per call, so a stream sees them arrive over time."""
    keyed = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for p in range(parts):
        keyed.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def test_overdue_stream_survives_restarts(spark, medium_tables):
    t = medium_tables
    root = new_work_dir(spark, "test-stream")
    landing = f"{root}/landing"
    paths = streams.StreamPaths(f"{root}/out", f"{root}/ckpt", f"{root}/rejects", f"{root}/rejects_ckpt")
    halves = t.invoices.randomSplit([0.5, 0.5], seed=7)
    _land(halves[0], landing, 2)
    source = streams.invoice_stream(spark, landing, max_files_per_trigger=1)
    streams.overdue_invoices_stream(source, t.invoice_tags, t.payers, t.services, EDGE_AS_OF, paths)
    _land(halves[1], landing, 3)
    for _ in range(2):  # a restart with new files, then one with nothing new
        source = streams.invoice_stream(spark, landing, max_files_per_trigger=2)
        streams.overdue_invoices_stream(source, t.invoice_tags, t.payers, t.services, EDGE_AS_OF, paths)
    expected = inv.overdue_invoices(t.invoices, t.invoice_tags, t.payers, t.services, EDGE_AS_OF)
    assert multiset(spark.read.parquet(paths.output)) == multiset(expected)
    rejected = inv.rejected_dates(t.invoices, t.invoice_tags, t.payers, t.services)
    assert multiset(streams.read_rejects(spark, paths.side_output)) == multiset(rejected)


def test_collected_stream(spark, medium_tables):
    t = medium_tables
    root = new_work_dir(spark, "test-stream")
    _land(t.invoices, f"{root}/landing", 3)
    paths = streams.StreamPaths(f"{root}/out", f"{root}/ckpt")
    source = streams.invoice_stream(spark, f"{root}/landing", max_files_per_trigger=1)
    streams.collected_on_time_stream(source, t.invoice_tags, t.payers, t.services, paths)
    expected = inv.collected_on_time(t.invoices, t.invoice_tags, t.payers, t.services)
    assert multiset(spark.read.parquet(paths.output)) == multiset(expected)


def test_unstaffed_stream_upserts_by_service(spark, medium_tables):
    t = medium_tables
    root = new_work_dir(spark, "test-stream")
    landing = f"{root}/landing"
    paths = streams.StreamPaths(f"{root}/out", f"{root}/ckpt")
    doubled = t.assignments.unionByName(t.assignments.where(F.col("service_id") % 3 == 0))
    first, second = doubled.randomSplit([0.5, 0.5], seed=3)
    _land(first, landing, 2)
    streams.unstaffed_services_stream(streams.assignment_stream(spark, landing, 1), t.services, EDGE_AS_OF, paths)
    _land(second, landing, 2)
    streams.unstaffed_services_stream(streams.assignment_stream(spark, landing, 1), t.services, EDGE_AS_OF, paths)
    got = [tuple(r) for r in streams.read_unstaffed_table(spark, paths.output).collect()]
    expected = [tuple(r) for r in stf.unstaffed_services(t.services, t.assignments, EDGE_AS_OF).collect()]
    assert got == expected


def test_overdue_stream_stopped_while_running(spark, medium_tables):
    import time

    t = medium_tables
    root = new_work_dir(spark, "test-stream")
    landing = f"{root}/landing"
    paths = streams.StreamPaths(f"{root}/out", f"{root}/ckpt", f"{root}/rejects", f"{root}/rejects_ckpt")
    _land(t.invoices, landing, 6)
    source = streams.invoice_stream(spark, landing, max_files_per_trigger=1)
    main, side = streams.overdue_invoices_stream(
        source, t.invoice_tags, t.payers, t.services, EDGE_AS_OF, paths,
        available_now=False, wait=False, interval="1 second",
    )
    deadline = time.time() + 120
    while main.lastProgress is None and time.time() < deadline:
        time.sleep(0.2)
    main.stop()
    side.stop()
    source = streams.invoice_stream(spark, landing, max_files_per_trigger=2)
    streams.overdue_invoices_stream(source, t.invoice_tags, t.payers, t.services, EDGE_AS_OF, paths)
    expected = inv.overdue_invoices(t.invoices, t.invoice_tags, t.payers, t.services, EDGE_AS_OF)
    assert multiset(spark.read.parquet(paths.output)) == multiset(expected)
    rejected = inv.rejected_dates(t.invoices, t.invoice_tags, t.payers, t.services)
    assert multiset(streams.read_rejects(spark, paths.side_output)) == multiset(rejected)
