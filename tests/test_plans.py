"""The physical plans stay JVM-side, avoid all-pairs joins and push what can be pushed."""

from tests.edge import EDGE_AS_OF
from receivables import jobs


def _plan(df) -> str:
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue().split("== Physical Plan ==")[1]


def _all_plans(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    names = [
        "overdue_invoices", "pending_ageing", "collected_on_time", "unstaffed_services", "rejected_dates",
        "overdue_by_payer", "overdue_tag_lists", "collection_delay_by_payer", "staffing_coverage_intervals",
        "duplicate_invoice_rows", "dropped_invoices", "overdue_history_weekly", "unstaffed_history_weekly",
        "students_overdue_and_unstaffed", "age_quantiles_by_payer",
    ]
    return {n: _plan(getattr(jobs, n)(spark, folder)) for n in names}


def test_no_python_evaluation_and_no_all_pairs_joins(spark, data_dir):
    for name, plan in _all_plans(spark, data_dir).items():
        for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert banned not in plan, (name, banned)


def test_year_prefix_and_columns_reach_the_scan(spark, data_dir):
    df = jobs.overdue_invoices(spark, f"{data_dir}/sf0.001", as_of=EDGE_AS_OF)
    plan = _plan(df)
    assert "StringStartsWith(issued_at,2025)" in plan
    assert "paid_on" not in plan.split("FileScan parquet")[1].split("ReadSchema")[1].split("\n")[0]


def test_payers_are_broadcast_after_a_size_check(spark, data_dir):
    plan = _plan(jobs.pending_ageing(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_year_range_reaches_the_scan_for_typed_dates(spark, data_dir):
    from pyspark.sql import functions as F

    from receivables.operators import invoices as inv
    from receivables.session import new_work_dir
    from receivables.sources.tables import load_tables

    t = load_tables(spark, f"{data_dir}/sf0.001")
    folder = new_work_dir(spark, "test-typed")
    typed = t.invoices.withColumn("issued_at", F.try_to_date("issued_at", "yyyy-M-d"))
    typed.write.parquet(folder)
    df = inv.overdue_invoices(spark.read.parquet(folder), t.invoice_tags, t.payers, t.services, EDGE_AS_OF)
    plan = _plan(df)
    assert "GreaterThanOrEqual(issued_at,2025-01-01)" in plan and "LessThan(issued_at,2027-01-01)" in plan
