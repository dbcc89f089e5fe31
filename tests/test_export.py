"""Reports written as text for people read back as they were."""

import os

from receivables import jobs
from receivables.plans import export, run
from receivables.schemas import LABELS
from receivables.session import new_work_dir
from tests.edge import EDGE_AS_OF, make_tables, multiset

# Deliberately awkward made-up text for the notes column.
AWKWARD = [' outer spaces ', 'a "quoted" word', '"', '""', 'comma, semicolon; tab\t', 'line\nbreak', 'win\r\ndows', 'old\rmac', '\\', 'end\\"', "\\n", "#x", "ñ € 𝄞", "null", "  ", "\n", "x" * 40_000]


def report_tables(spark):
    rows = [(i, f"F-{i}", None, "2025-06-01", None, None, "PENDIENTE", None, note, 1, 1) for i, note in enumerate([*AWKWARD, None, ""])]
    return make_tables(spark, invoices=rows, tags=[])


def test_awkward_text_and_empty_reports_survive(spark):
    root = new_work_dir(spark, "test-export")
    reports = run.build_run(report_tables(spark), EDGE_AS_OF).reports
    for _ in range(2):  # the second run of a day replaces the first
        export.write_export(reports, root, EDGE_AS_OF)
    for name, headers in LABELS.items():
        assert export.read_export(spark, root, EDGE_AS_OF, name).columns == headers
        got = export.read_export(spark, root, EDGE_AS_OF, name, reports[name].schema)
        assert multiset(got.fillna("")) == multiset(reports[name].fillna(""))
    filled = {(r.dataset, r.header): r.filled for r in export.describe_export(spark, root, EDGE_AS_OF).collect()}
    assert filled["overdue_invoices", "Observaciones"] == len(AWKWARD)
    assert filled["collected_on_time", "OS"] == filled["overdue_invoices", "A Indyco"] == 0


def test_nothing_is_exported_without_anything_to_publish(spark, tmp_path):
    for name, table in make_tables(spark, invoices=[]).as_dict().items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    assert jobs.labelled_report_export(spark, str(tmp_path), root=f"{tmp_path}/out").count() == 0
    assert not os.path.exists(tmp_path / "out")
