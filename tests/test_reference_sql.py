"""Each query with a reference SQL file beside its code returns the rows DuckDB computes from that SQL."""

import os
from pathlib import Path

import duckdb
import pytest

from receivables import jobs
from tests.edge import assert_same_rows

LIBRARY = Path(jobs.__file__).parent
SQL_FILES = sorted(LIBRARY.glob("operators/*.sql")) + sorted(LIBRARY.glob("plans/*.sql"))
TABLES = ("invoices", "invoice_tags", "payers", "services", "assignments", "invoice_status_history")


def test_every_sql_file_names_a_job():
    assert SQL_FILES
    for path in SQL_FILES:
        assert hasattr(jobs, path.stem), path.name


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("path", SQL_FILES, ids=lambda p: p.stem)
def test_query_equals_its_sql(spark, data_dir, path, tables):
    folder = f"{data_dir}/{tables}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {tables} tables")
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    assert_same_rows(getattr(jobs, path.stem)(spark, folder).collect(), con.execute(path.read_text()).fetchall())
