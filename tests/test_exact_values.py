"""Values at the edge of what dates, status words and kept tables accept; all rows are made up for the test."""

import datetime as dt

import pytest

from receivables.functions import dates as D
from receivables.functions import text as X
from receivables.operators import staffing
from receivables.plans import snapshots
from receivables.sources.tables import load_tables
from receivables.sources.validation import SchemaError


def one(spark, column, value, kind="string"):
    return spark.createDataFrame([(value,)], f"v {kind}").select(column).first()[0]


def test_a_strict_date_has_nothing_after_it(spark):
    assert one(spark, D.strict_date("v"), "2025-01-05") == dt.date(2025, 1, 5)
    assert one(spark, D.strict_date("v"), "2025-01-05\n") is None


@pytest.mark.parametrize("status", ["Pendiénte", "PENDIÉNTE", "pendiente"])
def test_case_and_accents_are_ignored(spark, status):
    assert one(spark, X.is_pending("v"), status)


@pytest.mark.parametrize("status", ["PEN​DIENTE", "PEN­DIENTE", "ＰENDIENTE", "PENDIENTE\x01", "PENDIENTE "])
def test_every_other_character_counts(spark, status):
    assert not one(spark, X.is_pending("v"), status)
    assert not one(spark, X.is_collected("v"), "COBRADA TOTAL")


def test_last_year_and_fractions_of_a_second(spark):
    assert one(spark, D.in_years("v", [9998, 9999]), dt.date(9999, 12, 31), "date")
    issued = dt.datetime(2026, 1, 1, 0, 0, 0, 500_000)
    assert one(spark, D.age_days_of_timestamp("v", "2026-01-01"), issued, "timestamp_ntz") == -1


def test_a_stored_last_day_is_not_an_open_period(spark):
    services = spark.createDataFrame([(1,), (2,)], "service_id bigint")
    rows = [(1, dt.date(2025, 1, 1), dt.date(9999, 12, 31)), (2, dt.date(2025, 1, 1), None), (2, dt.date(2025, 1, 1), dt.date(2025, 2, 1))]
    got = staffing.staffing_coverage_intervals(spark.createDataFrame(rows, "service_id bigint, started_on date, ended_on date"), services)
    assert {r.service_id: (r.covered_to, r.assignment_rows) for r in got.collect()} == {1: (dt.date(9999, 12, 31), 1), 2: (None, 2)}


def test_an_empty_rerun_empties_its_date_only(spark, tmp_path):
    rows = spark.range(3)
    for day in ("2026-01-05", "2026-01-12"):
        snapshots.append_ageing_snapshot(rows, str(tmp_path), day)
    assert snapshots.append_ageing_snapshot(rows.limit(0), str(tmp_path), "2026-01-12").count() == 0
    assert spark.read.parquet(str(tmp_path)).groupBy("run_date").count().collect()[0]["count"] == 3


def test_versions_are_never_replaced(spark, tmp_path):
    table = str(tmp_path / "t")
    assert snapshots.write_staged(spark.range(2), table) == 0
    (tmp_path / "t" / "version=1").mkdir()  # left by a run that stopped
    assert snapshots.write_staged(spark.range(3), table) == 2
    for part in (tmp_path / "t" / "commits").glob("part-*"):
        part.write_bytes(b"unreadable")
    with pytest.raises(Exception):
        snapshots.write_staged(spark.range(4), table)
    assert spark.read.parquet(f"{table}/version=0").count() == 2


def test_reports_stop_when_a_join_key_is_missing(spark, data_dir, tmp_path):
    for name in ("invoice_tags", "payers", "services", "assignments", "invoices"):
        table = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        table.drop("payer_id" if name == "invoices" else "none").limit(5).write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(SchemaError, match="invoices.payer_id is missing"):
        load_tables(spark, str(tmp_path))


def test_an_invisible_joiner_is_no_accent(spark):
    # Made-up spellings: a combining accent, then an invisible joiner (U+034F).
    rows = spark.createDataFrame([("PENDIÉNTE",), ("PENDIE\u034FNTE",)], "status string")
    assert [r[0] for r in rows.select(X.is_pending("status")).collect()] == [True, False]
