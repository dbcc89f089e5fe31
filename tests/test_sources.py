import pytest
from pyspark.sql import functions as F
from receivables.sources import validation as val
from receivables.sources.tables import load_tables


def test_declared_tables_validate_ok(spark, data_dir):
    rows = val.source_schema_validation(val.read_raw_tables(spark, f"{data_dir}/sf0.001")).collect()
    assert {r["status"] for r in rows} == {"ok"}
    assert len(rows) == 11 + 2 + 2 + 8 + 3


def test_missing_mismatched_and_extra_columns(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.001").as_dict()
    bad = dict(t)
    bad["payers"] = t["payers"].select(F.col("payer_id").cast("string").alias("payer_id"), F.lit(1).alias("region"))
    rows = {(r["table_name"], r["column_name"]): r for r in val.source_schema_validation(bad).collect()}
    assert rows[("payers", "payer_id")]["status"] == "mismatch"
    assert rows[("payers", "payer_name")]["status"] == "missing" and rows[("payers", "payer_name")]["null_rows"] is None
    assert rows[("payers", "region")]["status"] == "extra" and rows[("payers", "region")]["declared_type"] is None
    with pytest.raises(val.SchemaError):
        val.require_join_keys(bad)


def test_null_counts(spark):
    df = spark.createDataFrame([(1, None), (None, "a"), (2, None)], "payer_id bigint, payer_name string")
    rows = {r["column_name"]: r["null_rows"] for r in val.validate_table("payers", df).collect()}
    assert rows == {"payer_id": 1, "payer_name": 2}
