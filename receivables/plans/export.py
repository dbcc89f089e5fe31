"""The run's four reports as text files for people, under their display headers.

The files are CSV with every value in quotes, so line breaks, quotes, separators
and outer spaces survive. :func:`read_export` reads a report back as it was; only a
NULL and an empty text become alike.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from receivables.plans.bundle import labelled, run_concurrently, run_path
from receivables.schemas import LABELS

# A quoted line break keeps a file from being split between tasks, so files stay small instead.
ROWS_PER_FILE = 500_000
CSV = {
    "header": "true", "quoteAll": "true", "quote": '"', "escape": '"', "emptyValue": "", "nullValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8",
}


def write_export(reports: Mapping[str, DataFrame], root: str, as_of) -> str:
    """Write each report with display headers under the run-date folder of ``root``; a rerun that day replaces it."""
    folder = run_path(root, as_of)

    def write(name: str) -> None:
        report = labelled(name, reports[name])
        report.write.mode("overwrite").options(**CSV, maxRecordsPerFile=ROWS_PER_FILE).csv(f"{folder}/{name}")

    run_concurrently([lambda n=n: write(n) for n in LABELS], len(LABELS))
    return folder


def read_export(spark: SparkSession, root: str, as_of, name: str, schema: T.StructType | None = None) -> DataFrame:
    """A report read back from its files; as text, or with the types of ``schema`` by position."""
    options = {**CSV, "multiLine": "true", "enforceSchema": "true"}
    rows = spark.read.options(**options).csv(f"{run_path(root, as_of)}/{name}")
    if schema is None:
        return rows
    typed = rows.toDF(*schema.names)
    return typed.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def describe_export(spark: SparkSession, root: str, as_of) -> DataFrame:
    """One row per report and column, from the files: its position, header and number of filled values."""
    described = []
    for name in LABELS:
        rows = read_export(spark, root, as_of, name)
        headers, plain = rows.columns, rows.toDF(*[f"c{i}" for i in range(len(rows.columns))])
        filled = plain.agg(*[F.count_if(F.coalesce(F.col(c) != "", F.lit(False))).alias(c) for c in plain.columns]).first()
        described += [(name, i + 1, header, filled[i]) for i, header in enumerate(headers)]
    return spark.createDataFrame(described, "dataset string, position int, header string, filled bigint")
