"""Keeping the log of status changes going from the staged invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receivables.functions.dates import as_of_literal
from receivables.schemas import STATUS_LOG
from receivables.session import new_work_dir


def missing_entries(invoices: DataFrame, status_log: DataFrame, as_of) -> DataFrame:
    """One entry per invoice whose stored status differs from the last one recorded up to ``as_of``.

    Statuses are compared exactly as stored, and NULL equals NULL. Where several rows
    share the latest time, one equal status is enough. The log shrinks to its distinct
    statuses per invoice before it meets the invoices.
    """
    statuses = (
        status_log.where(F.col("changed_at") <= as_of_literal(as_of))
        .groupBy("invoice_key", F.col("status").alias("recorded"))
        .agg(F.max("changed_at").alias("changed_at"))
    )
    same = F.when(F.col("status").eqNullSafe(F.col("recorded")), F.col("changed_at"))
    compared = (
        invoices.select("invoice_key", "status").distinct()
        .join(statuses, "invoice_key", "left")
        .groupBy("invoice_key", "status")
        .agg(F.max("changed_at").alias("latest"), F.max(same).alias("latest_same"))
    )
    current = F.coalesce(F.col("latest_same") == F.col("latest"), F.lit(False))
    return compared.where(~current).select("invoice_key", "status", as_of_literal(as_of).alias("changed_at"))


def update_status_log(spark: SparkSession, invoices: DataFrame, log_path: str, as_of) -> DataFrame:
    """Append the missing entries to the log at ``log_path`` and return them.

    Files are only ever added. What is missing is judged by the log itself, so a run
    repeated with the same invoices and ``as_of`` adds nothing, and a run after one that
    stopped part-way adds just the rest. Runs on one log must not overlap.
    """
    log = spark.read.schema(STATUS_LOG).parquet(log_path)
    folder = new_work_dir(spark, "status-log-entries")
    missing_entries(invoices, log, as_of).write.parquet(folder)
    entries = spark.read.schema(STATUS_LOG).parquet(folder)
    entries.write.mode("append").parquet(log_path)
    return entries
