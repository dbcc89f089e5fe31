"""The overdue list kept current as status changes arrive.

The log of status changes is read as a stream. State holds one pair of numbers
per invoice, the latest change and whether it is pending, so rows may arrive
late, repeated or in any order: an older row never replaces a newer one. Every
micro-batch passes on the invoices whose state changed, and those go into a table
kept by key (:mod:`receivables.streaming.keyed`), or out of it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receivables.functions import dates as D
from receivables.functions import text as X
from receivables.operators import invoices as inv
from receivables.operators.status_log import ageing_candidates, mark_is_pending, status_mark
from receivables.schemas import STATUS_LOG
from receivables.session import new_work_dir
from receivables.streaming import keyed
from receivables.streaming.reports import DEFAULT_INTERVAL, StreamPaths, read_stream, run_stream, with_trigger

KEY = "invoice_key"
LISTED_COLUMNS = [KEY, "invoice_no", "amount", "payer_name", "age_days", "recorded_at"]


def status_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, source, STATUS_LOG, max_files_per_trigger=max_files_per_trigger)


def overdue_list_from_status_stream(
    status_log: DataFrame,
    invoices: DataFrame,
    payers: DataFrame,
    services: DataFrame,
    as_of,
    paths: StreamPaths,
    *,
    years: Iterable[int] | None = inv.DEFAULT_YEARS,
    overdue_after_days: int = inv.OVERDUE_AFTER_DAYS,
    pending_statuses: Iterable[str] = X.PENDING_STATUSES,
    full_every: int = keyed.FULL_EVERY,
    available_now: bool = True,
    wait: bool = True,
    interval: str = DEFAULT_INTERVAL,
):
    """Maintain the list of overdue invoices at ``as_of`` from a stream of status changes.

    Changes recorded after ``as_of`` are ignored. The other tables are fixed: the
    invoices old enough to be overdue are worked out once, at the start, and each
    batch looks its few changed invoices up among them. ``paths.output`` holds the
    table and belongs to ``paths.checkpoint``; a restart goes on with both.
    """
    spark = invoices.sparkSession
    old_enough = ageing_candidates(invoices, payers, services, as_of, years=years, keep=("invoice_no", "payer_name")).where(
        F.col("in_years") & (F.col("age_days") > int(overdue_after_days))
    )
    folder = new_work_dir(spark, "old-enough")
    old_enough.drop("in_years").write.parquet(folder)
    candidates = spark.read.parquet(folder)
    keyed.create_if_missing(
        candidates.withColumn("recorded_at", D.as_of_literal(as_of)).select(*LISTED_COLUMNS), paths.output
    )
    recorded = (
        status_log.where(F.col("changed_at") <= D.as_of_literal(as_of))
        .select(KEY, "changed_at", status_mark(pending_statuses).alias("mark"))
        .groupBy(KEY)
        .agg(F.max("mark").alias("mark"), F.max("changed_at").alias("recorded_at"))
    )

    def update(changed: DataFrame, batch: int) -> None:
        listed = changed.join(candidates, KEY).withColumn(keyed.PRESENT, mark_is_pending("mark"))
        keyed.apply_changes(listed.select(*LISTED_COLUMNS, keyed.PRESENT), paths.output, KEY, batch, full_every=full_every)

    writer = recorded.writeStream.outputMode("update").option("checkpointLocation", paths.checkpoint).foreachBatch(update)
    return run_stream(with_trigger(writer, available_now, interval).start(), wait)


def read_overdue_list(spark: SparkSession, output: str) -> DataFrame:
    """The overdue list as of the last batch."""
    return keyed.read_current(spark, output, KEY)
