"""Keeping the reports current as source rows arrive as a stream.

* Invoice reports: invoices are read with Structured Streaming and joined to
  fixed payers, services and tags (stream-static joins keep no state). The
  report rows go to a Parquet file sink, whose commit log makes the output
  exactly-once: after a stop, a restart from the checkpoint resumes at the
  first uncommitted batch and a replayed batch never adds files twice.
  Rejected issue dates are deduplicated with streaming state
  (``dropDuplicates``) and written to their own sink.
* Unstaffed services: assignment rows are aggregated per service in the
  state store (latest end, earliest start). Each micro-batch hands the
  services whose aggregate changed to ``foreachBatch``, which recomputes just
  those services and upserts the keyed output table. The upsert writes a new
  version of the output and appends it to the table's commit log; a replayed
  batch rewrites the same version from the same state, so it is idempotent.

Every job takes its sink, side-output and checkpoint locations as arguments;
the checkpoints must be on storage that survives the driver.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from receivables.functions import dates as D
from receivables.functions import text as X
from receivables.operators import invoices as inv
from receivables.operators import staffing as stf
from receivables.plans import snapshots as snap
from receivables.schemas import ASSIGNMENTS, INVOICES, UNSTAFFED_COLUMNS


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its output and its progress."""

    output: str
    checkpoint: str
    side_output: str | None = None
    side_checkpoint: str | None = None


def read_stream(
    spark: SparkSession, source: str, schema: T.StructType, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet folder (or glob) as a stream, read by declared schema in any file order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def run_stream(query, wait: bool):
    if wait:
        query.awaitTermination()
    return query


# Micro-batch interval of a continuously running stream.
DEFAULT_INTERVAL = "1 minute"


def with_trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def _start_file_sink(df: DataFrame, path: str, checkpoint: str, available_now: bool, interval: str = DEFAULT_INTERVAL):
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return with_trigger(writer, available_now, interval).start(path)


def overdue_invoices_stream(
    invoices_stream: DataFrame,
    invoice_tags: DataFrame,
    payers: DataFrame,
    services: DataFrame,
    as_of,
    paths: StreamPaths,
    *,
    years: Iterable[int] | None = inv.DEFAULT_YEARS,
    overdue_after_days: int = inv.OVERDUE_AFTER_DAYS,
    available_now: bool = True,
    wait: bool = True,
    interval: str = DEFAULT_INTERVAL,
):
    """Start the overdue report over an invoice stream, plus the rejected issue dates as a side output.

    Returns the two streaming queries (report, rejects). ``as_of`` and the
    thresholds stay fixed for the whole run. With ``available_now`` the
    queries process what has arrived and stop; otherwise they run a
    micro-batch every ``interval`` until stopped.
    """
    report = inv.overdue_invoices(
        invoices_stream, invoice_tags, payers, services, as_of,
        years=years, overdue_after_days=overdue_after_days,
    )
    rejects = inv.rejected_dates(invoices_stream, invoice_tags, payers, services)
    main = _start_file_sink(report, paths.output, paths.checkpoint, available_now, interval)
    side = _start_file_sink(rejects, paths.side_output, paths.side_checkpoint, available_now, interval)
    return run_stream(main, wait), run_stream(side, wait)


def collected_on_time_stream(
    invoices_stream: DataFrame,
    invoice_tags: DataFrame,
    payers: DataFrame,
    services: DataFrame,
    paths: StreamPaths,
    *,
    years: Iterable[int] | None = inv.DEFAULT_YEARS,
    collected_within_days: int = inv.COLLECTED_WITHIN_DAYS,
    available_now: bool = True,
    wait: bool = True,
    interval: str = DEFAULT_INTERVAL,
):
    """Start the collected-on-time report over an invoice stream."""
    report = inv.collected_on_time(
        invoices_stream, invoice_tags, payers, services,
        years=years, collected_within_days=collected_within_days,
    )
    return run_stream(_start_file_sink(report, paths.output, paths.checkpoint, available_now, interval), wait)


def _unstaffed_rows(watched: DataFrame, summary: DataFrame, as_of, unstaffed_after_days: int) -> DataFrame:
    """Report rows of the watched services in ``summary`` (service_id, last_end, first_start)."""
    run_day = F.lit(D.to_datetime(as_of).date())
    rows = watched.join(summary, "service_id", "inner").select(
        "service_id",
        X.full_name(F.col("last_name"), F.col("first_name")).alias("student"),
        D.day_month_year(F.coalesce("last_end", "first_start")).alias("last_end_label"),
        F.datediff(run_day, F.coalesce("last_end", "activated_on")).cast("bigint").alias("gap_days"),
    )
    return rows.where(F.col("gap_days") > F.lit(int(unstaffed_after_days))).select(*UNSTAFFED_COLUMNS)


def unstaffed_services_stream(
    assignments_stream: DataFrame,
    services: DataFrame,
    as_of,
    paths: StreamPaths,
    *,
    unstaffed_after_days: int = stf.UNSTAFFED_AFTER_DAYS,
    available_now: bool = True,
    wait: bool = True,
    interval: str = DEFAULT_INTERVAL,
):
    """Maintain the unstaffed-services table, keyed by service_id, as assignment rows arrive."""
    watched = stf.eligible_services(services).select(
        "service_id", "student_id", "first_name", "last_name", "activated_on"
    )
    state = assignments_stream.groupBy("service_id").agg(
        F.max("ended_on").alias("last_end"), F.min("started_on").alias("first_start")
    )
    empty_history = watched.select("service_id").select(
        "service_id", F.lit(None).cast("date").alias("last_end"), F.lit(None).cast("date").alias("first_start")
    )

    spark = services.sparkSession
    try:
        snap.read_staged(spark, paths.output)
    except FileNotFoundError:
        # Before any assignment arrives, a watched service counts from its activation.
        snap.write_staged(_unstaffed_rows(watched, empty_history, as_of, unstaffed_after_days), paths.output)

    def upsert(changed: DataFrame, batch_id: int) -> None:
        # The batch feeds two branches of one write; persisting it evaluates
        # the stateful aggregation above it once per micro-batch.
        changed = changed.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            current = snap.read_staged(changed.sparkSession, paths.output)
            fresh = _unstaffed_rows(watched, changed, as_of, unstaffed_after_days)
            kept = current.join(changed.select("service_id"), "service_id", "left_anti")
            snap.write_staged(kept.unionByName(fresh), paths.output)
        finally:
            changed.unpersist()

    writer = (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(upsert)
    )
    return run_stream(with_trigger(writer, available_now, interval).start(), wait)


def read_unstaffed_table(spark: SparkSession, output: str) -> DataFrame:
    """The current unstaffed-services table, in report order."""
    return snap.read_staged(spark, output).orderBy("gap_days", "service_id")


def read_rejects(spark: SparkSession, side_output: str) -> DataFrame:
    return spark.read.parquet(side_output)


def invoice_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, source, INVOICES, max_files_per_trigger=max_files_per_trigger)


def assignment_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, source, ASSIGNMENTS, max_files_per_trigger=max_files_per_trigger)
