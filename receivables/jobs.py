"""Ready-to-run jobs: each reads the source tables under one folder and returns a report.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
``NAME.parquet`` per source table, and uses the report defaults. Without an
explicit ``as_of`` a job replays the run of :data:`REPLAY_AS_OF`, so repeated
runs over the same tables give the same rows; pass ``as_of`` for a live run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from receivables.operators import billing
from receivables.operators import collection_curve as curve
from receivables.operators import delay_model as dm
from receivables.operators import history as hist
from receivables.operators import invoices as inv
from receivables.operators import quality as qa
from receivables.operators import reconciliation as rec
from receivables.operators import rollups as ru
from receivables.operators import staffing as stf
from receivables.operators import status_log as log
from receivables.plans import export, run
from receivables.plans import snapshots as snap
from receivables.plans import status_log as log_update
from receivables.plans.bundle import read_back, write_bundle
from receivables.session import new_work_dir, remove_work_dir
from receivables.sources import validation as val
from receivables.sources.tables import load_status_log, load_tables
from receivables.streaming import reports as streams
from receivables.streaming import status_log as status_stream
from receivables.streaming.reports import StreamPaths

# Run time used when a job is given none: a Monday at the weekly run's hour.
REPLAY_AS_OF = "2026-03-02 11:00:00"


def overdue_invoices(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF) -> DataFrame:
    """Pending invoices issued in 2025-2026 and more than 45 days old at ``as_of``, one row per tag."""
    t = load_tables(spark, tables_dir)
    return inv.overdue_invoices(t.invoices, t.invoice_tags, t.payers, t.services, as_of)


def pending_ageing(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF) -> DataFrame:
    """Every pending invoice with a readable issue date and its age at ``as_of``, one row per tag."""
    t = load_tables(spark, tables_dir)
    return inv.pending_ageing(t.invoices, t.invoice_tags, t.payers, t.services, as_of)


def collected_on_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected invoices issued in 2025-2026 and paid 0 to 60 days after submission, one row per tag."""
    t = load_tables(spark, tables_dir)
    return inv.collected_on_time(t.invoices, t.invoice_tags, t.payers, t.services)


def late_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected invoices issued in 2025-2026 and paid more than 60 days after submission."""
    t = load_tables(spark, tables_dir)
    return inv.late_collections(t.invoices, t.invoice_tags, t.payers, t.services)


def rejected_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending invoices whose issue date text is present but unreadable: the ageing reports' rejects."""
    t = load_tables(spark, tables_dir)
    return inv.rejected_dates(t.invoices, t.invoice_tags, t.payers, t.services)


def unstaffed_services(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF) -> DataFrame:
    """Watched services more than 60 days without an assistant at ``as_of``, in gap order."""
    t = load_tables(spark, tables_dir)
    return stf.unstaffed_services(t.services, t.assignments, as_of)


def eligible_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The services the staffing report watches."""
    t = load_tables(spark, tables_dir)
    return stf.eligible_services(t.services).select("service_id", "student_id", "service_type", "activated_on")


def last_assignment(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF) -> DataFrame:
    """Each watched service's assignment summary and days without an assistant, before any threshold."""
    t = load_tables(spark, tables_dir)
    return stf.last_assignment(t.services, t.assignments, as_of).select(
        "service_id", "assignment_rows", "last_end", "first_start", "last_end_label", "gap_days"
    )


def staffing_coverage_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each service's assignment history merged into maximal covered periods."""
    t = load_tables(spark, tables_dir)
    return stf.staffing_coverage_intervals(t.assignments, t.services)


def assistant_state_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Services whose current-assistant field disagrees with their open assignments."""
    t = load_tables(spark, tables_dir)
    return stf.assistant_state_conflicts(t.services, t.assignments)


def invalid_assignment_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assignment rows that cannot describe a real staffing interval."""
    t = load_tables(spark, tables_dir)
    return stf.invalid_assignment_intervals(t.assignments, t.services)


# Weeks replayed by the weekly history jobs when none are given.
REPLAY_FIRST_MONDAY = "2025-01-06"
REPLAY_LAST_MONDAY = "2026-06-29"


def invoice_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices with payer, student and tags, as every invoice report sees them."""
    t = load_tables(spark, tables_dir)
    return inv.enrich_invoices(t.invoices, t.invoice_tags, t.payers, t.services)


def status_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored status spelling with its row count and status class."""
    return inv.status_match(load_tables(spark, tables_dir).invoices)


def issue_year_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice rows whose lenient issue date falls in 2025 or 2026."""
    return inv.issue_year_filter(load_tables(spark, tables_dir).invoices)


def date_parsing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict and lenient readings of the three text dates of every invoice row."""
    return inv.date_parsing(load_tables(spark, tables_dir).invoices)


def invoice_age(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF) -> DataFrame:
    """Age in whole days at ``as_of`` of every invoice row with a readable issue date."""
    return inv.invoice_age(load_tables(spark, tables_dir).invoices, as_of)


def student_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both display forms of each service's student name."""
    return inv.student_names(load_tables(spark, tables_dir).services)


def payment_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from submission to payment of every invoice row with both dates, and whether within 60."""
    return inv.payment_window(load_tables(spark, tables_dir).invoices)


def duplicate_invoice_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice keys delivered more than once, and whether the copies agree."""
    return qa.duplicate_invoice_rows(load_tables(spark, tables_dir).invoices)


def orphan_invoice_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag keys that match no invoice."""
    t = load_tables(spark, tables_dir)
    return qa.orphan_invoice_tags(t.invoice_tags, t.invoices)


def _side_dataset(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Write a quarantine as a side dataset in a fresh work folder and read it back."""
    path = f"{new_work_dir(spark, name)}/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def dropped_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices that the payer or service join drops, written as a side dataset and read back."""
    t = load_tables(spark, tables_dir)
    return _side_dataset(spark, "dropped_invoices", qa.dropped_invoices(t.invoices, t.payers, t.services))


def date_text_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the three text date columns are written, in rows per form."""
    return qa.date_text_profile(load_tables(spark, tables_dir).invoices)


def unparsed_collection_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected invoices with unreadable submission or payment text, as a side dataset."""
    t = load_tables(spark, tables_dir)
    return _side_dataset(spark, "unparsed_collection_dates", qa.unparsed_collection_dates(t.invoices))


def overdue_by_payer(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF) -> DataFrame:
    """Pending and overdue invoice counts and amounts per payer at ``as_of``."""
    t = load_tables(spark, tables_dir)
    return ru.overdue_by_payer(t.invoices, t.payers, t.services, as_of)


def overdue_tag_lists(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF) -> DataFrame:
    """One row per overdue invoice with its distinct tags in a list."""
    t = load_tables(spark, tables_dir)
    return ru.overdue_tag_lists(t.invoices, t.invoice_tags, t.payers, t.services, as_of)


def collection_delay_by_payer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fast each payer pays after submission, over its collected invoices."""
    t = load_tables(spark, tables_dir)
    return ru.collection_delay_by_payer(t.invoices, t.payers, t.services)


def students_overdue_and_unstaffed(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF) -> DataFrame:
    """Students with both overdue invoices and an unstaffed service at ``as_of``."""
    t = load_tables(spark, tables_dir)
    return ru.students_overdue_and_unstaffed(t.invoices, t.payers, t.services, t.assignments, as_of)


def age_quantiles_by_payer(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF) -> DataFrame:
    """Approximate median and 90th percentile age of each payer's pending invoices."""
    t = load_tables(spark, tables_dir)
    return ru.age_quantiles_by_payer(t.invoices, t.payers, t.services, as_of)


def distinct_students_pending_approx(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF) -> DataFrame:
    """Pending report rows per payer and an estimate of their distinct students."""
    t = load_tables(spark, tables_dir)
    return ru.distinct_students_pending_approx(t.invoices, t.invoice_tags, t.payers, t.services, as_of)


def payment_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile payment delay per payer."""
    t = load_tables(spark, tables_dir)
    return ru.payment_delay_quantiles(t.invoices, t.payers, t.services)


def payment_delay_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted payment dates of submitted pending invoices from per-payer delays."""
    t = load_tables(spark, tables_dir)
    return dm.payment_delay_model(t.invoices, t.payers, t.services)


def overdue_history_weekly(
    spark: SparkSession, tables_dir: str, first_monday=REPLAY_FIRST_MONDAY, last_monday=REPLAY_LAST_MONDAY
) -> DataFrame:
    """The overdue backlog at 11:00 on every Monday of a range."""
    t = load_tables(spark, tables_dir)
    return hist.overdue_history_weekly(t.invoices, t.invoice_tags, t.payers, t.services, first_monday, last_monday)


def unstaffed_history_weekly(
    spark: SparkSession, tables_dir: str, first_monday=REPLAY_FIRST_MONDAY, last_monday=REPLAY_LAST_MONDAY
) -> DataFrame:
    """The unstaffed backlog at 11:00 on every Monday of a range."""
    t = load_tables(spark, tables_dir)
    return hist.unstaffed_history_weekly(t.services, t.assignments, first_monday, last_monday)


def extract_counts(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF) -> DataFrame:
    """Row counts of the four report extracts, where the weekly job takes them."""
    return run.extract_counts(load_tables(spark, tables_dir), as_of)


def publish_gate(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF) -> DataFrame:
    """Whether the weekly bundle is published at ``as_of``."""
    return run.publish_gate(load_tables(spark, tables_dir), as_of)


def source_schema_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each table's columns checked against the declared schema, with NULL counts."""
    return val.source_schema_validation(val.read_raw_tables(spark, tables_dir))


def weekly_receivables_run(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF, root: str | None = None) -> DataFrame:
    """The whole weekly job: every report at one run time, the publish gate and the dated bundle under ``root``.

    Without ``root`` the bundle goes to a fresh folder under the checkpoint folder.
    """
    raw = val.read_raw_tables(spark, tables_dir)
    val.require_join_keys(raw)
    out = root or new_work_dir(spark, "bundle")
    return run.run_weekly(spark, load_tables(spark, tables_dir), as_of, out)


def report_bundle_write(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF, root: str | None = None) -> DataFrame:
    """Write the five report datasets as a dated bundle and read them back."""
    out = root or new_work_dir(spark, "bundle")
    result = run.build_run(load_tables(spark, tables_dir), as_of)
    write_bundle(spark, {n: result.reports[n] for n in run.BUNDLE_DATASETS}, out, as_of)
    remove_work_dir(spark, result.work_dir)
    return read_back(spark, out, as_of, run.BUNDLE_DATASETS)


def ageing_snapshot_append(
    spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF, history_path: str | None = None
) -> DataFrame:
    """Append the pending ageing at ``as_of`` to a run-date partitioned history table."""
    path = history_path or f"{new_work_dir(spark, 'ageing_history')}/pending_ageing_history"
    t = load_tables(spark, tables_dir)
    return snap.append_ageing_snapshot(
        inv.pending_ageing(t.invoices, t.invoice_tags, t.payers, t.services, as_of), path, as_of
    )


def _stream_paths(spark: SparkSession, name: str, side: bool = False) -> StreamPaths:
    root = new_work_dir(spark, name)
    return StreamPaths(
        output=f"{root}/output",
        checkpoint=f"{root}/checkpoint",
        side_output=f"{root}/rejected_dates" if side else None,
        side_checkpoint=f"{root}/rejected_dates_checkpoint" if side else None,
    )


def overdue_invoices_stream(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF) -> DataFrame:
    """Stream the invoices table through the overdue report and return the sink's rows."""
    t = load_tables(spark, tables_dir)
    paths = _stream_paths(spark, "overdue_invoices_stream", side=True)
    source = streams.invoice_stream(spark, f"{tables_dir.rstrip('/')}/invoices.parque[t]")
    streams.overdue_invoices_stream(source, t.invoice_tags, t.payers, t.services, as_of, paths)
    return spark.read.parquet(paths.output)


def collected_on_time_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the invoices table through the collected-on-time report and return the sink's rows."""
    t = load_tables(spark, tables_dir)
    paths = _stream_paths(spark, "collected_on_time_stream")
    source = streams.invoice_stream(spark, f"{tables_dir.rstrip('/')}/invoices.parque[t]")
    streams.collected_on_time_stream(source, t.invoice_tags, t.payers, t.services, paths)
    return spark.read.parquet(paths.output)


def unstaffed_services_stream(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF) -> DataFrame:
    """Stream the assignments table into the keyed unstaffed-services table and return it in order."""
    t = load_tables(spark, tables_dir)
    paths = _stream_paths(spark, "unstaffed_services_stream")
    source = streams.assignment_stream(spark, f"{tables_dir.rstrip('/')}/assignments.parque[t]")
    streams.unstaffed_services_stream(source, t.services, as_of, paths)
    return streams.read_unstaffed_table(spark, paths.output)


def ageing_buckets_by_payer(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF) -> DataFrame:
    """Pending invoices and amounts per payer in 0-30, 31-60, 61-90 and over-90 day buckets."""
    t = load_tables(spark, tables_dir)
    return ru.ageing_buckets_by_payer(t.invoices, t.payers, t.services, as_of)


def collection_rate_by_issue_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payer and issue month: invoices issued, collected, and collected on time."""
    t = load_tables(spark, tables_dir)
    return ru.collection_rate_by_issue_month(t.invoices, t.payers, t.services)


def status_spelling_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status spellings one tidy-up of spaces or punctuation away from a status word."""
    return qa.status_spelling_suggestions(load_tables(spark, tables_dir).invoices)


def submitted_not_collected(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF) -> DataFrame:
    """Pending invoices submitted more than 30 days before ``as_of``: the claims follow-up list."""
    t = load_tables(spark, tables_dir)
    return inv.submitted_not_collected(t.invoices, t.payers, t.services, as_of)


def assistant_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Services, active services, students and open assignments per current assistant."""
    t = load_tables(spark, tables_dir)
    return stf.assistant_workload(t.services, t.assignments)


def invoice_number_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Printed invoice numbers shared by more than one invoice key."""
    return qa.invoice_number_collisions(load_tables(spark, tables_dir).invoices)


def overdue_backlog_as_recorded(
    spark: SparkSession, tables_dir: str, first_monday=REPLAY_FIRST_MONDAY, last_monday=REPLAY_LAST_MONDAY
) -> DataFrame:
    """The pending and overdue backlog as it really stood each Monday, from the log of status changes."""
    t = load_tables(spark, tables_dir)
    return log.overdue_backlog_as_recorded(
        t.invoices, t.payers, t.services, load_status_log(spark, tables_dir), first_monday, last_monday
    )


def overdue_changes_between_runs(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF, previous_as_of=None) -> DataFrame:
    """Invoices that joined the overdue list since the previous weekly run, and why, and those that left it."""
    t = load_tables(spark, tables_dir)
    return log.overdue_changes_between_runs(
        t.invoices, t.payers, t.services, load_status_log(spark, tables_dir), as_of, previous_as_of
    )


def overdue_list_from_status_stream(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF) -> DataFrame:
    """Stream the log of status changes into the overdue list, which invoices enter and leave, and return the list."""
    t = load_tables(spark, tables_dir)
    paths = _stream_paths(spark, "overdue_list_from_status_stream")
    source = status_stream.status_stream(spark, f"{tables_dir.rstrip('/')}/invoice_status_history.parque[t]")
    status_stream.overdue_list_from_status_stream(source, t.invoices, t.payers, t.services, as_of, paths)
    return status_stream.read_overdue_list(spark, paths.output)


def payer_unpaid_curve(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF) -> DataFrame:
    """Share of each payer's invoices still unpaid by days since submission, with open invoices counted in."""
    t = load_tables(spark, tables_dir)
    return curve.payer_unpaid_curve(t.invoices, t.payers, t.services, as_of)


def collections_forecast_weekly(
    spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF, weeks: int = curve.FORECAST_WEEKS
) -> DataFrame:
    """Invoices and cash to expect from each payer in each of the coming weeks."""
    t = load_tables(spark, tables_dir)
    return curve.collections_forecast_weekly(t.invoices, t.payers, t.services, as_of, weeks=weeks)


def status_log_update(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF, log_path: str | None = None) -> DataFrame:
    """Append an entry to the log for each invoice whose status differs from the last one recorded.

    Without ``log_path`` the log under ``tables_dir`` stays as it is and a copy of it is continued.
    """
    if log_path is None:
        log_path = new_work_dir(spark, "status-log")
        load_status_log(spark, tables_dir).write.parquet(log_path)
    return log_update.update_status_log(spark, load_tables(spark, tables_dir).invoices, log_path, as_of)


def unbilled_service_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which a service was not billed although it was billed before and after."""
    t = load_tables(spark, tables_dir)
    return billing.unbilled_service_months(t.invoices, t.services)


def double_billed_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service months claimed more than once, that no credit note takes back."""
    return billing.double_billed_months(load_tables(spark, tables_dir).invoices)


def labelled_report_export(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF, root: str | None = None) -> DataFrame:
    """Write the four reports for people to read, under their display headers, and say what the files hold.

    Nothing is written, and no row returned, in a week without anything to publish.
    """
    out = root or new_work_dir(spark, "export")
    result = run.build_run(load_tables(spark, tables_dir), as_of)
    if not result.published:
        return spark.createDataFrame([], "dataset string, position int, header string, filled bigint")
    export.write_export(result.reports, out, as_of)
    remove_work_dir(spark, result.work_dir)
    return export.describe_export(spark, out, as_of)


def billed_without_assistant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices for months in which the service had no assistant on any day."""
    t = load_tables(spark, tables_dir)
    return billing.billed_without_assistant(t.invoices, t.services, t.assignments)


def invoice_reconciliation(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF) -> DataFrame:
    """Invoices and amounts by the report they reached, or why they reached none."""
    t = load_tables(spark, tables_dir)
    return rec.invoice_reconciliation(t.invoices, t.payers, t.services, as_of)


def receivables_rollforward(
    spark: SparkSession, tables_dir: str, first_month=REPLAY_FIRST_MONDAY, last_month=REPLAY_LAST_MONDAY
) -> DataFrame:
    """Each payer's pending balance month by month: opening, added, collected, gone otherwise and closing."""
    t = load_tables(spark, tables_dir)
    return log.receivables_rollforward(
        t.invoices, t.payers, t.services, load_status_log(spark, tables_dir), first_month, last_month
    )


def status_flow(spark: SparkSession, tables_dir: str, as_of=REPLAY_AS_OF) -> DataFrame:
    """How long invoices stay in each status and which one follows."""
    return log.status_flow(load_status_log(spark, tables_dir), as_of)
