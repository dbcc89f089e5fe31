"""The weekly receivables run: all reports at one run time, counts, gate and bundle.

The invoice reports share one enrichment. The run builds it once for the
invoices any report can use (pending or collected statuses), writes it as a
Parquet table in the shared checkpoint folder, and derives every invoice
report, every count and the publish decision from that single
materialisation. Counts come from one aggregation pass, not one
action per report.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receivables.functions import dates as D
from receivables.functions import text as X
from receivables.operators import invoices as inv
from receivables.operators import staffing as stf
from receivables.operators.joins import broadcast_if_small
from receivables.plans.bundle import read_dataset, run_concurrently, write_bundle
from receivables.schemas import (
    COLLECTED_COLUMNS,
    OVERDUE_COLUMNS,
    PENDING_COLUMNS,
    REJECTED_COLUMNS,
)
from receivables.session import new_work_dir, remove_work_dir
from receivables.sources.tables import Tables
from receivables.sources.validation import require_join_keys

BUNDLE_DATASETS = ("overdue_invoices", "pending_ageing", "collected_on_time", "unstaffed_services", "rejected_dates")

# The materialised rows are partitioned by status class, so each report reads
# only the files of its own class.
STATUS_CLASS = "status_class"
PENDING_CLASS = "pending"
COLLECTED_CLASS = "collected"


def _of_class(name: str):
    return F.col(STATUS_CLASS) == F.lit(name)


@dataclass(frozen=True)
class ReportParams:
    """Thresholds and word lists of the reports; the defaults are the weekly job's."""

    years: Iterable[int] | None = inv.DEFAULT_YEARS
    overdue_after_days: int = inv.OVERDUE_AFTER_DAYS
    collected_within_days: int = inv.COLLECTED_WITHIN_DAYS
    unstaffed_after_days: int = stf.UNSTAFFED_AFTER_DAYS
    pending_statuses: tuple[str, ...] = X.PENDING_STATUSES
    collected_statuses: tuple[str, ...] = X.COLLECTED_STATUSES
    excluded_service_types: tuple[str, ...] = stf.EXCLUDED_SERVICE_TYPES
    active_state: int = stf.ACTIVE_STATE
    excluded_student_ids: tuple[int, ...] = stf.EXCLUDED_STUDENT_IDS
    null_name: str = X.NULL_NAME


def _classified(tables: Tables, as_of, p: ReportParams) -> DataFrame:
    """Enriched rows of pending invoices and of those collected on time, with every flag the reports test."""
    invoices = tables.invoices
    types = {c: inv.column_type(invoices, c) for c in ("issued_at", "submitted_on", "paid_on")}
    pending = X.is_pending("status", p.pending_statuses)
    collected = X.is_collected("status", p.collected_statuses)
    strict = D.strict_date("issued_at", types["issued_at"])
    lenient_issue = D.lenient_date("issued_at", types["issued_at"])
    sent = D.lenient_date("submitted_on", types["submitted_on"])
    paid = D.lenient_date("paid_on", types["paid_on"])
    in_years = (lambda c: D.in_years(c, p.years)) if p.years is not None else (lambda c: c.isNotNull())
    paid_in_window = F.col("submitted_on").isNotNull() & paid.between(sent, F.date_add(sent, int(p.collected_within_days)))
    # Collected invoices count only when paid in time, so the others never reach the joins.
    on_time = collected & in_years(lenient_issue) & paid_in_window
    rows = inv.enrich_invoices(invoices, tables.invoice_tags, tables.payers, tables.services, where=pending | on_time)
    age = D.issue_age_days("issued_at", types["issued_at"], as_of)
    return rows.select(
        *inv.ENRICHED_COLUMNS,
        F.when(pending, F.lit(PENDING_CLASS)).otherwise(F.lit(COLLECTED_CLASS)).alias(STATUS_CLASS),
        strict.alias("issued_on"),
        age.alias("age_days"),
        F.coalesce(in_years(strict), F.lit(False)).alias("strict_in_years"),
        F.coalesce(in_years(lenient_issue), F.lit(False)).alias("lenient_in_years"),
        D.is_blank("issued_at", types["issued_at"]).alias("issue_blank"),
        lenient_issue.alias("issued_lenient"),
        sent.alias("submitted_date"),
        paid.alias("paid_date"),
        F.coalesce(paid_in_window, F.lit(False)).alias("paid_in_window"),
    )


def _reports_from(classified: DataFrame, services, assignments, as_of, p: ReportParams) -> dict[str, DataFrame]:
    student = X.display_name(F.col("last_name"), F.col("first_name"), p.null_name).alias("student")
    follow_up = F.lit("").alias("follow_up")

    def project(df, columns, renames=None):
        renames = renames or {}
        extras = {"student": student, "follow_up": follow_up}
        return df.select(
            *[
                extras[c] if c in extras else (F.col(renames[c]).alias(c) if c in renames else F.col(c))
                for c in columns
            ]
        )

    pending = classified.where(_of_class(PENDING_CLASS) & F.col("issued_on").isNotNull())
    overdue = pending.where(F.col("strict_in_years") & (F.col("age_days") > int(p.overdue_after_days)))
    collected = classified.where(_of_class(COLLECTED_CLASS) & F.col("lenient_in_years") & F.col("paid_in_window"))
    rejected = (
        classified.where(_of_class(PENDING_CLASS) & ~F.col("issue_blank") & F.col("issued_on").isNull())
        .select("invoice_no", F.col("issued_at").alias("raw_value"))
        .distinct()
        .select(*REJECTED_COLUMNS)
    )
    return {
        "overdue_invoices": project(overdue, OVERDUE_COLUMNS),
        "pending_ageing": project(pending, PENDING_COLUMNS),
        "collected_on_time": project(
            collected,
            COLLECTED_COLUMNS,
            {"issued_on": "issued_lenient", "submitted_on": "submitted_date", "paid_on": "paid_date"},
        ),
        "unstaffed_services": stf.unstaffed_services(
            services, assignments, as_of,
            unstaffed_after_days=p.unstaffed_after_days,
            excluded_service_types=p.excluded_service_types,
            active_state=p.active_state,
            excluded_student_ids=p.excluded_student_ids,
        ),
        "rejected_dates": rejected,
    }


def _counts(classified: DataFrame, p: ReportParams) -> DataFrame:
    """All invoice-side counts in one aggregation pass."""
    pending = _of_class(PENDING_CLASS)
    strict_ok = F.col("issued_on").isNotNull()
    return classified.agg(
        F.count_if(pending & F.col("lenient_in_years")).alias("pending_in_years"),
        F.count_if(pending).alias("pending_all"),
        F.count_if(pending & strict_ok & F.col("strict_in_years") & (F.col("age_days") > int(p.overdue_after_days))).alias(
            "overdue_rows"
        ),
        F.count_if(pending & strict_ok).alias("pending_rows"),
        F.count_if(_of_class(COLLECTED_CLASS) & F.col("lenient_in_years") & F.col("paid_in_window")).alias("collected"),
    )


@dataclass
class RunResult:
    """What one run computed: lazy reports over the materialised rows, the invoice-side counts and the gate.

    The reports read the rows in ``work_dir``, so remove that only after the last of them.
    """

    reports: dict[str, DataFrame]
    counts: dict[str, int]
    published: bool
    work_dir: str | None = None


def build_run(tables: Tables, as_of, params: ReportParams | None = None, *, materialise: bool = True) -> RunResult:
    """Build every report at ``as_of``.

    With ``materialise`` the shared enriched rows are written once as a
    Parquet table in a fresh folder under the shared checkpoint folder, which
    cuts the lineage (a lost executor never re-runs the joins) and lets each
    report read only the columns it needs.
    """
    p = params or ReportParams()
    require_join_keys(tables.as_dict())
    classified = _classified(tables, as_of, p)
    path = None
    if materialise:
        spark = tables.invoices.sparkSession
        path = new_work_dir(spark, "weekly-run")
        classified.write.mode("overwrite").partitionBy(STATUS_CLASS).parquet(path)
        classified = spark.read.schema(classified.schema).parquet(path)
    reports = _reports_from(classified, tables.services, tables.assignments, as_of, p)
    counted = _counts(classified, p).first().asDict()
    published = counted["overdue_rows"] > 0 or counted["collected"] > 0
    return RunResult(reports=reports, counts=counted, published=published, work_dir=path)


def _weighted_rows(tables: Tables, as_of, p: ReportParams) -> DataFrame:
    """Invoice rows any count can use, each weighted by the report rows it yields.

    An invoice row yields one report row per tag row, or one without tags, so
    the tags are counted per invoice and joined as one row per key; nothing is
    fanned out just to be counted.
    """
    invoices = tables.invoices
    types = {c: inv.column_type(invoices, c) for c in ("issued_at", "submitted_on", "paid_on")}
    pending = X.is_pending("status", p.pending_statuses)
    collected = X.is_collected("status", p.collected_statuses)
    tag_rows = tables.invoice_tags.groupBy("invoice_key").agg(F.count(F.lit(1)).alias("tag_rows"))
    strict = D.strict_date("issued_at", types["issued_at"])
    lenient_issue = D.lenient_date("issued_at", types["issued_at"])
    sent = D.lenient_date("submitted_on", types["submitted_on"])
    paid = D.lenient_date("paid_on", types["paid_on"])
    in_years = (lambda c: D.in_years(c, p.years)) if p.years is not None else (lambda c: c.isNotNull())
    paid_in_window = F.col("submitted_on").isNotNull() & paid.between(sent, F.date_add(sent, int(p.collected_within_days)))
    # Collected invoices count only when paid in time, so the others never reach the joins.
    on_time = collected & in_years(lenient_issue) & paid_in_window
    known = (
        invoices.where(pending | on_time)
        .join(broadcast_if_small(tables.payers.select("payer_id")), "payer_id", "left_semi")
        .join(tables.services.select("service_id"), "service_id", "left_semi")
    )
    return known.join(tag_rows, "invoice_key", "left").select(
        F.greatest(F.coalesce("tag_rows", F.lit(0)), F.lit(1)).alias("weight"),
        F.coalesce(pending, F.lit(False)).alias("is_pending"),
        F.coalesce(collected, F.lit(False)).alias("is_collected"),
        strict.alias("issued_on"),
        D.issue_age_days("issued_at", types["issued_at"], as_of).alias("age_days"),
        F.coalesce(in_years(strict), F.lit(False)).alias("strict_in_years"),
        F.coalesce(in_years(lenient_issue), F.lit(False)).alias("lenient_in_years"),
        F.coalesce(paid_in_window, F.lit(False)).alias("paid_in_window"),
    )


def _weighted_counts(weighted: DataFrame, p: ReportParams) -> DataFrame:
    """The invoice-side report row counts in one aggregation over weighted rows."""
    w = F.col("weight")
    pending = F.col("is_pending")
    strict_ok = F.col("issued_on").isNotNull()
    overdue = pending & strict_ok & F.col("strict_in_years") & (F.col("age_days") > int(p.overdue_after_days))
    collected = F.col("is_collected") & F.col("lenient_in_years") & F.col("paid_in_window")

    def total(test):
        return F.coalesce(F.sum(F.when(test, w)), F.lit(0)).cast("bigint")

    return weighted.agg(
        total(pending & F.col("lenient_in_years")).alias("pending_in_years"),
        total(pending).alias("pending_all"),
        total(overdue).alias("overdue_rows"),
        total(collected).alias("collected"),
    )


def extract_counts(tables: Tables, as_of, params: ReportParams | None = None) -> DataFrame:
    """Row counts of the four extracts, where the weekly job takes them (one row)."""
    p = params or ReportParams()
    invoice_counts = _weighted_counts(_weighted_rows(tables, as_of, p), p).select(
        "pending_in_years", "pending_all", "collected"
    )
    unstaffed = stf.unstaffed_services(
        tables.services, tables.assignments, as_of,
        unstaffed_after_days=p.unstaffed_after_days,
        excluded_service_types=p.excluded_service_types,
        active_state=p.active_state,
        excluded_student_ids=p.excluded_student_ids,
        sort=False,
    ).agg(F.count(F.lit(1)).alias("unstaffed"))
    return _side_by_side(invoice_counts, unstaffed)


def _side_by_side(left: DataFrame, right: DataFrame) -> DataFrame:
    """Combine two one-row aggregates into one row: stack them with NULL gaps, then take each column's max."""
    columns = left.columns + right.columns

    def padded(df):
        return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("bigint").alias(c) for c in columns])

    return padded(left).unionByName(padded(right)).agg(*[F.max(c).cast("bigint").alias(c) for c in columns])


def publish_gate(tables: Tables, as_of, params: ReportParams | None = None) -> DataFrame:
    """Whether the bundle is published: only when there are overdue or collected-on-time rows."""
    p = params or ReportParams()
    counts = _weighted_counts(_weighted_rows(tables, as_of, p), p)
    return counts.select(
        F.col("overdue_rows"),
        F.col("collected").alias("collected_rows"),
        ((F.col("overdue_rows") > 0) | (F.col("collected") > 0)).alias("published"),
    )


def run_weekly(
    spark: SparkSession,
    tables: Tables,
    as_of,
    root: str,
    params: ReportParams | None = None,
) -> DataFrame:
    """The whole weekly job; returns (dataset, rows, published), writing only when published.

    The staffing report and the rejects play no part in the decision, so when
    the bundle is written their row counts are read from the written files
    (Parquet footers) instead of being computed a second time.
    """
    result = build_run(tables, as_of, params)
    if result.published:
        write_bundle(spark, {n: result.reports[n] for n in BUNDLE_DATASETS}, root, as_of)
        unstaffed, rejected = (
            read_dataset(spark, root, as_of, n).count() for n in ("unstaffed_services", "rejected_dates")
        )
    else:
        unstaffed, rejected = run_concurrently(
            [lambda: result.reports["unstaffed_services"].count(), lambda: result.reports["rejected_dates"].count()],
            2,
        )
    remove_work_dir(spark, result.work_dir)
    c = {**result.counts, "unstaffed": unstaffed, "rejected": rejected}
    rows = {
        "overdue_invoices": c["overdue_rows"],
        "pending_ageing": c["pending_rows"],
        "collected_on_time": c["collected"],
        "unstaffed_services": c["unstaffed"],
        "rejected_dates": c["rejected"],
    }
    return spark.createDataFrame(
        [(n, int(rows[n]), bool(result.published)) for n in BUNDLE_DATASETS],
        "dataset string, rows bigint, published boolean",
    )


def run_weekly_from_database(
    spark: SparkSession,
    source,
    staging_root: str,
    root: str,
    as_of,
    params: ReportParams | None = None,
    *,
    num_partitions: int = 8,
    token_sql: str | None = None,
) -> DataFrame:
    """The weekly job reading its inputs from the source database.

    The five relations are first staged to Parquet from one database state
    (see :func:`receivables.sources.jdbc.stage_source_tables`), checked
    against their declared schemas, and only then read by the reports, so
    every report sees the same snapshot and no report holds a database
    connection.
    """
    from receivables.sources.jdbc import stage_source_tables
    from receivables.sources.tables import load_tables
    from receivables.sources.validation import read_raw_tables

    folder, _ = stage_source_tables(
        spark, source, staging_root, num_partitions=num_partitions, token_sql=token_sql
    )
    require_join_keys(read_raw_tables(spark, folder))
    return run_weekly(spark, load_tables(spark, folder), as_of, root, params)
