"""Command line: run the weekly receivables job over a folder of source tables.

    python -m receivables --tables /data/receivables --root /reports/receivables
    python -m receivables --tables ... --root ... --as-of "2026-03-02 11:00:00" --years 2025 2026

Without ``--as-of`` the run time is now. Intermediate tables go to
``spark.checkpoint.dir``, or to ``_work`` under the report folder if it is unset. The job prints one line per bundle
dataset with its row count and whether the bundle was published.
"""

from __future__ import annotations

import argparse
import datetime as dt

from receivables.plans.bundle import read_complete_bundle
from receivables.plans.export import write_export
from receivables.plans.run import ReportParams, run_weekly
from receivables.schemas import LABELS
from receivables.session import build_session
from receivables.sources.tables import load_tables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="receivables", description=__doc__.splitlines()[0])
    parser.add_argument("--tables", required=True, help="folder with one NAME.parquet per source table")
    parser.add_argument("--root", required=True, help="folder that receives run_date=YYYY-MM-DD bundles")
    parser.add_argument("--export", default=None, help="folder for the four reports as text files with display headers")
    parser.add_argument("--as-of", default=None, help="run time, ISO text; default now")
    parser.add_argument("--years", type=int, nargs="*", default=None, help="issue years of the overdue and collected reports")
    parser.add_argument("--overdue-after-days", type=int, default=45)
    parser.add_argument("--collected-within-days", type=int, default=60)
    parser.add_argument("--unstaffed-after-days", type=int, default=60)
    args = parser.parse_args(argv)

    as_of = args.as_of or dt.datetime.now().replace(microsecond=0).isoformat(sep=" ")
    params = ReportParams(
        years=tuple(args.years) if args.years else ReportParams().years,
        overdue_after_days=args.overdue_after_days,
        collected_within_days=args.collected_within_days,
        unstaffed_after_days=args.unstaffed_after_days,
    )
    spark = build_session("receivables-weekly")
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        spark.sparkContext.setCheckpointDir(f"{args.root.rstrip('/')}/_work")
    result = run_weekly(spark, load_tables(spark, args.tables), as_of, args.root, params)
    if args.export and result.first()["published"]:
        write_export(read_complete_bundle(spark, args.root, as_of, LABELS), args.export, as_of)
    for row in result.collect():
        print(f"{row['dataset']}\t{row['rows']}\t{'published' if row['published'] else 'not published'}")


if __name__ == "__main__":
    main()
