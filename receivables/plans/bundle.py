"""Writing the report datasets of one run as a dated bundle.

Layout: ``<root>/run_date=YYYY-MM-DD/<dataset>/`` with one Parquet folder per
dataset and a completion marker ``<root>/run_date=YYYY-MM-DD/_bundle``.

* Each dataset is written with ``mode("overwrite")``, so a rerun on the same
  day replaces it whole, including any partial output of a stopped run.
* The marker is written first as ``writing`` and last as ``complete``; a
  reader must treat the folder as incomplete unless it reads ``complete``.
  The marker is itself a small Spark dataset, so it is written through the
  same committer as the data on any file system.
* Other run dates are never touched.

Parquet is the default format: it keeps the types, and an empty dataset
still carries its schema.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from receivables.functions.dates import to_datetime
from receivables.schemas import LABELS

MARKER = "_bundle"
MARKER_SCHEMA = T.StructType(
    [
        T.StructField("state", T.StringType()),
        T.StructField("as_of", T.TimestampNTZType()),
        T.StructField("datasets", T.ArrayType(T.StringType())),
        T.StructField("written_at", T.TimestampNTZType()),
    ]
)


def run_path(root: str, as_of) -> str:
    """The bundle folder of the run at ``as_of``: one per calendar day."""
    return f"{root.rstrip('/')}/run_date={to_datetime(as_of).date().isoformat()}"


def _write_marker(spark: SparkSession, folder: str, state: str, as_of, datasets) -> None:
    row = [(state, to_datetime(as_of), list(datasets), _dt.datetime.now().replace(microsecond=0))]
    spark.createDataFrame(row, MARKER_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{MARKER}")


def labelled(name: str, df: DataFrame) -> DataFrame:
    """The report with its display headers, applied last since they contain dots and spaces."""
    labels = LABELS.get(name)
    return df.toDF(*labels) if labels and len(labels) == len(df.columns) else df


def write_bundle(
    spark: SparkSession,
    datasets: Mapping[str, DataFrame],
    root: str,
    as_of,
    *,
    fmt: str = "parquet",
    with_labels: bool = False,
    parallel_writes: int = 5,
) -> str:
    """Write every dataset under the run-date folder of ``as_of``, then mark the bundle complete.

    The datasets are independent, so up to ``parallel_writes`` write jobs are
    submitted at once and share the cluster. The marker turns complete only
    after every write has succeeded; any failure leaves it at 'writing'.
    Returns the run-date folder. CSV output (``fmt="csv"``) writes a header
    row; with ``with_labels`` the headers are the display labels.
    """
    folder = run_path(root, as_of)
    names = list(datasets)
    _write_marker(spark, folder, "writing", as_of, names)

    def write(name: str) -> None:
        df = labelled(name, datasets[name]) if with_labels else datasets[name]
        writer = df.write.mode("overwrite")
        if fmt == "csv":
            writer = writer.option("header", True)
        writer.format(fmt).save(f"{folder}/{name}")

    run_concurrently([lambda n=n: write(n) for n in names], parallel_writes)
    _write_marker(spark, folder, "complete", as_of, names)
    return folder


def run_concurrently(actions, max_parallel: int) -> list:
    """Run independent Spark actions from a small thread pool; re-raises the first failure."""
    if max_parallel <= 1 or len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]


def bundle_state(spark: SparkSession, root: str, as_of) -> str | None:
    """The marker state of the bundle at ``as_of`` ('writing' or 'complete'), or None if absent."""
    folder = run_path(root, as_of)
    try:
        row = spark.read.schema(MARKER_SCHEMA).parquet(f"{folder}/{MARKER}").first()
    except Exception:
        return None
    return row["state"] if row else None


def read_dataset(spark: SparkSession, root: str, as_of, name: str, *, fmt: str = "parquet") -> DataFrame:
    reader = spark.read
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.format(fmt).load(f"{run_path(root, as_of)}/{name}")


def read_back(spark: SparkSession, root: str, as_of, names, *, fmt: str = "parquet") -> DataFrame:
    """One row per dataset read back from the bundle: dataset, path and rows."""
    folder = run_path(root, as_of)
    rows = [(n, f"{folder}/{n}", read_dataset(spark, root, as_of, n, fmt=fmt).count()) for n in names]
    return spark.createDataFrame(rows, "dataset string, path string, rows bigint")


def read_complete_bundle(spark: SparkSession, root: str, as_of, names) -> dict[str, DataFrame]:
    """The datasets of a bundle, refusing a bundle whose marker does not read complete."""
    if bundle_state(spark, root, as_of) != "complete":
        raise RuntimeError(f"bundle {run_path(root, as_of)} is incomplete")
    return {n: read_dataset(spark, root, as_of, n) for n in names}

