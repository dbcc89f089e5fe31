"""Tables kept across runs: the ageing history and the staged invoices.

Both are plain Parquet folders written through Spark's committers, so they
work the same on any shared file system:

* the ageing history has one folder for each ``run_date``; a run replaces its own
  date's folder, also when it has no rows, and touches no other;
* the staged invoices are versioned: a merge writes the merged table as a new
  version folder next to the old one, and a reader takes the newest version
  listed in the table's commit log. A table is never overwritten while it is read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from receivables.functions.dates import to_datetime

HISTORY_PARTITION = "run_date"
VERSION_PREFIX = "version="
# Versions of a staged table are listed in a commit log, appended only after
# the version folder is fully written.
COMMIT_LOG = "commits"
COMMIT_SCHEMA = T.StructType([T.StructField("version", T.LongType())])


def append_ageing_snapshot(pending_ageing: DataFrame, history_path: str, as_of) -> DataFrame:
    """Write one run's pending ageing into its ``run_date`` partition and read that partition back."""
    run_date = to_datetime(as_of).date()
    pending_ageing.write.mode("overwrite").parquet(f"{history_path.rstrip('/')}/{HISTORY_PARTITION}={run_date}")
    return read_ageing_snapshot(pending_ageing.sparkSession, history_path, run_date, pending_ageing.schema)


def read_ageing_snapshot(spark: SparkSession, history_path: str, run_date, schema: T.StructType | None = None) -> DataFrame:
    """The history rows of one run date; the partition filter prunes every other date."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType([*schema.fields, T.StructField(HISTORY_PARTITION, T.DateType())]))
    history = reader.parquet(history_path)
    rows = history.where(F.col(HISTORY_PARTITION) == F.lit(run_date))
    cols = [HISTORY_PARTITION] + [c for c in rows.columns if c != HISTORY_PARTITION]
    return rows.select(*cols)


def collapse_repeats(df: DataFrame, key: str) -> DataFrame:
    """One row per key; meant for tables whose rows with one key are copies."""
    return df.dropDuplicates([key])


def merge_by_key(base: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Batch rows replace base rows of the same key; new keys are inserted; the rest is kept.

    An anti join (both sides shuffled on the key, or the batch broadcast when
    adaptive execution measures it small) followed by a union; no row of the
    base is compared with more than its own key.
    """
    batch_rows = collapse_repeats(batch.select(*base.columns), key)
    kept = base.join(batch_rows.select(key), key, "left_anti")
    return kept.unionByName(batch_rows)


def _versions(spark: SparkSession, table_path: str) -> list[int]:
    """Committed version numbers of a versioned table, from its commit log."""
    try:
        log = spark.read.schema(COMMIT_SCHEMA).parquet(f"{table_path.rstrip('/')}/{COMMIT_LOG}")
        found = log.agg(F.collect_set("version").alias("v")).first()["v"]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted(int(v) for v in found or [])


def read_staged(spark: SparkSession, table_path: str, schema: T.StructType | None = None) -> DataFrame:
    """The newest committed version of a versioned table."""
    versions = _versions(spark, table_path)
    if not versions:
        raise FileNotFoundError(f"no committed version under {table_path}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{table_path.rstrip('/')}/{VERSION_PREFIX}{versions[-1]}")


def write_staged(df: DataFrame, table_path: str) -> int:
    """Write ``df`` as the next version of a versioned table; returns the version number."""
    spark = df.sparkSession
    versions = _versions(spark, table_path)
    version = (versions[-1] + 1) if versions else 0
    while True:
        try:
            df.write.mode("error").parquet(f"{table_path.rstrip('/')}/{VERSION_PREFIX}{version}")
            break
        except AnalysisException as error:  # a stopped run has left a folder of this number
            if error.getCondition() != "PATH_ALREADY_EXISTS":
                raise
            version += 1
    spark.createDataFrame([(version,)], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{table_path.rstrip('/')}/{COMMIT_LOG}"
    )
    return version


def upsert_staged(spark: SparkSession, table_path: str, batch: DataFrame, key: str) -> DataFrame:
    """Merge ``batch`` into the newest version of a staged table and write the result as a new version."""
    base = read_staged(spark, table_path)
    version = write_staged(merge_by_key(base, batch, key), table_path)
    return spark.read.parquet(f"{table_path.rstrip('/')}/{VERSION_PREFIX}{version}")
