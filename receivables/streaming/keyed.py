"""A table kept by key from batches of changes.

Each batch appends the rows that changed, so its cost follows the batch and not
the table. A row either holds a key's new values or, with ``present`` false, says
that the key is gone. A reader takes the latest complete copy of the table and
the newest row of each key changed since. A new complete copy is written every
:data:`FULL_EVERY` batches, which bounds what a reader has to combine.

A commit log names the folders that belong to the table. It is appended after a
folder is written, so a reader never sees half a batch, a batch that a stopped
run repeats counts once, and no file is ever overwritten. Folders older than the
latest complete copy are no longer read and may be removed by retention rules.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

COMMITS = "batch bigint, complete boolean, folder string"
FULL_EVERY = 100
PRESENT = "present"
BATCH = "batch"


def _commits(spark: SparkSession, path: str) -> list:
    try:
        return sorted(spark.read.schema(COMMITS).parquet(f"{path}/commits").collect())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _append(rows: DataFrame, path: str, batch: int, complete: bool) -> None:
    folder = f"{'complete' if complete else 'changes'}-{uuid.uuid4().hex}"
    rows.write.parquet(f"{path}/{folder}")
    commit = rows.sparkSession.createDataFrame([(batch, complete, folder)], COMMITS)
    commit.coalesce(1).write.mode("append").parquet(f"{path}/commits")


def create_if_missing(empty: DataFrame, path: str) -> None:
    """Start the table with the columns of ``empty`` unless it exists."""
    if not _commits(empty.sparkSession, path):
        _append(empty.limit(0), path, -1, True)


def apply_changes(changes: DataFrame, path: str, key: str, batch: int, *, full_every: int = FULL_EVERY) -> None:
    """Add a batch of changes, at most one row per key; a batch that is already in the table is left out.

    Batches are told apart by number, so one table belongs to one stream and its checkpoint.
    """
    spark = changes.sparkSession
    commits = _commits(spark, path)
    if not any(c.batch == batch and not c.complete for c in commits):
        _append(changes.withColumn(BATCH, F.lit(batch).cast("bigint")), path, batch, False)
    if batch - max(c.batch for c in commits if c.complete) >= full_every:
        _append(read_current(spark, path, key), path, batch, True)


def read_current(spark: SparkSession, path: str, key: str) -> DataFrame:
    """The table as of its last batch, one row per key."""
    commits = _commits(spark, path)
    complete = [c for c in commits if c.complete]
    if not complete:
        raise FileNotFoundError(f"no table under {path}")
    base = spark.read.parquet(f"{path}/{complete[-1].folder}")
    later = [f"{path}/{c.folder}" for c in commits if not c.complete and c.batch > complete[-1].batch]
    if not later:
        return base
    newest = Window.partitionBy(key).orderBy(F.col(BATCH).desc())
    changes = spark.read.parquet(*later).withColumn("age", F.row_number().over(newest)).where("age = 1")
    kept = base.join(changes.select(key), key, "left_anti")
    return kept.unionByName(changes.where(PRESENT).select(*base.columns))
