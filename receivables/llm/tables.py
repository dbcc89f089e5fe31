"""Document tables: the columns that the operators use, and intermediate tables in the shared folder."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from receivables.session import new_work_dir, remove_work_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Folders that the innermost running function of `only_results_stay` has written.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a Parquet table under the shared checkpoint folder, read back: it is computed
    once, survives the loss of executors, and its shuffle files go as soon as it is written."""
    spark = df.sparkSession
    path, before = new_work_dir(spark, purpose), spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    if (made := _made.get()) is not None:
        made.append(path)
    return spark.read.schema(df.schema).parquet(path)


def only_results_stay(function: Callable) -> Callable:
    """Remove the tables that a call of ``function`` wrote, but for those that its results read.

    It returns one table or several; nothing else may still read what it wrote.
    """

    @wraps(function)
    def call(*args, **kwargs):
        outer, made = _made.get(), []
        token = _made.set(made)
        try:
            results = function(*args, **kwargs)
        finally:
            _made.reset(token)
        tables = results if isinstance(results, tuple) else (results,)
        read = {file.rsplit("/", 2)[-2] for table in tables for file in table.inputFiles()}
        for path in made:
            if path.rsplit("/", 1)[1] not in read:
                remove_work_dir(tables[0].sparkSession, path)
            elif outer is not None:
                outer.append(path)
        return results

    return call


def keyed(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``copy``, a hash of the text: rows that share an id but not a text stay apart."""
    return documents.select(F.col("doc_id").cast("long"), F.col("text"), F.hash("text").alias("copy"))


def same_document(left: DataFrame, right: DataFrame) -> Column:
    """Join condition between two tables with the key columns of :func:`keyed`; null ids match."""
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["copy"] == right["copy"])


def shipped(spark: SparkSession, content: bytes, purpose: str) -> str:
    """Give every executor a local copy of ``content``, by way of the shared checkpoint folder.

    Returns the file's name for ``SparkFiles.get`` in a task. Executors that join later fetch it too.
    """
    location, context = new_work_dir(spark, purpose), spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(location)
    stream = path.getFileSystem(context._jsc.hadoopConfiguration()).create(path)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    context.addFile(path.getFileSystem(context._jsc.hadoopConfiguration()).makeQualified(path).toString())
    return location.rsplit("/", 1)[1]
