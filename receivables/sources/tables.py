"""Reading the five source tables from Parquet, by declared schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receivables.schemas import SOURCE_TABLES, STATUS_LOG
from receivables.sources.validation import require_join_keys


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, *, declared: bool = True) -> DataFrame:
    """Read one table. With ``declared`` the declared schema binds columns by name.

    The declared read keeps column pruning and filter pushdown: Parquet is
    read by column name, so column order in the files does not matter.
    """
    reader = spark.read
    if declared and name in SOURCE_TABLES:
        reader = reader.schema(SOURCE_TABLES[name])
    return reader.parquet(table_path(root, name))


@dataclass(frozen=True)
class Tables:
    """The five inputs of one run, as lazy DataFrames."""

    invoices: DataFrame
    invoice_tags: DataFrame
    payers: DataFrame
    services: DataFrame
    assignments: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "invoices": self.invoices,
            "invoice_tags": self.invoice_tags,
            "payers": self.payers,
            "services": self.services,
            "assignments": self.assignments,
        }


def load_tables(spark: SparkSession, root: str, *, declared: bool = True) -> Tables:
    """All five tables under ``root`` (one ``NAME.parquet`` each).

    A declared read would fill a missing column with NULL, so the join keys in the
    files' own schemas are checked first; this reads no data.
    """
    if declared:
        require_join_keys({name: read_table(spark, root, name, declared=False) for name in SOURCE_TABLES})
    return Tables(**{name: read_table(spark, root, name, declared=declared) for name in SOURCE_TABLES})


def load_status_log(spark: SparkSession, root: str) -> DataFrame:
    """The log of status changes under ``root``, with every column that it must have."""
    found = read_table(spark, root, "invoice_status_history")
    return found.select(*[F.col(f.name).cast(f.dataType) for f in STATUS_LOG.fields])
