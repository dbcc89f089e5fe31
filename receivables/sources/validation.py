"""Checking input tables against their declared schemas before any report runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from receivables.schemas import JOIN_KEYS, SOURCE_TABLES

VALIDATION_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("declared_type", T.StringType()),
        T.StructField("found_type", T.StringType()),
        T.StructField("null_rows", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


class SchemaError(ValueError):
    """A join key column of an input table is missing or has the wrong type."""


def _null_counts(df: DataFrame) -> DataFrame:
    """One row of NULL counts, one column per input column, in a single pass."""
    return df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])


def validate_table(name: str, df: DataFrame) -> DataFrame:
    """One row per declared column and per undeclared column found in ``df``.

    The type comparison reads only the schema; the NULL counts are one
    aggregation over the table, a single scan with map-side partial counts.
    """
    spark = df.sparkSession
    declared = {f.name: f.dataType.simpleString() for f in SOURCE_TABLES[name].fields}
    found = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    names = list(declared) + [c for c in found if c not in declared]
    nulls = _null_counts(df) if df.columns else None
    meta = spark.createDataFrame(
        [
            (
                name,
                c,
                declared.get(c),
                found.get(c),
                (
                    "missing" if c not in found
                    else "extra" if c not in declared
                    else "ok" if declared[c] == found[c]
                    else "mismatch"
                ),
            )
            for c in names
        ],
        "table_name string, column_name string, declared_type string, found_type string, status string",
    )
    if nulls is None:
        return meta.select(*[F.col(c) if c != "null_rows" else F.lit(None).cast("bigint").alias(c) for c in VALIDATION_SCHEMA.names])
    present = [c for c in names if c in found]
    long = nulls.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("null_rows")) for c in present])
        ).alias("n")
    ).select("n.column_name", "n.null_rows")
    return meta.join(F.broadcast(long), "column_name", "left").select(*VALIDATION_SCHEMA.names)


def source_schema_validation(tables: dict[str, DataFrame]) -> DataFrame:
    """Validation rows for every declared table present in ``tables``."""
    parts = [validate_table(name, df) for name, df in tables.items() if name in SOURCE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The source tables as the files hold them, without the declared schema."""
    from receivables.sources.tables import read_table

    return {name: read_table(spark, root, name, declared=False) for name in SOURCE_TABLES}


def require_join_keys(tables: dict[str, DataFrame]) -> None:
    """Raise :class:`SchemaError` when a join key column is missing or mistyped.

    Only the schemas are read, so the check is free and runs before any report.
    """
    problems = []
    for name, keys in JOIN_KEYS.items():
        if name not in tables:
            continue
        declared = {f.name: f.dataType for f in SOURCE_TABLES[name].fields}
        found = {f.name: f.dataType for f in tables[name].schema.fields}
        for k in keys:
            if k not in found:
                problems.append(f"{name}.{k} is missing")
            elif found[k] != declared[k]:
                problems.append(f"{name}.{k} is {found[k].simpleString()}, expected {declared[k].simpleString()}")
    if problems:
        raise SchemaError("; ".join(problems))
