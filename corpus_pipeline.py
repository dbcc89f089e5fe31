"""From raw documents to a training mix: five stages, each on all that the one before kept.

``run(spark, folder)`` applies :data:`STAGES` to ``documents.parquet``. A stage
takes the session, the documents and the folder of the other tables. Each
result is written to the shared checkpoint folder and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receivables.llm import identifiers, mixing, rules, similar, tiling
from receivables.llm.tables import read, written


def _carried(documents: DataFrame) -> DataFrame:
    """What an operator reads, and whole rows in the column ``document``, so that no name clashes with its own."""
    return documents.select("doc_id", "text", "source", F.struct("*").alias("document"))


def apply_quality_rules(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the rules, or whose host does."""
    rated = written(rules.measured(_carried(documents)).drop("text"), "rules")
    return rules.judged(rated).filter("kept").select("document.*")


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its 5-word shingles."""
    return similar.without_near_duplicates(documents)


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return tiling.without_leaks(documents, read(spark, folder, "benchmark"))


def redact_identifiers(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Replace personal identifiers by their kind."""
    redacted = identifiers.redacted(documents)
    return redacted.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else redacted


def mix_sources(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Each document as often as its source's target asks, numbered by ``repeat``, which replaces a column of that name."""
    sized = mixing.sized(_carried(documents))
    sizes = written(sized.select("doc_id", "source", "size", "chance"), "sizes")
    mix = mixing.copies(sized, mixing.mix_plan(sizes)).filter("copies > 0")
    repeat = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("number")
    return mix.select("document", repeat).select("document.*", "number").drop("repeat").withColumnRenamed("number", "repeat")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal identifiers", redact_identifiers),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of ``documents.parquet`` after all stages."""
    documents = read(spark, folder, "documents")
    for name, stage in STAGES:
        documents = written(stage(spark, documents, folder), name.replace(" ", "-"))
    return documents
