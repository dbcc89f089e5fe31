"""How text filters interact: what each removes in every order in which they can be applied.

Filters overlap, so what one seems to remove depends on those before it. A
document only matters by the set of filters that it fails, so documents are
counted by that set and part of the corpus first; every order of the filters is
then answered from those counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from receivables.llm.transducer import count
from receivables.llm.words import slices, utf8

# When a document fails each filter that looks at it alone, from the columns of :func:`measured`.
CONDITIONS = {
    "A": "n_words < 100",
    "B": "100 * n_distinct_words < 80 * n_words",
    "C": "100 * n_capitals > 10 * n_code_points",
    "D": "n_symbols > 0",
}
# The filter that removes a text found under a smaller id.
REPEATED = "E"

FACTS = ("n_words", "n_distinct_words", "n_capitals", "n_symbols", "n_code_points")


def measured(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, the counts of each whole text and its ``digest``; a null text is empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = utf8(batch["text"])
            counts = [pa.array(values.astype(np.int64)) for values in count(data, offsets)]
            digests = pa.array([hashlib.sha256(data[a:b]).digest() for a, b in zip(offsets, offsets[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["lang"], *counts, digests], names=["doc_id", "lang", *FACTS, "digest"])

    chosen = documents.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), "text")
    return chosen.mapInArrow(measure, f"doc_id long, lang string, {', '.join(f'{name} long' for name in FACTS)}, digest binary")


def failure_counts(facts: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by ``part`` (the language), ``failed`` filters (one bit each), and whether they are ``good`` or ``toxic``.

    Copies of a text are counted together before the first of them is looked for, so
    a text with very many copies is no hot key. Of several rows with one text and id,
    one counts as the first; a missing id counts as the largest. A document without a
    label is neither good nor toxic; one with several is what any of them says.
    """
    failed = sum((F.when(F.expr(test), 1 << bit).otherwise(0) for bit, test in enumerate(CONDITIONS.values())), F.lit(0))
    label = labels.groupBy(F.col("doc_id").cast("long")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"), F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic")
    )
    rated = facts.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), failed.alias("failed"), "digest").join(label, "doc_id", "left")
    group = ("part", "failed", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))
    copies = rated.groupBy("digest", *group).agg(F.count("*").alias("documents"), F.min(F.coalesce("doc_id", F.lit(2**63 - 1))).alias("first_id"))
    is_first = (F.col("first_id") == F.min("first_id").over(Window.partitionBy("digest"))).cast("long")
    repeated = 1 << len(CONDITIONS)
    split = F.inline(
        F.array(
            F.struct(F.col("failed").alias("failed"), F.col("is_first").alias("documents")),
            F.struct((F.col("failed") + repeated).alias("failed"), (F.col("documents") - F.col("is_first")).alias("documents")),
        )
    )
    counted = copies.withColumn("is_first", is_first).select("part", "good", "toxic", split)
    return counted.groupBy("part", "failed", "good", "toxic").agg(F.sum("documents").alias("documents"))


def interactions(counts: DataFrame, names: str = "".join([*CONDITIONS, REPEATED])) -> DataFrame:
    """One row per part, order of the filters and step, from :func:`failure_counts`.

    A step's numbers depend only on its filter and on which filters came before, in
    whatever order. They are worked out once for each such set and then looked up.
    """
    spark, bits = counts.sparkSession, range(len(names))
    steps = [
        ("".join(names[bit] for bit in order), step + 1, 1 << bit, sum(1 << earlier for earlier in order[:step]))
        for order in permutations(bits)
        for step, bit in enumerate(order)
    ]
    steps = spark.createDataFrame(steps, "filter_order string, step int, filter int, earlier int")
    sets = [(1 << bit, earlier) for bit in bits for earlier in range(1 << len(names)) if not earlier >> bit & 1]
    sets = F.array(*[F.struct(F.lit(one).alias("filter"), F.lit(earlier).alias("earlier")) for one, earlier in sets])
    fails = F.col("failed").bitwiseAND(F.col("filter")) > 0
    gone = F.col("failed").bitwiseAND(F.col("earlier")) > 0

    def total(test: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.when(test, F.col("documents"))), F.lit(0)).alias(name)

    numbers = counts.select("*", F.inline(sets)).groupBy("part", "filter", "earlier").agg(
        total(~fails & ~gone, "kept"),
        total(fails & ~gone, "removed"),
        total(fails & gone, "redundant"),
        total(F.col("failed") == F.col("filter"), "unique_fails"),
        total(fails & ~gone & F.col("good"), "good_lost"),
        total(fails & ~gone & F.col("toxic"), "toxic_lost"),
    )
    every_order = F.sum("removed").over(Window.partitionBy("part", "filter"))
    return numbers.join(F.broadcast(steps), ["filter", "earlier"]).withColumn("shapley", every_order).drop("filter", "earlier")
