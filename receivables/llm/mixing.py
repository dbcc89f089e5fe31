"""Mixing sources to target weights by Pareto order sampling.

A source's target, divided by its size, is how often its documents should appear
in the mix. The whole part is certain: every document gets that many copies. The
fraction is the chance of one copy more. Documents are ranked by their random
odds divided by their inclusion odds, and the lowest ranks are taken until the
source's target is met, so the sample's size is fixed although each document's
chance is right. Sizes are words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from receivables.llm.tables import written
from receivables.llm.words import WORD
from receivables.operators.joins import broadcast_if_small

_STEPS = 1 << 16


def sized(documents: DataFrame, seed: int = 0) -> DataFrame:
    """``documents`` with ``size`` (words; 0 for a null text) and ``chance``, a random number below 1.

    The number depends on the document and ``seed`` alone, so reruns agree. Both
    replace columns of that name.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", F.hash("text")), 11)
    return documents.withColumns(
        {"size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"), "chance": bits / F.lit(float(1 << 53))}
    )


def mix_plan(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How the mix treats each source: one row each.

    ``sizes`` holds ``source, size, chance``; write it first, as it is read several
    times. Sources take the ``weights`` in turn, by code point and null last. The
    mix is ``share`` times all words. No source gives more than ``most`` times its
    own; what it can't give is shared among the others by weight.

    Returns ``source``, ``source_size``, ``target`` (double), ``copies`` (certain
    ones) and ``last_rank``: documents with a rank up to it get one copy more.
    """
    totals = written(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    order = totals.select("source").sort(F.col("source").asc_nulls_last()).rdd.zipWithIndex().map(lambda x: (x[0][0], x[1]))
    order = sizes.sparkSession.createDataFrame(order, "name string, place long")
    weight = F.get(F.array(*(F.lit(float(x)) for x in weights)), (F.col("place") % len(weights)).cast("int"))
    sources = totals.join(order, F.col("source").eqNullSafe(F.col("name"))).select("source", "source_size", weight.alias("weight"))
    sources = written(sources, "weights")
    level = _level(sources, share, most)
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = sources.withColumn("target", F.least(F.col("source_size") * F.lit(most), F.col("weight") * level))
    plan = plan.withColumns({"copies": F.floor(times), "fraction": times - F.floor(times)}).drop("weight")
    return written(_last_ranks(sizes, plan), "plan")


def copies(sized_documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows of :func:`sized` with ``source_size``, ``target`` and ``copies``, the times the mix takes each."""
    plan = broadcast_if_small(plan.withColumnRenamed("source", "name").withColumnRenamed("copies", "certain"))
    extra = (_rank(F.col("chance"), F.col("fraction")) <= F.col("last_rank")).cast("long")
    return (
        sized_documents.drop("source_size", "target", "copies")
        .join(plan, F.col("source").eqNullSafe(F.col("name")))
        .withColumn("copies", F.col("certain") + F.coalesce(extra, F.lit(0)))
        .drop("name", "certain", "fraction", "last_rank", "chance")
    )


def _level(sources: DataFrame, share: float, most: float) -> float:
    """Words for a unit of weight at which the targets add up to the mix."""
    level, capped = 0.0, F.col("source_size") * F.lit(most) <= F.col("weight") * F.lit(0.0)
    while True:
        sums = sources.agg(
            F.sum("source_size").alias("words"),
            F.sum(F.when(capped, F.col("source_size") * F.lit(most))).alias("fixed"),
            F.sum(F.when(~capped, F.col("weight"))).alias("open"),
        ).first()
        if not sums["open"]:
            return level
        higher = ((sums["words"] or 0) * share - (sums["fixed"] or 0.0)) / sums["open"]
        if higher <= level:
            return level
        level = higher
        capped = F.col("source_size") * F.lit(most) <= F.col("weight") * F.lit(level)


def _rank(chance: Column, fraction: Column) -> Column:
    """Random odds over inclusion odds."""
    return chance / (1 - chance) * (1 - fraction) / F.when(fraction > 0, fraction)


def _last_ranks(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """``plan`` with the rank at which each source's words come closest to the fraction of its size.

    Words are added up by steps of ``chance``, which orders a source's documents as
    their rank does; only the step where a source's share ends is looked at by document.
    """
    open_ = broadcast_if_small(plan.filter("fraction > 0").select(F.col("source").alias("name"), "fraction", (F.col("fraction") * F.col("source_size")).alias("wanted")))
    step = F.floor(F.col("chance") * _STEPS).alias("step")
    before = F.sum("words").over(Window.partitionBy("source").orderBy("step")) - F.col("words")
    ends = (
        sizes.groupBy("source", step)
        .agg(F.sum("size").alias("words"))
        .withColumn("before", before)
        .join(open_, F.col("source").eqNullSafe(F.col("name")))
        .filter("before < wanted and wanted <= before + words")
        .select("name", "step", "before", "wanted", "fraction")
    )
    ends = broadcast_if_small(written(ends, "steps"))
    rank = _rank(F.col("chance"), F.col("fraction"))
    so_far = F.col("before") + F.sum("size").over(Window.partitionBy("name").orderBy("rank"))
    last = (
        sizes.join(ends, F.col("source").eqNullSafe(F.col("name")) & (F.floor(F.col("chance") * _STEPS) == F.col("step")))
        .withColumn("rank", rank)
        .withColumn("so_far", so_far)
        .withColumn("start", _rank(F.col("step") / F.lit(float(_STEPS)), F.col("fraction")))
        .groupBy("name", "start")
        .agg(F.min_by("rank", F.struct(F.abs(F.col("so_far") - F.col("wanted")), "rank")).alias("nearest"), F.min(F.abs(F.col("so_far") - F.col("wanted"))).alias("off"), F.min(F.col("wanted") - F.col("before")).alias("off_without"))
        .select("name", F.when(F.col("off") <= F.col("off_without"), F.col("nearest")).otherwise(F.col("start") * (1 - 1e-12) - 1e-300).alias("last_rank"))
    )
    return plan.join(last, F.col("source").eqNullSafe(F.col("name")), "left").drop("name")
