"""Connected components of a graph of links, by joins."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receivables.llm.tables import only_results_stay, written

# Links that a task contracts at a time, which bounds its memory.
_LINKS = 1 << 20


@only_results_stay
def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``): the smallest node that it reaches.

    Tasks first contract the links that they read, so that few steps are left. Each step
    links a node to the smallest neighbour of its smaller neighbours, and these to each
    other, which halves distances. No step lists the pairs of a group.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while True:
        links = written(links.filter("a > b").mapInArrow(_contracted, "a long, b long"), "links")
        # The smaller end of a link is its own neighbour, so it stands out if it has a smaller one.
        ends = links.unionAll(links.select("b", F.col("b").alias("low")))
        nodes = written(ends.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"), F.max("b").alias("other")), "nodes")
        if nodes.filter("component != other").isEmpty():
            return nodes.drop("other")
        far = written(links.join(nodes, links["b"] == nodes["node"]).select("a", F.col("component").alias("b")), "links")
        least = far.groupBy("a").agg(F.min("b").alias("low"))
        near = far.join(least, "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = near.unionAll(least.select("a", F.col("low").alias("b"))).distinct()


def _contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect the same nodes, each to the smallest one that a stretch of links reaches."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.num_rows
        if size >= _LINKS:
            yield _stars(waiting)
            waiting, size = [], 0
    if size:
        yield _stars(waiting)


def _stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    ends = [np.concatenate([batch[side].to_numpy() for batch in batches]) for side in "ab"]
    nodes, at = np.unique(np.concatenate(ends), return_inverse=True)
    one, other = np.split(at, 2)
    low = np.arange(len(nodes))
    while (low[one] != low[other]).any():
        least = np.minimum(low[one], low[other])
        for side in (one, other):
            np.minimum.at(low, low[side], least)
        while (low != low[low]).any():
            low = low[low]
    linked = low != np.arange(len(nodes))
    return pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[low[linked]])], ["a", "b"])
