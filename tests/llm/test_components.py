"""Connected components against a walk over the links."""

import random

import pytest

from receivables.llm import components as module


@pytest.mark.parametrize("size", [1 << 20, 50])
def test_chains_stars_and_random_links(spark, monkeypatch, size):
    """Also where tasks contract few links at a time, so that several steps are needed."""
    monkeypatch.setattr(module, "_LINKS", size)
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(0, 300)] + [(1000, 1001 + i) for i in range(200)] + [(7, 7), (2000, 2000)]
    links += [(rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(250)]
    links += [(-5, 300), (5000, 5001), (5001, 5000)]
    rng.shuffle(links)
    neighbours = {}
    for a, b in links:
        if a != b:
            neighbours.setdefault(a, set()).add(b)
            neighbours.setdefault(b, set()).add(a)
    want = {}
    for start in sorted(neighbours):
        waiting = [start]
        while waiting:
            if (node := waiting.pop()) not in want:
                want[node] = start
                waiting += neighbours[node]
    got = module.components(spark.createDataFrame(links, "a long, b long").repartition(9)).collect()
    assert {r.node: r.component for r in got} == want
    assert len(got) == len(want)


def test_no_links(spark):
    assert module.components(spark.createDataFrame([], "a long, b long")).isEmpty()
