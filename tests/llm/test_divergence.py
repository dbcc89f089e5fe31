"""Distances between sources and their terms against plain counting, on invented texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from receivables.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, total int, index string"


def plain(rows, least, top):
    """The whole result by dictionaries."""
    found, having, out = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        found[lang or "", source or ""].update(terms)
        having[lang or ""].update(set(terms))
    for lang in having:
        kept = [t for t, n in having[lang].items() if n >= least]
        sources = {s: c for (l, s), c in found.items() if l == lang}
        everything = sum(sources.values(), Counter())

        def weights(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p, q = {s: weights(c) for s, c in sources.items()}, weights(everything)
        for s in sources:
            pairs = [(sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(p[s][t] - q[t], t) for t in kept if sources[s][t] and p[s][t] > q[t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
                items.sort(key=lambda x: (-x[0], x[1].encode()))
                out |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(items[:limit])}
    return out


@pytest.mark.parametrize("block", [2048, 3])
def test_divergence_against_plain_counting(spark, monkeypatch, block):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block)
    rng = random.Random(3)
    words = ["the", "The", "été", "Été", "𝄞a", "x-y", "a\x00b", "don't", "I", "rare", "1st", "ß", "ſ", "\xa0", "İ", "z" * 5000]
    rows = [
        (i, rng.choice([" ", "\n"]).join(rng.choices(words, range(1, 17), k=rng.randint(0, 30))), rng.choice(["en", "de", None, "", "l 1"]), rng.choice("abc") * rng.randint(0, 2) or None, 1, "x")
        for i in range(160)
    ]
    rows += [(1000, None, "en", "silent", 1, "x"), (1001, "1 2 3", "tiny", "s", 1, "x"), (1002, "alone", "tiny", "t", 1, "x"), rows[0], rows[0]]
    got = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA), min_documents=4, top_terms=5)
    assert got.count() == len(expected := plain(rows, 4, 5))
    assert set(map(tuple, got.select("lang", "source", "part", "item", "value", "rank").collect())) == expected


def test_without_terms_or_rows(spark):
    few = spark.createDataFrame([(1, "a b", "en", "x", 1, ""), (2, None, "en", "y", 1, "")], SCHEMA)
    assert {tuple(r) for r in divergence.source_divergence(few).collect()} == {("en", "x", "pair", "y", 0, 1), ("en", "y", "pair", "x", 0, 1)}
    assert divergence.source_divergence(few.limit(0)).count() == 0
