"""The Jaccard join against a comparison of all pairs, on invented texts."""

import random
import re
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from receivables.llm import tables
from receivables.llm.similar import _by_size, _common, _prefixes, near_duplicates, without_near_duplicates
from receivables.llm.tables import keyed
from receivables.llm.words import WORD
from receivables.session import new_work_dir


def brute(rows, n, percent):
    sets = {}
    for doc_id, text in rows:
        found = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(found[i : i + n]) for i in range(max(1, len(found) - n + 1))} if found else set()
    group = {doc_id: doc_id for doc_id in sets}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {doc_id: (len(sets[doc_id]), root(doc_id)) for doc_id in sets}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    word = lambda: rng.choice("abcdefghij") + rng.choice("klmnopqrst") * rng.randint(1, 3)
    shared = [word() for _ in range(40)]
    texts = [None, "", "  ", "one", "ONE", "one two", "one two", "\none  two"]
    for size in (6, 25, 60, 200):
        base = [word() for _ in range(size)]
        for _ in range(40):
            copy = list(base)
            for _ in range(rng.randint(0, size // 12)):
                copy[rng.randrange(size)] = word()
            texts.append(" ".join(copy))
    texts += [" ".join([word() for _ in range(30)] + shared) for _ in range(60)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_same_components_as_all_pairs(spark, rows, n, percent):
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), n, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute(rows, n, percent)
    assert len(got) == len(rows)


def test_variants_of_one_text_around_the_threshold(spark):
    """Changed, dropped and added words, and a passage that half of the variants add."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    base, passage, texts = [word() for _ in range(150)], [word() for _ in range(8)], []
    for i in range(400):
        copy = list(texts[rng.randrange(i)]) if i % 4 == 3 else list(base)
        for _ in range(rng.randint(0, 9)):
            at = rng.randrange(len(copy))
            copy[at : at + 1] = ([word()], [], [copy[at], word()])[i % 3 if i % 5 else rng.randrange(3)]
        texts.append(copy + passage if i % 2 else copy)
    rows = list(enumerate(map(" ".join, texts)))
    for n, percent in ((3, 90), (5, 80)):
        got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), n, percent).collect()
        want = brute(rows, n, percent)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
        assert 10 < len({component for _, component in want.values()}) < 390


def test_one_row_of_each_group_stays(spark):
    text = "a b c d e f g"
    rows = [(3, text, 1), (3, text, 1), (5, text.upper(), 2), (7, None, 3), (8, None, 4), (None, text, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, copy int")
    assert sorted((r.doc_id, r.copy) for r in without_near_duplicates(docs).collect()) == [(3, 1), (7, 3), (8, 4)]
    assert without_near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("percent", [80, 90, 100])
def test_sets_that_can_link_by_size_meet_in_a_band(spark, percent):
    members = spark.range(1, 3001).selectExpr("7L AS element", "struct(id AS set, id AS n_shingles) AS member")
    bands = {}
    for row in _by_size(members, percent).collect():
        bands.setdefault(row.member.n_shingles, set()).add(row.element)
    assert all(bands[size] & bands[min(3000, size * 100 // percent)] for size in range(3000 * percent // 100, 0, -1))
    assert not bands[10] & bands[3000]


def test_only_tables_that_the_result_reads_stay(spark, rows, monkeypatch):
    made = []
    monkeypatch.setattr(tables, "new_work_dir", lambda *args: made.append(new_work_dir(*args)) or made[-1])
    found = near_duplicates(spark.createDataFrame(rows[:60], "doc_id long, text string"))
    stay = [path for path in made if Path(path.removeprefix("file:")).exists()]
    assert sorted(path.rsplit("/", 1)[1].split("-")[0] for path in stay) == ["members", "nodes"]
    assert found.count() == 60


def test_texts_that_share_only_usual_words_have_no_element_in_common(spark):
    """Invented texts from ten usual words, each with some words of its own."""
    rng = random.Random(5)
    texts = [" ".join(f"own{i}x{at}" if at % 9 == 0 else rng.choice("abcdefghij") for at in range(90)) for i in range(200)]
    texts = keyed(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    common, rare = _common(texts, 3)
    schema = "doc_id long, copy int, n_shingles long, set long, first array<long>, second array<long>, bins array<byte>"
    sets = texts.mapInArrow(partial(_prefixes, n=3, percent=90, common=common, rare=rare), schema)
    assert sets.select(F.explode("first").alias("element")).groupBy("element").count().filter("count > 1").isEmpty()
