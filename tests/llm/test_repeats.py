"""Substring deduplication against a brute-force version."""

import random
import re

import pytest

from receivables.llm.passages import remove_repeated_passages
from receivables.llm.suffixes import remove_repeated_bytes
from receivables.llm.words import WORD


def brute(units_of, rows, length):
    """Units covered by a window that occurs earlier, by document."""
    seen, gone = set(), {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        units, covered = units_of(text), set()
        for start in range(len(units) - length + 1):
            window = tuple(units[start : start + length])
            if window in seen:
                covered.update(range(start, start + length))
            seen.add(window)
        gone[doc_id] = (units, covered)
    return gone


@pytest.fixture(scope="module")
def rows():
    """Invented texts: random words with shared passages, copies, edits, repeats and odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 6)))
    passages = [" ".join(word() for _ in range(n)) for n in (8, 20, 33, 70)]
    texts = [None, "", " \n ", "a", "x" * 700, "a b " * 300, "x" * 150]
    for _ in range(150):
        parts = [" ".join(word() for _ in range(rng.randint(0, 60)))]
        for _ in range(rng.randint(0, 4)):
            parts += [rng.choice(passages), " ".join(word() for _ in range(rng.randint(0, 5)))]
        texts.append(rng.choice([" ", "\n", "  "]).join(parts))
    texts += texts[10:30]
    for text in texts[30:50]:
        at = rng.randrange(len(text) + 1)
        texts.append(text[:at] + "Z" + text[at:])
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("length", [7, 100])
def test_bytes(spark, rows, length):
    got = {r.doc_id: r for r in remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), length).collect()}
    assert len(got) == len(rows)
    for doc_id, (units, covered) in brute(lambda t: (t or "").encode(), rows, length).items():
        row = got[doc_id]
        assert (row.n_bytes, row.n_removed) == (len(units), len(covered))
        assert row.n_spans == sum(x - 1 not in covered for x in covered)
        assert bytes(row.kept) == bytes(b for i, b in enumerate(units) if i not in covered)


@pytest.mark.parametrize("length", [3, 20])
def test_words(spark, rows, length):
    got = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), length).collect()}
    assert len(got) == len(rows)
    for doc_id, (units, covered) in brute(lambda t: re.findall(WORD, t or ""), rows, length).items():
        assert (got[doc_id].n_words, got[doc_id].n_removed) == (len(units), len(covered))
        assert got[doc_id].kept == " ".join(w for i, w in enumerate(units) if i not in covered)


def test_repeated_rows_null_ids_and_extra_columns(spark):
    text = "one two three four five"
    rows = [(1, text, 0, 0), (1, text, 0, 0), (None, text, 1, 1), (2, text, 0, 0), (2, "six", 0, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int, removed int")
    got = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in remove_repeated_passages(docs, 4).collect())
    assert got == [(0, 5, 0), (1, 5, 5), (1, 5, 5), (2, 1, 0), (2, 5, 5)]
    alone = spark.createDataFrame([rows[0], rows[1]], docs.schema)
    assert [r.n_removed for r in remove_repeated_bytes(alone, 10).collect()] == [0, 0]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_bytes(empty).count() == remove_repeated_passages(empty).count() == 0
