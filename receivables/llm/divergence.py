"""How much the sources of a language differ in their use of words, and by which terms each stands out.

Documents become exact sparse term vectors, and those of a source are summed. A
term's weight in a source is its smoothed share there, in billionths, rounded
down to whole numbers, so every run and every split of the work gives the same
result. Two sources differ by the sum of the differences of all weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from receivables.llm.tables import written
from receivables.llm.words import slices, utf8

# A term is a run of ASCII letters, put into lower case, and of characters beyond ASCII. Other bytes become 0.
TERM_BYTES = np.array([ord(chr(byte).lower()) if chr(byte).isalpha() else 0 for byte in range(0x80)] + [*range(0x80, 0x100)], np.uint8)
MIN_DOCUMENTS = 30
TOP_TERMS = 50

SCALE = 1_000_000_000
SMOOTHING = 5

# A task compares all sources of a language over this many terms, and fewer where there are very many sources.
BLOCK_TERMS = 2048
BLOCK_WEIGHTS = 1 << 22


def term_lists(documents: DataFrame) -> DataFrame:
    """``lang``, ``source`` and the ``tokens`` of each whole text: its terms, each after its language and a space."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = utf8(batch["text"])
            mapped = TERM_BYTES[data]
            inside = mapped > 0
            apart = np.ones(len(data) + 1, bool)
            apart[1:] = ~inside
            apart[offsets] = True
            starts = np.flatnonzero(apart[:-1] & inside)
            first = np.searchsorted(starts, offsets).astype(np.int32)
            # Without the bytes between them, terms follow one another.
            places = np.append(np.cumsum(inside, dtype=np.int32)[starts] - 1, inside.sum()).astype(np.int32)
            terms = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(places), pa.py_buffer(mapped[inside])])
            langs = batch["lang"].take(pa.array(np.repeat(np.arange(len(batch)), np.diff(first))))
            tokens = pa.ListArray.from_arrays(pa.array(first), pc.binary_join_element_wise(langs, terms, " "))
            yield pa.RecordBatch.from_arrays([batch["lang"], batch["source"], tokens], names=["lang", "source", "tokens"])

    lang, source = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source"))
    return documents.select(lang, source, "text").mapInArrow(split, "lang string, source string, tokens array<string>")


def source_term_counts(documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> tuple[DataFrame, DataFrame]:
    """Occurrences of each kept term in each source of a language, and the kept terms.

    A term is kept in a language if at least ``min_documents`` of its documents have
    it. Terms carry their language, so one vocabulary serves all languages: the first
    table has ``lang``, ``source``, ``index`` and ``count`` (above 0), the second
    ``index``, ``lang`` and ``term``. Null texts, languages and sources are empty.
    The vocabulary passes through Spark's driver, so raise ``min_documents`` with the corpus.
    """
    tokens = term_lists(documents)
    vectorizer = CountVectorizer(inputCol="tokens", outputCol="vector", minDF=float(min_documents), vocabSize=2**31 - 1)
    model = vectorizer.fit(tokens)
    # A term has no space, so the last one divides it from its language.
    names = [token.rsplit(" ", 1) for token in model.vocabulary]
    vocabulary = documents.sparkSession.createDataFrame(
        pa.table({"index": pa.array(range(len(names)), pa.int32()), "lang": pa.array([n[0] for n in names], pa.string()), "term": pa.array([n[1] for n in names], pa.string())})
    )
    vector = F.unwrap_udt("vector")
    entries = model.transform(tokens).select("lang", "source", F.inline(F.arrays_zip(vector["indices"].alias("index"), vector["values"].alias("value"))))
    return entries.groupBy("lang", "source", "index").agg(F.sum(F.col("value").cast("long")).alias("count")), vocabulary


def _weight(count: Column | str, total: Column | str, terms: Column | str) -> Column:
    """The smoothed share of a term in billionths, from its count, that of all terms, and the number of terms."""
    count, total, terms = (F.col(c) if isinstance(c, str) else c for c in (count, total, terms))
    scaled = (count + SMOOTHING).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return 1 + F.call_function("div", scaled, (total + SMOOTHING * terms).cast("decimal(20,0)")).cast("long")


def _compare(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of weight differences between all sources, over the terms of one block.

    A source comes with its entries and, without an index, the weight of all terms that it lacks.
    """
    block = pa.Table.from_batches(blocks)
    lang, (source, index, weight) = block["lang"][0], (block[c].to_numpy() for c in ("source_no", "index", "weight"))
    lacks = index < 0
    sources = np.sort(source[lacks])
    weights = np.empty((len(sources), len(terms := np.unique(index[~lacks]))), np.int64)
    weights[np.searchsorted(sources, source[lacks])] = weight[lacks][:, None]
    weights[np.searchsorted(sources, source[~lacks]), np.searchsorted(terms, index[~lacks])] = weight[~lacks]
    for i in range(len(sources) - 1):
        apart = np.abs(weights[i + 1 :] - weights[i]).sum(axis=1)
        columns = [pa.array([lang.as_py()] * len(apart), pa.string()), np.full(len(apart), sources[i], np.int32), sources[i + 1 :].astype(np.int32), apart]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["lang", "one", "other", "value"])


def source_divergence(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language, and the terms that each source overuses.

    Columns: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` from 1. In part
    ``pair`` the item is every other source of the language, the most distant first. In
    part ``term`` it is a term that weighs more in the source than in its language,
    with the difference, up to ``top_terms``. Sources without any term are compared
    too. A language with one source has no pairs, and an empty table no rows.
    """
    counts, vocabulary = source_term_counts(documents, min_documents)
    counts = written(counts, "term-counts")
    lang, source = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source"))
    kept = vocabulary.groupBy("lang").agg(F.count("*").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    one_lang = Window.partitionBy("lang")
    sources = written(
        documents.select(lang, source).distinct()
        .join(totals, ["lang", "source"], "left")
        .join(kept, "lang", "left")
        .fillna(0, ["total", "terms"])
        .withColumn("source_no", F.row_number().over(one_lang.orderBy("source")))
        .withColumn("lang_total", F.sum("total").over(one_lang))
        .withColumn("sources", F.count("*").over(one_lang)),
        "sources",
    )
    weighed = counts.join(sources, ["lang", "source"]).withColumn("weight", _weight("count", "total", "terms"))

    size = F.greatest(F.lit(1), F.least(F.lit(BLOCK_TERMS), F.floor(F.lit(BLOCK_WEIGHTS) / F.col("sources"))))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("terms") / size)).cast("int")
    absent = F.when(F.col("terms") > 0, _weight(F.lit(0), "total", F.greatest("terms", F.lit(1)))).otherwise(0)
    entries = weighed.select("lang", F.pmod("index", blocks).alias("block"), "source_no", "index", "weight").unionByName(
        sources.select("lang", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), "source_no", F.lit(-1).alias("index"), absent.alias("weight"))
    )
    apart = entries.groupBy("lang", "block").applyInArrow(_compare, "lang string, one int, other int, value long")
    apart = apart.groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    both = apart.select("lang", F.inline(F.array(
        F.struct(F.col("one").alias("source_no"), F.col("other").alias("item_no"), "value"), F.struct(F.col("other").alias("source_no"), F.col("one").alias("item_no"), "value"),
    )))
    names = sources.select("lang", "source_no", "source")
    pairs = both.join(names, ["lang", "source_no"]).join(
        names.select("lang", F.col("source_no").alias("item_no"), F.col("source").alias("item")), ["lang", "item_no"]
    ).select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    in_lang = F.sum("count").over(Window.partitionBy("index"))
    over = F.col("weight") - _weight(in_lang, "lang_total", "terms")
    terms = weighed.withColumn("value", over).where("value > 0").join(vocabulary.select("index", "term"), "index").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value"
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item"))
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top_terms))
