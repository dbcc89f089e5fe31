"""Ready-to-run jobs on a folder of corpus tables: ``documents.parquet`` and what else a job names.

Every job takes ``(spark, folder)``, runs one operator with production settings
over the whole table, and returns a compact digest of its result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receivables.llm import divergence, filter_audit, identifiers, language, lengths, licences, mixing, passages, rules, similar, suffixes, tiling, word_encoding
from receivables.llm.tables import read, written


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold an item of ``benchmark.parquet``, with the item and how much of it they hold."""
    return tiling.contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark")).drop("copy")


def repeated_byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, what removing repeated 100-byte strings leaves of its text."""
    kept = suffixes.remove_repeated_bytes(read(spark, folder, "documents"))
    return kept.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def personal_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, counts of identifiers in a fixed format, a digest of their places, and the places of all
    identifiers as ``kind:start:end``, in the order of ``identifiers.KINDS`` and then of the text."""
    found = identifiers.find_identifiers(read(spark, folder, "documents"))
    names = F.array(*map(F.lit, identifiers.KINDS))
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))))
    known = F.filter("spans", lambda s: s["known"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["known"] & (s["kind"] == kind))).cast("long")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{name}") for kind, name in enumerate(identifiers.KINDS)), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words the mix of all sources takes, and its source's size and target."""
    sizes = written(mixing.sized(read(spark, folder, "documents").select("doc_id", "text", "source")).drop("text"), "sizes")
    mix = mixing.copies(sizes, mixing.mix_plan(sizes))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the facts behind the quality rules, and whether it and its host pass."""
    rated = written(rules.measured(read(spark, folder, "documents")).select("doc_id", "source", "rules"), "rules")
    return rules.judged(rated).select("doc_id", "rules.*", "kept")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its number of 3-word shingles and the group of documents that links of 90% similarity connect."""
    return similar.near_duplicates(read(spark, folder, "documents"), n=3, percent=90).drop("copy")


def token_lengths(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """For each length in tokens that occurs, what a context limit of that length keeps of the corpus.

    ``vocabulary`` is a file of byte-level ranks; by default the multilingual one in the folder ``TOKENIZER_DIR``.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return lengths.length_histogram(lengths.encoded_lengths(read(spark, folder, "documents"), vocabulary))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much better a model of the good documents in ``labels.parquet`` predicts it than one of all."""
    good = read(spark, folder, "labels").filter("quality = 1 AND coalesce(toxic, 0) = 0")
    return language.cross_entropy_difference(read(spark, folder, "documents"), good)


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in documents: where, which licence, and how the wording differs from the usual one."""
    return licences.find_notices(read(spark, folder, "documents"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, what removing repeated 20-word passages leaves of its text."""
    kept = passages.remove_repeated_passages(read(spark, folder, "documents"))
    return kept.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Per language, order of the quality filters and step: what the filter removes, and what others had removed already."""
    counts = filter_audit.failure_counts(filter_audit.measured(read(spark, folder, "documents")), read(spark, folder, "labels"))
    columns = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    return filter_audit.interactions(counts).select(*columns)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Per language and source, how far every other source is in its use of words, and the terms that it overuses."""
    return divergence.source_divergence(read(spark, folder, "documents"))


def word_encodings(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Per document, how many ids its words have, and digests of the ids and of the text decoded from them.

    ``vocabulary`` is a tokenizer file; by default the one with word ends in the folder ``TOKENIZER_DIR``.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    decoded = word_encoding.decode(word_encoding.encode(read(spark, folder, "documents"), vocabulary), vocabulary)
    n_tokens = (F.length("ids") / 4).cast("long").alias("n_tokens")
    return decoded.select("doc_id", n_tokens, F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
