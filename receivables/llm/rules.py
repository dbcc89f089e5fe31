"""Quality rules for documents and their hosts, in DataFrame expressions only.

A document fails when it is very short or mostly repeats itself. Failures are
then counted for each host. A host's failure rate is shrunk towards the rate of
all hosts with a beta prior fitted to them, so that a few bad pages don't
condemn a small host; a host whose shrunk rate is too high takes its other
documents down with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receivables.llm.words import WORD
from receivables.operators.joins import broadcast_if_small

SYMBOLS, WHITE = "#*$%&|<>", " \t\n\x0b\f\r"
WINDOW = 8


def measured(documents: DataFrame, fewest_words: int = 20, most_repeated: int = 30) -> DataFrame:
    """``documents`` with a struct column ``rules``, which replaces any of that name.

    It holds ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in 8-word windows found more than once in the text)
    and ``base_failed``: fewer than ``fewest_words`` words, or more than
    ``most_repeated`` per cent of them repeated. A null text has no words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.length(F.translate(line, WHITE, "")) > 0)
    facts = _bind(
        F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda word: F.xxhash64(word)),
        lambda words: F.struct(F.size(words).cast("long").alias("n_words"), _repeated(words).alias("n_repeat_words")),
    )
    failed = (F.col("rules.n_words") < fewest_words) | (F.col("rules.n_repeat_words") * 100 > F.col("rules.n_words") * most_repeated)
    return documents.withColumn("rules", facts).withColumn(
        "rules",
        F.struct(
            "rules.n_words",
            F.length(F.translate(text, WHITE, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            "rules.n_repeat_words",
            failed.alias("base_failed"),
        ),
    )


def judged(rated: DataFrame, highest_rate: float = 0.5) -> DataFrame:
    """The rows of :func:`measured` with ``kept``: neither the document nor its host (``source``) fails.

    A null source is a host of its own. ``rated`` is read twice: write it first.
    """
    hosts = rated.groupBy("source").agg(
        F.count("*").alias("pages"), F.sum(F.col("rules.base_failed").cast("long")).alias("failures")
    )
    rate = F.col("failures") / F.col("pages")
    all_hosts = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("variance"), F.avg(1 / F.col("pages")).alias("noise")).first()
    mean = all_hosts["mean"] or 0.0
    spread = mean * (1 - mean)
    between = (all_hosts["variance"] or 0.0) - spread * (all_hosts["noise"] or 0.0)  # without the hosts' sampling noise
    prior = max(spread / between - 1, 0.0) if between > 0 else None
    shrunk = F.lit(mean) if prior is None else (F.col("failures") + mean * prior) / (F.col("pages") + prior)
    verdicts = broadcast_if_small(hosts.select(F.col("source").alias("host"), (shrunk <= highest_rate).alias("host_kept")))
    return (
        rated.join(verdicts, F.col("source").eqNullSafe(F.col("host")))
        .withColumn("kept", ~F.col("rules.base_failed") & F.col("host_kept"))
        .drop("host", "host_kept")
    )


def _bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated(words: Column) -> Column:
    """How many words lie in a window whose hash occurs more than once."""
    windows = F.when(
        F.size(words) >= WINDOW,
        F.transform(
            F.sequence(F.lit(0), F.size(words) - WINDOW),
            lambda i: F.xxhash64(*(F.get(words, i + step) for step in range(WINDOW))),
        ),
    ).otherwise(F.array().cast("array<long>"))
    return _bind(
        windows,
        lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(
            _bind(F.sort_array(F.transform(found, lambda x, i: F.struct(x.alias("x"), i.alias("i")))), _covered)
        ),
    ).cast("long")


def _covered(order: Column) -> Column:
    """Words under the repeated windows; ``order`` holds (hash, start), sorted."""
    twice = F.filter(
        order,
        lambda one, i: F.coalesce(F.get(order, i - 1)["x"] == one["x"], F.lit(False))
        | F.coalesce(F.get(order, i + 1)["x"] == one["x"], F.lit(False)),
    )
    return _bind(
        F.sort_array(F.transform(twice, lambda one: one["i"])),
        lambda starts: F.aggregate(
            F.transform(starts, lambda x, i: F.least(F.coalesce(F.get(starts, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0),
            lambda total, step: total + step,
        ),
    )
