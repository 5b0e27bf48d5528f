"""Keep or reject documents by plain text counts and a hashed n-gram likelihood ratio.

Words and word pairs are hashed into a fixed number of slots. Two multinomials over the
slots, one of trusted documents and one of the raw corpus, give each document a mean log
ratio per n-gram; a document is kept from a fixed threshold on. Everything is built from
SQL functions, so no text leaves the JVM.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcheck.session import read_table

SLOTS = 1 << 14
# Up to this many ids of trusted documents are broadcast; with more, Spark joins by a shuffle.
BROADCAST_IDS = 1_000_000
# Mean log ratio, in nats, below which a document reads unlike the trusted ones.
LEAST_RATIO = -0.15

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SPACES = " \\t\\n\\u000b\\u000c\\r"


# Runs of characters other than ASCII white space; null has none.
_WORDS = """
    CASE WHEN trim(BOTH {spaces} FROM coalesce({text}, '')) = '' THEN CAST(array() AS array<string>)
         ELSE split(trim(BOTH {spaces} FROM {text}), '[ \\\\t-\\\\r]+') END"""

# Each window of three words as one number: its hash and, in the low digits, its place.
_WINDOWS = """
    sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)), (w, i) ->
        (xxhash64(w, words[i + 1], words[i + 2]) & -span) | i))"""

# Places of windows whose hash a neighbour in sorted order shares.
_REPEATED = """
    sort_array(transform(filter(windows, (x, i) ->
        (x ^ get(windows, i - 1)) BETWEEN 0 AND span - 1
        OR (x ^ get(windows, i + 1)) BETWEEN 0 AND span - 1), x -> x & (span - 1)))"""

# Slots of all words and of all pairs; the last word stands alone in its pair.
_SLOTS = f"""
    concat(transform(words, w -> CAST(xxhash64(w) & {SLOTS - 1} AS int)),
           transform(words, (w, i) -> CAST(xxhash64(w, get(words, i + 1)) & {SLOTS - 1} AS int)))"""


def _split(docs: DataFrame, text: str) -> DataFrame:
    return docs.withColumn("words", F.expr(_WORDS.format(spaces=f"'{_SPACES}'", text=text)))


def text_counts(docs: DataFrame) -> DataFrame:
    """Counts over column ``text`` of ``docs``, beside its other columns and ``words``.

    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier
    one) and ``n_repeat_words`` (words in three-word windows that the text has twice).
    """
    split = _split(docs, "text").withColumn(
        "span", F.expr("CAST(pow(2, ceil(log2(greatest(size(words), 2)))) AS long)"))
    windows = split.withColumn("windows", F.expr(_WINDOWS)).withColumn("repeated", F.expr(_REPEATED))
    lines = windows.withColumn("lines", F.expr(
        "filter(split(coalesce(text, ''), '\\n'), x -> x RLIKE '[^ \\\\t-\\\\r]')"))
    return lines.selectExpr(
        *docs.columns, "words", "CAST(size(words) AS long) AS n_words",
        "CAST(char_length(array_join(words, '')) AS long) AS word_chars",
        "CAST(regexp_count(coalesce(text, ''), '[#*$%&|<>]') AS long) AS n_symbols",
        "CAST(size(lines) - size(array_distinct(lines)) AS long) AS n_dup_lines",
        "aggregate(transform(repeated, (x, i) -> least(3L, coalesce(get(repeated, i + 1) - x, 3L))),"
        " 0L, (a, x) -> a + x) AS n_repeat_words")


def slot_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Log ratio of each slot's share in trusted documents to its share in all.

    ``docs`` has ``id`` and ``text``, ``trusted`` has ``id``. Shares are smoothed by one
    n-gram a slot; without trusted documents all ratios are 0.
    """
    marked = trusted.select("id").distinct().withColumn("trusted", F.lit(1))
    if marked.count() <= BROADCAST_IDS:
        marked = F.broadcast(marked)
    # An outer explode: for a plain one the optimiser would filter on the whole expression.
    grams = _split(docs, "text").select("id", F.expr(_SLOTS).alias("slots")).join(
        marked, "id", "left").select("trusted", F.explode_outer("slots").alias("slot"))
    counts = {r.slot: (r.target or 0, r.every) for r in grams.groupBy("slot").agg(
        F.sum("trusted").alias("target"), F.count("slot").alias("every")).collect()}
    target = sum(t for t, _ in counts.values())
    if not target:
        return [0.0] * SLOTS
    every = sum(n for _, n in counts.values())
    shift = math.log((every + SLOTS) / (target + SLOTS))
    return [math.log((t + 1) / (n + 1)) + shift
            for t, n in (counts.get(i, (0, 0)) for i in range(SLOTS))]


def judge(docs: DataFrame, trusted: DataFrame, text: str = "text", doc_id: str = "doc_id",
          out: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``out``, in place of any column of that name.

    It holds ``n_words``, the counts of :func:`text_counts`, ``ratio`` (mean log likelihood
    ratio), ``base_failed`` (too few words, or too many in repeated windows) and ``kept``.
    ``trusted`` has a column ``doc_id``. Null and empty texts have no words, a null ratio,
    and are rejected. Repeated rows are judged alike.
    """
    ratios = slot_ratios(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")),
                         trusted.select(F.col(doc_id).alias("id")))
    rows = docs.drop(out).select(F.struct("*").alias("row"), F.col(text).alias("text"))
    model = F.lit(np.array(ratios))
    counted = text_counts(rows).withColumn("slots", F.expr(_SLOTS)).withColumn(
        "total", F.aggregate("slots", F.lit(0.0), lambda a, s: a + F.get(model, s)))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    ratio = F.when(F.col("n_words") > 0, F.col("total") / F.size("slots"))
    verdict = F.struct(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", ratio.alias("ratio"),
        failed.alias("base_failed"),
        (~failed & (F.coalesce(ratio, F.lit(0.0)) >= LEAST_RATIO)).alias("kept"))
    # One row each; a caller's filter on the verdict then stays above it. Moved below, it
    # would split the text anew for every word.
    return counted.select("row.*", F.explode_outer(F.array(verdict)).alias(out))


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents labelled as good and not toxic."""
    return read_table(spark, tables_dir, "labels").where("quality = 1 AND toxic = 0").select("doc_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts of every document, and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    judged = judge(docs, trusted_documents(spark, tables_dir))
    return judged.select("doc_id", "quality.*")
