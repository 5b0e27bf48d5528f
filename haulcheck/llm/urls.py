"""Allow or block pages by their URL: listed rules first, then gradient-boosted trees.

The trees see only what the URL's text gives: length, depth, digit ratio, entropy, number of
parameters and how often labelled URLs with the same host suffix are blocked. Where the rules
gave the labels, a suffix with one label only repeats its rule, so it counts as unknown.
Everything runs on SQL functions and Spark's own learner.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcheck.session import checkpoint_root, read_table

# Labelled URLs that the trees are trained on: those with the smallest hash. Suffixes are
# counted on all labelled URLs.
TRAINING_URLS = 20_000
# Up to this many suffixes are broadcast; beyond it URLs are shuffled to them.
BROADCAST_SUFFIXES = 100_000
TREES = 10
DEPTH = 4

FEATURES = ["length", "depth", "digit_ratio", "entropy", "n_params", "suffix_share", "suffix_blocked"]
# A suffix's share of the labels tells suffixes apart, and with them the rules that gave the labels.
RULED_FEATURES = [name for name in FEATURES if name != "suffix_share"]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"),
         Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty for a null URL or one without ``://``."""
    # (?s): the scheme may be anything, line breaks too; the first :// counts.
    pattern = "(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return (F.translate(F.regexp_extract(text, pattern, 1), _UPPER, _LOWER),
            F.regexp_extract(text, pattern, 2))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` (host and path) and ``verdict``."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _features(urls: DataFrame) -> DataFrame:
    """Lexical features of columns ``url``, ``host`` and ``path``, as doubles."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.char_length(url), F.lit(1))
    shares = F.transform(F.array_distinct(F.split(url, "")), lambda c: (
        F.char_length(url) - F.char_length(F.replace(url, c, F.lit("")))) / size)
    return urls.select(
        "*", F.char_length(url).cast("double").alias("length"),
        F.regexp_count("path", F.lit("/[^/]")).cast("double").alias("depth"),
        (F.regexp_count(url, F.lit("[0-9]")) / size).alias("digit_ratio"),
        F.aggregate(shares, F.lit(0.0), lambda a, p: a - F.when(p > 0, p * F.log2(p)).otherwise(0.0)).alias(
            "entropy"),
        F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double").alias("n_params"),
        _suffix().alias("suffix"))


def _suffix() -> Column:
    return F.substring_index("host", ".", -2)


def _with_suffixes(features: DataFrame, suffixes: DataFrame) -> DataFrame:
    return features.join(suffixes, "suffix", "left").fillna(
        {"suffix_share": 0.0, "suffix_blocked": 0.5})


def _assembler(ruled: bool) -> VectorAssembler:
    return VectorAssembler(inputCols=RULED_FEATURES if ruled else FEATURES, outputCol="features")


def train(labelled: DataFrame, ruled: bool = False):
    """Fit trees to ``url``, ``host``, ``path`` and ``blocked`` (0 or 1).

    ``ruled`` says that rules on hosts gave the labels: then only suffixes with both count.

    Returns the model and the suffix statistics, or the only label there is and ``None``:
    then there is nothing to tell apart. Without labels, that is 0.
    """
    checkpoint_root(labelled.sparkSession)
    labelled = labelled.dropDuplicates(["url"])
    sample = _features(labelled.orderBy(F.xxhash64("url"), "url").limit(TRAINING_URLS)).checkpoint()
    kinds = [r.blocked for r in sample.select("blocked").distinct().collect()]
    if len(kinds) < 2:
        return next(iter(kinds), 0), None
    counts = labelled.groupBy(_suffix().alias("suffix")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("blocked").alias("n_blocked"),
        F.min("blocked").alias("least"), F.max("blocked").alias("most")).checkpoint()
    n_suffixes, total = counts.agg(F.count(F.lit(1)), F.sum("n")).first()
    suffixes = counts.where(F.lit(not ruled) | (F.col("least") < F.col("most"))).select(
        "suffix", (F.col("n") / total).alias("suffix_share"),
        ((F.col("n_blocked") + 1) / (F.col("n") + 2)).alias("suffix_blocked"))
    if n_suffixes <= BROADCAST_SUFFIXES:
        suffixes = F.broadcast(suffixes)
    rows = _assembler(ruled).transform(
        _with_suffixes(sample, suffixes)).select("features", F.col("blocked").cast("double")).coalesce(
        2).checkpoint()
    return GBTClassifier(labelCol="blocked", maxIter=TREES, maxDepth=DEPTH, seed=7).fit(rows), suffixes


def judge_urls(pages: DataFrame, url: str = "url", rules: tuple[Rule, ...] = RULES,
               labelled: DataFrame | None = None, out: str = "judged") -> DataFrame:
    """``pages`` with a struct column ``out``, in place of any column of that name.

    It holds ``host``, ``path``, ``rule`` (null where none fits) and ``verdict``, ``allow`` or
    ``block``: the longest fitting rule's, else the trees'. ``labelled`` has ``url`` and
    ``blocked``; without it, the trees learn from the URLs that the rules decide. Null, empty
    and repeated URLs are judged like others.
    """
    def parts(df: DataFrame) -> DataFrame:
        host, path = host_and_path(F.col("url"))
        return df.withColumns({"host": host, "path": path})

    rows = parts(pages.drop(out).select(F.struct("*").alias("row"), F.col(url).alias("url")))
    rows = rows.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    if labelled is None:
        known = rows.where("fit IS NOT NULL").select(
            "url", "host", "path", (F.col("fit.verdict") == "block").cast("int").alias("blocked"))
    else:
        known = parts(labelled.select("url", F.col("blocked").cast("int").alias("blocked")))
    model, suffixes = train(known, labelled is None)
    if suffixes is None:
        scored = rows.withColumn("prediction", F.lit(float(model)))
    else:
        scored = model.transform(_assembler(labelled is None).transform(
            _with_suffixes(_features(rows), suffixes)))
    learned = F.when(F.col("prediction") > 0.5, "block").otherwise("allow")
    return scored.select("row.*", F.struct(
        "host", "path", "fit.rule", F.coalesce("fit.verdict", learned).alias("verdict")).alias(out))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url")).select(
        "page_id", "judged.*")
