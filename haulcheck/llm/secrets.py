"""Find secrets in every version of every text, scanning each content once per rule.

Texts are addressed by their SHA-256. A ledger, a Parquet folder that only grows, notes
which rule versions have seen a content and what they found. A scan takes only contents
and rules that the ledger lacks; findings are then joined back to all rows that hold the
content. A changed rule gets a new version and is run again, the others are not.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcheck import fs
from haulcheck.llm import words as W
from haulcheck.session import read_table, run_folder


class Rule(NamedTuple):
    """A pattern; matches are kept if ``group`` has ``least`` characters or more."""

    kind: str
    version: int
    pattern: str
    group: int
    least: int

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


ASSIGN = Rule("assign", 1, r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
              r"([A-Za-z0-9+/_.=-]+)", 2, 6)
ACCESS = Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 20)
HEX = Rule("hex", 1, r"[0-9a-f]+", 0, 24)
# What may stand between the lines of a key: line breaks, real or written out, and marks of
# quotes, comments and joined strings.
_GAP = r"""(?:\s|\\[nrt]|["'+>,;#*|\\])+"""
_END = r"-----END (?:[A-Z]+ )*PRIVATE KEY-----"
# The whole key goes: up to its END line, or where that is missing, as far as its body does. A
# body has headers such as DEK-Info, long runs of base64, and a last one that may be short; that
# one is alone on its line, or has digits, signs or capitals where words have none.
PRIVATE_KEY = Rule("private_key", 2, (
    rf"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----(?:(?>[^-]*(?:-(?!----)[^-]*)*){_END}"
    rf"|(?:{_GAP}[A-Z][A-Za-z]*-[A-Z][A-Za-z]*: ?[^\s\\\"']+)*(?:{_GAP}[A-Za-z0-9+/]{{20,}}={{0,2}})*"
    rf"(?:{_GAP}(?:(?<=[\r\n])[A-Za-z0-9+/]+={{0,2}}(?=\s*?(?:[\r\n]|\Z))"
    r"|(?=[A-Za-z]*(?:[0-9+/=]|[a-z][A-Z]))[A-Za-z0-9+/]+={0,2}))?)"), 0, 1)
RULES = (ASSIGN, ACCESS, HEX, PRIVATE_KEY)

LEDGER = "blob binary, rules array<string>, found array<struct<rule:string,start:long,end:long>>"


def matches(rule: Rule, text: str) -> Iterator[tuple[int, int]]:
    """Start and end, in characters, of what ``rule`` finds in ``text``."""
    pattern = rule.pattern
    run = re.fullmatch(r"(\w*)(\[\^?[^]\\[^]*\])\+", pattern)
    if rule.group == 0 and run and re.fullmatch(f"{run[2]}*", run[1]):
        # All letters before the brackets are also in them. So a run too short to count can't
        # hold a longer one: let the pattern skip it.
        pattern = f"{pattern[:-1]}{{{max(1, rule.least - len(run[1]))},}}"
    for found in re.finditer(pattern, text):
        if found.end(rule.group) - found.start(rule.group) >= rule.least:
            yield found.span()


def _scan(batches: Iterator[pa.RecordBatch], rules: dict[str, Rule]) -> Iterator[pa.RecordBatch]:
    for batch in W.slices(batches, "text"):
        found = []
        for text, names in zip(batch.column("text").to_pylist(), batch.column("rules").to_pylist()):
            found.append([{"rule": n, "start": i, "end": j}
                          for n in names for i, j in matches(rules[n], text)])
        kind = pa.list_(pa.struct([("rule", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("blob"), batch.column("rules"), pa.array(found, kind)],
            ["blob", "rules", "found"])


def _blob(text: str) -> Column:
    return F.unhex(F.sha2(F.col(text), 256))


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    if fs.exists(spark, ledger):
        return spark.read.schema(LEDGER).parquet(ledger)
    return spark.createDataFrame([], LEDGER)


def scan_unseen(docs: DataFrame, ledger: str, text: str = "text",
                rules: tuple[Rule, ...] = RULES) -> None:
    """Scan the contents in ``docs`` that some rule version hasn't seen; add to ``ledger``."""
    spark = docs.sparkSession
    seen = read_ledger(spark, ledger).groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
    names = F.array(*(F.lit(r.name) for r in rules))
    blobs = docs.select(F.col(text).alias("text"), _blob(text).alias("blob")).where(
        "text is not null").dropDuplicates(["blob"])
    unseen = blobs.join(seen, "blob", "left").select(
        "blob", "text", F.when(F.col("seen").isNull(), names).otherwise(
            F.array_except(names, "seen")).alias("rules")).where(F.size("rules") > 0)
    by_name = {r.name: r for r in rules}
    unseen.mapInArrow(lambda b: _scan(b, by_name), LEDGER).write.mode("append").parquet(ledger)


def find_secrets(docs: DataFrame, ledger: str, text: str = "text", rules: tuple[Rule, ...] = RULES,
                 out: str = "secrets") -> DataFrame:
    """``docs`` with an array column ``out``, in place of any column of that name.

    Its items are ``start`` and ``end``, in characters, and ``nth``, the rule's number in
    ``rules``, in that order. Null and empty texts and clean ones have an empty array.
    Copies of a text, rows with repeated ids among them, all get its findings. Texts are
    scanned whole, whatever their length.
    """
    scan_unseen(docs, ledger, text, rules)
    numbers = F.create_map(*(x for i, r in enumerate(rules) for x in (F.lit(r.name), F.lit(i))))
    spans = F.transform("found", lambda x: F.struct(
        x["start"].alias("start"), numbers[x["rule"]].alias("nth"), x["end"].alias("end")))
    # The address is a column before the join, so that a caller who drops the text moves none.
    blob, own, found = (f"{name}_{uuid.uuid4().hex}" for name in ("blob", "own", "found"))
    known = (read_ledger(docs.sparkSession, ledger).where(F.size("found") > 0)
             .select("blob", F.filter(spans, lambda x: x["nth"].isNotNull()).alias("spans"))
             .groupBy(F.col("blob").alias(blob)).agg(
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias(found)))
    docs = docs.drop(out)
    empty = F.array().cast("array<struct<start:long,nth:int,end:long>>")
    return docs.withColumn(own, _blob(text)).join(known, F.col(own) == F.col(blob), "left").withColumn(
        out, F.coalesce(found, empty)).drop(blob, own, found)


def _masked(batches: Iterator[pa.RecordBatch], text: str, spans: str,
            mask: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(text).to_pylist()
        for i, found in enumerate(batch.column(spans).to_pylist()):
            if found:
                parts, at = [], 0
                for x in found:
                    if x["start"] >= at:
                        parts += (texts[i][at:x["start"]], mask)
                    at = max(at, x["end"])
                texts[i] = "".join([*parts, texts[i][at:]])
        where = batch.schema.get_field_index(text)
        yield batch.set_column(where, text, pa.array(texts, batch.schema.field(text).type)
                               ).drop_columns([spans])


def mask_secrets(docs: DataFrame, ledger: str, text: str = "text", rules: tuple[Rule, ...] = RULES,
                 mask: str = "[secret]") -> DataFrame:
    """``docs`` with ``mask`` in place of every secret; all rows and columns stay."""
    spans = f"spans_{uuid.uuid4().hex}"
    found = find_secrets(docs, ledger, text, rules, spans)
    return found.mapInArrow(lambda b: _masked(b, text, spans, mask), docs.schema)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of secrets in each document, with a digest of the common kinds."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, f"{run_folder(spark, 'secret-ledger')}/ledger")
    kinds = F.array(*(F.lit(r.kind) for r in RULES))
    base = F.filter("secrets", lambda x: x["nth"] < 3)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(
            ":", kinds[x["nth"]], x["start"], x["end"])), ",")

    def count(nth: int) -> Column:
        return F.size(F.filter("secrets", lambda x: x["nth"] == nth)).cast("long")

    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"),
                        count(2).alias("n_hex"), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
