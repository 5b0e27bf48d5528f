"""Rows that have broken corpus operators elsewhere: very long runs, hot seeds, clashing column names."""

from __future__ import annotations

import gzip
import io
import json
import random
import re
import zipfile
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from haulcheck.llm import archives, licenses, near_duplicates, packing, quality, secrets, substrings


def test_long_white_space_is_packed(spark):
    rows = [(1, "a" + " " * 1_000_000 + "b"), (2, "plain words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    pieces = packing.pack(docs).orderBy("piece").collect()
    with open(packing.tokenizer_file().replace(".tiktoken", ".json"), encoding="utf-8") as file:
        encode = packing._patient(file.read()).encode
    for doc_id, text in rows:
        ids = np.array([*encode(text, add_special_tokens=False).ids, packing.SEPARATOR], "<u4")
        own = [p for p in pieces if p.id == doc_id]
        assert sum(p.length for p in own) == len(ids)
        assert [p.ids_crc32 for p in own] == [zlib.crc32(ids[p.start:p.start + p.length].tobytes()) for p in own]


def test_a_seed_in_every_text_with_copies_among_them(spark):
    """One phrase before different words in many texts, so its windows are dealt out one by one."""
    rng = random.Random(9)
    header = "all rights reserved by the owner of this page see terms"
    body = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    shared = body(40)
    rows = [(i, f"{header} {body(30)}") for i in range(400)]
    rows += [(1000 + i, f"{body(5)} {header} {shared} {body(5)}") for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    count = Counter(tuple(w[i:i + 35]) for _, t in rows for w in [t.split()] for i in range(len(w) - 34))
    want = {}
    for i, t in rows:
        w = t.split()
        cut = {k for at in range(len(w) - 34) if count[tuple(w[at:at + 35])] > 1 for k in range(at, at + 35)}
        want[i] = " ".join(x for k, x in enumerate(w) if k not in cut)
    got = {r.doc_id: r.repeats.kept for r in substrings.remove_repeats(docs).select("doc_id", "repeats").collect()}
    assert got == want and sum(got[i] != t for i, t in rows) == 90
    passages = substrings.repeated_passages(docs).collect()
    assert len(passages) == len({bytes(r.keys) for r in passages}) == 90


def test_every_trusted_document_counts(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"word{i % 7} other{i % 11}") for i in range(300)], "id long, text string")
    trusted = docs.where("id % 3 = 0").select("id")
    ratios = quality.slot_ratios(docs, trusted)
    monkeypatch.setattr(quality, "BROADCAST_IDS", 10)
    assert quality.slot_ratios(docs, trusted.union(trusted)) == pytest.approx(ratios)
    hits = Counter(s for r in docs.select("id", F.expr("split(text, ' ')").alias("words")).select(
        "id", F.expr(quality._SLOTS).alias("slots")).collect() if r.id % 3 == 0 for s in r.slots)
    everywhere = Counter(s for r in docs.select(F.expr("split(text, ' ')").alias("words")).select(
        F.expr(quality._SLOTS).alias("slots")).collect() for s in r.slots)
    shift = np.log((everywhere.total() + quality.SLOTS) / (hits.total() + quality.SLOTS))
    assert ratios == pytest.approx([np.log((hits[i] + 1) / (everywhere[i] + 1)) + shift for i in range(quality.SLOTS)])


def test_secrets_beside_a_callers_columns(spark, tmp_path):
    # Invented codes.
    rows = [(1, "code AB12345678 and AB1", "mine", "kept", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets_own string, secrets_found string, "
                                       "secrets_to_mask int")
    rule = secrets.Rule("code", 1, "[A-Z]{2}[0-9]+", 0, 10)
    found = secrets.find_secrets(docs, str(tmp_path / "a"), rules=(rule,))
    assert found.columns == [*docs.columns, "secrets"]
    assert [(s.start, s.end) for s in found.first().secrets] == [(5, 15)]
    masked = secrets.mask_secrets(docs, str(tmp_path / "b"), rules=(rule,)).first()
    assert tuple(masked) == (1, "code [secret] and AB1", "mine", "kept", 3)


def test_shortcut_patterns_find_the_same(spark):
    rng = random.Random(1)
    for pattern, least in ((r"[0-9a-f]+", 6), (r"AKIA[A-Z0-9]+", 9), (r"ab[a]+", 4), (r"[^ab]+", 3), (r"a[ab]+", 5)):
        for _ in range(300):
            text = "".join(rng.choices(["a", "b", "AKIA", "f", "0", "Z", "-"], k=20))
            want = [m.span() for m in re.finditer(pattern, text) if m.end() - m.start() >= least]
            assert list(secrets.matches(secrets.Rule("x", 1, pattern, 0, least), text)) == want


def test_licences_that_differ_by_a_word(spark):
    texts = {label: text for label, text in licenses.TEMPLATES}
    docs = spark.createDataFrame([(k, f"Some page. {t} And more of it.") for k, t in texts.items()],
                                 "label string, text string").withColumn("license_own", F.lit("kept")).withColumn(
        "license_score", F.lit(7))
    rows = licenses.find_licenses(docs).collect()
    assert {r.label: r.license.notices for r in rows} == {k: [k] for k in texts}
    assert all((r.license_own, r.license_score) == ("kept", 7) for r in rows)


def test_many_notices_in_one_text(spark):
    notice = "Released under the MIT License. "
    docs = spark.createDataFrame([(1, notice * 16_000 + "Licensed under CC BY 4.0.")], "doc_id long, text string")
    found = licenses.notices(docs).groupBy("label").count().collect()
    assert {r.label: r["count"] for r in found} == {"mit": 16_000, "cc-by": 1}


def test_archives_with_like_names_and_plain_ones():
    def record(text: str) -> bytes:
        return gzip.decompress(archives._record({"id": 1, "keeper": None, "digest": "00" * 20, "url": "u",
                                                 "html": text}))
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, text in (("ba.warc.gz", "first"), ("a.warc.gz", "second, longer")):
            z.writestr(f"archive/{name}", gzip.compress(record(text)))
        z.writestr("archive/plain.warc", record("third" * 2000) + record(""))
        length = len(gzip.compress(record("second, longer")))
        z.writestr("indexes/index.cdx", "u 1 " + json.dumps({"filename": "a.warc.gz", "offset": 0, "length": length}))
    data = out.getvalue()
    found = [archives.parse_record(data[i:i + n])["payload"] for i, n in archives.record_ranges(pa.BufferReader(data))]
    assert sorted(found) == [b"", b"first", b"second, longer", b"third" * 2000]


def test_addresses_of_object_stores():
    for uri in ("s3a://bucket/some/folder?region=x", "s3://bucket/some/folder?region=x"):
        system, path = archives.open_folder(uri)
        assert (system.type_name, path) == ("s3", "bucket/some/folder")


@pytest.mark.parametrize("pivot_bytes", [1 << 18, 8])
def test_many_variants_of_one_page(spark, monkeypatch, pivot_bytes):
    """Links among sets apart from the pivot, and between these and sets beside it, all count."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 20)
    monkeypatch.setattr(near_duplicates, "PIVOT_BYTES", pivot_bytes)
    rng = random.Random(12)
    page, texts = [f"w{i}" for i in range(200)], []
    for drift in range(6):  # each version is near the one before, and far from the first
        page = page[:]
        for i in range(drift * 30, drift * 30 + 2):
            page[i] = f"new{drift}"
        for _ in range(25):
            variant = page[:]
            for i in rng.sample(range(200), rng.randint(0, 5)):
                variant[i] = f"x{rng.random()}"
            texts.append(" ".join(variant))
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b):
                label = [label[j] if x == label[i] else x for x in label]
    want = {i: label.index(x) for i, x in enumerate(label)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.id: r.component for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == want and len(set(want.values())) > 1
