"""Periodic runs, phrase fingerprints and fill-in-middle against plain versions, on rows made up here."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from haulcheck.llm import fingerprints, infill, periodic

ODD = [None, "", " \n\t ", "\n", "one", "é\n\n\nü", "a <P> b\n c", "<", "x\n" * 3, "no end\nof line", "\x1c   x"]


def _brute_runs(w: list[str], repeats: int = 4, least: int = 6) -> list[tuple[int, int, int]]:
    found = []
    for p in range(1, len(w) // repeats + 1):
        i = 0
        while i + p < len(w):
            start = i
            while i + p < len(w) and w[i] == w[i + p]:
                i += 1
            if i - start + p >= max(least, repeats * p):
                found.append((start, i - start + p, p))
            i += 1
    return sorted((s, n, p) for s, n, p in found if not any(
        q < p and s2 <= s and s2 + n2 >= s + n for s2, n2, q in found))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    texts = [" ".join(rng.choices("ab", k=rng.randint(1, 60))) for _ in range(250)]
    texts += [" ".join("abcdefg"[:k] * rng.randint(3, 9)) + " end" for k in range(1, 8)]
    long = "over and over again " * 30_000
    texts += [*ODD, long, texts[0], " ".join(f"w{i}" for i in range(5000))]
    return [*enumerate(texts), (0, texts[0]), (None, texts[1])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows, with columns that share names with results."""
    return spark.createDataFrame([(i, t, 1, "x", 2) for i, t in rows],
                                 "doc_id long, text string, periodic int, output string, `infill draws` int"
                                 ).repartition(3)


def _split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_runs_equal_a_search_of_every_period(docs, rows):
    found = periodic.collapse_runs(docs)
    assert found.columns == ["doc_id", "text", "output", "infill draws", "periodic"]
    got = [(r.doc_id, r.periodic.n_words, [tuple(x) for x in r.periodic.runs], r.periodic.collapsed)
           for r in found.collect()]
    want = []
    for i, text in rows:
        w = _split(text)
        # The long text has one run and its periods are too many to try here.
        runs = [(0, len(w), 4)] if len(w) > 100_000 else _brute_runs(w)
        dropped = {k for s, n, p in runs for k in range(s + p, s + n)}
        want.append((i, len(w), runs, " ".join(x for k, x in enumerate(w) if k not in dropped)))
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert sum(len(runs) for _, _, runs, _ in want) > 100


def test_summary_of_runs(spark):
    # Two runs of the same exponent: the first counts.
    docs = spark.createDataFrame([(1, "a b a b a b a b x c d c d c d c d"), (2, None), (3, "w " * 9)],
                                 "doc_id long, text string")
    got = {r.doc_id: r for r in periodic.run_summary(docs).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(got[1])[1:6] == (2, 0, 8, 2, 4000) and tuple(got[3])[1:6] == (1, 0, 9, 1, 9000)
    assert got[1].runs_sha256 == digest("0,8,2\n9,8,2\n") and got[1].collapsed_sha256 == digest("a b x c d")
    assert tuple(got[2]) == (2, 0, None, None, None, None, digest(""), digest(""))
    assert periodic.run_summary(docs.limit(0)).count() == 0


def _phrases(text: bytes) -> set[bytes]:
    known, at = set(), 0
    for end in range(1, len(text) + 1):
        if text[at:end] not in known:
            known.add(text[at:end])
            at = end
    return known


def test_likeness_is_the_overlap_of_phrase_sets(spark):
    """Up to a fingerprint's size of phrases the estimate is exact."""
    rng = random.Random(3)
    pairs = [("".join(rng.choices("abc", k=rng.randint(0, 130))), "".join(rng.choices("abc", k=rng.randint(0, 130))))
             for _ in range(60)]
    pairs += [("same é text", "same é text"), ("", ""), (None, ""), (None, "x")]
    docs = spark.createDataFrame(pairs, "a string, b string").repartition(3)
    both = fingerprints.add_fingerprints(fingerprints.add_fingerprints(docs, "a", "fa"), "b", "fb")
    for r in both.select("a", "b", fingerprints.likeness("fa", "fb").alias("near")).collect():
        a, b = (_phrases((x or "").encode()) for x in (r.a, r.b))
        assert len(a | b) <= fingerprints.SIZE
        assert r.near == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)


def test_estimate_for_long_texts_and_full_dictionaries(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(3000)]
    a = " ".join(rng.choices(words, k=20_000))
    b = a[:len(a) // 2] + " ".join(rng.choices(words, k=10_000))
    x, y = _phrases(a.encode()), _phrases(b.encode())
    sa, sb = (spark.createDataFrame([(t,)], "text string") for t in (a, b))
    both = fingerprints.add_fingerprints(sa).selectExpr("fingerprint AS a").join(
        fingerprints.add_fingerprints(sb).selectExpr("fingerprint AS b"))
    assert both.select(fingerprints.likeness("a", "b")).first()[0] == pytest.approx(len(x & y) / len(x | y), abs=0.15)
    parts = list(fingerprints.phrases(a.encode(), limit=1000))
    assert len(parts) > 5 and max(map(len, parts)) == 1000
    assert fingerprints.add_fingerprints(sa.limit(0)).count() == 0


def _plain_infill(doc_id, text, seed, markers, rates) -> tuple:
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, three, four = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((one % (len(lines) + 1), two % (len(lines) + 1)))
    if not text or any(m in text for m in markers) or three % 100 >= rates.rearranged:
        return len(lines), "plain", None, None, text
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    p, s, m = markers
    if four % 100 < rates.suffix_first:
        return len(lines), "spm", len(prefix), len(middle), s + suffix + p + prefix + m + middle
    return len(lines), "psm", len(prefix), len(middle), p + prefix + s + suffix + m + middle


@pytest.mark.parametrize("markers,rates", [
    (infill.Markers(), infill.Rates()), (infill.Markers("|pré|", "|suffix|", "|mid|"), infill.Rates(60, 30))])
def test_middles_move_and_come_back(spark, docs, rows, markers, rates):
    if markers.prefix.startswith("|"):
        with pytest.raises(ValueError, match="told apart"):
            infill.fill_in_middle(docs, markers=markers)
        markers = infill.Markers("[pré|", "[suffix|", "[mid|")
    rng = random.Random(6)
    more = [(10_000 + i, "".join(rng.choice(["line é\n", "\n", "some words ", "[mid", "<S"]) for _ in range(9)))
            for i in range(200)]
    extra = spark.createDataFrame([(i, t, 1, "x", 2) for i, t in more], docs.schema)
    made = infill.fill_in_middle(docs.union(extra), seed=5, markers=markers, rates=rates)
    assert made.columns == ["doc_id", "text", "periodic", "output", "infill draws", "infill"]
    back = infill.restore_texts(made.select("doc_id", "text", "infill.*"), markers=markers).collect()
    want = [(i, *_plain_infill(i, t, 5, markers, rates)) for i, t in [*rows, *more]]
    got = [(r.doc_id, r.n_lines, r.form, r.prefix_chars, r.middle_chars, r.output) for r in back]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert all(r.restored == (r.text or "") for r in back)
    assert {r.form for r in back} == {"plain", "psm", "spm"}
    assert infill.fill_in_middle(docs.limit(0)).count() == 0


def test_lost_markers_are_an_error():
    with pytest.raises(ValueError, match="marker"):
        infill.restore(pa.array(["<P>a<S>b"]), pa.array(["psm"]))


def test_digests_of_rearranged_documents(spark, tmp_path):
    rows = [(i, f"first {i}\nsecond\nthird") for i in range(30)] + [(40, None), (41, "")]
    spark.createDataFrame(rows, "doc_id long, text string").withColumn("n", F.lit(1)).write.parquet(
        str(tmp_path / "documents.parquet"))
    want = []
    for i, t in rows:
        n, form, prefix, middle, output = _plain_infill(i, t, 7, infill.Markers(), infill.Rates())
        want.append((i, n, form, prefix, middle, *(hashlib.sha256(x.encode()).hexdigest() for x in (output, t or ""))))
    assert sorted(map(tuple, infill.document_infills(spark, str(tmp_path)).collect())) == want
