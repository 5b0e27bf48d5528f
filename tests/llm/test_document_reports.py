"""Reports over whole tables against plain versions, digests included, on small made-up tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from haulcheck.llm import archives, decontaminate, licenses, packing, secrets, substrings, urls

SPACED, ALNUM = r"[^\x20\x09-\x0D]+", r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents with copies, shared passages, licence phrases and invented credentials."""
    rng = random.Random(21)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghé", k=rng.randint(2, 9))) for _ in range(n))
    item, shared = prose(20), prose(50)
    odd = ['Password = "hunter2hunter2" AKIA' + "Q7" * 9, "api_key: abcdef0123 token=short secret:'0123456789abcdef0123456789'",
           "ü passwd:pass=1234567 " + "0a" * 14 + "AKIA" + "Z" * 15, "The MIT License and the mit-license; Apache License",
           "GNU General Public License, General Public\nLicense", None, "", " \n ", "x"]
    texts = [*odd, *(f"{prose(rng.randint(1, 90))} {rng.choice(odd[:5])} {prose(5)}" for _ in range(30)),
             f"{prose(10)} {item} {prose(300)}", f"{item[len(item) // 2:]} {prose(9)}", f"{prose(4)} {item.upper()}",
             f"{prose(60)} {shared} {prose(8)}", f"{shared} {prose(70)}", prose(2500)]
    texts += texts[-3:]
    folder = tmp_path_factory.mktemp("tables")
    docs = [(1000 - 7 * i, t) for i, t in enumerate(texts)]
    bench = [(11, item), (5, "mit license and"), (7, None), (9, prose(15))]
    for name, rows, kind in (("documents", docs, "doc_id long, text string"),
                             ("benchmark", bench, "item_id long, text string"),
                             ("labels", [(d, 1, 0) for d, _ in docs[::3]], "doc_id long, quality int, toxic int")):
        spark.createDataFrame(rows, kind).repartition(3).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder), docs, bench


def _check(found, want, columns=None):
    got = sorted(tuple(r) for r in (found.select(*columns) if columns else found).collect())
    assert got == sorted(want)


def test_document_secrets(spark, tables):
    folder, docs, _ = tables
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    want = []
    for doc_id, text in docs:
        text = text or ""
        kinds = [[m.span() for m in assign.finditer(text) if len(m[2]) >= 6],
                 [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
                 [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]]
        spans = sorted((a, k, b) for k, found in enumerate(kinds) for a, b in found)
        listed = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in spans)
        want.append((doc_id, *map(len, kinds), _sha(listed), listed))
    assert all(sum(w[i] for w in want) > 1 for i in (1, 2, 3))
    _check(secrets.document_secrets(spark, folder), want)


def test_document_licenses(spark, tables):
    folder, docs, _ = tables
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    want = []
    for doc_id, text in docs:
        words = re.findall(ALNUM, _lower(text or ""))
        hits = [(i, label) for p, label in phrases.items() for i in range(len(words)) if tuple(words[i:i + len(p)]) == p]
        places = [i for i, _ in hits]
        want.append((doc_id, len(words), len(hits), min(places, default=-1), max(places, default=-1),
                     ",".join(sorted({label for _, label in hits}))))
    rows = licenses.document_licenses(spark, folder)
    _check(rows.fillna(-1, ["first_word", "last_word"]), want,
           ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"])
    assert all(set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in rows.collect())


def test_contaminated_documents(spark, tables):
    folder, docs, bench = tables
    windows = defaultdict(set)
    for item, text in bench:
        words = re.findall(ALNUM, _lower(text or ""))
        for i in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[i:i + 13])].add(item)
    want = []
    for doc_id, text in docs:
        words, hit, items = re.findall(ALNUM, _lower(text or "")), set(), set()
        for p, owners in windows.items():
            for i in range(len(words) - len(p) + 1):
                if tuple(words[i:i + len(p)]) == p:
                    hit.update(range(i, i + len(p)))
                    items |= owners
        want.append((doc_id, len(words), len(hit), len(items), _sha(",".join(sorted(map(str, items)))),
                     bool(hit) and 20 * len(hit) >= len(words)))
    assert {w[5] for w in want if w[2]} == {True, False}
    _check(decontaminate.contaminated_documents(spark, folder), want)


def test_documents_without_repeats(spark, tables):
    folder, docs, _ = tables
    split = {d: re.findall(SPACED, t or "") for d, t in docs}
    count = Counter(tuple(w[i:i + 35]) for w in split.values() for i in range(len(w) - 34))
    want = []
    for doc_id, w in split.items():
        cut = {k for i in range(len(w) - 34) if count[tuple(w[i:i + 35])] > 1 for k in range(i, i + 35)}
        want.append((doc_id, len(w), len(cut), _sha(" ".join(x for k, x in enumerate(w) if k not in cut))))
    assert 3 < sum(w[2] > 0 for w in want) < len(want)
    _check(substrings.documents_without_repeats(spark, folder), want)


def test_packed_documents(spark, tables):
    from tokenizers import Tokenizer
    folder, docs, _ = tables
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode
    rows = packing.packed_documents(spark, folder).collect()
    used, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        used[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
    for doc_id, text in docs:
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted(pieces[doc_id], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and sum(r.length for r in own) == len(ids)
        assert all(r.length == 2048 for r in own[1:]) and (len(own) == 1 or len(ids) > 2048)
        for r in own:
            assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())
    for places in used.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    total = sum(r.length for r in rows)
    assert len(rows) > len(docs) and len(used) <= -(-total // 2048) + 1


@pytest.fixture(scope="module")
def pages(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("pages"))
    long, other = "<p>é" + "x" * 1200, "y" * 999
    address = ["https://A.example.NET/en/x?q=1", "http://b.net", "ftp://net/", "http://x.example.com/de/1#a", "no scheme",
               None, "http://notnet/", "https://sub.org/fr/", "http://org/fr", "http://example.com/en/", "a://b://c.net/x"]
    rows = [(i, address[i % len(address)], [long, None, other, "", long + str(i % 3), "short"][i % 6]) for i in range(66)]
    spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3).write.parquet(f"{folder}/pages.parquet")
    return folder, rows


def test_archived_pages(spark, pages):
    folder, rows = pages
    keeper = {}
    for page, _, html in rows:
        if html and len(html.encode()) >= 1000:
            keeper[html] = max(page, keeper.get(html, page))
    want = []
    for page, _, html in rows:
        kept = keeper.get(html, page)
        want.append((page, len((html or "").encode()), hashlib.sha1((html or "").encode()).hexdigest(),
                     "response" if kept == page else "revisit", -1 if kept == page else kept))
    _check(archives.archived_pages(spark, folder).fillna(-1, ["refers_to"]), want,
           ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])


def test_page_verdicts(spark, pages):
    folder, rows = pages
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
    found = {r.page_id: r for r in urls.page_verdicts(spark, folder).collect()}
    assert len(found) == len(rows)
    for page, url, _ in rows:
        rest = (url or "").partition("://")[2] if "://" in (url or "") else ""
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = _lower(host)
        fits = [(h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        rule, verdict = max(fits, key=lambda x: len(x[0])) if fits else (None, found[page].verdict)
        r = found[page]
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict) and verdict in ("allow", "block")
