"""Column encryption: published vectors, null handling, invalid input, key hiding."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from haulcheck.functions import cipher

# Invented test material, not a real secret.
PASSWORD, SALT, IV = "fixture-password", "fixture-salt", "0123456789abcdef"

VECTORS = [
    ("", "MyHkdG7rwSfeyl1HPSN7VQ=="),
    ("hello", "t5iypLzGnu7fhd4y1t9l5Q=="),
    ("0123456789abcdef", "FiLkjuU4AaFeiDmKp-_U2nSzXWNCkHDdo-lZOLKrTqI="),
    ("héllo", "SBsu6Phg9dJT9jfO0P7w5g=="),
]


@pytest.fixture(scope="module")
def key():
    return cipher.CipherKey.derive(PASSWORD, SALT, 1000, 32, IV)


def test_vectors(spark, key):
    df = spark.createDataFrame([(p,) for p, _ in VECTORS], "s string")
    got = [r[0] for r in cipher.with_key(df, key).select(cipher.encrypt_text(F.col("s"))).collect()]
    assert got == [c for _, c in VECTORS]


def test_round_trip_long_unicode_and_null(spark, key):
    values = ["x" * 80, "ü光 \t trailing ", None, "a" * 1000]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    enc = cipher.with_key(df, key).select(cipher.encrypt_text(F.col("s")).alias("c"))
    texts = [r[0] for r in enc.collect()]
    assert texts[2] is None
    assert all("\n" not in t and "\r" not in t and "+" not in t and "/" not in t
               for t in texts if t is not None)
    dec = cipher.with_key(enc, key).select(cipher.decrypt_text(F.col("c"))).collect()
    assert [r[0] for r in dec] == values


def test_invalid_cipher_text_gives_null(spark, key):
    other = cipher.CipherKey.derive("another-password", SALT, 1000, 32, IV)
    good = VECTORS[1][1]
    df = spark.createDataFrame([("not base64 !!",), ("AAAA",), (good[:-4] + "AAA=",), (good,)],
                               "c string")
    out = [r[0] for r in cipher.with_key(df, other).select(cipher.decrypt_text(F.col("c"))).collect()]
    assert out[:3] == [None, None, None]
    assert out[3] != "hello"


def test_key_is_hidden_from_plans(spark, key):
    df = cipher.encrypt_columns(spark.createDataFrame([("a",)], "s string"), ["s"], key)
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(True)
    plan = buf.getvalue()
    for secret in (key.key, key.iv):
        assert secret.hex().upper() not in plan.upper()
        assert str(list(secret))[1:-1] not in plan
    assert key.iv.decode() not in plan


def test_empty_cipher_text_is_not_valid(spark, key):
    df = spark.createDataFrame([("",), ("AAAA",)], "s string")
    assert [r.s for r in cipher.decrypt_columns(df, ["s"], key).collect()] == [None, None]
    assert "fixture" not in repr(key)


def test_gcm_round_trip(spark, key):
    df = spark.createDataFrame([("same",), ("same",)], "s string")
    enc = cipher.with_key(df, key).select(cipher.encrypt_gcm(F.col("s")).alias("c"))
    rows = [r[0] for r in enc.collect()]
    assert rows[0] != rows[1]
    assert [r[0] for r in cipher.with_key(enc, key).select(cipher.decrypt_gcm(F.col("c"))).collect()] == ["same"] * 2


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=60)), min_size=1, max_size=20))
def test_decrypt_inverts_encrypt(spark, key, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    enc = cipher.encrypt_columns(df, ["s"], key)
    dec = cipher.decrypt_columns(enc, ["s"], key).orderBy("i")
    assert [r.s for r in dec.collect()] == values


def test_encrypting_ingest_writes_no_plain_text(spark, key, tmp_path):
    import os

    from haulcheck.jobs.ingest import ingest
    from haulcheck.sinks import read_sink
    from haulcheck.specs import SinkSpec, SourceSpec
    # An invented name that must not appear in any written file.
    spark.createDataFrame([(1, "Zyxwv Plaintextname", "zyxwv@example.org")],
                          "id long, payer_name string, payer_email string").createOrReplaceTempView(
        "cipher_src")
    root = str(tmp_path / "lake")
    sink = SinkSpec(kind="lake", root=root, database="db", table="t")
    ingest(spark, SourceSpec(kind="databricks", relation="cipher_src"), sink, str(tmp_path / "audit"),
           transform=lambda df: cipher.encrypt_columns(df, ["payer_name", "payer_email"], key))
    for folder, _, files in os.walk(str(tmp_path)):
        for name in files:
            with open(os.path.join(folder, name), "rb") as fh:
                data = fh.read()
            assert b"Plaintextname" not in data and b"zyxwv@" not in data
    back = cipher.decrypt_columns(read_sink(spark, sink), ["payer_name", "payer_email"], key)
    assert back.first().payer_name == "Zyxwv Plaintextname"
