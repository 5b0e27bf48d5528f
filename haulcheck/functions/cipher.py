"""Column encryption for personal data during a load.

Compatibility mode: the key is PBKDF2-HMAC-SHA1 of a password and salt; each value is
encoded as UTF-8, padded PKCS7 over bytes, encrypted AES-CBC with one fixed IV and
written as URL-safe base64 with ``=`` padding, no IV prefix and no line breaks.
Equal plain texts therefore give equal cipher texts (what makes joins on protected
columns possible, and also what makes the mode weaker than :func:`encrypt_gcm`).

All work is Spark's built-in ``aes_encrypt``/``aes_decrypt``; only the key derivation
runs once on the driver. The key never is part of an expression, where plans and event
logs would show it: it comes as the one row of a small table joined to the data.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY, IV = "__cipher_key", "__cipher_iv"


@dataclass(frozen=True)
class CipherKey:
    """Derived key material; ``repr`` never shows it."""

    key: bytes = field(repr=False)
    iv: bytes = field(repr=False)

    @classmethod
    def derive(cls, password: str, salt: str, iterations: int, length: int,
               iv: str | bytes) -> "CipherKey":
        key = hashlib.pbkdf2_hmac("sha1", password.encode("utf-8"), salt.encode("utf-8"),
                                  iterations, length)
        iv_bytes = iv.encode("utf-8") if isinstance(iv, str) else iv
        if len(iv_bytes) != 16:
            raise ValueError("the IV must be 16 bytes")
        if length not in (16, 24, 32):
            raise ValueError("the key length must be 16, 24 or 32 bytes")
        return cls(key, iv_bytes)


def with_key(df: DataFrame, key: CipherKey) -> DataFrame:
    """``df`` with the key and IV as columns for the functions below; drop them afterwards."""
    spark = df.sparkSession
    # From an RDD: the rows of a local table would be shown in plans.
    row = spark.createDataFrame(spark.sparkContext.parallelize([(bytearray(key.key), bytearray(key.iv))], 1),
                                f"{KEY} binary, {IV} binary")
    return df.crossJoin(F.broadcast(row))  # exactly one row on that side


def encrypt_text(c: Column) -> Column:
    """Compatibility-mode cipher text of a string column; null stays null."""
    raw = F.aes_encrypt(c.cast("binary"), F.col(KEY), F.lit("CBC"), F.lit("PKCS"), F.col(IV))
    body = F.substr(raw, F.lit(17))  # drop the IV that aes_encrypt puts in front
    # base64 may break long output into lines; drop the breaks and switch to the
    # URL-safe alphabet in one pass.
    return F.translate(F.base64(body), "+/\r\n", "-_")


def decrypt_text(c: Column) -> Column:
    """Plain text of a compatibility-mode cipher text; null for anything that is not valid."""
    body = F.try_to_binary(F.translate(c, "-_", "+/"), F.lit("base64"))
    whole = (F.octet_length(body) > 0) & (F.octet_length(body) % 16 == 0)
    plain = F.try_aes_decrypt(F.concat(F.col(IV), body), F.col(KEY), F.lit("CBC"), F.lit("PKCS"))
    return F.when(whole, F.try_validate_utf8(plain.cast("string")))


def encrypt_gcm(c: Column) -> Column:
    """Default mode for new data: AES-GCM with a random IV per value (base64 text)."""
    return F.base64(F.aes_encrypt(c.cast("binary"), F.col(KEY), F.lit("GCM")))


def decrypt_gcm(c: Column) -> Column:
    """Inverse of :func:`encrypt_gcm`; null when authentication fails."""
    plain = F.try_aes_decrypt(F.try_to_binary(c, F.lit("base64")), F.col(KEY), F.lit("GCM"))
    return F.try_validate_utf8(plain.cast("string"))


def _replaced(df: DataFrame, columns: list[str], key: CipherKey, change: Callable[[Column], Column]) -> DataFrame:
    return with_key(df, key).select(*[change(F.col(c)).alias(c) if c in columns else F.col(c)
                                      for c in df.columns])


def encrypt_columns(df: DataFrame, columns: list[str], key: CipherKey) -> DataFrame:
    """Replace ``columns`` by their cipher text, keeping every other column and the order."""
    return _replaced(df, columns, key, encrypt_text)


def decrypt_columns(df: DataFrame, columns: list[str], key: CipherKey) -> DataFrame:
    """Inverse of :func:`encrypt_columns`; invalid cipher text gives null."""
    return _replaced(df, columns, key, decrypt_text)
