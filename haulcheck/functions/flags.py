"""Text flags to booleans.

A flag is true for y, yes, t, true, on, 1 and false for n, no, f, false, off, 0,
letters in any case and nothing trimmed, so ``" yes "`` and ``""`` are invalid.
Null stays null. Any other text is invalid: jobs quarantine such rows instead of
guessing, which a plain cast would do (it trims and rejects on/off).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The accepted spellings, compared after lower-casing.
TRUE_SPELLINGS = ("y", "yes", "t", "true", "on", "1")
FALSE_SPELLINGS = ("n", "no", "f", "false", "off", "0")


def flag_to_boolean(c: Column) -> Column:
    """True, false, or null for null and for invalid text."""
    low = F.lower(c)
    return (F.when(low.isin(*TRUE_SPELLINGS), F.lit(True))
            .when(low.isin(*FALSE_SPELLINGS), F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def flag_is_valid(c: Column) -> Column:
    """True when the value is null or one of the accepted spellings."""
    low = F.lower(c)
    return c.isNull() | low.isin(*TRUE_SPELLINGS, *FALSE_SPELLINGS)


def normalize_booleans(df: DataFrame, flag_columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose flags are all valid (flags as booleans) and the rest.

    Returns ``(clean, rejected)``; ``rejected`` keeps the raw text of every column.
    Both sides come from the same plan, so a caller that writes both scans the
    source once per write; the rule itself is pure column expressions.
    """
    all_valid = F.lit(True)
    for c in flag_columns:
        all_valid = all_valid & flag_is_valid(F.col(c))
    clean = df.where(all_valid).select(
        *[flag_to_boolean(F.col(c)).alias(c) if c in flag_columns else F.col(c)
          for c in df.columns])
    rejected = df.where(~all_valid)
    return clean, rejected


def invalid_flag_values(df: DataFrame, key_columns: list[str],
                        flag_columns: list[str]) -> DataFrame:
    """One row per row and flag column holding an invalid value: keys, column_name, raw_value."""
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))
        for c in flag_columns])
    return (df.select(*key_columns, F.inline(cells))
            .where(~flag_is_valid(F.col("raw_value"))))


def quarantine_rows(df: DataFrame, flag_columns: list[str]) -> DataFrame:
    """Rows with at least one invalid flag, raw, plus ``invalid_columns`` naming the faults."""
    faults = F.filter(F.array(*[F.when(~flag_is_valid(F.col(c)), F.lit(c)) for c in flag_columns]),
                      lambda x: x.isNotNull())
    return df.withColumn("invalid_columns", faults).where(F.size("invalid_columns") > 0)
