"""Catalog tables: written under a new name first, so every mode replaces the whole table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def replace_catalog_table(df: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Save ``df`` as the managed table ``name``, in place of any table of that name.

    ``df`` may read the table it replaces, and a failed write leaves the old one alone.
    Parquet by default; pass ``fmt="delta"`` where Delta Lake is installed.
    """
    spark = df.sparkSession
    new, old = (f"{name.rstrip('`')}_{uuid.uuid4().hex}{'`' if name.endswith('`') else ''}" for _ in range(2))
    try:
        df.write.format(fmt).saveAsTable(new)
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {new}")
        raise
    # The old table steps aside and goes last, so that a stop in between loses neither.
    replaced = spark.catalog.tableExists(name)
    if replaced:
        spark.sql(f"ALTER TABLE {name} RENAME TO {old}")
    spark.sql(f"ALTER TABLE {new} RENAME TO {name}")
    if replaced:
        spark.sql(f"DROP TABLE {old}")
