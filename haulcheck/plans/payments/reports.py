"""Reports over the payments table, its lake copy and its change records.

Each function takes a session and the folder holding the tables and returns a lazy
DataFrame; nothing runs until the caller acts on it. ``source_payments`` is the
operational table, ``lake_payments`` the copy an earlier load left in the lake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulcheck.functions import flags, text
from haulcheck.functions.time import utc_date
from haulcheck.operators import compare, history, joins, merge, schema, sketch
from haulcheck.jobs.sql import run_sql
from haulcheck.session import read_table

KEY = "payment_id"
FLAG_COLUMNS = ["is_refund", "is_flagged"]


def _pair(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_table(spark, tables_dir, "source_payments"),
            read_table(spark, tables_dir, "lake_payments"))


# --- comparison of the source with its lake copy -----------------------------------

def compare_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payment_id: equal, changed, source_only or target_only, with row counts."""
    s, t = _pair(spark, tables_dir)
    return compare.compare_rows(s, t, [KEY])


def compare_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each differing cell of keys present once on both sides, values as text."""
    s, t = _pair(spark, tables_dir)
    return compare.compare_cells(s, t, [KEY])


def compare_keyless(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full rows occurring more often on one side than the other."""
    s, t = _pair(spark, tables_dir)
    return compare.compare_keyless(s, t)


def compare_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys missing from a side or repeated on either side."""
    s, t = _pair(spark, tables_dir)
    return compare.compare_keys(s, t, [KEY])


def compare_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row, null and exact sum totals of every column, side by side."""
    s, t = _pair(spark, tables_dir)
    return compare.compare_totals(s, t, sum_columns=["payment_id", "merchant_id", "amount"])


def compare_column_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, estimated distinct values, smallest and largest value of every column."""
    s, t = _pair(spark, tables_dir)
    return compare.compare_profiles(s, t)


def compare_totals_by_merchant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts and amount totals per merchant on both sides."""
    s, t = _pair(spark, tables_dir)
    return compare.compare_totals_by(s, t, ["merchant_id"], "amount")


def compare_totals_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts and amount totals per UTC creation day on both sides, to place drift in time."""
    s, t = _pair(spark, tables_dir)
    day = utc_date(F.col("created_at")).alias("day")
    return compare.compare_totals_by(s.select(day, "amount"), t.select(day, "amount"), ["day"],
                                     "amount")


def reconcile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys, rows and amounts per comparison outcome, all four outcomes present."""
    s, t = _pair(spark, tables_dir)
    return compare.reconcile(s, t, [KEY], "amount")


def compare_bucket_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts and multiset checksums per payment_id bucket (1,024 buckets)."""
    s, t = _pair(spark, tables_dir)
    return compare.compare_bucket_checksums(s, t, KEY, 1024)


def payment_id_set_ops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes of the set operations over the key columns of source and lake."""
    s, t = _pair(spark, tables_dir)
    return compare.key_set_operations(s, t, KEY)


def approx_distinct_payers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct payer emails per merchant on each side (HLL sketches)."""
    s, t = _pair(spark, tables_dir)
    email = text.blank_to_null(F.lower(text.strip_ws(F.col("payer_email"))))
    both = compare.tagged_union(s.select("merchant_id", email.alias("email")),
                                t.select("merchant_id", email.alias("email")))
    return sketch.distinct_per_side(both, ["merchant_id"], "email", compare.SIDE,
                                    ("source_payers", "target_payers"))


# --- projections, joins, groupings over the source ----------------------------------

LARGE_REFUNDS_SQL = """
SELECT payment_id,
       merchant_id,
       abs(amount) AS amount_abs,
       CASE WHEN amount <= -10000.00 THEN 'xl' ELSE 'l' END AS band,
       upper(regexp_replace(currency, '^[ \\t\\n\\r\\f]+|[ \\t\\n\\r\\f]+$', '')) AS currency_code
FROM payments
WHERE status = 'refunded' AND amount <= -1000.00
"""


def large_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunds of 1,000 or more with a size band, through caller SQL."""
    return run_sql(spark, LARGE_REFUNDS_SQL,
                   {"payments": read_table(spark, tables_dir, "source_payments")})


def changes_without_lake_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change records whose payment_id has no row in the lake copy (anti join)."""
    changes = read_table(spark, tables_dir, "payment_changes")
    lake = read_table(spark, tables_dir, "lake_payments")
    return joins.anti_join_by_key(changes, lake, KEY).select("change_id", KEY, "changed_at")


def merchant_day_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments and amounts by merchant and UTC day, merchant subtotals, grand total."""
    p = read_table(spark, tables_dir, "source_payments").select(
        "merchant_id", utc_date(F.col("created_at")).alias("day"), "amount")
    view = "merchant_day_rollup_input"
    p.createOrReplaceTempView(view)
    return spark.sql(f"""
        SELECT merchant_id, day,
               CAST(CASE grouping_id(merchant_id, day) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INT) AS level,
               count(*) AS payments,
               CAST(sum(amount) AS DECIMAL(38,2)) AS amount
        FROM {view}
        GROUP BY GROUPING SETS ((merchant_id, day), (merchant_id), ())
    """)


def top_merchants_by_amount(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten merchants with the largest captured amount, ties by smaller merchant_id."""
    p = read_table(spark, tables_dir, "source_payments").where(F.col("status") == "captured")
    totals = p.groupBy("merchant_id").agg(F.sum("amount").cast("decimal(38,2)").alias("amount"))
    top = totals.orderBy(F.col("amount").desc_nulls_last(), F.col("merchant_id").asc()).limit(k)
    # The ranking window sees only the k rows left after the top-k step.
    w = Window.orderBy(F.col("amount").desc_nulls_last(), F.col("merchant_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "merchant_id", "amount")


def contact_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned payer name and email, MD5 fingerprint of the account, UTC day."""
    p = read_table(spark, tables_dir, "source_payments")
    return p.select(
        KEY,
        text.collapse_ws(F.col("payer_name")).alias("name_clean"),
        text.blank_to_null(F.lower(text.strip_ws(F.col("payer_email")))).alias("email_clean"),
        F.md5(F.col("account_ref").cast("binary")).alias("account_hash"),
        utc_date(F.col("created_at")).alias("day"))


PROPS_SCHEMA = "channel: STRING, risk: DOUBLE, attempt: INT"


def payment_props_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON props parsed into fields; one row per payment and distinct tag.

    The parser stops where an object ends. So props are read as part of a larger object, and
    count only if what follows them there is found too.
    """
    p = read_table(spark, tables_dir, "source_payments")
    props = F.from_json(F.concat(F.lit('{"v":'), "props", F.lit(',"end":1}')), f"v STRUCT<{PROPS_SCHEMA}>, end INT",
                        {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    return p.select(KEY, F.explode_outer(F.array_distinct("tags")).alias("tag"), props.alias("p")).select(
        KEY, "tag", *(F.when(F.col("p.end") == 1, F.col(f"p.v.{c}")).alias(c) for c in ("channel", "risk", "attempt")))


# --- flags and repair ----------------------------------------------------------------

def normalize_booleans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """payment_id with both flags as booleans, for rows whose flags are all valid."""
    p = read_table(spark, tables_dir, "source_payments").select(KEY, *FLAG_COLUMNS)
    clean, _ = flags.normalize_booleans(p, FLAG_COLUMNS)
    return clean


def flag_value_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invalid flag value with its payment_id and column."""
    p = read_table(spark, tables_dir, "source_payments")
    return flags.invalid_flag_values(p, [KEY], FLAG_COLUMNS)


def dedupe_lake_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per key of the lake copy: latest updated_at, then first by content."""
    t = read_table(spark, tables_dir, "lake_payments")
    return merge.latest_per_key(t.where(F.col(KEY).isNotNull()), [KEY], "updated_at")


def upsert_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lake copy with the change records merged in, latest change per key."""
    target = read_table(spark, tables_dir, "lake_payments")
    changes = read_table(spark, tables_dir, "payment_changes")
    return merge.upsert(target, changes, KEY, ["status", "amount", "payer_email"],
                        order_by=["changed_at", "change_id"])


# --- estimates and samples -------------------------------------------------------------

def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated 0.5, 0.9 and 0.99 amount quantiles per currency code."""
    p = read_table(spark, tables_dir, "source_payments").where(F.col("amount").isNotNull())
    code = F.upper(text.strip_ws(F.col("currency")))
    return sketch.quantiles(p.select(code.alias("currency_code"), "amount"),
                            ["currency_code"], "amount", [0.5, 0.9, 0.99])


def heavy_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants holding at least 2% of lake rows, with estimated counts."""
    t = read_table(spark, tables_dir, "lake_payments").select("merchant_id")
    return sketch.heavy_hitters(t, "merchant_id", share=0.02, capacity=1000).withColumnRenamed(
        "estimate", "est_rows")


def spot_check_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                      seed: int = 20260301) -> DataFrame:
    """A reproducible sample of lake rows, each kept with the chance ``fraction``.

    The seed and a row's place in its file decide, so the sample doesn't depend on how Spark
    splits the files.
    """
    lake = read_table(spark, tables_dir, "lake_payments")
    drawn = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1 << 30))
    return lake.where(drawn < int(fraction * (1 << 30)))


# --- history and schema ----------------------------------------------------------------

def payment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each payment's status, amount and payer, from its lake row on."""
    columns = ["status", "amount", "payer_email"]
    lake = read_table(spark, tables_dir, "lake_payments").where(F.col(KEY).isNotNull())
    # The latest row of a key; of equally late ones the first by content.
    first = lake.groupBy(KEY).agg(F.min(F.struct(
        F.col("updated_at").isNull().alias("undated"), (-F.unix_micros("updated_at")).alias("age"), *columns)).alias("r")
    ).select(KEY, *(f"r.{c}" for c in columns))
    changes = read_table(spark, tables_dir, "payment_changes").groupBy(KEY, "changed_at").agg(
        F.max_by(F.struct(*columns), "change_id").alias("c")).select(KEY, "changed_at", "c.*")
    return history.version_history(first, changes, KEY, "changed_at", columns)


def ingest_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What has changed in the source's columns since an older lake copy was written."""
    return schema.schema_drift(read_table(spark, tables_dir, "source_payments"),
                               read_table(spark, tables_dir, "lake_payments_v1"))
