"""Table comparison: a source ``s`` against a target ``t``, aligned by column name.

Every comparison is one tagged ``unionByName`` of both sides followed by aggregations,
never a join of the raw tables: repeated keys cannot multiply rows, null keys are one
group of their own (grouping is null-safe), and map-side partial aggregation keeps a
hot key (even one holding a third of all rows) from landing whole in one task.

Value equality is exact: case, white space and Unicode matter, null differs from the
empty string, arrays compare element by element. Grouping normalises floating point
NaN and -0.0, as Spark's grouping always does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


SIDE = "__side"


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """A text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


OUTCOMES = ("equal", "changed", "source_only", "target_only")


def align(s: DataFrame, t: DataFrame, columns: list[str] | None = None) -> tuple[DataFrame, DataFrame, list[str]]:
    """Select the shared columns in the source's order from both sides.

    Raises when a requested column is missing from a side, so a renamed column is an
    error rather than a silent difference. Without ``columns``, neither side may have one
    that the other lacks.
    """
    cols = columns or [*s.columns, *(c for c in t.columns if c not in s.columns)]
    missing = [c for c in cols if c not in t.columns or c not in s.columns]
    if missing:
        raise ValueError(f"columns missing from one side: {missing}")
    return s.select(*cols), t.select(*cols), cols


def _sum_type(*frames: DataFrame, columns: list[str]) -> str:
    """A decimal that holds sums of ``columns`` at their own scale, two decimals at least."""
    scales = [f.dataType.scale for df in frames for f in df.schema.fields
              if f.name in columns and isinstance(f.dataType, T.DecimalType)]
    return f"decimal(38,{max([2, *scales])})"


def _groupable(df: DataFrame) -> DataFrame:
    """Maps cannot be grouped; compare them as their sorted entries."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.MapType):
            out.append(F.array_sort(F.map_entries(F.col(f.name))).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def tagged_union(s: DataFrame, t: DataFrame) -> DataFrame:
    """Both sides in one frame with ``__side`` 0 for the source and 1 for the target."""
    return (_groupable(s).withColumn(SIDE, F.lit(0))
            .unionByName(_groupable(t).withColumn(SIDE, F.lit(1))))


def _counts() -> list[Column]:
    return [F.count_if(F.col(SIDE) == 0).alias("source_count"),
            F.count_if(F.col(SIDE) == 1).alias("target_count")]


def row_multiplicities(s: DataFrame, t: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per distinct full row with its count on each side."""
    s, t, cols = align(s, t, columns)
    return tagged_union(s, t).groupBy(*cols).agg(*_counts())


def compare_keyless(s: DataFrame, t: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Full rows whose count differs between the sides, with both counts.

    Sum of ``source_count - target_count`` equals ``count(s) - count(t)``.
    """
    return row_multiplicities(s, t, columns).where(F.col("source_count") != F.col("target_count"))


def compare_keys(s: DataFrame, t: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose row count is not exactly one on both sides, with both counts."""
    both = tagged_union(s.select(*keys), t.select(*keys))
    return (both.groupBy(*keys).agg(*_counts())
            .where((F.col("source_count") != 1) | (F.col("target_count") != 1)))


def per_key_summary(s: DataFrame, t: DataFrame, keys: list[str],
                    columns: list[str] | None = None,
                    sum_column: str | None = None, method: str = "exact") -> DataFrame:
    """Per key: rows on each side, whether the row multisets differ, optional sums.

    Two aggregations: the first groups full rows (spreading a hot key's distinct rows
    over all tasks), the second folds the small per-row counts into per-key results.

    ``method="fingerprint"`` groups by the key and two 64-bit row hashes instead of the
    full row, so the first shuffle moves 16 bytes per row plus the key instead of every
    column: the choice for very wide tables. Rows that differ are reported equal only
    if both hashes collide for the same key.
    """
    s, t, cols = align(s, t, columns)
    both = tagged_union(s, t)
    if method == "fingerprint":
        h1, h2 = row_hashes(both, cols)
        extra = [F.col(sum_column)] if sum_column and sum_column not in keys else []
        both = both.select(*keys, *extra, h1.alias("__h1"), h2.alias("__h2"), SIDE)
        group = [*keys, *[c for c in ([sum_column] if extra else [])], "__h1", "__h2"]
    elif method == "exact":
        group = cols
    else:
        raise ValueError(f"unknown comparison method: {method!r}")
    per_row = both.groupBy(*group).agg(*_counts())
    aggs = [F.sum("source_count").alias("source_rows"),
            F.sum("target_count").alias("target_rows"),
            F.max(F.col("source_count") != F.col("target_count")).alias("differs")]
    if sum_column:
        dec = _sum_type(s, t, columns=[sum_column])
        v = F.col(sum_column).cast(dec)
        aggs += [F.sum(v * F.col("source_count")).cast(dec).alias("source_amount"),
                 F.sum(v * F.col("target_count")).cast(dec).alias("target_amount")]
    return per_row.groupBy(*keys).agg(*aggs)


def outcome_of(source_rows: Column, target_rows: Column, differs: Column) -> Column:
    return (F.when(target_rows == 0, F.lit("source_only"))
            .when(source_rows == 0, F.lit("target_only"))
            .when(differs, F.lit("changed"))
            .otherwise(F.lit("equal")))


def compare_rows(s: DataFrame, t: DataFrame, keys: list[str],
                 columns: list[str] | None = None, method: str = "exact") -> DataFrame:
    """Label each key ``equal``, ``changed``, ``source_only`` or ``target_only``.

    A key is equal when both sides hold the same multiset of rows for it, so a key
    repeated on one side only is changed.
    """
    summary = per_key_summary(s, t, keys, columns, method=method)
    return summary.select(
        *keys,
        outcome_of(F.col("source_rows"), F.col("target_rows"), F.col("differs")).alias("outcome"),
        F.col("source_rows").cast("long"), F.col("target_rows").cast("long"))


def reconcile(s: DataFrame, t: DataFrame, keys: list[str], amount: str,
              columns: list[str] | None = None, method: str = "exact") -> DataFrame:
    """One row per outcome label (all four, zeros included): keys, rows and amounts."""
    summary = per_key_summary(s, t, keys, columns, sum_column=amount, method=method)
    labelled = summary.select(
        outcome_of(F.col("source_rows"), F.col("target_rows"), F.col("differs")).alias("outcome"),
        "source_rows", "target_rows", "source_amount", "target_amount")
    spark = s.sparkSession
    zero = spark.createDataFrame(
        [(o, 0, 0, 0, None, None) for o in OUTCOMES],
        "outcome string, k long, source_rows long, target_rows long, "
        "source_amount decimal(38,2), target_amount decimal(38,2)")
    rows = labelled.select("outcome", F.lit(1).cast("long").alias("k"), "source_rows",
                           "target_rows", "source_amount", "target_amount").unionByName(zero)
    dec = "decimal(38,2)"
    return rows.groupBy("outcome").agg(
        F.sum("k").alias("keys"),
        F.sum("source_rows").cast("long").alias("source_rows"),
        F.sum("target_rows").cast("long").alias("target_rows"),
        F.coalesce(F.sum("source_amount"), F.lit(0)).cast(dec).alias("source_amount"),
        F.coalesce(F.sum("target_amount"), F.lit(0)).cast(dec).alias("target_amount"))


def text_sql(expr: str, dtype: T.DataType) -> str:
    """SQL rendering a value as comparison text: numbers plain, instants in UTC, arrays
    as JSON, null staying null.

    Instants are the epoch as a zone-less timestamp plus their exact microseconds, so
    the text does not depend on the session time zone.
    """
    if isinstance(dtype, T.StringType):
        return expr
    if isinstance(dtype, T.TimestampType):
        micros = f"CAST(CAST(unix_micros({expr}) AS DECIMAL(20,0)) / 1000000 AS DECIMAL(18,6))"
        return (f"CAST(TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, {micros})"
                " AS STRING)")
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return f"to_json({expr})"
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        # Plain notation where a decimal can hold the value, Spark's text otherwise.
        plain = (f"regexp_replace(regexp_replace(CAST(try_cast({expr} AS DECIMAL(38,18)) AS STRING),"
                 r" '(\\.[0-9]*?)0+$', '$1'), '\\.$', '')")
        return f"coalesce({plain}, CAST({expr} AS STRING))"
    return f"CAST({expr} AS STRING)"


def compare_cells(s: DataFrame, t: DataFrame, keys: list[str],
                  columns: list[str] | None = None) -> DataFrame:
    """One row per differing cell for keys present exactly once on each side.

    Both versions of a key meet in one aggregation (no join), each carried as a struct;
    values compare null-safely and are reported as text.
    """
    s, t, cols = align(s, t, columns)
    values = [c for c in cols if c not in keys]
    row = F.struct(*[F.col(c) for c in values])
    both = tagged_union(s, t)
    for k in keys:
        both = both.where(F.col(k).isNotNull())
    paired = (both.groupBy(*keys).agg(
        F.count_if(F.col(SIDE) == 0).alias("sc"), F.count_if(F.col(SIDE) == 1).alias("tc"),
        F.first(F.when(F.col(SIDE) == 0, row), ignorenulls=True).alias("sv"),
        F.first(F.when(F.col(SIDE) == 1, row), ignorenulls=True).alias("tv"))
        .where((F.col("sc") == 1) & (F.col("tc") == 1)))
    original_types = {f.name: f.dataType for f in s.schema.fields}
    cells = ", ".join(
        f"named_struct('column_name', {literal(c)}, "
        f"'source_value', {text_sql(f'sv.{quote(c)}', original_types[c])}, "
        f"'target_value', {text_sql(f'tv.{quote(c)}', original_types[c])}, "
        f"'differs', NOT (sv.{quote(c)} <=> tv.{quote(c)}))"
        for c in values)
    return (paired.select(*keys, F.expr(f"inline(array({cells}))"))
            .where("differs").drop("differs"))


def compare_totals(s: DataFrame, t: DataFrame, columns: list[str] | None = None,
                   sum_columns: list[str] | None = None) -> DataFrame:
    """Per column: row counts, null counts and exact sums of numeric columns, side by side.

    Both sides go through one global aggregation (partial aggregates per task, one
    tiny merge); the wide result row is then unpivoted to one row per column.
    """
    s, t, cols = align(s, t, columns)
    exact = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)
    if sum_columns is None:
        sum_columns = [f.name for f in s.schema.fields if isinstance(f.dataType, exact)]
    dec = _sum_type(s, t, columns=sum_columns)
    # Wide aggregations are written as SQL expressions: one call per aggregate
    # instead of one per column operation keeps plan building fast for wide tables.
    aggs = [f"count_if({SIDE} = 0) AS source_rows", f"count_if({SIDE} = 1) AS target_rows"]
    for i, c in enumerate(cols):
        aggs += [f"count_if({SIDE} = 0 AND {quote(c)} IS NULL) AS s_n{i}",
                 f"count_if({SIDE} = 1 AND {quote(c)} IS NULL) AS t_n{i}"]
        if c in sum_columns:
            aggs += [f"CAST(sum(CASE WHEN {SIDE} = 0 THEN CAST({quote(c)} AS {dec}) END) AS {dec}) AS s_s{i}",
                     f"CAST(sum(CASE WHEN {SIDE} = 1 THEN CAST({quote(c)} AS {dec}) END) AS {dec}) AS t_s{i}"]
    aggs = [F.expr(a) for a in aggs]
    wide = tagged_union(s, t).agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.col(f"s_n{i}").alias("source_nulls"), F.col(f"t_n{i}").alias("target_nulls"),
                 (F.col(f"s_s{i}") if c in sum_columns else F.lit(None).cast(dec)).alias("source_sum"),
                 (F.col(f"t_s{i}") if c in sum_columns else F.lit(None).cast(dec)).alias("target_sum"))
        for i, c in enumerate(cols)])
    return wide.select("source_rows", "target_rows", F.inline(entries)).select(
        "column_name", "source_rows", "target_rows", "source_nulls", "target_nulls",
        "source_sum", "target_sum")


def compare_profiles(s: DataFrame, t: DataFrame, columns: list[str] | None = None,
                     lg_k: int = 12) -> DataFrame:
    """Per column, side by side: nulls, estimated distinct values, smallest and largest.

    One global aggregation over both tables. Distinct counts are HLL sketches of a
    64-bit hash of each non-null value (any type, exact for small counts, about 1%
    off otherwise at the default size); smallest and largest values are exact and reported
    as text.
    """
    s, t, cols = align(s, t, columns)
    both = tagged_union(s, t)
    types = {f.name: f.dataType for f in both.schema.fields}
    orderable = {c for c in cols if not isinstance(types[c], T.MapType)}
    aggs = []
    for i, c in enumerate(cols):
        for side, tag in ((0, "s"), (1, "t")):
            mine, col = f"{SIDE} = {side}", quote(c)
            aggs += [f"count_if({mine} AND {col} IS NULL) AS {tag}_n{i}",
                     f"CAST(coalesce(hll_sketch_estimate(hll_sketch_agg(CASE WHEN {mine} AND "
                     f"{col} IS NOT NULL THEN xxhash64({col}) END, {lg_k})), 0) AS BIGINT) AS {tag}_d{i}"]
            if c in orderable:
                aggs += [f"min(CASE WHEN {mine} THEN {col} END) AS {tag}_lo{i}",
                         f"max(CASE WHEN {mine} THEN {col} END) AS {tag}_hi{i}"]
    aggs = [F.expr(a) for a in aggs]
    wide = both.agg(*aggs)

    def text_of(name: str, c: str) -> str:
        return text_sql(name, types[c]) if c in orderable else "CAST(NULL AS STRING)"

    entries = ", ".join(
        f"named_struct('column_name', {literal(c)}, 'source_nulls', s_n{i}, 'target_nulls', t_n{i}, "
        f"'source_distinct', s_d{i}, 'target_distinct', t_d{i}, "
        f"'source_min', {text_of(f's_lo{i}', c)}, 'target_min', {text_of(f't_lo{i}', c)}, "
        f"'source_max', {text_of(f's_hi{i}', c)}, 'target_max', {text_of(f't_hi{i}', c)})"
        for i, c in enumerate(cols))
    return wide.select(F.expr(f"inline(array({entries}))"))


def compare_totals_by(s: DataFrame, t: DataFrame, by: list[str], amount: str) -> DataFrame:
    """Row counts and exact amount sums per group on both sides, with a match flag."""
    dec = _sum_type(s, t, columns=[amount])
    both = tagged_union(s.select(*by, amount), t.select(*by, amount))
    v = F.col(amount).cast(dec)
    out = both.groupBy(*by).agg(
        F.count_if(F.col(SIDE) == 0).alias("source_rows"),
        F.count_if(F.col(SIDE) == 1).alias("target_rows"),
        F.coalesce(F.sum(F.when(F.col(SIDE) == 0, v)), F.lit(0)).cast(dec).alias("source_amount"),
        F.coalesce(F.sum(F.when(F.col(SIDE) == 1, v)), F.lit(0)).cast(dec).alias("target_amount"))
    return out.withColumn("matches", (F.col("source_rows") == F.col("target_rows"))
                          & (F.col("source_amount") == F.col("target_amount")))


def row_hashes(df: DataFrame, columns: list[str]) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of a full row; null flags keep null and '' apart."""
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = []
    for c in columns:
        nested = isinstance(types[c], (T.ArrayType, T.MapType, T.StructType))
        # A hash passes over nulls within a value; its JSON text keeps them.
        value = F.to_json(F.struct(c), {"ignoreNullFields": "false"}) if nested else F.col(c)
        parts += [value, F.col(c).isNull()]
    return F.xxhash64(*parts), F.xxhash64(F.lit("second-hash"), *parts)


def compare_bucket_checksums(s: DataFrame, t: DataFrame, key: str, buckets: int = 1024,
                             columns: list[str] | None = None) -> DataFrame:
    """Per key bucket: row counts and whether both sides hold the same multiset of rows.

    A bucket's checksum is the exact decimal sum of two 64-bit row hashes, which is
    independent of row order; one aggregation over both tables, output of at most
    ``buckets + 1`` rows. Equal buckets always match; a differing bucket matches
    only on a 128-bit hash collision.
    """
    s, t, cols = align(s, t, columns)
    both = tagged_union(s, t)
    h1, h2 = row_hashes(both, cols)
    k = F.col(key)
    bucket = F.when(k.isNull(), F.lit(-1)).otherwise(F.pmod(k, F.lit(buckets))).cast("int")
    d = "decimal(38,0)"
    src, tgt = F.col(SIDE) == 0, F.col(SIDE) == 1
    agg = (both.select(bucket.alias("bucket"), F.col(SIDE), h1.cast(d).alias("h1"),
                       h2.cast(d).alias("h2"))
           .groupBy("bucket").agg(
               F.count_if(src).alias("source_rows"), F.count_if(tgt).alias("target_rows"),
               F.sum(F.when(src, F.col("h1"))).alias("sh1"), F.sum(F.when(tgt, F.col("h1"))).alias("th1"),
               F.sum(F.when(src, F.col("h2"))).alias("sh2"), F.sum(F.when(tgt, F.col("h2"))).alias("th2")))
    matches = ((F.col("source_rows") == F.col("target_rows"))
               & F.col("sh1").eqNullSafe(F.col("th1")) & F.col("sh2").eqNullSafe(F.col("th2")))
    return agg.select("bucket", "source_rows", "target_rows", matches.alias("matches"))


def key_set_operations(s_keys: DataFrame, t_keys: DataFrame, key: str) -> DataFrame:
    """Sizes of union, intersect and except of two key columns, distinct and ALL forms.

    One aggregation to per-key counts on each side, then one global fold: the same
    numbers as running the seven set operations, without seven shuffles.
    """
    per_key = tagged_union(s_keys.select(key), t_keys.select(key)).groupBy(key).agg(
        F.count_if(F.col(SIDE) == 0).alias("a"), F.count_if(F.col(SIDE) == 1).alias("b"))
    a, b = F.col("a"), F.col("b")
    totals = per_key.agg(
        F.count(F.lit(1)).alias("union"),
        F.sum(a + b).alias("union_all"),
        F.count_if((a > 0) & (b > 0)).alias("intersect"),
        F.sum(F.least(a, b)).alias("intersect_all"),
        F.count_if((a > 0) & (b == 0)).alias("except"),
        F.sum(F.greatest(a - b, F.lit(0))).alias("except_all"),
        F.sum(F.greatest(b - a, F.lit(0))).alias("reverse_except_all"))
    names = ["union", "union_all", "intersect", "intersect_all", "except", "except_all",
             "reverse_except_all"]
    entries = F.array(*[F.struct(F.lit(n).alias("operation"),
                                 F.coalesce(F.col(n), F.lit(0)).cast("long").alias("rows"))
                        for n in names])
    return totals.select(F.inline(entries))
