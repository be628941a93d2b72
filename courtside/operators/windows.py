"""Running (season-to-date) means that stay balanced when one key is hot.

A plain ``avg(...).over(partitionBy(team, season).orderBy(date, id))`` sends
every row of a (team, season) to one task. When one team plays a large share
of all games that task becomes the straggler. Here the work is split in two
levels instead:

1. Rows are pre-aggregated per (key, date) (sum and count, with map-side
   partial aggregation), and the running totals before each date are taken by
   a window over these daily rows; a key holds at most one row per date.
2. Each row is joined back to the totals before its date and finishes the
   sum with a window over its own (key, date) group only, ordered by id.

The result equals the one-level ROWS frame ordered by (date, id). The split
costs extra shuffles, so callers measure their largest key first
(:func:`largest_group`) and only split when it exceeds ``HOT_KEY_ROWS``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.columns import clean_double


# Rows one window task sorts comfortably; a larger key is split by date.
HOT_KEY_ROWS = 2_000_000


def largest_group(df: DataFrame, keys: Sequence[str], bound: int | None = None) -> int:
    """Row count of the largest group of ``keys`` (one small aggregation job).

    With ``bound``, a table whose total row count is within it returns that
    total without grouping: no group can be larger.
    """
    if bound is not None:
        total = df.count()
        if total <= bound:
            return total
    row = df.groupBy(*keys).count().agg(F.max("count").alias("m")).collect()[0]
    return int(row["m"] or 0)


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Whether one of ``keys`` has more rows than a window task should sort."""
    return largest_group(df, keys, HOT_KEY_ROWS) > HOT_KEY_ROWS


def distinct_rows(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """``columns`` of the different rows of ``df``: rows equal in all columns of ``df`` count once.

    Rows that differ elsewhere only stay apart by a 128-bit hash of the whole row, so the other columns are not
    shuffled. With ``by``, all rows of such a key go to one task, and later windows and sums by it shuffle nothing.
    """
    # a hash skips nulls, so it also takes which columns are null
    row = [part for c in df.columns for part in (F.col(c), F.col(c).isNull())]
    narrow = df.select(*columns, F.xxhash64(*row).alias("_row_1"), F.xxhash64(F.lit(1), *row).alias("_row_2"))
    if by:
        narrow = narrow.repartition(*by)
    return narrow.distinct().drop("_row_1", "_row_2")


def running_means(df: DataFrame, keys: Sequence[str], date_col: str, id_col: str,
                  values: dict[str, Column], include_current: bool = True,
                  extra_counts: dict[str, Column] | None = None,
                  tie_cols: Sequence[str] = (), split: bool = True) -> DataFrame:
    """Add one running-mean column per entry of ``values``.

    ``values`` maps output name to the value column to average; NULL and NaN
    values are skipped and a mean over nothing is NULL. With
    ``include_current`` the frame ends at the current row, else just before
    it. ``extra_counts`` adds running counts of rows where a condition holds.
    ``tie_cols`` order rows that tie on (date, id), such as multiplied copies
    of one game, so that the result does not depend on arrival order.
    """
    keys = list(keys)
    extra_counts = extra_counts or {}
    if not split:
        return _direct(df, keys, date_col, id_col, values, include_current, extra_counts, tie_cols)
    tag = "__rm"
    vals = {f"{tag}_v_{i}": clean_double(c) for i, c in enumerate(values.values())}
    cnts = {f"{tag}_k_{i}": F.when(c, F.lit(1)).otherwise(F.lit(0))
            for i, c in enumerate(extra_counts.values())}
    base = df.withColumns({**vals, **cnts})

    day_aggs = []
    for v in vals:
        day_aggs += [F.sum(v).alias(f"{v}_ds"), F.count(v).alias(f"{v}_dc")]
    for k in cnts:
        day_aggs.append(F.sum(k).alias(f"{k}_ds"))
    daily = base.groupBy(*keys, date_col).agg(*day_aggs)
    before = Window.partitionBy(*keys).orderBy(date_col).rowsBetween(
        Window.unboundedPreceding, -1)
    prior_cols = [F.col(c) for c in keys + [date_col]]
    for v in vals:
        prior_cols.append(F.coalesce(F.sum(f"{v}_ds").over(before), F.lit(0.0)).alias(f"{v}_ps"))
        prior_cols.append(F.coalesce(F.sum(f"{v}_dc").over(before), F.lit(0)).alias(f"{v}_pc"))
    for k in cnts:
        prior_cols.append(F.coalesce(F.sum(f"{k}_ds").over(before), F.lit(0)).alias(f"{k}_ps"))
    prior = daily.select(*prior_cols)

    cond = [base[c].eqNullSafe(prior[c]) for c in keys + [date_col]]
    joined = base.join(prior, cond, "inner").drop(*[prior[c] for c in keys + [date_col]])

    end = 0 if include_current else -1
    within = Window.partitionBy(*keys, date_col).orderBy(id_col, *tie_cols).rowsBetween(
        Window.unboundedPreceding, end)
    out = {}
    for name, v in zip(values, vals):
        s = F.col(f"{v}_ps") + F.coalesce(F.sum(v).over(within), F.lit(0.0))
        n = F.col(f"{v}_pc") + F.count(v).over(within)
        out[name] = F.when(n > 0, s / n)
    for name, k in zip(extra_counts, cnts):
        out[name] = (F.col(f"{k}_ps") + F.coalesce(F.sum(k).over(within), F.lit(0))).cast("bigint")
    helper = [c for c in joined.columns if c.startswith(tag)]
    return joined.withColumns(out).drop(*helper)


def _direct(df, keys, date_col, id_col, values, include_current, extra_counts, tie_cols):
    """The one-level window: one sort per key, for keys known not to be hot."""
    end = 0 if include_current else -1
    w = Window.partitionBy(*keys).orderBy(date_col, id_col, *tie_cols).rowsBetween(
        Window.unboundedPreceding, end)
    out = {name: F.avg(clean_double(c)).over(w) for name, c in values.items()}
    for name, c in extra_counts.items():
        out[name] = F.coalesce(F.sum(F.when(c, F.lit(1)).otherwise(F.lit(0))).over(w),
                               F.lit(0)).cast("bigint")
    return df.withColumns(out)


def global_row_number(df: DataFrame, order_cols: Sequence[str], name: str = "position",
                      partitions: int | None = None,
                      partition_cols: Sequence[str] = ()) -> DataFrame:
    """Number rows 1..n in ``order_cols`` order (within ``partition_cols`` groups)
    without sending a whole group to one task.

    Rows are range-partitioned on (groups, order), numbered within each range
    and group, and shifted by the row counts of the same group in earlier
    ranges. The offsets table has one row per (range, group) present, so a
    group as large as the whole table is spread over all ranges.
    """
    spark = df.sparkSession
    keys = list(partition_cols)
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(partitions, *keys, *order_cols).withColumn(
        "_part", F.spark_partition_id()).checkpoint()  # sampled ranges differ from run to run
    local = ranged.withColumn("_local", F.row_number().over(
        Window.partitionBy("_part", *keys).orderBy(*order_cols)))
    sizes = local.groupBy("_part", *keys).agg(F.max("_local").alias("_size"))
    offsets = sizes.select("_part", *keys, F.coalesce(F.sum("_size").over(
        Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    cond = [local["_part"] == offsets["_part"]] + [local[k].eqNullSafe(offsets[k]) for k in keys]
    out = local.join(offsets, cond, "inner").drop(offsets["_part"], *[offsets[k] for k in keys])
    return out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")) \
        .drop("_part", "_local", "_offset")
