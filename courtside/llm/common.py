"""Helpers that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.session import run_folder


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet in the shared folder and read again.

    What follows then reads files that outlive any executor, instead of running ``df`` once more.
    """
    folder = run_folder(df.sparkSession, "llm")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def uniform(*columns: Column | str, seed: int = 0) -> Column:
    """A number in (0, 1) that depends on the columns' values and the seed alone."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12)
    return (bits + F.lit(0.5)) / F.lit(float(1 << 52))


def read_table(spark, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def sums_before(df: DataFrame, group: str, place: str, amount: str, buckets: str, name: str, *ties: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``amount`` over the earlier rows of the same ``group``.

    Rows are ordered by ``place``, a random number in (0, 1), and then by ``ties``. ``buckets`` tells into
    how many ranges of ``place`` a group is cut, so that a large group is summed by many tasks; the table
    of sums by range has one row for each range. ``group`` must not be null.
    ``df`` is read twice and has to give the same rows each time.
    """
    df = df.withColumn("_bucket", F.floor(F.col(place) * F.col(buckets)))
    by_range = Window.partitionBy(group).orderBy("_bucket")
    ranges = (df.groupBy(group, "_bucket").agg(F.sum(amount).alias("_sum"))
              .select(group, "_bucket", (F.sum("_sum").over(by_range) - F.col("_sum")).alias("_start")))
    inside = Window.partitionBy(group, "_bucket").orderBy(place, *ties).rowsBetween(Window.unboundedPreceding, 0)
    return (df.withColumn("_inside", F.sum(amount).over(inside) - F.col(amount))
            .join(ranges, [group, "_bucket"])
            .withColumn(name, F.col("_start") + F.col("_inside")).drop("_bucket", "_start", "_inside"))
