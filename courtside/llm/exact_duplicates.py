"""Exact duplicates by radix partitioning on the bytes of the texts, most significant first.

Every round splits the open groups by their texts' next bytes. The length is the first digit, so all
texts of a group end together. A text that is alone with its digits is done, and a group whose texts
have ended is a group of equal texts; what is compared is always the bytes, never a digest.

Most texts are alone after the length and their first ``FIRST_WIDTH`` bytes. Each later round takes
``GROWTH`` times as many bytes, so a few rounds do for texts of any length, and only the rest of the open
texts is written again. A group's digits are counted before the exchange, so a group of very many copies
costs one row for each task there; names are then given back by a join, which Spark splits if one group is large.

Defined results: runs of white space (space and the controls 9 to 13) count as one space, nothing is
trimmed, and a null text counts as empty. The row with the smallest id stays; rows without an id come last,
and of rows that share an id any one may stay, but one alone. Extra columns are kept, ``keep_id``, ``group_size`` and
``kept`` are replaced, and an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.common import stored

FIRST_WIDTH, GROWTH = 16, 64


def single_spaced(text: Column | str) -> Column:
    """``text`` with one space for each run of white space; null counts as empty."""
    text = F.coalesce((F.col(text) if isinstance(text, str) else text).cast("string"), F.lit(""))
    return F.regexp_replace(text, r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def equal_texts(rows: DataFrame, text: Column) -> DataFrame:
    """``_row`` and ``group`` of every row of ``rows`` whose text another row has too.

    ``_row`` is a unique number of ``rows`` that is the same each time the table is read.
    """
    rest = text.cast("binary")
    open_rows = rows.select("_row", F.octet_length(text).cast("long").alias("group"), rest.alias("rest"))
    width, ended = FIRST_WIDTH, None
    while True:
        digit = F.substring("rest", F.lit(1), F.lit(width)).alias("digit")
        shared = (open_rows.groupBy("group", digit).agg(F.min("_row").alias("least"), F.count("*").alias("n"))
                  .where("n > 1"))
        split = stored(open_rows.select("*", digit).join(shared, ["group", "digit"]).select(
            "_row", F.col("least").alias("group"), F.substring("rest", F.lit(width + 1), F.lit((1 << 31) - 1)).alias("rest")))
        done = split.where(F.octet_length("rest") == 0).select("_row", "group")
        ended = done if ended is None else ended.union(done)
        open_rows = split.where(F.octet_length("rest") > 0)
        if open_rows.isEmpty():
            return ended
        width = min(width * GROWTH, 1 << 30)


def mark_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``keep_id`` (id of the row that stays), ``group_size`` and ``kept``."""
    docs = docs.drop("keep_id", "group_size", "kept")
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()))
    place = F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("id"), "_row")
    members = stored(equal_texts(rows, single_spaced(text)).join(rows.select("_row", place.alias("place")), "_row"))
    groups = members.groupBy("group").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    found = members.join(groups, "group").select("_row", "first", "size")
    alone = F.col("first").isNull()
    return (rows.join(found, "_row", "left")
            .select(*docs.columns, F.when(alone, F.col(doc_id)).otherwise(F.col("first.id")).alias("keep_id"),
                    F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
                    (alone | (F.col("first._row") == F.col("_row"))).alias("kept")))
