"""The team behind each spelling of a team name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import trimmed

#: What a name may match, in the order tried.
RULES = ["exact", "spelling", "abbreviation"]


def loosely(name: Column | str) -> Column:
    """``name`` without surrounding white space and case, also that of letters like É."""
    return F.lower(trimmed(F.col(name) if isinstance(name, str) else name))


def known_spellings(directory: DataFrame, log: DataFrame) -> DataFrame:
    """``rule``, ``spelling`` and the least and greatest ``team_id`` that it stands for, now or in the past."""
    names = directory.select("team_id", F.col("full_name").alias("name")).union(log.select("team_id", "team_name"))
    short = directory.select("team_id", F.col("abbreviation").alias("name")).union(log.select("team_id", "team_abbreviation"))
    spellings = [names.select(F.lit(0).alias("rule"), F.col("name").alias("spelling"), "team_id"),
                 names.select(F.lit(1), loosely("name"), "team_id"), short.select(F.lit(2), loosely("name"), "team_id")]
    return reduce(DataFrame.union, spellings).groupBy("rule", "spelling").agg(
        F.min("team_id").alias("least"), F.max("team_id").alias("greatest"))


def resolve_names(used: DataFrame, directory: DataFrame, log: DataFrame) -> DataFrame:
    """Each distinct ``name`` of ``used`` with how often it is used and the team that the first matching rule gives.

    A rule that several teams meet makes the name ambiguous; later rules don't decide between them. Null names are left out.
    """
    names = used.where("name IS NOT NULL").groupBy("name").agg(F.count("*").alias("uses"))
    tried = F.posexplode(F.array(F.col("name"), loosely("name"), loosely("name"))).alias("rule", "spelling")
    met = names.select("name", tried).join(known_spellings(directory, log), ["rule", "spelling"])
    first = met.groupBy("name").agg(F.min_by(F.struct("rule", "least", "greatest"), "rule").alias("found"))
    one = F.col("found.least") == F.col("found.greatest")
    match = (F.when(F.col("found").isNull(), "none").when(~one, "ambiguous")
             .otherwise(F.get(F.array(*map(F.lit, RULES)), F.col("found.rule"))))
    current = directory.groupBy("team_id").agg(F.min("full_name").alias("full_name"))
    return (names.join(first, "name", "left")
            .select("name", "uses", match.alias("match"), F.when(one, F.col("found.least")).alias("team_id"))
            .join(current, "team_id", "left").select("name", "uses", "match", "team_id", "full_name"))
