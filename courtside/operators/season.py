"""Season aggregates over labelled games: standings, splits, head-to-head, league summary.

Each game row is unpivoted into one record per side with ``inline`` (a
narrow, per-row operation), then grouped with map-side partial aggregation,
so a team that plays many games never concentrates rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_records(games: DataFrame) -> DataFrame:
    """Two records per game row: the home side's and the away side's view."""
    home = F.struct(
        F.col("team_id_1").alias("team_id"), F.col("team_id_2").alias("opponent_id"),
        F.lit("home").alias("venue"), F.col("pts_1").alias("pts_for"),
        F.col("pts_2").alias("pts_against"), F.col("result_1").alias("won"),
        F.col("result_2").alias("lost"))
    away = F.struct(
        F.col("team_id_2").alias("team_id"), F.col("team_id_1").alias("opponent_id"),
        F.lit("away").alias("venue"), F.col("pts_2").alias("pts_for"),
        F.col("pts_1").alias("pts_against"), F.col("result_2").alias("won"),
        F.col("result_1").alias("lost"))
    return games.select("season_id", "game_id", F.inline(F.array(home, away)))


def season_standings(games: DataFrame) -> DataFrame:
    rec = side_records(games)
    out = rec.groupBy("season_id", "team_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("won").cast("bigint").alias("wins"),
        F.sum("lost").cast("bigint").alias("losses"),
        F.count_if((F.col("venue") == "home") & (F.col("won") == 1)).alias("home_wins"),
        F.count_if((F.col("venue") == "away") & (F.col("won") == 1)).alias("away_wins"),
    )
    return out.select(
        "season_id", "team_id", "games", "wins", "losses",
        (F.col("games") - F.col("wins") - F.col("losses")).alias("ties"),
        "home_wins", "away_wins",
        (F.col("wins") / F.col("games")).alias("win_share"))


def head_to_head_records(games: DataFrame) -> DataFrame:
    rec = side_records(games)
    return rec.groupBy("season_id", "team_id", "opponent_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("won").cast("bigint").alias("wins"),
        F.avg("pts_for").alias("avg_pts_for"),
        F.avg("pts_against").alias("avg_pts_against"))


def team_season_splits(games: DataFrame) -> DataFrame:
    rec = side_records(games)
    margin = F.col("pts_for") - F.col("pts_against")
    return rec.groupBy("season_id", "team_id", "venue").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg("pts_for").alias("avg_scored"),
        F.avg("pts_against").alias("avg_allowed"),
        F.avg(margin).alias("avg_margin"))


def league_season_summary(games: DataFrame) -> DataFrame:
    per_season = games.groupBy("season_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg(F.col("pts_1") + F.col("pts_2")).alias("avg_total_pts"),
        F.avg("plus_minus_1").alias("avg_home_margin"),
        F.avg("result_1").alias("home_win_share"))
    teams = (side_records(games).select("season_id", "team_id").where(F.col("team_id").isNotNull())
             .distinct().groupBy("season_id").agg(F.count(F.lit(1)).alias("teams")))
    return per_season.join(teams, "season_id", "left").select(
        "season_id", "games", F.coalesce("teams", F.lit(0)).cast("bigint").alias("teams"),
        "avg_total_pts", "avg_home_margin", "home_win_share")


def plus_minus_mismatches(games: DataFrame) -> DataFrame:
    feed = F.when(~F.isnan("plus_minus"), F.col("plus_minus"))
    out = games.where(F.col("plus_minus_1").isNotNull()).select(
        "game_id", "game_date", feed.alias("feed_margin"), "plus_minus_1")
    out = out.where(F.col("feed_margin").isNull()
                    | (F.col("feed_margin") != F.col("plus_minus_1").cast("double")))
    return out.withColumn("diff", F.col("feed_margin") - F.col("plus_minus_1"))
