"""Latest team form: the lookups that pricing uses.

Home form of a name is the newest game row (by game_date, then game_id) with
that name as team_name_1; away form likewise as team_name_2. The newest row
is picked with ``max_by`` in a grouped aggregation, which reduces each map
partition to one candidate per name and venue before the shuffle, so a team
that plays many games costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _venue_records(games: DataFrame) -> DataFrame:
    """Two records per game row: the home name's view and the away name's view."""
    home = F.struct(F.col("team_name_1").alias("team_name"), F.lit("home").alias("venue"),
                    F.col("avg_pts_1").alias("a"), F.col("avg_pts_opp_1").alias("o"),
                    "game_date", "game_id")
    away = F.struct(F.col("team_name_2").alias("team_name"), F.lit("away").alias("venue"),
                    F.col("avg_pts_2").alias("a"), F.col("avg_pts_opp_2").alias("o"),
                    "game_date", "game_id")
    return games.select(F.inline(F.array(home, away))).where(F.col("team_name").isNotNull())


def _order():
    return F.struct("game_date", "game_id", "a", "o")


def _value():
    return F.struct("a", "o", F.col("game_date").alias("d"))


def latest_forms(games: DataFrame) -> DataFrame:
    """Newest form per (team name, venue) from one pass over the games.

    Each game row yields a home record (team_name_1) and an away record
    (team_name_2); one grouped ``max_by`` keeps the newest record of each name
    at each venue.
    """
    best = F.max_by(_value(), _order()).alias("b")
    return _venue_records(games).groupBy("team_name", "venue").agg(best).select(
        "team_name", "venue", F.col("b.a").alias("avg_pts"), F.col("b.o").alias("avg_pts_opp"),
        F.col("b.d").alias("game_date"))


def _venue(forms: DataFrame, venue: str) -> DataFrame:
    return forms.where(F.col("venue") == venue).select(
        "team_name", F.col("avg_pts").alias(f"{venue}_avg_pts"),
        F.col("avg_pts_opp").alias(f"{venue}_avg_pts_opp"),
        F.col("game_date").alias(f"{venue}_date"))


def home_form(games: DataFrame) -> DataFrame:
    return _venue(latest_forms(games), "home")


def away_form(games: DataFrame) -> DataFrame:
    return _venue(latest_forms(games), "away")


def team_latest_form(games: DataFrame) -> DataFrame:
    """One row per name seen at either venue with its newest home and away form.

    A single aggregation: the home pick orders only home records (the order
    is NULL for away records, and ``max_by`` skips NULL orders), the away pick
    only away records.
    """
    venue = F.col("venue")
    home = F.max_by(_value(), F.when(venue == "home", _order())).alias("h")
    away = F.max_by(_value(), F.when(venue == "away", _order())).alias("w")
    out = _venue_records(games).groupBy("team_name").agg(home, away)
    return out.select("team_name", F.col("h.a").alias("home_avg_pts"),
                      F.col("h.o").alias("home_avg_pts_opp"), F.col("h.d").alias("home_date"),
                      F.col("w.a").alias("away_avg_pts"), F.col("w.o").alias("away_avg_pts_opp"),
                      F.col("w.d").alias("away_date"))


def attach_features(requests: DataFrame, games: DataFrame,
                    home_name: str = "team_name_1", away_name: str = "team_name_2") -> DataFrame:
    """Add the four model features to each request row by exact name match.

    Unmatched names leave their two features NULL; every request row is kept,
    repeats included. The form table (one row per name and venue) is computed
    once and checkpointed; adaptive execution picks each join by its size.
    """
    forms = latest_forms(games).checkpoint(eager=True)
    home = _venue(forms, "home").select(
        F.col("team_name").alias("_h"), F.col("home_avg_pts").alias("avg_pts_1"),
        F.col("home_avg_pts_opp").alias("avg_pts_opp_1"))
    away = _venue(forms, "away").select(
        F.col("team_name").alias("_a"), F.col("away_avg_pts").alias("avg_pts_2"),
        F.col("away_avg_pts_opp").alias("avg_pts_opp_2"))
    out = requests.join(home, requests[home_name] == home["_h"], "left")
    out = out.join(away, out[away_name] == away["_a"], "left")
    return out.drop("_h", "_a")


def matchup_features(requests: DataFrame, games: DataFrame) -> DataFrame:
    out = attach_features(requests, games)
    complete = (F.col("avg_pts_1").isNotNull() & F.col("avg_pts_2").isNotNull()
                & F.col("avg_pts_opp_1").isNotNull() & F.col("avg_pts_opp_2").isNotNull())
    return out.select("request_id", "team_name_1", "team_name_2", "avg_pts_1", "avg_pts_2",
                      "avg_pts_opp_1", "avg_pts_opp_2", complete.alias("complete"))
