"""Game-feature jobs over the stored team game log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import features, names, schedule
from courtside.plans.common import warehouse_for
from courtside.sources.tables import read_table


def game_features(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build the labelled ``games`` table from ``team_game_log`` and replace it.

    Reads the log from the warehouse (or ``data_dir``), never writes to the
    log, and returns the ``games`` table as written.
    """
    wh = warehouse_for(spark, data_dir, warehouse)
    games = features.game_features(wh.read("team_game_log"))
    return wh.replace("games", games)


def pregame_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game features whose means use only games before the one labelled."""
    games = features.pregame_features(read_table(spark, data_dir, "team_game_log"))
    return games.select("game_id", "season_id", "game_date", "team_id_1", "team_id_2",
                        *features.FEATURES, "result_1", "result_2")


def _games(spark: SparkSession, data_dir: str) -> DataFrame:
    from courtside.plans.common import games_of
    return games_of(spark, data_dir)


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "team_game_log")


def team_latest_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest home and away form of every team name."""
    from courtside.operators import form
    return form.team_latest_form(_games(spark, data_dir))


def matchup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four model features attached to every pricing request."""
    from courtside.operators import form
    requests = read_table(spark, data_dir, "matchup_requests")
    return form.matchup_features(requests, _games(spark, data_dir))


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    from courtside.operators import season
    return season.season_standings(_games(spark, data_dir))


def head_to_head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    from courtside.operators import season
    return season.head_to_head_records(_games(spark, data_dir))


def team_season_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    from courtside.operators import season
    return season.team_season_splits(_games(spark, data_dir))


def league_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from courtside.operators import season
    return season.league_season_summary(_games(spark, data_dir))


def plus_minus_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    from courtside.operators import season
    return season.plus_minus_mismatches(_games(spark, data_dir))


def unpaired_games(spark: SparkSession, data_dir: str) -> DataFrame:
    from courtside.operators import quality
    return quality.unpaired_games(_log(spark, data_dir))


def game_log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from courtside.operators import quality
    return quality.game_log_quality_report(_log(spark, data_dir))


def game_type_split(spark: SparkSession, data_dir: str) -> DataFrame:
    from courtside.operators import quality
    return quality.game_type_split(_log(spark, data_dir))


def team_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    from courtside.operators import quality
    return quality.team_name_history(_log(spark, data_dir),
                                     read_table(spark, data_dir, "team_directory"))


def dashboard_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    from courtside.operators import quality
    return quality.dashboard_reconciliation(read_table(spark, data_dir, "team_seasons"),
                                            _log(spark, data_dir))


def extended_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season-to-date rebounds, assists, turnovers and shooting per team and game."""

    from courtside.operators.windows import HOT_KEY_ROWS, largest_group, running_means
    rows = features.finished_games(_log(spark, data_dir)).distinct()
    both = F.col("fgm").isNotNull() & F.col("fga").isNotNull()
    split = largest_group(rows, ["team_id", "season_id"], HOT_KEY_ROWS) > HOT_KEY_ROWS
    out = running_means(
        rows, ["team_id", "season_id"], "game_date", "game_id",
        {"avg_reb": F.col("reb"), "avg_ast": F.col("ast"), "avg_tov": F.col("tov"),
         "_fgm": F.when(both, F.col("fgm")), "_fga": F.when(both, F.col("fga"))},
        extra_counts={"games_to_date": F.lit(True)},
        tie_cols=["pts", "reb", "ast", "tov", "fgm", "fga"], split=split)
    fg = F.when(F.col("_fga") > 0, F.col("_fgm") / F.col("_fga"))
    return out.select("team_id", "season_id", "game_id", "game_date", "games_to_date",
                      "avg_reb", "avg_ast", "avg_tov", fg.alias("fg_pct_to_date"))


def approx_points_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """10th, 50th and 90th percentile of team points per season (each a real value)."""
    rows = _log(spark, data_dir).where(F.col("pts").isNotNull() & F.col("wl").isNotNull())
    q = F.percentile_approx("pts", [0.1, 0.5, 0.9], accuracy)
    out = rows.groupBy("season_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("season_id", "n", F.col("q")[0].cast("int").alias("p10"),
                      F.col("q")[1].cast("int").alias("p50"), F.col("q")[2].cast("int").alias("p90"))


def opponent_adjusted_ratings(spark: SparkSession, data_dir: str, tol: float = 1e-6,
                              max_iter: int = 1_000_000) -> DataFrame:
    """Season ratings that adjust mean margin for opponent strength (iterative solve)."""
    from courtside.operators import ratings
    return ratings.opponent_adjusted_ratings(spark, _games(spark, data_dir), tol, max_iter)


def rest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since each side's previous game, for every paired game."""
    return schedule.rest_days(_log(spark, data_dir))


def resolve_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The team behind every name in pricing requests and odds, or why there is none."""
    requests = read_table(spark, data_dir, "matchup_requests")
    quotes = read_table(spark, data_dir, "odds_lines")
    used = requests.select(F.explode(F.array("team_name_1", "team_name_2")).alias("name")).union(
        quotes.select(F.explode(F.array("home_team", "away_team"))))
    return names.resolve_names(used, read_table(spark, data_dir, "team_directory"), _log(spark, data_dir))
