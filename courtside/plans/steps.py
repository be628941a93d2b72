"""Single steps of the larger jobs, each runnable on its own over a data folder.

These expose the building blocks (scans, filters, joins, windows, labels,
metrics, loading steps) so each can be inspected, tested and scheduled by
itself. Every function takes (spark, data_dir) and works on the whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.columns import season_label, season_start_of_id
from courtside.operators import features as feats
from courtside.operators import form, metrics
from courtside.plans import ingest
from courtside.plans.common import games_of, warehouse_for
from courtside.sources import responses as R
from courtside.sources.schemas import PLAYER_BOX_SCORES, TEAM_GAME_LOG, TEAM_SEASONS
from courtside.sources.tables import read_table, read_table_or_empty

MODEL_COLUMNS = [*feats.FEATURES, "result_1"]


def _log(spark, data_dir):
    return read_table(spark, data_dir, "team_game_log")


# ---------------------------------------------------------------- scans and sinks

def scan_table(spark: SparkSession, data_dir: str, name: str = "team_game_log",
               columns: list[str] | None = None) -> DataFrame:
    """A stored table read with its explicit schema; only ``columns`` reach the scan."""
    df = read_table(spark, data_dir, name)
    return df.select(*columns) if columns else df


def team_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The team list (id and full name) with the number of teams on every row.

    The count is a one-row aggregate joined to every row (a broadcast of one row).
    """
    teams = read_table(spark, data_dir, "team_directory").select("team_id", "full_name")
    total = teams.agg(F.count(F.lit(1)).alias("teams"))
    return teams.crossJoin(F.broadcast(total))


def _classified(spark, data_dir):
    return R.classify(read_table(spark, data_dir, "api_responses"))


def ingest_game_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of every usable game-log response, typed, team_id from the request."""
    ok = R.usable(_classified(spark, data_dir), R.GAME_LOGS)
    return R.explode_rows(ok, TEAM_GAME_LOG, {"team_id": F.col("team_id")},
                          keep=["response_id"])


def ingest_team_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of every usable dashboard response, team and season from the request."""
    ok = R.usable(_classified(spark, data_dir), R.DASHBOARDS)
    return R.explode_rows(ok, TEAM_SEASONS, {"team_id": F.col("team_id"),
                                             "season": F.col("season")}, keep=["response_id"])


def ingest_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every player row of every usable box-score response; TO becomes turnover."""
    ok = R.usable(_classified(spark, data_dir), R.BOX_SCORES)
    return R.explode_rows(ok, PLAYER_BOX_SCORES, {"game_id": F.col("game_id")},
                          keep=["response_id"])


def stamp_request_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-score rows whose game_id and game_date come from the request, not the payload."""
    classified = _classified(spark, data_dir)
    games = ingest.game_dates(_log(spark, data_dir))
    return ingest.box_rows_for(games, classified)


def quarantine_bad_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses that are not usable, with the reason."""
    return R.quarantined(_classified(spark, data_dir))


def ensure_table(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The box-score table, created empty with its fixed schema when absent."""
    wh = warehouse_for(spark, data_dir, warehouse)
    if not wh.has("player_box_scores"):
        wh.replace("player_box_scores", spark.createDataFrame([], PLAYER_BOX_SCORES))
    return wh.read("player_box_scores")


def replace_table(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Replace the games table with features rebuilt from the log, as one write."""
    wh = warehouse_for(spark, data_dir, warehouse)
    return wh.replace("games", feats.game_features(wh.read("team_game_log")))


def append_by_name(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Append, by column name, the box-score rows of all games that have none stored.

    A game's rows are those of its latest usable response, dated by the game. Columns the table
    lacks make the append fail; missing ones become NULL. Returns the table after the append.
    """
    wh = warehouse_for(spark, data_dir, warehouse)
    absent = ingest.pending_games(ingest.game_dates(wh.read("team_game_log")), wh.read("player_box_scores"),
                                  backfill=True)
    rows = ingest.box_rows_for(absent, _classified(spark, data_dir)).checkpoint(eager=True)
    wh.append("player_box_scores", rows, PLAYER_BOX_SCORES)
    return wh.read("player_box_scores")


def refresh_seasons(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Replace the latest stored season and append newer ones (the season-refresh step)."""
    return ingest.refresh_team_seasons(spark, data_dir, warehouse)


def refresh_games(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Full reload of the game log from responses, then the games table rebuilt from it."""
    wh = warehouse_for(spark, data_dir, warehouse)
    ingest._refresh_game_logs(wh, 2027)
    return wh.read("games", feats.game_features(
        spark.createDataFrame([], TEAM_GAME_LOG), strategy="direct").schema)


# ---------------------------------------------------------------- filters and projections

def filter_year_range(spark: SparkSession, data_dir: str, first_year: int = 2010,
                      last_year: int = 2027) -> DataFrame:
    """Log rows dated within the calendar years, as date bounds the scan can use."""
    import datetime
    lo, hi = datetime.date(first_year, 1, 1), datetime.date(last_year, 12, 31)
    return _log(spark, data_dir).where(F.col("game_date").between(F.lit(lo), F.lit(hi)))


def drop_unfinished(spark: SparkSession, data_dir: str) -> DataFrame:
    return feats.finished_games(_log(spark, data_dir))


def home_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return feats.home_rows(_log(spark, data_dir))


def away_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return feats.away_rows(_log(spark, data_dir))


def suffix_side_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home rows with _1 suffixes and away rows with _2 suffixes, side by side on game_id."""
    log = _log(spark, data_dir)
    return feats.suffix_side(feats.home_rows(log), "1").join(
        feats.suffix_side(feats.away_rows(log), "2"), "game_id", "inner")


def training_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four features in model order and the label, rows with a missing feature dropped."""
    return feats.complete_features(games_of(spark, data_dir)).select(*MODEL_COLUMNS)


def games_after_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games dated strictly after the last loaded box-score date (all when none loaded)."""
    games = ingest.game_dates(_log(spark, data_dir))
    mark = read_table(spark, data_dir, "player_box_scores").agg(F.max("game_date").alias("mark"))
    return games.crossJoin(F.broadcast(mark)).where(
        F.col("mark").isNull() | (F.col("game_date") > F.col("mark"))).drop("mark")


# ---------------------------------------------------------------- joins

def pair_home_away(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home and away rows joined on game_id; one-sided games drop, repeated sides multiply."""
    log = _log(spark, data_dir)
    home = feats.home_rows(log).select("game_id", "season_id", "game_date",
                                       F.col("team_id").alias("team_id_1"),
                                       F.col("pts").alias("pts_1"))
    away = feats.away_rows(log).select("game_id", F.col("team_id").alias("team_id_2"),
                                       F.col("pts").alias("pts_2"))
    return home.join(away, "game_id", "inner")


def unloaded_same_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games dated on the last loaded date that have no box row on that date."""
    games = ingest.game_dates(_log(spark, data_dir))
    box = read_table(spark, data_dir, "player_box_scores")
    mark = box.agg(F.max("game_date").alias("mark"))
    loaded = box.join(F.broadcast(mark), box.game_date == mark.mark).select("game_id").distinct()
    return games.crossJoin(F.broadcast(mark)).where(F.col("game_date") == F.col("mark")) \
        .join(loaded, "game_id", "left_anti").drop("mark")


def team_season_grid(spark: SparkSession, data_dir: str, as_of_year: int = 2027) -> DataFrame:
    """Every team crossed with every season to refresh (the seasons table is a few rows)."""
    return ingest.season_refresh_plan(spark, data_dir, as_of_year).select("team_id", "season")


# ---------------------------------------------------------------- aggregates

def latest_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.latest_season(read_table_or_empty(spark, data_dir, "team_seasons"))


def latest_loaded_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "player_box_scores").agg(
        F.max("game_date").alias("latest_loaded_date"))


def loaded_games_on_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct game ids loaded on the last loaded date."""
    box = read_table(spark, data_dir, "player_box_scores")
    mark = box.agg(F.max("game_date").alias("mark"))
    return box.join(F.broadcast(mark), box.game_date == mark.mark).select("game_id").distinct()


def dedup_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per paired game id with its earliest date."""
    return ingest.game_dates(_log(spark, data_dir))


# ---------------------------------------------------------------- windows and ordering

def _sides(spark, data_dir, include_current=True):
    log = _log(spark, data_dir)
    split = feats.needs_split(log)
    return log, split


def home_avg_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    log, split = _sides(spark, data_dir)
    return feats.side_averages(feats.home_rows(log), "avg_pts_1", split=split).select(
        "game_id", "team_id", "season_id", "game_date", "pts", "avg_pts_1")


def away_avg_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    log, split = _sides(spark, data_dir)
    return feats.side_averages(feats.away_rows(log), "avg_pts_2", split=split).select(
        "game_id", "team_id", "season_id", "game_date", "pts", "avg_pts_2")


def home_avg_allowed(spark: SparkSession, data_dir: str) -> DataFrame:
    return games_of(spark, data_dir).select("game_id", "team_id_1", "season_id", "game_date",
                                            "pts_2", "avg_pts_opp_1")


def away_avg_allowed(spark: SparkSession, data_dir: str) -> DataFrame:
    return games_of(spark, data_dir).select("game_id", "team_id_2", "season_id", "game_date",
                                            "pts_1", "avg_pts_opp_2")


def order_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's rows numbered by season, date and game id (row order is not kept).

    Numbered with range partitioning, so a team with a large share of all
    games is spread over many tasks.
    """
    from courtside.operators.windows import global_row_number
    rows = _log(spark, data_dir).select("team_id", "season_id", "game_date", "game_id")
    return global_row_number(rows, ["season_id", "game_date", "game_id"],
                             partition_cols=["team_id"])


def latest_home_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return form.home_form(games_of(spark, data_dir))


def latest_away_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return form.away_form(games_of(spark, data_dir))


# ---------------------------------------------------------------- set operations

def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of all game-log and box-score responses in one frame, by column name.

    Columns one kind of response lacks are NULL in its rows; minutes, a
    whole number in game logs and clock text in box scores, are kept as text.
    """
    logs = ingest_game_logs(spark, data_dir).withColumns({
        "source": F.lit(R.GAME_LOGS), "min": F.col("min").cast("string")})
    box = ingest_box_scores(spark, data_dir).withColumn("source", F.lit(R.BOX_SCORES))
    return logs.unionByName(box, allowMissingColumns=True)


def pending_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.pending_games(ingest.game_dates(_log(spark, data_dir)),
                                read_table(spark, data_dir, "player_box_scores"))


# ---------------------------------------------------------------- scalar functions

def parse_game_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game dates of the landed game-log rows as dates, with their calendar year."""
    rows = ingest_game_logs(spark, data_dir)
    return rows.select("team_id", "game_id", "game_date", F.year("game_date").alias("year"))


def season_label_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season labels ('2009-10', '1999-00') of every season start year in the log."""
    starts = _log(spark, data_dir).select(
        season_start_of_id(F.col("season_id")).alias("start_year")).distinct()
    return starts.select("start_year", season_label(F.col("start_year")).alias("season"))


def seasons_to_refresh(spark: SparkSession, data_dir: str, as_of_year: int = 2027) -> DataFrame:
    stored = read_table_or_empty(spark, data_dir, "team_seasons")
    return ingest.seasons_to_fetch(stored, as_of_year)


def point_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both recomputed margins beside the feed's own home margin."""
    return games_of(spark, data_dir).select("game_id", "pts_1", "pts_2", "plus_minus",
                                            "plus_minus_1", "plus_minus_2")


def win_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return games_of(spark, data_dir).select("game_id", "plus_minus_1", "result_1", "result_2")


def predicted_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class (p > 0.5) of the fixed stand-in score for every complete game."""
    from courtside.plans.modeling import stand_in_rows
    rows = stand_in_rows(games_of(spark, data_dir))
    return rows.select("game_id", "p", metrics.predicted_class(F.col("p")).alias("predicted"))


def expected_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win chance and EV of both sides for every pricing request (saved model)."""
    from courtside.plans.pricing import price_matchups
    return price_matchups(spark, data_dir).select("request_id", "odds_1", "odds_2", "win_pct",
                                                  "ev_1", "ev_2")


# ---------------------------------------------------------------- evaluation aggregates

def _report(spark, data_dir):
    from courtside.plans.modeling import LABEL, stand_in_rows
    return metrics.rates(metrics.confusion(stand_in_rows(games_of(spark, data_dir)), LABEL, "p"))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir).select("n", "accuracy")


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir).select("n", "log_loss")


def precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir).select("n", "tp", "fp", "precision")


def recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir).select("n", "tp", "fn", "recall")


def f1(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir).select("n", "tp", "fp", "fn", "f1")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    from courtside.plans.modeling import exact_roc_auc
    return exact_roc_auc(spark, data_dir)
