"""Loading landed responses into the stored tables.

Full reload of game logs, incremental team-season load, resumable and
backfilling box-score loads, box-score upsert, and the combined update flow.
Every job reads the stored tables from a warehouse (falling back to the
delivered data folder), writes only to the warehouse, and records unusable
responses with their reason in a quarantine table so they can be retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.columns import season_label
from courtside.operators import features as feats
from courtside.operators import quality
from courtside.operators.windows import global_row_number
from courtside.plans.common import saved_keys, warehouse_for
from courtside.sources import responses as R
from courtside.sources.schemas import PLAYER_BOX_SCORES, TEAM_GAME_LOG, TEAM_SEASONS
from courtside.sources.tables import Warehouse, conform, read_table, read_table_or_empty

DEFAULT_SEASON = "2009-10"


def _quarantine(wh: Warehouse, classified: DataFrame, endpoint: str) -> None:
    wh.replace(f"quarantine_{endpoint}", R.quarantined(classified, endpoint))


# ---------------------------------------------------------------- game logs

def parse_game_logs(classified: DataFrame, as_of_year: int = 2027,
                    first_year: int = 2010) -> DataFrame:
    """Team game-log rows from usable game-log responses, latest response per (team, game)."""
    ok = R.usable(classified, R.GAME_LOGS)
    rows = R.explode_rows(ok, TEAM_GAME_LOG, {"team_id": F.col("team_id")},
                          keep=["response_id", "fetched_at"])
    year = F.year("game_date")
    rows = rows.where((year >= first_year) & (year <= as_of_year))
    cols = [f.name for f in TEAM_GAME_LOG.fields if f.name not in ("team_id", "game_id")]
    best = F.max_by(F.struct(*cols), F.struct("fetched_at", "response_id")).alias("_r")
    latest = rows.groupBy("team_id", "game_id").agg(best).select("team_id", "game_id", "_r.*")
    return latest.select(*[f.name for f in TEAM_GAME_LOG.fields])


def refresh_game_logs(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                      as_of_year: int = 2027) -> DataFrame:
    """Full reload of team game logs from landed responses, then rebuild ``games``."""
    wh = warehouse_for(spark, data_dir, warehouse)
    return _refresh_game_logs(wh, as_of_year)


def _refresh_game_logs(wh: Warehouse, as_of_year: int) -> DataFrame:
    classified = R.classify_once(wh.read("api_responses"), R.GAME_LOGS)
    _quarantine(wh, classified, R.GAME_LOGS)
    log = wh.replace("team_game_log", parse_game_logs(classified, as_of_year))
    wh.replace("games", feats.game_features(log))
    return log


def reload_changes(spark: SparkSession, data_dir: str, as_of_year: int = 2027) -> DataFrame:
    """What a full reload would add to, drop from or change in the stored log; nothing is written to it."""
    classified = R.classify_once(read_table(spark, data_dir, "api_responses"), R.GAME_LOGS)
    return quality.log_changes(read_table(spark, data_dir, "team_game_log"), parse_game_logs(classified, as_of_year))


# ---------------------------------------------------------------- team seasons

def latest_season(stored: DataFrame) -> DataFrame:
    """One row: the greatest stored season label, or the default when empty."""
    return stored.agg(F.coalesce(F.max("season"), F.lit(DEFAULT_SEASON)).alias("latest"))


def seasons_to_fetch(stored: DataFrame, as_of_year: int) -> DataFrame:
    """Season labels from the latest stored one's start year up to as_of_year - 1."""
    start = F.substring("latest", 1, 4).try_cast("int")
    last = F.lit(as_of_year - 1)
    years = F.when(start <= last, F.sequence(start, last)).otherwise(F.array().cast("array<int>"))
    return latest_season(stored).select(
        "latest", F.explode(years).alias("start_year")).select(
        season_label(F.col("start_year")).alias("season"),
        (season_label(F.col("start_year")) == F.col("latest")).alias("replaces_stored"))


def season_refresh_plan(spark: SparkSession, data_dir: str, as_of_year: int = 2027) -> DataFrame:
    """Every (team, season) dashboard request an incremental season load must make."""
    stored = read_table_or_empty(spark, data_dir, "team_seasons")
    teams = read_table(spark, data_dir, "team_directory").select("team_id", "full_name")
    seasons = seasons_to_fetch(stored, as_of_year)
    return teams.crossJoin(F.broadcast(seasons)).select(
        "team_id", "full_name", "season", "replaces_stored")


def refresh_team_seasons(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                         as_of_year: int = 2027) -> DataFrame:
    """Drop the latest stored season, then load it and every newer one from responses."""
    wh = warehouse_for(spark, data_dir, warehouse)
    return _refresh_team_seasons(wh, as_of_year)


def _refresh_team_seasons(wh: Warehouse, as_of_year: int) -> DataFrame:
    stored = wh.read("team_seasons")
    latest = latest_season(stored)
    seasons = seasons_to_fetch(stored, as_of_year).select("season")
    requests = wh.read("team_directory").select("team_id").crossJoin(F.broadcast(seasons))
    classified = R.classify_once(wh.read("api_responses"), R.DASHBOARDS)
    _quarantine(wh, classified, R.DASHBOARDS)
    answers = R.latest_per_key(R.usable(classified, R.DASHBOARDS), ["team_id", "season"])
    answered = requests.join(answers, ["team_id", "season"], "inner")
    fetched = R.explode_rows(answered, TEAM_SEASONS,
                             {"team_id": F.col("team_id"), "season": F.col("season")})
    kept = stored.join(F.broadcast(latest), stored.season == latest.latest, "left_anti")
    return wh.replace("team_seasons", conform(kept.unionByName(fetched), TEAM_SEASONS))


# ---------------------------------------------------------------- box scores

def game_dates(log: DataFrame) -> DataFrame:
    """Distinct paired games with their earliest date."""
    away = feats.away_rows(log).select("game_id")
    return (feats.home_rows(log).select("game_id", "game_date").join(away, "game_id", "left_semi")
            .groupBy("game_id").agg(F.min("game_date").alias("game_date")))


def pending_games(games: DataFrame, box: DataFrame, backfill: bool = False) -> DataFrame:
    """Games a box-score load still has to fetch.

    Resumable (default): games dated on the last loaded date that have no box
    row on that date, plus every later game; every game when nothing is
    loaded. Earlier games that never loaded stay skipped. With ``backfill``,
    every game with no box row at all.
    """
    if backfill:
        return games.join(box.select("game_id").distinct(), "game_id", "left_anti")
    mark = box.agg(F.max("game_date").alias("mark"))
    loaded_on_mark = box.join(F.broadcast(mark), box.game_date == mark.mark) \
        .select("game_id").distinct()
    keyed = games.crossJoin(F.broadcast(mark))
    later = keyed.where(F.col("mark").isNull() | (F.col("game_date") > F.col("mark")))
    on_mark = keyed.where(F.col("game_date") == F.col("mark")) \
        .join(loaded_on_mark, "game_id", "left_anti")
    return later.unionByName(on_mark).select("game_id", "game_date")


def box_score_work_list(spark: SparkSession, data_dir: str) -> DataFrame:
    pending = pending_games(game_dates(read_table(spark, data_dir, "team_game_log")),
                            read_table_or_empty(spark, data_dir, "player_box_scores"))
    return global_row_number(pending, ["game_date", "game_id"]).select(
        "game_id", "game_date", "position")


def box_rows_for(games: DataFrame, classified: DataFrame) -> DataFrame:
    """Player rows of each game's latest usable box-score response, dated by the game."""
    answers = R.latest_per_key(R.usable(classified, R.BOX_SCORES), ["game_id"])
    answered = games.join(answers.drop("game_date") if "game_date" in answers.columns else answers,
                          "game_id", "inner")
    return R.explode_rows(answered, PLAYER_BOX_SCORES,
                          {"game_id": F.col("game_id"), "game_date": F.col("game_date")}, strict=True)


def _load_box_scores(wh: Warehouse, backfill: bool) -> DataFrame:
    box = wh.read("player_box_scores")
    pending = pending_games(game_dates(wh.read("team_game_log")), box, backfill)
    classified = R.classify_once(wh.read("api_responses"), R.BOX_SCORES)
    _quarantine(wh, classified, R.BOX_SCORES)
    rows = box_rows_for(pending, classified).checkpoint(eager=True)
    wh.append("player_box_scores", rows, PLAYER_BOX_SCORES)
    return rows


def refresh_box_scores(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Resumable box-score load; returns the rows appended.

    The rows are materialised before the append, so the pending list is never
    re-evaluated against the grown table. The append commits as one Spark
    write job: a game's rows land together or not at all.
    """
    return _load_box_scores(warehouse_for(spark, data_dir, warehouse), backfill=False)


def backfill_box_scores(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Box-score load that also retries every earlier game that never loaded."""
    rows = _load_box_scores(warehouse_for(spark, data_dir, warehouse), backfill=True)
    return rows.select("player_id", "player_name", "team_id", "min", "pts", "turnover",
                       "game_id", "game_date")


def late_box_score_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games behind the load mark, never loaded, for which a usable response has landed."""
    box = read_table_or_empty(spark, data_dir, "player_box_scores")
    games = game_dates(read_table(spark, data_dir, "team_game_log"))
    mark = box.agg(F.max("game_date").alias("mark"))
    behind = games.crossJoin(F.broadcast(mark)).where(F.col("game_date") < F.col("mark")) \
        .join(box.select("game_id").distinct(), "game_id", "left_anti")
    ok = R.usable(R.classify(read_table(spark, data_dir, "api_responses")), R.BOX_SCORES)
    counts = ok.groupBy("game_id").agg(F.count(F.lit(1)).alias("responses"),
                                       F.max("fetched_at").alias("last_fetched_at"))
    return behind.join(counts, "game_id", "inner").select(
        "game_id", "game_date", "responses", "last_fetched_at")


def merge_box_scores(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Upsert: each game with a usable, non-empty latest response gets exactly its rows."""
    wh = warehouse_for(spark, data_dir, warehouse)
    box = wh.read("player_box_scores")
    classified = R.classify_once(wh.read("api_responses"), R.BOX_SCORES)
    _quarantine(wh, classified, R.BOX_SCORES)
    answers = R.latest_per_key(R.usable(classified, R.BOX_SCORES), ["game_id"]) \
        .where(F.size("rows") > 0)
    stored_dates = box.groupBy("game_id").agg(F.min("game_date").alias("game_date"))
    sourced = answers.join(stored_dates, "game_id", "left")
    fresh = R.explode_rows(sourced, PLAYER_BOX_SCORES,
                           {"game_id": F.col("game_id"), "game_date": F.col("game_date")}, strict=True)
    kept = box.join(saved_keys(answers.select("game_id")), "game_id", "left_anti")
    merged = conform(kept.unionByName(fresh), PLAYER_BOX_SCORES)
    return wh.replace("player_box_scores", merged)


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable responses with the reason, and whether a later usable one replaced them."""
    classified = R.classify(read_table(spark, data_dir, "api_responses"))
    bad = R.quarantined(classified)
    ok = classified.where(F.col("reason").isNull()).groupBy("endpoint", *R.REQUEST_KEYS) \
        .agg(F.max("fetched_at").alias("_last_ok"))
    keys = ["endpoint", *R.REQUEST_KEYS]
    cond = [bad[k].eqNullSafe(ok[k]) for k in keys]
    joined = bad.join(ok, cond, "left")
    superseded = F.coalesce(F.col("_last_ok") > bad["fetched_at"], F.lit(False))
    return joined.select(bad["response_id"], bad["endpoint"], bad["fetched_at"], bad["status"],
                         bad["reason"], superseded.alias("superseded"))


# ---------------------------------------------------------------- update flow

STEPS = ["game_logs", "team_seasons", "box_scores"]
TABLES = ["team_game_log", "games", "team_seasons", "player_box_scores"]


def refresh_all_data(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                     as_of_year: int = 2027) -> DataFrame:
    """Reload game logs and features, then team seasons, then box scores; report sizes.

    Each finished step of a run leaves a marker in the warehouse; after a stop,
    the next call with the same warehouse finishes that run, skips its finished
    steps and so appends no row twice. Row counts before the first step are
    recorded once, with it. A finished run is closed, and the next call starts anew.
    """
    wh = warehouse_for(spark, data_dir, warehouse)
    finished = "_refresh_runs_finished"
    run = wh.read(finished).count() if wh.exists(finished) else 0
    before_name = f"_refresh_{run}_sizes_before"
    if not wh.exists(before_name):
        sizes = [(t, wh.read(t).count() if (t != "games" or wh.exists(t)) else 0) for t in TABLES]
        wh.replace(before_name, spark.createDataFrame(sizes, "table_name string, rows bigint"))
    for step in STEPS:
        marker = f"_refresh_{run}_done_{step}"
        if wh.exists(marker):
            continue
        if step == "game_logs":
            _refresh_game_logs(wh, as_of_year)
        elif step == "team_seasons":
            _refresh_team_seasons(wh, as_of_year)
        else:
            _load_box_scores(wh, backfill=False)
        wh.replace(marker, spark.createDataFrame([(step,)], "step string"))
    after = spark.createDataFrame([(t, wh.read(t).count()) for t in TABLES],
                                  "table_name string, rows bigint")
    before = wh.read(before_name).withColumnRenamed("rows", "_before")
    wh.replace(finished, spark.range(run + 1).toDF("run"))
    return after.join(before, "table_name", "left").select(
        "table_name", "rows", (F.col("rows") - F.coalesce("_before", F.lit(0))).alias("added"))
