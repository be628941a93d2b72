"""Structured Streaming jobs.

Each ``start_*`` function starts a streaming query from a source folder into
a sink folder with its own checkpoint and returns the running query; the
matching ``read_*`` function returns the sink's current result. The
(spark, data_dir) functions run a job over the delivered table with an
available-now trigger and return the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from courtside.operators import features as feats
from courtside.operators import form
from courtside.operators.odds import QUOTE_COLUMNS, QUOTE_KEY
from courtside.plans.ingest import game_dates, pending_games
from courtside.session import run_folder
from courtside.sources import responses as R
from courtside.sources.schemas import PLAYER_BOX_SCORES, TEAM_GAME_LOG
from courtside.sources.tables import read_table
from courtside.sources.tables import path_exists
from courtside.streaming.common import (committed_batches, latest_by_key, read_batches,
                                        run_to_end, stream_data_table, write_batch)

AVAILABLE_NOW = {"availableNow": True}


def _trigger(writer, trigger):
    return writer.trigger(**(trigger or AVAILABLE_NOW))


# ---------------------------------------------------------------- dedupe requests

def start_dedupe_requests(requests: DataFrame, sink: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Keep the first arriving row per request_id; seen ids live in checkpointed state."""
    out = requests.dropDuplicates(["request_id"])
    return _trigger(out.writeStream.format("parquet").option("path", sink)
                    .option("checkpointLocation", checkpoint).outputMode("append"),
                    trigger).start()


def stream_dedupe_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "streams")
    q = start_dedupe_requests(stream_data_table(spark, data_dir, "matchup_requests"),
                              f"{root}/requests", f"{root}/_checkpoint")
    run_to_end(q)
    return spark.read.schema(read_table(spark, data_dir, "matchup_requests").schema) \
        .parquet(f"{root}/requests")


# ---------------------------------------------------------------- latest odds

_QUOTE_SCHEMA = T.StructType(
    [T.StructField(k, T.DateType() if k == "scrape_date" else T.StringType()) for k in QUOTE_KEY]
    + [T.StructField("line_id", T.LongType()), T.StructField("home_odds", T.DoubleType()),
       T.StructField("away_odds", T.DoubleType()), T.StructField("fetched_at", T.TimestampType())])


def start_latest_odds(odds: DataFrame, sink: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Newest quote per game and book; an older snapshot arriving late never wins."""
    best = F.max_by(F.struct(*QUOTE_COLUMNS), F.struct("fetched_at", "line_id")).alias("q")
    latest = odds.groupBy(*QUOTE_KEY).agg(best).select(
        *QUOTE_KEY, *[F.col(f"q.{c}").alias(c) for c in QUOTE_COLUMNS])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, batch_id)

    return _trigger(latest.writeStream.outputMode("update").foreachBatch(upsert)
                    .option("checkpointLocation", checkpoint), trigger).start()


def read_latest_odds(spark: SparkSession, sink: str) -> DataFrame:
    return latest_by_key(read_batches(spark, sink, _QUOTE_SCHEMA), QUOTE_KEY)


def stream_latest_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "streams")
    q = start_latest_odds(stream_data_table(spark, data_dir, "odds_lines"),
                          f"{root}/latest_quotes", f"{root}/_checkpoint")
    run_to_end(q)
    return read_latest_odds(spark, f"{root}/latest_quotes")


# ---------------------------------------------------------------- payload errors

_ERROR_SCHEMA = T.StructType([
    T.StructField("endpoint", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("total", T.LongType()), T.StructField("bad", T.LongType()),
    T.StructField("bad_share", T.DoubleType())])


def start_payload_errors(responses: DataFrame, sink: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Usable and unusable responses per endpoint and fetch hour; late rows still count."""
    classified = R.classify(responses)
    counts = classified.groupBy("endpoint", F.window("fetched_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("reason").isNotNull()).alias("bad"))
    out = counts.select("endpoint", F.col("w.start").alias("window_start"), "total", "bad",
                        (F.col("bad") / F.col("total")).alias("bad_share"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, batch_id)

    return _trigger(out.writeStream.outputMode("update").foreachBatch(upsert)
                    .option("checkpointLocation", checkpoint), trigger).start()


def read_payload_errors(spark: SparkSession, sink: str) -> DataFrame:
    return latest_by_key(read_batches(spark, sink, _ERROR_SCHEMA), ["endpoint", "window_start"])


def stream_payload_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "streams")
    q = start_payload_errors(stream_data_table(spark, data_dir, "api_responses"),
                             f"{root}/payload_errors", f"{root}/_checkpoint")
    run_to_end(q)
    return read_payload_errors(spark, f"{root}/payload_errors")


# ---------------------------------------------------------------- box scores

_TAGGED_BOX = T.StructType(list(PLAYER_BOX_SCORES.fields) + [
    T.StructField("fetched_at", T.TimestampType()), T.StructField("response_id", T.LongType())])


_ANSWERS = T.StructType([T.StructField("game_id", T.StringType()), *_TAGGED_BOX.fields[-2:]])


def start_box_scores(responses: DataFrame, work_list: DataFrame, sink: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Load each listed game's player rows from the best response seen so far.

    ``work_list`` (game_id, game_date) is fixed when the job starts. Every
    batch writes, per listed game, which response is its best in that batch
    and that response's rows, and quarantines the batch's unusable bodies;
    reading keeps each game's best response overall, also if it has no rows.
    """
    work = work_list.select("game_id", "game_date").checkpoint(eager=True)

    def load(batch: DataFrame, batch_id: int) -> None:
        classified = R.classify(batch)
        write_batch(R.quarantined(classified, R.BOX_SCORES), f"{sink}/quarantine", batch_id)
        answers = R.latest_per_key(R.usable(classified, R.BOX_SCORES), ["game_id"])
        answered = work.join(answers, "game_id", "inner")
        write_batch(answered.select("game_id", "fetched_at", "response_id"), f"{sink}/answers", batch_id)
        rows = R.explode_rows(answered, _TAGGED_BOX, {
            "game_id": F.col("game_id"), "game_date": F.col("game_date"),
            "fetched_at": F.col("fetched_at"), "response_id": F.col("response_id")})
        write_batch(rows, f"{sink}/rows", batch_id)

    return _trigger(responses.writeStream.foreachBatch(load)
                    .option("checkpointLocation", checkpoint), trigger).start()


def read_box_scores(spark: SparkSession, sink: str) -> DataFrame:
    """Rows of each game's latest-fetched usable response across all batches."""
    rows = read_batches(spark, f"{sink}/rows", _TAGGED_BOX)
    answers = read_batches(spark, f"{sink}/answers", _ANSWERS)
    best = answers.groupBy("game_id").agg(F.max(F.struct("fetched_at", "response_id")).alias("_b"))
    chosen = rows.join(best, "game_id").where(
        (F.col("fetched_at") == F.col("_b.fetched_at"))
        & (F.col("response_id") == F.col("_b.response_id")))
    return chosen.select(*[f.name for f in PLAYER_BOX_SCORES.fields])


def stream_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "streams")
    work = pending_games(game_dates(read_table(spark, data_dir, "team_game_log")),
                         read_table(spark, data_dir, "player_box_scores"))
    q = start_box_scores(stream_data_table(spark, data_dir, "api_responses"), work,
                         f"{root}/box_scores", f"{root}/_checkpoint")
    run_to_end(q)
    return read_box_scores(spark, f"{root}/box_scores").select(
        "player_id", "game_id", "game_date", "team_id", "min", "pts", "turnover")


# ---------------------------------------------------------------- game features and form

_STREAM_GAME_COLUMNS = ["game_id", "season_id", "game_date", "team_id_1", "team_id_2",
                        *feats.FEATURES, "result_1", "result_2"]


def start_game_features(log_rows: DataFrame, sink: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep the games table and per-season form candidates current as log rows arrive.

    Every running mean is partitioned by season, so a batch only recomputes
    the seasons it touches: its rows are published to the raw log
    (partitioned by season), those seasons' games are rebuilt from all raw
    rows and published as the batch's version of those seasons, and the
    newest home and away form per team name within each rebuilt season is
    published beside them. Reading takes each season from the latest batch
    that rebuilt it. A late row for an earlier date therefore updates every
    later game of its season.
    """
    raw_schema = T.StructType([f for f in TEAM_GAME_LOG.fields if f.name != "season_id"])
    season_field = [T.StructField("season_id", T.StringType())]

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if any(b == batch_id for b, _, _ in committed_batches(spark, f"{sink}/games")):
            return
        seasons = [r.season_id for r in batch.select("season_id").distinct().collect()]
        write_batch(batch, f"{sink}/raw", batch_id, partition_by=["season_id"])
        raw = read_batches(spark, f"{sink}/raw", raw_schema, season_field)
        touched = raw.where(F.col("season_id").isin(seasons)).drop("batch_id")
        games = feats.game_features(touched.select(*[f.name for f in TEAM_GAME_LOG.fields]))
        games = games.checkpoint(eager=True)
        home = games.groupBy("season_id", F.col("team_name_1").alias("team_name")).agg(
            F.max_by(F.struct("game_date", "game_id", "avg_pts_1", "avg_pts_opp_1"),
                     F.struct("game_date", "game_id", "avg_pts_1", "avg_pts_opp_1")).alias("h"))
        away = games.groupBy("season_id", F.col("team_name_2").alias("team_name")).agg(
            F.max_by(F.struct("game_date", "game_id", "avg_pts_2", "avg_pts_opp_2"),
                     F.struct("game_date", "game_id", "avg_pts_2", "avg_pts_opp_2")).alias("a"))
        cands = home.join(away, ["season_id", "team_name"], "full_outer")
        write_batch(cands, f"{sink}/form_candidates", batch_id, partition_by=["season_id"],
                    payload={"seasons": seasons})
        write_batch(games, f"{sink}/games", batch_id, partition_by=["season_id"],
                    payload={"seasons": seasons})

    return _trigger(log_rows.writeStream.foreachBatch(update)
                    .option("checkpointLocation", checkpoint), trigger).start()


def _current_seasons(spark: SparkSession, folder: str) -> list[str]:
    """Paths of each season's partition in the latest batch that rebuilt it."""
    latest: dict[str, str] = {}
    for _, path, payload in committed_batches(spark, folder):
        for season in payload.get("seasons", []):
            latest[season] = f"{path}/season_id={season}"
    return [p for p in latest.values() if path_exists(spark, p)]


def read_game_features(spark: SparkSession, sink: str) -> DataFrame:
    """The streamed games table: each season as its latest rebuild left it."""
    schema = feats.game_features(spark.createDataFrame([], TEAM_GAME_LOG),
                                 strategy="direct").schema
    paths = _current_seasons(spark, f"{sink}/games")
    if not paths:
        return spark.createDataFrame([], schema).select(*_STREAM_GAME_COLUMNS)
    read_schema = T.StructType([f for f in schema.fields if f.name != "season_id"])
    df = spark.read.schema(read_schema).parquet(*paths).withColumn(
        "season_id", F.regexp_extract(F.col("_metadata.file_path"), "season_id=([^/]+)", 1))
    return df.select(*_STREAM_GAME_COLUMNS)


_CANDIDATES = ("team_name string, h struct<game_date date, game_id string, avg_pts_1 double, avg_pts_opp_1 double>, "
               "a struct<game_date date, game_id string, avg_pts_2 double, avg_pts_opp_2 double>")


def read_latest_form(spark: SparkSession, sink: str) -> DataFrame:
    """Newest home and away form per name across the seasons' candidates; empty if no game has come yet."""
    paths = _current_seasons(spark, f"{sink}/form_candidates")
    c = spark.read.schema(_CANDIDATES).parquet(*paths) if paths else spark.createDataFrame([], _CANDIDATES)
    home = c.where(F.col("h").isNotNull()).groupBy("team_name").agg(
        F.max_by("h", F.struct("h.game_date", "h.game_id", "h.avg_pts_1", "h.avg_pts_opp_1"))
        .alias("h"))
    away = c.where(F.col("a").isNotNull()).groupBy("team_name").agg(
        F.max_by("a", F.struct("a.game_date", "a.game_id", "a.avg_pts_2", "a.avg_pts_opp_2"))
        .alias("a"))
    out = home.join(away, "team_name", "full_outer")
    return out.select("team_name", F.col("h.avg_pts_1").alias("home_avg_pts"),
                      F.col("h.avg_pts_opp_1").alias("home_avg_pts_opp"),
                      F.col("h.game_date").alias("home_date"),
                      F.col("a.avg_pts_2").alias("away_avg_pts"),
                      F.col("a.avg_pts_opp_2").alias("away_avg_pts_opp"),
                      F.col("a.game_date").alias("away_date"))


def _run_game_features(spark: SparkSession, data_dir: str) -> str:
    root = run_folder(spark, "streams")
    q = start_game_features(stream_data_table(spark, data_dir, "team_game_log"),
                            f"{root}/features", f"{root}/_checkpoint")
    run_to_end(q)
    return f"{root}/features"


def stream_game_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_game_features(spark, _run_game_features(spark, data_dir))


def stream_latest_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_latest_form(spark, _run_game_features(spark, data_dir))


# ---------------------------------------------------------------- pricing requests

_PRICED = ("request_id bigint, avg_pts_1 double, avg_pts_opp_1 double, avg_pts_2 double, avg_pts_opp_2 double, "
           "win_pct double, ev_1 double, ev_2 double")


def start_price_requests(spark: SparkSession, requests: DataFrame, games: DataFrame, model,
                         sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Price requests as they arrive against static latest form and a saved model."""
    from courtside.functions.columns import expected_values
    once = requests.dropDuplicates(["request_id"])
    featured = form.attach_features(once, games.checkpoint(eager=True))
    p = model.probability(spark, feats.FEATURES)
    priced = featured.withColumn("p", p)
    win_pct, ev_1, ev_2 = expected_values(F.col("p"), F.col("odds_1"), F.col("odds_2"))
    out = priced.select("request_id", "avg_pts_1", "avg_pts_opp_1", "avg_pts_2", "avg_pts_opp_2",
                        win_pct.alias("win_pct"), ev_1.alias("ev_1"), ev_2.alias("ev_2"))
    return _trigger(out.writeStream.format("parquet").option("path", sink)
                    .option("checkpointLocation", checkpoint).outputMode("append"),
                    trigger).start()


def stream_price_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    from courtside.plans.common import games_of
    from courtside.plans.modeling import saved_model
    root = run_folder(spark, "streams")
    model = saved_model(spark, data_dir)
    q = start_price_requests(spark, stream_data_table(spark, data_dir, "matchup_requests"),
                             games_of(spark, data_dir), model, f"{root}/priced",
                             f"{root}/_checkpoint")
    run_to_end(q)
    return spark.read.schema(_PRICED).parquet(f"{root}/priced")
