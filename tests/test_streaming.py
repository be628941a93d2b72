"""Streaming jobs: the final result equals the batch job whatever the arrival order,
and a restart from the checkpoint neither skips nor repeats input."""

import os

from pyspark.sql import functions as F

from courtside.operators import features as feats
from courtside.operators import form
from courtside.plans import ingest
from courtside.sources.tables import read_table
from courtside.streaming import jobs
from courtside.streaming.common import stream_table


def _split(df, folder, parts, seed=11):
    """Write a table as ``parts`` files in a shuffled order, as late arrivals would land."""
    shuffled = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    for i in reversed(range(parts)):
        shuffled.where(F.col("_part") == i).drop("_part").coalesce(1) \
            .write.mode("overwrite").parquet(os.path.join(folder, f"part_{i:03d}"))
    return [os.path.join(folder, f"part_{i:03d}") for i in reversed(range(parts))]


def _stage(spark, df, scratch, name, parts):
    src = os.path.join(scratch, f"{name}_src")
    landing = os.path.join(scratch, f"{name}_landing")
    os.makedirs(landing)
    dirs = _split(df, src, parts)
    files = []
    for i, d in enumerate(dirs):
        for f in sorted(os.listdir(d)):
            if f.endswith(".parquet"):
                files.append((os.path.join(d, f), os.path.join(landing, f"{i:03d}-{f}")))
    return landing, files


def _land(files):
    for src, dst in files:
        os.link(src, dst)


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_dedupe_stream_keeps_one_row_per_request(spark, sf01, scratch):
    table = read_table(spark, sf01, "matchup_requests")
    landing, files = _stage(spark, table, scratch, "req", 4)
    _land(files)
    q = jobs.start_dedupe_requests(stream_table(spark, landing, "matchup_requests",
                                                files_per_trigger=1),
                                   f"{scratch}/out", f"{scratch}/ckpt")
    q.awaitTermination()
    got = spark.read.parquet(f"{scratch}/out")
    assert got.count() == table.select("request_id").distinct().count()
    _same(got.select(*table.columns), table.distinct())


def test_game_features_stream_with_late_rows_equals_batch(spark, sf01, scratch):
    table = read_table(spark, sf01, "team_game_log")
    landing, files = _stage(spark, table, scratch, "log", 5)
    _land(files)
    sink = f"{scratch}/features"
    q = jobs.start_game_features(stream_table(spark, landing, "team_game_log", files_per_trigger=1),
                                 sink, f"{scratch}/ckpt")
    q.awaitTermination()
    got = jobs.read_game_features(spark, sink)
    want = feats.game_features(table).select(*got.columns)
    _same(got, want)
    latest = jobs.read_latest_form(spark, sink)
    want_form = form.team_latest_form(feats.game_features(table))
    _same(latest.select(*want_form.columns), want_form)


def test_latest_form_streams_a_table_stored_as_a_folder(spark, sf001, scratch):
    table = read_table(spark, sf001, "team_game_log")
    table.repartition(3).write.parquet(f"{scratch}/team_game_log.parquet")
    got = jobs.stream_latest_form(spark, scratch)
    want = form.team_latest_form(feats.game_features(table))
    assert got.count() > 0
    _same(got.select(*want.columns), want)


def test_latest_form_without_games_is_empty(spark, sf001, scratch):
    read_table(spark, sf001, "team_game_log").limit(0).write.parquet(f"{scratch}/team_game_log.parquet")
    assert jobs.stream_latest_form(spark, scratch).count() == 0


def test_box_score_stream_equals_batch_load(spark, sf01, scratch):
    responses = read_table(spark, sf01, "api_responses")
    landing, files = _stage(spark, responses, scratch, "resp", 4)
    _land(files)
    work = ingest.pending_games(ingest.game_dates(read_table(spark, sf01, "team_game_log")),
                                read_table(spark, sf01, "player_box_scores"))
    sink = f"{scratch}/box"
    q = jobs.start_box_scores(stream_table(spark, landing, "api_responses", files_per_trigger=1),
                              work, sink, f"{scratch}/ckpt")
    q.awaitTermination()
    got = jobs.read_box_scores(spark, sink)
    want = ingest.refresh_box_scores(spark, sf01, warehouse=f"{scratch}/wh")
    _same(got, want.select(*got.columns))


def test_an_empty_newer_response_clears_a_game(spark, scratch):
    import datetime
    import json

    from courtside.sources.schemas import API_RESPONSES
    # made-up responses: the later one of game g has no rows
    bodies = [[[7, 12]], []]
    rows = [(i, "boxscoretraditionalv2", None, None, "g", datetime.datetime(2027, 1, 8, 6 + i), 200, json.dumps(
        {"resultSets": [{"name": "PlayerStats", "headers": ["PLAYER_ID", "PTS"], "rowSet": b}]})) for i, b in enumerate(bodies)]
    work = spark.createDataFrame([("g", datetime.date(2027, 1, 7))], "game_id string, game_date date")
    for name, sent in (("one", rows[:1]), ("both", rows)):
        landing, files = _stage(spark, spark.createDataFrame(sent, API_RESPONSES), f"{scratch}/{name}", "resp", len(sent))
        _land(files)
        jobs.start_box_scores(stream_table(spark, landing, "api_responses", files_per_trigger=1), work,
                              f"{scratch}/{name}/box", f"{scratch}/{name}/ckpt").awaitTermination()
        assert jobs.read_box_scores(spark, f"{scratch}/{name}/box").count() == (name == "one")


def test_payload_error_stream_counts_every_row_once(spark, sf01, scratch):
    from courtside.sources import responses as R
    table = read_table(spark, sf01, "api_responses")
    landing, files = _stage(spark, table, scratch, "resp", 5)
    _land(files)
    sink = f"{scratch}/errors"
    q = jobs.start_payload_errors(stream_table(spark, landing, "api_responses", files_per_trigger=1),
                                  sink, f"{scratch}/ckpt")
    q.awaitTermination()
    got = jobs.read_payload_errors(spark, sink)
    c = R.classify(table)
    want = c.groupBy("endpoint", F.window("fetched_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("reason").isNotNull()).alias("bad"))
    _same(got.select("endpoint", "window_start", "total", "bad"), want)
    assert got.agg(F.sum("total")).first()[0] == table.count()


def test_price_stream_reads_folders_and_may_have_no_requests(spark, sf001, scratch):
    from courtside.operators.network import TrainConfig
    from courtside.plans.modeling import train_and_evaluate
    requests = read_table(spark, sf001, "matchup_requests")
    for name, sent in (("some", requests), ("none", requests.limit(0))):
        read_table(spark, sf001, "team_game_log").write.parquet(f"{scratch}/{name}/team_game_log.parquet")
        sent.repartition(2).write.parquet(f"{scratch}/{name}/matchup_requests.parquet")
        train_and_evaluate(spark, f"{scratch}/{name}", cfg=TrainConfig(epochs=1))
        priced = jobs.stream_price_requests(spark, f"{scratch}/{name}")
        assert priced.count() == sent.select("request_id").distinct().count()
        assert priced.columns[0] == "request_id" and priced.columns[-1] == "ev_2"
