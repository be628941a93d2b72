"""Training, evaluation and scoring jobs for the home-win classifier."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions.columns import game_type, is_validation, season_start_of_id, stand_in_score
from courtside.operators import features as feats
from courtside.operators import metrics, player_form, players, quality, schedule
from courtside.operators.model import HomeWinModel
from courtside.operators.network import TrainConfig, train_network
from courtside.operators.scaler import Scaler, fit_scaler
from courtside.session import stable_folder
from courtside.sources.tables import read_table

FEATURES = feats.FEATURES
LABEL = "result_1"


# ---------------------------------------------------------------- inputs

def model_rows(spark: SparkSession, data_dir: str, seed: int = 42, share: float = 0.2) -> DataFrame:
    """Game rows with all four features, the label and the validation flag."""
    return model_rows_of(read_table(spark, data_dir, "team_game_log"), seed, share)


def model_rows_of(log: DataFrame, seed: int = 42, share: float = 0.2) -> DataFrame:
    rows = feats.complete_features(feats.game_features(log))
    return rows.select("game_id", "season_id", "game_date", *FEATURES, LABEL,
                       is_validation(F.col("game_id"), seed, share).alias("is_validation"))


def default_model_path(spark: SparkSession, data_dir: str) -> str:
    return stable_folder(spark, "models", data_dir, "home_win")


# ---------------------------------------------------------------- fitting

def fit_model(spark: SparkSession, train: DataFrame, cfg: TrainConfig | None = None,
              on_epoch=None, features: Sequence[str] = FEATURES) -> HomeWinModel:
    """Fit scaler and network on training rows; the network is as wide as there are ``features``."""
    cfg = cfg or TrainConfig()
    cfg = replace(cfg, layers=[len(features), *cfg.layers[1:]])
    scaler = fit_scaler(train, features)
    scaled = train.select("game_id", LABEL, *scaler.z(features))
    z_cols = [f"z_{f}" for f in features]
    params = train_network(spark, scaled, z_cols, LABEL, "game_id", cfg, on_epoch)
    return HomeWinModel(scaler, params)


def validation_report(spark: SparkSession, model_p: DataFrame, n_train: int) -> DataFrame:
    """Counts and metrics of scored validation rows (column p), metrics in percent."""
    rep = metrics.classification_report(model_p, LABEL, "p")
    return rep.select(
        F.lit(n_train).cast("bigint").alias("n_train"),
        F.col("n").alias("n_val"),
        (F.col("tp") + F.col("fn")).alias("val_home_wins"),
        (F.col("tn") + F.col("fp")).alias("val_other"),
        metrics.percent("accuracy"), metrics.percent("precision"), metrics.percent("recall"),
        metrics.percent("f1"), metrics.percent("roc_auc"),
        F.col("log_loss").alias("val_log_loss"))


def _train_and_report(spark, rows: DataFrame, train_cond, val_cond, cfg, model_path=None):
    rows = rows.checkpoint(eager=True)
    train = rows.where(train_cond)
    val = rows.where(val_cond)
    model = fit_model(spark, train, cfg)
    if model_path:
        model.save(spark, model_path)
    n_train = train.count()
    scored = model.score(spark, val, FEATURES)
    return model, validation_report(spark, scored, n_train)


def train_and_evaluate(spark: SparkSession, data_dir: str, model_path: str | None = None,
                       cfg: TrainConfig | None = None) -> DataFrame:
    """Seeded 80/20 split, fit scaler and network, save both, report validation metrics."""
    return train_on_log(spark, read_table(spark, data_dir, "team_game_log"),
                        model_path or default_model_path(spark, data_dir), cfg)


def train_on_log(spark: SparkSession, log: DataFrame, model_path: str, cfg: TrainConfig | None = None) -> DataFrame:
    """As ``train_and_evaluate``, on any game log."""
    _, report = _train_and_report(spark, model_rows_of(log), ~F.col("is_validation"), F.col("is_validation"),
                                  cfg, model_path)
    return report


def saved_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> HomeWinModel:
    """The model that ``train_and_evaluate`` saved; an error says so where there is none."""
    path = model_path or default_model_path(spark, data_dir)
    if HomeWinModel.latest(spark, path) is None:
        raise FileNotFoundError(f"no saved model in {path}; run train_and_evaluate first")
    return HomeWinModel.load(spark, path)


def train_classifier(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit the network on the training split and list the saved weight tensors."""
    path = model_path or default_model_path(spark, data_dir)
    train_and_evaluate(spark, data_dir, path)
    w = spark.read.parquet(f"{HomeWinModel.latest(spark, path)}/weights")
    return w.select("position", "rows", "cols", F.size("values").alias("n_values"),
                    F.sqrt(F.aggregate("values", F.lit(0.0), lambda acc, x: acc + x * x))
                    .alias("l2_norm")).orderBy("position")


def score_games(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Home-win probability and predicted class of every game, from the saved model."""
    model = saved_model(spark, data_dir, model_path)
    games = feats.game_features(read_table(spark, data_dir, "team_game_log"))
    return model.score(spark, games.select("game_id", LABEL, *FEATURES), FEATURES) \
        .select("game_id", LABEL, "p", "predicted")


def model_roundtrip(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit, save, reload in a new session and score every complete row with both."""
    from courtside.session import run_folder
    path = model_path or run_folder(spark, "models")
    rows = model_rows(spark, data_dir).checkpoint(eager=True)
    model = fit_model(spark, rows.where(~F.col("is_validation")))
    model.save(spark, path)
    fresh = spark.newSession()
    loaded = HomeWinModel.load(fresh, path)
    return rows.select("game_id",
                       model.probability(spark, FEATURES).alias("p_before"),
                       loaded.probability(fresh, FEATURES).alias("p_after"))


def training_history(spark: SparkSession, data_dir: str, cfg: TrainConfig | None = None) -> DataFrame:
    """Loss and accuracy on training and validation rows after each epoch."""
    rows = model_rows(spark, data_dir).checkpoint(eager=True)
    train = rows.where(~F.col("is_validation"))
    scaler = fit_scaler(train, FEATURES)
    scaled = rows.select("game_id", LABEL, "is_validation", *scaler.z(FEATURES)).checkpoint(eager=True)
    z_cols = [f"z_{f}" for f in FEATURES]
    history = []

    def on_epoch(epoch, params):
        from courtside.operators.network import probability_column
        p = probability_column(spark, params, [F.col(c) for c in z_cols])
        q = F.least(F.greatest(p, F.lit(1e-7)), F.lit(1 - 1e-7))
        y = F.col(LABEL)
        ce = -(y * F.log(q) + (F.lit(1) - y) * F.log(F.lit(1.0) - q))
        hit = ((p > 0.5).cast("int") == y).cast("double")
        stats = scaled.groupBy("is_validation").agg(F.avg(ce).alias("loss"),
                                                    F.avg(hit).alias("acc")).collect()
        by = {r.is_validation: r for r in stats}
        history.append((epoch, by[False].loss, by[False].acc,
                        by[True].loss if True in by else None, by[True].acc if True in by else None))

    train_network(spark, scaled.where(~F.col("is_validation")), z_cols, LABEL, "game_id",
                  cfg, on_epoch)
    return spark.createDataFrame(
        history, "epoch int, loss double, accuracy double, val_loss double, val_accuracy double")


# ---------------------------------------------------------------- split and scaler

def train_val_split(spark: SparkSession, data_dir: str, seed: int = 42, share: float = 0.2) -> DataFrame:
    rows = model_rows(spark, data_dir, seed, share)
    return rows.select("game_id", "is_validation").distinct()


def fit_scaler_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, population std and scale of each model feature over complete game rows."""
    games = feats.game_features(read_table(spark, data_dir, "team_game_log"))
    rows = feats.complete_features(games)
    aggs = [F.count(F.lit(1)).alias("n")]
    for f in FEATURES:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    wide = rows.agg(*aggs)
    parts = ", ".join(f"'{f}', {i + 1}, m_{f}, s_{f}" for i, f in enumerate(FEATURES))
    long = wide.selectExpr("n", f"stack({len(FEATURES)}, {parts}) AS (feature, position, mean, std)")
    return long.select("feature", F.col("position").cast("int"), "n", "mean", "std",
                       F.when(F.col("std") > 0, F.col("std")).otherwise(F.lit(1.0)).alias("scale"))


def apply_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the features of every complete row with the fitted statistics.

    The statistics stay in the plan as a one-row table joined to every row.
    """
    games = feats.game_features(read_table(spark, data_dir, "team_game_log"))
    rows = feats.complete_features(games)
    aggs = []
    for f in FEATURES:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    stats = rows.agg(*aggs)
    joined = rows.crossJoin(F.broadcast(stats))
    zs = [((F.col(f) - F.col(f"m_{f}")) /
           F.when(F.col(f"s_{f}") > 0, F.col(f"s_{f}")).otherwise(F.lit(1.0))).alias(f"z_{f}")
          for f in FEATURES]
    return joined.select("game_id", *zs, LABEL)


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    games = feats.game_features(read_table(spark, data_dir, "team_game_log"))
    counts = feats.complete_features(games).groupBy(LABEL).agg(F.count(F.lit(1)).alias("n"))
    total = Window.partitionBy()
    order = Window.orderBy(F.col("n").desc(), F.col(LABEL).asc())
    return counts.select(LABEL, "n", (F.col("n") / F.sum("n").over(total)).alias("share"),
                         F.row_number().over(order).cast("int").alias("rank"))


# ---------------------------------------------------------------- stand-in scores

def stand_in_rows(games: DataFrame) -> DataFrame:
    rows = feats.complete_features(games)
    p = stand_in_score(*[F.col(c) for c in FEATURES])
    return rows.select("game_id", "season_id", p.alias("p"), F.col(LABEL))


def _stand_in(spark, data_dir):
    return stand_in_rows(feats.game_features(read_table(spark, data_dir, "team_game_log")))


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1 and ROC AUC in percent of a fixed stand-in score."""
    rep = metrics.classification_report(_stand_in(spark, data_dir), LABEL, "p")
    return rep.select("n", metrics.percent("accuracy"), metrics.percent("precision"),
                      metrics.percent("recall"), metrics.percent("f1"), metrics.percent("roc_auc"))


def exact_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.exact_roc_auc(_stand_in(spark, data_dir), LABEL, "p")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.binned_roc_auc(_stand_in(spark, data_dir), LABEL, "p")


def metrics_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    rep = metrics.classification_report(_stand_in(spark, data_dir), LABEL, "p", ["season_id"])
    return rep.select("season_id", "n", "accuracy", "precision", "recall", "f1",
                      "log_loss", "roc_auc")


def leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of the stand-in score with and without the current game in the averages."""
    log = read_table(spark, data_dir, "team_game_log")
    variants = (stand_in_rows(feats.game_features(log)).withColumn("variant", F.lit("including_current"))
                .unionByName(stand_in_rows(feats.pregame_features(log))
                             .withColumn("variant", F.lit("earlier_only"))))
    auc = metrics.exact_roc_auc(variants, LABEL, "p", ["variant"])
    return auc.select("variant", (F.col("n_pos") + F.col("n_neg")).alias("n"), "roc_auc")


# ---------------------------------------------------------------- other models

def regularized_network(spark: SparkSession, data_dir: str, dropout: float = 0.2,
                        l2: float = 1e-4) -> DataFrame:
    """The same network with dropout on hidden layers and an L2 weight penalty."""
    cfg = TrainConfig(dropout=dropout, l2=l2)
    rows = model_rows(spark, data_dir)
    _, report = _train_and_report(spark, rows, ~F.col("is_validation"), F.col("is_validation"), cfg)
    return report


def time_ordered_validation(spark: SparkSession, data_dir: str, val_season_start: int = 2025,
                            cfg: TrainConfig | None = None) -> DataFrame:
    """Train on seasons before ``val_season_start`` and validate on that season, without leakage."""
    games = feats.pregame_features(read_table(spark, data_dir, "team_game_log"))
    start = season_start_of_id(F.col("season_id"))
    rows = feats.complete_features(games).select(
        "game_id", "season_id", *FEATURES, LABEL, start.alias("_start"))
    val_cond = F.col("season_id").endswith(str(val_season_start))
    train_cond = F.col("_start") < val_season_start
    _, report = _train_and_report(spark, rows, train_cond, val_cond, cfg)
    return report.drop("val_home_wins", "val_other")


REPORTED = ["accuracy", "precision", "recall", "f1", "roc_auc"]


def _metrics_of() -> list[Column]:
    return [*(metrics.percent(c) for c in REPORTED), F.col("log_loss").alias("val_log_loss")]


def train_on_cleaned_games(spark: SparkSession, data_dir: str, model_path: str | None = None,
                           cfg: TrainConfig | None = None) -> DataFrame:
    """One model for games without summer, preseason and negative-minute ones, reported by type of game.

    The log is cleaned before any average is taken. The row ``all`` covers all types together.
    """
    log = read_table(spark, data_dir, "team_game_log")
    unwanted = quality.game_type_split(log).where("NOT keep_for_training").select("game_id", "season_id")
    broken = players.negative_minute_games(read_table(spark, data_dir, "player_box_scores"))
    cleaned = log.join(unwanted, ["game_id", "season_id"], "left_anti").join(broken, "game_id", "left_anti")

    rows = model_rows_of(cleaned).withColumn("game_type", game_type(F.col("season_id"))).checkpoint()
    train = rows.where("NOT is_validation")
    if train.isEmpty():
        scored = rows.where("is_validation").withColumn("p", F.lit(None).cast("double"))
    else:
        model = fit_model(spark, train, cfg)
        model.save(spark, model_path or stable_folder(spark, "models", data_dir, "home_win_cleaned"))
        scored = model.score(spark, rows.where("is_validation"), FEATURES)

    def by_type(df: DataFrame) -> DataFrame:
        return df.withColumn("game_type", F.explode(F.array("game_type", F.lit("all"))))

    counts = by_type(rows.select("game_type", "is_validation")).groupBy("game_type").agg(
        F.count("*").alias("n_rows"), F.count_if(~F.col("is_validation")).alias("n_train"),
        F.count_if("is_validation").alias("n_val"))
    report = metrics.classification_report(by_type(scored), LABEL, "p", ["game_type"])
    return counts.join(report.select("game_type", *_metrics_of()), "game_type", "left")


PLAYER_INPUTS = [f"{c}_{side}" for side in "12" for c in ("available", "out", "available_ppg", "out_ppg", "rest_days")]


def player_feature_model(spark: SparkSession, data_dir: str, val_season_start: int = 2025,
                         cfg: TrainConfig | None = None) -> DataFrame:
    """The home-win network with player strength and rest days as inputs, beside the one on the four averages.

    Both learn from the same games of earlier seasons and are measured on the same season.
    """
    log = read_table(spark, data_dir, "team_game_log")
    games = player_form.with_player_features(feats.pregame_features(log), read_table(spark, data_dir, "player_box_scores"))
    games = games.join(schedule.rest_days(log).drop("game_date"), ["game_id", "team_id_1", "team_id_2"])
    inputs = {"team_averages": FEATURES, "with_players": [*FEATURES, *PLAYER_INPUTS]}
    rows = (games.select("game_id", "season_id", LABEL, *inputs["with_players"]).dropna(subset=inputs["with_players"])
            .checkpoint())
    train = rows.where(season_start_of_id(F.col("season_id")) < val_season_start)
    val = rows.where(F.col("season_id").endswith(str(val_season_start)))
    n_train, n_val = train.count(), val.count()
    reports = []
    for name, features in inputs.items():
        found = spark.createDataFrame([(name, len(features), n_train, n_val)],
                                      "feature_set string, n_inputs int, n_train long, n_val long")
        if n_train and n_val:
            scored = fit_model(spark, train, cfg, features=features).score(spark, val, features)
            report = metrics.classification_report(scored, LABEL, "p")
            found = found.crossJoin(report.select(*_metrics_of()))  # one row each
        else:
            found = found.withColumns({c: F.lit(None).cast("double") for c in [*REPORTED, "val_log_loss"]})
        reports.append(found)
    return reports[0].unionByName(reports[1])


def _vector_rows(rows: DataFrame, scaler: Scaler | None):
    from pyspark.ml.functions import array_to_vector
    cols = scaler.z(FEATURES) if scaler else [F.col(f) for f in FEATURES]
    return rows.select("game_id", F.col(LABEL).cast("double").alias("label"), "is_validation",
                       array_to_vector(F.array(*cols)).alias("features"))


def _mllib_report(spark, model, vec_rows: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array
    val = vec_rows.where(F.col("is_validation"))
    n_train = vec_rows.where(~F.col("is_validation")).count()
    scored = model.transform(val).select(
        F.col("label").cast("int").alias(LABEL),
        vector_to_array("probability").getItem(1).alias("p"))
    return validation_report(spark, scored, n_train).drop("val_home_wins", "val_other")


def logistic_regression_baseline(spark: SparkSession, data_dir: str,
                                 model_path: str | None = None) -> DataFrame:
    """Unpenalised logistic regression on the four scaled features, same split and scaler."""
    from pyspark.ml.classification import LogisticRegression
    rows = model_rows(spark, data_dir).checkpoint(eager=True)
    scaler = fit_scaler(rows.where(~F.col("is_validation")), FEATURES)
    vec = _vector_rows(rows, scaler).checkpoint(eager=True)
    lr = LogisticRegression(regParam=0.0, standardization=False, fitIntercept=True, maxIter=100)
    model = lr.fit(vec.where(~F.col("is_validation")))
    from courtside.sources import commits
    path = model_path or stable_folder(spark, "models", data_dir, "logistic")
    version = commits.new_version()
    model.write().save(f"{path}/data/{version}/logistic")
    scaler.table(spark).coalesce(1).write.mode("errorifexists").parquet(
        f"{path}/data/{version}/scaler")
    commits.write_marker(spark, f"{path}/_commits/{version}", {"kind": "full"})
    return _mllib_report(spark, model, vec)


def boosted_trees_classifier(spark: SparkSession, data_dir: str, max_iter: int = 50,
                             max_depth: int = 4) -> DataFrame:
    """Gradient-boosted trees on the raw four features, same split, reported like the network."""
    from pyspark.ml.classification import GBTClassifier
    rows = model_rows(spark, data_dir).checkpoint(eager=True)
    vec = _vector_rows(rows, None).checkpoint(eager=True)
    gbt = GBTClassifier(maxIter=max_iter, maxDepth=max_depth, seed=42)
    model = gbt.fit(vec.where(~F.col("is_validation")))
    return _mllib_report(spark, model, vec)
