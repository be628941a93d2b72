"""Labelled game features from the team game log.

Each finished team row is a home row (matchup matches 'vs.') or an away row
(matchup contains '@'). Home and away rows are paired on ``game_id``; each
side gets its season-to-date mean points scored at that venue (taken before
the pairing, so a game whose other side is missing still counts) and, after
the pairing, its season-to-date mean points allowed. Labels come from the
recomputed margin, never from the feed's ``wl`` or ``plus_minus``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.columns import is_away, is_home, win_label
from courtside.operators.windows import HOT_KEY_ROWS, largest_group, running_means
from courtside.sources.schemas import SIDE_COLUMNS

# Paired rows that tie on (game_date, game_id) are copies multiplied by the
# join. They are numbered within the game by their own means, and both
# points-allowed windows use that number, so results are reproducible.
TIE_BREAK = ["_copy"]
# Repeated rows of one side of a game tie on (game_date, game_id) too; their
# points order them (NULL first).
SIDE_TIE_BREAK = ["pts"]

FEATURES = ["avg_pts_1", "avg_pts_2", "avg_pts_opp_1", "avg_pts_opp_2"]

GAME_COLUMNS = [
    "game_id", "season_id", "game_date", "team_id_1", "team_name_1", "team_id_2",
    "team_name_2", "pts_1", "pts_2", "avg_pts_1", "avg_pts_2", "avg_pts_opp_1",
    "avg_pts_opp_2", "plus_minus_1", "plus_minus_2", "result_1", "result_2",
]


def finished_games(log: DataFrame) -> DataFrame:
    """Rows of games that have a result (non-null ``wl``); other nulls stay."""
    return log.where(F.col("wl").isNotNull())


def _side(rows: DataFrame, suffix: str) -> DataFrame:
    renames = {c: f"{c}_{suffix}" for c in SIDE_COLUMNS if c in rows.columns}
    return rows.withColumnsRenamed(renames)


def needs_split(log: DataFrame, strategy: str = "auto") -> bool:
    """Whether the running means must split hot (team, season) keys by date.

    ``auto`` measures the largest (team, season) group of finished rows; every
    window below partitions a subset of such a group.
    """
    if strategy in ("split", "direct"):
        return strategy == "split"
    if log.count() <= HOT_KEY_ROWS:  # read from the files' metadata, as nothing is filtered
        return False
    return largest_group(finished_games(log), ["team_id", "season_id"]) > HOT_KEY_ROWS


def home_rows(log: DataFrame) -> DataFrame:
    """Finished rows whose matchup matches 'vs.' (a NULL matchup matches neither side)."""
    return finished_games(log).where(is_home(F.col("matchup")))


def away_rows(log: DataFrame) -> DataFrame:
    """Finished rows whose matchup contains '@'."""
    return finished_games(log).where(is_away(F.col("matchup")))


def side_averages(rows: DataFrame, out: str, include_current: bool = True,
                  split: bool = False) -> DataFrame:
    """Season-to-date mean points scored per (team, season) at one venue."""
    return running_means(rows, ["team_id", "season_id"], "game_date", "game_id",
                         {out: F.col("pts")}, include_current, split=split,
                         tie_cols=SIDE_TIE_BREAK)


def suffix_side(rows: DataFrame, suffix: str) -> DataFrame:
    """Suffix the side columns with _1 (home) or _2 (away); the away copy of
    season, date, matchup and feed margin is dropped."""
    out = _side(rows, suffix)
    if suffix == "2":
        out = out.drop("season_id", "game_date", "matchup", "plus_minus")
    return out


def pair_sides(log: DataFrame, include_current: bool = True, strategy: str = "auto") -> DataFrame:
    """Home and away rows paired into games with the four running means."""
    split = needs_split(log, strategy)
    home = suffix_side(side_averages(home_rows(log), "avg_pts_1", include_current, split), "1")
    away = suffix_side(side_averages(away_rows(log), "avg_pts_2", include_current, split), "2")

    games = home.join(away, "game_id", "inner")
    copy = Window.partitionBy("game_id").orderBy(
        *[F.col(c).asc_nulls_first() for c in ("avg_pts_1", "avg_pts_2", "pts_1", "pts_2")])
    games = games.withColumns({
        "_copy": F.row_number().over(copy),
        "plus_minus_1": (F.col("pts_1") - F.col("pts_2")).cast("int"),
        "plus_minus_2": (F.col("pts_2") - F.col("pts_1")).cast("int"),
    })
    games = running_means(games, ["team_id_1", "season_id"], "game_date", "game_id",
                          {"avg_pts_opp_1": F.col("pts_2")}, include_current,
                          tie_cols=TIE_BREAK, split=split)
    games = running_means(games, ["team_id_2", "season_id"], "game_date", "game_id",
                          {"avg_pts_opp_2": F.col("pts_1")}, include_current,
                          tie_cols=TIE_BREAK, split=split)
    return games.drop("_copy").withColumns({
        "result_1": win_label(F.col("plus_minus_1")),
        "result_2": win_label(F.col("plus_minus_2")),
    })


def game_features(log: DataFrame, include_current: bool = True,
                  strategy: str = "auto") -> DataFrame:
    """One labelled row per paired game.

    The listed columns come first; the other log columns follow with suffix
    ``_1`` (home) or ``_2`` (away), and the home row's ``matchup`` and feed
    ``plus_minus`` are kept as they are.
    """
    games = pair_sides(log, include_current, strategy)
    rest = [c for c in games.columns if c not in GAME_COLUMNS]
    return games.select(*GAME_COLUMNS, *rest)


def pregame_features(log: DataFrame, strategy: str = "auto") -> DataFrame:
    """Game features whose means cover only games before the one labelled."""
    return game_features(log, include_current=False, strategy=strategy)


def complete_features(games: DataFrame) -> DataFrame:
    """Games whose four model features are all present."""
    cond = F.lit(True)
    for c in FEATURES:
        cond = cond & F.col(c).isNotNull()
    return games.where(cond)
