"""Opponent-adjusted season ratings (a simple rating system).

rating_t = mean margin of t + mean rating of t's opponents over t's games,
normalised so that the game-weighted mean rating of each connected part of a
season's schedule is 0.

Games are first reduced on the cluster to one row per (season, team,
opponent) with game count and margin sum; a season's system then has one
unknown per team, whatever the number of games. Each season is solved in
``applyInPandas`` by damped fixed-point iteration until no rating moves by
more than the tolerance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.season import side_records

RATINGS_SCHEMA = ("season_id string, team_id bigint, games bigint, mean_margin double, "
                  "rating double, strength_of_schedule double")


def _components(n: int, edges: np.ndarray) -> np.ndarray:
    parent = np.arange(n)

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
    return np.array([find(i) for i in range(n)])


def solve_season(pairs: pd.DataFrame, tol: float = 1e-6, max_iter: int = 1_000_000) -> pd.DataFrame:
    """Ratings of one season from (team_id, opponent_id, games, margin_sum) rows."""
    season = pairs["season_id"].iloc[0]
    teams = np.unique(np.concatenate([pairs["team_id"].to_numpy(), pairs["opponent_id"].to_numpy()]))
    index = {t: i for i, t in enumerate(teams)}
    n = len(teams)
    ti = pairs["team_id"].map(index).to_numpy()
    oi = pairs["opponent_id"].map(index).to_numpy()
    g = pairs["games"].to_numpy(dtype=np.float64)
    games = np.bincount(ti, weights=g, minlength=n)
    margin = np.bincount(ti, weights=pairs["margin_sum"].to_numpy(dtype=np.float64), minlength=n)
    played = games > 0
    mean_margin = np.where(played, margin / np.where(played, games, 1.0), 0.0)
    comp = _components(n, np.column_stack([ti, oi]))

    def normalise(r):
        out = r.copy()
        for c in np.unique(comp):
            members = comp == c
            w = games[members]
            if w.sum() > 0:
                out[members] -= np.dot(w, r[members]) / w.sum()
        return out

    rating = normalise(mean_margin)
    for _ in range(max_iter):
        opp = np.bincount(ti, weights=g * rating[oi], minlength=n)
        target = mean_margin + np.where(played, opp / np.where(played, games, 1.0), 0.0)
        new = normalise(0.5 * rating + 0.5 * target)
        moved = np.max(np.abs(new - rating)) if n else 0.0
        rating = new
        if moved <= tol * 0.01:
            break
    else:
        raise RuntimeError(f"ratings of season {season} still move by {moved} after {max_iter} rounds")
    keep = played
    return pd.DataFrame({
        "season_id": season, "team_id": teams[keep].astype("int64"),
        "games": games[keep].astype("int64"), "mean_margin": mean_margin[keep],
        "rating": rating[keep], "strength_of_schedule": rating[keep] - mean_margin[keep]})


def opponent_adjusted_ratings(spark: SparkSession, games: DataFrame, tol: float = 1e-6,
                              max_iter: int = 1_000_000) -> DataFrame:
    rec = side_records(games.where(F.col("plus_minus_1").isNotNull()))
    margin = F.col("pts_for") - F.col("pts_against")
    pairs = (rec.where(F.col("team_id").isNotNull() & F.col("opponent_id").isNotNull())
             .groupBy("season_id", "team_id", "opponent_id")
             .agg(F.count(F.lit(1)).alias("games"), F.sum(margin).cast("double").alias("margin_sum")))
    return pairs.groupBy("season_id").applyInPandas(
        lambda pdf: solve_season(pdf, tol, max_iter), RATINGS_SCHEMA)
