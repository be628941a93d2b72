"""Shared plumbing for jobs: the warehouse a run writes to and cached inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.features import game_features as build_game_features
from courtside.session import run_folder
from courtside.sources.tables import Warehouse, read_table


def warehouse_for(spark: SparkSession, data_dir: str, warehouse: str | None) -> Warehouse:
    """The warehouse a job writes to: ``warehouse`` or a new run folder.

    Tables not yet written there are read from ``data_dir``.
    """
    return Warehouse(spark, warehouse or run_folder(spark), seed=data_dir)


#: Keys that are few enough to be held by every executor.
FEW_KEYS = 1_000_000


def saved_keys(keys: DataFrame) -> DataFrame:
    """``keys``, computed once, for joins with a large table: if they are few, that table isn't shuffled."""
    keys = keys.checkpoint()
    return F.broadcast(keys) if keys.count() <= FEW_KEYS else keys


def games_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game features computed from the data folder's team game log."""
    return build_game_features(read_table(spark, data_dir, "team_game_log"))
