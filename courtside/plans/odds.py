"""Bookmaker-quote jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.operators import odds
from courtside.sources.tables import read_table


def _odds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "odds_lines")


def odds_by_date(spark: SparkSession, data_dir: str, year: int = 2026, month: int = 12,
                 day: int = 1) -> DataFrame:
    return odds.odds_by_date(_odds(spark, data_dir), year, month, day)


def closing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return odds.closing_lines(_odds(spark, data_dir)).select(
        *odds.QUOTE_KEY, "line_id", "home_odds", "away_odds", "fetched_at")


def bookmaker_overround(spark: SparkSession, data_dir: str) -> DataFrame:
    return odds.bookmaker_overround(odds.closing_lines(_odds(spark, data_dir)))


def market_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    from courtside.plans.common import games_of
    return odds.market_calibration(odds.closing_lines(_odds(spark, data_dir)),
                                   games_of(spark, data_dir))
