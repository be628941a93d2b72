"""Data-quality checks of the stored team game log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.columns import game_type, is_away, is_home, season_start_of_id

QUALITY_CHECKS = ["null_wl", "null_pts", "repeated_row", "one_sided_game", "no_side",
                  "home_without_dot", "plus_minus_nan", "plus_minus_mismatch",
                  "equal_points", "before_2010"]


def unpaired_games(log: DataFrame) -> DataFrame:
    """Finished games that lack a home row or an away row."""
    done = log.where(F.col("wl").isNotNull())
    per_game = done.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_home(F.col("matchup"))).alias("home_rows"),
        F.count_if(is_away(F.col("matchup"))).alias("away_rows"))
    return per_game.where((F.col("home_rows") == 0) | (F.col("away_rows") == 0))


def game_log_quality_report(log: DataFrame) -> DataFrame:
    """One row per known fault of the log with how many rows or games show it."""
    m = F.col("matchup")
    row_checks = log.agg(
        F.count_if(F.col("wl").isNull()).alias("null_wl"),
        F.count_if(F.col("pts").isNull()).alias("null_pts"),
        F.count_if(~m.contains("vs") & ~m.contains("@")).alias("no_side"),
        F.count_if(m.rlike("vs([^.]|$)")).alias("home_without_dot"),
        F.count_if(F.isnan("plus_minus")).alias("plus_minus_nan"),
        F.count_if(F.col("game_date") < F.lit("2010-01-01").cast("date")).alias("before_2010"),
        F.count(F.lit(1)).alias("_rows"))
    distinct_rows = log.distinct().agg(F.count(F.lit(1)).alias("_distinct"))

    finished = log.where(F.col("wl").isNotNull()).groupBy("game_id").agg(
        F.count_distinct("team_id").alias("_teams"))
    one_sided = finished.agg(F.count_if(F.col("_teams") == 1).alias("one_sided_game"))

    per_game = log.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_distinct("team_id").alias("_t"),
        F.count("pts").alias("_np"), F.min("pts").alias("_lo"), F.max("pts").alias("_hi"))
    equal = per_game.agg(F.count_if((F.col("_t") == 2) & (F.col("_np") == F.col("_n"))
                                    & (F.col("_lo") == F.col("_hi"))).alias("equal_points"))

    g = Window.partitionBy("game_id")
    with_opp = log.select(
        "plus_minus", "pts",
        F.count(F.lit(1)).over(g).alias("_n"),
        F.size(F.collect_set("team_id").over(g)).alias("_t"),
        F.when(F.count("pts").over(g) == 2, F.sum("pts").over(g)).alias("_sum"))
    own_margin = F.col("pts") - (F.col("_sum") - F.col("pts"))
    mismatch = with_opp.where((F.col("_n") == 2) & (F.col("_t") == 2)).agg(F.count_if(
        F.col("plus_minus").isNotNull() & ~F.isnan("plus_minus") & own_margin.isNotNull()
        & (F.col("plus_minus") != own_margin.cast("double"))).alias("plus_minus_mismatch"))

    wide = (row_checks.crossJoin(distinct_rows).crossJoin(one_sided).crossJoin(equal)
            .crossJoin(mismatch)
            .withColumn("repeated_row", F.col("_rows") - F.col("_distinct")))
    pairs = ", ".join(f"'{c}', CAST({c} AS BIGINT)" for c in QUALITY_CHECKS)
    return wide.selectExpr(f"stack({len(QUALITY_CHECKS)}, {pairs}) AS (check_name, n)")


def game_type_split(log: DataFrame) -> DataFrame:
    pairs = log.select("game_id", "season_id").distinct()
    t = game_type(F.col("season_id"))
    return pairs.select("game_id", "season_id", t.alias("game_type"),
                        season_start_of_id(F.col("season_id")).alias("season_start"),
                        t.isin("regular", "play_in", "playoffs").alias("keep_for_training"))


def team_name_history(log: DataFrame, directory: DataFrame) -> DataFrame:
    names = log.groupBy("team_id", "team_name", "team_abbreviation").agg(
        F.min("game_date").alias("first_date"), F.max("game_date").alias("last_date"),
        F.count(F.lit(1)).alias("rows"))
    current = directory.select("team_id", "full_name").dropDuplicates(["team_id"])
    out = names.join(current, "team_id", "left")
    is_current = F.when(F.col("full_name").isNotNull(), F.col("team_name") == F.col("full_name"))
    return out.select("team_id", "team_name", "team_abbreviation", "first_date", "last_date",
                      "rows", is_current.alias("is_current"))


def dashboard_reconciliation(team_seasons: DataFrame, log: DataFrame) -> DataFrame:
    """Stored dashboard rows whose gp, w or pts disagree with the regular-season log."""
    from courtside.functions.columns import season_label
    reg = log.where(F.col("season_id").startswith("2") & F.col("wl").isNotNull()).distinct()
    totals = reg.groupBy("team_id", season_label(season_start_of_id(F.col("season_id")))
                         .alias("season")).agg(
        F.count(F.lit(1)).alias("log_gp"), F.count_if(F.col("wl") == "W").alias("log_w"),
        F.sum("pts").cast("bigint").alias("log_pts"))
    stored = team_seasons.distinct()
    joined = stored.join(totals, ["team_id", "season"], "left")
    differs = (F.col("log_gp").isNull()
               | ~F.col("gp").cast("bigint").eqNullSafe(F.col("log_gp"))
               | ~F.col("w").cast("bigint").eqNullSafe(F.col("log_w"))
               | ~F.col("pts").cast("bigint").eqNullSafe(F.col("log_pts")))
    return joined.where(differs).select(
        "team_id", "season", F.col("gp").alias("stored_gp"), "log_gp",
        F.col("w").alias("stored_w"), "log_w", F.col("pts").alias("stored_pts"), "log_pts")


def log_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What replacing the ``old`` game log by ``new`` (one row per team and game) adds, drops or changes.

    Null and NaN are the same value. Rows that stay as they are aren't listed, even if stored repeatedly.
    """
    keys = ["team_id", "game_id"]
    values = [c for c in old.columns if c not in keys]

    def plain(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(*keys, F.lit(1).alias(prefix), *(
            (F.nanvl(F.col(c), F.lit(None).cast("double")) if kind == "double" else F.col(c)).alias(f"{prefix}_{c}")
            for c, kind in df.dtypes if c in values))

    both = plain(old, "old").join(plain(new, "new"), keys, "full_outer")
    paired = F.col("old").isNotNull() & F.col("new").isNotNull()
    found = both.groupBy(*keys).agg(
        F.count("old").alias("stored_rows"), F.count("new").alias("_new"),
        *(F.max(paired & ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))).alias(c) for c in values))
    names = F.array_compact(F.array(*(F.when(F.col(c), F.lit(c)) for c in sorted(values))))
    change = F.when(F.col("stored_rows") == 0, "added").when(F.col("_new") == 0, "dropped").when(F.size(names) > 0, "changed")
    return found.select(*keys, change.alias("change"), "stored_rows", names.alias("changed_columns")).where("change IS NOT NULL")
