"""Column expressions used across jobs. All are built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A row is a home row when its matchup matches this regular expression, an
# away row when it contains the at sign. '.' is a regex wildcard, so
# 'AAA vs BBB' is a home row too.
HOME_PATTERN = "vs."
AWAY_MARK = "@"


#: Characters that count as white space around a value.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def trimmed(text: Column) -> Column:
    """``text`` without white space at either end; tabs and line ends count too."""
    return F.trim(text, F.lit(WHITE_SPACE))


def is_home(matchup: Column) -> Column:
    return matchup.rlike(HOME_PATTERN)


def is_away(matchup: Column) -> Column:
    return matchup.contains(AWAY_MARK)


def clean_double(c: Column) -> Column:
    """A number as DOUBLE with NaN turned into NULL, so means skip it."""
    d = c.cast("double")
    return F.when(~F.isnan(d), d)


def win_label(margin: Column) -> Column:
    """1 when the margin is positive, else 0 (a tie or missing margin gives 0)."""
    return F.when(margin > 0, F.lit(1)).otherwise(F.lit(0)).cast("int")


def season_label(start_year: Column) -> Column:
    """2009 -> '2009-10'; 1999 -> '1999-00'."""
    y = start_year.cast("int")
    return F.concat(y.cast("string"), F.lit("-"), F.lpad(F.pmod(y + F.lit(1), F.lit(100)).cast("string"), 2, "0"))


def season_start_of_date(d: Column) -> Column:
    """Season start year of a date: its year from July on, else the year before."""
    return (F.year(d) - F.when(F.month(d) < 7, 1).otherwise(0)).cast("int")


def season_start_of_id(season_id: Column) -> Column:
    """The start year in a season_id such as '22015' (characters after the first)."""
    rest = F.substring(season_id, 2, 100)
    return F.when(rest.rlike("^[0-9]+$"), rest.try_cast("int"))


# Game types by the first character of season_id.
GAME_TYPES = {"1": "preseason", "2": "regular", "4": "playoffs", "5": "play_in", "9": "summer"}


def game_type(season_id: Column) -> Column:
    first = F.substring(season_id, 1, 1)
    expr = F.lit("unknown")
    for code, name in reversed(list(GAME_TYPES.items())):
        expr = F.when(first == code, F.lit(name)).otherwise(expr)
    return expr


def minutes_form(min_text: Column) -> Column:
    """Which text form a box-score minutes value has.

    'clock' for M:SS, 'decimal_clock' for M.000000:SS, 'minutes' for plain M,
    'negative' for any of these with a leading minus, 'none' for NULL and
    'invalid' for anything else. SS must be two digits below 60.
    """
    t = trimmed(min_text)
    body = F.regexp_replace(t, "^-", "")
    clock = body.rlike("^[0-9]+:[0-5][0-9]$")
    dec = body.rlike("^[0-9]+\\.000000:[0-5][0-9]$")
    plain = body.rlike("^[0-9]+$")
    valid = clock | dec | plain
    return (F.when(min_text.isNull(), "none")
            .when(t.startswith("-") & valid, "negative")
            .when(clock, "clock").when(dec, "decimal_clock").when(plain, "minutes")
            .otherwise("invalid"))


def minutes_seconds(min_text: Column) -> Column:
    """Seconds played from the minutes text; NULL for negative, missing or bad text."""
    t = trimmed(min_text)
    valid = r"^([0-9]+)(?:(?:\.000000)?:([0-5][0-9]))?$"
    # a failed cast is slow, as it throws inside, so text without a number is never cast
    mins = F.regexp_extract(t, valid, 1)
    mins = F.when(mins != "", mins.try_cast("bigint"))
    secs = F.when(t.contains(":"), F.concat(F.lit("0"), F.regexp_extract(t, valid, 2)).try_cast("bigint"))
    return (mins * 60 + F.coalesce(secs, F.lit(0))).cast("int")


def stand_in_score(avg_pts_1: Column, avg_pts_2: Column,
                   avg_pts_opp_1: Column, avg_pts_opp_2: Column) -> Column:
    """A fixed, untrained home-win score from the four features.

    p = 1 / (1 + exp(-(avg_pts_1 - avg_pts_opp_1 - avg_pts_2 + avg_pts_opp_2) / 10)):
    the home side's net scoring minus the away side's, squashed.
    """
    edge = (avg_pts_1 - avg_pts_opp_1 - avg_pts_2 + avg_pts_opp_2) / F.lit(10.0)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-edge))


def expected_values(p: Column, odds_1: Column, odds_2: Column) -> tuple[Column, Column, Column]:
    """Win chance in percent and the EV, in percent of stake, of a bet on each side.

    ev_1 = 100 (p (odds_1 - 1) - (1 - p)); ev_2 = 100 ((1 - p)(odds_2 - 1) - p).
    """
    win_pct = F.lit(100.0) * p
    ev_1 = F.lit(100.0) * (p * (odds_1 - F.lit(1.0)) - (F.lit(1.0) - p))
    ev_2 = F.lit(100.0) * ((F.lit(1.0) - p) * (odds_2 - F.lit(1.0)) - p)
    return win_pct, ev_1, ev_2


def split_hash(key: Column, seed: int = 42) -> Column:
    """A portable 32-bit hash of seed and key: the first 8 hex digits of md5('seed:key')."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def is_validation(key: Column, seed: int = 42, share: float = 0.2) -> Column:
    """True for about ``share`` of keys, as a function of seed and key only."""
    return (F.pmod(split_hash(key, seed), F.lit(10000)) < F.lit(int(round(share * 10000))))
