"""From landed log rows to clean rows, paired games and team-perspective games.

A landed row may repeat, or be re-landed later with corrected values. The
clean row of a (game, team) is its latest landing. A game is *paired* when
exactly one clean row is the home side (matchup contains " vs. ") and exactly
one is the away side (" @ "); every game-level feature is defined over paired
games only.

Shuffle plan: the logs are hash-partitioned by `game_id` once. Both the
latest-landing window (keyed by game and team) and the pairing aggregate
(keyed by game) are satisfied by that partitioning, so cleaning and pairing
cost one exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import is_away_matchup, is_home_matchup, parse_game_date

SIDE_COLUMNS = [
    "team_id", "team", "team_name", "matchup", "wl", "min", "fgm", "fga", "fg_pct", "fg3m",
    "fg3a", "fg3_pct", "ftm", "fta", "ft_pct", "oreb", "dreb", "reb", "ast", "stl", "blk", "tov",
    "pf", "pts", "plus_minus", "ingested_at",
]


def latest_landing(df: DataFrame, keys: list[str], partition_by: list[str] | None = None) -> DataFrame:
    """Keep one row per key: the one with the greatest `ingested_at`.

    Rows equal in key and `ingested_at` are copies, so any of them will do.
    `partition_by` pre-partitions on a prefix of the key so that a later
    aggregate on that prefix reuses the exchange.
    """
    if partition_by:
        df = df.repartition(*partition_by)
    w = Window.partitionBy(*keys).orderBy(F.col("ingested_at").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def clean_team_logs(team_logs: DataFrame) -> DataFrame:
    """Latest landing per (game_id, team_id), with `game_date` parsed to a date."""
    return latest_landing(team_logs, ["game_id", "team_id"], ["game_id"]).withColumn(
        "game_date", parse_game_date("game_date")
    )


def clean_player_logs(player_logs: DataFrame) -> DataFrame:
    """Latest landing per (game_id, player_id), with `game_date` parsed to a date."""
    return latest_landing(player_logs, ["game_id", "player_id"], ["game_id"]).withColumn(
        "game_date", parse_game_date("game_date")
    )


def _side(prefix: str, columns: list[str]) -> list[Column]:
    return [F.col(f"{prefix}.{c}").alias(c) for c in columns]


RESULT_COLUMNS = ["team_id", "team", "wl", "pts"]


def paired_games(clean: DataFrame, side_columns: list[str] = SIDE_COLUMNS) -> DataFrame:
    """One row per paired game: keys from the home row, `h` and `a` side structs.

    Columns: game_id, league_id, season, season_type, game_date, h, a. The
    structs carry `side_columns` only: Parquet reads no other column, since
    fields inside an aggregated struct cannot be pruned later.
    """
    side = F.struct(*side_columns)
    home = is_home_matchup("matchup")
    away = is_away_matchup("matchup")
    grouped = clean.groupBy("game_id").agg(
        F.count_if(home).alias("_n_home"),
        F.count_if(away).alias("_n_away"),
        F.first(F.when(home, F.struct("league_id", "season", "season_type", "game_date")), True).alias("_k"),
        F.first(F.when(home, side), True).alias("h"),
        F.first(F.when(away, side), True).alias("a"),
    )
    return grouped.where("_n_home = 1 AND _n_away = 1").select(
        "game_id", "_k.league_id", "_k.season", "_k.season_type", "_k.game_date", "h", "a"
    )


def pair_games(games: DataFrame) -> DataFrame:
    """The flat game row: both teams, both scores and the home result."""
    return games.select(
        "game_id", "league_id", "season", "season_type", "game_date",
        F.col("h.team_id").alias("home_team_id"), F.col("h.team").alias("home_team"),
        F.col("a.team_id").alias("away_team_id"), F.col("a.team").alias("away_team"),
        F.col("h.pts").alias("home_pts"), F.col("a.pts").alias("away_pts"),
        home_win(F.col("h.wl")).alias("home_win"),
        (F.col("h.pts") - F.col("a.pts")).alias("margin"),
    )


def home_win(wl: Column) -> Column:
    """1 when the home row says 'W'; anything else, NULL included, is 0."""
    return F.when(wl == "W", 1).otherwise(0)


def team_games(games: DataFrame) -> DataFrame:
    """Two rows per paired game, one from each side's perspective.

    Keeps every side measure the games carry, plus `opp_team`, `opp_team_id`,
    `is_home`, `pts_opp`, `margin` and `won` (NULL when either score is NULL).
    """
    columns = [f.name for f in games.schema["h"].dataType.fields]

    def perspective(own: str, opp: str, is_home: int) -> Column:
        return F.struct(
            *_side(own, columns),
            F.col(f"{opp}.team").alias("opp_team"),
            F.col(f"{opp}.team_id").alias("opp_team_id"),
            F.lit(is_home).alias("is_home"),
            F.col(f"{opp}.pts").alias("pts_opp"),
        )

    out = games.select(
        "game_id", "league_id", "season", "season_type", "game_date",
        F.inline(F.array(perspective("h", "a", 1), perspective("a", "h", 0))),
    )
    return out.withColumns({
        "margin": F.col("pts") - F.col("pts_opp"),
        "won": F.when(F.col("pts") > F.col("pts_opp"), 1).when(F.col("pts") < F.col("pts_opp"), 0),
    })


TEAM_GAME_COLUMNS = [
    "game_id", "league_id", "season", "season_type", "game_date", "team_id", "team", "opp_team",
    "is_home", "pts", "pts_opp", "margin", "won", "fg_pct", "fg3_pct", "ft_pct", "reb", "ast",
    "tov", "stl", "blk", "fga", "fta", "oreb",
]


def game_results(clean: DataFrame) -> DataFrame:
    """Home, away and winner codes read from each clean row's matchup text."""
    m = F.col("matchup")
    away_style = F.coalesce(m.contains(" @ "), F.lit(False))
    home_style = F.coalesce(m.contains(" vs. "), F.lit(False))

    def part(sep: str, i: int) -> Column:
        p = F.trim(F.split_part(m, F.lit(sep), F.lit(i)))
        return F.coalesce(F.nullif(p, F.lit("")), F.lit("UNK"))

    own = F.when(away_style, part(" @ ", 1)).when(home_style, part(" vs. ", 1))
    other = F.when(away_style, part(" @ ", 2)).when(home_style, part(" vs. ", 2))
    home_code = F.when(away_style, other).when(home_style, own)
    away_code = F.when(away_style, own).when(home_style, other)
    winner = F.when(F.col("wl") == "W", own).otherwise(other)
    return clean.select(
        "game_id", "team_id",
        F.coalesce(home_code, F.lit("UNK")).alias("home_code"),
        F.coalesce(away_code, F.lit("UNK")).alias("away_code"),
        F.coalesce(F.when(away_style | home_style, winner), F.lit("UNK")).alias("winner_code"),
    )


def possessions(fga: Column, oreb: Column, tov: Column, fta: Column) -> Column:
    """max(fga - oreb + tov + 0.44 fta, 55); NULL if an input is NULL."""
    raw = fga - oreb + tov + F.lit(0.44) * fta
    return F.when(raw.isNotNull(), F.greatest(raw.cast("double"), F.lit(55.0)))


def pace_ratings(tg: DataFrame) -> DataFrame:
    """Possessions and points for and against per 100 of the side's own possessions."""
    poss = possessions(F.col("fga"), F.col("oreb"), F.col("tov"), F.col("fta"))
    return tg.select("game_id", "team_id", poss.alias("possessions"), "pts", "pts_opp").select(
        "game_id", "team_id", "possessions",
        (F.lit(100.0) * F.col("pts") / F.col("possessions")).alias("pts_per100"),
        (F.lit(100.0) * F.col("pts_opp") / F.col("possessions")).alias("pts_opp_per100"),
    )
