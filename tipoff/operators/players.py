"""Player-grain operators: box-score roll-ups, career strength, lineups, averages.

Player logs are the largest table. Roll-ups to (game, team) aggregate with a
map-side partial aggregate before the shuffle. The career strength is a
per-player series (bounded by one career), streamed by the EWM kernel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ewm import EwmSpec, ewm_columns
from .reports import availability

TOTALS = ["pts", "reb", "ast", "stl", "blk", "tov"]
RATES = ["fg_pct", "fg3_pct", "ft_pct"]
#: What totals and strengths are made from.
FORM_COLUMNS = ["league_id", "game_id", "player_id", "team_id", "game_date", "plus_minus", *TOTALS, *RATES]


def player_totals(clean_players: DataFrame) -> DataFrame:
    """Sums, unweighted shooting means and distinct players per (game, team)."""
    aggs = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(f"player_total_{c}") for c in TOTALS]
    aggs.append(F.coalesce(F.sum("plus_minus"), F.lit(0.0)).alias("player_pm"))
    aggs += [F.avg(c).alias(f"{c}_players") for c in RATES]
    # clean rows are unique per (game, player), so counting ids counts distinct players
    aggs.append(F.count("player_id").alias("num_players"))
    return clean_players.groupBy("game_id", "team_id").agg(*aggs)


PLAYER_TOTAL_COLUMNS = (
    [f"player_total_{c}" for c in TOTALS] + ["player_pm"] + [f"{c}_players" for c in RATES] + ["num_players"]
)


def impute_player_totals(tg: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach totals to every side; fill sides without player rows from team values."""
    t = tg.join(totals.withColumn("_has", F.lit(True)), ["game_id", "team_id"], "left")
    fills = {f"player_total_{c}": F.coalesce(F.col(f"player_total_{c}"), F.col(c).cast("long")) for c in TOTALS}
    fills.update({f"{c}_players": F.coalesce(F.col(f"{c}_players"), F.col(c)) for c in RATES})
    fills["player_pm"] = F.coalesce(F.col("player_pm"), F.lit(5.0) * F.col("margin"))
    fills["num_players"] = F.coalesce(F.col("num_players"), F.lit(10).cast("long"))
    fills["imputed"] = F.col("_has").isNull()
    return t.withColumns(fills).drop("_has")


def player_strength(clean_players: DataFrame, span: int = 20, minimum: int = 5) -> DataFrame:
    """EWM of each player's earlier plus-minus over the career; 0 before `minimum` games.

    NULL plus-minus counts as 0, so every earlier game counts.
    """
    src = clean_players.select(
        "game_id", "player_id", "team_id", "game_date", F.coalesce("plus_minus", F.lit(0.0)).alias("_pm")
    )
    spec = [EwmSpec("_m", "_pm", span, min_periods=minimum, lagged=True)]
    out = ewm_columns(src, ["player_id"], ["game_date", "game_id"], spec, ["game_id", "player_id", "team_id"])
    return out.select("game_id", "player_id", "team_id", F.coalesce("_m", F.lit(0.0)).alias("strength"))


def lineup_strength(strength: DataFrame, k: int = 8) -> DataFrame:
    """Sum of the k highest pre-game strengths among a side's players."""
    w = Window.partitionBy("game_id", "team_id").orderBy(F.col("strength").desc(), F.col("player_id"))
    return (
        strength.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
        .groupBy("game_id", "team_id").agg(F.sum("strength").alias("team_player_strength"))
    )


def player_season_averages(clean_players: DataFrame) -> DataFrame:
    """Per-game averages per (league, season, type, player) from the clean logs."""
    means = [F.avg(c).alias(c) for c in ["min", "pts", "reb", "ast", "stl", "blk", "tov"]]
    return clean_players.groupBy("league_id", "season", "season_type", "player_id").agg(
        F.max_by("player_name", F.struct("ingested_at", "game_id")).alias("player_name"),
        F.count("*").alias("gp"),
        # a player's teams in one season are a handful: a set avoids the
        # expand-and-regroup plan of a distinct count
        F.size(F.collect_set("team_id")).cast("long").alias("teams"),
        *means,
        F.try_divide(F.sum("fgm").cast("double"), F.sum("fga").cast("double")).alias("_fg"),
        F.sum("fga").alias("_fga"),
    ).withColumn("fg_pct", F.when(F.col("_fga") != 0, F.col("_fg"))).select(
        "league_id", "season", "season_type", "player_id", "player_name", "gp", "teams",
        "min", "pts", "reb", "ast", "stl", "blk", "tov", "fg_pct",
    )


def approx_distinct_players(player_logs: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct players per (league, season).

    rsd 0.02 keeps two standard errors under the 5% bound the report states.
    """
    return player_logs.groupBy("league_id", "season").agg(
        F.approx_count_distinct("player_id", rsd).alias("players_est")
    )


def availability_trend(clean_players: DataFrame) -> DataFrame:
    """Games of each player in every month of a season that its league played in, and the status that they imply.

    A month without a game has a row too, also before the player's first one.
    """
    dated = clean_players.where("game_date is not null").select("league_id", "season", "player_id", F.trunc("game_date", "month").alias("month"))
    played = dated.groupBy("league_id", "season", "player_id", "month").agg(F.count("*").alias("games"))
    players = played.select("league_id", "season", "player_id").distinct()
    calendar = played.select("league_id", "season", "month").distinct()
    dense = players.join(calendar, ["league_id", "season"]).join(played, ["league_id", "season", "player_id", "month"], "left")
    so_far = Window.partitionBy("league_id", "season", "player_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    dense = dense.withColumn("games", F.coalesce("games", F.lit(0))).withColumn("games_to_date", F.sum("games").over(so_far))
    return dense.select("league_id", "season", "player_id", "month", "games", "games_to_date", availability(F.col("games_to_date"))[0].alias("status"))
