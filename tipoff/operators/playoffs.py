"""Playoff series, rebuilt from single games."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .games import pair_games

SEASON = ["league_id", "season"]


def playoff_bracket(games: DataFrame) -> DataFrame:
    """One row per series with its round, winner and loser.

    A series is all playoff games of two teams in one season, wherever played.
    The side with more wins takes it; with equal wins, the winner of its last
    game. The round counts the winner's series that began earlier.
    """
    played = pair_games(games.where("season_type = 'PO'"))
    won = F.when(F.col("home_win") == 1, F.col("home_team")).otherwise(F.col("away_team"))
    pair = [F.least("home_team", "away_team").alias("a"), F.greatest("home_team", "away_team").alias("b")]
    series = played.select(*SEASON, *pair, won.alias("won"), "game_date", "game_id").groupBy(*SEASON, "a", "b").agg(
        F.count_if(F.col("won") == F.col("a")).alias("a_wins"),
        F.count_if(F.col("won") == F.col("b")).alias("b_wins"),
        F.max_by("won", F.struct("game_date", "game_id")).alias("last_won"),
        F.min("game_date").alias("first_date"),
        F.max("game_date").alias("last_date"),
    )
    level = F.col("a_wins") == F.col("b_wins")
    series = series.withColumn("winner", F.when(level, F.col("last_won")).when(F.col("a_wins") > F.col("b_wins"), F.col("a")).otherwise(F.col("b")))
    # each side's series in order of their start: equal starts share a rank
    sides = series.withColumn("team", F.explode(F.array("a", "b")))
    order = Window.partitionBy(*SEASON, "team").orderBy("first_date")
    mine = sides.withColumn("round", F.rank().over(order)).where("team = winner")
    return mine.select(
        *SEASON, "round", "winner", F.when(F.col("winner") == F.col("a"), F.col("b")).otherwise(F.col("a")).alias("loser"),
        F.greatest("a_wins", "b_wins").alias("winner_wins"), F.least("a_wins", "b_wins").alias("loser_wins"), "first_date", "last_date",
    )
