"""Which games an ingest run must fetch again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GAME = ["league_id", "game_id"]
FINAL = 3


def points_mismatches(clean: DataFrame, clean_players: DataFrame) -> DataFrame:
    """Games in which some side's player points don't add up to the team's; sides with an unknown score aren't compared."""
    known = F.count("pts") == F.count("*")
    players = clean_players.groupBy("game_id", "team_id").agg(F.when(known, F.sum("pts")).alias("player_pts"))
    both = clean.select(*GAME, "team_id", "pts").join(players, ["game_id", "team_id"])
    return both.where(F.col("pts") != F.col("player_pts")).select(*GAME).distinct()


def refetch_list(team_logs: DataFrame, player_logs: DataFrame, clean: DataFrame, clean_players: DataFrame, states: DataFrame) -> DataFrame:
    """Games that are final but not landed, one-sided, without player logs where their league season has some, or with wrong player points.

    `states` holds the latest known state of every scheduled game. All sources
    become rows of one narrow table first, so one aggregate by game compares them.
    """
    null = F.lit(None).cast("string")
    nobody = F.lit(None).cast("long")
    row = lambda df, team, player, season, differ: df.select(*GAME, team.alias("team"), player.alias("player"), season.alias("season"), F.lit(differ).alias("differ"))
    rows = row(team_logs, F.col("team_id"), nobody, F.col("season"), False)
    rows = rows.unionByName(row(player_logs, nobody, F.col("team_id"), F.col("season"), False))
    rows = rows.unionByName(row(states.where(F.col("game_status") == FINAL), nobody, nobody, null, False))
    rows = rows.unionByName(row(points_mismatches(clean, clean_players), nobody, nobody, null, True))
    games = rows.groupBy(*GAME).agg(
        F.count_distinct("team").alias("team_sides"), F.count_distinct("player").alias("player_sides"),
        F.max("differ").alias("points_differ"), F.max("season").alias("season"),
    )
    covered = player_logs.select("league_id", "season").distinct().withColumn("covered", F.lit(True))
    games = games.join(covered, ["league_id", "season"], "left")
    wrong = (F.col("team_sides") != 2) | F.col("points_differ") | ((F.col("player_sides") != 2) & F.col("covered").isNotNull())
    return games.where(wrong).select(*GAME, "team_sides", "player_sides", "points_differ")
