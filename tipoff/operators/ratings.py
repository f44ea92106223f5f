"""Elo ratings over each league's games in order.

Each game reads and writes both teams' ratings through a non-linear update,
so a league's games form one sequential recurrence: it cannot be split by
team or season. Leagues are independent, so they run in parallel.

Plan: the dynamic home advantage is a Spark window partitioned by league and
ordered by (game_date, game_id). Its output is already hash-partitioned by
league and sorted in game order, so the rating pass consumes it directly with
`mapInPandas` -- no second shuffle or sort. The pass streams Arrow batches and
keeps only a dict of current ratings per league, so memory stays bounded by
the number of teams, whatever a league's history length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .windows import home_advantage

START_RATING = 1500.0
BASE_K = 20.0
MARGIN_K_DIVISOR = 10.0
MARGIN_K_CAP = 10.0
SCALE = 400.0

ELO_SCHEMA = T.StructType([
    T.StructField("game_id", T.StringType()),
    T.StructField("league_id", T.LongType()),
    T.StructField("game_date", T.DateType()),
    T.StructField("season", T.StringType()),
    T.StructField("home_team", T.StringType()),
    T.StructField("away_team", T.StringType()),
    T.StructField("home_win", T.IntegerType()),
    T.StructField("home_pts", T.IntegerType()),
    T.StructField("away_pts", T.IntegerType()),
    T.StructField("hca", T.DoubleType()),
    T.StructField("elo_home_pre", T.DoubleType()),
    T.StructField("elo_away_pre", T.DoubleType()),
    T.StructField("elo_home_post", T.DoubleType()),
    T.StructField("elo_away_post", T.DoubleType()),
    T.StructField("expected_home", T.DoubleType()),
])


def expected_score(r_home: float, r_away: float, hca: float) -> float:
    return 1.0 / (1.0 + 10.0 ** ((r_away - r_home - hca) / SCALE))


def _slots(pdf: pd.DataFrame, index: dict, ratings: list) -> tuple:
    """Integer rating slots for the home and away (league, team) of each row.

    Keys are factorised per batch (vectorised); only the batch's distinct
    teams touch the dict, and new teams start at the initial rating.
    """
    league = pdf["league_id"].astype(str).to_numpy(dtype=object)
    keys = np.concatenate([league + "|" + pdf["home_team"].to_numpy(dtype=object),
                           league + "|" + pdf["away_team"].to_numpy(dtype=object)])
    codes, uniques = pd.factorize(keys)
    slot_of = np.empty(len(uniques), dtype=np.int64)
    for i, key in enumerate(uniques):
        slot = index.get(key)
        if slot is None:
            slot = index[key] = len(ratings)
            ratings.append(START_RATING)
        slot_of[i] = slot
    slots = slot_of[codes]
    n = len(pdf)
    return slots[:n].tolist(), slots[n:].tolist()


def _rate(batches):
    index: dict = {}
    ratings: list = []
    for pdf in batches:
        n = len(pdf)
        if n == 0:
            continue
        sh, sa = _slots(pdf, index, ratings)
        hca = pdf["hca"].to_numpy(dtype="float64").tolist()
        win = pdf["home_win"].to_numpy(dtype="float64").tolist()
        hp = pd.to_numeric(pdf["home_pts"]).to_numpy(dtype="float64")
        ap = pd.to_numeric(pdf["away_pts"]).to_numpy(dtype="float64")
        scored = (~(np.isnan(hp) | np.isnan(ap))).tolist()
        k_all = (BASE_K + np.minimum(np.abs(hp - ap) / MARGIN_K_DIVISOR, MARGIN_K_CAP)).tolist()
        pre_h, pre_a, post_h, post_a, exp = ([0.0] * n for _ in range(5))
        for i in range(n):
            h, a = sh[i], sa[i]
            rh, ra = ratings[h], ratings[a]
            e = 1.0 / (1.0 + 10.0 ** ((ra - rh - hca[i]) / SCALE))
            pre_h[i], pre_a[i], exp[i] = rh, ra, e
            if scored[i]:
                delta = k_all[i] * (win[i] - e)
                rh, ra = rh + delta, ra - delta  # an unscored game changes nothing
            ratings[h], ratings[a] = rh, ra
            post_h[i], post_a[i] = rh, ra
        out = pdf[["game_id", "league_id", "game_date", "season", "home_team", "away_team",
                   "home_win", "home_pts", "away_pts", "hca"]].copy()
        out["elo_home_pre"], out["elo_away_pre"] = pre_h, pre_a
        out["elo_home_post"], out["elo_away_post"] = post_h, post_a
        out["expected_home"] = exp
        yield out


def elo_ratings(games: DataFrame) -> DataFrame:
    """Pre- and post-game ratings and the home expectation for every paired game."""
    with_hca = home_advantage(games).select(
        "game_id", "league_id", "game_date", "season",
        F.col("h.team").alias("home_team"), F.col("a.team").alias("away_team"),
        F.when(F.col("h.wl") == "W", 1).otherwise(0).alias("home_win"),
        F.col("h.pts").alias("home_pts"), F.col("a.pts").alias("away_pts"), "hca",
    )
    # Same partitioning and ordering as the hca window: the sort below is
    # already satisfied and costs nothing.
    ordered = with_hca.sortWithinPartitions("league_id", "game_date", "game_id")
    return ordered.mapInPandas(_rate, ELO_SCHEMA)


def team_rating_history(elo: DataFrame) -> DataFrame:
    """One row per (game, side) with the team's post-game rating."""
    def side(team: str, post: str):
        return F.struct(F.col(team).alias("team"), F.col(post).alias("rating"))

    return elo.select(
        "league_id", "game_id", "game_date",
        F.inline(F.array(side("home_team", "elo_home_post"), side("away_team", "elo_away_post"))),
    )


def current_ratings(elo: DataFrame) -> DataFrame:
    """Rating after each team's latest paired game, its game count and last date."""
    hist = team_rating_history(elo)
    return hist.groupBy("league_id", "team").agg(
        F.max_by("rating", F.struct("game_date", "game_id")).alias("rating"),
        F.count("*").alias("games"),
        F.max("game_date").alias("last_game_date"),
    )


def elo_leaderboard(elo: DataFrame) -> DataFrame:
    w = Window.partitionBy("league_id").orderBy(F.col("rating").desc(), F.col("team"))
    return current_ratings(elo).withColumn("rank", F.row_number().over(w).cast("int"))


def rating_trajectory(elo: DataFrame, n: int = 5) -> DataFrame:
    """Each team's last n post-game ratings, newest first."""
    w = Window.partitionBy("league_id", "team").orderBy(F.col("game_date").desc(), F.col("game_id").desc())
    return (
        team_rating_history(elo).withColumn("recency", F.row_number().over(w).cast("int"))
        .where(F.col("recency") <= n)
        .select("league_id", "team", "recency", "game_id", "rating")
    )


def upset_games(elo: DataFrame) -> DataFrame:
    """Games won by the side with a pre-game expectation below one half."""
    home_won = F.col("home_pts") > F.col("away_pts")
    exp = F.when(home_won, F.col("expected_home")).otherwise(1 - F.col("expected_home"))
    scored = elo.where(F.col("home_pts").isNotNull() & F.col("away_pts").isNotNull() & (F.col("home_pts") != F.col("away_pts")))
    return scored.select(
        "game_id", "league_id",
        F.when(home_won, F.col("home_team")).otherwise(F.col("away_team")).alias("winner"),
        F.when(home_won, F.col("away_team")).otherwise(F.col("home_team")).alias("loser"),
        exp.alias("winner_expectation"),
        F.abs(F.col("home_pts") - F.col("away_pts")).cast("int").alias("margin"),
    ).where(F.col("winner_expectation") < 0.5)


def season_end_ratings(elo: DataFrame) -> DataFrame:
    """Each team's rating after its last game of every season, and its rank that season."""
    def side(team: str, post: str):
        return F.struct(F.col(team).alias("team"), F.col(post).alias("rating"))

    hist = elo.select(
        "league_id", "season", "game_id", "game_date",
        F.inline(F.array(side("home_team", "elo_home_post"), side("away_team", "elo_away_post"))),
    )
    per = hist.groupBy("league_id", "season", "team").agg(
        F.max_by("rating", F.struct("game_date", "game_id")).alias("rating"),
        F.count("*").alias("games"),
    )
    w = Window.partitionBy("league_id", "season").orderBy(F.col("rating").desc(), F.col("team"))
    return per.withColumn("rank", F.row_number().over(w).cast("int"))
