"""Jobs over clean and paired games. Each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import games as G
from ..operators import playoffs as PO
from ..operators import seasons as S
from ..operators import windows as W
from .store import Store


def pair_games(spark: SparkSession, root: str) -> DataFrame:
    """Each paired game as one row: both teams, scores and the home result."""
    return G.pair_games(Store(spark, root).results)


def team_games(spark: SparkSession, root: str) -> DataFrame:
    """Two team-perspective rows per paired game."""
    return Store(spark, root).team_games.select(*G.TEAM_GAME_COLUMNS)


def game_results(spark: SparkSession, root: str) -> DataFrame:
    """Home, away and winner codes read from every clean row's matchup."""
    return G.game_results(Store(spark, root).clean)


def pace_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Possessions and per-100 scoring for both sides of every paired game."""
    return G.pace_ratings(Store(spark, root).team_games)


def season_champions(spark: SparkSession, root: str) -> DataFrame:
    return S.season_champions(Store(spark, root).clean)


def playoff_depth(spark: SparkSession, root: str) -> DataFrame:
    return S.playoff_depth(Store(spark, root).clean)


def season_records(spark: SparkSession, root: str) -> DataFrame:
    st = Store(spark, root)
    return S.season_records(st.clean, st.teams).select(
        "league_id", "season", "team", "wins", "games", "win_pct", "division"
    )


def division_leaders(spark: SparkSession, root: str) -> DataFrame:
    st = Store(spark, root)
    return S.division_leaders(S.season_records(st.clean, st.teams))


def league_standings(spark: SparkSession, root: str) -> DataFrame:
    st = Store(spark, root)
    return S.league_standings(st.latest_clean, st.teams)


def conference_ranks(spark: SparkSession, root: str) -> DataFrame:
    st = Store(spark, root)
    return S.conference_ranks(st.latest_clean, st.teams)


def longest_streaks(spark: SparkSession, root: str) -> DataFrame:
    return S.longest_streaks(Store(spark, root).clean)


def home_court_by_season(spark: SparkSession, root: str) -> DataFrame:
    return S.home_court_by_season(Store(spark, root).results)


def league_average(spark: SparkSession, root: str) -> DataFrame:
    return S.league_average(Store(spark, root).team_results)


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    st = Store(spark, root)
    return S.dataset_summary(st.results, st.clean)


def trailing_mean_points(spark: SparkSession, root: str) -> DataFrame:
    """Mean points of each side's previous five games of the season."""
    return W.trailing_mean(Store(spark, root).clean, "pts", 5).select("game_id", "team_id", "team", "prev_avg_pts")


def home_advantage(spark: SparkSession, root: str) -> DataFrame:
    return W.home_advantage_by_rank(Store(spark, root).results).select("game_id", "league_id", "hca")


def shock_index(spark: SparkSession, root: str) -> DataFrame:
    return W.shock_index(Store(spark, root).team_results).select("game_id", "team_id", "team", "shock_index")


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    return W.head_to_head(Store(spark, root).results).select("game_id", "h2h_home_win_rate", "meetings")


def schedule_fatigue(spark: SparkSession, root: str) -> DataFrame:
    return W.schedule_fatigue(Store(spark, root).team_results).select(
        "game_id", "team_id", "team", "games_7d", "is_back_to_back", "rest_days"
    )


def adjusted_points(spark: SparkSession, root: str) -> DataFrame:
    st = Store(spark, root)
    return W.adjusted_points(st.team_results, S.league_average(st.team_results)).select("game_id", "team_id", "pts_opp_adj")


def rest_edge_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Home-win rate by the home-minus-away rest-day difference."""
    tg = Store(spark, root).team_results
    rest = tg.withColumn("rest", W.rest_days(tg)).select("game_id", "is_home", "rest", "won", "season_type")
    per_game = rest.groupBy("game_id").agg(
        (F.sum(F.when(F.col("is_home") == 1, F.col("rest"))) - F.sum(F.when(F.col("is_home") == 0, F.col("rest")))).cast("int").alias("rest_edge"),
    )
    hw = Store(spark, root).results.select("game_id", F.when(F.col("h.wl") == "W", 1.0).otherwise(0.0).alias("_hw"))
    return per_game.join(hw, "game_id").groupBy("rest_edge").agg(
        F.count("*").alias("games"), F.avg("_hw").alias("home_win_rate")
    )


def pair_records(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of teams' meetings per league: games, wins each way, last meeting."""
    return S.pair_records(Store(spark, root).results)


def playoff_bracket(spark: SparkSession, root: str) -> DataFrame:
    """Every playoff series with its round, winner, loser and games won."""
    return PO.playoff_bracket(Store(spark, root).results)
