"""Jobs at player, roster and coach grain. Each takes (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import players as P
from ..operators import reports as R
from .store import Store


def player_totals(spark: SparkSession, root: str) -> DataFrame:
    return P.player_totals(Store(spark, root).clean_players)


def impute_player_totals(spark: SparkSession, root: str) -> DataFrame:
    st = Store(spark, root)
    out = P.impute_player_totals(st.team_games, P.player_totals(st.clean_players))
    return out.select("game_id", "team_id", *P.PLAYER_TOTAL_COLUMNS, "imputed")


def player_strength(spark: SparkSession, root: str) -> DataFrame:
    return P.player_strength(Store(spark, root).clean_players)


def lineup_strength(spark: SparkSession, root: str) -> DataFrame:
    return P.lineup_strength(P.player_strength(Store(spark, root).clean_players))


def player_season_averages(spark: SparkSession, root: str) -> DataFrame:
    return P.player_season_averages(Store(spark, root).clean_players)


def approx_distinct_players(spark: SparkSession, root: str) -> DataFrame:
    return P.approx_distinct_players(Store(spark, root).player_logs)


def head_coaches(spark: SparkSession, root: str) -> DataFrame:
    return R.head_coaches(Store(spark, root).table("coaches"))


def player_ratings(spark: SparkSession, root: str) -> DataFrame:
    return R.player_ratings(Store(spark, root).table("season_averages"))


def roster_report(spark: SparkSession, root: str) -> DataFrame:
    st = Store(spark, root)
    return R.roster_report(st.table("rosters"), st.table("coaches"), st.table("season_averages"))


def team_dimension(spark: SparkSession, root: str) -> DataFrame:
    st = Store(spark, root)
    return R.team_dimension(st.teams, st.team_logs)


def player_availability_trend(spark: SparkSession, root: str) -> DataFrame:
    """Each player's games by month of the season, and the status that they imply so far."""
    return P.availability_trend(Store(spark, root).clean_players)
