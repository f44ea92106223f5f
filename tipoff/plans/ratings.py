"""Elo jobs, the metrics that judge Elo as a forecaster, and request handling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import fixtures as X
from ..operators import metrics as M
from ..operators import ratings as E
from ..operators import seasons as S
from ..operators import serving as V
from ..session import fresh_path
from .store import Store


def _elo(st: Store) -> DataFrame:
    return E.elo_ratings(st.results)


def _scored(st: Store) -> DataFrame:
    return _elo(st).select("game_id", "league_id", F.col("expected_home").alias("p"), F.col("home_win").alias("label"))


def elo_ratings(spark: SparkSession, root: str) -> DataFrame:
    return _elo(Store(spark, root)).select(
        "game_id", "league_id", "home_team", "away_team", "elo_home_pre", "elo_away_pre",
        "elo_home_post", "elo_away_post", "expected_home",
    )


def elo_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return E.elo_leaderboard(_elo(Store(spark, root)))


def rating_trajectory(spark: SparkSession, root: str) -> DataFrame:
    return E.rating_trajectory(_elo(Store(spark, root)))


def upset_games(spark: SparkSession, root: str) -> DataFrame:
    return E.upset_games(_elo(Store(spark, root)))


def elo_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return M.accuracy(_scored(Store(spark, root)))


def elo_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return M.roc_auc_with_total(_scored(Store(spark, root)))


def elo_class_report(spark: SparkSession, root: str) -> DataFrame:
    return M.class_report(_scored(Store(spark, root)))


def elo_confident_picks(spark: SparkSession, root: str) -> DataFrame:
    return M.confident_picks(_scored(Store(spark, root)))


def elo_calibration(spark: SparkSession, root: str) -> DataFrame:
    return M.calibration_table(_scored(Store(spark, root)))


def validate_fixtures(spark: SparkSession, root: str, rejected: str | None = None) -> DataFrame:
    """All requests with their verdict. Those rejected also go to the table `rejected` (by default one in the work folder)."""
    st = Store(spark, root)
    validated = X.validate_fixtures(st.table("fixtures"), st.team_logs)
    X.write_rejected(validated, rejected or fresh_path(spark, "rejected-requests"))
    return validated


def fixture_rest(spark: SparkSession, root: str) -> DataFrame:
    st = Store(spark, root)
    return X.fixture_rest(st.table("fixtures"), st.team_logs)


def compare_records(spark: SparkSession, root: str) -> DataFrame:
    st = Store(spark, root)
    return X.compare_records(st.table("fixtures"), st.latest_clean)


def season_status(spark: SparkSession, root: str) -> DataFrame:
    st = Store(spark, root)
    return X.season_status(st.teams, st.table("fixtures"))


def elo_fixture_forecast(spark: SparkSession, root: str) -> DataFrame:
    st = Store(spark, root)
    validated = X.validate_fixtures(st.table("fixtures"), st.team_logs)
    return X.elo_fixture_forecast(validated, E.current_ratings(_elo(st)))


def scoreboard_fixtures(spark: SparkSession, root: str) -> DataFrame:
    st = Store(spark, root)
    return X.scoreboard_fixtures(st.table("scoreboards"), st.teams)


def recent_games(spark: SparkSession, root: str) -> DataFrame:
    return V.recent_games(Store(spark, root).latest_clean)


def team_form_report(spark: SparkSession, root: str) -> DataFrame:
    return V.team_form_report(Store(spark, root).latest_clean)


def last_games(spark: SparkSession, root: str) -> DataFrame:
    return V.last_games(Store(spark, root).team_results).select(
        "league_id", "team", "recency", "game_id", "game_date", "pts", "pts_opp", "margin"
    )


def current_form(spark: SparkSession, root: str) -> DataFrame:
    return V.current_form(Store(spark, root).team_results)


def recent_adjusted_points(spark: SparkSession, root: str) -> DataFrame:
    st = Store(spark, root)
    return V.recent_adjusted_points(st.team_results, S.league_average(st.team_results))


def season_end_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Every team's Elo rating at the end of each season, ranked within the league."""
    return E.season_end_ratings(_elo(Store(spark, root)))
