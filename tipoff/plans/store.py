"""Lazy access to the landed tables and the derived frames every job starts from."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators import games as G
from ..operators import players as P
from ..operators import seasons as S
from ..session import fresh_path
from ..sources.tables import read_table


def stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared work folder and read it back.

    Jobs that use the clean logs in many branches stage them once, so the
    raw logs are scanned and deduplicated once instead of once per branch,
    and a lost executor recomputes from the staged files, not the raw logs.
    """
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


class Store:
    """The tables under one root folder and their clean, paired forms.

    Everything is lazy; nothing runs until a job's result is consumed. With
    `staged=True` the clean team and player logs and the paired games are
    written once to the shared work folder and every later frame reads them
    from there, so a job with many branches shuffles the logs once.
    """

    def __init__(self, spark: SparkSession, root: str, staged: bool = False):
        self.spark = spark
        self.root = root
        self.staged = staged

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def team_logs(self) -> DataFrame:
        return self.table("team_logs")

    @cached_property
    def player_logs(self) -> DataFrame:
        return self.table("player_logs")

    @cached_property
    def teams(self) -> DataFrame:
        return self.table("teams")

    @cached_property
    def clean(self) -> DataFrame:
        c = G.clean_team_logs(self.team_logs)
        return stage(self.spark, c, "clean-team-logs") if self.staged else c

    @cached_property
    def latest_clean(self) -> DataFrame:
        """Clean rows of each league's latest season."""
        return S.in_latest_season(self.clean)

    @cached_property
    def clean_players(self) -> DataFrame:
        c = G.clean_player_logs(self.player_logs)
        return stage(self.spark, c, "clean-player-logs") if self.staged else c

    @cached_property
    def form_players(self) -> DataFrame:
        """Clean player logs with the columns that team form is made from: no more is sorted or written."""
        c = G.clean_player_logs(self.player_logs).select(P.FORM_COLUMNS)
        return stage(self.spark, c, "player-form") if self.staged else c

    @cached_property
    def games(self) -> DataFrame:
        g = G.paired_games(self.clean)
        return stage(self.spark, g, "paired-games") if self.staged else g

    @cached_property
    def results(self) -> DataFrame:
        """Paired games carrying only team ids, codes, results and points."""
        return G.paired_games(self.clean, G.RESULT_COLUMNS)

    @cached_property
    def team_games(self) -> DataFrame:
        return G.team_games(self.games)

    @cached_property
    def team_results(self) -> DataFrame:
        """Team-perspective rows carrying only codes, results and points."""
        return G.team_games(self.results)
