"""Landing jobs: ingest, merge, partition grid, counts and log quality.

The ingest and merge jobs write to a fresh store under the session's shared
work folder (`spark.checkpoint.dir`) and return the store as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import is_away_matchup, is_home_matchup, season_label
from ..operators import fixtures as X
from ..operators import refetch
from ..session import fresh_path
from ..sources import archive
from ..sources import logstore as LS
from ..sources.tables import table_path
from .store import Store

FIRST_SEASON, LAST_SEASON = 2000, 2025


def _raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _ingest(spark: SparkSession, root: str, kind: LS.LogKind) -> DataFrame:
    store = fresh_path(spark, f"{kind.name}-store")
    quarantine = fresh_path(spark, f"{kind.name}-quarantine")
    LS.ingest_logs(_raw(spark, root, kind.name), kind, store, quarantine)
    return LS.read_store(spark, store, kind)


def ingest_team_logs(spark: SparkSession, root: str) -> DataFrame:
    """Validate and land team logs into a season-partitioned store."""
    return _ingest(spark, root, LS.TEAM_KIND)


def ingest_player_logs(spark: SparkSession, root: str) -> DataFrame:
    """Validate and land player logs into a season-partitioned store."""
    return _ingest(spark, root, LS.PLAYER_KIND)


def _upsert(spark: SparkSession, root: str, kind: LS.LogKind) -> DataFrame:
    """Merge every landed row into a new store.

    The merge keeps the latest landing per key, which does not depend on
    batch boundaries, so the whole table merges as one batch.
    """
    valid = LS.validate(_raw(spark, root, kind.name), kind).where(F.col("reject_reason").isNull()).drop("reject_reason")
    store = fresh_path(spark, f"{kind.name}-upsert")
    LS.merge_into_store(spark, valid, kind, store)
    return LS.read_store(spark, store, kind)


def upsert_team_logs(spark: SparkSession, root: str) -> DataFrame:
    """The team log store after merging every landing: latest row per (game, team)."""
    return _upsert(spark, root, LS.TEAM_KIND)


def upsert_player_logs(spark: SparkSession, root: str) -> DataFrame:
    """The player log store after merging every landing: latest row per (game, player)."""
    return _upsert(spark, root, LS.PLAYER_KIND)


def ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per season type plus a total row (season_type NULL), repeats included."""
    logs = Store(spark, root).team_logs
    return logs.rollup("season_type").agg(F.count("*").alias("rows"))


def season_grid(spark: SparkSession, root: str, first: int = FIRST_SEASON, last: int = LAST_SEASON) -> DataFrame:
    """The (season, type) partitions an ingest run loads, with rows landed in each."""
    grid = spark.range(first, last + 1).select(
        F.col("id").cast("int").alias("start_year"), F.explode(F.array(F.lit("RS"), F.lit("PO"))).alias("season_type")
    ).withColumn("season", season_label(F.col("start_year")))
    landed = Store(spark, root).team_logs.groupBy("season", "season_type").agg(F.count("*").alias("landed_rows"))
    return grid.join(landed, ["season", "season_type"], "left").select(
        "season", "season_type", "start_year", F.coalesce("landed_rows", F.lit(0)).alias("landed_rows")
    )


def log_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Completeness and cleanliness of the landed logs per (league, season, type)."""
    st = Store(spark, root)
    logs = st.team_logs
    group = ["league_id", "season", "season_type"]
    base = logs.groupBy(*group).agg(F.count("*").alias("landed_rows"))
    distinct_rows = logs.distinct()
    repeats = distinct_rows.groupBy(*group).agg(F.count("*").alias("_distinct"))
    per_side = distinct_rows.groupBy(*group, "game_id", "team_id").agg(F.count("*").alias("_versions"))
    sides = per_side.groupBy(*group).agg(
        F.count("*").alias("clean_sides"),
        F.count_if(F.col("_versions") > 1).alias("corrected_sides"),
        F.count_distinct("game_id").alias("games"),
    )
    clean = st.clean
    per_game = clean.groupBy(*group, "game_id").agg(
        F.count_if(is_home_matchup("matchup")).alias("_h"),
        F.count_if(is_away_matchup("matchup")).alias("_a"),
        F.count("*").alias("_n"),
    )
    games = per_game.groupBy(*group).agg(
        F.count_if((F.col("_h") == 1) & (F.col("_a") == 1)).alias("paired_games"),
        F.count_if(F.col("_n") == 1).alias("one_sided_games"),
    )
    player_sides = st.player_logs.select("game_id", "team_id").distinct()
    no_players = clean.select(*group, "game_id", "team_id").join(player_sides, ["game_id", "team_id"], "left_anti").groupBy(*group).agg(
        F.count("*").alias("sides_without_players")
    )
    team_sides = logs.select("game_id", "team_id").distinct()
    orphans = st.player_logs.join(team_sides, ["game_id", "team_id"], "left_anti").groupBy(*group).agg(
        F.count("*").alias("orphan_player_rows")
    )
    out = base.join(repeats, group, "left").join(sides, group, "left").join(games, group, "left")
    out = out.join(no_players, group, "left").join(orphans, group, "left")
    zero = F.lit(0).cast("long")
    return out.select(
        *group, "landed_rows",
        (F.col("landed_rows") - F.col("_distinct")).alias("exact_repeats"),
        "clean_sides", "corrected_sides", "games",
        F.coalesce("paired_games", zero).alias("paired_games"),
        F.coalesce("one_sided_games", zero).alias("one_sided_games"),
        F.coalesce("sides_without_players", zero).alias("sides_without_players"),
        F.coalesce("orphan_player_rows", zero).alias("orphan_player_rows"),
    )


def refetch_list(spark: SparkSession, root: str) -> DataFrame:
    """Games to fetch again: missing, one-sided, without player logs or with points that don't add up."""
    st = Store(spark, root)
    return refetch.refetch_list(st.team_logs, st.player_logs, st.clean, st.clean_players, X.latest_game_states(st.table("scoreboards")))


def archive_logs(spark: SparkSession, root: str) -> DataFrame:
    """Write all logs as one CSV archive, and return what reading it gives."""
    st, path = Store(spark, root), fresh_path(spark, "log-archive")
    if not archive.write_archive(st.team_logs, st.player_logs, path):
        return spark.createDataFrame([], archive.ARCHIVE)
    return archive.read_archive(spark, path)
