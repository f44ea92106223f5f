"""Incremental Elo: replay each league only from its earliest changed game.

A late, new or corrected game changes every later rating of its league, and
nothing before it. The history store keeps one row per paired game with the
ratings before and after it, partitioned by league, and names the version of the
log store that it was made from. After a merge, the rows of both versions are
compared: a game that was added, corrected, moved to another date or taken out
counts with its old place and its new one. Each league with such games is
replayed from the earliest of these places (game date, game id): the state at
that point -- each team's last rating and the league's last 500 home results,
which set the home advantage -- is read from the history, then the games from
that key on are re-rated.

The replay streams one league per task in game order, like the batch rating
pass, with the seed rows sorted ahead of the games they precede.
"""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import games as G
from ..operators import ratings as E
from ..sources import logstore as LS
from ..sources import versions

HISTORY_WINDOW, HISTORY_MINIMUM, BASE_HCA, EXPECTED_HOME_RATE = 500, 100, 100.0, 0.60

HISTORY = T.StructType([f for f in E.ELO_SCHEMA.fields])


class _Recent:
    """The last results of a league with their running sum."""

    def __init__(self):
        self.values: deque = deque()
        self.total = 0

    def add(self, v: int) -> None:
        if len(self.values) == HISTORY_WINDOW:
            self.total -= self.values.popleft()
        self.values.append(v)
        self.total += v

    def hca(self) -> float:
        n = len(self.values)
        return BASE_HCA * ((self.total / n) / EXPECTED_HOME_RATE) if n >= HISTORY_MINIMUM else BASE_HCA


def _replay(batches):
    ratings: dict = {}
    results: dict = {}
    for pdf in batches:
        kind = pdf["kind"].tolist()
        league = pdf["league_id"].tolist()
        home, away = pdf["home_team"].tolist(), pdf["away_team"].tolist()
        seed = pdf["elo_home_post"].tolist()
        win = pdf["home_win"].tolist()
        hp = pd.to_numeric(pdf["home_pts"]).to_numpy(dtype="float64").tolist()
        ap = pd.to_numeric(pdf["away_pts"]).to_numpy(dtype="float64").tolist()
        gid, dates, seasons = pdf["game_id"].tolist(), pdf["game_date"].tolist(), pdf["season"].tolist()
        out_rows = []
        for i in range(len(kind)):
            lg = league[i]
            hist = results.get(lg)
            if hist is None:
                hist = results[lg] = _Recent()
            if kind[i] == 0:
                ratings[(lg, home[i])] = seed[i]
                continue
            if kind[i] == 1:
                hist.add(int(win[i]))
                continue
            hca = hist.hca()
            kh, ka = (lg, home[i]), (lg, away[i])
            rh, ra = ratings.get(kh, E.START_RATING), ratings.get(ka, E.START_RATING)
            e = E.expected_score(rh, ra, hca)
            nh, na = rh, ra
            if hp[i] == hp[i] and ap[i] == ap[i]:
                k = E.BASE_K + min(abs(hp[i] - ap[i]) / E.MARGIN_K_DIVISOR, E.MARGIN_K_CAP)
                delta = k * (win[i] - e)
                nh, na = rh + delta, ra - delta
            ratings[kh], ratings[ka] = nh, na
            hist.add(int(win[i]))
            out_rows.append((gid[i], lg, dates[i], seasons[i], home[i], away[i], int(win[i]),
                             None if hp[i] != hp[i] else int(hp[i]), None if ap[i] != ap[i] else int(ap[i]),
                             hca, rh, ra, nh, na, e))
        if out_rows:
            out = pd.DataFrame(out_rows, columns=HISTORY.fieldNames())
            out["home_pts"] = out["home_pts"].astype("Int32")
            out["away_pts"] = out["away_pts"].astype("Int32")
            yield out


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return versions.read(spark, path, HISTORY)


def replay_leagues(spark: SparkSession, clean: DataFrame, starts: DataFrame, history_path: str) -> DataFrame:
    """New history rows for the leagues in `starts` (league_id, start_date, start_id).

    `clean` holds the clean team rows of those leagues. Returns the kept
    history before each start plus the replayed games from it on.
    """
    key_before = (F.col("game_date") < F.col("start_date")) | (
        (F.col("game_date") == F.col("start_date")) & (F.col("game_id") < F.col("start_id")))
    kept = read_history(spark, history_path).join(starts, "league_id").where(key_before).drop("start_date", "start_id")
    sides = E.team_rating_history(kept)
    last_rating = sides.groupBy("league_id", "team").agg(F.max_by("rating", F.struct("game_date", "game_id")).alias("r"))
    newest = Window.partitionBy("league_id").orderBy(F.col("game_date").desc(), F.col("game_id").desc())
    last_results = kept.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") <= HISTORY_WINDOW)

    games = G.pair_games(G.paired_games(clean, G.RESULT_COLUMNS)).join(starts, "league_id").where(~key_before)
    null_d, null_s, null_i = F.lit(None).cast("double"), F.lit(None).cast("string"), F.lit(None).cast("int")
    seeds_r = last_rating.select(
        F.lit(0).alias("kind"), "league_id", F.lit(None).cast("date").alias("game_date"), F.lit("").alias("game_id"),
        null_s.alias("season"), F.col("team").alias("home_team"), null_s.alias("away_team"),
        null_i.alias("home_win"), null_i.alias("home_pts"), null_i.alias("away_pts"), F.col("r").alias("elo_home_post"),
    )
    seeds_h = last_results.select(
        F.lit(1).alias("kind"), "league_id", "game_date", "game_id", null_s.alias("season"), null_s.alias("home_team"),
        null_s.alias("away_team"), "home_win", null_i.alias("home_pts"), null_i.alias("away_pts"), null_d.alias("elo_home_post"),
    )
    todo = games.select(
        F.lit(2).alias("kind"), "league_id", "game_date", "game_id", "season", "home_team", "away_team", "home_win",
        "home_pts", "away_pts", null_d.alias("elo_home_post"),
    )
    stream = seeds_r.unionByName(seeds_h).unionByName(todo)
    ordered = stream.repartition("league_id").sortWithinPartitions(
        "league_id", F.col("kind") == 2, "game_date", "game_id", "kind"
    )
    replayed = ordered.mapInPandas(_replay, HISTORY)
    return kept.select(*HISTORY.fieldNames()).unionByName(replayed)


def changed_games(before: DataFrame, after: DataFrame) -> DataFrame:
    """The first place where two versions of clean team rows differ, per league: league_id, start_date, start_id.

    A row's checksum is in both versions or in one. Combined with `xor` over a
    game's rows, equal rows cancel out, and what is left marks a changed game.
    """
    checksum = F.xxhash64("team_id", "team", "season", "game_date", "matchup", "wl", "pts")
    rows = before.unionByName(after).where("game_date is not null").select("league_id", "game_id", "game_date", checksum.alias("row"))
    games = rows.groupBy("league_id", "game_id").agg(F.bit_xor("row").alias("rest"), F.min("game_date").alias("game_date"))
    first = games.where("rest != 0").groupBy("league_id").agg(F.min(F.struct("game_date", "game_id")).alias("s"))
    return first.select("league_id", F.col("s.game_date").alias("start_date"), F.col("s.game_id").alias("start_id"))


def refresh_ratings(spark: SparkSession, store: str, history: str, ratings: str):
    """After a merge: bring the rating history and the current ratings up to date with the store."""
    def refresh(batch: DataFrame) -> None:
        now, made = versions.latest(spark, store), versions.latest(spark, history)
        then = versions.version(spark, store, made.source)
        seasons = versions.changed_parts(then, now)
        if seasons:
            old, new = (versions.read(spark, store, LS.TEAM_KIND.store, v, seasons) for v in (then, now))
            starts = changed_games(old, new).cache()
            leagues = [r["league_id"] for r in starts.select("league_id").collect()]
            clean = LS.read_store(spark, store, LS.TEAM_KIND).where(F.col("league_id").isin(leagues))
            versions.commit(replay_leagues(spark, clean, starts, history), history, ["league_id"], [f"league_id={x}" for x in leagues], source=now.number)
            starts.unpersist()
        now, made = versions.latest(spark, history), versions.latest(spark, ratings)
        leagues = versions.changed_parts(versions.version(spark, history, made.source), now)
        if leagues:
            board = E.current_ratings(versions.read(spark, history, HISTORY, now, leagues))
            versions.commit(board, ratings, ["league_id"], leagues, source=now.number)

    return refresh
