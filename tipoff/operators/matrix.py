"""The per-game feature matrix: 17 game features and 64 team features per side.

Plan, per stage:

1. Team games (two rows per paired game) gain pace, player totals, lineup
   strength, shock, schedule load, adjusted points, rivalry masks and
   season honours. These are joins on (game_id, team_id) and windows keyed
   by team; the windows share one shuffle by (league, team).
2. One streamed EWM pass per (league, team, season) series computes the
   conference and division win rates and then 58 smoothed columns
   (29 metrics x 2 spans), the rates among them.
3. A single aggregate by game_id turns each game's two team rows into one
   row with a home and an away struct (one shuffle instead of two joins).
4. Game-level features (Elo, home advantage, head-to-head) join on game_id.

The default keeps the historical feature definitions, some of which read
facts of the game's own season (its champion, its division leaders, its
final shock value). `point_in_time=True` makes every feature depend only on
earlier games:
champions and division leaders come from the previous season, the
unsmoothed shock index is the previous game's, and adjusted points use the
team's own season frame against the league level of earlier dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import previous_season
from . import features as FE
from . import games as G
from . import players as P
from . import ratings as E
from . import seasons as S
from . import windows as W
from .ewm import ewm_columns

DIRECT = ["rest_days", "shock_index", "games_7d", "is_back_to_back", "conf_win_rate", "div_win_rate"]
ROLLING = DIRECT + [f"{m}_ema5" for m in FE.BASE_METRICS] + [f"{m}_ema10" for m in FE.BASE_METRICS]
GAME_FEATURES = [
    "elo_home", "elo_away", "elo_diff", "hca", "h2h_home_win_rate",
    "is_defending_champion_home", "is_defending_champion_away", "def_champ_diff",
    "is_division_leader_home", "is_division_leader_away", "div_leader_diff",
    "playoff_depth_home", "playoff_depth_away", "playoff_depth_diff",
    "made_playoffs_home", "made_playoffs_away", "made_playoffs_diff",
]
FEATURES = GAME_FEATURES + [f"{c}_home" for c in ROLLING] + [f"{c}_away" for c in ROLLING] + [f"{c}_diff" for c in ROLLING]
HONOURS = ["is_champion", "is_division_leader", "prev_playoff_depth", "made_playoffs"]


def season_honours(tg: DataFrame, clean: DataFrame, teams: DataFrame, point_in_time: bool) -> DataFrame:
    """Champion and leader flags (same or previous season) and previous playoff depth."""
    if not point_in_time:
        return FE.honour_flags(tg, clean, teams)
    champs = S.season_champions(clean).select("league_id", F.col("season").alias("_prev"), "team", F.lit(1).alias("_champ"))
    leaders = S.division_leaders(S.season_records(clean, teams)).select(
        "league_id", F.col("season").alias("_prev"), "team", F.lit(1).alias("_lead")
    )
    depth = S.playoff_depth(clean).select("league_id", F.col("season").alias("_prev"), "team", F.col("depth").alias("_depth"))
    t = tg.withColumn("_prev", previous_season("season"))
    t = t.join(champs, ["league_id", "_prev", "team"], "left").join(leaders, ["league_id", "_prev", "team"], "left")
    t = t.join(depth, ["league_id", "_prev", "team"], "left")
    d = F.coalesce("_depth", F.lit(0.0))
    return t.withColumns({
        "is_champion": F.coalesce("_champ", F.lit(0)),
        "is_division_leader": F.coalesce("_lead", F.lit(0)),
        "prev_playoff_depth": d,
        "made_playoffs": F.when(d > 0, 1).otherwise(0),
    }).drop("_champ", "_lead", "_depth", "_prev")


def team_rows(tg: DataFrame, clean: DataFrame, clean_players: DataFrame, teams: DataFrame, point_in_time: bool) -> DataFrame:
    """Team games with every base metric and direct feature, before smoothing."""
    poss = G.possessions(F.col("fga"), F.col("oreb"), F.col("tov"), F.col("fta"))
    t = tg.withColumns({
        "pts_per100": F.lit(100.0) * F.col("pts") / poss,
        "pts_opp_per100": F.lit(100.0) * F.col("pts_opp") / poss,
    })
    t = P.impute_player_totals(t, P.player_totals(clean_players))
    strength = P.lineup_strength(P.player_strength(clean_players))
    t = t.join(strength, ["game_id", "team_id"], "left").withColumn(
        "team_player_strength", F.coalesce("team_player_strength", F.lit(0.0))
    )
    # one shuffle by team serves every team window below and the smoothing pass
    t = t.repartition("league_id", "team")
    t = W.shock_index(t)
    t = W.schedule_fatigue(t)
    if point_in_time:
        t = W.adjusted_points_point_in_time(t, level_source=tg)
    else:
        t = W.adjusted_points(t, S.league_average(tg))
    t = FE.rivalry_masks(t, teams)
    t = season_honours(t, clean, teams, point_in_time)
    if point_in_time:
        w = Window.partitionBy("league_id", "team", "season").orderBy("game_date", "game_id")
        t = t.withColumn("shock_direct", F.coalesce(F.lag("shock_index").over(w), F.lit(0.0)))
    else:
        t = t.withColumn("shock_direct", F.col("shock_index"))
    return t


def smoothed(t: DataFrame) -> DataFrame:
    """The streamed EWM pass: rivalry rates, then 58 smoothed columns, plus the
    carried direct ones. The rates are outputs of the same pass that smooths
    them, so the series are shuffled and sorted once."""
    carry = ["game_id", "team_id", "is_home", "rest_days", "shock_direct", "games_7d", "is_back_to_back"] + HONOURS
    specs = FE.RIVALRY_SPECS + FE.form_specs(FE.BASE_METRICS)
    out = ewm_columns(t, FE.TEAM_SEASON, FE.ORDER, specs, carry, cluster_by=["league_id", "team"])
    return out.withColumnRenamed("shock_direct", "shock_index")


def _side_struct(is_home: int) -> Column:
    cols = ROLLING + HONOURS
    return F.first(F.when(F.col("is_home") == is_home, F.struct(*cols)), True)


def feature_matrix(games: DataFrame, tg: DataFrame, clean: DataFrame, clean_players: DataFrame,
                   teams: DataFrame, point_in_time: bool = False, sides: DataFrame | None = None,
                   elo: DataFrame | None = None) -> DataFrame:
    """One row per paired game: game_id, league_id, season, game_date, label, 209 features.

    `sides` and `elo` may pass in the smoothed team rows and the ratings of `games` when the caller already has them.
    """
    if sides is None:
        sides = smoothed(team_rows(tg, clean, clean_players, teams, point_in_time))
    per_game = sides.groupBy("game_id").agg(_side_struct(1).alias("H"), _side_struct(0).alias("A"))
    elo = (E.elo_ratings(games) if elo is None else elo).select("game_id", "hca", F.col("elo_home_pre").alias("elo_home"), F.col("elo_away_pre").alias("elo_away"))
    h2h = W.head_to_head(games).select("game_id", "h2h_home_win_rate")
    base = games.select(
        "game_id", "league_id", "season", "game_date", G.home_win(F.col("h.wl")).alias("label")
    )
    j = base.join(elo, "game_id").join(h2h, "game_id").join(per_game, "game_id")

    def pair(name: str, home: Column, away: Column) -> list[Column]:
        home, away = home.cast("double"), away.cast("double")
        return [home.alias(f"{name}_home"), away.alias(f"{name}_away"), (home - away).alias(f"{name}_diff")]

    game_cols = [
        F.col("elo_home"), F.col("elo_away"), (F.col("elo_home") - F.col("elo_away")).alias("elo_diff"),
        F.col("hca"), F.col("h2h_home_win_rate"),
        F.col("H.is_champion").cast("double").alias("is_defending_champion_home"),
        F.col("A.is_champion").cast("double").alias("is_defending_champion_away"),
        (F.col("H.is_champion") - F.col("A.is_champion")).cast("double").alias("def_champ_diff"),
        F.col("H.is_division_leader").cast("double").alias("is_division_leader_home"),
        F.col("A.is_division_leader").cast("double").alias("is_division_leader_away"),
        (F.col("H.is_division_leader") - F.col("A.is_division_leader")).cast("double").alias("div_leader_diff"),
        *pair("playoff_depth", F.col("H.prev_playoff_depth"), F.col("A.prev_playoff_depth")),
        *pair("made_playoffs", F.col("H.made_playoffs"), F.col("A.made_playoffs")),
    ]
    side_cols = (
        [F.col(f"H.{c}").cast("double").alias(f"{c}_home") for c in ROLLING]
        + [F.col(f"A.{c}").cast("double").alias(f"{c}_away") for c in ROLLING]
        + [(F.col(f"H.{c}") - F.col(f"A.{c}")).cast("double").alias(f"{c}_diff") for c in ROLLING]
    )
    return j.select("game_id", "league_id", "season", "game_date", "label", *game_cols, *side_cols)
