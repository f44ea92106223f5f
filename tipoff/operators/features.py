"""Team-sequence features, season flags and the model-facing splits.

The expensive part is the smoothed form: 29 metrics, two spans each, per
(team, season) series. It runs as one streamed EWM pass (see `ewm`), after a
single shuffle by (league, team, season).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import previous_season, season_start_year
from . import seasons as S
from .ewm import EwmSpec, ewm_columns

BOX_METRICS = ["pts", "pts_opp", "plus_minus", "fg_pct", "fg3_pct", "ft_pct", "reb", "ast", "tov", "stl", "blk"]
PLAYER_METRICS = [
    "player_total_pts", "player_total_reb", "player_total_ast", "player_total_stl", "player_total_blk",
    "player_total_tov", "player_pm", "fg_pct_players", "fg3_pct_players", "ft_pct_players", "num_players",
]
DERIVED_METRICS = ["pts_opp_adj", "shock_index", "team_player_strength", "pts_per100", "pts_opp_per100",
                   "conf_win_rate", "div_win_rate"]
BASE_METRICS = BOX_METRICS + PLAYER_METRICS + DERIVED_METRICS
SHORT_SPAN, SHORT_MIN = 5, 2
LONG_SPAN, LONG_MIN = 10, 5
TEAM_SEASON = ["league_id", "team", "season"]
ORDER = ["game_date", "game_id"]


def form_specs(metrics: list[str]) -> list[EwmSpec]:
    specs = []
    for m in metrics:
        specs.append(EwmSpec(f"{m}_ema5", m, SHORT_SPAN, SHORT_MIN))
        specs.append(EwmSpec(f"{m}_ema10", m, LONG_SPAN, LONG_MIN))
    return specs


def ewm_form(tg: DataFrame, metrics: list[str] = BOX_METRICS) -> DataFrame:
    """x_ema5 / x_ema10 of earlier games in the season for each metric."""
    return ewm_columns(tg, TEAM_SEASON, ORDER, form_specs(metrics), ["game_id", "team_id"])


RIVALRY_SPECS = [
    EwmSpec("conf_win_rate", "_won_conf", 20, 5, ignore_nulls=True, fill=0.5),
    EwmSpec("div_win_rate", "_won_div", 10, 3, ignore_nulls=True, fill=0.5),
]


def rivalry_masks(tg: DataFrame, teams: DataFrame) -> DataFrame:
    """`_won_conf` / `_won_div`: the result in same-conference / same-division
    games, NULL in other games. Unmatched alignments are 'Unk', and two 'Unk'
    values count as equal. A NULL score counts as not won."""
    al = S.alignment(teams)
    own = al.select("league_id", "team", F.col("conference").alias("_conf"), F.col("division").alias("_div"))
    opp = al.select("league_id", F.col("team").alias("opp_team"), F.col("conference").alias("_oconf"), F.col("division").alias("_odiv"))
    t = tg.join(own, ["league_id", "team"], "left").join(opp, ["league_id", "opp_team"], "left")
    unk = F.lit("Unk")
    won = F.when(F.col("pts") > F.col("pts_opp"), 1.0).otherwise(0.0)
    return t.withColumns({
        "_won_conf": F.when(F.coalesce("_conf", unk) == F.coalesce("_oconf", unk), won),
        "_won_div": F.when(F.coalesce("_div", unk) == F.coalesce("_odiv", unk), won),
    }).drop("_conf", "_div", "_oconf", "_odiv")


def rivalry_win_rates(tg: DataFrame, teams: DataFrame) -> DataFrame:
    """EWM win rates in same-conference (span 20, 5 needed) and same-division
    (span 10, 3 needed) games, earlier in the season; 0.5 otherwise.

    Other games are NULL in the masked series and are skipped without decay.
    """
    out = ewm_columns(rivalry_masks(tg, teams), TEAM_SEASON, ORDER, RIVALRY_SPECS, ["game_id", "team_id"])
    return out.select("game_id", "team_id", "conf_win_rate", "div_win_rate")


def honour_flags(tg: DataFrame, clean: DataFrame, teams: DataFrame) -> DataFrame:
    """Same-season champion and division leader flags, previous-season playoff depth."""
    champs = S.season_champions(clean).select("league_id", "season", "team", F.lit(1).alias("_champ"))
    leaders = S.division_leaders(S.season_records(clean, teams)).select("league_id", "season", "team", F.lit(1).alias("_lead"))
    depth = S.playoff_depth(clean).select(
        "league_id", F.col("season").alias("_prev"), "team", F.col("depth").alias("_depth")
    )
    t = tg.withColumn("_prev", previous_season("season"))
    t = (
        t.join(champs, ["league_id", "season", "team"], "left")
        .join(leaders, ["league_id", "season", "team"], "left")
        .join(depth, ["league_id", "_prev", "team"], "left")
    )
    d = F.coalesce("_depth", F.lit(0.0))
    return t.withColumns({
        "is_champion": F.coalesce("_champ", F.lit(0)),
        "is_division_leader": F.coalesce("_lead", F.lit(0)),
        "prev_playoff_depth": d,
        "made_playoffs": F.when(d > 0, 1).otherwise(0),
    }).drop("_champ", "_lead", "_depth", "_prev")


TEST_SEASONS = ("2024-25", "2025-26")
DECAY, ANCHOR = 0.93, 2025


def split_column(season: Column, test_seasons=TEST_SEASONS) -> Column:
    return F.when(season.isin(*test_seasons), "test").otherwise("train")


def recency_weight(season: Column, decay: float = DECAY, anchor: int = ANCHOR) -> Column:
    """decay ^ (anchor - start year); 1 when the label does not start with a year."""
    y = season_start_year(season)
    return F.coalesce(F.pow(F.lit(decay), F.lit(anchor) - y), F.lit(1.0))


def season_split_weights(games: DataFrame, test_seasons=TEST_SEASONS, decay: float = DECAY, anchor: int = ANCHOR) -> DataFrame:
    return games.select(
        "game_id", "season", split_column(F.col("season"), test_seasons).alias("split"),
        recency_weight(F.col("season"), decay, anchor).alias("weight"),
    )


STANDARDIZED = ["pts", "reb", "ast", "tov", "stl", "blk", "fg_pct"]


def fit_scaler(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row of mean and population sd per column (sd 0 or NULL becomes 1)."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__sd")]
    stats = df.agg(*aggs)
    return stats.select(*[
        F.struct(
            F.lit(c).alias("column"), F.col(f"{c}__mean").alias("mean"),
            F.when((F.col(f"{c}__sd") == 0) | F.col(f"{c}__sd").isNull(), F.lit(1.0)).otherwise(F.col(f"{c}__sd")).alias("sd"),
        ).alias(c)
        for c in columns
    ]).select(F.inline(F.array(*columns)))


def scaler_values(stats: DataFrame) -> dict[str, tuple[float, float]]:
    """The fitted statistics as plain numbers: two per column, whatever the data size."""
    return {r["column"]: (r["mean"], r["sd"]) for r in stats.collect()}


def apply_scaler(df: DataFrame, values: dict[str, tuple[float, float]], prefix: str = "z_") -> DataFrame:
    """(x - mean) / sd with fitted statistics, as literal column expressions."""
    return df.withColumns({
        f"{prefix}{c}": (F.col(c) - F.lit(m).cast("double")) / F.lit(sd)
        for c, (m, sd) in values.items()
    })


def box_score_deciles(clean: DataFrame, metrics=("pts", "fg_pct", "fg3_pct", "reb"), accuracy: int = 10000) -> DataFrame:
    """Approximate deciles per (league, metric) from Greenwald-Khanna sketches.

    accuracy 10000 bounds the rank error by 1/10000 of the values, well
    inside a 1% tolerance; the sketches merge map-side.
    """
    long = clean.select("league_id", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics
    ]))).where(F.col("value").isNotNull())
    qs = [i / 10 for i in range(1, 10)]
    agg = long.groupBy("league_id", "metric").agg(F.percentile_approx("value", qs, accuracy).alias("_q"))
    return agg.select("league_id", "metric", F.posexplode("_q").alias("_i", "value")).select(
        "league_id", "metric", (F.col("_i") + 1).cast("int").alias("decile"), "value"
    )


def sample_games(games: DataFrame, n: int = 5000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) games, repeatable: the n smallest seeded hashes of game_id.

    The key depends only on (seed, game_id), so the sample does not depend on
    partitioning or row order. To keep the final ordering small however many
    partitions there are, rows are first cut at a hash threshold that keeps a
    little over n of them (hashes are uniform), and only those are ordered.
    If the cut keeps fewer than n rows, which is very unlikely, the whole
    table is ordered instead; either way the result is the same n rows.
    """
    key = F.xxhash64(F.lit(seed), F.col("game_id"))
    keyed = games.select("game_id", "league_id", "season", key.alias("_k"))
    total = keyed.count()
    if total > n:
        keep = min(1.0, (n + 8.0 * n ** 0.5 + 64.0) / total)
        threshold = int(-(2 ** 63) + keep * (2 ** 64))
        if threshold < 2 ** 63 - 1:
            cut = keyed.where(F.col("_k") < F.lit(threshold))
            if cut.count() >= n:
                keyed = cut
    return keyed.orderBy("_k", "game_id").limit(n).drop("_k")
