"""Ordered per-team and per-league features built on Spark window frames.

Game order is always (game_date, game_id). `prior(n)` frames cover the n rows
before the current one. Windows keyed by (league, team, season) are satisfied
by a partitioning on (league, team), so callers that chain several of them
shuffle the team games once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER = ["game_date", "game_id"]
TEAM = ["league_id", "team"]
TEAM_SEASON = ["league_id", "team", "season"]


def prior(keys: list[str], n: int):
    return Window.partitionBy(*keys).orderBy(*ORDER).rowsBetween(-n, -1)


def trailing_mean(clean: DataFrame, column: str = "pts", n: int = 5) -> DataFrame:
    """Mean of `column` over the previous n rows of (league, team, season).

    NULL unless all n earlier rows exist with a non-NULL value.
    """
    w = prior(TEAM_SEASON, n)
    return clean.withColumn(
        f"prev_avg_{column}",
        F.when(F.count(column).over(w) == n, F.avg(column).over(w)),
    )


def home_advantage(games: DataFrame, base: float = 100.0, n: int = 500, minimum: int = 100,
                   expected_rate: float = 0.60) -> DataFrame:
    """Dynamic home advantage from the league's home-win rate over its previous n games.

    One ordered partition per league: the frame slides over a spillable
    buffer, so a league of any size runs in bounded memory.
    """
    w = Window.partitionBy("league_id").orderBy(*ORDER).rowsBetween(-n, -1)
    hw = F.when(F.col("h.wl") == "W", 1.0).otherwise(0.0)
    rate = F.avg(hw).over(w)
    return games.withColumn(
        "hca",
        F.when(F.count(F.lit(1)).over(w) >= minimum, F.lit(base) * (rate / F.lit(expected_rate))).otherwise(F.lit(base)),
    )


def shock_index(tg: DataFrame, n: int = 10, minimum: int = 3, cap: float = 3.0) -> DataFrame:
    """|margin - mean| / sd against the previous n margins of the season, capped."""
    w = prior(TEAM_SEASON, n)
    mean, sd, cnt = F.avg("margin").over(w), F.stddev_samp("margin").over(w), F.count("margin").over(w)
    sd = F.when(sd == 0, F.lit(1.0)).otherwise(sd)
    z = F.abs(F.col("margin") - mean) / sd
    return tg.withColumn(
        "shock_index",
        F.when((cnt >= minimum) & F.col("margin").isNotNull(), F.least(z, F.lit(cap))).otherwise(F.lit(0.0)),
    )


def head_to_head(games: DataFrame, n: int = 20, minimum: int = 3) -> DataFrame:
    """Share of the pair's previous n meetings (either venue) won by this home team.

    Partitioned by the unordered pair, so each pair is a short series.
    """
    home, away = F.col("h.team"), F.col("a.team")
    lo, hi = F.least(home, away), F.greatest(home, away)
    winner = F.when(F.col("h.wl") == "W", home).otherwise(away)
    g = games.withColumns({"_lo": lo, "_hi": hi, "_lo_won": F.when(winner == lo, 1).otherwise(0)})
    w = Window.partitionBy("league_id", "_lo", "_hi").orderBy(*ORDER).rowsBetween(-n, -1)
    meetings = F.count(F.lit(1)).over(w)
    lo_wins = F.sum("_lo_won").over(w)
    home_wins = F.when(home == F.col("_lo"), lo_wins).otherwise(meetings - lo_wins)
    return g.withColumns({
        "meetings": meetings.cast("int"),
        "h2h_home_win_rate": F.when(meetings >= minimum, home_wins / meetings).otherwise(F.lit(0.5)),
    }).drop("_lo", "_hi", "_lo_won")


def latest_head_to_head(games: DataFrame, n: int = 20, minimum: int = 3) -> DataFrame:
    """`head_to_head` as the next meeting would see it: one row for each (league_id, home_team, away_team) that met."""
    sides = games.select("league_id", "game_date", "game_id", F.inline(F.array(
        F.struct(F.col("h.team").alias("home_team"), F.col("a.team").alias("away_team"), F.col("h.wl").eqNullSafe("W").alias("won")),
        F.struct(F.col("a.team").alias("home_team"), F.col("h.team").alias("away_team"), (~F.col("h.wl").eqNullSafe("W")).alias("won")),
    )))
    pair = ["league_id", "home_team", "away_team"]
    newest = Window.partitionBy(*pair).orderBy(F.col("game_date").desc(), F.col("game_id").desc())
    last = sides.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") <= n)
    rate = F.when(F.count("*") >= minimum, F.count_if("won") / F.count("*")).otherwise(F.lit(0.5))
    return last.groupBy(*pair).agg(rate.alias("h2h_home_win_rate"))


def latest_home_advantage(games: DataFrame, base: float = 100.0, n: int = 500, minimum: int = 100,
                          expected_rate: float = 0.60) -> DataFrame:
    """`home_advantage` as the league's next game would see it: one row for each league."""
    newest = Window.partitionBy("league_id").orderBy(F.col("game_date").desc(), F.col("game_id").desc())
    last = games.select("league_id", "game_date", "game_id", F.col("h.wl").alias("_wl"))
    last = last.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") <= n)
    rate = F.count_if(F.col("_wl") == "W") / F.count("*")
    hca = F.when(F.count("*") >= minimum, F.lit(base) * (rate / F.lit(expected_rate))).otherwise(F.lit(base))
    return last.groupBy("league_id").agg(hca.alias("hca"))


def schedule_fatigue(tg: DataFrame, days: int = 7, rest_cap: int = 10, opener_rest: int = 3) -> DataFrame:
    """games_7d, is_back_to_back (across seasons) and rest_days (within the season)."""
    by_day = Window.partitionBy(*TEAM).orderBy(F.unix_date("game_date")).rangeBetween(-days, -1)
    across = Window.partitionBy(*TEAM).orderBy(*ORDER)
    within = Window.partitionBy(*TEAM_SEASON).orderBy(*ORDER)
    gap_any = F.datediff("game_date", F.lag("game_date").over(across))
    gap_season = F.datediff("game_date", F.lag("game_date").over(within))
    return tg.withColumns({
        "games_7d": F.count(F.lit(1)).over(by_day).cast("int"),
        "is_back_to_back": F.when(gap_any == 1, 1).otherwise(0),
        "rest_days": F.least(F.coalesce(gap_season - 1, F.lit(opener_rest)), F.lit(rest_cap)).cast("int"),
    })


def rest_days(tg: DataFrame, rest_cap: int = 10, opener_rest: int = 3) -> Column:
    within = Window.partitionBy(*TEAM_SEASON).orderBy(*ORDER)
    gap = F.datediff("game_date", F.lag("game_date").over(within))
    return F.least(F.coalesce(gap - 1, F.lit(opener_rest)), F.lit(rest_cap)).cast("int")


def adjusted_points(tg: DataFrame, league_avg: DataFrame, n: int = 10, minimum: int = 3) -> DataFrame:
    """pts / (d / A): points scaled by the rolling level of points allowed.

    prev_allowed lags points allowed within (team, season). d is the mean of
    the non-NULL prev_allowed over this row and the n - 1 rows before it when
    the league's sides are ordered by (team, date, game_id) -- a frame that
    crosses team and season boundaries, as the training data defines it --
    and A (the league mean) when fewer than `minimum` values exist.

    The frame is computed without a league-wide partition: each team's own
    rows give a window partitioned by (league, team); a row among a team's
    first n - 1 also sees the tail of the teams before it in code order.
    That carry-in is the last n - 1 values of the preceding teams' tails,
    built from a per-team table of at most n - 1 values per team.
    """
    k = n - 1
    within = Window.partitionBy(*TEAM_SEASON).orderBy(*ORDER)
    t = tg.join(league_avg.select("league_id", F.col("league_avg_pts").alias("_A")), "league_id", "left")
    t = t.withColumn("_prev_allowed", F.lag("pts_opp").over(within).cast("double"))
    by_team = Window.partitionBy(*TEAM).orderBy(*ORDER)
    frame = by_team.rowsBetween(-k, 0)
    t = t.withColumns({
        "_pos": F.row_number().over(by_team),
        "_s": F.coalesce(F.sum("_prev_allowed").over(frame), F.lit(0.0)),
        "_c": F.count("_prev_allowed").over(frame),
    })
    newest = Window.partitionBy(*TEAM).orderBy(F.col("game_date").desc(), F.col("game_id").desc())
    tails = (
        t.select(*TEAM, "game_date", "game_id", "_prev_allowed")
        .withColumn("_r", F.row_number().over(newest)).where(F.col("_r") <= k)
        .groupBy(*TEAM)
        .agg(F.sort_array(F.collect_list(F.struct(F.col("_r").alias("r"), F.col("_prev_allowed").alias("v"))), False).alias("_tail"))
        .select(*TEAM, F.transform("_tail", lambda e: e["v"]).alias("_tail"))
    )
    earlier = Window.partitionBy("league_id").orderBy("team").rowsBetween(-k, -1)
    carry = tails.select(
        *TEAM, F.flatten(F.collect_list("_tail").over(earlier)).alias("_carry")
    ).select(*TEAM, F.slice("_carry", F.greatest(F.size("_carry") - k + 1, F.lit(1)), k).alias("_carry"))
    t = t.join(carry, TEAM, "left")
    need = F.greatest(F.lit(n) - F.col("_pos"), F.lit(0))
    borrowed = F.when(
        need > 0, F.slice(F.coalesce("_carry", F.array().cast("array<double>")),
                          F.greatest(F.size(F.coalesce("_carry", F.array().cast("array<double>"))) - need + 1, F.lit(1)), need)
    ).otherwise(F.array().cast("array<double>"))
    present = F.filter(borrowed, lambda v: v.isNotNull())
    total = F.col("_s") + F.aggregate(present, F.lit(0.0), lambda acc, v: acc + v)
    count = F.col("_c") + F.size(present)
    d = F.when(count >= minimum, total / count).otherwise(F.col("_A"))
    return t.withColumn("pts_opp_adj", F.col("pts") / (d / F.col("_A"))).drop(
        "_prev_allowed", "_A", "_pos", "_s", "_c", "_carry"
    )


def adjusted_points_point_in_time(tg: DataFrame, n: int = 10, minimum: int = 3,
                                  level_source: DataFrame | None = None) -> DataFrame:
    """Point-in-time variant of `adjusted_points`: uses earlier games only.

    d is the mean of prev_allowed over this row and the n - 1 before it
    within the team's season. The league level A is the mean points per side
    over the league's earlier dates: a running sum over a table of one row per
    (league, date), joined back. Without earlier dates, or with fewer than
    `minimum` values for d, the points are left as they are. `level_source`
    (default `tg`) supplies the points for the league level; pass the plain
    team games when `tg` carries expensive joins.
    """
    within = Window.partitionBy(*TEAM_SEASON).orderBy(*ORDER)
    t = tg.withColumn("_prev_allowed", F.lag("pts_opp").over(within).cast("double"))
    frame = within.rowsBetween(-(n - 1), 0)
    daily = (level_source if level_source is not None else tg).groupBy("league_id", "game_date").agg(F.sum("pts").alias("_sp"), F.count("pts").alias("_np"))
    before = Window.partitionBy("league_id").orderBy("game_date").rowsBetween(Window.unboundedPreceding, -1)
    level = daily.select(
        "league_id", "game_date", (F.sum("_sp").over(before) / F.sum("_np").over(before)).alias("_A")
    )
    t = t.join(level, ["league_id", "game_date"], "left")
    d = F.when(F.count("_prev_allowed").over(frame) >= minimum, F.avg("_prev_allowed").over(frame))
    ratio = F.coalesce(d / F.col("_A"), F.lit(1.0))
    return t.withColumn("pts_opp_adj", F.col("pts") / ratio).drop("_prev_allowed", "_A")


def home_advantage_by_rank(games: DataFrame, base: float = 100.0, n: int = 500, minimum: int = 100,
                           expected_rate: float = 0.60) -> DataFrame:
    """The same home advantage as `home_advantage`, without a league-wide partition.

    With games ranked 1..N in league game order and W(k) the home wins among
    the first k, the previous n games hold min(r - 1, n) games and
    W(r - 1) - W(r - n - 1) wins. Ranks and prefix sums come from a table of
    one row per (league, day) -- small, however many games a league has --
    plus windows within each day; W(r - n - 1) is an equi-join on
    (league, rank), which spreads a large league over many tasks.
    """
    hw = F.when(F.col("h.wl") == "W", 1).otherwise(0)
    g = games.withColumn("_hw", hw)
    daily = g.groupBy("league_id", "game_date").agg(F.count("*").alias("_n"), F.sum("_hw").alias("_w"))
    before = Window.partitionBy("league_id").orderBy("game_date").rowsBetween(Window.unboundedPreceding, -1)
    daily = daily.select(
        "league_id", "game_date",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("_w").over(before), F.lit(0)).alias("_w_before"),
    )
    in_day = Window.partitionBy("league_id", "game_date").orderBy("game_id")
    ranked = g.join(daily, ["league_id", "game_date"]).withColumns({
        "_r": F.col("_n_before") + F.row_number().over(in_day),
        "_w_incl": F.col("_w_before") + F.sum("_hw").over(in_day.rowsBetween(Window.unboundedPreceding, 0)),
    })
    back = ranked.select("league_id", (F.col("_r") + n + 1).alias("_r"), F.col("_w_incl").alias("_w_back"))
    j = ranked.join(back, ["league_id", "_r"], "left")
    count = F.least(F.col("_r") - 1, F.lit(n))
    wins = (F.col("_w_incl") - F.col("_hw")) - F.coalesce(F.col("_w_back"), F.lit(0))
    hca = F.when(count >= minimum, F.lit(base) * ((wins / count) / F.lit(expected_rate))).otherwise(F.lit(base))
    return j.withColumn("hca", hca).drop("_hw", "_n_before", "_w_before", "_r", "_w_incl", "_w_back")
