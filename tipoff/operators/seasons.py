"""Season-level facts: champions, playoff depth, records, leaders, standings.

All inputs are clean team log rows (see `games.clean_team_logs`) or paired
games. These aggregates are keyed by (league, season, team) and are tiny
next to the logs; the joins that put them back onto game rows are plain
joins, which adaptive execution broadcasts once their measured size is
small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import previous_season

PLAYOFF_GAMES_CAP = 28  # four best-of-seven rounds


def season_champions(clean: DataFrame) -> DataFrame:
    """The winner on each league season's last playoff date (smallest game_id)."""
    po = clean.where(F.col("season_type") == "PO")
    last = po.groupBy("league_id", "season").agg(F.max("game_date").alias("final_date"))
    winners = po.where(F.col("wl") == "W").select("league_id", "season", "game_date", "game_id", "team_id", "team")
    joined = winners.join(
        last, (winners.league_id == last.league_id) & (winners.season == last.season)
        & (winners.game_date == last.final_date), "left_semi"
    )
    return joined.groupBy("league_id", "season").agg(
        F.min_by(F.struct("team_id", "team", "game_date"), F.struct("game_id", "team_id")).alias("c")
    ).select("league_id", "season", "c.team_id", "c.team", F.col("c.game_date").alias("final_date"))


def playoff_depth(clean: DataFrame, cap: int = PLAYOFF_GAMES_CAP) -> DataFrame:
    """Playoff games per (league, season, team code) over `cap`, at most 1."""
    return (
        clean.where(F.col("season_type") == "PO")
        .groupBy("league_id", "season", "team")
        .agg(F.count_distinct("game_id").alias("playoff_games"))
        .withColumn("depth", F.least(F.col("playoff_games") / F.lit(float(cap)), F.lit(1.0)))
    )


def alignment(teams: DataFrame) -> DataFrame:
    """(league_id, team code) -> conference and division, 'Unk' when NULL."""
    return teams.select(
        "league_id", "team",
        F.coalesce("conference", F.lit("Unk")).alias("conference"),
        F.coalesce("division", F.lit("Unk")).alias("division"),
    ).dropDuplicates(["league_id", "team"])


def season_records(clean: DataFrame, teams: DataFrame) -> DataFrame:
    """Regular-season wins, games and win rate per (league, season, team code)."""
    rec = (
        clean.where(F.col("season_type") == "RS")
        .groupBy("league_id", "season", "team")
        .agg(F.count_if(F.col("wl") == "W").alias("wins"), F.count("*").alias("games"))
        .withColumn("win_pct", F.col("wins") / F.greatest(F.col("games"), F.lit(1)))
    )
    return rec.join(alignment(teams).select("league_id", "team", "division"), ["league_id", "team"], "left").withColumn(
        "division", F.coalesce("division", F.lit("Unk"))
    )


def division_leaders(records: DataFrame) -> DataFrame:
    """Best win rate per (league, season, division); ties to the smallest code."""
    w = Window.partitionBy("league_id", "season", "division").orderBy(F.col("win_pct").desc(), F.col("team"))
    return (
        records.withColumn("_r", F.row_number().over(w)).where("_r = 1")
        .select("league_id", "season", "division", "team", "win_pct")
    )


def in_latest_season(clean: DataFrame) -> DataFrame:
    """Clean rows of each league's latest season: its greatest season label.

    The rows must be clean: a correction may move a game to another season,
    and then its old version must not count in the season that it left.
    """
    latest = clean.groupBy("league_id").agg(F.max("season").alias("season"))
    return clean.join(latest, ["league_id", "season"], "left_semi")


def win_loss_records(clean_rs: DataFrame, keys: list[str]) -> DataFrame:
    """Wins, losses (NULL results count neither) and win rate (0 with no results)."""
    return clean_rs.groupBy(*keys).agg(
        F.count_if(F.col("wl") == "W").alias("wins"),
        F.count_if(F.col("wl") == "L").alias("losses"),
    ).withColumn("win_pct", _win_pct())


def _win_pct() -> Column:
    decided = F.col("wins") + F.col("losses")
    return F.when(decided > 0, F.col("wins") / decided).otherwise(0.0)


def league_standings(latest_clean: DataFrame, teams: DataFrame) -> DataFrame:
    """Regular-season standings of the latest season: record, names, conference, streak.

    `latest_clean` holds the clean rows of each league's latest season. One
    window pass per team (game order) marks where each run of equal results
    starts, skipping NULL results; one aggregate then gives the record, the
    latest team id and the length of the last run.
    """
    keys = ["league_id", "team"]
    rs = latest_clean.where(F.col("season_type") == "RS")
    w = Window.partitionBy(*keys).orderBy("game_date", "game_id")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    decided = F.col("wl").isin("W", "L")
    prev = F.last(F.when(decided, F.col("wl")), True).over(before)
    marked = rs.withColumns({
        "_d": decided,
        "_pos": F.sum(F.when(decided, 1).otherwise(0)).over(upto),
        "_starts": decided & (prev.isNull() | (prev != F.col("wl"))),
    }).withColumn("_start", F.last(F.when(F.col("_starts"), F.col("_pos")), True).over(upto))
    order = F.struct("game_date", "game_id")
    rec = marked.groupBy(*keys).agg(
        F.max("season").alias("season"),
        F.count_if(F.col("wl") == "W").alias("wins"),
        F.count_if(F.col("wl") == "L").alias("losses"),
        F.max_by("team_id", order).alias("team_id"),
        F.max_by(F.struct("wl", "_start"), F.when(F.col("_d"), order)).alias("_last"),
        F.count_if("_d").alias("_n"),
    ).withColumns({
        "win_pct": _win_pct(),
        "current_streak": F.when(
            F.col("_n") > 0,
            F.concat(F.col("_last.wl"), (F.col("_n") - F.col("_last._start") + 1).cast("string")),
        ),
    })
    names = teams.select(
        "team_id", F.col("name").alias("team_name"), F.col("city").alias("team_city"), "conference"
    ).dropDuplicates(["team_id"])
    return rec.join(names, "team_id", "left").select(
        "league_id", "season", "team", "team_id", "team_name", "team_city", "conference",
        "wins", "losses", "win_pct", "current_streak",
    )


def conference_ranks(latest_clean: DataFrame, teams: DataFrame) -> DataFrame:
    """Position within (league, conference) of the latest season by win rate."""
    rs = latest_clean.where(F.col("season_type") == "RS")
    rec = rs.groupBy("league_id", "team").agg(
        F.count_if(F.col("wl") == "W").alias("wins"),
        F.count_if(F.col("wl") == "L").alias("losses"),
        F.max_by("team_id", F.struct("game_date", "game_id")).alias("team_id"),
    ).withColumn("win_pct", _win_pct())
    conf = teams.select("team_id", "conference").dropDuplicates(["team_id"])
    ranked = rec.join(conf, "team_id", "left").withColumn("conference", F.coalesce("conference", F.lit("Unk")))
    w = Window.partitionBy("league_id", "conference").orderBy(F.col("win_pct").desc(), F.col("team"))
    return ranked.select(
        "league_id", "conference", "team", "win_pct", F.row_number().over(w).cast("int").alias("rank")
    )


def longest_streaks(clean: DataFrame) -> DataFrame:
    """Longest W and L runs per (league, season, team code); NULL results break runs."""
    keys = ["league_id", "season", "team"]
    w = Window.partitionBy(*keys).orderBy("game_date", "game_id")
    res = F.coalesce(F.col("wl"), F.lit("-"))
    marked = clean.select(*keys, "game_date", "game_id", "wl").withColumn(
        "_run", F.sum(F.when(F.lag(res).over(w) == res, 0).otherwise(1)).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    runs = marked.groupBy(*keys, "_run").agg(F.first("wl").alias("wl"), F.count("*").alias("n"))
    return runs.groupBy(*keys).agg(
        F.coalesce(F.max(F.when(F.col("wl") == "W", F.col("n"))), F.lit(0)).cast("int").alias("longest_win"),
        F.coalesce(F.max(F.when(F.col("wl") == "L", F.col("n"))), F.lit(0)).cast("int").alias("longest_loss"),
    )


def home_court_by_season(games: DataFrame) -> DataFrame:
    """Home-win rate and mean home margin per (league, season, type)."""
    hw = F.when(F.col("h.wl") == "W", 1).otherwise(0)
    return games.groupBy("league_id", "season", "season_type").agg(
        F.count("*").alias("games"),
        F.sum(hw).cast("long").alias("home_wins"),
        F.avg(F.col("h.pts") - F.col("a.pts")).alias("mean_margin"),
    ).withColumn("home_win_rate", F.col("home_wins") / F.col("games")).select(
        "league_id", "season", "season_type", "games", "home_wins", "home_win_rate", "mean_margin"
    )


def league_average(tg: DataFrame) -> DataFrame:
    """Mean points per team-game of each league, over all paired games."""
    return tg.groupBy("league_id").agg(
        F.avg("pts").alias("league_avg_pts"), F.count("pts").alias("sides")
    )


def dataset_summary(games: DataFrame, clean: DataFrame) -> DataFrame:
    """Games, teams, latest season and the home sides' previous-playoff share."""
    po_prev = (
        clean.where(F.col("season_type") == "PO").select("league_id", "season", "team").distinct()
    )
    g = games.select(
        "league_id", "season", F.col("h.team").alias("home"), F.col("a.team").alias("away"),
        previous_season("season").alias("_prev"),
    )
    flagged = g.join(
        po_prev.select("league_id", F.col("season").alias("_prev"), F.col("team").alias("home"), F.lit(1).alias("_po")),
        ["league_id", "_prev", "home"], "left",
    )
    teams = g.select("league_id", F.explode(F.array("home", "away")).alias("team")).groupBy("league_id").agg(
        F.count_distinct("team").alias("teams")
    )
    summary = flagged.groupBy("league_id").agg(
        F.count("*").alias("games"),
        F.max("season").alias("latest_season"),
        F.avg(F.coalesce(F.col("_po"), F.lit(0)).cast("double")).alias("home_prev_playoffs"),
    )
    return summary.join(teams, "league_id").select("league_id", "games", "teams", "latest_season", "home_prev_playoffs")


def pair_records(games: DataFrame) -> DataFrame:
    """Meetings of every unordered pair of codes: games, wins each way, last meeting."""
    home, away = F.col("h.team"), F.col("a.team")
    winner = F.when(F.col("h.wl") == "W", home).otherwise(away)
    g = games.select(
        "league_id", "game_date", F.least(home, away).alias("team_a"), F.greatest(home, away).alias("team_b"),
        winner.alias("_w"),
    )
    return g.groupBy("league_id", "team_a", "team_b").agg(
        F.count("*").alias("games"),
        F.count_if(F.col("_w") == F.col("team_a")).alias("a_wins"),
        F.count_if(F.col("_w") == F.col("team_b")).alias("b_wins"),
        F.max("game_date").alias("last_meeting"),
    )
