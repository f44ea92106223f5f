"""Worked examples: small hand-built inputs with results computed by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tipoff.functions import text as TX
from tipoff.operators import features as FE
from tipoff.operators import games as G
from tipoff.operators import metrics as M
from tipoff.operators import ratings as E
from tipoff.operators import seasons as S
from tipoff.operators import windows as W
from tipoff.sources.tables import TEAM_LOGS, conform

DAY0 = dt.date(2024, 11, 1)


def logs(spark, games):
    """Team log rows for games given as (day, home, away, home_pts, away_pts).

    Made up for the test: one league, one season, regular season.
    """
    rows = []
    for i, (day, home, away, hp, ap) in enumerate(games):
        gid = f"00224{i:011d}"
        date = (DAY0 + dt.timedelta(days=day - 1)).isoformat()
        for team, opp, own, other, mark in [(home, away, hp, ap, "vs."), (away, home, ap, hp, "@")]:
            wl = None if own is None or other is None else ("W" if own > other else "L")
            rows.append({
                "game_id": gid, "league_id": 1, "season": "2024-25", "season_type": "RS", "team_id": ord(team[0]),
                "team": team, "team_name": team, "game_date": date, "matchup": f"{team} {mark} {opp}", "wl": wl,
                "pts": own, "plus_minus": None if own is None or other is None else float(own - other),
                "ingested_at": dt.datetime(2025, 1, 1), "fga": 88, "oreb": 10, "tov": 14, "fta": 25,
            })
    full = [{f.name: r.get(f.name) for f in TEAM_LOGS.fields} for r in rows]
    return conform(spark.createDataFrame(full, TEAM_LOGS), TEAM_LOGS)


def clean_of(spark, games):
    return G.clean_team_logs(logs(spark, games))


def by_date(df, col):
    return [r[col] for r in df.orderBy("game_date", "game_id").collect()]


def test_trailing_mean(spark):
    pts = [100, 102, 104, 106, 108, 90]
    clean = clean_of(spark, [(i + 1, "AAA", "BBB", p, 50) for i, p in enumerate(pts)])
    out = W.trailing_mean(clean.where(F.col("team") == "AAA"))
    assert by_date(out, "prev_avg_pts") == [None] * 5 + [104.0]


def test_home_advantage(spark):
    results = [(1, 0)] * 54 + [(0, 1)] * 46 + [(1, 0)]
    games = G.paired_games(clean_of(spark, [(1 + i // 5, "AAA", "BBB", 100 + h, 100 + a) for i, (h, a) in enumerate(results)]))
    for op in (W.home_advantage, W.home_advantage_by_rank):
        hca = by_date(op(games), "hca")
        assert hca[99] == 100.0
        assert hca[100] == pytest.approx(90.0)


@pytest.mark.parametrize("margins,expected", [
    ([10, -5, 4, 20], [0, 0, 0, 2.251705]),
    ([5, 5, 5, 25], [0, 0, 0, 3]),
    ([5, 5, 5, 7], [0, 0, 0, 2]),
])
def test_shock_index(spark, margins, expected):
    tg = G.team_games(G.paired_games(clean_of(spark, [(i + 1, "AAA", "BBB", 100 + m, 100) for i, m in enumerate(margins)])))
    out = by_date(W.shock_index(tg).where(F.col("team") == "AAA"), "shock_index")
    assert out == pytest.approx(expected, abs=1e-6)


def test_head_to_head(spark):
    # winners A, B, A, then B hosts A
    games = G.paired_games(clean_of(spark, [(1, "AAA", "BBB", 90, 80), (2, "AAA", "BBB", 80, 90),
                                            (3, "BBB", "AAA", 80, 90), (4, "BBB", "AAA", 70, 60)]))
    assert by_date(W.head_to_head(games), "h2h_home_win_rate") == pytest.approx([0.5, 0.5, 0.5, 1 / 3])


def test_schedule_fatigue(spark):
    tg = G.team_games(G.paired_games(clean_of(spark, [(d, "AAA", "BBB", 90, 80) for d in [1, 2, 8, 9, 30]])))
    out = W.schedule_fatigue(tg).where(F.col("team") == "AAA")
    assert by_date(out, "games_7d") == [0, 1, 2, 2, 0]
    assert by_date(out, "is_back_to_back") == [0, 1, 0, 1, 0]
    assert by_date(out, "rest_days") == [3, 0, 5, 0, 10]


def test_adjusted_points(spark):
    # A allows 100, 110, 120, 130; B allows 80, 90 (against other teams)
    games = [(1, "AAA", "XAA", 100, 100), (2, "AAA", "XAB", 100, 110), (3, "AAA", "XAC", 100, 120), (4, "AAA", "XAD", 100, 130),
             (1, "BBB", "YAA", 100, 80), (2, "BBB", "YAB", 100, 90)]
    tg = G.team_games(G.paired_games(clean_of(spark, games)))
    la = tg.agg(F.avg("pts").alias("league_avg_pts")).withColumn("league_id", F.lit(1).cast("long"))
    a = la.first()["league_avg_pts"]
    out = W.adjusted_points(tg, la)
    got = {(r["team"], r["game_date"].day): r["pts"] / r["pts_opp_adj"] * a for r in out.collect()}
    assert [got[("AAA", d)] for d in range(1, 5)] == pytest.approx([a, a, a, 110.0])
    assert [got[("BBB", d)] for d in (1, 2)] == pytest.approx([110.0, 102.5])


@pytest.mark.parametrize("values,expected", [
    ([10, 20, 30, 40], [None, None, 13.333333, 18.888889]),
    ([10, None, 40, 0], [None, None, None, 22.857143]),
])
def test_ewm(spark, values, expected):
    from tipoff.operators.ewm import EwmSpec, ewm_columns

    rows = [(1, "AAA", "2024-25", DAY0 + dt.timedelta(days=i), f"g{i}", None if v is None else float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "league_id long, team string, season string, game_date date, game_id string, x double")
    out = ewm_columns(df, ["league_id", "team", "season"], ["game_date", "game_id"], [EwmSpec("m", "x", 5, 2)], ["game_id", "game_date"])
    got = by_date(out, "m")
    assert got[-1] == pytest.approx(expected[-1], abs=1e-6)
    if values[1] is not None:
        assert got[:2] == [None, None] and got[2] == pytest.approx(expected[2], abs=1e-6)


def test_rivalry_division_rate(spark):
    # division results 1, other, 0, 1, other, 0 (other = a game outside the division);
    # the teams and their alignment are made up for the test
    teams = spark.createDataFrame(
        [(1, "AAA", "East", "D1"), (1, "BBB", "East", "D1"), (1, "CCC", "West", "D2")],
        "league_id long, team string, conference string, division string",
    )
    games = [(1, "AAA", "BBB", 90, 80), (2, "AAA", "CCC", 90, 80), (3, "AAA", "BBB", 80, 90),
             (4, "AAA", "BBB", 90, 80), (5, "AAA", "CCC", 80, 90), (6, "AAA", "BBB", 80, 90), (7, "AAA", "BBB", 80, 90)]
    tg = G.team_games(G.paired_games(clean_of(spark, games)))
    out = FE.rivalry_win_rates(tg, teams).join(tg.select("game_id", "team_id", "team", "game_date"), ["game_id", "team_id"])
    rates = by_date(out.where(F.col("team") == "AAA"), "div_win_rate")
    assert rates[:4] == [0.5] * 4
    assert rates[4] == pytest.approx(0.851240, abs=1e-6) and rates[5] == pytest.approx(0.851240, abs=1e-6)


def test_elo_first_game(spark):
    games = G.paired_games(clean_of(spark, [(1, "AAA", "BBB", 100, 90)]))
    r = E.elo_ratings(games).first()
    assert r["expected_home"] == pytest.approx(0.640065, abs=1e-6)
    assert r["elo_home_post"] == pytest.approx(1507.558635, abs=1e-6)
    assert r["elo_away_post"] == pytest.approx(1492.441365, abs=1e-6)


def test_elo_unscored_game_changes_nothing(spark):
    games = G.paired_games(clean_of(spark, [(1, "AAA", "BBB", None, 90), (2, "AAA", "BBB", 100, 90)]))
    rows = E.elo_ratings(games).orderBy("game_date").collect()
    assert rows[0]["elo_home_post"] == 1500.0 and rows[1]["elo_home_pre"] == 1500.0


def test_playoff_depth_cap(spark):
    games = [(i + 1, "AAA", "BBB", 90, 80) for i in range(7)] + [(i + 1, "CCC", "DDD", 90, 80) for i in range(30)]
    clean = logs(spark, games).withColumn("season_type", F.lit("PO"))
    depth = {r["team"]: r["depth"] for r in S.playoff_depth(G.clean_team_logs(clean)).collect()}
    assert depth["AAA"] == 0.25 and depth["CCC"] == 1.0


def test_season_labels(spark):
    df = spark.createDataFrame([("2000-01",), ("bad",), ("2023-24",)], "season string")
    out = df.select(TX.previous_season("season").alias("p"), FE.recency_weight(F.col("season")).alias("w")).collect()
    assert [r["p"] for r in out] == ["1999-00", None, "2022-23"]
    assert out[1]["w"] == 1.0 and out[2]["w"] == pytest.approx(0.8649)


def test_possessions(spark):
    tg = G.team_games(G.paired_games(clean_of(spark, [(1, "AAA", "BBB", 110, 100)])))
    r = G.pace_ratings(tg).where(F.col("team_id") == ord("A")).first()
    assert r["possessions"] == pytest.approx(103.0) and r["pts_per100"] == pytest.approx(106.796117, abs=1e-6)


def test_roc_auc_ties_count_half(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "label int, p double")
    auc = M.roc_auc(df.withColumn("k", F.lit(1)), ["k"]).first()["auc"]
    assert auc == pytest.approx(0.875)


def test_dates_in_three_styles(spark):
    df = spark.createDataFrame([("2024-11-03",), ("2024-11-03T00:00:00",), ("NOV 03, 2024",), ("nov 3, 2024",), ("03/11/2024",)], "d string")
    got = [r[0] for r in df.select(TX.parse_game_date("d")).collect()]
    assert got[:4] == [dt.date(2024, 11, 3)] * 4 and got[4] is None


def test_sample_is_exact_repeatable_and_seeded(spark):
    games = spark.range(20000).select(F.format_string("g%07d", "id").alias("game_id"), F.lit(1).cast("long").alias("league_id"),
                                      F.lit("2024-25").alias("season"))
    a = FE.sample_games(games, 500, 42)
    b = FE.sample_games(games.repartition(7), 500, 42)
    full = games.select("game_id", F.xxhash64(F.lit(42), F.col("game_id")).alias("k")).orderBy("k", "game_id").limit(500)
    ids = sorted(r[0] for r in a.collect())
    assert len(ids) == 500 == len(set(ids))
    assert ids == sorted(r[0] for r in b.collect()) == sorted(r[0] for r in full.collect())
    assert ids != sorted(r[0] for r in FE.sample_games(games, 500, 7).collect())
    assert FE.sample_games(games.limit(30), 500, 42).count() == 30


def test_align_features_derives_differences_and_zero_fills(spark):
    from tipoff.plans.model import align_to

    df = spark.createDataFrame([(7, 5.0, 2.0, 1.5)], "request_id long, x_home double, x_away double, y double")
    out = align_to(df, ["x_diff", "y", "z_home", "x_home"]).first()
    assert list(out.asDict()) == ["request_id", "x_diff", "y", "z_home", "x_home"]
    assert (out["x_diff"], out["y"], out["z_home"], out["x_home"]) == (3.0, 1.5, 0.0, 5.0)
