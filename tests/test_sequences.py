"""Elo, EWM and Elo-judging jobs against the written-out recurrences."""

import math

import numpy as np
import pandas as pd
import pytest
from tipoff.plans import people as PE
from tipoff.plans import ratings as RA

from . import brute
from .engines import same


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def root(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def frames(root):
    return brute.frames(root)


@pytest.fixture(scope="module")
def elo_ref(frames):
    return brute.elo(frames["games"])


def _close(a, b, tol=1e-6):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return same(a, b, tol)


def test_elo_ratings(spark, root, elo_ref):
    got = RA.elo_ratings(spark, root).toPandas().set_index("game_id")
    ref = elo_ref.set_index("game_id")
    assert len(got) == len(ref)
    for c in ["elo_home_pre", "elo_away_pre", "elo_home_post", "elo_away_post", "expected_home"]:
        assert np.allclose(got.loc[ref.index, c].to_numpy(), ref[c].to_numpy(), rtol=1e-9), c


def test_elo_leaderboard_sums_to_start(spark, root):
    board = RA.elo_leaderboard(spark, root).toPandas()
    per_league = board.groupby("league_id").agg(total=("rating", "sum"), n=("team", "count"))
    assert np.allclose(per_league["total"], 1500.0 * per_league["n"])
    for _, g in board.groupby("league_id"):
        assert sorted(g["rank"]) == list(range(1, len(g) + 1))


def test_elo_metrics(spark, root, elo_ref):
    y, p = elo_ref["label"].to_numpy(), elo_ref["expected_home"].to_numpy()
    pred = (p > 0.5).astype(int)
    acc = RA.elo_accuracy(spark, root).first()
    assert acc["games"] == len(y)
    assert same(acc["accuracy"], float((pred == y).mean()))
    aucs = RA.elo_roc_auc(spark, root).toPandas()
    overall = aucs[aucs["league_id"].isna()].iloc[0]
    assert _close(overall["auc"], brute.auc(y, p))
    for lg, g in elo_ref.groupby("league_id"):
        row = aucs[aucs["league_id"] == lg].iloc[0]
        assert _close(row["auc"], brute.auc(g["label"].to_numpy(), g["expected_home"].to_numpy()))
    conf = RA.elo_confident_picks(spark, root).first()
    mask = (p > 0.62) | (p < 0.38)
    assert conf["confident"] == int(mask.sum())
    assert same(conf["confident_accuracy"], float((pred[mask] == y[mask]).mean()) if mask.any() else 0.0)
    cal = RA.elo_calibration(spark, root).toPandas().set_index("bin")
    bins = np.minimum(np.floor(p * 10).astype(int) + 1, 10)
    for b in np.unique(bins):
        assert cal.loc[b, "games"] == int((bins == b).sum())
    rep = RA.elo_class_report(spark, root).toPandas().set_index("row")
    tp = int(((pred == 1) & (y == 1)).sum())
    fp = int(((pred == 1) & (y == 0)).sum())
    assert same(rep.loc["1", "precision"], tp / (tp + fp) if tp + fp else 0.0)
    assert rep.loc["weighted avg", "support"] == len(y)


def test_player_and_lineup_strength(spark, root):
    pl = pd.read_parquet(f"{root}/player_logs.parquet")
    pl = pl.sort_values("ingested_at").groupby(["game_id", "player_id"]).tail(1)
    got = PE.player_strength(spark, root).toPandas().set_index(["game_id", "player_id"])
    assert len(got) == len(pl)
    dates = brute.duck(root, "SELECT DISTINCT game_date, CAST(coalesce(try_strptime(game_date, '%Y-%m-%d'), "
                             "try_strptime(game_date, '%Y-%m-%dT%H:%M:%S'), try_strptime(game_date, '%b %d, %Y')) AS DATE) AS d "
                             "FROM player_logs")
    pl = pl.merge(dates, on="game_date")
    pl["pm"] = pl["plus_minus"].fillna(0.0)
    strengths = {}
    for _, g in pl.sort_values(["player_id", "d", "game_id"]).groupby("player_id"):
        r = brute.ewm_lagged(list(g["pm"]), 20, 5)
        for key, v in zip(zip(g["game_id"], g["player_id"]), r):
            strengths[key] = 0.0 if v is None else v
    for key, v in list(strengths.items())[:3000]:
        assert same(got.loc[key, "strength"], v), key
    line = PE.lineup_strength(spark, root).toPandas().set_index(["game_id", "team_id"])
    pl["s"] = [strengths[k] for k in zip(pl["game_id"], pl["player_id"])]
    ref = pl.groupby(["game_id", "team_id"])["s"].apply(lambda s: s.nlargest(8).sum())
    assert len(line) == len(ref)
    for key, v in ref.items():
        assert same(line.loc[key, "team_player_strength"], v), key


def test_current_form(spark, root, frames):
    got = RA.current_form(spark, root).toPandas().set_index(["league_id", "team"])
    tg = frames["tg"].sort_values(["league_id", "team", "game_date", "game_id"])
    tg["margin"] = tg["pts"] - tg["pts_opp"]
    for key, g in tg.groupby(["league_id", "team"]):
        last = g.tail(10)
        assert got.loc[key, "games"] == len(last)
        for m in ["pts", "pts_opp", "margin"]:
            vals = last[m].astype("float64").ffill().bfill().fillna(0.0).tolist()

            def fold(xs, a):
                acc = xs[0]
                for x in xs[1:]:
                    acc = a * x + (1 - a) * acc
                return acc

            assert same(got.loc[key, f"{m}_ema5"], fold(vals[-5:], 1 / 3)), key
            assert same(got.loc[key, f"{m}_ema10"], fold(vals, 2 / 11)), key


def test_season_end_ratings(spark, root, elo_ref):
    got = RA.season_end_ratings(spark, root).toPandas().set_index(["league_id", "season", "team"])
    frames = brute.frames(root)["games"][["game_id", "season", "game_date"]]
    ref = elo_ref.merge(frames, on="game_id").sort_values(["game_date", "game_id"])
    sides = pd.concat([
        ref[["league_id", "season", "home_team", "elo_home_post"]].set_axis(["league_id", "season", "team", "r"], axis=1),
        ref[["league_id", "season", "away_team", "elo_away_post"]].set_axis(["league_id", "season", "team", "r"], axis=1),
    ]).sort_index(kind="stable")
    last = sides.groupby(["league_id", "season", "team"])["r"].last()
    assert len(got) == len(last)
    for key, r in last.items():
        assert abs(got.loc[key, "rating"] - r) < 1e-9
