"""Training, bundle round trip, importances, loss curve and forecasts.

The small tables hold only two seasons, so these tests hold out the later
one and train on the earlier.
"""

import random

import pytest
from pyspark.sql import functions as F

from tipoff.operators import matrix as MX
from tipoff.plans import model as MP
from tipoff.sources.tables import MissingColumnsError


@pytest.fixture(scope="module")
def bench(spark, sf001):
    return MP.Workbench(spark, sf001, test_seasons=("2025-26",))


def test_matrix_has_209_features_and_one_row_per_game(spark, bench):
    m = bench.matrix
    assert len(MX.FEATURES) == 209 and len(set(MX.FEATURES)) == 209
    assert set(MX.FEATURES) <= set(m.columns)
    assert m.count() == m.select("game_id").distinct().count() == bench.store.games.count()


def test_the_serving_state_reuses_the_ratings(bench, monkeypatch):
    teams = bench.matrix.count() and bench.store.team_games.select("league_id", "team").distinct().count()
    monkeypatch.setattr(MP.E, "elo_ratings", None)
    assert MP.team_state(bench).count() == teams


def test_without_training_games_nothing_is_ranked(spark, sf001):
    assert MP.select_features(spark, sf001).count() == 0


def test_a_fixture_has_the_features_that_its_game_gets(spark, data_dir, tmp_path):
    """Take the last day's games out of the logs and ask for them as fixtures: both ways give the same inputs."""
    src = f"{data_dir}/sf0.01"
    whole = MP.Workbench(spark, src)
    last = whole.matrix.groupBy("league_id").agg(F.max("game_date").alias("game_date"))
    played = whole.matrix.join(last, ["league_id", "game_date"]).cache()
    names = whole.store.results.select("game_id", F.col("h.team").alias("home_team"), F.col("a.team").alias("away_team"))
    for table in ["team_logs", "player_logs"]:
        logs = spark.read.parquet(f"{src}/{table}.parquet")
        logs.join(played.select("game_id"), "game_id", "left_anti").write.parquet(str(tmp_path / f"{table}.parquet"))
    spark.read.parquet(f"{src}/teams.parquet").write.parquet(str(tmp_path / "teams.parquet"))
    asked = played.join(names, "game_id").select(
        F.col("game_id").cast("long").alias("request_id"), "game_id", F.lit("UPCOMING").alias("status"), "league_id", "home_team", "away_team",
        F.date_format("game_date", "yyyy-MM-dd").alias("game_date"), F.current_timestamp().alias("requested_at"),
    )
    asked.write.parquet(str(tmp_path / "fixtures.parquet"))
    served = {r["request_id"]: r for r in MP.fixture_features(spark, str(tmp_path)).collect()}
    # requests for a team without an earlier game are rejected
    games = [g for g in played.join(names, "game_id").orderBy("game_id").collect() if int(g["game_id"]) in served]
    assert len(games) == len(served) >= 5
    # a team's second game of the day also knows the first, and so does the league's home advantage
    seen, first, opening = set(), [], {}
    for g in games:
        sides = {(g["league_id"], g["home_team"]), (g["league_id"], g["away_team"])}
        if not sides & seen:
            first.append(g)
        seen |= sides
        opening.setdefault(g["league_id"], g["game_id"])
    unequal = []
    for g in first:
        for f in MX.FEATURES:
            if f == "hca" and opening[g["league_id"]] != g["game_id"]:
                continue
            x, y = g[f], served[int(g["game_id"])][f]
            if not ((x is None and y is None) or (x is not None and y is not None and abs(x - y) < 1e-9)):
                unequal.append((g["game_id"], f, x, y))
    assert not unequal


def test_model_beats_chance_and_round_trips(spark, bench):
    b = bench.bundle
    assert b.kind == "gbt" and len(b.features) == MP.SELECTED
    assert b.metrics["roc_auc"] > 0.55
    loaded = MP.load_bundle(spark, b.path)
    assert loaded.features == b.features and loaded.scaler == b.scaler
    test = bench.matrix.where(F.col("split") == "test")
    a = MP.score_with(b, test).select("game_id", F.col("p").alias("a"))
    c = MP.score_with(loaded, test).select("game_id", F.col("p").alias("c"))
    assert a.join(c, "game_id").where(F.abs(F.col("a") - F.col("c")) > 1e-12).count() == 0


def test_forecasts_cover_accepted_requests(spark, sf001):
    out = MP.forecast_fixtures(spark, sf001)
    accepted = MP.X.validate_fixtures(MP.Store(spark, sf001).table("fixtures"), MP.Store(spark, sf001).team_logs).where("accepted")
    assert out.count() == accepted.count()
    bad = out.where(F.abs(F.col("home_pct") + F.col("away_pct") - 100) > 1e-9)
    assert bad.count() == 0


def test_missing_input_column_is_named(spark, tmp_path, sf001):
    for name in ["team_logs", "player_logs", "teams"]:
        df = spark.read.parquet(f"{sf001}/{name}.parquet")
        if name == "team_logs":
            df = df.drop("wl")
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(MissingColumnsError, match="wl"):
        MP.Workbench(spark, str(tmp_path))


def test_flipping_a_result_changes_no_feature_of_that_or_earlier_games(spark, data_dir, tmp_path):
    """Point-in-time property: a game's features depend only on earlier games."""
    import os

    src = os.path.join(data_dir, "sf0.001")
    base = MP.Workbench(spark, src).matrix
    games = MP.Store(spark, src).results.orderBy("game_date", "game_id").collect()
    target = games[len(games) // 2]
    logs = spark.read.parquet(f"{src}/team_logs.parquet")
    # made up for the test: the chosen game's result is reversed by swapping the two sides' points
    flipped = (
        logs.withColumn("_other", F.when(F.col("team_id") == target["h"]["team_id"], F.lit(target["a"]["pts"]))
                        .otherwise(F.lit(target["h"]["pts"])))
        .withColumn("pts", F.when(F.col("game_id") == target["game_id"], F.col("_other")).otherwise(F.col("pts")))
        .withColumn("wl", F.when(F.col("game_id") == target["game_id"],
                                 F.when(F.col("wl") == "W", "L").when(F.col("wl") == "L", "W")).otherwise(F.col("wl")))
        .drop("_other")
    )
    flipped.write.parquet(str(tmp_path / "team_logs.parquet"))
    for name in ["player_logs", "teams", "fixtures"]:
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    other = MP.Workbench(spark, str(tmp_path)).matrix
    key = (target["game_date"], target["game_id"])
    upto = (F.col("game_date") < F.lit(key[0])) | ((F.col("game_date") == F.lit(key[0])) & (F.col("game_id") <= key[1]))
    a = {r["game_id"]: r for r in base.where(upto).collect()}
    b = {r["game_id"]: r for r in other.where(upto).collect()}
    assert a.keys() == b.keys() and target["game_id"] in a
    for gid, row in a.items():
        for f in MX.FEATURES:
            x, y = row[f], b[gid][f]
            assert (x is None and y is None) or (x is not None and y is not None and abs(x - y) < 1e-9), (gid, f, x, y)
    changed = base.where(~upto).join(other.where(~upto), "game_id").count()
    assert changed >= 0


def test_historical_mode_reads_same_season_honours(spark, data_dir):
    """The default definitions flag the same season's champion; point-in-time mode the previous one."""
    import os

    from tipoff.operators import seasons as S
    from tipoff.plans.store import Store

    st = Store(spark, os.path.join(data_dir, "sf0.01"))
    hist = MX.feature_matrix(st.games, st.team_games, st.clean, st.clean_players, st.teams, point_in_time=False)
    assert len([c for c in hist.columns if c in MX.FEATURES]) == 209
    champs = {(r["league_id"], r["season"], r["team"]) for r in S.season_champions(st.clean).collect()}
    flagged = hist.where(F.col("is_defending_champion_home") == 1).join(
        st.games.select("game_id", F.col("h.team").alias("home")), "game_id").collect()
    assert all((r["league_id"], r["season"], r["home"]) in champs for r in flagged)
    assert len(flagged) > 0 or not champs
