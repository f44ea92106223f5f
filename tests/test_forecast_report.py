"""The forecast answer: settings from the search, names, ratings, accuracy, and rejected requests beside the model."""

import pytest
from pyspark.sql import functions as F
from tipoff.plans import model as MP
from tipoff.plans import people as PE
from tipoff.plans import ratings as RA


@pytest.fixture(scope="module")
def tuned(spark, sf001):
    wb = MP.Workbench(spark, sf001, test_seasons=(), trials=3)  # both seasons train, so that a search can hold one out
    return wb, MP.answer_requests(spark, wb).cache()


def test_answers(spark, sf001, tuned):
    _, report = tuned
    requests = RA.validate_fixtures(spark, sf001)
    board = {(r["league_id"], r["team"]): round(r["rating"], 1) for r in RA.elo_leaderboard(spark, sf001).collect()}
    names = {(r["league_id"], r["team"]): r["name"] for r in PE.team_dimension(spark, sf001).collect()}
    accepted = {r["request_id"]: r for r in requests.where("accepted").collect()}
    found = {r["request_id"]: r for r in report.collect()}
    assert found.keys() == accepted.keys() and len(found) == report.count()
    alike = {}
    for i, r in found.items():
        home, away = [(accepted[i]["league_id"], accepted[i][s]) for s in ("home_team", "away_team")]
        assert (r["team"], r["opponent"]) == (names[home], names[away])
        assert r["elo_home"] == pytest.approx(board.get(home, 1500.0), abs=0.051) and r["elo_away"] == pytest.approx(board.get(away, 1500.0), abs=0.051)
        assert r["prediction"] == ("WIN" if r["home_pct"] >= 50 else "LOSS")
        assert r["win_probability"] == pytest.approx(max(r["home_pct"], 100 - r["home_pct"]))
        assert r["confident"] == (r["home_pct"] > 62 or r["home_pct"] < 38)
        assert r["accuracy"] == MP.UNMEASURED_ACCURACY  # no test games here
        assert alike.setdefault((home, away, r["game_date"]), r["home_pct"]) == r["home_pct"]


def test_rejected_requests_and_league_means_are_saved(spark, sf001, tuned):
    wb, _ = tuned
    wanted = {r["request_id"]: r["reason"] for r in RA.validate_fixtures(spark, sf001).where("not accepted").collect()}
    saved = {r["request_id"]: r["reason"] for r in spark.read.parquet(f"{wb.bundle.path}/rejected_requests").collect()}
    assert saved == wanted and saved
    assert spark.read.parquet(f"{wb.bundle.path}/league_average").count() == wb.store.games.select("league_id").distinct().count()


def test_accuracy_is_measured_on_test_games(spark, sf001):
    wb = MP.Workbench(spark, sf001)  # both seasons are for testing, and the ratings forecast them
    games = wb.scored_games("test")
    share = games.agg(F.avg(((F.col("p") > 0.5).cast("int") == F.col("label")).cast("int"))).first()[0]
    assert {r["accuracy"] for r in MP.answer_requests(spark, wb).select("accuracy").distinct().collect()} == {round(100 * share, 2)}
