"""Approximate aggregates stay inside their stated error against exact answers."""

import pandas as pd
from tipoff.plans import people as PE


def test_distinct_players_within_five_percent(spark, sf001):
    got = PE.approx_distinct_players(spark, sf001).toPandas().set_index(["league_id", "season"])["players_est"]
    logs = pd.read_parquet(f"{sf001}/player_logs.parquet")
    exact = logs.dropna(subset=["player_id"]).groupby(["league_id", "season"])["player_id"].nunique()
    assert set(got.index) == set(exact.index)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)
