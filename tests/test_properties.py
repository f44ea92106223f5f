"""Results do not depend on partition counts or on the order rows arrive in."""

import pytest
from tipoff.plans import ratings as RA


def _rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def test_elo_sums_to_start_in_every_league(spark, odd_dir):
    board = RA.elo_leaderboard(spark, odd_dir).groupBy("league_id").agg({"rating": "sum", "team": "count"}).collect()
    for r in board:
        assert abs(r["sum(rating)"] - 1500.0 * r["count(team)"]) < 1e-6
