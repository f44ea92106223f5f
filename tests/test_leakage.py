"""No model feature knows a result too early, and features that do are found."""

import pytest
from tipoff.operators import players as P
from tipoff.plans.store import Store


def test_team_form_takes_few_player_columns(spark, sf001):
    """The logs are copied for every replay, so names and matchups would be copied too."""
    store = Store(spark, sf001)
    assert "player_name" in store.clean_players.columns and set(store.form_players.columns) == set(P.FORM_COLUMNS)
    whole, few = P.player_totals(store.clean_players), P.player_totals(store.form_players)
    assert few.count() > 0 and few.select("game_id", "player_total_pts").exceptAll(whole.select("game_id", "player_total_pts")).isEmpty()
