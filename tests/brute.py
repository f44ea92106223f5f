"""Plain pandas re-computations, one row at a time, to check the Spark jobs."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from tipoff.plans.reference import _read

from .engines import duck


def frames(root: str) -> dict[str, pd.DataFrame]:
    """Clean rows, paired games and team-games via the shared reference SQL."""
    prelude = _read("clean_games").rstrip()
    out = {}
    for name in ["clean", "games", "tg"]:
        out[name] = duck(root, prelude + f"\nSELECT * FROM {name}")
    return out


def elo(games: pd.DataFrame) -> pd.DataFrame:
    g = games.sort_values(["league_id", "game_date", "game_id"]).reset_index(drop=True)
    rows = []
    ratings: dict = {}
    history: dict = {}
    for r in g.itertuples(index=False):
        hist = history.setdefault(r.league_id, [])
        prev = hist[-500:]
        hca = 100.0 * ((sum(prev) / len(prev)) / 0.60) if len(prev) >= 100 else 100.0
        kh, ka = (r.league_id, r.home_team), (r.league_id, r.away_team)
        rh, ra = ratings.get(kh, 1500.0), ratings.get(ka, 1500.0)
        e = 1.0 / (1.0 + 10.0 ** ((ra - rh - hca) / 400.0))
        hp, ap = r.home_pts, r.away_pts
        if pd.isna(hp) or pd.isna(ap):
            nh, na = rh, ra
        else:
            k = 20.0 + min(abs(hp - ap) / 10.0, 10.0)
            nh, na = rh + k * (r.home_win - e), ra - k * (r.home_win - e)
        ratings[kh], ratings[ka] = nh, na
        hist.append(r.home_win)
        rows.append((r.game_id, r.league_id, r.home_team, r.away_team, rh, ra, nh, na, e, hca, r.home_win))
    return pd.DataFrame(rows, columns=["game_id", "league_id", "home_team", "away_team", "elo_home_pre", "elo_away_pre",
                                       "elo_home_post", "elo_away_post", "expected_home", "hca", "label"])


def ewm_lagged(values: list, span: float, min_periods: int, ignore_nulls: bool = False) -> list:
    """The recurrence written out: lagged adjust=False EWM with gap decay."""
    a = 2.0 / (span + 1.0)
    out, m, n, gap = [], None, 0, 0
    for x in values:
        out.append(m if (m is not None and n >= min_periods) else None)
        missing = x is None or (isinstance(x, float) and math.isnan(x))
        if missing:
            if not ignore_nulls:
                gap += 1
            continue
        if m is None:
            m, gap = float(x), 0
        else:
            w = (1.0 - a) ** (gap + 1)
            m = (w * m + a * float(x)) / (w + a)
            gap = 0
        n += 1
    return out


def auc(labels: np.ndarray, scores: np.ndarray) -> float | None:
    pos, neg = scores[labels == 1], scores[labels == 0]
    if len(pos) == 0 or len(neg) == 0:
        return None
    total = 0.0
    for s in pos:
        total += (neg < s).sum() + 0.5 * (neg == s).sum()
    return total / (len(pos) * len(neg))
