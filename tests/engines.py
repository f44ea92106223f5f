"""Run a job on Spark and its reference SQL on DuckDB, and compare the rows."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["team_logs", "player_logs", "teams", "rosters", "coaches", "season_averages", "scoreboards", "fixtures"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        t = pd.Timestamp(v)
        if t.tzinfo is not None:
            t = t.tz_convert("UTC").tz_localize(None)
        return str(t)[:10] if t == t.normalize() and isinstance(v, pd.Timestamp) and v.tzinfo is None else str(t)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return str(v)[:10] if len(str(v)) >= 10 and str(v)[10:].strip(" 0:") == "" else str(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def same(a, b, tol: float = 1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def diff(spark_df, duck_df: pd.DataFrame, key: list[str], tol: float = 1e-6, limit: int = 5) -> list[str]:
    """Human-readable differences between the two results (empty when equal)."""
    s = spark_df.toPandas()
    columns = list(s.columns)
    missing = [c for c in columns if c not in duck_df.columns]
    if missing:
        return [f"reference lacks columns {missing}"]
    srows = {r[: len(key)]: r for r in rows(s, key + [c for c in columns if c not in key])}
    drows = {r[: len(key)]: r for r in rows(duck_df, key + [c for c in columns if c not in key])}
    problems = []
    if len(srows) != len(s):
        problems.append(f"spark key not unique: {len(s)} rows, {len(srows)} keys")
    for k in sorted(set(srows) | set(drows), key=str):
        a, b = srows.get(k), drows.get(k)
        if a is None or b is None:
            problems.append(f"key {k}: only in {'reference' if a is None else 'spark'}")
        elif not all(same(x, y, tol) for x, y in zip(a, b)):
            problems.append(f"key {k}: spark {a} != reference {b}")
        if len(problems) >= limit:
            break
    return problems
