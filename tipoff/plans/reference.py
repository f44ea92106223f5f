"""Reference SQL, in DuckDB's dialect, stating what several jobs return.

Each `sql/<job>.sql` file is the body of one query. It runs after the shared
definitions in `sql/clean_games.sql` (clean rows, paired games, team-games),
over the landed tables registered as views under their own names. The test
suite runs both engines on the same tables and compares the results.
"""

from __future__ import annotations

from importlib import resources

PRELUDE = "clean_games"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    names = sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
    return [n for n in names if n != PRELUDE]


def reference_sql(name: str) -> str:
    """The full statement for one job: shared definitions, then its body."""
    return _read(PRELUDE).rstrip() + "\n" + _read(name)
