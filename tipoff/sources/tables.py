"""Typed access to the landed tables.

Every table has an explicit schema. Reading checks that each required column
exists (and names the missing ones), casts by name, and turns NaN into NULL so
that comparisons downstream follow SQL rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
TS, DT, B = T.TimestampType(), T.DateType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TEAM_LOGS = _schema(
    ("game_id", S), ("league_id", L), ("season", S), ("season_type", S), ("team_id", L),
    ("team", S), ("team_name", S), ("game_date", S), ("matchup", S), ("wl", S), ("min", I),
    ("fgm", I), ("fga", I), ("fg_pct", D), ("fg3m", I), ("fg3a", I), ("fg3_pct", D),
    ("ftm", I), ("fta", I), ("ft_pct", D), ("oreb", I), ("dreb", I), ("reb", I), ("ast", I),
    ("stl", I), ("blk", I), ("tov", I), ("pf", I), ("pts", I), ("plus_minus", D),
    ("ingested_at", TS),
)

PLAYER_LOGS = _schema(
    ("game_id", S), ("league_id", L), ("season", S), ("season_type", S), ("player_id", L),
    ("player_name", S), ("team_id", L), ("team", S), ("game_date", S), ("matchup", S),
    ("wl", S), ("min", I), ("fgm", I), ("fga", I), ("fg_pct", D), ("fg3m", I), ("fg3a", I),
    ("fg3_pct", D), ("ftm", I), ("fta", I), ("ft_pct", D), ("reb", I), ("ast", I), ("stl", I),
    ("blk", I), ("tov", I), ("pts", I), ("plus_minus", D), ("ingested_at", TS),
)

TEAMS = _schema(
    ("team_id", L), ("league_id", L), ("team", S), ("city", S), ("nickname", S), ("name", S),
    ("conference", S), ("division", S), ("first_season", S),
)

ROSTERS = _schema(
    ("player_id", L), ("league_id", L), ("season", S), ("team_id", L), ("team", S),
    ("ordinal", I), ("player", S), ("num", S), ("position", S), ("height", S), ("weight", S),
    ("age", D), ("exp", S),
)

COACHES = _schema(
    ("coach_id", L), ("league_id", L), ("season", S), ("team_id", L), ("team", S),
    ("ordinal", I), ("first_name", S), ("last_name", S), ("coach_type", S), ("is_assistant", I),
)

SEASON_AVERAGES = _schema(
    ("player_id", L), ("league_id", L), ("season", S), ("ordinal", I), ("player_name", S),
    ("team_id", L), ("team", S), ("age", D), ("gp", I), ("min", D), ("pts", D), ("reb", D),
    ("ast", D), ("stl", D), ("blk", D), ("tov", D), ("fg_pct", D), ("fg3_pct", D), ("ft_pct", D),
)

SCOREBOARDS = _schema(
    ("scoreboard_id", L), ("league_id", L), ("board_date", DT), ("fetched_at", TS), ("doc", S),
)

FIXTURES = _schema(
    ("request_id", L), ("league_id", L), ("game_id", S), ("home_team", S), ("away_team", S),
    ("game_date", S), ("status", S), ("requested_at", TS),
)

SCHEMAS: dict[str, T.StructType] = {
    "team_logs": TEAM_LOGS,
    "player_logs": PLAYER_LOGS,
    "teams": TEAMS,
    "rosters": ROSTERS,
    "coaches": COACHES,
    "season_averages": SEASON_AVERAGES,
    "scoreboards": SCOREBOARDS,
    "fixtures": FIXTURES,
}


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns an operator needs."""


def require_columns(df: DataFrame, columns, what: str = "input") -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} is missing column(s): {', '.join(missing)}")


def _typed(field: T.StructField) -> Column:
    col = F.col(field.name)
    if isinstance(field.dataType, T.DoubleType):
        # NaN is not a value here: it becomes NULL so that comparisons and
        # averages follow SQL NULL rules.
        col = F.nanvl(col.cast(D), F.lit(None).cast(D))
    else:
        col = col.cast(field.dataType)
    return col.alias(field.name)


def conform(df: DataFrame, schema: T.StructType, what: str = "input") -> DataFrame:
    """Select the schema's columns by name, cast them, NaN to NULL."""
    require_columns(df, schema.fieldNames(), what)
    return df.select([_typed(f) for f in schema.fields])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its explicit schema."""
    raw = spark.read.parquet(table_path(root, name))
    return conform(raw, SCHEMAS[name], name)
