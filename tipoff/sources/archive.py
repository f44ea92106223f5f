"""Team and player logs in one CSV archive that loses nothing.

The files have a header and one record a line, so that they can be read in
parallel whatever the texts hold. NULL is `\\N`, and an empty text is `""`. In
texts a line feed is written `\\n`, a carriage return `\\r` and a backslash
`\\e`. Times carry their offset from UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import path_exists
from .files import filter_logs, union_logs
from .tables import PLAYER_LOGS, TEAM_LOGS, conform, require_columns

#: What stands for what, in the order of writing; reading goes the other way round.
ESCAPES = [("\\", "\\e"), ("\n", "\\n"), ("\r", "\\r")]
FORMAT = {"header": True, "nullValue": "\\N", "emptyValue": "", "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
NUMBERS = (T.IntegerType, T.LongType, T.DoubleType)

ARCHIVE = T.StructType([
    T.StructField("log_type", T.StringType()),
    *[f for f in TEAM_LOGS.fields if f.name in ("game_id", "league_id", "season", "season_type", "team_id", "team", "team_name")],
    *[f for f in PLAYER_LOGS.fields if f.name in ("player_id", "player_name")],
    *TEAM_LOGS.fields[7:],
])


def _replace(text: Column, pairs: list[tuple[str, str]]) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _written(f: T.StructField) -> Column:
    if isinstance(f.dataType, T.StringType):
        return _replace(F.col(f.name), ESCAPES).alias(f.name)
    if isinstance(f.dataType, T.TimestampType):
        return F.date_format(f.name, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx").alias(f.name)
    return F.col(f.name).cast("string").alias(f.name)


def write_archive(team_logs: DataFrame, player_logs: DataFrame, path: str) -> bool:
    """Replace the archive at `path` by all rows of both logs, repeats included. Writes nothing, and returns False, if there are none.

    Columns are matched by name, and those that a log lacks are NULL in its rows. NaN is written as NULL.
    """
    team = conform(team_logs, TEAM_LOGS, "team logs").withColumn("log_type", F.lit("team"))
    player = conform(player_logs, PLAYER_LOGS, "player logs").withColumn("log_type", F.lit("player"))
    rows = union_logs(team, player).select([_written(f) for f in ARCHIVE.fields])
    if rows.isEmpty():
        return False
    rows.write.mode("overwrite").options(**FORMAT | {"emptyValue": '""'}).csv(path)
    return True


def read_archive(spark: SparkSession, path: str, season: str | None = None, season_type: str | None = None,
                 team: str | None = None, default: float | None = None) -> DataFrame:
    """The archive's rows with their types, or only those of a season (`latest` for each league's last), season type or team.

    Stops if there is no archive or it lacks a column. An unreadable number is
    NULL; with a `default`, missing and unreadable measures take that instead.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no log archive at {path}")
    raw = spark.read.options(**FORMAT).csv(path)
    require_columns(raw, ARCHIVE.fieldNames(), "log archive")

    def typed(f: T.StructField) -> Column:
        if isinstance(f.dataType, T.StringType):
            return _replace(F.col(f.name), [(new, old) for old, new in reversed(ESCAPES)]).alias(f.name)
        value = F.col(f.name).try_cast(f.dataType)
        if default is not None and isinstance(f.dataType, NUMBERS) and not f.name.endswith("_id"):
            value = F.coalesce(value, F.lit(default).cast(f.dataType))
        return value.alias(f.name)

    return filter_logs(raw.select([typed(f) for f in ARCHIVE.fields]), season, season_type, team)
