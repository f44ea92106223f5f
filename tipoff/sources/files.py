"""Log files in CSV or Parquet: write, read back by column name, union.

CSV is read as text and cast by name, because an explicit CSV schema binds
columns by position and a file with reordered or extra columns would load
silently wrong.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import path_exists
from .tables import conform

FORMATS = ("parquet", "csv")


def write_logs(logs: DataFrame, path: str, fmt: str = "parquet", partition_by: str | None = "season") -> bool:
    """Overwrite the log files; write nothing when there are no rows. Returns whether it wrote."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; use one of {FORMATS}")
    if logs.isEmpty():
        return False
    writer = logs.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)
    return True


def read_logs(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", what: str = "logs") -> DataFrame:
    """Read log files and conform them to `schema`; stop if the path or a column is missing."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"{what}: no files at {path}")
    if fmt == "csv":
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    elif fmt == "parquet":
        raw = spark.read.parquet(path)
    else:
        raise ValueError(f"unknown format {fmt!r}; use one of {FORMATS}")
    return conform(raw, schema, what)


def union_logs(*logs: DataFrame) -> DataFrame:
    """Union by column name; columns absent from an input are NULL in its rows. Duplicates stay."""
    out = logs[0]
    for df in logs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def filter_logs(logs: DataFrame, season: str | None = None, season_type: str | None = None,
                team: str | None = None) -> DataFrame:
    """Optional equality filters; season "latest" means each league's greatest label."""
    out = logs
    if season_type is not None:
        out = out.where(F.col("season_type") == season_type)
    if team is not None:
        out = out.where(F.col("team") == team)
    if season == "latest":
        latest = logs.groupBy("league_id").agg(F.max("season").alias("season"))
        out = out.join(latest, ["league_id", "season"], "left_semi")
    elif season is not None:
        out = out.where(F.col("season") == season)
    return out


def coerce_numeric(df: DataFrame, columns: list[str], default: float = 0.0) -> DataFrame:
    """Text or numbers to doubles; unparsable, NaN or missing values become `default`."""
    def num(c: str):
        v = F.col(c).cast("string").try_cast("double")
        return F.coalesce(F.nanvl(v, F.lit(None).cast("double")), F.lit(default))

    return df.withColumns({c: num(c) for c in columns})
