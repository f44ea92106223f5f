"""The CSV archive gives back every row with its values and types."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from tipoff.plans import landing as LA
from tipoff.session import fresh_path
from tipoff.sources import archive as AR
from tipoff.sources.tables import PLAYER_LOGS, TEAM_LOGS, MissingColumnsError, read_table


def content(df):
    return sorted(map(repr, map(tuple, df.collect())))


@pytest.fixture(scope="module")
def logs(spark, odd_dir):
    team, player = (read_table(spark, odd_dir, n) for n in ("team_logs", "player_logs"))
    # texts, times and numbers made up for the test
    texts = ["", " ", " a, \"b\" ", "x\ny\r\nz\r", "\\", "\\n", "\\N", "\\\\e\\", "é", "é", "'", "\t", "#1", "\"", "NULL", " ", "007"]
    row = player.limit(1)
    made = [row.withColumns({"player_name": F.lit(t), "matchup": F.lit(t), "plus_minus": F.lit(0.1 + 0.2 * i), "ingested_at": F.lit(datetime.datetime(2025, 3, 30, 1, 59, 59, 123456 + i))}) for i, t in enumerate(texts)]
    for m in made:
        player = player.unionByName(m)
    return team, player.unionByName(row.withColumn("plus_minus", F.lit(float("nan"))))


def test_round_trip(spark, logs):
    team, player = logs
    path = fresh_path(spark, "archive")
    for _ in range(2):  # a rerun replaces the archive
        assert AR.write_archive(team, player, path)
        back = AR.read_archive(spark, path)
        assert back.schema.fields == AR.ARCHIVE.fields
        wanted = player.withColumn("plus_minus", F.nanvl("plus_minus", F.lit(None)))
        assert content(back.where("log_type = 'team'").select(*TEAM_LOGS.fieldNames())) == content(team)
        assert content(back.where("log_type = 'player'").select(*PLAYER_LOGS.fieldNames())) == content(wanted)
    assert back.where("log_type = 'team' and player_id is not null").count() == 0


def test_parts_and_defaults(spark, logs, odd_dir):
    path = fresh_path(spark, "archive")
    AR.write_archive(*logs, path)
    latest = AR.read_archive(spark, path, season="latest", season_type="RS")
    assert 0 < latest.count() < AR.read_archive(spark, path).count()
    filled = AR.read_archive(spark, path, default=0)
    assert filled.where("pts is null or fg_pct is null").count() == 0 and filled.where("log_type = 'team' and player_id is not null").count() == 0
    assert LA.archive_logs(spark, odd_dir).count() == sum(spark.read.parquet(os.path.join(odd_dir, f"{n}.parquet")).count() for n in ("team_logs", "player_logs"))


def test_nothing_to_write_and_missing_parts(spark, logs):
    team, player = logs
    path = fresh_path(spark, "archive")
    assert not AR.write_archive(team.limit(0), player.limit(0), path)
    with pytest.raises(FileNotFoundError):
        AR.read_archive(spark, path)
    spark.range(1).write.option("header", True).csv(path)
    with pytest.raises(MissingColumnsError, match="game_id"):
        AR.read_archive(spark, path)
