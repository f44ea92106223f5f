"""Versioned tables: stops leave the last version whole, and corrected games end as in the batch jobs."""

import os

import pytest
from pyspark.sql import functions as F

from tipoff.operators import ratings as E
from tipoff.operators import seasons as S
from tipoff.session import fresh_path
from tipoff.sources import logstore as LS
from tipoff.sources import versions as V


@pytest.fixture(scope="module")
def rows(spark, odd_dir):
    valid = LS.validate(spark.read.parquet(os.path.join(odd_dir, "team_logs.parquet")), LS.TEAM_KIND)
    return LS.latest_per_key(valid.where("reject_reason is null").drop("reject_reason"), LS.TEAM_KIND.key).cache()


def content(df):
    return sorted(map(tuple, df.collect()), key=str)


def later(df, **changes):
    """The rows landed again long after, with changed values."""
    return df.withColumns({"ingested_at": F.col("ingested_at") + F.expr("interval 400 days"), **changes})


@pytest.mark.parametrize("stop", ["_folders", "_publish"])
def test_a_stop_while_merging_changes_nothing(spark, rows, monkeypatch, stop):
    store = fresh_path(spark, "stopped")
    LS.merge_into_store(spark, rows.where("season = '2024-25'"), LS.TEAM_KIND, store)
    before = content(LS.read_store(spark, store, LS.TEAM_KIND))

    def fail(*args):
        raise OSError("made up for the test: the run stops here")

    with monkeypatch.context() as m:
        m.setattr(V, stop, fail)
        with pytest.raises(OSError):
            LS.merge_into_store(spark, rows, LS.TEAM_KIND, store)
    assert content(LS.read_store(spark, store, LS.TEAM_KIND)) == before
    LS.merge_into_store(spark, rows, LS.TEAM_KIND, store)
    assert content(LS.read_store(spark, store, LS.TEAM_KIND)) == content(rows)


def test_an_emptied_season_leaves_the_store(spark, rows):
    store = fresh_path(spark, "emptied")
    LS.merge_into_store(spark, rows, LS.TEAM_KIND, store)
    first = V.latest(spark, store)
    moved = later(rows.where("season = '2024-25'"), season=F.lit("2025-26"))
    assert LS.merge_into_store(spark, moved, LS.TEAM_KIND, store) == ["2024-25", "2025-26"]
    after = LS.read_store(spark, store, LS.TEAM_KIND)
    assert after.count() == rows.count() and after.where("season = '2024-25'").count() == 0
    assert content(V.read(spark, store, LS.TEAM_STORE, first)) == content(rows)  # the old version can still be read


def test_landing_reports(spark, odd_dir):
    raw = spark.read.parquet(os.path.join(odd_dir, "team_logs.parquet"))
    store = fresh_path(spark, "reported")
    found = LS.ingest_logs(raw, LS.TEAM_KIND, store, fresh_path(spark, "q"), landing="monday")
    report = {r["season_type"]: r["landed"] for r in LS.landing_reports(spark, store).where("landing = 'monday'").collect()}
    assert report.pop(None) == found.landed == sum(report.values())
    with pytest.raises(ValueError):
        LS.ingest_logs(raw, LS.TEAM_KIND, store, fresh_path(spark, "q"), landing="a/b")
