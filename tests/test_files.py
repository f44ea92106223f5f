"""Log files round trip in both formats; union, filters and numeric coercion."""

import os

import pytest
from pyspark.sql import functions as F

from tipoff.session import fresh_path
from tipoff.sources import files as FI
from tipoff.sources.tables import TEAM_LOGS, MissingColumnsError, read_table


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_round_trip_keeps_ids_and_nulls(spark, odd_dir, fmt):
    logs = read_table(spark, odd_dir, "team_logs")
    path = fresh_path(spark, f"logs-{fmt}")
    assert FI.write_logs(logs, path, fmt)
    back = FI.read_logs(spark, path, TEAM_LOGS, fmt)
    a = sorted(map(tuple, logs.select(*TEAM_LOGS.fieldNames()).collect()), key=str)
    b = sorted(map(tuple, back.select(*TEAM_LOGS.fieldNames()).collect()), key=str)
    assert a == b
    assert back.where(F.col("game_id").startswith("00")).count() == logs.count()


def test_empty_writes_nothing_and_missing_path_stops(spark, odd_dir):
    logs = read_table(spark, odd_dir, "team_logs").limit(0)
    path = fresh_path(spark, "none")
    assert not FI.write_logs(logs, path)
    with pytest.raises(FileNotFoundError):
        FI.read_logs(spark, path, TEAM_LOGS)


def test_missing_column_stops(spark, odd_dir):
    path = fresh_path(spark, "narrow")
    read_table(spark, odd_dir, "team_logs").drop("pts").write.parquet(path)
    with pytest.raises(MissingColumnsError, match="pts"):
        FI.read_logs(spark, path, TEAM_LOGS)


def test_union_filter_and_coerce(spark, odd_dir):
    logs = read_table(spark, odd_dir, "team_logs")
    both = FI.union_logs(logs.drop("pf"), logs)
    assert both.count() == 2 * logs.count()
    assert both.where(F.col("pf").isNull()).count() >= logs.count()
    latest = FI.filter_logs(logs, season="latest", season_type="RS")
    assert latest.select("season").distinct().count() >= 1
    df = spark.createDataFrame([("12",), ("x",), (None,), ("3.5",)], "v string")
    assert [r["v"] for r in FI.coerce_numeric(df, ["v"]).collect()] == [12.0, 0.0, 0.0, 3.5]
    assert os.path.isdir(odd_dir)


def _scans(plan):
    if plan.nodeName().startswith("Scan"):
        yield plan
    children = plan.children()
    for i in range(children.size()):
        yield from _scans(children.apply(i))


def test_equality_filters_reach_the_scan(spark, odd_dir):
    logs = read_table(spark, odd_dir, "team_logs")
    df = FI.filter_logs(logs, season="2025-26", season_type="RS", team="AAA")
    scans = list(_scans(df._jdf.queryExecution().sparkPlan()))
    assert len(scans) == 1
    filters = scans[0].dataFilters().toString()
    for value in ("2025-26", "RS", "AAA"):
        assert value in filters
