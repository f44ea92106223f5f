"""Landing: validation, quarantine, idempotent reruns and merges."""

import os

import pytest
from pyspark.sql import functions as F
from tipoff.session import fresh_path
from tipoff.sources import logstore as LS
from tipoff.sources.tables import MissingColumnsError

from .engines import duck


def _canon(v):
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return repr(round(float(v), 9))
    return str(v)


def _bad_rows(spark, root):
    raw = spark.read.parquet(os.path.join(root, "team_logs.parquet")).limit(40)
    # made up for the test: rows corrupted on purpose to exercise each rejection reason
    bad = raw.limit(4).withColumns({
        "game_date": F.when(F.col("game_id").isNotNull(), F.lit("31/12/2024")),
    }).unionByName(raw.limit(3).withColumn("season", F.lit("2024-26"))).unionByName(
        raw.limit(2).withColumn("season_type", F.lit("rs"))
    ).unionByName(raw.limit(1).withColumn("game_id", F.lit(None).cast("string")))
    return raw, bad


def test_quarantine_and_rerun(spark, odd_dir):
    raw, bad = _bad_rows(spark, odd_dir)
    store, quarantine = fresh_path(spark, "t-store"), fresh_path(spark, "t-q")
    report = LS.ingest_logs(raw.unionByName(bad), LS.TEAM_KIND, store, quarantine)
    assert report.rejected == 10 and report.landed == 40
    q = spark.read.parquet(quarantine)
    reasons = {r["reject_reason"]: r["count"] for r in q.groupBy("reject_reason").count().collect()}
    assert reasons == {"unparsable game_date": 4, "invalid season": 3, "invalid season_type": 2, "missing game_id": 1}
    first = sorted(map(tuple, LS.read_store(spark, store, LS.TEAM_KIND).collect()), key=str)
    LS.ingest_logs(raw.unionByName(bad), LS.TEAM_KIND, store, quarantine)
    again = sorted(map(tuple, LS.read_store(spark, store, LS.TEAM_KIND).collect()), key=str)
    assert first == again


def test_a_large_piece_is_written_by_several_tasks(spark):
    # games made up for the test, all in one piece
    made = {"game_id": F.col("id").cast("string"), "season": F.lit("2024-25"), "season_type": F.lit("RS"), "game_date": F.lit("2024-12-01")}
    raw = spark.range(500).coalesce(1).select(*[made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in LS.TEAM_KIND.raw])
    store = fresh_path(spark, "t-store")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # parts this small would be joined
    try:
        LS.ingest_logs(raw, LS.TEAM_KIND, store, fresh_path(spark, "t-q"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    landed = LS.read_store(spark, store, LS.TEAM_KIND)
    assert landed.count() == 500 and len(landed.inputFiles()) > 1


def test_missing_column_is_named(spark, odd_dir):
    raw = spark.read.parquet(os.path.join(odd_dir, "team_logs.parquet")).drop("matchup", "wl")
    with pytest.raises(MissingColumnsError, match="matchup, wl"):
        LS.ingest_logs(raw, LS.TEAM_KIND, fresh_path(spark, "x"), fresh_path(spark, "y"))


def test_empty_input_writes_nothing(spark, odd_dir):
    raw = spark.read.parquet(os.path.join(odd_dir, "team_logs.parquet")).limit(0)
    store = fresh_path(spark, "empty")
    report = LS.ingest_logs(raw, LS.TEAM_KIND, store, fresh_path(spark, "q"))
    assert report.landed == 0 and not os.path.exists(store)


def test_merge_is_idempotent_and_order_free(spark, odd_dir):
    valid = LS.validate(spark.read.parquet(os.path.join(odd_dir, "team_logs.parquet")), LS.TEAM_KIND)
    valid = valid.where(F.col("reject_reason").isNull()).drop("reject_reason").cache()
    one, two = fresh_path(spark, "m1"), fresh_path(spark, "m2")
    LS.merge_into_store(spark, valid, LS.TEAM_KIND, one)
    newer = valid.where(F.col("ingested_at") >= "2025-12-01")
    older = valid.where(F.col("ingested_at") < "2025-12-01")
    for batch in [newer, older, newer]:
        LS.merge_into_store(spark, batch, LS.TEAM_KIND, two)
    a = sorted(map(tuple, LS.read_store(spark, one, LS.TEAM_KIND).collect()), key=str)
    b = sorted(map(tuple, LS.read_store(spark, two, LS.TEAM_KIND).collect()), key=str)
    assert a == b
    assert len(a) == valid.select("game_id", "team_id").distinct().count()


def test_two_landings_of_a_season_both_stay(spark, odd_dir):
    raw = spark.read.parquet(os.path.join(odd_dir, "team_logs.parquet")).where("season = '2024-25' and game_id is not null")
    store, quarantine = fresh_path(spark, "two"), fresh_path(spark, "q")
    regular, playoffs = raw.where("season_type = 'RS'"), raw.where("season_type = 'PO'")
    landed = [LS.ingest_logs(part, LS.TEAM_KIND, store, quarantine).landed for part in (regular, playoffs, regular)]
    assert landed[0] > 0 and landed[1] > 0
    assert LS.read_store(spark, store, LS.TEAM_KIND).count() == landed[0] + landed[1]


def test_correction_moves_a_row_to_another_season(spark, odd_dir):
    valid = LS.validate(spark.read.parquet(os.path.join(odd_dir, "team_logs.parquet")), LS.TEAM_KIND)
    valid = LS.latest_per_key(valid.where("reject_reason is null").drop("reject_reason"), LS.TEAM_KIND.key).cache()
    store = fresh_path(spark, "moved")
    LS.merge_into_store(spark, valid, LS.TEAM_KIND, store)
    row = valid.where("season = '2024-25'").orderBy("game_id", "team_id").limit(1)
    corrected = row.withColumns({"season": F.lit("2025-26"), "ingested_at": F.col("ingested_at") + F.expr("interval 400 days")})
    LS.merge_into_store(spark, corrected, LS.TEAM_KIND, store)
    key = row.select("game_id", "team_id").first()
    after = LS.read_store(spark, store, LS.TEAM_KIND)
    assert [r["season"] for r in after.where((F.col("game_id") == key[0]) & (F.col("team_id") == key[1])).collect()] == ["2025-26"]
    assert after.count() == valid.count()
