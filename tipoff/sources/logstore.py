"""The log store: typed, season-partitioned Parquet with idempotent landing and merge.

Landing (`ingest_logs`) validates raw rows, quarantines rejects with a
reason, and writes the valid rows partitioned by season and landing. A landing
is named by a checksum of its rows unless the caller names it: a rerun replaces
its own rows and leaves every other landing of the season as it is.

Merging (`merge_into_store`) keeps, per key, the row with the greatest
`ingested_at`. Taking a maximum is associative and idempotent, so the final
store does not depend on batch boundaries or on replays. Only the season
partitions a batch touches are rewritten.

Both commit by version (see `sources.versions`): a stop at any point leaves the
store as it was before, and the next run makes up for it.
"""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import parse_game_date, valid_season
from . import versions
from .tables import PLAYER_LOGS, TEAM_LOGS, conform

SEASON_TYPES = ("RS", "PO")
REPORT = "landing string, season_type string, landed long, rejected long"
log = logging.getLogger(__name__)


def store_schema(raw: T.StructType) -> T.StructType:
    """The landed schema with `game_date` as a date."""
    return T.StructType([
        T.StructField(f.name, T.DateType() if f.name == "game_date" else f.dataType, True) for f in raw.fields
    ])


TEAM_STORE = store_schema(TEAM_LOGS)
PLAYER_STORE = store_schema(PLAYER_LOGS)


@dataclass(frozen=True)
class LogKind:
    name: str
    raw: T.StructType
    store: T.StructType
    key: tuple[str, ...]
    required_ids: tuple[str, ...]


TEAM_KIND = LogKind("team_logs", TEAM_LOGS, TEAM_STORE, ("game_id", "team_id"), ("game_id",))
PLAYER_KIND = LogKind("player_logs", PLAYER_LOGS, PLAYER_STORE, ("game_id", "player_id"), ("game_id", "player_id"))


def rejection_reason(kind: LogKind) -> Column:
    """Why a raw row cannot land, or NULL when it can."""
    reason = F.lit(None).cast("string")
    checks = [(F.col(c).isNull(), f"missing {c}") for c in kind.required_ids] + [
        (~F.coalesce(F.col("season_type").isin(*SEASON_TYPES), F.lit(False)), "invalid season_type"),
        (~valid_season("season"), "invalid season"),
        (parse_game_date("game_date").isNull(), "unparsable game_date"),
    ]
    for failed, why in reversed(checks):
        reason = F.when(failed, F.lit(why)).otherwise(reason)
    return reason


def validate(raw: DataFrame, kind: LogKind) -> DataFrame:
    """Typed rows with a `reject_reason` column (NULL for valid rows)."""
    typed = conform(raw, kind.raw, kind.name)
    return typed.withColumn("reject_reason", rejection_reason(kind)).withColumn(
        "game_date", parse_game_date("game_date")
    )


def read_store(spark: SparkSession, path: str, kind: LogKind, seasons: list[str] | None = None) -> DataFrame:
    """The newest version of a log store, or some of its seasons; no rows if nothing has landed."""
    parts = None if seasons is None else [f"season={s}" for s in seasons]
    return versions.read(spark, path, kind.store, parts=parts)


@dataclass
class IngestReport:
    landed: int
    rejected: int
    per_type: dict


def ingest_logs(raw: DataFrame, kind: LogKind, store_path: str, quarantine_path: str, landing: str | None = None) -> IngestReport:
    """Land raw rows: valid ones into the store, rejects with a reason into quarantine.

    `landing` names this delivery; landing under the same name again replaces
    it. Writes nothing when the input is empty. Returns landed counts per season
    type and in total, and adds them to the store's reports (`landing_reports`).
    """
    if landing is not None and not re.fullmatch(r"[\w.-]+", landing):
        raise ValueError(f"a landing is named with letters, digits, '.', '-' and '_', not {landing!r}")
    spark = raw.sparkSession
    checked = validate(raw, kind)
    checksum = F.sum(F.xxhash64(*kind.raw.fieldNames()).cast("decimal(38,0)"))
    groups = checked.groupBy("season_type", F.col("reject_reason").isNull().alias("ok")).agg(F.count("*").alias("n"), checksum.alias("sum")).collect()
    counts = {(r["season_type"], r["ok"]): r["n"] for r in groups}
    landing = landing or f"{sum(int(r['sum']) for r in groups) % 2**64:016x}"
    landed = sum(n for (_, ok), n in counts.items() if ok)
    rejected = sum(n for (_, ok), n in counts.items() if not ok)
    if landed:
        valid = checked.where(F.col("reject_reason").isNull()).drop("reject_reason").withColumn("landing", F.lit(landing))
        # a task sorts its rows by season to write them: dealing them out in parts of bounded size keeps its memory small, however large the files read are
        valid = valid.hint("rebalance", "game_id")
        before = versions.latest(spark, store_path)
        versions.commit(valid, store_path, ["season", "landing"], [p for p in before.parts if p.endswith(f"/landing={landing}")])
    if rejected:
        rejects = checked.where(F.col("reject_reason").isNotNull()).withColumn("landing", F.lit(f"landing-{landing}"))
        rejects.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("landing").parquet(quarantine_path)
    per_type = {t: n for (t, ok), n in counts.items() if ok}
    if counts:
        turned_away = {t: n for (t, ok), n in counts.items() if not ok}
        rows = [(landing, t, per_type.get(t, 0), turned_away.get(t, 0)) for t in {*per_type, *turned_away} if t is not None]
        rows.append((landing, None, landed, rejected))
        spark.createDataFrame(rows, REPORT).coalesce(1).write.mode("overwrite").parquet(f"{store_path}/reports/{landing}")
        log.info("%s: %d rows landed %s, %d rejected", kind.name, landed, per_type, rejected)
    return IngestReport(landed, rejected, per_type)


def landing_reports(spark: SparkSession, store_path: str) -> DataFrame:
    """Rows landed and rejected by each landing, per season type; a NULL season type is the landing's total."""
    return spark.read.schema(REPORT).parquet(f"{store_path}/reports/*")


def latest_per_key(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    w = Window.partitionBy(*key).orderBy(F.col("ingested_at").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def merge_into_store(spark: SparkSession, batch: DataFrame, kind: LogKind, store_path: str) -> list[str]:
    """Merge a batch of store-typed rows; each key keeps its latest landing.

    Only the batch's seasons and those that hold older rows of its keys are
    rewritten: a correction may move a row to another season, and a season that
    it empties leaves the store. Returns the seasons rewritten.
    """
    batch = batch.select(*kind.store.fieldNames())
    seasons = {r["season"] for r in batch.select("season").distinct().collect()}
    if not seasons:
        return []
    if versions.latest(spark, store_path).number:
        held = read_store(spark, store_path, kind).join(batch.select(*kind.key).distinct(), list(kind.key), "left_semi")
        seasons |= {r["season"] for r in held.select("season").distinct().collect()}
    merged = latest_per_key(read_store(spark, store_path, kind, sorted(seasons)).unionByName(batch), kind.key)
    versions.commit(merged, store_path, ["season"], [f"season={s}" for s in seasons])
    return sorted(seasons)
