"""Partitioned tables that change by whole versions.

A commit first writes its new partitions into a folder of their own, and then
one small file that lists the folders of the whole table. Readers follow the
newest list. So a stop at any point leaves the last version whole, and a reader
never sees half a commit. Partitions that a commit doesn't touch keep their
folders, which also tells two versions apart without reading data.

A table has one writer at a time. Earlier versions stay readable; whoever owns
the table decides when to delete their folders.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import hadoop_path


@dataclass(frozen=True)
class Version:
    """`parts` maps each partition (`season=2024-25`) to its folder; `source` is the version of the table that this one was derived from."""

    number: int = 0
    parts: dict[str, str] = field(default_factory=dict)
    source: int = 0


def latest(spark: SparkSession, path: str) -> Version:
    """The newest version; number 0, without partitions, if nothing was ever committed."""
    fs, folder = hadoop_path(spark, f"{path}/versions")
    if not fs.exists(folder):
        return Version()
    numbers = [int(name[:-5]) for name in (s.getPath().getName() for s in fs.listStatus(folder)) if name.endswith(".json") and name[:-5].isdigit()]
    return version(spark, path, max(numbers, default=0))


def version(spark: SparkSession, path: str, number: int) -> Version:
    """An earlier version by its number."""
    if number == 0:
        return Version()
    return Version(**json.loads(spark.read.text(f"{path}/versions/{number}.json", wholetext=True).first()["value"]))


def changed_parts(before: Version, after: Version) -> list[str]:
    """The partitions that two versions of a table hold in different folders, or that only one of them has."""
    return sorted(p for p in {*before.parts, *after.parts} if before.parts.get(p) != after.parts.get(p))


def read(spark: SparkSession, path: str, schema: T.StructType, of: Version | None = None, parts: Iterable[str] | None = None) -> DataFrame:
    """The rows of a version (the newest unless given), or of some of its partitions."""
    of = of or latest(spark, path)
    folders = [folder for part, folder in sorted(of.parts.items()) if parts is None or part in set(parts)]
    return spark.read.schema(schema).parquet(*[f"{path}/{f}" for f in folders]) if folders else spark.createDataFrame([], schema)


def commit(rows: DataFrame, path: str, by: list[str], replaced: Iterable[str], source: int = 0) -> Version:
    """Writes `rows` as the new content of the partitions `replaced` (and of any others that they fall into).

    A replaced partition without rows leaves the table. `rows` may be read from the table itself.
    """
    spark = rows.sparkSession
    before = latest(spark, path)
    data = f"data/{uuid.uuid4().hex}"
    # copies of the columns name the folders, so that the files hold every column
    rows.withColumns({f"part_{c}": F.col(c) for c in by}).write.partitionBy(*[f"part_{c}" for c in by]).parquet(f"{path}/{data}")
    kept = {p: f for p, f in before.parts.items() if p not in set(replaced)}
    written = {folder.replace("part_", ""): f"{data}/{folder}" for folder in _folders(spark, f"{path}/{data}", len(by))}
    after = Version(before.number + 1, kept | written, source)
    _publish(spark, f"{path}/versions/{after.number}.json", json.dumps(after.__dict__))
    return after


def _folders(spark: SparkSession, path: str, depth: int) -> list[str]:
    if depth == 0:
        return [""]
    fs, folder = hadoop_path(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory() and "=" in s.getPath().getName()]
    return [f"{n}/{rest}".rstrip("/") for n in names for rest in _folders(spark, f"{path}/{n}", depth - 1)]


def _publish(spark: SparkSession, path: str, text: str) -> None:
    """A file that appears whole: written under another name, then renamed."""
    fs, target = hadoop_path(spark, path)
    _, draft = hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    out = fs.create(draft)
    out.write(bytearray(text.encode()))
    out.close()
    if fs.exists(target) or not fs.rename(draft, target):
        raise RuntimeError(f"another writer has committed {path}")
