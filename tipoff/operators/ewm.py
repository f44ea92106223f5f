"""Exponentially weighted means over ordered per-key series.

Spark SQL has no exponentially weighted window function, and the mean is a
recurrence, so the series are streamed instead: rows are hash-partitioned by
key and sorted by (key, order) inside each partition, then each Arrow batch is
handled by pandas' grouped EWM (vectorised C code across all series in the
batch). A series that continues into the next batch is carried over, so a task
holds at most one batch plus one series in memory, however large the
partition.

Semantics (pandas `adjust=False`): with a = 2 / (span + 1), the first non-null
value seeds m; each later non-null x gives m = (w*m + a*x) / (w + a) where
w = (1 - a)^g and g counts rows since the previous non-null value. With
`ignore_nulls` the gaps neither count nor decay (g = 1). A *lagged* mean at a
row is m as of the previous row of its series, NULL until `min_periods`
earlier non-null values exist.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class EwmSpec:
    """One output column: EWM of `source` with `span` and `min_periods`.

    `source` may name the output of an earlier spec, so a smoothed series can
    itself be smoothed in the same pass. `fill` replaces a missing result.
    """

    name: str
    source: str
    span: float
    min_periods: int = 0
    ignore_nulls: bool = False
    lagged: bool = True
    fill: float | None = None


def _group_ids(pdf: pd.DataFrame, keys: list[str]) -> np.ndarray:
    if len(pdf) == 0:
        return np.zeros(0, dtype=np.int64)
    changed = np.zeros(len(pdf), dtype=bool)
    changed[0] = True
    for k in keys:
        v = pdf[k].to_numpy()
        changed[1:] |= v[1:] != v[:-1]
    return np.cumsum(changed)


def ewm_frame(pdf: pd.DataFrame, keys: list[str], specs: list[EwmSpec]) -> pd.DataFrame:
    """Apply the specs to a pandas frame already sorted by (keys, order).

    Specs sharing span, minimum and null handling run as one grouped call
    over all their source columns.
    """
    gid = _group_ids(pdf, keys)
    out: dict = {}
    families: dict = {}
    for s in specs:
        families.setdefault((s.span, s.min_periods, s.ignore_nulls, s.lagged, s.fill), []).append(s)
    for (span, min_periods, ignore_nulls, lagged, fill), members in families.items():
        sources = list(dict.fromkeys(m.source for m in members))
        columns = {c: (out[c] if c in out else pdf[c].to_numpy()) for c in sources}
        x = pd.DataFrame(columns, index=pdf.index).apply(pd.to_numeric, errors="coerce").astype("float64")
        m = (
            x.groupby(gid)
            .ewm(span=span, adjust=False, min_periods=min_periods, ignore_na=ignore_nulls)
            .mean()
            .reset_index(level=0, drop=True)
            .sort_index()
        )
        if lagged:
            m = m.groupby(gid).shift(1)
        if fill is not None:
            m = m.fillna(fill)
        for spec in members:
            out[spec.name] = m[spec.source].to_numpy()
    return pd.DataFrame(out, index=pdf.index)[[s.name for s in specs]]


def _stream(keys, specs, carry_cols):
    def run(batches):
        pending = None
        for pdf in batches:
            if pending is not None and len(pending):
                pdf = pd.concat([pending, pdf], ignore_index=True)
            if len(pdf) == 0:
                continue
            last = pdf.iloc[-1][keys]
            tail = np.ones(len(pdf), dtype=bool)
            for k in keys:
                tail &= (pdf[k] == last[k]).to_numpy()
            # the last series may continue in the next batch; the rows before
            # its first row are complete
            first_tail = len(pdf) - int(np.argmin(tail[::-1])) if not tail.all() else 0
            done, pending = pdf.iloc[:first_tail], pdf.iloc[first_tail:].reset_index(drop=True)
            if len(done):
                done = done.reset_index(drop=True)
                yield pd.concat([done[carry_cols], ewm_frame(done, keys, specs)], axis=1)
        if pending is not None and len(pending):
            yield pd.concat([pending[carry_cols], ewm_frame(pending, keys, specs)], axis=1)

    return run


def ewm_columns(
    df: DataFrame, keys: list[str], order: list[str], specs: list[EwmSpec], carry: list[str],
    cluster_by: list[str] | None = None,
) -> DataFrame:
    """Add the EWM columns in `specs` to `df`, one series per `keys`.

    `carry` lists the columns passed through (they should identify the row).
    Rows are clustered by `cluster_by` (a prefix of `keys`, default `keys`).
    The clustering is requested through a window partitioned by those
    columns, so Spark adds no shuffle when the input is already partitioned
    that way (for example after other team windows).
    """
    cluster = cluster_by or keys
    sources = sorted({s.source for s in specs} - {s.name for s in specs})
    needed = list(dict.fromkeys(keys + order + carry + sources))
    carry_cols = list(dict.fromkeys(carry))
    schema = T.StructType(
        [df.schema[c] for c in carry_cols] + [T.StructField(s.name, T.DoubleType(), True) for s in specs]
    )
    anchored = df.select(*needed).withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy(*cluster)))
    prepared = anchored.sortWithinPartitions(*keys, *order)
    return prepared.mapInPandas(_stream(keys, specs, carry_cols), schema)
