"""Deduplication of records that sit on exactly the same point."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_on_point(df: DataFrame, key: str = "url", lon: str = "lon", lat: str = "lat",
                   count_col: str | None = None) -> DataFrame:
    """One record per exact point (doubles compared exactly), smallest ``key`` kept.

    All null points form one group, like SQL ``DISTINCT ON``. This is a plain
    aggregation of ``min(struct(key, ...))``, so records sharing one hot point
    are combined map-side before the shuffle instead of being sorted in one
    task. ``count_col`` optionally adds the group size.
    """
    others = [c for c in df.columns if c not in (key, lon, lat)]
    aggs = [F.min(F.struct(F.col(key), *[F.col(c) for c in others])).alias("_kept")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    grouped = df.groupBy(lon, lat).agg(*aggs)
    cols = [F.col(f"_kept.{key}").alias(key)] + [F.col(f"_kept.{c}").alias(c) for c in others]
    out = grouped.select(*cols, lon, lat, *([count_col] if count_col else []))
    return out.select(*df.columns, *([count_col] if count_col else []))
