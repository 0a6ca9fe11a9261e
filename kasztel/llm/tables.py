"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType

from kasztel.session import fresh_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back: later steps neither recompute it nor
    depend on the executors that made it, and read only the columns they need."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Tables of up to so many bytes in memory are sent whole to every executor.
SENT_BYTES = 32 << 20


def sent_if_small(table: DataFrame) -> DataFrame:
    """Let a stored table be broadcast if its measured size allows it; a larger
    one is joined by a shuffle, with the same result."""
    row = 16 + 8 * len(table.columns)
    size = F.lit(row)
    for field in table.schema:
        if isinstance(field.dataType, ArrayType):
            size += 64 * F.greatest(F.size(field.name), F.lit(0))
        elif isinstance(field.dataType, (StringType, BinaryType)):
            size += F.coalesce(F.octet_length(field.name), F.lit(0))
    total = table.agg(F.sum(size.cast("long"))).first()[0] or 0
    return F.broadcast(table) if total <= SENT_BYTES else table
