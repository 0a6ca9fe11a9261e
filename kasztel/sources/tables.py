"""Readers for the raw input tables, one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    The path may be a single file or a folder of part files; Catalyst prunes
    columns and pushes filters into the scan either way.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def save_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Store ``df`` as a new table of that name and return it read back.

    With ``path`` the table is external (its files live at ``path``);
    otherwise it is managed in the session's warehouse.
    """
    writer = df.write.format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)
