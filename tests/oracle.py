"""Run reference SQL in DuckDB over the Parquet tables and compare results."""

import math
import os

import duckdb


def run_sql(data_dir: str, sql: str):
    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    return v


def as_bag(cols, rows):
    from collections import Counter
    return Counter(tuple(_norm(r[c] if isinstance(r, dict) else r[i]) for i, c in enumerate(cols)) for r in rows)


def assert_same(spark_df, data_dir, sql):
    cols, want = run_sql(data_dir, sql)
    got = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    assert as_bag(cols, got) == as_bag(cols, want)
    return len(want)
