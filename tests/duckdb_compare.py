"""Compare Spark results with DuckDB statements over the same Parquet files."""

from __future__ import annotations

import os
from collections import Counter

import duckdb

from turnstile.sources.schema import ALL_TABLES


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in ALL_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return rows


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    return value


def as_bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, folder: str, sql: str, ordered: bool = False):
    got = spark_rows(spark_df)
    want = duck_rows(folder, sql)
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in want]
    else:
        missing = as_bag(want) - as_bag(got)
        extra = as_bag(got) - as_bag(want)
        assert not missing and not extra, (
            f"{len(got)} rows vs {len(want)}; missing {list(missing)[:5]}; extra {list(extra)[:5]}"
        )
