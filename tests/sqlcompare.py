"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("heroes", "hero_powers", "invoice_lines", "weight_bands")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _cell(x):
    if x is None:
        return None
    if isinstance(x, float):
        if math.isnan(x):
            return "NaN"
        if x == 0:
            return 0.0
        return round(x, 9 - int(math.floor(math.log10(abs(x)))))
    if isinstance(x, pd.Timestamp):
        return x.date()
    return x


def rows(df: pd.DataFrame) -> list[tuple]:
    df = df.astype(object).where(pd.notnull(df), None)
    out = [tuple(_cell(v) for v in r) for r in df.itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(got.columns) == list(expected.columns)
    a, b = rows(got), rows(expected)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{len(a)} vs {len(b)} rows; only got {list(sa - sb)[:3]}; "
            f"only expected {list(sb - sa)[:3]}"
        )
