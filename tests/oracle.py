"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        v = round(v, digits)
        return int(v) if v.is_integer() else v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return int(v.value // 1000)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x, digits)) for k, x in v.items()))
    if hasattr(v, "item"):
        return _norm_value(v.item(), digits)
    if v is pd.NaT:
        return None
    return v


def normalise(pdf: pd.DataFrame, digits: int = 6) -> list[tuple]:
    rows = []
    for rec in pdf.itertuples(index=False, name=None):
        out = []
        for v in rec:
            if not isinstance(v, (list, tuple, dict)) and not hasattr(v, "tolist"):
                try:
                    if pd.isna(v):
                        out.append(None)
                        continue
                except (TypeError, ValueError):
                    pass
            out.append(_norm_value(v, digits))
        rows.append(tuple(out))
    return sorted(rows, key=repr)


def spark_rows(df, digits: int = 6) -> list[tuple]:
    return normalise(df.toPandas(), digits)


def duck_rows(data_dir: str, sql: str, digits: int = 6) -> list[tuple]:
    con = duck(data_dir)
    try:
        return normalise(con.sql(sql).df(), digits)
    finally:
        con.close()


def assert_same(df, data_dir: str, sql: str, digits: int = 6):
    con = duck(data_dir)
    try:
        expected_pdf = con.sql(sql).df()
    finally:
        con.close()
    got_pdf = df.toPandas()
    assert list(got_pdf.columns) == list(expected_pdf.columns), (
        f"columns differ: {list(got_pdf.columns)} vs {list(expected_pdf.columns)}")
    got, expected = normalise(got_pdf, digits), normalise(expected_pdf, digits)
    assert len(got) == len(expected), f"row counts differ: {len(got)} vs {len(expected)}"
    diffs = [(g, e) for g, e in zip(got, expected) if g != e]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
