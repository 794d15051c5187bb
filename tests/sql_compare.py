"""Run a query and its SQL statement (DuckDB over views named after the
tables) and compare the results as multisets."""

from __future__ import annotations

import math

import duckdb
import pandas as pd
import pyarrow as pa

TABLES = ["readings", "sensor_lines", "sensor_feed", "text_lines", "temperatures"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(df: pd.DataFrame) -> list[tuple]:
    out = []
    cols = list(df.columns)
    for c in cols:
        if str(df[c].dtype).startswith("datetime"):
            v = pd.to_datetime(df[c])
            if v.dt.tz is not None:
                v = v.dt.tz_convert(None)
            df[c] = v.astype("datetime64[us]").astype("int64") // 1_000_000
    for row in df.itertuples(index=False):
        t = []
        for x in row:
            if x is None or x is pd.NA or x is pd.NaT:
                t.append(("null",))
            elif isinstance(x, float) and math.isnan(x):
                t.append(("nan",))
            elif isinstance(x, float):
                t.append(round(x, 9) if abs(x) < 1e6 else x)
            else:
                t.append(x)
        out.append(tuple(t))
    return sorted(out, key=repr)


def _frame(table: pa.Table) -> pd.DataFrame:
    """As pandas with plain Python values where numbers and nulls mix, so that null stays apart from NaN."""
    plain = {c: pd.Series(table[c].to_pylist(), dtype=object) for c in table.column_names if not pa.types.is_timestamp(table.schema.field(c).type)}
    times = {c: table[c].to_pandas() for c in table.column_names if c not in plain}
    return pd.DataFrame({c: plain.get(c, times.get(c)) for c in table.column_names})


def compare(spark_df, con, sql: str) -> tuple[bool, int, int]:
    g = _norm(_frame(spark_df.toArrow()))
    e = _norm(_frame(con.sql(sql).to_arrow_table().select(spark_df.columns)))
    if len(g) != len(e):
        return False, len(g), len(e)
    for a, b in zip(g, e):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                    return False, len(g), len(e)
            elif x != y and str(x) != str(y):
                return False, len(g), len(e)
    return True, len(g), len(e)
