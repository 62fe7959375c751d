"""Comparing a Spark result with plain SQL run by DuckDB over the same
Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["order_records", "shopper_records", "product_records", "order_file_lines",
          "shopper_file_lines", "product_file_lines", "total_corrections"]


def data_dir(name: str) -> str:
    """Folder of one test data set (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False):
        out.append(tuple(_norm(None if (x is None or (not isinstance(x, (list, dict, str)) and pd.isna(x))) else x)
                         for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(sdf) -> list[tuple]:
    return rows_of(pd.DataFrame([tuple(r) for r in sdf.collect()], columns=sdf.columns))


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    df = con.execute(sql).df()
    return rows_of(df[columns])


def assert_same(spark_df, con, sql: str) -> None:
    """Compare as multisets inside DuckDB (doubles rounded to 6 decimals,
    timestamps compared in UTC)."""
    cols = spark_df.columns
    con.execute(f"CREATE OR REPLACE TEMP TABLE want AS SELECT {', '.join(cols)} FROM ({sql})")
    con.register("got_raw", spark_df.toArrow())
    types = {r[0]: r[1] for r in con.execute("DESCRIBE want").fetchall()}

    def norm(c: str) -> str:
        t = types[c]
        if t in ("DOUBLE", "FLOAT"):
            return f"round(CAST({c} AS DOUBLE), 6) AS {c}"
        if t.startswith("TIMESTAMP"):
            return f"CAST({c} AS TIMESTAMP) AS {c}"
        return f"CAST({c} AS {t}) AS {c}"

    sel = ", ".join(norm(c) for c in cols)
    con.execute(f"CREATE OR REPLACE TEMP TABLE got AS SELECT {sel} FROM got_raw")
    con.execute(f"CREATE OR REPLACE TEMP TABLE want_n AS SELECT {sel} FROM want")
    n_got = con.execute("SELECT count(*) FROM got").fetchone()[0]
    n_want = con.execute("SELECT count(*) FROM want_n").fetchone()[0]
    extra = con.execute("SELECT * FROM (SELECT * FROM got EXCEPT ALL SELECT * FROM want_n) LIMIT 5").fetchall()
    missing = con.execute("SELECT * FROM (SELECT * FROM want_n EXCEPT ALL SELECT * FROM got) LIMIT 5").fetchall()
    assert n_got == n_want and not extra and not missing, (n_got, n_want, extra, missing)
