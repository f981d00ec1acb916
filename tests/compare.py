"""Order-insensitive comparison of Spark results with DuckDB statements."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

from quotaline.sources.schemas import INPUTS
from quotaline.sources.tables import table_path


def _norm(v):
    if isinstance(v, Decimal):
        return v.quantize(Decimal("0.000000001")) if v == v else v
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time(0) else v
    if isinstance(v, float):
        return round(v, 9)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duckdb_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in (*INPUTS, "sales_quota_excel_restated", "stn_billings_changes"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    return con


def rows_of_duckdb(con, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in columns if c not in names]
    assert not missing, f"statement lacks columns {missing}"
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rel.fetchall())


def diff(spark_rows: Counter, duck_rows: Counter, limit: int = 5) -> str:
    only_s = list((spark_rows - duck_rows).elements())[:limit]
    only_d = list((duck_rows - spark_rows).elements())[:limit]
    return (
        f"spark rows {sum(spark_rows.values())}, duckdb rows {sum(duck_rows.values())}\n"
        f"only in spark: {only_s}\nonly in duckdb: {only_d}"
    )
