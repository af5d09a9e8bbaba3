"""Helpers to compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import decimal
import math
import os

TABLES = ("crm_accounts", "crm_contacts", "crm_opportunities", "stage_dates", "crm_activities", "event_visits",
          "mkt_activities", "mkt_attributes", "activity_types")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of a DuckDB statement over the tables in `tables_dir`."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v), digits)
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    return v


def normalized_rows(rows, digits: int = 9) -> list[tuple]:
    """Rows as tuples with NULL-like values unified and floats rounded, sorted."""
    out = [tuple(_norm(v, digits) for v in rec) for rec in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def compare(spark_df, tables_dir: str, sql: str, digits: int = 9) -> tuple[bool, str]:
    """Same columns and the same multiset of rows (floats to `digits` significant digits)."""
    names, expected = duckdb_rows(tables_dir, sql)
    if list(spark_df.columns) != names:
        return False, f"columns differ: {spark_df.columns} vs {names}"
    a, b = normalized_rows(spark_df.collect(), digits), normalized_rows(expected, digits)
    if a == b:
        return True, f"{len(a)} rows equal"
    sa, sb = set(a), set(b)
    return False, (f"{len(a)} vs {len(b)} rows; only spark: {sorted(sa - sb, key=str)[:3]}; "
                   f"only duckdb: {sorted(sb - sa, key=str)[:3]}")
