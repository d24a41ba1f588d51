"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "segments",
    "label_edits",
    "saved_labels",
    "row_submissions",
    "label_imports",
    "annotators",
    "project_settings",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql):
    rel = con.sql(sql)
    return [tuple(norm(x) for x in r) for r in rel.fetchall()], rel.columns


def diff(df, con, sql, limit=5):
    """Empty string when equal as multisets of rows; otherwise a short report."""
    got = Counter(spark_rows(df))
    want_rows, cols = duck_rows(con, sql)
    want = Counter(want_rows)
    problems = []
    if list(df.columns) != list(cols):
        problems.append(f"columns {df.columns} != {cols}")
    if got != want:
        extra = list((got - want).elements())[:limit]
        missing = list((want - got).elements())[:limit]
        problems.append(
            f"rows spark={sum(got.values())} duckdb={sum(want.values())}; "
            f"only in spark: {extra}; only in duckdb: {missing}"
        )
    return "\n".join(problems)


def highlighted(text, words, color):
    """Walk the text from left to right; at each place the first listed word that fits is marked."""
    listed = [w.strip() for w in words if w.strip()]
    out, at = "", 0
    while text and at < len(text):
        size = next((len(w) for w in listed if text[at : at + len(w)].casefold() == w.casefold()), 0)
        piece = text[at : at + max(size, 1)]
        out += f'<span style="color: {color}; font-weight: bold;">{piece}</span>' if size else piece
        at += len(piece)
    return text if text is None else out
