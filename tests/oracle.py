"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("ratings", "movies", "panel_ratings", "rating_lines", "movie_lines")


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, rel.fetchall()


def _plain(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def _order(row: tuple) -> tuple:
    """Exact values first, so that rounding in the others can't change the order of unlike rows."""
    whole = [v if not isinstance(v, float) or v == int(v) else None for v in row]
    key = lambda v: (v is not None, str(type(v)), v if v is not None else 0)
    return tuple(map(key, whole)), tuple(map(key, row))


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_same, a, b))
    return a == b


def assert_same(df, sql: str, data_dir: str) -> None:
    """Spark ``df`` and DuckDB ``sql`` give the same rows, repeats counted, and column names."""
    cols, expected = duck_rows(sql, data_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = [_plain(tuple(r)) for r in df.collect()]
    want = [_plain(row) for row in expected]
    exact, rounded = Counter(got) - Counter(want), Counter(want) - Counter(got)
    assert len(got) == len(want), (len(got), len(want), list(exact)[:5], list(rounded)[:5])
    # What is left differs in the last digits at most.
    left, right = sorted(exact.elements(), key=_order), sorted(rounded.elements(), key=_order)
    unlike = [(a, b) for a, b in zip(left, right) if not _same(a, b)]
    assert not unlike, (len(unlike), unlike[:5])
