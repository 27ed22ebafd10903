"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "product_dump",
    "selected_products",
    "raw_products",
    "product_updates",
    "product_removals",
    "published_predictions",
    "prediction_history",
    "embeddings",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0.0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row, digits: int):
    return tuple((x is None, str(type(x)), str(x)) for x in (_norm(v, digits) for v in row))


def normalized(rows, digits: int = 6) -> list[tuple]:
    """Rows in a stable order for comparison, sorted on values rounded to ``digits`` significant digits."""
    return sorted((tuple(r) for r in rows), key=lambda r: _key(r, digits))


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return _norm(a, 15) == _norm(b, 15)


def assert_same_rows(df, sql: str, folder: str, rel: float = 1e-9):
    """Same rows as the SQL, in any order; floating values equal to a relative tolerance."""
    cols, expected = duckdb_rows(sql, folder)
    got = [tuple(r) for r in df.select(*cols).collect()]
    a, b = normalized(got), normalized(expected)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if not all(_close(u, v, rel) for u, v in zip(x, y))]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"
