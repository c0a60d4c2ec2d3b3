"""Compare Spark results with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb

TABLES = ["segment_snapshots", "entities", "activity_log", "path_extracts", "segment_catalog",
          "recode_rules", "hidden_links"]


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def compare(spark_rows, duck_rows, rel=1e-9, abs_tol=1e-9) -> list[str]:
    """Multiset comparison with a float tolerance; returns problems found."""
    a = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_key)
    b = sorted([tuple(_norm(v) for v in r) for r in duck_rows], key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} vs {len(b)}")
    for x, y in zip(a, b):
        if len(x) != len(y):
            problems.append(f"width {x} vs {y}")
            break
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, (float, int)) and v is not None:
                if not math.isclose(u, float(v), rel_tol=rel, abs_tol=abs_tol):
                    problems.append(f"{x} vs {y}")
                    break
            elif u != v:
                problems.append(f"{x} vs {y}")
                break
        if len(problems) > 5:
            break
    return problems
