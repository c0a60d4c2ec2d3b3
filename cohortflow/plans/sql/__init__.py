"""DuckDB SQL stating the expected rows of jobs whose result SQL can express.

Each ``NAME.sql`` file reads the input tables as views named after them and
returns the rows of job ``NAME``. They are independent statements of the
same rules the Spark jobs implement, used to check them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
