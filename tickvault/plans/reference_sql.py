"""Reference SQL for the queries that plain SQL can state.

Each ``sql/<query>.sql`` file computes the result of the query of the same
name in DuckDB, over the tables registered as views under their names. The
tests compare every such query with its SQL.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def load_reference_sql() -> dict[str, str]:
    """Map from query name to its reference SQL."""
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as f:
                out[name[:-4]] = f.read()
    return out
