"""Comparing a Spark result with a DuckDB result, row multiset against row
multiset, with a relative tolerance for floating-point values."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd

TABLES = ("symbols", "raw_responses", "recent_trades", "order_book", "klines", "daily_ticker",
          "latest_prices", "change_messages", "served_trades", "mirror_trades")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v, dict_is_struct: bool = False):
    """A comparable, hashable form of one value. Spark returns maps as
    dicts; DuckDB returns structs as dicts and maps as key/value lists."""
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, Decimal):
        return float(v)
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return ("ts", int(v.value // 1000))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", int((v - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1)))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, np.datetime64):
        return _canon(pd.Timestamp(v))
    if isinstance(v, dict):
        if set(v) == {"key", "value"} and isinstance(v["key"], (list, np.ndarray)):
            v = dict(zip(list(v["key"]), list(v["value"])))
        elif dict_is_struct:
            return tuple(_canon(x, dict_is_struct) for x in v.values())
        return ("map", tuple(sorted((str(k), _canon(x, dict_is_struct)) for k, x in v.items())))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_canon(x, dict_is_struct) for x in v)
    if hasattr(v, "asDict"):
        return ("struct", tuple(_canon(x) for x in v))
    if isinstance(v, bytes):
        return v.decode("utf-8", errors="replace")
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_canon(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    structs = [not str(d[1]).upper().startswith("MAP") for d in rel.description]
    return cols, [tuple(_canon(x, dict_is_struct=st) for x, st in zip(r, structs))
                  for r in rel.fetchall()]


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
        return False
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple(("~", "") if v is None else (type(v).__name__, repr(round(v, 6)) if
                                                  isinstance(v, float) else repr(v)) for v in row)


def diff_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9, show: int = 5) -> str | None:
    """None when the multisets agree within tolerance, else a description."""
    if len(got) != len(want):
        extra = set(map(_key, got)) - set(map(_key, want))
        missing = set(map(_key, want)) - set(map(_key, got))
        return (f"row count {len(got)} != {len(want)}; extra e.g. {list(extra)[:show]}; "
                f"missing e.g. {list(missing)[:show]}")
    g = sorted(got, key=_key)
    w = sorted(want, key=_key)
    bad = [(a, b) for a, b in zip(g, w) if not _close(a, b, rel)]
    if bad:
        return f"{len(bad)} rows differ, e.g. {bad[:show]}"
    return None
