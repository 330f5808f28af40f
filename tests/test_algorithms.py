"""The sliced and banded building blocks against brute force, with slices
small enough that every border case is exercised. Inputs are made up for
the tests, with ties, nulls and empty slices."""

import datetime as dt
import os
import time

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from compare import diff_rows, spark_rows
from tickvault.operators import analytics as an
from tickvault.operators import asof
from tickvault.operators import changes as ch
from tickvault.operators import quality as qa
from tickvault.operators.sequences import integer_gaps
from tickvault.plans import changes as change_jobs
from tickvault.plans import market

RNG = np.random.default_rng(7)
EPOCH = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def test_integer_gaps_across_chunks(spark):
    rows = [(g, int(v)) for g in ("a", "b") for v in
            set(RNG.integers(0, 400, 150).tolist())]
    df = spark.createDataFrame(rows, "g string, v bigint")
    got = spark_rows(integer_gaps(df, ["g"], "v", chunk_width=7))
    want = []
    for g in ("a", "b"):
        vs = sorted(v for gg, v in rows if gg == g)
        want += [(g, a + 1, b - 1, b - a - 1) for a, b in zip(vs, vs[1:]) if b - a > 1]
    assert diff_rows(got, want) is None


def test_asof_join_across_slices(spark):
    left = [(i, s, EPOCH + dt.timedelta(seconds=int(t)))
            for i, (s, t) in enumerate(zip(RNG.choice(["x", "y"], 300),
                                           RNG.integers(0, 3600, 300)))]
    right = [(s, int(k), EPOCH + dt.timedelta(seconds=int(t)), float(k))
             for k, (s, t) in enumerate(zip(RNG.choice(["x", "y"], 80),
                                            RNG.integers(0, 3600, 80)))]
    right += [("x", 1000 + k, right[0][2], float(k)) for k in range(3)]  # ties in time
    L = spark.createDataFrame(left, "id bigint, symbol string, time timestamp")
    R = spark.createDataFrame(right, "symbol string, rid bigint, rtime timestamp, val double")
    j = asof.asof_join(L, R, ["symbol"], "time", "rtime", "rid", ["rid", "val"],
                       slice_us=60 * 1_000_000)
    got = spark_rows(j.select("id", "match.rid", "match.val"))
    want = []
    for i, s, t in left:
        cands = [r for r in right if r[0] == s and r[2] <= t]
        best = max(cands, key=lambda r: (r[2], r[1])) if cands else None
        want.append((i, best[1] if best else None, best[3] if best else None))
    assert diff_rows(got, want) is None


TICKER = "id bigint, symbol string, open_time timestamp, close_time timestamp, " \
         "count bigint, volume double, last_price double"


def test_reconciled_tickers_across_slices(spark):
    rng = np.random.default_rng(11)
    trades = [(k, s, k, float(k), float(q), EPOCH + dt.timedelta(seconds=int(t)))
              for k, (s, q, t) in enumerate(zip(rng.choice(["x", "y"], 200), rng.integers(1, 9, 200),
                                                rng.integers(0, 180, 200) * 10))]
    ticker = [(i, s, EPOCH + dt.timedelta(seconds=int(o)), EPOCH + dt.timedelta(seconds=int(o + w)),
               1, 2.0, 3.0)
              for i, (s, o, w) in enumerate(zip(rng.choice(["x", "y", "z"], 300),
                                                rng.integers(-20, 190, 300) * 10,
                                                rng.integers(-5, 60, 300) * 10))]
    T = spark.createDataFrame(trades, "id bigint, symbol string, trade_id bigint, price double, "
                                      "qty double, time timestamp")
    got = spark_rows(qa.reconcile_ticker(spark.createDataFrame(ticker, TICKER), T,
                                         slice_us=60 * 1_000_000))
    want = []
    for i, s, o, c, *_ in ticker:
        own = sorted((r[5], r[2], r[3], r[4]) for r in trades if r[1] == s and o < r[5] <= c)
        want.append((i, s, 1, len(own), 2.0, sum(r[3] for r in own) if own else None,
                     3.0, own[-1][2] if own else None))
    assert diff_rows(got, want) is None


def test_reconciled_ticker_of_a_busy_hour_takes_linear_time(spark):
    n = 200_000
    T = spark.range(n).selectExpr("id", "'x' as symbol", "id as trade_id", "double(id) as price",
                                  "1d as qty", f"timestamp_micros({int(EPOCH.timestamp())}000000"
                                               " + 1 + id * 10000) as time")
    ticker = [(1, "x", EPOCH + dt.timedelta(minutes=10), EPOCH + dt.timedelta(days=1), 1, 2.0, 3.0)]
    start = time.monotonic()
    [row] = qa.reconcile_ticker(spark.createDataFrame(ticker, TICKER), T).collect()
    assert time.monotonic() - start < 60
    assert (row.computed_count, row.computed_volume, row.computed_last) == (140_000, 140_000.0, n - 1)


def test_banded_ranks_are_exact(spark):
    vals = np.round(RNG.lognormal(0, 1, 6000), 2)  # many ties
    vals[:50] = np.nan
    rows = [("g", None if np.isnan(v) else float(v)) for v in vals]
    rows += [("h", float(v)) for v in range(5)]
    df = spark.createDataFrame(rows, "g string, v double")
    for q in (0.5, 0.9, 0.99):
        r = an.value_at_ranks(df, ["g"], "v", {"x": F.ceil(F.col("n") * q)}, around=q,
                              accuracy=200)
        got = {row.g: (row.n, row.x) for row in r.collect()}
        for g in ("g", "h"):
            v = np.sort([x for gg, x in rows if gg == g and x is not None])
            k = int(np.ceil(len(v) * q))
            assert got[g] == (len(v), v[k - 1])


def test_row_history_with_small_chunks(spark, data_root):
    folder = os.path.join(data_root, "odd")
    msgs = spark.read.parquet(os.path.join(folder, "change_messages.parquet"))
    small = spark_rows(ch.row_history(msgs, chunk_ms=60_000))
    assert diff_rows(small, spark_rows(change_jobs.row_history(spark, folder))) is None


def test_trade_bursts_with_small_slices(spark, data_root):
    folder = os.path.join(data_root, "odd")
    trades = spark.read.parquet(os.path.join(folder, "recent_trades.parquet"))
    small = spark_rows(an.trade_bursts(trades, slice_us=30 * 1_000_000))
    assert diff_rows(small, spark_rows(market.trade_bursts(spark, folder))) is None


def test_brute_force_trade_bursts_on_made_up_trades(spark):
    times = np.sort(RNG.integers(0, 4 * 3600, 400))
    rows = [(int(i), "s", int(i), 1.0, None if i % 7 == 0 else 1.0,
             EPOCH + dt.timedelta(seconds=int(t))) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "id bigint, symbol string, trade_id bigint, "
                                     "price double, qty double, time timestamp")
    got = spark_rows(an.trade_bursts(df, slice_us=600 * 1_000_000))
    pdf = pd.DataFrame(rows, columns=["id", "symbol", "trade_id", "price", "qty", "time"])
    start = pdf["time"].diff().dt.total_seconds().fillna(1e9) > 60
    pdf["b"] = start.cumsum()
    want = [("s", g["time"].min(), g["time"].max(), len(g), float(g["qty"].fillna(0).sum()))
            for _, g in pdf.groupby("b")]
    from compare import _canon
    assert diff_rows(got, [tuple(_canon(x) for x in w) for w in want]) is None
