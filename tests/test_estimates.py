"""Queries whose result is an estimate or a draw: checked against exact
brute-force answers computed with pandas over the same rows."""

import math
import os

import numpy as np
import pandas as pd

from tickvault.plans import market


def _first_loads(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.sort_values("id").drop_duplicates(["symbol", "trade_id"], keep="first")


def _trades(data_root, folder="sf0.01"):
    return pd.read_parquet(os.path.join(data_root, folder, "recent_trades.parquet"))


def test_trade_size_quantiles_within_rank_error(spark, data_root):
    got = market.trade_size_quantiles(spark, os.path.join(data_root, "sf0.01")).toPandas()
    t = _first_loads(_trades(data_root))
    t = t[t["qty"].notna()]
    assert len(got) == t["symbol"].nunique()
    for row in got.itertuples():
        qty = np.sort(t.loc[t["symbol"] == row.symbol, "qty"].to_numpy())
        n = len(qty)
        assert row.n == n
        for q, v in ((0.5, row.q50), (0.9, row.q90), (0.99, row.q99)):
            assert v in set(qty)
            below = np.searchsorted(qty, v, side="left")
            at_most = np.searchsorted(qty, v, side="right")
            assert below <= (q + 0.01) * n
            assert at_most >= (q - 0.01) * n


def test_distinct_trades_estimate_within_five_percent(spark, data_root):
    got = market.distinct_trades_estimate(spark, os.path.join(data_root, "sf0.01")).toPandas()
    t = _trades(data_root)
    t["day"] = t["time"].dt.tz_convert("UTC").dt.date
    exact = t.groupby(["symbol", "day"]).agg(rows=("id", "size"),
                                             distinct=("trade_id", "nunique")).reset_index()
    m = got.merge(exact, on=["symbol", "day"], how="outer", indicator=True)
    assert (m["_merge"] == "both").all()
    assert (m["rows_x"] == m["rows_y"]).all()
    assert (abs(m["distinct_trades"] - m["distinct"]) <= np.round(0.05 * m["distinct"])).all()


def test_sampled_trades_is_a_stable_bounded_sample(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    a = market.sampled_trades(spark, folder).toPandas()
    b = market.sampled_trades(spark, folder).toPandas()
    key = ["symbol", "trade_id"]
    assert a.sort_values(key).reset_index(drop=True).equals(b.sort_values(key).reset_index(drop=True))
    assert not a.duplicated(key).any()
    first = _first_loads(_trades(data_root))
    joined = a.merge(first, on=key, suffixes=("", "_src"))
    assert len(joined) == len(a)
    assert (joined["id"] == joined["id_src"]).all()
    p = 0.01
    for sym, n in first.groupby("symbol").size().items():
        k = int((a["symbol"] == sym).sum())
        sd = math.sqrt(n * p * (1 - p))
        assert n * p - 4 * sd - 1 <= k <= n * p + 4 * sd + 1


def test_ema_close_matches_recursion(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = market.ema_close(spark, folder).toPandas()
    k = pd.read_parquet(os.path.join(folder, "klines.parquet"))
    bars = k.sort_values("id").drop_duplicates(["symbol", "open_time"], keep="last")
    alpha = 2 / 21
    want = {}
    for sym, g in bars.sort_values("open_time").groupby("symbol"):
        ema = None
        for row in g.itertuples():
            if not pd.isna(row.close_price):
                ema = row.close_price if ema is None else alpha * row.close_price + (1 - alpha) * ema
            want[(sym, row.open_time.value // 1000)] = ema
    assert len(got) == len(want)
    for row in got.itertuples():
        w = want[(row.symbol, pd.Timestamp(row.open_time).tz_localize("UTC").value // 1000)]
        if w is None:
            assert pd.isna(row.ema_20)
        else:
            assert math.isclose(row.ema_20, w, rel_tol=1e-9)


def test_volatility_forecast_and_clusters_cover_symbols(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    vol = market.realized_volatility(spark, folder).toPandas()
    f = market.volatility_forecast(spark, folder).toPandas()
    assert set(f["symbol"]) == set(vol["symbol"])
    assert (f["forecast_vol"] >= 0).all()
    last = vol.groupby("symbol")["day"].max()
    for row in f.itertuples():
        assert row.last_day == last[row.symbol]
    c = market.symbol_clusters(spark, folder).toPandas()
    assert not c["symbol"].duplicated().any()
    assert c["cluster"].between(0, 3).all()
