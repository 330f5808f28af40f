"""The few steps that run as pandas code inside Spark tasks.

Spark partitions and shuffles the data; these functions only see one
group or one partition at a time. The module registers itself to be pickled
by value, so executors do not need the package installed to run them.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def ema_of_group(alpha: float):
    """Per symbol: exponential moving average of ``close_price`` over bars in
    ``open_time`` order; a null close keeps the previous value."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("open_time", kind="mergesort")
        out = np.full(len(pdf), np.nan)
        ema = None
        for i, c in enumerate(pdf["close_price"].to_numpy(dtype="float64", na_value=np.nan)):
            if not math.isnan(c):
                ema = c if ema is None else alpha * c + (1 - alpha) * ema
            if ema is not None:
                out[i] = ema
        res = pdf[["symbol", "open_time", "close_price"]].copy()
        res["ema"] = pd.Series(out, index=pdf.index).where(~np.isnan(out), None)
        return res
    return run


def pair_sums(pdf_iter):
    """Per batch of times: pairwise sufficient statistics of returns.

    Each row is one ``open_time`` with the parallel lists ``symbols`` and
    ``xs`` of its centred returns, so batches never part the returns of one
    time. They are pivoted to a times-by-symbols matrix and the Gram products
    give, for every symbol pair, the count and sums over the times where both
    have a return.
    """
    for pdf in pdf_iter:
        if pdf.empty:
            continue
        pdf = pdf.explode(["symbols", "xs"]).rename(columns={"symbols": "symbol", "xs": "x"})
        pdf["x"] = pdf["x"].astype("float64")
        m = pdf.pivot_table(index="open_time", columns="symbol", values="x", aggfunc="first")
        names = np.array(m.columns)
        x = m.to_numpy(dtype="float64")
        present = ~np.isnan(x)
        x0 = np.where(present, x, 0.0)
        p = present.astype("float64")
        n = p.T @ p
        sx = x0.T @ p
        sxx = (x0 * x0).T @ p
        sxy = x0.T @ x0
        ia, ib = np.triu_indices(len(names), k=1)
        # Symbols are emitted in byte order so that symbol_a < symbol_b.
        order = np.argsort(names.astype(str))
        names, n, sx, sxx, sxy = (names[order], n[np.ix_(order, order)],
                                  sx[np.ix_(order, order)], sxx[np.ix_(order, order)],
                                  sxy[np.ix_(order, order)])
        keep = n[ia, ib] > 0
        ia, ib = ia[keep], ib[keep]
        yield pd.DataFrame({
            "symbol_a": names[ia], "symbol_b": names[ib],
            "n": n[ia, ib].astype("int64"),
            "sx": sx[ia, ib], "sy": sx[ib, ia],
            "sxx": sxx[ia, ib], "syy": sxx[ib, ia], "sxy": sxy[ia, ib]})


def ewma_forecast(lam: float):
    """Per symbol: EWMA of daily realised variance over days in order, and
    the next day's volatility forecast."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        var = None
        for rv in pdf["rv2"].to_numpy(dtype="float64"):
            var = rv if var is None else lam * var + (1 - lam) * rv
        last = pdf["day"].iloc[-1]
        return pd.DataFrame({
            "symbol": [pdf["symbol"].iloc[0]], "last_day": [last],
            "forecast_day": [last + pd.Timedelta(days=1)],
            "days": [len(pdf)],
            "last_realized_vol": [float(np.sqrt(pdf["rv2"].iloc[-1]))],
            "forecast_vol": [float(np.sqrt(var))]})
    return run


def weights_of_days(n: int, caution: float):
    """Per day: ridge weights of ``n`` features, fitted to the sums of products of all
    earlier days. ``sums`` lists, feature by feature, its products with itself, with the
    features after it and with the target."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        products, target = np.eye(n) * caution, np.zeros(n)
        weights = []
        for sums in pdf["sums"]:
            weights.append(np.linalg.solve(products, target))
            rest = list(sums)
            for i in range(n):
                row, rest = rest[:n - i], rest[n - i:]
                products[i, i:] += row
                products[i + 1:, i] += row[1:]
                target[i] += rest.pop(0)
        return pd.DataFrame({"day": pdf["day"], "weights": weights})
    return run
