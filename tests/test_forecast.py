"""Direction forecasts: no look ahead, an error near or below that of one half, and
something learned where there is something to learn."""

import datetime as dt
import os
import random

import numpy as np
import pytest

from pyspark.sql import functions as F

from tickvault.operators import forecast, pandas_steps
from tickvault.plans import market

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
SCHEMA = "id long, symbol string, open_time timestamp, close_price double"


def bars(spark, series):
    """Made-up half-hour bars."""
    rows = [(1000 * k + i, name, START + dt.timedelta(minutes=30 * i), c)
            for k, (name, closes) in enumerate(series.items()) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, SCHEMA)


def test_later_bars_change_no_forecast(spark, data_root):
    klines = spark.read.parquet(os.path.join(data_root, "sf0.1", "klines.parquet"))
    everything = {(r.symbol, r.open_time): r for r in forecast.direction_forecast(klines, market.FORECAST_SINCE).collect()}
    cut = F.lit("2026-03-08 07:00:00+00:00").cast("timestamp")
    changed = klines.where(F.col("open_time") <= cut).unionByName(
        klines.where((F.col("open_time") > cut) & (F.col("id") % 3 == 0)).withColumn("close_price", F.lit(1.0)))
    some = [r for r in forecast.direction_forecast(changed, market.FORECAST_SINCE).where(F.col("open_time") <= cut).collect()]
    assert len(some) > 100
    assert all(r.up_probability == everything[r.symbol, r.open_time].up_probability for r in some
               if (r.symbol, r.open_time) in everything)
    if len(everything) >= 1000:
        assert np.mean([(r.up_probability - r.up) ** 2 for r in everything.values()]) <= 0.26


def test_learns_that_moves_reverse(spark):
    rng = random.Random(4)
    # Each close lies at random around a fixed level, so a rise is mostly followed by a fall.
    noisy = {f"S{k}": [100 + rng.gauss(0, 1) for _ in range(300)] for k in range(8)}
    found = forecast.direction_forecast(bars(spark, noisy), "2026-03-04 00:00:00+00:00")
    errors = forecast.forecast_errors(found).collect()
    assert len(errors) == 5 and all(e.squared_error < 0.22 < e.error_of_half for e in errors)


def test_odd_bars_get_forecasts(spark):
    klines = bars(spark, {"flat": [5.0] * 4, "zero": [0.0, 0.0, 1.0, -1.0], "holes": [1.0, None, 2.0, 3.0], "one": [9.0]})
    klines = klines.union(spark.createDataFrame([(-1, "flat", START, 99.0)], SCHEMA))
    found = {(r.symbol, (r.open_time.astimezone(dt.timezone.utc) - START).seconds // 1800): (r.up, r.up_probability)
             for r in forecast.direction_forecast(klines, "2026-03-02 00:00:00+00:00").collect()}
    assert found == {("flat", 0): (False, 0.5), ("flat", 1): (False, 0.5), ("flat", 2): (False, 0.5), ("zero", 0): (False, 0.5),
                     ("zero", 1): (True, 0.5), ("zero", 2): (False, 0.5), ("holes", 2): (True, 0.5)}
    assert forecast.direction_forecast(klines.limit(0), "2026-03-02 00:00:00+00:00").count() == 0


def test_weights_equal_ridge_regression():
    import pandas as pd
    rng = np.random.default_rng(1)
    x, y = rng.normal(size=(3, 40, 3)), rng.normal(size=(3, 40))
    sums = [[float(a) for i in range(3) for a in [*(d[:, i] @ d[:, i:]), d[:, i] @ t]] for d, t in zip(x, y)]
    found = pandas_steps.weights_of_days(3, 7.0)(pd.DataFrame({"day": [2, 0, 1], "sums": [sums[2], sums[0], sums[1]]}))
    for day, weights in zip(found["day"], found["weights"]):
        seen, target = x[:day].reshape(-1, 3), y[:day].reshape(-1)
        assert weights == pytest.approx(np.linalg.solve(seen.T @ seen + 7 * np.eye(3), seen.T @ target))
