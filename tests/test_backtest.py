"""The crossover backtest against a plain loop, on made-up bars."""

import datetime as dt
import math
import random

import pytest

from tickvault.operators.backtest import backtest_crossover

START = dt.datetime(2026, 3, 2)


def plain(closes, fast, slow):
    capital = high = 1.0
    held, switches, fall, first = False, 0, 0.0, None
    for i in range(slow - 1, len(closes) - 1):
        first = first or closes[i]
        mean = lambda n: sum(closes[i + 1 - n:i + 1]) / n
        holds = math.log(mean(fast) / mean(slow)) > 0.0001
        if holds != held:
            capital, switches, held = capital * 0.999, switches + 1, holds
            fall = max(fall, 1 - capital / high)
        if held:
            capital *= closes[i + 1] / closes[i]
        high = max(high, capital)
        fall = max(fall, 1 - capital / high)
    return first and (switches, capital - 1, closes[-1] / first - 1, fall)


def test_backtest_equals_a_plain_loop(spark):
    rng = random.Random(2)
    series = {"A": [100 * math.exp(rng.gauss(0, 0.02)) for _ in range(90)], "B": [50.0] * 30, "C": [1.0 + i for i in range(12)], "D": [1.0, 2.0]}
    series["E"] = [s * 1.01 ** i for i, s in enumerate(series["A"])]
    rows = [(1000 * k + i, name, START + dt.timedelta(minutes=30 * i), c) for k, (name, own) in enumerate(series.items()) for i, c in enumerate(own)]
    rows += [(9000, "A", START + dt.timedelta(days=9), None), (9001, "A", START + dt.timedelta(days=10), 0.0), (-1, "A", START, 7.0)]
    bars = spark.createDataFrame(rows, "id long, symbol string, open_time timestamp, close_price double")
    for name in ("open_price", "high_price", "low_price", "volume"):
        bars = bars.withColumn(name, bars.close_price)
    found = {(r.symbol, r.fast, r.slow): tuple(r[3:]) for r in backtest_crossover(bars.selectExpr("*", "open_time as close_time", "1L as num_trades")).collect()}
    expected = {(s, f, n): plain(own, f, n) for s, own in series.items() for f in (3, 5, 8) for n in (10, 20, 40) if len(own) > n}
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert found[key] == pytest.approx(values, abs=1e-12), key
