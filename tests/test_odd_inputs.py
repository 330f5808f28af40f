"""Inputs that one odd value must not spoil. All rows are made up."""

import datetime as dt
import json
import math
from decimal import Decimal

from tickvault.operators import analytics, changes, feeds, klines, trades

START = dt.datetime(2026, 3, 2)


def bars(spark, symbols, n):
    rows = [(s * n + i, f"S{s:02d}", START + dt.timedelta(minutes=30 * i), 100 + 5 * math.sin(i * (s + 1)))
            for s in range(symbols) for i in range(n)]
    return spark.createDataFrame(rows, "id long, symbol string, open_time timestamp, close_price double").selectExpr(
        "*", "close_price as open_price", "close_price as high_price", "close_price as low_price", "1D as volume",
        "open_time + interval 30 minutes as close_time", "1L as num_trades")


def test_correlation_does_not_depend_on_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = analytics.return_correlation(bars(spark, 12, 80)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) == 66 and {r.n for r in found} == {79}


def test_return_looks_thirty_minutes_back(spark):
    own = bars(spark, 1, 2)
    between = own.where("id = 0").withColumn("id", own.id + 9).selectExpr(
        "id", "symbol", "open_time + interval 15 minutes as open_time", *own.columns[3:])
    found = {r.open_time: r.log_return for r in klines.bar_returns(own.union(between)).collect()}
    assert found[START + dt.timedelta(minutes=30)] is not None


def test_good_trades_survive_odd_neighbours(spark):
    body = '[5, {"id":11,"price":"100.5","qty":"0.25","time":1704067200123}, [1], null]'
    raw = spark.createDataFrame([(1, "trades", "AAA", 200, body, START)],
                                "response_id long, feed string, symbol string, status int, body string, fetched_at timestamp")
    found = feeds.trade_elements(raw).collect()
    assert len(found) == 4
    assert [r.trade_id for r in found if r.reason is None] == [11]


def test_nanosecond_capture_time_does_not_stop_the_fold(spark):
    value = '{"op":"c","ts_ms":1704067200200000000,"after":{"id":1,"symbol":"AAA","trade_id":5,"price":2.5,"qty":1,"time":1}}'
    messages = spark.createDataFrame([("feedsrv.market.recent_trades", 0, 3, bytearray(value.encode()), START)],
                                     "topic string, partition int, offset long, value binary, timestamp timestamp")
    assert [r.id for r in changes.apply_changes(messages).collect()] == [1]


TRADE = "id long, symbol string, trade_id long, price double, qty double, time timestamp"


def test_large_quantities_are_summed_exactly(spark):
    at = dt.datetime(2026, 3, 2, 1)
    cases = {"A": [(0.1, 2e9), (0.2, 3.5)], "B": [(3e9, 0.123456789)], "C": [(2e9, 2e9), (1.0, 1.0)], "D": [(0.1, 0.1)] * 3}
    rows = [(10 * s + i, name, i, p, q, at) for s, (name, own) in enumerate(cases.items()) for i, (p, q) in enumerate(own)]
    found = {r.symbol: r.quote_volume for r in trades.ticker_24h(spark.createDataFrame(rows, TRADE), "2026-03-02 02:00:00").collect()}
    exact = {name: float(sum(Decimal(repr(p)) * Decimal(repr(q)) for p, q in own)) for name, own in cases.items()}
    assert found == exact


def test_small_ticks_make_small_buckets(spark):
    at = dt.datetime(2026, 3, 2, 1)
    rows = [(i, "A", i, p, 1.0, at) for i, p in enumerate([1e-7, 1.5e-7, 2e-7, 3e-7])] + [(9, "B", 1, 0.003, 1.0, at)]
    ticks = spark.createDataFrame([("A", 1e-9), ("B", 9.999999999999999e-06), ("C", 0.0)], "symbol string, tick_size double")
    found = analytics.volume_profile(spark.createDataFrame(rows, TRADE), ticks).collect()
    assert {(r.symbol, r.bucket_low, r.trades) for r in found} == {("A", 1e-7, 2), ("A", 2e-7, 1), ("A", 3e-7, 1), ("B", 0.003, 1)}


def test_bars_off_the_grid_are_no_rows_of_the_filled_series(spark):
    own = bars(spark, 1, 4).where("id != 1")
    off = own.where("id = 0").selectExpr("99L as id", "symbol", "open_time + interval 15 minutes as open_time", "55D as close_price", *own.columns[4:])
    found = klines.filled_bars(own.union(off)).orderBy("open_time").collect()
    assert [r.open_time for r in found] == [START + dt.timedelta(minutes=30 * i) for i in range(4)]
    assert [r.filled for r in found] == [False, True, False, False] and found[1].close_price == 55


def test_texts_that_look_like_elements_are_none(spark):
    """The bodies are broken on purpose."""
    level, trade, bar = '["1","2"]', '{"id":1,"price":"1","qty":"1","time":1}', '[1,"1","1","1","1","1",2,"1",3]'
    quoted = lambda text: json.dumps(text)
    bodies = [("depth", f'{{"lastUpdateId":1,"bids":[{level},{quoted(level)}],"asks":[]}}'), ("trades", f"[{trade},{quoted(trade)}]"),
              ("klines", f"[{bar},{quoted(bar)}]"), ("price", '{"price":"1"}'), ("price", '{"price":"1"} x'),
              ("ticker", '{"symbol":"A","lastPrice":"1"}'), ("ticker", '{"symbol":"A","lastPrice":"1"}{}')]
    raw = spark.createDataFrame([(i, feed, "A", 200, body, START) for i, (feed, body) in enumerate(bodies)],
                                "response_id long, feed string, symbol string, status int, body string, fetched_at timestamp")
    for feed in feeds.FEED_ORDER:
        assert feeds.normalize(raw, feed).count() == feeds.rejected_elements(raw, feed).count() == 1, feed
