"""Small hand-built inputs with known answers, including odd rows.

The payloads and envelopes below are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickvault import schemas
from tickvault.operators import changes as ch
from tickvault.operators import feeds as fd
from tickvault.operators import sync as sy
from tickvault.operators import trades as tr

UTC = dt.timezone.utc
FETCHED = dt.datetime(2024, 1, 2, tzinfo=UTC)


def _raw(spark, rows):
    return spark.createDataFrame(
        [(i, feed, sym, status, body, FETCHED) for i, (feed, sym, status, body) in enumerate(rows)],
        "response_id bigint, feed string, symbol string, status int, body string, "
        "fetched_at timestamp")


def test_feed_payloads(spark):
    raw = _raw(spark, [
        ("depth", "AAA", 200, '{"lastUpdateId":7,"bids":[["100.5","2"],["100.0","1"]],"asks":[["101.0","3"]]}'),
        ("depth", "AAA", 200, '{"lastUpdateId":8,"bids":[],"asks":[["x","1"],["1"]]}'),
        ("trades", "AAA", 200, '[{"id":11,"price":"100.5","qty":"0.25","time":1704067200123,"extra":true},'
                               '{"id":12,"price":"NaN","qty":"1","time":1704067200124},'
                               '{"id":13,"price":"1,5","qty":"1","time":1704067200125},{"price":"1"}]'),
        ("trades", "AAA", 200, "[]"),
        ("trades", "AAA", 200, "not json"),
        ("klines", "AAA", 200, '[[1704067200000,"1.0","2.0","0.5","1.5","10.0",1704068999999,"15.0",7,"0","0","0"],'
                               '[1704067200000,"1.0","2.0"]]'),
        ("ticker", "AAA", 200, '{"symbol":"AAA","openPrice":"1.0","highPrice":"2.0","lowPrice":"0.5",'
                               '"lastPrice":"1.5","volume":"10.0","quoteVolume":"15.00","openTime":1704067200000,'
                               '"closeTime":1704153600000,"firstId":1,"lastId":7,"count":7}'),
        ("ticker", "BBB", 200, '{"symbol":"BBB","openPrice":"-","volume":"1"}'),
        ("price", "AAA", 200, '{"price":"100.50"}'),
        ("price", "AAA", 429, '{"code":-1003}'),
        ("price", "CCC", None, None),
    ])
    depth = fd.normalize(raw, "depth").orderBy("side", "price").collect()
    assert [(r.update_id, r.side, r.price, r.quantity) for r in depth] == [
        (7, "ask", 101.0, 3.0), (7, "bid", 100.0, 1.0), (7, "bid", 100.5, 2.0)]
    assert {r.reason for r in fd.rejected_elements(raw, "depth").collect()} == {
        "not_numeric", "short_level"}
    trades = fd.normalize(raw, "trades").collect()
    assert [(r.trade_id, r.price, r.qty) for r in trades] == [(11, 100.5, 0.25)]
    assert trades[0].time == dt.datetime(2024, 1, 1, 0, 0, 0, 123000)
    rej = sorted(r.reason for r in fd.rejected_elements(raw, "trades").collect())
    assert rej == ["invalid_body", "missing_key", "not_numeric", "not_numeric"]
    bars = fd.normalize(raw, "klines").collect()
    assert len(bars) == 1 and bars[0].num_trades == 7 and bars[0].close_price == 1.5
    ticker = fd.normalize(raw, "ticker").collect()
    assert len(ticker) == 1 and ticker[0].quote_volume == "15.00" and ticker[0]["count"] == 7
    prices = fd.normalize(raw, "price").collect()
    assert [(r.symbol, r.price) for r in prices] == [("AAA", 100.5)]
    failed = fd.failed_responses(raw).collect()
    assert sorted((r.symbol, r.status) for r in failed) == [("AAA", 429), ("CCC", None)]


ENVELOPES = [
    # (value, expected inserted-row count)
    ('{"before":null,"after":{"id":1,"symbol":"AAA","trade_id":11,"price":100.5,"qty":0.25,'
     '"time":1704067200123},"source":{"lsn":5},"op":"c","ts_ms":1704067200200,"transaction":null}', 1),
    ('{"before":{"id":1},"after":{"id":1,"price":101.0},"op":"u"}', 0),
    ('{"before":{"id":1},"after":null,"op":"d"}', 0),
    ('{"after":{"id":2},"op":"r"}', 0),
    ('{"after":null,"op":"c"}', 0),
    ('{"after":{},"op":"c"}', 1),
    ('{"after":{"id":3,"price":"2.5"},"op":"c"}', 1),
    ('{"after":{"id":4,"venue":"x"},"op":"c"}', 1),
    ('{"schema":{},"payload":{"after":{"id":5},"op":"c"}}', 0),
    ('{"op":"c","after":{"id":6},"ts_ms":', 0),
    (None, 0),
]


@pytest.fixture()
def messages(spark):
    rows = [("feedsrv.market.recent_trades", 0, i, None if v is None else bytearray(v.encode()),
             dt.datetime(2024, 1, 1, tzinfo=UTC)) for i, (v, _) in enumerate(ENVELOPES)]
    return spark.createDataFrame(
        rows, "topic string, partition int, offset bigint, value binary, timestamp timestamp")


def test_inserted_rows_and_reasons(messages):
    ins = ch.inserted_rows(messages, schemas.RECENT_TRADES).collect()
    assert len(ins) == sum(n for _, n in ENVELOPES)
    first = [r for r in ins if r.id == 1][0]
    assert first.source == "{}" and first.transaction is None and first.price == 100.5
    quoted = [r for r in ins if r.id == 3][0]
    assert quoted.price is None
    reasons = {r.offset: r.reason for r in ch.quarantine_changes(messages).collect()}
    assert reasons == {6: "mistyped", 8: "no_op", 9: "malformed", 10: "tombstone"}
    decoded = {r.offset: r for r in ch.decode_changes(messages).collect()}
    assert decoded[6].corrupt and decoded[9].corrupt and not decoded[8].corrupt
    assert decoded[10].op is None and decoded[10].corrupt is False
    assert decoded[8].has_after is False and decoded[8].op is None


def test_apply_changes_folds_deletes(spark, messages):
    state = {r.id: r for r in ch.apply_changes(messages).collect()}
    # Key 1: the update and delete carry no ts_ms, so they order before the
    # insert that has one, and the insert wins.
    assert state[1].op == "c" and state[1].price == 100.5
    assert state[2].op == "r"
    assert state[3].price is None and set(state) == {1, 2, 3, 4}


def test_ticker_text_fields_keep_stream_format(spark):
    v = ('{"after":{"id":9,"symbol":"AAA","last_price":0.00001,"quote_volume":46.971,'
         '"open_price":1},"op":"c"}')
    msgs = spark.createDataFrame([("feedsrv.market.daily_ticker", 0, 0, bytearray(v.encode()))],
                                 "topic string, partition int, offset bigint, value binary")
    r = ch.inserted_rows(msgs, schemas.DAILY_TICKER).collect()[0]
    assert r.last_price == "1.0E-5" and r.quote_volume == "46.971" and r.open_price == 1.0


def test_capture_then_apply_round_trip(spark):
    cols = "id bigint, symbol string, trade_id bigint, price double, qty double, time bigint"
    old = spark.createDataFrame([(1, "A", 1, 1.0, 1.0, 1), (2, "A", 2, None, 1.0, 2),
                                 (3, "A", 3, 3.0, 1.0, 3)], cols)
    new = spark.createDataFrame([(2, "A", 2, None, 1.0, 2), (3, "A", 3, 3.5, 1.0, 3),
                                 (4, "B", 4, 4.0, 2.0, 4)], cols)
    image = ["id", "symbol", "trade_id", "price", "qty", "time"]
    env = ch.capture_changes(old, new, "id", image, 99)
    ops = {r.id: r.op for r in env.collect()}
    assert ops == {1: "d", 3: "u", 4: "c"}
    applied = (old.join(env.select("id", "op", "after"), "id", "full_outer")
               .where(F.coalesce(F.col("op"), F.lit("keep")) != "d")
               .select(*[F.coalesce(F.col(f"after.{c}"), F.col(c)).alias(c) if c != "id"
                         else F.col("id") for c in image]))
    assert sorted(map(tuple, applied.collect())) == sorted(map(tuple, new.collect()))


def test_insert_absent_rerun_adds_nothing(spark):
    cols = ("id bigint, symbol string, trade_id bigint, price double, qty double, time bigint, "
            "source string, op string, ts_ms bigint, transaction string")
    src = spark.createDataFrame([(1, "A", 1, 1.0, 1.0, 1, "{}", "c", 5, None),
                                 (1, "A", 9, 1.0, 1.0, 1, "{}", "c", 4, None),
                                 (None, "A", 2, 1.0, 1.0, 1, "{}", "c", 4, None),
                                 (3, "A", 3, 0.0, 1.0, 1, "{}", "c", 4, None)], cols)
    tgt = spark.createDataFrame([(3, "A", 3, 9.0, 1.0, 1, "{}", "c", 1, None)], cols)
    ins = sy.insert_absent(src, tgt).collect()
    assert [(r.id, r.trade_id) for r in ins] == [(1, 9)]
    after = sy.sync_result(src, tgt)
    assert sy.insert_absent(src, after).count() == 0
    c = sy.sync_counts(src, tgt, "t").collect()[0]
    assert (c.read, c.inserted, c.skipped, c.rejected) == (4, 1, 1, 2)


def test_bars_respect_trade_order_ties(spark):
    t0 = dt.datetime(2024, 1, 1, 0, 0, tzinfo=UTC)
    rows = [(1, "A", 5, 10.0, 1.0, t0), (2, "A", 4, 11.0, 1.0, t0),
            (3, "A", 4, 99.0, 1.0, t0),  # a later load of trade 4 is ignored
            (4, "A", 6, 0.0, 2.0, t0 + dt.timedelta(minutes=29)),
            (5, "A", 7, None, 1.0, t0 + dt.timedelta(minutes=30))]
    trades = spark.createDataFrame(rows, "id bigint, symbol string, trade_id bigint, "
                                         "price double, qty double, time timestamp")
    bars = tr.ohlcv_bars(trades).collect()
    assert len(bars) == 1
    b = bars[0]
    assert (b.open_price, b.high_price, b.low_price, b.close_price, b.volume, b.num_trades) == (
        11.0, 11.0, 0.0, 0.0, 4.0, 3)
