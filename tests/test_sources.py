"""Source and sink helpers that need no outside system."""

import os
import tempfile

from tickvault.plans import feeds
from tickvault.sources import requests as rq
from tickvault.sources.changes import kafka_options


def test_kafka_options_with_credentials():
    # Made-up credentials for the test.
    opts = kafka_options("broker:9092", ["a.b.c", "a.b.d"], username="u", password="p",
                         max_offsets_per_trigger=1000)
    assert opts["subscribe"] == "a.b.c,a.b.d"
    assert opts["kafka.security.protocol"] == "SASL_SSL"
    assert 'username="u" password="p"' in opts["kafka.sasl.jaas.config"]
    assert opts["maxOffsetsPerTrigger"] == "1000"
    assert "kafka.sasl.jaas.config" not in kafka_options("b:1", ["t"])


def test_fetch_runs_every_request_through_the_transport(spark, data_root):
    def transport(endpoint, params):
        # A made-up exchange: answers depth requests and refuses the rest.
        if endpoint.endswith("/depth"):
            return 200, '{"lastUpdateId":1,"bids":[["1","2"]],"asks":[]}'
        return 429, '{"code":-1003}'

    folder = os.path.join(data_root, "sf0.001")
    raw = feeds.fetch_with(spark, folder, transport, tasks=4).cache()
    n_symbols = spark.read.parquet(os.path.join(folder, "symbols.parquet")).count()
    assert raw.count() == 5 * n_symbols
    assert raw.where("status = 200").count() == n_symbols
    assert raw.select("response_id").distinct().count() == 5 * n_symbols
    from tickvault.operators import feeds as fd
    assert fd.normalize(raw, "depth").count() == n_symbols


def test_ingest_report_matches_normalisers_and_reruns(spark, data_root):
    import pandas as pd

    folder = os.path.join(data_root, "odd")
    report = {r.feed: r for r in feeds.ingest_snapshot(spark, folder).collect()}
    again = {r.feed: r for r in feeds.ingest_snapshot(spark, folder).collect()}
    assert report == again
    assert set(report) == {"price", "ticker", "klines", "trades", "depth"}
    raw = pd.read_parquet(os.path.join(folder, "raw_responses.parquet")).drop_duplicates(
        "response_id")
    for feed, job in (("price", feeds.normalize_prices), ("ticker", feeds.normalize_ticker),
                      ("klines", feeds.normalize_klines), ("trades", feeds.normalize_trades),
                      ("depth", feeds.normalize_depth)):
        r = report[feed]
        sub = raw[raw["feed"] == feed]
        assert r.responses == len(sub)
        assert r.failed == int((sub["status"] != 200).sum())
        assert r.rows_written == job(spark, folder).count()


def test_a_failing_feed_does_not_stop_the_others(spark, data_root, monkeypatch):
    from tickvault.operators import feeds as fd

    def broken(raw, distinct=False):
        raise ValueError("klines parser broke")  # made up for the test

    monkeypatch.setitem(fd.ELEMENTS, "klines", broken)
    folder = os.path.join(data_root, "sf0.001")
    raw = spark.read.parquet(os.path.join(folder, "raw_responses.parquet"))
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "load")
    try:
        feeds.ingest(raw, out)
        raise AssertionError("the failing feed must be reported")
    except RuntimeError as err:
        assert "klines" in str(err)
    for table in ("latest_prices", "daily_ticker", "recent_trades", "order_book"):
        assert os.path.isdir(os.path.join(out, table))
    assert not os.path.exists(os.path.join(out, "klines"))
