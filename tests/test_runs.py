"""Jobs that store their results: stopped, repeated and failing runs. The stores
"outside" are made up of folders that only the test's functions know."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tickvault import schemas
from tickvault.operators import changes as ch
from tickvault.plans import feeds, refresh, sync
from tickvault.sources.stores import OutsideTables, RunTables


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


class Outside:
    """Tables in a folder; the next write can be made to stop half-way."""

    def __init__(self, spark, schema):
        self.spark, self.schema, self.path, self.stops = spark, schema, scratch(), False
        self.tables = OutsideTables(self.read, self.write)

    def read(self, table):
        return self.spark.read.schema(self.schema(table)).parquet(self.folder(table))

    def folder(self, table):
        path = os.path.join(self.path, table)
        os.makedirs(path, exist_ok=True)
        return path

    def write(self, rows, table):
        if self.stops:
            rows.where("id % 2 = 0").write.mode("append").parquet(self.folder(table))
            raise ConnectionError("the store went away")
        rows.write.mode("append").parquet(self.folder(table))


def ids(df):
    return sorted(r[0] for r in df.select("id").collect())


def test_rows_of_a_stopped_run_stay_invisible(spark, monkeypatch):
    tables = RunTables(spark, scratch())
    rows = spark.range(5).withColumnRenamed("id", "x")
    with monkeypatch.context() as m:
        m.setattr("tickvault.sources.stores.write_new_table", lambda *a: 1 / 0)  # stops before the ledger is written
        with pytest.raises(ZeroDivisionError):
            tables.append(tables.numbered(rows, "t"), "t", "a")
    assert tables.entries("t") == []
    assert tables.append(tables.numbered(rows, "t"), "t", "a") == 5
    assert tables.append(tables.numbered(rows, "t"), "t", "a") == 5
    again = RunTables(spark, tables.path)
    assert again.append(again.numbered(rows, "t"), "t", "b") == 5
    found = ids(again.read("t"))
    assert len(found) == len(set(found)) == 10
    assert ids(again.read("t", run="a")) == ids(tables.read("t"))


def test_a_stopped_sync_is_completed_by_repeating_it(spark, data_root):
    served = spark.read.parquet(os.path.join(data_root, "odd", "served_trades.parquet"))
    odd = served.limit(1).withColumn("id", F.lit(None).cast("long"))
    sources = {"recent_trades": served.union(odd)}
    outside = Outside(spark, lambda table: served.schema)
    rejects = RunTables(spark, scratch())
    run = lambda name: sync.run_sync(sources.__getitem__, ["recent_trades", "no_such_table"], outside.tables, rejects, name)
    outside.stops = True
    first, missing = run("1")
    assert "the store went away" in first["error"] and "KeyError" in missing["error"]
    half = len(ids(outside.read("recent_trades")))
    outside.stops = False
    report = run("1")[0]
    assert report["error"] is None and report["inserted"] == report["read"] - report["skipped"] - report["rejected"]
    wanted = served.where("id is not null").select("id").distinct().count()
    assert 0 < half < wanted and len(ids(outside.read("recent_trades"))) == wanted
    assert run("2")[0]["inserted"] == 0
    reasons = rejects.read("recent_trades_rejects", run="1")
    assert reasons.where("reason = 'null_key'").count() == 1 and reasons.count() == report["rejected"]


def test_incremental_ingest_loads_each_response_once(spark, data_root):
    folder = os.path.join(data_root, "odd")
    raw = spark.read.parquet(os.path.join(folder, "raw_responses.parquet"))
    tables = RunTables(spark, scratch())
    first = feeds.ingest_incremental(raw.where("response_id % 2 = 0"), tables, "1")
    second = feeds.ingest_incremental(raw, tables, "2")
    third = feeds.ingest_incremental(raw, tables, "3")
    assert all(r["responses"] == r["rows_added"] == 0 for r in third)
    assert sum(r["responses"] for r in first + second) == raw.select("response_id").distinct().count()
    for table, job in (("recent_trades", feeds.normalize_trades), ("order_book", feeds.normalize_depth), ("klines", feeds.normalize_klines)):
        landed = tables.read(table)
        assert landed.count() == job(spark, folder).count() == landed.select("id").distinct().count()


def test_two_incremental_loads_add_up_to_one(spark, data_root):
    folder = os.path.join(data_root, "odd")
    whole = {r.feed: r[1:] for r in feeds.ingest_snapshot(spark, folder).collect()}
    parts = feeds.incremental_report(spark, folder).groupBy("feed").sum("responses", "failed", "rows_added", "rows_rejected")
    assert {r[0]: r[1:] for r in parts.collect()} == whole


def test_refresh_stopped_at_any_stage_loses_and_doubles_nothing(spark, data_root, monkeypatch):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "raw_responses.parquet"))
    extracted = RunTables(spark, scratch())
    serving, mirrors = (Outside(spark, lambda t: schemas.TABLES[t].serving_type()) for _ in range(2))
    run = lambda: {r["table_name"]: r for r in refresh.refresh_mirrors(raw, extracted, serving.tables, mirrors.tables, "1")}
    with monkeypatch.context() as m:
        m.setitem(feeds.fd.ELEMENTS, "klines", lambda raw, distinct: 1 / 0)
        serving.stops = True
        assert all(r["error"] for r in run().values())
    serving.stops, mirrors.stops = False, True
    assert all("the store went away" in r["error"] for r in run().values())
    mirrors.stops = False
    for table, r in run().items():
        n = extracted.read(table).count()
        assert r["error"] is None and r["extracted"] == r["captured"] == r["served"] == r["inserted"] + r["skipped"] == n
        for store in (serving, mirrors):
            assert ids(store.read(table)) == ids(extracted.read(table))
    # The texts and times that the change stream carries are those of the rows.
    rows = extracted.read("recent_trades").select("id", "symbol", "trade_id", "price", "qty", F.unix_millis("time"))
    assert sorted(rows.collect()) == sorted(mirrors.read("recent_trades").select("id", "symbol", "trade_id", "price", "qty", "time").collect())


def message(topic, offset, value):
    return (f"feedsrv.market.{topic}", 0, offset, None if value is None else bytearray(
        (value if isinstance(value, str) else json.dumps(value)).encode()), None)


def messages_of(spark, *rows):
    return spark.createDataFrame([message(*r) for r in rows], "topic string, partition int, offset long, value binary, timestamp timestamp")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repaired_tables_equal_their_source(spark, data_root, folder):
    messages = spark.read.parquet(os.path.join(data_root, folder, "change_messages.parquet"))
    serving = RunTables(spark, scratch())
    for spec in schemas.FEED_TABLES:
        refresh.load_inserts(messages, serving, spec, "inserts")
        before = {r.id: r for r in refresh.current_rows(serving, spec).collect()}
        true = {r.id: r for r in ch.apply_changes(messages, spec).collect()}
        expected = set()
        for i in before.keys() | true.keys():
            changed = [] if i not in before or i not in true else sorted(f for f in spec.image_names if before[i][f] != true[i][f])
            action = "insert" if i not in before else "delete" if i not in true else "update"
            if changed or action != "update":
                expected.add((i, action, tuple(changed)))
        found = refresh.repair_serving(messages, serving, spec, "repair").collect()
        assert {(r.id, r.action, tuple(r.changed)) for r in found} == expected and len(found) == len(expected)
        assert {r.id: r for r in refresh.current_rows(serving, spec).collect()} == true
        assert refresh.repair_serving(messages, serving, spec, "again").count() == 0


def test_replayed_messages_never_replace_newer_ones(spark):
    """All messages are made up; several are broken on purpose."""
    after = {"id": 1, "symbol": "AAA", "trade_id": 5, "price": 2.5, "qty": 1, "time": 9}
    log = messages_of(spark, ("recent_trades", 9, {"op": "u", "ts_ms": 50, "after": {**after, "price": 7}}),
                      ("recent_trades", 10, {"op": "d", "ts_ms": 50, "before": {"id": 3}}))
    wrapped = {"schema": {}, "payload": {"op": "c", "ts_ms": 3, "after": {**after, "id": 2, "price": "007.5"}}}
    bad = messages_of(
        spark, ("recent_trades", 1, {"op": "c", "ts_ms": 10, "after": {**after, "trade_id": "-5"}}),
        ("recent_trades", 2, wrapped), ("recent_trades", 3, None), ("recent_trades", 4, '{"op":"c"'),
        ("recent_trades", 5, {"op": "c", "ts_ms": 1, "after": {**after, "trade_id": "1.5"}}),
        ("recent_trades", 6, {"ts_ms": 1, "after": after}), ("recent_trades", 7, {"op": "c", "ts_ms": 1, "after": {**after, "qty": "1,5"}}),
        ("recent_trades", 8, {"op": "c", "ts_ms": 2, "after": {**after, "id": "3"}}))
    serving = RunTables(spark, scratch())
    refresh.apply_log(log, serving, "log")
    quarantined = ch.quarantine_changes(bad)
    found = {r.offset: (r.outcome, r.op, r.ts_ms, r.row_id) for r in refresh.replay(quarantined, serving, "1").collect()}
    lost = ("lost", None, None, None)
    assert found == {1: ("repaired", "c", 10, 1), 2: ("repaired", "c", 3, 2), 3: ("ignored", None, None, None),
                     4: lost, 5: lost, 6: lost, 7: lost, 8: ("repaired", "c", 2, 3)}
    state = lambda: {r.id: (r.price, r.ts_ms) for r in refresh.current_rows(serving, schemas.RECENT_TRADES).collect()}
    assert state() == {1: (7.0, 50), 2: (7.5, 3)}
    refresh.replay(quarantined, serving, "2")
    assert state() == {1: (7.0, 50), 2: (7.5, 3)}
    assert serving.read("replayed", run="1").where("outcome = 'lost' and original is not null").count() == 4


def test_only_one_json_object_is_an_envelope(spark):
    """The texts are broken on purpose."""
    good = '{"op":"c","ts_ms":1,"after":{"id":%d}}'
    texts = [good % 1, good % 2 + " trailing", good % 3 + good % 4, good % 5 + "," + good % 6, "[" + good % 7 + "]",
             '{"op":"c","op":"c","after":{"id":8}}', " " + good % 9 + "\n"]
    log = messages_of(spark, *[("recent_trades", i, t) for i, t in enumerate(texts)])
    spec = schemas.RECENT_TRADES
    assert ids(ch.inserted_rows(log, spec)) == ids(ch.apply_changes(log, spec)) == [1, 9]
    assert sorted(r.offset for r in ch.quarantine_changes(log).collect()) == [1, 2, 3, 4, 5]
    assert sorted(r.offset for r in ch.decode_changes(log).where("corrupt").collect()) == [1, 2, 3, 4, 5]
