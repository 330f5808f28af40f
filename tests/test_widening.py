"""Serving tables widened by fields that appear in change messages. The messages are
made up for the test."""

import json
import tempfile

from tickvault import schemas
from tickvault.plans import widening
from tickvault.sources.stores import RunTables

SPEC = schemas.LATEST_PRICES


def messages(spark, *events):
    """Messages of one topic from (op, ts_ms, after image)."""
    rows = [(schemas.topic_for(SPEC.name), 0, ts, json.dumps({"op": op, "ts_ms": ts, "after": after,
             "before": {"id": after["id"]}} if op != "d" else {"op": op, "ts_ms": ts, "before": after}).encode())
            for op, ts, after in events]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")


def fields(serving):
    return {r.field: (r.type, r.rows) for r in widening.added_fields(serving, SPEC).collect()}


def test_new_fields_become_columns_that_can_widen(spark):
    serving = RunTables(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    first = messages(
        spark, ("c", 1, {"id": 1, "symbol": "A", "price": "2", "time": 5, "lot": 7, "Price": True, "op": "x", "none": None}),
        ("c", 2, {"id": 2, "symbol": "B", "price": "3", "time": 6, "gone": 1}), ("c", 3, {"id": 3, "gone": 1}),
        ("u", 4, {"id": 2, "symbol": "B", "price": "4", "time": 6, "big": 2 ** 63, "list": [1, {"a": None}]}),
        ("d", 5, {"id": 3}))
    assert widening.apply_with_fields(first, serving, SPEC, "1") == 3
    assert fields(serving) == {"lot": ("bigint", 1), "Price": ("boolean", 1), "op": ("string", 1), "none": ("string", 0),
                               "big": ("double", 1), "list": ("string", 1)}
    table = widening.widened_table(serving, SPEC)
    assert table.columns == ["id", "symbol", "price", "time", "op", "ts_ms", "Price_", "big", "list", "lot", "none", "op_"]
    assert [tuple(r) for r in table.orderBy("id").collect()] == [
        (1, "A", "2", 5, "c", 1, True, None, None, 7, None, "x"),
        (2, "B", "4", 6, "u", 4, None, 2.0 ** 63, '[1,{"a":null}]', None, None, None)]

    # The same log again, and an event that is older than what the table holds.
    assert widening.apply_with_fields(first, serving, SPEC, "2") == 0
    assert widening.apply_with_fields(messages(spark, ("u", 3, {"id": 2, "late": 1})), serving, SPEC, "3") == 0

    # Whole numbers become fractions, then text; the first value stays.
    for run, value, kind, seen in (("4", 0.5, "double", [7.0, 0.5]), ("5", "many", "string", ["7", "many"])):
        widening.apply_with_fields(messages(spark, ("u", int(run) * 10, {"id": 2, "lot": value})), serving, SPEC, run)
        assert fields(serving)["lot"] == (kind, 2)
        assert [r.lot for r in widening.widened_table(serving, SPEC).orderBy("id").collect()] == seen
