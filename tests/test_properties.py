"""Properties that hold whatever the data: results do not depend on the
number of shuffle partitions, and candlestick counts add up to the trades."""

import os

import pytest

from compare import diff_rows, spark_rows
from tickvault.plans import changes, market


@pytest.mark.parametrize("job", [market.ohlcv_bars, market.trade_bursts, market.trade_side,
                                 market.large_trades, changes.apply_changes,
                                 changes.row_history, market.reconcile_ticker])
def test_partitioning_changes_no_result(spark, data_root, job):
    folder = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = spark_rows(job(spark, folder))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = spark_rows(job(spark, folder))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert diff_rows(one, many) is None


def test_bar_counts_add_up_to_trades(spark, data_root):
    folder = os.path.join(data_root, "odd")
    bars = market.ohlcv_bars(spark, folder).groupBy("symbol").sum("num_trades").collect()
    first = market.dedupe_trades(spark, folder).where("price is not null and qty is not null")
    counts = {r.symbol: r["count"] for r in first.groupBy("symbol").count().collect()}
    assert {r.symbol: r["sum(num_trades)"] for r in bars} == counts
