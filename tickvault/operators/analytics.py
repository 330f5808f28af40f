"""Market analytics over trades and bars.

Exact order statistics are computed from value histograms: counts per
distinct value are combined map-side, and a cumulative count over the
distinct values finds the wanted rank. A group never has to be collected in
one place, however many trades it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions.timeutil import HALF_HOUR_US, HOUR_US, floor_time, utc_day
from tickvault.operators import klines as kl
from tickvault.operators import pandas_steps
from tickvault.operators import trades as tr
from tickvault.session import checkpoint_root


# ---------------------------------------------------------------------------
# Exact ranks from histograms


def value_at_ranks(df: DataFrame, group: list[str], value: str,
                   ranks: dict[str, Column], around: float | None = None,
                   accuracy: int = 10_000) -> DataFrame:
    """Per group, the smallest ``value`` whose cumulative count reaches each
    rank. ``ranks`` maps an output name to an expression of ``n`` (the
    group's row count). Also returns ``n``. Null values are ignored.

    Exact at any group size. When ``around`` (the ranks' fraction of ``n``)
    is given, a ``percentile_approx`` sketch, merged map-side, first brackets
    the ranks in a value band ``[lo, hi]`` whose rank error is bounded by
    ``n / accuracy``; only values inside the band are counted one by one,
    and rows below it are counted in bulk. A group's ordered scan then holds
    about ``20 n / accuracy`` rows instead of ``n``.
    """
    d = df.where(F.col(value).isNotNull())
    w_cum = (Window.partitionBy(*group).orderBy(F.col("_v").asc_nulls_first())
             .rowsBetween(Window.unboundedPreceding, 0))
    out = [F.min(F.when(F.col("_cum") >= r, F.col("_v"))).alias(name)
           for name, r in ranks.items()]
    if around is None:
        hist = d.groupBy(*group, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
        h = (hist.withColumn("n", F.sum("_c").over(Window.partitionBy(*group)))
             .withColumn("_cum", F.sum("_c").over(w_cum)))
        return h.groupBy(*group).agg(F.first("n").alias("n"), *out)
    delta = 10.0 / accuracy
    fr = [max(around - delta, 0.0), min(around + delta, 1.0)]
    stats = d.groupBy(*group).agg(F.count(F.lit(1)).alias("n"),
                                  F.percentile_approx(value, fr, accuracy).alias("_band"))
    # The upper bound is trusted only when the band spans several ranks.
    wide = F.col("n") * F.lit(delta - 1.0 / accuracy) >= 2
    stats = stats.select(*group, "n", F.col("_band")[0].alias("_lo"),
                         F.when(wide, F.col("_band")[1]).alias("_hi"))
    j = d.join(stats, group)
    below = F.col(value) < F.col("_lo")
    above = F.col("_hi").isNotNull() & (F.col(value) > F.col("_hi"))
    # Rows below the band collapse into one null-valued bucket that sorts first.
    hist = (j.where(~above)
            .groupBy(*group, "n", F.when(~below, F.col(value)).alias("_v"))
            .agg(F.count(F.lit(1)).alias("_c")))
    h = hist.withColumn("_cum", F.sum("_c").over(w_cum))
    return h.groupBy(*group).agg(F.first("n").alias("n"), *out)


def exact_median(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Per group: ``median`` (mean of the two middle values for an even count).
    Meant for time-bounded groups such as one symbol's 30-minute bucket."""
    n = F.col("n")
    r = value_at_ranks(df, group, value, {
        "_lo": F.floor((n + 1) / 2), "_hi": F.floor(n / 2) + 1})
    return r.select(*group, "n", ((F.col("_lo") + F.col("_hi")) / 2).alias("median"))


# ---------------------------------------------------------------------------
# Trade-size statistics


def trade_size_quantiles(trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of trade size per symbol.

    ``percentile_approx`` keeps a mergeable sketch per group (map-side
    partial aggregation) and returns values from the data; with
    ``accuracy = 10000`` the rank error is at most ``n / 10000``.
    """
    t = tr.first_loads(trades).where(F.col("qty").isNotNull())
    q = F.percentile_approx("qty", [0.5, 0.9, 0.99], accuracy)
    return (t.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("symbol", "n", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"),
                    F.col("_q")[2].alias("q99")))


def large_trades(trades: DataFrame, q: float = 0.99) -> DataFrame:
    """Trades at or above their symbol's nearest-rank ``q`` quantile of size."""
    t = tr.first_loads(trades).where(F.col("qty").isNotNull())
    thr = value_at_ranks(t, ["symbol"], "qty", {"threshold": F.ceil(F.col("n") * F.lit(q))},
                         around=q)
    return (t.join(thr.select("symbol", "threshold"), "symbol")
            .where(F.col("qty") >= F.col("threshold"))
            .select("symbol", "trade_id", "time", "price", "qty", "threshold"))


def distinct_trades_estimate(trades: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimate of distinct trade ids per symbol and UTC day.

    HyperLogLog++ sketches merge map-side, so repeated loads cost no shuffle
    of raw rows; ``rsd = 0.01`` keeps the estimate well within 5%.
    """
    d = trades.withColumn("day", utc_day(F.col("time")))
    return d.groupBy("symbol", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("trade_id", rsd).alias("distinct_trades"))


def sampled_trades(trades: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each trade independently with probability ``fraction``.

    The draw is a hash of ``(symbol, trade_id, seed)``, so it does not depend
    on partitioning or row order and a rerun gives the same sample.
    """
    t = tr.first_loads(trades)
    u = F.pmod(F.xxhash64("symbol", "trade_id", F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    return (t.where(u < F.lit(fraction))
            .select("id", "symbol", "trade_id", "price", "qty", "time"))


def price_anomalies(trades: DataFrame, threshold: float = 6.0,
                    width_us: int = HALF_HOUR_US) -> DataFrame:
    """Trades far from their bucket's median price by a robust (MAD) score."""
    t = (tr.first_loads(trades).where(F.col("price").isNotNull())
         .withColumn("_b", floor_time(F.col("time"), width_us)))
    med = exact_median(t, ["symbol", "_b"], "price").select("symbol", "_b", "median")
    dev = t.join(med, ["symbol", "_b"]).withColumn(
        "_dev", F.abs(F.col("price") - F.col("median")))
    mad = exact_median(dev, ["symbol", "_b"], "_dev").select(
        "symbol", "_b", F.col("median").alias("mad"))
    scored = (dev.join(mad, ["symbol", "_b"]).where(F.col("mad") != 0)
              .withColumn("score", F.col("_dev") / (F.lit(1.4826) * F.col("mad"))))
    return (scored.where(F.col("score") > threshold)
            .select("symbol", "trade_id", "time", "price", "median", "score"))


# ---------------------------------------------------------------------------
# Sessions of trading


def trade_bursts(trades: DataFrame, gap_seconds: int = 60,
                 slice_us: int = HOUR_US) -> DataFrame:
    """Bursts of trades separated by more than ``gap_seconds`` of silence.

    Trades are scanned in ``(time, trade_id)`` order inside ``(symbol,
    hour)`` slices: one window pass gives each trade its predecessor and a
    running count of burst starts. A per-slice summary supplies the last
    trade time of the previous non-empty slice (for the first trade of a
    slice) and the number of starts in earlier slices, so every trade gets
    a global burst number without any task seeing a whole symbol.
    """
    t = tr.first_loads(trades).select("symbol", "trade_id", "time", "qty")
    t = (t.withColumn("_t", F.unix_micros("time"))
         .withColumn("_slice", F.floor(F.col("_t") / F.lit(slice_us))))
    w = Window.partitionBy("symbol", "_slice").orderBy("_t", "trade_id")
    gap = F.lit(gap_seconds * 1_000_000)
    t = (t.withColumn("_prev", F.lag("_t").over(w))
         .withColumn("_head", F.row_number().over(w) == 1))
    inner_start = F.col("_prev").isNotNull() & (F.col("_t") - F.col("_prev") > gap)
    t = t.withColumn("_inner_starts", F.sum(F.when(inner_start, 1).otherwise(0)).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    slices = t.groupBy("symbol", "_slice").agg(
        F.max("_t").alias("_tail"), F.min("_t").alias("_first"),
        F.max("_inner_starts").alias("_inner"))
    ws = Window.partitionBy("symbol").orderBy("_slice")
    slices = (slices.withColumn("_prev_tail", F.lag("_tail").over(ws))
              .withColumn("_head_starts",
                          F.when(F.col("_prev_tail").isNull()
                                 | (F.col("_first") - F.col("_prev_tail") > gap), 1)
                          .otherwise(0))
              .withColumn("_before", F.coalesce(F.sum(F.col("_head_starts") + F.col("_inner"))
                                                .over(ws.rowsBetween(Window.unboundedPreceding, -1)),
                                                F.lit(0)))
              .select("symbol", "_slice", "_head_starts", "_before"))
    j = t.join(slices, ["symbol", "_slice"])
    burst = F.col("_before") + F.col("_head_starts") + F.col("_inner_starts")
    return (j.groupBy("symbol", burst.alias("_burst")).agg(
        F.min("time").alias("start_time"),
        F.max("time").alias("end_time"),
        F.count(F.lit(1)).alias("trades"),
        F.coalesce(F.sum("qty"), F.lit(0.0)).alias("volume"))
        .select("symbol", "start_time", "end_time", "trades", "volume"))


# ---------------------------------------------------------------------------
# Daily movers


def top_movers(trades: DataFrame, k: int = 5) -> DataFrame:
    """Per UTC day the ``k`` biggest risers and fallers by close over open."""
    d = (tr.daily_bars(trades).where(F.col("open_price") > 0)
         .withColumn("change_pct", (F.col("close_price") / F.col("open_price") - 1) * 100))
    up = d.where(F.col("change_pct") > 0).withColumn("direction", F.lit("up"))
    down = d.where(F.col("change_pct") < 0).withColumn("direction", F.lit("down"))
    w_up = Window.partitionBy("day").orderBy(F.col("change_pct").desc(), "symbol")
    w_dn = Window.partitionBy("day").orderBy(F.col("change_pct").asc(), "symbol")
    r = (up.withColumn("rank", F.row_number().over(w_up))
         .unionByName(down.withColumn("rank", F.row_number().over(w_dn))))
    return (r.where(F.col("rank") <= k)
            .select("day", "direction", F.col("rank").cast("int").alias("rank"), "symbol",
                    "change_pct"))


def market_breadth(trades: DataFrame) -> DataFrame:
    """Per UTC day: symbols that advanced, declined or stayed unchanged."""
    d = tr.daily_bars(trades)
    c, o = F.col("close_price"), F.col("open_price")
    return d.groupBy("day").agg(
        F.count(F.when(c > o, 1)).alias("advancing"),
        F.count(F.when(c < o, 1)).alias("declining"),
        F.count(F.when(c == o, 1)).alias("unchanged")).withColumn(
        "symbols", F.col("advancing") + F.col("declining") + F.col("unchanged"))


# ---------------------------------------------------------------------------
# Return co-movement


def _pearson(n: Column, sx, sy, sxx, syy, sxy) -> Column:
    """Pearson correlation from sums; null when a series is constant. A
    constant series leaves only rounding residue in its centred sum of
    squares, so variances below ``1e-9`` of the raw sum count as zero."""
    cov = sxy - sx * sy / n
    va = sxx - sx * sx / n
    vb = syy - sy * sy / n
    flat = (va <= F.lit(1e-9) * sxx) | (vb <= F.lit(1e-9) * syy)
    return F.when(~flat, cov / F.sqrt(va * vb))


def return_correlation(klines: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Pearson correlation of 30-minute returns for every pair of symbols.

    Returns are centred by each symbol's mean and gathered per time (one value
    per symbol), and each task reduces its times to per-pair sums with matrix products; the
    sums are then added per pair. Pairs of rows are never materialised.
    """
    r = kl.returns_only(klines)
    means = r.groupBy("symbol").agg(F.avg("log_return").alias("_mean"))
    x = (r.join(means, "symbol")
         .select("open_time", "symbol", (F.col("log_return") - F.col("_mean")).alias("x"))
         .groupBy("open_time").agg(F.collect_list(F.struct("symbol", "x")).alias("r"))
         .select("open_time", F.col("r.symbol").alias("symbols"), F.col("r.x").alias("xs")))
    schema = ("symbol_a string, symbol_b string, n bigint, sx double, sy double, "
              "sxx double, syy double, sxy double")
    sums = x.mapInPandas(pandas_steps.pair_sums, schema).groupBy("symbol_a", "symbol_b").agg(
        *[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")])
    cols = [F.col(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")]
    return (sums.where(F.col("n") >= min_pairs)
            .select("symbol_a", "symbol_b", "n", _pearson(*cols).alias("correlation")))


def lead_lag(klines: DataFrame, leader: str = "ARVXUSDQ", max_lag: int = 3,
             min_pairs: int = 3) -> DataFrame:
    """Correlation of the leader's return at ``t`` with every other symbol's
    return at ``t + lag * 30 min`` for lags ``-max_lag..max_lag``.

    The leader's returns are shifted once per lag and equi-joined on time,
    so each other return meets at most ``2 * max_lag + 1`` leader rows.
    """
    r = kl.returns_only(klines).select("symbol", F.unix_micros("open_time").alias("_t"),
                                       "log_return")
    lead = (r.where(F.col("symbol") == leader)
            .select(F.col("_t").alias("_lt"), F.col("log_return").alias("x"))
            .withColumn("lag", F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag))))
            .withColumn("_t", F.col("_lt") + F.col("lag").cast("bigint") * F.lit(HALF_HOUR_US)))
    others = r.where(F.col("symbol") != leader).select("symbol", "_t",
                                                       F.col("log_return").alias("y"))
    j = others.join(lead, "_t")
    g = j.groupBy("symbol", "lag").agg(
        F.count(F.lit(1)).alias("n"), F.corr("x", "y").alias("_c"),
        F.min("x").alias("_x0"), F.max("x").alias("_x1"),
        F.min("y").alias("_y0"), F.max("y").alias("_y1"))
    flat = (F.col("_x0") == F.col("_x1")) | (F.col("_y0") == F.col("_y1"))
    return (g.where(F.col("n") >= min_pairs)
            .select("symbol", F.col("lag").cast("int").alias("lag"), "n",
                    F.when(~flat, F.col("_c")).alias("correlation")))


# ---------------------------------------------------------------------------
# Volume by quote asset and price level


def quote_asset_volume(trades: DataFrame, symbols: DataFrame) -> DataFrame:
    """Traded notional by quote asset and day, with subtotals and a grand total.

    A rollup over ``(quote_asset, day)`` gives the three levels in one
    aggregation; the notional is an exact decimal sum rounded to double.
    """
    t = tr.priced_trades(trades).join(symbols.select("symbol", "quote_asset"), "symbol")
    t = t.withColumn("day", utc_day(F.col("time")))
    g = t.rollup("quote_asset", "day").agg(
        tr.notional_sum(F.col("price"), F.col("qty")).alias("notional"),
        F.count(F.lit(1)).alias("trades"),
        F.grouping_id().alias("_gid"))
    label = (F.when(F.col("_gid") == 0, F.lit("quote_day"))
             .when(F.col("_gid") == 1, F.lit("quote")).otherwise(F.lit("all")))
    return g.select(label.alias("grouping"), "quote_asset", "day", "notional", "trades")


def volume_profile(trades: DataFrame, symbols: DataFrame, ticks: int = 100) -> DataFrame:
    """Per symbol and day: traded quantity per price bucket of ``ticks`` ticks.

    Buckets are found on exact decimals (the shortest forms of the doubles, for
    ticks after rounding to 15 digits), so a price on a bucket edge opens that
    bucket. Symbols without a positive tick are left out.
    """
    tick = F.format_string("%.14e", "tick_size").try_cast("decimal(28,18)")
    width = symbols.select("symbol", (tick * F.lit(ticks).cast("decimal(9,0)")).alias("_width")).where("_width > 0")
    price = F.col("price").cast("decimal(38,18)")
    t = (tr.priced_trades(trades).join(width, "symbol")
         .withColumn("_low", price - price % F.col("_width"))
         .withColumn("day", utc_day(F.col("time"))))
    return (t.groupBy("symbol", "day", "_low").agg(F.sum("qty").alias("volume"), F.count(F.lit(1)).alias("trades"))
            .select("symbol", "day", F.col("_low").cast("double").alias("bucket_low"), "volume", "trades"))


# ---------------------------------------------------------------------------
# Clustering and forecasting


def symbol_profiles(klines: DataFrame) -> DataFrame:
    """Per symbol, its intraday return profile: mean absolute 30-minute return
    per half-hour of the UTC day, scaled to unit sum, plus the return
    volatility."""
    r = kl.returns_only(klines).withColumn(
        "_slot", (F.pmod(F.unix_micros("open_time"), F.lit(24 * HOUR_US)) / HALF_HOUR_US)
        .cast("int"))
    slots = r.groupBy("symbol", "_slot").agg(F.avg(F.abs("log_return")).alias("_m"))
    prof = slots.groupBy("symbol").agg(
        F.map_from_entries(F.collect_list(F.struct("_slot", "_m"))).alias("_profile"))
    vol = r.groupBy("symbol").agg(F.stddev_pop("log_return").alias("vol"),
                                  F.count(F.lit(1)).alias("returns"))
    return prof.join(vol, "symbol")


def symbol_clusters(klines: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster symbols by the shape of their intraday return profile (k-means).

    Features are the 48 half-hour slots of the profile, normalised to unit
    sum so that the shape, not the level, of activity decides. The profile
    table has one row per symbol; k-means runs on Spark ML.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    p = symbol_profiles(klines)
    vec = F.transform(F.sequence(F.lit(0), F.lit(47)),
                      lambda i: F.coalesce(F.element_at("_profile", i), F.lit(0.0)))
    p = p.withColumn("_v", vec)
    total = F.aggregate("_v", F.lit(0.0), lambda a, b: a + b)
    p = p.withColumn("_v", F.when(total > 0, F.transform("_v", lambda x: x / total))
                     .otherwise(F.col("_v")))
    # k-means passes over its input once per iteration; cut the lineage so
    # that each pass reads the small profile table, not the bar pipeline.
    checkpoint_root(klines.sparkSession)
    feats = p.select("symbol", "vol", "returns",
                     array_to_vector("_v").alias("features")).checkpoint(eager=True)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(feats)
    return (model.transform(feats)
            .select("symbol", F.col("cluster").cast("int").alias("cluster"),
                    F.col("vol").alias("return_vol"), "returns"))


def volatility_forecast(klines: DataFrame, lam: float = 0.94) -> DataFrame:
    """Next-day realised-volatility forecast per symbol (EWMA of daily
    realised variance, ``lambda = 0.94``).

    The recursion runs per symbol over its daily rows (one per day), which
    stay small whatever the trade volume.
    """
    rv = kl.realized_volatility(klines).select(
        "symbol", "day", (F.col("realized_vol") * F.col("realized_vol")).alias("rv2"))
    schema = ("symbol string, last_day date, forecast_day date, days bigint, "
              "last_realized_vol double, forecast_vol double")
    return rv.groupBy("symbol").applyInPandas(pandas_steps.ewma_forecast(lam), schema)
