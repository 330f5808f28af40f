"""Exchange REST requests: planning and the parallel fetch job.

``plan_requests`` turns the symbol list into one request per symbol and
feed. ``fetch_responses`` runs the requests on executors with
``mapInPandas``: the request table is spread over a chosen number of tasks
(which bounds the number of concurrent callers), and every request yields one landed row, failures included, with
the HTTP status (null when no response came) and the client's fetch time.
Land the result before using it: a retried task repeats its requests.
"""

from __future__ import annotations

import datetime as _dt
import sys
import urllib.error
import urllib.parse
import urllib.request
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The five feeds: endpoint path and fixed query parameters besides ``symbol``.
FEEDS = (
    ("depth", "/api/v3/depth", (("limit", "10"),)),
    ("trades", "/api/v3/trades", (("limit", "10"),)),
    ("klines", "/api/v3/klines", (("interval", "30m"), ("limit", "10"))),
    ("ticker", "/api/v3/ticker/24hr", (("type", "MINI"),)),
    ("price", "/api/v3/ticker/price", ()),
)

RAW_SCHEMA = ("response_id bigint, feed string, symbol string, status int, body string, "
              "fetched_at timestamp")


def plan_requests(symbols: DataFrame) -> DataFrame:
    """One request per distinct symbol and feed: ``symbol, feed, endpoint,
    params`` with ``params`` a map of query parameters as text."""
    feeds = F.array(*[
        F.struct(F.lit(feed).alias("feed"), F.lit(path).alias("endpoint"),
                 F.map_from_arrays(F.array(*[F.lit(k) for k, _ in extra]),
                                   F.array(*[F.lit(v) for _, v in extra])).alias("_extra"))
        for feed, path, extra in FEEDS])
    s = symbols.select("symbol").where(F.col("symbol").isNotNull()).distinct()
    r = s.select("symbol", F.inline(feeds))
    params = F.map_concat(F.create_map(F.lit("symbol"), F.col("symbol")), F.col("_extra"))
    return r.select("symbol", "feed", "endpoint", params.alias("params"))


@dataclass(frozen=True)
class HttpTransport:
    """GET over HTTPS with a timeout; returns ``(status, body)``, with a null
    status when no response came."""

    base_url: str
    timeout_s: float = 10.0

    def __call__(self, endpoint: str, params: dict[str, str]) -> tuple[int | None, str | None]:
        url = self.base_url.rstrip("/") + endpoint + "?" + urllib.parse.urlencode(params)
        try:
            with urllib.request.urlopen(url, timeout=self.timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, OSError, ValueError):
            return None, None


def _fetch_partitions(transport):
    def run(batches):
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                status, body = transport(row.endpoint, dict(row.params))
                now = pd.Timestamp(_dt.datetime.now(_dt.timezone.utc)).floor("ms")
                out.append((row.response_id, row.feed, row.symbol, status, body, now))
            yield pd.DataFrame(out, columns=["response_id", "feed", "symbol", "status",
                                             "body", "fetched_at"]).astype(
                {"status": "Int32"})
    return run


def fetch_responses(requests: DataFrame, transport, tasks: int = 16) -> DataFrame:
    """Run every request through ``transport`` on ``tasks`` parallel tasks.

    ``response_id`` is derived from ``(feed, symbol)``, so a rerun of the
    same plan lands the same ids.
    """
    rid = F.pmod(F.xxhash64("feed", "symbol"), F.lit(1 << 62))
    r = requests.withColumn("response_id", rid).repartition(tasks, "response_id")
    return r.select("response_id", "feed", "symbol", "endpoint", "params").mapInPandas(
        _fetch_partitions(transport), RAW_SCHEMA)
