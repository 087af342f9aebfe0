"""A Spark data source for the exchange's public REST endpoints.

``spark.read.format("exchange")`` issues one GET per series (klines) or per
symbol (ticker, trades), each in its own input partition, so many series
are fetched in parallel. Rows are raw responses; decoding them into candles
is a Spark projection (see :func:`candlelake.operators.feeds.decode_kline_responses`).
A replay deals the requests over a fixed number of tasks, each of which reads the
recorded responses to its own requests (see :func:`store_recording`).

Options:
  endpoint   /api/v3/klines (default), /api/v3/ticker/24hr, /api/v3/trades or /api/v3/exchangeInfo
  symbols    comma-separated symbols (required except for exchangeInfo)
  intervals  comma-separated kline intervals (klines only; default 1h)
  limit      bars or trades per request, at most 1000 (the default)
  transport  "http" (default) or "replay"
  base_url   the exchange's REST root (http transport)
  replay     Parquet file or folder of recorded responses (replay transport): columns
             endpoint, symbol, interval, request_params, requested_at, http_status, body
"""

from __future__ import annotations

import datetime as dt
import json
import sys
import urllib.error
import urllib.parse
import urllib.request

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Interval labels the kline endpoint accepts (case-sensitive: 1M is a month).
KLINE_INTERVALS = ("1m", "3m", "5m", "15m", "30m", "1h", "2h", "4h", "6h", "8h", "12h", "1d", "3d", "1w", "1M")
ENDPOINTS = ("/api/v3/klines", "/api/v3/ticker/24hr", "/api/v3/trades", "/api/v3/exchangeInfo")
MAX_LIMIT = 1000
TIMEOUT_SECONDS = 30

# Tasks of a replay. Each opens the recorded files once for all of its requests.
REPLAY_TASKS = 32

RESPONSE_SCHEMA = ("endpoint string, symbol string, interval string, request_params string, "
                   "requested_at timestamp, http_status int, body string")


def usable(status: int | None, body: str | None) -> bool:
    """Whether a response succeeded with a complete JSON body."""
    try:
        return status == 200 and json.loads(body or "") is not None
    except ValueError:
        return False


class Request(InputPartition):
    def __init__(self, endpoint: str, symbol: str | None, interval: str | None, params: dict):
        self.endpoint, self.symbol, self.interval, self.params = endpoint, symbol, interval, params


class Recorded(InputPartition):
    """Requests to one endpoint that are answered from the recording together."""

    def __init__(self, requests: list[Request]):
        self.requests = requests


class ExchangeDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "exchange"

    def schema(self) -> str:
        return RESPONSE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return ExchangeReader(dict(self.options))


class ExchangeReader(DataSourceReader):
    def __init__(self, options: dict):
        self.endpoint = options.get("endpoint", "/api/v3/klines")
        if self.endpoint not in ENDPOINTS:
            raise ValueError(f"unsupported endpoint {self.endpoint}")
        self.symbols = [s for s in options.get("symbols", "").split(",") if s]
        self.intervals = [i for i in options.get("intervals", "1h").split(",") if i]
        self.limit = int(options.get("limit", MAX_LIMIT))
        if not 1 <= self.limit <= MAX_LIMIT:
            raise ValueError(f"limit must be between 1 and {MAX_LIMIT}, not {self.limit}")
        self.transport = options.get("transport", "http")
        self.base_url = options.get("base_url")
        self.replay = options.get("replay")
        if self.transport == "http" and not self.base_url:
            raise ValueError("the http transport needs a base_url option")
        if self.transport == "replay" and not self.replay:
            raise ValueError("the replay transport needs a replay option")
        bad = [i for i in self.intervals if i not in KLINE_INTERVALS]
        if self.endpoint == "/api/v3/klines" and bad:
            raise ValueError(f"invalid intervals {bad}; accepted: {KLINE_INTERVALS}")

    def partitions(self):
        requests = self._requests()
        if self.transport != "replay":
            return requests
        requests.sort(key=lambda r: (r.symbol or "", r.interval or ""))
        each = max(1, -(-len(requests) // REPLAY_TASKS))
        return [Recorded(requests[i:i + each]) for i in range(0, len(requests), each)]

    def _requests(self) -> list[Request]:
        if self.endpoint == "/api/v3/klines":
            return [Request(self.endpoint, s, i, {"symbol": s, "interval": i, "limit": self.limit})
                    for s in self.symbols for i in self.intervals]
        if self.endpoint == "/api/v3/exchangeInfo":
            params = {"symbols": json.dumps(self.symbols)} if self.symbols else {}
            return [Request(self.endpoint, None, None, params)]
        if self.endpoint == "/api/v3/trades":
            return [Request(self.endpoint, s, None, {"symbol": s, "limit": self.limit}) for s in self.symbols]
        return [Request(self.endpoint, s, None, {"symbol": s}) for s in self.symbols]

    def read(self, partition: Request | Recorded):
        if isinstance(partition, Recorded):
            yield from self._replayed(partition.requests)
        else:
            yield self._fetch(partition)

    def _fetch(self, req: Request):
        url = self.base_url.rstrip("/") + req.endpoint
        if req.params:
            url += "?" + urllib.parse.urlencode(req.params)
        now = dt.datetime.now(dt.timezone.utc)
        try:
            with urllib.request.urlopen(url, timeout=TIMEOUT_SECONDS) as resp:
                status, body = resp.status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            status, body = err.code, err.read().decode("utf-8", "replace")
        except (urllib.error.URLError, TimeoutError) as err:
            status, body = 0, json.dumps({"error": str(err)})
        return (req.endpoint, req.symbol, req.interval, json.dumps(req.params), now, status, body)

    def _replayed(self, requests: list[Request]):
        """For each request the latest usable recorded response, or the latest
        failed one where none is usable."""
        import pyarrow as pa
        import pyarrow.dataset as ds
        from pyarrow import fs

        # Requests to one endpoint all name the same columns. The bounds let the
        # reader leave out the row groups of other series.
        named = [name for name in ("symbol", "interval") if getattr(requests[0], name) is not None]
        wanted = ds.field("endpoint") == requests[0].endpoint
        for name in named:
            values = sorted({getattr(r, name) for r in requests})
            wanted &= (ds.field(name) >= values[0]) & (ds.field(name) <= values[-1]) & ds.field(name).isin(values)
        system, path = fs.FileSystem.from_uri(self.replay) if ":/" in self.replay else (None, self.replay)
        recorded = ds.dataset(path, filesystem=system, format="parquet", partitioning="hive")
        columns = [*named, "request_params", "requested_at", "http_status", "body"]
        latest: dict[tuple, tuple] = {}
        for batch in recorded.to_batches(columns=columns, filter=wanted, batch_size=256, batch_readahead=2, fragment_readahead=1):
            keys = zip(*(batch[name].to_pylist() for name in named)) if named else [()] * len(batch)
            times = batch["requested_at"].cast(pa.timestamp("us", "UTC")).to_pylist()     # files may hold UTC times without a zone
            for row, (key, at) in enumerate(zip(keys, times)):
                good, newest, _ = latest.get(key, (False, None, None))
                newer = key not in latest or (at is not None, at) > (newest is not None, newest)
                if good and not newer:
                    continue
                params, status, body = (batch[name][row].as_py() for name in ("request_params", "http_status", "body"))
                now = usable(status, body)
                if now > good or (now == good and newer):
                    latest[key] = now, at, (params, at, status, body)
        for request in requests:
            found = latest.get(tuple(getattr(request, name) for name in named))
            if found:
                yield (request.endpoint, request.symbol, request.interval, *found[2])


def store_recording(responses: DataFrame, path: str) -> None:
    """Store responses for replay, sorted by request and the newest first. Small row
    groups let a task of the replay read little more than its own requests."""
    order = ["endpoint", "symbol", "interval", F.desc("requested_at"), "response_id"]
    responses.repartitionByRange(*order).sortWithinPartitions(*order).write.option("parquet.block.size", 4 << 20).parquet(path)


def register(spark: SparkSession) -> None:
    """Make ``spark.read.format("exchange")`` available in this session.
    The source's code travels with its tasks, so workers need not have the
    package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(ExchangeDataSource)
