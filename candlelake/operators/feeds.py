"""Combining candle feeds and landing recorded exchange responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelake.functions.columns import base_asset, decimal_text, quote_asset, ratio
from candlelake.operators.candles import SILVER_COLUMNS

FEED_COLUMNS = SILVER_COLUMNS + ("origin",)


def latest_feed_bars(bar_feed: DataFrame) -> DataFrame:
    """Secondary-feed bars, one per (symbol, interval, open time): the latest
    ingestion wins, then the greatest feed sequence; in silver's columns."""
    payload = ["open", "high", "low", "close", "volume", "quote_volume", "trade_count", "close_time",
               "ingestion_time"]
    won = bar_feed.groupBy("symbol", "interval", "open_time").agg(
        F.max_by(F.struct(*payload), F.struct("ingestion_time", "feed_seq")).alias("w"))
    return won.select(
        "symbol", base_asset("symbol").alias("base_asset"), quote_asset("symbol").alias("quote_asset"),
        "interval", F.col("open_time").alias("open_time_utc"), F.col("w.close_time").alias("close_time_utc"),
        "w.open", "w.high", "w.low", "w.close", "w.volume", "w.quote_volume", "w.trade_count",
        F.col("w.ingestion_time").alias("ingestion_time_utc"))


def feed_fallback_series(primary: DataFrame, fallback: DataFrame) -> DataFrame:
    """Primary candles, plus the fallback's candles for each series the
    primary lacks entirely; series are never mixed."""
    covered = primary.select("symbol", "interval").distinct()
    fill = fallback.join(covered, ["symbol", "interval"], "left_anti")
    return primary.select(*SILVER_COLUMNS, F.lit("primary").alias("origin")).unionByName(
        fill.select(*SILVER_COLUMNS, F.lit("fallback").alias("origin")))


def feed_fallback_all(primary: DataFrame, fallback: DataFrame) -> DataFrame:
    """The primary feed if it has any row, else the whole fallback feed."""
    return primary.select(*SILVER_COLUMNS, F.lit("primary").alias("origin")).unionByName(
        fallback.where(~primary.exists()).select(*SILVER_COLUMNS, F.lit("fallback").alias("origin")))


def feed_reconciliation(primary: DataFrame, secondary: DataFrame) -> DataFrame:
    """Per series, how many candles each feed has and how far their closes differ,
    as a fraction of the primary close. Both sides have one candle per open time."""
    key = ["symbol", "interval", "open_time_utc"]
    ours = primary.select(*key, F.col("close").alias("ours"), F.lit(True).alias("in_primary"))
    theirs = secondary.select(*key, F.col("close").alias("theirs"), F.lit(True).alias("in_secondary"))
    both = F.col("in_primary") & F.col("in_secondary")
    # Null unless both closes are there and the primary one is not 0.
    difference = ratio(F.abs(F.col("theirs") - F.col("ours")), F.abs("ours"))
    return ours.join(theirs, key, "full").groupBy("symbol", "interval").agg(
        F.count("in_primary").alias("primary_bars"), F.count("in_secondary").alias("secondary_bars"),
        F.count_if(both).alias("matched_bars"), F.count(difference).alias("compared_bars"),
        F.avg(difference).alias("mean_close_diff"), F.max(difference).alias("max_close_diff"))


SNAPSHOT_ENDPOINTS = {"/api/v3/ticker/24hr": "object", "/api/v3/trades": "array"}


def classify_snapshots(responses: DataFrame) -> DataFrame:
    """Ticker and recent-trades responses with a landing verdict: usable
    ones get ``payload`` (a JSON array) and ``response_count``; the others
    get a ``reason``."""
    snap = responses.where(F.col("endpoint").isin(*SNAPSHOT_ENDPOINTS))
    is_ticker = F.col("endpoint") == "/api/v3/ticker/24hr"
    obj_ok = F.json_object_keys("body").isNotNull()
    arr_len = F.json_array_length("body")
    reason = (F.when(F.col("http_status") != 200, F.lit("http_status"))
              .when(is_ticker & ~obj_ok, F.lit("not_json_object"))
              .when(~is_ticker & arr_len.isNull(), F.lit("not_json_array")))
    return snap.select(
        F.col("response_id").alias("fetch_id"), "endpoint", "symbol",
        F.col("requested_at").alias("ingestion_time_utc"), "request_params", "http_status", "body",
        reason.alias("reason"),
        F.when(is_ticker, F.lit(1)).otherwise(arr_len).cast("long").alias("response_count"),
        F.when(is_ticker, F.concat(F.lit("["), F.col("body"), F.lit("]"))).otherwise(F.col("body"))
         .alias("payload"))


def snapshot_quarantine(responses: DataFrame) -> DataFrame:
    """Ticker and trades responses that cannot be landed, with the reason."""
    bad = classify_snapshots(responses).where(F.col("reason").isNotNull())
    return bad.select("fetch_id", "endpoint", "symbol", "ingestion_time_utc", "http_status", "reason", "body")


KLINE_ROW = "array<array<string>>"


def decode_kline_responses(responses: DataFrame) -> DataFrame:
    """Kline REST responses decoded into raw kline fields: array positions
    0-10 are open time, open, high, low, close, volume, close time, quote
    volume, trade count, taker buy base volume and taker buy quote volume.
    Only successful responses with a JSON array body are decoded; the other
    columns of the response are kept."""
    ok = responses.where((F.col("endpoint") == "/api/v3/klines") & (F.col("http_status") == 200)
                         & F.json_array_length("body").isNotNull())
    keep = [c for c in responses.columns if c != "body"]
    rows = ok.select(*keep, F.posexplode(F.from_json("body", KLINE_ROW)).alias("pos", "k"))
    names = ["open_time", "open", "high", "low", "close", "volume", "close_time", "quote_volume",
             "trade_count", "taker_buy_base_volume", "taker_buy_quote_volume"]
    cols = []
    for i, name in enumerate(names):
        v = F.get("k", i)
        if name in ("open_time", "close_time", "trade_count"):
            v = decimal_text(v).cast("long")
        cols.append(v.alias(name))
    return rows.select(*keep, F.col("pos").cast("int").alias("pos"), *cols)


KLINE_PATH_PREFIX = "bronze/exchange/klines"


def classify_klines(responses: DataFrame) -> DataFrame:
    """Kline responses in the landed envelope layout, each with the ``reason``
    why it cannot be used, or null.

    An envelope has provenance metadata and the klines as an array of text
    fields, under ``symbol=/interval=/date=`` folders of the request's UTC date,
    and reads back through the same bronze scan as landed envelopes. The series
    is the one asked for.
    """
    names = ["open_time", "open", "high", "low", "close", "volume", "close_time", "quote_volume",
             "trade_count", "taker_buy_base_volume", "taker_buy_quote_volume"]

    def kline(k):
        fields = []
        for i, name in enumerate(names):
            v = F.get(k, i)
            if name in ("open_time", "close_time", "trade_count"):
                v = decimal_text(v).cast("long")
            fields.append(v.alias(name))
        return F.struct(*fields)

    def asked(name):
        return F.coalesce(F.get_json_object("request_params", f"$.{name}"), F.col(name))

    asks = responses.where(F.col("endpoint") == "/api/v3/klines").select(
        "response_id", "endpoint", "http_status", "requested_at", "request_params", "body",
        asked("symbol").alias("symbol"), asked("interval").alias("interval"),
        F.json_array_length("body").cast("long").alias("size"), F.from_json("body", KLINE_ROW).alias("rows"))
    reason = (F.when(F.col("http_status") != 200, F.lit("http_status"))
              .when(F.col("size").isNull(), F.lit("not_json_array"))
              .when(F.col("rows").isNull() | F.exists("rows", lambda r: r.isNull()), F.lit("not_kline_rows"))
              .when(F.col("symbol").isNull() | F.col("interval").isNull(), F.lit("no_series")))
    folder = F.concat(F.lit(f"{KLINE_PATH_PREFIX}/symbol="), F.col("symbol"), F.lit("/interval="),
                      F.col("interval"), F.lit("/date="), F.date_format("requested_at", "yyyy-MM-dd"))
    return asks.select(
        F.col("response_id").alias("fetch_id"),
        F.concat(folder, F.lit("/part-"), F.col("response_id").cast("string"), F.lit(".json")).alias("landed_path"),
        F.struct(F.lit("exchange").alias("source"), F.col("endpoint"), F.col("symbol"), F.col("interval"),
                 F.col("requested_at").alias("ingestion_time_utc"), F.col("request_params"),
                 F.col("size").alias("response_count")).alias("metadata"),
        F.transform("rows", kline).alias("data"), "http_status", reason.alias("reason"), "body")


def land_kline_envelopes(responses: DataFrame) -> DataFrame:
    """Usable kline responses as bronze envelopes, one per response."""
    return classify_klines(responses).where(F.col("reason").isNull()).select("fetch_id", "landed_path", "metadata", "data")
