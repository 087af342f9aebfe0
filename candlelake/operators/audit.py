"""Candles checked against the exchange's own 24-hour statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelake import config
from candlelake.functions.columns import decimal_text, epoch_millis

TICKER = "array<struct<closeTime: string, lastPrice: string, highPrice: string, lowPrice: string, volume: string>>"

# Each statistic of a ticker and the candle value it should equal.
COMPARED = {"last_price": "candle_close", "high_price": "candle_high", "low_price": "candle_low", "volume": "candle_volume"}


def ticker_statistics(envelopes: DataFrame) -> DataFrame:
    """One typed row per landed ticker. Unreadable times and numbers become null."""
    parsed = envelopes.select("fetch_id", "request_params", F.get(F.from_json("payload", TICKER), 0).alias("t"))
    return parsed.select(
        F.col("fetch_id").alias("response_id"), F.get_json_object("request_params", "$.symbol").alias("symbol"),
        epoch_millis("t.closeTime").alias("close_time"), decimal_text("t.lastPrice").alias("last_price"),
        decimal_text("t.highPrice").alias("high_price"), decimal_text("t.lowPrice").alias("low_price"),
        decimal_text("t.volume").alias("volume"))


def audit_tickers(tickers: DataFrame, candles: DataFrame, tolerance: float = config.TICKER_TOLERANCE) -> DataFrame:
    """Each ticker beside the hourly candles that open in its last 24 hours.

    ``status`` is 'incomplete' if candles or values are missing, 'differs' if a value is
    more than ``tolerance`` (a share of the ticker's value) off, else 'agrees'. Tickers and
    candles meet by symbol and day, so a ticker is compared with two days of candles at most.
    """
    start = F.col("close_time") - F.expr("INTERVAL 24 HOURS")
    asked = tickers.select("response_id", "symbol", "close_time",
                           F.explode(F.sequence(F.to_date(start), F.to_date("close_time"))).alias("day"))
    hourly = candles.where(F.col("interval") == "1h").select(
        "symbol", F.to_date("open_time_utc").alias("day"), "open_time_utc", "close", "high", "low",
        F.col("volume").alias("traded"))
    seen = asked.join(hourly, ["symbol", "day"]).where((F.col("open_time_utc") > start) & (F.col("open_time_utc") <= F.col("close_time"))) \
        .groupBy("response_id").agg(
            F.count(F.lit(1)).alias("candles"), F.max_by("close", "open_time_utc").alias("candle_close"),
            F.max("high").alias("candle_high"), F.min("low").alias("candle_low"), F.sum("traded").alias("candle_volume"))
    missing, differs = F.coalesce("candles", F.lit(0)) < 24, F.lit(False)
    for stated, found in COMPARED.items():
        missing |= F.col(stated).isNull() | F.col(found).isNull()
        differs |= F.abs(F.col(found) - F.col(stated)) > tolerance * F.abs(stated)
    return tickers.join(seen, "response_id", "left").select(
        "response_id", "symbol", "close_time", *[c for pair in COMPARED.items() for c in pair],
        F.coalesce("candles", F.lit(0)).cast("long").alias("candles"),
        F.when(missing, "incomplete").when(differs, "differs").otherwise("agrees").alias("status"))
