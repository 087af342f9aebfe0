"""Candle-level and daily analytics: intraday ratios, direction, calendar
features, the daily OHLCV rollup and its rolling-window metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlelake.functions.columns import packed_order, ratio

DAILY_COLUMNS = (
    "symbol", "date", "open", "high", "low", "close", "volume", "quote_volume", "trade_count",
    "daily_return", "high_low_range", "dollar_volume", "volatility_7d", "volatility_30d",
    "sma_7", "sma_30", "drawdown", "vwap_approx", "liquidity_proxy",
)


def daily_ohlcv(candles: DataFrame, interval: str | None = "1h") -> DataFrame:
    """One row per symbol and UTC date of the candles' open time.

    With an ``interval`` only that interval's candles are rolled up; with
    None all intervals are pooled and ordered by open, then close time.
    Open and close come from the day's first and last candle (a null value
    stays null); sums skip nulls. Aggregating before any per-symbol work
    keeps raw candles off a per-symbol shuffle.
    """
    if interval is not None:
        candles = candles.where(F.col("interval") == interval)
    order = packed_order("open_time_utc", F.unix_micros("close_time_utc"))
    return candles.withColumn("_order", order).groupBy(
        "symbol", F.to_date("open_time_utc").alias("date"),
    ).agg(
        F.min_by("open", "_order").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "_order").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("quote_volume").alias("quote_volume"),
        F.sum("trade_count").cast("long").alias("trade_count"),
    )


def add_daily_metrics(daily: DataFrame) -> DataFrame:
    """Returns, ranges, rolling volatility and averages, drawdown, VWAP and
    liquidity over each symbol's daily rows in date order.

    Frames count rows, not calendar days. Volatility is the sample standard
    deviation of the returns in the frame (null under two values); the
    moving averages and the liquidity baseline are null until their frame
    holds a full set of values. Undefined ratios are null.
    """
    by_date = Window.partitionBy("symbol").orderBy("date")

    def last(n: int) -> Window:
        return by_date.rowsBetween(1 - n, 0)

    def full_mean(c: str, n: int):
        return F.when(F.count(c).over(last(n)) == n, F.avg(c).over(last(n)))

    with_return = daily.withColumn(
        "daily_return", ratio(F.col("close"), F.lag("close").over(by_date)) - F.lit(1.0))
    out = with_return.select(
        *daily.columns,
        "daily_return",
        (F.col("high") - F.col("low")).alias("high_low_range"),
        (F.col("volume") * F.col("close")).alias("dollar_volume"),
        F.stddev_samp("daily_return").over(last(7)).alias("volatility_7d"),
        F.stddev_samp("daily_return").over(last(30)).alias("volatility_30d"),
        full_mean("close", 7).alias("sma_7"),
        full_mean("close", 30).alias("sma_30"),
        (ratio(F.col("close"), F.max("close").over(
            by_date.rowsBetween(Window.unboundedPreceding, 0))) - F.lit(1.0)).alias("drawdown"),
        F.when(F.col("volume") > 0, ratio("quote_volume", "volume"))
         .otherwise(F.col("close")).alias("vwap_approx"),
        F.when(F.col("volume") > 0, ratio(F.col("volume"), full_mean("volume", 7)))
         .otherwise(F.lit(0.0)).alias("liquidity_proxy"),
    )
    return out.select(*DAILY_COLUMNS)


def daily_metrics(candles: DataFrame, interval: str | None = "1h") -> DataFrame:
    """The 19-column daily metrics table from candles."""
    return add_daily_metrics(daily_ohlcv(candles, interval))


def intraday_metrics(candles: DataFrame) -> DataFrame:
    """Every candle with its range and return in percent and its dollar volume."""
    return candles.select(
        "symbol", "interval", "open_time_utc", "open", "high", "low", "close", "volume",
        (ratio(F.col("high") - F.col("low"), F.col("low")) * 100).alias("intraday_range_pct"),
        (ratio(F.col("close") - F.col("open"), F.col("open")) * 100).alias("intraday_return_pct"),
        (F.col("volume") * F.col("close")).alias("dollar_volume"),
    )


def candle_direction(candles: DataFrame) -> DataFrame:
    """Up when the close is at or above the open; percent change from the open."""
    return candles.select(
        "symbol", "interval", "open_time_utc",
        (F.col("close") >= F.col("open")).alias("up"),
        (ratio(F.col("close") - F.col("open"), F.col("open")) * 100).alias("change_pct"),
    )


def calendar_features(candles: DataFrame) -> DataFrame:
    """Calendar parts of each candle's UTC open time (weekday: Monday is 0)."""
    t = F.col("open_time_utc")
    return candles.select(
        "symbol", "interval", "open_time_utc",
        F.minute(t).alias("minute"), F.hour(t).alias("hour"), F.weekday(t).alias("weekday"),
        F.dayofmonth(t).alias("day"), F.month(t).alias("month"),
    )


def price_ticker(candles: DataFrame, interval: str = "1d") -> DataFrame:
    """Each symbol's latest close and its percent change from the candle
    before it. Only the two newest candles of a symbol leave each task."""
    newest = Window.partitionBy("symbol").orderBy(F.desc("open_time_utc"))
    bars = candles.where(F.col("interval") == interval).select("symbol", "open_time_utc", "close") \
        .withColumn("rank", F.row_number().over(newest)).where("rank <= 2")
    last, before = (F.max(F.when(F.col("rank") == rank, F.col("close"))) for rank in (1, 2))
    return bars.groupBy("symbol").agg(
        F.max("open_time_utc").alias("open_time_utc"), last.alias("last_close"),
        (ratio(last - before, before) * 100).alias("change_pct"))
