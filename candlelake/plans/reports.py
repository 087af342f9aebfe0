"""Read-side reports over the gold tables: the parameterised reads behind
the charts and the named analytic queries the assistant answers.

Limited sorts always end in a unique tie-breaker and put nulls last, so the
rows returned do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlelake.functions.order_stats import rank_within
from candlelake.operators.metrics import DAILY_COLUMNS
from candlelake.operators.portfolio import latest_date, on_latest_date
from candlelake.operators.quality import ranked


def recent_candles(silver: DataFrame, symbol: str = "QVELUSDT", interval: str = "1h",
                   limit: int = 200) -> DataFrame:
    """The newest ``limit`` candles of one series, returned oldest first."""
    if not 1 <= limit <= 5000:
        raise ValueError("limit must be between 1 and 5000")
    series = silver.where((F.col("symbol") == symbol) & (F.col("interval") == interval))
    newest = series.orderBy(F.col("open_time_utc").desc()).limit(limit)
    return newest.orderBy("open_time_utc").select(
        "open_time_utc", "close_time_utc", "open", "high", "low", "close", "volume",
        "quote_volume", "trade_count")


def recent_daily_metrics(daily: DataFrame, symbol: str = "QVELUSDT", limit: int = 90) -> DataFrame:
    """The latest ``limit`` daily rows of one symbol, oldest first, without trade_count."""
    if not 1 <= limit <= 365:
        raise ValueError("limit must be between 1 and 365")
    rows = daily.where(F.col("symbol") == symbol).orderBy(F.col("date").desc()).limit(limit)
    return rows.orderBy("date").select(*[c for c in DAILY_COLUMNS if c != "trade_count"])


def top_volatility(daily: DataFrame, k: int = 5) -> DataFrame:
    """Which assets are most volatile now: top seven-day volatility on the latest date."""
    order = [F.col("volatility_7d").desc_nulls_last(), F.col("symbol").asc()]
    return ranked(on_latest_date(daily), order, k).select("rank", "symbol", "volatility_7d", "volatility_30d")


def top_movers(daily: DataFrame, k: int = 5) -> DataFrame:
    """The largest absolute daily returns on the latest date, sign kept."""
    order = [F.abs("daily_return").desc_nulls_last(), F.col("symbol").asc()]
    return ranked(on_latest_date(daily), order, k).select("rank", "symbol", "daily_return", "date")


def price_summary(daily: DataFrame) -> DataFrame:
    """Every asset's close, range and return on the latest date."""
    return on_latest_date(daily).select("symbol", "close", "date", "high", "low", "daily_return") \
        .orderBy("symbol")


def recent_averages(daily: DataFrame, symbol: str | None = None, limit: int = 30) -> DataFrame:
    """Closes with their 7- and 30-row moving averages over the last 31 dates."""
    rows = daily.where(F.col("date") >= F.date_sub(latest_date(daily), 30))
    if symbol is not None:
        rows = rows.where(F.col("symbol") == symbol)
    return rows.orderBy(F.col("symbol").asc(), F.col("date").desc()).limit(limit) \
        .select("symbol", "date", "close", "sma_7", "sma_30")


def max_drawdown(daily: DataFrame, k: int = 5) -> DataFrame:
    """Assets by their worst drawdown, with the earliest date reaching it."""
    worst = daily.where(F.col("drawdown").isNotNull()).groupBy("symbol").agg(
        F.min(F.struct("drawdown", "date")).alias("w"))
    flat = worst.select("symbol", F.col("w.drawdown").alias("max_drawdown"), F.col("w.date").alias("date"))
    order = [F.col("max_drawdown").asc(), F.col("symbol").asc()]
    return ranked(flat, order, k).select("rank", "symbol", "max_drawdown", "date")


def volume_summary(daily: DataFrame, days: int = 7) -> DataFrame:
    """Per symbol, volume, quote volume and mean liquidity over the last ``days + 1`` dates."""
    rows = daily.where(F.col("date") >= F.date_sub(latest_date(daily), days))
    return rows.groupBy("symbol").agg(
        F.sum("volume").alias("total_volume"),
        F.sum("quote_volume").alias("total_quote_volume"),
        F.avg("liquidity_proxy").alias("avg_liquidity"))


def nav_breakdown(exposures: DataFrame) -> DataFrame:
    """Each portfolio's positions by allocation, largest first.

    Ranked with ``rank_within`` rather than one window per portfolio, so a
    portfolio holding most positions is still numbered across many tasks.
    """
    order = [F.col("allocation_pct").desc_nulls_last(), F.col("position_id").asc()]
    return rank_within(exposures, ["portfolio_id"], order).select(
        "position_id", "portfolio_id", "rank",
        "symbol", "asset_name", "quantity", "market_value", "allocation_pct", "daily_pnl", "total_nav")


def exposure_listing(exposures: DataFrame) -> DataFrame:
    """Positions by allocation with missing numbers shown as zero."""
    zeroed = exposures.fillna(0.0, subset=["quantity", "market_value", "allocation_pct", "daily_pnl",
                                           "total_nav"])
    order = [F.col("allocation_pct").desc(), F.col("position_id").asc()]
    return rank_within(zeroed, ["portfolio_id"], order).select(
        "position_id", "portfolio_id", "rank",
        "symbol", "asset_name", "quantity", "market_value", "allocation_pct", "daily_pnl", "total_nav")


def nav_change(exposures: DataFrame, k: int = 5) -> DataFrame:
    """Per portfolio, the positions with the largest absolute daily profit or loss."""
    w = Window.partitionBy("portfolio_id").orderBy(F.abs("daily_pnl").desc_nulls_last(),
                                                   F.col("position_id").asc())
    top = exposures.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return top.select("portfolio_id", "rank", "position_id", "symbol", "daily_pnl", "daily_return",
                      "market_value")
