"""Reference SQL (DuckDB dialect) for jobs whose result SQL can state.

Each query reads the raw tables as views named after them. Jobs built on
silver candles or daily metrics get those as named relations first.
"""

from __future__ import annotations

from candlelake.reference_sql import compose, load


def silver_candles_sql() -> str:
    return load("operators", "silver_candles")


def daily_metrics_sql() -> str:
    return compose(load("operators", "daily_metrics"), silver_candles=silver_candles_sql())


def kept_trades_sql() -> str:
    return load("operators", "kept_trades")


def trade_candles_sql() -> str:
    return compose(load("operators", "trade_candles"), kept_trades=kept_trades_sql())


def _on_daily(name: str, module: str = "plans") -> str:
    return compose(load(module, name), silver_candles=silver_candles_sql(),
                   daily_metrics=load("operators", "daily_metrics"))


def _on_exposures(name: str) -> str:
    return compose(load("plans", name), silver_candles=silver_candles_sql(),
                   daily_metrics=load("operators", "daily_metrics"),
                   portfolio_exposures=load("operators", "portfolio_exposures"))


def _on_silver(name: str, module: str = "operators") -> str:
    return compose(load(module, name), silver_candles=silver_candles_sql())


def ingested_candles_sql() -> str:
    """Silver over landed envelopes and fetched responses, without the response ids."""
    return compose(silver_candles_sql(), kline_envelopes=load("plans", "ingested_envelopes"))


def reference_queries() -> dict[str, str]:
    return {
        "build_silver": silver_candles_sql(),
        "daily_metrics": daily_metrics_sql(),
        "daily_ohlcv": _on_silver("daily_ohlcv"),
        "latest_snapshot": _on_daily("latest_snapshot"),
        "intraday_metrics": _on_silver("intraday_metrics"),
        "top_volatility": _on_daily("top_volatility"),
        "top_movers": _on_daily("top_movers"),
        "price_summary": _on_daily("price_summary"),
        "volume_summary": _on_daily("volume_summary"),
        "max_drawdown": _on_daily("max_drawdown"),
        "ohlc_resample": trade_candles_sql(),
        "tick_daily_metrics": compose(load("operators", "daily_metrics"), silver_candles=trade_candles_sql()),
        "top_traded_symbols": compose(load("operators", "top_traded_symbols"), kept_trades=kept_trades_sql()),
        "candle_direction": _on_silver("candle_direction"),
        "calendar_features": _on_silver("calendar_features"),
        "price_ticker": _on_silver("price_ticker"),
        "lookback_context": _on_silver("lookback_context"),
        "recent_candles": _on_silver("recent_candles", "plans"),
        "recent_daily_metrics": _on_daily("recent_daily_metrics"),
        "recent_averages": _on_daily("recent_averages"),
        "portfolio_exposures": _on_daily("portfolio_exposures", "operators"),
        "nav_breakdown": _on_exposures("nav_breakdown"),
        "exposure_listing": _on_exposures("exposure_listing"),
        "nav_change": _on_exposures("nav_change"),
        "events_hourly_candles": load("operators", "event_candles"),
        "events_daily_metrics": compose(load("operators", "daily_metrics"),
                                        silver_candles=load("operators", "event_candles")),
        "events_top_volatility": compose(load("plans", "top_volatility"),
                                         silver_candles=load("operators", "event_candles"),
                                         daily_metrics=load("operators", "daily_metrics")),
        "storage_usage": load("operators", "storage_usage"),
        "forecast_median": load("operators", "forecast_median"),
        "feed_reconciliation": _on_silver("feed_reconciliation"),
        "backfill_plan": _on_silver("backfill_plan"),
        "question_routing": load("plans", "question_routing"),
    }
