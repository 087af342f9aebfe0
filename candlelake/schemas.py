"""Declared schemas (DDL strings) of the stored lake tables.

Stored tables are always read with their schema: hive partition folders
such as ``interval=1d`` would otherwise be inferred as numbers.
"""

SILVER = (
    "symbol string, base_asset string, quote_asset string, interval string, open_time_utc timestamp, "
    "close_time_utc timestamp, open double, high double, low double, close double, volume double, "
    "quote_volume double, trade_count bigint, ingestion_time_utc timestamp, response_id bigint, landed_path string, "
    "pos int, month string")

DAILY = (
    "symbol string, date date, open double, high double, low double, close double, volume double, "
    "quote_volume double, trade_count bigint, daily_return double, high_low_range double, "
    "dollar_volume double, volatility_7d double, volatility_30d double, sma_7 double, sma_30 double, "
    "drawdown double, vwap_approx double, liquidity_proxy double")

INTRADAY = (
    "symbol string, open_time_utc timestamp, open double, high double, low double, close double, "
    "volume double, intraday_range_pct double, intraday_return_pct double, dollar_volume double, "
    "interval string, month string")

TRADE_LEDGER = (
    "symbol string, trade_id bigint, price double, qty double, trade_time timestamp, received_at timestamp, "
    "trade_date date")

MINUTE_CANDLES = (
    "symbol string, interval string, open_time_utc timestamp, close_time_utc timestamp, open double, "
    "high double, low double, close double, volume double, quote_volume double, trade_count bigint, "
    "late_trades bigint, trade_date date")

DAILY_BREACHES = (
    "run_id bigint, symbol string, interval string, anchor_time timestamp, breaches bigint, "
    "earliest struct<trade_time: timestamp, trade_id: bigint, step: int, price: double, side: string>, trade_date date")

BAND_ALERTS = (
    "run_id bigint, symbol string, interval string, anchor_time timestamp, step int, trade_id bigint, "
    "trade_time timestamp, price double, side string, breaches bigint")

FORECASTER = "scope string, cut_off timestamp, bars bigint, usual_move double, pull double, low double, high double"

FORECAST_OUTCOMES = (
    "run_id bigint, symbol string, interval string, anchor_time timestamp, step int, run_kind string, mode string, "
    "lookback int, pred double, lo double, hi double, actual double, anchor double, prev double")
