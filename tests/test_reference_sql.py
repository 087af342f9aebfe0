"""Jobs compared with their reference SQL, run by DuckDB over the same tables."""

import pytest

from candlelake.plans import jobs, oracle

from helpers import assert_frames_match, duck

KEYS = {
    "build_silver": ["symbol", "interval", "open_time_utc"],
    "daily_metrics": ["symbol", "date"],
    "daily_ohlcv": ["symbol", "date"],
    "latest_snapshot": ["symbol", "date"],
    "intraday_metrics": ["symbol", "interval", "open_time_utc"],
    "top_volatility": ["rank"],
    "top_movers": ["rank"],
    "price_summary": ["symbol"],
    "volume_summary": ["symbol"],
    "max_drawdown": ["rank"],
    "ohlc_resample": ["symbol", "open_time_utc"],
    "events_hourly_candles": ["symbol", "open_time_utc"],
    "events_daily_metrics": ["symbol", "date"],
    "events_top_volatility": ["rank"],
    "storage_usage": ["layer", "dataset"],
    "forecast_median": ["run_id", "symbol", "interval", "anchor_time", "step"],
    "question_routing": ["question_id"],
    "tick_daily_metrics": ["symbol", "date"],
    "top_traded_symbols": ["date", "rank"],
    "candle_direction": ["symbol", "interval", "open_time_utc"],
    "calendar_features": ["symbol", "interval", "open_time_utc"],
    "price_ticker": ["symbol"],
    "lookback_context": ["symbol", "interval", "pos"],
    "recent_candles": ["open_time_utc"],
    "recent_daily_metrics": ["date"],
    "recent_averages": ["symbol", "date"],
    "portfolio_exposures": ["position_id"],
    "nav_breakdown": ["portfolio_id", "rank"],
    "exposure_listing": ["portfolio_id", "rank"],
    "nav_change": ["portfolio_id", "rank"],
    "feed_reconciliation": ["symbol", "interval"],
    "backfill_plan": ["symbol", "interval", "start_time"],
}


@pytest.mark.parametrize("name", sorted(oracle.reference_queries()))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, scale):
    from helpers import data_root
    folder = f"{data_root()}/{scale}"
    got = getattr(jobs, name)(spark, folder)
    expected = duck(folder, oracle.reference_queries()[name])
    assert_frames_match(got, expected, KEYS[name], list(got.columns))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingested_candles_match_reference_sql(spark, scale):
    from helpers import data_root
    folder = f"{data_root()}/{scale}"
    got = jobs.exchange_ingest(spark, folder)
    assert got.where("response_id IS NOT NULL").count() > 0
    assert_frames_match(got.drop("response_id"), duck(folder, oracle.ingested_candles_sql()), ["symbol", "interval", "open_time_utc"])
