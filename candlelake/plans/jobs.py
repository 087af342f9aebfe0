"""Jobs over a folder of raw lake tables.

Each job takes a session and the folder holding the raw tables
(``<folder>/<table>.parquet``) and returns the result as a lazy DataFrame,
planned as one Spark job over all series. Parameters keep the defaults
the product serves with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake import config
from candlelake.operators import (audit, backfill, backtest, candles, feeds, forecast, metrics, patterns, portfolio, quality,
                                  risk, simulation, storage, strategies, trading)
from candlelake.operators.series import series_positions
from candlelake.plans import reports, routing, track_record
from candlelake.session import configure
from candlelake.sources.tables import read_table, table_path


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, folder, name)


# Bronze and silver -------------------------------------------------------

def bronze_scan(spark, folder):
    """Landed kline envelopes flattened to one row per kline, text untouched."""
    return candles.bronze_scan(_t(spark, folder, "kline_envelopes"))


def silver_rejects(spark, folder):
    """Bronze input that cannot become a candle, with the reason."""
    return candles.silver_rejects(_t(spark, folder, "kline_envelopes"))


def silver(spark, folder) -> DataFrame:
    """Silver candles with lineage columns."""
    return candles.build_silver(_t(spark, folder, "kline_envelopes"))


def build_silver(spark, folder):
    """The deduplicated silver candle table."""
    return candles.silver_view(silver(spark, folder))


def daily(spark, folder) -> DataFrame:
    return metrics.daily_metrics(build_silver(spark, folder))


def daily_table(spark, folder) -> DataFrame:
    """Daily metrics materialised once in the shared checkpoint folder, as
    the lake stores them. Jobs that read daily rows twice (the latest date
    as a scalar, then the rows on it; prices and their NAV totals) would
    otherwise rebuild silver and its deduplication shuffle for each read.
    The table has one row per symbol and day."""
    return daily(spark, folder).checkpoint(eager=True)


def candle_normalize(spark, folder):
    """Every delivered kline typed as a candle (UTC times, numbers from
    decimal text, base and quote asset), before deduplication, with the
    landing path and array position it came from."""
    envelopes = _t(spark, folder, "kline_envelopes")
    return candles.conform_klines(candles.bronze_scan(envelopes, candles.SILVER_KLINE_FIELDS)).drop("response_id")


def kline_decode(spark, folder):
    """Recorded kline REST responses decoded into one row per kline."""
    return feeds.decode_kline_responses(_t(spark, folder, "feed_responses"))


def land_kline_envelopes(spark, folder):
    """Recorded kline REST responses landed as bronze envelopes."""
    return feeds.land_kline_envelopes(_t(spark, folder, "feed_responses"))


def bronze_roundtrip(spark, folder):
    """Recorded kline responses landed as JSON envelopes in a fresh bronze
    folder under the shared folder, read back and flattened: one row per
    kline with the file it was landed in."""
    from candlelake.sources import lake
    configure(spark)
    root = f"{lake.new_lake_root(spark)}/bronze/exchange/klines"
    lake.write_bronze_klines(feeds.land_kline_envelopes(_t(spark, folder, "feed_responses")), root)
    return candles.bronze_scan(lake.read_bronze_klines(spark, root))


def silver_roundtrip(spark, folder):
    """Silver written to a fresh lake (partitioned by interval and month)
    and scanned back with its declared schema."""
    from candlelake.sources import lake
    configure(spark)
    path = lake.table_path(lake.new_lake_root(spark), "market_candles")
    lake.write_silver(silver(spark, folder), path)
    return candles.silver_view(lake.read_silver(spark, path))


def gold_roundtrip(spark, folder):
    """Daily metrics written as a gold table in a fresh lake and read back."""
    from candlelake import schemas
    from candlelake.sources import lake
    configure(spark)
    path = lake.table_path(lake.new_lake_root(spark), "asset_daily_metrics")
    lake.write_gold(daily(spark, folder), path)
    return lake.read_or_default(spark, path, schema=schemas.DAILY)


def snapshot_quarantine(spark, folder):
    """Ticker and trades responses that cannot be landed, with the reason."""
    return feeds.snapshot_quarantine(_t(spark, folder, "feed_responses"))


# Gold --------------------------------------------------------------------

def daily_ohlcv(spark, folder):
    """Per symbol and UTC date: first open, high, low, last close and summed
    volumes of the hourly silver candles, before the windowed metrics."""
    return metrics.daily_ohlcv(build_silver(spark, folder), "1h")


def latest_snapshot(spark, folder):
    """Daily metrics rows on the table-wide latest date (a lagging symbol drops out)."""
    return portfolio.on_latest_date(daily_table(spark, folder))

def daily_metrics(spark, folder):
    """Daily per-symbol metrics from hourly silver candles."""
    return daily(spark, folder)


def intraday_metrics(spark, folder):
    return metrics.intraday_metrics(build_silver(spark, folder))


def candle_direction(spark, folder):
    return metrics.candle_direction(build_silver(spark, folder))


def calendar_features(spark, folder):
    return metrics.calendar_features(build_silver(spark, folder))


def price_ticker(spark, folder):
    return metrics.price_ticker(build_silver(spark, folder))


def exposures(spark, folder) -> DataFrame:
    return portfolio.portfolio_exposures(_t(spark, folder, "positions"), daily_table(spark, folder))


def portfolio_exposures(spark, folder):
    """Positions valued at the latest daily close with NAV and allocations."""
    return exposures(spark, folder)


def portfolio_nav_history(spark, folder):
    """Net asset value and profit of every portfolio, day by day."""
    return portfolio.nav_history(_t(spark, folder, "positions"), daily_table(spark, folder))


def portfolio_risk(spark, folder):
    """What each portfolio could lose in a day, by replaying past market days on today's holdings."""
    days = daily_table(spark, folder)
    return risk.portfolio_risk(portfolio.portfolio_exposures(_t(spark, folder, "positions"), days), days)


def return_correlations(spark, folder):
    """How strongly each pair of assets moves together, by their daily returns."""
    return risk.return_correlations(daily_table(spark, folder))


def refresh_changes(spark, folder, first_until="2026-05-04 00:00:00"):
    """Days added and restated by a second refresh of the daily metrics. The first one sees
    the envelopes ingested before ``first_until`` or at an unknown time, the second sees all."""
    from candlelake.plans import changes
    from candlelake.sources import lake
    configure(spark)
    root, envelopes = lake.new_lake_root(spark), _t(spark, folder, "kline_envelopes")
    ingested = F.col("metadata.ingestion_time_utc")
    changes.publish_daily(envelopes.where(ingested.isNull() | (ingested < F.lit(first_until).cast("timestamp"))), root)
    changes.publish_daily(envelopes, root)
    return changes.latest_changes(spark, root)


def strategy_sweep(spark, folder):
    """Moving-average strategies over a grid of settings on every asset, against holding it."""
    return strategies.strategy_sweep(build_silver(spark, folder))


def similar_patterns(spark, folder):
    """Past price patterns nearest to each asset's latest one, and what followed them."""
    return patterns.similar_patterns(_silver_once(spark, folder))


def asset_catalog(spark, folder):
    return portfolio.asset_catalog(_t(spark, folder, "positions"), _t(spark, folder, "instruments"))


def refresh_instruments(spark, folder):
    return portfolio.refresh_instruments(_t(spark, folder, "feed_responses"), _t(spark, folder, "instruments"))


# Stand-in tick tables ------------------------------------------------------

def events_hourly_candles(spark, folder):
    return candles.events_hourly_candles(_t(spark, folder, "events"))


def events_daily_metrics(spark, folder):
    return metrics.daily_metrics(candles.events_hourly_candles(_t(spark, folder, "events")))


def events_top_volatility(spark, folder):
    return reports.top_volatility(events_daily_metrics(spark, folder))


def lineitem_daily_metrics(spark, folder):
    return metrics.add_daily_metrics(candles.lineitem_daily_candles(_t(spark, folder, "lineitem")))


# Trades ------------------------------------------------------------------

def ohlc_resample(spark, folder):
    """Hourly candles from raw trades, replays counted once."""
    return candles.ohlc_resample(_t(spark, folder, "trades"))


def tick_daily_metrics(spark, folder):
    return metrics.daily_metrics(candles.ohlc_resample(_t(spark, folder, "trades")))


def top_traded_symbols(spark, folder):
    return trading.top_traded_symbols(_t(spark, folder, "trades"))


def trade_price_quantiles(spark, folder):
    return trading.trade_price_quantiles(_t(spark, folder, "trades"))


def approx_daily_unique_trades(spark, folder):
    return trading.approx_daily_unique_trades(_t(spark, folder, "trades"))


# Quality -----------------------------------------------------------------

def breaks(spark, folder, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """The suite reads silver five times (row checks, key counts, staleness,
    day moves, listed symbols); silver is built once and stored in the
    shared folder, from where each check reads only the columns it needs."""
    silver_df = _silver_once(spark, folder)
    return quality.quality_suite(silver_df, _t(spark, folder, "instruments"), as_of)


def _silver_once(spark, folder) -> DataFrame:
    from candlelake.session import run_dir
    rows, path = build_silver(spark, folder), run_dir(spark, "silver")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _row_check(spark, folder, check):
    as_of = config.DEFAULT_AS_OF
    return quality.row_breaks(build_silver(spark, folder), as_of).where(F.col("check_name") == check)


def dq_null_ohlcv(spark, folder):
    """One break per null open, high, low, close or volume cell of silver."""
    return _row_check(spark, folder, "null_ohlcv")


def dq_negative_price(spark, folder):
    """One break per negative price cell of silver (zero passes)."""
    return _row_check(spark, folder, "negative_price")


def dq_negative_volume(spark, folder):
    return _row_check(spark, folder, "negative_volume")


def dq_high_low(spark, folder):
    return _row_check(spark, folder, "high_less_than_low")


def dq_open_close_range(spark, folder):
    return _row_check(spark, folder, "open_close_outside_range")


def dq_duplicates(spark, folder):
    """Candle keys delivered more than once in bronze, with the count.
    (Silver is deduplicated, so over silver this check only guards the
    build; over the normalised klines it measures replayed deliveries.)"""
    return quality.duplicate_breaks(candle_normalize(spark, folder), config.DEFAULT_AS_OF)


def dq_stale(spark, folder):
    """Symbols whose newest candle over all intervals is older than the threshold."""
    return quality.stale_breaks(build_silver(spark, folder), config.DEFAULT_AS_OF)


def dq_return_outlier(spark, folder):
    """Symbol-days whose last close moved more than the threshold from the first."""
    return quality.outlier_breaks(build_silver(spark, folder), config.DEFAULT_AS_OF)


def dq_missing_symbols(spark, folder):
    """Listed trading symbols with no candle at all."""
    return quality.missing_reference_breaks(build_silver(spark, folder), _t(spark, folder, "instruments"),
                                            config.DEFAULT_AS_OF)


def dq_suite(spark, folder):
    """Every data-quality check over silver candles."""
    return breaks(spark, folder)


def break_history(spark, folder):
    """When each candle-level break was delivered, and when it was corrected."""
    return quality.break_history(candles.conform_klines(
        candles.bronze_scan(_t(spark, folder, "kline_envelopes"), candles.SILVER_KLINE_FIELDS)))


def bar_feed_checks(spark, folder):
    return quality.bar_feed_checks(_t(spark, folder, "bar_feed"), _t(spark, folder, "instruments"),
                                   config.DEFAULT_AS_OF)


def dq_severity_summary(spark, folder):
    return quality.severity_summary(breaks(spark, folder))


def break_listing(spark, folder):
    return quality.break_listing(breaks(spark, folder))


def stale_alerts(spark, folder):
    return quality.stale_alerts(dq_stale(spark, folder))


def breaks_by_severity(spark, folder):
    return quality.breaks_by_severity(breaks(spark, folder))


# Feeds -------------------------------------------------------------------

def feed_fallback_series(spark, folder):
    return feeds.feed_fallback_series(build_silver(spark, folder),
                                      feeds.latest_feed_bars(_t(spark, folder, "bar_feed")))


def feed_fallback_all(spark, folder):
    return feeds.feed_fallback_all(build_silver(spark, folder),
                                   feeds.latest_feed_bars(_t(spark, folder, "bar_feed")))


def land_feed_snapshots(spark, folder):
    """Ticker and trades responses landed in a fresh lake's bronze; the envelopes read back."""
    from candlelake.sources import lake, landing
    configure(spark)
    root = lake.new_lake_root(spark)
    landing.land_snapshots(_t(spark, folder, "feed_responses"), root)
    return landing.read_snapshots(spark, root).select(
        "fetch_id", "endpoint", "symbol", "ingestion_time_utc", "response_count", "payload")


def exchange_ingest(spark, folder):
    """Fetched kline responses landed beside the bronze data so far, and silver brought up to date."""
    from candlelake.plans import ingest
    from candlelake.sources import lake
    configure(spark)
    root = lake.new_lake_root(spark)
    lake.write_silver(silver(spark, folder), lake.table_path(root, "market_candles"))
    ingest.ingest_klines(spark, _t(spark, folder, "feed_responses"), root)
    return ingest.ingested_candles(spark, root)


def ticker_audit(spark, folder):
    """Hourly candles against the exchange's 24-hour statistics, landed in a fresh lake's bronze."""
    from candlelake.sources import lake, landing
    configure(spark)
    root = lake.new_lake_root(spark)
    landing.land_snapshots(_t(spark, folder, "feed_responses"), root)
    tickers = landing.read_snapshots(spark, root).where(F.col("feed") == "ticker")
    return audit.audit_tickers(audit.ticker_statistics(tickers), build_silver(spark, folder))


def trade_recovery(spark, folder):
    """Trades of recorded recent-trades responses that the trade stream missed."""
    from candlelake.plans import recovery
    from candlelake.sources import lake
    configure(spark)
    root = lake.new_lake_root(spark)
    recovery.recover_trades(_t(spark, folder, "feed_responses"), _t(spark, folder, "trades"), root)
    return recovery.recovered_trades(spark, root)


def feed_reconciliation(spark, folder):
    """Candle counts and close differences of the secondary feed per series."""
    return feeds.feed_reconciliation(build_silver(spark, folder), feeds.latest_feed_bars(_t(spark, folder, "bar_feed")))


def backfill_plan(spark, folder):
    """Exchange requests that would fetch every missing candle of the listed symbols."""
    return backfill.backfill_plan(build_silver(spark, folder), _t(spark, folder, "instruments"))


# Reports -----------------------------------------------------------------

def recent_candles(spark, folder):
    return reports.recent_candles(build_silver(spark, folder))


def recent_daily_metrics(spark, folder):
    return reports.recent_daily_metrics(daily(spark, folder))


def top_volatility(spark, folder):
    return reports.top_volatility(daily_table(spark, folder))


def top_movers(spark, folder):
    return reports.top_movers(daily_table(spark, folder))


def price_summary(spark, folder):
    return reports.price_summary(daily_table(spark, folder))


def recent_averages(spark, folder):
    return reports.recent_averages(daily_table(spark, folder))


def max_drawdown(spark, folder):
    return reports.max_drawdown(daily_table(spark, folder))


def volume_summary(spark, folder):
    return reports.volume_summary(daily_table(spark, folder))


def nav_breakdown(spark, folder):
    return reports.nav_breakdown(exposures(spark, folder))


def exposure_listing(spark, folder):
    return reports.exposure_listing(exposures(spark, folder))


def nav_change(spark, folder):
    return reports.nav_change(exposures(spark, folder))


def question_routing(spark, folder):
    return routing.route_questions(_t(spark, folder, "questions"))


# Storage -----------------------------------------------------------------

def storage_usage(spark, folder):
    return storage.storage_usage(_t(spark, folder, "lake_files"))


def retention_plan(spark, folder):
    return storage.retention_plan(_t(spark, folder, "lake_files"))


# Forecasts ---------------------------------------------------------------

def forecast_median(spark, folder):
    return forecast.forecast_median(_t(spark, folder, "sample_paths"))


def forecast_band(spark, folder):
    band = forecast.forecast_band(_t(spark, folder, "sample_paths"))
    return band.select(*forecast.PATH_KEY, "forecast_time", "pred_close", "pred_close_low", "pred_close_high")


def live_forecast_table(spark, folder):
    return forecast.live_forecast_table(_t(spark, folder, "sample_paths"))


def forecast_lookup(spark, folder):
    return forecast.forecast_lookup(live_forecast_table(spark, folder))


def forecast_overlay(spark, folder):
    return forecast.forecast_overlay(live_forecast_table(spark, folder), build_silver(spark, folder))


def forecast_grid(spark, folder):
    return forecast.forecast_grid(build_silver(spark, folder))


def lookback_context(spark, folder):
    return forecast.lookback_context(build_silver(spark, folder))


def amount_feature(spark, folder):
    return forecast.amount_feature(lookback_context(spark, folder))


def context_zscore(spark, folder):
    return forecast.context_zscore(lookback_context(spark, folder))


# Backtests ---------------------------------------------------------------

def positions(spark, folder, paths: DataFrame | None = None) -> DataFrame:
    """Silver bars of the series with backtest paths, numbered. Scoring reads
    them in several joins (actuals, anchor closes, history), so they are built
    once and checkpointed to the shared folder."""
    paths = _t(spark, folder, "sample_paths") if paths is None else paths
    return backtest.path_positions(build_silver(spark, folder), paths).checkpoint(eager=True)


def select_anchors(spark, folder):
    return backtest.select_anchors(build_silver(spark, folder))


def anchor_history(spark, folder):
    silver_df = build_silver(spark, folder)
    pos = series_positions(silver_df.where(silver_df.interval.isin(*config.BACKTEST_INTERVALS)))
    return backtest.anchor_history(backtest.select_anchors(silver_df, positions=pos), pos)


def anchor_actuals(spark, folder):
    return backtest.anchor_actuals(_t(spark, folder, "sample_paths"), positions(spark, folder))


def anchor_metrics(spark, folder):
    return backtest.anchor_metrics(_t(spark, folder, "sample_paths"), positions(spark, folder))


def backtest_metrics(spark, folder):
    return backtest.backtest_metrics(_t(spark, folder, "sample_paths"), positions(spark, folder))


def horizon_curve(spark, folder):
    return backtest.horizon_curve(_t(spark, folder, "sample_paths"), positions(spark, folder))


def backtest_sweep(spark, folder):
    return backtest.backtest_sweep(_t(spark, folder, "sample_paths"), positions(spark, folder))


def backtest_replay(spark, folder):
    return backtest.backtest_replay(_t(spark, folder, "sample_paths"), positions(spark, folder))


def replay_candles(spark, folder):
    return backtest.replay_candles(_t(spark, folder, "sample_paths"), positions(spark, folder))


def backtest_report(spark, folder, symbol="QVELUSDT", interval="1h"):
    """Only the reported series is scored."""
    paths = _t(spark, folder, "sample_paths").where((F.col("symbol") == symbol) & (F.col("interval") == interval))
    pos = positions(spark, folder, paths)
    steps = backtest.scored_steps(paths, pos)
    per = backtest.anchor_metrics(paths, pos, steps=steps)
    return backtest.backtest_report(backtest.backtest_metrics(paths, pos, per_anchor=per),
                                    backtest.horizon_curve(paths, pos, steps=steps), symbol, interval)


def forecast_track_record(spark, folder):
    """Whether the matured forecasts of each series and setting beat a persistence baseline after fees."""
    from candlelake.sources import lake
    configure(spark)
    root = lake.new_lake_root(spark)
    track_record.record_outcomes(_t(spark, folder, "sample_paths"), build_silver(spark, folder), root)
    return track_record.refresh_track_record(spark, root)


def forecast_trades(spark, folder):
    """Trades on the stored backtest forecasts, one position at a time per series."""
    steps = backtest.scored_steps(_t(spark, folder, "sample_paths"), positions(spark, folder))
    return simulation.forecast_trades(steps)


def band_scale_fit(spark, folder):
    return backtest.band_scale_fit(_t(spark, folder, "sample_paths"), positions(spark, folder))


# Lake refresh, views and SQL ------------------------------------------------

def lake_refresh(spark, folder):
    """One full refresh into a fresh lake under the shared folder; rows per stage."""
    from candlelake.plans import refresh
    from candlelake.sources import lake
    configure(spark)
    return refresh.refresh_report(spark, refresh.refresh(spark, folder, lake.new_lake_root(spark)))


def refresh_with_forecasts(spark, folder):
    """A full refresh into a fresh lake with forecasts and backtests; the rows behind each served view."""
    from candlelake.plans import refresh
    from candlelake.sources import lake
    configure(spark)
    root = lake.new_lake_root(spark)
    refresh.refresh_with_forecasts(spark, folder, root)
    return refresh.view_report(spark, root)


def built_lake(spark, folder) -> str:
    from candlelake.plans import refresh
    from candlelake.sources import lake
    configure(spark)
    root = lake.new_lake_root(spark)
    refresh.refresh(spark, folder, root)
    return root


def lake_views(spark, folder):
    """Views over a freshly refreshed lake; one row per view and whether it exists."""
    from candlelake.sources import lake
    return lake.register_views(spark, built_lake(spark, folder))


# An assistant-style question over the views, with a bound parameter.
RECENT_RETURNS_SQL = (
    "SELECT symbol, date, close, daily_return, volatility_7d FROM v_asset_daily_metrics "
    "WHERE symbol = :symbol ORDER BY date DESC")


def lake_sql(spark, folder):
    """Bound-parameter SQL over the lake's views, capped as an assistant query."""
    from candlelake.sources import lake
    lake.register_views(spark, built_lake(spark, folder))
    return lake.lake_sql(spark, RECENT_RETURNS_SQL, {"symbol": "QVELUSDT"}, assistant=True,
                         cap=config.ASSISTANT_ROW_CAP)


# Streams ---------------------------------------------------------------------

def _stream_root(spark):
    from candlelake.session import run_dir
    configure(spark)
    return run_dir(spark, "stream")


def stream_silver(spark, folder):
    """Silver kept current from the envelope stream; the table after the last batch."""
    from candlelake.sources import lake
    from candlelake.streaming import lake_stream
    root = _stream_root(spark)
    lake_stream.stream_silver(spark, table_path(folder, "kline_envelopes"), root,
                              f"{root}/_checkpoints/silver").awaitTermination()
    return candles.silver_view(lake.read_silver(spark, lake.table_path(root, "market_candles")))


def stream_gold(spark, folder):
    """Daily metrics kept in step with the envelope stream; the daily table after the last batch."""
    from candlelake import schemas
    from candlelake.sources import lake
    from candlelake.streaming import lake_stream
    root = _stream_root(spark)
    lake_stream.stream_gold(spark, table_path(folder, "kline_envelopes"), root, f"{root}/_checkpoints/gold",
                            _t(spark, folder, "positions")).awaitTermination()
    return lake.read_or_default(spark, lake.table_path(root, "asset_daily_metrics"), schema=schemas.DAILY) \
        .select(*metrics.DAILY_COLUMNS)


def stream_quality(spark, folder):
    """Quality breaks kept current from the envelope stream; the table after the last batch."""
    from candlelake.sources import lake
    from candlelake.streaming import lake_stream
    root = _stream_root(spark)
    lake_stream.stream_quality(spark, table_path(folder, "kline_envelopes"), root, f"{root}/_checkpoints/quality",
                               _t(spark, folder, "instruments"), config.DEFAULT_AS_OF).awaitTermination()
    return lake.read_or_default(spark, lake.table_path(root, "data_quality_breaks")).select(*quality.BREAK_COLUMNS)


def stream_tick_candles(spark, folder):
    """One-minute candles maintained from the trade stream; the table after the last batch."""
    from candlelake.streaming import tick_stream
    root = _stream_root(spark)
    tick_stream.stream_tick_candles(spark, table_path(folder, "trades"), root,
                                    f"{root}/_checkpoints/ticks").awaitTermination()
    return tick_stream.read_candles(spark, root).select(*candles.CANDLE_COLUMNS)


def stream_tick_candles_late(spark, folder):
    """One-minute candles after a late batch has revised earlier days: first the trades
    received on their own day, then all others."""
    from candlelake.streaming import tick_stream
    root = _stream_root(spark)
    for step, only in (("on_time", tick_stream.on_time()), ("late", ~tick_stream.on_time())):
        tick_stream.stream_tick_candles(spark, table_path(folder, "trades"), root, f"{root}/_checkpoints/{step}",
                                        only=only).awaitTermination()
    return tick_stream.read_candles(spark, root).select(*candles.CANDLE_COLUMNS, "late_trades")


def stream_band_breaches(spark, folder):
    """Forecasts whose uncertainty band live trades have left; the alerts after the last batch."""
    from candlelake.streaming import band_stream
    root = _stream_root(spark)
    bands = forecast_band(spark, folder).checkpoint()
    band_stream.stream_band_breaches(spark, table_path(folder, "trades"), bands, root,
                                     f"{root}/_checkpoints/bands").awaitTermination()
    return band_stream.read_alerts(spark, root)


# Forecaster runs ---------------------------------------------------------------

def forecast_paths(spark, folder):
    """Sampled and deterministic future paths from every series' newest context."""
    from candlelake.plans import forecasting
    return forecasting.live_paths(build_silver(spark, folder))


def price_forecasts(spark, folder):
    """The predictions table built by running the forecaster over all series."""
    from candlelake.plans import forecasting
    return forecasting.price_forecasts(build_silver(spark, folder))


def walk_forward(spark, folder):
    """Backtest accuracy per run and series from forecasts at past anchors."""
    from candlelake.plans import forecasting
    return forecasting.walk_forward(build_silver(spark, folder))["metrics"]


def trained_forecasts(spark, folder, cut_off="2026-04-15 00:00:00"):
    """One-step forecasts with a band for every candle since ``cut_off``, by a model trained on the candles before."""
    from candlelake.operators import trained
    from candlelake.sources import lake
    configure(spark)
    table = f"{lake.new_lake_root(spark)}/models/next_close"
    candles_ = build_silver(spark, folder)
    trained.store_model(trained.fit(candles_, cut_off), table)
    return trained.forecast(candles_, trained.stored_model(spark, table), cut_off)


# Exchange sources ----------------------------------------------------------------

def _recording(spark, folder) -> str:
    """Recorded responses stored for replay."""
    from candlelake.session import run_dir
    from candlelake.sources import exchange
    responses = _t(spark, folder, "feed_responses")
    path = run_dir(spark, "recording")
    exchange.store_recording(responses, path)
    return path


def _recorded_series(spark, recording, endpoint):
    """Series present among recorded responses (bounded by the number of series)."""
    rows = spark.read.parquet(recording).where(F.col("endpoint") == endpoint) \
        .select("symbol", "interval").distinct().collect()
    symbols = sorted({r["symbol"] for r in rows if r["symbol"]})
    intervals = sorted({r["interval"] for r in rows if r["interval"]})
    return symbols, intervals


def source_klines(spark, folder):
    """Recent klines for every recorded series, read through the exchange
    source (replaying recorded responses) and decoded into kline fields."""
    from candlelake.sources import exchange
    exchange.register(spark)
    recording = _recording(spark, folder)
    symbols, intervals = _recorded_series(spark, recording, "/api/v3/klines")
    raw = (spark.read.format("exchange").option("endpoint", "/api/v3/klines")
           .option("symbols", ",".join(symbols)).option("intervals", ",".join(intervals))
           .option("transport", "replay").option("replay", recording).load())
    return feeds.decode_kline_responses(raw)


def source_market_feeds(spark, folder):
    """24-hour tickers, recent trades and exchange info as raw JSON rows,
    read through the exchange source (replaying recorded responses)."""
    from candlelake.sources import exchange
    exchange.register(spark)
    recording = _recording(spark, folder)
    out = None
    for endpoint in ("/api/v3/ticker/24hr", "/api/v3/trades", "/api/v3/exchangeInfo"):
        symbols, _ = _recorded_series(spark, recording, endpoint)
        df = (spark.read.format("exchange").option("endpoint", endpoint).option("symbols", ",".join(symbols))
              .option("transport", "replay").option("replay", recording).load())
        out = df if out is None else out.unionByName(df)
    return out
