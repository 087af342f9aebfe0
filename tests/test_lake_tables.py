"""Landing of exchange responses, and a refresh with forecasts."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from candlelake.operators import backtest, candles, forecast
from candlelake.plans import ingest, refresh, track_record
from candlelake.sources import lake, landing
from candlelake.sources.tables import read_table

from helpers import assert_frames_match

RESPONSE = ("response_id long, endpoint string, symbol string, interval string, request_params string, "
            "requested_at timestamp, http_status int, latency_ms int, body string")
KEY = ["symbol", "interval", "open_time_utc"]


def response(key, endpoint, body, status=200, hour=1, symbol="AUSDT", interval=None):
    """A made-up exchange response."""
    at = datetime(2026, 5, 1, hour, tzinfo=timezone.utc)
    return key, f"/api/v3/{endpoint}", symbol, interval, "{}", at, status, 5, body


def kline(minute, close):
    return f'[{1777593600000 + 60000 * minute},"1","9","1","{close}","2",{1777593659999 + 60000 * minute},"3",4,"1","1","0"]'


def test_snapshots_land_once_and_rejects_keep_their_reason(spark, scratch_dir):
    rows = [response(1, "ticker/24hr", '{"p": "1"}'), response(2, "trades", '[{"id": 1}, {"id": 2}]', symbol="B/USDT"),
            response(3, "trades", "[", symbol=None), response(4, "ticker/24hr", "{}", 503), response(5, "klines", "[]")]
    responses = spark.createDataFrame(rows + rows[:1], RESPONSE)
    assert landing.land_snapshots(responses.where("response_id < 2"), scratch_dir) == 1
    assert landing.land_snapshots(responses, scratch_dir) == 3
    assert landing.land_snapshots(responses, scratch_dir) == 0
    kept = landing.read_snapshots(spark, scratch_dir)
    assert {(r.fetch_id, r.feed, r.symbol, str(r.date), r.response_count, r.payload) for r in kept.collect()} == {
        (1, "ticker", "AUSDT", "2026-05-01", 1, '[{"p": "1"}]'),
        (2, "trades", "B/USDT", "2026-05-01", 2, '[{"id": 1}, {"id": 2}]')}
    bad = landing.read_snapshots(spark, scratch_dir, landing.QUARANTINED)
    assert {(r.fetch_id, r.symbol, r.reason, r.body) for r in bad.collect()} == {
        (3, None, "not_json_array", "["), (4, "AUSDT", "http_status", "{}")}


def test_ingested_klines_follow_the_order_of_precedence(spark, scratch_dir):
    first = [response(1, "klines", f"[{kline(0, 5)},{kline(1, 5)}]", interval="1m", hour=2),
             response(2, "klines", f"[{kline(0, 6)},{kline(0, 7)}]", interval="1m", hour=2),
             response(3, "klines", f"[{kline(1, 8)}]", interval="1m", hour=1),
             response(4, "klines", '{"code": -1}', interval="1m"), response(5, "klines", "[7]", interval="1m"),
             response(6, "klines", "[]", 500, interval="1m")]
    responses = spark.createDataFrame(first, RESPONSE)
    ingest.ingest_klines(spark, responses, scratch_dir)
    once = {(r.open_time_utc.minute, r.close, r.response_id) for r in ingest.ingested_candles(spark, scratch_dir).collect()}
    assert once == {(0, 7.0, 2), (1, 5.0, 1)}
    ingest.ingest_klines(spark, responses, scratch_dir)
    assert {(r.open_time_utc.minute, r.close, r.response_id) for r in ingest.ingested_candles(spark, scratch_dir).collect()} == once
    assert {(r.fetch_id, r.reason) for r in landing.read_klines(spark, scratch_dir, landing.QUARANTINED).collect()} == {
        (4, "not_json_array"), (5, "not_kline_rows"), (6, "http_status")}


def test_refresh_with_forecasts_fills_all_views_and_repeats(spark, sf001, scratch_dir):
    stages = refresh.refresh_with_forecasts(spark, sf001, scratch_dir)
    assert all(error is None for _, _, error in stages)
    first = {r.view: r.rows for r in refresh.view_report(spark, scratch_dir).collect()}
    assert len(first) == 8 and all(first.values())
    paths = read_table(spark, sf001, "sample_paths")
    assert_frames_match(spark.table("v_asset_price_predictions"), forecast.live_forecast_table(paths).toPandas(),
                        ["symbol", "interval", "mode", "lookback", "step"])
    positions = backtest.path_positions(candles.build_silver(read_table(spark, sf001, "kline_envelopes")), paths)
    assert_frames_match(spark.table("v_asset_backtest_metrics"), backtest.backtest_metrics(paths, positions).toPandas(),
                        ["run_id", "symbol", "interval"])
    scored = spark.table("v_asset_backtest_metrics").agg(F.sum("n_anchors")).first()[0]
    assert spark.table("v_asset_backtest_forecasts").select("run_id", "symbol", "interval", "anchor_time").distinct().count() == scored
    # Without forecasts the tables stay, and a failed stage is reported.
    assert [rows for _, rows, _ in refresh.refresh_forecasts(spark, paths.limit(0), scratch_dir)] == [0, 0]
    broken = refresh.refresh_forecasts(spark, paths.drop("pred_close"), scratch_dir)
    assert all(rows is None and error for _, rows, error in broken)
    assert {r.view: r.rows for r in refresh.view_report(spark, scratch_dir).collect()} == first


def test_outcomes_are_stored_once(spark, sf01, scratch_dir):
    paths, silver = read_table(spark, sf01, "sample_paths"), candles.build_silver(read_table(spark, sf01, "kline_envelopes"))
    early = silver.where("open_time_utc < '2026-05-01 00:00:00'")
    first = track_record.record_outcomes(paths, early, scratch_dir)
    second = track_record.record_outcomes(paths, silver, scratch_dir)
    assert first > 0 and second > 0 and track_record.record_outcomes(paths, silver, scratch_dir) == 0
    assert first + second == track_record.matured_steps(paths, silver).count()
    assert track_record.refresh_track_record(spark, scratch_dir).count() > 0


def test_track_record_by_hand(spark):
    # Made-up outcomes of two hourly forecasts, the second without a candle before its anchor.
    rows = [(1, "A", "1h", 23, "live", "sampled", 256, 11.0, 9.0, 12.0, 10.0, 8.0, 7.0),
            (1, "A", "1h", 24, "live", "sampled", 256, 9.0, 8.0, 9.5, 10.0, 8.0, 9.0),
            (2, "A", "1h", 24, "live", "sampled", 256, 10.0, 8.0, 12.0, 10.0, 8.0, None),
            (3, "B", "1h", 2, "live", "sampled", 256, 10.0, 8.0, 12.0, 10.0, 8.0, 7.0)]
    table = spark.createDataFrame(rows, "run_id long, symbol string, interval string, step int, run_kind string, mode string, lookback int, "
                                        "pred double, lo double, hi double, actual double, anchor double, prev double")
    (row,) = track_record.track_record(table).collect()
    assert (row.symbol, row.n_forecasts, row.directional_accuracy, row.baseline_accuracy, row.avg_move, row.passed) == ("A", 1, 1.0, 0.0, 0.25, True)
    assert abs(row.mape - 0.2 / 3) < 1e-12 and abs(row.band_coverage - 2 / 3) < 1e-12 and abs(row.net_edge - 0.248) < 1e-12


def test_small_responses_are_landed_by_several_tasks(spark, scratch_dir):
    # Made-up responses: one ticker of each of 64 symbols.
    responses = spark.range(64).selectExpr(
        "id AS response_id", "'/api/v3/ticker/24hr' AS endpoint", "concat('S', id) AS symbol", "CAST(NULL AS STRING) AS interval",
        "'{}' AS request_params", "timestamp'2026-01-05 01:00:00' AS requested_at", "200 AS http_status", "'{}' AS body")
    assert landing.land_snapshots(responses, scratch_dir) == 64
    tasks = {path.rsplit("/", 1)[1].split("-")[1] for path in landing.read_snapshots(spark, scratch_dir).inputFiles()}
    assert len(tasks) > 1



def test_landed_responses_of_many_symbols_share_files(spark, scratch_dir):
    # Made-up responses: one ticker and one kline response of each of 200 symbols on one day.
    responses = spark.range(400).selectExpr(
        "id AS response_id", "if(id < 200, '/api/v3/ticker/24hr', '/api/v3/klines') AS endpoint", "concat('S', id % 200) AS symbol",
        "if(id < 200, NULL, '1h') AS interval", "'{}' AS request_params", "timestamp'2026-01-05 01:00:00' AS requested_at",
        "200 AS http_status", "if(id < 200, '{}', '[]') AS body")
    assert landing.land_snapshots(responses, scratch_dir) == landing.land_klines(responses, scratch_dir) == 200
    for landed in (landing.read_snapshots(spark, scratch_dir), landing.read_klines(spark, scratch_dir)):
        assert landed.select("symbol").distinct().count() == 200
        assert len(landed.inputFiles()) <= 20
