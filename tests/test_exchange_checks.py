"""Ticker audit, recovered trades, changes of a refresh, and band alerts over made-up rows."""

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from candlelake.operators import audit
from candlelake.plans import changes, recovery
from candlelake.sources import landing
from candlelake.sources.tables import read_table
from candlelake.streaming import band_stream

START = datetime(2026, 1, 5, tzinfo=timezone.utc)
RESPONSES = "response_id long, endpoint string, symbol string, interval string, request_params string, requested_at timestamp, http_status int, latency_ms int, body string"


def millis(hours):
    return int((START + timedelta(hours=hours)).timestamp() * 1000)


def response(number, feed, body, symbol="A", status=200):
    asked = json.dumps({"symbol": symbol} if symbol else {"limit": 5})
    return (number, f"/api/v3/{feed}", symbol, None, asked, START + timedelta(hours=30, seconds=number), status, 1, body if isinstance(body, str) else json.dumps(body))


def test_tickers_against_hourly_candles(spark, scratch_dir):
    def ticker(close_time, last="33.0", volume="48.0"):
        return {"closeTime": close_time, "lastPrice": last, "highPrice": "43", "lowPrice": "8", "volume": volume}

    # At hour 23.5 the candles of hours 0 to 23 count, and at hour 24 those of hours 1 to 24.
    answers = [ticker(millis(23.5)), ticker(millis(23.5), last="33.1"), ticker(millis(24), last="34.0", volume="48.001"), ticker(millis(25)),
               ticker(millis(23.5), last="N/A"), ticker("soon")]
    rows = [response(i, "ticker/24hr", a) for i, a in enumerate(answers)] + [response(8, "ticker/24hr", '{"closeTime": 1'), response(9, "ticker/24hr", "{}", symbol=None)]
    landing.land_snapshots(spark.createDataFrame(rows, RESPONSES), scratch_dir)
    candles = spark.createDataFrame([("A", "1h", START + timedelta(hours=h), 10.0 + h, 43.0, 8.0, 2.0) for h in range(25)] + [("A", "5m", START, 1.0, 99.0, 0.0, 1.0)],
                                    "symbol string, interval string, open_time_utc timestamp, close double, high double, low double, volume double")
    tickers = audit.ticker_statistics(landing.read_snapshots(spark, scratch_dir))
    found = {r.response_id: (r.candles, r.candle_close, r.candle_volume, r.status) for r in audit.audit_tickers(tickers, candles).collect()}
    assert found == {0: (24, 33.0, 48.0, "agrees"), 1: (24, 33.0, 48.0, "differs"), 2: (24, 34.0, 48.0, "agrees"), 3: (23, 34.0, 46.0, "incomplete"),
                     4: (24, 33.0, 48.0, "incomplete"), 5: (0, None, None, "incomplete"), 9: (0, None, None, "incomplete")}


def test_missed_trades_are_recovered_once(spark, scratch_dir):
    def trade(number, price="2.5", qty="1", time=millis(1), maker=True):
        return {"id": number, "price": price, "qty": qty, "time": time, "isBuyerMaker": maker}

    rows = [response(2, "trades", [trade(1), trade(2, price="7"), trade(3, qty="?", maker=None)]), response(1, "trades", [trade(2, price="6"), trade(2, price="5")]),
            response(3, "trades", [trade("x"), trade(4, time="never"), trade(5, price="0"), trade(6, price="-"), 7]), response(4, "trades", [trade(1)], symbol="B"),
            response(5, "trades", [trade(8)], symbol=None), response(6, "trades", "[{"), response(7, "trades", [trade(9)], status=500)]
    responses = spark.createDataFrame(rows, RESPONSES)
    trades = spark.createDataFrame([("A", 1, -1.0), ("b", 1, 1.0), ("A", 1, 2.0)], "symbol string, trade_id long, price double")
    assert recovery.recover_trades(responses, trades, scratch_dir) == 3
    found = recovery.recovered_trades(spark, scratch_dir)
    assert {(r.symbol, r.trade_id): (r.price, r.qty, r.is_buyer_maker, r.response_id) for r in found.collect()} == {
        ("A", 2): (6.0, 1.0, True, 1), ("A", 3): (2.5, None, None, 2), ("B", 1): (2.5, 1.0, True, 4)}
    assert {(r.response_id, r.pos): r.reason for r in recovery.rejected_trades(spark, scratch_dir).collect()} == {
        (3, 0): "unreadable_id", (3, 1): "unreadable_time", (3, 2): "price_not_positive", (3, 3): "unreadable_price", (3, 4): "unreadable_id", (5, 0): "no_symbol"}
    assert {r.fetch_id for r in landing.read_snapshots(spark, scratch_dir, landing.QUARANTINED).collect()} == {6, 7}
    assert recovery.recover_trades(responses, trades, scratch_dir) == 0
    assert recovery.rejected_trades(spark, scratch_dir).count() == 6
    everything = trades.select("symbol", "trade_id").unionAll(found.select("symbol", "trade_id"))
    assert recovery.recover_trades(responses, everything, f"{scratch_dir}/other") == 0


def test_changes_of_the_published_metrics(spark, sf001, scratch_dir):
    envelopes = read_table(spark, sf001, "kline_envelopes")
    changes.publish_daily(envelopes, scratch_dir)
    everything = changes.latest_changes(spark, scratch_dir)
    assert everything.where("change = 'added'").count() == everything.count() > 0
    changes.publish_daily(envelopes, scratch_dir)
    assert changes.latest_changes(spark, scratch_dir).isEmpty()
    day = lambda symbol, price, volume: (symbol, START.date(), price, volume)
    schema = "symbol string, date date, close double, volume double"
    others = [F.lit(None).cast("double").alias(c) for c in changes.DAILY_COLUMNS if c not in ("symbol", "date", "close", "volume")]
    one = spark.createDataFrame([day("A", 1.0, 5.0), day("B", None, 2.0), day("C", 1.0, 2.0), day("GONE", 1.0, 1.0)], schema).select("*", *others)
    two = spark.createDataFrame([day("A", 1.0 + 1e-12, 6.0), day("B", 3.0, 2.0), day("C", 1.0, 2.0), day("NEW", 1.0, 1.0)], schema).select("*", *others)
    found = {r.symbol: (r.change, r.changed_columns, r.old_volume, r.new_volume) for r in changes.metric_changes(one, two).collect()}
    assert found == {"A": ("restated", ["volume"], 5.0, 6.0), "B": ("restated", ["close"], 2.0, 2.0), "NEW": ("added", None, None, 1.0)}


def test_band_alerts_do_not_depend_on_batches(spark, scratch_dir):
    at = lambda minutes: START + timedelta(minutes=minutes)
    bands = spark.createDataFrame(
        [(1, "A", "1h", at(-60), 1, at(0), 5.0, 6.0), (1, "A", "1h", at(-60), 2, at(60), 7.0, 8.0), (2, "A", "5m", at(28), 1, at(33), 5.0, 6.0), (3, "B", "1d", at(-1440), 1, at(0), 1.0, 2.0)],
        "run_id long, symbol string, interval string, anchor_time timestamp, step int, forecast_time timestamp, pred_close_low double, pred_close_high double")
    # id, price, minute of the trade, minute of receipt
    trades = [(1, 6.0, 5, 5), (2, 6.5, 37.9, 38), (3, 4.0, 70, 70), (2, 6.5, 37.9, 80), (4, 9.0, 38, 81), (5, 4.5, 2, 3000), (3, 4.0, 70, 3001), (6, 0.0, 3, 3002)]
    table = spark.createDataFrame([("A", i, p, 1.0, at(t), False, at(r)) for i, p, t, r in trades],
                                  "symbol string, trade_id long, price double, qty double, trade_time timestamp, is_buyer_maker boolean, received_at timestamp")
    want = {(1, 1, 5, "below", 4), (2, 1, 2, "above", 1)}
    for batches in (1, 3):
        source, root = f"{scratch_dir}/in{batches}", f"{scratch_dir}/out{batches}"
        for n in range(batches):
            low, high = n * len(trades) // batches, (n + 1) * len(trades) // batches
            table.orderBy("received_at").offset(low).limit(high - low).coalesce(1).write.mode("append").parquet(source)
        band_stream.stream_band_breaches(spark, source, bands, root, f"{root}/checkpoint", files_per_batch=1).awaitTermination()
        assert {(r.run_id, r.step, r.trade_id, r.side, r.breaches) for r in band_stream.read_alerts(spark, root).collect()} == want
        band_stream.merge_breaches(spark, table, bands, root)       # a batch seen again
        assert {(r.run_id, r.step, r.trade_id, r.side, r.breaches) for r in band_stream.read_alerts(spark, root).collect()} == want
