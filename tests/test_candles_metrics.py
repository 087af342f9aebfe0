import datetime as dt

from pyspark.sql import functions as F

from candlelake import reference_sql
from candlelake.operators import candles, metrics
from candlelake.sources.tables import read_table

from helpers import assert_frames_match, duck


def test_silver_matches_reference_sql(spark, sf01):
    silver = candles.silver_view(candles.build_silver(read_table(spark, sf01, "kline_envelopes")))
    expected = duck(sf01, reference_sql.load("operators", "silver_candles"))
    assert_frames_match(silver, expected, ["symbol", "interval", "open_time_utc"])


def test_silver_on_odd_rows(spark, odd):
    silver = candles.silver_view(candles.build_silver(read_table(spark, odd, "kline_envelopes")))
    expected = duck(odd, reference_sql.load("operators", "silver_candles"))
    assert_frames_match(silver, expected, ["symbol", "interval", "open_time_utc"])


def test_daily_metrics_matches_reference_sql(spark, sf01):
    silver = candles.silver_view(candles.build_silver(read_table(spark, sf01, "kline_envelopes")))
    daily = metrics.daily_metrics(silver)
    sql = reference_sql.compose(reference_sql.load("operators", "daily_metrics"),
                                silver_candles=reference_sql.load("operators", "silver_candles"))
    assert_frames_match(daily, duck(sf01, sql), ["symbol", "date"], list(metrics.DAILY_COLUMNS))


def _bars(spark, closes, volumes=None):
    start = dt.date(2026, 1, 1)
    rows = []
    for i, c in enumerate(closes):
        v = 1000.0 if volumes is None else volumes[i]
        rows.append(("BTCUSDT", start + dt.timedelta(days=i), c - 2.0, c + 3.0, c - 7.0, c, v, v * 100.0, 500))
    return spark.createDataFrame(
        rows, "symbol string, date date, open double, high double, low double, close double, "
              "volume double, quote_volume double, trade_count bigint")


def test_forty_day_series_by_hand(spark):
    out = metrics.add_daily_metrics(_bars(spark, [102.0 + d for d in range(40)])).orderBy("date").collect()
    assert abs(out[1].daily_return - 1 / 102) < 1e-12
    assert out[0].volatility_7d is None and out[1].volatility_7d is None
    assert out[2].volatility_7d is not None
    assert out[5].sma_7 is None and out[6].sma_7 == 105.0
    assert out[28].sma_30 is None and out[29].sma_30 == 116.5
    assert all(r.drawdown == 0.0 for r in out)
    assert all(r.vwap_approx == 100.0 for r in out)
    assert [r.liquidity_proxy for r in out[:6]] == [None] * 6
    assert all(r.liquidity_proxy == 1.0 for r in out[6:])


def test_drawdown_and_zero_volume(spark):
    out = metrics.add_daily_metrics(_bars(spark, [100.0, 120.0, 90.0, 110.0],
                                          volumes=[1.0, 0.0, 1.0, 1.0])).orderBy("date").collect()
    assert [round(r.drawdown, 12) for r in out] == [0.0, 0.0, -0.25, round(110 / 120 - 1, 12)]
    assert out[1].vwap_approx == 120.0 and out[1].liquidity_proxy == 0.0


def test_daily_rollup_counts_one_interval(spark):
    t = dt.datetime(2026, 1, 1, 0, 0)
    rows = [("BTCUSDT", "1h", t + dt.timedelta(hours=h), t + dt.timedelta(hours=h + 1), 1.0, 2.0, 0.5, 1.5, 10.0, 15.0, 3)
            for h in range(24)]
    rows.append(("BTCUSDT", "1d", t, t + dt.timedelta(days=1), 1.0, 2.0, 0.5, 1.5, 240.0, 360.0, 72))
    df = spark.createDataFrame(rows, "symbol string, interval string, open_time_utc timestamp, close_time_utc timestamp, "
                                     "open double, high double, low double, close double, volume double, "
                                     "quote_volume double, trade_count bigint")
    assert metrics.daily_ohlcv(df, "1h").collect()[0].volume == 240.0
    assert metrics.daily_ohlcv(df, None).collect()[0].volume == 480.0


def test_decimal_text_rules(spark):
    from candlelake.functions.columns import decimal_text
    # Malformed exchange text, made up for the test.
    texts = [" 12.5 ", "", "N/A", "NaN", "1,024.50", "1.2.3", "-3", "0E-8", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(decimal_text("t").alias("v")).collect()]
    assert got == [12.5, None, None, None, None, None, -3.0, 0.0, None]


def test_hourly_resample_matches_minute_rollup(spark, sf001):
    trades = read_table(spark, sf001, "trades")
    hourly = candles.ohlc_resample(trades)
    minute = candles.ohlc_resample(trades, 60, "1m")
    rolled = minute.groupBy("symbol", F.date_trunc("hour", "open_time_utc").alias("open_time_utc")).agg(
        F.max("high").alias("high"), F.min("low").alias("low"),
        F.sum("trade_count").alias("trade_count"))
    joined = hourly.join(rolled, ["symbol", "open_time_utc"], "full")
    assert joined.where((hourly.high != rolled.high) | (hourly.low != rolled.low)
                        | (hourly.trade_count != rolled.trade_count)
                        | hourly.high.isNull() | rolled.high.isNull()).count() == 0


def test_event_candles_skip_events_without_time(spark):
    t = dt.datetime(2026, 1, 1, 10, 15)
    events = spark.createDataFrame(
        [(5, "btc", 100.0, '{"k": 1}', t), (1, "btc", 104.0, '{"k": 0}', t + dt.timedelta(minutes=30)),
         (2, "btc", 500.0, '{"k": 9}', None), (3, "btc", 0.0, '{"k": 2}', t)],
        "event_id long, event_type string, value double, props string, ts timestamp")
    out = candles.events_hourly_candles(events).collect()
    assert len(out) == 1
    bar = out[0]
    assert bar.open_time_utc == dt.datetime(2026, 1, 1, 10, 0)
    assert (bar.open, bar.high, bar.low, bar.close) == (100.0, 104.0, 100.0, 104.0)
    assert bar.volume == 3.0 and bar.trade_count == 2


def test_events_of_one_time_are_ordered_by_id_then_price(spark):
    t = dt.datetime(2026, 1, 1, 10, 15)
    events = spark.createDataFrame([(i, "btc", price, '{"k": 1}', t) for i, price in ((2, 5.0), (1, 7.0), (1, 6.0), (3, 8.0), (3, 9.0), (2, 20.0))],
                                   "event_id long, event_type string, value double, props string, ts timestamp")
    (bar,) = candles.events_hourly_candles(events).collect()
    assert (bar.open, bar.high, bar.low, bar.close) == (6.0, 20.0, 5.0, 9.0)


def test_a_candle_without_close_time_still_opens_its_day(spark):
    rows = spark.createDataFrame([("A", "1h", dt.datetime(2026, 1, 1, hour), close, 1.0, 2.0, 1.0, 2.0, 1.0, 1.0, 1)
                                  for hour, close in ((0, None), (1, dt.datetime(2026, 1, 1, 2)))],
                                 "symbol string, interval string, open_time_utc timestamp, close_time_utc timestamp, open double, high double, "
                                 "low double, close double, volume double, quote_volume double, trade_count long")
    rows = rows.withColumn("open", F.hour("open_time_utc").cast("double"))
    assert metrics.daily_ohlcv(rows).first().open == 0.0


def test_order_lines_without_ship_date_give_no_day(spark):
    lines = spark.sql("SELECT * FROM VALUES (1L, 1, 10.0D, 2.0D, 'A', DATE'2026-01-05'), (2L, 1, 99.0D, 1.0D, 'A', NULL) "
                      "AS t(l_orderkey, l_linenumber, l_extendedprice, l_quantity, l_returnflag, l_shipdate)")
    assert [(r.symbol, r.high) for r in candles.lineitem_daily_candles(lines).collect()] == [("A", 10.0)]
