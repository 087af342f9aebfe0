"""Streams converge to the batch build; the lake refresh is idempotent."""

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from candlelake import schemas
from candlelake.operators import candles, metrics, quality, storage, trading
from candlelake.plans import refresh
from candlelake.sources import exchange, lake
from candlelake.sources.tables import read_table
from candlelake.streaming import lake_stream, tick_stream

from helpers import assert_frames_match


def _split(df, parts: int, order: str) -> str:
    """Write a table as several files, in ``order``, one batch each when streamed."""
    folder = tempfile.mkdtemp(prefix="candlelake-src-")
    rows = df.withColumn("_part", F.ntile(parts).over(__import__("pyspark.sql").sql.Window.orderBy(order)))
    for p in range(1, parts + 1):
        rows.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/batch={p:03d}")
    # Flatten into one folder of files so the file stream sees them as a sequence.
    flat = tempfile.mkdtemp(prefix="candlelake-flat-")
    for p in range(1, parts + 1):
        for name in sorted(os.listdir(f"{folder}/batch={p:03d}")):
            if name.endswith(".parquet"):
                os.link(f"{folder}/batch={p:03d}/{name}", f"{flat}/{p:03d}-{name}")
    return flat


def _pandas(df, key):
    return df.toPandas().sort_values(key).reset_index(drop=True)


def test_silver_stream_equals_batch_in_any_split_and_restart(spark, sf01):
    envelopes = read_table(spark, sf01, "kline_envelopes")
    # Newest fetches first, so later batches bring older, superseded copies.
    source = _split(envelopes, 4, "fetch_id")
    root = tempfile.mkdtemp(prefix="candlelake-lake-")
    ckpt = f"{root}/_ckpt"
    lake_stream.stream_silver(spark, source, root, ckpt, files_per_batch=2).awaitTermination()
    # A restart with the same checkpoint finds nothing new and changes nothing.
    lake_stream.stream_silver(spark, source, root, ckpt, files_per_batch=1).awaitTermination()
    got = candles.silver_view(lake.read_silver(spark, lake.table_path(root, "market_candles")))
    expected = candles.silver_view(candles.build_silver(envelopes)).toPandas()
    assert_frames_match(got, expected, ["symbol", "interval", "open_time_utc"])


def test_silver_merge_replay_is_idempotent(spark, sf001):
    envelopes = read_table(spark, sf001, "kline_envelopes")
    root = tempfile.mkdtemp(prefix="candlelake-lake-")
    path = lake.table_path(root, "market_candles")
    lake_stream.merge_silver(spark, envelopes, path)
    lake_stream.merge_silver(spark, envelopes, path)
    got = candles.silver_view(lake.read_silver(spark, path))
    assert_frames_match(got, candles.silver_view(candles.build_silver(envelopes)).toPandas(),
                        ["symbol", "interval", "open_time_utc"])


def test_gold_and_quality_streams_follow_silver(spark, sf01):
    envelopes = read_table(spark, sf01, "kline_envelopes")
    source = _split(envelopes, 3, "fetch_id")
    root = tempfile.mkdtemp(prefix="candlelake-lake-")
    positions = read_table(spark, sf01, "positions")
    instruments = read_table(spark, sf01, "instruments")
    lake_stream.stream_gold(spark, source, root, f"{root}/_g", positions, files_per_batch=1).awaitTermination()
    silver = candles.silver_view(candles.build_silver(envelopes))
    daily = lake.read_or_default(spark, lake.table_path(root, "asset_daily_metrics"), schema=schemas.DAILY)
    assert_frames_match(daily.select(*metrics.DAILY_COLUMNS), metrics.daily_metrics(silver).toPandas(),
                        ["symbol", "date"])
    root2 = tempfile.mkdtemp(prefix="candlelake-lake-")
    lake_stream.stream_quality(spark, source, root2, f"{root2}/_q", instruments, "2026-05-05 00:00:00",
                               files_per_batch=1).awaitTermination()
    breaks = lake.read_or_default(spark, lake.table_path(root2, "data_quality_breaks"))
    expected = quality.quality_suite(silver, instruments, "2026-05-05 00:00:00").toPandas()
    assert_frames_match(breaks.select(*quality.BREAK_COLUMNS), expected,
                        ["check_name", "symbol", "interval", "event_time_utc", "field"])


def test_tick_stream_equals_batch_minute_candles(spark, sf001):
    trades = read_table(spark, sf001, "trades")
    source = _split(trades, 3, "received_at")
    root = tempfile.mkdtemp(prefix="candlelake-ticks-")
    tick_stream.stream_tick_candles(spark, source, root, f"{root}/_c", files_per_batch=1).awaitTermination()
    got = tick_stream.read_candles(spark, root).select(*candles.CANDLE_COLUMNS)
    expected = candles.ohlc_resample(trades, 60, "1m").toPandas()
    assert_frames_match(got, expected, ["symbol", "open_time_utc"])


def test_refresh_twice_is_stable(spark, sf001):
    root = tempfile.mkdtemp(prefix="candlelake-lake-")
    first = refresh.refresh(spark, sf001, root)
    silver_1 = _pandas(candles.silver_view(lake.read_silver(spark, lake.table_path(root, "market_candles"))),
                       ["symbol", "interval", "open_time_utc"])
    second = refresh.refresh(spark, sf001, root)
    silver_2 = _pandas(candles.silver_view(lake.read_silver(spark, lake.table_path(root, "market_candles"))),
                       ["symbol", "interval", "open_time_utc"])
    assert [(s, r) for s, r, _ in first] == [(s, r) for s, r, _ in second]
    assert all(err is None for _, _, err in first)
    assert silver_1.equals(silver_2)
    stages = dict((s, r) for s, r, _ in first)
    envelopes = read_table(spark, sf001, "kline_envelopes")
    assert stages["bronze_klines"] == candles.bronze_scan(envelopes).count()
    assert stages["silver_candles"] == candles.build_silver(envelopes).count()
    views = {r.view_name: r.registered for r in lake.register_views(spark, root).collect()}
    assert views["v_market_candles"] and not views["v_asset_price_predictions"]
    capped = lake.lake_sql(spark, "SELECT * FROM v_market_candles WHERE interval = :i", {"i": "1m"},
                           assistant=True, cap=5)
    assert capped.count() == 5


def test_stream_after_refresh_keeps_untouched_symbols(spark, sf001):
    root = tempfile.mkdtemp(prefix="candlelake-lake-")
    refresh.refresh(spark, sf001, root)
    daily_path = lake.table_path(root, "asset_daily_metrics")
    before = _pandas(lake.read_or_default(spark, daily_path, schema=schemas.DAILY), ["symbol", "date"])
    exposures = lake.read_or_default(spark, lake.table_path(root, "portfolio_exposures")).count()
    envelopes = read_table(spark, sf001, "kline_envelopes").where("landed_path LIKE '%symbol=QVELUSDT/%'")
    touched = lake_stream.merge_silver(spark, envelopes, lake.table_path(root, "market_candles"))
    assert touched["symbols"] == ["QVELUSDT"]
    lake_stream.refresh_gold(spark, root, touched, read_table(spark, sf001, "positions"))
    after = _pandas(lake.read_or_default(spark, daily_path, schema=schemas.DAILY), ["symbol", "date"])
    assert before["symbol"].nunique() > 1
    pd.testing.assert_frame_equal(after, before)
    assert lake.read_or_default(spark, lake.table_path(root, "portfolio_exposures")).count() == exposures


def test_exchange_source_prefers_usable_responses(spark, scratch_dir):
    # Made-up responses: the newest failed, or came back as broken JSON.
    rows = [("/api/v3/ticker/24hr", "AUSDT", None, "{}", 1, 200, '{"n": 1}'), ("/api/v3/ticker/24hr", "AUSDT", None, "{}", 2, 200, '{"n": '),
            ("/api/v3/ticker/24hr", "AUSDT", None, "{}", 3, 500, '{"n": 3}'), ("/api/v3/ticker/24hr", "BUSDT", None, "{}", 1, 500, "")]
    recorded = spark.createDataFrame(rows, "endpoint string, symbol string, interval string, request_params string, t long, http_status int, body string")
    recorded.withColumn("requested_at", F.timestamp_seconds("t")).drop("t").write.parquet(f"{scratch_dir}/responses")
    exchange.register(spark)
    reader = (spark.read.format("exchange").option("endpoint", "/api/v3/ticker/24hr").option("symbols", "AUSDT,BUSDT")
              .option("transport", "replay").option("replay", f"{scratch_dir}/responses"))
    assert {(r.symbol, r.http_status, r.body) for r in reader.load().collect()} == {("AUSDT", 200, '{"n": 1}'), ("BUSDT", 500, "")}


def test_exchange_source_replays_many_series_in_few_tasks(spark, scratch_dir):
    # Made-up responses: three of each of 300 symbols, the newest of them broken.
    spark.range(900).selectExpr(
        "id AS response_id", "'/api/v3/ticker/24hr' AS endpoint", "concat('S', id % 300) AS symbol", "CAST(NULL AS STRING) AS interval",
        "'{}' AS request_params", "timestamp_seconds(id) AS requested_at", "200 AS http_status",
        "if(id < 600, concat('[', id, ']'), '[') AS body").createOrReplaceTempView("made_up_responses")
    exchange.store_recording(spark.table("made_up_responses"), f"{scratch_dir}/recording")
    exchange.register(spark)
    replayed = (spark.read.format("exchange").option("endpoint", "/api/v3/ticker/24hr").option("transport", "replay")
                .option("symbols", ",".join(f"S{i}" for i in range(301))).option("replay", f"{scratch_dir}/recording").load())
    assert replayed.rdd.getNumPartitions() <= exchange.REPLAY_TASKS
    assert {(r.symbol, r.body) for r in replayed.collect()} == {(f"S{i}", f"[{300 + i}]") for i in range(300)}


def test_exchange_source_rejects_too_large_a_limit():
    with pytest.raises(ValueError, match="limit"):
        exchange.ExchangeReader({"symbols": "AUSDT", "limit": "1001", "base_url": "https://exchange.example"})


def test_trade_estimate_of_a_large_day(spark):
    trades = spark.range(150_000).selectExpr("'AUSDT' AS symbol", "id AS trade_id", "timestamp'2026-01-05 12:00:00' AS trade_time")
    row = trading.approx_daily_unique_trades(trades.unionAll(trades)).first()
    assert row.rows_received == 300_000 and abs(row.unique_trades - 150_000) < 0.05 * 150_000


def test_storage_share_is_rounded_once(spark):
    listing = spark.sql("SELECT 'a' AS path, 'gold' AS layer, 'd' AS dataset, 262143L AS size_bytes, current_timestamp() AS modified_at, 1L AS file_id")
    assert storage.storage_usage(listing, limit_mb=500).first().pct_of_limit == 0.0


def test_exchange_source_replays_latest_response(spark, sf01):
    exchange.register(spark)
    responses = read_table(spark, sf01, "feed_responses").where("endpoint = '/api/v3/klines'")
    series = responses.select("symbol", "interval").distinct().collect()
    df = (spark.read.format("exchange").option("symbols", ",".join(sorted({r.symbol for r in series})))
          .option("intervals", ",".join(sorted({r.interval for r in series})))
          .option("transport", "replay").option("replay", f"{sf01}/feed_responses.parquet").load())
    usable = F.udf(exchange.usable, "boolean")("http_status", "body")
    latest = responses.groupBy("symbol", "interval").agg(F.max(F.struct(usable, "requested_at"))["requested_at"].alias("t"))
    assert df.count() == latest.count()
    joined = df.join(latest, ["symbol", "interval"])
    assert joined.where(F.col("requested_at") != F.col("t")).count() == 0


def test_trade_estimates_within_bounds(spark, sf01):
    trades = read_table(spark, sf01, "trades")
    est = trading.approx_daily_unique_trades(trades)
    exact = trades.groupBy("symbol", F.to_date("trade_time").alias("date")).agg(
        F.count_distinct("trade_id").alias("exact"))
    bad = est.join(exact, ["symbol", "date"]).where(
        (F.abs(F.col("unique_trades") - F.col("exact")) > 0.05 * F.col("exact"))
        | (F.col("unique_trades") > F.col("rows_received")))
    assert bad.count() == 0
    q = trading.trade_price_quantiles(trades).where("symbol = 'QVELUSDT'").orderBy("date").limit(3).collect()
    kept = candles.kept_trades(trades)
    for row in q:
        prices = sorted(r.price for r in kept.where((F.col("symbol") == "QVELUSDT")
                                                    & (F.to_date("trade_time") == F.lit(row.date))).collect())
        n = len(prices)
        assert n == row.n_trades
        for p, frac in ((row.p10, 0.1), (row.p50, 0.5), (row.p90, 0.9)):
            ranks = [i + 1 for i, v in enumerate(prices) if v == p]
            target = -(-frac * n // 1)
            assert any(abs(r - target) <= 0.01 * n for r in ranks)


def test_quality_stream_clears_a_corrected_break(spark, sf001):
    envelopes = read_table(spark, sf001, "kline_envelopes").where(F.size("data") > 0)
    first = envelopes.orderBy("fetch_id").limit(1)
    # A made-up bad delivery: the same envelope with high and low swapped.
    swapped = first.withColumn("data", F.transform("data", lambda k: k.withField("high", F.lit("1"))
                                                                     .withField("low", F.lit("2"))))
    fixed = first.withColumn("fetch_id", F.col("fetch_id") + 1_000_000).withColumn(
        "metadata", F.col("metadata").withField(
            "ingestion_time_utc", F.col("metadata.ingestion_time_utc") + F.expr("INTERVAL 1 HOUR")))
    source = tempfile.mkdtemp(prefix="candlelake-src-")
    swapped.coalesce(1).write.parquet(f"{source}/b1")
    fixed.coalesce(1).write.parquet(f"{source}/b2")
    flat = tempfile.mkdtemp(prefix="candlelake-flat-")
    for i, b in enumerate(("b1", "b2")):
        for name in os.listdir(f"{source}/{b}"):
            if name.endswith(".parquet"):
                os.link(f"{source}/{b}/{name}", f"{flat}/{i:03d}-{name}")
    instruments = read_table(spark, sf001, "instruments")
    root = tempfile.mkdtemp(prefix="candlelake-lake-")
    path = lake.table_path(root, "data_quality_breaks")
    # First batch alone: the swapped bars break high >= low.
    one = tempfile.mkdtemp(prefix="candlelake-one-")
    for name in os.listdir(flat):
        if name.startswith("000-"):
            os.link(f"{flat}/{name}", f"{one}/{name}")
    lake_stream.stream_quality(spark, one, root, f"{root}/_q1", instruments, "2026-05-05 00:00:00") \
        .awaitTermination()
    assert lake.read_or_default(spark, path).where("check_name = 'high_less_than_low'").count() > 0
    # The corrected copy arrives later with a newer ingestion time and clears them.
    lake_stream.stream_quality(spark, flat, root, f"{root}/_q2", instruments, "2026-05-05 00:00:00") \
        .awaitTermination()
    assert lake.read_or_default(spark, path).where("check_name = 'high_less_than_low'").count() == 0
    silver = candles.silver_view(lake.read_silver(spark, lake.table_path(root, "market_candles")))
    expected = quality.quality_suite(silver, instruments, "2026-05-05 00:00:00").toPandas()
    assert_frames_match(lake.read_or_default(spark, path).select(*quality.BREAK_COLUMNS), expected,
                        ["check_name", "symbol", "interval", "event_time_utc", "field"])


def test_tick_stream_late_and_replayed_batches(spark, scratch_dir):
    from datetime import datetime, timezone

    def at(text):
        return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)

    schema = ("trade_id long, symbol string, price double, qty double, trade_time timestamp, "
              "is_buyer_maker boolean, received_at timestamp")
    # Made-up trades for the test.
    first = spark.createDataFrame([
        (1, "AAAUSDT", 10.0, 1.0, at("2026-05-01 10:00:05"), True, at("2026-05-01 10:00:06")),
        (2, "AAAUSDT", 11.0, 2.0, at("2026-05-01 10:00:40"), False, at("2026-05-01 10:00:41")),
        (3, "AAAUSDT", 9.0, 1.5, at("2026-05-01 23:59:59"), False, at("2026-05-02 00:00:01")),
        (1, "BBBUSDT", 5.0, 3.0, at("2026-05-01 10:00:00"), True, at("2026-05-01 10:00:00")),
    ], schema)
    second = spark.createDataFrame([
        # Three days late, into a bucket the first batch already built.
        (4, "AAAUSDT", 12.0, 0.5, at("2026-05-01 10:00:59"), True, at("2026-05-04 08:00:00")),
        # A replayed copy received later: the first receipt stands.
        (2, "AAAUSDT", 11.5, 2.0, at("2026-05-01 10:00:40"), False, at("2026-05-04 08:00:01")),
        # A new bucket on the old day, without a quantity.
        (5, "AAAUSDT", 8.0, None, at("2026-05-01 10:01:10"), False, at("2026-05-04 08:00:02")),
        (6, "AAAUSDT", -1.0, 1.0, at("2026-05-04 07:59:00"), False, at("2026-05-04 08:00:03")),
        (7, "AAAUSDT", 13.0, 1.0, at("2026-05-04 07:59:30"), True, at("2026-05-04 08:00:04")),
    ], schema)
    tick_stream.merge_trades(spark, first, scratch_dir)
    tick_stream.merge_trades(spark, second, scratch_dir)
    # The same batch again, as after a restart: nothing changes.
    tick_stream.merge_trades(spark, second, scratch_dir)
    got = tick_stream.read_candles(spark, scratch_dir).select(*candles.CANDLE_COLUMNS)
    expected = candles.ohlc_resample(first.unionByName(second), 60, "1m").toPandas()
    assert_frames_match(got, expected, ["symbol", "open_time_utc"])
    assert len(expected) == 5
    bar = got.where((F.col("symbol") == "AAAUSDT")
                    & (F.col("open_time_utc") == F.lit("2026-05-01 10:00:00").cast("timestamp"))).first()
    assert (bar.open, bar.high, bar.low, bar.close, bar.volume, bar.trade_count) == (10.0, 12.0, 10.0, 12.0, 3.5, 3)


def test_a_late_copy_moves_its_trade_to_another_day(spark, scratch_dir):
    from datetime import datetime, timezone

    def at(text):
        return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)

    # Made-up trades: the copy of trade 1 was received earlier and belongs to the day before.
    schema = "trade_id long, symbol string, price double, qty double, trade_time timestamp, received_at timestamp"
    first = spark.createDataFrame([(1, "AUSDT", 10.0, 1.0, at("2026-05-02 10:00:05"), at("2026-05-02 11:00:00")),
                                   (2, "AUSDT", 20.0, 1.0, at("2026-05-01 10:00:00"), at("2026-05-01 10:00:00"))], schema)
    second = spark.createDataFrame([(1, "AUSDT", 11.0, 1.0, at("2026-05-01 10:00:09"), at("2026-05-02 10:30:00"))], schema)
    for batch in (first, second, second):
        tick_stream.merge_trades(spark, batch, scratch_dir)
        spark.catalog.clearCache()
    got = tick_stream.read_candles(spark, scratch_dir)
    assert_frames_match(got.select(*candles.CANDLE_COLUMNS), candles.ohlc_resample(first.unionByName(second), 60, "1m").toPandas(),
                        ["symbol", "open_time_utc"])
    assert [(r.trade_count, r.late_trades) for r in got.collect()] == [(2, 1)]
