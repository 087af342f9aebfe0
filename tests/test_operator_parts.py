"""Single checks and sub-steps agree with the composite jobs they feed."""

from pyspark.sql import functions as F

from candlelake import config
from candlelake.operators import candles, feeds, metrics, quality
from candlelake.plans import jobs
from candlelake.sources.tables import read_table

from helpers import assert_frames_match

ROW_CHECKS = ("dq_null_ohlcv", "dq_negative_price", "dq_negative_volume", "dq_high_low", "dq_open_close_range")


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_single_checks_make_up_the_suite(spark, odd):
    suite = jobs.dq_suite(spark, odd)
    parts = None
    for name in ROW_CHECKS + ("dq_stale", "dq_return_outlier", "dq_missing_symbols"):
        df = getattr(jobs, name)(spark, odd)
        parts = df if parts is None else parts.unionByName(df)
    parts = parts.unionByName(quality.duplicate_breaks(jobs.build_silver(spark, odd), config.DEFAULT_AS_OF))
    cols = ["check_name", "symbol", "interval", "field", "event_time_utc", "description"]
    assert _rows(parts, cols) == _rows(suite, cols)


def test_duplicate_check_counts_bronze_copies(spark, odd):
    normal = jobs.candle_normalize(spark, odd)
    copies = normal.groupBy(*candles.CANDLE_KEY).count().where("count > 1")
    dups = jobs.dq_duplicates(spark, odd)
    assert dups.count() == copies.count()
    got = {(r.symbol, r.interval, r.event_time_utc): r.description for r in dups.collect()}
    for r in copies.collect():
        assert got[(r.symbol, r.interval, r.open_time_utc)] == f"candle key occurs {r['count']} times"


def test_daily_ohlcv_is_the_head_of_daily_metrics(spark, sf001):
    got = jobs.daily_ohlcv(spark, sf001)
    full = jobs.daily_metrics(spark, sf001).select(*got.columns).toPandas()
    assert_frames_match(got, full, ["symbol", "date"])


def test_landed_kline_envelopes_read_back_as_decoded_klines(spark, odd):
    responses = read_table(spark, odd, "feed_responses")
    landed = feeds.land_kline_envelopes(responses)
    assert landed.count() == landed.select("fetch_id").distinct().count()
    back = candles.bronze_scan(landed)
    # The series is the one asked for, also where the response's own columns are empty.
    decoded = feeds.decode_kline_responses(responses).withColumns(
        {name: F.get_json_object("request_params", f"$.{name}") for name in ("symbol", "interval")})
    cols = ["fetch_id", "symbol", "interval", "pos", *candles.KLINE_FIELDS]
    expected = decoded.withColumnRenamed("response_id", "fetch_id").select(*cols).toPandas()
    assert_frames_match(back.select(*cols), expected, ["fetch_id", "pos"])
    # Landed responses build silver candles like any landed envelope.
    silver = candles.build_silver(landed)
    assert silver.count() == back.where(F.col("open_time").isNotNull()) \
        .select("symbol", "interval", "open_time").distinct().count()
    assert metrics.daily_metrics(candles.silver_view(silver)).count() >= 0


def test_bronze_json_round_trip_keeps_every_kline(spark, odd, scratch_dir):
    from candlelake.sources import lake
    landed = feeds.land_kline_envelopes(read_table(spark, odd, "feed_responses"))
    root = f"{scratch_dir}/bronze/exchange/klines"
    lake.write_bronze_klines(landed, root)
    back = lake.read_bronze_klines(spark, root)
    cols = ["fetch_id", "symbol", "interval", "pos", *candles.KLINE_FIELDS]
    assert_frames_match(candles.bronze_scan(back).select(*cols),
                        candles.bronze_scan(landed).select(*cols).toPandas(), ["fetch_id", "pos"])
    # Folder filters prune: one symbol's folder holds only that symbol's envelopes.
    one = landed.select(F.col("metadata.symbol").alias("s")).first().s
    assert back.where(F.col("symbol") == one).select("metadata.symbol").distinct().collect()[0][0] == one
