import datetime as dt

from pyspark.sql import functions as F

from candlelake.operators import portfolio, quality
from candlelake.plans import reports

CANDLE_DDL = ("symbol string, interval string, open_time_utc timestamp, close_time_utc timestamp, "
              "open double, high double, low double, close double, volume double")
T0 = dt.datetime(2025, 1, 1)
AS_OF = dt.datetime(2025, 1, 2)


def _candle(symbol="BTCUSDT", hour=0, open_=100.0, high=110.0, low=90.0, close=105.0, volume=1000.0,
            interval="1h"):
    t = T0 + dt.timedelta(hours=hour)
    return (symbol, interval, t, t + dt.timedelta(hours=1) - dt.timedelta(milliseconds=1),
            open_, high, low, close, volume)


def _instruments(spark, symbols=("BTCUSDT",)):
    return spark.createDataFrame([(s, "TRADING") for s in symbols], "symbol string, status string")


def _suite(spark, rows, instruments=None):
    df = spark.createDataFrame(rows, CANDLE_DDL)
    return quality.quality_suite(df, instruments or _instruments(spark), AS_OF).collect()


def _names(breaks):
    return sorted(b.check_name for b in breaks)


def test_clean_candle_passes(spark):
    assert _suite(spark, [_candle()]) == []


def test_duplicate_candle_once_per_key(spark):
    out = _suite(spark, [_candle(), _candle(), _candle(hour=1)])
    dup = [b for b in out if b.check_name == "duplicate_candle"]
    assert len(dup) == 1 and dup[0].severity == "ERROR"


def test_negative_open_and_range(spark):
    out = _suite(spark, [_candle(open_=-50.0)])
    assert _names(out) == ["negative_price", "open_close_outside_range"]
    neg = [b for b in out if b.check_name == "negative_price"][0]
    assert neg.severity == "CRITICAL" and neg.field == "open"


def test_swapped_high_low_fires_two_checks(spark):
    out = _suite(spark, [_candle(high=90.0, low=110.0)])
    assert _names(out) == ["high_less_than_low", "open_close_outside_range"]


def test_open_outside_range(spark):
    assert _names(_suite(spark, [_candle(open_=80.0)])) == ["open_close_outside_range"]


def test_null_cells_one_break_each(spark):
    out = _suite(spark, [_candle(open_=None, close=None)])
    nulls = sorted(b.field for b in out if b.check_name == "null_ohlcv")
    assert nulls == ["close", "open"]
    assert "open_close_outside_range" not in _names(out)


def test_stale_symbol(spark):
    old = ("BTCUSDT", "1h", dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 1, 0, 59), 100.0, 110.0, 90.0,
           105.0, 1.0)
    out = _suite(spark, [old])
    stale = [b for b in out if b.check_name == "stale_price"]
    assert len(stale) == 1 and stale[0].interval == "all" and stale[0].severity == "WARNING"


def test_return_outlier_within_day(spark):
    out = _suite(spark, [_candle(close=100.0, high=200.0), _candle(hour=1, close=200.0, high=200.0)])
    hits = [b for b in out if b.check_name == "return_outlier"]
    assert len(hits) == 1 and hits[0].event_time_utc == T0 and hits[0].dataset == "gold.asset_daily_metrics"


def test_missing_reference_for_trading_only(spark):
    inst = spark.createDataFrame([("BTCUSDT", "TRADING"), ("ETHUSDT", "TRADING"), ("XRPUSDT", "BREAK")],
                                 "symbol string, status string")
    out = _suite(spark, [_candle()], inst)
    miss = [b for b in out if b.check_name == "missing_asset_reference"]
    assert [b.symbol for b in miss] == ["ETHUSDT"] and miss[0].event_time_utc is None


def test_severity_summary_zeros_and_verdict(spark):
    breaks = quality.quality_suite(spark.createDataFrame([_candle(volume=-1.0)], CANDLE_DDL),
                                   _instruments(spark), AS_OF)
    rows = {r.severity: (r.breaks, r.verdict) for r in quality.severity_summary(breaks).collect()}
    assert rows == {"CRITICAL": (0, "errors"), "ERROR": (1, "errors"), "WARNING": (0, "errors"),
                    "INFO": (0, "errors")}


def _daily(spark, rows):
    return spark.createDataFrame(rows, "symbol string, date date, close double, daily_return double")


def test_exposures_cash_priced_and_unpriced(spark):
    d = dt.date(2025, 1, 2)
    daily = _daily(spark, [("ABCUSDT", d, 110.0, 0.1), ("ABCUSDT", d - dt.timedelta(days=1), 100.0, None)])
    pos = spark.createDataFrame(
        [(1, 7, "ABCUSDT", "Abc", 2.0, "crypto", None, d, None),
         (2, 7, "CASH", "Cash", 770.0, "cash", None, d, None),
         (3, 7, "ZZZUSDT", "Unlisted", 10.0, "crypto", None, d, None)],
        "position_id long, portfolio_id long, symbol string, asset_name string, quantity double, "
        "asset_type string, entry_price double, entry_date date, notes string")
    out = {r.position_id: r for r in portfolio.portfolio_exposures(pos, daily).collect()}
    assert [out[i].market_value for i in (1, 2, 3)] == [220.0, 770.0, 10.0]
    assert all(out[i].total_nav == 1000.0 for i in (1, 2, 3))
    assert [round(out[i].allocation_pct, 9) for i in (1, 2, 3)] == [22.0, 77.0, 1.0]
    assert [round(out[i].daily_pnl, 9) for i in (1, 2, 3)] == [22.0, 0.0, 0.0]
    assert [out[i].price_missing for i in (1, 2, 3)] == [False, False, True]
    assert out[2].close is None and out[1].as_of_date == d
    ranked = {r.position_id: r.rank for r in reports.nav_breakdown(portfolio.portfolio_exposures(pos, daily))
              .collect()}
    assert ranked == {2: 1, 1: 2, 3: 3}


def test_exposures_non_positive_nav_and_empty_prices(spark):
    d = dt.date(2025, 1, 2)
    pos = spark.createDataFrame([(1, 1, "CASH", "Cash", 0.0)],
                                "position_id long, portfolio_id long, symbol string, asset_name string, "
                                "quantity double").select("*", F.lit("cash").alias("asset_type"),
                                                          F.lit(None).cast("double").alias("entry_price"),
                                                          F.lit(d).alias("entry_date"))
    out = portfolio.portfolio_exposures(pos, _daily(spark, [("ABCUSDT", d, 1.0, 0.0)])).collect()
    assert out[0].allocation_pct is None and out[0].daily_pnl is None
    empty = _daily(spark, []).where("false")
    assert portfolio.portfolio_exposures(pos, empty).count() == 0


def test_asset_catalog_defaults(spark):
    pos = spark.createDataFrame([("CASH",), ("KAABUSDT",), ("NEWUSDTUSDT",)], "symbol string")
    inst = spark.createDataFrame([("KAABUSDT", "KAAB", "USDT", "TRADING", 0.1, None)],
                                 "symbol string, base_asset string, quote_asset string, status string, "
                                 "min_price double, min_quantity double")
    out = {r.symbol: r for r in portfolio.asset_catalog(pos, inst).collect()}
    assert (out["CASH"].base_asset, out["CASH"].status, out["CASH"].min_price) == ("USD", "ACTIVE", 1.0)
    assert out["KAABUSDT"].listed and out["KAABUSDT"].min_quantity is None
    assert (out["NEWUSDTUSDT"].base_asset, out["NEWUSDTUSDT"].status) == ("NEW", "UNKNOWN")
