"""Streams over tables that are stored as folders of part files. All rows are made up for the tests."""

import json
from datetime import datetime, timedelta, timezone

import pytest

from candlelake.operators import feeds
from candlelake.plans import jobs

DAY = datetime(2026, 1, 5, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Each table as a folder with one part file for each of its rows."""
    folder = tmp_path_factory.mktemp("tables")

    def store(name, schema, *rows):
        for row in rows:
            frame = spark.createDataFrame([row], schema)
            frame = feeds.land_kline_envelopes(frame) if name == "kline_envelopes" else frame
            frame.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")

    def fetched(number):
        opened = int((DAY + timedelta(days=number)).timestamp() * 1000)
        body = json.dumps([[opened, "10", "12", "9", "11", "5", opened + 3_599_999, "50", 3, "1", "10"]])
        return number, "/api/v3/klines", "AUSDT", "1h", "{}", DAY + timedelta(days=number + 1), 200, body

    def path(sample):
        return 1, "live", "sampled", "AUSDT", "1h", 256, 0.6, DAY, DAY, sample, 1, DAY, 10.0, 10.0, 10.0, 10.0, 1.0

    store("kline_envelopes", "response_id long, endpoint string, symbol string, interval string, request_params string, "
          "requested_at timestamp, http_status int, body string", fetched(0), fetched(1))
    store("trades", "trade_id long, symbol string, price double, qty double, trade_time timestamp, is_buyer_maker boolean, received_at timestamp",
          (1, "AUSDT", 10.0, 1.0, DAY, True, DAY), (2, "AUSDT", 99.0, 1.0, DAY + timedelta(minutes=5), True, DAY + timedelta(days=2)))
    store("instruments", "symbol string, base_asset string, quote_asset string, status string, min_price double, min_quantity double, listed_at timestamp",
          ("BUSDT", "B", "USDT", "TRADING", 0.1, 0.1, DAY))
    store("positions", "position_id long, portfolio_id long, symbol string, asset_name string, quantity double, asset_type string, "
          "entry_price double, entry_date date, notes string", (1, 1, "AUSDT", "A", 2.0, "crypto", 9.0, DAY.date(), None))
    store("sample_paths", "run_id long, run_kind string, mode string, symbol string, interval string, lookback int, temperature double, "
          "generated_at timestamp, anchor_time timestamp, sample int, step int, forecast_time timestamp, pred_open double, pred_high double, "
          "pred_low double, pred_close double, pred_volume double", path(0), path(1))
    return str(folder)


@pytest.mark.parametrize("job, columns, expected", [
    ("stream_silver", ("symbol", "close"), [("AUSDT", 11.0), ("AUSDT", 11.0)]),
    ("stream_gold", ("symbol", "volume"), [("AUSDT", 5.0), ("AUSDT", 5.0)]),
    ("stream_quality", ("check_name", "symbol"), [("missing_asset_reference", "BUSDT"), ("stale_price", "AUSDT")]),
    ("stream_tick_candles", ("close", "trade_count"), [(10.0, 1), (99.0, 1)]),
    ("stream_tick_candles_late", ("close", "late_trades"), [(10.0, 0), (99.0, 1)]),
    ("stream_band_breaches", ("trade_id", "side", "breaches"), [(2, "above", 1)]),
])
def test_streams_read_every_part_file(spark, tables, job, columns, expected):
    assert sorted(map(tuple, getattr(jobs, job)(spark, tables).select(*columns).collect())) == expected
