"""From raw input to candles: bronze flattening, silver conforming and
deduplication, and resampling ticks into OHLCV bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlelake.functions.columns import (base_asset, bucket_close, bucket_start, decimal_text,
                                          packed_order, path_folder_value, quote_asset)

KLINE_FIELDS = (
    "open_time", "open", "high", "low", "close", "volume", "close_time",
    "quote_volume", "trade_count", "taker_buy_base_volume", "taker_buy_quote_volume",
)

# The kline fields a candle is built from (the taker volumes are not kept).
SILVER_KLINE_FIELDS = KLINE_FIELDS[:9]

PRICE_COLUMNS = ("open", "high", "low", "close")
OHLCV_COLUMNS = PRICE_COLUMNS + ("volume",)

SILVER_COLUMNS = (
    "symbol", "base_asset", "quote_asset", "interval", "open_time_utc", "close_time_utc",
    "open", "high", "low", "close", "volume", "quote_volume", "trade_count", "ingestion_time_utc",
)
# Stored silver also keeps where each candle came from, so a later merge can
# apply the same winner rule as a full rebuild.
SILVER_LINEAGE = ("response_id", "landed_path", "pos")
CANDLE_KEY = ("symbol", "interval", "open_time_utc")

CANDLE_COLUMNS = (
    "symbol", "interval", "open_time_utc", "close_time_utc",
    "open", "high", "low", "close", "volume", "quote_volume", "trade_count",
)


def bronze_scan(envelopes: DataFrame, fields: tuple[str, ...] = KLINE_FIELDS) -> DataFrame:
    """One row per delivered kline, with the envelope's provenance.

    Symbol and interval come from the landing folders, which are always
    present; null or empty ``data`` yields no rows. Kline text is untouched.
    Only the kline ``fields`` asked for are read: each is taken from the
    array as its own column, so the scan prunes the rest of the element.
    """
    # Project the one metadata field first so the scan prunes the rest of the struct.
    slim = envelopes.select(
        "fetch_id", "landed_path",
        F.col("metadata.ingestion_time_utc").alias("ingestion_time_utc"),
        F.arrays_zip(*[F.col("data")[f].alias(f) for f in fields]).alias("klines"),
    )
    flat = slim.select(
        "fetch_id", "landed_path",
        path_folder_value("landed_path", "symbol").alias("symbol"),
        path_folder_value("landed_path", "interval").alias("interval"),
        "ingestion_time_utc",
        F.posexplode("klines").alias("pos", "k"),
    )
    return flat.select(
        "fetch_id", "landed_path", "symbol", "interval", "ingestion_time_utc",
        F.col("pos").cast("int").alias("pos"),
        *[F.col("k")[f].alias(f) for f in fields],
    )


def silver_rejects(envelopes: DataFrame) -> DataFrame:
    """Bronze input that cannot become a candle: klines without an open time,
    and envelopes without a data array."""
    klines = bronze_scan(envelopes, ("open_time",)).where(F.col("open_time").isNull()).select(
        "fetch_id", "landed_path", "symbol", "interval", "pos",
        F.lit("missing_open_time").alias("reason"))
    # The open-time array is null exactly when the data array is; testing it
    # reads one leaf column instead of every kline field.
    no_data = envelopes.where(F.col("data")["open_time"].isNull()).select(
        "fetch_id", "landed_path",
        path_folder_value("landed_path", "symbol").alias("symbol"),
        path_folder_value("landed_path", "interval").alias("interval"),
        F.lit(None).cast("int").alias("pos"),
        F.lit("missing_data").alias("reason"))
    return klines.unionByName(no_data)


def conform_klines(bronze: DataFrame, response_id: Column | None = None) -> DataFrame:
    """Typed candle rows from bronze klines, one per delivered kline with an
    open time; malformed numbers become null for the quality checks.
    ``response_id`` names the response of klines ingested from the exchange."""
    response_id = F.lit(None) if response_id is None else response_id
    return bronze.where(F.col("open_time").isNotNull()).select(
        "symbol",
        base_asset("symbol").alias("base_asset"),
        quote_asset("symbol").alias("quote_asset"),
        "interval",
        F.timestamp_millis("open_time").alias("open_time_utc"),
        F.timestamp_millis("close_time").alias("close_time_utc"),
        *[decimal_text(c).alias(c) for c in OHLCV_COLUMNS],
        decimal_text("quote_volume").alias("quote_volume"),
        F.col("trade_count").cast("long").alias("trade_count"),
        "ingestion_time_utc",
        response_id.cast("long").alias("response_id"), "landed_path", "pos",
    )


def latest_candles(candles: DataFrame) -> DataFrame:
    """Keep one candle per (symbol, interval, open time).

    The winner has the latest ingestion time (a missing time is oldest); an
    ingested response then wins over an envelope, then the greatest response
    id or landing path, then the greatest array position. The
    choice is an aggregate, so repeated copies collapse map-side before the
    shuffle and a hot key never gathers all its copies in one task.
    """
    payload = [c for c in candles.columns if c not in CANDLE_KEY]
    order = F.struct(F.col("ingestion_time_utc").isNotNull().alias("has_time"),
                     F.col("ingestion_time_utc").alias("t"),
                     F.col("response_id").alias("r"),    # null sorts first
                     F.col("landed_path").alias("p"), F.col("pos").alias("i"))
    won = candles.groupBy(*CANDLE_KEY).agg(
        F.max_by(F.struct(*payload), order).alias("w"))
    return won.select(*CANDLE_KEY, *[F.col(f"w.{c}").alias(c) for c in payload]) \
        .select(*SILVER_COLUMNS, *SILVER_LINEAGE)


def build_silver(envelopes: DataFrame) -> DataFrame:
    """The deduplicated silver candle table, with lineage columns."""
    return latest_candles(conform_klines(bronze_scan(envelopes, SILVER_KLINE_FIELDS)))


def silver_view(silver: DataFrame) -> DataFrame:
    """Silver candles without the lineage columns."""
    return silver.select(*SILVER_COLUMNS)


def kept_trades(trades: DataFrame) -> DataFrame:
    """Valid trades, each (symbol, trade_id) once.

    A replayed trade keeps its earliest receipt; copies received at the same
    instant prefer one that carries a quantity, then the larger quantity, the
    higher price and the earlier trade time, so the choice never depends on input order. The
    dedup is an aggregate, so repeats combine map-side.
    """
    valid = trades.where(F.col("price") > 0)
    order = F.struct("received_at", F.col("qty").isNull(), (-F.col("qty")), (-F.col("price")), "trade_time")
    first = valid.groupBy("symbol", "trade_id").agg(
        F.min_by(F.struct("price", "qty", "trade_time", "received_at"), order).alias("t"))
    return first.select("symbol", "trade_id", "t.price", "t.qty", "t.trade_time", "t.received_at")


def resample_ticks(ticks: DataFrame, seconds: int, interval: str, time_col: str = "trade_time",
                   tiebreak_col: str = "trade_id", repeated: bool = False) -> DataFrame:
    """OHLCV bars from ticks in UTC-aligned, half-open buckets.

    ``ticks`` has symbol, price, qty and a time column. Open and close are
    the prices of the earliest and latest tick, ties broken by the smallest
    and largest ``tiebreak_col``. Where that is ``repeated``, the lowest price
    opens and the highest closes. Volume sums skip null quantities.
    """
    order = packed_order(time_col, tiebreak_col)
    bucketed = ticks.select(
        "symbol", "price", "qty",
        bucket_start(time_col, seconds).alias("open_time_utc"),
        order.alias("_order"))
    first, last = F.min_by("price", "_order"), F.max_by("price", "_order")
    if repeated:
        by_price = F.struct("_order", "price")
        first, last = F.min(by_price)["price"], F.max(by_price)["price"]
    bars = bucketed.groupBy("symbol", "open_time_utc").agg(
        first.alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        last.alias("close"),
        F.sum("qty").alias("volume"),
        F.sum(F.col("price") * F.col("qty")).alias("quote_volume"),
        F.count(F.lit(1)).alias("trade_count"),
    )
    return bars.select(
        "symbol", F.lit(interval).alias("interval"), "open_time_utc",
        bucket_close("open_time_utc", seconds).alias("close_time_utc"),
        "open", "high", "low", "close", "volume", "quote_volume", "trade_count")


def ohlc_resample(trades: DataFrame, seconds: int = 3600, interval: str = "1h") -> DataFrame:
    """Candles from raw trades, counting replayed trades once."""
    return resample_ticks(kept_trades(trades), seconds, interval)


def event_ticks(events: DataFrame) -> DataFrame:
    """Price ticks from the generic events table: the event type names the
    asset (quoted in USDT), ``value`` is the price and ``props.k + 1`` the
    quantity. The naive timestamps are UTC. An event without a timestamp
    falls in no hour and gives no tick."""
    return events.where((F.col("value") > 0) & F.col("ts").isNotNull()).select(
        F.concat(F.upper("event_type"), F.lit("USDT")).alias("symbol"),
        F.col("value").alias("price"),
        (F.get_json_object("props", "$.k").cast("double") + F.lit(1.0)).alias("qty"),
        F.col("ts").cast("timestamp").alias("trade_time"), "event_id",
    )


def events_hourly_candles(events: DataFrame) -> DataFrame:
    """Hourly candles from event ticks. Events of one time are ordered by id, then price."""
    return resample_ticks(event_ticks(events), 3600, "1h", tiebreak_col="event_id", repeated=True)


def lineitem_daily_candles(lineitem: DataFrame) -> DataFrame:
    """Long daily series from order lines: return flag as symbol, ship date
    as the day, extended price as the price and quantity as the volume.
    Rows are ordered by order key, line number, then price. Lines without a
    ship date lie in no day and are left out."""
    order = F.struct("l_orderkey", "l_linenumber", "l_extendedprice")
    return lineitem.where("l_shipdate IS NOT NULL").groupBy(
        F.col("l_returnflag").alias("symbol"),
        F.to_date("l_shipdate").alias("date"),
    ).agg(
        F.min_by("l_extendedprice", order).alias("open"),
        F.max("l_extendedprice").alias("high"),
        F.min("l_extendedprice").alias("low"),
        F.max_by("l_extendedprice", order).alias("close"),
        F.sum("l_quantity").alias("volume"),
        F.sum(F.col("l_extendedprice") * F.col("l_quantity")).alias("quote_volume"),
        F.count(F.lit(1)).alias("trade_count"),
    )
