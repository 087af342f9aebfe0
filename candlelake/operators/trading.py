"""Daily analytics over raw trades: turnover ranking, price quantiles and
duplicate sizing. All are aggregates with map-side combining, so a hot
symbol's trades never meet in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlelake.functions.columns import decimal_text, epoch_millis
from candlelake.operators.candles import kept_trades

TRADE_FIELDS = "struct<id: string, price: string, qty: string, time: string, isBuyerMaker: string>"


def top_traded_symbols(trades: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC date, the ``k`` symbols with the highest traded value
    (price times quantity over trades with a quantity)."""
    daily = kept_trades(trades).groupBy(F.to_date("trade_time").alias("date"), "symbol").agg(
        F.sum(F.col("price") * F.col("qty")).alias("turnover"),
        F.count(F.lit(1)).alias("trade_count"))
    w = Window.partitionBy("date").orderBy(F.col("turnover").desc_nulls_last(), F.col("symbol").asc())
    ranked = daily.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("date", "rank", "symbol", "turnover", "trade_count")


def trade_price_quantiles(trades: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per symbol and UTC date, the 10th, 50th and 90th percentile trade
    price from a mergeable quantile sketch; each returned price is a real
    trade price whose rank is within n / accuracy of the exact one."""
    q = kept_trades(trades).groupBy("symbol", F.to_date("trade_time").alias("date")).agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.percentile_approx("price", F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9)), accuracy).alias("p"))
    return q.select("symbol", "date", "n_trades", F.col("p")[0].alias("p10"), F.col("p")[1].alias("p50"),
                    F.col("p")[2].alias("p90"))


def approx_daily_unique_trades(trades: DataFrame, lg_registers: int = 16) -> DataFrame:
    """Per symbol and UTC date, rows received against the estimated number of
    distinct trade ids, never above the rows received.

    One mergeable sketch per day serves days of every size: it counts small
    sets exactly and has a relative standard deviation of about 0.3% beyond.
    """
    daily = trades.groupBy("symbol", F.to_date("trade_time").alias("date")).agg(
        F.count(F.lit(1)).alias("rows_received"),
        F.hll_sketch_estimate(F.hll_sketch_agg("trade_id", lg_registers)).alias("estimate"))
    return daily.select("symbol", "date", "rows_received",
                        F.least("estimate", "rows_received").cast("long").alias("unique_trades"))


def offered_trades(envelopes: DataFrame) -> DataFrame:
    """Every object of landed recent-trades responses as a typed trade, with the ``reason``
    why it is none, or null. An unreadable quantity or maker flag is null."""
    objects = envelopes.select(
        F.col("fetch_id").alias("response_id"), F.col("ingestion_time_utc").alias("received_at"),
        F.nullif(F.get_json_object("request_params", "$.symbol"), F.lit("")).alias("symbol"),
        F.posexplode(F.from_json("payload", "array<string>")).alias("pos", "object")) \
        .withColumn("t", F.from_json("object", TRADE_FIELDS))
    whole, maker = F.trim("t.id"), F.lower("t.isBuyerMaker")
    typed = objects.select(
        "response_id", "received_at", "symbol", "pos", "object",
        F.when(whole.rlike("^[0-9]+$"), whole.try_cast("long")).alias("trade_id"), decimal_text("t.price").alias("price"),
        decimal_text("t.qty").alias("qty"), epoch_millis("t.time").alias("trade_time"),
        F.when(maker.isin("true", "false"), maker == "true").alias("is_buyer_maker"))
    reason = (F.when(F.col("symbol").isNull(), "no_symbol").when(F.col("trade_id").isNull(), "unreadable_id")
              .when(F.col("trade_time").isNull(), "unreadable_time").when(F.col("price").isNull(), "unreadable_price")
              .when(F.col("price") <= 0, "price_not_positive"))
    return typed.withColumn("reason", reason)


def missing_trades(offered: DataFrame, trades: DataFrame) -> DataFrame:
    """Offered trades, each (symbol, trade_id) once, that ``trades`` lacks. The first response that gives
    a trade wins. ``trades`` is only looked up for the offered ids, which may be few."""
    key = ["symbol", "trade_id"]
    values = F.struct("price", "qty", "trade_time", "is_buyer_maker", "received_at", "response_id")
    first = offered.where(F.col("reason").isNull()).groupBy(*key).agg(
        F.min_by(values, F.struct("received_at", "response_id", "pos")).alias("t"))
    known = trades.select(*key).join(first.select(*key), key, "left_semi")
    return first.join(known, key, "left_anti").select(*key, "t.*")
