"""Alerts for live trades outside the uncertainty band of a stored forecast.

Late and repeated trades are handled as for candles: a ledger keeps each trade once,
and a batch leads to a new count for the days and symbols that it reaches. Counts per
forecast and day are stored before the ledger, so a batch replayed after a failure gives
the same counts. The alert of a forecast adds up its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlelake import config, schemas
from candlelake.functions.columns import bucket_start, interval_seconds
from candlelake.sources import lake, versions
from candlelake.streaming.tick_stream import replace_days, revised_days, trade_stream

FORECAST = ("run_id", "symbol", "interval", "anchor_time")


def daily_breaches(trades: DataFrame, bands: DataFrame) -> DataFrame:
    """Per forecast and day, the number of trades outside its band and the earliest of them.

    A step's band holds from its ``forecast_time`` for one interval. Trades and steps meet in
    time slots as long as the interval, of which a step covers one or two.
    """
    start, width = F.unix_micros("forecast_time"), interval_seconds("interval") * 1_000_000
    last = start + width - 1
    steps = bands.where(width.isNotNull()).select(
        *FORECAST, "step", "pred_close_low", "pred_close_high", start.alias("from"), last.alias("until"),
        F.explode(F.array_distinct(F.array(start - F.pmod(start, width), last - F.pmod(last, width)))).alias("slot"))
    slots = F.array(*[F.struct(F.lit(name).alias("interval"), F.unix_micros(bucket_start("trade_time", seconds)).alias("slot"))
                      for name, seconds in config.INTERVAL_SECONDS.items()])
    placed = trades.select("symbol", "trade_id", "trade_time", "price", F.inline(slots))
    outside = F.when(F.col("price") < F.col("pred_close_low"), "below").when(F.col("price") > F.col("pred_close_high"), "above")
    breaches = placed.join(steps, ["symbol", "interval", "slot"]) \
        .where(F.unix_micros("trade_time").between(F.col("from"), F.col("until"))).withColumn("side", outside).where("side IS NOT NULL")
    return breaches.groupBy(*FORECAST, F.to_date("trade_time").alias("trade_date")).agg(
        F.count(F.lit(1)).alias("breaches"),
        F.min(F.struct("trade_time", "trade_id", F.col("step").cast("int").alias("step"), "price", "side")).alias("earliest")) \
        .select(*FORECAST, "breaches", "earliest", "trade_date")


def merge_breaches(spark: SparkSession, batch: DataFrame, bands: DataFrame, root: str) -> None:
    """Merge one batch of trades into the counts, the alerts and the ledger."""
    ledger_path, days_path = f"{root}/trade_ledger", f"{root}/daily_breaches"
    revised = revised_days(spark, batch, ledger_path, 86400)
    if revised is None:
        return
    merged, touched, dates = revised
    reached = touched.select("symbol", F.to_date("open_time_utc").alias("trade_date"))
    dated = merged.withColumn("trade_date", F.to_date("trade_time"))
    fresh = daily_breaches(dated.join(reached, ["symbol", "trade_date"], "left_semi"), bands)
    stored = versions.read(spark, days_path, schemas.DAILY_BREACHES)
    if stored is not None:
        fresh = stored.where(F.col("trade_date").isin(dates)).join(reached, ["symbol", "trade_date"], "left_anti").unionByName(fresh)
    replace_days(fresh, days_path, dates)
    alerts = versions.read(spark, days_path, schemas.DAILY_BREACHES).groupBy(*FORECAST).agg(
        F.min("earliest").alias("t"), F.sum("breaches").alias("breaches"))
    lake.write_gold(alerts.select(*FORECAST, "t.step", "t.trade_id", "t.trade_time", "t.price", "t.side", "breaches"),
                    f"{root}/band_alerts", keep_on_empty=False)
    replace_days(dated, ledger_path, dates)


def stream_band_breaches(spark: SparkSession, source: str, bands: DataFrame, root: str, checkpoint: str,
                         files_per_batch: int | None = None, available_now: bool = True,
                         file_glob: str | None = None) -> StreamingQuery:
    """Start the trade stream that keeps the alerts under ``root`` for forecasts with these
    bands (run_id, symbol, interval, anchor_time, step, forecast_time, pred_close_low, pred_close_high)."""
    writer = trade_stream(spark, source, files_per_batch, file_glob).writeStream.foreachBatch(
        lambda batch, batch_id: merge_breaches(batch.sparkSession, batch, bands, root)
    ).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")).start()


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One row per forecast whose band was left, with the earliest trade outside it."""
    stored = versions.read(spark, f"{root}/band_alerts", schemas.BAND_ALERTS)
    return spark.createDataFrame([], schemas.BAND_ALERTS) if stored is None else stored
