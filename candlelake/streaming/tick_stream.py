"""One-minute candles maintained from the live trade stream.

Trades may arrive days late or more than once, even under another trade time.
A ledger holds each kept trade once, by trade date. A micro-batch revises the buckets
of its trades and of their copies in the ledger. Candles are stored before the
ledger, so that a batch replayed after a failure finds the ledger as it was and
gives the same candles; replayed later, it changes nothing. There is no watermark cut-off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlelake import schemas
from candlelake.functions.columns import bucket_start
from candlelake.operators.candles import kept_trades, resample_ticks
from candlelake.sources import lake, versions
from candlelake.sources.tables import stream_parquet


def trade_stream(spark: SparkSession, source: str, files_per_batch: int | None = None,
                 file_glob: str | None = None) -> DataFrame:
    """Trades as a file stream (see :func:`candlelake.sources.tables.stream_parquet`)."""
    return stream_parquet(spark, source, files_per_batch, file_glob)


def revised_days(spark: SparkSession, batch: DataFrame, ledger_path: str, seconds: int) -> tuple[DataFrame, DataFrame, list] | None:
    """What a batch of trades changes: all trades of the days it reaches, each kept once; the
    buckets (symbol, open_time_utc) of ``seconds`` to build anew; and the days. None for a batch without trades."""
    new = kept_trades(batch).withColumn("trade_date", F.to_date("trade_time")).checkpoint()
    first, last = new.agg(F.min("trade_id"), F.max("trade_id")).first()
    if first is None:
        return None
    ledger = lake.read_or_default(spark, ledger_path, spark.createDataFrame([], schemas.TRADE_LEDGER),
                                  schema=schemas.TRADE_LEDGER)
    # Trade ids grow with time: most files of other days are skipped by their statistics.
    copies = ledger.where(F.col("trade_id").between(first, last)).join(new, ["symbol", "trade_id"], "left_semi")
    touched = new.select("symbol", "trade_time").unionByName(copies.select("symbol", "trade_time")).select(
        "symbol", bucket_start("trade_time", seconds).alias("open_time_utc")).distinct().checkpoint()
    # At most one value for each day that the batch reaches.
    dates = [r[0] for r in touched.select(F.to_date("open_time_utc")).distinct().collect()]
    return kept_trades(ledger.where(F.col("trade_date").isin(dates)).unionByName(new)).checkpoint(), touched, dates


def replace_days(rows: DataFrame, table: str, dates: list) -> None:
    """Replace the table's rows of the given days, with a ``trade_date``, by these."""
    versions.write(rows, table, ("trade_date",), versions.REPLACE_PARTITIONS, emptied=[f"trade_date={d}" for d in dates])


def merge_trades(spark: SparkSession, batch: DataFrame, root: str, seconds: int = 60,
                 interval: str = "1m") -> None:
    """Merge one batch of trades into the candle table and the ledger."""
    ledger_path, candle_path = f"{root}/trade_ledger", f"{root}/candles_{interval}"
    revised = revised_days(spark, batch, ledger_path, seconds)
    if revised is None:
        return
    merged, touched, dates = revised
    ticks = merged.withColumn("open_time_utc", bucket_start("trade_time", seconds)) \
        .join(touched, ["symbol", "open_time_utc"], "left_semi")
    late = ticks.groupBy("symbol", "open_time_utc").agg(F.count_if(~on_time()).alias("late_trades"))
    fresh = resample_ticks(ticks.drop("open_time_utc"), seconds, interval).join(late, ["symbol", "open_time_utc"]) \
        .withColumn("trade_date", F.to_date("open_time_utc"))
    old = lake.read_or_default(spark, candle_path, schema=schemas.MINUTE_CANDLES)
    if old is not None:
        fresh = old.where(F.col("trade_date").isin(dates)).join(touched, ["symbol", "open_time_utc"], "left_anti") \
            .unionByName(fresh)
    replace_days(fresh, candle_path, dates)
    replace_days(merged.withColumn("trade_date", F.to_date("trade_time")), ledger_path, dates)


def on_time() -> Column:
    """Whether a trade was received by the end of its day (UTC)."""
    return F.to_date("received_at") <= F.to_date("trade_time")


def stream_tick_candles(spark: SparkSession, source: str, root: str, checkpoint: str,
                        files_per_batch: int | None = None, available_now: bool = True,
                        file_glob: str | None = None, only: Column | None = None) -> StreamingQuery:
    """Start the trade stream maintaining one-minute candles under ``root``,
    from all trades or ``only`` some of them."""
    trades = trade_stream(spark, source, files_per_batch, file_glob)
    if only is not None:
        trades = trades.where(only)
    writer = trades.writeStream.foreachBatch(
        lambda batch, batch_id: merge_trades(batch.sparkSession, batch, root)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()


def read_candles(spark: SparkSession, root: str, interval: str = "1m") -> DataFrame:
    return lake.read_or_default(spark, f"{root}/candles_{interval}", schema=schemas.MINUTE_CANDLES, drop=("trade_date",))
