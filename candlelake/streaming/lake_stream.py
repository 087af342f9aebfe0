"""Keep the lake current from a stream of landed kline envelopes.

Each micro-batch is merged into the silver partitions it touches with the
same winner rule as a full rebuild, so late and revised candles are always
accepted and the table converges to the batch build whatever the arrival
order or batch split. Merges are idempotent, so a batch replayed after a
failure changes nothing; the stream's checkpoint makes a restart resume
without losing or repeating envelopes. Gold and quality tables follow the
touched symbols and partitions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlelake import config, schemas
from candlelake.operators import candles, metrics, portfolio, quality
from candlelake.sources import lake
from candlelake.sources.tables import stream_parquet


def envelope_stream(spark: SparkSession, source: str, files_per_batch: int | None = None,
                    file_glob: str | None = None) -> DataFrame:
    """Landed envelopes as a file stream (see :func:`candlelake.sources.tables.stream_parquet`)."""
    return stream_parquet(spark, source, files_per_batch, file_glob)


def _partition_filter(keys: list[tuple[str, str]]):
    conds = [(F.col("interval") == i) & (F.col("month") == m) for i, m in keys]
    return reduce(lambda a, b: a | b, conds)


def merge_silver(spark: SparkSession, envelopes: DataFrame, silver_path: str, responses: bool = False) -> dict:
    """Merge one batch of envelopes into stored silver; with ``responses``,
    they are ingested exchange responses, named by their fetch id.

    Only the (interval, month) partitions holding new candles are read,
    merged and replaced. Returns the touched partitions and symbols (both
    bounded by the batch's series and months, not its rows), and each
    touched symbol's newest open time in the batch.
    """
    klines = candles.bronze_scan(envelopes, candles.SILVER_KLINE_FIELDS)
    new = lake.with_month(candles.conform_klines(klines, klines["fetch_id"] if responses else None)).cache()
    keys = [(r["interval"], r["month"]) for r in new.select("interval", "month").distinct().collect()]
    newest = [(r["symbol"], r["newest"]) for r in
              new.groupBy("symbol").agg(F.max("open_time_utc").alias("newest")).collect()]
    symbols = [s for s, _ in newest]
    if not keys:
        new.unpersist()
        return {"partitions": [], "symbols": [], "newest": []}
    stored = lake.read_or_default(spark, silver_path, schema=schemas.SILVER)
    incoming = new.drop("month")
    if stored is not None:
        existing = stored.where(_partition_filter(keys)).drop("month")
        incoming = existing.unionByName(incoming)
    lake.write_silver(candles.latest_candles(incoming), silver_path)
    new.unpersist()
    return {"partitions": keys, "symbols": symbols, "newest": newest}


def refresh_gold(spark: SparkSession, lake_root: str, touched: dict, positions: DataFrame) -> None:
    """Recompute the gold tables a silver merge can change.

    Daily rows of touched symbols are rebuilt over their whole history (a
    revised close moves every later window value); intraday rows are
    rebuilt for touched partitions; exposures are recomputed from daily.
    """
    if not touched["symbols"]:
        return
    silver_df = lake.read_or_default(spark, lake.table_path(lake_root, "market_candles"), schema=schemas.SILVER)
    mine = silver_df.where(F.col("symbol").isin(touched["symbols"]))
    daily_path = lake.table_path(lake_root, "asset_daily_metrics")
    lake.write_partitions(metrics.daily_metrics(candles.silver_view(mine)), daily_path, lake.DAILY_PARTITIONS)
    parts = silver_df.where(_partition_filter(touched["partitions"])).drop("month")
    lake.write_partitions(lake.with_month(metrics.intraday_metrics(parts)),
                          lake.table_path(lake_root, "asset_intraday_metrics"), lake.SILVER_PARTITIONS)
    daily_df = lake.read_or_default(spark, daily_path, schema=schemas.DAILY)
    lake.write_gold(portfolio.portfolio_exposures(positions, daily_df),
                    lake.table_path(lake_root, "portfolio_exposures"))


NEWEST_SCHEMA = "symbol string, open_time_utc timestamp"


def refresh_quality(spark: SparkSession, lake_root: str, instruments: DataFrame, as_of,
                    touched: dict | None = None) -> None:
    """Bring the breaks table up to date after a silver merge.

    Only what the merge can change is recomputed: row and duplicate checks
    for the touched (interval, month) partitions, day-move checks for the
    touched months (a day's candles of every interval share its month), and
    the staleness and missing-symbol checks from a small table of each
    symbol's newest open time, maintained by taking maxima (silver only
    gains or replaces candles, so a newest time never decreases). Breaks of
    untouched slices are kept as stored. Without ``touched``, or when the
    breaks or newest-time tables are not there yet, everything is computed
    over the whole of silver.
    """
    silver_df = lake.read_or_default(spark, lake.table_path(lake_root, "market_candles"), schema=schemas.SILVER)
    breaks_path = lake.table_path(lake_root, "data_quality_breaks")
    newest_path = lake.table_path(lake_root, "symbol_newest")
    if silver_df is None:
        return
    stored = lake.read_or_default(spark, breaks_path)
    newest_old = lake.read_or_default(spark, newest_path, schema=NEWEST_SCHEMA)
    if touched is None or stored is None or newest_old is None:
        view = candles.silver_view(silver_df.drop("month"))
        lake.write_gold(view.groupBy("symbol").agg(F.max("open_time_utc").alias("open_time_utc")), newest_path,
                        keep_on_empty=False)
        lake.write_gold(quality.quality_suite(view, instruments, as_of), breaks_path, keep_on_empty=False)
        return
    if not touched["partitions"]:
        return
    batch_newest = spark.createDataFrame(touched["newest"], NEWEST_SCHEMA)
    newest = newest_old.unionByName(batch_newest).groupBy("symbol").agg(
        F.max("open_time_utc").alias("open_time_utc"))
    lake.write_gold(newest, newest_path, keep_on_empty=False)
    newest = lake.read_or_default(spark, newest_path, schema=NEWEST_SCHEMA)

    months = sorted({m for _, m in touched["partitions"]})
    parts = silver_df.where(_partition_filter(touched["partitions"])).drop("month")
    days = silver_df.where(F.col("month").isin(months)).drop("month")
    fresh = (quality.row_breaks(parts, as_of)
             .unionByName(quality.duplicate_breaks(parts, as_of))
             .unionByName(quality.outlier_breaks(days, as_of))
             .unionByName(quality.stale_breaks(newest, as_of))
             .unionByName(quality.missing_reference_breaks(newest, instruments, as_of)))

    month_of = F.date_format("event_time_utc", "yyyy-MM")
    in_parts = reduce(lambda a, b: a | b, [(F.col("interval") == i) & (month_of == m)
                                           for i, m in touched["partitions"]])
    recomputed = (
        ((F.col("dataset") == quality.CANDLES_DATASET) & (F.col("check_name") != "stale_price") & in_parts)
        | ((F.col("dataset") == quality.DAILY_DATASET) & month_of.isin(months))
        | F.col("check_name").isin("stale_price", "missing_asset_reference"))
    kept = stored.select(*quality.BREAK_COLUMNS).where(~F.coalesce(recomputed, F.lit(False)))
    lake.write_gold(kept.unionByName(fresh), breaks_path, keep_on_empty=False)


def start(envelopes: DataFrame, lake_root: str, checkpoint: str,
          after_merge: Callable[[dict], None] | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the envelope stream merging into ``lake_root``'s silver table;
    ``after_merge`` runs after each batch's merge with what it touched."""
    silver_path = lake.table_path(lake_root, "market_candles")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        touched = merge_silver(batch.sparkSession, batch, silver_path)
        if after_merge is not None:
            after_merge(touched)

    writer = envelopes.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()


def stream_silver(spark: SparkSession, source: str, lake_root: str, checkpoint: str,
                  files_per_batch: int | None = None, file_glob: str | None = None) -> StreamingQuery:
    return start(envelope_stream(spark, source, files_per_batch, file_glob), lake_root, checkpoint)


def stream_gold(spark: SparkSession, source: str, lake_root: str, checkpoint: str, positions: DataFrame,
                files_per_batch: int | None = None, file_glob: str | None = None) -> StreamingQuery:
    return start(envelope_stream(spark, source, files_per_batch, file_glob), lake_root, checkpoint,
                 after_merge=lambda touched: refresh_gold(spark, lake_root, touched, positions))


def stream_quality(spark: SparkSession, source: str, lake_root: str, checkpoint: str, instruments: DataFrame,
                   as_of=config.DEFAULT_AS_OF, files_per_batch: int | None = None,
                   file_glob: str | None = None) -> StreamingQuery:
    return start(envelope_stream(spark, source, files_per_batch, file_glob), lake_root, checkpoint,
                 after_merge=lambda touched: refresh_quality(spark, lake_root, instruments, as_of, touched))
