"""The lake's storage layout, sinks and SQL views.

Silver is Parquet partitioned by interval and event month, range-split
across writer tasks and sorted by symbol and time within files; a write replaces only the partitions it touches.
Gold tables are replaced as a whole. Readers never see a half-replaced table
(see :mod:`candlelake.sources.versions`).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake import schemas
from candlelake.functions.columns import path_folder_value
from candlelake.session import run_dir
from candlelake.sources import versions

log = logging.getLogger(__name__)

# Table name -> (folder under the lake root, view name).
TABLES = {
    "market_candles": ("silver/market_candles", "v_market_candles"),
    "asset_daily_metrics": ("gold/asset_daily_metrics", "v_asset_daily_metrics"),
    "asset_intraday_metrics": ("gold/asset_intraday_metrics", None),
    "portfolio_exposures": ("gold/portfolio_exposures", "v_portfolio_exposures"),
    "data_quality_breaks": ("gold/data_quality_breaks", "v_data_quality_breaks"),
    "asset_price_predictions": ("gold/asset_price_predictions", "v_asset_price_predictions"),
    "asset_backtest_forecasts": ("gold/asset_backtest_forecasts", "v_asset_backtest_forecasts"),
    "asset_backtest_metrics": ("gold/asset_backtest_metrics", "v_asset_backtest_metrics"),
    "asset_backtest_horizon": ("gold/asset_backtest_horizon", "v_asset_backtest_horizon"),
    "forecast_outcomes": ("gold/forecast_outcomes", None),
    "forecast_track_record": ("gold/forecast_track_record", None),
    "silver_rejects": ("quarantine/silver_rejects", None),
    "symbol_newest": ("quality/symbol_newest", None),
}

# Partition columns. Full rebuilds and streams write a table in this one layout.
SILVER_PARTITIONS = ("interval", "month")
DAILY_PARTITIONS = ("symbol",)
STORED_SCHEMAS = {"market_candles": schemas.SILVER, "asset_daily_metrics": schemas.DAILY,
                  "asset_intraday_metrics": schemas.INTRADAY}


def table_path(lake_root: str, table: str) -> str:
    return f"{lake_root.rstrip('/')}/{TABLES[table][0]}"


def with_month(candles: DataFrame) -> DataFrame:
    """Add silver's event-month partition column."""
    return candles.withColumn("month", F.date_format("open_time_utc", "yyyy-MM"))


def write_silver(candles: DataFrame, path: str) -> int:
    """Write silver candles, replacing only the (interval, month) partitions
    present in ``candles``; nothing is written for empty input."""
    # Range partitioning on (partition, symbol, time) balances writer tasks
    # even when one month or one symbol holds most rows; each task writes a
    # sorted run into the few partition folders its range spans.
    order = (*SILVER_PARTITIONS, "symbol", "open_time_utc")
    return versions.write(with_month(candles).repartitionByRange(*order).sortWithinPartitions(*order), path,
                          SILVER_PARTITIONS, versions.REPLACE_PARTITIONS)


# Bronze kline envelopes as landed JSON: provenance metadata and the kline
# array, in symbol=/interval=/date= folders (the folders are read back as
# string partition columns).
BRONZE_KLINES = (
    "fetch_id bigint, metadata struct<source: string, endpoint: string, symbol: string, interval: string, "
    "ingestion_time_utc: timestamp, request_params: string, response_count: bigint>, "
    "data array<struct<open_time: bigint, open: string, high: string, low: string, close: string, "
    "volume: string, close_time: bigint, quote_volume: string, trade_count: bigint, "
    "taker_buy_base_volume: string, taker_buy_quote_volume: string>>, "
    "symbol string, interval string, date string")


def write_bronze_klines(envelopes: DataFrame, bronze_root: str) -> None:
    """Append envelopes as JSON lines under symbol/interval/ingestion-date
    folders. Appends never rewrite earlier fetches; the silver build picks
    the winner among copies."""
    out = envelopes.select(
        "fetch_id", "metadata", "data",
        path_folder_value("landed_path", "symbol").alias("symbol"),
        path_folder_value("landed_path", "interval").alias("interval"),
        F.date_format("metadata.ingestion_time_utc", "yyyy-MM-dd").alias("date"))
    out.write.mode("append").partitionBy("symbol", "interval", "date").json(bronze_root)


def read_bronze_klines(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Landed envelopes with the file each came from as ``landed_path``;
    filters on symbol, interval or date prune folders."""
    df = spark.read.schema(BRONZE_KLINES).json(bronze_root)
    return df.select("fetch_id", F.col("_metadata.file_path").alias("landed_path"), "metadata", "data",
                     "symbol", "interval", "date")


def read_silver(spark: SparkSession, path: str) -> DataFrame | None:
    """Stored silver (with lineage columns), or None when nothing is stored."""
    return read_or_default(spark, path, schema=schemas.SILVER, drop=("month",))


def write_gold(df: DataFrame, path: str, keep_on_empty: bool = True, partitions: tuple[str, ...] = ()) -> int:
    """Replace a whole gold table. With ``keep_on_empty`` an empty result leaves
    the stored table as it was; otherwise an empty table is written."""
    return versions.write(df, path, partitions, keep_on_empty=keep_on_empty)


def write_partitions(df: DataFrame, path: str, partitions: tuple[str, ...]) -> int:
    """Replace only the partitions present in ``df``."""
    return versions.write(df, path, partitions, versions.REPLACE_PARTITIONS)


def read_or_default(spark: SparkSession, path: str, default: DataFrame | None = None, schema=None,
                    drop: tuple[str, ...] = ()) -> DataFrame | None:
    """A stored table, or ``default`` when it does not exist. Other faults are raised."""
    stored = versions.read(spark, path, schema)
    return default if stored is None else stored.drop(*drop)


def register_views(spark: SparkSession, lake_root: str) -> DataFrame:
    """Create a temp view over every stored silver and gold table.

    A missing table only logs a warning. Returns one row per view with
    whether it was registered.
    """
    rows = []
    for table, (folder, view) in TABLES.items():
        if view is None:
            continue
        path = f"{lake_root.rstrip('/')}/{folder}"
        df = read_or_default(spark, path, schema=STORED_SCHEMAS.get(table))
        if df is None:
            log.warning("table %s is missing at %s; view %s not created", table, path, view)
            rows.append((view, table, path, False))
            continue
        df.drop("month").createOrReplaceTempView(view)
        rows.append((view, table, path, True))
    return spark.createDataFrame(rows, "view_name string, table_name string, path string, registered boolean")


def lake_sql(spark: SparkSession, sql: str, params: dict | None = None, assistant: bool = False,
             cap: int = 100) -> DataFrame:
    """Run SQL over the registered views with bound ``:name`` parameters;
    assistant queries are capped at ``cap`` rows."""
    df = spark.sql(sql, args=params or {})
    return df.limit(cap) if assistant else df


def new_lake_root(spark: SparkSession) -> str:
    """A fresh lake root under the shared checkpoint folder."""
    return run_dir(spark, "lake")
