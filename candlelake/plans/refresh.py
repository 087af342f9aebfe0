"""One full refresh of the lake: bronze to silver, gold and quality tables.

Stages run in order. Each later stage reads the table the earlier stage
wrote, so every stored table equals a fresh build of it; a failed stage is
reported and the later stages still run on whatever is stored. Running the
refresh twice on unchanged input leaves every table and count the same.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from candlelake import config, schemas
from candlelake.operators import backtest, candles, forecast, metrics, portfolio, quality
from candlelake.session import configure
from candlelake.sources import lake
from candlelake.sources.tables import read_table

log = logging.getLogger(__name__)

STAGES = ("bronze_klines", "silver_candles", "daily_metrics", "intraday_metrics", "portfolio_exposures",
          "quality_breaks")


def _attempt(stage: str, fn: Callable[[], int]) -> tuple[str, int | None, str | None]:
    """Run one stage: its name, rows and error."""
    try:
        return stage, fn(), None
    except Exception as exc:
        log.exception("stage %s failed", stage)
        return stage, None, f"{type(exc).__name__}: {exc}"[:500]


def refresh(spark: SparkSession, raw_folder: str, lake_root: str, as_of=config.DEFAULT_AS_OF
            ) -> list[tuple[str, int | None, str | None]]:
    """Run every stage; returns (stage, rows, error) per stage."""
    configure(spark)
    envelopes = read_table(spark, raw_folder, "kline_envelopes")
    silver_path = lake.table_path(lake_root, "market_candles")
    results: list[tuple[str, int | None, str | None]] = []

    def stored_silver() -> DataFrame:
        stored = lake.read_silver(spark, silver_path)
        if stored is None:
            raise RuntimeError("silver table is missing")
        return candles.silver_view(stored)

    def daily_table() -> DataFrame:
        return lake.read_or_default(spark, lake.table_path(lake_root, "asset_daily_metrics"), schema=schemas.DAILY)

    def run(stage, fn):
        results.append(_attempt(stage, fn))

    run("bronze_klines", lambda: candles.bronze_scan(envelopes).count())

    def silver_stage():
        lake.write_gold(candles.silver_rejects(envelopes), lake.table_path(lake_root, "silver_rejects"),
                        keep_on_empty=False)
        built = candles.build_silver(envelopes)
        lake.write_silver(built, silver_path)
        return stored_silver().count()

    run("silver_candles", silver_stage)
    run("daily_metrics", lambda: lake.write_gold(
        metrics.daily_metrics(stored_silver()).repartition("symbol"),
        lake.table_path(lake_root, "asset_daily_metrics"), partitions=lake.DAILY_PARTITIONS) and daily_table().count())

    def intraday_stage():
        out = lake.with_month(metrics.intraday_metrics(stored_silver()))
        return lake.write_partitions(out, lake.table_path(lake_root, "asset_intraday_metrics"),
                                     lake.SILVER_PARTITIONS)

    run("intraday_metrics", intraday_stage)
    run("portfolio_exposures", lambda: lake.write_gold(
        portfolio.portfolio_exposures(read_table(spark, raw_folder, "positions"), daily_table()),
        lake.table_path(lake_root, "portfolio_exposures")))
    run("quality_breaks", lambda: lake.write_gold(
        quality.quality_suite(stored_silver(), read_table(spark, raw_folder, "instruments"), as_of),
        lake.table_path(lake_root, "data_quality_breaks"), keep_on_empty=False))
    return results


def refresh_forecasts(spark: SparkSession, paths: DataFrame, lake_root: str) -> list[tuple[str, int | None, str | None]]:
    """Store the served predictions and the three backtest tables from sampled
    ``paths``. The backtest tables come from one scoring pass over stored silver.
    An empty result keeps the stored table; a failed stage leaves all tables as they are."""
    def store(table: str, rows: DataFrame) -> int:
        return lake.write_gold(rows, lake.table_path(lake_root, table))

    def backtests() -> int:
        silver = lake.read_silver(spark, lake.table_path(lake_root, "market_candles"))
        if silver is None:
            raise RuntimeError("silver table is missing")
        positions = backtest.path_positions(silver, paths).checkpoint()
        steps = backtest.scored_steps(paths, positions).checkpoint()
        scores = backtest.anchor_metrics(paths, positions, steps=steps)
        # All three are computed before the first is stored, so that they belong together.
        tables = {"asset_backtest_forecasts": backtest.backtest_forecasts(steps),
                  "asset_backtest_metrics": backtest.backtest_metrics(paths, positions, per_anchor=scores).checkpoint(),
                  "asset_backtest_horizon": backtest.horizon_curve(paths, positions, steps=steps).checkpoint()}
        return [store(table, rows) for table, rows in tables.items()][0]

    return [_attempt("price_predictions",
                     lambda: store("asset_price_predictions", forecast.live_forecast_table(paths))),
            _attempt("backtests", backtests)]


def refresh_with_forecasts(spark: SparkSession, raw_folder: str, lake_root: str, as_of=config.DEFAULT_AS_OF
                           ) -> list[tuple[str, int | None, str | None]]:
    """All stages of :func:`refresh`, then the forecast stages."""
    return refresh(spark, raw_folder, lake_root, as_of) \
        + refresh_forecasts(spark, read_table(spark, raw_folder, "sample_paths"), lake_root)


def view_report(spark: SparkSession, lake_root: str) -> DataFrame:
    """Register the served views; one row per view with the rows behind it (0 if its table is missing)."""
    views = lake.register_views(spark, lake_root).collect()
    return spark.createDataFrame([(v.view_name, spark.table(v.view_name).count() if v.registered else 0) for v in views],
                                 "view string, rows bigint")


def refresh_report(spark: SparkSession, results: list[tuple[str, int | None, str | None]]) -> DataFrame:
    """Rows per stage as a DataFrame (null rows mark a failed stage)."""
    return spark.createDataFrame([(s, r) for s, r, _ in results], "stage string, rows bigint")
