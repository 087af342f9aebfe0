"""How stored forecasts turned out, step by step, and which forecasters can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake import config, schemas
from candlelake.functions.columns import forecast_horizon
from candlelake.operators.forecast import PATH_KEY, forecast_band
from candlelake.operators.series import SERIES, series_positions
from candlelake.sources import lake, versions

SETTING = ("run_kind", "symbol", "interval", "mode", "lookback")


def matured_steps(paths: DataFrame, candles: DataFrame) -> DataFrame:
    """Forecast steps whose time has a candle, with its close (``actual``), that of the
    anchor's candle and that of the candle before. Closes that are not above 0 count as missing."""
    band = forecast_band(paths, attributes=("run_kind", "mode", "lookback"))
    bars = series_positions(candles.join(paths.select(*SERIES).distinct(), list(SERIES), "left_semi"), ("close",)) \
        .select(*SERIES, "pos", "open_time_utc", F.when(F.col("close") > 0, F.col("close")).alias("close")).checkpoint()
    before = bars.select(*SERIES, (F.col("pos") + 1).alias("pos"), F.col("close").alias("prev"))
    anchors = bars.join(band.select(*SERIES, F.col("anchor_time").alias("open_time_utc")).distinct(), [*SERIES, "open_time_utc"], "left_semi") \
        .join(before, [*SERIES, "pos"], "left").select(
            *SERIES, F.col("open_time_utc").alias("anchor_time"), F.col("close").alias("anchor"), "prev")
    actual = bars.where(F.col("close").isNotNull()).select(
        *SERIES, F.col("open_time_utc").alias("forecast_time"), F.col("close").alias("actual"))
    return band.join(actual, [*SERIES, "forecast_time"]).join(anchors, [*SERIES, "anchor_time"], "left").select(
        *PATH_KEY[:-1], F.col("step").cast("int").alias("step"), "run_kind", "mode", F.col("lookback").cast("int").alias("lookback"),
        F.col("pred_close").alias("pred"), F.col("pred_close_low").alias("lo"), F.col("pred_close_high").alias("hi"),
        "actual", "anchor", "prev")


def record_outcomes(paths: DataFrame, candles: DataFrame, lake_root: str) -> int:
    """Append the outcomes of newly matured steps; returns their number. Stored outcomes never change."""
    spark, table = paths.sparkSession, lake.table_path(lake_root, "forecast_outcomes")
    outcomes = matured_steps(paths, candles)
    stored = versions.read(spark, table, schemas.FORECAST_OUTCOMES)
    if stored is not None:
        outcomes = outcomes.join(stored.select(*PATH_KEY), list(PATH_KEY), "left_anti")
    return versions.write(outcomes, table, change=versions.APPEND)


def track_record(outcomes: DataFrame, fee: float = config.ROUND_TRIP_FEE) -> DataFrame:
    """Accuracy of each forecaster setting per series against the guess that the last move goes on.

    Directions and moves are taken at the last step of complete forecasts, errors and band
    coverage over all matured steps. ``net_edge`` is what a trade in the forecast direction gains
    on average after fees.
    """
    complete = (F.col("step") == forecast_horizon("interval")) & F.col("anchor").isNotNull() & F.col("prev").isNotNull()
    move = F.signum(F.col("actual") - F.col("anchor"))

    def share(hit):
        return F.avg(F.when(complete, hit.cast("double")))

    scores = outcomes.groupBy(*SETTING).agg(
        F.count_if(complete).alias("n_forecasts"),
        share(F.signum(F.col("pred") - F.col("anchor")) == move).alias("directional_accuracy"),
        share(F.signum(F.col("anchor") - F.col("prev")) == move).alias("baseline_accuracy"),
        F.avg(F.when(complete, F.abs(F.col("actual") / F.col("anchor") - 1))).alias("avg_move"),
        F.avg(F.abs(F.col("pred") / F.col("actual") - 1)).alias("mape"),
        F.avg(F.col("actual").between(F.col("lo"), F.col("hi")).cast("double")).alias("band_coverage"))
    edge = (2 * F.col("directional_accuracy") - 1) * F.col("avg_move") - fee
    return scores.where("n_forecasts > 0").withColumn("net_edge", edge).select(
        F.col("run_kind").alias("source"), *SETTING[1:], "n_forecasts", "directional_accuracy", "baseline_accuracy",
        "avg_move", "mape", "band_coverage", "net_edge",
        ((F.col("net_edge") > 0) & (F.col("directional_accuracy") > F.col("baseline_accuracy"))
         & (F.col("band_coverage") >= config.TRUSTED_COVERAGE)).alias("passed"))


def refresh_track_record(spark: SparkSession, lake_root: str) -> DataFrame:
    """Rebuild the track-record table from all stored outcomes and return it."""
    outcomes = versions.read(spark, lake.table_path(lake_root, "forecast_outcomes"), schemas.FORECAST_OUTCOMES)
    table = lake.table_path(lake_root, "forecast_track_record")
    lake.write_gold(track_record(outcomes), table, keep_on_empty=False)
    return versions.read(spark, table)
