"""Forecast builds: live predictions for every series and variant, and the
walk-forward backtest that scores forecasts at past anchors.

Inference runs once per build: the sampled paths are checkpointed to the
shared folder and every reduction (medians, bands, scores) reads that
copy, so the Python forecaster is never re-run by a later stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelake import config
from candlelake.functions.columns import forecast_horizon, interval_seconds
from candlelake.operators import backtest, forecast
from candlelake.operators.forecaster import contexts_from_bars, forecast_paths
from candlelake.operators.series import series_positions


def _as_runs(paths: DataFrame, kind: str) -> DataFrame:
    """Give model output the layout of stored sample paths."""
    run_id = F.abs(F.xxhash64("symbol", "interval", "mode", "lookback", "temperature", F.lit(kind)))
    return paths.select(run_id.alias("run_id"), F.lit(kind).alias("run_kind"), "mode", "symbol", "interval",
                        "lookback", "temperature", F.current_timestamp().alias("generated_at"), "anchor_time",
                        "sample", "step", "forecast_time", "pred_open", "pred_high", "pred_low", "pred_close",
                        "pred_volume")


def _variants(ctx: DataFrame, samples: int, temperature: float) -> DataFrame:
    base = ctx.where(interval_seconds("interval").isNotNull()).withColumn("horizon", forecast_horizon("interval"))
    deterministic = base.select("*", F.lit("deterministic").alias("mode"), F.lit(1).alias("samples"),
                                F.lit(None).cast("double").alias("temperature"))
    sampled = base.select("*", F.lit("sampled").alias("mode"), F.lit(samples).alias("samples"),
                          F.lit(temperature).alias("temperature"))
    return deterministic.unionByName(sampled)


def live_paths(candles: DataFrame, lookbacks=config.LIVE_LOOKBACKS, samples: int = 16,
               temperature: float = 0.6, forecaster=None) -> DataFrame:
    """Sampled and deterministic paths from each series' newest context, per lookback."""
    ctx = None
    for lb in lookbacks:
        one = contexts_from_bars(forecast.lookback_context(candles, lb), ["symbol", "interval"]) \
            .withColumn("lookback", F.lit(lb))
        ctx = one if ctx is None else ctx.unionByName(one)
    paths = forecast_paths(_variants(ctx, samples, temperature), forecaster)
    return _as_runs(paths, "live").checkpoint(eager=True)


def price_forecasts(candles: DataFrame, **kwargs) -> DataFrame:
    """The predictions table: per series, lookback and mode, the per-step
    median path and the widened close band."""
    return forecast.live_forecast_table(live_paths(candles, **kwargs))


def backtest_paths(candles: DataFrame, lookback: int = config.BACKTEST_LOOKBACK,
                   n_anchors: int = config.BACKTEST_ANCHORS, samples: int = 8, temperature: float = 0.6,
                   forecaster=None, positions: DataFrame | None = None) -> DataFrame:
    """Sampled paths at evenly spaced past anchors, each seeing only the
    ``lookback`` bars before its anchor."""
    pos = positions if positions is not None else series_positions(
        candles.where(F.col("interval").isin(*config.BACKTEST_INTERVALS)))
    anchors = backtest.select_anchors(candles, lookback, n_anchors, positions=pos)
    history = backtest.anchor_history(anchors, pos, lookback)
    ctx = contexts_from_bars(history, ["symbol", "interval", "anchor_idx"], order="ctx_pos") \
        .withColumn("lookback", F.lit(lookback)).withColumn("horizon", forecast_horizon("interval"))
    sampled = ctx.select("*", F.lit("sampled").alias("mode"), F.lit(samples).alias("samples"),
                         F.lit(temperature).alias("temperature"))
    return _as_runs(forecast_paths(sampled, forecaster), "backtest").checkpoint(eager=True)


def walk_forward(candles: DataFrame, **kwargs) -> dict[str, DataFrame]:
    """Backtest forecasts, per-series metrics and the accuracy-by-step curve
    from one forecast pass."""
    # Positions feed anchors, contexts, actuals and scores; they are built once.
    pos = series_positions(candles.where(F.col("interval").isin(*config.BACKTEST_INTERVALS))) \
        .checkpoint(eager=True)
    paths = backtest_paths(candles, positions=pos, **kwargs)
    steps = backtest.scored_steps(paths, pos)
    per_anchor = backtest.anchor_metrics(paths, pos, steps=steps)
    return {
        "forecasts": backtest.backtest_forecasts(steps),
        "metrics": backtest.backtest_metrics(paths, pos, per_anchor=per_anchor),
        "horizon": backtest.horizon_curve(paths, pos, steps=steps),
    }
