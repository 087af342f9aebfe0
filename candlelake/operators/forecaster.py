"""Distributed inference with a pluggable price forecaster.

A context (the bars a forecaster may see) is one row with array columns,
so contexts are the unit of parallelism: ``mapInPandas`` hands Arrow
batches of contexts to the forecaster, which is built once per task. Any
object with ``predict(context, horizon, samples, temperature, key)``
returning an array of shape (samples, horizon, 5) - open, high, low,
close, volume - can be plugged in.

The built-in :class:`DriftForecaster` is a transparent baseline: the
deterministic path compounds the context's mean log return; sampled paths
add historical residuals drawn with a seed derived from the context key,
so results survive task retries and repartitioning.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelake.functions.columns import interval_seconds

BAR_FIELDS = ("open", "high", "low", "close", "volume")

PATH_SCHEMA = (
    "symbol string, interval string, mode string, lookback int, temperature double, anchor_time timestamp, "
    "sample int, step int, forecast_time timestamp, pred_open double, pred_high double, pred_low double, "
    "pred_close double, pred_volume double"
)


class DriftForecaster:
    """Mean-log-return drift with resampled residuals."""

    def predict(self, context: pd.DataFrame, horizon: int, samples: int, temperature: float,
                key: str) -> np.ndarray:
        close = context["close"].to_numpy(dtype=float)
        valid = close[np.isfinite(close) & (close > 0)]
        out = np.full((samples, horizon, 5), np.nan)
        if len(valid) < 2:
            return out
        logret = np.diff(np.log(valid))
        drift = float(logret.mean())
        resid = logret - drift
        spread_hi = np.nanmean((context["high"] - context[["open", "close"]].max(axis=1)) / context["close"])
        spread_lo = np.nanmean((context[["open", "close"]].min(axis=1) - context["low"]) / context["close"])
        spread_hi = 0.0 if not np.isfinite(spread_hi) else max(float(spread_hi), 0.0)
        spread_lo = 0.0 if not np.isfinite(spread_lo) else max(float(spread_lo), 0.0)
        volume = float(np.nanmean(context["volume"].to_numpy(dtype=float))) if len(context) else np.nan
        seed = int.from_bytes(hashlib.sha256(key.encode()).digest()[:8], "little")
        rng = np.random.default_rng(seed)
        for s in range(samples):
            shocks = np.zeros(horizon) if samples == 1 else temperature * rng.choice(resid, size=horizon)
            steps = drift + shocks
            closes = valid[-1] * np.exp(np.cumsum(steps))
            opens = np.concatenate([[valid[-1]], closes[:-1]])
            out[s, :, 0] = opens
            out[s, :, 1] = np.maximum(opens, closes) * (1 + spread_hi)
            out[s, :, 2] = np.minimum(opens, closes) * (1 - spread_lo)
            out[s, :, 3] = closes
            out[s, :, 4] = volume
        return out


def contexts_from_bars(bars: DataFrame, keys: list[str], order: str = "pos") -> DataFrame:
    """One row per context: keys, the bars as time-ordered arrays, and the
    newest bar's open time in microseconds. Each context is bounded by its
    lookback, so gathering it into one row is safe."""
    grouped = bars.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(
        F.col(order).alias("o"), "open_time_utc", *BAR_FIELDS))).alias("bars"))
    return grouped.select(
        *keys,
        *[F.col(f"bars.{f}").alias(f) for f in BAR_FIELDS],
        F.unix_micros(F.element_at("bars", -1)["open_time_utc"]).alias("last_micros"))


def forecast_paths(contexts: DataFrame, forecaster=None) -> DataFrame:
    """Sampled future OHLCV paths for every context.

    ``contexts`` has symbol, interval, mode, lookback, temperature, samples,
    horizon, the bar arrays and last_micros. Returns one row per (context,
    sample, step) with the forecast time on the interval's regular grid.
    """
    model = forecaster or DriftForecaster()
    # Ship this module's code with the task, so Python workers need not have
    # the package installed to run the built-in forecaster.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    prepared = contexts.withColumn("step_micros", interval_seconds("interval") * F.lit(1_000_000))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            frames = []
            for row in batch.itertuples(index=False):
                ctx = pd.DataFrame({f: np.asarray(getattr(row, f), dtype=float) for f in BAR_FIELDS})
                horizon, samples = int(row.horizon), int(row.samples)
                temperature = 0.0 if pd.isna(row.temperature) else float(row.temperature)
                key = f"{row.symbol}|{row.interval}|{row.mode}|{row.lookback}|{row.last_micros}"
                paths = model.predict(ctx, horizon, samples, temperature, key)
                sample = np.repeat(np.arange(samples), horizon)
                step = np.tile(np.arange(1, horizon + 1), samples)
                last = int(row.last_micros)
                step_micros = 0 if pd.isna(row.step_micros) else int(row.step_micros)
                frames.append(pd.DataFrame({
                    "symbol": row.symbol, "interval": row.interval, "mode": row.mode,
                    "lookback": int(row.lookback), "temperature": row.temperature,
                    "anchor_micros": last, "sample": sample.astype("int32"), "step": step.astype("int32"),
                    "forecast_micros": last + step * step_micros,
                    "pred_open": paths[:, :, 0].ravel(), "pred_high": paths[:, :, 1].ravel(),
                    "pred_low": paths[:, :, 2].ravel(), "pred_close": paths[:, :, 3].ravel(),
                    "pred_volume": paths[:, :, 4].ravel(),
                }))
            if frames:
                yield pd.concat(frames, ignore_index=True)

    raw_schema = (
        "symbol string, interval string, mode string, lookback int, temperature double, anchor_micros bigint, "
        "sample int, step int, forecast_micros bigint, pred_open double, pred_high double, pred_low double, "
        "pred_close double, pred_volume double")
    # Contexts are few bytes but heavy compute: adaptive execution would pack
    # them into a handful of tasks by size, so they are spread explicitly over
    # every core by the context key before inference.
    cores = contexts.sparkSession.sparkContext.defaultParallelism
    spread = prepared.repartition(cores, "symbol", "interval", "mode", "lookback", "last_micros")
    raw = spread.select("symbol", "interval", "mode", "lookback", "temperature", "samples", "horizon",
                        *BAR_FIELDS, "last_micros", "step_micros").mapInPandas(run, raw_schema)
    return raw.select(
        "symbol", "interval", "mode", "lookback", "temperature",
        F.timestamp_micros("anchor_micros").alias("anchor_time"), "sample", "step",
        F.timestamp_micros("forecast_micros").alias("forecast_time"),
        "pred_open", "pred_high", "pred_low", "pred_close", "pred_volume")
