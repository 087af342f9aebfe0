"""Forecast inputs and outputs: model contexts and features, the future
time grid, and the reduction of sampled paths to a centre and a band."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlelake import config
from candlelake.functions.columns import band_scale, forecast_horizon, interval_seconds, nan_to_null
from candlelake.operators.series import SERIES

PRED_COLUMNS = ("pred_open", "pred_high", "pred_low", "pred_close", "pred_volume")
PATH_KEY = ("run_id", "symbol", "interval", "anchor_time", "step")
SAMPLE_KEY = ("run_id", "symbol", "interval", "anchor_time", "sample", "step")
VARIANT = ("symbol", "interval", "mode", "lookback")
FEATURES = ("open", "high", "low", "close", "volume", "amount")


def clean_paths(paths: DataFrame) -> DataFrame:
    """Sample paths with repeated rows counted once and NaN predictions as missing."""
    once = paths.dropDuplicates(list(SAMPLE_KEY))
    return once.select(*[nan_to_null(c).alias(c) if c in PRED_COLUMNS else F.col(c) for c in paths.columns])


def forecast_median(paths: DataFrame) -> DataFrame:
    """Per forecast step, the median over samples of each predicted column,
    taken independently and ignoring missing values."""
    clean = clean_paths(paths)
    return clean.groupBy(*PATH_KEY).agg(
        F.min("forecast_time").alias("forecast_time"),
        F.count_distinct("sample").alias("n_samples"),
        *[F.median(c).alias("med_" + c[len("pred_"):]) for c in PRED_COLUMNS],
    ).select(*PATH_KEY, "forecast_time", "n_samples", "med_open", "med_high", "med_low", "med_close",
             "med_volume")


def forecast_band(paths: DataFrame, widen: bool = True, q_low: float = config.BAND_QUANTILE_LOW,
                  q_high: float = config.BAND_QUANTILE_HIGH, attributes: tuple[str, ...] = ()) -> DataFrame:
    """Centre (median close) and uncertainty band of each forecast step.

    With median ``m`` and interpolated quantiles, the band is
    ``m - s*(m - Q(q_low))`` to ``m + s*(Q(q_high) - m)`` where ``s`` is the
    interval's band scale (1.0 when ``widen`` is false); it is not floored.
    ``attributes`` are columns that all rows of a run share, to be kept.
    """
    q = clean_paths(paths).groupBy(*PATH_KEY).agg(
        F.min("forecast_time").alias("forecast_time"),
        F.percentile("pred_close", F.array(F.lit(q_low), F.lit(0.5), F.lit(q_high))).alias("q"),
        *[F.min(a).alias(a) for a in attributes]) \
        .where(F.col("q").isNotNull())
    s = band_scale("interval") if widen else F.lit(1.0)
    m = F.col("q")[1]
    return q.select(
        *PATH_KEY, "forecast_time",
        m.alias("pred_close"),
        (m - s * (m - F.col("q")[0])).alias("pred_close_low"),
        (m + s * (F.col("q")[2] - m)).alias("pred_close_high"),
        F.col("q")[0].alias("q_low"), F.col("q")[2].alias("q_high"), *attributes,
    )


def latest_live_runs(paths: DataFrame) -> DataFrame:
    """Per (symbol, interval, mode, lookback), the live run generated last
    (ties: greatest run id)."""
    live = paths.where(F.col("run_kind") == "live")
    newest = live.groupBy(*VARIANT).agg(
        F.max(F.struct("generated_at", "run_id")).alias("w"))
    return newest.select(*VARIANT, F.col("w.run_id").alias("run_id"),
                         F.col("w.generated_at").alias("generated_at_utc"))


def live_forecast_table(paths: DataFrame) -> DataFrame:
    """The served predictions table: per variant, the latest live run's
    per-step medians and widened close band."""
    runs = latest_live_runs(paths)
    chosen = paths.join(runs.select(*VARIANT, "run_id"), [*VARIANT, "run_id"], "left_semi")
    med = forecast_median(chosen)
    band = forecast_band(chosen).select(*PATH_KEY, "pred_close_low", "pred_close_high")
    steps = med.join(band, list(PATH_KEY), "left").join(runs, ["symbol", "interval", "run_id"])
    return steps.select(
        "symbol", "interval", "mode", "lookback", "step", "generated_at_utc",
        F.col("forecast_time").alias("forecast_time_utc"),
        F.col("med_open").alias("pred_open"), F.col("med_high").alias("pred_high"),
        F.col("med_low").alias("pred_low"), F.col("med_close").alias("pred_close"),
        F.col("med_volume").alias("pred_volume"), "pred_close_low", "pred_close_high")


def forecast_lookup(table: DataFrame, symbol: str = "QVELUSDT", interval: str = "1h",
                    mode: str = "sampled", lookback: int = 256) -> DataFrame:
    """One stored forecast variant in step order."""
    rows = table.where((F.col("symbol") == symbol) & (F.col("interval") == interval)
                       & (F.col("mode") == mode) & (F.col("lookback") == lookback))
    return rows.orderBy("step").select(
        "step", "forecast_time_utc", "pred_open", "pred_high", "pred_low", "pred_close", "pred_volume",
        "pred_close_low", "pred_close_high")


def latest_candle(candles: DataFrame) -> DataFrame:
    """Each series' newest candle: its open time and close."""
    return candles.groupBy(*SERIES).agg(
        F.max("open_time_utc").alias("last_time"),
        F.max_by("close", "open_time_utc").alias("last_close"))


def forecast_overlay(table: DataFrame, candles: DataFrame) -> DataFrame:
    """Chart points for each stored variant: the last candle's close at step
    0, then every forecast step after that candle. Variants whose forecast is
    entirely stale give nothing."""
    last = latest_candle(candles)
    joined = table.join(last, list(SERIES))
    fresh = joined.where(F.col("forecast_time_utc") > F.col("last_time")).select(
        *VARIANT, "step", F.col("forecast_time_utc").alias("t"),
        F.col("pred_close").alias("value"), F.col("pred_close_low").alias("low"),
        F.col("pred_close_high").alias("high"))
    starts = fresh.select(*VARIANT).distinct().join(last, list(SERIES)).select(
        *VARIANT, F.lit(0).alias("step"), F.col("last_time").alias("t"),
        F.col("last_close").alias("value"), F.col("last_close").alias("low"),
        F.col("last_close").alias("high"))
    return starts.unionByName(fresh).select(
        "symbol", "interval", "mode", F.col("lookback").cast("int").alias("lookback"),
        F.col("step").cast("int").alias("step"), "t", "value", "low", "high")


def forecast_grid(candles: DataFrame) -> DataFrame:
    """The future open times each series would be forecast on: ``h`` steps
    of the interval's length after its newest candle."""
    last = candles.groupBy(*SERIES).agg(F.max("open_time_utc").alias("last_time")) \
        .where(interval_seconds("interval").isNotNull())
    steps = last.select(*SERIES, "last_time",
                        F.explode(F.sequence(F.lit(1), forecast_horizon("interval"))).alias("step"))
    return steps.select(
        *SERIES, F.col("step").cast("int").alias("step"),
        F.timestamp_micros(F.unix_micros("last_time")
                           + F.col("step") * interval_seconds("interval") * 1_000_000).alias("forecast_time_utc"))


def lookback_context(candles: DataFrame, lookback: int = config.BACKTEST_LOOKBACK) -> DataFrame:
    """Each series' newest ``lookback`` candles (all if fewer), numbered
    from 0 at the oldest; series with fewer than two candles are skipped.

    The newest candles are picked with ``row_number() <= lookback``, which
    Spark plans as a per-task group limit before the shuffle: only about
    ``lookback`` rows per series and task cross the network, however long
    the series is. The context length is then counted over those rows.
    """
    newest = Window.partitionBy(*SERIES).orderBy(F.col("open_time_utc").desc())
    kept = candles.select(*SERIES, "open_time_utc", "open", "high", "low", "close", "volume") \
        .withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") <= lookback)
    sized = kept.withColumn("_len", F.count(F.lit(1)).over(Window.partitionBy(*SERIES))).where(F.col("_len") >= 2)
    return sized.select(*SERIES, (F.col("_len") - F.col("_rn")).cast("int").alias("pos"), "open_time_utc",
                        "open", "high", "low", "close", "volume")


def with_amount(context: DataFrame) -> DataFrame:
    """Context bars with their traded ``amount`` (volume times the mean price) and
    whether the whole context is ``valid``: free of missing prices and volumes."""
    missing = (F.col("open").isNull() | F.col("high").isNull() | F.col("low").isNull()
               | F.col("close").isNull() | F.col("volume").isNull())
    return context.withColumns({
        "amount": F.col("volume") * (F.col("open") + F.col("high") + F.col("low") + F.col("close")) / 4,
        "valid": F.min(F.when(missing, 0).otherwise(1)).over(Window.partitionBy(*SERIES)) == 1})


def amount_feature(context: DataFrame) -> DataFrame:
    """Traded amount per context bar, and whether the forecaster may use its context."""
    return with_amount(context).select(*SERIES, "pos", "open_time_utc", "amount", "valid")


def context_zscore(context: DataFrame, clip: float = 5.0, eps: float = 1e-5) -> DataFrame:
    """Per valid context and feature, clipped z-scores: (x - mean) /
    (population deviation + eps), clipped to +-clip."""
    ctx = Window.partitionBy(*SERIES)

    def z(c):
        raw = (F.col(c) - F.avg(c).over(ctx)) / (F.stddev_pop(c).over(ctx) + F.lit(eps))
        return F.least(F.greatest(raw, F.lit(-clip)), F.lit(clip))

    return with_amount(context).where("valid").select(*SERIES, "pos", *[z(c).alias("z_" + c) for c in FEATURES])
