"""Walk-forward evaluation: anchors, leak-free histories, realised closes,
and the accuracy of sampled forecasts per anchor, run and step.

Bars are addressed by position (see :mod:`candlelake.operators.series`),
and every positional range lookup is an exploded index list equi-joined to
the positions, never an inequality join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlelake import config
from candlelake.functions.columns import forecast_horizon
from candlelake.functions.order_stats import kth_smallest
from candlelake.operators.forecast import PATH_KEY, clean_paths, forecast_band
from candlelake.operators.series import SERIES, series_positions

ANCHOR_KEY = ("run_id", "symbol", "interval", "anchor_time")


def select_anchors(candles: DataFrame, lookback: int = config.BACKTEST_LOOKBACK,
                   n_anchors: int = config.BACKTEST_ANCHORS,
                   intervals: tuple[str, ...] = config.BACKTEST_INTERVALS,
                   positions: DataFrame | None = None) -> DataFrame:
    """Evenly spaced anchor indices per series, each with a full history of
    ``lookback`` bars and a full horizon after it.

    With ``span = n - horizon - lookback``: none if span < 0; every index if
    span + 1 <= n_anchors; otherwise the distinct values of
    ``lookback + span * i / (n_anchors - 1)`` rounded half to even. Anchor
    time and close are those of bar ``t - 1``.
    """
    if positions is None:
        positions = series_positions(candles.where(F.col("interval").isin(*intervals)))
    sizes = positions.select(*SERIES, "n").distinct()
    span = F.col("n") - forecast_horizon("interval") - F.lit(lookback)
    spaced = F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.lit(n_anchors - 1)),
        lambda i: F.bround(F.lit(lookback) + span * i / F.lit(float(max(n_anchors - 1, 1))), 0).cast("int")))
    idx = (F.when(span < 0, F.array().cast("array<int>"))
           .when(F.lit(n_anchors <= 1), F.array((F.lit(lookback) + F.floor(span / 2)).cast("int")))
           .when(span + 1 <= n_anchors, F.sequence(F.lit(lookback), (F.lit(lookback) + span).cast("int")))
           .otherwise(spaced))
    anchors = sizes.where(F.col("interval").isin(*intervals)).select(*SERIES, F.explode(idx).alias("anchor_idx"))
    bars = positions.select(*SERIES, (F.col("pos") + 1).alias("anchor_idx"),
                            F.col("open_time_utc").alias("anchor_time"), F.col("close").alias("anchor_close"))
    return anchors.join(bars, [*SERIES, "anchor_idx"]).select(
        *SERIES, F.col("anchor_idx").cast("int").alias("anchor_idx"), "anchor_time", "anchor_close")


def anchor_history(anchors: DataFrame, positions: DataFrame,
                   lookback: int = config.BACKTEST_LOOKBACK) -> DataFrame:
    """For anchor index t, the bars at positions t - lookback .. t - 1 as
    ctx_pos 0 .. lookback - 1; nothing at or after t."""
    wanted = anchors.select(*SERIES, "anchor_idx", F.explode(F.sequence(
        F.col("anchor_idx") - F.lit(lookback), F.col("anchor_idx") - F.lit(1))).alias("pos"))
    ctx = wanted.join(positions, [*SERIES, "pos"])
    return ctx.select(*SERIES, "anchor_idx",
                      (F.col("pos") - F.col("anchor_idx") + F.lit(lookback)).cast("int").alias("ctx_pos"),
                      "open_time_utc", "open", "high", "low", "close", "volume")


def backtest_paths(paths: DataFrame) -> DataFrame:
    return paths.where(F.col("run_kind") == "backtest")


def anchor_bars(keys: DataFrame, positions: DataFrame) -> DataFrame:
    """Attach the anchor bar (the candle opening at anchor_time): its
    position ``i``, close and the series length."""
    bars = positions.select(*SERIES, F.col("open_time_utc").alias("anchor_time"),
                            F.col("pos").alias("i"), F.col("close").alias("anchor_close"), "n")
    return keys.join(bars, [*SERIES, "anchor_time"])


def path_positions(candles: DataFrame, paths: DataFrame) -> DataFrame:
    """Numbered bars of the series that have backtest paths; no others are numbered."""
    series = backtest_paths(paths).select(*SERIES).distinct()
    return series_positions(candles.join(series, list(SERIES), "left_semi"))


def with_actuals(steps: DataFrame, positions: DataFrame) -> DataFrame:
    """Forecast steps with the anchor bar's close and the candle that actually
    followed, ``step`` positions after the anchor bar (gaps included)."""
    at = anchor_bars(steps, positions).withColumn("pos", F.col("i") + F.col("step"))
    later = positions.select(*SERIES, "pos", F.col("open_time_utc").alias("actual_time"),
                             F.col("close").alias("actual_close"))
    return at.join(later, [*SERIES, "pos"]).drop("pos", "i", "n")


def anchor_actuals(paths: DataFrame, positions: DataFrame) -> DataFrame:
    """Each backtest forecast step with the close that actually followed."""
    steps = clean_paths(backtest_paths(paths)).groupBy(*PATH_KEY).agg(
        F.min("forecast_time").alias("forecast_time"))
    return with_actuals(steps, positions).select(
        "run_id", "symbol", "interval", "anchor_time", F.col("step").cast("int").alias("step"),
        "forecast_time", "actual_time", "actual_close")


def scored_steps(paths: DataFrame, positions: DataFrame, widen: bool = True) -> DataFrame:
    """Backtest steps with a band and a usable (non-null, non-zero) actual close."""
    steps = with_actuals(forecast_band(backtest_paths(paths), widen=widen), positions)
    return steps.where(F.col("actual_close").isNotNull() & (F.col("actual_close") != 0)).select(
        *PATH_KEY, "forecast_time", "anchor_close", F.col("pred_close").alias("pred"),
        F.col("pred_close_low").alias("lo"), F.col("pred_close_high").alias("hi"), "q_low", "q_high",
        "actual_time", F.col("actual_close").alias("actual"))


def backtest_forecasts(steps: DataFrame) -> DataFrame:
    """The served table of scored steps."""
    return steps.select("run_id", *SERIES, "anchor_time", "anchor_close", F.col("step").cast("int").alias("step"),
                        "forecast_time", F.col("pred").alias("pred_close"), F.col("lo").alias("pred_close_low"),
                        F.col("hi").alias("pred_close_high"), F.col("actual").alias("actual_close"))


def _step_scores(steps: DataFrame) -> DataFrame:
    return steps.withColumn("_ape", F.abs(F.col("pred") - F.col("actual")) / F.col("actual")) \
        .withColumn("_in", ((F.col("lo") <= F.col("actual")) & (F.col("actual") <= F.col("hi"))).cast("double"))


def anchor_metrics(paths: DataFrame, positions: DataFrame, widen: bool = True,
                   steps: DataFrame | None = None) -> DataFrame:
    """Per anchor: direction hit at the largest scored step (signs of the
    predicted and actual moves from the anchor close agree; flat matches only
    flat), mean absolute percentage error and band coverage, as fractions."""
    steps = _step_scores(steps if steps is not None else scored_steps(paths, positions, widen))
    if "anchor_close" not in steps.columns:
        steps = anchor_bars(steps, positions)
    per = steps.groupBy(*ANCHOR_KEY, "anchor_close").agg(
        F.count(F.lit(1)).alias("scored_steps"),
        F.max_by(F.struct("pred", "actual"), "step").alias("_last"),
        F.avg("_ape").alias("mape"),
        F.avg("_in").alias("coverage"))
    hit = F.signum(F.col("_last.pred") - F.col("anchor_close")) == F.signum(F.col("_last.actual")
                                                                           - F.col("anchor_close"))
    return per.select(*ANCHOR_KEY, "anchor_close", "scored_steps",
                      F.when(F.col("anchor_close").isNotNull(), hit).alias("dir"), "mape", "coverage")


def run_attributes(paths: DataFrame) -> DataFrame:
    """Per backtest run and series: generation time, lookback, temperature, mode."""
    return backtest_paths(paths).groupBy("run_id", *SERIES).agg(
        F.max("generated_at").alias("generated_at_utc"), F.max("lookback").alias("lookback"),
        F.max("temperature").alias("temperature"), F.max("mode").alias("mode"))


def backtest_metrics(paths: DataFrame, positions: DataFrame, per_anchor: DataFrame | None = None,
                     widen: bool = True) -> DataFrame:
    """Per run and series: anchors scored, direction hit rate (over anchors
    with a direction), mean error, mean coverage and the nominal band width."""
    per_anchor = per_anchor if per_anchor is not None else anchor_metrics(paths, positions, widen)
    nominal = round(config.BAND_QUANTILE_HIGH - config.BAND_QUANTILE_LOW, 6)
    agg = per_anchor.groupBy("run_id", *SERIES).agg(
        F.count(F.lit(1)).alias("n_anchors"),
        F.avg(F.col("dir").cast("double")).alias("directional_pct"),
        F.avg("mape").alias("mape"),
        F.avg("coverage").alias("band_coverage"))
    runs = run_attributes(paths).select("run_id", *SERIES, "generated_at_utc")
    return agg.join(runs, ["run_id", *SERIES], "left").select(
        "run_id", *SERIES, "n_anchors", "directional_pct", "mape", "band_coverage",
        F.lit(nominal).alias("band_nominal"), forecast_horizon("interval").cast("long").alias("horizon"),
        "generated_at_utc")


def horizon_curve(paths: DataFrame, positions: DataFrame, steps: DataFrame | None = None) -> DataFrame:
    """Per run, series and step: anchors scored, mean relative error and coverage."""
    steps = _step_scores(steps if steps is not None else scored_steps(paths, positions))
    return steps.groupBy("run_id", *SERIES, "step").agg(
        F.count(F.lit(1)).alias("n_anchors"), F.avg("_ape").alias("mae_pct"), F.avg("_in").alias("coverage")
    ).select("run_id", *SERIES, F.col("step").cast("int").alias("step"), "n_anchors", "mae_pct", "coverage")


def backtest_sweep(paths: DataFrame, positions: DataFrame) -> DataFrame:
    """Unweighted mean accuracy of each (lookback, temperature) setting over
    its runs and series, with the raw (unwidened) band; rank 1 has the best
    direction hit rate."""
    metrics = backtest_metrics(paths, positions, widen=False)
    attrs = run_attributes(paths).select("run_id", *SERIES, "lookback", "temperature")
    grid = metrics.join(attrs, ["run_id", *SERIES]).groupBy("lookback", "temperature").agg(
        F.count(F.lit(1)).alias("n_series"),
        F.avg("directional_pct").alias("directional_pct"),
        F.avg("mape").alias("mape"),
        F.avg("band_coverage").alias("band_coverage"))
    # The grid holds one row per configured setting, so one ordered window is cheap.
    order = Window.orderBy(F.col("directional_pct").desc_nulls_last(), F.col("lookback").asc_nulls_last(),
                           F.col("temperature").asc_nulls_last())
    return grid.select(F.col("lookback").cast("int").alias("lookback"), "temperature", "n_series",
                       "directional_pct", "mape", "band_coverage",
                       F.row_number().over(order).cast("int").alias("rank"))


def replay_candles(paths: DataFrame, positions: DataFrame) -> DataFrame:
    """Candles within ``horizon`` positions of each backtest anchor bar,
    clipped to the series; offset is relative to the anchor bar."""
    anchors = backtest_paths(paths).select(*SERIES, "anchor_time").distinct()
    at = anchor_bars(anchors, positions)
    h = forecast_horizon("interval")
    wanted = at.select(*SERIES, "anchor_time", "i", F.explode(F.sequence(
        F.greatest(F.col("i") - h, F.lit(0)), F.least(F.col("i") + h, F.col("n") - 1))).alias("pos"))
    bars = positions.select(*SERIES, "pos", "open_time_utc", "open", "high", "low", "close")
    return wanted.join(bars, [*SERIES, "pos"]).select(
        *SERIES, "anchor_time", (F.col("pos") - F.col("i")).cast("int").alias("offset"),
        "open_time_utc", "open", "high", "low", "close")


def backtest_replay(paths: DataFrame, positions: DataFrame) -> DataFrame:
    """One record per scored anchor: its scores, the forecast points
    (t, pred, lo, hi) and the surrounding candles (t, o, h, l, c), both in
    time order. Each list is bounded by the horizon."""
    steps = scored_steps(paths, positions)
    per = anchor_metrics(paths, positions, steps=steps)
    forecast = steps.groupBy(*ANCHOR_KEY).agg(F.array_sort(F.collect_list(F.struct(
        F.col("forecast_time").alias("t"), F.col("pred").alias("pred"), F.col("lo").alias("lo"),
        F.col("hi").alias("hi")))).alias("forecast"))
    around = replay_candles(paths, positions).groupBy(*SERIES, "anchor_time").agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("open_time_utc").alias("t"), F.col("open").alias("o"), F.col("high").alias("h"),
            F.col("low").alias("l"), F.col("close").alias("c")))).alias("candles"))
    out = per.join(forecast, list(ANCHOR_KEY), "left").join(around, [*SERIES, "anchor_time"], "left")
    return out.select(*ANCHOR_KEY, "anchor_close", "dir", "mape", "coverage", "forecast",
                      F.coalesce("candles", F.array().cast(around.schema["candles"].dataType)).alias("candles"))


def backtest_report(metrics: DataFrame, curve: DataFrame, symbol: str = "QVELUSDT",
                    interval: str = "1h") -> DataFrame:
    """One series' backtest summaries, each with its accuracy-by-step curve;
    a single zero row when the series has none."""
    mine = metrics.where((F.col("symbol") == symbol) & (F.col("interval") == interval))
    curves = curve.where((F.col("symbol") == symbol) & (F.col("interval") == interval)) \
        .groupBy("run_id").agg(F.array_sort(F.collect_list(F.struct(
            F.col("step").cast("int").alias("step"), F.col("mae_pct").alias("mae_pct"),
            F.col("coverage").alias("coverage")))).alias("curve"))
    curve_type = "array<struct<step:int,mae_pct:double,coverage:double>>"
    supported = F.lit(interval in config.BACKTEST_INTERVALS)
    found = mine.join(curves, "run_id", "left").select(
        "run_id", "symbol", "interval", supported.alias("supported"), "n_anchors", "directional_pct", "mape",
        "band_coverage", "band_nominal", "horizon",
        F.coalesce("curve", F.array().cast(curve_type)).alias("curve"))
    spark = metrics.sparkSession
    empty = spark.range(1).select(
        F.lit(None).cast("long").alias("run_id"), F.lit(symbol).alias("symbol"),
        F.lit(interval).alias("interval"), supported.alias("supported"), F.lit(0).cast("long").alias("n_anchors"),
        F.lit(0.0).alias("directional_pct"), F.lit(0.0).alias("mape"), F.lit(0.0).alias("band_coverage"),
        F.lit(0.0).alias("band_nominal"), F.lit(0).cast("long").alias("horizon"),
        F.array().cast(curve_type).alias("curve"))
    return found.unionByName(empty.where(~mine.exists()))


def band_scale_fit(paths: DataFrame, positions: DataFrame, target: float = 0.8) -> DataFrame:
    """Per interval, the smallest band widening that covers ``target`` of the
    actual closes of sampled backtest runs.

    For each scored step the needed widening is 0 at the median, else the
    distance to the actual over the distance to the raw 10th/90th
    percentile on that side (infinite when that distance is 0). The scale is
    the ceil(target * n)-th smallest, null if infinite.
    """
    sampled = paths.where(F.col("mode") == "sampled")
    steps = scored_steps(sampled, positions, widen=False)
    m, a = F.col("pred"), F.col("actual")
    below = m - F.col("q_low")
    above = F.col("q_high") - m
    need = (F.when(a == m, F.lit(0.0))
            .when(a < m, F.when(below != 0, (m - a) / below))
            .otherwise(F.when(above != 0, (a - m) / above)))
    # ``k`` null means infinite: no finite widening reaches the actual.
    # Materialised once: the scores feed the counts, the sketch and the
    # exact selection, and must not re-run the scoring joins each time.
    ks = steps.select("interval", need.alias("k")).checkpoint(eager=True)
    totals = ks.groupBy("interval").agg(
        F.count(F.lit(1)).alias("n_steps"),
        F.avg(F.coalesce((F.col("k") <= 1).cast("double"), F.lit(0.0))).alias("coverage_at_1"))
    ranks = totals.select("interval", F.ceil(F.lit(target) * F.col("n_steps") - F.lit(1e-9)).cast("long")
                          .alias("rank"))
    kth = kth_smallest(ks, ["interval"], "k", ranks)
    return totals.join(kth, "interval", "left").select(
        "interval", "n_steps", "coverage_at_1", F.col("kth").alias("scale"))
