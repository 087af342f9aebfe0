"""A price forecaster trained on the lake's own candles, shared by all series.

Moves are measured in units of a series' usual move so far, so that quiet and wild
assets teach one model. It learns how much of the last move carries on or turns
back, and between which values 80% of the rest lies. The model is one small table row per
interval and one for all; an interval with little history uses the latter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlelake import config, schemas
from candlelake.operators.series import SERIES
from candlelake.sources import versions

# Moves that make up the usual move, and the least that it can be.
USUAL_OVER, LEAST_MOVE = 24, 1e-6

# A last move counts as at most so many usual ones. Wild closes are often errors.
GREATEST_MOVE = 4.0

# An interval needs so many candles for parameters of its own.
ENOUGH = 1000

# Moves are counted in bins this wide, in usual moves, to find quantiles in one pass.
BIN = 0.002

ALL = "all"


def moves(candles: DataFrame) -> DataFrame:
    """Candles that follow another one by exactly one interval, with the logarithmic ``move``
    between their closes, the ``usual`` move of the series before, and the move before as ``last``."""
    bars = candles.where(F.col("interval").isin(*config.BACKTEST_INTERVALS) & (F.col("close") > 0)) \
        .select(*SERIES, "open_time_utc", "close", F.unix_micros("open_time_utc").alias("at"))
    series = Window.partitionBy(*SERIES).orderBy("at")
    previous = None
    for name in config.BACKTEST_INTERVALS:
        width = config.INTERVAL_SECONDS[name] * 1_000_000
        earlier = F.max("close").over(series.rangeBetween(-width, -width))
        previous = F.when(F.col("interval") == name, earlier) if previous is None else previous.when(F.col("interval") == name, earlier)
    followed = bars.withColumn("previous", previous).where("previous IS NOT NULL").withColumn("move", F.log(F.col("close") / F.col("previous")))
    # The mean of square roots, squared: a single wild move changes it little.
    usual = F.pow(F.avg(F.sqrt(F.abs("move"))).over(series.rowsBetween(-USUAL_OVER, -1)), F.lit(2.0))
    return followed.select(*SERIES, "open_time_utc", "close", "previous", "move", F.greatest(usual, F.lit(LEAST_MOVE)).alias("usual"),
                           F.coalesce(F.lag("move").over(series), F.lit(0.0)).alias("last"))


def _last_in_units(usual: Column) -> Column:
    return F.greatest(F.lit(-GREATEST_MOVE), F.least(F.lit(GREATEST_MOVE), F.col("last") / usual))


def fit(candles: DataFrame, cut_off: str) -> DataFrame:
    """The model, learned from candles opening before ``cut_off`` only: a row for each interval and one for all."""
    usable = moves(candles.where(F.col("open_time_utc") < F.lit(cut_off).cast("timestamp"))).where("usual IS NOT NULL")
    learned = usable.select(F.explode(F.array("interval", F.lit(ALL))).alias("scope"), "usual", (F.col("move") / F.col("usual")).alias("units"),
                            _last_in_units(F.col("usual")).alias("last"))
    near = F.abs("units") <= GREATEST_MOVE
    slopes = learned.groupBy("scope").agg(
        F.count(F.lit(1)).alias("bars"), F.avg("usual").alias("usual_move"),
        F.round(F.coalesce(F.regr_slope(F.when(near, F.col("units")), F.when(near, F.col("last"))), F.lit(0.0)), 4).alias("pull")).checkpoint()
    rest = F.floor((F.col("units") - F.col("pull") * F.col("last")) / BIN)
    bins = learned.join(slopes.select("scope", "pull"), "scope") \
        .groupBy("scope", F.greatest(F.lit(-100_000), F.least(F.lit(100_000), rest)).alias("bin")).count()
    upto = F.sum("count").over(Window.partitionBy("scope").orderBy("bin"))
    share = upto / F.sum("count").over(Window.partitionBy("scope"))
    bounds = bins.select("scope", "bin", share.alias("share")).groupBy("scope").agg(
        (F.min(F.when(F.col("share") >= config.BAND_QUANTILE_LOW, F.col("bin"))) * BIN).alias("low"),
        (F.min(F.when(F.col("share") >= config.BAND_QUANTILE_HIGH, F.col("bin"))) * BIN + BIN).alias("high"))
    return slopes.join(bounds, "scope").select("scope", F.lit(cut_off).cast("timestamp").alias("cut_off"), "bars", "usual_move", "pull",
                                               F.least("low", F.lit(0.0)).alias("low"), F.greatest("high", F.lit(0.0)).alias("high"))


def store_model(model: DataFrame, table: str) -> None:
    versions.write(model, table)


def stored_model(spark: SparkSession, table: str) -> DataFrame:
    return versions.read(spark, table, schemas.FORECASTER)


def forecast(candles: DataFrame, model: DataFrame, start: str) -> DataFrame:
    """A forecast from the candles before it for each candle since ``start`` that follows another by one interval.

    Candles before the model's cut-off may have taught it, so an earlier ``start`` is refused.
    """
    known = {row.scope: row for row in model.collect()}     # a row for each interval
    if not known:
        raise ValueError("the model was trained without any candle")
    if not candles.sparkSession.range(1).select(F.lit(start).cast("timestamp") >= F.lit(known[ALL].cut_off)).first()[0]:
        raise ValueError(f"candles before the model's cut-off can't be forecast: {start}")

    def learned(name: str) -> Column:
        value = F.lit(known[ALL][name])
        for interval in config.BACKTEST_INTERVALS:
            if interval in known and known[interval].bars >= ENOUGH:
                value = F.when(F.col("interval") == interval, F.lit(known[interval][name])).otherwise(value)
        return value

    usual = F.coalesce("usual", learned("usual_move"))
    centre = learned("pull") * _last_in_units(usual)
    rows = moves(candles).where(F.col("open_time_utc") >= F.lit(start).cast("timestamp"))
    return rows.select(
        *SERIES, "open_time_utc", F.col("previous").alias("previous_close"), F.col("close").alias("actual_close"),
        *[(F.col("previous") * F.exp(usual * (centre + offset))).alias(name) for name, offset in
          (("pred_close", F.lit(0.0)), ("pred_close_low", learned("low")), ("pred_close_high", learned("high")))])
