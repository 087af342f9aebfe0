"""Positional access to candle series.

Forecasting and backtesting address a series' candles by position (0 for
the oldest). A window over a whole series would put every candle of a long
series (years of minute bars) into one task, so positions are computed per
(series, month) and shifted by the running count of earlier months; only
the small table of monthly counts needs a per-series window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ("symbol", "interval")


def series_positions(candles: DataFrame, columns: tuple[str, ...] = ("open", "high", "low", "close", "volume")
                     ) -> DataFrame:
    """Candles with ``pos`` (0-based, by open time, per series) and the
    series length ``n``."""
    month = F.date_trunc("month", "open_time_utc")
    bars = candles.select(*SERIES, "open_time_utc", *columns, month.alias("_month"))
    counts = bars.groupBy(*SERIES, "_month").agg(F.count(F.lit(1)).alias("_m"))
    by_month = Window.partitionBy(*SERIES).orderBy("_month")
    offsets = counts.select(
        *SERIES, "_month",
        (F.sum("_m").over(by_month.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_m")).alias("_offset"),
        F.sum("_m").over(Window.partitionBy(*SERIES)).alias("n"))
    within = Window.partitionBy(*SERIES, "_month").orderBy("open_time_utc")
    numbered = bars.withColumn("_rn", F.row_number().over(within))
    out = numbered.join(offsets, [*SERIES, "_month"])
    return out.select(*SERIES, (F.col("_offset") + F.col("_rn") - 1).cast("int").alias("pos"),
                      "open_time_utc", *columns, F.col("n").cast("int").alias("n"))
