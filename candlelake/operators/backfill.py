"""Requests for missing candles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlelake import config
from candlelake.operators.series import SERIES

# Bars of a series that one task looks at together.
STRETCH = 50_000


def _bar_at_or_after(time: Column) -> Column:
    """Number of the first bar, counted from 1970, that opens at or after a time."""
    return F.ceil(F.unix_micros(time) / F.col("width"))


def backfill_plan(candles: DataFrame, instruments: DataFrame, start: str = config.HISTORY_START,
                  end: str = config.DEFAULT_AS_OF, intervals: dict[str, int] = config.INTERVAL_SECONDS,
                  bars_per_request: int = config.REQUEST_BARS) -> DataFrame:
    """Requests that cover every missing bar of the trading symbols once, and no present bar.

    Wanted are the bars that open from ``start`` and the symbol's listing on, before ``end``.
    Gaps are found between neighbouring bars and cut into requests; the wanted
    bars themselves are never listed. Bars are compared within stretches of a series,
    and across stretches by the first and last bar of each.
    """
    start, end = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    widths = F.explode(F.array(*[F.struct(F.lit(name).alias("interval"), F.lit(seconds * 1_000_000).cast("long").alias("width"))
                                 for name, seconds in intervals.items()]))
    series = instruments.where(F.col("status") == "TRADING").groupBy("symbol").agg(F.min("listed_at").alias("listed_at")) \
        .select("symbol", "listed_at", widths.alias("i")).select("symbol", "i.*", "listed_at").select(
            *SERIES, "width", _bar_at_or_after(F.greatest(start, "listed_at")).alias("first"),
            (_bar_at_or_after(end) - 1).alias("last")).where("first <= last")

    micros = F.unix_micros("open_time_utc")
    present = candles.join(series, list(SERIES)).where(micros % F.col("width") == 0) \
        .select(*SERIES, "width", "first", "last", (micros / F.col("width")).cast("long").alias("bar")) \
        .where("bar BETWEEN first AND last") \
        .select(*SERIES, "width", "bar", F.floor(F.col("bar") / STRETCH).alias("stretch"))
    inside = present.select(*SERIES, "width", F.col("bar").alias("next"), F.lag("bar").over(
        Window.partitionBy(*SERIES, "stretch").orderBy("bar")).alias("before"))
    ends = present.groupBy(*SERIES, "width", "stretch").agg(F.min("bar").alias("low"), F.max("bar").alias("high")).drop("stretch")
    # The bars just outside the wanted ones close the first and the last gap.
    for outside in (F.col("first") - 1, F.col("last") + 1):
        ends = ends.unionByName(series.select(*SERIES, "width", outside.alias("low"), outside.alias("high")))
    between = ends.select(*SERIES, "width", F.col("low").alias("next"), F.lag("high").over(
        Window.partitionBy(*SERIES).orderBy("low")).alias("before"))

    gaps = inside.unionByName(between).where("next - before > 1")
    requests = gaps.select(*SERIES, "width", "next", F.explode(F.sequence(
        F.col("before") + 1, F.col("next") - 1, F.lit(bars_per_request).cast("long"))).alias("from"))
    bars = F.least(F.col("next") - F.col("from"), F.lit(bars_per_request))
    return requests.select(*SERIES, F.timestamp_micros(F.col("from") * F.col("width")).alias("start_time"),
                           F.timestamp_micros((F.col("from") + bars - 1) * F.col("width")).alias("end_time"),
                           bars.cast("int").alias("bars"))
