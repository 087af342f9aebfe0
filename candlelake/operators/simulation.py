"""Trading on stored forecasts, simulated one position at a time.

Which trades are taken depends on the trade before, so the plain way is a loop over each
series. Here every candidate points to the one that would follow it, and the
pointers are doubled: after k rounds they skip 2 ** k trades, and as many have been
numbered. A long series takes a few more rounds, not one long task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlelake import config
from candlelake.functions.columns import forecast_horizon
from candlelake.operators.series import SERIES

RUN = ("run_id", *SERIES)


def trade_candidates(steps: DataFrame, fee: float = config.ROUND_TRIP_FEE) -> DataFrame:
    """A possible trade for each anchor whose last forecast step is scored: entered at the
    anchor's close in the forecast direction, left at the close that followed."""
    last = steps.where((F.col("step") == forecast_horizon("interval")) & (F.col("anchor_close") > 0)
                       & (F.col("pred") != F.col("anchor_close")))
    side = F.when(F.col("pred") > F.col("anchor_close"), 1).otherwise(-1)
    return last.select(*RUN, F.col("anchor_time").alias("entry_time"), F.col("actual_time").alias("exit_time"),
                       side.alias("side"), F.col("anchor_close").alias("entry_close"), F.col("actual").alias("exit_close"),
                       (side * (F.col("actual") / F.col("anchor_close") - 1) - fee).alias("net_return"))


def following_entries(trades: DataFrame) -> DataFrame:
    """For each trade, the earliest entry of its run at or after its exit: (run, entry_time, next).

    Times are compared within months, and across months by the first entry of each.
    """
    none = F.lit(None).cast("timestamp")
    events = trades.select(*RUN, F.col("entry_time").alias("time"), F.col("entry_time").alias("entry"), none.alias("of")) \
        .unionByName(trades.select(*RUN, F.col("exit_time").alias("time"), none.alias("entry"), F.col("entry_time").alias("of"))) \
        .withColumn("month", F.date_trunc("month", "time"))
    # Backwards in time; rows of the same time see each other.
    in_month = Window.partitionBy(*RUN, "month").orderBy(F.desc("time")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    later = Window.partitionBy(*RUN).orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    months = events.groupBy(*RUN, "month").agg(F.min("entry").alias("entry")) \
        .select(*RUN, "month", F.min("entry").over(later).alias("later"))
    found = events.select(*RUN, "month", "of", F.min("entry").over(in_month).alias("near")).where(F.col("of").isNotNull())
    return found.join(months, [*RUN, "month"]).select(*RUN, F.col("of").alias("entry_time"), F.coalesce("near", "later").alias("next"))


def forecast_trades(steps: DataFrame, fee: float = config.ROUND_TRIP_FEE) -> DataFrame:
    """Trades that never overlap: the earliest candidate of each run and series, then repeatedly
    the earliest one at or after the exit before. ``equity`` is the product of 1 + net_return so far."""
    candidates = trade_candidates(steps, fee).checkpoint()
    growth = candidates.select(*RUN, F.col("entry_time").alias("next"), (1 + F.col("net_return")).alias("growth"))
    jumps = following_entries(candidates).join(growth, [*RUN, "next"]).select(*RUN, "entry_time", "next", "growth").checkpoint()
    taken = candidates.groupBy(*RUN).agg(F.min_by(F.struct("entry_time", "net_return"), "entry_time").alias("t")) \
        .select(*RUN, "t.entry_time", F.lit(1).alias("trade_no"), (1 + F.col("t.net_return")).alias("equity"))
    skipped = 1
    while True:
        # Trades up to number ``skipped`` are known; each jump leads ``skipped`` trades on.
        more = taken.join(jumps, [*RUN, "entry_time"]).select(
            *RUN, F.col("next").alias("entry_time"), (F.col("trade_no") + skipped).alias("trade_no"),
            (F.col("equity") * F.col("growth")).alias("equity")).checkpoint()
        if more.isEmpty():
            break
        taken = taken.unionByName(more)
        onward = jumps.select(*RUN, F.col("entry_time").alias("next"), F.col("next").alias("after"), F.col("growth").alias("further"))
        jumps = jumps.join(onward, [*RUN, "next"]).select(
            *RUN, "entry_time", F.col("after").alias("next"), (F.col("growth") * F.col("further")).alias("growth")).checkpoint()
        skipped *= 2
    return taken.join(candidates, [*RUN, "entry_time"]).select(
        *RUN, "trade_no", "entry_time", "exit_time", "side", "entry_close", "exit_close", "net_return", "equity")
