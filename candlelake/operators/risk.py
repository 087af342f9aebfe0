"""How much portfolios could lose, and how closely assets move together."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelake.operators.portfolio import CASH

# Symbols whose returns are compared with each other in one task.
SYMBOLS_PER_BLOCK = 64


def portfolio_risk(exposures: DataFrame, daily: DataFrame, one_in: int = 20) -> DataFrame:
    """Losses of today's holdings had every past day's returns come again.

    The worst ``1 / one_in`` of all days, rounded up, give the value at risk (the
    mildest of them) and the expected shortfall (their mean). Losses are positive.
    Holdings are added up per symbol first. Days on which a portfolio's
    symbols did not move count as days without profit; they are added to the list
    of its profits, which is as long as the number of days.
    """
    returns = daily.where(F.col("daily_return").isNotNull()).select("symbol", "date", "daily_return")
    days = returns.agg(F.collect_set("date")).scalar()
    held = exposures.where((F.col("symbol") != CASH) & ~F.col("price_missing") & F.col("market_value").isNotNull()) \
        .groupBy("portfolio_id", "symbol").agg(F.sum("market_value").alias("value"))
    profits = held.join(returns, "symbol").groupBy("portfolio_id", "date") \
        .agg((F.sum(F.col("value") * F.col("daily_return")) + 0.0).alias("profit")) \
        .groupBy("portfolio_id").agg(F.collect_list(F.struct("profit", "date")).alias("moved"))
    totals = exposures.groupBy("portfolio_id").agg(F.max("total_nav").alias("total_nav"))
    known = totals.join(profits, "portfolio_id", "left").select(
        "portfolio_id", "total_nav", days.alias("all_days"),
        F.coalesce("moved", F.array().cast("array<struct<profit: double, date: date>>")).alias("moved"))
    still = F.transform(F.array_except("all_days", F.transform("moved", lambda m: m["date"])),
                        lambda d: F.struct(F.lit(0.0).alias("profit"), d.alias("date")))
    ranked = known.where(F.size("all_days") > 0).select(
        "portfolio_id", "total_nav", F.size("all_days").alias("days"),
        F.array_sort(F.concat("moved", still)).alias("ranked")) \
        .withColumn("tail", F.ceil(F.col("days") / one_in).cast("int"))
    worst = F.slice("ranked", F.lit(1), F.col("tail"))
    lost = F.aggregate(worst, F.lit(0.0), lambda total, day: total - day["profit"])
    return ranked.select(
        "portfolio_id", F.col("days").cast("long").alias("days"), "total_nav",
        (0.0 - F.element_at("ranked", F.col("tail"))["profit"]).alias("value_at_risk"),
        (lost / F.col("tail")).alias("expected_shortfall"),
        (0.0 - F.element_at("ranked", 1)["profit"]).alias("worst_loss"),
        F.element_at("ranked", 1)["date"].alias("worst_date"))


def return_correlations(daily: DataFrame, symbols_per_block: int = SYMBOLS_PER_BLOCK) -> DataFrame:
    """Pearson's correlation of the daily returns of each pair of symbols over their common dates.

    Symbols are dealt to blocks, and each pair of blocks is one group. It
    holds the returns of about two blocks of symbols, however many symbols there are, and
    gives one row per pair with at least two common dates. The correlation is
    null where the returns of a symbol are all equal on them.
    """
    returns = daily.where(F.col("daily_return").isNotNull())
    blocks = returns.select("symbol").distinct().count() // symbols_per_block + 1
    own = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")
    copies = returns.select("symbol", F.unix_date("date").alias("day"), "daily_return", own.alias("block"),
                            F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"))
    placed = copies.withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other"))
    return placed.groupBy("first", "second").applyInPandas(
        _correlated, "symbol_a string, symbol_b string, days bigint, correlation double")


def _correlated(rows: pd.DataFrame) -> pd.DataFrame:
    """Pairs of symbols of the two blocks; within one block, if it meets itself."""
    table = rows.pivot(index="symbol", columns="day", values="daily_return").sort_index()
    blocks = rows.drop_duplicates("symbol").set_index("symbol")["block"].reindex(table.index).to_numpy()
    alone = rows["first"].iloc[0] == rows["second"].iloc[0]
    names, values = table.index.to_numpy(), table.to_numpy()
    known = ~np.isnan(values)
    found = []
    for i, name in enumerate(names):
        later = np.arange(i + 1, len(names))
        later = later if alone else later[blocks[later] != blocks[i]]
        both = known[later] & known[i]
        days = both.sum(1)
        later, both, days = later[days > 1], both[days > 1], days[days > 1]
        one, other = np.where(both, values[i], np.nan), np.where(both, values[later], np.nan)
        if len(later):
            moves = (np.nanmin(one, 1) < np.nanmax(one, 1)) & (np.nanmin(other, 1) < np.nanmax(other, 1))
            one, other = (np.nan_to_num(x - np.nanmean(x, 1, keepdims=True)) for x in (one, other))
            with np.errstate(all="ignore"):
                r = (one * other).sum(1) / np.sqrt((one ** 2).sum(1) * (other ** 2).sum(1))
            found.append(pd.DataFrame({"symbol_a": name, "symbol_b": names[later], "days": days,
                                       "correlation": np.where(moves, np.clip(r, -1, 1), np.nan)}))
    pairs = pd.concat(found) if found else pd.DataFrame({"symbol_a": [], "symbol_b": [], "days": [], "correlation": []})
    return pairs.astype({"symbol_a": object, "symbol_b": object})
