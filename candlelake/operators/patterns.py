"""Past price patterns that resemble the latest one of each asset."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Hourly candles of a pattern, and of what followed it.
LENGTH = 24

FOUND = "symbol string, match_symbol string, match_start timestamp, distance double, following_return double"


def hourly_runs(candles: DataFrame, length: int) -> DataFrame:
    """(symbol, open_time_utc, closes, is_last) for every candle that ends a run of
    ``length`` hourly candles with closes above 0, each one hour after the one before."""
    series = Window.partitionBy("symbol").orderBy("open_time_utc")
    steps = candles.where(F.col("interval") == "1h").select(
        "symbol", "open_time_utc", "close", F.coalesce(F.col("close") > 0, F.lit(False)).alias("priced"),
        F.coalesce(F.col("open_time_utc") - F.lag("open_time_utc").over(series) == F.expr("INTERVAL 1 HOUR"), F.lit(False)).alias("next"),
        F.lead("open_time_utc").over(series).isNull().alias("is_last"))
    run = series.rowsBetween(1 - length, 0)
    return steps.select(
        "symbol", "open_time_utc", "is_last", F.collect_list("close").over(run).alias("closes"),
        F.bool_and("priced").over(run).alias("all_priced"), F.bool_and("next").over(series.rowsBetween(2 - length, 0)).alias("gapless")) \
        .where(F.col("all_priced") & F.col("gapless") & (F.size("closes") == length)).drop("all_priced", "gapless")


def shapes(closes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of closes less their mean, over their deviation; and which rows have a shape, as their closes differ."""
    varied = closes.min(1) < closes.max(1)
    centred = closes[varied] - closes[varied].mean(1, keepdims=True)
    return centred / np.sqrt((centred ** 2).mean(1, keepdims=True)), varied


def similar_patterns(candles: DataFrame, nearest: int = 5, length: int = LENGTH) -> DataFrame:
    """The ``nearest`` past patterns of any symbol to the latest pattern of each, and the return that followed them.

    All symbols' latest patterns, one of ``length`` numbers for each listed symbol, go to every
    task. A task compares them with its part of the past patterns, a batch at a time, and
    passes on the nearest of each only.
    """
    latest = hourly_runs(candles, length).where("is_last").select("symbol", "closes").toPandas()
    asked, varied = shapes(np.array(latest["closes"].tolist()).reshape(-1, length))
    symbols = latest["symbol"].to_numpy()[varied]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = pd.DataFrame()
        for batch in batches:
            closes = np.array(batch["closes"].tolist()).reshape(-1, 2 * length)
            past, usable = shapes(closes[:, :length])
            if not len(past) or not len(asked):
                continue
            # Shapes have equal norms, so the nearest have the greatest product.
            keep = min(nearest, len(past))
            near = np.argpartition(-(asked @ past.T), keep - 1, axis=1)[:, :keep]
            of, row = np.repeat(np.arange(len(asked)), keep), near.ravel()
            after = closes[usable][row]
            found = pd.DataFrame({
                "symbol": symbols[of], "match_symbol": batch["symbol"].to_numpy()[usable][row],
                "match_start": batch["started"].to_numpy()[usable][row],
                "distance": np.sqrt(((asked[of] - past[row]) ** 2).sum(1)), "following_return": after[:, -1] / after[:, length - 1] - 1})
            best = pd.concat([best, found]).sort_values(["symbol", "distance", "match_symbol", "match_start"]).groupby("symbol").head(nearest)
        if len(best):
            yield best.astype({"symbol": object, "match_symbol": object})

    started = F.col("open_time_utc") - F.make_dt_interval(hours=F.lit(2 * length - 1))
    found = hourly_runs(candles, 2 * length).select("symbol", started.alias("started"), "closes").mapInPandas(search, FOUND)
    order = Window.partitionBy("symbol").orderBy("distance", "match_symbol", "match_start")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest).select(
        "symbol", "rank", "match_symbol", "match_start", "distance", "following_return")
