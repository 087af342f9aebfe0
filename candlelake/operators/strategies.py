"""Moving-average trading strategies simulated on hourly candles."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelake import config

# The fast mean must be above the slow one by this share, so that rounding opens no position.
ABOVE = 1e-9


def mean_of_last(closes: np.ndarray, count: int) -> np.ndarray:
    """Means of ``count`` closes, for every candle from the first with so many on."""
    return np.lib.stride_tricks.sliding_window_view(closes, count).mean(1)


def positions_held(closes: np.ndarray, fast: int, slow: int) -> np.ndarray:
    """1 after each candle at which the fast mean is above the slow one, else 0."""
    held = np.zeros(len(closes))
    if len(closes) >= slow:
        held[slow - 1:] = mean_of_last(closes, fast)[slow - fast:] > mean_of_last(closes, slow) * (1 + ABOVE)
    return held


def simulate(rows: pd.DataFrame, fast: Sequence[int], slow: Sequence[int], fee: float) -> pd.DataFrame:
    """Results of all settings on one symbol. A candle earns with the position held before it,
    and pays the fee if that position was new."""
    closes = rows.sort_values("open_time_utc")["close"].to_numpy()
    results = []
    for f, s in ((f, s) for f in fast for s in slow if len(closes) > 1):
        held = positions_held(closes, f, s)[:-1]
        changed = np.abs(np.diff(held, prepend=0))
        equity = np.cumprod(np.append(1, 1 + held * (closes[1:] / closes[:-1] - 1) - fee * changed))
        results.append((rows["symbol"].iloc[0], f, s, len(closes), int(changed.sum()), equity[-1] - 1,
                        closes[-1] / closes[0] - 1, (equity / np.maximum.accumulate(equity) - 1).min()))
    return pd.DataFrame(results, columns=["symbol", "fast", "slow", "candles", "trades", "total_return", "hold_return", "max_drawdown"])


def strategy_sweep(candles: DataFrame, fast: Sequence[int] = config.FAST_MEANS, slow: Sequence[int] = config.SLOW_MEANS,
                   fee: float = config.POSITION_FEE) -> DataFrame:
    """Return, trades and drawdown of each setting on every symbol, against holding it.

    Equity depends on every candle before, so one task takes the hourly closes of one
    symbol: nine thousand a year. Closes that are not above 0 are left out.
    """
    def simulated(rows: pd.DataFrame) -> pd.DataFrame:
        return simulate(rows, fast, slow, fee)

    closes = candles.where((F.col("interval") == "1h") & (F.col("close") > 0)).select("symbol", "open_time_utc", "close")
    return closes.groupBy("symbol").applyInPandas(
        simulated, "symbol string, fast int, slow int, candles bigint, trades bigint, total_return double, hold_return double, max_drawdown double")
