"""Domain constants shared by the jobs.

These values define results, so they are stated once here and passed on as
arguments with these defaults.
"""

# Quote assets a symbol may end with; the base asset is what precedes it.
QUOTE_ASSETS = ("USDT", "USDC", "EUR")

# Candle intervals with a fixed length, in seconds.
INTERVAL_SECONDS = {"1m": 60, "5m": 300, "1h": 3600, "1d": 86400}

# Forecast horizon in bars per interval; other intervals use the default.
FORECAST_HORIZON = {"1m": 30, "5m": 24, "1h": 24, "1d": 14}
DEFAULT_HORIZON = 24

# Uncertainty band: quantiles of sampled closes and the widening per interval.
BAND_QUANTILE_LOW = 0.1
BAND_QUANTILE_HIGH = 0.9
BAND_SCALE = {"1h": 7.0, "1d": 6.3}
DEFAULT_BAND_SCALE = 1.0

# Walk-forward evaluation defaults.
BACKTEST_INTERVALS = ("1h", "1d")
BACKTEST_LOOKBACK = 256
BACKTEST_ANCHORS = 96
LIVE_LOOKBACKS = (256, 512)

# Data-quality defaults.
STALE_THRESHOLD_HOURS = 24
RETURN_OUTLIER_THRESHOLD = 0.5

# Lake storage limits, in MiB.
STORAGE_LIMIT_MB = 500
RETENTION_BUDGET_MB = 400

# Assistant SQL results are capped at this many rows.
ASSISTANT_ROW_CAP = 100

# Default clock of the batch quality jobs. Checks are only reproducible
# with a fixed clock, so every job takes ``as_of`` as an argument; this
# default is the end of the recorded window the lake was built from.
DEFAULT_AS_OF = "2026-05-05 00:00:00"

# The exchange returns at most this many candles per request.
REQUEST_BARS = 1000

# The recorded window starts here; missing candles are fetched again from this time on.
HISTORY_START = "2026-01-05 00:00:00"

# A candle value may differ from the exchange's own statistic by this share.
TICKER_TOLERANCE = 0.001

# Hours of the fast and slow means of simulated strategies, and the fee share of each change of position.
FAST_MEANS = (6, 12, 24)
SLOW_MEANS = (48, 96, 168)
POSITION_FEE = 0.001

# Fee share of a simulated trade, for its entry and exit together.
ROUND_TRIP_FEE = 0.002

# Share of closes that a trusted forecaster's band covers at least (the band aims at 0.8).
TRUSTED_COVERAGE = 0.64
