"""candlelake: a Spark-native market-price lake.

Raw exchange fetches become deduplicated candle tables; candles become daily
metrics, portfolio exposures, data-quality breaks, forecast tables and
walk-forward accuracy reports. Every operation is a function from DataFrames
to a DataFrame, so Catalyst plans each output table as one job over all
series at once.
"""

__version__ = "0.1.0"
