"""Column expressions used across the jobs. All are Spark built-ins, so they
stay inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlelake import config

# A plain decimal number with optional sign and exponent: "12", "-0.5",
# "3.", ".25", "0E-8". Rejects "", "N/A", "NaN", "1,024.50", "1.2.3".
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_text(c: Column | str) -> Column:
    """Read exchange decimal text as a double; blanks around it are dropped
    and anything that is not a plain number becomes null."""
    text = F.regexp_replace(col_of(c), r"^\s+|\s+$", "")
    return F.when(text.rlike(DECIMAL_TEXT), text.cast("double"))


def epoch_millis(c: Column | str) -> Column:
    """Read epoch milliseconds from exchange text; null unless they are a time of the years 1 to 9999."""
    value = decimal_text(c)
    return F.when(value.between(-62135596800000, 253402300799999), F.timestamp_millis(value.cast("long")))


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den, null when either side is null or den is zero."""
    return F.try_divide(col_of(num), col_of(den))


def nan_to_null(c: Column | str) -> Column:
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def lookup(key: Column | str, table: Mapping, default=None) -> Column:
    """Map a column through a small constant table, with a default."""
    expr = None
    for k, v in table.items():
        expr = (F.when(col_of(key) == F.lit(k), F.lit(v)) if expr is None
                else expr.when(col_of(key) == F.lit(k), F.lit(v)))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def interval_seconds(interval: Column | str) -> Column:
    return lookup(interval, config.INTERVAL_SECONDS).cast("long")


def forecast_horizon(interval: Column | str) -> Column:
    return lookup(interval, config.FORECAST_HORIZON, config.DEFAULT_HORIZON).cast("int")


def band_scale(interval: Column | str) -> Column:
    return lookup(interval, config.BAND_SCALE, config.DEFAULT_BAND_SCALE).cast("double")


def quote_asset(symbol: Column | str, quotes=config.QUOTE_ASSETS) -> Column:
    """The quote asset a symbol ends with, or null."""
    s = col_of(symbol)
    expr = None
    for q in quotes:
        cond = s.endswith(q) & (F.length(s) > len(q))
        expr = F.when(cond, F.lit(q)) if expr is None else expr.when(cond, F.lit(q))
    return expr


def base_asset(symbol: Column | str, quotes=config.QUOTE_ASSETS) -> Column:
    """The symbol without its quote suffix; the whole symbol when it has none."""
    s = col_of(symbol)
    q = quote_asset(s, quotes)
    return F.when(q.isNotNull(), s.substr(F.lit(1), F.length(s) - F.length(q))).otherwise(s)


def path_folder_value(path: Column | str, name: str) -> Column:
    """The value of a hive-style ``name=value`` folder in a path."""
    return F.regexp_extract(col_of(path), rf"(?:^|/){name}=([^/]+)", 1)


def packed_order(ts: Column | str, tiebreak: Column | str) -> Column:
    """Order by (ts, tiebreak) with one scalar; a null tie-breaker comes first.

    The microsecond timestamp and a BIGINT tie-breaker are packed into a
    DECIMAL(38,0) that sorts exactly like the pair. ``min_by``/``max_by``
    then keep a hash aggregate with map-side combining, where a struct
    ordering key would force a sort-based aggregate.
    """
    micros = F.unix_micros(col_of(ts)).cast("decimal(38,0)")
    shifted = F.coalesce(col_of(tiebreak).cast("decimal(38,0)") + F.lit(str(2 ** 63)).cast("decimal(38,0)"),
                         F.lit("0").cast("decimal(38,0)"))
    return (micros * F.lit(str(10 ** 20)).cast("decimal(38,0)") + shifted).cast("decimal(38,0)")


def bucket_start(ts: Column | str, seconds: int) -> Column:
    """Start of the UTC-aligned, half-open bucket of ``seconds`` holding ts."""
    micros = F.unix_micros(col_of(ts))
    width = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def bucket_close(start: Column | str, seconds: int) -> Column:
    """Close time of a bucket: its end minus one millisecond."""
    return F.timestamp_micros(F.unix_micros(col_of(start)) + F.lit(seconds * 1_000_000 - 1000))
