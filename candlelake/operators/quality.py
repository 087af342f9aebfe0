"""Data-quality checks over candle tables.

Every check emits rows of one shared break schema. The per-cell and
per-candle checks are fused into a single projection over the candles
(one scan, no shuffle); the duplicate, staleness, outlier and reference
checks are aggregates or anti-joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlelake import config
from candlelake.functions.columns import packed_order, ratio

BREAK_COLUMNS = (
    "check_name", "severity", "dataset", "symbol", "interval", "field", "event_time_utc",
    "description", "detected_at_utc", "suggested_action",
)

SEVERITIES = ("CRITICAL", "ERROR", "WARNING", "INFO")

CANDLES_DATASET = "silver.market_candles"
DAILY_DATASET = "gold.asset_daily_metrics"
REFERENCE_DATASET = "silver.asset_reference"

# Check name -> (severity, suggested action).
CHECKS = {
    "null_ohlcv": ("CRITICAL", "Re-fetch the candle from the exchange and rebuild silver."),
    "negative_price": ("CRITICAL", "Quarantine the candle and re-fetch it from the exchange."),
    "negative_volume": ("ERROR", "Quarantine the candle and re-fetch it from the exchange."),
    "high_less_than_low": ("CRITICAL", "Check the feed's field mapping and re-fetch the candle."),
    "open_close_outside_range": ("ERROR", "Re-fetch the candle; the bar is internally inconsistent."),
    "duplicate_candle": ("ERROR", "Rebuild silver so each candle key appears once."),
    "stale_price": ("WARNING", "Check ingestion for this symbol; no recent candles arrived."),
    "return_outlier": ("WARNING", "Verify the day's prices against another source."),
    "missing_asset_reference": ("INFO", "Ingest candles for this listed symbol or delist it."),
}


def _break(check: str, field, description):
    severity, action = CHECKS[check]
    return F.struct(F.lit(check).alias("check_name"), F.lit(severity).alias("severity"),
                    (F.lit(field) if isinstance(field, str) or field is None else field)
                    .cast("string").alias("field"),
                    description.alias("description"), F.lit(action).alias("suggested_action"))


def _fmt(c: str):
    return F.coalesce(F.col(c).cast("string"), F.lit("null"))


def _finish(df: DataFrame, as_of, extra: tuple[str, ...]) -> DataFrame:
    return df.select(
        "check_name", "severity", "dataset", "symbol", F.col("interval").cast("string").alias("interval"),
        "field", F.col("event_time_utc").cast("timestamp").alias("event_time_utc"), "description",
        F.lit(as_of).cast("timestamp").alias("detected_at_utc"), "suggested_action", *extra)


def row_breaks(candles: DataFrame, as_of, row_id: str | None = None) -> DataFrame:
    """Per-cell and per-candle checks in one pass over the candles."""
    def when(cond, brk):
        return F.when(F.coalesce(cond, F.lit(False)), brk)

    checks = []
    for c in ("open", "high", "low", "close", "volume"):
        checks.append(when(F.col(c).isNull(), _break("null_ohlcv", c, F.lit(f"{c} is null"))))
    for c in ("open", "high", "low", "close"):
        checks.append(when(F.col(c) < 0, _break("negative_price", c,
                                                 F.concat(F.lit(f"{c} is negative: "), _fmt(c)))))
    checks.append(when(F.col("volume") < 0, _break("negative_volume", None,
                                                    F.concat(F.lit("volume is negative: "), _fmt("volume")))))
    checks.append(when(F.col("high") < F.col("low"), _break(
        "high_less_than_low", None,
        F.concat(F.lit("high "), _fmt("high"), F.lit(" is below low "), _fmt("low")))))
    outside = (F.coalesce(F.col("open") < F.col("low"), F.lit(False))
               | F.coalesce(F.col("open") > F.col("high"), F.lit(False))
               | F.coalesce(F.col("close") < F.col("low"), F.lit(False))
               | F.coalesce(F.col("close") > F.col("high"), F.lit(False)))
    checks.append(when(outside, _break(
        "open_close_outside_range", None,
        F.concat(F.lit("open "), _fmt("open"), F.lit(" or close "), _fmt("close"),
                 F.lit(" outside ["), _fmt("low"), F.lit(", "), _fmt("high"), F.lit("]")))))
    keep = [row_id] if row_id else []
    exploded = candles.select(
        "symbol", "interval", F.col("open_time_utc").alias("event_time_utc"), *keep,
        F.explode(F.filter(F.array(*checks), lambda b: b.isNotNull())).alias("b"))
    out = exploded.select("b.*", F.lit(CANDLES_DATASET).alias("dataset"), "symbol", "interval",
                          "event_time_utc", *keep)
    return _finish(out, as_of, tuple(keep))


def break_history(deliveries: DataFrame) -> DataFrame:
    """Incidents of the per-cell and per-candle checks over all versions of each candle.

    ``deliveries`` are typed klines before deduplication. The versions of a candle are
    numbered in the order of precedence, so that the last one is the candle in
    silver. An incident is an unbroken run of versions that fail the same check; it is open
    if no version follows it. Its times are the ingestion times of its first
    version and of the one that follows it.
    """
    key = ["symbol", "interval", "open_time_utc"]
    order = Window.partitionBy(*key).orderBy("ingestion_time_utc", "response_id", "landed_path", "pos")
    numbered = deliveries.select(
        *key, "open", "high", "low", "close", "volume", F.struct(
            F.row_number().over(order).alias("version"), F.col("ingestion_time_utc").alias("time"),
            F.lead("ingestion_time_utc").over(order).alias("next_time"),
            F.lead(F.lit(True)).over(order).isNull().alias("is_last")).alias("at"))
    failed = row_breaks(numbered, None, "at").select(
        "symbol", "interval", F.col("event_time_utc").alias("open_time_utc"), "check_name", "field", "severity", "at.*")
    check = [*key, "check_name", "field"]
    # Within a run, version and row number grow together.
    run = F.col("version") - F.row_number().over(Window.partitionBy(*check).orderBy("version"))
    return failed.withColumn("run", run).groupBy(*check, "severity", "run").agg(
        F.min("version").alias("first_version"), F.max("version").alias("last_version"),
        F.min_by("time", "version").alias("opened_at"), F.max_by("next_time", "version").alias("resolved_at"),
        F.max_by("is_last", "version").alias("is_open")).select(
        *check, "first_version", "last_version", "severity", "opened_at", "resolved_at", "is_open")


def duplicate_breaks(candles: DataFrame, as_of, row_id: str | None = None) -> DataFrame:
    """One break per candle key present on two or more rows."""
    dup = candles.groupBy("symbol", "interval", F.col("open_time_utc").alias("event_time_utc")) \
        .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    out = dup.select(
        _break("duplicate_candle", None,
               F.concat(F.lit("candle key occurs "), F.col("n").cast("string"), F.lit(" times"))).alias("b"),
        "symbol", "interval", "event_time_utc")
    out = out.select("b.*", F.lit(CANDLES_DATASET).alias("dataset"), "symbol", "interval", "event_time_utc")
    extra = ()
    if row_id:
        out = out.withColumn(row_id, F.lit(None).cast("long"))
        extra = (row_id,)
    return _finish(out, as_of, extra)


def stale_breaks(candles: DataFrame, as_of, threshold_hours: float = config.STALE_THRESHOLD_HOURS,
                 row_id: str | None = None) -> DataFrame:
    """Symbols whose newest open time, over all intervals, is older than the threshold."""
    limit_micros = int(threshold_hours * 3600 * 1_000_000)
    newest = candles.groupBy("symbol").agg(F.max("open_time_utc").alias("event_time_utc"))
    age = F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("event_time_utc")
    stale = newest.where(age > limit_micros)
    out = stale.select(
        _break("stale_price", None, F.concat(
            F.lit("newest candle opened "),
            F.format_number(age / F.lit(3_600_000_000.0), 1),
            F.lit(f" h before the check (limit {threshold_hours} h)"))).alias("b"),
        "symbol", F.lit("all").alias("interval"), "event_time_utc")
    out = out.select("b.*", F.lit(CANDLES_DATASET).alias("dataset"), "symbol", "interval", "event_time_utc")
    extra = ()
    if row_id:
        out = out.withColumn(row_id, F.lit(None).cast("long"))
        extra = (row_id,)
    return _finish(out, as_of, extra)


def outlier_breaks(candles: DataFrame, as_of, threshold: float = config.RETURN_OUTLIER_THRESHOLD,
                   order=None, row_id: str | None = None) -> DataFrame:
    """Symbol-days whose last close moved more than the threshold from the
    first close (or whose first close is 0), over candles of every interval
    ordered by open then close time."""
    if order is None:
        order = packed_order("open_time_utc", F.unix_micros("close_time_utc"))
    days = candles.withColumn("_order", order).groupBy(
        "symbol", F.to_date("open_time_utc").alias("date")).agg(
        F.min_by("close", "_order").alias("first_close"),
        F.max_by("close", "_order").alias("last_close"))
    move = F.abs(ratio("last_close", "first_close") - F.lit(1.0))
    hit = days.where(F.coalesce(F.col("first_close") == 0, F.lit(False))
                     | F.coalesce(move > threshold, F.lit(False)))
    out = hit.select(
        _break("return_outlier", None, F.concat(
            F.lit("day moved from "), _fmt("first_close"), F.lit(" to "), _fmt("last_close"))).alias("b"),
        "symbol", F.lit("1d").alias("interval"),
        F.col("date").cast("timestamp").alias("event_time_utc"))
    out = out.select("b.*", F.lit(DAILY_DATASET).alias("dataset"), "symbol", "interval", "event_time_utc")
    extra = ()
    if row_id:
        out = out.withColumn(row_id, F.lit(None).cast("long"))
        extra = (row_id,)
    return _finish(out, as_of, extra)


def missing_reference_breaks(candles: DataFrame, instruments: DataFrame, as_of,
                             row_id: str | None = None) -> DataFrame:
    """Trading instruments without any candle."""
    trading = instruments.where(F.col("status") == "TRADING").select("symbol").distinct()
    missing = trading.join(candles.select("symbol").distinct(), "symbol", "left_anti")
    out = missing.select(
        _break("missing_asset_reference", None,
               F.concat(F.lit("listed symbol "), F.col("symbol"), F.lit(" has no candles"))).alias("b"),
        "symbol", F.lit("n/a").alias("interval"), F.lit(None).cast("timestamp").alias("event_time_utc"))
    out = out.select("b.*", F.lit(REFERENCE_DATASET).alias("dataset"), "symbol", "interval", "event_time_utc")
    extra = ()
    if row_id:
        out = out.withColumn(row_id, F.lit(None).cast("long"))
        extra = (row_id,)
    return _finish(out, as_of, extra)


def quality_suite(candles: DataFrame, instruments: DataFrame, as_of: dt.datetime,
                  row_id: str | None = None, outlier_order=None) -> DataFrame:
    """Every check over a candle table, concatenated; a candle may fail
    several checks. ``candles`` needs symbol, interval, open_time_utc,
    close_time_utc and the OHLCV columns."""
    return (row_breaks(candles, as_of, row_id)
            .unionByName(duplicate_breaks(candles, as_of, row_id))
            .unionByName(stale_breaks(candles, as_of, row_id=row_id))
            .unionByName(outlier_breaks(candles, as_of, order=outlier_order, row_id=row_id))
            .unionByName(missing_reference_breaks(candles, instruments, as_of, row_id)))


def bar_feed_candles(bar_feed: DataFrame) -> DataFrame:
    """Secondary-feed bars as landed, in candle column names, with feed_seq."""
    return bar_feed.select("feed_seq", "symbol", "interval",
                           F.col("open_time").alias("open_time_utc"),
                           F.col("close_time").alias("close_time_utc"),
                           "open", "high", "low", "close", "volume")


def bar_feed_checks(bar_feed: DataFrame, instruments: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The quality suite over the secondary feed as landed: every row counts,
    per-row breaks carry the row's feed_seq, and a day's closes are ordered
    by open time, close time, then feed_seq."""
    bars = bar_feed_candles(bar_feed)
    order = F.struct("open_time_utc", "close_time_utc", "feed_seq")
    return quality_suite(bars, instruments, as_of, row_id="feed_seq", outlier_order=order)


def severity_summary(breaks: DataFrame) -> DataFrame:
    """Break count per severity (zeros included) and the run's verdict:
    critical if any CRITICAL break, else errors if any ERROR, else passed."""
    counts = breaks.agg(*[F.count_if(F.col("severity") == s).alias(s) for s in SEVERITIES])
    verdict = (F.when(F.col("CRITICAL") > 0, F.lit("critical"))
               .when(F.col("ERROR") > 0, F.lit("errors")).otherwise(F.lit("passed")))
    stacked = counts.select(
        F.explode(F.array(*[F.struct(F.lit(s).alias("severity"), F.col(s).cast("long").alias("breaks"))
                            for s in SEVERITIES])).alias("r"),
        verdict.alias("verdict"))
    return stacked.select("r.severity", "r.breaks", "verdict")


def severity_rank():
    return (F.when(F.col("severity") == "CRITICAL", 0).when(F.col("severity") == "ERROR", 1)
            .when(F.col("severity") == "WARNING", 2).otherwise(3))


def ranked(df: DataFrame, order: list, limit: int) -> DataFrame:
    """The first ``limit`` rows in ``order`` (a distributed top-k), numbered from 1."""
    top = df.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def break_listing(breaks: DataFrame, severity: str | None = "critical", symbol: str | None = None,
                  limit: int = 100) -> DataFrame:
    """Breaks filtered by severity and symbol (upper-cased, exact), newest detection first."""
    if not 1 <= limit <= 1000:
        raise ValueError("limit must be between 1 and 1000")
    if severity is not None:
        breaks = breaks.where(F.col("severity") == severity.upper())
    if symbol is not None:
        breaks = breaks.where(F.col("symbol") == symbol.upper())
    order = [F.col("detected_at_utc").desc_nulls_last(), F.col("check_name").asc_nulls_last(),
             F.col("symbol").asc_nulls_last(), F.col("interval").asc_nulls_last(),
             F.col("event_time_utc").asc_nulls_last(), F.col("field").asc_nulls_last()]
    return ranked(breaks, order, limit).select(*BREAK_COLUMNS, "rank")


def stale_alerts(breaks: DataFrame, limit: int = 10) -> DataFrame:
    """The newest stale-price alerts."""
    stale = breaks.where(F.col("check_name") == "stale_price")
    order = [F.col("detected_at_utc").desc_nulls_last(), F.col("symbol").asc_nulls_last()]
    return ranked(stale, order, limit).select("rank", "symbol", "severity", "description", "detected_at_utc")


def breaks_by_severity(breaks: DataFrame, limit: int = 20) -> DataFrame:
    """The most severe breaks: CRITICAL, ERROR, WARNING, then the rest."""
    order = [severity_rank(), F.col("check_name").asc_nulls_last(), F.col("symbol").asc_nulls_last(),
             F.col("interval").asc_nulls_last(), F.col("event_time_utc").asc_nulls_last(),
             F.col("field").asc_nulls_last()]
    return ranked(breaks, order, limit).select(
        "rank", "check_name", "severity", "symbol", "interval", "event_time_utc", "field",
        "description", "detected_at_utc")
