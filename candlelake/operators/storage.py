"""Storage reports over a listing of the lake's files: usage per layer and
dataset, and which old partitions to expire to meet a size budget. Nothing
is deleted here; the plan is a table for an operator to act on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlelake import config

MIB = 1024 * 1024


def current_files(listing: DataFrame) -> DataFrame:
    """One row per path: the newest listing entry (ties: greatest file id),
    with a missing size counted as 0."""
    newest = listing.groupBy("path").agg(
        F.max_by(F.struct("layer", "dataset", "size_bytes"), F.struct("modified_at", "file_id")).alias("w"))
    return newest.select("path", "w.layer", "w.dataset",
                         F.coalesce(F.col("w.size_bytes"), F.lit(0)).cast("long").alias("size_bytes"))


def _tenths(factor: int, divisor: int) -> Column:
    """bytes * factor / divisor, rounded half up once, in whole tenths."""
    return F.expr(f"(cast(bytes as decimal(20,0)) * {20 * factor} + {divisor}) div {2 * divisor}") / 10


def storage_usage(listing: DataFrame, limit_mb: int = config.STORAGE_LIMIT_MB) -> DataFrame:
    """Files, bytes, MiB and percent of the limit per layer and dataset
    (rounded half up to one decimal)."""
    usage = current_files(listing).groupBy("layer", "dataset").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").cast("long").alias("bytes"))
    return usage.select(
        "layer", "dataset", "files", "bytes",
        _tenths(1, MIB).alias("size_mb"), _tenths(100, limit_mb * MIB).alias("pct_of_limit"))


def retention_plan(listing: DataFrame, budget_mb: int = config.RETENTION_BUDGET_MB) -> DataFrame:
    """The oldest bronze and silver partitions whose removal brings the lake
    within budget, oldest first, up to and including the one that gets there.

    Running totals are taken per day over day totals (one row per day), then
    within each day, so no single task orders every partition.
    """
    files = current_files(listing)
    total = files.agg(F.sum("size_bytes")).scalar()
    excess = total - F.lit(budget_mb * MIB)
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    day = F.when(F.col("layer") == "bronze",
                 F.to_date(F.regexp_extract("path", r"(?:^|/)date=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)))\
        .when(F.col("layer") == "silver",
              F.to_date(F.concat(F.regexp_extract("path", r"(?:^|/)month=([0-9]{4}-[0-9]{2})", 1), F.lit("-01"))))
    parts = files.where(F.col("layer").isin("bronze", "silver")).groupBy(
        folder.alias("partition"), "layer", day.alias("partition_date")).agg(
        F.sum("size_bytes").cast("long").alias("bytes"))
    days = parts.groupBy("partition_date").agg(F.sum("bytes").alias("_day_bytes"))
    by_day = Window.orderBy(F.col("partition_date").asc_nulls_first())
    day_offsets = days.select(F.col("partition_date").alias("_pd"), (F.sum("_day_bytes").over(
        by_day.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_day_bytes")).alias("_before"))
    within = Window.partitionBy("partition_date").orderBy("partition", "layer")
    running = parts.join(day_offsets, F.col("partition_date").eqNullSafe(F.col("_pd"))).select(
        "partition", "layer", "partition_date", "bytes",
        (F.col("_before") + F.sum("bytes").over(within.rowsBetween(Window.unboundedPreceding, 0)))
        .cast("long").alias("cumulative_bytes"))
    plan = running.where((excess > 0) & (F.col("cumulative_bytes") - F.col("bytes") < excess))
    return plan.select("partition", "layer", "partition_date", "bytes", "cumulative_bytes")
