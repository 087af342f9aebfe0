"""What a refresh changed in the published daily metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake import schemas
from candlelake.operators.candles import build_silver
from candlelake.operators.metrics import DAILY_COLUMNS, daily_metrics
from candlelake.sources import lake, versions

KEY = ("symbol", "date")

# Values closer than this share of the larger one are the same value.
SAME = 1e-9


def publish_daily(envelopes: DataFrame, lake_root: str) -> int:
    """Publish the daily metrics of all the envelopes as a new version of the table and return its rows.
    The version before stays readable. An empty or failed refresh publishes nothing."""
    return lake.write_gold(daily_metrics(build_silver(envelopes)).repartition("symbol"),
                           lake.table_path(lake_root, "asset_daily_metrics"), partitions=lake.DAILY_PARTITIONS)


def metric_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Rows that only the later table has ('added') and those with another value in any column ('restated')."""
    values = [c for c in DAILY_COLUMNS if c not in KEY]

    def differs(name: str):
        old, new = F.col(f"old.{name}"), F.col(f"new.{name}")
        apart = (old != new) & (F.abs(old - new) > SAME * F.greatest(F.abs(old), F.abs(new)))
        return (old.isNull() != new.isNull()) | F.coalesce(apart, F.lit(False))

    both = later.select(*KEY, F.struct(*values).alias("new")).join(earlier.select(*KEY, F.struct(*values).alias("old")), list(KEY), "left")
    changed = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in values]))
    added = F.col("old").isNull()
    return both.select(
        *KEY, F.when(added, "added").otherwise("restated").alias("change"), F.when(~added, changed).alias("changed_columns"),
        F.col("old.close").alias("old_close"), F.col("new.close").alias("new_close"),
        F.col("old.volume").alias("old_volume"), F.col("new.volume").alias("new_volume")) \
        .where((F.col("change") == "added") | (F.size("changed_columns") > 0))


def latest_changes(spark: SparkSession, lake_root: str) -> DataFrame:
    """What the newest version of the published daily metrics changed in the one before."""
    table = lake.table_path(lake_root, "asset_daily_metrics")
    newest = versions.newest(spark, table)
    none = spark.createDataFrame([], schemas.DAILY)
    earlier, later = (versions.read(spark, table, schemas.DAILY, commit) if commit > 0 else none for commit in (newest - 1, newest))
    return metric_changes(earlier, later)
