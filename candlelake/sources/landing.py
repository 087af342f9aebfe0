"""Exchange responses landed in bronze, each of them once.

Usable and unusable responses are parsed and written in one pass. They share a table
whose ``landing`` partition tells them apart, so both appear at the same moment, and a
reader of one kind skips the files of the other. The table is also the log of what was
landed: a response found in it is not appended again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.operators import feeds
from candlelake.sources import versions

ACCEPTED, QUARANTINED = "accepted", "quarantined"

# Symbols share a few folders for each date, and lie sorted in them. A folder for each
# symbol and date would hold one small file for nearly every response.
SYMBOL_GROUPS = 4

SNAPSHOT_FOLDER = "bronze/exchange/grouped_snapshots"
SNAPSHOT_PARTITIONS = ("landing", "feed", "symbol_group", "date")
SNAPSHOTS = ("fetch_id bigint, endpoint string, ingestion_time_utc timestamp, request_params string, http_status int, "
             "response_count bigint, payload string, reason string, body string, "
             "symbol string, landing string, feed string, symbol_group int, date date")

KLINE_FOLDER = "bronze/exchange/kline_responses_by_date"
KLINE_PARTITIONS = ("landing", "date")
KLINES = ("fetch_id bigint, landed_path string, metadata struct<source: string, endpoint: string, symbol: string, "
          "interval: string, ingestion_time_utc: timestamp, request_params: string, response_count: bigint>, "
          "data array<struct<open_time: bigint, open: string, high: string, low: string, close: string, "
          "volume: string, close_time: bigint, quote_volume: string, trade_count: bigint, "
          "taker_buy_base_volume: string, taker_buy_quote_volume: string>>, http_status int, reason string, body string, "
          "landing string, symbol string, interval string, date date")


def _not_landed(responses: DataFrame, log: DataFrame | None) -> DataFrame:
    """Responses that the log lacks, each once. A response lands under the date of its
    request, so only the log's folders from the first such date on are read."""
    once = responses.dropDuplicates(["response_id"])
    if log is None:
        return once
    first = responses.select(F.to_date(F.min("requested_at"))).first()[0]
    seen = log.where(F.col("date") >= F.lit(first)).select(F.col("fetch_id").alias("response_id"))
    return once.join(seen, "response_id", "left_anti")


def _append(judged: DataFrame, table: str, partitions: tuple[str, ...], series: tuple[str, ...]) -> int:
    """Append judged responses, sorted by ``series`` in each folder; bodies are kept of the unusable ones only."""
    landing = F.when(F.col("reason").isNull(), ACCEPTED).otherwise(QUARANTINED)
    rows = judged.withColumn("landing", landing).withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body")))
    # A busy series is split over writer tasks by the id. Their number is given, as adaptive execution
    # goes by bytes and would leave the many small files to one task.
    tasks = int(judged.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = (*partitions, *series, "fetch_id")
    return versions.write(rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order), table, partitions, versions.APPEND)


def land_snapshots(responses: DataFrame, lake_root: str) -> int:
    """Append ticker and recent-trades responses by symbol and landing date; returns how many were new."""
    spark, table = responses.sparkSession, f"{lake_root}/{SNAPSHOT_FOLDER}"
    judged = feeds.classify_snapshots(_not_landed(responses, versions.read(spark, table, SNAPSHOTS)))
    feed = F.when(F.col("endpoint").endswith("/trades"), "trades").otherwise("ticker")
    rows = judged.withColumn("feed", feed).withColumn("date", F.to_date("ingestion_time_utc")) \
        .withColumn("payload", F.when(F.col("reason").isNull(), F.col("payload"))) \
        .withColumn("symbol_group", F.pmod(F.xxhash64("symbol"), F.lit(SYMBOL_GROUPS)).cast("int"))
    return _append(rows, table, SNAPSHOT_PARTITIONS, ("symbol",))


def read_snapshots(spark: SparkSession, lake_root: str, landing: str = ACCEPTED) -> DataFrame:
    """Landed ticker and trades envelopes, or the quarantined responses with their reasons;
    filters on feed and date prune folders, those on symbol skip row groups."""
    stored = versions.read(spark, f"{lake_root}/{SNAPSHOT_FOLDER}", SNAPSHOTS)
    return (spark.createDataFrame([], SNAPSHOTS) if stored is None else stored).where(F.col("landing") == landing).drop("symbol_group")


def land_klines(responses: DataFrame, lake_root: str) -> int:
    """Append kline responses as envelopes by landing date and series; returns how many were new."""
    spark, table = responses.sparkSession, f"{lake_root}/{KLINE_FOLDER}"
    judged = feeds.classify_klines(_not_landed(responses, versions.read(spark, table, KLINES)))
    rows = judged.select("*", "metadata.symbol", "metadata.interval", F.to_date("metadata.ingestion_time_utc").alias("date"))
    return _append(rows, table, KLINE_PARTITIONS, ("symbol", "interval"))


def read_klines(spark: SparkSession, lake_root: str, landing: str = ACCEPTED) -> DataFrame:
    """Landed kline envelopes, or the quarantined responses with their reasons."""
    stored = versions.read(spark, f"{lake_root}/{KLINE_FOLDER}", KLINES)
    return (spark.createDataFrame([], KLINES) if stored is None else stored).where(F.col("landing") == landing)
