"""From fetched exchange responses to current silver candles."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.operators.candles import SILVER_COLUMNS
from candlelake.sources import lake, landing
from candlelake.streaming.lake_stream import merge_silver

log = logging.getLogger(__name__)


def ingest_klines(spark: SparkSession, responses: DataFrame, lake_root: str) -> dict:
    """Land kline responses in bronze and merge their candles into silver.

    Unusable responses are quarantined, reported, and don't stop the others. Silver is merged
    from the landed envelopes of all the given responses, new or not: after a stop between
    the two steps a second run completes the first, and otherwise it changes nothing.
    Returns what the merge touched.
    """
    new = landing.land_klines(responses, lake_root)
    given = responses.select(F.col("response_id").alias("fetch_id")).distinct()
    for reason, count in landing.read_klines(spark, lake_root, landing.QUARANTINED).join(given, "fetch_id", "left_semi") \
            .groupBy("reason").count().collect():
        log.warning("%d kline responses can't be used: %s", count, reason)
    log.info("%d new kline responses landed", new)
    envelopes = landing.read_klines(spark, lake_root).join(given, "fetch_id", "left_semi")
    return merge_silver(spark, envelopes, lake.table_path(lake_root, "market_candles"), responses=True)


def ingested_candles(spark: SparkSession, lake_root: str) -> DataFrame:
    """Silver candles with the id of the response that each came from; null for landed envelopes."""
    return lake.read_silver(spark, lake.table_path(lake_root, "market_candles")).select(*SILVER_COLUMNS, "response_id")
