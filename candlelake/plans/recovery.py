"""Trades that the live stream missed, recovered from recorded recent-trades responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.operators import trading
from candlelake.sources import landing, versions

RECOVERED_FOLDER = "silver/recovered_trades"
RECOVERED = ("symbol string, trade_id bigint, price double, qty double, trade_time timestamp, is_buyer_maker boolean, "
             "received_at timestamp, response_id bigint")
REJECTED_FOLDER = "quarantine/recent_trades"
REJECTED = "response_id bigint, pos int, symbol string, received_at timestamp, reason string, object string"


def recover_trades(responses: DataFrame, trades: DataFrame, lake_root: str) -> int:
    """Store each trade of the responses that neither ``trades`` nor earlier runs hold; returns how many.

    The responses land in bronze first, where unusable ones are quarantined. Objects that
    are no trade are stored with the reason. A second run on the same responses stores nothing.
    """
    spark = responses.sparkSession
    landing.land_snapshots(responses, lake_root)
    given = responses.select(F.col("response_id").alias("fetch_id")).distinct()
    envelopes = landing.read_snapshots(spark, lake_root).where(F.col("feed") == "trades").join(given, "fetch_id", "left_semi")
    offered = trading.offered_trades(envelopes).checkpoint()
    versions.append_new(offered.where(F.col("reason").isNotNull()).select("response_id", "pos", "symbol", "received_at", "reason", "object"),
                        f"{lake_root}/{REJECTED_FOLDER}", ("response_id", "pos"), REJECTED)
    return versions.append_new(trading.missing_trades(offered, trades), f"{lake_root}/{RECOVERED_FOLDER}", ("symbol", "trade_id"), RECOVERED)


def recovered_trades(spark: SparkSession, lake_root: str) -> DataFrame:
    return versions.read(spark, f"{lake_root}/{RECOVERED_FOLDER}", RECOVERED)


def rejected_trades(spark: SparkSession, lake_root: str) -> DataFrame:
    return versions.read(spark, f"{lake_root}/{REJECTED_FOLDER}", REJECTED)
