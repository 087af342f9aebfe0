"""Portfolio valuation and asset reference data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlelake.functions.columns import decimal_text, ratio

CASH = "CASH"

EXPOSURE_COLUMNS = (
    "position_id", "portfolio_id", "symbol", "asset_name", "quantity", "asset_type", "entry_price",
    "entry_date", "close", "daily_return", "market_value", "allocation_pct", "daily_pnl", "total_nav",
    "as_of_date", "price_missing",
)


def latest_date(daily: DataFrame) -> "F.Column":
    """The table-wide latest date as a scalar subquery (null on an empty table)."""
    return daily.select(F.max("date")).scalar()


def on_latest_date(daily: DataFrame) -> DataFrame:
    """Rows on the table-wide latest date; a symbol lagging it drops out."""
    return daily.where(F.col("date") == latest_date(daily))


def portfolio_exposures(positions: DataFrame, daily: DataFrame) -> DataFrame:
    """Value every position at the latest daily close.

    Cash is worth its quantity; an unpriced asset is worth 1.0 a unit and is
    flagged ``price_missing``. NAV sums market value per portfolio; the
    allocation (in percent) and daily profit are null unless NAV is
    positive. No prices at all gives no rows. Repeated symbols in one
    portfolio stay separate lots.
    """
    as_of = latest_date(daily)
    prices = on_latest_date(daily).select("symbol", F.col("close").alias("_close"),
                                          F.col("daily_return").alias("_ret"))
    is_cash = F.col("symbol") == F.lit(CASH)
    valued = positions.join(prices, "symbol", "left").select(
        "position_id", "portfolio_id", "symbol", "asset_name", "quantity", "asset_type",
        "entry_price", "entry_date",
        F.when(~is_cash, F.col("_close")).alias("close"),
        F.when(is_cash, F.lit(0.0)).otherwise(F.coalesce("_ret", F.lit(0.0))).alias("daily_return"),
        F.when(is_cash, F.col("quantity"))
         .otherwise(F.col("quantity") * F.coalesce("_close", F.lit(1.0))).alias("market_value"),
        (~is_cash & F.col("_close").isNull()).alias("price_missing"),
        as_of.alias("as_of_date"),
    ).where(F.col("as_of_date").isNotNull())
    # NAV per portfolio is an aggregate joined back, so a very large
    # portfolio is combined map-side rather than held in one window task.
    nav = valued.groupBy("portfolio_id").agg(F.sum("market_value").alias("total_nav"))
    out = valued.join(nav, "portfolio_id")
    positive = F.col("total_nav") > 0
    return out.select(
        *[c for c in EXPOSURE_COLUMNS if c not in ("allocation_pct", "daily_pnl", "total_nav", "as_of_date",
                                                     "price_missing")],
        F.when(positive, ratio("market_value", "total_nav") * 100).alias("allocation_pct"),
        F.when(positive, F.col("market_value") * F.col("daily_return")).alias("daily_pnl"),
        "total_nav", "as_of_date", "price_missing",
    ).select(*EXPOSURE_COLUMNS)


def nav_history(positions: DataFrame, daily: DataFrame) -> DataFrame:
    """Each portfolio's net asset value and profit on every date of the daily table.

    Positions bought by one portfolio in one symbol are added up first, and their totals
    kept as changes: work grows with the symbols that a portfolio holds, not with its
    positions. Both the totals and each symbol's closes stay in force until the next
    change. Cash and assets without a close so far are worth 1.0 a unit. The
    profit counts what was held and priced on the date before, too; it is null on a
    portfolio's first date.
    """
    # One row per day, so that windows over all of them are small.
    days = daily.select("date").distinct().select("date", F.row_number().over(Window.orderBy("date")).alias("day"))
    end = days.select(F.max("day") + 1).scalar()
    bought = positions.select(F.col("entry_date").cast("date").alias("date")).distinct().join(days, "date", "full") \
        .select("date", F.min("day").over(Window.orderBy(F.desc("date"))).alias("day")).where(F.col("day").isNotNull())

    def in_force(changes: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
        """A row for each day from the first change on, with the values of the day and of the day before."""
        by_day = Window.partitionBy(*keys).orderBy("day")
        spans = changes.select("*", *[F.lag(v).over(by_day).alias(f"{v}_before") for v in values],
                               F.coalesce(F.lead("day").over(by_day), end).alias("until")) \
            .withColumn("on", F.explode(F.sequence(F.col("day"), F.col("until") - 1)))
        starts = F.col("on") == F.col("day")
        return spans.select(*keys, F.col("on").alias("day"), *values, *[
            F.when(starts, F.col(f"{v}_before")).otherwise(F.col(v)).alias(f"{v}_before") for v in values])

    owned = ["portfolio_id", "symbol"]
    so_far = Window.partitionBy(*owned).orderBy("day")
    lots = positions.groupBy(*owned, F.col("entry_date").cast("date").alias("date")).agg(
        F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("lots")).join(bought, "date") \
        .groupBy(*owned, "day").agg(F.sum("quantity").alias("quantity"), F.sum("lots").alias("lots")) \
        .select(*owned, "day", F.sum("quantity").over(so_far).alias("quantity"), F.sum("lots").over(so_far).alias("lots"))
    closes = daily.where(F.col("close").isNotNull() & (F.col("symbol") != CASH)).join(days, "date") \
        .select("symbol", "day", "close")
    valued = in_force(lots, owned, ["quantity", "lots"]).join(in_force(closes, ["symbol"], ["close"]), ["symbol", "day"], "left")
    gain = F.col("quantity_before") * (F.col("close") - F.col("close_before"))
    unpriced = F.col("close").isNull() & (F.col("symbol") != CASH)
    totals = valued.groupBy("portfolio_id", "day").agg(
        F.sum("lots").alias("positions"), F.sum(F.when(unpriced, F.col("lots")).otherwise(0)).alias("unpriced"),
        F.sum(F.col("quantity") * F.coalesce("close", F.lit(1.0))).alias("nav"),
        F.when(F.count("lots_before") > 0, F.coalesce(F.sum(gain), F.lit(0.0))).alias("daily_pnl"))
    return totals.join(days, "day").select("portfolio_id", "date", "positions", "unpriced", "nav", "daily_pnl")


def asset_catalog(positions: DataFrame, instruments: DataFrame) -> DataFrame:
    """Reference attributes for every symbol held, with defaults for cash and
    for symbols the exchange does not list."""
    held = positions.select("symbol").distinct()
    ref = instruments.select("symbol", "base_asset", "quote_asset", "status", "min_price", "min_quantity",
                             F.lit(True).alias("listed"))
    j = held.join(ref, "symbol", "left")
    listed = F.coalesce(F.col("listed"), F.lit(False))
    cash = ~listed & (F.col("symbol") == F.lit(CASH))
    other = ~listed & ~cash

    def pick(c, cash_value, other_value):
        return F.when(cash, F.lit(cash_value)).when(other, other_value).otherwise(F.col(c))

    return j.select(
        "symbol",
        pick("base_asset", "USD", F.regexp_replace("symbol", "USDT", "")).alias("base_asset"),
        pick("quote_asset", "USD", F.lit("USDT")).alias("quote_asset"),
        pick("status", "ACTIVE", F.lit("UNKNOWN")).alias("status"),
        pick("min_price", 1.0, F.lit(0.01)).cast("double").alias("min_price"),
        pick("min_quantity", 1.0, F.lit(0.0001)).cast("double").alias("min_quantity"),
        listed.alias("listed"),
    )


EXCHANGE_INFO_SCHEMA = (
    "symbols array<struct<symbol:string,status:string,baseAsset:string,quoteAsset:string,"
    "filters:array<struct<filterType:string,minPrice:string,minQty:string>>>>"
)


def exchange_info_entries(responses: DataFrame) -> DataFrame:
    """One row per symbol entry of each usable exchange-info response."""
    usable = responses.where(
        (F.col("endpoint") == "/api/v3/exchangeInfo") & (F.col("http_status") == 200)
        & F.json_object_keys("body").isNotNull())
    parsed = usable.select("response_id", "requested_at",
                           F.from_json("body", EXCHANGE_INFO_SCHEMA).alias("j"))
    entries = parsed.where(F.col("j.symbols").isNotNull()).select(
        "response_id", "requested_at", F.explode("j.symbols").alias("e"))

    def filter_value(kind: str, field: str):
        hit = F.filter("e.filters", lambda f: f["filterType"] == F.lit(kind))
        return decimal_text(F.get(hit, 0)[field])

    return entries.where(F.col("e.symbol").isNotNull()).select(
        "response_id", "requested_at",
        F.col("e.symbol").alias("symbol"),
        F.col("e.baseAsset").alias("base_asset"),
        F.col("e.quoteAsset").alias("quote_asset"),
        F.col("e.status").alias("status"),
        filter_value("PRICE_FILTER", "minPrice").alias("min_price"),
        filter_value("LOT_SIZE", "minQty").alias("min_quantity"),
    )


def refresh_instruments(responses: DataFrame, instruments: DataFrame) -> DataFrame:
    """Upsert exchange reference data: per symbol the entry of the latest
    response wins (ties: greatest response id); listed symbols without a
    fresh entry keep their stored row."""
    entries = exchange_info_entries(responses)
    latest = entries.groupBy("symbol").agg(
        F.max_by(F.struct("base_asset", "quote_asset", "status", "min_price", "min_quantity"),
                 F.struct("requested_at", "response_id")).alias("w"))
    fresh = latest.select("symbol", "w.base_asset", "w.quote_asset", "w.status", "w.min_price",
                          "w.min_quantity", F.lit("response").alias("origin"))
    kept = instruments.join(latest.select("symbol"), "symbol", "left_anti").select(
        "symbol", "base_asset", "quote_asset", "status", "min_price", "min_quantity",
        F.lit("table").alias("origin"))
    return fresh.unionByName(kept)
