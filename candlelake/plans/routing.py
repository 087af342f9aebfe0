"""Routing assistant questions to the named analytic queries by keyword score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Named queries in declared order (earlier wins ties) with their keywords.
ROUTES = {
    "top_volatility": ["highest", "volatility", "most volatile", "riskiest"],
    "top_movers": ["largest", "return", "biggest gain", "biggest drop", "best performer", "worst performer"],
    "stale_alerts": ["stale", "stale price", "missing data", "old data"],
    "breaks_by_severity": ["quality", "breaks", "errors", "data quality", "issues"],
    "nav_breakdown": ["nav", "portfolio", "total value", "net worth", "portfolio value"],
    "nav_change": ["changed", "change", "nav change", "portfolio change", "what changed"],
    "recent_averages": ["moving average", "sma", "average price", "ma"],
    "max_drawdown": ["drawdown", "max drawdown", "worst loss"],
    "volume_summary": ["volume", "liquidity", "trading volume"],
    "price_summary": ["price", "current price", "latest price", "how much"],
}


def route_questions(questions: DataFrame, routes: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per question: the route whose keywords occur most often as
    substrings of the lower-cased text (ties to the earlier route), and that
    score; no route and score 0 when nothing matches.

    Scores are column expressions over the text, so routing is a single
    projection with no join.
    """
    routes = routes or ROUTES
    text = F.lower(F.col("text"))
    scored = []
    for order, (name, keywords) in enumerate(routes.items()):
        score = sum((F.coalesce(text.contains(kw), F.lit(False)).cast("int") for kw in keywords), F.lit(0))
        # Higher score first, then the earlier route.
        scored.append(F.struct(score.alias("score"), F.lit(-order).alias("neg_order"), F.lit(name).alias("route")))
    best = F.greatest(*scored)
    out = questions.select("question_id", best.alias("b"))
    return out.select(
        "question_id",
        F.when(F.col("b.score") > 0, F.col("b.route")).alias("route"),
        F.col("b.score").cast("int").alias("score"))
