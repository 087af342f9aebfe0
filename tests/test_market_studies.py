"""Risk, correlations, strategies, patterns and the trained forecaster against plain loops over made-up prices."""

import math
import random
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlelake.operators import patterns, risk, strategies, trained

START = datetime(2026, 1, 5, tzinfo=timezone.utc)
CANDLES = "symbol string, interval string, open_time_utc timestamp, close double"


def close(a, b):
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


def hourly(spark, series):
    return spark.createDataFrame([(s, "1h", START + timedelta(hours=n), c) for s, closes in series.items() for n, c in closes], CANDLES)


def walk(draw, count):
    price, closes = 100.0, []
    for n in range(count):
        price *= 1 + draw.gauss(0, 0.01)
        closes.append((n, price))
    return closes


def daily_returns(spark, draw, symbols, days=47):
    rows = [(s, date(2026, 1, 1) + timedelta(days=n), draw.choice([None, 0.01] if s == "FLAT" else [None, draw.gauss(0, 0.1), draw.gauss(0, 0.1)]))
            for s in symbols for n in range(days)]
    return rows, spark.createDataFrame(rows, "symbol string, date date, daily_return double")


def test_portfolio_risk_equals_a_loop(spark):
    draw = random.Random(5)
    rows, daily = daily_returns(spark, draw, ["A", "B", "C", "CASH"])
    lots = [(p, s, draw.uniform(-50, 100), s == "GONE") for p in range(1, 6) for s in ("A", "A", "B", "C", "CASH", "GONE") if draw.random() < 0.7]
    lots += [(9, "CASH", 5.0, False)]
    table = spark.createDataFrame([(*lot, 1.0) for lot in lots],
                                  "portfolio_id long, symbol string, market_value double, price_missing boolean, total_nav double")
    returns = {(s, d): r for s, d, r in rows if r is not None}
    days = sorted({d for _, d in returns})
    found = {r.portfolio_id: r for r in risk.portfolio_risk(table, daily).collect()}
    assert set(found) == {lot[0] for lot in lots}
    for key, row in found.items():
        profits = sorted((sum(v * returns.get((s, d), 0.0) for p, s, v, gone in lots if p == key and s != "CASH" and not gone), d) for d in days)
        tail = math.ceil(len(days) / 20)
        want = (len(days), -profits[tail - 1][0], -sum(p for p, _ in profits[:tail]) / tail, -profits[0][0])
        assert all(close(a, b) for a, b in zip((row.days, row.value_at_risk, row.expected_shortfall, row.worst_loss), want))
        assert row.worst_date == profits[0][1]
    assert risk.portfolio_risk(table, daily.where("false")).isEmpty()


@pytest.mark.parametrize("per_block", [2, 64])
def test_correlations_over_common_dates(spark, per_block):
    draw = random.Random(6)
    rows, daily = daily_returns(spark, draw, ["A", "B", "C", "D", "E", "FLAT", "a"], 20)
    rows.append(("ONCE", date(2026, 1, 3), 0.5))
    daily = daily.unionAll(spark.createDataFrame(rows[-1:], daily.schema))
    returns = {(s, d): r for s, d, r in rows if r is not None}
    names = sorted({s for s, _ in returns})
    want = {}
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            pairs = [(r, returns[b, d]) for (s, d), r in returns.items() if s == a and (b, d) in returns]
            if len(pairs) > 1:
                x, y = np.array(pairs).T
                want[a, b] = (len(pairs), None if len(set(x)) == 1 or len(set(y)) == 1 else np.corrcoef(x, y)[0, 1])
    found = risk.return_correlations(daily, per_block).collect()
    assert len(found) == len(want) and {(r.symbol_a, r.symbol_b) for r in found} == set(want)
    assert all(r.days == want[r.symbol_a, r.symbol_b][0] and close(r.correlation, want[r.symbol_a, r.symbol_b][1]) for r in found)


def test_strategies_equal_a_loop(spark):
    draw = random.Random(7)
    series = {"A": walk(draw, 90), "B": walk(draw, 5), "ONE": walk(draw, 1)}
    series["A"][40] = (40, -1.0)       # no price: left out
    found = {(r.symbol, r.fast, r.slow): r for r in strategies.strategy_sweep(hourly(spark, series), (2, 6), (9, 20)).collect()}
    assert len(found) == 8
    for (symbol, fast, slow), row in found.items():
        closes = [c for _, c in series[symbol] if c > 0]
        held = [int(i + 1 >= slow and sum(closes[i + 1 - fast:i + 1]) / fast > sum(closes[i + 1 - slow:i + 1]) / slow * (1 + 1e-9)) for i in range(len(closes))]
        equity = peak = 1.0
        trades, worst = 0, 0.0
        for i in range(1, len(closes)):
            p, q = held[i - 1], held[i - 2] if i > 1 else 0
            equity *= 1 + p * (closes[i] / closes[i - 1] - 1) - 0.001 * abs(p - q)
            peak, trades = max(peak, equity), trades + (p != q)
            worst = min(worst, equity / peak - 1)
        assert (row.candles, row.trades) == (len(closes), trades)
        assert close(row.total_return, equity - 1) and close(row.max_drawdown, worst) and close(row.hold_return, closes[-1] / closes[0] - 1)
    assert any(r.trades for r in found.values())


def test_nearest_patterns_equal_brute_force(spark):
    usual = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")      # several batches in a task
    try:
        nearest_patterns_case(spark)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", usual)


def nearest_patterns_case(spark):
    draw = random.Random(8)
    length = 4
    series = {"A": walk(draw, 60), "B": walk(draw, 40), "GAP": [x for x in walk(draw, 40) if x[0] != 38], "FLAT": [(n, 5.0) for n in range(20)]}
    series["B"][20] = (20, None)

    def run(symbol, end, count):
        known = dict(series[symbol])
        closes = [known.get(n) for n in range(end - count + 1, end + 1)]
        return closes if all(c is not None and c > 0 for c in closes) else None

    def shape(closes):
        x = np.array(closes) - np.mean(closes)
        return x / x.std() if max(closes) > min(closes) else None

    past = []
    for symbol, closes in series.items():
        for end, _ in closes:
            both = run(symbol, end, 2 * length)
            if both and shape(both[:length]) is not None:
                past.append((symbol, end - 2 * length + 1, shape(both[:length]), both[-1] / both[length - 1] - 1))
    found = patterns.similar_patterns(hourly(spark, series), 3, length).withColumn("at", F.unix_timestamp("match_start")).collect()
    assert {r.symbol for r in found} == {"A", "B"} and len(found) == 6
    for symbol in "AB":
        asked = shape(run(symbol, series[symbol][-1][0], length))
        want = sorted((float(np.linalg.norm(asked - s)), m, n, after) for m, n, s, after in past)[:3]
        mine = sorted((r for r in found if r.symbol == symbol), key=lambda r: r.rank)
        assert [(r.match_symbol, (r.at - START.timestamp()) // 3600) for r in mine] == [(m, n) for _, m, n, _ in want]
        assert all(close(r.distance, w[0]) and close(r.following_return, w[3]) for r, w in zip(mine, want))


def test_forecaster_learns_a_turning_price_and_never_looks_ahead(spark):
    draw = random.Random(9)
    closes, swing = [], 0.0
    for n in range(1600):
        swing = -0.7 * swing + draw.gauss(0, 0.01)
        closes.append((n, (closes[-1][1] if closes else 100.0) * math.exp(swing)))
    cut = (START + timedelta(hours=1200)).strftime("%Y-%m-%d %H:%M:%S")
    candles = hourly(spark, {"A": closes, "NEW": [(n, 3.0 + n % 2) for n in range(1300, 1310)]})
    model = trained.fit(candles, cut).checkpoint()
    rows = {(r.symbol, r.open_time_utc): r for r in trained.forecast(candles, model, cut).collect()}
    assert len(rows) == 400 + 9
    assert all(0 < r.pred_close_low <= r.pred_close <= r.pred_close_high for r in rows.values())
    mine = [r for r in rows.values() if r.symbol == "A"]
    inside = sum(r.pred_close_low <= r.actual_close <= r.pred_close_high for r in mine) / len(mine)
    assert 0.7 < inside < 0.9
    assert sum(abs(r.pred_close / r.actual_close - 1) for r in mine) < 0.9 * sum(abs(r.previous_close / r.actual_close - 1) for r in mine)
    changed = hourly(spark, {"A": closes[:1400] + [(n, 2 * c) for n, c in closes[1400:]]})
    again = trained.forecast(changed, trained.fit(changed, cut), cut).where("symbol = 'A'").orderBy("open_time_utc").limit(201).collect()
    assert [r.pred_close for r in again] == [r.pred_close for r in sorted(mine, key=lambda r: r.open_time_utc)[:201]]
    with pytest.raises(ValueError, match="before the model's cut-off"):
        trained.forecast(candles, model, "2026-01-06 00:00:00")
