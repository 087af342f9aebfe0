"""Simulated trades, break incidents, backfill requests and portfolio values against plain loops over made-up rows."""

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from candlelake.operators import backfill, candles, feeds, forecast, portfolio, quality, simulation
from candlelake.plans import jobs
from candlelake.sources.tables import read_table

START = datetime(2026, 1, 5, tzinfo=timezone.utc)


def close(a, b):
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


def test_trades_never_overlap(spark):
    draw = random.Random(1)
    steps = []
    for run, count in ((1, 150), (2, 1), (3, 40)):
        for hour in sorted(draw.sample(range(3000), count)):
            entry = START + timedelta(hours=hour)
            steps.append((run, "AUSDT", "1h", entry, 24, entry + timedelta(hours=draw.choice([24, 24, 30, 900 if run == 3 else 48])),
                          draw.choice([0.0, 10.0, 10.0, 11.0]), draw.choice([9.0, 10.0, 12.0]), draw.choice([8.0, 25.0, 10.5])))
    steps += [(4, "AUSDT", "1h", START, 23, START, 1.0, 2.0, 3.0)]      # its last step is not scored
    table = spark.createDataFrame(steps, "run_id long, symbol string, interval string, anchor_time timestamp, step int, "
                                         "actual_time timestamp, anchor_close double, pred double, actual double")
    want = []
    for run in (1, 2, 3):
        free, number, equity = START, 0, 1.0
        for _, _, _, entry, _, leave, opened, pred, actual in (s for s in steps if s[0] == run):
            if entry >= free and opened > 0 and pred != opened:
                side = 1 if pred > opened else -1
                gain = side * (actual / opened - 1) - 0.002
                free, number, equity = leave, number + 1, equity * (1 + gain)
                want.append((run, number, entry.replace(tzinfo=None), side, gain, equity))
    found = sorted((r.run_id, r.trade_no, r.entry_time, r.side, r.net_return, r.equity)
                   for r in simulation.forecast_trades(table).withColumn("entry_time", F.to_timestamp_ntz(F.date_format("entry_time", "yyyy-MM-dd HH:mm:ss"))).collect())
    assert [f[:4] for f in found] == [w[:4] for w in want]
    assert all(close(f[4], w[4]) and close(f[5], w[5]) for f, w in zip(found, want))


def test_open_incidents_are_the_breaks_of_silver(spark, odd):
    deliveries = candles.conform_klines(candles.bronze_scan(read_table(spark, odd, "kline_envelopes")))
    opened = quality.break_history(deliveries).where("is_open").select("symbol", "interval", "open_time_utc", "check_name", "field", "severity")
    breaks = quality.row_breaks(candles.latest_candles(deliveries), None).select(
        "symbol", "interval", F.col("event_time_utc").alias("open_time_utc"), "check_name", "field", "severity")
    assert opened.count() > 0
    assert opened.exceptAll(breaks).isEmpty() and breaks.exceptAll(opened).isEmpty()


def test_incidents_are_runs_of_failing_versions(spark):
    volumes = [None, -1.0, -2.0, 3.0, -4.0, None]
    rows = [("A", "1h", START, 1.0, 2.0, 1.0, 2.0, v, None if i == 0 else START + timedelta(hours=i), None, f"p{i}", 0)
            for i, v in enumerate(volumes)]
    table = spark.createDataFrame(rows, "symbol string, interval string, open_time_utc timestamp, open double, high double, low double, "
                                        "close double, volume double, ingestion_time_utc timestamp, response_id long, landed_path string, pos int")
    hour = lambda t: None if t is None else round((t.replace(tzinfo=timezone.utc) - START).total_seconds() / 3600)
    found = {(r.check_name, r.field, r.first_version, r.last_version, hour(r.opened_at), hour(r.resolved_at), r.is_open)
             for r in quality.break_history(table).collect()}
    assert found == {("null_ohlcv", "volume", 1, 1, None, 1, False), ("null_ohlcv", "volume", 6, 6, 5, None, True),
                     ("negative_volume", None, 2, 3, 1, 3, False), ("negative_volume", None, 5, 5, 4, 5, False)}


def test_requests_cover_each_missing_bar_once(spark, monkeypatch):
    monkeypatch.setattr(backfill, "STRETCH", 7)
    draw = random.Random(2)
    minute = lambda n: START + timedelta(minutes=n)
    present = {("A", "1m", n) for n in draw.sample(range(-5, 130), 60)} | {("B", "5m", 5 * n) for n in range(0, 24)} | {("D", "1m", 3)}
    rows = [(s, i, minute(n)) for s, i, n in present] + [("A", "1m", minute(50) + timedelta(seconds=7))]
    table = spark.createDataFrame(rows, "symbol string, interval string, open_time_utc timestamp")
    listed = spark.createDataFrame([("A", "TRADING", minute(-9)), ("B", "TRADING", minute(11)), ("C", "TRADING", minute(100) + timedelta(seconds=1)),
                                    ("D", "HALTED", minute(0)), ("E", "TRADING", minute(500))], "symbol string, status string, listed_at timestamp")
    plan = backfill.backfill_plan(table, listed, end="2026-01-05 02:00:00", intervals={"1m": 60, "5m": 300}, bars_per_request=10)
    wanted = {(s, i, n) for s, first in (("A", 0), ("B", 11), ("C", 101)) for i, width in (("1m", 1), ("5m", 5))
              for n in range(120) if n >= first and n % width == 0}
    covered = []
    for r in plan.withColumn("a", F.unix_timestamp("start_time")).withColumn("b", F.unix_timestamp("end_time")).collect():
        width = {"1m": 1, "5m": 5}[r.interval]
        first, last = (int(x - START.timestamp()) // 60 for x in (r.a, r.b))
        bars = [(r.symbol, r.interval, n) for n in range(first, last + 1, width)]
        assert len(bars) == r.bars <= 10
        covered += bars
    assert len(covered) == len(set(covered)) and set(covered) == wanted - present


def test_nav_history_equals_a_loop_over_days(spark):
    draw = random.Random(3)
    day = lambda n: date(2026, 1, 1) + timedelta(days=n)
    days = [n for n in range(40) if n % 7 != 3]
    closes = {(s, n): draw.choice([None, draw.uniform(1, 9)]) for s in "ABC" for n in days if draw.random() < 0.7}
    closes |= {("Z", n): 1.0 for n in days}
    held = [(i, draw.choice([1, 1, 2]), draw.choice(["A", "A", "B", "C", "CASH", "none"]), draw.uniform(-1, 5), day(draw.randrange(-5, 45)))
            for i in range(60)] + [(99, 3, "B", 1.0, day(44))]
    want = {}
    price = defaultdict(dict)       # latest close per day
    for at, n in enumerate(days):
        price[n] = dict(price[days[at - 1]]) if at else {}
        price[n].update({s: c for (s, d), c in closes.items() if d == n and c is not None})
        for key in (1, 2, 3):
            mine = [p for p in held if p[1] == key and p[4] <= day(n)]
            if mine:
                before = days[at - 1] if at else None
                gain = sum(q * (price[n][s] - price[before][s]) for _, _, s, q, d in mine
                           if at and d <= day(before) and s in price[before])
                first = not any(at and p[4] <= day(before) for p in mine)
                want[key, day(n)] = (len(mine), sum(s != "CASH" and s not in price[n] for _, _, s, _, _ in mine),
                                     sum(q * price[n].get(s, 1.0) for _, _, s, q, _ in mine), None if first else gain)
    positions = spark.createDataFrame(held, "position_id long, portfolio_id long, symbol string, quantity double, entry_date date")
    daily = spark.createDataFrame([(s, day(n), c) for (s, n), c in closes.items()], "symbol string, date date, close double")
    found = {(r.portfolio_id, r.date): (r.positions, r.unpriced, r.nav, r.daily_pnl) for r in portfolio.nav_history(positions, daily).collect()}
    assert set(found) == set(want)
    assert all(f[:2] == want[k][:2] and close(f[2], want[k][2]) and close(f[3], want[k][3]) for k, f in found.items())


def test_reconciliation_counts_both_feeds(spark):
    bars = "symbol string, interval string, open_time_utc timestamp, close double"
    at = lambda n: START + timedelta(hours=n)
    ours = spark.createDataFrame([("A", "1h", at(0), 10.0), ("A", "1h", at(1), 0.0), ("A", "1h", at(2), -4.0), ("A", "1h", at(3), None), ("B", "1h", at(0), 1.0)], bars)
    theirs = spark.createDataFrame([("A", "1h", at(0), 11.0), ("A", "1h", at(1), 1.0), ("A", "1h", at(2), -5.0), ("A", "1h", at(3), 1.0), ("A", "1h", at(9), 1.0),
                                    ("C", "1h", at(0), 1.0)], bars)
    found = {tuple(r) for r in feeds.feed_reconciliation(ours, theirs).collect()}
    assert found == {("A", "1h", 4, 5, 4, 2, 0.175, 0.25), ("B", "1h", 1, 0, 0, 0, None, None), ("C", "1h", 0, 1, 0, 0, None, None)}


def test_context_features_by_hand(spark):
    rows = [("A", "1h", 0, START, 1.0, 2.0, 0.0, 1.0, 10.0), ("A", "1h", 1, START, 3.0, 4.0, 2.0, 3.0, 10.0),
            ("B", "1h", 0, START, 1.0, 2.0, 0.0, 1.0, 10.0), ("B", "1h", 1, START, 3.0, None, 2.0, 3.0, 10.0)]
    context = spark.createDataFrame(rows, "symbol string, interval string, pos int, open_time_utc timestamp, open double, high double, "
                                          "low double, close double, volume double")
    amounts = {(r.symbol, r.pos): (r.amount, r.valid) for r in forecast.amount_feature(context).collect()}
    assert amounts == {("A", 0): (10.0, True), ("A", 1): (30.0, True), ("B", 0): (10.0, False), ("B", 1): (None, False)}
    scores = {r.pos: r for r in forecast.context_zscore(context).collect()}
    assert set(scores) == {0, 1}
    assert scores[0].z_open == -1 / (1 + 1e-5) and scores[1].z_amount == 10 / (10 + 1e-5) and scores[0].z_volume == 0.0


def test_stale_alerts_need_only_the_stale_check(spark, sf001):
    silver, later = jobs.build_silver(spark, sf001), "2026-06-01 00:00:00"
    alone = quality.stale_alerts(quality.stale_breaks(silver, later)).collect()
    assert alone and alone == quality.stale_alerts(quality.quality_suite(silver, read_table(spark, sf001, "instruments"), later)).collect()
