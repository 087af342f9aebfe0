import datetime as dt
import math
import random

from pyspark.sql import functions as F

from candlelake.functions.order_stats import kth_smallest, rank_within
from candlelake.operators import backtest, forecast
from candlelake.operators.series import series_positions
from candlelake.plans import routing

PATH_DDL = ("run_id long, run_kind string, mode string, symbol string, interval string, lookback int, "
            "temperature double, generated_at timestamp, anchor_time timestamp, sample int, step int, "
            "forecast_time timestamp, pred_open double, pred_high double, pred_low double, pred_close double, "
            "pred_volume double")
T0 = dt.datetime(2025, 1, 1)


def _paths(spark, closes_by_step, interval="1h", kind="live", run_id=1, repeat_first=False):
    rows = []
    for step, closes in closes_by_step.items():
        for sample, c in enumerate(closes):
            rows.append((run_id, kind, "sampled", "BTCUSDT", interval, 256, 0.6, T0, T0, sample, step,
                         T0 + dt.timedelta(hours=step), c, c, c, c, 1.0))
    if repeat_first:
        rows.append(rows[0])
    return spark.createDataFrame(rows, PATH_DDL)


def test_band_from_constant_paths(spark):
    paths = _paths(spark, {1: [100.0, 101.0, 102.0, 103.0, 104.0]}, repeat_first=True)
    raw = forecast.forecast_band(paths, widen=False).collect()[0]
    assert raw.pred_close == 102.0
    assert math.isclose(raw.pred_close_low, 100.4) and math.isclose(raw.pred_close_high, 103.6)
    scaled = forecast.forecast_band(paths, widen=False).select(
        (F.col("pred_close") - 5 * (F.col("pred_close") - F.col("q_low"))).alias("lo"),
        (F.col("pred_close") + 5 * (F.col("q_high") - F.col("pred_close"))).alias("hi")).collect()[0]
    assert math.isclose(scaled.lo, 94.0) and math.isclose(scaled.hi, 110.0)
    med = forecast.forecast_median(paths).collect()[0]
    assert med.med_close == 102.0 and med.n_samples == 5


def test_single_sample_band_equals_centre(spark):
    row = forecast.forecast_band(_paths(spark, {1: [50.0]})).collect()[0]
    assert row.pred_close == row.pred_close_low == row.pred_close_high == 50.0


def test_nan_prediction_is_missing(spark):
    med = forecast.forecast_median(_paths(spark, {1: [1.0, 2.0, float("nan")]})).collect()[0]
    assert med.med_close == 1.5


def _series(spark, n, interval="1h", symbol="BTCUSDT"):
    step = dt.timedelta(hours=1) if interval == "1h" else dt.timedelta(days=1)
    rows = [(symbol, interval, T0 + i * step, 100.0 + i) for i in range(n)]
    return spark.createDataFrame(rows, "symbol string, interval string, open_time_utc timestamp, close double") \
        .select("*", *[F.col("close").alias(c) for c in ("open", "high", "low")], F.lit(1.0).alias("volume"))


def _anchors(spark, n, lookback, interval="1h", n_anchors=96):
    return sorted(r.anchor_idx for r in backtest.select_anchors(
        _series(spark, n, interval), lookback=lookback, n_anchors=n_anchors).collect())


def test_anchor_selection_rules(spark):
    many = _anchors(spark, 1000, 256)
    assert len(many) == 96 and len(set(many)) == 96 and min(many) >= 256 and max(many) <= 976
    assert _anchors(spark, 272, 256, interval="1d") == [256, 257, 258]  # 1d horizon 14: span 2
    assert _anchors(spark, 260, 256, interval="1d") == []                # span below zero
    assert _anchors(spark, 9, 2, n_anchors=3) == []                      # 1h horizon 24 exceeds 9 bars


def test_anchor_rounding_half_even(spark):
    positions = series_positions(_series(spark, 9))
    # Nine bars, lookback 2, horizon 2, three anchors: 2 + 5 * i / 2 gives 2, 4.5 and 7, and 4.5
    # rounds to the even 4. Horizon 2 is not a served interval's, so the rule is applied directly.
    sizes = positions.select("symbol", "interval", "n").distinct()
    span = F.col("n") - F.lit(2) - F.lit(2)
    idx = F.array_distinct(F.transform(F.sequence(F.lit(0), F.lit(2)),
                                       lambda i: F.bround(F.lit(2) + span * i / F.lit(2.0), 0).cast("int")))
    assert sizes.select(idx.alias("a")).collect()[0].a == [2, 4, 7]


def test_history_excludes_anchor_bar(spark):
    candles = _series(spark, 300)
    pos = series_positions(candles)
    anchors = backtest.select_anchors(candles, lookback=256, n_anchors=2, positions=pos)
    hist = backtest.anchor_history(anchors, pos, 256)
    check = hist.groupBy("anchor_idx").agg(F.count(F.lit(1)).alias("n"), F.max("close").alias("last"),
                                           F.min("ctx_pos").alias("lo"), F.max("ctx_pos").alias("hi")).collect()
    for r in check:
        assert r.n == 256 and r.lo == 0 and r.hi == 255
        assert r.last == 100.0 + r.anchor_idx - 1


def test_anchor_metrics_by_hand(spark):
    candles = _series(spark, 5)
    pos = series_positions(candles).withColumn("close", F.when(F.col("pos") == 0, 100.0).otherwise(F.col("close")))
    steps = spark.createDataFrame(
        [(1, "BTCUSDT", "1h", T0, 1, T0, 101.0, 100.0, 103.0, 0.0, 0.0, 101.0),
         (1, "BTCUSDT", "1h", T0, 2, T0, 102.0, 100.0, 101.5, 0.0, 0.0, 104.0)],
        "run_id long, symbol string, interval string, anchor_time timestamp, step int, forecast_time timestamp, "
        "pred double, lo double, hi double, q_low double, q_high double, actual double")
    row = backtest.anchor_metrics(None, pos, steps=steps).collect()[0]
    assert row.dir is True and math.isclose(row.mape, 1 / 104) and row.coverage == 0.5
    curve = {r.step: r.mae_pct for r in backtest.horizon_curve(None, pos, steps=steps).collect()}
    assert curve[1] == 0.0


def test_kth_smallest_matches_sorting(spark):
    rng = random.Random(3)
    rows = [(g, float(rng.randint(0, 50))) for g in ("a", "b") for _ in range(rng.randint(50, 400))]
    rows += [("c", 1.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    counts = {}
    for g, _ in rows:
        counts[g] = counts.get(g, 0) + 1
    ranks = spark.createDataFrame([(g, max(1, math.ceil(0.8 * n - 1e-9))) for g, n in counts.items()] + [("d", 1)],
                                  "g string, rank long")
    got = {r.g: r.kth for r in kth_smallest(df, ["g"], "v", ranks).collect()}
    for g, n in counts.items():
        values = sorted(v for k, v in rows if k == g)
        assert got[g] == values[max(1, math.ceil(0.8 * n - 1e-9)) - 1]
    assert got["d"] is None


def test_rank_within_matches_sorting(spark):
    from pyspark.sql import functions as F
    rng = random.Random(5)
    # One hot group with a third of the rows, a null group, null and tied values.
    rows = []
    for i in range(3000):
        g = "hot" if i % 3 == 0 else (None if i % 29 == 0 else f"g{i % 40}")
        v = None if i % 13 == 0 else float(rng.randint(0, 20))
        rows.append((i, g, v))
    df = spark.createDataFrame(rows, "id long, g string, v double").repartition(7)
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = {r.id: r.rank for r in rank_within(df, ["g"], order).collect()}
    assert len(got) == len(rows)
    groups = {}
    for i, g, v in rows:
        groups.setdefault(g, []).append((i, v))
    for members in groups.values():
        members.sort(key=lambda m: (m[1] is None, -(m[1] or 0.0), m[0]))
        for pos, (i, _) in enumerate(members, start=1):
            assert got[i] == pos


def test_question_routing_cases(spark):
    # Questions made up for the test.
    qs = spark.createDataFrame([(1, "What changed in portfolio NAV?"), (2, "market"), (3, "hello"), (4, None)],
                               "question_id long, text string")
    out = {r.question_id: (r.route, r.score) for r in routing.route_questions(qs).collect()}
    assert out[1] == ("nav_change", 3)
    assert out[2] == ("recent_averages", 1)
    assert out[3] == (None, 0) and out[4] == (None, 0)
