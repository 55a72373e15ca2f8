import math
import random

import numpy as np
from pyspark.sql import functions as F

from loglens.functions.measures import mean_half_up, p99_approx, rate_half_up
from loglens.operators.quantiles import exact_percentile
from loglens.operators.windows import error_spike_filter


def _rate(spark, errors, events):
    df = spark.createDataFrame([(errors, events)], "e long, n long")
    return df.select(rate_half_up("e", "n")).first()[0]


def test_rates_round_half_up_on_exact_decimals(spark):
    assert _rate(spark, 1, 32) == 0.0313
    assert _rate(spark, 5999, 20000) == 0.3
    assert _rate(spark, 599, 2000) == 0.2995
    assert _rate(spark, 3, 10) == 0.3
    assert _rate(spark, 1, 0) is None


def test_threshold_compares_the_rounded_rate(spark):
    df = spark.createDataFrame([(0.3,), (0.2995,), (1.0,)], "error_rate double")
    assert sorted(r[0] for r in error_spike_filter(df).collect()) == [0.3, 1.0]


def test_mean_is_exact_then_half_up(spark):
    df = spark.createDataFrame([(0.005,), (0.0,), (None,)], "x double")
    assert df.agg(mean_half_up("x")).first()[0] == 0.0  # 0.0025 -> 0.00
    df = spark.createDataFrame([(1.01,), (1.02,)], "x double")
    assert df.agg(mean_half_up("x")).first()[0] == 1.02  # 1.015 -> 1.02
    for value, mean in ((1.0049999, 1.0), (1.004999999999, 1.0), (0.015, 0.02), (123456789.995, 123456790.0)):
        df = spark.createDataFrame([(value,)], "x double")
        assert df.agg(mean_half_up("x")).first()[0] == mean
    df = spark.createDataFrame([(None,)], "x double")
    assert df.agg(mean_half_up("x")).first()[0] is None


def test_mean_leaves_no_latency_out_and_never_wraps(spark):
    df = spark.createDataFrame([("a", 1e19), ("a", 10.0), ("b", 5e17), ("b", 5e17)], "g string, x double")
    got = {r["g"]: r["m"] for r in df.groupBy("g").agg(mean_half_up("x").alias("m")).collect()}
    assert got == {"a": 5e18, "b": 5e17}


def _interpolated(values, q=0.99):
    v = sorted(values)
    pos = q * (len(v) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return v[lo] + (pos - lo) * (v[hi] - v[lo])


def test_exact_percentile_matches_brute_force_with_a_hot_group(spark):
    rng = random.Random(7)
    rows = []
    # One hot group with a third of the rows, many small groups, nulls and repeats.
    for i in range(3000):
        rows.append(("hot", round(rng.uniform(1, 500), 2)))
    for g in range(200):
        for _ in range(rng.randint(1, 30)):
            rows.append((f"g{g}", float(rng.choice([5, 10, 10, 20, 1e9]))))
    rows += [("hot", None), (None, 3.0), (None, 4.0), ("only-null", None)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(7)
    got = {r["k"]: r["p"] for r in exact_percentile(df, ["k"], "v", 0.99, "p").collect()}
    groups = {}
    for k, v in rows:
        if v is not None:
            groups.setdefault(k, []).append(v)
    assert set(got) == set(groups)
    for k, vals in groups.items():
        assert math.isclose(got[k], _interpolated(vals), rel_tol=1e-12), k


def test_exact_percentile_of_whole_table(spark):
    values = [float(v) for v in range(1, 11)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = exact_percentile(df, [], "v", 0.99, "p").first()["p"]
    assert math.isclose(got, 9.91)


def test_sketch_percentile_is_an_observed_value_within_rank_bound(spark):
    rng = np.random.default_rng(3)
    values = np.round(rng.lognormal(4, 1, 50_000), 2)
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    got = df.agg(p99_approx("v")).first()[0]
    ranked = np.sort(values)
    m = len(ranked)
    target = math.ceil(0.99 * m)
    slack = math.ceil(m / 10000)
    lo, hi = ranked[target - 1 - slack], ranked[min(m - 1, target - 1 + slack)]
    assert lo <= got <= hi
    assert got in set(values.tolist())


def test_rate_and_mean_match_decimal_arithmetic_on_random_inputs(spark):
    from decimal import ROUND_HALF_UP, Decimal

    rng = random.Random(31)
    pairs = [(rng.randint(0, n), n) for n in
             [rng.randint(1, 50) for _ in range(200)] + [rng.randint(10 ** 9, 10 ** 15) for _ in range(200)]]
    pairs += [(5999, 20000), (1, 32), (6, 217), (1, 8), (3, 8)]
    df = spark.createDataFrame(pairs, "e long, n long")
    got = [r[0] for r in df.select(rate_half_up("e", "n")).collect()]
    want = [float((Decimal(e) / Decimal(n)).quantize(Decimal("0.0001"), ROUND_HALF_UP))
            for e, n in pairs]
    assert got == want

    groups = []
    for g in range(150):
        values = [round(rng.uniform(0, 3000), 2) for _ in range(rng.randint(1, 9))]
        if g % 10 == 0:
            values = [0.005, 0.015, 0.025][: rng.randint(1, 3)]  # exact half-cent means
        groups += [(g, v) for v in values]
    df = spark.createDataFrame(groups, "g int, x double")
    got = {r["g"]: r["m"] for r in df.groupBy("g").agg(mean_half_up("x").alias("m")).collect()}
    for g in {g for g, _ in groups}:
        xs = [Decimal(repr(x)) for gg, x in groups if gg == g]
        want = float((sum(xs) / len(xs)).quantize(Decimal("0.01"), ROUND_HALF_UP))
        assert got[g] == want, g
