"""The rounding rules of the totals, on hand-written amounts."""

import math

from pyspark.sql import functions as F

from brute_force import cent_running, stepwise
from tillstream.functions import cent_total, cents
from tillstream.operators.ordered import fold_cents, fold_stepwise

import numpy as np


def test_cents_round_ties_up(spark):
    df = spark.createDataFrame([(1.005,), (0.125,), (-0.125,)], "x double")
    got = [r[0] / 100 for r in df.select(cents("x")).collect()]
    assert got == [1.0, 0.13, -0.12]


def test_lone_record_is_not_rounded(spark):
    df = spark.createDataFrame([("a", 0.1 * 3)], "k string, x double")
    assert df.groupBy("k").agg(cent_total("x")).collect()[0][1] == 0.30000000000000004


def test_mixed_currencies_are_added(spark):
    df = spark.createDataFrame([("home", "USD", 10.0), ("home", "GBP", 5.0)], "k string, c string, x double")
    assert df.groupBy("k").agg(cent_total("x")).collect()[0][1] == 15.0


def test_running_total_cases():
    assert stepwise([10.1, 0.2, 5.0]) == [10.1, 10.3, 15.3]
    out, n, total = fold_stepwise(np.array([10.1, 0.2, 5.0]), 0, 0.0)
    assert list(out) == [10.1, 10.3, 15.3] and n == 3 and total == 15.3


def test_sub_cent_amounts_differ_between_folds():
    xs = np.array([0.004, 0.004, 0.004])
    step, _, _ = fold_stepwise(xs, 0, 0.0)
    cent, _, _, _ = fold_cents(xs, 0, 0, 0.0)
    assert step[-1] == 0.01
    assert cent[-1] == 0.0
    assert cent_running([0.004, 0.004, 0.004])[-1] == 0.0


def test_vectorized_stepwise_equals_sequential_on_ties():
    rng = np.random.default_rng(7)
    xs = np.round(rng.uniform(-50, 500, 20000), 3)
    xs[::7] = np.round(xs[::7], 2) + 0.005
    out, n, total = fold_stepwise(xs, 0, 0.0)
    ref = stepwise(list(xs))
    assert list(out) == ref and total == ref[-1] and n == len(xs)


def test_stepwise_continues_from_state():
    xs = np.array([1.005, 2.675, 0.125, 3.0])
    whole, _, _ = fold_stepwise(xs, 0, 0.0)
    head, n, t = fold_stepwise(xs[:2], 0, 0.0)
    tail, _, _ = fold_stepwise(xs[2:], n, t)
    assert list(whole) == list(head) + list(tail)
    assert math.isclose(whole[-1], stepwise(list(xs))[-1])


def test_cents_expression_matches_python(spark):
    xs = [59.970000000000006, 1242.3000000000002, -0.005, 0.0, 1e-9, 123.455]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(cents(F.col("x"))).collect()]
    assert got == [math.floor(100 * x + 0.5) for x in xs]
