"""Distributed ordered folds against sequential folds, over many partition layouts."""

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from brute_force import cent_running, stepwise
from tillstream.operators import ordered


def _rows(seed, n, keys, sub_cent):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        k = rnd.choice(keys)
        x = round(rnd.uniform(-20, 300), 3 if sub_cent else 2)
        if sub_cent and rnd.random() < 0.2:
            x = round(x, 2) + 0.005
        rows.append((k, i, x))
    return rows


def _sequential(rows, fold):
    by = {}
    for k, i, x in sorted(rows, key=lambda r: (r[0], r[1])):
        by.setdefault(k, []).append((i, x))
    out = {}
    for k, items in by.items():
        vals = fold([x for _, x in items])
        for (i, _), v in zip(items, vals):
            out[(k, i)] = v
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(0, 10_000), parts=st.integers(1, 13), sub_cent=st.booleans())
def test_running_cents_any_partitioning(spark, seed, parts, sub_cent):
    rows = _rows(seed, 400, ["big", "big", "big", "b", "c"], sub_cent)
    df = spark.createDataFrame(rows, "k string, i long, x double")
    got = {(r.k, r.i): r.running for r in ordered.running_total(df, ["k"], ["i"], "x", ordered.CENTS, "running",
                                                                 num_partitions=parts).collect()}
    assert got == _sequential(rows, cent_running)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(0, 10_000), parts=st.integers(1, 13), sub_cent=st.booleans())
def test_stepwise_totals_any_partitioning(spark, seed, parts, sub_cent):
    rows = _rows(seed, 400, ["big", "big", "big", "b", "c", "d"], sub_cent)
    df = spark.createDataFrame(rows, "k string, i long, x double")
    got = {r.k: r.t for r in ordered.final_total(df, ["k"], ["i"], "x", ordered.STEPWISE, "t",
                                                 num_partitions=parts).collect()}
    ref = _sequential(rows, stepwise)
    last = {}
    for (k, i), v in sorted(ref.items()):
        last[k] = v
    assert got == last


def test_stepwise_running_rows_one_hot_key(spark):
    rows = _rows(3, 3000, ["hot"], True)
    df = spark.createDataFrame(rows, "k string, i long, x double")
    got = {(r.k, r.i): r.running for r in ordered.running_total(df, ["k"], ["i"], "x", ordered.STEPWISE,
                                                                 "running", num_partitions=16).collect()}
    assert got == _sequential(rows, stepwise)


def test_composite_keys_and_single_rows(spark):
    rows = [(2024, 1, 0, 0.1 * 3), (2024, 1, 1, 1.0), (2024, 2, 0, 0.30000000000000004), (2023, 12, 5, 9.999)]
    df = spark.createDataFrame(rows, "y int, m int, i long, x double")
    got = sorted(tuple(r) for r in ordered.final_total(df, ["y", "m"], ["i"], "x", ordered.STEPWISE, "t",
                                                       num_partitions=3).collect())
    assert got == [(2023, 12, 9.999), (2024, 1, 1.3), (2024, 2, 0.30000000000000004)]


@pytest.mark.parametrize("parts", [4, 32])
def test_half_cents_need_few_passes_on_any_number_of_partitions(spark, monkeypatch, parts):
    rnd = random.Random(11)
    rows = [("hot", i, rnd.randint(-2000, 30000) / 100 + (0.005 if rnd.random() < 0.3 else 0)) for i in range(20_000)]
    passes, check = [], ordered._check
    monkeypatch.setattr(ordered, "_check", lambda *a: passes.append(1) or check(*a))
    df = spark.createDataFrame(rows, "k string, i long, x double")
    got = ordered.final_total(df, ["k"], ["i"], "x", ordered.STEPWISE, "t", num_partitions=parts).collect()
    assert [r.t for r in got] == [stepwise([x for _, _, x in rows])[-1]]
    assert 1 <= len(passes) <= 2
