"""Jobs over the typed transaction log against their SQL statements in DuckDB."""

import math

import pytest

from conftest import duck
from tillstream.plans import ledger

WITH_SQL = sorted(n[:-4].lower() for n in dir(ledger) if n.endswith("_SQL") and not n.startswith("_"))


def test_distinct_customers_estimate_within_five_percent(spark, sf001):
    exact = {r[0]: r[1] for r in ledger.distinct_customers_per_day(spark, sf001).collect() if r[1] > 0}
    est = {r[0]: r[1] for r in ledger.distinct_customers_per_day_approx(spark, sf001).collect()}
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


def test_quantiles_are_values_within_rank_bound(spark, sf001):
    rows = duck(sf001).execute(
        "SELECT product_category, total_sales FROM (SELECT DISTINCT * FROM txn_records) "
        "WHERE product_category IS NOT NULL").fetchall()
    by = {}
    for c, x in rows:
        by.setdefault(c, []).append(x)
    for r in ledger.order_value_quantiles(spark, sf001).collect():
        xs = sorted(by[r.category])
        n = len(xs)
        assert r.transactions == n
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - math.ceil(p * n)) for k in ranks) <= 0.01 * n


def test_running_sales_last_row_equals_category_total(spark, sf001):
    totals = {r.category: r.total_sales for r in ledger.sales_per_category(spark, sf001).collect()}
    last = {}
    for r in ledger.running_sales(spark, sf001).orderBy("category", "received_at", "transaction_id",
                                                       "total_sales").collect():
        last[r.category] = r.running_sales
    assert last.keys() == totals.keys()
    for k in totals:
        assert math.isclose(last[k], totals[k], rel_tol=0, abs_tol=1e-6)


def test_shares_of_a_month_add_up_to_one(spark, sf001):
    sums = {}
    for r in ledger.payment_mix_per_month(spark, sf001).collect():
        sums[(r.year, r.month)] = sums.get((r.year, r.month), 0) + r.share
    assert all(math.isclose(v, 1.0) for v in sums.values())
