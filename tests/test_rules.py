"""Hand-written cases of the totals and table rules, through the jobs' operators."""

import datetime as dt

from pyspark.sql import functions as F

from tillstream import schema as S
from tillstream.operators import ordered, totals
from tillstream.session import scratch_path
from tillstream.sinks.keyed_table import SnapshotKeyedTable

RECEIVED = dt.datetime(2025, 7, 1, 12, 0, 0)


def _records(spark, rows):
    """Typed log rows from (id, category, price, quantity, total, time, received offset in s)."""
    data = [(tid, "P1", "name", cat, price, qty, total, "brand", "USD", "user1", when, "wallet",
             RECEIVED + dt.timedelta(seconds=sec)) for tid, cat, price, qty, total, when, sec in rows]
    return spark.createDataFrame(data, S.TRANSACTION_RECORD)


def test_sent_total_is_trusted(spark):
    rows = _records(spark, [("y", "home", 2.0, 3, 99.0, dt.datetime(2024, 1, 1), 0),
                            ("z", "home", 1.0, 1, 1.0, dt.datetime(2024, 1, 1), 1)])
    assert totals.sales_per_category(rows).collect()[0].total_sales == 100.0


def test_late_records_still_count_in_old_days_and_months(spark):
    rows = _records(spark, [("a", "home", 1.0, 1, 1.0, dt.datetime(2024, 3, 1), 0),
                            ("b", "home", 2.0, 1, 2.0, dt.datetime(2023, 1, 15), 10)])
    days = {r.transaction_date for r in totals.sales_per_day(rows).collect()}
    months = {(r.year, r.month) for r in totals.sales_per_month(rows).collect()}
    assert days == {dt.date(2024, 3, 1), dt.date(2023, 1, 15)} and months == {(2024, 3), (2023, 1)}


def test_calendar_edges(spark):
    times = [dt.datetime(2023, 12, 31, 23, 59, 59, 999999), dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 29, 12)]
    rows = _records(spark, [(str(i), "home", 1.0, 1, 1.0, t, i) for i, t in enumerate(times)])
    assert {r.transaction_date for r in totals.sales_per_day(rows).collect()} == {
        dt.date(2023, 12, 31), dt.date(2024, 1, 1), dt.date(2024, 2, 29)}
    assert {(r.year, r.month) for r in totals.sales_per_month(rows).collect()} == {(2023, 12), (2024, 1), (2024, 2)}


def test_calendar_keys_ignore_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        rows = _records(spark, [("a", "home", 1.0, 1, 1.0, dt.datetime(2023, 12, 31, 23, 30), 0)])
        assert totals.sales_per_day(rows).collect()[0].transaction_date == dt.date(2023, 12, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_stepwise_fold_of_sub_cent_amounts(spark):
    df = spark.createDataFrame([("c", i, 0.004) for i in range(3)], "k string, i long, x double")
    out = ordered.final_total(df, ["k"], ["i"], "x", ordered.STEPWISE, "t").collect()
    assert out[0].t == 0.01
    assert df.groupBy("k").agg(F.sum(F.floor(F.col("x") * 100 + 0.5))).collect()[0][1] == 0


def test_a_failed_write_is_retried_once(spark, monkeypatch):
    table = SnapshotKeyedTable(spark, scratch_path(spark, "flaky"), S.SALES_PER_CATEGORY_TABLE)
    table.create_if_absent()
    calls = {"n": 0}
    real = SnapshotKeyedTable._merge

    def flaky(self, rows, batch_id):
        calls["n"] += 1
        if calls["n"] == 1:
            raise IOError("lost connection")
        return real(self, rows, batch_id)

    monkeypatch.setattr(SnapshotKeyedTable, "_merge", flaky)
    table.upsert(spark.createDataFrame([("home", 15.0)], "category string, total_sales double"), batch_id=3)
    table.upsert(spark.createDataFrame([("home", 15.0)], "category string, total_sales double"), batch_id=3)
    assert calls["n"] == 2
    assert [tuple(r) for r in table.read().collect()] == [("home", 15.0)]
