"""Jobs over the topic and the consumer offsets."""

import json
import math
from collections import defaultdict

import pytest

from conftest import duck
from helpers import bag, spark_bag
from brute_force import COLUMNS, decode_value
from tillstream.plans import delivery, topic

WITH_SQL = ["duplicate_deliveries", "commit_positions", "consumer_lag"]


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_equals_sql(spark, request, which, name):
    root = request.getfixturevalue(which)
    got = spark_bag(getattr(topic, name)(spark, root))
    want = bag(duck(root).execute(getattr(topic, name.upper() + "_SQL")).fetchall())
    assert got == want


def _valid_records(spark, root):
    """(partition, offset, timestamp, row) of every valid distinct record, by the brute-force decoder."""
    seen = {}
    for r in spark.read.parquet(f"{root}/txn_messages.parquet").collect():
        seen[(r.topic, r.partition, r.offset)] = r
    out = []
    for (_, p, o), r in seen.items():
        reason, row = decode_value(bytes(r.value) if r.value is not None else None)
        if reason is None:
            out.append((p, o, r.timestamp, row))
    out.sort(key=lambda t: (t[2], t[0], t[1]))
    return out


def _fold(amounts):
    t = None
    for x in amounts:
        t = x if t is None else math.floor(100 * (t + x) + 0.5) / 100
    return t


@pytest.fixture(scope="module")
def odd_valid(spark, odd):
    return _valid_records(spark, odd)


def test_upsert_totals_equal_sequential_fold(spark, odd, odd_valid):
    by = defaultdict(list)
    for _, _, _, row in odd_valid:
        by[row["product_category"]].append(row["total_sales"])
    want = {k: _fold(v) for k, v in by.items()}
    got = {r.category: r.total_sales for r in delivery.upsert_sales_per_category(spark, odd).collect()}
    assert got == want


def test_resent_and_audit(spark, odd, odd_valid):
    by = defaultdict(list)
    for p, o, ts, row in odd_valid:
        by[row["transaction_id"]].append((ts, p, o, row))
    resent = {r.transaction_id: r for r in topic.resent_transactions(spark, odd).collect()}
    assert set(resent) == {k for k, v in by.items() if len(v) >= 2}
    for k, r in resent.items():
        last = max(by[k], key=lambda t: t[:3])[3]
        assert (r.records, r.latest_quantity, r.latest_sales) == (len(by[k]), last["product_quantity"],
                                                                  last["total_sales"])
    audit = {r.category: r for r in topic.double_count_audit(spark, odd).collect()}
    for r in audit.values():
        assert r.excess_cents == r.counted_cents - r.latest_cents


def test_index_holds_latest_document_per_id(spark, odd, odd_valid):
    latest = {}
    for p, o, ts, row in odd_valid:
        latest[row["transaction_id"]] = row
    got = {r.id: r.document for r in delivery.index_documents(spark, odd).collect()}
    assert set(got) == set(latest)
    for k, doc in got.items():
        assert decode_value(doc.encode()) == (None, latest[k])


def test_resume_without_commits_equals_decode(spark, odd):
    assert spark_bag(topic.resume_ingest(spark, odd, group="no-such-group")) == \
        spark_bag(topic.decode_transactions(spark, odd))


def test_oversize_fields_count_code_points(spark, odd, odd_valid):
    want = set()
    for p, o, ts, row in odd_valid:
        for c in ("product_id", "product_name", "product_category", "product_brand", "currency", "customer_id",
                  "payment_method", "transaction_id"):
            if isinstance(row[c], str) and len(row[c]) > 255:
                want.add((p, o, c, len(row[c])))
    got = {(r.partition, r.offset, r.column_name, r.length) for r in topic.oversize_fields(spark, odd).collect()}
    assert got == want


def test_rejects_per_hour_shares(spark, odd):
    sums = defaultdict(float)
    for r in topic.rejects_per_hour(spark, odd).collect():
        sums[r.hour] += r.share
    assert all(math.isclose(v, 1.0) for v in sums.values())
    assert json.dumps(sorted({r.reason for r in topic.rejects_per_hour(spark, odd).collect()})) != "[]"


def _cents(x):
    return math.floor(100 * x + 0.5)


def test_late_arrivals_brute_force(spark, odd, odd_valid):
    import datetime as dt

    want = defaultdict(lambda: [0, 0, None])
    for p, o, ts, row in odd_valid:
        broker = ts.astimezone(dt.timezone.utc) if ts.tzinfo else ts
        broker = broker.replace(tzinfo=None)
        delay = (broker - row["transaction_date"]).total_seconds()
        w = want[broker.date()]
        w[0] += 1
        w[1] += delay > 3600
        w[2] = delay if w[2] is None else max(w[2], delay)
    got = {r.broker_date: [r.records, r.late_records, r.max_delay_seconds]
           for r in topic.late_arrivals_per_day(spark, odd).collect()}
    assert got.keys() == want.keys()
    for k, (n, late, worst) in want.items():
        assert got[k][:2] == [n, late] and math.isclose(got[k][2], worst, abs_tol=1e-6)


def test_rejects_per_hour_brute_force(spark, odd):
    import datetime as dt

    seen = {}
    for r in spark.read.parquet(f"{odd}/txn_messages.parquet").collect():
        seen[(r.topic, r.partition, r.offset)] = r
    want = defaultdict(int)
    for r in seen.values():
        reason, _ = decode_value(bytes(r.value) if r.value is not None else None)
        ts = r.timestamp.astimezone(dt.timezone.utc).replace(tzinfo=None) if r.timestamp.tzinfo else r.timestamp
        want[(ts.replace(minute=0, second=0, microsecond=0), reason or "valid")] += 1
    got = {}
    for r in topic.rejects_per_hour(spark, odd).collect():
        hour = r.hour.astimezone(dt.timezone.utc).replace(tzinfo=None) if r.hour.tzinfo else r.hour
        got[(hour, r.reason)] = r.records
    assert got == dict(want)


def test_double_count_audit_brute_force(spark, odd, odd_valid):
    counted, latest = defaultdict(int), {}
    for p, o, ts, row in odd_valid:
        counted[row["product_category"]] += _cents(row["total_sales"])
        latest[row["transaction_id"]] = row
    latest_cents = defaultdict(int)
    for row in latest.values():
        latest_cents[row["product_category"]] += _cents(row["total_sales"])
    got = {r.category: (r.counted_cents, r.latest_cents, r.excess_cents)
           for r in topic.double_count_audit(spark, odd).collect()}
    cats = set(counted) | set(latest_cents)
    assert got == {c: (counted[c], latest_cents[c], counted[c] - latest_cents[c]) for c in cats}
