"""Decoding and encoding of transaction messages."""

import json

import pytest
from pyspark.sql import functions as F

from helpers import bag, spark_bag
from brute_force import COLUMNS, KEYS, decode_value
from tillstream import schema as S
from tillstream.operators import messages
from tillstream.plans import topic

# A made-up, well-formed message used as the base of the cases below.
GOOD = {
    "transactionId": "00000000-0000-4000-8000-000000000001", "productId": "product3", "productName": "watch",
    "productCategory": "sports", "productPrice": 19.99, "productQuantity": 3, "totalSales": 59.97,
    "productBrand": "sony", "currency": "GBP", "customerId": "user17",
    "transactionDate": "2024-01-31T23:59:59.123456", "paymentMethod": "debit_card",
}


def _with(**changes):
    d = dict(GOOD)
    for k, v in changes.items():
        if v is ...:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


CASES = [
    ("good", json.dumps(GOOD), None),
    ("tombstone", None, "tombstone"),
    ("cut off", json.dumps(GOOD)[:60], "malformed"),
    ("nan literal", json.dumps(GOOD).replace("59.97", "NaN"), "malformed"),
    ("trailing text", json.dumps(GOOD) + " extra", "malformed"),
    ("array", "[" + json.dumps(GOOD) + "]", "malformed"),
    ("single quotes", json.dumps(GOOD).replace('"', "'"), "malformed"),
    ("extra key", _with(couponCode="SAVE5"), "unknown_key"),
    ("pascal case", json.dumps({("TransactionId" if k == "transactionId" else k): v for k, v in GOOD.items()}),
     "unknown_key"),
    ("null id", _with(transactionId=None), "bad_id"),
    ("no id", _with(transactionId=...), "bad_id"),
    ("short id", _with(transactionId="TX-1234"), "bad_id"),
    ("no category", _with(productCategory=...), "missing_field"),
    ("null date", _with(transactionDate=None), "missing_field"),
    ("zone offset", _with(transactionDate="2024-01-31T23:59:59-05:00"), "bad_date"),
    ("zulu", _with(transactionDate="2024-01-31T23:59:59Z"), "bad_date"),
    ("space separator", _with(transactionDate="2024-01-31 23:59:59"), "bad_date"),
    ("no such day", _with(transactionDate="2023-02-29T10:00:00"), "bad_date"),
    ("price text", _with(productPrice="tbd"), "bad_number"),
    ("quantity too big", _with(productQuantity=3_000_000_000), "bad_number"),
    ("boolean total", _with(totalSales=True), "bad_number"),
    ("number as text", _with(productPrice="19.99", productQuantity="3"), None),
    ("fractional quantity", _with(productQuantity=3.7), None),
    ("negative fraction", _with(productQuantity=-2.5), None),
    ("missing total", _with(totalSales=...), None),
    ("null price", _with(productPrice=None), None),
    ("upper-case id", _with(transactionId="ABCDEF00-0000-4000-8000-00000000000A"), None),
    ("no seconds", _with(transactionDate="2024-03-10T02:30"), None),
    ("nanoseconds", _with(transactionDate="2024-03-10T02:30:00.123456789"), None),
    ("unicode and spaces", _with(productName=" Crème\\u00e9 ", productCategory="Home & Kitchen "), None),
    ("escaped unicode", json.dumps(GOOD).replace('"watch"', '"\\u8d85\\u8f7b"'), None),
    ("spacing", json.dumps(GOOD, indent=2), None),
]


def _records(spark, values):
    rows = [("shop.orders.v1", 0, i, None, None, v.encode() if v is not None else None)
            for i, (_, v, _) in enumerate(values)]
    return spark.createDataFrame(rows, S.TOPIC_RECORD).withColumn("timestamp", F.current_timestamp())


def test_reasons_of_hand_written_cases(spark):
    out = messages.classify(_records(spark, CASES)).select("offset", "reason").collect()
    got = {r.offset: r.reason for r in out}
    for i, (name, _, reason) in enumerate(CASES):
        assert got[i] == reason, name


def test_decoded_values_match_brute_force(spark):
    dec = messages.decoded(messages.classify(_records(spark, CASES))).collect()
    got = {r.offset: r.asDict() for r in dec}
    for i, (name, value, reason) in enumerate(CASES):
        ref_reason, ref_row = decode_value(value.encode() if value is not None else None)
        assert ref_reason == reason, name
        if reason is None:
            assert {c: got[i][c] for c in COLUMNS} == ref_row, name


def test_decoding_keeps_wall_clock_in_any_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = messages.decoded(messages.classify(_records(spark, [("gap", _with(
            transactionDate="2024-03-10T02:30:00"), None)])))
        doc = messages.encode_documents(df).collect()[0].document
        assert json.loads(doc)["transactionDate"] == "2024-03-10T02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_fail_mode_raises_on_a_bad_record(spark):
    df = messages.decode_transactions(_records(spark, CASES[:3]), on_error="fail")
    with pytest.raises(Exception):
        df.collect()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_decode_equals_brute_force_on_tables(spark, request, which):
    root = request.getfixturevalue(which)
    raw = spark.read.parquet(f"{root}/txn_messages.parquet").collect()
    distinct = {(r.topic, r.partition, r.offset): r for r in raw}
    valid, rejected = [], []
    for (t, p, o), r in distinct.items():
        reason, row = decode_value(bytes(r.value) if r.value is not None else None)
        if reason:
            rejected.append((p, o, reason))
        else:
            valid.append(tuple([p, o] + [row[c] for c in COLUMNS]))
    got_valid = topic.decode_transactions(spark, root).select("partition", "offset", *COLUMNS)
    got_rejected = topic.quarantine_messages(spark, root).select("partition", "offset", "reason")
    assert spark_bag(got_valid) == bag(valid)
    assert spark_bag(got_rejected) == bag(rejected)


def test_quarantine_and_decoded_partition_the_records(spark, odd):
    n = spark.read.parquet(f"{odd}/txn_messages.parquet").dropDuplicates(["topic", "partition", "offset"]).count()
    assert topic.decode_transactions(spark, odd).count() + topic.quarantine_messages(spark, odd).count() == n


def _document_fields(doc: str) -> dict:
    """A document's values under column names, the time parsed back to a datetime."""
    import datetime as dt

    d = json.loads(doc)
    row = {c: d[k] for k, c in zip(KEYS, COLUMNS)}
    row["transaction_date"] = dt.datetime.fromisoformat(row["transaction_date"])
    row["product_price"] = float(row["product_price"])
    row["total_sales"] = float(row["total_sales"])
    return row


def test_values_must_be_one_json_object(spark):
    """Values made up for the test: more than one object, text after it, line ends in fields, a repeated key."""
    from tillstream.operators import messages

    good = ('{"transactionId":"00000000-0000-4000-8000-000000000001","productCategory":"books",'
            '"transactionDate":"2025-03-09T02:30:00"}')
    cases = {
        good: None,
        good + good: "malformed",
        good + "," + good: "malformed",
        good + " junk }": "malformed",
        good + "],[{}": "malformed",
        good + "] junk }": "malformed",
        good + " ] } ]}": "malformed",
        good + "}": "malformed",
        good.replace("books", "a }] b"): None,
        good.replace("0001\"", "0001\\n\""): "rejected",
        good.replace(":00\"}", ":00\\n\"}"): "rejected",
        good[:-1] + ',"productCategory":"toys"}': None,
    }
    rows = [("t", 0, i, None, bytearray(v, "utf-8")) for i, v in enumerate(cases)]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary") \
        .selectExpr("topic", "partition", "offset", "timestamp", "cast(null as binary) key", "value")
    found = {r["offset"]: r for r in messages.classify(records).collect()}
    for i, wanted in enumerate(cases.values()):
        reason = found[i]["reason"]
        assert reason == wanted or (wanted == "rejected" and reason), (i, reason)
    assert found[len(cases) - 1]["product_category"] == "toys"
