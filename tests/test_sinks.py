"""Keyed-table upserts, the search index writer and the relational statements."""

import json

from pyspark.sql import functions as F

from helpers import spark_bag
from tillstream import schema as S
from tillstream.session import scratch_path
from tillstream.sinks import search_index
from tillstream.sinks.keyed_table import JdbcKeyedTable, SnapshotKeyedTable


def _totals(spark, rows):
    return spark.createDataFrame(rows, "category string, total_sales double")


def test_upsert_inserts_and_overwrites(spark):
    table = SnapshotKeyedTable(spark, scratch_path(spark, "t"), S.SALES_PER_CATEGORY_TABLE)
    table.create_if_absent()
    table.upsert(_totals(spark, [("a", 1.0), ("b", 2.0)]), batch_id=0)
    table.upsert(_totals(spark, [("b", 5.0), ("c", 3.0)]), batch_id=1)
    assert sorted(tuple(r) for r in table.read().collect()) == [("a", 1.0), ("b", 5.0), ("c", 3.0)]


def test_replayed_batch_leaves_table_unchanged(spark):
    table = SnapshotKeyedTable(spark, scratch_path(spark, "t"), S.SALES_PER_CATEGORY_TABLE)
    table.create_if_absent()
    table.upsert(_totals(spark, [("a", 1.0)]), batch_id=0)
    table.upsert(_totals(spark, [("a", 2.0)]), batch_id=1)
    before = spark_bag(table.read())
    table.upsert(_totals(spark, [("a", 2.0)]), batch_id=1)
    assert spark_bag(table.read()) == before
    table.create_if_absent()
    assert spark_bag(table.read()) == before


def test_versions_keep_the_latest_arrival(spark):
    table = SnapshotKeyedTable(spark, scratch_path(spark, "t"), S.TRANSACTIONS_TABLE,
                               ("record_timestamp", "record_partition", "record_offset"))
    table.create_if_absent()

    def row(qty, minute, offset):
        return spark.sql(
            f"SELECT 'id-1' AS transaction_id, 'p' AS product_id, 'n' AS product_name, 'c' AS product_category, "
            f"1.0 AS product_price, {qty} AS product_quantity, CAST({qty} AS DOUBLE) AS total_sales, "
            f"'b' AS product_brand, 'USD' AS currency, 'u' AS customer_id, "
            f"TIMESTAMP_NTZ'2024-01-01 00:00:00' AS transaction_date, 'wallet' AS payment_method, "
            f"TIMESTAMP'2025-07-01 00:{minute:02d}:00' AS record_timestamp, 0L AS record_partition, "
            f"{offset}L AS record_offset")

    table.upsert(row(5, 10, 7))
    table.upsert(row(2, 5, 3))
    assert table.read().collect()[0].product_quantity == 5
    table.upsert(row(9, 11, 8))
    assert table.read().collect()[0].product_quantity == 9


def _documents(spark, rows):
    kind = "id string, document string, arrival struct<micros: long, partition: long, offset: long>"
    return spark.createDataFrame(rows, kind)


def test_bulk_requests_and_read_back(spark):
    folder = scratch_path(spark, "index")
    docs = _documents(spark, [(f"id-{i % 30}", json.dumps({"n": i, "text": "a\nb"}), (i, 0, i)) for i in range(75)])
    search_index.index_documents(docs.repartition(3), search_index.FileTransport(folder), bulk_size=20)
    bodies = [json.loads(r.value)["body"] for r in spark.read.text(folder).collect()]
    assert all(len(b.strip().split("\n")) <= 40 for b in bodies)
    assert sum(len(b.strip().split("\n")) for b in bodies) == 150
    got = {r.id: json.loads(r.document)["n"] for r in search_index.read_file_index(spark, folder).collect()}
    assert got == {f"id-{k}": max(i for i in range(75) if i % 30 == k) for k in range(30)}


def test_index_keeps_the_later_offset_of_equal_times(spark):
    folder = scratch_path(spark, "index")
    transport = search_index.FileTransport(folder)
    for partition, offset in [(1, 8), (1, 9), (1, 7), (0, 50)]:
        search_index.index_documents(_documents(spark, [("a", json.dumps([partition, offset]), (5, partition, offset))]), transport)
    assert [r.document for r in search_index.read_file_index(spark, folder).collect()] == ["[1, 9]"]


def test_bulk_body_replaces_by_id_with_external_version():
    body = search_index.bulk_body("transactions", [("a", '{"x":1}', 7)])
    action, doc = body.strip().split("\n")
    assert json.loads(action) == {"index": {"_index": "transactions", "_id": "a", "version": 7,
                                            "version_type": "external_gte"}}
    assert doc == '{"x":1}'


def test_relational_statements(spark):
    ddl = S.TRANSACTIONS_TABLE.ddl()
    assert ddl.startswith("CREATE TABLE IF NOT EXISTS transactions (transaction_id UUID NOT NULL")
    assert "product_name VARCHAR(255)" in ddl and ddl.endswith("PRIMARY KEY (transaction_id))")
    month = JdbcKeyedTable(spark, S.SALES_PER_MONTH_TABLE, {"url": "jdbc:postgresql://db/shop"})
    sql = month.merge_sql("stage")
    assert sql == ("INSERT INTO sales_per_month (year, month, total_sales) SELECT year, month, total_sales FROM stage "
                   "ON CONFLICT (year, month) DO UPDATE SET total_sales = EXCLUDED.total_sales")
    tx = JdbcKeyedTable(spark, S.TRANSACTIONS_TABLE, {"url": "jdbc:postgresql://db/shop"},
                        version=("record_timestamp", "record_partition", "record_offset"))
    assert "CAST(transaction_id AS UUID)" in tx.merge_sql("stage")
    assert tx.merge_sql("stage").endswith(
        "WHERE transactions.record_timestamp IS NULL OR (EXCLUDED.record_timestamp, EXCLUDED.record_partition, "
        "EXCLUDED.record_offset) > (transactions.record_timestamp, transactions.record_partition, "
        "transactions.record_offset)")
    assert F is not None


def test_an_upsert_writes_only_its_rows(spark):
    path = scratch_path(spark, "t")
    table = SnapshotKeyedTable(spark, path, S.SALES_PER_CATEGORY_TABLE, merge_after=3)
    table.create_if_absent(_totals(spark, [(f"c{i}", float(i)) for i in range(1000)]))
    for i in range(2):
        table.upsert(_totals(spark, [("c1", 10.0 + i)]))
    written = spark.read.parquet(f"{path}/d=*")
    assert written.count() == 2
    table.upsert(_totals(spark, [("new", 1.0)]))  # the third upsert is followed by a merge
    assert spark.read.parquet(f"{path}/v=4-merged").count() == 1001
    table.upsert(_totals(spark, [("c2", -1.0)]))
    got = {r.category: r.total_sales for r in table.read().collect()}
    assert len(got) == 1001 and (got["c1"], got["c2"], got["new"], got["c9"]) == (11.0, -1.0, 1.0, 9.0)
