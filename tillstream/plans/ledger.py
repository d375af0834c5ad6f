"""Jobs over the typed transaction log (``txn_records``).

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame.  Totals count every row once per distinct content: exact copies from a
double load count once, revisions of an id count again, as the streamed totals
count every record they receive.  The ``*_SQL`` constants state the same results
in SQL over the tables, for tests against an independent engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators import latest, ordered, projections, rankings, stats, totals
from tillstream.operators.counted import counted_rows
from tillstream.sources.tables import transaction_records


def records(spark: SparkSession, root: str) -> DataFrame:
    return transaction_records(spark, root)


def counted(spark: SparkSession, root: str) -> DataFrame:
    return counted_rows(records(spark, root))


# Building blocks of the SQL statements of the same results (DuckDB dialect).
_COUNTED = "(SELECT DISTINCT * FROM txn_records)"
_CENTS = "CAST(floor(total_sales * 100 + 0.5) AS BIGINT)"
_TOTAL = f"CASE WHEN count(*) = 1 THEN max(total_sales) ELSE CAST(sum({_CENTS}) AS DOUBLE) / 100 END"


def sales_per_category(spark: SparkSession, root: str) -> DataFrame:
    """All-time sales per product category, in whole cents."""
    return totals.sales_per_category(counted(spark, root))


SALES_PER_CATEGORY_SQL = f"""
SELECT product_category AS category, {_TOTAL} AS total_sales
FROM {_COUNTED} WHERE product_category IS NOT NULL GROUP BY 1"""


def sales_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Sales per wall-clock calendar day."""
    return totals.sales_per_day(counted(spark, root))


SALES_PER_DAY_SQL = f"""
SELECT CAST(transaction_date AS DATE) AS transaction_date, {_TOTAL} AS total_sales
FROM {_COUNTED} WHERE transaction_date IS NOT NULL GROUP BY 1"""


def sales_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Sales per calendar month."""
    return totals.sales_per_month(counted(spark, root))


SALES_PER_MONTH_SQL = f"""
SELECT CAST(year(transaction_date) AS INT) AS year, CAST(month(transaction_date) AS INT) AS month,
       {_TOTAL} AS total_sales
FROM {_COUNTED} WHERE transaction_date IS NOT NULL GROUP BY 1, 2"""


def sales_per_category_day(spark: SparkSession, root: str) -> DataFrame:
    """The daily sales series of every category."""
    return totals.sales_per_category_day(counted(spark, root))


SALES_PER_CATEGORY_DAY_SQL = f"""
SELECT product_category AS category, CAST(transaction_date AS DATE) AS transaction_date, {_TOTAL} AS total_sales
FROM {_COUNTED} WHERE product_category IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1, 2"""


def sales_per_category_month(spark: SparkSession, root: str) -> DataFrame:
    """Sales per category and calendar month."""
    return totals.sales_per_category_month(counted(spark, root))


SALES_PER_CATEGORY_MONTH_SQL = f"""
SELECT product_category AS category, CAST(year(transaction_date) AS INT) AS year,
       CAST(month(transaction_date) AS INT) AS month, {_TOTAL} AS total_sales
FROM {_COUNTED} WHERE product_category IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1, 2, 3"""


def sales_per_category_currency(spark: SparkSession, root: str) -> DataFrame:
    """Sales per category and currency code, so currencies are not mixed."""
    return totals.sales_per_category_currency(counted(spark, root))


SALES_PER_CATEGORY_CURRENCY_SQL = f"""
SELECT product_category AS category, currency, {_TOTAL} AS total_sales
FROM {_COUNTED} WHERE product_category IS NOT NULL AND currency IS NOT NULL GROUP BY 1, 2"""


def sales_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Transactions, units and sales per product id."""
    return totals.sales_per_product(counted(spark, root))


SALES_PER_PRODUCT_SQL = f"""
SELECT product_id, count(*) AS transactions, CAST(sum(product_quantity) AS BIGINT) AS units, {_TOTAL} AS total_sales
FROM {_COUNTED} WHERE product_id IS NOT NULL GROUP BY 1"""


def sales_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """Transactions and sales per customer, the guest checkout key included."""
    return totals.sales_per_customer(counted(spark, root))


SALES_PER_CUSTOMER_SQL = f"""
SELECT customer_id, count(*) AS transactions, {_TOTAL} AS total_sales
FROM {_COUNTED} WHERE customer_id IS NOT NULL GROUP BY 1"""


def sales_per_brand(spark: SparkSession, root: str) -> DataFrame:
    """Transactions and sales per product brand."""
    return totals.sales_per_brand(counted(spark, root))


SALES_PER_BRAND_SQL = f"""
SELECT product_brand AS brand, count(*) AS transactions, {_TOTAL} AS total_sales
FROM {_COUNTED} WHERE product_brand IS NOT NULL GROUP BY 1"""


def sales_per_payment_method(spark: SparkSession, root: str) -> DataFrame:
    """Transactions and sales per payment method."""
    return totals.sales_per_payment_method(counted(spark, root))


SALES_PER_PAYMENT_METHOD_SQL = f"""
SELECT payment_method, count(*) AS transactions, {_TOTAL} AS total_sales
FROM {_COUNTED} WHERE payment_method IS NOT NULL GROUP BY 1"""


def sales_per_currency(spark: SparkSession, root: str) -> DataFrame:
    """Transactions and sales per currency code, without conversion."""
    return totals.sales_per_currency(counted(spark, root))


SALES_PER_CURRENCY_SQL = f"""
SELECT currency, count(*) AS transactions, {_TOTAL} AS total_sales
FROM {_COUNTED} WHERE currency IS NOT NULL GROUP BY 1"""


def sales_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Transactions and sales per wall-clock hour of day."""
    return totals.sales_per_hour(counted(spark, root))


SALES_PER_HOUR_SQL = f"""
SELECT CAST(hour(transaction_date) AS INT) AS hour, count(*) AS transactions, {_TOTAL} AS total_sales
FROM {_COUNTED} WHERE transaction_date IS NOT NULL GROUP BY 1"""


def daily_cumulative_sales(spark: SparkSession, root: str) -> DataFrame:
    """Cents per day and the running revenue up to each day."""
    return totals.daily_cumulative_sales(counted(spark, root))


DAILY_CUMULATIVE_SALES_SQL = f"""
SELECT transaction_date, day_cents,
       CAST(sum(day_cents) OVER (ORDER BY transaction_date) AS DOUBLE) / 100 AS cumulative_sales
FROM (SELECT CAST(transaction_date AS DATE) AS transaction_date, sum({_CENTS}) AS day_cents
      FROM {_COUNTED} WHERE transaction_date IS NOT NULL GROUP BY 1)"""


def year_to_date_sales(spark: SparkSession, root: str) -> DataFrame:
    """Cents per month and the year's total up to the end of each month."""
    return totals.year_to_date_sales(counted(spark, root))


YEAR_TO_DATE_SALES_SQL = f"""
SELECT year, month, month_cents,
       CAST(sum(month_cents) OVER (PARTITION BY year ORDER BY month) AS DOUBLE) / 100 AS ytd_sales
FROM (SELECT CAST(year(transaction_date) AS INT) AS year, CAST(month(transaction_date) AS INT) AS month,
             sum({_CENTS}) AS month_cents
      FROM {_COUNTED} WHERE transaction_date IS NOT NULL GROUP BY 1, 2)"""


def category_month_share(spark: SparkSession, root: str) -> DataFrame:
    """Each category's share of the month's sales cents."""
    return totals.category_month_share(counted(spark, root))


CATEGORY_MONTH_SHARE_SQL = f"""
SELECT category, year, month, category_cents,
       CASE WHEN sum(category_cents) OVER (PARTITION BY year, month) = 0 THEN NULL
            ELSE category_cents / CAST(sum(category_cents) OVER (PARTITION BY year, month) AS DOUBLE) END AS share
FROM (SELECT product_category AS category, CAST(year(transaction_date) AS INT) AS year,
             CAST(month(transaction_date) AS INT) AS month, sum({_CENTS}) AS category_cents
      FROM {_COUNTED} WHERE product_category IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1, 2, 3)"""


def category_month_growth(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month growth of each category's sales cents."""
    return totals.category_month_growth(counted(spark, root))


CATEGORY_MONTH_GROWTH_SQL = f"""
WITH m AS (
  SELECT product_category AS category, CAST(year(transaction_date) AS INT) AS year,
         CAST(month(transaction_date) AS INT) AS month, sum({_CENTS}) AS cents_now
  FROM {_COUNTED} WHERE product_category IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.category, a.year, a.month, a.cents_now, coalesce(b.cents_now, 0) AS cents_before,
       CASE WHEN coalesce(b.cents_now, 0) = 0 THEN NULL
            ELSE CAST(a.cents_now - b.cents_now AS DOUBLE) / b.cents_now END AS growth
FROM m a LEFT JOIN m b ON a.category = b.category
 AND b.year = CASE WHEN a.month = 1 THEN a.year - 1 ELSE a.year END
 AND b.month = CASE WHEN a.month = 1 THEN 12 ELSE a.month - 1 END"""


def payment_mix_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Each payment method's share of the month's transactions."""
    return totals.payment_mix_per_month(counted(spark, root))


PAYMENT_MIX_PER_MONTH_SQL = f"""
SELECT year, month, payment_method, transactions,
       transactions / CAST(sum(transactions) OVER (PARTITION BY year, month) AS DOUBLE) AS share
FROM (SELECT CAST(year(transaction_date) AS INT) AS year, CAST(month(transaction_date) AS INT) AS month,
             payment_method, count(*) AS transactions
      FROM {_COUNTED} WHERE payment_method IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1, 2, 3)"""


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-selling products of each category."""
    return rankings.top_products_per_category(counted(spark, root))


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
SELECT category, CAST(rank AS INT) AS rank, product_id, sales_cents FROM (
  SELECT category, product_id, sales_cents,
         row_number() OVER (PARTITION BY category ORDER BY sales_cents DESC, product_id) AS rank
  FROM (SELECT product_category AS category, product_id, sum({_CENTS}) AS sales_cents
        FROM {_COUNTED} WHERE product_category IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10"""


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    """The hundred customers with the largest sales."""
    return rankings.top_customers(counted(spark, root))


TOP_CUSTOMERS_SQL = f"""
SELECT CAST(rank AS INT) AS rank, customer_id, transactions, sales_cents FROM (
  SELECT customer_id, transactions, sales_cents,
         row_number() OVER (ORDER BY sales_cents DESC, customer_id) AS rank
  FROM (SELECT customer_id, count(*) AS transactions, sum({_CENTS}) AS sales_cents
        FROM {_COUNTED} WHERE customer_id IS NOT NULL GROUP BY 1))
WHERE rank <= 100"""


def units_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Transactions, units and distinct ids per day."""
    return stats.units_per_day(counted(spark, root))


UNITS_PER_DAY_SQL = f"""
SELECT CAST(transaction_date AS DATE) AS transaction_date, count(*) AS transactions,
       CAST(sum(product_quantity) AS BIGINT) AS units, count(DISTINCT lower(transaction_id)) AS distinct_ids
FROM {_COUNTED} WHERE transaction_date IS NOT NULL GROUP BY 1"""


def average_order_value_per_category(spark: SparkSession, root: str) -> DataFrame:
    """Mean transaction amount per category."""
    return stats.average_order_value_per_category(counted(spark, root))


AVERAGE_ORDER_VALUE_PER_CATEGORY_SQL = f"""
SELECT product_category AS category, count(*) AS transactions, avg(total_sales) AS average_sales
FROM {_COUNTED} WHERE product_category IS NOT NULL GROUP BY 1"""


def customer_purchase_span(spark: SparkSession, root: str) -> DataFrame:
    """First and last purchase, purchase count and sales per customer."""
    return stats.customer_purchase_span(counted(spark, root))


CUSTOMER_PURCHASE_SPAN_SQL = f"""
SELECT customer_id, min(transaction_date) AS first_purchase, max(transaction_date) AS last_purchase,
       count(*) AS purchases, {_TOTAL} AS total_sales
FROM {_COUNTED} WHERE customer_id IS NOT NULL GROUP BY 1"""


def distinct_customers_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct shoppers per day."""
    return stats.distinct_customers_per_day(records(spark, root))


DISTINCT_CUSTOMERS_PER_DAY_SQL = """
SELECT CAST(transaction_date AS DATE) AS transaction_date, count(DISTINCT customer_id) AS customers
FROM txn_records WHERE transaction_date IS NOT NULL GROUP BY 1"""


def distinct_customers_per_day_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct shoppers per day, within 5 %."""
    return stats.distinct_customers_per_day_approx(records(spark, root))


def order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 of transaction amounts per category."""
    return stats.order_value_quantiles(counted(spark, root))


def line_total(spark: SparkSession, root: str) -> DataFrame:
    """Price times quantity beside the total each record was sent with."""
    return projections.line_total(records(spark, root))


LINE_TOTAL_SQL = """
SELECT transaction_id, received_at, product_price, product_quantity, total_sales,
       product_price * product_quantity AS line_total
FROM txn_records"""


def project_category(spark: SparkSession, root: str) -> DataFrame:
    """(category, amount) of every logged transaction."""
    return projections.project_category(records(spark, root))


PROJECT_CATEGORY_SQL = "SELECT product_category AS category, total_sales FROM txn_records"


def project_day(spark: SparkSession, root: str) -> DataFrame:
    """(calendar day, amount) of every logged transaction."""
    return projections.project_day(records(spark, root))


PROJECT_DAY_SQL = "SELECT CAST(transaction_date AS DATE) AS transaction_date, total_sales FROM txn_records"


def project_month(spark: SparkSession, root: str) -> DataFrame:
    """(year, month, amount) of every logged transaction."""
    return projections.project_month(records(spark, root))


PROJECT_MONTH_SQL = """
SELECT CAST(year(transaction_date) AS INT) AS year, CAST(month(transaction_date) AS INT) AS month, total_sales
FROM txn_records"""


def total_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Logged transactions whose sent total is off from price times quantity in cents."""
    return projections.total_mismatch(counted(spark, root))


TOTAL_MISMATCH_SQL = f"""
SELECT transaction_id, received_at, product_price, product_quantity, total_sales, expected_total,
       {_CENTS} - CAST(floor(expected_total * 100 + 0.5) AS BIGINT) AS diff_cents
FROM (SELECT *, product_price * product_quantity AS expected_total FROM {_COUNTED})
WHERE {_CENTS} <> CAST(floor(expected_total * 100 + 0.5) AS BIGINT)"""


def latest_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The latest received version of every transaction."""
    return latest.latest_records(records(spark, root))


LATEST_FIRST_SQL = """received_at DESC, total_sales DESC, product_quantity DESC,
                 transaction_id DESC NULLS LAST, product_id DESC NULLS LAST, product_name DESC NULLS LAST,
                 product_category DESC NULLS LAST, product_price DESC NULLS LAST, product_brand DESC NULLS LAST,
                 currency DESC NULLS LAST, customer_id DESC NULLS LAST, transaction_date DESC NULLS LAST,
                 payment_method DESC NULLS LAST"""

LATEST_TRANSACTIONS_SQL = f"""
SELECT lower(transaction_id) AS transaction_id, product_id, product_name, product_category, product_price,
       product_quantity, total_sales, product_brand, currency, customer_id, transaction_date, payment_method,
       received_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY lower(transaction_id)
        ORDER BY {LATEST_FIRST_SQL}) AS n
      FROM txn_records)
WHERE n = 1"""


_RECEIPT_ORDER = ["received_at", "transaction_id", "total_sales"]


def running_sales(spark: SparkSession, root: str) -> DataFrame:
    """Each logged transaction with its category's cent total so far, in order of receipt."""
    rows = (
        counted(spark, root)
        .filter(F.col("product_category").isNotNull())
        .select("transaction_id", "received_at", F.col("product_category").alias("category"), "total_sales")
    )
    out = ordered.running_total(rows, ["category"], _RECEIPT_ORDER, mode=ordered.CENTS)
    return out.select("transaction_id", "received_at", "category", "total_sales", "running_sales")


RUNNING_SALES_SQL = f"""
SELECT transaction_id, received_at, product_category AS category, total_sales,
       CASE WHEN count(*) OVER w = 1 THEN total_sales ELSE CAST(sum({_CENTS}) OVER w AS DOUBLE) / 100 END
         AS running_sales
FROM {_COUNTED} WHERE product_category IS NOT NULL
WINDOW w AS (PARTITION BY product_category ORDER BY received_at, transaction_id, total_sales
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


def sales_stepwise(spark: SparkSession, root: str) -> DataFrame:
    """Per-category totals rounded to cents after every addition, in order of receipt."""
    rows = (
        counted(spark, root)
        .filter(F.col("product_category").isNotNull())
        .select(F.col("product_category").alias("category"), *_RECEIPT_ORDER)
    )
    return ordered.final_total(rows, ["category"], _RECEIPT_ORDER, mode=ordered.STEPWISE)


SALES_STEPWISE_SQL = f"""
SELECT category, list_reduce(amounts, lambda acc, x: floor(100 * (acc + x) + 0.5) / 100) AS total_sales
FROM (SELECT product_category AS category,
             list(total_sales ORDER BY received_at, transaction_id, total_sales) AS amounts
      FROM {_COUNTED} WHERE product_category IS NOT NULL GROUP BY 1)"""


def returns_per_category_month(spark: SparkSession, root: str) -> DataFrame:
    """Returns per category and calendar month, with units taken back and cents refunded."""
    return totals.returns_per_category_month(counted(spark, root))


RETURNS_PER_CATEGORY_MONTH_SQL = f"""
SELECT product_category AS category, CAST(year(transaction_date) AS INT) AS year,
       CAST(month(transaction_date) AS INT) AS month, count(*) AS returns,
       -CAST(sum(product_quantity) AS BIGINT) AS units_returned, sum({_CENTS}) AS refund_cents
FROM {_COUNTED}
WHERE product_category IS NOT NULL AND transaction_date IS NOT NULL AND product_quantity < 0
GROUP BY 1, 2, 3"""


def basket_size_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Transactions, shoppers and units per transaction for every calendar day."""
    return stats.basket_size_per_day(counted(spark, root))


BASKET_SIZE_PER_DAY_SQL = f"""
SELECT CAST(transaction_date AS DATE) AS transaction_date, count(*) AS transactions,
       count(DISTINCT customer_id) AS customers,
       CASE WHEN count(DISTINCT customer_id) > 0 THEN count(*) / count(DISTINCT customer_id) END
         AS transactions_per_customer,
       avg(CAST(product_quantity AS DOUBLE)) AS mean_units, max(product_quantity) AS max_units
FROM {_COUNTED} WHERE transaction_date IS NOT NULL GROUP BY 1"""
