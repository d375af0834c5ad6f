"""Top-k reports by sales cents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.operators.totals import cents_by


def top_products_per_category(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products of each category with the most sales cents, ties by product id.

    Spark plans ``row_number() <= k`` as a group limit, keeping only the top ``k`` of
    every category on each task before the window's shuffle.
    """
    per = cents_by(rows, {"category": F.col("product_category"), "product_id": F.col("product_id")},
                   ("product_category", "product_id"))
    w = Window.partitionBy("category").orderBy(F.col("sales_cents").desc(), F.col("product_id").asc())
    return (
        per.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("category", F.col("rank").cast("int"), "product_id", "sales_cents")
    )


def top_customers(rows: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the most sales cents, ties by customer id; guest included.

    The ordered limit keeps a top-``k`` heap per task, so only ``k`` rows per task move.
    """
    per = cents_by(rows, {"customer_id": F.col("customer_id")}, ("customer_id",), count_as="transactions")
    order = [F.col("sales_cents").desc(), F.col("customer_id").asc()]
    top = per.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "customer_id", "transactions", "sales_cents",
    )
