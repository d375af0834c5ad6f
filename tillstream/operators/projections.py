"""Row-wise projections of transactions: amounts, calendar keys and table rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream import schema as S
from tillstream.functions import calendar_date, cents


def line_total(rows: DataFrame) -> DataFrame:
    """Unit price times quantity, unrounded, beside the total the record was sent with.

    The sent total is never replaced: the totals trust the amount a record carries.
    """
    return rows.select(
        "transaction_id", "received_at", "product_price", "product_quantity", "total_sales",
        (F.col("product_price") * F.col("product_quantity")).alias("line_total"),
    )


def project_category(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("product_category").alias("category"), "total_sales")


def project_day(rows: DataFrame) -> DataFrame:
    return rows.select(calendar_date("transaction_date").alias("transaction_date"), "total_sales")


def project_month(rows: DataFrame) -> DataFrame:
    return rows.select(F.year("transaction_date").alias("year"), F.month("transaction_date").alias("month"),
                       "total_sales")


def total_mismatch(rows: DataFrame) -> DataFrame:
    """Rows whose sent total differs in whole cents from price times quantity.

    Float noise such as 59.970000000000006 rounds to the same cents and is not listed.
    """
    expected = F.col("product_price") * F.col("product_quantity")
    return (
        rows.select("transaction_id", "received_at", "product_price", "product_quantity", "total_sales",
                    expected.alias("expected_total"))
        .withColumn("diff_cents", cents("total_sales") - cents("expected_total"))
        .filter(F.col("diff_cents") != 0)
    )


def transaction_rows(decoded: DataFrame) -> DataFrame:
    """The twelve columns of the relational transactions table, in table order."""
    return decoded.select(*[F.col(c).cast(t) for _, c, t in S.FIELDS])
