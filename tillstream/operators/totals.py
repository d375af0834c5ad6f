"""Grouped sales totals over transaction rows.

Every total is a sum of integer cents (``cents`` in :mod:`tillstream.functions`),
so the result does not depend on row order and Spark pre-aggregates each key on the
map side before the shuffle: even a key holding a third of all rows (the guest
customer, a big category) shuffles one partial row per task.  A group with a single
row keeps its amount unrounded.  Currencies are added without conversion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions import calendar_date, cent_total, cents


def _keyed(df: DataFrame, keys: dict[str, Column], required: tuple[str, ...]) -> DataFrame:
    for c in required:
        df = df.filter(F.col(c).isNotNull())
    return df.select(*[expr.alias(name) for name, expr in keys.items()], "total_sales", "product_quantity")


def sales_by(
    rows: DataFrame,
    keys: dict[str, Column],
    required: tuple[str, ...] = (),
    count_as: str | None = None,
    units_as: str | None = None,
    total_as: str = "total_sales",
) -> DataFrame:
    """Total of ``total_sales`` per key, plus an optional row count and unit sum.

    ``keys`` maps output names to key expressions; rows with a null in any column of
    ``required`` are left out first.
    """
    keyed = _keyed(rows, keys, required)
    aggs = []
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    if units_as:
        aggs.append(F.sum(F.col("product_quantity").cast("bigint")).alias(units_as))
    aggs.append(cent_total("total_sales").alias(total_as))
    return keyed.groupBy(*keys.keys()).agg(*aggs)


def cents_by(rows: DataFrame, keys: dict[str, Column], required: tuple[str, ...] = (),
             cents_as: str = "sales_cents", count_as: str | None = None) -> DataFrame:
    """Sum of ``cents(total_sales)`` per key, as a bigint, plus an optional row count."""
    keyed = _keyed(rows, keys, required)
    aggs = [F.sum(cents("total_sales")).alias(cents_as)]
    if count_as:
        aggs.insert(0, F.count(F.lit(1)).alias(count_as))
    return keyed.groupBy(*keys.keys()).agg(*aggs)


def category_key() -> dict[str, Column]:
    return {"category": F.col("product_category")}


def day_key() -> dict[str, Column]:
    return {"transaction_date": calendar_date("transaction_date")}


def month_key() -> dict[str, Column]:
    return {"year": F.year("transaction_date"), "month": F.month("transaction_date")}


def table_key(kind: str) -> dict[str, Column]:
    """Key columns of the sales_per_category, sales_per_day or sales_per_month table."""
    return {"category": category_key, "day": day_key, "month": month_key}[kind]()


def sales_per_category(rows: DataFrame) -> DataFrame:
    return sales_by(rows, category_key(), ("product_category",))


def sales_per_day(rows: DataFrame) -> DataFrame:
    return sales_by(rows, day_key(), ("transaction_date",))


def sales_per_month(rows: DataFrame) -> DataFrame:
    return sales_by(rows, month_key(), ("transaction_date",))


def sales_per_category_day(rows: DataFrame) -> DataFrame:
    return sales_by(rows, {**category_key(), **day_key()}, ("product_category", "transaction_date"))


def sales_per_category_month(rows: DataFrame) -> DataFrame:
    return sales_by(rows, {**category_key(), **month_key()}, ("product_category", "transaction_date"))


def sales_per_category_currency(rows: DataFrame) -> DataFrame:
    return sales_by(rows, {**category_key(), "currency": F.col("currency")}, ("product_category", "currency"))


def sales_per_product(rows: DataFrame) -> DataFrame:
    return sales_by(rows, {"product_id": F.col("product_id")}, ("product_id",),
                    count_as="transactions", units_as="units")


def sales_per_customer(rows: DataFrame) -> DataFrame:
    return sales_by(rows, {"customer_id": F.col("customer_id")}, ("customer_id",), count_as="transactions")


def sales_per_brand(rows: DataFrame) -> DataFrame:
    return sales_by(rows, {"brand": F.col("product_brand")}, ("product_brand",), count_as="transactions")


def sales_per_payment_method(rows: DataFrame) -> DataFrame:
    return sales_by(rows, {"payment_method": F.col("payment_method")}, ("payment_method",),
                    count_as="transactions")


def sales_per_currency(rows: DataFrame) -> DataFrame:
    return sales_by(rows, {"currency": F.col("currency")}, ("currency",), count_as="transactions")


def sales_per_hour(rows: DataFrame) -> DataFrame:
    """Traffic profile: transactions and sales per wall-clock hour of day, 0 to 23."""
    return sales_by(rows, {"hour": F.hour("transaction_date")}, ("transaction_date",), count_as="transactions")


def daily_cumulative_sales(rows: DataFrame) -> DataFrame:
    """Cents per day and the cumulative total up to each day.

    The prefix sum runs over one row per calendar day, so its single ordered window
    holds as many rows as the calendar has days, whatever the data volume.
    """
    daily = cents_by(rows, day_key(), ("transaction_date",), cents_as="day_cents")
    upto = Window.orderBy("transaction_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "transaction_date", "day_cents", (F.sum("day_cents").over(upto) / F.lit(100.0)).alias("cumulative_sales")
    )


def year_to_date_sales(rows: DataFrame) -> DataFrame:
    """Cents per month and the total of the year up to the end of that month."""
    monthly = cents_by(rows, month_key(), ("transaction_date",), cents_as="month_cents")
    ytd = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "year", "month", "month_cents", (F.sum("month_cents").over(ytd) / F.lit(100.0)).alias("ytd_sales")
    )


def category_month_share(rows: DataFrame) -> DataFrame:
    """Each category's share of its month's cents; null when the month nets to zero."""
    per = cents_by(rows, {**category_key(), **month_key()}, ("product_category", "transaction_date"),
                   cents_as="category_cents")
    month_total = F.sum("category_cents").over(Window.partitionBy("year", "month"))
    return per.select(
        "category", "year", "month", "category_cents",
        F.when(month_total == 0, F.lit(None).cast("double"))
        .otherwise(F.col("category_cents") / month_total).alias("share"),
    )


def category_month_growth(rows: DataFrame) -> DataFrame:
    """Month-over-month change of a category's cents against the calendar month before.

    The month before is found by an equi-join on the shifted month key over the small
    per-(category, month) table, so a gap month gives 0 cents before, not the last
    month that had sales.
    """
    per = cents_by(rows, {**category_key(), **month_key()}, ("product_category", "transaction_date"),
                   cents_as="cents_now")
    before = per.select(
        F.col("category"),
        F.when(F.col("month") == 12, F.col("year") + 1).otherwise(F.col("year")).alias("year"),
        F.when(F.col("month") == 12, F.lit(1)).otherwise(F.col("month") + 1).alias("month"),
        F.col("cents_now").alias("cents_before"),
    )
    joined = per.join(before, ["category", "year", "month"], "left").select(
        "category", "year", "month", "cents_now",
        F.coalesce(F.col("cents_before"), F.lit(0).cast("bigint")).alias("cents_before"),
    )
    return joined.withColumn(
        "growth",
        F.when(F.col("cents_before") == 0, F.lit(None).cast("double")).otherwise(
            (F.col("cents_now") - F.col("cents_before")).cast("double") / F.col("cents_before")
        ),
    )


def payment_mix_per_month(rows: DataFrame) -> DataFrame:
    """Each payment method's share of its month's transactions."""
    per = (
        rows.filter(F.col("payment_method").isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy(F.year("transaction_date").alias("year"), F.month("transaction_date").alias("month"),
                 "payment_method")
        .agg(F.count(F.lit(1)).alias("transactions"))
    )
    month_total = F.sum("transactions").over(Window.partitionBy("year", "month"))
    return per.withColumn("share", F.col("transactions") / month_total)


def returns_per_category_month(rows: DataFrame) -> DataFrame:
    """Returns (rows with a negative quantity) per category and month: how many, the units
    taken back and the cents refunded, kept apart from the sales they reduce."""
    returns = rows.filter(F.col("product_category").isNotNull() & F.col("transaction_date").isNotNull()
                          & (F.col("product_quantity") < 0))
    return (
        returns.groupBy(F.col("product_category").alias("category"), F.year("transaction_date").alias("year"),
                        F.month("transaction_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("returns"),
             (-F.sum(F.col("product_quantity").cast("bigint"))).alias("units_returned"),
             F.sum(cents("total_sales")).alias("refund_cents"))
    )
