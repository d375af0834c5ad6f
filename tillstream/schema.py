"""Schemas of the shop's transaction data and of the tables the jobs keep.

A transaction has twelve fields.  On the topic and in the search index they
travel as camelCase JSON keys; in the relational tables they are snake_case
columns.  ``FIELDS`` pairs the two spellings in table order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# (JSON key, column name, Spark type) for the twelve transaction fields, in table order.
FIELDS: tuple[tuple[str, str, T.DataType], ...] = (
    ("transactionId", "transaction_id", T.StringType()),
    ("productId", "product_id", T.StringType()),
    ("productName", "product_name", T.StringType()),
    ("productCategory", "product_category", T.StringType()),
    ("productPrice", "product_price", T.DoubleType()),
    ("productQuantity", "product_quantity", T.IntegerType()),
    ("totalSales", "total_sales", T.DoubleType()),
    ("productBrand", "product_brand", T.StringType()),
    ("currency", "currency", T.StringType()),
    ("customerId", "customer_id", T.StringType()),
    ("transactionDate", "transaction_date", T.TimestampNTZType()),
    ("paymentMethod", "payment_method", T.StringType()),
)

JSON_KEYS: tuple[str, ...] = tuple(k for k, _, _ in FIELDS)
COLUMNS: tuple[str, ...] = tuple(c for _, c, _ in FIELDS)
KEY_OF_COLUMN: dict[str, str] = {c: k for k, c, _ in FIELDS}

STRING_COLUMNS: tuple[str, ...] = tuple(c for _, c, t in FIELDS if isinstance(t, T.StringType))
NUMBER_COLUMNS: tuple[str, ...] = ("product_price", "product_quantity", "total_sales")

# Relational limit on every text column of the transactions table.
MAX_TEXT_LENGTH = 255

TRANSACTION = T.StructType([T.StructField(c, t, True) for _, c, t in FIELDS])

# The typed transaction log adds the loader's receive time.
TRANSACTION_RECORD = T.StructType(
    list(TRANSACTION.fields) + [T.StructField("received_at", T.TimestampType(), True)]
)

# Columns of a Kafka source that the jobs use; an offline dump of the topic has the same.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

OFFSET_COMMIT = T.StructType(
    [
        T.StructField("group_id", T.StringType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("committed_offset", T.LongType(), True),
        T.StructField("committed_at", T.TimestampType(), True),
        T.StructField("metadata", T.StringType(), True),
    ]
)

# A decoded topic record: its position, broker time and the twelve fields.
DECODED = T.StructType(
    [
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
    + list(TRANSACTION.fields)
)

SALES_PER_CATEGORY = T.StructType(
    [T.StructField("category", T.StringType(), False), T.StructField("total_sales", T.DoubleType(), True)]
)
SALES_PER_DAY = T.StructType(
    [T.StructField("transaction_date", T.DateType(), False), T.StructField("total_sales", T.DoubleType(), True)]
)
SALES_PER_MONTH = T.StructType(
    [
        T.StructField("year", T.IntegerType(), False),
        T.StructField("month", T.IntegerType(), False),
        T.StructField("total_sales", T.DoubleType(), True),
    ]
)


class TableDef:
    """A keyed relational table: its name, schema and primary key columns."""

    def __init__(self, name: str, schema: T.StructType, key: tuple[str, ...]):
        self.name = name
        self.schema = schema
        self.key = key

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.schema.fields)

    @property
    def value_columns(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c not in self.key)

    def ddl(self, dialect: str = "postgresql") -> str:
        """CREATE TABLE statement with the primary key and the 255-character text limit."""
        sql_types = {
            T.StringType: f"VARCHAR({MAX_TEXT_LENGTH})",
            T.DoubleType: "DOUBLE PRECISION",
            T.IntegerType: "INTEGER",
            T.TimestampNTZType: "TIMESTAMP",
            T.TimestampType: "TIMESTAMPTZ",
            T.DateType: "DATE",
            T.LongType: "BIGINT",
        }
        cols = []
        for f in self.schema.fields:
            sql_type = sql_types[type(f.dataType)]
            if dialect == "postgresql" and f.name == "transaction_id":
                sql_type = "UUID"
            not_null = " NOT NULL" if f.name in self.key else ""
            cols.append(f"{f.name} {sql_type}{not_null}")
        cols.append(f"PRIMARY KEY ({', '.join(self.key)})")
        exists = "IF NOT EXISTS " if dialect == "postgresql" else ""
        return f"CREATE TABLE {exists}{self.name} ({', '.join(cols)})"


TRANSACTIONS_TABLE = TableDef("transactions", TRANSACTION, ("transaction_id",))
SALES_PER_CATEGORY_TABLE = TableDef("sales_per_category", SALES_PER_CATEGORY, ("category",))
SALES_PER_DAY_TABLE = TableDef("sales_per_day", SALES_PER_DAY, ("transaction_date",))
SALES_PER_MONTH_TABLE = TableDef("sales_per_month", SALES_PER_MONTH, ("year", "month"))
