"""Transaction messages: decoding topic records and encoding transaction documents.

A topic record's value is one JSON object with the twelve camelCase keys.  Decoding
parses every value once, into a map of raw texts, with the message schema declared
explicitly; each record then either becomes a typed transaction row or gets the
first rule it breaks, in this order:

``tombstone``      the value is null
``malformed``      not one JSON object (cut off, a ``NaN`` literal, single quotes, ...)
``unknown_key``    a key outside the twelve names, PascalCase spellings included
``bad_id``         ``transactionId`` absent, null or not 8-4-4-4-12 hex text
``missing_field``  ``productCategory`` or ``transactionDate`` absent or null
``bad_date``       ``transactionDate`` not an ISO local date-time with ``T`` and no zone
``bad_number``     a price, quantity or total that is neither a JSON number nor text
                   holding one, or a quantity outside the int range

Valid records keep strings exactly as sent.  Absent or null numbers become 0, a
fractional quantity is truncated toward zero, the id is lower-cased and the time is
truncated to microseconds.  ``totalSales`` is taken as sent and never recomputed.
Everything is built from JVM-side column expressions, so decoding stays inside
whole-stage code generation and works the same on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream import schema as S
from tillstream.functions import UUID_PATTERN, iso_local_text

REASONS: tuple[str, ...] = (
    "tombstone", "malformed", "unknown_key", "bad_id", "missing_field", "bad_date", "bad_number",
)

# Message schema: a JSON object whose values are read as raw text.
MESSAGE_SCHEMA = T.MapType(T.StringType(), T.StringType())

# Strict JSON: no NaN/Infinity literals, no single quotes, no unquoted names.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowLeadingZeros": "false",
}

# ISO-8601 local date-time: T separator, seconds optional, 0 to 9 fraction digits, no zone.
ISO_LOCAL_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?\z"
# A decimal number, as a JSON number's text or inside a JSON string.
NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"

_INT_MIN = -(2**31)
_INT_MAX = 2**31 - 1


def distinct_records(records: DataFrame) -> DataFrame:
    """Topic records with dump repeats removed: a (topic, partition, offset) counts once."""
    return records.dropDuplicates(["topic", "partition", "offset"])


def _number(raw: Column) -> tuple[Column, Column]:
    """(is acceptable, value as double) for a raw numeric field; absent or null is 0."""
    ok = raw.isNull() | raw.rlike(NUMBER_PATTERN)
    value = F.when(raw.isNull(), F.lit(0.0)).when(ok, F.trim(raw).try_cast("double"))
    return ok, value


def _once(df: DataFrame, keep: list[str], fields: list[Column]) -> DataFrame:
    """``fields`` computed once per row, as new columns next to ``keep``.

    They are produced by a one-row generator: a filter on them cannot be pushed
    below it and expressions built on them read plain columns, so each is evaluated
    exactly once per record even where Spark does not share common subexpressions
    (inside CASE branches, or when the JSON parse has no generated code).
    """
    return df.select(*keep, F.inline(F.array(F.struct(*fields))))


def _last_values(m: Column) -> Column:
    """The map with one entry per key: where a JSON object repeats a key, its last value counts."""
    keys = F.map_keys(m)
    last = F.filter(F.map_entries(m), lambda e, i: F.array_position(F.reverse(keys), e["key"]) == F.size(keys) - i)
    return F.when(F.size(F.array_distinct(keys)) < F.size(keys), F.map_from_entries(last)).otherwise(m)


def classify(records: DataFrame) -> DataFrame:
    """Every topic record with its decoded fields and ``reason`` (null when valid).

    Output columns: topic, partition, offset, timestamp, key (text), value (text),
    reason, and the twelve transaction columns (meaningful only when reason is null).
    Decoding runs in three narrow steps, each once per record: parse the value,
    extract the raw field texts, convert them; the rules then read plain columns.
    """
    text = F.col("value").cast("string")
    trimmed = F.trim(text, F.lit(" \t\r\n"))
    shaped = trimmed.startswith("{") & trimmed.endswith("}")
    keep = ["topic", "partition", "offset", "timestamp", "key", "value"]
    parsed = _once(
        records.select("topic", "partition", "offset", "timestamp", F.col("key").cast("string").alias("key"),
                       text.alias("value")),
        keep, [F.when(shaped, F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(MESSAGE_SCHEMA),
                                          JSON_OPTIONS)).alias("objects")])
    # Inside brackets, a second object or text after the first one shows as a syntax error
    # or as another element, unless it closes the brackets itself.  Such text cannot stand
    # inside an outer object as well.
    closes = F.col("value").rlike(r"\}\s*\]")
    member = F.get_json_object(F.concat(F.lit('{"value":'), F.col("value"), F.lit("}")), "$.value")
    alone = (F.size("objects") == 1) & F.when(closes, member.isNotNull()).otherwise(True)
    parsed = _once(parsed, keep, [F.when(alone, _last_values(F.col("objects")[0])).alias("m")])
    m = F.col("m")
    known = F.array(*map(F.lit, S.JSON_KEYS))
    extracted = _once(parsed, keep, [
        m.isNull().alias("malformed"),
        (F.size(F.array_except(F.map_keys(m), known)) > 0).alias("unknown_key"),
        *[F.try_element_at(m, F.lit(k)).alias(f"raw_{k}") for k in S.JSON_KEYS],
    ])

    def raw(key: str) -> Column:
        return F.col(f"raw_{key}")

    raw_id, raw_date = raw("transactionId"), raw("transactionDate")
    price_ok, price = _number(raw("productPrice"))
    total_ok, total = _number(raw("totalSales"))
    qty_ok, qty_double = _number(raw("productQuantity"))
    converted = _once(extracted, keep + ["malformed", "unknown_key"] + [f"raw_{k}" for k in S.JSON_KEYS], [
        (raw_id.isNotNull() & raw_id.rlike(UUID_PATTERN)).alias("id_ok"),
        F.when(raw_date.rlike(ISO_LOCAL_PATTERN), raw_date.try_cast("timestamp_ntz")).alias("ts"),
        (price_ok & price.isNotNull()).alias("price_ok"), price.alias("price"),
        (total_ok & total.isNotNull()).alias("total_ok"), total.alias("total"),
        (qty_ok & qty_double.isNotNull()).alias("qty_ok"),
        F.when(qty_double >= 0, F.floor(qty_double)).otherwise(F.ceil(qty_double)).alias("qty_trunc"),
    ])
    truncated = F.col("qty_trunc")
    qty_in_range = (truncated >= F.lit(_INT_MIN)) & (truncated <= F.lit(_INT_MAX))
    numbers_ok = F.col("price_ok") & F.col("total_ok") & F.col("qty_ok") & qty_in_range

    reason = (
        F.when(F.col("value").isNull(), F.lit("tombstone"))
        .when(F.col("malformed"), F.lit("malformed"))
        .when(F.col("unknown_key"), F.lit("unknown_key"))
        .when(~F.col("id_ok"), F.lit("bad_id"))
        .when(raw("productCategory").isNull() | raw_date.isNull(), F.lit("missing_field"))
        .when(F.col("ts").isNull(), F.lit("bad_date"))
        .when(~F.coalesce(numbers_ok, F.lit(False)), F.lit("bad_number"))
    )

    fields = []
    for json_key, column, dtype in S.FIELDS:
        if column == "transaction_id":
            expr = F.lower(raw_id)
        elif column == "transaction_date":
            expr = F.col("ts")
        elif column == "product_price":
            expr = F.col("price")
        elif column == "total_sales":
            expr = F.col("total")
        elif column == "product_quantity":
            expr = F.when(qty_in_range, truncated.cast("int"))
        else:
            expr = raw(json_key)
        fields.append(expr.cast(dtype).alias(column))
    return converted.select(*keep, reason.alias("reason"), *fields)


def decoded(classified: DataFrame) -> DataFrame:
    """Valid records: position, broker time and the twelve typed columns."""
    return classified.filter(F.col("reason").isNull()).select(*[f.name for f in S.DECODED.fields])


def quarantined(classified: DataFrame) -> DataFrame:
    """Rejected records: position, the first rule broken and the value text."""
    return classified.filter(F.col("reason").isNotNull()).select("partition", "offset", "reason", "value")


def decode_transactions(records: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """Decode topic records (dump repeats removed first).

    ``on_error="quarantine"`` drops rejected records from the result (write them with
    :func:`quarantined`); ``"fail"`` raises on the first rejected record, as a job
    that must not lose data would.
    """
    classified = classify(distinct_records(records))
    if on_error == "fail":
        classified = classified.withColumn(
            "reason",
            F.when(F.col("reason").isNotNull(),
                   F.raise_error(F.concat(F.lit("undecodable record, "), F.col("reason"), F.lit(" at offset "),
                                          F.col("offset").cast("string")))).cast("string"),
        )
    elif on_error != "quarantine":
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    return decoded(classified)


def document(rows: DataFrame) -> Column:
    """The camelCase JSON document of a transaction row, nulls written, ISO local time."""
    members = []
    for json_key, column, _ in S.FIELDS:
        value = iso_local_text(column) if column == "transaction_date" else F.col(column)
        members.append(value.alias(json_key))
    return F.to_json(F.struct(*members), {"ignoreNullFields": "false"})


def encode_documents(rows: DataFrame) -> DataFrame:
    """(id, document) for each transaction row; decoding the document gives the row back."""
    return rows.select(F.col("transaction_id").alias("id"), document(rows).alias("document"))


def to_messages(rows: DataFrame) -> DataFrame:
    """Keyed topic messages: the id as key text and the document as value text."""
    return rows.select(F.col("transaction_id").alias("key"), document(rows).alias("value"))
