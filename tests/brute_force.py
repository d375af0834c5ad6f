"""Brute-force Python statements of the decoding rules and the ordered folds, used as
independent statements of the rules by the tests."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

KEYS = ("transactionId", "productId", "productName", "productCategory", "productPrice", "productQuantity",
        "totalSales", "productBrand", "currency", "customerId", "transactionDate", "paymentMethod")
COLUMNS = ("transaction_id", "product_id", "product_name", "product_category", "product_price",
           "product_quantity", "total_sales", "product_brand", "currency", "customer_id", "transaction_date",
           "payment_method")
_UUID = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")
_ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?")
_NUM = re.compile(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*")


def _reject_constant(name):
    raise ValueError(name)


def _number(v):
    if v is None:
        return True, 0.0
    if isinstance(v, bool):
        return False, None
    if isinstance(v, (int, float)):
        return True, float(v)
    if isinstance(v, str) and _NUM.fullmatch(v):
        return True, float(v)
    return False, None


def _timestamp(text):
    m = _ISO.fullmatch(text) if isinstance(text, str) else None
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    micros = int((frac or "").ljust(6, "0")[:6])
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0), micros)
    except ValueError:
        return None


def decode_value(value: bytes | None):
    """(reason, row) for a topic value; row is a dict of the twelve columns when valid."""
    if value is None:
        return "tombstone", None
    text = value.decode("utf-8", errors="replace")
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    if set(obj) - set(KEYS):
        return "unknown_key", None
    tid = obj.get("transactionId")
    if not isinstance(tid, str) or not _UUID.fullmatch(tid):
        return "bad_id", None
    if obj.get("productCategory") is None or obj.get("transactionDate") is None:
        return "missing_field", None
    ts = _timestamp(obj["transactionDate"])
    if ts is None:
        return "bad_date", None
    nums = {}
    for key in ("productPrice", "totalSales", "productQuantity"):
        ok, val = _number(obj.get(key))
        if not ok:
            return "bad_number", None
        nums[key] = val
    q = math.trunc(nums["productQuantity"]) if math.isfinite(nums["productQuantity"]) else None
    if q is None or not (-(2**31) <= q <= 2**31 - 1):
        return "bad_number", None
    row = {}
    for key, col in zip(KEYS, COLUMNS):
        if key == "transactionId":
            row[col] = tid.lower()
        elif key == "transactionDate":
            row[col] = ts
        elif key == "productQuantity":
            row[col] = int(q)
        elif key in ("productPrice", "totalSales"):
            row[col] = nums[key]
        else:
            v = obj.get(key)
            row[col] = v if v is None or isinstance(v, str) else json.dumps(v)
    return None, row


def stepwise(amounts):
    """Total after each amount: the first unchanged, then floor(100 * (t + x) + 0.5) / 100."""
    out, t = [], None
    for x in amounts:
        t = x if t is None else math.floor(100 * (t + x) + 0.5) / 100
        out.append(t)
    return out


def cent_running(amounts):
    """Running total in whole cents, the first amount unchanged."""
    out, c = [], 0
    for i, x in enumerate(amounts):
        c += math.floor(100 * x + 0.5)
        out.append(x if i == 0 else c / 100)
    return out
