"""Comparison helpers of the tests."""

import datetime as dt
import math


def norm(v, digits=9):
    if isinstance(v, float):
        return v if math.isnan(v) else round(v, digits)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def bag(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def spark_bag(df):
    return bag(df.collect())
