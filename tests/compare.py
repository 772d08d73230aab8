"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

from pyspark.sql import Row


def norm(v, json_cols=(), name=None):
    if name in json_cols and isinstance(v, str):
        return norm(json.loads(v))
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), 9)
    return v


def rows_of(records, columns, json_cols=()):
    return Counter(tuple(norm(v, json_cols, c) for c, v in zip(columns, r)) for r in records)


def assert_same(spark_df, duck_rel, json_cols=(), limit=5):
    cols = spark_df.columns
    left = rows_of(spark_df.collect(), cols, json_cols)
    right = rows_of(duck_rel.fetchall(), cols, json_cols)
    only_l = left - right
    only_r = right - left
    assert not only_l and not only_r, (
        f"{sum(only_l.values())} rows only in Spark, e.g. {list(only_l)[:limit]}; "
        f"{sum(only_r.values())} only in the expected SQL, e.g. {list(only_r)[:limit]}")
