"""Order-insensitive comparison of a Spark result with rows from another engine."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    try:
        import pandas as pd
        if v is pd.NaT or v is pd.NA:
            return None
        if isinstance(v, pd.Timestamp):
            v = v.to_pydatetime()
    except ImportError:
        pass
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float, int)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def normalized_rows(records):
    rows = [tuple(_norm(v) for v in r) for r in records]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df):
    return normalized_rows([tuple(r) for r in df.collect()])


def pandas_rows(pdf):
    return normalized_rows(pdf.itertuples(index=False, name=None))


def assert_same_rows(spark_df, pdf):
    assert list(spark_df.columns) == list(pdf.columns), (spark_df.columns, list(pdf.columns))
    left, right = spark_rows(spark_df), pandas_rows(pdf)
    assert len(left) == len(right), (len(left), len(right))
    diff = [(a, b) for a, b in zip(left, right) if a != b]
    assert not diff, diff[:5]
