"""Comparison helpers: order-insensitive row sets with nested values made hashable."""

from __future__ import annotations

import datetime


def norm(value):
    if hasattr(value, "asDict"):
        value = value.asDict(recursive=True)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def rows(df_or_rows) -> list:
    data = df_or_rows.collect() if hasattr(df_or_rows, "collect") else df_or_rows
    return sorted((norm(list(r)) for r in data), key=repr)
