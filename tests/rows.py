"""Build small input tables from Python rows with the library's schemas."""

from __future__ import annotations

import datetime as dt

from agentlens.sources.schemas import SCHEMAS

UTC = dt.timezone.utc


def t(day: int, hour: int = 0, minute: int = 0, second: int = 0, micro: int = 0) -> dt.datetime:
    """A UTC time in December 2026."""
    return dt.datetime(2026, 12, day, hour, minute, second, micro, tzinfo=UTC)


def table(spark, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)
