"""Time-to-live of the session, guardrail result and kill-switch event tables.

Each job writes the rows that are still to be kept as a new version of the
table, one per as-of time, and leaves the old version to its readers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from agentlens.functions.time import epoch_micros
from agentlens.operators.spans import retain
from agentlens.plans.common import read_back, table_location, write_table
from agentlens.plans.containment import containment_event_ingest
from agentlens.plans.guardrails import guardrail_scan
from agentlens.plans.spans import DEFAULT_AS_OF, agent_sessions


def _kept(spark: SparkSession, data_dir: str, table: DataFrame, name: str, column: str, ttl_days: float, as_of: dt.datetime | str) -> DataFrame:
    path = table_location(spark, data_dir, f"{name}_retained/as_of={epoch_micros(as_of)}")
    write_table(retain(table, column, ttl_days, as_of), path)
    return read_back(spark, path, table.columns)


def session_retention(spark: SparkSession, data_dir: str, as_of: dt.datetime | str = DEFAULT_AS_OF, ttl_days: float = 60) -> DataFrame:
    """Sessions that started within ``ttl_days`` before ``as_of`` or later, with their totals as they are."""
    return _kept(spark, data_dir, agent_sessions(spark, data_dir), "sessions", "start_time", ttl_days, as_of)


def guardrail_retention(spark: SparkSession, data_dir: str, as_of: dt.datetime | str = DEFAULT_AS_OF, ttl_days: float = 30) -> DataFrame:
    """Guardrail results created within ``ttl_days`` before ``as_of`` or later; no kept verdict changes."""
    return _kept(spark, data_dir, guardrail_scan(spark, data_dir), "guardrail_results", "created_at", ttl_days, as_of)


def containment_event_retention(spark: SparkSession, data_dir: str, as_of: dt.datetime | str = DEFAULT_AS_OF, ttl_days: float = 30) -> DataFrame:
    """Kill-switch events created within ``ttl_days`` before ``as_of`` or later."""
    return _kept(spark, data_dir, containment_event_ingest(spark, data_dir), "containment_events", "created_at", ttl_days, as_of)
