"""Watchdog and containment jobs over a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlens.functions import rules as R
from agentlens.functions.time import DEFAULT_AS_OF, month_of
from agentlens.operators import containment as K
from agentlens.operators import scans as S
from agentlens.operators import watchdog as W
from agentlens.operators.risk import agent_risk_profile as profile
from agentlens.plans.common import load, load_spans, read_back, table_location, write_table


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "watchdog_log")


def _containment_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "containment_log")


def watchdog_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.watchdog_state(_log(spark, data_dir))


def watchdog_state_history(spark: SparkSession, data_dir: str, window_seconds: int = 86_400) -> DataFrame:
    """Tracking periods per agent and day, to size the watchdog's limits."""
    return W.watchdog_state_history(_log(spark, data_dir), window_seconds)


def watchdog_loops(spark: SparkSession, data_dir: str, max_loops: int = R.MAX_LOOPS) -> DataFrame:
    return W.watchdog_loops(_log(spark, data_dir), max_loops)


def watchdog_cost(spark: SparkSession, data_dir: str, max_cost_usd: float = R.MAX_COST_USD) -> DataFrame:
    return W.watchdog_cost(_log(spark, data_dir), max_cost_usd)


def watchdog_connections(spark: SparkSession, data_dir: str,
                         max_network_connections: int = R.MAX_NETWORK_CONNECTIONS) -> DataFrame:
    return W.watchdog_connections(_log(spark, data_dir), max_network_connections)


def watchdog_memory(spark: SparkSession, data_dir: str, max_memory_mb: float = R.MAX_MEMORY_MB) -> DataFrame:
    return W.watchdog_memory(_log(spark, data_dir), max_memory_mb)


def watchdog_duration(spark: SparkSession, data_dir: str, max_duration_sec: float = R.MAX_DURATION_SEC,
                      as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    return W.watchdog_duration(_log(spark, data_dir), max_duration_sec, as_of)


def watchdog_decisions(spark: SparkSession, data_dir: str, limits: W.WatchdogLimits = W.DEFAULT_LIMITS,
                       as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    return W.watchdog_containment(_log(spark, data_dir), limits, as_of)


def watchdog_containment(spark: SparkSession, data_dir: str, limits: W.WatchdogLimits = W.DEFAULT_LIMITS,
                         as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Write the containment decisions of the watchdog log; a rerun replaces them."""
    decisions = watchdog_decisions(spark, data_dir, limits, as_of)
    path = table_location(spark, data_dir, "containment_decisions")
    write_table(decisions, path, partition_by=["trigger_type"], sort_by=["agent_id", "ts", "seq"])
    return read_back(spark, path, decisions.columns)


def containment_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.containment_decision(watchdog_decisions(spark, data_dir), _containment_log(spark, data_dir))


def kill_switch_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.containment_event_ingest(_containment_log(spark, data_dir))


def containment_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the log's triggers to the kill-switch events table.

    Rows land in a slice named after the input, replaced on a rerun, so a
    repeated run of the same input never doubles rows.
    """
    events = kill_switch_events(spark, data_dir).withColumn("month", month_of(F.col("created_at")))
    path = table_location(spark, data_dir, "kill_switch_events")
    write_table(events, path, partition_by=["month"], sort_by=["agent_id", "created_at"])
    return read_back(spark, path, K.KILL_SWITCH_COLUMNS)


def containment_release(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.containment_release(_containment_log(spark, data_dir))


def contained_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.contained_agents(_containment_log(spark, data_dir))


def containment_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that containment holds: what each contained agent still did before its release."""
    return K.containment_activity(_containment_log(spark, data_dir), load_spans(spark, data_dir))


def timing_violations(spark: SparkSession, data_dir: str, budget_ms: float = R.TIME_BUDGET_MS) -> DataFrame:
    return K.timing_violations(kill_switch_events(spark, data_dir), budget_ms)


def containment_metrics(spark: SparkSession, data_dir: str, budget_ms: float = R.TIME_BUDGET_MS,
                        honeypot_enabled: bool = True) -> DataFrame:
    log = _containment_log(spark, data_dir)
    return K.containment_metrics(
        K.contained_agents(log), K.timing_violations(K.containment_event_ingest(log), budget_ms), budget_ms,
        honeypot_enabled,
    )


def containment_daily_metrics(spark: SparkSession, data_dir: str, as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    return K.containment_daily_metrics(kill_switch_events(spark, data_dir), as_of)


def agent_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-agent triage view: span volume and threats, guardrail failures and
    blocks, watchdog and manual triggers, and whether the agent is contained now."""
    verdicts = S.scan_requests_verdicts(load(spark, data_dir, "scan_requests"), load(spark, data_dir, "canaries"),
                                        load(spark, data_dir, "tool_schemas"))
    log = _containment_log(spark, data_dir)
    return profile(load_spans(spark, data_dir), S.guardrail_results(verdicts), watchdog_decisions(spark, data_dir),
                   log, K.contained_agents(log))
