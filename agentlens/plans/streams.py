"""Streaming jobs over a data folder, run until the input is drained.

Each function starts its stream with an available-now trigger against the
checkpoint kept under the storage root, waits for it, and returns the
resulting table. Run again, it resumes from the checkpoint and only
processes files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agentlens.streaming import assemble, boundary, containment, guardrails, spans

_ROLLUP_COLUMNS = {
    "session_hourly": ["session_id", "framework", "hour", "span_count", "total_duration_sec", "avg_duration_ms",
                       "error_count", "max_threat_level", "total_input_tokens", "total_output_tokens"],
    "agent_daily": ["agent_id", "framework", "day", "total_spans", "error_count", "avg_latency_ms",
                    "max_threat_level", "high_threat_count"],
    "framework_daily": ["framework", "day", "total_calls", "avg_latency_ms", "total_duration_ms", "unique_sessions",
                        "total_input_tokens", "total_output_tokens"],
    "threat_hourly": ["threat_level", "hour", "framework", "event_count", "unique_agents"],
}


def stream_span_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    out = spans.stream_span_ingest(spark, data_dir)
    cols = ["sort_key", "trace_id", "span_id", "parent_span_id", "framework", "agent_id", "session_id", "user_id",
            "kind", "name", "start_time", "end_time", "duration_ms", "status", "error_message", "attributes",
            "threat_level", "gen_ai_system", "gen_ai_request_model", "gen_ai_usage_input_tokens",
            "gen_ai_usage_output_tokens", "created_at", "batch_id", "line_no"]
    return spark.read.parquet(out).select(*cols)


def _rollup(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spans.read_rollup(spark, spans.stream_rollup(spark, data_dir, name), _ROLLUP_COLUMNS[name])


def stream_session_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rollup(spark, data_dir, "session_hourly")


def stream_agent_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rollup(spark, data_dir, "agent_daily")


def stream_framework_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rollup(spark, data_dir, "framework_daily")


def stream_threat_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rollup(spark, data_dir, "threat_hourly")


def stream_boundary_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return boundary.read_alerts(spark, boundary.stream_boundary_alerts(spark, data_dir))


def stream_guardrails(spark: SparkSession, data_dir: str) -> DataFrame:
    return guardrails.read_results(spark, guardrails.stream_guardrails(spark, data_dir))


def stream_watchdog(spark: SparkSession, data_dir: str) -> DataFrame:
    return containment.read_watchdog(spark, containment.stream_watchdog(spark, data_dir))


def stream_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    return containment.read_contained(spark, containment.stream_containment(spark, data_dir))


def stream_span_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    return assemble.read_assembled(spark, assemble.stream_span_assemble(spark, data_dir))
