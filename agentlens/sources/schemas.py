"""Explicit schemas of the input tables.

Jobs read with these schemas instead of inferring, so that a file with a
missing or extra column fails loudly and streams can be declared up front.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, T, B = StringType(), LongType(), IntegerType(), DoubleType(), TimestampType(), BooleanType()

RAW_SPANS = _struct(
    ("received_at", T), ("batch_id", L), ("line_no", I),
    ("trace_id", S), ("span_id", S), ("parent_span_id", S), ("framework", S),
    ("agent_id", S), ("session_id", S), ("user_id", S), ("kind", S), ("name", S),
    ("status", S), ("error_message", S), ("start_time", D), ("end_time", D),
    ("duration_ms", D), ("attributes", S),
)

SPAN_POSTS = _struct(("post_id", L), ("received_at", T), ("content_type", S), ("body", S))

SPAN_RECORDS = _struct(
    ("seq", L), ("ts", T), ("record_type", S), ("span_id", S), ("trace_id", S),
    ("parent_span_id", S), ("session_id", S), ("user_id", S), ("framework", S),
    ("agent_id", S), ("name", S), ("kind", S), ("status", S), ("error_message", S),
    ("attributes", S),
)

CALLBACK_EVENTS = _struct(
    ("seq", L), ("ts", T), ("run_id", S), ("parent_run_id", S), ("framework", S),
    ("callback", S), ("phase", S), ("session_id", S), ("agent_id", S), ("payload", S),
)

SECURITY_REPORTS = _struct(
    ("received_at", T), ("trace_id", S), ("span_id", S), ("event_type", S),
    ("severity", S), ("source", S), ("description", S), ("evidence", S),
    ("mitigations", S), ("created_at", T), ("version", I),
)

SCAN_REQUESTS = _struct(
    ("seq", L), ("ts", T), ("route", S), ("agent_id", S), ("session_id", S),
    ("input_text", S), ("context", S), ("output_text", S), ("tool_name", S),
    ("tool_params", S),
)

CANARIES = _struct(("token", S), ("data_type", S), ("created_at", T), ("active", B))

TOOL_SCHEMAS = StructType([
    StructField("tool_name", S, True),
    StructField("registered_at", T, True),
    StructField("required", ArrayType(S, True), True),
    StructField("params", ArrayType(_struct(("name", S), ("type", S)), True), True),
])

AGENT_METRICS = StructType([
    StructField("seq", L, True), StructField("ts", T, True), StructField("agent_id", S, True),
    StructField("kind", S, True), StructField("task_complexity_avg", D, True),
    StructField("response_length_avg", D, True), StructField("reasoning_steps_avg", D, True),
    StructField("tool_usage_pattern", ArrayType(S, True), True),
])

BOUNDARY_EVENTS = _struct(
    ("ts", T), ("event_type", S), ("pid", L), ("ppid", L), ("uid", L), ("comm", S),
    ("args", S), ("metadata", S),
)

WATCHDOG_LOG = _struct(
    ("seq", L), ("ts", T), ("agent_id", S), ("event_type", S), ("session_id", S),
    ("container_id", S), ("value", D),
)

CONTAINMENT_LOG = _struct(
    ("seq", L), ("ts", T), ("entry_type", S), ("agent_id", S), ("session_id", S),
    ("reason", S), ("threat_score", D), ("container_id", S), ("status", S),
    ("detection_time_ms", D), ("containment_time_ms", D), ("total_time_ms", D),
)

NETWORK_RANGES = _struct(("entry_id", L), ("listed_at", T), ("cidr", S), ("label", S))

CONTAINER_EVENTS = StructType([StructField("seq", L, True), *BOUNDARY_EVENTS.fields])

SCHEMAS: dict[str, StructType] = {
    "raw_spans": RAW_SPANS,
    "nested_spans": RAW_SPANS,
    "network_ranges": NETWORK_RANGES,
    "container_events": CONTAINER_EVENTS,
    "span_posts": SPAN_POSTS,
    "span_records": SPAN_RECORDS,
    "callback_events": CALLBACK_EVENTS,
    "security_reports": SECURITY_REPORTS,
    "scan_requests": SCAN_REQUESTS,
    "canaries": CANARIES,
    "tool_schemas": TOOL_SCHEMAS,
    "agent_metrics": AGENT_METRICS,
    "boundary_events": BOUNDARY_EVENTS,
    "watchdog_log": WATCHDOG_LOG,
    "containment_log": CONTAINMENT_LOG,
}
