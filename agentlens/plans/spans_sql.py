"""DuckDB SQL stating what the span jobs return, over the input tables as views.

These are independent statements of the results (written with plain window
functions and JSON functions), used by the tests to check the Spark jobs.
Timestamps come out as UTC wall-clock values without a zone.
"""

from __future__ import annotations

EPOCH = "TIMESTAMP '1970-01-01 00:00:00'"


def _token(key: str) -> str:
    path = f"'$.\"{key}\"'"
    return f"""CASE WHEN json_type(_obj, {path}) IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(_obj, {path}) AS BIGINT)
              WHEN json_type(_obj, {path}) = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(_obj, {path}), '[0-9]+')
                THEN TRY_CAST(json_extract_string(_obj, {path}) AS BIGINT)
              ELSE 0 END"""


def _threat(attrs: str, status: str, duration: str) -> str:
    a = f"lower(coalesce({attrs}, ''))"
    return f"""CASE WHEN contains({a}, 'prompt_injection') OR contains({a}, 'exfiltration') THEN 4
              WHEN contains({a}, 'unauthorized_tool') THEN 3
              WHEN {status} = 'ERROR' THEN 2
              WHEN {duration} > 30000 THEN 1 ELSE 0 END"""


NORMALIZED_SPANS_SQL = f"""
SELECT
  coalesce(trace_id, '') || '_' || coalesce(span_id, '') AS sort_key,
  coalesce(trace_id, '') AS trace_id,
  coalesce(span_id, '') AS span_id,
  coalesce(parent_span_id, '') AS parent_span_id,
  coalesce(framework, 'unknown') AS framework,
  coalesce(agent_id, 'unknown') AS agent_id,
  coalesce(session_id, '') AS session_id,
  coalesce(user_id, 'anonymous') AS user_id,
  coalesce(kind, 'agent') AS kind,
  coalesce(name, '') AS name,
  {EPOCH} + to_microseconds(CAST(coalesce(round(start_time * 1000000), 0) AS BIGINT)) AS start_time,
  CASE WHEN end_time IS NULL OR end_time = 0 THEN NULL
       ELSE {EPOCH} + to_microseconds(CAST(round(end_time * 1000000) AS BIGINT)) END AS end_time,
  coalesce(duration_ms, 0.0) AS duration_ms,
  coalesce(status, 'OK') AS status,
  coalesce(error_message, '') AS error_message,
  coalesce(attributes, '{{}}') AS attributes,
  CAST({_threat("attributes", "status", "duration_ms")} AS INTEGER) AS threat_level,
  coalesce(json_extract_string(_obj, '$."gen_ai.system"'), '') AS gen_ai_system,
  coalesce(json_extract_string(_obj, '$."gen_ai.request.model"'), '') AS gen_ai_request_model,
  coalesce({_token("gen_ai.usage.input_tokens")}, 0) AS gen_ai_usage_input_tokens,
  coalesce({_token("gen_ai.usage.output_tokens")}, 0) AS gen_ai_usage_output_tokens,
  received_at AT TIME ZONE 'UTC' AS created_at,
  batch_id,
  line_no
FROM (SELECT *, CASE WHEN json_type(TRY_CAST(attributes AS JSON)) = 'OBJECT' THEN TRY_CAST(attributes AS JSON) END AS _obj
      FROM raw_spans)
"""

SPANS_CTE = f"""
WITH normalized AS ({NORMALIZED_SPANS_SQL}),
spans AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY trace_id, span_id, start_time
      ORDER BY created_at DESC NULLS LAST, batch_id DESC NULLS LAST, line_no DESC NULLS LAST) AS rn
    FROM normalized)
  WHERE rn = 1
)
"""

FRAMEWORK_ACTIVE_SESSIONS_SQL = SPANS_CTE + """,
active AS (SELECT DISTINCT framework, date_trunc('day', start_time) AS day, session_id FROM spans WHERE kind = 'llm')
SELECT d.framework, d.day, count(DISTINCT a.session_id) FILTER (a.day = d.day) AS sessions_1d,
       count(DISTINCT a.session_id) FILTER (a.day > d.day - INTERVAL 7 DAY) AS sessions_7d, count(DISTINCT a.session_id) AS sessions_30d
FROM (SELECT DISTINCT framework, day FROM active) d
JOIN active a ON a.framework = d.framework AND a.day <= d.day AND a.day > d.day - INTERVAL 30 DAY
GROUP BY d.framework, d.day
"""

SPAN_NORMALIZE_SQL = NORMALIZED_SPANS_SQL

SPAN_THREAT_LEVEL_SQL = f"""
SELECT batch_id, line_no, trace_id, span_id,
       CAST({_threat("attributes", "status", "duration_ms")} AS INTEGER) AS threat_level
FROM raw_spans
"""

DEDUP_LATEST_SQL = SPANS_CTE + """
SELECT trace_id, span_id, start_time, sort_key, parent_span_id, framework, agent_id, session_id, user_id, kind,
       name, end_time, duration_ms, status, error_message, attributes, threat_level, gen_ai_system,
       gen_ai_request_model, gen_ai_usage_input_tokens, gen_ai_usage_output_tokens, created_at, batch_id, line_no
FROM spans
"""

SESSION_HOURLY_BODY = """
SELECT session_id, framework, date_trunc('hour', start_time) AS hour,
       count(*) AS span_count, sum(duration_ms / 1000.0) AS total_duration_sec,
       avg(duration_ms) AS avg_duration_ms, CAST(count_if(status = 'ERROR') AS BIGINT) AS error_count,
       max(threat_level) AS max_threat_level,
       CAST(sum(gen_ai_usage_input_tokens) AS BIGINT) AS total_input_tokens,
       CAST(sum(gen_ai_usage_output_tokens) AS BIGINT) AS total_output_tokens
FROM spans GROUP BY ALL
"""
SESSION_HOURLY_SQL = SPANS_CTE + SESSION_HOURLY_BODY

AGENT_DAILY_BODY = """
SELECT agent_id, framework, date_trunc('day', start_time) AS day,
       count(*) AS total_spans, CAST(count_if(status = 'ERROR') AS BIGINT) AS error_count,
       avg(duration_ms) AS avg_latency_ms, max(threat_level) AS max_threat_level,
       CAST(count_if(threat_level >= 3) AS BIGINT) AS high_threat_count
FROM spans GROUP BY ALL
"""
AGENT_DAILY_SQL = SPANS_CTE + AGENT_DAILY_BODY

FRAMEWORK_DAILY_BODY = """
SELECT framework, date_trunc('day', start_time) AS day, count(*) AS total_calls,
       avg(duration_ms) AS avg_latency_ms, sum(duration_ms) AS total_duration_ms,
       count(DISTINCT session_id) AS unique_sessions,
       CAST(sum(gen_ai_usage_input_tokens) AS BIGINT) AS total_input_tokens,
       CAST(sum(gen_ai_usage_output_tokens) AS BIGINT) AS total_output_tokens
FROM spans WHERE kind = 'llm' GROUP BY ALL
"""
FRAMEWORK_DAILY_SQL = SPANS_CTE + FRAMEWORK_DAILY_BODY

THREAT_HOURLY_BODY = """
SELECT threat_level, date_trunc('hour', start_time) AS hour, framework, count(*) AS event_count,
       count(DISTINCT agent_id) AS unique_agents
FROM spans WHERE threat_level >= 2 GROUP BY ALL
"""
THREAT_HOURLY_SQL = SPANS_CTE + THREAT_HOURLY_BODY

SESSION_STATS_SQL = SPANS_CTE + f"""
, hourly AS ({SESSION_HOURLY_BODY})
SELECT session_id, framework, hour,
       CAST(row_number() OVER (PARTITION BY session_id ORDER BY hour DESC, framework) AS INTEGER) AS rank,
       span_count, total_duration_sec, avg_duration_ms, error_count, max_threat_level, total_input_tokens,
       total_output_tokens
FROM hourly
"""

AGENT_STATS_SQL = SPANS_CTE + f"""
, daily AS ({AGENT_DAILY_BODY})
SELECT agent_id, framework, day,
       CAST(row_number() OVER (PARTITION BY agent_id ORDER BY day DESC, framework) AS INTEGER) AS rank,
       total_spans, error_count, avg_latency_ms, max_threat_level, high_threat_count
FROM daily
"""

FRAMEWORK_USAGE_SQL = SPANS_CTE + f"""
, daily AS ({FRAMEWORK_DAILY_BODY})
SELECT framework, day, CAST(row_number() OVER (PARTITION BY framework ORDER BY day DESC) AS INTEGER) AS rank,
       total_calls, avg_latency_ms, total_duration_ms, unique_sessions, total_input_tokens, total_output_tokens
FROM daily WHERE day > TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 7 DAY
"""

THREAT_TIMELINE_SQL = SPANS_CTE + f"""
, hourly AS ({THREAT_HOURLY_BODY})
SELECT threat_level, hour, framework,
       CAST(row_number() OVER (ORDER BY hour DESC, threat_level DESC, framework) AS INTEGER) AS rank,
       event_count, unique_agents
FROM hourly WHERE threat_level >= 3 AND hour > TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 24 HOUR
"""

TRACE_LOOKUP_SQL = SPANS_CTE + """
SELECT trace_id, CAST(row_number() OVER (PARTITION BY trace_id ORDER BY start_time, span_id) AS INTEGER) AS position,
       span_id, parent_span_id, name, kind, agent_id, start_time, end_time, duration_ms, status, threat_level
FROM spans
"""

SESSION_SUMMARY_BODY = """
SELECT session_id, user_id, framework, min(start_time) AS start_time, max(end_time) AS end_time,
       count(*) AS total_spans, CAST(count_if(status = 'ERROR') AS BIGINT) AS error_count,
       avg(duration_ms) AS avg_duration_ms, max(threat_level) AS max_threat_level
FROM spans GROUP BY ALL
"""
SESSION_SUMMARY_SQL = SPANS_CTE + SESSION_SUMMARY_BODY

THREAT_SEARCH_SQL = SPANS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY start_time DESC, trace_id, span_id) AS INTEGER) AS rank,
       trace_id, span_id, agent_id, session_id, name, start_time, threat_level, status, attributes
FROM spans
WHERE threat_level >= 3 AND start_time BETWEEN TIMESTAMP '1970-01-01 00:00:00' AND TIMESTAMP '2100-01-01 00:00:00'
ORDER BY start_time DESC, trace_id, span_id
LIMIT 1000
"""

COST_ANALYSIS_SQL = SPANS_CTE + """
SELECT session_id, framework, count(*) AS span_count, sum(duration_ms / 1000.0) AS total_seconds,
       avg(duration_ms) AS avg_latency_ms, CAST(sum(gen_ai_usage_input_tokens) AS BIGINT) AS total_input_tokens,
       CAST(sum(gen_ai_usage_output_tokens) AS BIGINT) AS total_output_tokens
FROM spans WHERE kind = 'llm' GROUP BY ALL
"""

TOP_AGENTS_SQL = SPANS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY total_spans DESC, agent_id, framework) AS INTEGER) AS rank, *
FROM (
  SELECT agent_id, framework, count(*) AS total_spans, CAST(count_if(status = 'ERROR') AS BIGINT) AS errors,
         avg(duration_ms) AS avg_duration_ms
  FROM spans WHERE start_time > TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 24 HOUR GROUP BY ALL)
ORDER BY rank LIMIT 10
"""

SPAN_PROVIDER_SQL = SPANS_CTE + """
SELECT trace_id, span_id, start_time,
       CASE WHEN coalesce(json_extract_string(TRY_CAST(attributes AS JSON), '$."gen_ai.system"'), '') <> ''
            THEN json_extract_string(TRY_CAST(attributes AS JSON), '$."gen_ai.system"')
            WHEN framework = 'google' THEN 'vertexai' WHEN framework = 'aws' THEN 'bedrock'
            WHEN framework = 'azure' THEN 'azure-openai' ELSE framework END AS gen_ai_system,
       CAST(CASE lower(kind) WHEN 'agent' THEN 1 WHEN 'tool' THEN 2 WHEN 'llm' THEN 3 WHEN 'retrieval' THEN 4
            WHEN 'action' THEN 5 ELSE 1 END AS INTEGER) AS kind_code,
       CASE WHEN status = 'OK' THEN 'OK' ELSE 'ERROR' END AS status_code
FROM spans
"""

SPAN_RETENTION_SQL = SPANS_CTE + """
SELECT trace_id, span_id, start_time, agent_id, session_id, status, threat_level, created_at
FROM spans WHERE created_at + INTERVAL 30 DAY > TIMESTAMP '2027-01-01 00:00:00'
"""

AGENT_SESSIONS_SQL = SPANS_CTE + """
, per_session AS (
  SELECT session_id,
         arg_min(user_id, (start_time, span_id)) AS user_id,
         arg_min(framework, (start_time, span_id)) AS framework,
         min(start_time) AS start_time, max(end_time) AS end_time, count(*) AS total_spans,
         CAST(sum(gen_ai_usage_input_tokens + gen_ai_usage_output_tokens) AS BIGINT) AS total_tokens,
         CAST(count_if(threat_level >= 3) AS BIGINT) AS threat_events,
         bool_or(end_time IS NULL) AS open
  FROM spans GROUP BY session_id),
costs AS (
  SELECT session_id, arg_max(value, (ts, seq)) AS cost FROM watchdog_log
  WHERE event_type = 'cost_update' AND value IS NOT NULL AND session_id IS NOT NULL GROUP BY session_id)
SELECT p.session_id, user_id, framework, start_time, end_time, total_spans, total_tokens, threat_events,
       coalesce(c.cost, 0.0) AS total_cost_usd, CASE WHEN open THEN 'active' ELSE 'ended' END AS status
FROM per_session p LEFT JOIN costs c USING (session_id)
"""

SECURITY_EVENTS_CTE = """
security_events AS (
  SELECT * EXCLUDE (rn, received_at) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY version DESC NULLS LAST,
                                 received_at DESC NULLS LAST, description DESC) AS rn
    FROM (
      SELECT substr(sha256(coalesce(trace_id, '') || event_type
                           || strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')), 1, 32) AS event_id,
             coalesce(trace_id, '') AS trace_id, coalesce(span_id, '') AS span_id, event_type,
             coalesce(severity, 'LOW') AS severity, coalesce(source, 'system') AS source,
             coalesce(description, '') AS description, coalesce(evidence, '{}') AS evidence,
             coalesce(mitigations, '[]') AS mitigations, created_at AT TIME ZONE 'UTC' AS created_at,
             version, received_at
      FROM security_reports))
  WHERE rn = 1)
"""

SECURITY_EVENT_INGEST_SQL = "WITH " + SECURITY_EVENTS_CTE + """
SELECT event_id, trace_id, span_id, event_type, severity, source, description, evidence, mitigations, created_at,
       version
FROM security_events
"""

SECURITY_EVENT_RETENTION_SQL = "WITH " + SECURITY_EVENTS_CTE + """
SELECT event_id, trace_id, event_type, severity, created_at, version FROM security_events
WHERE created_at + INTERVAL 90 DAY > TIMESTAMP '2027-01-01 00:00:00'
"""

SESSION_SECURITY_EVENTS_SQL = SPANS_CTE + ", " + SECURITY_EVENTS_CTE + """
, pairs AS (SELECT DISTINCT session_id, trace_id FROM spans)
SELECT p.session_id, e.event_id,
       CAST(row_number() OVER (PARTITION BY p.session_id ORDER BY e.created_at DESC, e.event_id) AS INTEGER) AS rank,
       e.trace_id, e.span_id, e.event_type, e.severity, e.description, e.created_at
FROM security_events e JOIN pairs p ON p.trace_id = e.trace_id
"""

SESSION_REPORT_SQL = SPANS_CTE + ", " + SECURITY_EVENTS_CTE + f"""
, pairs AS (SELECT DISTINCT session_id, trace_id FROM spans),
lists AS (
  SELECT p.session_id,
         list(struct_pack(event_id := e.event_id, event_type := e.event_type, severity := e.severity,
                          description := e.description, created_at := e.created_at)
              ORDER BY e.created_at DESC, e.event_id) AS events
  FROM security_events e JOIN pairs p ON p.trace_id = e.trace_id GROUP BY p.session_id),
summary AS ({SESSION_SUMMARY_BODY})
SELECT s.session_id, s.user_id, s.framework, s.start_time, s.end_time, s.total_spans, s.error_count,
       s.avg_duration_ms, s.max_threat_level, coalesce(l.events, []) AS events
FROM summary s LEFT JOIN lists l ON l.session_id = s.session_id
"""
