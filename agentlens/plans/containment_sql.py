"""DuckDB SQL stating what the watchdog and containment jobs return.

Written with plain window functions over each agent's whole log, as an
independent statement of the bucketed prefix scans the jobs use.
"""

from __future__ import annotations

from agentlens.plans.spans_sql import DEDUP_LATEST_SQL

WATCHDOG_CTE = """
WITH log AS (
  SELECT seq, ts AT TIME ZONE 'UTC' AS ts, agent_id, event_type, session_id, container_id, value FROM watchdog_log),
cur AS (
  SELECT *, last_value(CASE WHEN event_type IN ('track', 'untrack') THEN seq END IGNORE NULLS) OVER (
      PARTITION BY agent_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mark_seq
  FROM log),
marks AS (SELECT seq AS m_seq, event_type AS m_kind, session_id AS m_session, container_id AS m_container FROM log
          WHERE event_type IN ('track', 'untrack')),
signals AS (
  SELECT c.seq, c.ts, c.agent_id, c.event_type, c.value, m.m_seq AS period_seq, m.m_session AS period_session_id,
         m.m_container AS period_container_id
  FROM cur c JOIN marks m ON m.m_seq = c.mark_seq
  WHERE m.m_kind = 'track' AND c.event_type IN ('loop_detected', 'cost_update', 'network_connection', 'memory_usage')),
marked AS (
  SELECT *, lead(ts) OVER (PARTITION BY agent_id ORDER BY ts, seq) AS next_ts FROM log
  WHERE event_type IN ('track', 'untrack')),
periods AS (
  SELECT agent_id, CAST(row_number() OVER (PARTITION BY agent_id ORDER BY ts, seq) AS INTEGER) AS period_no,
         seq AS track_seq, ts AS start_time, next_ts AS end_time, session_id, container_id
  FROM marked WHERE event_type = 'track'),
nth AS (
  SELECT *, row_number() OVER (PARTITION BY agent_id, period_seq, event_type ORDER BY ts, seq) AS n FROM signals)
"""

WATCHDOG_STATE_SQL = WATCHDOG_CTE + """
SELECT p.agent_id, p.period_no, p.track_seq, p.start_time, p.end_time, p.session_id, p.container_id,
       CAST(coalesce(count_if(s.event_type = 'loop_detected'), 0) AS BIGINT) AS loops,
       CAST(coalesce(count_if(s.event_type = 'network_connection'), 0) AS BIGINT) AS connections,
       coalesce(arg_max(s.value, (s.ts, s.seq)) FILTER (WHERE s.event_type = 'cost_update' AND s.value IS NOT NULL), 0.0)
         AS last_cost,
       coalesce(arg_max(s.value, (s.ts, s.seq)) FILTER (WHERE s.event_type = 'memory_usage' AND s.value IS NOT NULL), 0.0)
         AS last_memory
FROM periods p LEFT JOIN signals s ON s.agent_id = p.agent_id AND s.period_seq = p.track_seq
GROUP BY ALL
"""

WATCHDOG_STATE_HISTORY_SQL = WATCHDOG_CTE + """,
each AS (
  SELECT p.agent_id, p.track_seq, p.start_time, p.end_time, count_if(s.event_type = 'loop_detected') AS loops,
         count_if(s.event_type = 'network_connection') AS connections,
         max(s.value) FILTER (s.event_type = 'cost_update' AND NOT isnan(s.value)) AS cost,
         max(s.value) FILTER (s.event_type = 'memory_usage' AND NOT isnan(s.value)) AS memory
  FROM periods p LEFT JOIN signals s ON s.agent_id = p.agent_id AND s.period_seq = p.track_seq
  GROUP BY ALL)
SELECT agent_id, date_trunc('day', start_time) AS window_start, count(*) AS periods, count_if(end_time IS NULL)::BIGINT AS open_periods,
       avg(epoch_us(end_time - start_time) / 1e6) AS mean_duration_sec, max(epoch_us(end_time - start_time) / 1e6) AS max_duration_sec,
       max(loops)::BIGINT AS max_loops, max(connections)::BIGINT AS max_connections, max(cost) AS max_cost, max(memory) AS max_memory
FROM each GROUP BY ALL
"""

WATCHDOG_LOOPS_SQL = WATCHDOG_CTE + """
SELECT seq, agent_id, ts, period_session_id AS session_id, period_container_id AS container_id, n AS loop_count,
       0.95 AS threat_score, 'Infinite loop detected: ' || n || ' iterations' AS reason
FROM nth WHERE event_type = 'loop_detected' AND n > 10
"""

WATCHDOG_CONNECTIONS_SQL = WATCHDOG_CTE + """
SELECT seq, agent_id, ts, period_session_id AS session_id, period_container_id AS container_id,
       n AS connection_count, 0.75 AS threat_score, 'Abnormal network activity: ' || n || ' connections' AS reason
FROM nth WHERE event_type = 'network_connection' AND n > 50
"""

WATCHDOG_COST_SQL = WATCHDOG_CTE + """
SELECT seq, agent_id, ts, period_session_id AS session_id, period_container_id AS container_id, value,
       0.85 AS threat_score, 'Cost threshold exceeded: $' || CAST(CAST(value AS DECIMAL(38, 2)) AS VARCHAR) AS reason
FROM signals WHERE event_type = 'cost_update' AND value > 100.0
"""

WATCHDOG_MEMORY_SQL = WATCHDOG_CTE + """
SELECT seq, agent_id, ts, period_session_id AS session_id, period_container_id AS container_id, value,
       0.8 AS threat_score, 'Memory threshold exceeded: ' || CAST(CAST(value AS DECIMAL(38, 2)) AS VARCHAR) || 'MB'
       AS reason
FROM signals WHERE event_type = 'memory_usage' AND value > 4096
"""

WATCHDOG_DURATION_SQL = WATCHDOG_CTE + """
SELECT track_seq AS seq, agent_id, start_time + INTERVAL 300 SECOND AS ts, session_id, container_id,
       0.8 AS threat_score, 'Max duration exceeded: 300s' AS reason
FROM periods
WHERE epoch_us(coalesce(end_time, TIMESTAMP '2027-01-01 00:00:00')) - epoch_us(start_time) > 300000000
"""

CONTAINMENT_CTE = """
WITH log AS (
  SELECT seq, ts AT TIME ZONE 'UTC' AS ts, entry_type, agent_id, session_id, reason, threat_score, container_id,
         status, detection_time_ms, containment_time_ms, total_time_ms
  FROM containment_log),
events AS (
  SELECT seq, 'ks_' || CAST(epoch_us(ts) // 1000 AS VARCHAR) || '_' || substr(agent_id, 1, 8) AS event_id, agent_id,
         coalesce(session_id, '') AS session_id,
         CASE WHEN coalesce(threat_score, 0.8) >= 0.9 THEN 'terminate'
              WHEN coalesce(threat_score, 0.8) >= 0.7 THEN 'honeypot' ELSE 'quarantine' END AS action,
         coalesce(threat_score, 0.8) AS threat_score, coalesce(container_id, 'unknown') AS container_id,
         coalesce(detection_time_ms, 0.0) AS detection_time_ms, coalesce(containment_time_ms, 0.0) AS containment_time_ms,
         coalesce(total_time_ms, 0.0) AS total_time_ms, coalesce(status, 'pending') AS status, ts AS created_at
  FROM log WHERE entry_type = 'trigger'),
cur AS (
  SELECT *, last_value(CASE WHEN entry_type = 'trigger' THEN seq END IGNORE NULLS) OVER (
      PARTITION BY agent_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS t_seq
  FROM log),
releases AS (
  SELECT r.seq, r.agent_id, r.ts, r.t_seq, coalesce(t.status, 'pending') AS t_status,
         row_number() OVER (PARTITION BY r.agent_id, r.t_seq ORDER BY r.ts, r.seq) AS nth
  FROM cur r LEFT JOIN log t ON t.seq = r.t_seq
  WHERE r.entry_type = 'release'),
outcomes AS (
  SELECT seq, agent_id, ts, (t_seq IS NOT NULL AND t_status <> 'terminated' AND nth = 1) AS released,
         CASE WHEN t_seq IS NOT NULL AND (t_status = 'terminated' OR nth = 1) THEN t_status END AS prior_status, t_seq
  FROM releases),
latest AS (
  SELECT agent_id, arg_max(seq, (ts, seq)) AS trigger_seq FROM log WHERE entry_type = 'trigger' GROUP BY agent_id),
contained AS (
  SELECT l.agent_id, l.trigger_seq, t.ts AS since, t.reason, coalesce(t.threat_score, 0.8) AS threat_score,
         CASE WHEN coalesce(t.threat_score, 0.8) >= 0.9 THEN 'terminate'
              WHEN coalesce(t.threat_score, 0.8) >= 0.7 THEN 'honeypot' ELSE 'quarantine' END AS action,
         'ks_' || CAST(epoch_us(t.ts) // 1000 AS VARCHAR) || '_' || substr(l.agent_id, 1, 8) AS event_id,
         coalesce(t.status, 'pending') AS status, coalesce(t.total_time_ms, 0.0) AS total_time_ms
  FROM latest l JOIN log t ON t.seq = l.trigger_seq
  WHERE NOT EXISTS (SELECT 1 FROM outcomes o WHERE o.released AND o.agent_id = l.agent_id AND o.t_seq = l.trigger_seq))
"""

CONTAINMENT_EVENT_INGEST_SQL = CONTAINMENT_CTE + """
SELECT seq, event_id, agent_id, session_id, action, threat_score, container_id, detection_time_ms,
       containment_time_ms, total_time_ms, status, created_at FROM events
"""

CONTAINMENT_RELEASE_SQL = CONTAINMENT_CTE + "SELECT seq, agent_id, ts, released, prior_status FROM outcomes"

CONTAINED_AGENTS_SQL = CONTAINMENT_CTE + """
SELECT agent_id, trigger_seq, since, reason, threat_score, action, event_id, status, total_time_ms FROM contained
"""

CONTAINMENT_ACTIVITY_SQL = CONTAINMENT_CTE + f""",
cuts AS (
  SELECT agent_id, ts, seq, true AS contains FROM log WHERE entry_type = 'trigger'
  UNION ALL SELECT agent_id, ts, seq, false FROM outcomes WHERE released),
stretches AS (SELECT *, lead(ts) OVER (PARTITION BY agent_id ORDER BY ts, seq) AS until FROM cuts),
spans AS ({DEDUP_LATEST_SQL})
SELECT c.seq, c.agent_id, c.ts AS since, c.until, any_value(e.action) AS action, any_value(e.status) AS status,
       count(s.start_time) AS spans, count(*) FILTER (s.threat_level >= 3) AS high_threat_spans,
       min(s.start_time) AS first_span_at, max(s.start_time) AS last_span_at
FROM stretches c JOIN events e USING (seq)
LEFT JOIN spans s ON s.agent_id = c.agent_id AND s.start_time >= c.ts AND (c.until IS NULL OR s.start_time < c.until)
WHERE c.contains GROUP BY c.seq, c.agent_id, c.ts, c.until
"""

TIMING_VIOLATIONS_SQL = CONTAINMENT_CTE + """
SELECT seq, event_id, 500.0::DOUBLE AS budget_ms, total_time_ms AS actual_ms, total_time_ms - 500.0 AS exceeded_by_ms,
       created_at
FROM events WHERE total_time_ms > 500.0
"""

CONTAINMENT_METRICS_SQL = CONTAINMENT_CTE + """
SELECT (SELECT count(*) FROM contained) AS total_contained,
       coalesce((SELECT avg(total_time_ms) FROM contained), 0.0) AS avg_containment_time_ms,
       coalesce((SELECT max(total_time_ms) FROM contained), 0.0) AS max_containment_time_ms,
       (SELECT count(*) FROM events WHERE total_time_ms > 500.0) AS timing_violations_count,
       500.0::DOUBLE AS budget_ms, true AS honeypot_enabled
"""

CONTAINMENT_DAILY_METRICS_SQL = CONTAINMENT_CTE + """
SELECT count(*) AS total_events, coalesce(avg(total_time_ms), 0.0) AS avg_containment_time_ms,
       coalesce(max(total_time_ms), 0.0) AS max_containment_time_ms,
       CAST(count_if(total_time_ms > 500) AS BIGINT) AS budget_exceeded_count,
       CAST(count_if(status = 'terminated') AS BIGINT) AS terminations,
       CAST(count_if(status = 'quarantined') AS BIGINT) AS quarantines
FROM events WHERE created_at > TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 24 HOUR
"""


def _decision(trigger_type: str, select_sql: str) -> str:
    return f"""SELECT seq, '{trigger_type}' AS trigger_type, agent_id, ts, session_id, container_id,
       CAST(threat_score AS DOUBLE) AS threat_score, reason FROM ({select_sql})"""


def _body(sql: str) -> str:
    """The final SELECT of a statement that starts with the shared watchdog CTE."""
    return sql[len(WATCHDOG_CTE):]


WATCHDOG_CONTAINMENT_SQL = WATCHDOG_CTE + f"""
, triggers AS (
  {_decision('loop', _body(WATCHDOG_LOOPS_SQL))}
  UNION ALL {_decision('cost', _body(WATCHDOG_COST_SQL))}
  UNION ALL {_decision('connections', _body(WATCHDOG_CONNECTIONS_SQL))}
  UNION ALL {_decision('memory', _body(WATCHDOG_MEMORY_SQL))}
  UNION ALL {_decision('duration', _body(WATCHDOG_DURATION_SQL))})
SELECT seq, trigger_type, agent_id, ts, session_id, container_id, threat_score, reason,
       CASE WHEN threat_score >= 0.9 THEN 'terminate' WHEN threat_score >= 0.7 THEN 'honeypot'
            ELSE 'quarantine' END AS action,
       'ks_' || CAST(epoch_us(ts) // 1000 AS VARCHAR) || '_' || substr(agent_id, 1, 8) AS event_id,
       'pending' AS status
FROM triggers
"""

CONTAINMENT_DECISION_SQL = f"""
WITH watchdog AS ({WATCHDOG_CONTAINMENT_SQL}),
manual AS (
  SELECT seq, ts AT TIME ZONE 'UTC' AS ts, agent_id, coalesce(session_id, '') AS session_id,
         coalesce(container_id, 'unknown') AS container_id, reason, coalesce(threat_score, 0.8) AS threat_score
  FROM containment_log WHERE entry_type = 'trigger')
SELECT 'watchdog' AS source, seq, trigger_type, agent_id, session_id, container_id, ts, reason, threat_score, action,
       event_id, status FROM watchdog
UNION ALL
SELECT 'manual', seq, 'manual', agent_id, session_id, container_id, ts, reason, threat_score,
       CASE WHEN threat_score >= 0.9 THEN 'terminate' WHEN threat_score >= 0.7 THEN 'honeypot' ELSE 'quarantine' END,
       'ks_' || CAST(epoch_us(ts) // 1000 AS VARCHAR) || '_' || substr(agent_id, 1, 8), 'pending'
FROM manual
"""

# The stream's clock is the latest event time it has seen: the greatest ts of the log.
STREAM_WATCHDOG_SQL = WATCHDOG_CONTAINMENT_SQL.replace(
    "TIMESTAMP '2027-01-01 00:00:00'", "(SELECT max(ts AT TIME ZONE 'UTC') FROM watchdog_log)"
)
