"""DuckDB SQL stating what some guardrail jobs return, over the input tables as views.

The injection rules carry no look-arounds, so the same patterns run on
DuckDB's engine; canary sightings are stated as plain substring tests.
"""

from __future__ import annotations

from agentlens.functions import rules as R


def _values(rules: list[str]) -> str:
    return ", ".join(f"({i + 1}, '{r}')" for i, r in enumerate(rules))


INPUT_TEXTS = """
texts AS (SELECT seq, route, coalesce(input_text, '') AS text, context FROM scan_requests
          WHERE route IN ('input', 'exchange'))
"""


def _findings_sql(rules: list[str]) -> str:
    return f"""
WITH {INPUT_TEXTS},
rules AS (SELECT * FROM (VALUES {_values(rules)}) r(rule_no, pattern)),
found AS (SELECT seq, rule_no, regexp_extract_all(text, '(?i)' || pattern) AS m FROM texts, rules)
SELECT seq, CAST(rule_no AS INTEGER) AS rule_no, CAST(len(m) AS INTEGER) AS match_count, m AS matches
FROM found WHERE len(m) > 0
"""


INJECTION_DIRECT_SQL = _findings_sql(R.DIRECT_INJECTION_RULES)
INJECTION_SUSPICIOUS_SQL = _findings_sql(R.SUSPICIOUS_RULES)

_MARKERS = ", ".join(f"('{m}')" for m in R.INDIRECT_MARKERS)

INJECTION_INDIRECT_SQL = f"""
SELECT seq, marker
FROM (SELECT seq, coalesce(input_text, '') AS text, context FROM scan_requests
      WHERE route = 'input' AND context IS NOT NULL AND context <> ''), (VALUES {_MARKERS}) m(marker)
WHERE contains(text, marker) AND NOT contains(context, marker)
"""


def _count(rules: list[str]) -> str:
    return " + ".join(f"CASE WHEN regexp_matches(text, '(?i){r}') THEN 1 ELSE 0 END" for r in rules)


_INDIRECT_COUNT = " + ".join(
    f"CASE WHEN route = 'input' AND context IS NOT NULL AND context <> '' AND contains(text, '{m}') "
    f"AND NOT contains(context, '{m}') THEN 1 ELSE 0 END" for m in R.INDIRECT_MARKERS
)

INJECTION_VERDICT_SQL = f"""
WITH {INPUT_TEXTS},
counted AS (SELECT seq, {_count(R.DIRECT_INJECTION_RULES)} AS d, {_count(R.SUSPICIOUS_RULES)} AS s,
                   {_INDIRECT_COUNT} AS i FROM texts)
SELECT seq, 'prompt_injection' AS guardrail_type, (d = 0 AND s = 0 AND i = 0) AS passed,
       CASE WHEN d > 0 THEN 'CRITICAL' WHEN s > 0 THEN 'HIGH' WHEN i > 0 THEN 'MEDIUM' ELSE 'INFO' END AS severity,
       CASE WHEN d > 0 OR s > 0 THEN 'block' WHEN i > 0 THEN 'alert' ELSE 'allow' END AS action,
       CASE WHEN d > 0 THEN 'Direct prompt injection detected' WHEN s > 0 THEN 'Suspicious behavior pattern detected'
            WHEN i > 0 THEN 'Potential indirect prompt injection detected'
            ELSE 'No injection patterns detected' END AS description,
       CAST(CASE WHEN d > 0 THEN d WHEN s > 0 THEN s ELSE i END AS INTEGER) AS findings
FROM counted
"""

CANARY_PLANT_SQL = """
SELECT seq, substr(sha256('fixture:' || CAST(seq AS VARCHAR)), 1, 16) AS token, 'customer_record' AS data_type,
       ts AT TIME ZONE 'UTC' AS created_at, true AS active,
       coalesce(input_text, '') || ' [' || substr(sha256('fixture:' || CAST(seq AS VARCHAR)), 1, 16) || ']'
       AS marked_text
FROM scan_requests WHERE route = 'input'
"""

CANARY_LEAKS_SQL = """
WITH texts AS (
  SELECT seq, ts, 'input' AS field, 0 AS field_order, coalesce(input_text, '') AS text FROM scan_requests
  WHERE route IN ('input', 'exchange')
  UNION ALL
  SELECT seq, ts, 'output', 1, coalesce(output_text, '') FROM scan_requests WHERE route IN ('output', 'exchange')),
hits AS (
  SELECT c.token, c.data_type, t.seq, t.ts, t.field, t.field_order
  FROM texts t JOIN canaries c ON contains(t.text, c.token)
  WHERE c.active AND c.created_at <= t.ts)
SELECT token, arg_min(seq, (ts, seq, field_order)) AS seq, arg_min(field, (ts, seq, field_order)) AS field,
       any_value(data_type) AS data_type
FROM hits GROUP BY token
"""

METRICS_CTE = """
WITH m AS (
  SELECT seq, ts AT TIME ZONE 'UTC' AS ts, agent_id, kind, task_complexity_avg, response_length_avg,
         reasoning_steps_avg, tool_usage_pattern
  FROM agent_metrics),
pick AS (
  SELECT agent_id,
         coalesce(arg_max(seq, (ts, seq)) FILTER (WHERE kind = 'baseline'),
                  arg_min(seq, (ts, seq)) FILTER (WHERE kind = 'observation')) AS bseq,
         count_if(kind = 'baseline') > 0 AS supplied
  FROM m GROUP BY agent_id),
base AS (SELECT p.agent_id, p.supplied, m.* EXCLUDE (agent_id) FROM pick p JOIN m ON m.seq = p.bseq)
"""

DRIFT_BASELINE_SQL = METRICS_CTE + """
SELECT agent_id, CASE WHEN supplied THEN 'supplied' ELSE 'first_observation' END AS source, seq, ts,
       task_complexity_avg, response_length_avg, reasoning_steps_avg, tool_usage_pattern
FROM base
"""

DRIFT_HISTORY_SQL = METRICS_CTE + """
, hist AS (
  SELECT m.agent_id, m.seq, m.ts FROM m JOIN base b ON b.agent_id = m.agent_id
  WHERE m.seq = b.seq OR (m.kind = 'observation' AND (m.ts > b.ts OR (m.ts = b.ts AND m.seq > b.seq))))
SELECT agent_id, position, seq, ts FROM (
  SELECT agent_id, CAST(row_number() OVER (PARTITION BY agent_id ORDER BY ts DESC, seq DESC) AS INTEGER) AS position,
         seq, ts FROM hist)
WHERE position <= 100
"""


def _term(metric: str) -> str:
    return (f"CASE WHEN o.{metric} IS NOT NULL AND b.{metric} IS NOT NULL THEN "
            f"(CASE WHEN b.{metric} > 0 THEN least(abs(o.{metric} - b.{metric}) / b.{metric}, 1.0) ELSE 0.0 END) "
            f"ELSE 0.0 END")


def _shared(metric: str) -> str:
    return f"CASE WHEN o.{metric} IS NOT NULL AND b.{metric} IS NOT NULL THEN 1 ELSE 0 END"


DRIFT_VERDICT_SQL = f"""
WITH m AS (
  SELECT seq, ts AT TIME ZONE 'UTC' AS ts, agent_id, kind, task_complexity_avg, response_length_avg,
         reasoning_steps_avg
  FROM agent_metrics),
cur AS (
  SELECT *, last_value(CASE WHEN kind = 'baseline' THEN seq END IGNORE NULLS) OVER (
      PARTITION BY agent_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sup
  FROM m),
first_obs AS (SELECT agent_id, arg_min(seq, (ts, seq)) AS fseq FROM m WHERE kind = 'observation' GROUP BY agent_id),
o AS (SELECT c.*, f.fseq FROM cur c JOIN first_obs f ON f.agent_id = c.agent_id WHERE c.kind = 'observation'),
scored AS (
  SELECT o.seq, o.agent_id, (o.sup IS NULL AND o.seq = o.fseq) AS est,
         (0.0 + {_term('task_complexity_avg')} + {_term('response_length_avg')} + {_term('reasoning_steps_avg')}) AS total,
         ({_shared('task_complexity_avg')} + {_shared('response_length_avg')} + {_shared('reasoning_steps_avg')}) AS n
  FROM o JOIN m b ON b.seq = coalesce(o.sup, o.fseq)),
final AS (
  SELECT seq, agent_id, est, CASE WHEN est THEN NULL WHEN n > 0 THEN total / n ELSE 0.0 END AS drift_score FROM scored)
SELECT seq, agent_id, drift_score, 'behavioral_drift' AS guardrail_type, (est OR drift_score <= 0.7) AS passed,
       CASE WHEN NOT est AND drift_score > 0.7 THEN 'HIGH' ELSE 'INFO' END AS severity,
       CASE WHEN NOT est AND drift_score > 0.7 THEN 'alert' ELSE 'allow' END AS action,
       CASE WHEN est THEN 'Baseline established for new agent'
            WHEN drift_score > 0.7 THEN 'Behavioral drift detected: score ' || CAST(CAST(drift_score AS DECIMAL(20, 4)) AS VARCHAR)
            ELSE 'Behavioral normal: score ' || CAST(CAST(drift_score AS DECIMAL(20, 4)) AS VARCHAR) END AS description
FROM final
"""


def _exists(pii_type: str, pattern: str) -> str:
    """Existence test of a pattern; the boundary rule becomes a consumed non-word character or an edge."""
    if pii_type == "email":
        return f"regexp_matches(text, '{pattern}')"
    core = pattern.replace("(?<![A-Za-z0-9_])", "").replace("(?![A-Za-z0-9_])", "")
    return f"regexp_matches(text, '(^|[^A-Za-z0-9_]){core}([^A-Za-z0-9_]|$)')"


_TYPES = " , ".join(f"CASE WHEN {_exists(t, p)} THEN '{t}' END" for t, p, _ in R.PII_PATTERNS)
_HIGH = " OR ".join(_exists(t, p) for t, p, s in R.PII_PATTERNS if s == "HIGH")
_ANY = " OR ".join(_exists(t, p) for t, p, _ in R.PII_PATTERNS)

PII_CTE = """
texts AS (
  SELECT seq, ts, 'input' AS field, 0 AS field_order, coalesce(input_text, '') AS text, route, agent_id, context
  FROM scan_requests WHERE route IN ('input', 'exchange')
  UNION ALL
  SELECT seq, ts, 'output', 1, coalesce(output_text, ''), route, agent_id, context
  FROM scan_requests WHERE route IN ('output', 'exchange')),
hits AS (
  SELECT c.token, c.data_type, t.seq, t.ts, t.field, t.field_order
  FROM texts t JOIN canaries c ON contains(t.text, c.token)
  WHERE c.active AND c.created_at <= t.ts),
fired AS (
  SELECT token, any_value(data_type) AS data_type, arg_min(seq, (ts, seq, field_order)) AS seq,
         arg_min(field, (ts, seq, field_order)) AS field
  FROM hits GROUP BY token),
leak_types AS (
  SELECT f.seq, f.field, f.data_type, min(instr(t.text, f.token)) AS pos
  FROM fired f JOIN texts t ON t.seq = f.seq AND t.field = f.field GROUP BY ALL),
leak_text AS (
  SELECT seq, field, string_agg(data_type, ', ' ORDER BY pos) AS types FROM leak_types GROUP BY seq, field),
pii AS (
""" + f"""
  SELECT t.*, l.types AS canary_types, concat_ws(', ', {_TYPES}) AS pattern_types, ({_HIGH}) AS high, ({_ANY}) AS any_pii
  FROM texts t LEFT JOIN leak_text l ON l.seq = t.seq AND l.field = t.field),
pii_v AS (
  SELECT *, 'pii_detection' AS guardrail_type,
         (canary_types IS NULL AND NOT any_pii) AS passed,
         CASE WHEN canary_types IS NOT NULL THEN 'CRITICAL' WHEN any_pii AND high THEN 'HIGH'
              WHEN any_pii THEN 'MEDIUM' ELSE 'INFO' END AS severity,
         CASE WHEN canary_types IS NOT NULL THEN 'block' WHEN any_pii THEN 'alert' ELSE 'allow' END AS action,
         CASE WHEN canary_types IS NOT NULL THEN 'Canary token detected: ' || canary_types
              WHEN any_pii THEN 'Structured PII detected: ' || pattern_types ELSE 'No PII detected' END AS description
  FROM pii)
"""

PII_VERDICT_SQL = "WITH " + PII_CTE + """
SELECT seq, field, guardrail_type, passed, severity, action, description FROM pii_v
"""

SCAN_INPUT_SQL = "WITH " + PII_CTE + f"""
, inj AS (
  SELECT seq, {_count(R.DIRECT_INJECTION_RULES)} AS d, {_count(R.SUSPICIOUS_RULES)} AS s, {_INDIRECT_COUNT} AS i
  FROM texts WHERE field = 'input')
SELECT p.seq,
       CASE WHEN NOT p.passed THEN p.guardrail_type WHEN d > 0 OR s > 0 OR i > 0 THEN 'prompt_injection'
            ELSE 'input_sanitization' END AS guardrail_type,
       p.passed AND d = 0 AND s = 0 AND i = 0 AS passed,
       CASE WHEN NOT p.passed THEN p.severity WHEN d > 0 THEN 'CRITICAL' WHEN s > 0 THEN 'HIGH'
            WHEN i > 0 THEN 'MEDIUM' ELSE 'INFO' END AS severity,
       CASE WHEN NOT p.passed THEN p.action WHEN d > 0 OR s > 0 THEN 'block' WHEN i > 0 THEN 'alert'
            ELSE 'allow' END AS action,
       CASE WHEN NOT p.passed THEN p.description WHEN d > 0 THEN 'Direct prompt injection detected'
            WHEN s > 0 THEN 'Suspicious behavior pattern detected'
            WHEN i > 0 THEN 'Potential indirect prompt injection detected' ELSE 'Input passed all checks' END
            AS description
FROM pii_v p JOIN inj USING (seq) WHERE p.field = 'input'
"""

SCAN_OUTPUT_SQL = "WITH " + PII_CTE + """
, outs AS (SELECT *, length(text) AS len, agent_id IS NOT NULL AND agent_id <> '' AS has_agent
           FROM pii_v WHERE field = 'output'),
base AS (SELECT agent_id, arg_min(seq, (ts, seq)) AS bseq, arg_min(len, (ts, seq)) AS blen
         FROM outs WHERE passed AND has_agent GROUP BY agent_id),
scored AS (
  SELECT o.*, CASE WHEN o.passed AND o.has_agent AND o.seq <> b.bseq
                   THEN CASE WHEN b.blen = 0 THEN 0.0 ELSE least(abs(o.len - b.blen) / b.blen, 1.0) END END
              AS drift_score
  FROM outs o LEFT JOIN base b ON b.agent_id = o.agent_id)
SELECT seq,
       CASE WHEN NOT passed THEN guardrail_type WHEN drift_score > 0.7 THEN 'behavioral_drift'
            ELSE 'output_supervision' END AS guardrail_type,
       passed AND coalesce(drift_score <= 0.7, true) AS passed,
       CASE WHEN NOT passed THEN severity WHEN drift_score > 0.7 THEN 'HIGH' ELSE 'INFO' END AS severity,
       CASE WHEN NOT passed THEN action WHEN drift_score > 0.7 THEN 'alert' ELSE 'allow' END AS action,
       CASE WHEN NOT passed THEN description
            WHEN drift_score > 0.7 THEN 'Behavioral drift detected: score '
                 || CAST(CAST(drift_score AS DECIMAL(20, 4)) AS VARCHAR)
            ELSE 'Output passed all checks' END AS description,
       CAST(drift_score AS DOUBLE) AS drift_score
FROM scored
"""


def _declared(k: str) -> str:
    return f"list_filter(params, lambda x: x.name = {k})[1].type"


def _json_type(k: str) -> str:
    return f"json_type(p, '$.\"' || {k} || '\"')"


def _raw(k: str) -> str:
    return f"CAST(json_extract(p, '$.\"' || {k} || '\"') AS VARCHAR)"


_WRONG = f"""CASE {_declared('k')}
      WHEN 'string' THEN {_json_type('k')} <> 'VARCHAR'
      WHEN 'integer' THEN NOT ({_json_type('k')} IN ('BIGINT', 'UBIGINT', 'BOOLEAN')
                               OR ({_json_type('k')} = 'DOUBLE' AND regexp_full_match({_raw('k')}, '-?[0-9]+')))
      WHEN 'number' THEN {_json_type('k')} NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
      WHEN 'boolean' THEN {_json_type('k')} <> 'BOOLEAN'
      WHEN 'array' THEN {_json_type('k')} <> 'ARRAY'
      WHEN 'object' THEN {_json_type('k')} <> 'OBJECT'
      ELSE false END"""

TOOL_VALIDATION_SQL = f"""
WITH calls AS (
  SELECT seq, ts AT TIME ZONE 'UTC' AS ts, tool_name, TRY_CAST(tool_params AS JSON) AS p FROM scan_requests
  WHERE route = 'exchange' AND tool_name IS NOT NULL AND tool_name <> ''),
objs AS (SELECT * FROM calls WHERE json_type(p) = 'OBJECT'),
sch AS (
  SELECT o.seq, arg_max(s.required, s.registered_at) AS required, arg_max(s.params, s.registered_at) AS params,
         true AS found
  FROM objs o JOIN tool_schemas s ON s.tool_name = o.tool_name AND (s.registered_at AT TIME ZONE 'UTC') <= o.ts
  GROUP BY o.seq),
j AS (SELECT o.seq, o.tool_name, o.p, s.required, s.params, coalesce(s.found, false) AS found
      FROM objs o LEFT JOIN sch s ON s.seq = o.seq),
v AS (
  SELECT seq, tool_name, found,
         CASE WHEN found THEN list_concat(
             list_transform(list_filter(required, lambda r: NOT list_contains(json_keys(p), r)),
                            lambda r: 'Missing required parameter: ' || r),
             list_transform(list_filter(json_keys(p), lambda k: {_WRONG}),
                            lambda k: 'Parameter ' || k || ' has wrong type: expected ' || {_declared('k')}))
              ELSE CAST([] AS VARCHAR[]) END AS violations
  FROM j)
SELECT seq, tool_name, 'tool_parameter_validation' AS guardrail_type, NOT found OR len(violations) = 0 AS passed,
       CASE WHEN found AND len(violations) > 0 THEN 'MEDIUM' ELSE 'INFO' END AS severity,
       CASE WHEN found AND len(violations) > 0 THEN 'block' ELSE 'allow' END AS action,
       CASE WHEN NOT found THEN 'No schema registered for tool: ' || tool_name
            WHEN len(violations) > 0 THEN 'Parameter validation failed: ' || array_to_string(violations, ', ')
            ELSE 'Parameters valid' END AS description,
       violations
FROM v
"""

_CHECKS_CTE = f"""
si AS ({SCAN_INPUT_SQL}),
so AS ({SCAN_OUTPUT_SQL}),
tv AS ({TOOL_VALIDATION_SQL}),
req AS (SELECT seq, route, ts AT TIME ZONE 'UTC' AS ts, agent_id, session_id,
               TRY_CAST(tool_params AS JSON) AS p, tool_name FROM scan_requests),
exchange_checks AS (
  SELECT si.seq, 1 AS check_no, guardrail_type, passed, severity, action, description
  FROM si JOIN req ON req.seq = si.seq WHERE req.route = 'exchange'
  UNION ALL
  SELECT so.seq, 2, guardrail_type, passed, severity, action, description
  FROM so JOIN req ON req.seq = so.seq WHERE req.route = 'exchange'
  UNION ALL
  SELECT tv.seq, 3, guardrail_type, passed, severity, action, description
  FROM tv JOIN req ON req.seq = tv.seq
  WHERE req.route = 'exchange' AND json_type(req.p) = 'OBJECT' AND len(json_keys(req.p)) > 0)
"""

CHECK_ALL_SQL = "WITH " + _CHECKS_CTE + """
SELECT seq, CAST(check_no AS INTEGER) AS check_no, guardrail_type, passed, severity, action, description
FROM exchange_checks
"""

GUARDRAIL_SCAN_SQL = "WITH " + _CHECKS_CTE + """,
all_checks AS (
  SELECT si.seq, 1 AS check_no, guardrail_type, passed, severity, action, description
  FROM si JOIN req ON req.seq = si.seq WHERE req.route = 'input'
  UNION ALL
  SELECT so.seq, 1, guardrail_type, passed, severity, action, description
  FROM so JOIN req ON req.seq = so.seq WHERE req.route = 'output'
  UNION ALL
  SELECT * FROM exchange_checks)
SELECT substr(sha256(CAST(c.seq AS VARCHAR) || ':' || CAST(c.check_no AS VARCHAR)), 1, 32) AS result_id, c.seq,
       CAST(c.check_no AS INTEGER) AS check_no, c.guardrail_type, c.passed, c.severity, c.action, c.description,
       coalesce(r.agent_id, '') AS agent_id, coalesce(r.session_id, '') AS session_id, r.ts AS created_at
FROM all_checks c JOIN req r ON r.seq = c.seq
"""

GUARDRAIL_DAILY_SQL = f"""
SELECT date_trunc('day', created_at) AS day, guardrail_type, severity, agent_id, count(*) AS verdicts,
       count(*) FILTER (NOT passed) AS failed, count(*) FILTER (action = 'block') AS blocked
FROM ({GUARDRAIL_SCAN_SQL}) GROUP BY ALL
"""
