"""DuckDB SQL stating what some span-lifecycle jobs return."""

from __future__ import annotations

from agentlens.operators.lifecycle import GENAI_KEYS

_TYPES = {"string": "VARCHAR", "double": "DOUBLE", "long": "BIGINT"}


def _latest(key: str, name: str, dtype: str) -> str:
    path = f"'$.\"{key}\"'"
    value = f"arg_max(json_extract_string(j, {path}), seq) FILTER (WHERE json_exists(j, {path}))"
    if dtype == "string":
        return f"{value} AS {name}"
    return f"TRY_CAST({value} AS {_TYPES[dtype]}) AS {name}"


SPAN_GENAI_ATTRIBUTES_SQL = f"""
WITH r AS (
  SELECT span_id, seq,
         CASE WHEN json_type(TRY_CAST(attributes AS JSON)) = 'OBJECT' THEN TRY_CAST(attributes AS JSON) END AS j
  FROM span_records
  WHERE record_type IN ('request', 'response', 'usage') AND span_id IS NOT NULL)
SELECT span_id, {", ".join(_latest(k, n, t) for k, n, t in GENAI_KEYS)}, CAST(count(*) AS INTEGER) AS record_count
FROM r GROUP BY span_id
"""

_NAME = """CASE callback
      WHEN 'crewai_task' THEN 'crewai.agent.' || coalesce(json_extract_string(sp, '$.role'), '')
      WHEN 'autogen_reply' THEN 'autogen.agent.' || coalesce(json_extract_string(sp, '$.name'), '')
      WHEN 'langchain_chain' THEN 'langchain.' || coalesce(json_extract_string(sp, '$.name'), '')
      WHEN 'langchain_llm' THEN 'langchain.llm.' || coalesce(json_extract_string(sp, '$.name'), '')
      WHEN 'langchain_tool' THEN 'langchain.tool.' || coalesce(json_extract_string(sp, '$.name'), '')
      WHEN 'llamaindex_retrieve' THEN 'llamaindex.retrieve' ELSE callback END"""

_KIND = """CASE callback WHEN 'crewai_task' THEN 'agent' WHEN 'autogen_reply' THEN 'agent'
      WHEN 'langchain_chain' THEN 'action' WHEN 'langchain_llm' THEN 'llm' WHEN 'langchain_tool' THEN 'tool'
      WHEN 'llamaindex_retrieve' THEN 'retrieval' ELSE 'agent' END"""

CALLBACK_SPANS_SQL = f"""
WITH e AS (
  SELECT seq, ts AT TIME ZONE 'UTC' AS ts, run_id, parent_run_id, framework, callback, phase, session_id, agent_id,
         TRY_CAST(payload AS JSON) AS p
  FROM callback_events),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY seq) AS rn FROM e WHERE phase = 'start')
      WHERE rn = 1),
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY seq) AS rn FROM e
                     WHERE phase IN ('end', 'error')) WHERE rn = 1),
j AS (SELECT s.run_id, s.parent_run_id, s.session_id, s.framework, s.callback, s.agent_id, s.ts AS start_time,
             s.p AS sp, t.ts AS end_time, t.phase AS tphase, t.p AS tp
      FROM s LEFT JOIN t ON t.run_id = s.run_id)
SELECT run_id, coalesce(parent_run_id, '') AS parent_span_id, session_id, framework, framework AS gen_ai_system,
       {_NAME} AS name, {_KIND} AS kind,
       CASE callback WHEN 'crewai_task' THEN json_extract_string(sp, '$.role')
                     WHEN 'autogen_reply' THEN json_extract_string(sp, '$.name') ELSE agent_id END AS agent_id,
       start_time, end_time, (epoch_us(end_time) - epoch_us(start_time)) / 1000.0 AS duration_ms,
       CASE WHEN tphase = 'error' THEN 'ERROR' ELSE 'OK' END AS status,
       CASE WHEN tphase = 'error' THEN coalesce(json_extract_string(tp, '$.error'), '') ELSE '' END AS error_message,
       CASE callback WHEN 'crewai_task' THEN substr(json_extract_string(sp, '$.goal'), 1, 200)
                     WHEN 'llamaindex_retrieve' THEN substr(json_extract_string(sp, '$.query'), 1, 200) END AS detail,
       coalesce(CASE WHEN tphase = 'end'
                     THEN TRY_CAST(json_extract_string(tp, '$.token_usage.prompt_tokens') AS BIGINT) END, 0)
         AS input_tokens,
       coalesce(CASE WHEN tphase = 'end'
                     THEN TRY_CAST(json_extract_string(tp, '$.token_usage.completion_tokens') AS BIGINT) END, 0)
         AS output_tokens
FROM j
"""

