"""Call-tree jobs over a data folder, with DuckDB statements of what they return."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agentlens.operators import call_trees
from agentlens.plans.common import load


def span_tree_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth and fan-out of every trace's call tree, to find runaway agent recursion."""
    return call_trees.span_tree_depth(load(spark, data_dir, "nested_spans"))


def agent_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which agents call which each day."""
    return call_trees.agent_dependencies(load(spark, data_dir, "nested_spans"))


_NODES = """
WITH RECURSIVE nodes AS (
  SELECT coalesce(trace_id, '') AS trace_id, coalesce(span_id, '') AS span_id, coalesce(parent_span_id, '') AS parent,
         coalesce(agent_id, 'unknown') AS agent_id, coalesce(kind, 'agent') AS kind, coalesce(status, 'OK') AS status,
         coalesce(duration_ms, 0.0) AS duration_ms, coalesce(start_time, 0.0) AS start_time
  FROM nested_spans
  QUALIFY row_number() OVER (PARTITION BY coalesce(trace_id, ''), coalesce(span_id, '')
                             ORDER BY received_at DESC, batch_id DESC, line_no DESC) = 1),
linked AS (
  SELECT n.*, p.span_id IS NOT NULL AS called, p.agent_id AS caller
  FROM nodes n LEFT JOIN nodes p ON p.trace_id = n.trace_id AND p.span_id = n.parent AND n.parent <> '')
"""

SPAN_TREE_DEPTH_SQL = _NODES + """,
walk AS (
  SELECT trace_id, span_id, 1 AS depth FROM linked WHERE NOT called
  UNION ALL
  SELECT c.trace_id, c.span_id, w.depth + 1 FROM walk w JOIN linked c ON c.called AND c.trace_id = w.trace_id AND c.parent = w.span_id),
fan AS (SELECT trace_id, max(n) AS n FROM (SELECT trace_id, parent, count(*) AS n FROM linked WHERE called GROUP BY ALL) GROUP BY ALL),
deepest AS (SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY depth DESC, span_id) = 1)
SELECT l.trace_id, count(*) AS nodes, count(*) FILTER (NOT called) AS roots, CAST(any_value(d.depth) AS INTEGER) AS max_depth,
       any_value(d.span_id) AS deepest_span_id, coalesce(any_value(f.n), 0) AS max_fan_out,
       count(*) - (SELECT count(*) FROM walk w WHERE w.trace_id = l.trace_id) AS cyclic_nodes
FROM linked l LEFT JOIN deepest d USING (trace_id) LEFT JOIN fan f USING (trace_id)
GROUP BY l.trace_id
"""

AGENT_DEPENDENCIES_SQL = _NODES + """
SELECT TIMESTAMP '1970-01-01' + to_days(CAST(floor(round(start_time * 1000000) / 86400000000) AS INTEGER)) AS day,
       caller, agent_id AS callee, count(*) AS calls, count(*) FILTER (status = 'ERROR') AS errors, avg(duration_ms) AS avg_duration_ms
FROM linked WHERE called AND kind = 'agent' GROUP BY ALL
"""
