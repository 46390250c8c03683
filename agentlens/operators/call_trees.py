"""Call trees of traces: which span called which, how deep, and which agents call each other.

A node is a distinct ``(trace_id, span_id)``; its latest delivered record tells its
parent. All calls of one span share their fate, so they are first gathered into
one row per caller. Only callers take part in the search for depths, however many
calls they make, and no later step meets a busy caller's calls one by one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agentlens.functions.time import epoch_seconds_to_ts, floor_to
from agentlens.sources.tables import checkpointed

NODE = ["trace_id", "span_id"]


def call_nodes(raw: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """One row per node: its ids, ``parent`` ('' for none) and ``values`` of its latest delivered record. Null ids count as ''."""
    text = lambda name: F.coalesce(F.col(name), F.lit(""))
    held = F.struct(text("parent_span_id").alias("parent"), *(value.alias(name) for name, value in values.items()))
    latest = raw.groupBy(text("trace_id").alias("trace_id"), text("span_id").alias("span_id")).agg(
        F.max_by(held, F.struct("received_at", "batch_id", "line_no")).alias("latest"))
    return latest.select(*NODE, "latest.*")


def _caller_depths(callers: DataFrame) -> DataFrame:
    """``trace_id, span_id, depth`` of the ``callers(trace_id, span_id, parent)`` that lie on no cycle and below none.

    Pointer doubling: each caller points to an ancestor and knows how many calls
    away it is. A round lets it take over the pointer of that ancestor, which
    doubles the distance, until it arrives at a root. The rounds grow with the logarithm of
    the depth. Depths have no gaps, so a round in which no caller arrives ends the search.
    """
    above = callers.select("trace_id", F.col("span_id").alias("parent"), F.lit(True).alias("called"))
    moving = checkpointed(
        callers.join(above, ["trace_id", "parent"], "left")
        .select(*NODE, F.when(F.col("called") & (F.col("parent") != ""), F.col("parent")).alias("up"), F.lit(1).alias("steps")))
    arrived = moving.where("up is null")
    moving = moving.where("up is not null")
    left = moving.count()
    while left:
        ancestors = moving.unionAll(arrived).select("trace_id", F.col("span_id").alias("up"), F.col("up").alias("further"), F.col("steps").alias("more"))
        step = checkpointed(moving.join(ancestors, ["trace_id", "up"]).select(*NODE, F.col("further").alias("up"), (F.col("steps") + F.col("more")).alias("steps")))
        arrived, moving = arrived.unionAll(step.where("up is null")), step.where("up is not null")
        before, left = left, moving.count()
        if left == before:
            break
    return arrived.select(*NODE, F.col("steps").alias("depth"))


def span_tree_depth(raw: DataFrame) -> DataFrame:
    """Per trace: nodes, roots, greatest depth with the first span that has it, most calls of one span, and nodes without depth.

    A root has depth 1. A node is a root if it names no parent or one that never
    arrived. Nodes on a cycle of calls, or below one, have no depth. Ties go to
    the smallest span id.
    """
    nodes = call_nodes(raw, {})
    calls = nodes.groupBy("trace_id", F.col("parent").alias("span_id")).agg(F.count("*").alias("calls"), F.min("span_id").alias("first"))
    callers = checkpointed(calls.where("span_id != ''").join(nodes, NODE))
    depths = _caller_depths(callers.select(*NODE, "parent"))
    known = callers.select(*NODE, F.lit(True).alias("is_node")).join(depths, NODE, "left")
    # Calls of a span that never arrived are roots.
    groups = calls.join(known, NODE, "left").withColumn("at", F.when(F.col("is_node"), F.col("depth") + 1).otherwise(1))
    deepest = F.min(F.when(F.col("at").isNotNull(), F.struct(-F.col("at"), "first")))
    return groups.groupBy("trace_id").agg(
        F.sum("calls").alias("nodes"),
        F.sum(F.when(F.col("is_node"), 0).otherwise(F.col("calls"))).alias("roots"),
        F.max("at").cast("int").alias("max_depth"),
        deepest["first"].alias("deepest_span_id"),
        F.coalesce(F.max(F.when(F.col("is_node"), F.col("calls"))), F.lit(0)).alias("max_fan_out"),
        F.sum(F.when(F.col("at").isNull(), F.col("calls")).otherwise(0)).alias("cyclic_nodes"),
    )


def agent_dependencies(raw: DataFrame) -> DataFrame:
    """Per UTC day, calling and called agent: calls, errors and mean duration of the called agent spans.

    A call is a span of kind ``agent`` whose parent arrived; it counts once however
    often it was delivered, on the day it started.
    """
    started = F.coalesce(epoch_seconds_to_ts(F.col("start_time")), F.timestamp_micros(F.lit(0)))
    nodes = call_nodes(raw, {
        "agent_id": F.coalesce("agent_id", F.lit("unknown")), "kind": F.coalesce("kind", F.lit("agent")),
        "failed": F.coalesce(F.col("status") == "ERROR", F.lit(False)), "duration_ms": F.coalesce("duration_ms", F.lit(0.0)), "day": floor_to(started, "day")})
    calls = nodes.where("kind = 'agent' and parent != ''").groupBy(
        "trace_id", F.col("parent").alias("span_id"), "day", F.col("agent_id").alias("callee")
    ).agg(F.count("*").alias("calls"), F.count_if("failed").alias("errors"), F.sum("duration_ms").alias("duration_ms"))
    return (
        calls.join(nodes.select(*NODE, F.col("agent_id").alias("caller")), NODE).groupBy("day", "caller", "callee")
        .agg(F.sum("calls").alias("calls"), F.sum("errors").alias("errors"), (F.sum("duration_ms") / F.sum("calls")).alias("avg_duration_ms"))
    )
