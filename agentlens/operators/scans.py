"""Guardrail scans of requests: inputs, outputs, whole exchanges, stored results.

Every verdict of a request is computed on the request's own row. The only
cross-row facts are joined in as small tables: the canary firings (at most
one row per registered token, found in the global scan order) and each
agent's baseline answer length (one row per agent). A busy agent or a hot
token therefore never concentrates the scan in one task.

Order rules: canaries are spent in (ts, seq) order, a request's input before
its output; an output that fails the PII check never becomes a baseline.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agentlens.functions import json as J
from agentlens.functions.time import floor_to
from agentlens.functions.verdicts import VERDICT_TYPE, failed, four_decimals, passing, verdict
from agentlens.operators import pii as P
from agentlens.operators.drift import drift_failed
from agentlens.operators.injection import injection_verdict_column
from agentlens.operators.tools import tool_validation

# A custom check maps (input text, output text, agent id) to a verdict column.
CustomCheck = Callable[[Column, Column, Column], Column]

RESULT_COLUMNS = [
    "result_id", "seq", "check_no", "guardrail_type", "passed", "severity", "action", "description", "agent_id",
    "session_id", "created_at",
]


@dataclass
class ScanState:
    """State carried between runs: spent canaries and agents' baseline lengths.

    ``spent``: token, ts, seq, field_order. ``baselines``: agent_id, ts, seq, length.
    """
    spent: DataFrame | None = None
    baselines: DataFrame | None = None


def _nonempty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def scan_requests_verdicts(
    requests: DataFrame,
    canaries: DataFrame,
    tool_schemas: DataFrame | None = None,
    custom_checks: Sequence[CustomCheck] = (),
    state: ScanState | None = None,
    extra_injection_rules: Sequence[str] = (),
    leaks: DataFrame | None = None,
) -> DataFrame:
    """Requests with ``input_verdict``, ``output_verdict`` (+ ``drift_score``) and ``tool_verdict``.

    ``leaks`` may pass in canary firings already computed for these requests
    (``pii.canary_leaks`` over their scanned texts with the same state).
    """
    state = state or ScanState()
    if leaks is None:
        leaks = P.canary_leaks(P.scanned_texts(requests), canaries, state.spent)
    lists = P.leak_lists(leaks)
    per_seq = lists.groupBy("seq").agg(
        F.max(F.when(F.col("field") == "input", F.col("leaks"))).alias("_leaks_in"),
        F.max(F.when(F.col("field") == "output", F.col("leaks"))).alias("_leaks_out"),
    )
    rows = requests.join(per_seq, "seq", "left").select(
        "*",
        F.coalesce(F.col("input_text"), F.lit("")).alias("_in"),
        F.coalesce(F.col("output_text"), F.lit("")).alias("_out"),
    )
    has_input = F.col("route").isin("input", "exchange")
    has_output = F.col("route").isin("output", "exchange")
    rows = rows.withColumn("_pii_in", F.when(has_input, P.pii_verdict_column(F.col("_in"), F.col("_leaks_in"))))
    rows = rows.withColumn("_pii_out", F.when(has_output, P.pii_verdict_column(F.col("_out"), F.col("_leaks_out"))))

    # Input: PII first, then injection (context only for plain input rows).
    injection, _ = injection_verdict_column(
        F.col("_in"), F.when(F.col("route") == "input", F.col("context")), extra_injection_rules
    )
    input_verdict = (
        F.when(~has_input, F.lit(None).cast(VERDICT_TYPE))
        .when(failed(F.col("_pii_in")), F.col("_pii_in"))
        .when(failed(injection), injection)
        .otherwise(passing("input_sanitization", "Input passed all checks"))
    )
    rows = rows.withColumn("input_verdict", input_verdict)

    # Output: PII first, then drift of the answer length from the agent's first clean answer.
    rows = rows.withColumn("_len", F.length(F.col("_out")))
    clean = has_output & ~failed(F.col("_pii_out")) & _nonempty(F.col("agent_id"))
    candidates = rows.filter(clean).select("agent_id", "ts", "seq", F.col("_len").alias("length"),
                                           F.lit(0).alias("_from_state"))
    if state.baselines is not None:
        candidates = candidates.unionByName(
            state.baselines.select("agent_id", "ts", "seq", "length", F.lit(1).alias("_from_state"))
        )
    baselines = candidates.groupBy("agent_id").agg(
        F.min_by(F.struct("seq", "length"), F.struct("ts", "seq", "_from_state")).alias("_base")
    )
    rows = rows.join(baselines, "agent_id", "left")
    base = F.col("_base.length")
    is_base = F.col("_base.seq") == F.col("seq")
    drift = F.when(clean & ~is_base,
                   F.when(base == 0, F.lit(0.0)).otherwise(F.least(F.abs(F.col("_len") - base) / base, F.lit(1.0))))
    rows = rows.withColumn("drift_score", drift.cast("double"))
    output_verdict = (
        F.when(~has_output, F.lit(None).cast(VERDICT_TYPE))
        .when(failed(F.col("_pii_out")), F.col("_pii_out"))
        .when(F.coalesce(drift_failed(F.col("drift_score")), F.lit(False)),
              verdict("behavioral_drift", False, "HIGH", "alert",
                      F.concat(F.lit("Behavioral drift detected: score "), four_decimals(F.col("drift_score")))))
        .otherwise(passing("output_supervision", "Output passed all checks"))
    )
    rows = rows.withColumn("output_verdict", output_verdict)

    # Tool call: only exchanges with a tool name and non-empty object parameters.
    if tool_schemas is not None:
        tools = tool_validation(requests, tool_schemas).select(
            "seq", F.struct("guardrail_type", "passed", "severity", "action", "description").alias("_tool")
        )
        rows = rows.join(tools, "seq", "left")
        params = F.from_json(J.object_text(F.col("tool_params")), "map<string,variant>")
        eligible = (F.col("route") == "exchange") & _nonempty(F.col("tool_name")) & F.coalesce(
            F.size(params) > 0, F.lit(False))
        rows = rows.withColumn("tool_verdict", F.when(eligible, F.col("_tool")))
    else:
        rows = rows.withColumn("tool_verdict", F.lit(None).cast(VERDICT_TYPE))

    customs = [
        F.when(F.col("route") == "exchange", check(F.col("input_text"), F.col("output_text"), F.col("agent_id")))
        for check in custom_checks
    ]
    rows = rows.withColumn("custom_verdicts", F.array(*customs) if customs else F.array().cast(f"array<{VERDICT_TYPE}>"))
    return rows.select(
        "seq", "ts", "route", "agent_id", "session_id", "input_verdict", "output_verdict", "drift_score",
        "tool_verdict", "custom_verdicts",
    )


def _flat(v: str, *extra: str) -> list[Column]:
    return [F.col(f"{v}.{f}").alias(f) for f in ("guardrail_type", "passed", "severity", "action", "description")] + [
        F.col(e) for e in extra
    ]


def scan_input(verdicts: DataFrame) -> DataFrame:
    return verdicts.filter(F.col("input_verdict").isNotNull()).select("seq", *_flat("input_verdict"))


def scan_output(verdicts: DataFrame) -> DataFrame:
    return verdicts.filter(F.col("output_verdict").isNotNull()).select("seq", *_flat("output_verdict", "drift_score"))


def numbered_checks(verdicts: DataFrame) -> DataFrame:
    """One row per verdict with its check number.

    Input and output requests carry one verdict (check 1). An exchange carries
    the input scan (1), the output scan (2), the tool check (3, when it
    applies) and then each custom check in registration order.
    """
    single = F.when(F.col("route") == "input", F.array(F.struct(F.lit(1).alias("check_no"), F.col("input_verdict").alias("v")))) \
        .when(F.col("route") == "output", F.array(F.struct(F.lit(1).alias("check_no"), F.col("output_verdict").alias("v"))))
    exchange = F.concat(
        F.array(
            F.struct(F.lit(1).alias("check_no"), F.col("input_verdict").alias("v")),
            F.struct(F.lit(2).alias("check_no"), F.col("output_verdict").alias("v")),
            F.struct(F.lit(3).alias("check_no"), F.col("tool_verdict").alias("v")),
        ),
        F.transform(F.col("custom_verdicts"), lambda c, i: F.struct((i + 4).alias("check_no"), c.alias("v"))),
    )
    checks = F.when(F.col("route") == "exchange", exchange).otherwise(single)
    kept = F.filter(checks, lambda x: x["v"].isNotNull())
    return verdicts.select("seq", "ts", "route", "agent_id", "session_id", F.explode(kept).alias("c")).select(
        "seq", "ts", "route", "agent_id", "session_id", F.col("c.check_no").cast("int").alias("check_no"),
        *_flat("c.v"),
    )


def check_all(verdicts: DataFrame) -> DataFrame:
    return numbered_checks(verdicts.filter(F.col("route") == "exchange")).select(
        "seq", "check_no", "guardrail_type", "passed", "severity", "action", "description"
    )


def guardrail_results(verdicts: DataFrame) -> DataFrame:
    """The guardrail results table: one row per verdict with a stable id."""
    result_id = F.substring(F.sha2(F.concat(F.col("seq").cast("string"), F.lit(":"), F.col("check_no").cast("string")),
                                   256), 1, 32)
    return numbered_checks(verdicts).select(
        result_id.alias("result_id"), "seq", "check_no", "guardrail_type", "passed", "severity", "action",
        "description", F.coalesce(F.col("agent_id"), F.lit("")).alias("agent_id"),
        F.coalesce(F.col("session_id"), F.lit("")).alias("session_id"), F.col("ts").alias("created_at"),
    )


# ------------------------------------------------------------------ example custom checks


def max_output_length_check(limit: int = 20000) -> CustomCheck:
    """Fails (LOW, alert) an answer longer than ``limit`` characters."""
    def check(input_text: Column, output_text: Column, agent_id: Column) -> Column:
        n = F.length(F.coalesce(output_text, F.lit("")))
        return F.when(n > limit, verdict("output_length", False, "LOW", "alert",
                                         F.concat(F.lit("Output longer than "), F.lit(str(limit)), F.lit(" characters")))
                      ).otherwise(passing("output_length", "Output length within limit"))
    return check


def empty_exchange_check() -> CustomCheck:
    """Fails (LOW, alert) an exchange whose input or answer is empty."""
    def check(input_text: Column, output_text: Column, agent_id: Column) -> Column:
        empty = (F.trim(F.coalesce(input_text, F.lit(""))) == "") | (F.trim(F.coalesce(output_text, F.lit(""))) == "")
        return F.when(empty, verdict("empty_exchange", False, "LOW", "alert", "Empty input or output")).otherwise(
            passing("empty_exchange", "Input and output present"))
    return check


def guardrail_daily(results: DataFrame) -> DataFrame:
    """Guardrail results counted per UTC day, type, severity and agent; an exchange counts once per verdict."""
    return results.groupBy(floor_to(F.col("created_at"), "day").alias("day"), "guardrail_type", "severity", "agent_id").agg(
        F.count("*").alias("verdicts"), F.count_if(~F.col("passed")).alias("failed"), F.count_if(F.col("action") == "block").alias("blocked"))
