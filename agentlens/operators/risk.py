"""Per-agent risk profile across spans, guardrail verdicts, watchdog and containment.

Each source is reduced to one row per agent before the joins, so the joins
are between small per-agent tables, whatever the size of the logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILE_COLUMNS = [
    "agent_id", "total_spans", "error_spans", "high_threat_spans", "max_threat_level", "last_span_start",
    "guardrail_verdicts", "guardrail_failures", "guardrail_blocks", "watchdog_triggers", "manual_triggers",
    "contained", "containment_action",
]


def agent_risk_profile(spans: DataFrame, guardrail_results: DataFrame, watchdog_decisions: DataFrame,
                       containment_log: DataFrame, contained: DataFrame) -> DataFrame:
    """One row per agent seen in any source, with zeros where a source has nothing."""
    span_part = spans.groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("total_spans"),
        F.count_if(F.col("status") == "ERROR").alias("error_spans"),
        F.count_if(F.col("threat_level") >= 3).alias("high_threat_spans"),
        F.max("threat_level").alias("max_threat_level"),
        F.max("start_time").alias("last_span_start"),
    )
    guard_part = guardrail_results.filter(F.col("agent_id") != "").groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("guardrail_verdicts"),
        F.count_if(~F.col("passed")).alias("guardrail_failures"),
        F.count_if(F.col("action") == "block").alias("guardrail_blocks"),
    )
    watch_part = watchdog_decisions.groupBy("agent_id").agg(F.count(F.lit(1)).alias("watchdog_triggers"))
    manual_part = containment_log.filter(F.col("entry_type") == "trigger").groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("manual_triggers")
    )
    held = contained.select("agent_id", F.lit(True).alias("contained"), F.col("action").alias("containment_action"))
    joined = span_part
    for part in (guard_part, watch_part, manual_part, held):
        joined = joined.join(part, "agent_id", "full_outer")
    zero = F.lit(0).cast("long")
    return joined.select(
        "agent_id",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("total_spans", "error_spans", "high_threat_spans")],
        "max_threat_level", "last_span_start",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("guardrail_verdicts", "guardrail_failures",
                                                        "guardrail_blocks", "watchdog_triggers", "manual_triggers")],
        F.coalesce(F.col("contained"), F.lit(False)).alias("contained"), "containment_action",
    )
