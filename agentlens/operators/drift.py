"""Behavioural drift of agents against a baseline of three metrics.

An agent's baseline is the latest supplied ``baseline`` row, else its first
``observation``; observations never move it. Each observation scores the
mean, over metrics present on both sides, of min(|value - base| / base, 1)
(0 for a base of 0 or less, which still counts). Scores above 0.7 fail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agentlens.functions import rules as R
from agentlens.functions.verdicts import four_decimals, passing, verdict
from agentlens.operators.ordered import DEFAULT_BUCKET_SECONDS, carry_last, time_bucket

METRIC_FIELDS = ["seq", "ts", *R.DRIFT_METRICS, "tool_usage_pattern"]


def drift_baseline(metrics: DataFrame) -> DataFrame:
    """Each agent's current baseline: latest supplied, else first observation."""
    row = F.struct(*METRIC_FIELDS)
    order = F.struct("ts", "seq")
    per_agent = metrics.groupBy("agent_id").agg(
        F.max_by(row, F.when(F.col("kind") == "baseline", order)).alias("_supplied"),
        F.min_by(row, F.when(F.col("kind") == "observation", order)).alias("_first"),
    )
    chosen = F.coalesce(F.col("_supplied"), F.col("_first"))
    return per_agent.filter(chosen.isNotNull()).select(
        "agent_id",
        F.when(F.col("_supplied").isNotNull(), "supplied").otherwise("first_observation").alias("source"),
        *[chosen[f].alias(f) for f in METRIC_FIELDS],
    )


def drift_history(metrics: DataFrame, keep: int = 100) -> DataFrame:
    """The row that set each agent's current baseline and every later observation; newest ``keep``.

    ``row_number() <= keep`` lets Spark keep at most ``keep`` rows per agent in
    each task before the shuffle.
    """
    base = drift_baseline(metrics).select("agent_id", F.col("ts").alias("_bts"), F.col("seq").alias("_bseq"))
    rows = metrics.join(base, "agent_id").filter(
        (F.col("seq") == F.col("_bseq"))
        | ((F.col("kind") == "observation")
           & ((F.col("ts") > F.col("_bts")) | ((F.col("ts") == F.col("_bts")) & (F.col("seq") > F.col("_bseq")))))
    )
    w = Window.partitionBy("agent_id").orderBy(F.col("ts").desc(), F.col("seq").desc())
    return rows.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= keep).select(
        "agent_id", F.col("position").cast("int").alias("position"), "seq", "ts"
    )


def drift_score(current: list[Column], base: list[Column]) -> Column:
    """Mean of the per-metric drifts over metrics present on both sides; 0.0 when none is."""
    total, shared = F.lit(0.0), F.lit(0)
    for c, b in zip(current, base):
        both = c.isNotNull() & b.isNotNull()
        term = F.when(b > 0, F.least(F.abs(c - b) / b, F.lit(1.0))).otherwise(0.0)
        total = total + F.when(both, term).otherwise(0.0)
        shared = shared + F.when(both, 1).otherwise(0)
    return F.when(shared > 0, total / shared).otherwise(0.0)


def drift_failed(score: Column) -> Column:
    return score > R.DRIFT_THRESHOLD


def drift_verdict(score: Column) -> Column:
    text = four_decimals(score)
    return F.when(
        drift_failed(score),
        verdict("behavioral_drift", False, "HIGH", "alert", F.concat(F.lit("Behavioral drift detected: score "), text)),
    ).otherwise(passing("behavioral_drift", F.concat(F.lit("Behavioral normal: score "), text)))


def drift_verdicts(metrics: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """A verdict per observation against the baseline in force at that point.

    The supplied baseline in force is carried forward with a bucketed prefix
    scan; without one, the agent's first observation (an aggregate) is the base.
    """
    supplied = F.when(F.col("kind") == "baseline", F.struct(*METRIC_FIELDS))
    carried = carry_last(metrics, ["agent_id"], ["ts", "seq"], time_bucket(F.col("ts"), bucket_seconds), supplied,
                         "_supplied")
    first = metrics.filter(F.col("kind") == "observation").groupBy("agent_id").agg(
        F.min_by(F.struct(*METRIC_FIELDS), F.struct("ts", "seq")).alias("_first")
    )
    obs = carried.filter(F.col("kind") == "observation").join(first, "agent_id", "left")
    establishing = F.col("_supplied").isNull() & (F.col("seq") == F.col("_first.seq"))
    base = F.coalesce(F.col("_supplied"), F.col("_first"))
    score = drift_score([F.col(m) for m in R.DRIFT_METRICS], [base[m] for m in R.DRIFT_METRICS])
    scored = obs.withColumn("drift_score", F.when(~establishing, score))
    v = F.when(establishing, passing("behavioral_drift", "Baseline established for new agent")).otherwise(
        drift_verdict(F.col("drift_score"))
    )
    return scored.withColumn("_v", v).select(
        "seq", "agent_id", "drift_score", F.col("_v.guardrail_type").alias("guardrail_type"),
        F.col("_v.passed").alias("passed"), F.col("_v.severity").alias("severity"),
        F.col("_v.action").alias("action"), F.col("_v.description").alias("description"),
    )
