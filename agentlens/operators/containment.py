"""Containment log: kill-switch events, release outcomes, contained agents, metrics.

Each agent's log is read in (ts, seq) order. A trigger contains the agent
(replacing any earlier containment) with its reported status; a release
frees it unless that status is ``terminated``; a failed release changes
nothing. Release outcomes need only two facts per release: the latest
trigger before it, and whether an earlier release already answered that
trigger. Both come from bucketed prefix scans, never from one task per agent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentlens.functions import rules as R
from agentlens.functions.time import DEFAULT_AS_OF, shifted
from agentlens.operators.ordered import DEFAULT_BUCKET_SECONDS, carry_last, running_count, time_bucket
from agentlens.operators.watchdog import containment_action, containment_event_id

KILL_SWITCH_COLUMNS = [
    "seq", "event_id", "agent_id", "session_id", "action", "threat_score", "container_id",
    "detection_time_ms", "containment_time_ms", "total_time_ms", "status", "created_at",
]

_NO_TRIGGER = -(2**63)


def _score():
    return F.coalesce(F.col("threat_score"), F.lit(R.MANUAL_TRIGGER_SCORE))


def containment_event_ingest(log: DataFrame) -> DataFrame:
    """Kill-switch event rows for the log's triggers, with defaults and reported timings."""
    triggers = log.filter(F.col("entry_type") == "trigger")
    return triggers.select(
        "seq",
        containment_event_id(F.col("ts"), F.col("agent_id")).alias("event_id"),
        "agent_id",
        F.coalesce(F.col("session_id"), F.lit("")).alias("session_id"),
        containment_action(_score()).alias("action"),
        _score().alias("threat_score"),
        F.coalesce(F.col("container_id"), F.lit("unknown")).alias("container_id"),
        F.coalesce(F.col("detection_time_ms"), F.lit(0.0)).alias("detection_time_ms"),
        F.coalesce(F.col("containment_time_ms"), F.lit(0.0)).alias("containment_time_ms"),
        F.coalesce(F.col("total_time_ms"), F.lit(0.0)).alias("total_time_ms"),
        F.coalesce(F.col("status"), F.lit("pending")).alias("status"),
        F.col("ts").alias("created_at"),
    )


def manual_triggers(log: DataFrame) -> DataFrame:
    """Operator triggers of the log in the decision layout."""
    return log.filter(F.col("entry_type") == "trigger").select(
        F.lit("manual").alias("source"), "seq", F.lit("manual").alias("trigger_type"), "agent_id",
        F.coalesce(F.col("session_id"), F.lit("")).alias("session_id"),
        F.coalesce(F.col("container_id"), F.lit("unknown")).alias("container_id"),
        "ts", "reason", _score().alias("threat_score"),
        containment_action(_score()).alias("action"),
        containment_event_id(F.col("ts"), F.col("agent_id")).alias("event_id"),
        F.lit("pending").alias("status"),
    )


def containment_decision(watchdog_decisions: DataFrame, log: DataFrame) -> DataFrame:
    """Watchdog and manual triggers with the action their score asks for."""
    watchdog = watchdog_decisions.select(
        F.lit("watchdog").alias("source"), "seq", "trigger_type", "agent_id", "session_id", "container_id", "ts",
        "reason", "threat_score", "action", "event_id", "status",
    )
    return watchdog.unionByName(manual_triggers(log))


def release_outcomes(log: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each release request with the trigger it answers and whether it frees the agent."""
    trigger = F.when(
        F.col("entry_type") == "trigger",
        F.struct(F.col("seq"), F.col("ts"), F.coalesce(F.col("status"), F.lit("pending")).alias("status")),
    )
    bucket = time_bucket(F.col("ts"), bucket_seconds)
    carried = carry_last(log, ["agent_id"], ["ts", "seq"], bucket, trigger, "_cur")
    releases = carried.filter(F.col("entry_type") == "release").withColumn(
        "_tseq", F.coalesce(F.col("_cur.seq"), F.lit(_NO_TRIGGER))
    )
    ranked = running_count(
        releases, ["agent_id", "_tseq"], [F.col("ts").asc(), F.col("seq").asc()], bucket, F.lit(True), "_nth"
    )
    contained = F.col("_cur").isNotNull()
    terminated = F.col("_cur.status") == "terminated"
    first = F.col("_nth") == 1
    return ranked.select(
        "seq", "agent_id", "ts",
        (contained & ~terminated & first).alias("released"),
        F.when(contained & (terminated | first), F.col("_cur.status")).alias("prior_status"),
        F.when(contained, F.col("_cur.seq")).alias("trigger_seq"),
    )


def containment_release(log: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    return release_outcomes(log, bucket_seconds).select("seq", "agent_id", "ts", "released", "prior_status")


def containment_activity(log: DataFrame, spans: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """What each contained agent still did: its spans from the trigger to its next trigger or successful release.

    Triggers and successful releases cut an agent's time into stretches. Each span
    takes the latest cut at or before its start, carried forward over time buckets,
    so a busy agent is spread over many tasks and no span is held against a range.
    """
    released = release_outcomes(log, bucket_seconds).where("released").select("agent_id", "ts", "seq", F.lit(False).alias("contains"))
    cuts = log.where("entry_type = 'trigger'").select("agent_id", "ts", "seq", F.lit(True).alias("contains")).unionByName(released)
    # The next cut is the last one on a clock that runs backwards.
    backwards = cuts.select("*", (-F.unix_micros("ts")).alias("_t"), (-F.col("seq")).alias("_s"))
    bucket = F.floor(F.col("_t") / F.lit(bucket_seconds * 1_000_000))
    ends = carry_last(backwards, ["agent_id"], ["_t", "_s"], bucket, F.col("ts"), "until", inclusive=False).where("contains")

    # A cut comes before the spans that start with it.
    events = cuts.select("agent_id", "ts", F.lit(0).alias("kind"), "seq", "contains", F.lit(None).cast("int").alias("threat_level")).unionByName(
        spans.select("agent_id", F.col("start_time").alias("ts"), F.lit(1).alias("kind"), F.lit(0).cast("long").alias("seq"), F.lit(None).cast("boolean").alias("contains"), "threat_level"))
    cut = F.when(F.col("kind") == 0, F.struct("seq", "contains"))
    placed = carry_last(events, ["agent_id"], ["ts", "kind", "seq"], time_bucket(F.col("ts"), bucket_seconds), cut, "cut")
    activity = placed.where("kind = 1 and cut.contains").groupBy(F.col("cut.seq").alias("seq")).agg(
        F.count("*").alias("spans"), F.count_if(F.col("threat_level") >= 3).alias("high_threat_spans"),
        F.min("ts").alias("first_span_at"), F.max("ts").alias("last_span_at"))
    known = containment_event_ingest(log).select("seq", "action", "status")
    return ends.join(known, "seq").join(activity, "seq", "left").select(
        "seq", "agent_id", F.col("ts").alias("since"), "until", "action", "status", F.coalesce("spans", F.lit(0)).alias("spans"),
        F.coalesce("high_threat_spans", F.lit(0)).alias("high_threat_spans"), "first_span_at", "last_span_at")


def contained_agents(log: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                     releases: DataFrame | None = None) -> DataFrame:
    """Agents whose latest trigger has no successful release after it."""
    releases = release_outcomes(log, bucket_seconds) if releases is None else releases
    latest = log.filter(F.col("entry_type") == "trigger").groupBy("agent_id").agg(
        F.max_by(F.struct("seq", "ts", "reason", "threat_score", "status", "total_time_ms"), F.struct("ts", "seq"))
        .alias("t")
    )
    freed = releases.filter(F.col("released")).select("agent_id", F.col("trigger_seq").alias("_freed"))
    still = latest.join(freed, (latest["agent_id"] == freed["agent_id"]) & (F.col("t.seq") == F.col("_freed")),
                        "left_anti")
    score = F.coalesce(F.col("t.threat_score"), F.lit(R.MANUAL_TRIGGER_SCORE))
    return still.select(
        "agent_id",
        F.col("t.seq").alias("trigger_seq"),
        F.col("t.ts").alias("since"),
        F.col("t.reason").alias("reason"),
        score.alias("threat_score"),
        containment_action(score).alias("action"),
        containment_event_id(F.col("t.ts"), F.col("agent_id")).alias("event_id"),
        F.coalesce(F.col("t.status"), F.lit("pending")).alias("status"),
        F.coalesce(F.col("t.total_time_ms"), F.lit(0.0)).alias("total_time_ms"),
    )


def containment_state(contained: DataFrame, agents: DataFrame) -> DataFrame:
    """Lookup for ``agents`` (column agent_id): contained flag and status, NULL status when free."""
    return agents.join(contained.select("agent_id", "status"), "agent_id", "left").select(
        "agent_id", F.col("status").isNotNull().alias("is_contained"), "status"
    )


def timing_violations(events: DataFrame, budget_ms: float = R.TIME_BUDGET_MS) -> DataFrame:
    return events.filter(F.col("total_time_ms") > budget_ms).select(
        "seq", "event_id", F.lit(float(budget_ms)).alias("budget_ms"), F.col("total_time_ms").alias("actual_ms"),
        (F.col("total_time_ms") - F.lit(float(budget_ms))).alias("exceeded_by_ms"), "created_at",
    )


def containment_metrics(contained: DataFrame, violations: DataFrame, budget_ms: float = R.TIME_BUDGET_MS,
                        honeypot_enabled: bool = True) -> DataFrame:
    """One row: agents contained now with mean and worst time, all-time violations, settings."""
    now = contained.agg(
        F.count(F.lit(1)).alias("total_contained"),
        F.coalesce(F.avg("total_time_ms"), F.lit(0.0)).alias("avg_containment_time_ms"),
        F.coalesce(F.max("total_time_ms"), F.lit(0.0)).alias("max_containment_time_ms"),
    )
    count = violations.agg(F.count(F.lit(1)).alias("timing_violations_count"))
    return now.crossJoin(count).select(
        "total_contained", "avg_containment_time_ms", "max_containment_time_ms", "timing_violations_count",
        F.lit(float(budget_ms)).alias("budget_ms"), F.lit(bool(honeypot_enabled)).alias("honeypot_enabled"),
    )


def containment_daily_metrics(events: DataFrame, as_of: dt.datetime | str = DEFAULT_AS_OF,
                              budget_ms: float = R.TIME_BUDGET_MS) -> DataFrame:
    """One row over kill-switch events created in the 24 hours before ``as_of`` (no upper bound)."""
    recent = events.filter(F.col("created_at") > shifted(as_of, -86400))
    return recent.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.coalesce(F.avg("total_time_ms"), F.lit(0.0)).alias("avg_containment_time_ms"),
        F.coalesce(F.max("total_time_ms"), F.lit(0.0)).alias("max_containment_time_ms"),
        F.count_if(F.col("total_time_ms") > budget_ms).alias("budget_exceeded_count"),
        F.count_if(F.col("status") == "terminated").alias("terminations"),
        F.count_if(F.col("status") == "quarantined").alias("quarantines"),
    )
