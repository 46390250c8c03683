"""Watchdog: tracking periods per agent and the triggers that ask for containment.

An agent's log is taken in (ts, seq) order. A ``track`` row starts a period
(ending any open one) and resets its counters; an ``untrack`` row ends the
open period. Signals outside a period are ignored. All limits are strict.

Periods are found with the bucketed prefix scans of ``ordered``: every row
learns the last track/untrack mark at or before it, so a busy agent is
processed by many tasks instead of one.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agentlens.functions import rules as R
from agentlens.functions.time import DEFAULT_AS_OF, epoch_micros, millis_between
from agentlens.operators.ordered import DEFAULT_BUCKET_SECONDS, carry_last, running_count, time_bucket

SIGNALS = ["loop_detected", "cost_update", "network_connection", "memory_usage"]
ORDER = ["ts", "seq"]


@dataclass(frozen=True)
class WatchdogLimits:
    max_loops: int = R.MAX_LOOPS
    max_cost_usd: float = R.MAX_COST_USD
    max_network_connections: int = R.MAX_NETWORK_CONNECTIONS
    max_memory_mb: float = R.MAX_MEMORY_MB
    max_duration_sec: float = R.MAX_DURATION_SEC


DEFAULT_LIMITS = WatchdogLimits()


def _mark() -> Column:
    et = F.col("event_type")
    fields = [F.col("seq"), F.col("ts"), F.col("session_id"), F.col("container_id")]
    return (
        F.when(et == "track", F.struct(F.lit("track").alias("kind"), *fields))
        .when(et == "untrack", F.struct(F.lit("untrack").alias("kind"), *fields))
    )


def tracked_signals(log: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Signal rows that fall inside a tracking period, with the period's track row.

    Adds ``period_seq``, ``period_session_id`` and ``period_container_id``.
    """
    marked = carry_last(log, ["agent_id"], ORDER, time_bucket(F.col("ts"), bucket_seconds), _mark(), "_cur")
    return marked.filter(F.col("event_type").isin(SIGNALS) & (F.col("_cur.kind") == "track")).select(
        "seq", "ts", "agent_id", "event_type", "value",
        F.col("_cur.seq").alias("period_seq"),
        F.col("_cur.session_id").alias("period_session_id"),
        F.col("_cur.container_id").alias("period_container_id"),
    )


def tracking_periods(log: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """One row per track row: period_no, start, end (NULL while open), session and container."""
    marks = log.filter(F.col("event_type").isin("track", "untrack"))
    bucket = time_bucket(F.col("ts"), bucket_seconds)
    with_prev = carry_last(
        marks, ["agent_id"], ORDER, bucket, F.struct(F.col("event_type").alias("kind"), F.col("seq")), "_prev",
        inclusive=False,
    )
    ends = with_prev.filter(F.col("_prev.kind") == "track").select(
        "agent_id", F.col("_prev.seq").alias("track_seq"), F.col("ts").alias("end_time")
    )
    tracks = running_count(
        marks, ["agent_id"], [F.col("ts").asc(), F.col("seq").asc()], bucket, F.col("event_type") == "track",
        "period_no",
    ).filter(F.col("event_type") == "track")
    return tracks.select(
        "agent_id", F.col("period_no").cast("int").alias("period_no"), F.col("seq").alias("track_seq"),
        F.col("ts").alias("start_time"), "session_id", "container_id",
    ).join(ends, ["agent_id", "track_seq"], "left")


def watchdog_state(log: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Tracking periods with their loop and connection counts and last cost and memory."""
    signals = tracked_signals(log, bucket_seconds)

    def last_of(kind: str) -> Column:
        latest = F.when((F.col("event_type") == kind) & F.col("value").isNotNull(), F.struct("ts", "seq"))
        return F.max_by(F.col("value"), latest)

    counters = signals.groupBy("agent_id", F.col("period_seq").alias("track_seq")).agg(
        F.count_if(F.col("event_type") == "loop_detected").alias("loops"),
        F.count_if(F.col("event_type") == "network_connection").alias("connections"),
        last_of("cost_update").alias("last_cost"),
        last_of("memory_usage").alias("last_memory"),
    )
    return tracking_periods(log, bucket_seconds).join(counters, ["agent_id", "track_seq"], "left").select(
        "agent_id", "period_no", "track_seq", "start_time", "end_time", "session_id", "container_id",
        F.coalesce(F.col("loops"), F.lit(0)).cast("long").alias("loops"),
        F.coalesce(F.col("connections"), F.lit(0)).cast("long").alias("connections"),
        F.coalesce(F.col("last_cost"), F.lit(0.0)).alias("last_cost"),
        F.coalesce(F.col("last_memory"), F.lit(0.0)).alias("last_memory"),
    )


def watchdog_state_history(log: DataFrame, window_seconds: int = 86_400, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per agent and time window, the tracking periods that start in it: how many, how long, and their peaks.

    Windows are counted from 1970-01-01 UTC. Durations are those of ended periods,
    in seconds. The peak cost and memory are those of any report inside the periods.
    """
    number = F.when(~F.isnan("value"), F.col("value"))
    counters = tracked_signals(log, bucket_seconds).groupBy("agent_id", F.col("period_seq").alias("track_seq")).agg(
        F.count_if(F.col("event_type") == "loop_detected").alias("loops"), F.count_if(F.col("event_type") == "network_connection").alias("connections"),
        F.max(F.when(F.col("event_type") == "cost_update", number)).alias("cost"), F.max(F.when(F.col("event_type") == "memory_usage", number)).alias("memory"))
    seconds = millis_between(F.col("start_time"), F.col("end_time")) / 1000.0
    periods = tracking_periods(log, bucket_seconds).join(counters, ["agent_id", "track_seq"], "left")
    return periods.groupBy("agent_id", time_bucket(F.col("start_time"), window_seconds).alias("window_start")).agg(
        F.count("*").alias("periods"), F.count_if(F.col("end_time").isNull()).alias("open_periods"),
        F.avg(seconds).alias("mean_duration_sec"), F.max(seconds).alias("max_duration_sec"),
        F.coalesce(F.max("loops"), F.lit(0)).alias("max_loops"), F.coalesce(F.max("connections"), F.lit(0)).alias("max_connections"),
        F.max("cost").alias("max_cost"), F.max("memory").alias("max_memory"))


def _two_decimals(value: Column) -> Column:
    return F.when(value.isNotNull(), F.format_string("%.2f", value))


def _nth_signal(signals: DataFrame, kind: str, bucket_seconds: int) -> DataFrame:
    rows = signals.filter(F.col("event_type") == kind)
    return running_count(
        rows, ["agent_id", "period_seq"], [F.col("ts").asc(), F.col("seq").asc()],
        time_bucket(F.col("ts"), bucket_seconds), F.lit(True), "n",
    )


def _trigger_columns(*extra: Column) -> list[Column]:
    return [
        "seq", "agent_id", "ts", F.col("period_session_id").alias("session_id"),
        F.col("period_container_id").alias("container_id"), *extra,
    ]


def watchdog_loops(log: DataFrame, max_loops: int = R.MAX_LOOPS, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                   signals: DataFrame | None = None) -> DataFrame:
    signals = tracked_signals(log, bucket_seconds) if signals is None else signals
    return _nth_signal(signals, "loop_detected", bucket_seconds).filter(F.col("n") > max_loops).select(
        *_trigger_columns(
            F.col("n").alias("loop_count"), F.lit(R.LOOP_SCORE).alias("threat_score"),
            F.concat(F.lit("Infinite loop detected: "), F.col("n").cast("string"), F.lit(" iterations")).alias("reason"),
        )
    )


def watchdog_connections(log: DataFrame, max_network_connections: int = R.MAX_NETWORK_CONNECTIONS,
                         bucket_seconds: int = DEFAULT_BUCKET_SECONDS, signals: DataFrame | None = None) -> DataFrame:
    signals = tracked_signals(log, bucket_seconds) if signals is None else signals
    return _nth_signal(signals, "network_connection", bucket_seconds).filter(
        F.col("n") > max_network_connections
    ).select(
        *_trigger_columns(
            F.col("n").alias("connection_count"), F.lit(R.CONNECTION_SCORE).alias("threat_score"),
            F.concat(F.lit("Abnormal network activity: "), F.col("n").cast("string"), F.lit(" connections"))
            .alias("reason"),
        )
    )


def watchdog_cost(log: DataFrame, max_cost_usd: float = R.MAX_COST_USD, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                  signals: DataFrame | None = None) -> DataFrame:
    """Every running-cost report above the limit; reports are totals, never summed."""
    signals = tracked_signals(log, bucket_seconds) if signals is None else signals
    return signals.filter(
        (F.col("event_type") == "cost_update") & F.col("value").isNotNull() & (F.col("value") > max_cost_usd)
    ).select(
        *_trigger_columns(
            "value", F.lit(R.COST_SCORE).alias("threat_score"),
            F.concat(F.lit("Cost threshold exceeded: $"), _two_decimals(F.col("value"))).alias("reason"),
        )
    )


def watchdog_memory(log: DataFrame, max_memory_mb: float = R.MAX_MEMORY_MB, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                    signals: DataFrame | None = None) -> DataFrame:
    signals = tracked_signals(log, bucket_seconds) if signals is None else signals
    return signals.filter(
        (F.col("event_type") == "memory_usage") & F.col("value").isNotNull() & (F.col("value") > max_memory_mb)
    ).select(
        *_trigger_columns(
            "value", F.lit(R.MEMORY_SCORE).alias("threat_score"),
            F.concat(F.lit("Memory threshold exceeded: "), _two_decimals(F.col("value")), F.lit("MB")).alias("reason"),
        )
    )


def _number_text(value: float) -> str:
    return str(int(value)) if float(value).is_integer() else str(value)


def watchdog_duration(log: DataFrame, max_duration_sec: float = R.MAX_DURATION_SEC,
                      as_of: dt.datetime | str | Column = DEFAULT_AS_OF, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                      periods: DataFrame | None = None) -> DataFrame:
    """Once per period longer than the limit, stamped at start + limit; open periods end at ``as_of``.

    ``as_of`` may be a timestamp column (for instance a stream's clock joined in).
    """
    periods = tracking_periods(log, bucket_seconds) if periods is None else periods
    limit_us = int(round(max_duration_sec * 1_000_000))
    now_us = F.unix_micros(as_of) if isinstance(as_of, Column) else F.lit(epoch_micros(as_of))
    end_us = F.coalesce(F.unix_micros(F.col("end_time")), now_us)
    return periods.filter(end_us - F.unix_micros(F.col("start_time")) > limit_us).select(
        F.col("track_seq").alias("seq"), "agent_id",
        F.timestamp_micros(F.unix_micros(F.col("start_time")) + F.lit(limit_us)).alias("ts"),
        "session_id", "container_id", F.lit(R.DURATION_SCORE).alias("threat_score"),
        F.lit(f"Max duration exceeded: {_number_text(max_duration_sec)}s").alias("reason"),
    )


def containment_action(score: Column) -> Column:
    """terminate from 0.9, honeypot from 0.7, else quarantine."""
    return F.when(score >= 0.9, "terminate").when(score >= 0.7, "honeypot").otherwise("quarantine")


def containment_event_id(ts: Column, agent_id: Column) -> Column:
    return F.concat(F.lit("ks_"), F.unix_millis(ts).cast("string"), F.lit("_"), F.substring(agent_id, 1, 8))


def watchdog_containment(log: DataFrame, limits: WatchdogLimits = DEFAULT_LIMITS,
                         as_of: dt.datetime | str = DEFAULT_AS_OF,
                         bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """All five kinds of trigger with the action each asks for."""
    signals = tracked_signals(log, bucket_seconds)
    common = ["seq", "agent_id", "ts", "session_id", "container_id", "threat_score", "reason"]
    parts = [
        ("loop", watchdog_loops(log, limits.max_loops, bucket_seconds, signals)),
        ("cost", watchdog_cost(log, limits.max_cost_usd, bucket_seconds, signals)),
        ("connections", watchdog_connections(log, limits.max_network_connections, bucket_seconds, signals)),
        ("memory", watchdog_memory(log, limits.max_memory_mb, bucket_seconds, signals)),
        ("duration", watchdog_duration(log, limits.max_duration_sec, as_of, bucket_seconds)),
    ]
    union = None
    for name, df in parts:
        part = df.select(*common).withColumn("trigger_type", F.lit(name))
        union = part if union is None else union.unionByName(part)
    return union.select(
        "seq", "trigger_type", "agent_id", "ts", "session_id", "container_id", "threat_score", "reason",
        containment_action(F.col("threat_score")).alias("action"),
        containment_event_id(F.col("ts"), F.col("agent_id")).alias("event_id"),
        F.lit("pending").alias("status"),
    )
