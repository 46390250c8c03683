"""Hourly and daily span rollups, their readers, and the session table.

Each rollup is an exact aggregate at its grain (averages, maxima and
distinct counts are computed from the spans, never summed from partials).
Spark aggregates partially before the shuffle, so a busy key costs one row
per map task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agentlens.functions.time import DEFAULT_AS_OF, MICROS, floor_to, shifted
from agentlens.operators.ordered import running_count


def _is_error():
    return F.col("status") == F.lit("ERROR")


def session_hourly(spans: DataFrame) -> DataFrame:
    return (
        spans.withColumn("hour", floor_to(F.col("start_time"), "hour"))
        .groupBy("session_id", "framework", "hour")
        .agg(
            F.count(F.lit(1)).alias("span_count"),
            F.sum(F.col("duration_ms") / 1000.0).alias("total_duration_sec"),
            F.avg("duration_ms").alias("avg_duration_ms"),
            F.count_if(_is_error()).alias("error_count"),
            F.max("threat_level").alias("max_threat_level"),
            F.sum("gen_ai_usage_input_tokens").alias("total_input_tokens"),
            F.sum("gen_ai_usage_output_tokens").alias("total_output_tokens"),
        )
    )


def agent_daily(spans: DataFrame) -> DataFrame:
    return (
        spans.withColumn("day", floor_to(F.col("start_time"), "day"))
        .groupBy("agent_id", "framework", "day")
        .agg(
            F.count(F.lit(1)).alias("total_spans"),
            F.count_if(_is_error()).alias("error_count"),
            F.avg("duration_ms").alias("avg_latency_ms"),
            F.max("threat_level").alias("max_threat_level"),
            F.count_if(F.col("threat_level") >= 3).alias("high_threat_count"),
        )
    )


def _llm_daily(spans: DataFrame, distinct_sessions) -> DataFrame:
    return (
        spans.filter(F.col("kind") == "llm")
        .withColumn("day", floor_to(F.col("start_time"), "day"))
        .groupBy("framework", "day")
        .agg(
            F.count(F.lit(1)).alias("total_calls"),
            F.avg("duration_ms").alias("avg_latency_ms"),
            F.sum("duration_ms").alias("total_duration_ms"),
            distinct_sessions.alias("unique_sessions"),
            F.sum("gen_ai_usage_input_tokens").alias("total_input_tokens"),
            F.sum("gen_ai_usage_output_tokens").alias("total_output_tokens"),
        )
    )


def framework_daily(spans: DataFrame) -> DataFrame:
    """Model-call spans per framework and day with an exact distinct session count."""
    return _llm_daily(spans, F.count_distinct(F.col("session_id")))


#: Sketches keep 2**16 hashes: counts are exact up to that many sessions and within 2 % beyond.
SKETCH_SIZE = 16


def _distinct(sketches: Column) -> Column:
    # A union always cuts its sketches to the same hashes, in whatever order the rows came.
    return F.theta_sketch_estimate(F.theta_union_agg(sketches, SKETCH_SIZE))


def session_sketches(spans: DataFrame) -> DataFrame:
    """``framework, day, sessions``: per framework and UTC day with model calls, a mergeable sketch of the sessions."""
    llm = spans.filter(F.col("kind") == "llm")
    # Sketches skip empty texts, but an empty session id counts as one.
    session = F.concat(F.lit("s"), F.col("session_id"))
    return llm.groupBy("framework", floor_to(F.col("start_time"), "day").alias("day")).agg(F.theta_sketch_agg(session, SKETCH_SIZE).alias("sessions"))


def active_sessions(sketches: DataFrame, spans_days: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Distinct sessions of each framework and day, over that day and over as many days up to it as asked for.

    Works on ``session_sketches`` alone. A session that is active on several days counts once.
    """
    longest = max(spans_days)
    later = sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(longest - 1)))).withColumn(
        "day", F.timestamp_micros(F.unix_micros("day") + F.col("age") * MICROS["day"]))
    counts = [_distinct(F.when(F.col("age") < days, F.col("sessions"))).alias(f"sessions_{days}d") for days in spans_days]
    # Days without model calls of their own have no row.
    return later.groupBy("framework", "day").agg(*counts, F.min("age").alias("age")).where("age = 0").drop("age")


def framework_daily_approx(spans: DataFrame) -> DataFrame:
    """As ``framework_daily`` with distinct sessions from a sketch, so that busy days cost bounded memory."""
    sessions = session_sketches(spans).groupBy("framework", "day").agg(_distinct(F.col("sessions")).alias("unique_sessions"))
    return _llm_daily(spans, F.lit(None).cast("long")).drop("unique_sessions").join(sessions, ["framework", "day"]).select(
        "framework", "day", "total_calls", "avg_latency_ms", "total_duration_ms", "unique_sessions",
        "total_input_tokens", "total_output_tokens",
    )


def threat_hourly(spans: DataFrame) -> DataFrame:
    return (
        spans.filter(F.col("threat_level") >= 2)
        .withColumn("hour", floor_to(F.col("start_time"), "hour"))
        .groupBy("threat_level", "hour", "framework")
        .agg(F.count(F.lit(1)).alias("event_count"), F.count_distinct("agent_id").alias("unique_agents"))
    )


def _ranked(df: DataFrame, partition: list[str], order: list, columns: list[str]) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).select(*columns)


def session_stats(hourly: DataFrame, session_id: str | None = None) -> DataFrame:
    """A session's hourly rows, newest hour first (rank within the session).

    Rollup rows per session are bounded by its hours, so the window is small.
    """
    if session_id is not None:
        hourly = hourly.filter(F.col("session_id") == session_id)
    cols = ["session_id", "framework", "hour", "rank", "span_count", "total_duration_sec",
            "avg_duration_ms", "error_count", "max_threat_level", "total_input_tokens", "total_output_tokens"]
    return _ranked(hourly, ["session_id"], [F.col("hour").desc(), F.col("framework").asc()], cols)


def agent_stats(daily: DataFrame, agent_id: str | None = None) -> DataFrame:
    if agent_id is not None:
        daily = daily.filter(F.col("agent_id") == agent_id)
    cols = ["agent_id", "framework", "day", "rank", "total_spans", "error_count", "avg_latency_ms",
            "max_threat_level", "high_threat_count"]
    return _ranked(daily, ["agent_id"], [F.col("day").desc(), F.col("framework").asc()], cols)


def framework_usage(
    daily: DataFrame, framework: str | None = None, days: int = 7, as_of: dt.datetime | str = DEFAULT_AS_OF
) -> DataFrame:
    """Recent days of a framework; the test is on the day's start."""
    rows = daily.filter(F.col("day") > shifted(as_of, -days * 86400))
    if framework is not None:
        rows = rows.filter(F.col("framework") == framework)
    cols = ["framework", "day", "rank", "total_calls", "avg_latency_ms", "total_duration_ms",
            "unique_sessions", "total_input_tokens", "total_output_tokens"]
    return _ranked(rows, ["framework"], [F.col("day").desc()], cols)


def threat_timeline(
    hourly: DataFrame, min_threat_level: int = 3, as_of: dt.datetime | str = DEFAULT_AS_OF
) -> DataFrame:
    """Last 24 hours of the threat timeline, newest hour first.

    At most 24 hours times the levels and frameworks survive the filter, so
    the ranking runs over a small, bounded set after a top-level sort.
    """
    rows = hourly.filter((F.col("threat_level") >= min_threat_level) & (F.col("hour") > shifted(as_of, -86400)))
    order = [F.col("hour").desc(), F.col("threat_level").desc(), F.col("framework").asc()]
    ranked = running_count(rows, [], order, F.col("hour"), F.lit(True), "rank", bucket_descending=True)
    return ranked.select(
        "threat_level", "hour", "framework", F.col("rank").cast("int").alias("rank"), "event_count", "unique_agents"
    )


def agent_sessions(spans: DataFrame, watchdog_log: DataFrame) -> DataFrame:
    """One row per session with its first span's user and framework, time
    range, counts, tokens, last reported cost and whether a span is open."""
    first = F.struct(F.col("start_time"), F.col("span_id"))
    per_session = spans.groupBy("session_id").agg(
        F.min_by(F.struct("user_id", "framework"), first).alias("_first"),
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.count(F.lit(1)).alias("total_spans"),
        F.sum(F.col("gen_ai_usage_input_tokens") + F.col("gen_ai_usage_output_tokens")).alias("total_tokens"),
        F.count_if(F.col("threat_level") >= 3).alias("threat_events"),
        F.max(F.col("end_time").isNull().cast("int")).alias("_open"),
    )
    costs = (
        watchdog_log.filter((F.col("event_type") == "cost_update") & F.col("value").isNotNull()
                            & F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.max_by("value", F.struct("ts", "seq")).alias("_cost"))
    )
    return per_session.join(costs, "session_id", "left").select(
        "session_id",
        F.col("_first.user_id").alias("user_id"),
        F.col("_first.framework").alias("framework"),
        "start_time", "end_time", "total_spans",
        F.col("total_tokens").cast("long").alias("total_tokens"),
        "threat_events",
        F.coalesce(F.col("_cost"), F.lit(0.0)).alias("total_cost_usd"),
        F.when(F.col("_open") == 1, "active").otherwise("ended").alias("status"),
    )


__all__ = [
    "session_hourly", "agent_daily", "framework_daily", "framework_daily_approx", "threat_hourly",
    "session_stats", "agent_stats", "framework_usage", "threat_timeline", "agent_sessions",
]
