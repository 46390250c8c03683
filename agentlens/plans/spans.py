"""Span jobs over a data folder: ingest, stored table, rollups and queries.

Each function takes ``(spark, data_dir)`` plus optional parameters, reads the
delivered tables from ``data_dir`` and returns a DataFrame. Jobs that store a
table write it under the storage root and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlens.functions.time import DEFAULT_AS_OF, epoch_micros, epoch_seconds_to_ts, month_of, to_datetime
from agentlens.operators import rollups, spans as span_ops, traces
from agentlens.operators.lifecycle import posted_spans, validate_posts
from agentlens.plans.common import load, load_spans, read_back, table_location, write_table
from agentlens.sources.tables import checkpointed
from agentlens.sources.versions import parts_in_use, read_parts, replace_parts

STORED_SPAN_COLUMNS = [
    "trace_id", "span_id", "start_time", "sort_key", "parent_span_id", "framework", "agent_id", "session_id",
    "user_id", "kind", "name", "end_time", "duration_ms", "status", "error_message", "attributes",
    "threat_level", "gen_ai_system", "gen_ai_request_model", "gen_ai_usage_input_tokens",
    "gen_ai_usage_output_tokens", "created_at", "batch_id", "line_no",
]


def span_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return span_ops.span_normalize(load(spark, data_dir, "raw_spans"))


def span_threat_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return span_ops.span_threat_levels(load(spark, data_dir, "raw_spans"))


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_spans(spark, data_dir).select(*STORED_SPAN_COLUMNS)


def observations_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stored span table: normalise, score, keep the latest delivery
    of each span, write it partitioned by month and sorted by key.

    The whole input is rewritten each run, so a rerun or a run after more
    input arrived replaces the table instead of appending duplicates.
    """
    path = table_location(spark, data_dir, "observations")
    stored = load_spans(spark, data_dir).withColumn("month", month_of(F.col("start_time")))
    write_table(stored, path, partition_by=["month"], sort_by=["trace_id", "span_id", "start_time"])
    return read_back(spark, path, STORED_SPAN_COLUMNS)


def span_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one span table from delivered records and accepted posts, so that span queries also see posted spans.

    The table is stored by month of the start time. A checksum of what arrived for
    a month is kept with it, and a run only rebuilds months whose checksum has
    changed, so that new input leaves the files of all other months untouched.
    ``stored_spans`` reads the table.
    """
    posted = checkpointed(posted_spans(validate_posts(load(spark, data_dir, "span_posts"))).withColumn("month", month_of(F.col("start_time"))))
    sums = _month_sums(_arrivals(spark, data_dir).unionByName(posted.select("month", F.xxhash64("post_id", "span_index", "created_at", "span_id").alias("h"))))
    path = table_location(spark, data_dir, "spans")
    changed, bounds = _changed_months(spark, path, sums)
    merged = span_ops.latest_of_sources(load_spans(spark, data_dir, **bounds), posted).withColumn("month", month_of(F.col("start_time")))
    replace_parts(spark, path, merged.where(F.col("month").isin(changed)), "month", changed, sums, ["trace_id", "span_id", "start_time"], whole_table=True)
    return stored_spans(spark, data_dir)


def _arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """``month, h``: the month in which each delivered record starts, and a hash that tells the record."""
    started = F.coalesce(epoch_seconds_to_ts(F.col("start_time")), F.timestamp_micros(F.lit(0)))
    return load(spark, data_dir, "raw_spans").select(month_of(started).alias("month"), F.xxhash64("batch_id", "line_no", "received_at", "span_id").alias("h"))


def _month_sums(arrivals: DataFrame) -> dict[str, str]:
    sums = arrivals.groupBy("month").agg(F.count("*").alias("n"), F.expr("bit_xor(h)").alias("h"))
    return {row["month"]: f"{row['n']}:{row['h']}" for row in sums.collect()}


def _changed_months(spark: SparkSession, path: str, sums: dict[str, str]) -> tuple[list[str], dict]:
    """Months for which the table at ``path`` was built from other input, and bounds of their start times for ``load_spans``."""
    stored = {part: held["note"] for part, held in parts_in_use(spark, path)["parts"].items()}
    changed = sorted(month for month, total in sums.items() if stored.get(month) != total)
    # The first month also holds records without a time, which no bounds would find.
    if changed and changed[0] > "1970-01" and changed[-1] < "9999":
        return changed, {"start_from": f"{changed[0]}-01", "start_to": to_datetime(f"{changed[-1]}-01") + dt.timedelta(days=31)}
    return changed, {}


def stored_spans(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """The table that ``span_table_build`` stored last, or some of its months, for all operators on spans."""
    stored = read_parts(spark, table_location(spark, data_dir, "spans"), months)
    if stored is None:
        raise ValueError("no span table is stored yet; run span_table_build first")
    return stored.select(*span_ops.SPAN_TABLE_COLUMNS)


def span_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    return span_ops.span_provider(load_spans(spark, data_dir))


def span_retention(
    spark: SparkSession, data_dir: str, as_of: dt.datetime | str = DEFAULT_AS_OF, ttl_days: float = 30
) -> DataFrame:
    """Spans delivered within ``ttl_days`` before ``as_of``, written as a new table version."""
    kept = span_ops.retain(load_spans(spark, data_dir), "created_at", ttl_days, as_of)
    path = table_location(spark, data_dir, f"observations_retained/as_of={epoch_micros(as_of)}")
    write_table(kept.withColumn("month", month_of(F.col("start_time"))), path, partition_by=["month"])
    return read_back(
        spark, path,
        ["trace_id", "span_id", "start_time", "agent_id", "session_id", "status", "threat_level", "created_at"],
    )


# ------------------------------------------------------------------ rollups


def session_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.session_hourly(load_spans(spark, data_dir))


def agent_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.agent_daily(load_spans(spark, data_dir))


def framework_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.framework_daily(load_spans(spark, data_dir))


def framework_daily_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.framework_daily_approx(load_spans(spark, data_dir))


def framework_active_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each framework's active sessions over trailing 7 and 30 days, from stored daily summaries.

    A summary is a mergeable sketch of a framework's sessions on one day. Only months
    with new input are summarised anew; all counts come from the stored summaries.
    """
    path = table_location(spark, data_dir, "framework_sessions")
    sums = _month_sums(_arrivals(spark, data_dir))
    changed, bounds = _changed_months(spark, path, sums)
    sketches = rollups.session_sketches(load_spans(spark, data_dir, **bounds)).withColumn("month", month_of(F.col("day")))
    replace_parts(spark, path, sketches.where(F.col("month").isin(changed)), "month", changed, sums, ["framework", "day"], whole_table=True)
    return rollups.active_sessions(read_parts(spark, path))


def threat_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.threat_hourly(load_spans(spark, data_dir))


def session_stats(spark: SparkSession, data_dir: str, session_id: str | None = None) -> DataFrame:
    return rollups.session_stats(session_hourly(spark, data_dir), session_id)


def agent_stats(spark: SparkSession, data_dir: str, agent_id: str | None = None) -> DataFrame:
    return rollups.agent_stats(agent_daily(spark, data_dir), agent_id)


def framework_usage(
    spark: SparkSession, data_dir: str, framework: str | None = None, days: int = 7,
    as_of: dt.datetime | str = DEFAULT_AS_OF,
) -> DataFrame:
    return rollups.framework_usage(framework_daily(spark, data_dir), framework, days, as_of)


def threat_timeline(
    spark: SparkSession, data_dir: str, min_threat_level: int = 3, as_of: dt.datetime | str = DEFAULT_AS_OF
) -> DataFrame:
    return rollups.threat_timeline(threat_hourly(spark, data_dir), min_threat_level, as_of)


def agent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the session table, replacing the previous version."""
    table = rollups.agent_sessions(load_spans(spark, data_dir), load(spark, data_dir, "watchdog_log"))
    path = table_location(spark, data_dir, "agent_sessions")
    write_table(table, path, sort_by=["session_id"])
    return read_back(spark, path, table.columns)


# ------------------------------------------------------------------ queries


def trace_lookup(spark: SparkSession, data_dir: str, trace_id: str | None = None) -> DataFrame:
    return traces.trace_lookup(load_spans(spark, data_dir), trace_id)


def session_summary(spark: SparkSession, data_dir: str, session_id: str | None = None) -> DataFrame:
    return traces.session_summary(load_spans(spark, data_dir), session_id)


def threat_search(
    spark: SparkSession, data_dir: str, start: dt.datetime | str = "1970-01-01 00:00:00",
    end: dt.datetime | str = "2100-01-01 00:00:00", min_threat_level: int = 3,
) -> DataFrame:
    spans = load_spans(spark, data_dir, start_from=start, start_to=end)
    return traces.threat_search(spans, start, end, min_threat_level)


def cost_analysis(spark: SparkSession, data_dir: str, session_id: str | None = None) -> DataFrame:
    return traces.cost_analysis(load_spans(spark, data_dir), session_id)


def top_agents(
    spark: SparkSession, data_dir: str, as_of: dt.datetime | str = DEFAULT_AS_OF, limit: int = 10
) -> DataFrame:
    recent = load_spans(spark, data_dir, start_from=to_datetime(as_of) - dt.timedelta(days=1))
    return traces.top_agents(recent, as_of, limit)


def security_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return traces.security_event_ingest(load(spark, data_dir, "security_reports"))


def security_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store security reports as events, partitioned by month of creation."""
    path = table_location(spark, data_dir, "security_events")
    events = security_events(spark, data_dir).withColumn("month", month_of(F.col("created_at")))
    write_table(events, path, partition_by=["month"], sort_by=["event_id"])
    return read_back(spark, path, traces.SECURITY_EVENT_COLUMNS)


def security_event_retention(
    spark: SparkSession, data_dir: str, as_of: dt.datetime | str = DEFAULT_AS_OF, ttl_days: float = 90
) -> DataFrame:
    kept = span_ops.retain(security_events(spark, data_dir), "created_at", ttl_days, as_of)
    path = table_location(spark, data_dir, f"security_events_retained/as_of={epoch_micros(as_of)}")
    write_table(kept.withColumn("month", month_of(F.col("created_at"))), path, partition_by=["month"])
    return read_back(spark, path, ["event_id", "trace_id", "event_type", "severity", "created_at", "version"])


def session_security_events(spark: SparkSession, data_dir: str, session_id: str | None = None) -> DataFrame:
    return traces.session_security_events(security_events(spark, data_dir), load_spans(spark, data_dir), session_id)


def session_report(spark: SparkSession, data_dir: str, session_id: str | None = None) -> DataFrame:
    spans = load_spans(spark, data_dir)
    summary = traces.session_summary(spans, session_id)
    events = traces.session_security_events(security_events(spark, data_dir), spans, session_id)
    return traces.session_report(summary, events)
