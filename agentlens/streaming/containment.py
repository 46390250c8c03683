"""Watchdog and containment as streams, exact under out-of-order arrival.

Rows are logged per micro-batch under their UTC day, sorted by a hash bucket of
the agent. A batch recomputes, with the batch operators, the tail of each touched
agent's log from the last point its new rows can influence (a tracking mark
for the watchdog, a trigger for containment), so a row that arrives after
later ones is still taken in (ts, seq) order. It then rewrites the touched
buckets of the outputs: rows outside those tails are kept, the tails are
replaced, and a marker row keeps a bucket that became empty from reviving.

The watchdog's duration limit is an event-time timer: the clock is the
greatest ts seen so far, and every batch re-evaluates the stored tracking
periods (one row per period) against it, so a period still open fires once
it has lasted longer than the limit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agentlens.functions.time import floor_to

from agentlens.operators import containment as K
from agentlens.operators import watchdog as W
from agentlens.sources.versions import read_parts, read_whole, replace_parts, replace_whole
from agentlens.streaming.common import distinct_values, overwrite_partitions, run_foreach_batch, source_stream, stream_paths

DEFAULT_BUCKETS = 64


def _bucketed(df: DataFrame, buckets: int) -> DataFrame:
    return df.withColumn("_bucket", F.pmod(F.xxhash64(F.col("agent_id")), F.lit(buckets)).cast("int"))


def _log(batch: DataFrame, batch_id: int, buckets: int, path: str) -> DataFrame:
    """Add a micro-batch to the log at ``path``; returns its rows with their bucket.

    A batch of many days and agents adds a few files a day. They are sorted by
    bucket, so that a reader of some buckets skips most of their content.
    """
    rows = _bucketed(batch, buckets)
    days = rows.withColumn("_day", F.date_format(floor_to(F.col("ts"), "day"), "yyyy-MM-dd")).withColumn("_batch", F.lit(batch_id))
    placed = days.hint("rebalance", "_day").sortWithinPartitions("_day", "_batch", "_bucket", "agent_id", "ts")
    overwrite_partitions(placed, path, ["_day", "_batch"])
    return rows


def _mark(marks: DataFrame, batch_id: int, path: str) -> None:
    """Keep the places of the marks of a micro-batch, sorted by bucket."""
    placed = marks.select("agent_id", "ts", "seq", "_bucket", F.lit(batch_id).alias("_batch"))
    overwrite_partitions(placed.sortWithinPartitions("_batch", "_bucket"), path, ["_batch"])


def _tail_starts(spark: SparkSession, rows: DataFrame, marks: DataFrame, back: int) -> DataFrame:
    """Per touched agent, where recomputation starts: the ``back``-th latest mark at or
    before the agent's earliest new row (NULL start: the agent's whole history)."""
    firsts = rows.groupBy("agent_id").agg(F.min(F.struct("ts", "seq")).alias("_first"))
    earlier = marks.join(firsts, "agent_id").filter(F.struct("ts", "seq") <= F.col("_first"))
    ranked = earlier.withColumn(
        "_r", F.row_number().over(Window.partitionBy("agent_id").orderBy(F.col("ts").desc(), F.col("seq").desc()))
    ).filter(F.col("_r") <= back)
    picked = ranked.groupBy("agent_id").agg(F.min(F.struct("ts", "seq")).alias("_start"))
    return firsts.select("agent_id").join(picked, "agent_id", "left").withColumn("_touched", F.lit(True))


def _in_tail(time_col: str, seq_col: str) -> Column:
    after = F.struct(F.col(time_col).alias("ts"), F.col(seq_col).alias("seq")) >= F.col("_start")
    return F.coalesce(F.col("_touched") & (F.col("_start").isNull() | after), F.lit(False))


def _replace_tails(spark: SparkSession, path: str, fresh: DataFrame, starts: DataFrame, touched: list[int],
                   time_col: str, seq_col: str, buckets: int) -> None:
    """Replace the touched buckets of ``path`` by old rows outside the recomputed tails, plus ``fresh``."""
    rows = _bucketed(fresh, buckets)
    old = read_parts(spark, path, touched)
    if old is not None:
        kept = old.join(starts, "agent_id", "left").filter(~_in_tail(time_col, seq_col)).drop("_start", "_touched")
        rows = rows.unionByName(kept)
    replace_parts(spark, path, rows.repartition("_bucket"), "_bucket", touched)


def stream_watchdog(spark: SparkSession, data_dir: str, limits: W.WatchdogLimits = W.DEFAULT_LIMITS,
                    available_now: bool = True, files_per_trigger: int | None = None, buckets: int = DEFAULT_BUCKETS) -> str:
    """Keep containment decisions of the watchdog log current; returns the output folder.

    Counters reset at every track row, so a new row can only change decisions
    from the second-latest track or untrack mark before it onwards. Each batch
    re-reads just that tail of every touched agent's log (the log is
    partitioned by UTC day and sorted by agent bucket, so the scan prunes to it),
    recomputes those decisions and periods, and replaces them.
    """
    paths = stream_paths(spark, data_dir, "watchdog")
    log_path = paths["state"] + "/log"
    marks_path = paths["state"] + "/marks"
    periods_path = paths["state"] + "/periods"
    clock_path = paths["state"] + "/clock"
    signals_path = paths["output"] + "/signal_triggers"
    duration_path = paths["output"] + "/duration_triggers"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = _log(batch, batch_id, buckets, log_path)
        _mark(rows.filter(F.col("event_type").isin("track", "untrack")), batch_id, marks_path)
        touched = distinct_values(rows, "_bucket")
        if touched:
            marks = spark.read.parquet(marks_path).filter(F.col("_bucket").isin(touched)).select("agent_id", "ts", "seq")
            starts = _tail_starts(spark, rows, marks, back=2).persist()
            earliest = starts.agg(F.min(F.col("_start.ts")), F.count_if(F.col("_start").isNull())).collect()[0]
            log = spark.read.parquet(log_path).filter(F.col("_bucket").isin(touched))
            if earliest[1] == 0 and earliest[0] is not None:
                first_day = (earliest[0] - dt.timedelta(days=1)).strftime("%Y-%m-%d")
                log = log.filter(F.col("_day") >= first_day)
            # The decisions read the tail several times, the files of the log only once.
            tail = (log.join(starts, "agent_id").filter(_in_tail("ts", "seq"))
                    .drop("_start", "_touched", "_bucket", "_day", "_batch")).persist()
            decisions = W.watchdog_containment(tail, limits).filter(F.col("trigger_type") != "duration")
            _replace_tails(spark, signals_path, decisions, starts, touched, "ts", "seq", buckets)
            _replace_tails(spark, periods_path, W.tracking_periods(tail), starts, touched, "start_time", "track_seq",
                           buckets)
            tail.unpersist()
            starts.unpersist()
        previous = read_whole(spark, clock_path)
        clocks = batch.agg(F.max("ts").alias("clock"))
        if previous is not None:
            clocks = clocks.unionByName(previous.select("clock"))
        clock = clocks.agg(F.max("clock").alias("clock"))
        replace_whole(spark, clock_path, clock)
        stored = read_parts(spark, periods_path)
        if stored is None:
            return
        timed = stored.drop("_bucket").crossJoin(read_whole(spark, clock_path))
        due = W.watchdog_duration(None, limits.max_duration_sec, F.col("clock"), periods=timed)
        decisions = due.select(
            "seq", F.lit("duration").alias("trigger_type"), "agent_id", "ts", "session_id", "container_id",
            "threat_score", "reason", W.containment_action(F.col("threat_score")).alias("action"),
            W.containment_event_id(F.col("ts"), F.col("agent_id")).alias("event_id"), F.lit("pending").alias("status"),
        )
        replace_whole(spark, duration_path, decisions)

    run_foreach_batch(source_stream(spark, data_dir, "watchdog_log", files_per_trigger), on_batch,
                      paths["checkpoint"], available_now)
    return paths["output"]


def read_watchdog(spark: SparkSession, path: str) -> DataFrame:
    cols = ["seq", "trigger_type", "agent_id", "ts", "session_id", "container_id", "threat_score", "reason", "action",
            "event_id", "status"]
    signals = read_parts(spark, path + "/signal_triggers").select(*cols)
    duration = read_whole(spark, path + "/duration_triggers")
    return signals if duration is None else signals.unionByName(duration.select(*cols))


def stream_containment(spark: SparkSession, data_dir: str, available_now: bool = True, files_per_trigger: int | None = None,
                       buckets: int = DEFAULT_BUCKETS) -> str:
    """Maintain each agent's containment state from triggers and releases; returns the output folder.

    A new row can only change outcomes from the latest trigger at or before
    it, so each batch re-reads that tail of every touched agent's log and
    replaces the release outcomes and contained-agent rows it decides. Writes
    the contained agents, the release outcomes as they are decided, and a
    change log with each touched agent's state after every batch.
    """
    paths = stream_paths(spark, data_dir, "containment")
    log_path = paths["state"] + "/log"
    marks_path = paths["state"] + "/triggers"
    contained_path = paths["output"] + "/contained_agents"
    releases_path = paths["output"] + "/release_outcomes"
    changes_path = paths["output"] + "/state_changes"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = _log(batch, batch_id, buckets, log_path)
        _mark(rows.filter(F.col("entry_type") == "trigger"), batch_id, marks_path)
        touched = distinct_values(rows, "_bucket")
        if not touched:
            return
        marks = spark.read.parquet(marks_path).filter(F.col("_bucket").isin(touched)).select("agent_id", "ts", "seq")
        starts = _tail_starts(spark, rows, marks, back=1).persist()
        earliest = starts.agg(F.min(F.col("_start.ts")), F.count_if(F.col("_start").isNull())).collect()[0]
        log = spark.read.parquet(log_path).filter(F.col("_bucket").isin(touched))
        if earliest[1] == 0 and earliest[0] is not None:
            log = log.filter(F.col("_day") >= (earliest[0] - dt.timedelta(days=1)).strftime("%Y-%m-%d"))
        tail = (log.join(starts, "agent_id").filter(_in_tail("ts", "seq"))
                .drop("_start", "_touched", "_bucket", "_day", "_batch")).persist()
        releases = K.release_outcomes(tail).persist()
        contained = K.contained_agents(tail, releases=releases).persist()
        # Every touched agent's contained row is decided again, whatever its time.
        whole = starts.select("agent_id", F.lit(None).cast(starts.schema["_start"].dataType).alias("_start"),
                              "_touched")
        _replace_tails(spark, contained_path, contained, whole, touched, "since", "trigger_seq", buckets)
        _replace_tails(spark, releases_path, releases.drop("trigger_seq"), starts, touched, "ts", "seq", buckets)
        agents = batch.select("agent_id").distinct()
        changes = agents.join(contained, "agent_id", "left").select(
            "agent_id", F.lit(batch_id).alias("batch_id"), F.col("trigger_seq").isNotNull().alias("contained"),
            "trigger_seq", "action", "status", "since",
        )
        overwrite_partitions(changes.withColumn("_batch", F.lit(batch_id)), changes_path, ["_batch"])
        for df in (contained, releases, tail, starts):
            df.unpersist()

    run_foreach_batch(source_stream(spark, data_dir, "containment_log", files_per_trigger), on_batch,
                      paths["checkpoint"], available_now)
    return paths["output"]


def read_contained(spark: SparkSession, path: str) -> DataFrame:
    cols = ["agent_id", "trigger_seq", "since", "reason", "threat_score", "action", "event_id", "status",
            "total_time_ms"]
    return read_parts(spark, path + "/contained_agents").select(*cols)
