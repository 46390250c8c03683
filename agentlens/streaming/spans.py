"""Span streams: continuous ingest, and rollups kept current under late and re-sent spans.

Ingest is a stateless projection into a checkpointed Parquet file sink.

Rollups are exact. Every micro-batch first appends its normalised rows to a
delivery log partitioned by UTC day of ``start_time`` (and by batch id, so a
retried batch overwrites itself). The span key contains ``start_time``, so all
versions of a span live in one day; the batch then recomputes only the days
it touched — replace-by-latest, then the rollup — and overwrites those days
of the rollup table. Late rows cost the work of their own day, never the
whole history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlens.functions.time import floor_to, month_of
from agentlens.operators import rollups
from agentlens.operators.spans import dedup_latest, span_normalize
from agentlens.streaming.common import (
    distinct_values, live_rows, overwrite_partitions, run_foreach_batch, source_stream, stream_paths,
)

Rollup = Callable[[DataFrame], DataFrame]

ROLLUPS: dict[str, Rollup] = {
    "session_hourly": rollups.session_hourly,
    "agent_daily": rollups.agent_daily,
    "framework_daily": rollups.framework_daily,
    "threat_hourly": rollups.threat_hourly,
}


def stream_span_ingest(spark: SparkSession, data_dir: str, available_now: bool = True,
                       files_per_trigger: int | None = None) -> str:
    """Normalise and score delivered span records into the span table (partitioned by month).

    Returns the output folder. The file sink's commit log makes a stop and
    restart from the checkpoint lose and repeat nothing; late rows are
    written like any other, as nothing here depends on event time.
    """
    paths = stream_paths(spark, data_dir, "span_ingest")
    rows = span_normalize(source_stream(spark, data_dir, "raw_spans", files_per_trigger)).withColumn(
        "month", month_of(F.col("start_time"))
    )
    writer = (rows.writeStream.format("parquet").partitionBy("month").option("path", paths["output"])
              .option("checkpointLocation", paths["checkpoint"]))
    query = writer.trigger(availableNow=True).start() if available_now else writer.trigger(
        processingTime="5 seconds").start()
    if available_now:
        query.awaitTermination()
    return paths["output"]


def _day(col: str = "start_time"):
    return F.date_format(floor_to(F.col(col), "day"), "yyyy-MM-dd")


def stream_rollup(spark: SparkSession, data_dir: str, name: str, available_now: bool = True,
                  files_per_trigger: int | None = None) -> str:
    """Keep the rollup ``name`` current from the span stream; returns its folder."""
    rollup = ROLLUPS[name]
    paths = stream_paths(spark, data_dir, f"rollup_{name}")
    log_path, out_path = paths["state"] + "/delivery_log", paths["output"]

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = span_normalize(batch).withColumn("_day", _day()).withColumn("_batch", F.lit(batch_id))
        overwrite_partitions(rows, log_path, ["_day", "_batch"])
        days = distinct_values(rows, "_day")
        if not days:
            return
        log = spark.read.parquet(log_path).filter(F.col("_day").isin(days)).drop("_batch")
        table = rollup(dedup_latest(log.drop("_day"))).withColumn("_day", _day(_time_column(name)))
        markers = spark.createDataFrame([(d,) for d in days], "_day string")
        out = table.withColumn("_live", F.lit(True)).unionByName(
            markers.withColumn("_live", F.lit(False)), allowMissingColumns=True
        )
        overwrite_partitions(out, out_path, ["_day"])

    run_foreach_batch(source_stream(spark, data_dir, "raw_spans", files_per_trigger), on_batch,
                      paths["checkpoint"], available_now)
    return out_path


def _time_column(name: str) -> str:
    return "day" if name in ("agent_daily", "framework_daily") else "hour"


def read_rollup(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return live_rows(spark.read.parquet(path).drop("_day")).select(*columns)
