"""Boundary alerts as a stream: score, judge and alert on each event as it arrives.

Scoring needs no state, so late rows are handled like any other and the
stream writes straight into a checkpointed file sink split by action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agentlens.operators import boundary as B
from agentlens.streaming.common import source_stream, stream_paths

ALERT_COLUMNS = ["ts", "event_type", "pid", "action", "reason", "threat_score", "message", "containment_requested"]


def stream_boundary_alerts(spark: SparkSession, data_dir: str, rules: B.BoundaryRules = B.DEFAULT_RULES,
                           available_now: bool = True, files_per_trigger: int | None = None) -> str:
    paths = stream_paths(spark, data_dir, "boundary_alerts")
    alerts = B.boundary_alerts(source_stream(spark, data_dir, "boundary_events", files_per_trigger), rules)
    writer = (alerts.writeStream.format("parquet").partitionBy("action").option("path", paths["output"])
              .option("checkpointLocation", paths["checkpoint"]))
    query = writer.trigger(availableNow=True).start() if available_now else writer.trigger(
        processingTime="5 seconds").start()
    if available_now:
        query.awaitTermination()
    return paths["output"]


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*ALERT_COLUMNS)
