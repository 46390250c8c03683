"""Shared pieces of the streaming jobs: sources, runs, idempotent micro-batch writes.

Streams read a folder of Parquet files with an explicit schema. Every sink
is restart-safe: file sinks commit through their metadata log, and
``foreachBatch`` sinks write under the micro-batch id with dynamic partition
overwrite, so a retried batch replaces its own output instead of adding to it.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlens.sources.schemas import SCHEMAS
from agentlens.sources.tables import is_folder, output_path, table_path

BatchFn = Callable[[DataFrame, int], None]


def source_stream(spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """The table ``name`` of ``data_dir`` as a file stream.

    A micro-batch takes all files that have arrived since the last one, so a
    backlog costs one pass over it and over the stored state, however many
    files it has. ``files_per_trigger`` sets a limit where smaller steps are wanted.
    ``<name>.parquet`` may be a folder of files that arrive over time or a
    single file, which is then read as a stream of one file.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def stream_paths(spark: SparkSession, data_dir: str, job: str) -> dict[str, str]:
    base = output_path(spark, data_dir, f"streams/{job}")
    return {"base": base, "checkpoint": base + "/checkpoint", "output": base + "/output", "state": base + "/state"}


def run_foreach_batch(stream: DataFrame, fn: BatchFn, checkpoint: str, available_now: bool = True,
                      processing_time: str = "5 seconds") -> None:
    """Run ``fn`` on every micro-batch; with ``available_now`` stop when the input is drained."""
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace exactly the partitions present in ``df``; others stay as they are."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def distinct_values(df: DataFrame, column: str) -> list:
    """Distinct values of a low-cardinality column (partition keys of one micro-batch)."""
    return [r[0] for r in df.select(column).distinct().collect()]


def live_rows(df: DataFrame) -> DataFrame:
    """Rows of a recomputed table, without the markers that clear emptied partitions."""
    return df.filter(F.col("_live")).drop("_live")
