"""Shared steps of the jobs: reading inputs, writing and reading back tables."""

from __future__ import annotations

from collections.abc import Sequence

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlens.functions.time import epoch_micros
from agentlens.operators.spans import dedup_latest, span_normalize
from agentlens.sources.tables import output_path, read_table


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def load_spans(spark: SparkSession, data_dir: str, start_from: dt.datetime | str | None = None,
               start_to: dt.datetime | str | None = None) -> DataFrame:
    """Stored spans (latest delivery per key) computed from the delivered records.

    ``start_from`` / ``start_to`` narrow the raw records by their epoch
    ``start_time`` (with a one-second margin) before replace-by-latest. The
    start time is part of the span key, so this never changes which delivery
    of a kept span wins, and the predicate reaches the Parquet scan. Callers
    still apply their exact bounds afterwards.
    """
    raw = load(spark, data_dir, "raw_spans")
    if start_from is not None or start_to is not None:
        lo = epoch_micros(start_from) / 1e6 - 1.0 if start_from is not None else None
        hi = epoch_micros(start_to) / 1e6 + 1.0 if start_to is not None else None
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("start_time") >= lo)
        if hi is not None:
            cond = cond & (F.col("start_time") <= hi)
        if (lo is None or lo <= 0) and (hi is None or hi >= 0):
            cond = cond | F.col("start_time").isNull()
        raw = raw.filter(cond)
    return dedup_latest(span_normalize(raw))


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> None:
    """Write Parquet, replacing what the path held.

    Rows are sorted within each task by the partition columns first, so every
    task keeps one open file at a time, then by ``sort_by`` for data skipping.
    """
    if partition_by or sort_by:
        df = df.sortWithinPartitions(*partition_by, *sort_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_back(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


def table_location(spark: SparkSession, data_dir: str, table: str) -> str:
    return output_path(spark, data_dir, table)
