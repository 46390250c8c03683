"""Span assembly as a stream that no late record can escape.

Each micro-batch stores the lowest-seq start and end it holds of every span,
under its own batch id. The lowest of all batches decide a span, so the result is
the same whatever the order in which records arrive, and a micro-batch costs
no more than its own rows. A retried batch replaces its own file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlens.operators import lifecycle as L
from agentlens.sources.tables import read_table
from agentlens.streaming.common import run_foreach_batch, source_stream, stream_paths

DEFAULT_MAX_SPAN = dt.timedelta(hours=6)


def _first_records(records: DataFrame) -> DataFrame:
    """``span_id, s, e``: the lowest-seq start and end of each span, either null if there is none."""
    return L.first_starts(records).join(L.first_ends(records), "span_id", "full")


def _bounded(firsts: DataFrame, max_span: dt.timedelta) -> DataFrame:
    """The started spans of ``firsts``; an end more than ``max_span`` after its start becomes null."""
    limit = int(max_span.total_seconds() * 1_000_000)
    in_time = F.unix_micros(F.col("e.ts")) - F.unix_micros(F.col("s.ts")) <= limit
    return firsts.where(F.col("s").isNotNull()).withColumn("e", F.when(in_time, F.col("e")))


def stream_span_assemble(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None) -> str:
    """Take in the lifecycle records that have arrived; returns the folder that ``read_assembled`` reads."""
    paths = stream_paths(spark, data_dir, "assembled_spans")

    def store(batch: DataFrame, batch_id: int) -> None:
        _first_records(batch).write.mode("overwrite").parquet(f"{paths['output']}/batch={batch_id}")

    # An empty batch, so that the result can be read before any record has arrived.
    store(read_table(spark, data_dir, "span_records").limit(0), -1)
    run_foreach_batch(source_stream(spark, data_dir, "span_records", files_per_trigger), store, paths["checkpoint"])
    return paths["output"]


def bounded_assemble(records: DataFrame, max_span: dt.timedelta = DEFAULT_MAX_SPAN) -> DataFrame:
    """Batch assembly where an end more than ``max_span`` after its start counts as absent."""
    return L.assemble_joined(_bounded(_first_records(records), max_span))


def read_assembled(spark: SparkSession, output: str, max_span: dt.timedelta = DEFAULT_MAX_SPAN, at_end: bool = True) -> DataFrame:
    """One row per span from what the stream has stored.

    With ``at_end`` false more records are expected, and a span without an end is
    held back until the latest time seen passes its start by ``max_span``.
    """
    stored = spark.read.parquet(output)
    firsts = stored.groupBy("span_id").agg(F.min_by("s", "s.seq").alias("s"), F.min_by("e", "e.seq").alias("e"))
    spans = _bounded(firsts, max_span)
    if not at_end:
        latest = stored.agg(F.max(F.greatest("s.ts", "e.ts"))).first()[0]
        spans = spans.where(F.col("e").isNotNull() | (F.col("s.ts") + max_span < F.lit(latest)))
    return L.assemble_joined(spans).select(*L.ASSEMBLED_COLUMNS)
