"""Span lifecycle jobs over a data folder: assembly, context, callbacks, posts, export."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlens.functions.time import month_of
from agentlens.operators import lifecycle as L
from agentlens.plans.common import load, load_spans, read_back, table_location, write_table

POSTED_COLUMNS = [
    "post_id", "span_index", "sort_key", "trace_id", "span_id", "parent_span_id", "framework", "agent_id",
    "session_id", "user_id", "kind", "name", "start_time", "end_time", "duration_ms", "status", "error_message",
    "attributes", "threat_level", "gen_ai_system", "gen_ai_request_model", "gen_ai_usage_input_tokens",
    "gen_ai_usage_output_tokens", "created_at",
]


def span_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.span_assemble(load(spark, data_dir, "span_records"))


def span_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.span_context(load(spark, data_dir, "span_records"))


def span_genai_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.span_genai_attributes(load(spark, data_dir, "span_records"))


def callback_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.callback_spans(load(spark, data_dir, "callback_events"))


def span_post_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate posted envelopes, reject bad posts, count spans per post, and
    add the accepted spans to the span table partitioned by month.

    The posts of one input form one batch of the table; a rerun replaces
    that batch instead of appending its spans twice.
    """
    # Rejects, spans and counts all read the parsed posts; parse them once.
    validated = L.validate_posts(load(spark, data_dir, "span_posts")).persist(StorageLevel.MEMORY_AND_DISK)
    rejects_path = table_location(spark, data_dir, "span_post_rejects")
    write_table(validated.filter(F.col("reject_reason").isNotNull())
                .select("post_id", "received_at", F.col("reject_reason").alias("reason")), rejects_path)
    spans_path = table_location(spark, data_dir, "posted_spans")
    spans = L.posted_spans(validated).withColumn("month", month_of(F.col("start_time")))
    write_table(spans, spans_path, partition_by=["month"], sort_by=["trace_id", "span_id", "start_time"])
    counts_path = table_location(spark, data_dir, "span_post_counts")
    stored = spark.read.parquet(spans_path)
    accepted = validated.filter(F.col("reject_reason").isNull()).select("post_id")
    counts = accepted.join(stored.groupBy("post_id").agg(F.count(F.lit(1)).alias("span_count")), "post_id", "left")
    write_table(counts.select("post_id", F.coalesce(F.col("span_count"), F.lit(0)).alias("span_count")), counts_path)
    validated.unpersist()
    return read_back(spark, spans_path, POSTED_COLUMNS)


def span_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export stored spans as envelopes of up to 100 spans per session.

    Files hold whole sessions (rows are hash-partitioned by session) with one
    envelope per line, in session and envelope order within each file.
    """
    envelopes = L.export_envelopes(load_spans(spark, data_dir))
    path = table_location(spark, data_dir, "span_export")
    table_path = path + "/envelopes"
    write_table(envelopes, table_path)
    stored = spark.read.parquet(table_path)
    (stored.repartitionByRange("session_id", "envelope_no").sortWithinPartitions("session_id", "envelope_no")
     .select("body").write.mode("overwrite").text(path + "/lines"))
    return read_back(spark, table_path, ["session_id", "envelope_no", "span_count", "body"])
