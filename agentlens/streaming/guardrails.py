"""Guardrail scans as a stream, with spent canaries and drift baselines carried
across micro-batches and restarts.

Requests arrive in (ts, seq) order. A batch reads the state so far (spent tokens
and each agent's baseline length), runs the batch scan against it, writes its
verdicts under its batch id and replaces the state. Entries keep the place in the
scan order that made them, so a retried batch comes to the same verdicts whether
its first try had stored its state or not, and overwrites its own outputs.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlens.operators import pii as P
from agentlens.operators import scans as S
from agentlens.sources.tables import read_table
from agentlens.sources.versions import read_whole, replace_whole
from agentlens.streaming.common import overwrite_partitions, run_foreach_batch, source_stream, stream_paths


def _merge(new: DataFrame, old: DataFrame | None, key: str) -> DataFrame:
    rows = new if old is None else new.unionByName(old.select(*new.columns))
    rest = [c for c in new.columns if c != key]
    return rows.groupBy(key).agg(F.min_by(F.struct(*rest), F.struct("ts", "seq")).alias("s")).select(key, "s.*")


def stream_guardrails(spark: SparkSession, data_dir: str, available_now: bool = True,
                      files_per_trigger: int | None = None) -> str:
    """Scan requests as they arrive into the guardrail results table; returns its folder."""
    paths = stream_paths(spark, data_dir, "guardrails")
    spent_path, base_path, out_path = paths["state"] + "/spent", paths["state"] + "/baselines", paths["output"]
    canaries = read_table(spark, data_dir, "canaries")
    schemas = read_table(spark, data_dir, "tool_schemas")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        state = S.ScanState(spent=read_whole(spark, spent_path), baselines=read_whole(spark, base_path))
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        leaks = P.canary_leaks(P.scanned_texts(batch), canaries, state.spent).persist()
        verdicts = S.scan_requests_verdicts(batch, canaries, schemas, (), state, leaks=leaks).persist()
        overwrite_partitions(S.guardrail_results(verdicts).withColumn("_batch", F.lit(batch_id)), out_path, ["_batch"])
        spent = leaks.select("token", "ts", "seq", "field_order")
        clean = verdicts.filter(F.col("output_verdict.passed") & F.col("drift_score").isNull()
                                & F.col("agent_id").isNotNull() & (F.col("agent_id") != ""))
        bases = clean.join(batch.select("seq", "output_text"), "seq").select(
            "agent_id", "ts", "seq", F.length(F.coalesce(F.col("output_text"), F.lit(""))).alias("length"))
        replace_whole(spark, spent_path, _merge(spent, state.spent, "token"))
        replace_whole(spark, base_path, _merge(bases, state.baselines, "agent_id"))
        verdicts.unpersist()
        leaks.unpersist()
        batch.unpersist()

    run_foreach_batch(source_stream(spark, data_dir, "scan_requests", files_per_trigger), on_batch,
                      paths["checkpoint"], available_now)
    return out_path


def read_results(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*S.RESULT_COLUMNS)
